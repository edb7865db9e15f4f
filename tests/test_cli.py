"""The command line runs a job and writes its result."""

import os

from airlens.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "top_states:" in out and "panel_backfill:" in out
    assert "readings_table" not in available_jobs()


def test_runs_a_job(spark, sf_dir, scratch_dir):
    out = os.path.join(scratch_dir, "top_states")
    assert main(["top_states", sf_dir, out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["state", "n_readings", "avg_aqi", "max_aqi", "min_aqi"]
    assert written.count() == 10


def test_refuses_to_replace_an_existing_output(spark, sf_dir, scratch_dir):
    import pytest

    out = os.path.join(scratch_dir, "top_states")
    assert main(["top_states", sf_dir, out]) == 0
    with pytest.raises(Exception):
        main(["top_states", sf_dir, out])
    assert main(["top_states", sf_dir, out, "--mode", "overwrite"]) == 0


def test_takes_the_dashboard_controls(spark, sf_dir, scratch_dir):
    import pytest

    out = os.path.join(scratch_dir, "filtered")
    view = ["--state", "CA", "--hours", "48", "--as-of", "2026-06-15T00:00:00+00:00"]
    assert main(["filter_readings", sf_dir, out, *view]) == 0
    stored = spark.read.parquet(f"{sf_dir}/mediciones.parquet")
    wanted = stored.where("estado = 'CA' AND fecha > TIMESTAMP '2026-06-13 00:00:00+00:00'").count()
    assert spark.read.parquet(out).count() == wanted > 0
    with pytest.raises(SystemExit):
        main(["state_summary", sf_dir, out, "--state", "CA"])
