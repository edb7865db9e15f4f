"""Streams replayed from files out of order, stopped and restarted, equal the batch results."""

import datetime as dt
import os

from pyspark.sql import functions as F

from airlens.operators import aggregates
from airlens.operators.window import trailing_window
from airlens.sources.readings import project_readings
from airlens.streaming import jobs as stream_jobs
from airlens.streaming.sources import readings_stream
from tests.edge_rows import AS_OF, edge_source_frame

FILES = [(1, 2, 5, 8, 9, 16), (4, 6, 10, 11, 12, 13, 14), (3, 7, 15)]


def _write_file(spark, folder, n, ids):
    edge_source_frame(spark, ids).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{n}"))


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _stage(spark, folder, n, ids):
    # Stage a file elsewhere and move it in whole, as files arrive on a landing folder.
    tmp = folder + "_staging"
    edge_source_frame(spark, ids).coalesce(1).write.mode("overwrite").parquet(os.path.join(tmp, f"f{n}"))
    part = [p for p in os.listdir(os.path.join(tmp, f"f{n}")) if p.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    os.replace(os.path.join(tmp, f"f{n}", part), os.path.join(folder, f"file{n}.parquet"))


def _run_all(spark, scratch, runner, restart_after=None, **kw):
    src = os.path.join(scratch, "incoming")
    out = os.path.join(scratch, "out")
    for n, ids in enumerate(FILES, start=1):
        _stage(spark, src, n, ids)
        if restart_after is None or n in restart_after:
            stream = readings_stream(spark, src, max_files_per_trigger=1)
            q = runner(stream, out, **kw)
            q.awaitTermination()
            assert q.exception() is None
    return out


def test_hourly_series_stream_equals_batch(spark, scratch_dir):
    out = _run_all(spark, scratch_dir, stream_jobs.run_hourly_series, restart_after={1, 2, 3})
    got = stream_jobs.hourly_series_result(spark, out)
    batch = aggregates.hourly_series(project_readings(edge_source_frame(spark)))
    cols = ["hour_start", "pollutant", "avg_aqi", "n_readings"]
    assert _rows(got, cols) == _rows(batch, cols)


def test_hourly_series_drops_only_too_late_rows(spark, scratch_dir):
    src = os.path.join(scratch_dir, "incoming")
    out = os.path.join(scratch_dir, "out")
    _stage(spark, src, 1, (2, 14))
    for n, ids in ((1, None), (2, (15,))):
        if ids is not None:
            _stage(spark, src, n + 1, ids)
        q = stream_jobs.run_hourly_series(readings_stream(spark, src, max_files_per_trigger=1), out, lateness="1 hour")
        q.awaitTermination()
    got = stream_jobs.hourly_series_result(spark, out)
    # Row 15 is 36 hours behind the newest time seen before it, far beyond the 1-hour allowance.
    assert _rows(got, ["n_readings"]) == [(1,), (1,)]


def test_city_snapshot_stream_equals_batch(spark, scratch_dir):
    out = _run_all(spark, scratch_dir, stream_jobs.run_city_state, restart_after={2, 3})
    got = stream_jobs.city_snapshot_result(spark, out, AS_OF, 24)
    w = trailing_window(project_readings(edge_source_frame(spark)), AS_OF, 24)
    batch = aggregates.city_snapshot(w)
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in batch.collect()]
    austin = [r for r in got.collect() if r.city == "Austin"][0]
    assert (austin.reading_id, austin.pollutant, austin.aqi, austin.category) == (4, "PM10", 51, "Moderate")


def test_headline_stream_restart_counts_once(spark, scratch_dir):
    out = _run_all(spark, scratch_dir, stream_jobs.run_headline, restart_after={1, 3})
    got = stream_jobs.headline_result(spark, out).first()
    exact = project_readings(edge_source_frame(spark)).agg(
        F.avg("aqi"), F.max("aqi"), F.count(F.lit(1)), F.count_distinct("city"), F.count_distinct("state")
    ).first()
    assert (got.avg_aqi, got.max_aqi, got.n_readings, got.n_cities, got.n_states) == tuple(exact)


def test_alerts_stream(spark, scratch_dir):
    out = _run_all(spark, scratch_dir, stream_jobs.run_pollution_alerts, restart_after={1, 2, 3})
    got = _rows(stream_jobs.pollution_alerts_result(spark, out), ["city", "hour_start", "avg_aqi", "n_readings"])
    hours = {}
    for r in project_readings(edge_source_frame(spark)).collect():
        if r.ts is None or r.city is None or r.aqi is None:
            continue
        key = (r.city, r.ts.replace(minute=0, second=0, microsecond=0))
        hours.setdefault(key, []).append(r.aqi)
    expected = sorted((c, h, sum(v) / len(v), len(v)) for (c, h), v in hours.items() if sum(v) / len(v) > 100)
    assert got == expected
    assert ("Austin", 275.0) in [(g[0], g[2]) for g in got]


def test_compacted_state_equals_full_log(spark, scratch_dir):
    src = os.path.join(scratch_dir, "incoming")
    out = os.path.join(scratch_dir, "out")
    for n, ids in enumerate(FILES, start=1):
        _stage(spark, src, n, ids)
    q = stream_jobs.run_city_state(readings_stream(spark, src, max_files_per_trigger=1), out, compact_every=1)
    q.awaitTermination()
    from airlens.streaming.changelog import latest_base

    assert latest_base(spark, f"{out}/changes") == 2
    got = stream_jobs.city_snapshot_result(spark, out, AS_OF, 24)
    batch = aggregates.city_snapshot(trailing_window(project_readings(edge_source_frame(spark)), AS_OF, 24))
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in batch.collect()]


def test_completed_alerts_are_appended_once_hours_close(spark, scratch_dir):
    src = os.path.join(scratch_dir, "incoming")
    out = os.path.join(scratch_dir, "out")
    for n, ids in enumerate(FILES, start=1):
        _stage(spark, src, n, ids)
        for _ in range(2):
            q = stream_jobs.run_completed_alerts(readings_stream(spark, src, max_files_per_trigger=1), out, lateness="1 hour")
            q.awaitTermination()
            assert q.exception() is None
    done = _rows(stream_jobs.completed_alerts(spark, out), ["city", "hour_start", "avg_aqi"])
    # With a 1-hour allowance, hours ending at least an hour before the newest time seen are complete.
    assert ("Austin", dt.datetime(2024, 1, 30, 0, 0), 275.0) in done
    assert all(h <= dt.datetime(2024, 1, 30, 23, 0) for _, h, _ in done)
    assert len(done) == len(set((c, h) for c, h, _ in done))
