"""Streams read a table alike whether it is one file or a folder of part files."""

import os

from airlens import jobs


def test_streams_read_folder_tables(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.001")
    for name in ("mediciones", "mediciones_feed"):
        spark.read.parquet(f"{tables}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (jobs.stream_hourly_series, jobs.stream_ingest_feed):
        whole, parts = (sorted(map(str, job(spark, d).collect())) for d in (tables, scratch_dir))
        assert whole and whole == parts


def test_streams_continue_in_their_folder(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.001")
    for job in (jobs.stream_hourly_series, jobs.stream_pollution_alerts, jobs.stream_headline_approx,
                jobs.stream_city_snapshot, jobs.stream_ingest_feed):
        folder = os.path.join(scratch_dir, job.__name__)
        first, again = (sorted(map(str, job(spark, tables, folder=folder).collect())) for _ in range(2))
        assert first and first == again, job.__name__


def test_time_with_a_line_break_is_unreadable(spark):
    from airlens.sources.feed import TS_PATTERN

    # times made up for the test
    rows = spark.createDataFrame([("2026-06-03 14:00:00",), ("2026-06-03 14:00:00\n",)], "t string")
    assert [r[0] for r in rows.select(rows.t.rlike(TS_PATTERN)).collect()] == [True, False]
