"""Reading the table: declared schema, English names, NaN coordinates, time zones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airlens.functions.time import hour_of_day, hour_start, utc_date
from airlens.sources.readings import ReadingsSchemaError, project_readings, read_readings
from tests.edge_rows import edge_source_frame


def test_reads_every_row_with_english_names(spark, sf_dir):
    df = read_readings(spark, f"{sf_dir}/mediciones.parquet")
    assert df.columns == ["reading_id", "ts", "city", "state", "lat", "lon", "pollutant", "aqi", "category"]
    assert df.count() == spark.read.parquet(f"{sf_dir}/mediciones.parquet").count()
    assert df.where(F.isnan("lat") | F.isnan("lon")).count() == 0


def test_missing_or_mistyped_column_is_an_error(spark):
    src = edge_source_frame(spark)
    with pytest.raises(ReadingsSchemaError):
        project_readings(src.drop("categoria"))
    with pytest.raises(ReadingsSchemaError):
        project_readings(src.withColumn("aqi", F.col("aqi").cast("string")))


def test_zone_less_times_are_utc_whatever_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        src = edge_source_frame(spark, ids=(3,)).withColumn("fecha", F.lit("2024-01-30 10:15:00").cast("timestamp_ntz"))
        row = project_readings(src).select(
            F.unix_micros("ts").alias("u"), hour_of_day(F.col("ts")).alias("h"),
            F.unix_micros(hour_start(F.col("ts"))).alias("hs"), utc_date(F.col("ts")).alias("d"),
        ).first()
        want = dt.datetime(2024, 1, 30, 10, 15, tzinfo=dt.timezone.utc)
        assert row.u == int(want.timestamp()) * 1_000_000
        assert row.h == 10 and row.d == dt.date(2024, 1, 30)
        assert row.hs == int(want.replace(minute=0).timestamp()) * 1_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_partitioned_table_prunes_days(spark, scratch_dir):
    from airlens.sources.readings import write_readings_table

    readings = project_readings(edge_source_frame(spark))
    path = f"{scratch_dir}/readings"
    write_readings_table(readings, path)
    back = read_readings(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, readings.collect()), key=repr)
    since = dt.datetime(2024, 1, 30, 12, tzinfo=dt.timezone.utc)
    recent = read_readings(spark, path, since=since)
    assert sorted(r.reading_id for r in recent.collect()) == [4, 7, 8, 9, 10, 11, 12, 13, 14]
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "2024-01-30" in plan
