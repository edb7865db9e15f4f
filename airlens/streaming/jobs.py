"""Streaming jobs: start, run until the available input is processed, and read back.

Every job keeps its checkpoint and its output under one folder; running it again
with the same folder resumes from the checkpoint, so nothing is lost or counted
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.functions.time import utc_date
from airlens.sources.feed import parse_feed
from airlens.streaming import aggregations as agg
from airlens.streaming.changelog import current_state, run_update_query


COMPACT_EVERY = 50


def run_hourly_series(stream: DataFrame, out: str, trigger: dict | None = None, compact_every: int = COMPACT_EVERY, **kw):
    """Start the incremental hourly series; changes go to ``out/changes``."""
    return run_update_query(
        agg.stream_hourly_series(stream, **kw), f"{out}/changes", f"{out}/checkpoint", trigger,
        keys=["hour_start", "pollutant"], compact_every=compact_every,
    )


def hourly_series_result(spark: SparkSession, out: str) -> DataFrame:
    """The hourly series as the stream currently holds it."""
    return current_state(spark, f"{out}/changes", ["hour_start", "pollutant"]).select(
        "hour_start", "pollutant", "avg_aqi", "n_readings"
    )


def run_pollution_alerts(
    stream: DataFrame, out: str, trigger: dict | None = None,
    lateness: str = agg.DEFAULT_LATENESS, compact_every: int = COMPACT_EVERY,
):
    """Start the city-hour means that the settled alert list is read from."""
    return run_update_query(
        agg.stream_city_hourly(stream, lateness), f"{out}/changes", f"{out}/checkpoint", trigger,
        keys=["city", "hour_start"], compact_every=compact_every,
    )


def run_completed_alerts(
    stream: DataFrame, out: str, threshold: float = 100.0, trigger: dict | None = None,
    lateness: str = agg.DEFAULT_LATENESS,
):
    """Append an alert once its hour is complete: the watermark has passed the hour's end,
    so no later row can change its mean. The file sink commits each batch exactly once."""
    hourly = agg.stream_city_hourly(stream, lateness)
    return (
        agg.alerts_from_state(hourly, threshold)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out}/completed")
        .option("checkpointLocation", f"{out}/completed_checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def completed_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts appended so far for completed hours."""
    return spark.read.parquet(f"{out}/completed")


def pollution_alerts_result(spark: SparkSession, out: str, threshold: float = 100.0) -> DataFrame:
    """The settled alert list: each city hour's latest mean, kept when above the threshold."""
    state = current_state(spark, f"{out}/changes", ["city", "hour_start"])
    return agg.alerts_from_state(state, threshold).select("city", "hour_start", "avg_aqi", "n_readings")


def run_headline(stream: DataFrame, out: str, trigger: dict | None = None, compact_every: int = COMPACT_EVERY):
    """Start the incremental headline metrics."""
    return run_update_query(
        agg.stream_headline(stream), f"{out}/changes", f"{out}/checkpoint", trigger,
        keys=[], compact_every=compact_every,
    )


def headline_result(spark: SparkSession, out: str) -> DataFrame:
    """The one-row headline as the stream currently holds it."""
    return current_state(spark, f"{out}/changes", [])


def run_city_state(
    stream: DataFrame, out: str, state=None, pollutant=None, trigger: dict | None = None,
    compact_every: int = COMPACT_EVERY,
):
    """Start the per-city latest-value stream, optionally filtered by state and pollutant."""
    return run_update_query(
        agg.stream_city_snapshot(stream, state, pollutant), f"{out}/changes", f"{out}/checkpoint", trigger,
        keys=["city"], compact_every=compact_every,
    )


def city_snapshot_result(spark: SparkSession, out: str, as_of, hours: int = 24) -> DataFrame:
    """The map panel for a window, read from the per-city state."""
    return agg.city_snapshot_from_state(current_state(spark, f"{out}/changes", ["city"]), as_of, hours)


def run_ingest_feed(feed: DataFrame, out: str, trigger: dict | None = None):
    """Append parsed landing rows to a table partitioned by UTC date; the file sink commits each batch once."""
    typed = parse_feed(feed).withColumn("day", utc_date(F.col("ts")))
    return (
        typed.writeStream.outputMode("append")
        .format("parquet")
        .partitionBy("day")
        .option("path", f"{out}/table")
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def ingest_feed_result(spark: SparkSession, out: str) -> DataFrame:
    """The typed readings the ingestion stream has committed."""
    return spark.read.parquet(f"{out}/table").drop("day")
