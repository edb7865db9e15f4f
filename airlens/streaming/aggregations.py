"""Incremental aggregations over a readings stream.

Event-time state is bounded by the watermark: a row later than the allowance
behind the newest time already seen is dropped, and state for hours older than
the watermark is evicted, so the state store does not grow with history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.functions.bands import with_band
from airlens.functions.time import hours_before, instant
from airlens.operators.aggregates import latest_non_null

DEFAULT_LATENESS = "48 hours"
SNAPSHOT_COLUMNS = ["reading_id", "ts", "state", "lat", "lon", "pollutant", "aqi", "category"]


def stream_hourly_series(stream: DataFrame, pollutant: str | None = None, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Hourly mean AQI and row count per pollutant, in tumbling one-hour event-time windows."""
    s = stream.where(F.col("ts").isNotNull())
    if pollutant is not None:
        s = s.where(F.col("pollutant") == F.lit(pollutant))
    return (
        s.withWatermark("ts", lateness)
        .groupBy(F.window("ts", "1 hour"), "pollutant")
        .agg(F.avg("aqi").alias("avg_aqi"), F.count(F.lit(1)).alias("n_readings"))
        .select(F.col("window.start").alias("hour_start"), "pollutant", "avg_aqi", "n_readings")
    )


def stream_city_hourly(stream: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Hourly mean AQI and row count per city, for alerting."""
    s = stream.where(F.col("ts").isNotNull() & F.col("city").isNotNull() & F.col("aqi").isNotNull())
    return (
        s.withWatermark("ts", lateness)
        .groupBy(F.window("ts", "1 hour"), "city")
        .agg(F.avg("aqi").alias("avg_aqi"), F.count(F.lit(1)).alias("n_readings"))
        .select("city", F.col("window.start").alias("hour_start"), "avg_aqi", "n_readings")
    )


def alerts_from_state(hourly: DataFrame, threshold: float = 100.0) -> DataFrame:
    """City hours whose mean AQI is strictly above ``threshold``."""
    return hourly.where(F.col("avg_aqi") > F.lit(float(threshold)))


def stream_headline(stream: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Headline metrics over everything seen so far; distinct counts as mergeable sketches."""
    return stream.agg(
        F.avg("aqi").alias("avg_aqi"),
        F.max("aqi").alias("max_aqi"),
        F.count(F.lit(1)).alias("n_readings"),
        F.approx_count_distinct("city", rsd).alias("n_cities"),
        F.approx_count_distinct("state", rsd).alias("n_states"),
    )


def stream_city_snapshot(stream: DataFrame, state: str | None = None, pollutant: str | None = None) -> DataFrame:
    """Per city, the latest (ts, id, value) of every column where it is non-null.

    One state row per city. The window is applied when the state is read
    (``city_snapshot_from_state``), so one stream serves any instant.
    """
    s = stream.where(F.col("city").isNotNull() & F.col("ts").isNotNull())
    if state is not None:
        s = s.where(F.col("state") == F.lit(state))
    if pollutant is not None:
        s = s.where(F.col("pollutant") == F.lit(pollutant))
    return s.groupBy("city").agg(*[latest_non_null(c) for c in SNAPSHOT_COLUMNS])


def city_snapshot_from_state(state: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """The map panel for a window, from the per-city latest-value state.

    A column's latest non-null value inside the window is its latest non-null
    value overall when that one is newer than the cutoff, and null otherwise.
    """
    cutoff = instant(hours_before(as_of, hours))

    def pick(c: str):
        return F.when(F.col(f"{c}.ts") > cutoff, F.col(f"{c}.value")).alias(c)

    snap = state.where(F.col("ts.ts") > cutoff).select("city", *[pick(c) for c in SNAPSHOT_COLUMNS])
    return with_band(snap, "aqi").orderBy("city")
