"""Top-k rankings: states, cities, recent rows, and per-group rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlens.functions.bands import band_emoji
from airlens.functions.time import utc_date, utc_minute_label
from airlens.operators.aggregates import state_summary


def top_states(w: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` rows of the state summary; planned as a bounded top-k, not a full sort."""
    return state_summary(w).limit(k)


def _city_means(f: DataFrame, *keys: str) -> DataFrame:
    return (
        f.where(F.col("city").isNotNull())
        .groupBy(*keys, "city")
        .agg(F.avg("aqi").alias("avg_aqi"))
    )


def top_cities(f: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cities with the highest mean AQI (null means last, then city name)."""
    return (
        _city_means(f)
        .orderBy(F.desc_nulls_last("avg_aqi"), F.asc("city"))
        .limit(k)
        .select("city", "avg_aqi", band_emoji(F.col("avg_aqi")).alias("band_emoji"))
    )


def top_cities_per_state(w: DataFrame, k: int = 10) -> DataFrame:
    """For every non-null state, its ``k`` cities with the highest mean AQI.

    Cities are averaged per (state, city) first; the rank window then runs over
    those aggregated rows, so a state's partition holds one row per city.
    """
    means = _city_means(w.where(F.col("state").isNotNull()), "state")
    rank = F.row_number().over(
        Window.partitionBy("state").orderBy(F.desc_nulls_last("avg_aqi"), F.asc("city"))
    )
    return (
        means.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("state", "city", "rank", "avg_aqi", band_emoji(F.col("avg_aqi")).alias("band_emoji"))
    )


def recent_readings(f: DataFrame, n: int = 20) -> DataFrame:
    """The newest ``n`` rows with the time to the minute (UTC) and the band emoji."""
    tz = f.sparkSession.conf.get("spark.sql.session.timeZone")
    return (
        f.orderBy(F.desc("ts"), F.desc("reading_id"))
        .limit(n)
        .select(
            "reading_id",
            utc_minute_label(F.col("ts"), tz).alias("ts_label"),
            "city", "state", "pollutant", "aqi", "category",
            band_emoji(F.col("aqi")).alias("band_emoji"),
        )
    )


def daily_state_ranking(df: DataFrame, k: int = 10) -> DataFrame:
    """For each UTC day, the ``k`` states with the highest mean AQI of that day."""
    per_day = (
        df.where(F.col("ts").isNotNull() & F.col("aqi").isNotNull())
        .groupBy(utc_date(F.col("ts")).alias("day"), "state")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.avg("aqi").alias("avg_aqi"),
            F.max("aqi").alias("max_aqi"),
            F.min("aqi").alias("min_aqi"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("day").orderBy(F.desc("avg_aqi"), F.asc_nulls_last("state"))
    )
    return (
        per_day.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("day", "rank", "state", "n_readings", "avg_aqi", "max_aqi", "min_aqi")
    )
