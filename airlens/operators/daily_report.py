"""The daily air-quality index of each city, as authorities report it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.functions.bands import BAND_COLUMNS, with_band
from airlens.functions.time import utc_date


def daily_aqi_report(cleaned: DataFrame) -> DataFrame:
    """Per city and UTC day: the worst pollutant's mean AQI, that pollutant, readings and band.

    Each pollutant has its own mean; a tie goes to the least name. Rows without a time,
    city, pollutant or AQI don't count. A city is its name alone.
    """
    means = (
        cleaned.where(F.col("ts").isNotNull() & F.col("city").isNotNull() & F.col("pollutant").isNotNull() & F.col("aqi").isNotNull())
        .groupBy("city", utc_date(F.col("ts")).alias("day"), "pollutant")
        .agg(F.avg("aqi").alias("mean"), F.count(F.lit(1)).alias("n"))
    )
    days = means.groupBy("city", "day").agg(
        F.max("mean").alias("day_aqi"),
        F.min_by("pollutant", F.struct(-F.col("mean"), "pollutant")).alias("main_pollutant"),
        F.sum("n").alias("n_readings"),
    )
    return with_band(days, "day_aqi").select("city", "day", "day_aqi", "main_pollutant", "n_readings", *BAND_COLUMNS)
