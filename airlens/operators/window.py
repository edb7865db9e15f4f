"""The trailing time window and the dashboard's row filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.functions.time import hours_before, hours_between, instant


def _check_hours(hours: int) -> None:
    if not isinstance(hours, int) or hours < 1:
        raise ValueError(f"hours must be a positive integer, got {hours!r}")


def trailing_window(df: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Rows whose ``ts`` is strictly after ``as_of - hours``.

    There is no upper bound: rows dated after ``as_of`` stay. Null ``ts`` never
    passes. The cutoff is a literal, so the predicate reaches the Parquet scan.
    """
    _check_hours(hours)
    return df.where(F.col("ts") > instant(hours_before(as_of, hours)))


def filter_readings(w: DataFrame, state: str | None = None, pollutant: str | None = None) -> DataFrame:
    """Optional exact-equality filters on state and pollutant, joined by AND."""
    if state is not None:
        w = w.where(F.col("state") == F.lit(state))
    if pollutant is not None:
        w = w.where(F.col("pollutant") == F.lit(pollutant))
    return w


def filter_predicate(state: str | None = None, pollutant: str | None = None):
    """The filter of ``filter_readings`` as one boolean column (null never matches)."""
    cond = F.lit(True)
    if state is not None:
        cond = cond & F.coalesce(F.col("state") == F.lit(state), F.lit(False))
    if pollutant is not None:
        cond = cond & F.coalesce(F.col("pollutant") == F.lit(pollutant), F.lit(False))
    return cond


def valid_readings(w: DataFrame) -> DataFrame:
    """Rows that carry an AQI value (negatives and missing-value codes are values)."""
    return w.where(F.col("aqi").isNotNull())


def latest_readings(df: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Every row of the window, newest first; ties on ``ts`` go to the higher id."""
    return trailing_window(df, as_of, hours).orderBy(F.desc("ts"), F.desc("reading_id"))


def future_dated_readings(df: DataFrame, as_of) -> DataFrame:
    """Rows dated strictly after ``as_of``, with how many hours ahead they are."""
    cut = instant(as_of)
    return df.where(F.col("ts") > cut).select(
        "reading_id", "ts", "city", "state", "pollutant", "aqi",
        hours_between(F.col("ts"), cut).alias("hours_ahead"),
    )
