"""The AQI band scale and the chart guide levels, as column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# AQI band scale: (inclusive upper bound, label, colour, emoji); the first match wins.
# Values above the last bound are Hazardous; null or NaN is Unknown.
BAND_SCALE = [
    (50, "Good", "#00E400", "🟢"),
    (100, "Moderate", "#FFFF00", "🟡"),
    (150, "Unhealthy for Sensitive Groups", "#FF7E00", "🟠"),
    (200, "Unhealthy", "#FF0000", "🔴"),
    (300, "Very Unhealthy", "#8F3F97", "🟣"),
]
ABOVE_SCALE = ("Hazardous", "#7E0023", "🟤")
UNKNOWN_BAND = ("Unknown", "#808080", "⚪")

BAND_COLUMNS = ["band", "band_color", "band_emoji"]

# Guide lines drawn on the hourly trend chart.
DEFAULT_LEVELS = (50, 100, 150)


def _band_part(value: Column, part: int) -> Column:
    v = value.cast("double")
    expr = F.when(v.isNull() | F.isnan(v), F.lit(UNKNOWN_BAND[part]))
    for bound, *names in BAND_SCALE:
        expr = expr.when(v <= F.lit(float(bound)), F.lit(names[part]))
    return expr.otherwise(F.lit(ABOVE_SCALE[part]))


def band_label(value: Column) -> Column:
    """The band label of a value."""
    return _band_part(value, 0)


def band_color(value: Column) -> Column:
    """The band colour of a value."""
    return _band_part(value, 1)


def band_emoji(value: Column) -> Column:
    """The band emoji of a value."""
    return _band_part(value, 2)


def with_band(df: DataFrame, column: str = "aqi") -> DataFrame:
    """Add band, band_color and band_emoji computed from ``column`` (unrounded)."""
    value = F.col(column)
    return df.withColumns(
        {"band": band_label(value), "band_color": band_color(value), "band_emoji": band_emoji(value)}
    )


def classify_aqi(df: DataFrame, column: str = "aqi") -> DataFrame:
    """Every row unchanged plus its band; a stored category is never touched."""
    return with_band(df, column)


def level_exceeded(value: Column, levels: Iterable[float] = DEFAULT_LEVELS) -> Column:
    """The highest level that ``value`` strictly exceeds, or null."""
    ordered = sorted(levels, reverse=True)
    if not ordered:
        return F.lit(None).cast("int")
    v = value.cast("double")
    expr = F.when(v > F.lit(float(ordered[0])), F.lit(int(ordered[0])))
    for level in ordered[1:]:
        expr = expr.when(v > F.lit(float(level)), F.lit(int(level)))
    return expr.otherwise(F.lit(None).cast("int"))


def threshold_levels(series: DataFrame, levels: Iterable[float] = DEFAULT_LEVELS) -> DataFrame:
    """Tag each hourly series row with the highest guide level its mean strictly exceeds."""
    return series.withColumn("level_exceeded", level_exceeded(F.col("avg_aqi"), levels))
