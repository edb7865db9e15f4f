"""Replays over the whole span: trailing 24-hour metrics per hour, episodes, lateness.

Sliding 24-hour windows are never computed by exploding raw readings. Rows are
first reduced to one row per whole hour they close into (and per city, or per
distinct city and state for exact distinct counts); only those small hourly
rows are spread over the 24 windows that contain them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlens.functions.time import MICROS_PER_HOUR, hour_ceiling, hour_start

SPAN_HOURS = 24


def _spread(hour_end_col: str, span: int) -> DataFrame:
    """Column expression: the ``span`` window ends (hour_end, +1h, ...) that hold a bucket."""
    return F.explode(
        F.transform(
            F.sequence(F.lit(0), F.lit(span - 1)),
            lambda i: F.timestamp_micros(F.unix_micros(F.col(hour_end_col)) + i * F.lit(MICROS_PER_HOUR)),
        )
    )


def city_trailing_24h(df: DataFrame, span_hours: int = SPAN_HOURS) -> DataFrame:
    """For every city and whole UTC hour h: rows in (h - 24h, h], their mean and max AQI.

    A row at ``ts`` lies in the windows ending at ceil_hour(ts) and the next 23 hours.
    """
    base = (
        df.where(F.col("ts").isNotNull() & F.col("city").isNotNull())
        .groupBy("city", hour_ceiling(F.col("ts")).alias("first_end"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count("aqi").alias("nv"),
            F.sum(F.col("aqi").cast("long")).alias("s"),
            F.max("aqi").alias("mx"),
        )
    )
    return (
        base.select("city", _spread("first_end", span_hours).alias("hour_end"), "n", "nv", "s", "mx")
        .groupBy("city", "hour_end")
        .agg(
            F.sum("n").alias("n_readings"),
            (F.sum("s") / F.sum("nv")).alias("avg_aqi"),
            F.max("mx").alias("max_aqi"),
        )
    )


def headline_history(df: DataFrame, span_hours: int = SPAN_HOURS) -> DataFrame:
    """Unfiltered headline metrics at every whole UTC hour h over rows in (h - 24h, h].

    Counts, sums and maxima are combined from hourly buckets. Distinct cities and
    states are counted exactly from the distinct (hour, city) and (hour, state)
    pairs spread over their windows, so no raw row is ever duplicated.
    """
    timed = df.where(F.col("ts").isNotNull()).withColumn("first_end", hour_ceiling(F.col("ts")))
    metrics = (
        timed.groupBy("first_end")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count("aqi").alias("nv"),
            F.sum(F.col("aqi").cast("long")).alias("s"),
            F.max("aqi").alias("mx"),
        )
        .select(_spread("first_end", span_hours).alias("as_of"), "n", "nv", "s", "mx")
        .groupBy("as_of")
        .agg(
            (F.sum("s") / F.sum("nv")).alias("avg_aqi"),
            F.max("mx").alias("max_aqi"),
            F.sum("n").alias("n_readings"),
        )
    )

    def distinct_count(column: str, alias: str) -> DataFrame:
        pairs = timed.where(F.col(column).isNotNull()).select("first_end", column).distinct()
        return (
            pairs.select(_spread("first_end", span_hours).alias("as_of"), column)
            .groupBy("as_of")
            .agg(F.count_distinct(column).alias(alias))
        )

    return (
        metrics.join(distinct_count("city", "n_cities"), "as_of", "left")
        .join(distinct_count("state", "n_states"), "as_of", "left")
        .select(
            "as_of", "avg_aqi", "max_aqi", "n_readings",
            F.coalesce("n_cities", F.lit(0)).alias("n_cities"),
            F.coalesce("n_states", F.lit(0)).alias("n_states"),
        )
    )


def pollution_episodes(df: DataFrame, threshold: float = 100.0) -> DataFrame:
    """Maximal runs of consecutive UTC hours whose hourly mean AQI for a city exceeds ``threshold``.

    Readings are first reduced to one row per (city, hour); the gaps-and-islands
    window then runs per city over those hourly rows only.
    """
    hourly = (
        df.where(F.col("ts").isNotNull() & F.col("city").isNotNull() & F.col("aqi").isNotNull())
        .groupBy("city", hour_start(F.col("ts")).alias("hour"))
        .agg(F.avg("aqi").alias("hour_avg"), F.count(F.lit(1)).alias("n"))
        .where(F.col("hour_avg") > F.lit(float(threshold)))
    )
    hour_no = (F.unix_micros("hour") / F.lit(MICROS_PER_HOUR)).cast("long")
    run_key = hour_no - F.row_number().over(Window.partitionBy("city").orderBy("hour"))
    return (
        hourly.withColumn("run", run_key)
        .groupBy("city", "run")
        .agg(
            F.min("hour").alias("start_hour"),
            F.max("hour").alias("end_hour"),
            F.count(F.lit(1)).cast("int").alias("n_hours"),
            F.max("hour_avg").alias("peak_avg_aqi"),
            F.sum("n").alias("n_readings"),
        )
        .drop("run")
    )


def lateness_profile(df: DataFrame, block_size: int = 1 << 18, blocks_per_group: int = 1 << 10) -> DataFrame:
    """How late each reading arrived behind the newest reading stored before it, in whole hours.

    Lateness is the running maximum of ``ts`` over lower ids minus the row's own
    ``ts``. The running maximum is computed without a global sort on one task:
    ids are cut into blocks of ``block_size`` ids (at most that many rows, since
    ids are unique) and blocks into groups of ``blocks_per_group``. The maximum
    before a block combines the prefix maximum over earlier groups (one small row
    per group) with a running maximum over earlier blocks of its own group; inside
    a block, a window ordered by id finishes the job. No window ever holds more
    than one block, one group of blocks, or the list of groups.
    """
    timed = df.where(F.col("ts").isNotNull()).select(
        "reading_id", "ts", F.floor(F.col("reading_id") / F.lit(block_size)).alias("block")
    )
    block_max = timed.groupBy("block").agg(F.max("ts").alias("block_max")).withColumn(
        "grp", F.floor(F.col("block") / F.lit(blocks_per_group))
    )
    group_max = block_max.groupBy("grp").agg(F.max("block_max").alias("grp_max"))
    before_group = group_max.select(
        "grp",
        F.max("grp_max").over(Window.orderBy("grp").rowsBetween(Window.unboundedPreceding, -1)).alias("prior_grp"),
    )
    before_block = (
        block_max.withColumn(
            "prior_in_grp",
            F.max("block_max").over(
                Window.partitionBy("grp").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .join(before_group, "grp", "left")
        .select("block", F.greatest("prior_grp", "prior_in_grp").alias("prior_max"))
    )
    within = F.max("ts").over(
        Window.partitionBy("block").orderBy("reading_id").rowsBetween(Window.unboundedPreceding, -1)
    )
    newest_before = F.greatest(F.col("prior_max"), F.col("within_max"))
    late = (
        timed.withColumn("within_max", within)
        .join(before_block, "block", "left")
        .select(
            F.greatest(
                F.coalesce(F.unix_micros(newest_before) - F.unix_micros("ts"), F.lit(0)), F.lit(0)
            ).alias("late_us")
        )
    )
    return (
        late.groupBy(F.floor(F.col("late_us") / F.lit(MICROS_PER_HOUR)).cast("long").alias("lateness_hours"))
        .agg(F.count(F.lit(1)).alias("n_readings"))
    )
