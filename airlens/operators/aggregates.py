"""Dashboard aggregates over a window of readings.

Two sets of null rules meet here. The state and pollutant summaries count
only rows that carry an AQI and keep a null group key; the panels computed
from the filtered rows count every row and drop rows whose key is null.
Means always skip null AQI, so a mean can be null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlens.functions.bands import band_label, with_band
from airlens.functions.time import hour_of_day, hour_start, hours_before, instant
from airlens.operators.window import filter_predicate, trailing_window, valid_readings

READING_FIELDS = ["reading_id", "ts", "state", "lat", "lon", "pollutant", "aqi", "category"]


def headline_metrics(f: DataFrame) -> DataFrame:
    """One row: mean and max AQI, the mean's band, row count, distinct cities and states.

    A global aggregate, so empty input still gives one row (zero counts, null mean).
    """
    agg = f.agg(
        F.avg("aqi").alias("avg_aqi"),
        F.max("aqi").alias("max_aqi"),
        F.count(F.lit(1)).alias("n_readings"),
        F.count_distinct("city").alias("n_cities"),
        F.count_distinct("state").alias("n_states"),
    )
    return with_band(agg, "avg_aqi")


def state_summary(w: DataFrame) -> DataFrame:
    """Per state (null state is a group): count, mean, max, min of non-null AQI; worst mean first."""
    return (
        valid_readings(w)
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.avg("aqi").alias("avg_aqi"),
            F.max("aqi").alias("max_aqi"),
            F.min("aqi").alias("min_aqi"),
        )
        .orderBy(F.desc("avg_aqi"), F.asc_nulls_last("state"))
    )


def pollutant_summary(w: DataFrame) -> DataFrame:
    """Per pollutant (null is a group): count, mean, max of non-null AQI, in name order."""
    return (
        valid_readings(w)
        .groupBy("pollutant")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.avg("aqi").alias("avg_aqi"),
            F.max("aqi").alias("max_aqi"),
        )
        .orderBy(F.asc_nulls_last("pollutant"))
    )


def hourly_series(w: DataFrame, pollutant: str | None = None) -> DataFrame:
    """Per UTC clock hour and pollutant: mean AQI and row count (null AQI rows counted)."""
    if pollutant is not None:
        w = w.where(F.col("pollutant") == F.lit(pollutant))
    return (
        w.where(F.col("ts").isNotNull())
        .groupBy(hour_start(F.col("ts")).alias("hour_start"), "pollutant")
        .agg(F.avg("aqi").alias("avg_aqi"), F.count(F.lit(1)).alias("n_readings"))
        .orderBy("hour_start", F.asc_nulls_last("pollutant"))
    )


def latest_non_null(column: str):
    """(ts, reading_id, value) of the latest row where ``column`` is non-null; combines by ``max``."""
    return F.max(
        F.when(F.col(column).isNotNull(), F.struct("ts", "reading_id", F.col(column).alias("value")))
    ).alias(column)


def city_snapshot(f: DataFrame) -> DataFrame:
    """Per non-null city: each column's newest non-null value, then the band of that AQI.

    One output row can mix readings, as the map shows the latest known value of
    every field. Each column keeps the maximum (ts, id, value) struct, a partial
    aggregate combined before the shuffle, so a city holding a large share of the
    rows does not pile onto one task.
    """
    snap = (
        f.where(F.col("city").isNotNull() & F.col("ts").isNotNull())
        .groupBy("city")
        .agg(*[latest_non_null(c) for c in READING_FIELDS])
        .select("city", *[F.col(f"{c}.value").alias(c) for c in READING_FIELDS])
    )
    return with_band(snap, "aqi").orderBy("city")


def latest_per_city_pollutant(f: DataFrame) -> DataFrame:
    """Per (city, pollutant), both non-null: the newest row taken whole, with its band."""
    cols = ["reading_id", "ts", "city", "state", "lat", "lon", "pollutant", "aqi", "category"]
    latest = (
        f.where(F.col("city").isNotNull() & F.col("pollutant").isNotNull() & F.col("ts").isNotNull())
        .groupBy("city", "pollutant")
        .agg(F.max_by(F.struct(*cols), F.struct("ts", "reading_id")).alias("r"))
        .select("r.*")
    )
    return with_band(latest, "aqi")


def aqi_histogram(f: DataFrame, max_bins: int = 30) -> DataFrame:
    """Counts of non-null AQI in equal-width, half-open bins starting at the least value.

    ``width = (hi - lo + max_bins) div max_bins``. The bounds come from a scalar
    subquery, so no row leaves the executors and no join is needed.
    """
    if max_bins < 1:
        raise ValueError("max_bins must be at least 1")
    valid = f.where(F.col("aqi").isNotNull())
    bounds = valid.agg(F.struct(F.min("aqi").alias("lo"), F.max("aqi").alias("hi")).alias("b")).scalar()
    lo = bounds.getField("lo").cast("long")
    hi = bounds.getField("hi").cast("long")
    width = F.floor((hi - lo + F.lit(max_bins)) / F.lit(max_bins))
    start = lo + F.floor((F.col("aqi").cast("long") - lo) / width) * width
    return (
        valid.groupBy(start.cast("int").alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("n_readings"))
        .select("bin_start", (F.col("bin_start") + width).cast("int").alias("bin_end"), "n_readings")
        .orderBy("bin_start")
    )


def category_share(f: DataFrame) -> DataFrame:
    """Count and percentage of each stored category; the divisor counts null categories too."""
    counts = f.groupBy("category").agg(F.count(F.lit(1)).alias("n_readings"))
    total = counts.agg(F.sum("n_readings")).scalar()
    return (
        counts.where(F.col("category").isNotNull())
        .select("category", "n_readings", (F.col("n_readings") / total * F.lit(100.0)).alias("pct"))
        .orderBy(F.desc("n_readings"), F.asc("category"))
    )


def hour_of_day_counts(f: DataFrame) -> DataFrame:
    """Row count per UTC hour of day; the same hour on different days merges."""
    return (
        f.where(F.col("ts").isNotNull())
        .groupBy(hour_of_day(F.col("ts")).alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("n_readings"))
        .orderBy("hour_of_day")
    )


def pollutant_profile(f: DataFrame) -> DataFrame:
    """Per non-null pollutant: mean AQI and band, all-row count, last seen; newest first."""
    prof = (
        f.where(F.col("pollutant").isNotNull())
        .groupBy("pollutant")
        .agg(
            F.avg("aqi").alias("avg_aqi"),
            F.count(F.lit(1)).alias("n_readings"),
            F.max("ts").alias("last_seen"),
        )
    )
    return with_band(prof, "avg_aqi").orderBy(F.desc("last_seen"), F.asc("pollutant"))


def filter_options(df: DataFrame, as_of, hours: int = 48) -> DataFrame:
    """Distinct non-null states and pollutants of the window, as (dimension, value) rows."""
    w = trailing_window(df, as_of, hours).select("state", "pollutant")
    return (
        w.unpivot([], ["state", "pollutant"], "dimension", "value")
        .where(F.col("value").isNotNull())
        .distinct()
        .orderBy("dimension", "value")
    )


def series_options(f: DataFrame) -> DataFrame:
    """Distinct non-null pollutants left after the filters, ascending."""
    return f.select("pollutant").where(F.col("pollutant").isNotNull()).distinct().orderBy("pollutant")


def window_status(w: DataFrame, state: str | None = None, pollutant: str | None = None) -> DataFrame:
    """Row counts before and after the filters, and ``no_data``, ``no_match`` or ``ok``."""
    counts = w.agg(
        F.count(F.lit(1)).alias("window_rows"),
        F.count_if(filter_predicate(state, pollutant)).alias("filtered_rows"),
    )
    status = (
        F.when(F.col("window_rows") == 0, F.lit("no_data"))
        .when(F.col("filtered_rows") == 0, F.lit("no_match"))
        .otherwise(F.lit("ok"))
    )
    return counts.withColumn("status", status)


def band_share_by_state(w: DataFrame) -> DataFrame:
    """Per state, the count and share of rows in each band computed from AQI."""
    counts = w.groupBy("state", band_label(F.col("aqi")).alias("band")).agg(
        F.count(F.lit(1)).alias("n_readings")
    )
    # The window runs over the aggregated (state, band) rows, never over raw readings.
    per_state = F.sum("n_readings").over(Window.partitionBy("state"))
    return counts.withColumn("pct", F.col("n_readings") / per_state * F.lit(100.0))


def category_band_crosstab(df: DataFrame) -> DataFrame:
    """How often each stored category goes with each band computed from AQI."""
    return (
        df.groupBy("category", band_label(F.col("aqi")).alias("band"))
        .agg(F.count(F.lit(1)).alias("n_readings"))
        .withColumn("agrees", F.coalesce(F.col("category") == F.col("band"), F.lit(False)))
    )


def hour_of_day_profile(df: DataFrame) -> DataFrame:
    """Mean AQI per UTC hour of day and pollutant over all rows with a timestamp."""
    return (
        df.where(F.col("ts").isNotNull())
        .groupBy(hour_of_day(F.col("ts")).alias("hour_of_day"), "pollutant")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.count("aqi").alias("n_valid"),
            F.avg("aqi").alias("avg_aqi"),
        )
    )


WINDOW_PRESETS = (1, 3, 6, 12, 24, 48)


def window_presets_summary(df: DataFrame, as_of, presets=WINDOW_PRESETS) -> DataFrame:
    """State summaries for several window lengths at one instant, in one scan.

    Each row is tagged with the shortest preset whose window holds it, aggregated
    per (state, tier), and the tiers are then rolled up: a preset's summary is the
    combination of every tier no longer than it. Only the small per-tier table is
    expanded, never the readings.
    """
    presets = sorted(set(int(h) for h in presets))
    widest = presets[-1]
    w = valid_readings(trailing_window(df, as_of, widest))
    tier = None
    for h in presets:
        cond = F.col("ts") > instant(hours_before(as_of, h))
        tier = F.when(cond, F.lit(h)) if tier is None else tier.when(cond, F.lit(h))
    per_tier = w.groupBy("state", tier.alias("tier")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("aqi").cast("long")).alias("s"),
        F.max("aqi").alias("mx"),
        F.min("aqi").alias("mn"),
    )
    expanded = per_tier.withColumn(
        "hours", F.explode(F.filter(F.array(*[F.lit(h) for h in presets]), lambda h: h >= F.col("tier")))
    )
    return expanded.groupBy("hours", "state").agg(
        F.sum("n").alias("n_readings"),
        (F.sum("s") / F.sum("n")).alias("avg_aqi"),
        F.max("mx").alias("max_aqi"),
        F.min("mn").alias("min_aqi"),
    )


def headline_by_filter(w: DataFrame) -> DataFrame:
    """Headline metrics for every (state filter, pollutant filter) choice, null meaning all.

    Rows are first reduced to one row per (state, pollutant, city); the cube then
    runs over that small table. A row with a null state or pollutant counts only
    under "all" for that dimension. The (all, all) row comes from a global
    aggregate, so it exists even for an empty window.
    """
    pre = w.groupBy("state", "pollutant", "city").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("aqi").alias("nv"),
        F.sum(F.col("aqi").cast("long")).alias("s"),
        F.max("aqi").alias("mx"),
    )
    metrics = [
        (F.sum("s") / F.sum("nv")).alias("avg_aqi"),
        F.max("mx").alias("max_aqi"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_readings"),
        F.count_distinct("city").alias("n_cities"),
        F.count_distinct("state").alias("n_states"),
    ]
    cubed = (
        pre.cube("state", "pollutant")
        .agg(*metrics, F.grouping("state").alias("gs"), F.grouping("pollutant").alias("gp"))
        .where(((F.col("gs") == 1) | F.col("state").isNotNull()) & ((F.col("gp") == 1) | F.col("pollutant").isNotNull()))
        .where(~((F.col("gs") == 1) & (F.col("gp") == 1)))
        .select(
            F.when(F.col("gs") == 0, F.col("state")).alias("state_filter"),
            F.when(F.col("gp") == 0, F.col("pollutant")).alias("pollutant_filter"),
            "avg_aqi", "max_aqi", "n_readings", "n_cities", "n_states",
        )
    )
    overall = pre.agg(*metrics).select(
        F.lit(None).cast("string").alias("state_filter"),
        F.lit(None).cast("string").alias("pollutant_filter"),
        "avg_aqi", "max_aqi", "n_readings", "n_cities", "n_states",
    )
    return cubed.unionByName(overall)


def headline_metrics_approx(f: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Headline metrics with HyperLogLog++ estimates of the distinct city and state counts.

    Mean, max and row count stay exact. The sketches merge across partitions, so
    no distinct set is ever shuffled; ``rsd`` 0.01 keeps estimates well within 5%.
    """
    agg = f.agg(
        F.avg("aqi").alias("avg_aqi"),
        F.max("aqi").alias("max_aqi"),
        F.count(F.lit(1)).alias("n_readings"),
        F.approx_count_distinct("city", rsd).alias("n_cities"),
        F.approx_count_distinct("state", rsd).alias("n_states"),
    )
    return with_band(agg, "avg_aqi")


QUANTILES = (0.5, 0.9, 0.99)


def aqi_quantiles_approx(w: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate AQI percentiles per pollutant (null a group), with the exact valid count.

    ``percentile_approx`` keeps a mergeable sketch per group (relative rank error
    1/accuracy), so a pollutant holding most rows is summarised without sorting it.
    """
    qs = [float(q) for q in quantiles]
    per = (
        w.where(F.col("aqi").isNotNull())
        .groupBy("pollutant")
        .agg(
            F.percentile_approx("aqi", F.array(*[F.lit(q) for q in qs]), accuracy).alias("vals"),
            F.count(F.lit(1)).alias("n_valid"),
        )
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("vals").alias("value"))
    return per.select("pollutant", F.explode(pairs).alias("p"), "n_valid").select(
        "pollutant", F.col("p.q").alias("q"), F.col("p.value").cast("int").alias("value"), "n_valid"
    )


def city_trend(df: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Per non-null city: mean AQI in the current window and in the window of equal length before it.

    The current window is the dashboard's (``ts > as_of - hours``, no upper bound);
    the previous one is ``(as_of - 2*hours, as_of - hours]``. One scan of the two
    windows with conditional aggregates; a city appears if it has rows in either. The
    missing-value code -999 counts as a row, not in a mean. Cities that got worse most come first.
    """
    cut = instant(hours_before(as_of, hours))
    earlier = instant(hours_before(as_of, 2 * hours))
    rows = df.where((F.col("ts") > earlier) & F.col("city").isNotNull())
    now = F.col("ts") > cut
    aqi = F.nullif("aqi", F.lit(-999))
    return (
        rows.groupBy("city")
        .agg(
            F.avg(F.when(now, aqi)).alias("avg_aqi_now"),
            F.count_if(now).alias("n_now"),
            F.avg(F.when(~now, aqi)).alias("avg_aqi_before"),
            F.count_if(~now).alias("n_before"),
        )
        .withColumn("change", F.col("avg_aqi_now") - F.col("avg_aqi_before"))
        .orderBy(F.desc_nulls_last("change"), "city")
    )
