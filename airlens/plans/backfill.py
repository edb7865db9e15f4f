"""Replay the dashboard over history: every panel at every whole UTC hour.

One Spark job per hour and panel would be thousands of small jobs. Instead the
hours are processed in chunks, and every panel is computed for all instants of
a chunk at once. A reading belongs to the instants h with ``ts`` in
``(h - hours, h]`` (so later rows never leak into an earlier instant); rather
than copying readings onto each instant, a few passes reduce the readings to small
partial aggregates per hour, which all panels share, and only those are spread and
combined. Nothing as large as the readings is cached or written. Each panel is
written partitioned by snapshot key (instant, window and filters), under a folder
of the run that wrote it. Once all panels of a chunk are written, its hours are
recorded as finished: a restarted backfill does the missing hours only, and an hour
written anew replaces the earlier one for every reader, without deleting files.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlens.functions.bands import band_emoji, with_band
from airlens.functions.time import (
    MICROS_PER_HOUR, epoch_micros, hour_ceiling, hour_of_day, hour_start, instant, to_utc_datetime,
    utc_date, utc_minute_label,
)
from airlens.operators.aggregates import READING_FIELDS, latest_non_null
from airlens.operators.window import filter_predicate
from airlens.plans.panels import PANEL_NAMES, snapshot_key
from airlens.storage import path_exists

KEY = "as_of"
RECENT_SALTS = 128
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
FINISHED = f"{KEY} timestamp, snapshot string, panel string, n_rows long, run string"


def hour_grid(spark: SparkSession, start, end) -> DataFrame:
    """Every whole UTC hour from ``start`` to ``end`` inclusive, as a one-column frame."""
    first = epoch_micros(start) // MICROS_PER_HOUR
    last = epoch_micros(end) // MICROS_PER_HOUR
    return spark.range(first, last + 1).select(F.timestamp_micros(F.col("id") * F.lit(MICROS_PER_HOUR)).alias(KEY))


def rows_for_span(readings: DataFrame, start, end, hours: int) -> DataFrame:
    """Rows that fall in some instant's window, tagged with the first instant that holds them.

    A row at ``ts`` belongs to the instants ceil_hour(ts) .. ceil_hour(ts) + hours - 1.
    """
    lo = to_utc_datetime(start) - timedelta(hours=hours)
    rows = readings.where((F.col("ts") > instant(lo)) & (F.col("ts") <= instant(end)))
    return rows.withColumn("bucket", hour_ceiling(F.col("ts")))


def spread(df: DataFrame, start, end, hours: int) -> DataFrame:
    """Copy each per-bucket row onto every instant in [start, end] whose window holds its bucket."""
    first = F.greatest(F.col("bucket"), instant(start))
    last = F.least(
        F.timestamp_micros(F.unix_micros(F.col("bucket")) + F.lit((hours - 1) * MICROS_PER_HOUR)),
        instant(end),
    )
    return df.withColumn(KEY, F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR")))).drop("bucket")


def _count():
    return F.count(F.lit(1))


def _top_per_key(df: DataFrame, k: int, *order, keys=(KEY,)) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") <= k).drop("_rank")


def _sums():
    return [
        _count().alias("n"), F.count("aqi").alias("nv"), F.sum(F.col("aqi").cast("long")).alias("s"), F.max("aqi").alias("mx"),
    ]


def _total_sums():
    return [F.sum("n").alias("n"), F.sum("nv").alias("nv"), F.sum("s").alias("s"), F.max("mx").alias("mx")]


def bucket_groups(rows: DataFrame) -> DataFrame:
    """Counts and AQI figures per bucket, clock hour, state, pollutant and category, for every panel made of sums."""
    return rows.groupBy("bucket", hour_start(F.col("ts")).alias("hour_start"), "state", "pollutant", "category").agg(
        *_sums(), F.min("aqi").alias("mn"), F.max("ts").alias("last_seen")
    )


def bucket_cities(fk: DataFrame) -> DataFrame:
    """Per bucket and city: counts, AQI sum and the latest non-null value of each field."""
    return fk.where(F.col("city").isNotNull()).groupBy("bucket", "city").agg(
        *_sums(), *[latest_non_null(c) for c in READING_FIELDS]
    )


def newest_per_bucket(fk: DataFrame, cities: DataFrame, k: int) -> DataFrame:
    """The newest ``k`` rows of each bucket.

    ``k`` cities each have a latest reading, so the k-th newest of those bounds the
    bucket's newest ``k`` rows from below, and only rows from there on are ranked. A
    bucket with fewer cities has no bound; salts keep one task from sorting all of it.
    """
    latest = cities.select("bucket", F.col("ts.ts").alias("from_ts"), F.col("ts.reading_id").alias("from_id"))
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("from_ts"), F.desc("from_id")))
    bounds = latest.withColumn("_rank", rank).where(F.col("_rank") == k).drop("_rank")
    reached = (
        F.col("from_ts").isNull()
        | (F.col("ts") > F.col("from_ts"))
        | ((F.col("ts") == F.col("from_ts")) & (F.col("from_id").isNull() | (F.col("reading_id") >= F.col("from_id"))))
    )
    # One bound for each hour of a chunk.
    found = fk.join(F.broadcast(bounds), "bucket", "left").where(reached).drop("from_ts", "from_id")
    newest = (F.desc("ts"), F.desc("reading_id"))
    salted = found.withColumn("_salt", F.pmod(F.xxhash64("reading_id"), F.lit(RECENT_SALTS)))
    per_salt = _top_per_key(salted, k, *newest, keys=("bucket", "_salt")).drop("_salt")
    return _top_per_key(per_salt, k, *newest, keys=("bucket",))


def keyed_panels(
    rows: DataFrame, groups: DataFrame, cities: DataFrame, grid: DataFrame, start, end, hours: int,
    state=None, pollutant=None, series_pollutant=None,
) -> dict[str, DataFrame]:
    """All fourteen panels for every instant of ``grid``, each with an ``as_of`` column.

    Every panel starts from partial aggregates per bucket (the hour a row first
    enters a window): ``groups`` of all rows, ``cities`` of the filtered rows, counts
    per AQI value, and each bucket's newest 20 rows. Only those small rows are spread
    over the instants that hold the bucket and combined, so the readings themselves
    are never copied per instant.
    """
    kept = filter_predicate(state, pollutant)
    fk = rows.where(kept)
    fg = groups.where(kept)
    tz = rows.sparkSession.conf.get("spark.sql.session.timeZone")

    def over_span(df):
        return spread(df, start, end, hours)

    p: dict[str, DataFrame] = {}

    head = over_span(fg.groupBy("bucket").agg(*_total_sums())).groupBy(KEY).agg(
        (F.sum("s") / F.sum("nv")).alias("avg_aqi"), F.max("mx").alias("max_aqi"), F.sum("n").alias("n_readings")
    )

    def distinct_count(df, c):
        pairs = df.where(F.col(c).isNotNull()).select("bucket", c).distinct()
        return over_span(pairs).groupBy(KEY).agg(F.count_distinct(c).alias(f"n_{c}"))

    head = (
        grid.join(head, KEY, "left")
        .join(distinct_count(cities, "city"), KEY, "left")
        .join(distinct_count(fg, "state"), KEY, "left")
        .select(
            KEY, "avg_aqi", "max_aqi",
            F.coalesce("n_readings", F.lit(0)).cast("long").alias("n_readings"),
            F.coalesce("n_city", F.lit(0)).alias("n_cities"),
            F.coalesce("n_state", F.lit(0)).alias("n_states"),
        )
    )
    p["headline_metrics"] = with_band(head, "avg_aqi")

    snap = over_span(cities.select("bucket", "city", *READING_FIELDS)).groupBy(KEY, "city").agg(
        *[F.max(c).alias(c) for c in READING_FIELDS]
    )
    p["city_snapshot"] = with_band(snap.select(KEY, "city", *[F.col(f"{c}.value").alias(c) for c in READING_FIELDS]), "aqi")

    values = over_span(fk.where(F.col("aqi").isNotNull()).groupBy("bucket", "aqi").agg(_count().alias("n")))
    values = values.groupBy(KEY, "aqi").agg(F.sum("n").alias("n"))
    bounds = values.groupBy(KEY).agg(F.min("aqi").cast("long").alias("lo"), F.max("aqi").cast("long").alias("hi"))
    width = F.floor((F.col("hi") - F.col("lo") + F.lit(30)) / F.lit(30))
    bin_start = (F.col("lo") + F.floor((F.col("aqi") - F.col("lo")) / F.col("width")) * F.col("width")).cast("int")
    p["aqi_histogram"] = (
        values.join(bounds, KEY)
        .withColumn("width", width)
        .groupBy(KEY, bin_start.alias("bin_start"), "width")
        .agg(F.sum("n").alias("n_readings"))
        .select(KEY, "bin_start", (F.col("bin_start") + F.col("width")).cast("int").alias("bin_end"), "n_readings")
    )

    cats = over_span(fg.groupBy("bucket", "category").agg(F.sum("n").alias("n"))).groupBy(KEY, "category").agg(
        F.sum("n").alias("n_readings")
    )
    total = F.sum("n_readings").over(Window.partitionBy(KEY))
    p["category_share"] = cats.withColumn("pct", F.col("n_readings") / total * F.lit(100.0)).where(
        F.col("category").isNotNull()
    )

    hod = fg.groupBy("bucket", hour_of_day(F.col("hour_start")).alias("hour_of_day")).agg(F.sum("n").alias("n"))
    p["hour_of_day_counts"] = over_span(hod).groupBy(KEY, "hour_of_day").agg(F.sum("n").alias("n_readings"))

    prof = fg.where(F.col("pollutant").isNotNull()).groupBy("bucket", "pollutant").agg(
        *_total_sums(), F.max("last_seen").alias("last_seen")
    )
    prof = over_span(prof).groupBy(KEY, "pollutant").agg(
        (F.sum("s") / F.sum("nv")).alias("avg_aqi"), F.sum("n").alias("n_readings"), F.max("last_seen").alias("last_seen")
    )
    p["pollutant_profile"] = with_band(prof, "avg_aqi")
    p["series_options"] = (
        over_span(fg.where(F.col("pollutant").isNotNull()).select("bucket", "pollutant").distinct())
        .select(KEY, "pollutant").distinct()
    )

    means = over_span(cities.select("bucket", "city", "nv", "s")).groupBy(KEY, "city").agg(
        (F.sum("s") / F.sum("nv")).alias("avg_aqi")
    )
    p["top_cities"] = _top_per_key(means, 10, F.desc_nulls_last("avg_aqi"), F.asc("city")).select(
        KEY, "city", "avg_aqi", band_emoji(F.col("avg_aqi")).alias("band_emoji")
    )

    # The newest 20 of the candidates of every bucket an instant holds.
    cols = ["reading_id", "ts", "city", "state", "pollutant", "aqi", "category"]
    p["recent_readings"] = _top_per_key(
        over_span(newest_per_bucket(fk, cities, 20).select("bucket", *cols)), 20, F.desc("ts"), F.desc("reading_id")
    ).select(
        KEY, "reading_id", utc_minute_label(F.col("ts"), tz).alias("ts_label"),
        "city", "state", "pollutant", "aqi", "category", band_emoji(F.col("aqi")).alias("band_emoji"),
    )

    valid = groups.where(F.col("nv") > 0)
    states = over_span(valid.groupBy("bucket", "state").agg(*_total_sums(), F.min("mn").alias("mn"))).groupBy(KEY, "state").agg(
        F.sum("nv").alias("n_readings"), (F.sum("s") / F.sum("nv")).alias("avg_aqi"),
        F.max("mx").alias("max_aqi"), F.min("mn").alias("min_aqi"),
    )
    p["state_summary"] = states
    p["top_states"] = _top_per_key(states, 10, F.desc("avg_aqi"), F.asc_nulls_last("state"))
    p["pollutant_summary"] = over_span(valid.groupBy("bucket", "pollutant").agg(*_total_sums())).groupBy(KEY, "pollutant").agg(
        F.sum("nv").alias("n_readings"), (F.sum("s") / F.sum("nv")).alias("avg_aqi"), F.max("mx").alias("max_aqi")
    )

    series = groups if series_pollutant is None else groups.where(F.col("pollutant") == F.lit(series_pollutant))
    hourly = series.groupBy("bucket", "hour_start", "pollutant").agg(*_total_sums())
    p["hourly_series"] = over_span(hourly).groupBy(KEY, "hour_start", "pollutant").agg(
        (F.sum("s") / F.sum("nv")).alias("avg_aqi"), F.sum("n").alias("n_readings")
    )

    counts = groups.groupBy("bucket").agg(F.sum("n").alias("w"), F.sum(F.when(kept, F.col("n")).otherwise(0)).alias("f"))
    status = over_span(counts).groupBy(KEY).agg(F.sum("w").alias("window_rows"), F.sum("f").alias("filtered_rows"))
    status = grid.join(status, KEY, "left").select(
        KEY,
        F.coalesce("window_rows", F.lit(0)).cast("long").alias("window_rows"),
        F.coalesce("filtered_rows", F.lit(0)).cast("long").alias("filtered_rows"),
    )
    p["window_status"] = status.withColumn(
        "status",
        F.when(F.col("window_rows") == 0, F.lit("no_data"))
        .when(F.col("filtered_rows") == 0, F.lit("no_match"))
        .otherwise(F.lit("ok")),
    )
    return p


def _chunks(hours: list[int], longest: int) -> list[tuple[int, int]]:
    """First and last of every run of consecutive hours, cut where a run exceeds ``longest``."""
    chunks: list[tuple[int, int]] = []
    for hour in hours:
        if chunks and hour == chunks[-1][1] + 1 and hour - chunks[-1][0] < longest:
            chunks[-1] = (chunks[-1][0], hour)
        else:
            chunks.append((hour, hour))
    return chunks


def finished_hours(spark: SparkSession, root: str) -> DataFrame:
    """(as_of, snapshot, panel, n_rows, run) of every finished hour, each from the run that wrote it last."""
    done = spark.createDataFrame([], FINISHED)
    if path_exists(spark, f"{root}/_finished"):
        done = spark.read.schema(FINISHED).parquet(f"{root}/_finished")
    return done.groupBy(KEY, "snapshot", "panel").agg(F.max_by("n_rows", "run").alias("n_rows"), F.max("run").alias("run"))


def read_panel(spark: SparkSession, root: str, panel: str) -> DataFrame:
    """One panel at all finished hours and settings; rows that a later run replaced are left out."""
    current = finished_hours(spark, root).where(F.col("panel") == panel).select("run", "snapshot")
    return spark.read.parquet(f"{root}/{panel}").join(current, ["run", "snapshot"], "leftsemi").drop("run")


def panel_backfill(
    readings: DataFrame,
    root: str,
    start,
    end,
    hours: int = 24,
    state: str | None = None,
    pollutant: str | None = None,
    series_pollutant: str | None = None,
    chunk_hours: int = 168,
    parallelism: int = 8,
    rewrite: bool = False,
) -> DataFrame:
    """Write every panel for every hour in [start, end]; return (as_of, panel, n_rows) as written.

    Hours that an earlier run finished with the same window and filters are left as they
    are, unless ``rewrite`` asks for them anew, for instance after late readings.
    """
    spark = readings.sparkSession
    settings = (hours, state, pollutant, series_pollutant)
    keys = {
        hour: snapshot_key(EPOCH + timedelta(hours=hour), *settings)
        for hour in range(epoch_micros(start) // MICROS_PER_HOUR, epoch_micros(end) // MICROS_PER_HOUR + 1)
    }
    own = F.col("snapshot").endswith(_settings_part(settings)) & F.col(KEY).between(instant(start), instant(end))
    done = set() if rewrite else {r.snapshot for r in finished_hours(spark, root).where(own).select("snapshot").distinct().collect()}
    for first, last in _chunks([hour for hour, key in keys.items() if key not in done], chunk_hours):
        _write_chunk(readings, root, EPOCH + timedelta(hours=first), EPOCH + timedelta(hours=last), settings, parallelism)
    return finished_hours(spark, root).where(own).select(KEY, "panel", "n_rows")


def _settings_part(settings: tuple) -> str:
    """What the snapshot keys of all whole hours have in common: everything behind the hour."""
    return snapshot_key(EPOCH, *settings)[len("19700101T00"):]


def _write_chunk(readings: DataFrame, root: str, start, end, settings: tuple, parallelism: int) -> None:
    """Write the panels of consecutive hours into folders of their own, then record the hours as finished."""
    spark = readings.sparkSession
    run = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    day = F.replace(utc_date(F.col(KEY)).cast("string"), F.lit("-"), F.lit(""))
    hour = F.lpad(hour_of_day(F.col(KEY)).cast("string"), 2, "0")
    snapshot = F.concat(day, F.lit("T"), hour, F.lit(_settings_part(settings)))
    grid = hour_grid(spark, start, end)
    rows = rows_for_span(readings, start, end, settings[0])
    shared = [
        df.persist(StorageLevel.MEMORY_AND_DISK)
        for df in (bucket_groups(rows), bucket_cities(rows.where(filter_predicate(*settings[1:3]))))
    ]

    def write(item):
        name, df = item
        # Adaptive execution groups each snapshot's rows into few, reasonably sized files.
        (df.withColumn("snapshot", snapshot)
           .hint("rebalance", "snapshot")
           .write.partitionBy("snapshot")
           .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
           .parquet(f"{root}/{name}/run={run}"))

    def write_empty(row):
        empty = spark.createDataFrame([], panels[row.panel].schema)
        empty.write.parquet(f"{root}/{row.panel}/run={run}/snapshot={row.snapshot}")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        try:
            list(pool.map(DataFrame.count, shared))  # computed once, before the panels ask for them all at once
            panels = keyed_panels(rows, *shared, grid, start, end, *settings)
            list(pool.map(write, panels.items()))
        finally:
            for df in shared:
                df.unpersist()
        counts = None
        for name in PANEL_NAMES:
            written = spark.read.schema(f"{KEY} timestamp").parquet(f"{root}/{name}/run={run}").groupBy(KEY).agg(_count().alias("n"))
            one = grid.join(written, KEY, "left").select(
                KEY, snapshot.alias("snapshot"), F.lit(name).alias("panel"), F.coalesce("n", F.lit(0)).cast("long").alias("n_rows"))
            counts = one if counts is None else counts.unionByName(one)
        counted = counts.collect()  # fourteen small rows an hour
        list(pool.map(write_empty, [row for row in counted if row.n_rows == 0]))
    spark.createDataFrame(counted, counts.schema).coalesce(1).write.parquet(f"{root}/_finished/run={run}")
