"""Recompute and write every panel on each timed tick, so the window slides with no new data.

A tick source drives the job: each micro-batch carries the tick's timestamp, and
that timestamp is the snapshot's instant. The snapshot is written under a key
derived from the instant, so a batch replayed after a failure overwrites its own
output instead of adding a copy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.functions.time import epoch_micros
from airlens.plans.panels import PANEL_NAMES, all_written_counts, snapshot_key, snapshot_panels


def tick_stream(spark: SparkSession, interval_s: int = 15, start=None) -> DataFrame:
    """One row per tick. With ``start``, ticks are ``start + k * interval_s`` (replayable);
    without it, ticks follow the wall clock."""
    if start is None:
        return spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    return (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .option("startTimestamp", epoch_micros(start) // 1000)
        .option("advanceMillisPerBatch", int(interval_s) * 1000)
        .load()
    )


def refresh_panels(
    spark: SparkSession,
    load_readings: Callable[[], DataFrame],
    root: str,
    checkpoint: str,
    interval_s: int = 15,
    start=None,
    hours: int = 24,
    state: str | None = None,
    pollutant: str | None = None,
    series_pollutant: str | None = None,
    trigger: dict | None = None,
):
    """Start the refresh loop; each tick reloads the readings and writes a full snapshot."""

    def on_tick(batch: DataFrame, batch_id: int) -> None:
        latest = batch.agg(F.max("timestamp").alias("t")).first()
        if latest is None or latest.t is None:
            return
        as_of = latest.t
        snapshot_panels(load_readings(), root, as_of, hours, state, pollutant, series_pollutant)
        key = snapshot_key(as_of, hours, state, pollutant, series_pollutant)
        spark.createDataFrame([(batch_id, key)], "batch_id long, snapshot string").select(
            "snapshot", F.lit(as_of).cast("timestamp").alias("as_of")
        ).write.mode("overwrite").parquet(f"{root}/_ticks/batch_id={batch_id}")

    return (
        tick_stream(spark, interval_s, start)
        .writeStream.foreachBatch(on_tick)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": f"{int(interval_s)} seconds"}))
        .start()
    )


def refresh_results(spark: SparkSession, root: str) -> DataFrame:
    """(as_of, panel, n_rows) for every snapshot the loop has written."""
    ticks = spark.read.parquet(f"{root}/_ticks").select("snapshot", "as_of").distinct()
    every = ticks.select("*", F.explode(F.array(*map(F.lit, PANEL_NAMES))).alias("panel"))
    return every.join(all_written_counts(spark, root), ["snapshot", "panel"], "left").select(
        "as_of", "panel", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))
