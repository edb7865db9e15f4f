"""Upsert parsed landing rows into the readings table by reading id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.schema import READING_COLUMNS

#: Which of the landing rows received together counts: the one with the greatest values here. The parsed values only make ties repeatable.
LATEST_OF_RECEIPT = ["source_file", "raw_fecha", "raw_aqi", *READING_COLUMNS]


def merge_feed_into_readings(readings: DataFrame, parsed_feed: DataFrame) -> DataFrame:
    """The readings table after the upsert: one row per reading id.

    For each id the winning landing row (latest receipt, then greatest file name,
    then greatest time text, then greatest AQI text) replaces the stored row in
    full; ids without landing rows keep their stored row; stored rows with a null
    id stay as they are. ``parsed_feed`` must carry the raw time and AQI text
    (``parse_feed(..., keep_raw=True)``).

    Only the landing rows are aggregated. Stored rows just drop out if their id has a
    winner, so a small delivery leaves the stored table where it lies. Stored ids are
    unique. Merging the same landing rows again gives the same table.
    """
    rank = F.struct("received_at", *LATEST_OF_RECEIPT)
    winners = (
        parsed_feed.where(F.col("reading_id").isNotNull())
        .groupBy("reading_id")
        .agg(F.max(rank).alias("row"))
        .select(*[f"row.{c}" for c in READING_COLUMNS])
    )
    kept = readings.select(*READING_COLUMNS).join(winners.select("reading_id"), "reading_id", "left_anti")
    return kept.unionByName(winners)
