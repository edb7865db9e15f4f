"""Every version of readings that were later corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlens.operators.merge import LATEST_OF_RECEIPT
from airlens.operators.quality import CONTENT_COLUMNS
from airlens.schema import READING_COLUMNS


def reading_versions(readings: DataFrame, parsed_feed: DataFrame) -> DataFrame:
    """One row per version of each reading, with the time from and to which it held.

    A reading's states are its stored row and then its landing rows in order of receipt. A
    state that differs from the one before in any column opens a version; a return to older
    content does too. Of landing rows of one reading received at the same time, the one that the
    merge would pick counts, so the last version is what the merged table holds.
    ``parsed_feed`` must carry the raw time and AQI text (``parse_feed(..., keep_raw=True)``).

    Most readings have a single state, so a reading's rows are few and its window small.
    """
    landed = (
        parsed_feed.where(F.col("reading_id").isNotNull())
        .groupBy("reading_id", "received_at")
        .agg(F.max_by(F.struct(*CONTENT_COLUMNS), F.struct(*LATEST_OF_RECEIPT)).alias("content"))
    )
    stored = readings.select("reading_id", F.lit(None).cast("timestamp").alias("received_at"), F.struct(*CONTENT_COLUMNS).alias("content"))
    in_order = Window.partitionBy("reading_id").orderBy(F.asc_nulls_first("received_at"))
    opened = (
        stored.unionByName(landed)
        .withColumns({"before": F.lag("content").over(in_order), "state": F.row_number().over(in_order)})
        .where((F.col("state") == 1) | ~F.col("content").eqNullSafe(F.col("before")))
    )
    return opened.select(
        "reading_id",
        F.row_number().over(in_order).alias("version"),
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(in_order).alias("valid_to"),
        *[F.col(f"content.{c}").alias(c) for c in READING_COLUMNS if c != "reading_id"],
    )
