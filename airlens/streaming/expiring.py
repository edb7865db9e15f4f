"""The latest conditions of each city from a stream, forgetting cities that fall silent.

State is kept for each city and has an event-time timer: once the newest reading of all is
``hours`` ahead of a city's own newest one, the city's state is deleted. A city that
comes back starts anew. Readings that no city shows, for want of a name or because of a
filter, still move the clock: their newest time is kept under the null city.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from airlens.functions.bands import with_band
from airlens.operators.window import filter_predicate
from airlens.schema import READING_COLUMNS, READINGS_SCHEMA
from airlens.streaming.changelog import current_state, run_update_query

#: The widest window that the dashboard offers.
WIDEST_WINDOW = 48
VALUES = ["state", "lat", "lon", "pollutant", "aqi", "category"]
TYPES = {f.name: f.dataType.simpleString() for f in READINGS_SCHEMA.fields}
ROW = ", ".join(["city string", "at bigint", "reading_id bigint", *(f"{c} {TYPES[c]}" for c in VALUES)])
#: For every value, the time and id of the reading that it comes from.
LATEST = ", ".join(["at bigint", "reading_id bigint", *(f"{c} {TYPES[c]}, {c}_at bigint, {c}_id bigint" for c in VALUES)])


def rows_that_matter(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of each batch, the rows that hold a city's newest value of some column: at most seven a city.

    This runs before the shuffle, so a city with a large share of the readings sends
    a few rows from each task.
    """
    for frame in frames:
        frame = frame.sort_values(["at", "reading_id"], ignore_index=True)
        newest = [frame[held].drop_duplicates("city", keep="last").index
                  for held in (frame["at"].notna(), *(frame[c].notna() for c in VALUES))]
        yield frame.loc[sorted(set().union(*newest))]


def _plain(value: Any) -> Any:
    """A value that the state store can keep: null for NaN, Python numbers for numpy's."""
    return None if pd.isna(value) else getattr(value, "item", lambda: value)()


def update_city(key: tuple[str | None], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Merges new rows into a city's newest values and returns them; a row of nulls says that the city is forgotten."""
    names = [field.split()[0] for field in LATEST.split(", ")]
    # The watermark lies ``hours`` behind the newest reading of earlier batches.
    too_old = state.getCurrentWatermarkMs() * 1000
    latest = dict(zip(names, state.get, strict=True)) if state.exists else dict.fromkeys(names)
    if state.exists and latest["at"] <= too_old:
        latest = dict.fromkeys(names)
    for row in (row for frame in frames for row in frame.to_dict("records")):
        if row["at"] <= too_old:
            continue
        order = (row["at"], row["reading_id"])
        if latest["at"] is None or order > (latest["at"], latest["reading_id"]):
            latest |= {"at": int(row["at"]), "reading_id": int(row["reading_id"])}
        for c in VALUES:
            value = _plain(row[c])
            if value is not None and (latest[f"{c}_at"] is None or order > (latest[f"{c}_at"], latest[f"{c}_id"])):
                latest |= {c: int(value) if c == "aqi" else value, f"{c}_at": int(row["at"]), f"{c}_id": int(row["reading_id"])}
    if latest["at"] is not None:
        state.update(tuple(latest.values()))
        state.setTimeoutTimestamp(latest["at"] // 1000 + 1)
    elif state.exists:
        state.remove()
    else:
        return
    yield pd.DataFrame([[key[0], *latest.values()]], columns=["city", *names])


def stream_latest_values(stream: DataFrame, state: str | None = None, pollutant: str | None = None, hours: int = WIDEST_WINDOW) -> DataFrame:
    """Each changed city's newest non-null values, with the time and id of each, in update mode.

    Rows that fail the filters or have no city only move the clock. Rows more than ``hours``
    older than the newest one are dropped: no window that ends at the newest reading holds them.
    """
    shown = F.col("city").isNotNull() & filter_predicate(state, pollutant)

    def of_shown(c: str) -> Column:
        return F.when(shown, F.col(c)).alias(c)

    rows = stream.where(F.col("ts").isNotNull() & F.col("reading_id").isNotNull()).select(
        of_shown("city"), F.unix_micros("ts").alias("at"), "reading_id", *map(of_shown, VALUES))
    return (
        rows.mapInPandas(rows_that_matter, ROW)
        .withColumn("ts", F.timestamp_micros("at"))
        .withWatermark("ts", f"{hours} hours")
        .groupBy("city")
        .applyInPandasWithState(update_city, f"city string, {LATEST}", LATEST, "update", GroupStateTimeout.EventTimeTimeout)
    )


def run_expiring_snapshot(stream: DataFrame, out: str, state: str | None = None, pollutant: str | None = None,
                          hours: int = WIDEST_WINDOW, trigger: dict | None = None, compact_every: int = 50):
    """Start the stream; its checkpoint and changes stay under ``out``, where a later run continues."""
    return run_update_query(stream_latest_values(stream, state, pollutant, hours), f"{out}/changes", f"{out}/checkpoint",
                            trigger, keys=["city"], compact_every=compact_every)


def expiring_snapshot_result(spark: SparkSession, out: str, hours: int = WIDEST_WINDOW) -> DataFrame:
    """The map panel for the ``hours`` before the newest reading that the stream has seen."""
    held = current_state(spark, f"{out}/changes", ["city"])
    cutoff = held.agg(F.max("at")).scalar() - F.lit(hours * 3_600_000_000)
    values = {c: F.when(F.col(f"{c}_at") > cutoff, F.col(c)).alias(c) for c in VALUES}
    values |= {"reading_id": F.col("reading_id"), "ts": F.timestamp_micros("at").alias("ts"), "city": F.col("city")}
    recent = held.where(F.col("city").isNotNull() & (F.col("at") > cutoff))
    return with_band(recent.select("city", *[values[c] for c in READING_COLUMNS if c != "city"]), "aqi")
