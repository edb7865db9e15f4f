"""Every dashboard panel for one instant and filter setting, and writing them as tables.

The window is read once and persisted; the fourteen panels are computed from it
(the state, pollutant and hourly panels ignore the state and pollutant filters,
as the dashboard does). Writing replaces the snapshot's own folder, so writing a
snapshot again leaves no old rows behind, and an empty panel is written as an
empty table with its schema.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.functions.time import to_utc_datetime
from airlens.operators import aggregates, rankings
from airlens.operators.window import filter_readings, trailing_window

# Panels computed from the filtered window.
FILTERED_PANELS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "headline_metrics": aggregates.headline_metrics,
    "city_snapshot": aggregates.city_snapshot,
    "aqi_histogram": aggregates.aqi_histogram,
    "category_share": aggregates.category_share,
    "hour_of_day_counts": aggregates.hour_of_day_counts,
    "pollutant_profile": aggregates.pollutant_profile,
    "series_options": aggregates.series_options,
    "top_cities": rankings.top_cities,
    "recent_readings": rankings.recent_readings,
}
# Panels computed from the unfiltered window.
WINDOW_PANELS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "state_summary": aggregates.state_summary,
    "pollutant_summary": aggregates.pollutant_summary,
    "top_states": rankings.top_states,
}
PANEL_NAMES = list(FILTERED_PANELS) + list(WINDOW_PANELS) + ["hourly_series", "window_status"]


def build_panels(
    w: DataFrame,
    state: str | None = None,
    pollutant: str | None = None,
    series_pollutant: str | None = None,
) -> dict[str, DataFrame]:
    """All fourteen panels from one window of readings, as lazy DataFrames."""
    f = filter_readings(w, state, pollutant)
    panels = {name: fn(f) for name, fn in FILTERED_PANELS.items()}
    panels.update({name: fn(w) for name, fn in WINDOW_PANELS.items()})
    panels["hourly_series"] = aggregates.hourly_series(w, series_pollutant)
    panels["window_status"] = aggregates.window_status(w, state, pollutant)
    return panels


def snapshot_key(as_of, hours: int, state=None, pollutant=None, series_pollutant=None) -> str:
    """A folder-safe key naming one instant and filter setting."""
    instant = to_utc_datetime(as_of).strftime("%Y%m%dT%H%M%S%fZ")
    settings = json.dumps([hours, state, pollutant, series_pollutant], ensure_ascii=False)
    digest = hashlib.sha1(settings.encode("utf-8")).hexdigest()[:12]
    return f"{instant}_h{hours}_{digest}"


def panel_path(root: str, panel: str, key: str) -> str:
    """The folder of one panel of one snapshot."""
    return f"{root}/{panel}/snapshot={key}"


def write_panels(panels: dict[str, DataFrame], root: str, key: str, parallelism: int = 8) -> None:
    """Write each panel as its own table under the snapshot key, replacing any earlier copy.

    The panels are independent Spark jobs over the same persisted window, so they
    are submitted from a few threads at once and share the cluster's cores.
    """

    def write(item):
        name, df = item
        df.write.mode("overwrite").parquet(panel_path(root, name, key))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(write, panels.items()))


def written_counts(spark: SparkSession, root: str, key: str, names=PANEL_NAMES) -> DataFrame:
    """(panel, n_rows) read back from the written snapshot; Parquet counts come from footers."""
    parts = [
        spark.read.parquet(panel_path(root, name, key))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(name).alias("panel"), "n_rows")
        for name in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def all_written_counts(spark: SparkSession, root: str, names=PANEL_NAMES) -> DataFrame:
    """(snapshot, panel, n_rows) of all snapshots under ``root``, one scan a panel; panels without rows are absent."""
    parts = [
        spark.read.parquet(f"{root}/{name}").groupBy("snapshot").agg(F.count(F.lit(1)).alias("n_rows"))
        .select("snapshot", F.lit(name).alias("panel"), "n_rows")
        for name in names
    ]
    return reduce(DataFrame.unionByName, parts)


def snapshot_panels(
    readings: DataFrame,
    root: str,
    as_of,
    hours: int = 24,
    state: str | None = None,
    pollutant: str | None = None,
    series_pollutant: str | None = None,
) -> DataFrame:
    """Compute and write every panel for one instant; return (panel, n_rows) as written."""
    w = trailing_window(readings, as_of, hours).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        key = snapshot_key(as_of, hours, state, pollutant, series_pollutant)
        write_panels(build_panels(w, state, pollutant, series_pollutant), root, key)
    finally:
        w.unpersist()
    return written_counts(readings.sparkSession, root, key)
