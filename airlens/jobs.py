"""Ready-to-run jobs: each takes a SparkSession and the folder that holds the tables.

A tables folder holds ``mediciones.parquet`` (typed readings),
``mediciones_feed.parquet`` (raw landing rows) and ``panel_requests.parquet``
(the dashboard's request log). Every job reads whole tables and returns a lazy
DataFrame; jobs that write (ingestion, merges, snapshots, streams) write under
the session's ``spark.checkpoint.dir`` and return what they wrote, read back.

Defaults describe the dashboard's usual view: the instant 2026-07-01 00:00 UTC,
a 24-hour window and no state or pollutant filter. Jobs over the window take
another ``as_of`` and ``hours`` (``**span``), those over the filtered window also
``state`` and ``pollutant`` (``**view``).

Jobs over cleaned readings clean the whole table first, unless ``cleaned`` names a table
that ``clean_readings`` returned and that was stored.

Streams, the backfill and the model's training take a ``folder`` that lasts. Called
again with the same one, streams and the backfill continue where they stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens import storage
from airlens.functions.time import hours_before
from airlens.functions import bands
from airlens.plans import backfill, panels
from airlens.plans import requests as requests_plan
from airlens.streaming import expiring, refresh
from airlens.streaming import jobs as stream_jobs
from airlens.streaming import sources as stream_sources
from airlens.operators import (
    aggregates, cleaning, daily_report, forecast, geography, history, merge, model, quality, rankings, stations, versions, window,
)
from airlens.sources import feed as feed_source
from airlens.sources import readings as readings_source

DEFAULT_AS_OF = "2026-07-01T00:00:00+00:00"
DEFAULT_HOURS = 24


def readings_table(spark: SparkSession, tables_dir: str, since=None) -> DataFrame:
    """The readings table; with ``since``, only rows after that instant are read."""
    return readings_source.read_readings(spark, f"{tables_dir}/mediciones.parquet", since=since)


def _window(spark, tables_dir, as_of=DEFAULT_AS_OF, hours=DEFAULT_HOURS):
    since = hours_before(as_of, hours)
    return window.trailing_window(readings_table(spark, tables_dir, since=since), as_of, hours)


def _filtered(spark, tables_dir, state=None, pollutant=None, **span):
    return window.filter_readings(_window(spark, tables_dir, **span), state=state, pollutant=pollutant)


# --- scans and row filters -------------------------------------------------

def read_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored reading under its English name, NaN coordinates as null."""
    return readings_table(spark, tables_dir)


def trailing_window(spark: SparkSession, tables_dir: str, **span) -> DataFrame:
    """Readings of the last 24 hours before the default instant (no upper bound)."""
    return _window(spark, tables_dir, **span)


def filter_readings(spark: SparkSession, tables_dir: str, **view) -> DataFrame:
    """The window after the (unset) state and pollutant filters."""
    return _filtered(spark, tables_dir, **view)


def valid_readings(spark: SparkSession, tables_dir: str, **span) -> DataFrame:
    """Window rows that carry an AQI."""
    return window.valid_readings(_window(spark, tables_dir, **span))


def latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The window's rows, newest first."""
    since = hours_before(DEFAULT_AS_OF, DEFAULT_HOURS)
    return window.latest_readings(readings_table(spark, tables_dir, since=since), DEFAULT_AS_OF, DEFAULT_HOURS)


def classify_aqi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with the band of its AQI."""
    return bands.classify_aqi(readings_table(spark, tables_dir))


def future_dated_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings dated after the default instant."""
    return window.future_dated_readings(readings_table(spark, tables_dir, since=DEFAULT_AS_OF), DEFAULT_AS_OF)


# --- dashboard panels ------------------------------------------------------

def headline_metrics(spark: SparkSession, tables_dir: str, **view) -> DataFrame:
    """One row: mean and max AQI with the mean's band, readings, distinct cities and states."""
    return aggregates.headline_metrics(_filtered(spark, tables_dir, **view))


def state_summary(spark: SparkSession, tables_dir: str, **span) -> DataFrame:
    """Per state over the window: count, mean, max and min of valid AQI, worst mean first."""
    return aggregates.state_summary(_window(spark, tables_dir, **span))


def pollutant_summary(spark: SparkSession, tables_dir: str, **span) -> DataFrame:
    """Per pollutant over the window: count, mean and max of valid AQI, in name order."""
    return aggregates.pollutant_summary(_window(spark, tables_dir, **span))


def hourly_series(spark: SparkSession, tables_dir: str, **span) -> DataFrame:
    """Per UTC clock hour and pollutant: mean AQI and readings, the trend chart's data."""
    return aggregates.hourly_series(_window(spark, tables_dir, **span))


def threshold_levels(spark: SparkSession, tables_dir: str, **span) -> DataFrame:
    """The hourly series tagged with the highest guide level (50, 100, 150) each mean exceeds."""
    return bands.threshold_levels(aggregates.hourly_series(_window(spark, tables_dir, **span)))


def city_snapshot(spark: SparkSession, tables_dir: str, **view) -> DataFrame:
    """Per city, the newest non-null value of every column, with the band of that AQI: the map."""
    return aggregates.city_snapshot(_filtered(spark, tables_dir, **view))


def latest_per_city_pollutant(spark: SparkSession, tables_dir: str, **view) -> DataFrame:
    """Per city and pollutant, the newest reading taken whole, with its band."""
    return aggregates.latest_per_city_pollutant(_filtered(spark, tables_dir, **view))


def aqi_histogram(spark: SparkSession, tables_dir: str, **view) -> DataFrame:
    """Counts of valid AQI in 30 equal-width bins from the least value."""
    return aggregates.aqi_histogram(_filtered(spark, tables_dir, **view))


def category_share(spark: SparkSession, tables_dir: str, **view) -> DataFrame:
    """Count and share of each stored category, largest first."""
    return aggregates.category_share(_filtered(spark, tables_dir, **view))


def hour_of_day_counts(spark: SparkSession, tables_dir: str, **view) -> DataFrame:
    """Readings per UTC hour of day, days merged."""
    return aggregates.hour_of_day_counts(_filtered(spark, tables_dir, **view))


def pollutant_profile(spark: SparkSession, tables_dir: str, **view) -> DataFrame:
    """Per pollutant: mean AQI with band, readings and last seen, newest first."""
    return aggregates.pollutant_profile(_filtered(spark, tables_dir, **view))


def filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct states and pollutants of the last 48 hours: the filter choices."""
    since = hours_before(DEFAULT_AS_OF, 48)
    return aggregates.filter_options(readings_table(spark, tables_dir, since=since), DEFAULT_AS_OF, 48)


def series_options(spark: SparkSession, tables_dir: str, **view) -> DataFrame:
    """Distinct pollutants left after the filters: the trend chart's choices."""
    return aggregates.series_options(_filtered(spark, tables_dir, **view))


def window_status(spark: SparkSession, tables_dir: str, **span) -> DataFrame:
    """Rows before and after the filters and whether there is data, a match, or neither."""
    return aggregates.window_status(_window(spark, tables_dir, **span))


def top_states(spark: SparkSession, tables_dir: str, **span) -> DataFrame:
    """The flagship ranking: the ten states with the worst mean AQI over 24 hours."""
    return rankings.top_states(_window(spark, tables_dir, **span))


def top_cities(spark: SparkSession, tables_dir: str, **view) -> DataFrame:
    """The ten cities with the highest mean AQI, with each mean's band emoji."""
    return rankings.top_cities(_filtered(spark, tables_dir, **view))


def recent_readings(spark: SparkSession, tables_dir: str, **view) -> DataFrame:
    """The twenty newest readings, time to the minute, with band emoji."""
    return rankings.recent_readings(_filtered(spark, tables_dir, **view))


# --- wider analytics over the readings -------------------------------------

def band_share_by_state(spark: SparkSession, tables_dir: str, **span) -> DataFrame:
    """Per state, readings and share in each band computed from AQI."""
    return aggregates.band_share_by_state(_window(spark, tables_dir, **span))


def category_band_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each stored category goes with each computed band, over all readings."""
    return aggregates.category_band_crosstab(readings_table(spark, tables_dir))


def hour_of_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean AQI per UTC hour of day and pollutant over all readings."""
    return aggregates.hour_of_day_profile(readings_table(spark, tables_dir))


def window_presets_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State summaries for the 1, 3, 6, 12, 24 and 48-hour windows at once."""
    since = hours_before(DEFAULT_AS_OF, max(aggregates.WINDOW_PRESETS))
    return aggregates.window_presets_summary(readings_table(spark, tables_dir, since=since), DEFAULT_AS_OF)


def top_cities_per_state(spark: SparkSession, tables_dir: str, **span) -> DataFrame:
    """For every state, its ten cities with the highest mean AQI."""
    return rankings.top_cities_per_state(_window(spark, tables_dir, **span))


def daily_state_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each UTC day, the ten states with the highest mean AQI."""
    return rankings.daily_state_ranking(readings_table(spark, tables_dir))


# --- landing feed ----------------------------------------------------------

def feed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw landing rows, every field as text."""
    return feed_source.read_feed(spark, f"{tables_dir}/mediciones_feed.parquet")


def ingest_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every landing row, write the typed rows partitioned by UTC date, and read them back."""
    out = storage.new_output_dir(spark, "ingest_feed")
    feed_source.write_typed_readings(feed_source.parse_feed(feed_table(spark, tables_dir)), out)
    return spark.read.parquet(out).drop("day")


def feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine landing rows with an unreadable id or time; returns the quarantine table."""
    out = storage.new_output_dir(spark, "feed_rejects")
    feed_source.feed_rejects(feed_table(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def landing_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file and numeric or time field: rows, missing and unreadable values."""
    return feed_source.landing_parse_audit(feed_table(spark, tables_dir))


def merge_feed_into_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the landing rows into the readings, write the new table, and read it back."""
    parsed = feed_source.parse_feed(feed_table(spark, tables_dir), keep_raw=True)
    merged = merge.merge_feed_into_readings(readings_table(spark, tables_dir), parsed)
    out = storage.new_output_dir(spark, "readings_merged")
    readings_source.write_readings_table(merged, out)
    return readings_source.read_readings(spark, out)


def reading_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of corrected readings with the time it held, so that published figures can be reproduced; written, read back."""
    parsed = feed_source.parse_feed(feed_table(spark, tables_dir), keep_raw=True)
    return storage.saved(versions.reading_versions(readings_table(spark, tables_dir), parsed), "reading_versions")


# --- history, audits and estimates -----------------------------------------

def city_trailing_24h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every city and whole hour, readings, mean and max AQI over the 24 hours ending then."""
    return history.city_trailing_24h(readings_table(spark, tables_dir))


def headline_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unfiltered headline metrics at every whole hour over the 24 hours ending then."""
    return history.headline_history(readings_table(spark, tables_dir))


def pollution_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive hours in which a city's hourly mean AQI stays above 100."""
    return history.pollution_episodes(readings_table(spark, tables_dir))


def lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many whole hours readings arrive behind the newest reading stored before them."""
    return history.lateness_profile(readings_table(spark, tables_dir))


def resent_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings delivered more than once under different ids, with all their ids."""
    return quality.resent_readings(readings_table(spark, tables_dir))


def name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names stored in several spellings differing only by case, outer spaces or Unicode form."""
    return quality.name_variants(readings_table(spark, tables_dir))


def headline_by_filter(spark: SparkSession, tables_dir: str, **span) -> DataFrame:
    """Headline metrics for every state and pollutant filter choice, 'all' included."""
    return aggregates.headline_by_filter(_window(spark, tables_dir, **span))


def headline_metrics_approx(spark: SparkSession, tables_dir: str, **view) -> DataFrame:
    """Headline metrics with HyperLogLog estimates of distinct cities and states."""
    return aggregates.headline_metrics_approx(_filtered(spark, tables_dir, **view))


def aqi_quantiles_approx(spark: SparkSession, tables_dir: str, **span) -> DataFrame:
    """Approximate AQI percentiles (50, 90, 99) per pollutant over the window."""
    return aggregates.aqi_quantiles_approx(_window(spark, tables_dir, **span))


# --- cleaned readings and what is computed from them -----------------------

def _cleaned(spark, tables_dir, cleaned=None):
    if cleaned is not None:
        return spark.read.parquet(cleaned)
    kept = storage.saved(cleaning.without_resent(readings_table(spark, tables_dir)), "readings_kept")
    spellings = storage.saved(cleaning.spellings(kept), "spellings")
    return cleaning.with_one_spelling(cleaning.without_missing_codes(kept), spellings)


def clean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings without re-sent copies, with one spelling for each name and nulls for missing-value codes; written by UTC date, read back."""
    out = storage.new_output_dir(spark, "readings_clean")
    readings_source.write_readings_table(_cleaned(spark, tables_dir), out)
    return readings_source.read_readings(spark, out)


def daily_aqi_report(spark: SparkSession, tables_dir: str, cleaned: str | None = None) -> DataFrame:
    """Each city's index of every day: that of its worst pollutant, with name and band."""
    return daily_report.daily_aqi_report(_cleaned(spark, tables_dir, cleaned))


def station_bias(spark: SparkSession, tables_dir: str, cleaned: str | None = None) -> DataFrame:
    """Each station's mean against that of the other stations in its city at the same hours."""
    return stations.station_bias(_cleaned(spark, tables_dir, cleaned))


def pollutant_correlation(spark: SparkSession, tables_dir: str, cleaned: str | None = None) -> DataFrame:
    """How closely each two pollutants move together at the same station and hour."""
    return stations.pollutant_correlation(_cleaned(spark, tables_dir, cleaned))


def suspect_readings(spark: SparkSession, tables_dir: str, cleaned: str | None = None) -> DataFrame:
    """Readings far out of line with their station's surrounding hours."""
    return stations.suspect_readings(_cleaned(spark, tables_dir, cleaned))


def aqi_hotspots(spark: SparkSession, tables_dir: str, cleaned: str | None = None) -> DataFrame:
    """Map cells of a quarter degree with a score of how unusual they and the cells around them are."""
    return geography.aqi_hotspots(_cleaned(spark, tables_dir, cleaned))


def aqi_surface(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, hours: int = DEFAULT_HOURS, cleaned: str | None = None) -> DataFrame:
    """The AQI between stations, on a map with a point every eighth of a degree."""
    return geography.aqi_surface(_cleaned(spark, tables_dir, cleaned), as_of, hours)


def station_coverage(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, hours: int = DEFAULT_HOURS) -> DataFrame:
    """The share of expected hourly readings that arrived from each station; silent ones have 0."""
    return stations.station_coverage(readings_table(spark, tables_dir), as_of, hours)


FORECAST_FROM = "2026-06-30T00:00:00+00:00"


def aqi_forecast(spark: SparkSession, tables_dir: str, as_of=FORECAST_FROM, hours: int = 24) -> DataFrame:
    """The AQI of every city and pollutant for each of the next 24 hours."""
    return forecast.aqi_forecast(readings_table(spark, tables_dir), as_of, hours)


# --- composite panels ------------------------------------------------------

def snapshot_panels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all fourteen panels for the default instant; (panel, n_rows) as written."""
    root = storage.new_output_dir(spark, "panels")
    since = hours_before(DEFAULT_AS_OF, DEFAULT_HOURS)
    return panels.snapshot_panels(readings_table(spark, tables_dir, since=since), root, DEFAULT_AS_OF, DEFAULT_HOURS)


# --- streams over the tables folder ----------------------------------------
# Each job streams a whole table, stored as one file or as a folder of part files, runs until the available
# input is processed, and returns what it wrote, read back. The paths are patterns, since
# the plain path of a stream must be a folder.

def _readings_stream(spark, tables_dir):
    return stream_sources.readings_stream(spark, f"{tables_dir}/mediciones.parque[t]")


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_hourly_series(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The hourly series kept up to date by a stream with 48 hours of lateness; read back."""
    out = folder or storage.new_output_dir(spark, "stream_hourly_series")
    _await(stream_jobs.run_hourly_series(_readings_stream(spark, tables_dir), out))
    return stream_jobs.hourly_series_result(spark, out)


def stream_pollution_alerts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """City hours with mean AQI above 100, raised by a stream; the settled list, read back."""
    out = folder or storage.new_output_dir(spark, "stream_pollution_alerts")
    _await(stream_jobs.run_pollution_alerts(_readings_stream(spark, tables_dir), out))
    _await(stream_jobs.run_completed_alerts(_readings_stream(spark, tables_dir), out))
    return stream_jobs.pollution_alerts_result(spark, out)


def stream_headline_approx(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Headline metrics over all readings kept by a stream; read back."""
    out = folder or storage.new_output_dir(spark, "stream_headline")
    _await(stream_jobs.run_headline(_readings_stream(spark, tables_dir), out))
    return stream_jobs.headline_result(spark, out)


def stream_city_snapshot(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The map panel from a stream of per-city latest values, read for the default window."""
    out = folder or storage.new_output_dir(spark, "stream_city_snapshot")
    _await(stream_jobs.run_city_state(_readings_stream(spark, tables_dir), out))
    return stream_jobs.city_snapshot_result(spark, out, DEFAULT_AS_OF, DEFAULT_HOURS)


def stream_city_snapshot_expiring(spark: SparkSession, tables_dir: str, folder: str | None = None,
                                  state: str | None = None, pollutant: str | None = None) -> DataFrame:
    """The map panel for the 48 hours before the newest reading, from a stream that forgets silent cities."""
    out = folder or storage.new_output_dir(spark, "stream_city_snapshot_expiring")
    _await(expiring.run_expiring_snapshot(_readings_stream(spark, tables_dir), out, state, pollutant))
    return expiring.expiring_snapshot_result(spark, out)


def stream_ingest_feed(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Landing rows parsed by a stream into a day-partitioned table; read back."""
    out = folder or storage.new_output_dir(spark, "stream_ingest_feed")
    feed = stream_sources.feed_stream(spark, f"{tables_dir}/mediciones_feed.parque[t]")
    _await(stream_jobs.run_ingest_feed(feed, out))
    return stream_jobs.ingest_feed_result(spark, out)


def requests_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's request log."""
    return spark.read.parquet(f"{tables_dir}/panel_requests.parquet")


def panels_for_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window status and headline metrics of every logged request at its own instant."""
    return requests_plan.panels_for_requests(requests_table(spark, tables_dir), readings_table(spark, tables_dir))


def refresh_panels_stream(spark: SparkSession, tables_dir: str, ticks: int = 3, interval_s: int = 15) -> DataFrame:
    """Run the timed refresh for a few ticks starting at the default instant; (as_of, panel, n_rows)."""
    root = storage.new_output_dir(spark, "refresh")
    since = hours_before(DEFAULT_AS_OF, DEFAULT_HOURS)  # the first tick's window begins earliest
    for _ in range(ticks):
        _await(
            refresh.refresh_panels(
                spark, lambda: readings_table(spark, tables_dir, since=since), f"{root}/panels", f"{root}/checkpoint",
                interval_s=interval_s, start=DEFAULT_AS_OF, trigger={"availableNow": True},
            )
        )
    return refresh.refresh_results(spark, f"{root}/panels")


def aqi_model_training(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Train the hourly AQI model on all readings, save it, and return its hold-out scores and ``model_path``."""
    out = folder or storage.new_output_dir(spark, "aqi_model")
    _, metrics = model.train_aqi_model(readings_table(spark, tables_dir), model_path=out)
    return metrics.withColumn("model_path", F.lit(out))


BACKFILL_START = "2026-06-01T01:00:00+00:00"
BACKFILL_END = "2026-07-01T00:00:00+00:00"


def panel_backfill(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Replay all fourteen panels at every hour of June 2026; (as_of, panel, n_rows) as written."""
    root = folder or storage.new_output_dir(spark, "backfill")
    since = hours_before(BACKFILL_START, DEFAULT_HOURS)
    return backfill.panel_backfill(readings_table(spark, tables_dir, since=since), root, BACKFILL_START, BACKFILL_END, DEFAULT_HOURS)


def city_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's mean AQI over the last 24 hours against the 24 hours before."""
    since = hours_before(DEFAULT_AS_OF, 2 * DEFAULT_HOURS)
    return aggregates.city_trend(readings_table(spark, tables_dir, since=since), DEFAULT_AS_OF, DEFAULT_HOURS)
