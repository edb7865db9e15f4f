"""The null, tie and boundary rules on the small edge table (rows made up for the tests)."""

import datetime as dt

import pytest

from airlens.functions.bands import classify_aqi, threshold_levels
from airlens.operators import aggregates, rankings
from airlens.operators.window import filter_readings, latest_readings, trailing_window
from airlens.sources.readings import project_readings
from tests.edge_rows import AS_OF, edge_source_frame


@pytest.fixture(scope="module")
def readings(spark):
    return project_readings(edge_source_frame(spark)).cache()


@pytest.fixture(scope="module")
def w(readings):
    return trailing_window(readings, AS_OF, 24)


def test_window_bounds(w):
    assert sorted(r.reading_id for r in w.collect()) == list(range(2, 15))


def test_headline(w, spark):
    r = aggregates.headline_metrics(w).first()
    assert round(r.avg_aqi, 3) == 145.818 and r.max_aqi == 301
    assert (r.n_readings, r.n_cities, r.n_states, r.band) == (13, 7, 8, "Unhealthy for Sensitive Groups")
    empty = aggregates.headline_metrics(w.where("false")).first()
    assert (empty.avg_aqi, empty.max_aqi, empty.n_readings, empty.n_cities, empty.band) == (None, None, 0, 0, "Unknown")


def test_state_summary_order_and_nulls(w):
    rows = aggregates.state_summary(w).collect()
    assert [(r.state, r.avg_aqi) for r in rows] == [
        (None, 301.0), ("NV", 300.0), ("AZ", 200.5), ("CA", 150.5), ("GA", 101.0), ("OH", 100.0), ("TX", 50.5), ("FL", -1.0)
    ]
    assert [r.state for r in rankings.top_states(w, 3).collect()] == [None, "NV", "AZ"]


def test_pollutant_summary_vs_profile(w):
    summ = {r.pollutant: (r.n_readings, round(r.avg_aqi, 3), r.max_aqi) for r in aggregates.pollutant_summary(w).collect()}
    assert summ == {"O3": (4, 75.25, 151), "PM10": (3, 233.667, 300), "PM2.5": (3, 100.333, 150), None: (1, 301.0, 301)}
    prof = [(r.pollutant, r.n_readings) for r in aggregates.pollutant_profile(w).collect()]
    assert sorted(prof) == [("O3", 5), ("PM10", 4), ("PM2.5", 3)]


def test_city_snapshot_mixes_latest_values(w):
    rows = {r.city: r for r in aggregates.city_snapshot(w).collect()}
    assert len(rows) == 7
    austin = rows["Austin"]
    assert (austin.reading_id, austin.pollutant, austin.aqi, austin.category, austin.band) == (4, "PM10", 51, "Moderate", "Moderate")
    assert rows["Columbus"].state == "GA"
    assert rows["Fresno"].reading_id == 8
    assert rows["Denver"].aqi is None and rows["Denver"].band == "Unknown"


def test_latest_per_city_pollutant_takes_whole_row(w):
    rows = {(r.city, r.pollutant): r for r in aggregates.latest_per_city_pollutant(w).collect()}
    assert rows[("Austin", "PM10")].aqi is None
    assert rows[("Austin", "PM10")].band == "Unknown"


def test_histogram(w):
    rows = [(r.bin_start, r.bin_end, r.n_readings) for r in aggregates.aqi_histogram(w).collect()]
    assert rows == [(-1, 10, 1), (43, 54, 2), (98, 109, 2), (142, 153, 2), (197, 208, 2), (296, 307, 2)]
    single = aggregates.aqi_histogram(w.where("reading_id = 2")).collect()
    assert [(r.bin_start, r.bin_end, r.n_readings) for r in single] == [(50, 51, 1)]
    assert aggregates.aqi_histogram(w.where("aqi is null")).count() == 0


def test_category_share_divides_by_all_rows(w):
    rows = aggregates.category_share(w).collect()
    assert (rows[0].category, rows[0].n_readings, round(rows[0].pct, 3)) == ("Moderate", 3, 23.077)
    assert sum(r.n_readings for r in rows) == 11


def test_hour_of_day_sums_to_headline(w):
    rows = {r.hour_of_day: r.n_readings for r in aggregates.hour_of_day_counts(w).collect()}
    assert rows == {0: 2, 10: 2, 22: 2, 12: 1, 15: 1, 16: 1, 17: 1, 18: 1, 19: 1, 23: 1}
    assert sum(rows.values()) == aggregates.headline_metrics(w).first().n_readings


def test_hourly_series_and_levels(w):
    rows = aggregates.hourly_series(w).collect()
    assert len(rows) == 12
    ten = [r for r in rows if r.hour_start == dt.datetime(2024, 1, 30, 10) and r.pollutant == "PM2.5"][0]
    assert (ten.avg_aqi, ten.n_readings) == (75.5, 2)
    levels = {(r.hour_start.hour, r.pollutant): r.level_exceeded for r in threshold_levels(aggregates.hourly_series(w)).collect()}
    assert levels[(10, "PM2.5")] == 50 and levels[(19, "O3")] is None and levels[(22, "O3")] == 150


def test_top_cities_ties_and_nulls(w):
    rows = [(r.city, r.avg_aqi) for r in rankings.top_cities(w).collect()]
    assert rows == [("Reno", 301.0), ("Phoenix", 200.5), ("Fresno", 150.5), ("Columbus", 100.5),
                    ("Austin", 50.5), ("Miami", -1.0), ("Denver", None)]


def test_recent_readings_order(w):
    assert [r.reading_id for r in rankings.recent_readings(w).collect()] == [14, 4, 8, 7, 13, 12, 11, 10, 9, 6, 5, 3, 2]
    assert [r.reading_id for r in latest_readings(w, AS_OF, 24).collect()][:3] == [14, 4, 8]


def test_filter_options_and_status(readings, w):
    opts = [(r.dimension, r.value) for r in aggregates.filter_options(readings, AS_OF, 48).collect()]
    assert [v for d, v in opts if d == "pollutant"] == ["O3", "PM10", "PM2.5"]
    assert [v for d, v in opts if d == "state"] == ["AZ", "CA", "CO", "FL", "GA", "MI", "NV", "OH", "TX"]
    assert aggregates.window_status(w, state="TX").first()[:] == (13, 3, "ok")
    assert aggregates.window_status(w, state="MI").first()[:] == (13, 0, "no_match")
    assert aggregates.window_status(w.where("false")).first()[:] == (0, 0, "no_data")
    assert [r.pollutant for r in aggregates.series_options(filter_readings(w, state="TX")).collect()] == ["O3", "PM10", "PM2.5"]


@pytest.mark.parametrize(
    "value,band",
    [(None, "Unknown"), (float("nan"), "Unknown"), (-1, "Good"), (0, "Good"), (50, "Good"), (50.4, "Moderate"),
     (51, "Moderate"), (100, "Moderate"), (100.5, "Unhealthy for Sensitive Groups"), (150, "Unhealthy for Sensitive Groups"),
     (151, "Unhealthy"), (200, "Unhealthy"), (201, "Very Unhealthy"), (300, "Very Unhealthy"), (300.1, "Hazardous"),
     (999, "Hazardous")],
)
def test_band_boundaries(spark, value, band):
    df = spark.createDataFrame([(None if value is None else float(value),)], "aqi double")
    assert classify_aqi(df).first().band == band


def test_lateness_blocks_agree_with_brute_force(spark, sf_dir):
    from airlens import jobs
    from airlens.operators.history import lateness_profile

    readings = jobs.readings_table(spark, sf_dir)
    rows = sorted((r.reading_id, r.ts) for r in readings.select("reading_id", "ts").collect() if r.ts is not None)
    newest, counts = None, {}
    for _, ts in rows:
        late = 0 if newest is None else max(int((newest - ts).total_seconds() * 1_000_000), 0)
        counts[late // 3_600_000_000] = counts.get(late // 3_600_000_000, 0) + 1
        newest = ts if newest is None else max(newest, ts)
    # Tiny blocks and groups force every level of the prefix maximum to take part.
    got = {r.lateness_hours: r.n_readings for r in lateness_profile(readings, block_size=997, blocks_per_group=7).collect()}
    assert got == counts
