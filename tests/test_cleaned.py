"""Cleaning and the reports on cleaned readings, on small tables with hand-written results."""

import datetime as dt
import random
import statistics

import numpy as np
import pytest

from airlens.operators import cleaning, daily_report, forecast, geography, stations
from airlens.schema import READINGS_SCHEMA

UTC = dt.timezone.utc
NOON = dt.datetime(2026, 6, 1, 12, tzinfo=UTC)


def at(hours):
    return NOON + dt.timedelta(hours=hours)


def table(spark, rows):
    """Readings made up for the test."""
    return spark.createDataFrame(rows, READINGS_SCHEMA).repartition(3)


def results(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_cleaning(spark):
    rows = [
        (7, NOON, "Valle ", "ca", 0.0, 0.0, "pm2.5", -999, "Good"),
        (3, NOON, "Valle ", "ca", 0.0, 0.0, "pm2.5", -999, "Good"),  # sent again as 7
        (4, NOON, "VALLE", " CA", 0.0, 1.0, "PM2.5", -4, " "),
        (5, at(1), "Valle", "CA", None, None, "PM2.5", 10, None),
        (6, None, "Cañada", "CA", None, None, None, None, "good"),
        (8, None, "Cañada", "CA", None, None, None, None, "good"),
        (9, None, "cañada", "", None, None, None, None, "Good"),
        (10, None, None, None, None, None, None, None, None),
    ]
    readings = table(spark, rows)
    kept = cleaning.without_resent(readings)
    cleaned = cleaning.with_one_spelling(cleaning.without_missing_codes(kept), cleaning.spellings(kept))
    assert cleaned.columns == readings.columns
    assert {r.reading_id: tuple(r)[2:] for r in cleaned.collect()} == {
        3: ("Valle", "CA", None, None, "PM2.5", None, "Good"),
        4: ("Valle", "CA", 0.0, 1.0, "PM2.5", -4, None),
        5: ("Valle", "CA", None, None, "PM2.5", 10, None),
        6: ("Cañada", "CA", None, None, None, None, "Good"),  # 'Good' and 'good' are tied
        8: ("Cañada", "CA", None, None, None, None, "Good"),
        9: ("Cañada", None, None, None, None, None, "Good"),
        10: (None,) * 7,
    }


def test_names_on_unchanged_texts_are_not_listed(spark):
    readings = table(spark, [(i, NOON, "A", "TX", 1.0, 1.0, "O3", 1, "Good") for i in range(3)])
    assert cleaning.spellings(readings).count() == 0


def test_daily_report_names_the_worst_pollutant(spark):
    rows = [
        (1, at(0), "A", "CA", 1.0, 1.0, "O3", 100, None), (2, at(1), "A", "TX", 1.0, 1.0, "O3", 103, None),
        (3, at(2), "A", "CA", 1.0, 1.0, "PM10", 90, None), (4, at(12), "A", "CA", 1.0, 1.0, "PM10", 7, None),
        (5, at(13), "A", "CA", 1.0, 1.0, "NO2", 7, None), (6, at(0), "B", "CA", 1.0, 1.0, "O3", None, None),
    ]
    assert results(daily_report.daily_aqi_report(table(spark, rows))) == [
        ("A", dt.date(2026, 6, 1), 101.5, "O3", 3, "Unhealthy for Sensitive Groups", "#FF7E00", "🟠"),
        ("A", dt.date(2026, 6, 2), 7.0, "NO2", 2, "Good", "#00E400", "🟢"),
    ]


def test_stations_are_compared_with_the_others_of_their_city(spark):
    row = lambda i, hour, lat, aqi, city="A", p="O3": (i, at(hour), city, "CA", lat, 1.0, p, aqi, None)
    rows = [
        row(1, 0, 1.0, 10), row(2, 0.5, 1.0, 20), row(3, 0, 2.0, 30), row(4, 0, 3.0, 60),  # 15 against 45
        row(5, 1, 1.0, 50), row(6, 1, 2.0, 10), row(7, 2, 1.0, 999), row(8, 0, 1.0, 5, city="B"), row(9, 0, 1.0, 5, p="PM10"),
    ]
    assert results(stations.station_bias(table(spark, rows))) == [
        ("A", "CA", 1.0, 1.0, "O3", 2, 32.5, 27.5),
        ("A", "CA", 2.0, 1.0, "O3", 2, 20.0, 43.75),
        ("A", "CA", 3.0, 1.0, "O3", 1, 60.0, 22.5),
    ]


def test_pollutants_are_correlated_by_station_and_hour(spark):
    row = lambda i, hour, p, aqi, lat=1.0: (i, at(hour), "A", "CA", lat, 1.0, p, aqi, None)
    rows = [row(i, i, "O3", i) for i in range(4)] + [row(10 + i, i, "PM10", 50 - 2 * i) for i in range(4)]
    rows += [row(20, 0, "CO", 7), row(21, 1, "CO", 7), row(22, 3, "SO2", 1), row(23, 3, "SO2", 1, lat=2.0)]
    found = {(a, b): (n, x, y, c) for a, b, n, x, y, c in results(stations.pollutant_correlation(table(spark, rows)))}
    assert found == {
        ("O3", "PM10"): (4, 1.5, 47.0, pytest.approx(-1)), ("CO", "O3"): (2, 7.0, 0.5, None), ("CO", "PM10"): (2, 7.0, 49.0, None),
        ("O3", "SO2"): (1, 3.0, 1.0, None), ("PM10", "SO2"): (1, 44.0, 1.0, None),
    }


def test_coverage_shows_silent_stations(spark):
    row = lambda i, hour, lat, p="O3", city="A": (i, at(hour), city, "CA", lat, 1.0, p, None, None)
    rows = [
        row(1, -100, 1.0, city="Old"), row(2, -1, 2.0), row(3, -1.5, 2.0, " o3"), row(4, -2, 2.0, "PM10", None),
        row(5, -2.5, 2.0), row(6, 0.5, 2.0), (7, at(-1), "A", "CA", 0.0, 0.0, "O3", 1, None), row(8, -1, 2.0, None),
    ]
    # As of 12:40 with two hours: 10:00 to 12:00.
    got = results(stations.station_coverage(table(spark, rows), at(0.66), 2))
    assert got == [(1.0, 1.0, "Old", 2, 0, 0.0, at(-100).replace(tzinfo=None)), (2.0, 1.0, "A", 4, 3, 0.75, at(-1).replace(tzinfo=None))]


def test_suspect_readings_stand_out_from_their_own_hours(spark):
    row = lambda i, hour, aqi, lat=1.0: (i, at(hour), "A", "CA", lat, 1.0, "O3", aqi, None)
    rows = [row(i, i, 50 + i % 2) for i in range(30)] + [row(100, 15, 500), row(101, 15, 56), row(102, 0, 999, lat=2.0), row(103, 90, -500)]
    got = [(r.reading_id, r.aqi, r.expected_aqi, r.spread) for r in stations.suspect_readings(table(spark, rows)).collect()]
    assert [g[:2] for g in got] == [(100, 500)] and 50 <= got[0][2] <= 51 and got[0][3] <= 1


def test_hotspots_score_a_cell_with_its_neighbours(spark):
    cell = lambda i, lat, lon, aqi: (i, None, "A", "CA", lat, lon, "O3", aqi, None)
    rows = [cell(1, 0.1, 0.1, 100), cell(2, 0.2, 0.0, 200), cell(3, 0.3, -0.1, 90), cell(4, 10.0, 10.0, 30), cell(5, -10.0, 10.0, 0),
            cell(6, 91.0, 0.0, 7), cell(7, 1.0, 1.0, None)]
    got = {r[:2]: r[2:] for r in results(geography.aqi_hotspots(table(spark, rows)))}
    # Means 150, 90, 30 and 0: mean 67.5, deviation 57.6086; the first two cells touch.
    high, low, least = (240 - 135) / 57.60859 / (4 / 3) ** 0.5, (30 - 67.5) / 57.60859, (0 - 67.5) / 57.60859
    assert got == {
        (0.0, 0.0): (2, 150.0, pytest.approx(high, rel=1e-6)), (0.25, -0.25): (1, 90.0, pytest.approx(high, rel=1e-6)),
        (10.0, 10.0): (1, 30.0, pytest.approx(low, rel=1e-6)), (-10.0, 10.0): (1, 0.0, pytest.approx(least, rel=1e-6)),
    }
    assert [r[4] for r in results(geography.aqi_hotspots(table(spark, rows[:2])))] == [None]


def test_surface_weighs_stations_by_distance(spark):
    """Against all map points in turn, with stations at the 180th meridian and near a pole."""
    places = [(10.0, 179.99, 50), (10.0, -179.9, 80), (10.0, -179.9, 90), (10.125, 180.0, 10), (89.5, 20.0, 30), (-60.03, 0.0, 5)]
    rows = [(i, NOON, "A", "CA", lat, lon, "O3", aqi, None) for i, (lat, lon, aqi) in enumerate(places)]
    got = {(r.lat, r.lon): (r.n_stations, r.est_aqi) for r in geography.aqi_surface(table(spark, rows), at(1)).collect()}
    stations = np.array([(10.0, 179.99, 50), (10.0, -179.9, 85), (10.125, 180.0, 10), (89.5, 20.0, 30), (-60.03, 0.0, 5)])
    want = {}
    for lat in np.arange(-720, 721) / 8:
        close = stations[np.abs(stations[:, 0] - lat) < 1]
        for lon in np.arange(-1440, 1440) / 8 if len(close) else ():
            a, b = np.radians([lat, lon]), np.radians(close[:, :2])
            km = 2 * 6371 * np.arcsin(np.sqrt(np.sin((a[0] - b[:, 0]) / 2) ** 2 + np.cos(a[0]) * np.cos(b[:, 0]) * np.sin((a[1] - b[:, 1]) / 2) ** 2))
            values, km = close[km <= 100, 2], km[km <= 100]
            if len(km):
                here = km < 0.001
                want[lat, lon] = (len(km), values[here].mean() if here.any() else (values / km**2).sum() / (1 / km**2).sum())
    assert got.keys() == want.keys() and got[10.125, -180.0][1] == 10
    assert all(got[p] == (n, pytest.approx(v)) for p, (n, v) in want.items())


def test_forecast_follows_the_hour_of_the_day_and_ignores_the_future(spark):
    row = lambda i, hour, aqi, city="A": (i, at(hour), city, "CA", 1.0, 1.0, "O3", aqi, None)
    past = [row(h, -h, 60 if (12 - h) % 24 < 12 else 40) for h in range(1, 97)] + [row(200, -3, -999), row(201, -3, 10, "B")]
    later = [row(300 + h, h, 999) for h in range(24)] + [row(400, 0, 1, "C")]
    got = forecast.aqi_forecast(table(spark, past + later), NOON).collect()
    assert len(got) == 48 and {r.city for r in got} == {"A", "B"}
    ahead = {r.hour_start.hour: r.predicted_aqi for r in got if r.city == "A"}
    assert ahead == {h: 60.0 if h < 12 else 40.0 for h in range(24)}
    with pytest.raises(ValueError):
        forecast.aqi_forecast(table(spark, past), at(0.5))


@pytest.mark.parametrize("as_of", ["2026-06-30T00:00:00Z", "2026-06-12T00:00:00Z"])
def test_forecast_errs_less_than_the_mean_on_unseen_hours(spark, sf_dir, as_of):
    from airlens.jobs import readings_table

    errors = forecast.forecast_errors(readings_table(spark, sf_dir), as_of).first()
    assert errors.n_readings > 1000 and errors.forecast_error < 0.9 * errors.mean_error


def test_suspect_readings_of_busy_series_in_small_batches(spark):
    # Readings made up for the test: three series, one of them busy, with a few faults.
    rng = random.Random(4)
    start = dt.datetime(2026, 6, 9, tzinfo=dt.timezone.utc)
    rows = [(i, start + dt.timedelta(minutes=rng.randrange(6000)), "A", "CA", 1.0, float(rng.choice([2, 2, 2, 3, 4])), "O3",
             900 if i % 50 == 0 else rng.choice([40, 41, 41, 42, 47]), None) for i in range(600)]
    want = {}
    for row in rows:
        near = [r[7] for r in rows if r[5] == row[5] and abs(r[1] - row[1]) <= dt.timedelta(hours=12)]
        expected = statistics.median(near)
        spread = statistics.median(abs(x - expected) for x in near)
        if len(near) >= 5 and abs(row[7] - expected) > 10 * spread:
            want[row[0]] = (expected, spread)
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "7")
    try:
        found = stations.suspect_readings(spark.createDataFrame(rows, READINGS_SCHEMA))
        assert "MapInArrow" in found._jdf.queryExecution().executedPlan().toString()
        assert want and {r.reading_id: (r.expected_aqi, r.spread) for r in found.collect()} == want
    finally:
        spark.conf.set(name, before)
