"""A small readings table that covers the null, tie and boundary rules (made up for the tests)."""

import datetime as dt

from airlens.schema import SOURCE_READINGS_SCHEMA

AS_OF = dt.datetime(2024, 1, 31, tzinfo=dt.timezone.utc)


def _t(s):
    return None if s is None else dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


# id, time, city, state, lat, lon, pollutant, aqi, category
EDGE_ROWS = [
    (1, _t("2024-01-30 00:00:00"), "Austin", "TX", 30.25, -97.75, "O3", 500, "Hazardous"),
    (2, _t("2024-01-30 00:00:01"), "Austin", "TX", 30.25, -97.75, "O3", 50, "Good"),
    (3, _t("2024-01-30 10:15:00"), "Austin", "TX", 30.25, -97.75, "PM2.5", 51, "Moderate"),
    (4, _t("2024-01-30 23:30:00"), "Austin", "TX", 30.25, -97.75, "PM10", None, None),
    (5, _t("2024-01-30 10:45:00"), "Columbus", "OH", 40.0, -83.0, "PM2.5", 100, "Moderate"),
    (6, _t("2024-01-30 12:00:00"), "Columbus", "GA", 32.5, -85.0, "O3", 101, "Unhealthy for Sensitive Groups"),
    (7, _t("2024-01-30 22:00:00"), "Fresno", "CA", 36.75, -119.75, "PM2.5", 150, "Unhealthy for Sensitive Groups"),
    (8, _t("2024-01-30 22:00:00"), "Fresno", "CA", 36.75, -119.75, "O3", 151, "Unhealthy"),
    (9, _t("2024-01-30 15:00:00"), "Phoenix", "AZ", 33.5, -112.0, "PM10", 200, "Unhealthy"),
    (10, _t("2024-01-30 16:00:00"), "Phoenix", "AZ", 33.5, -112.0, "PM10", 201, "Very Unhealthy"),
    (11, _t("2024-01-30 17:00:00"), None, "NV", 36.25, -115.25, "PM10", 300, "Very Unhealthy"),
    (12, _t("2024-01-30 18:00:00"), "Reno", None, 39.5, -119.75, None, 301, "Hazardous"),
    (13, _t("2024-01-30 19:00:00"), "Denver", "CO", 39.75, -105.0, "O3", None, None),
    (14, _t("2024-01-31 00:30:00"), "Miami", "FL", 25.75, -80.25, "O3", -1, "Moderate"),
    (15, _t("2024-01-29 12:00:00"), "Detroit", "MI", 42.25, -83.0, "PM2.5", 20, "Good"),
    (16, None, "Richmond", "VA", 37.5, -77.5, "PM2.5", 40, "Good"),
]


def edge_source_frame(spark, ids=None):
    rows = EDGE_ROWS if ids is None else [r for r in EDGE_ROWS if r[0] in ids]
    return spark.createDataFrame(rows, SOURCE_READINGS_SCHEMA)
