"""Versions of corrected readings, on rows made up for the test."""

import datetime as dt

from airlens.operators.versions import reading_versions
from airlens.schema import FEED_SCHEMA, READINGS_SCHEMA
from airlens.sources.feed import parse_feed

NOON = dt.datetime(2026, 6, 1, 12, tzinfo=dt.timezone.utc)


def landing(i, hours, aqi, file="a"):
    return (file, NOON + dt.timedelta(hours=hours), str(i), "2026-06-01 12:00", "A", "CA", "1.0", "2.0", "O3", aqi, "Good")


def test_versions_follow_each_change(spark):
    stored = [(1, NOON, "A", "CA", 1.0, 2.0, "O3", 10, "Good"), (2, NOON, "A", "CA", 1.0, 2.0, "O3", None, "Good")]
    feed = [
        landing(1, 1, "10"), landing(1, 2, "20"), landing(1, 3, "20"), landing(1, 4, "10"),  # back to the first content
        landing(2, 1, ""), landing(3, 5, "7"), landing(3, 5, "9", file="b"), landing("", 1, "1"),
    ]
    found = reading_versions(spark.createDataFrame(stored, READINGS_SCHEMA), parse_feed(spark.createDataFrame(feed, FEED_SCHEMA), keep_raw=True))
    hour = lambda t: t and t.hour - 12
    got = sorted((r.reading_id, r.version, hour(r.valid_from), hour(r.valid_to), r.aqi) for r in found.collect())
    assert got == [(1, 1, None, 2, 10), (1, 2, 2, 4, 20), (1, 3, 4, None, 10), (2, 1, None, None, None), (3, 1, 5, None, 9)]
