"""The expiring city snapshot: silent cities leave the state, restarts and arrival order change nothing."""

import datetime as dt
import os

from pyspark.sql import functions as F

from airlens.operators.aggregates import city_snapshot
from airlens.operators.window import trailing_window
from airlens.schema import SOURCE_READINGS_SCHEMA
from airlens.sources.readings import project_readings
from airlens.streaming import expiring
from airlens.streaming.sources import readings_stream

START = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def reading(i, hour, city, aqi, state="CA", pollutant="O3", category="Good"):
    return (i, START + dt.timedelta(hours=hour), city, state, 1.5, None, pollutant, aqi, category)


# Readings made up for the test, in order of arrival, one file each.
FILES = [
    [reading(1, 0, "Quiet", 10), reading(2, 1, "Busy", 20), reading(3, 1, "Back", 30, category="Old")],
    [reading(4, 40, "Busy", None, category=None), reading(5, 30, "Busy", 25), reading(6, 40, None, 99)],
    [reading(7, 100, "Busy", 50, pollutant=None), reading(8, 60, "Quiet", 11)],
    [reading(9, 101, "Back", None, category=None), reading(10, 20, "Back", 77), reading(11, 101, "Busy", None, state="TX")],
    [reading(12, 102, None, 1, state="ZZ")],
]


def land(spark, folder, n, rows):
    staging = os.path.join(f"{folder}_staging", str(n))
    spark.createDataFrame(rows, SOURCE_READINGS_SCHEMA).coalesce(1).write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    (part,) = [p for p in os.listdir(staging) if p.endswith(".parquet")]
    os.replace(os.path.join(staging, part), os.path.join(folder, f"{n}.parquet"))


def run(spark, folder, out, **filters):
    query = expiring.run_expiring_snapshot(readings_stream(spark, folder, max_files_per_trigger=1), out, **filters)
    query.awaitTermination()
    assert query.exception() is None
    return query


def test_silent_cities_leave_the_state_and_restarts_lose_nothing(spark, scratch_dir):
    folder, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    kept = []
    for n, rows in enumerate(FILES):
        land(spark, folder, n, rows)
        query = run(spark, folder, out)
        kept.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
    # Three cities, then also the clock (hour 40); hour 100 ends Back and that clock; Back returns; the clock returns.
    assert kept == [3, 4, 2, 3, 4]
    got = {r.city: r for r in expiring.expiring_snapshot_result(spark, out).collect()}
    assert set(got) == {"Busy", "Back", "Quiet"} and got["Quiet"].reading_id == 8
    assert (got["Busy"].reading_id, got["Busy"].state, got["Busy"].aqi, got["Busy"].pollutant, got["Busy"].band) == (11, "TX", 50, "O3", "Good")
    # Back was silent for 100 hours: none of its old values return.
    assert (got["Back"].reading_id, got["Back"].aqi, got["Back"].category, got["Back"].band) == (9, None, None, "Unknown")


def test_equals_the_batch_snapshot_in_any_order(spark, scratch_dir):
    everything = [r for rows in FILES for r in rows]
    batch = project_readings(spark.createDataFrame(everything, SOURCE_READINGS_SCHEMA))
    newest = START + dt.timedelta(hours=102)
    for name, filters in {"all": {}, "filtered": {"state": "CA", "pollutant": "O3"}}.items():
        folder, out = os.path.join(scratch_dir, name), os.path.join(scratch_dir, f"{name}_out")
        for n, rows in enumerate([everything[::-2], everything[-2::-2]]):
            land(spark, folder, n, rows)
        run(spark, folder, out, **filters)
        shown = batch
        for column, value in filters.items():
            shown = shown.where(F.col(column) == value)
        want = city_snapshot(trailing_window(shown, newest, 48))
        got = expiring.expiring_snapshot_result(spark, out)
        assert got.columns == want.columns
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
