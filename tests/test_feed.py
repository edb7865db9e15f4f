"""Landing-row parsing, rejects, the audit and the upsert merge, on rows built here."""

import datetime as dt
import os

from pyspark.sql import functions as F

from airlens.operators.merge import merge_feed_into_readings
from airlens.schema import FEED_SCHEMA
from airlens.sources import feed

UTC = dt.timezone.utc


# Every landing row in this file is made up for the test.
def _feed(spark, rows):
    full = [
        (r.get("archivo", "incoming/2026-06-03/readings_14_0.csv"),
         r.get("recibido", dt.datetime(2026, 6, 3, 15, 0, tzinfo=UTC)),
         r.get("id"), r.get("fecha"), r.get("ciudad"), r.get("estado"), r.get("latitud"),
         r.get("longitud"), r.get("contaminante"), r.get("aqi"), r.get("categoria"))
        for r in rows
    ]
    return spark.createDataFrame(full, FEED_SCHEMA)


def test_time_forms(spark):
    cases = {
        "2026-06-03 14:00:00": dt.datetime(2026, 6, 3, 14),
        "2026-06-03T14:00:00Z": dt.datetime(2026, 6, 3, 14),
        "2026-06-03T09:00:00-05:00": dt.datetime(2026, 6, 3, 14),
        "2026-06-03 14:00": dt.datetime(2026, 6, 3, 14),
        "2026-06-03 14:00:05.25": dt.datetime(2026, 6, 3, 14, 0, 5, 250000),
        "03/06/2026 14:00": None,
        "2026-06-31 14:00:00": None,
        "2026-06-03 24:00:00": None,
        "": None,
        None: None,
    }
    df = _feed(spark, [{"fecha": k, "id": "1"} for k in cases])
    got = {r["fecha"]: r["ts"] for r in df.select("fecha", feed.parse_ts(F.col("fecha")).alias("ts")).collect()}
    assert got == cases


def test_numbers_and_text(spark):
    df = _feed(spark, [
        {"id": " 42 ", "aqi": " 57 ", "latitud": "36.5", "longitud": "-120", "ciudad": "Valle Dorado ", "estado": ""},
        {"id": "id", "aqi": "57.9", "latitud": "36,12345", "longitud": "NaN", "ciudad": "", "estado": " TX"},
        {"id": "", "aqi": "-0.5", "latitud": "N/A", "longitud": "-", "ciudad": None},
        {"id": "99999999999999999999", "aqi": "2147483648", "latitud": " 1.5 ", "longitud": "+2."},
    ])
    rows = feed.parse_feed(df).collect()
    assert [r.reading_id for r in rows] == [42, None, None, None]
    assert [r.aqi for r in rows] == [57, 57, 0, None]
    assert [r.lat for r in rows] == [36.5, None, None, 1.5]
    assert [r.lon for r in rows] == [-120.0, None, None, 2.0]
    assert [r.city for r in rows] == ["Valle Dorado ", None, None, None]
    assert [r.state for r in rows] == [None, " TX", None, None]


def test_rejects_and_audit(spark):
    df = _feed(spark, [
        {"id": "1", "fecha": "2026-06-03 14:00:00", "aqi": "5"},
        {"id": "x", "fecha": "2026-06-03 14:00:00", "aqi": "N/A"},
        {"id": "2", "fecha": "03/06/2026 14:00", "aqi": " "},
        {"id": "", "fecha": "", "aqi": None},
    ])
    reasons = sorted(r.reason for r in feed.feed_rejects(df).collect())
    assert reasons == ["bad_id", "bad_id_ts", "bad_ts"]
    audit = {r.field: (r.n_rows, r.n_missing, r.n_invalid) for r in feed.landing_parse_audit(df).collect()}
    assert audit["id"] == (4, 1, 1)
    assert audit["fecha"] == (4, 1, 1)
    assert audit["aqi"] == (4, 2, 1)
    assert audit["latitud"] == (4, 4, 0)


def test_typed_rows_partitioned_by_utc_date(spark, scratch_dir):
    df = _feed(spark, [
        {"id": "1", "fecha": "2026-06-03T23:30:00-05:00"},
        {"id": "2", "fecha": "bad"},
    ])
    out = os.path.join(scratch_dir, "typed")
    feed.write_typed_readings(feed.parse_feed(df), out)
    parts = sorted(p for p in os.listdir(out) if p.startswith("day="))
    assert parts == ["day=2026-06-04", "day=__HIVE_DEFAULT_PARTITION__"]
    assert spark.read.parquet(out).count() == 2


def test_merge_upsert_is_idempotent(spark):
    readings = spark.createDataFrame(
        [(1, dt.datetime(2026, 6, 1, tzinfo=UTC), "A", "CA", 1.0, 2.0, "O3", 10, "Good"),
         (2, dt.datetime(2026, 6, 1, tzinfo=UTC), "B", "TX", 1.0, 2.0, "O3", 20, "Good"),
         (None, dt.datetime(2026, 6, 1, tzinfo=UTC), "C", "TX", 1.0, 2.0, "O3", 30, "Good")],
        "reading_id long, ts timestamp, city string, state string, lat double, lon double, "
        "pollutant string, aqi int, category string",
    )
    early = dt.datetime(2026, 6, 2, tzinfo=UTC)
    late = dt.datetime(2026, 6, 3, tzinfo=UTC)
    landing = _feed(spark, [
        {"id": "2", "fecha": "2026-06-01 00:00:00", "aqi": "25", "ciudad": "B", "recibido": early},
        {"id": "2", "fecha": "2026-06-01 00:00:00", "aqi": "99", "ciudad": "B", "recibido": late},
        {"id": "3", "fecha": "2026-06-01 00:00:00", "aqi": "", "ciudad": "D", "recibido": early},
        {"id": "", "fecha": "2026-06-01 00:00:00", "aqi": "1", "ciudad": "E", "recibido": early},
    ])
    parsed = feed.parse_feed(landing, keep_raw=True)
    merged = merge_feed_into_readings(readings, parsed)
    got = sorted((r.reading_id or 0, r.city, r.aqi, r.state) for r in merged.collect())
    assert got == [(0, "C", 30, "TX"), (1, "A", 10, "CA"), (2, "B", 99, None), (3, "D", None, None)]
    again = merge_feed_into_readings(merged, parsed)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, merged.collect()), key=str)
