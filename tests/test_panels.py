"""Panel snapshots: wiring, rewrites, empty panels, and the hourly backfill against per-hour snapshots."""

import datetime as dt
import os

from pyspark.sql import functions as F

from airlens.functions.time import instant
from airlens.plans import backfill, panels
from airlens.sources.readings import project_readings
from tests.edge_rows import AS_OF, edge_source_frame

UTC = dt.timezone.utc


def _norm(rows):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows), key=repr)


def _counts(df):
    return {r.panel: r.n_rows for r in df.collect()}


def test_snapshot_writes_every_panel(spark, scratch_dir):
    readings = project_readings(edge_source_frame(spark))
    got = _counts(panels.snapshot_panels(readings, scratch_dir, AS_OF, 24))
    assert set(got) == set(panels.PANEL_NAMES) and len(got) == 14
    assert got["headline_metrics"] == 1 and got["window_status"] == 1
    assert got["state_summary"] == 8 and got["top_states"] == 8 and got["recent_readings"] == 13
    assert got["city_snapshot"] == 7 and got["top_cities"] == 7


def test_filters_reach_only_filtered_panels(spark, scratch_dir):
    readings = project_readings(edge_source_frame(spark))
    got = _counts(panels.snapshot_panels(readings, scratch_dir, AS_OF, 24, state="ZZ"))
    assert got["headline_metrics"] == 1 and got["city_snapshot"] == 0 and got["recent_readings"] == 0
    assert got["state_summary"] == 8 and got["pollutant_summary"] == 4 and got["hourly_series"] == 12
    key = panels.snapshot_key(AS_OF, 24, "ZZ")
    empty = spark.read.parquet(panels.panel_path(scratch_dir, "city_snapshot", key))
    assert empty.count() == 0 and "band_emoji" in empty.columns
    status = spark.read.parquet(panels.panel_path(scratch_dir, "window_status", key)).first()
    assert tuple(status) == (13, 0, "no_match")


def test_rewriting_a_snapshot_replaces_it(spark, scratch_dir):
    readings = project_readings(edge_source_frame(spark))
    panels.snapshot_panels(readings, scratch_dir, AS_OF, 24)
    fewer = readings.where(F.col("reading_id") != 3)
    got = _counts(panels.snapshot_panels(fewer, scratch_dir, AS_OF, 24))
    assert got["recent_readings"] == 12


def test_backfill_equals_snapshots_at_each_hour(spark, scratch_dir):
    readings = project_readings(edge_source_frame(spark)).cache()
    start = dt.datetime(2024, 1, 30, 9, tzinfo=UTC)
    end = dt.datetime(2024, 1, 31, 1, tzinfo=UTC)
    root = os.path.join(scratch_dir, "backfill")
    got = backfill.panel_backfill(readings, root, start, end, 24, chunk_hours=7)
    got_rows = {(r.as_of.replace(tzinfo=UTC), r.panel): r.n_rows for r in got.collect()}
    hours = int((end - start).total_seconds() // 3600) + 1
    assert len(got_rows) == 14 * hours
    for i in range(0, hours, 4):
        h = start + dt.timedelta(hours=i)
        upto = readings.where(F.col("ts") <= instant(h))
        want = _counts(panels.snapshot_panels(upto, os.path.join(scratch_dir, f"s{i}"), h, 24))
        assert {p: got_rows[(h, p)] for p in want} == want, h


def _backfilled(df):
    return {(r.as_of.replace(tzinfo=UTC), r.panel): r.n_rows for r in df.collect()}


def _runs(root):
    return set(os.listdir(os.path.join(root, "headline_metrics")))


def test_backfill_restart_writes_only_missing_hours(spark, scratch_dir):
    readings = project_readings(edge_source_frame(spark))
    start, end = dt.datetime(2024, 1, 30, 9, tzinfo=UTC), dt.datetime(2024, 1, 30, 13, tzinfo=UTC)
    root = os.path.join(scratch_dir, "backfill")
    first = _backfilled(backfill.panel_backfill(readings, root, start, end))
    runs = _runs(root)
    assert _backfilled(backfill.panel_backfill(readings, root, start, end)) == first and _runs(root) == runs
    # A longer range that overlaps the first counts no hour twice and keeps the finished hours.
    longer = _backfilled(backfill.panel_backfill(readings, root, start, end + dt.timedelta(hours=2)))
    assert len(longer) == 14 * 7 and first.items() <= longer.items()
    assert len(_runs(root)) == len(runs) + 1
    assert backfill.read_panel(spark, root, "headline_metrics").count() == 7


def test_backfill_redoes_a_chunk_that_was_stopped(spark, scratch_dir):
    readings = project_readings(edge_source_frame(spark))
    hour = dt.datetime(2024, 1, 30, 12, tzinfo=UTC)
    root = os.path.join(scratch_dir, "backfill")
    key = panels.snapshot_key(hour, 24)
    # Rows of a run that stopped before it could record its hour as finished; made up for the test.
    spark.createDataFrame([(hour, 999)], "as_of timestamp, n_readings long").write.parquet(f"{root}/headline_metrics/run=0/snapshot={key}")
    got = _backfilled(backfill.panel_backfill(readings, root, hour, hour))
    assert len(got) == 14 and got[(hour, "headline_metrics")] == 1
    assert [r.n_readings for r in backfill.read_panel(spark, root, "headline_metrics").select("n_readings").collect()] != [999]


def test_backfill_keeps_filters_apart_and_writes_empty_panels(spark, scratch_dir):
    readings = project_readings(edge_source_frame(spark))
    hour = dt.datetime(2024, 1, 31, 1, tzinfo=UTC)
    root = os.path.join(scratch_dir, "backfill")
    everything = _backfilled(backfill.panel_backfill(readings, root, hour, hour))
    nowhere = _backfilled(backfill.panel_backfill(readings, root, hour, hour, state="ZZ"))
    assert everything[(hour, "city_snapshot")] > 0
    assert len(nowhere) == 14 and nowhere[(hour, "city_snapshot")] == 0 and nowhere[(hour, "headline_metrics")] == 1
    run = max(os.listdir(f"{root}/city_snapshot"))
    empty = spark.read.parquet(f"{root}/city_snapshot/{run}/snapshot={panels.snapshot_key(hour, 24, 'ZZ')}")
    assert empty.count() == 0 and "city" in empty.columns


def test_backfill_rewrites_hours_after_late_readings(spark, scratch_dir):
    readings = project_readings(edge_source_frame(spark)).where("aqi IS NOT NULL")
    hour = dt.datetime(2024, 1, 31, 1, tzinfo=UTC)
    root = os.path.join(scratch_dir, "backfill")
    backfill.panel_backfill(readings.limit(0), root, hour, hour).collect()
    assert backfill.read_panel(spark, root, "city_snapshot").count() == 0
    kept = _backfilled(backfill.panel_backfill(readings, root, hour, hour))
    assert kept[(hour, "city_snapshot")] == 0
    anew = _backfilled(backfill.panel_backfill(readings, root, hour, hour, rewrite=True))
    assert anew[(hour, "city_snapshot")] == backfill.read_panel(spark, root, "city_snapshot").count() > 0
    assert backfill.read_panel(spark, root, "headline_metrics").count() == 1


def test_backfill_contents_equal_snapshot_contents(spark, scratch_dir):
    readings = project_readings(edge_source_frame(spark)).cache()
    start = dt.datetime(2024, 1, 30, 10, tzinfo=UTC)
    end = dt.datetime(2024, 1, 31, 1, tzinfo=UTC)
    root = os.path.join(scratch_dir, "backfill")
    backfill.panel_backfill(readings, root, start, end, 24, state="TX", chunk_hours=8)
    for h in (dt.datetime(2024, 1, 30, 13, tzinfo=UTC), dt.datetime(2024, 1, 31, 1, tzinfo=UTC)):
        snap_root = os.path.join(scratch_dir, f"snap{h.hour}")
        upto = readings.where(F.col("ts") <= instant(h))
        panels.snapshot_panels(upto, snap_root, h, 24, state="TX")
        key = panels.snapshot_key(h, 24, "TX")
        for name in panels.PANEL_NAMES:
            want = spark.read.parquet(panels.panel_path(snap_root, name, key))
            got = backfill.read_panel(spark, root, name).where(F.col("as_of") == instant(h)).select(*want.columns)
            assert _norm(got.collect()) == _norm(want.collect()), (name, h)


def test_backfill_keeps_far_fewer_rows_than_it_reads(spark, scratch_dir, monkeypatch):
    hour = dt.datetime(2024, 1, 31, 1, tzinfo=UTC)
    # Readings made up for the test: 5,000 of three cities within one hour.
    readings = project_readings(edge_source_frame(spark)).where("city IS NOT NULL AND aqi IS NOT NULL").limit(1)
    readings = readings.crossJoin(spark.range(5000)).select(
        F.col("id").alias("reading_id"), instant(hour).alias("ts"), F.concat(F.lit("city "), F.col("id") % 3).alias("city"),
        *readings.columns[3:])
    kept = []
    persist = type(readings).persist
    monkeypatch.setattr(type(readings), "persist", lambda df, *level: kept.append(df.count()) or persist(df, *level))
    got = _backfilled(backfill.panel_backfill(readings, scratch_dir, hour, hour))
    assert got[(hour, "recent_readings")] == 20 and got[(hour, "city_snapshot")] == 3
    assert kept and sum(kept) < 10


def test_newest_rows_of_an_hour_with_ties_and_missing_ids(spark):
    hours = [dt.datetime(2024, 1, 31, h, tzinfo=UTC) for h in (1, 2)]
    # Made up for the test: ids repeat or are missing, instants tie, and the second hour has fewer cities than rows asked for.
    rows = [(hours[0], i % 7 and i // 2, hours[0] - dt.timedelta(minutes=i % 3), f"c{i % 5}") for i in range(60)]
    rows += [(hours[0], None, hours[0], f"c{i}") for i in range(2)]
    rows += [(hours[1], i, hours[1] - dt.timedelta(minutes=i % 4), "c0" if i % 2 else None) for i in range(30)]
    df = spark.createDataFrame(rows, "bucket timestamp, reading_id long, ts timestamp, city string").select(
        "*", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("state", "string"), ("lat", "double"), ("lon", "double"), ("pollutant", "string"), ("aqi", "int"), ("category", "string"))])
    for k in (1, 4, 5):
        got = backfill.newest_per_bucket(df, backfill.bucket_cities(df), k).select("bucket", "ts", "reading_id").collect()
        want = []
        for hour in hours:
            mine = [(r[0], r[2], r[1]) for r in rows if r[0] == hour]
            want += sorted(mine, key=lambda r: (r[1], r[2] is not None, r[2] or 0), reverse=True)[:k]
        assert _norm([(r[0].replace(tzinfo=UTC), r[1].replace(tzinfo=UTC), r[2]) for r in got]) == _norm(want), k
