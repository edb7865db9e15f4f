"""Feed ingestion and the timed refresh, run as streams and restarted from their checkpoints."""

import datetime as dt
import os

from airlens.plans import panels
from airlens.schema import FEED_SCHEMA
from airlens.sources.feed import parse_feed
from airlens.sources.readings import project_readings
from airlens.streaming import jobs as stream_jobs
from airlens.streaming import refresh
from airlens.streaming.sources import feed_stream
from tests.edge_rows import AS_OF, edge_source_frame

UTC = dt.timezone.utc
RECEIVED = dt.datetime(2026, 6, 3, 15, tzinfo=UTC)

# Landing rows made up for the test, including unreadable values and an exact repeat.
FEED_FILES = [
    [("f1.csv", RECEIVED, "1", "2026-06-03 14:00:00", "A", "CA", "36.5", "-120.1", "O3", " 57 ", "Moderate"),
     ("f1.csv", RECEIVED, "2", "2026-06-03T09:00:00-05:00", "B", "TX", "N/A", "-", "PM10", "NaN", "")],
    [("f2.csv", RECEIVED, "id", "03/06/2026 14:00", "", "ca", "36,5", "1", "pm2.5", "12.9", "Good "),
     ("f2.csv", RECEIVED, "3", "", "C", None, "1.0", "2.0", "O3", "-4", "Good")],
    [("f3.csv", RECEIVED, "4", "2019-01-01 00:00", "D", "NY", "1", "2", "O3", "5", "Good"),
     ("f3.csv", RECEIVED, "4", "2019-01-01 00:00", "D", "NY", "1", "2", "O3", "5", "Good")],
]


def _land(spark, folder, n, rows):
    staging = folder + "_staging"
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(staging, str(n)))
    part = [p for p in os.listdir(os.path.join(staging, str(n))) if p.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    os.replace(os.path.join(staging, str(n), part), os.path.join(folder, f"feed{n}.parquet"))


def test_ingest_stream_restart_loses_and_repeats_nothing(spark, scratch_dir):
    src = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "typed")
    for n, rows in enumerate(FEED_FILES):
        _land(spark, src, n, rows)
        q = stream_jobs.run_ingest_feed(feed_stream(spark, src, max_files_per_trigger=1), out)
        q.awaitTermination()
        assert q.exception() is None
    # One more run with nothing new must not add rows.
    stream_jobs.run_ingest_feed(feed_stream(spark, src), out).awaitTermination()
    got = stream_jobs.ingest_feed_result(spark, out)
    everything = spark.createDataFrame([r for rows in FEED_FILES for r in rows], FEED_SCHEMA)
    want = parse_feed(everything)
    assert sorted(map(tuple, got.select(*want.columns).collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    days = sorted(p for p in os.listdir(os.path.join(out, "table")) if p.startswith("day="))
    assert "day=__HIVE_DEFAULT_PARTITION__" in days and "day=2019-01-01" in days


def test_refresh_ticks_write_full_snapshots(spark, scratch_dir):
    readings = project_readings(edge_source_frame(spark)).cache()
    root = os.path.join(scratch_dir, "panels")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    for _ in range(2):
        q = refresh.refresh_panels(spark, lambda: readings, root, checkpoint, interval_s=3600, start=AS_OF,
                                trigger={"availableNow": True})
        q.awaitTermination()
        assert q.exception() is None
    rows = refresh.refresh_results(spark, root).collect()
    instants = sorted({r.as_of.replace(tzinfo=UTC) for r in rows})
    assert instants == [AS_OF, AS_OF + dt.timedelta(hours=1)]
    assert len(rows) == 2 * len(panels.PANEL_NAMES)
    first = {r.panel: r.n_rows for r in rows if r.as_of.replace(tzinfo=UTC) == AS_OF}
    later = {r.panel: r.n_rows for r in rows if r.as_of.replace(tzinfo=UTC) != AS_OF}
    # One hour later the window has slid past the earliest rows, with no new data.
    assert first["recent_readings"] == 13 and later["recent_readings"] < 13
