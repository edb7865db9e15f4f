"""The block cover behind the per-request range join, against brute force."""

import datetime as dt
import random

from pyspark.sql import functions as F

from airlens.plans.requests import MAX_LEVEL, dyadic_cover, panels_for_requests


def test_cover_hits_every_hour_once(spark):
    rng = random.Random(11)
    pairs = [(a, a + rng.choice([-3, -1, 0, 1, 2, 5, 22, 46, 70, 718, 1500, 3000])) for a in
             (rng.randrange(480_000, 500_000) for _ in range(60))]
    pairs += [(0, 0), (0, 1023), (1, 1024), (1024, 2047), (5, 4)]
    df = spark.createDataFrame(pairs, "first long, last long")
    rows = df.select("first", "last", dyadic_cover(F.col("first"), F.col("last")).alias("c")).collect()
    for r in rows:
        hours = []
        for b in r.c:
            size = 1 << b.level
            hours.extend(range(b.blk * size, (b.blk + 1) * size))
        assert sorted(hours) == list(range(r.first, r.last + 1)), (r.first, r.last)
        span = max(r.last - r.first + 1, 1)
        assert len(r.c) <= 2 * MAX_LEVEL + span // (1 << MAX_LEVEL) + 1


REQUESTS = "request_id long, requested_at timestamp, hours int, state string, pollutant string"
READINGS = "ts timestamp, state string, pollutant string, city string, aqi int"


def test_requests_match_brute_force_and_meet_no_single_series(spark):
    # Readings and requests made up for the test, some at whole hours and some with nulls.
    rng = random.Random(5)
    start = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    moment = lambda: start + dt.timedelta(minutes=rng.choice([60 * rng.randrange(60), rng.randrange(3600)]))
    rows = [(moment(), rng.choice(["CA", "TX", None]), rng.choice(["O3", "PM10", None]), rng.choice([None, *map(str, range(40))]),
             rng.choice([None, rng.randrange(300)])) for _ in range(1500)]
    asked = [(i, moment(), rng.choice([None, 0, 1, 2, 5, 24, 48]), rng.choice([None, "Todos", "CA", "NM"]), rng.choice([None, "O3"])) for i in range(80)]
    requests, readings = spark.createDataFrame(asked, REQUESTS), spark.createDataFrame(rows, READINGS)
    got = {r.request_id: tuple(r)[1:] for r in panels_for_requests(requests, readings).collect()}
    assert len(got) == len(asked)
    for request_id, as_of, hours, state, pollutant in asked:
        hours = 24 if hours is None else hours
        seen = [r for r in rows if hours >= 1 and as_of - dt.timedelta(hours=hours) < r[0] <= as_of]
        kept = [r for r in seen if state in (None, "Todos", r[1]) and pollutant in (None, r[2])]
        aqi = [r[4] for r in kept if r[4] is not None]
        status = "invalid" if hours < 1 else "no_data" if not seen else "no_match" if not kept else "ok"
        assert got[request_id] == (status, len(seen), len(kept), sum(aqi) / len(aqi) if aqi else None, max(aqi, default=None),
                                   len({r[3] for r in kept} - {None}), len({r[1] for r in kept} - {None}))
    # Forty cities, but a request joins one row for each block of hours and choice of filters.
    plan = panels_for_requests(requests, readings)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join Inner" in line and "level" in line]
    assert joins and all("for_state" in line and "for_pollutant" in line for line in joins)
