"""Estimates stay within their stated error of the exact answers."""

import bisect

from pyspark.sql import functions as F

from airlens import jobs


def test_headline_estimates_within_five_percent(spark, sf_dir):
    exact = jobs.headline_metrics(spark, sf_dir).first()
    approx = jobs.headline_metrics_approx(spark, sf_dir).first()
    for col in ("avg_aqi", "max_aqi", "n_readings", "band"):
        assert approx[col] == exact[col]
    for col in ("n_cities", "n_states"):
        assert abs(approx[col] - exact[col]) <= 0.05 * exact[col]


def test_quantile_ranks_within_tolerance(spark, sf_dir):
    w = jobs.trailing_window(spark, sf_dir).where(F.col("aqi").isNotNull())
    values = {}
    for r in w.select("pollutant", "aqi").collect():
        values.setdefault(r.pollutant, []).append(r.aqi)
    rows = jobs.aqi_quantiles_approx(spark, sf_dir).collect()
    assert {r.pollutant for r in rows} == set(values)
    for r in rows:
        vals = sorted(values[r.pollutant])
        n = len(vals)
        assert r.n_valid == n
        assert r.value in vals
        lo = bisect.bisect_left(vals, r.value)
        hi = bisect.bisect_right(vals, r.value)
        target = r.q * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_stream_headline_over_whole_table(spark, sf_dir):
    got = jobs.stream_headline_approx(spark, sf_dir).first()
    exact = jobs.readings_table(spark, sf_dir).agg(
        F.avg("aqi").alias("avg_aqi"), F.max("aqi").alias("max_aqi"), F.count(F.lit(1)).alias("n_readings"),
        F.count_distinct("city").alias("n_cities"), F.count_distinct("state").alias("n_states"),
    ).first()
    assert abs(got.avg_aqi - exact.avg_aqi) < 1e-9
    assert (got.max_aqi, got.n_readings) == (exact.max_aqi, exact.n_readings)
    for col in ("n_cities", "n_states"):
        assert abs(got[col] - exact[col]) <= 0.05 * exact[col]
