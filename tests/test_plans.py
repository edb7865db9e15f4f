"""Physical plans: the time filter reaches the scan, columns are pruned, and no Python runs per row."""

import pytest

from airlens import jobs

WINDOWED = [
    "trailing_window", "state_summary", "top_states", "pollutant_summary", "hourly_series", "headline_metrics",
    "city_snapshot", "aqi_histogram", "category_share", "recent_readings", "filter_options", "window_status",
]
NO_PYTHON = WINDOWED + [
    "read_readings", "classify_aqi", "city_trailing_24h", "headline_history", "lateness_profile", "resent_readings",
    "headline_by_filter", "panels_for_requests", "landing_parse_audit", "feed_rejects_plan", "merge_plan",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _frame(spark, sf_dir, name):
    if name == "feed_rejects_plan":
        from airlens.sources.feed import feed_rejects
        return feed_rejects(jobs.feed_table(spark, sf_dir))
    if name == "merge_plan":
        from airlens.operators.merge import merge_feed_into_readings
        from airlens.sources.feed import parse_feed
        return merge_feed_into_readings(
            jobs.readings_table(spark, sf_dir), parse_feed(jobs.feed_table(spark, sf_dir), keep_raw=True)
        )
    return getattr(jobs, name)(spark, sf_dir)


@pytest.mark.parametrize("name", WINDOWED)
def test_time_filter_is_pushed_to_the_scan(spark, sf_dir, name):
    plan = _plan(getattr(jobs, name)(spark, sf_dir))
    assert "PushedFilters: [" in plan and "GreaterThan(fecha," in plan, plan


def test_projection_is_pruned(spark, sf_dir):
    plan = _plan(jobs.top_states(spark, sf_dir))
    assert "ReadSchema: struct<fecha:timestamp,estado:string,aqi:int>" in plan


@pytest.mark.parametrize("name", NO_PYTHON)
def test_no_python_in_the_plan(spark, sf_dir, name):
    plan = _plan(_frame(spark, sf_dir, name))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_name_keys_run_once_per_distinct_text(spark, sf_dir):
    plan = _plan(jobs.name_variants(spark, sf_dir))
    # The Python key function sits above the aggregation of distinct texts, not on raw rows.
    assert plan.index("ArrowEvalPython") < plan.rindex("HashAggregate")
