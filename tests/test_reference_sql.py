"""Each job that has reference SQL returns the same rows as DuckDB running it."""

import pytest

from airlens import jobs
from tests.compare import all_reference_sql_names, assert_same, duckdb_rows, norm_rows, reference_sql

ORDERED = {
    "latest_readings", "state_summary", "top_states", "pollutant_summary", "hourly_series",
    "threshold_levels", "city_snapshot", "aqi_histogram", "category_share", "hour_of_day_counts",
    "pollutant_profile", "filter_options", "series_options", "top_cities", "recent_readings",
}

# The odd landing rows hold ties that SQL breaks at random.
TIED = {"merge_feed_into_readings", "reading_versions"}


@pytest.mark.parametrize("name", all_reference_sql_names())
def test_matches_reference_sql(spark, sf_dir, name):
    job = getattr(jobs, name)
    assert_same(job(spark, sf_dir), sf_dir, reference_sql(name), ordered=name in ORDERED)


@pytest.mark.parametrize("name", [n for n in all_reference_sql_names() if n not in TIED])
def test_odd_tables_match_reference_sql(spark, data_root, name):
    odd = f"{data_root}/odd"
    job = getattr(jobs, name)
    assert_same(job(spark, odd), odd, reference_sql(name), ordered=name in ORDERED)


def test_odd_merge_picks_an_allowed_winner(spark, data_root):
    """Landing rows tied on every ordering field may differ elsewhere; any of them may win."""
    odd = f"{data_root}/odd"
    sql = reference_sql("merge_feed_into_readings").replace(
        "row_number() OVER (PARTITION BY reading_id", "rank() OVER (PARTITION BY reading_id"
    )
    _, allowed_rows = duckdb_rows(odd, sql)
    allowed = {}
    for row in norm_rows(allowed_rows):
        allowed.setdefault(row[0], set()).add(row)
    got = norm_rows(jobs.merge_feed_into_readings(spark, odd).collect())
    assert sorted(r[0] for r in got if r[0] is not None) == sorted(k for k in allowed if k is not None)
    for row in got:
        if row[0] is not None:
            assert row in allowed[row[0]], row


def test_odd_last_versions_are_the_merged_readings(spark, data_root):
    odd = f"{data_root}/odd"
    merged = jobs.merge_feed_into_readings(spark, odd).where("reading_id IS NOT NULL")
    last = jobs.reading_versions(spark, odd).where("valid_to IS NULL").select(*merged.columns)
    assert last.exceptAll(merged).count() == merged.exceptAll(last).count() == 0
