"""Every query with a fixed result equals its SQL statement, run by DuckDB over the same tables."""

import pytest

from reelhouse import jobs, sql_checks
from tests.conftest import as_bag, duck_over

# The catalogue of the odd data set has a reached page whose final attempt got no
# response, so every query that walks the catalogue must fail there.
WALKS = {
    "paged_json_scan", "json_fields", "semi_join_sold", "unnest_pairs", "distinct_urls", "url_lookup",
    "outer_join_films", "outer_join_sales", "stage_overwrite", "relevant_sales", "check_non_empty",
    "check_page_links", "not_in_composite", "insert_new", "distinct_film_dates", "correct_film_date",
    "refresh_on_version", "warehouse_merge", "sales_by_film_load", "publish_snapshot", "streaming_merge",
    "load_counts", "load_change_log", "changed_rows", "check_not_null", "version_conflicts",
    "stale_film_dates", "null_key_blockers", "unmatched_sales_quarantine", "not_in_single",
    "upsert_films", "film_catalog_load", "streaming_film_counts", "unmatched_poster_summary",
    "warehouse_history", "load_reconciliation",
}


@pytest.mark.parametrize("name", sorted(sql_checks.BY_QUERY))
def test_query_equals_sql(spark, small_dir, name):
    got = as_bag(getattr(jobs, name)(spark, small_dir).collect())
    want = as_bag(duck_over(small_dir).execute(sql_checks.BY_QUERY[name]).fetchall())
    assert got == want


@pytest.mark.parametrize("name", sorted(set(sql_checks.BY_QUERY) - WALKS))
def test_query_equals_sql_on_odd_rows(spark, odd_dir, name):
    got = as_bag(getattr(jobs, name)(spark, odd_dir).collect())
    want = as_bag(duck_over(odd_dir).execute(sql_checks.BY_QUERY[name]).fetchall())
    assert got == want


@pytest.mark.parametrize("name", ["paged_json_scan", "relevant_sales", "sales_by_film_load"])
def test_walk_fails_on_a_reached_page_without_response(spark, odd_dir, name):
    with pytest.raises(Exception, match="final status is not 200"):
        getattr(jobs, name)(spark, odd_dir).collect()


@pytest.mark.parametrize("name", ["sales_by_film_load", "warehouse_merge", "not_in_composite", "load_counts"])
def test_merge_equals_sql_at_larger_scale(spark, medium_dir, name):
    got = as_bag(getattr(jobs, name)(spark, medium_dir).collect())
    want = as_bag(duck_over(medium_dir).execute(sql_checks.BY_QUERY[name]).fetchall())
    assert got == want
