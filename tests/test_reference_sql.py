"""Every job with reference SQL returns exactly the rows DuckDB computes."""

from __future__ import annotations

import pytest

from ledgerlint.plans import jobs
from ledgerlint.plans.reference_sql import reference_queries
from tests.helpers import canon_rows, duckdb_over

QUERIES = reference_queries()


@pytest.fixture(scope="module")
def duck(sf001):
    return duckdb_over(sf001)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_reference_sql(spark, sf001, duck, name):
    got = canon_rows(getattr(jobs, name)(spark, sf001).collect())
    expected = canon_rows(duck.sql(QUERIES[name]).fetchall())
    assert got == expected


@pytest.mark.parametrize("name", [
    "executive_kpi_summary", "build_issue_log", "duplicate_groups", "invoice_totals", "match_returns_to_sales",
    "product_price_outliers", "customer_value_segments", "month_close_restatements", "ticket_metric_drift",
    "explain_sales_changes", "daily_sales_alerts", "recover_held_back_sales", "profile_value_formats",
    "suggest_ticket_actions", "recommend_products", "stream_metric_alerts",
])
def test_odd_tables_match_reference_sql(spark, data_root, name):
    odd = f"{data_root}/odd"
    got = canon_rows(getattr(jobs, name)(spark, odd).collect())
    expected = canon_rows(duckdb_over(odd).sql(QUERIES[name]).fetchall())
    assert got == expected
