"""Reference SQL for DuckDB, used to test the Spark jobs independently.

Each query is written over views of the cleaned outputs; :func:`with_outputs`
prefixes the definitions of those outputs (the fact, issue log and
dimensions) so the full text runs on DuckDB over the raw tables registered
as views under their own names.
"""

from __future__ import annotations

from ledgerlint.operators.cleaning import TRANSACTIONS_SQL
from ledgerlint.operators.customers import CUSTOMER_RETENTION_COHORTS_SQL, CUSTOMER_VALUE_SEGMENTS_SQL
from ledgerlint.operators.demand import RECOMMEND_PRODUCTS_SQL
from ledgerlint.operators.dimensions import CUSTOMER_DIMENSION_SQL, PRODUCT_DIMENSION_SQL
from ledgerlint.operators.issues import CLEANING_SUMMARY_SQL, ISSUE_LOG_SQL
from ledgerlint.operators.kpis import (
    CORE_KPI_SUMMARY_SQL,
    DATA_QUALITY_KPI_SUMMARY_SQL,
    EXECUTIVE_KPI_SUMMARY_SQL,
    MONTHLY_KPI_SUMMARY_SQL,
)
from ledgerlint.operators.products import PRODUCT_PRICE_OUTLIERS_SQL, PRODUCTS_BOUGHT_TOGETHER_SQL
from ledgerlint.operators.profiling import PROFILE_VALUE_FORMATS_SQL
from ledgerlint.operators.reports import REPORT_SQL
from ledgerlint.operators.returns import MATCH_RETURNS_TO_SALES_SQL, RETURNS_BY_PRODUCT_SQL
from ledgerlint.operators.sales import DAILY_SALES_ALERTS_SQL, EXPLAIN_SALES_CHANGES_SQL, RECOVER_HELD_BACK_SALES_SQL
from ledgerlint.operators.support import SUPPORT_SQL
from ledgerlint.operators.ticket_actions import SUGGEST_TICKET_ACTIONS_SQL
from ledgerlint.operators.trends import MONTH_CLOSE_RESTATEMENTS_SQL, MONTHLY_COUNTRY_QUALITY_TREND_SQL
from ledgerlint.streaming.metric_alerts import STREAM_METRIC_ALERTS_SQL


def with_outputs(sql: str) -> str:
    """``sql`` preceded by CTEs defining the cleaned outputs it may read."""
    return (
        f"WITH transactions AS ({TRANSACTIONS_SQL}),\n"
        f"data_quality_issues AS ({ISSUE_LOG_SQL}),\n"
        f"products AS ({PRODUCT_DIMENSION_SQL}),\n"
        f"customers AS ({CUSTOMER_DIMENSION_SQL})\n"
        f"SELECT * FROM ({sql})"
    )


def reference_queries() -> dict[str, str]:
    """Full DuckDB SQL text per query name."""
    over_outputs = {
        "clean_invoice_lines": "SELECT * FROM transactions",
        "build_issue_log": "SELECT * FROM data_quality_issues ORDER BY raw_row_id, issue_type",
        "build_product_dimension": "SELECT * FROM products",
        "build_customer_dimension": "SELECT * FROM customers",
        "build_cleaning_summary": CLEANING_SUMMARY_SQL,
        "executive_kpi_summary": EXECUTIVE_KPI_SUMMARY_SQL,
        "core_kpi_summary": CORE_KPI_SUMMARY_SQL,
        "monthly_kpi_summary": MONTHLY_KPI_SUMMARY_SQL,
        "data_quality_kpi_summary": DATA_QUALITY_KPI_SUMMARY_SQL,
        "customer_retention_cohorts": CUSTOMER_RETENTION_COHORTS_SQL,
        "customer_value_segments": CUSTOMER_VALUE_SEGMENTS_SQL,
        "product_price_outliers": PRODUCT_PRICE_OUTLIERS_SQL,
        "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
        "explain_sales_changes": EXPLAIN_SALES_CHANGES_SQL,
        "daily_sales_alerts": DAILY_SALES_ALERTS_SQL,
        "recover_held_back_sales": RECOVER_HELD_BACK_SALES_SQL,
        "recommend_products": RECOMMEND_PRODUCTS_SQL,
        "returns_by_product": RETURNS_BY_PRODUCT_SQL,
        "match_returns_to_sales": MATCH_RETURNS_TO_SALES_SQL,
        "monthly_country_quality_trend": MONTHLY_COUNTRY_QUALITY_TREND_SQL,
        "month_close_restatements": MONTH_CLOSE_RESTATEMENTS_SQL,
        **{k: v for k, v in REPORT_SQL.items() if k != "late_arrival_summary"},
    }
    out = {name: with_outputs(sql) for name, sql in over_outputs.items()}
    out["late_arrival_summary"] = REPORT_SQL["late_arrival_summary"]
    out["profile_value_formats"] = PROFILE_VALUE_FORMATS_SQL
    out["stream_metric_alerts"] = STREAM_METRIC_ALERTS_SQL
    out["suggest_ticket_actions"] = SUGGEST_TICKET_ACTIONS_SQL
    out.update(SUPPORT_SQL)
    return out
