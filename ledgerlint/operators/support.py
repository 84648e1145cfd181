"""Reporting-support tickets: summaries, metric evidence and investigations.

Ticket ids of the standing investigations are parameters with the usual
defaults, so the same jobs work on any ticket table.  Report figures enter as
one-row scalar subqueries or as a bounded broadcast lookup, never by pairing
tickets with report rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint import schemas
from ledgerlint.functions.numeric import MONEY2, round2
from ledgerlint.operators.issues import to_metric_rows
from ledgerlint.operators.kpis import DATA_QUALITY_KPI_COLUMNS, EXECUTIVE_KPI_COLUMNS

HEAD = ["ticket_id", "category", "affected_report", "issue_summary"]
DEFAULT_ACTION = "Review ticket manually."
HIGH = "High"


def _ticket(tickets: DataFrame, ticket_id: str) -> DataFrame:
    return tickets.where(F.col("ticket_id") == ticket_id)


def _scalar(df: DataFrame, column: str) -> Column:
    return df.select(column).scalar()


def support_ticket_summary(tickets: DataFrame) -> DataFrame:
    return (
        tickets.groupBy("category", "priority")
        .agg(F.count(F.lit(1)).alias("ticket_count"))
        .orderBy(F.col("ticket_count").desc(), F.col("priority").asc_nulls_first(), F.col("category").asc_nulls_last())
    )


def high_priority_tickets(tickets: DataFrame) -> DataFrame:
    return (
        tickets.where(F.col("priority") == HIGH)
        .select(*HEAD[:2], "priority", "affected_report", "issue_summary", "linked_metric", "current_status")
        .orderBy("ticket_id")
    )


def ticket_priority_summary(tickets: DataFrame) -> DataFrame:
    return (
        tickets.where(F.col("priority").isNotNull())
        .groupBy("priority")
        .agg(F.count(F.lit(1)).alias("ticket_count"), F.count_distinct("affected_report").alias("affected_reports"))
        .orderBy(F.col("ticket_count").desc(), "priority")
    )


def ticket_category_summary(tickets: DataFrame) -> DataFrame:
    return (
        tickets.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("ticket_count"),
            F.count_if(F.col("priority") == HIGH).alias("high_priority_count"),
            F.count_distinct("affected_report").alias("affected_reports"),
        )
        .orderBy(F.col("ticket_count").desc(), F.col("high_priority_count").desc(), "category")
    )


def ticket_recommendations(tickets: DataFrame, actions: DataFrame) -> DataFrame:
    """Every ticket with its recorded action, or a manual-review default.

    Actions are reduced to one per ticket (the latest edit) before the join,
    so a repeated action row can never repeat a ticket.
    """
    latest = (
        actions.where(F.col("recommended_action").isNotNull())
        .groupBy("ticket_id")
        .agg(F.max_by("recommended_action", F.struct("updated_at", "recommended_action")).alias("_action"))
    )
    return (
        tickets.join(latest, "ticket_id", "left")
        .select(
            "ticket_id", "category", "priority", "affected_report", "linked_metric",
            F.coalesce(F.col("_action"), F.lit(DEFAULT_ACTION)).alias("recommended_action"),
        )
        .orderBy("ticket_id")
    )


def metric_lookup(executive: DataFrame, data_quality: DataFrame) -> DataFrame:
    """``metric, value, metric_source`` for every column of the two KPI summaries.

    The executive summary wins for names both reports carry.  At most 27 rows.
    """
    dq_only = [c for c in DATA_QUALITY_KPI_COLUMNS if c not in EXECUTIVE_KPI_COLUMNS]
    return (
        to_metric_rows(executive, EXECUTIVE_KPI_COLUMNS).withColumn("metric_source", F.lit("executive_kpi_summary"))
        .unionByName(
            to_metric_rows(data_quality, dq_only).withColumn("metric_source", F.lit("data_quality_kpi_summary"))
        )
    )


def refresh_ticket_metrics(tickets: DataFrame, executive: DataFrame, data_quality: DataFrame) -> DataFrame:
    """Each ticket's linked metric filled with its current value."""
    lookup = F.broadcast(metric_lookup(executive, data_quality))
    return tickets.join(lookup, tickets["linked_metric"] == lookup["metric"], "left").select(
        "ticket_id", "category", "priority", "linked_metric", "metric_source", F.col("value").alias("metric_value")
    )


NET_SALES_MATCH = "Net sales matches completed sales minus cancelled amount"
NET_SALES_MISMATCH = "Net sales mismatch requires investigation"


def revenue_reconciliation(tickets: DataFrame, executive: DataFrame, ticket_id: str = "RPT-001") -> DataFrame:
    done = _scalar(executive, "total_completed_sales_amount")
    cancelled = _scalar(executive, "total_cancelled_amount")
    net = _scalar(executive, "net_sales_after_cancellations")
    out = _ticket(tickets, ticket_id).select(
        *HEAD,
        done.cast(MONEY2).alias("total_completed_sales_amount"),
        cancelled.cast(MONEY2).alias("total_cancelled_amount"),
        net.cast(MONEY2).alias("net_sales_after_cancellations"),
    )
    recalculated = round2(F.col("total_completed_sales_amount") - F.col("total_cancelled_amount"))
    return out.withColumn("recalculated_net_sales", recalculated).withColumn(
        "investigation_result",
        F.when(
            F.col("recalculated_net_sales") == F.col("net_sales_after_cancellations"), F.lit(NET_SALES_MATCH)
        ).otherwise(F.lit(NET_SALES_MISMATCH)),
    )


def customer_id_impact(
    tickets: DataFrame, data_quality: DataFrame, coverage: DataFrame, ticket_id: str = "RPT-002"
) -> DataFrame:
    missing = coverage.where(F.col("customer_id_status") == schemas.MISSING_CUSTOMER_ID)
    return _ticket(tickets, ticket_id).select(
        *HEAD,
        _scalar(data_quality, "missing_customer_id_rows").alias("missing_customer_id_rows"),
        _scalar(data_quality, "missing_customer_id_rate_percent").alias("missing_customer_id_rate_percent"),
        _scalar(missing, "customer_id_status").alias("customer_id_status"),
        _scalar(missing, "transaction_lines").alias("transaction_lines"),
        _scalar(missing, "completed_sales_amount").alias("completed_sales_amount"),
    )


def _with_report_row(tickets: DataFrame, ticket_id: str, row: DataFrame, columns: list[str]) -> DataFrame:
    """The ticket with the columns of a report's single matching row; no row if either is absent."""
    out = _ticket(tickets, ticket_id).select(*HEAD, *[_scalar(row, c).alias(c) for c in columns])
    return out.where(F.col(columns[1]).isNotNull())


def duplicate_row_impact(tickets: DataFrame, duplicate_summary: DataFrame, ticket_id: str = "RPT-003") -> DataFrame:
    row = duplicate_summary.where(F.col("is_duplicate_row"))
    return _with_report_row(tickets, ticket_id, row, ["is_duplicate_row", "row_count", "completed_sales_amount"])


def cancellation_explanation(tickets: DataFrame, status_summary: DataFrame, ticket_id: str = "RPT-004") -> DataFrame:
    row = status_summary.where(F.col("transaction_status") == schemas.CANCELLED)
    return _with_report_row(
        tickets, ticket_id, row, ["transaction_status", "row_count", "completed_sales_amount", "cancelled_amount"]
    )


def invalid_price_review(tickets: DataFrame, price_summary: DataFrame, ticket_id: str = "RPT-005") -> DataFrame:
    row = price_summary.where(F.col("is_zero_or_negative_unit_price"))
    return _with_report_row(tickets, ticket_id, row, ["is_zero_or_negative_unit_price", "row_count", "raw_line_revenue"])


def _fmt(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.format_number(c, 2), F.lit("n/a"))


def _fmt_count(col: str) -> Column:
    return F.coalesce(F.format_number(F.col(col), 0), F.lit("n/a"))


FINDING_COLUMNS = [
    "ticket_id", "issue_type", "investigation_result", "key_metric", "key_value", "evidence",
    "recommended_action", "priority", "affected_report", "current_status", "business_impact",
]


def investigation_findings(
    tickets: DataFrame, revenue: DataFrame, customers: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Report-ready findings of the revenue, missing-customer and duplicate investigations."""
    rev = revenue.select(
        "ticket_id",
        F.lit("Revenue mismatch").alias("issue_type"),
        F.col("investigation_result"),
        F.lit("net_sales_after_cancellations").alias("key_metric"),
        F.col("recalculated_net_sales").cast(MONEY2).alias("key_value"),
        F.concat(
            F.lit("Completed sales of "), _fmt("total_completed_sales_amount"),
            F.lit(" less cancellations of "), _fmt("total_cancelled_amount"),
            F.lit(" give "), _fmt("recalculated_net_sales"),
            F.lit("; the summary shows "), _fmt("net_sales_after_cancellations"), F.lit("."),
        ).alias("evidence"),
        F.lit("State on the report that net sales subtract cancellations and returns from completed sales.").alias(
            "recommended_action"
        ),
    )
    cust = customers.select(
        "ticket_id",
        F.lit("Missing customer IDs").alias("issue_type"),
        F.when(F.col("missing_customer_id_rows") > 0, F.lit("Lines without a customer ID confirmed"))
        .otherwise(F.lit("No lines without a customer ID"))
        .alias("investigation_result"),
        F.lit("missing_customer_id_rate_percent").alias("key_metric"),
        F.col("missing_customer_id_rate_percent").cast(MONEY2).alias("key_value"),
        F.concat(
            _fmt_count("missing_customer_id_rows"), F.lit(" lines ("), _fmt("missing_customer_id_rate_percent"),
            F.lit("%) have no customer ID and carry "), _fmt("completed_sales_amount"),
            F.lit(" of completed sales."),
        ).alias("evidence"),
        F.lit("Show sales without a customer ID as their own group in customer reports.").alias("recommended_action"),
    )
    dup = duplicates.select(
        "ticket_id",
        F.lit("Duplicate row risk").alias("issue_type"),
        F.lit("Repeated lines are flagged and still counted in every total").alias("investigation_result"),
        F.lit("duplicate_row_summary").alias("key_metric"),
        F.col("row_count").cast(MONEY2).alias("key_value"),
        F.concat(
            _fmt_count("row_count"), F.lit(" lines repeat another line and carry "), _fmt("completed_sales_amount"),
            F.lit(" of completed sales."),
        ).alias("evidence"),
        F.lit("Review flagged duplicates with the order team before excluding any from totals.").alias(
            "recommended_action"
        ),
    )
    details = tickets.select("ticket_id", "priority", "affected_report", "current_status", "business_impact")
    findings = rev.unionByName(cust).unionByName(dup)
    return findings.join(details, "ticket_id", "left").select(FINDING_COLUMNS).orderBy("ticket_id")


def ticket_metric_drift(tickets: DataFrame, history: DataFrame) -> DataFrame:
    """Each ticket's linked metric as published when it was created, and as published last.

    Captures are reduced to the last one of each metric and day, so neither
    the captures nor the tickets of a popular metric are ordered one by one.
    """
    reports = history.where(F.col("report_name").isin("executive_kpi_summary", "data_quality_kpi_summary"))
    # The executive summary comes first, and it also has the greater name.
    sources = reports.groupBy("metric").agg(F.max("report_name").alias("metric_source"))
    daily = (
        reports.where(F.col("value").isNotNull())
        .groupBy("report_name", "metric", F.to_date("captured_at").alias("day"))
        .agg(F.max(F.struct("captured_at", "capture_id", "value")).alias("capture"))
        .withColumnRenamed("report_name", "metric_source")
        .join(sources, ["metric", "metric_source"], "left_semi")
        .drop("metric_source")
    )
    asked = tickets.select(F.col("linked_metric").alias("metric"), F.col("created_date").alias("day")).distinct()
    by_day = Window.partitionBy("metric").orderBy("day")  # up to and with the day itself
    known = (
        daily.unionByName(asked, allowMissingColumns=True)
        .withColumn("then", F.last("capture", ignorenulls=True).over(by_day))
        .where(F.col("capture").isNull())
        .select("metric", "day", "then")
    )
    now = daily.groupBy("metric").agg(F.max("capture").alias("now"))
    metric = F.col("linked_metric") == F.col("metric")
    return (
        tickets.join(sources, metric, "left").drop("metric")
        .join(now, metric, "left").drop("metric")
        .join(known, metric & (F.col("created_date") == F.col("day")), "left")
        .select(
            "ticket_id", "created_date", "linked_metric", "metric_source",
            F.col("then.value").alias("value_at_creation"),
            F.col("then.captured_at").alias("captured_at_creation"),
            F.col("now.value").alias("current_value"),
            F.col("now.captured_at").alias("current_captured_at"),
            (F.col("now.value") - F.col("then.value")).alias("value_change"),
        )
    )


# Reference definitions in DuckDB SQL over the support tables and ``metric_history``.
SUPPORT_SQL = {
    "support_ticket_summary": """
SELECT category, priority, count(*)::BIGINT AS ticket_count FROM support_tickets GROUP BY 1, 2
ORDER BY ticket_count DESC, priority NULLS FIRST, category NULLS LAST""",
    "high_priority_tickets": """
SELECT ticket_id, category, priority, affected_report, issue_summary, linked_metric, current_status
FROM support_tickets WHERE priority = 'High' ORDER BY ticket_id""",
    "ticket_priority_summary": """
SELECT priority, count(*)::BIGINT AS ticket_count, count(DISTINCT affected_report)::BIGINT AS affected_reports
FROM support_tickets WHERE priority IS NOT NULL GROUP BY 1 ORDER BY ticket_count DESC, priority""",
    "ticket_category_summary": """
SELECT category, count(*)::BIGINT AS ticket_count, count_if(priority = 'High')::BIGINT AS high_priority_count,
  count(DISTINCT affected_report)::BIGINT AS affected_reports
FROM support_tickets WHERE category IS NOT NULL GROUP BY 1
ORDER BY ticket_count DESC, high_priority_count DESC, category""",
    "ticket_recommendations": """
WITH a AS (
  SELECT ticket_id, arg_max(recommended_action, (updated_at, recommended_action)) AS action
  FROM ticket_actions WHERE recommended_action IS NOT NULL GROUP BY 1)
SELECT t.ticket_id, t.category, t.priority, t.affected_report, t.linked_metric,
  coalesce(a.action, 'Review ticket manually.') AS recommended_action
FROM support_tickets t LEFT JOIN a ON t.ticket_id = a.ticket_id ORDER BY t.ticket_id""",
    "ticket_metric_drift": """
WITH sourced AS (
  SELECT ticket_id, created_date, linked_metric,
    CASE WHEN linked_metric IN (SELECT metric FROM metric_history WHERE report_name = 'executive_kpi_summary')
         THEN 'executive_kpi_summary'
         WHEN linked_metric IN (SELECT metric FROM metric_history WHERE report_name = 'data_quality_kpi_summary')
         THEN 'data_quality_kpi_summary' END AS metric_source
  FROM support_tickets
), captures AS (SELECT * FROM metric_history WHERE value IS NOT NULL),
joined AS (
  SELECT t.ticket_id, t.created_date, t.linked_metric, t.metric_source,
    arg_max(h.value, (h.captured_at, h.capture_id)) FILTER (h.captured_at::DATE <= t.created_date) AS old_value,
    max(h.captured_at) FILTER (h.captured_at::DATE <= t.created_date) AS old_time,
    arg_max(h.value, (h.captured_at, h.capture_id)) AS new_value, max(h.captured_at) AS new_time
  FROM sourced t LEFT JOIN captures h ON h.report_name = t.metric_source AND h.metric = t.linked_metric GROUP BY ALL
)
SELECT *, new_value - old_value FROM joined""",
}
