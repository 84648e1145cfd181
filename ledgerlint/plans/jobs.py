"""Job entry points: each takes a Spark session and an input folder.

The input folder holds the raw tables (``invoice_lines``, ``support_tickets``,
``ticket_actions``, ``metric_snapshots``) as Parquet.  Jobs over the cleaned
data read the fact and its derived tables from the input's
:class:`~ledgerlint.plans.workspace.Workspace`, which writes each of them once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint import schemas
from ledgerlint.operators import (
    customers,
    demand,
    dimensions,
    insights,
    issues,
    kpis,
    products,
    profiling,
    reports,
    returns,
    sales,
    support,
    ticket_actions,
    trends,
    validation,
)
from ledgerlint.operators.cleaning import clean_transactions, parse_invoice_timestamp
from ledgerlint.plans import layout
from ledgerlint.plans.workspace import Workspace
from ledgerlint.sources import tables, workbooks
from ledgerlint.streaming import metric_alerts


def _ws(spark: SparkSession, input_dir: str) -> Workspace:
    return Workspace(spark, input_dir)


# -- cleaning ----------------------------------------------------------------------------


def clean_invoice_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 27-column transactions fact, written once partitioned by month and read back."""
    return _ws(spark, input_dir).transactions()


def clean_workbook_invoices(spark: SparkSession, input_dir: str) -> DataFrame:
    """The fact of the lines in ``invoice_workbooks``, each traced to its file and row; written once."""
    ws = Workspace(spark, input_dir, source_table="invoice_workbooks")

    def build() -> DataFrame:
        files = spark.read.parquet(tables.table_path(input_dir, "invoice_workbooks"))
        # Lines are written as decoded, so that no workbook is parsed twice.
        lines = ws.save_run("workbook_lines", workbooks.decode_workbooks(files))
        return clean_transactions(workbooks.in_file_order(lines, files), trace=["file_name", "sheet_row"])

    return ws.materialize("workbook_transactions", build, schemas.WORKBOOK_TRANSACTIONS)


def normalize_raw_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return clean_invoice_lines(spark, input_dir).select(schemas.NORMALIZED_COLUMNS)


def quality_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    return clean_invoice_lines(spark, input_dir).select("raw_row_id", *schemas.FLAG_COLUMNS)


def line_status_amounts(spark: SparkSession, input_dir: str) -> DataFrame:
    return clean_invoice_lines(spark, input_dir).select(
        "raw_row_id", "transaction_status", "line_revenue", "completed_sales_amount", "cancelled_amount"
    )


def build_product_dimension(spark: SparkSession, input_dir: str) -> DataFrame:
    return _ws(spark, input_dir).products()


def build_customer_dimension(spark: SparkSession, input_dir: str) -> DataFrame:
    return _ws(spark, input_dir).customers()


def build_issue_log(spark: SparkSession, input_dir: str) -> DataFrame:
    return _ws(spark, input_dir).issue_log()


def build_cleaning_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return _ws(spark, input_dir).cleaning_summary()


def duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.duplicate_groups(clean_invoice_lines(spark, input_dir))


def layout_fact_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows per month partition of the written fact, counted by reading it back."""
    return layout.partition_row_counts(clean_invoice_lines(spark, input_dir))


def late_arrival_summary(spark: SparkSession, input_dir: str, threshold_hours: float = 24.0) -> DataFrame:
    """Landing delay per invoice month; only the two time columns are parsed."""
    raw = _ws(spark, input_dir).raw_lines()
    ts = parse_invoice_timestamp("InvoiceDate")
    normalized = raw.select(
        ts.alias("invoice_date"), F.date_format(ts, "yyyy-MM").alias("invoice_year_month"), "loaded_at"
    )
    return reports.late_arrival_summary(normalized, threshold_hours)


# -- KPIs ---------------------------------------------------------------------------------


def executive_kpi_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return kpis.executive_kpi_summary(clean_invoice_lines(spark, input_dir))


def core_kpi_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return kpis.core_kpi_summary(clean_invoice_lines(spark, input_dir))


def monthly_kpi_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return kpis.monthly_kpi_summary(clean_invoice_lines(spark, input_dir))


def data_quality_kpi_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    ws = _ws(spark, input_dir)
    return kpis.data_quality_kpi_summary(ws.transactions(), ws.issue_log())


def executive_kpi_long(spark: SparkSession, input_dir: str) -> DataFrame:
    return insights.executive_kpi_long(executive_kpi_summary(spark, input_dir))


def approx_distinct_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    return kpis.approx_distinct_kpis(clean_invoice_lines(spark, input_dir))


def approx_monthly_distinct_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    return kpis.approx_monthly_distinct_counts(clean_invoice_lines(spark, input_dir))


def revenue_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return insights.revenue_summary(clean_invoice_lines(spark, input_dir))


def missing_customer_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return insights.missing_customer_summary(clean_invoice_lines(spark, input_dir))


def peak_months(spark: SparkSession, input_dir: str) -> DataFrame:
    return insights.peak_months(monthly_kpi_summary(spark, input_dir))


def kpi_headlines(spark: SparkSession, input_dir: str) -> DataFrame:
    return insights.kpi_headlines(
        executive_kpi_summary(spark, input_dir),
        top_countries_by_sales(spark, input_dir),
        top_products_by_sales(spark, input_dir),
    )


def customer_sales_share(spark: SparkSession, input_dir: str) -> DataFrame:
    return insights.customer_sales_share(customer_id_coverage(spark, input_dir))


def duplicate_review(spark: SparkSession, input_dir: str) -> DataFrame:
    return insights.duplicate_review(clean_invoice_lines(spark, input_dir))


def dashboard_series(spark: SparkSession, input_dir: str) -> DataFrame:
    return insights.dashboard_series(
        monthly_kpi_summary(spark, input_dir),
        top_countries_by_sales(spark, input_dir),
        top_products_by_sales(spark, input_dir),
        data_quality_issue_summary(spark, input_dir),
        customer_id_coverage(spark, input_dir),
    )


# -- reports --------------------------------------------------------------------------------


def transaction_status_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.transaction_status_summary(clean_invoice_lines(spark, input_dir))


def monthly_sales_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.monthly_sales_trend(clean_invoice_lines(spark, input_dir))


def top_countries_by_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.top_countries_by_sales(clean_invoice_lines(spark, input_dir))


def top_products_by_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    ws = _ws(spark, input_dir)
    return reports.top_products_by_sales(ws.transactions(), ws.products())


def cancellations_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.cancellations_by_month(clean_invoice_lines(spark, input_dir))


def data_issue_revenue_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.data_issue_revenue_impact(clean_invoice_lines(spark, input_dir))


def customer_id_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.customer_id_coverage(clean_invoice_lines(spark, input_dir))


def data_quality_issue_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.data_quality_issue_summary(build_issue_log(spark, input_dir))


def missing_customer_by_country(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.missing_customer_by_country(clean_invoice_lines(spark, input_dir))


def completed_sales_by_customer_id_status(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.completed_sales_by_customer_id_status(clean_invoice_lines(spark, input_dir))


def duplicate_row_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.duplicate_row_summary(clean_invoice_lines(spark, input_dir))


def cancelled_returns_by_country(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.cancelled_returns_by_country(clean_invoice_lines(spark, input_dir))


def unit_price_issue_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.unit_price_issue_summary(clean_invoice_lines(spark, input_dir))


def data_issues_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.data_issues_by_month(clean_invoice_lines(spark, input_dir))


def top_invoices_by_issues(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.top_invoices_by_issues(build_issue_log(spark, input_dir))


def monthly_country_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.monthly_country_sales(clean_invoice_lines(spark, input_dir))


def country_quality_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.country_quality_scorecard(clean_invoice_lines(spark, input_dir))


def product_quality_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.product_quality_scorecard(clean_invoice_lines(spark, input_dir))


def invoice_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.invoice_totals(clean_invoice_lines(spark, input_dir))


def customer_monthly_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.customer_monthly_sales(clean_invoice_lines(spark, input_dir))


def top_customers_by_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    ws = _ws(spark, input_dir)
    return reports.top_customers_by_sales(ws.transactions(), ws.customers())


def description_variants(spark: SparkSession, input_dir: str) -> DataFrame:
    ws = _ws(spark, input_dir)
    return dimensions.description_variants(ws.transactions(), ws.products())


def customer_country_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    ws = _ws(spark, input_dir)
    return dimensions.customer_country_conflicts(ws.transactions(), ws.customers())


def monthly_issue_type_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.monthly_issue_type_counts(clean_invoice_lines(spark, input_dir))


def customer_retention_cohorts(spark: SparkSession, input_dir: str) -> DataFrame:
    return customers.customer_retention_cohorts(clean_invoice_lines(spark, input_dir))


def customer_value_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    return customers.customer_value_segments(clean_invoice_lines(spark, input_dir))


def product_price_outliers(spark: SparkSession, input_dir: str, factor: float = 5) -> DataFrame:
    return products.product_price_outliers(clean_invoice_lines(spark, input_dir), factor)


def products_bought_together(spark: SparkSession, input_dir: str, min_invoices: int = 10) -> DataFrame:
    return products.products_bought_together(clean_invoice_lines(spark, input_dir), min_invoices)


def returns_by_product(spark: SparkSession, input_dir: str) -> DataFrame:
    return returns.returns_by_product(clean_invoice_lines(spark, input_dir))


def match_returns_to_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    return returns.match_returns_to_sales(clean_invoice_lines(spark, input_dir))


def monthly_country_quality_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    return trends.monthly_country_quality_trend(clean_invoice_lines(spark, input_dir))


def month_close_restatements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reads the raw lines, which hold the landing times."""
    return trends.month_close_restatements(_ws(spark, input_dir).raw_lines())


def customer_cancellation_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.customer_cancellation_rates(clean_invoice_lines(spark, input_dir))


def explain_sales_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    return sales.explain_sales_changes(clean_invoice_lines(spark, input_dir))


def daily_sales_alerts(spark: SparkSession, input_dir: str, factor: float = 4) -> DataFrame:
    return sales.daily_sales_alerts(clean_invoice_lines(spark, input_dir), factor)


def recover_held_back_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    return sales.recover_held_back_sales(clean_invoice_lines(spark, input_dir))


def forecast_product_demand(spark: SparkSession, input_dir: str) -> DataFrame:
    return demand.forecast_product_demand(clean_invoice_lines(spark, input_dir))


def recommend_products(spark: SparkSession, input_dir: str) -> DataFrame:
    return demand.recommend_products(clean_invoice_lines(spark, input_dir))


# -- profiling --------------------------------------------------------------------------------


def profile_raw_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    from ledgerlint.sources.tables import read_table

    return profiling.profile_columns(read_table(spark, input_dir, "invoice_lines"))


def profile_value_formats(spark: SparkSession, input_dir: str) -> DataFrame:
    return profiling.profile_value_formats(_ws(spark, input_dir).raw_lines())


def table_shapes(spark: SparkSession, input_dir: str) -> DataFrame:
    ws = _ws(spark, input_dir)
    return profiling.table_shapes(
        {
            "transactions": ws.transactions(),
            "products": ws.products(),
            "customers": ws.customers(),
            "data_quality_issues": ws.issue_log(),
            "cleaning_summary": ws.cleaning_summary(),
        }
    )


def preview_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    from ledgerlint.sources.tables import read_table

    return profiling.preview_rows(read_table(spark, input_dir, "invoice_lines"))


def value_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    ws = _ws(spark, input_dir)
    return profiling.value_counts(
        {
            "transaction_status": (ws.transactions(), "transaction_status"),
            "issue_type": (ws.issue_log(), "issue_type"),
        }
    )


# -- support tickets ------------------------------------------------------------------------------


def support_ticket_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return support.support_ticket_summary(_ws(spark, input_dir).support_tickets())


def high_priority_tickets(spark: SparkSession, input_dir: str) -> DataFrame:
    return support.high_priority_tickets(_ws(spark, input_dir).support_tickets())


def ticket_priority_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return support.ticket_priority_summary(_ws(spark, input_dir).support_tickets())


def ticket_category_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return support.ticket_category_summary(_ws(spark, input_dir).support_tickets())


def ticket_recommendations(spark: SparkSession, input_dir: str) -> DataFrame:
    ws = _ws(spark, input_dir)
    return support.ticket_recommendations(ws.support_tickets(), ws.ticket_actions())


def suggest_ticket_actions(spark: SparkSession, input_dir: str) -> DataFrame:
    ws = _ws(spark, input_dir)
    return ticket_actions.suggest_ticket_actions(ws.support_tickets(), ws.ticket_actions())


def refresh_ticket_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    ws = _ws(spark, input_dir)
    evidence = support.refresh_ticket_metrics(
        ws.support_tickets(), ws.executive_kpis(), data_quality_kpi_summary(spark, input_dir)
    )
    return ws.save_run("ticket_evidence", evidence)


def ticket_metric_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    ws = _ws(spark, input_dir)
    return support.ticket_metric_drift(ws.support_tickets(), ws.metric_history())


def stream_metric_alerts(spark: SparkSession, input_dir: str, threshold: float = 5) -> DataFrame:
    """Figures of ``metric_history`` that jumped, read as a stream that resumes where it stopped."""
    ws = Workspace(spark, input_dir, source_table="metric_history")
    # A stream reads a table that is a single file only by a pattern; this one matches no other name.
    landing = tables.table_path(input_dir, "{metric_history}")
    captures = metric_alerts.run_capture_stream(
        spark, landing, f"{ws.base}/captures/kept", f"{ws.base}/captures/progress"
    )
    return metric_alerts.metric_alerts(captures, threshold)


def revenue_reconciliation(spark: SparkSession, input_dir: str, ticket_id: str = "RPT-001") -> DataFrame:
    ws = _ws(spark, input_dir)
    return support.revenue_reconciliation(ws.support_tickets(), ws.executive_kpis(), ticket_id)


def customer_id_impact(spark: SparkSession, input_dir: str, ticket_id: str = "RPT-002") -> DataFrame:
    ws = _ws(spark, input_dir)
    return support.customer_id_impact(
        ws.support_tickets(), data_quality_kpi_summary(spark, input_dir), customer_id_coverage(spark, input_dir),
        ticket_id,
    )


def duplicate_row_impact(spark: SparkSession, input_dir: str, ticket_id: str = "RPT-003") -> DataFrame:
    ws = _ws(spark, input_dir)
    return support.duplicate_row_impact(ws.support_tickets(), duplicate_row_summary(spark, input_dir), ticket_id)


def cancellation_explanation(spark: SparkSession, input_dir: str, ticket_id: str = "RPT-004") -> DataFrame:
    ws = _ws(spark, input_dir)
    return support.cancellation_explanation(
        ws.support_tickets(), transaction_status_summary(spark, input_dir), ticket_id
    )


def invalid_price_review(spark: SparkSession, input_dir: str, ticket_id: str = "RPT-005") -> DataFrame:
    ws = _ws(spark, input_dir)
    return support.invalid_price_review(ws.support_tickets(), unit_price_issue_summary(spark, input_dir), ticket_id)


def investigation_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    ws = _ws(spark, input_dir)
    ws.save_run("ticket_priority_summary", ticket_priority_summary(spark, input_dir))
    ws.save_run("ticket_category_summary", ticket_category_summary(spark, input_dir))
    findings = support.investigation_findings(
        ws.support_tickets(),
        revenue_reconciliation(spark, input_dir),
        customer_id_impact(spark, input_dir),
        duplicate_row_impact(spark, input_dir),
    )
    return ws.save_run("investigation_findings", findings)


# -- validation ---------------------------------------------------------------------------------


#: The datasets that validation looks at.
VALIDATED = {
    "transactions": schemas.TRANSACTIONS,
    "products": schemas.PRODUCTS,
    "customers": schemas.CUSTOMERS,
    "data_quality_issues": schemas.DATA_QUALITY_ISSUES,
    "cleaning_summary": schemas.METRIC_VALUE,
    "executive_kpi_summary": kpis.EXECUTIVE_KPI_SCHEMA,
}


def build_outputs(ws: Workspace) -> None:
    """Write the validated datasets that this input does not have yet."""
    for build in (ws.transactions, ws.products, ws.customers, ws.issue_log, ws.cleaning_summary, ws.executive_kpis):
        build()


def check_fact_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    return validation.check_fact_rules(clean_invoice_lines(spark, input_dir))


def check_dimension_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    ws = _ws(spark, input_dir)
    return validation.check_dimension_keys(ws.products(), ws.customers())


def reconcile_cleaning_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    ws = _ws(spark, input_dir)
    return validation.reconcile_cleaning_summary(ws.cleaning_summary(), ws.transactions(), ws.issue_log())


def reconcile_executive_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    ws = _ws(spark, input_dir)
    return validation.reconcile_executive_kpis(ws.executive_kpis(), ws.transactions())


def run_validation(ws: Workspace, scope: str = "full", sample_fraction: float = 0.1) -> DataFrame:
    """Check the datasets as they are written now, save results and summary as a new run, then gate on FAIL.

    Nothing is built here, so a missing dataset fails its check, and so does
    one with a file that can't be read.  With ``scope="sample"`` the fact is replaced by a seeded random sample of
    ``sample_fraction`` of its rows and the whole-data reconciliations are skipped.
    """
    faults = {
        name: validation.read_fault(ws.read_existing(name, schema)) if ws.committed_path(name) else validation.MISSING
        for name, schema in VALIDATED.items()
    }

    def load(name: str) -> DataFrame:
        df = ws.read_existing(name, VALIDATED[name])
        if scope == "sample" and name == "transactions":
            return df.sample(fraction=sample_fraction, seed=7)
        return df

    name = "validation_results" if scope == "full" else "validation_results_sample"
    saved = ws.save_run(name, validation.validation_results(ws.spark, faults, load, scope=scope))
    ws.save_run(name.replace("results", "summary"), validation.validation_summary(saved).coalesce(1))
    validation.gate(saved)
    return saved


def validation_suite(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the outputs an input lacks, then validate all of them."""
    ws = _ws(spark, input_dir)
    build_outputs(ws)
    return run_validation(ws, "full")


def validation_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return validation.validation_summary(validation_suite(spark, input_dir))


def validate_sample_scope(spark: SparkSession, input_dir: str, sample_fraction: float = 0.1) -> DataFrame:
    ws = _ws(spark, input_dir)
    build_outputs(ws)
    return run_validation(ws, "sample", sample_fraction)


def reconcile_published_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    ws = _ws(spark, input_dir)
    lookup = (
        ws.cleaning_summary().select(F.lit("cleaning_summary").alias("report_name"), "metric", F.col("value").alias("actual"))
        .unionByName(
            issues.to_metric_rows(ws.executive_kpis(), kpis.EXECUTIVE_KPI_COLUMNS).select(
                F.lit("executive_kpi_summary").alias("report_name"), "metric", F.col("value").alias("actual")
            )
        )
        .unionByName(
            issues.to_metric_rows(data_quality_kpi_summary(spark, input_dir), kpis.DATA_QUALITY_KPI_COLUMNS).select(
                F.lit("data_quality_kpi_summary").alias("report_name"), "metric", F.col("value").alias("actual")
            )
        )
    )
    return validation.reconcile_published_metrics(ws.metric_snapshots(), lookup)
