"""Publishing jobs and the end-to-end refresh.

The refresh runs every stage from raw lines and tickets to published tables,
report tables, ticket evidence, findings and the validation gate.  The fact
and what derives from it are written once per input, so a refresh stopped
part-way resumes where it stopped; validation and ticket evidence run anew.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ledgerlint.operators import validation
from ledgerlint.plans import jobs, layout, storage
from ledgerlint.plans.workspace import Workspace
from ledgerlint.sources import catalog, csv

CORE_TABLES = ["transactions", "products", "customers", "data_quality_issues", "cleaning_summary", "support_tickets"]
REPORT_TABLES = [
    "executive_kpi_summary", "data_quality_kpi_summary", "customer_id_coverage", "duplicate_row_summary",
    "transaction_status_summary", "unit_price_issue_summary",
]


def _saved(ws: Workspace, name: str, build) -> DataFrame:
    """Write a stage output once in the workspace and read it back."""
    probe = build()
    return ws.materialize(name, lambda: probe, probe.schema)


def line_tables(ws: Workspace) -> dict[str, DataFrame]:
    """The core tables that derive from invoice lines."""
    return {
        "transactions": ws.transactions(),
        "products": ws.products(),
        "customers": ws.customers(),
        "data_quality_issues": ws.issue_log(),
        "cleaning_summary": ws.cleaning_summary(),
    }


def core_tables(ws: Workspace) -> dict[str, DataFrame]:
    return {**line_tables(ws), "support_tickets": ws.support_tickets()}


def report_tables(ws: Workspace) -> dict[str, DataFrame]:
    spark, src = ws.spark, ws.input_dir
    builders = {
        "executive_kpi_summary": lambda: ws.executive_kpis(),
        "data_quality_kpi_summary": lambda: jobs.data_quality_kpi_summary(spark, src),
        "customer_id_coverage": lambda: jobs.customer_id_coverage(spark, src),
        "duplicate_row_summary": lambda: jobs.duplicate_row_summary(spark, src),
        "transaction_status_summary": lambda: jobs.transaction_status_summary(spark, src),
        "unit_price_issue_summary": lambda: jobs.unit_price_issue_summary(spark, src),
    }
    return {name: _saved(ws, f"report_{name}", build) for name, build in builders.items()}


def publish(ws: Workspace, tables: dict[str, DataFrame]) -> DataFrame:
    """Point table names at the files already written, so nothing is copied; returns their row counts, counted now."""
    spark, counts = ws.spark, []
    for name, df in tables.items():
        if path := ws.committed_path(name):
            partition = layout.PARTITION_COLUMN if name == "transactions" else None
            counts.append((name, catalog.publish_written(spark, name, path, df.schema, partition)))
        else:  # read as it landed, not written by the library
            counts.append((name, catalog.publish_table(spark, name, df)))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def publish_tables(spark: SparkSession, input_dir: str, mode: str = catalog.REPLACE) -> DataFrame:
    """Publish the six core datasets as named tables; returns their row counts.

    A replaced fact keeps its month partitions.
    """
    ws = Workspace(spark, input_dir)
    tables = core_tables(ws)
    return publish(ws, tables) if mode == catalog.REPLACE else catalog.publish_tables(spark, tables, mode)


def materialize_reports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Save the six report tables that ticket investigations read, as named tables."""
    ws = Workspace(spark, input_dir)
    return catalog.publish_tables(spark, report_tables(ws))


def export_folder(spark: SparkSession, input_dir: str) -> str:
    """Where the exports of an input folder are, whatever lines land there."""
    place = hashlib.sha256(input_dir.rstrip("/").encode()).hexdigest()[:20]
    return f"{storage.checkpoint_root(spark)}/ledgerlint/exports/{place}"


def export_report_csv(spark: SparkSession, input_dir: str, folder: str | None = None) -> DataFrame:
    """Export report tables and cleaning outputs as headered CSV, in place of those of earlier runs."""
    ws = Workspace(spark, input_dir)
    results = jobs.validation_suite(spark, input_dir)
    outputs = dict(report_tables(ws))
    outputs.update(
        {
            "cleaning_summary": ws.cleaning_summary(),
            "data_quality_issue_summary": jobs.data_quality_issue_summary(spark, input_dir),
            "monthly_kpi_summary": jobs.monthly_kpi_summary(spark, input_dir),
            "validation_results": results,
            "validation_summary": validation.validation_summary(results),
        }
    )
    return csv.export_tables(spark, outputs, folder or export_folder(spark, input_dir))


def end_to_end_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw lines and tickets -> every saved output; returns the load audit of the six tables."""
    ws = Workspace(spark, input_dir)
    core_tables(ws)
    materialize_reports(spark, input_dir)
    jobs.refresh_ticket_metrics(spark, input_dir)
    ws.save_run("ticket_recommendations", jobs.ticket_recommendations(spark, input_dir))
    jobs.investigation_findings(spark, input_dir)
    jobs.validation_suite(spark, input_dir)
    return publish_tables(spark, input_dir)
