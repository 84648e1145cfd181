"""Tables written once per input and read back by every later job.

Nearly every report sits on the cleaned fact, whose build shuffles twice, so
the fact (and the dimensions, issue log and summaries derived from it) is
written once under the session's checkpoint folder and read back.  Each
table lives at ``<root>/ledgerlint/<input fingerprint>/<table>/<run>``; a run
counts only once Spark has committed it (``_SUCCESS``), so a job stopped
mid-write is simply written again in a new run folder.  Nothing is ever
overwritten or deleted: a changed input gets a new fingerprint.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlint import schemas
from ledgerlint.plans import layout, storage
from ledgerlint.sources import tables

# Bumped whenever cleaning rules change, so earlier written tables are not reused.
FORMAT_VERSION = "fact-v2"


class Workspace:
    """Written tables derived from one input folder's ``source_table``."""

    def __init__(
        self, spark: SparkSession, input_dir: str, root: str | None = None, source_table: str = "invoice_lines"
    ):
        self.spark = spark
        self.input_dir = input_dir
        self.root = (root or storage.checkpoint_root(spark)).rstrip("/")
        source = tables.table_path(input_dir, source_table)
        digest = storage.fingerprint(spark, source, salt=FORMAT_VERSION)
        self.base = f"{self.root}/ledgerlint/{digest}"

    # -- generic -----------------------------------------------------------------
    def committed_path(self, name: str) -> str | None:
        folder = f"{self.base}/{name}"
        for run in storage.child_dirs(self.spark, folder):
            if storage.exists(self.spark, f"{folder}/{run}/_SUCCESS"):
                return f"{folder}/{run}"
        return None

    def materialize(
        self,
        name: str,
        build: Callable[[], DataFrame],
        schema: StructType,
        write: Callable[[DataFrame, str], None] | None = None,
    ) -> DataFrame:
        """Read table ``name`` if a committed run exists, else build, write and read it."""
        path = self.committed_path(name)
        if path is None:
            path = f"{self.base}/{name}/run-{uuid.uuid4().hex}"
            df = build()
            with storage.shuffles_removed(self.spark):
                if write is None:
                    df.write.format("parquet").save(path)
                else:
                    write(df, path)
        return self.spark.read.schema(schema).parquet(path).select([f.name for f in schema.fields])

    def save_run(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new run of ``name``, whatever runs there are, and read that run."""
        path = f"{self.base}/{name}/run-{uuid.uuid4().hex}"
        with storage.shuffles_removed(self.spark):
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def read_existing(self, name: str, schema: StructType) -> DataFrame:
        """The written table ``name``; it is not built if it is missing."""
        path = self.committed_path(name)
        if path is None:
            raise FileNotFoundError(f"{name} has not been written")
        return self.spark.read.schema(schema).parquet(path).select([f.name for f in schema.fields])

    # -- inputs --------------------------------------------------------------------
    def raw_lines(self) -> DataFrame:
        return tables.read_invoice_lines(self.spark, self.input_dir)

    def support_tickets(self) -> DataFrame:
        return tables.read_support_tickets(self.spark, self.input_dir)

    def ticket_actions(self) -> DataFrame:
        return tables.read_ticket_actions(self.spark, self.input_dir)

    def metric_snapshots(self) -> DataFrame:
        return tables.read_metric_snapshots(self.spark, self.input_dir)

    def metric_history(self) -> DataFrame:
        return tables.read_table(self.spark, self.input_dir, "metric_history")

    # -- written outputs -------------------------------------------------------------
    def transactions(self) -> DataFrame:
        from ledgerlint.operators.cleaning import clean_transactions

        return self.materialize(
            "transactions",
            lambda: clean_transactions(self.raw_lines()),
            schemas.TRANSACTIONS,
            write=layout.write_fact,
        )

    def issue_log(self) -> DataFrame:
        from ledgerlint.operators.issues import ordered_issue_log

        return self.materialize(
            "data_quality_issues",
            lambda: ordered_issue_log(self.transactions()),
            schemas.DATA_QUALITY_ISSUES,
        )

    def products(self) -> DataFrame:
        from ledgerlint.operators.dimensions import product_dimension

        return self.materialize(
            "products", lambda: product_dimension(self.transactions()), schemas.PRODUCTS
        )

    def customers(self) -> DataFrame:
        from ledgerlint.operators.dimensions import customer_dimension

        return self.materialize(
            "customers", lambda: customer_dimension(self.transactions()), schemas.CUSTOMERS
        )

    def cleaning_summary(self) -> DataFrame:
        from ledgerlint.operators.issues import cleaning_summary

        return self.materialize(
            "cleaning_summary",
            lambda: cleaning_summary(self.raw_lines(), self.transactions(), self.issue_log()),
            schemas.METRIC_VALUE,
        )

    def executive_kpis(self) -> DataFrame:
        from ledgerlint.operators.kpis import EXECUTIVE_KPI_SCHEMA, executive_kpi_summary

        return self.materialize(
            "executive_kpi_summary",
            lambda: executive_kpi_summary(self.transactions()),
            EXECUTIVE_KPI_SCHEMA,
        )


def workspace(spark: SparkSession, input_dir: str) -> Workspace:
    """The workspace of ``input_dir`` in this session."""
    return Workspace(spark, input_dir)
