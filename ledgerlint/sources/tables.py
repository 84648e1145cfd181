"""Read the raw input tables with declared schemas.

An input folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files).  Declaring the schema avoids inference and
keeps types stable when the landing files change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint import schemas

RAW_SCHEMAS = {
    "invoice_lines": schemas.RAW_INVOICE_LINES,
    "support_tickets": schemas.SUPPORT_TICKETS,
    "ticket_actions": schemas.TICKET_ACTIONS,
    "metric_snapshots": schemas.METRIC_SNAPSHOTS,
    "metric_history": schemas.METRIC_HISTORY,
}


def table_path(input_dir: str, table: str) -> str:
    """Location of ``table`` inside an input folder."""
    return f"{input_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(table_path(input_dir, table))


def read_invoice_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw invoice lines; a NaN customer number is read as null."""
    raw = read_table(spark, input_dir, "invoice_lines")
    return raw.withColumn("CustomerID", F.nanvl(F.col("CustomerID"), F.lit(None).cast("double")))


def read_support_tickets(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "support_tickets")


def read_ticket_actions(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "ticket_actions")


def read_metric_snapshots(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "metric_snapshots")
