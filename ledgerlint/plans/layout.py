"""Data layout of the written transactions fact.

The fact is partitioned by invoice month, so month filters prune whole
folders (rows with an invalid date keep their own null-month partition).
Rows are dealt to files by ranges of month and stock code and sorted there,
so a month has few files, and their min/max statistics leave few of them to
read for a stock code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint import schemas

PARTITION_COLUMN = "invoice_year_month"
SORT_COLUMNS = ["stock_code", "transaction_status", "country"]


def write_fact(fact: DataFrame, path: str) -> None:
    """Write the cleaned fact partitioned by month, in the ranges and the order that finding duplicates left it in."""
    fact.sortWithinPartitions(PARTITION_COLUMN, *SORT_COLUMNS).write.partitionBy(PARTITION_COLUMN).parquet(path)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """Read a written fact back with its declared schema and column order."""
    return spark.read.schema(schemas.TRANSACTIONS).parquet(path).select(schemas.TRANSACTION_COLUMNS)


def partition_row_counts(fact: DataFrame) -> DataFrame:
    """Rows per month partition of a written fact (null for the bad-date partition)."""
    return (
        fact.groupBy(PARTITION_COLUMN)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy(F.col(PARTITION_COLUMN).asc_nulls_last())
    )
