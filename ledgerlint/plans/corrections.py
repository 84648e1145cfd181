"""Replace a faulty export of invoice lines by its correction, and list what that changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlint import schemas
from ledgerlint.operators.cleaning import normalize_values, row_flags, standardize_columns, status_and_amounts
from ledgerlint.plans import pipeline
from ledgerlint.plans.workspace import Workspace

CHANGES = T.StructType([
    T.StructField("source_seq", T.LongType()),
    T.StructField("change", T.StringType()),
    T.StructField("old_status", T.StringType()),
    T.StructField("new_status", T.StringType()),
    T.StructField("old_net_amount", T.DecimalType(38, 4)),
    T.StructField("new_net_amount", T.DecimalType(38, 4)),
])


def _lines(raw: DataFrame, side: str) -> DataFrame:
    """Each line's status and net amount, and its business fields as exported, under names of ``side``."""
    kept = raw.withColumn("said", F.struct(*schemas.RAW_COLUMN_NAMES))
    lines = status_and_amounts(row_flags(normalize_values(standardize_columns(kept), keep=["source_seq", "said"])))
    net = (F.col("completed_sales_amount") - F.col("cancelled_amount")).cast("decimal(38,4)")
    return lines.select(
        "source_seq", F.col("said").alias(f"{side}_said"), F.col("transaction_status").alias(f"{side}_status"),
        net.alias(f"{side}_net_amount"),
    )


def export_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Lines, by ``source_seq``, that only one of two exports holds or that they state differently."""
    both = _lines(old, "old").join(_lines(new, "new"), "source_seq", "full")
    change = (
        F.when(F.col("old_said").isNull(), "added").when(F.col("new_said").isNull(), "removed")
        .when(~F.col("old_said").eqNullSafe(F.col("new_said")), "changed")
    )
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(CHANGES.names)


def apply_corrected_export(spark: SparkSession, faulty_dir: str, corrected_dir: str) -> DataFrame:
    """Bring the published tables from the faulty export to the corrected one; returns the saved list of changes.

    One line less moves the row id of every later line, so the tables are
    built anew.  All are complete before the first name points to its new
    files.  A run that was stopped goes on with the tables it had finished,
    and applying the same correction again changes nothing.
    """
    corrected = Workspace(spark, corrected_dir)
    faulty = Workspace(spark, faulty_dir)
    changes = corrected.materialize(
        f"changes_since_{faulty.base.rsplit('/', 1)[-1]}",
        lambda: export_changes(faulty.raw_lines(), corrected.raw_lines()), CHANGES,
    )
    pipeline.publish(corrected, pipeline.line_tables(corrected))
    return changes
