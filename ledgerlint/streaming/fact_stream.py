"""Clean invoice lines continuously as they land.

Two streams read the landing folder.  One cleans each line and appends it,
with additive KPI sums, under its micro-batch's epoch; an epoch already
committed is skipped, so a restart from the checkpoint neither loses nor
repeats rows.  The other counts the copies of each duplicate key in a running
aggregate, whose state lies on disk, and appends the counts of keys seen more
than once.  Counts only grow, so a key's highest count is its current one and
writing a count again changes nothing.

Duplicate flags are set when the fact is read, so a copy that lands later
also flags the lines before it.  Dense row ids are assigned then, too, by
landing sequence, whatever order files are picked up in.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlint import schemas
from ledgerlint.operators.cleaning import (
    calendar_parts,
    mark_repeated,
    normalize_values,
    row_flags,
    standardize_columns,
    status_and_amounts,
)
from ledgerlint.operators.issues import ISSUE_TYPES
from ledgerlint.operators.row_ids import assign_dense_ids
from ledgerlint.plans import storage

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# A micro-batch's files for each part of the counts of copies; a task updates a part in memory.
BYTES_PER_PART = 4 << 20
# The flags that a line has by itself; whether it is a duplicate depends on other lines.
LINE_ISSUES = [(flag, name) for flag, name, _ in ISSUE_TYPES if flag != "is_duplicate_row"]
DUPLICATE_ISSUE = next(name for flag, name, _ in ISSUE_TYPES if flag == "is_duplicate_row")

TYPED_VALUES = [*schemas.DUPLICATE_KEYS, "has_customer_id"]
_LINE_FIELDS = [f for f in schemas.TRANSACTIONS.fields if f.name not in ("raw_row_id", "is_duplicate_row")]
_QUALITY_COUNTS = [
    "total_transaction_lines", "missing_customer_id_rows", "zero_or_negative_unit_price_rows",
    "missing_description_rows", "data_issue_rows", "line_issue_records",
]
# Declared schemas of the per-epoch stores (an epoch can leave a store empty).
STORE_SCHEMAS = {
    "rows": T.StructType([T.StructField("source_seq", T.LongType()), *_LINE_FIELDS]),
    "quality_deltas": T.StructType([T.StructField(c, T.LongType()) for c in _QUALITY_COUNTS]),
    "issue_type_deltas": T.StructType([T.StructField("issue_type", T.StringType()),
                                       T.StructField("issue_count", T.LongType())]),
    "monthly_deltas": T.StructType([
        T.StructField("invoice_year_month", T.StringType()),
        T.StructField("total_transaction_lines", T.LongType()),
        T.StructField("completed_transaction_lines", T.LongType()),
        T.StructField("completed_sum", T.DecimalType(38, 4)),
        T.StructField("cancelled_sum", T.DecimalType(38, 4)),
        T.StructField("data_issue_rows", T.LongType()),
    ]),
    "monthly_invoices": T.StructType([T.StructField("invoice_year_month", T.StringType()),
                                      T.StructField("invoice_no", T.StringType())]),
}
_EPOCH_FIELDS = [T.StructField("epoch", T.LongType()), T.StructField("attempt", T.StringType())]
COPIES = T.StructType([schemas.TRANSACTIONS[k] for k in schemas.DUPLICATE_KEYS] + [T.StructField("copies", T.LongType())])


class FactStreamStore:
    """Epoch-committed stores behind the streaming fact and its KPI views."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    # -- writing -----------------------------------------------------------------------
    def committed(self) -> DataFrame | None:
        if not storage.exists(self.spark, self.path("commits")):
            return None
        return self.spark.read.schema("epoch long, attempt string").parquet(self.path("commits"))

    def is_committed(self, epoch: int) -> bool:
        commits = self.committed()
        return commits is not None and not commits.where(F.col("epoch") == epoch).isEmpty()

    def write_epoch(self, lines: DataFrame, epoch: int) -> None:
        """Append a micro-batch of cleaned lines and its sums, unless its epoch is committed."""
        if self.is_committed(epoch):
            return
        attempt = uuid.uuid4().hex
        tag = {"epoch": F.lit(epoch).cast("long"), "attempt": F.lit(attempt)}
        lines = lines.persist()
        for name, df in self._epoch_outputs(lines).items():
            typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STORE_SCHEMAS[name].fields])
            typed.withColumns(tag).write.mode("append").partitionBy("epoch", "attempt").parquet(self.path(name))
        self.spark.createDataFrame([(epoch, attempt)], "epoch long, attempt string").write.mode("append").parquet(
            self.path("commits")
        )
        lines.unpersist()

    def write_copies(self, counts: DataFrame, epoch: int) -> None:
        """Append the new counts of keys that more than one line has."""
        counts.where(F.col("copies") > 1).write.mode("append").parquet(self.path("copies"))

    def _epoch_outputs(self, rows: DataFrame) -> dict[str, DataFrame]:
        issues = sum((F.col(flag).cast("long") for flag, _ in LINE_ISSUES), F.lit(0).cast("long"))
        quality = rows.agg(
            F.count(F.lit(1)).alias("total_transaction_lines"),
            F.count_if(F.col("customer_id") == schemas.UNKNOWN_CUSTOMER).alias("missing_customer_id_rows"),
            F.count_if(F.col("is_zero_or_negative_unit_price")).alias("zero_or_negative_unit_price_rows"),
            F.count_if(F.col("is_missing_description")).alias("missing_description_rows"),
            F.count_if(F.col("transaction_status") == schemas.DATA_ISSUE).alias("data_issue_rows"),
            F.coalesce(F.sum(issues), F.lit(0)).alias("line_issue_records"),
        )
        by_type = rows.agg(*[F.count_if(F.col(flag)).alias(name) for flag, name in LINE_ISSUES])
        monthly = rows.groupBy("invoice_year_month").agg(
            F.count(F.lit(1)).alias("total_transaction_lines"),
            F.count_if(F.col("transaction_status") == schemas.COMPLETED).alias("completed_transaction_lines"),
            F.sum("completed_sales_amount").alias("completed_sum"),
            F.sum("cancelled_amount").alias("cancelled_sum"),
            F.count_if(F.col("transaction_status") == schemas.DATA_ISSUE).alias("data_issue_rows"),
        )
        invoices = (
            rows.where(F.col("transaction_status") == schemas.COMPLETED)
            .select("invoice_year_month", "invoice_no")
            .distinct()
        )
        return {
            "rows": rows,
            "quality_deltas": quality,
            "issue_type_deltas": by_type.unpivot([], [n for _, n in LINE_ISSUES], "issue_type", "issue_count"),
            "monthly_deltas": monthly,
            "monthly_invoices": invoices,
        }

    # -- reading -------------------------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        """Rows of the committed epochs of store ``name``; none before the first line lands."""
        commits = self.committed()
        if commits is None or not storage.exists(self.spark, self.path(name)):
            return self.spark.createDataFrame([], STORE_SCHEMAS[name])
        schema = T.StructType(STORE_SCHEMAS[name].fields + _EPOCH_FIELDS)
        data = self.spark.read.schema(schema).parquet(self.path(name))
        return data.join(commits, ["epoch", "attempt"], "left_semi").drop("epoch", "attempt")

    def repeated_keys(self) -> DataFrame:
        """Duplicate keys that more than one line has, with the number of those lines."""
        if not storage.exists(self.spark, self.path("copies")):
            return self.spark.createDataFrame([], COPIES)
        counts = self.spark.read.schema(COPIES).parquet(self.path("copies"))
        return counts.groupBy(*schemas.DUPLICATE_KEYS).agg(F.max("copies").alias("copies"))

    def duplicate_rows(self) -> Column:
        """The number of lines that are duplicates, as a scalar subquery."""
        return self.repeated_keys().agg(F.coalesce(F.sum("copies"), F.lit(0)).cast("long")).scalar()

    def fact(self) -> DataFrame:
        """The current transactions fact, with duplicate flags and dense ids.

        Only typed values are shuffled; what follows from them is added last.
        """
        lines = self.read("rows").select("source_seq", *TYPED_VALUES)
        flagged = mark_repeated(lines, self.repeated_keys(), schemas.DUPLICATE_KEYS)
        numbered = assign_dense_ids(flagged, "source_seq", order_source=lines.select("source_seq"))
        return status_and_amounts(row_flags(calendar_parts(numbered))).select(schemas.TRANSACTION_COLUMNS)


def landed_lines(stream: DataFrame) -> DataFrame:
    """Cleaned lines of a raw landing stream, but for what depends on other lines."""
    lines = status_and_amounts(row_flags(normalize_values(standardize_columns(stream), keep=["source_seq"])))
    return lines.select("source_seq", *[f.name for f in _LINE_FIELDS])


def run_fact_stream(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
    bytes_per_trigger: int | None = None,
) -> FactStreamStore:
    """Process every line landed so far (``availableNow``) and return the store.

    Progress and the counts of copies live in ``checkpoint_dir``; running
    again after a stop resumes from it.  A micro-batch takes
    ``files_per_trigger`` files or, if ``bytes_per_trigger`` is given, files
    of about that size together, so that large files don't make it larger.
    The counts are then kept in parts to match, which stay as they are when a
    stream resumes.
    """
    limit = ("maxBytesPerTrigger", bytes_per_trigger) if bytes_per_trigger else ("maxFilesPerTrigger", files_per_trigger)
    stream = spark.readStream.schema(schemas.RAW_INVOICE_LINES).option(*limit).parquet(landing_dir)
    lines = landed_lines(stream)
    copies = lines.groupBy(*schemas.DUPLICATE_KEYS).agg(F.count(F.lit(1)).alias("copies"))
    store = FactStreamStore(spark, store_dir)

    def start(df: DataFrame, mode: str, write, name: str):
        writer = df.writeStream.outputMode(mode).foreachBatch(write)
        return writer.option("checkpointLocation", f"{checkpoint_dir}/{name}").trigger(availableNow=True).start()

    settings = {STATE_STORE: ON_DISK}  # a query keeps the settings it started with
    if bytes_per_trigger:
        parts = max(math.ceil(bytes_per_trigger / BYTES_PER_PART), spark.sparkContext.defaultParallelism)
        settings[SHUFFLE_PARTITIONS] = str(parts)
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        queries = [start(copies, "update", store.write_copies, "copies"), start(lines, "append", store.write_epoch, "lines")]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    for query in queries:
        query.awaitTermination()
    return store
