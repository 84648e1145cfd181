"""Maintain the product and customer dimensions from daily batches of landed lines.

A batch is a calendar day of ``loaded_at``.  For each batch the state keeps
mergeable partial aggregates: per key, line counts, money sums, price sums and
counts, minima and maxima, plus per-value counts for the most common
description or country.  The dimension is a projection of the batches' merged
partials.

A digest of each batch's lines tells which batches are new, were corrected or
are gone.  Only those are cleaned and aggregated again, and their partials take
the place of the earlier ones, so a correction also takes lines back.  The
state is committed as a new version together with the digests.  Applying again
changes nothing, and a stopped run starts over from the last version.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerlint import schemas
from ledgerlint.functions.numeric import half_up_ratio, round2
from ledgerlint.operators.cleaning import normalize_values, row_flags, standardize_columns, status_and_amounts
from ledgerlint.operators.dimensions import PRODUCT_CATEGORY
from ledgerlint.plans import storage
from ledgerlint.plans.workspace import FORMAT_VERSION
from ledgerlint.sources import tables


DAY = "landing_day"


def with_day(raw: DataFrame) -> DataFrame:
    """Raw lines with the name of their batch."""
    return raw.withColumn(DAY, F.coalesce(F.to_date("loaded_at").cast("string"), F.lit("unknown")))


def clean_batch(raw: DataFrame) -> DataFrame:
    """Per-line cleaning a dimension needs (no row ids or duplicate flags)."""
    values = normalize_values(standardize_columns(raw), keep=[DAY])
    return status_and_amounts(row_flags(values).withColumn("is_duplicate_row", F.lit(False)))


# -- partial aggregates ---------------------------------------------------------------------


def product_partials(lines: DataFrame) -> dict[str, DataFrame]:
    coded = lines.where(F.col("stock_code").isNotNull())
    return {
        "keys": coded.groupBy(DAY, "stock_code").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("transaction_status") == schemas.COMPLETED).alias("completed"),
            F.sum("unit_price").cast("decimal(38,4)").alias("price_sum"),
            F.count("unit_price").alias("price_n"),
            F.min("unit_price").alias("price_min"),
            F.max("unit_price").alias("price_max"),
        ),
        "values": coded.groupBy(DAY, "stock_code", F.col("description").alias("value")).agg(F.count(F.lit(1)).alias("n")),
    }


def merge_products(state: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "keys": state["keys"].groupBy("stock_code").agg(
            F.sum("lines").cast("long").alias("lines"),
            F.sum("completed").cast("long").alias("completed"),
            F.sum("price_sum").cast("decimal(38,4)").alias("price_sum"),
            F.sum("price_n").cast("long").alias("price_n"),
            F.min("price_min").alias("price_min"),
            F.max("price_max").alias("price_max"),
        ),
        "values": state["values"].groupBy("stock_code", "value").agg(F.sum("n").cast("long").alias("n")),
    }


def products_from_state(state: dict[str, DataFrame]) -> DataFrame:
    best = state["values"].groupBy("stock_code").agg(
        F.min_by("value", F.struct((-F.col("n")).alias("m"), F.col("value"))).alias("product_description")
    )
    return state["keys"].join(best, "stock_code", "left").select(
        "stock_code",
        "product_description",
        F.lit(PRODUCT_CATEGORY).alias("product_category"),
        half_up_ratio("price_sum", "price_n", 4, 0).alias("avg_unit_price"),
        round2("price_min").alias("min_unit_price"),
        round2("price_max").alias("max_unit_price"),
        F.col("lines").alias("transaction_line_count"),
        F.col("completed").alias("completed_line_count"),
    )


def customer_partials(lines: DataFrame) -> dict[str, DataFrame]:
    known = lines.where(F.col("customer_id") != schemas.UNKNOWN_CUSTOMER)
    return {
        "keys": known.groupBy(DAY, "customer_id").agg(
            F.min("invoice_date").alias("first_invoice_date"),
            F.max("invoice_date").alias("last_invoice_date"),
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum("completed_sales_amount"), F.lit(0)).cast("decimal(38,4)").alias("completed_sum"),
            F.coalesce(F.sum("cancelled_amount"), F.lit(0)).cast("decimal(38,4)").alias("cancelled_sum"),
        ),
        "values": known.where(F.col("country").isNotNull())
        .groupBy(DAY, "customer_id", F.col("country").alias("value"))
        .agg(F.count(F.lit(1)).alias("n")),
    }


def merge_customers(state: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "keys": state["keys"].groupBy("customer_id").agg(
            F.min("first_invoice_date").alias("first_invoice_date"),
            F.max("last_invoice_date").alias("last_invoice_date"),
            F.sum("lines").cast("long").alias("lines"),
            F.sum("completed_sum").cast("decimal(38,4)").alias("completed_sum"),
            F.sum("cancelled_sum").cast("decimal(38,4)").alias("cancelled_sum"),
        ),
        "values": state["values"].groupBy("customer_id", "value").agg(F.sum("n").cast("long").alias("n")),
    }


def customers_from_state(state: dict[str, DataFrame]) -> DataFrame:
    best = state["values"].groupBy("customer_id").agg(
        F.min_by("value", F.struct((-F.col("n")).alias("m"), F.col("value"))).alias("country")
    )
    return state["keys"].join(best, "customer_id", "left").select(
        "customer_id",
        "country",
        "first_invoice_date",
        "last_invoice_date",
        F.col("lines").alias("transaction_line_count"),
        round2("completed_sum").alias("completed_sales_amount"),
        round2("cancelled_sum").alias("cancelled_amount"),
    )


DIMENSIONS = {
    "products": (product_partials, merge_products, products_from_state),
    "customers": (customer_partials, merge_customers, customers_from_state),
}


class DimensionUpserter:
    """Versioned partial aggregates of one dimension, batch by batch.

    They are kept by the input's path, so they stay when lines land there.
    """

    PARTS = ("keys", "values", "batches")  # in the order they are written

    def __init__(self, spark: SparkSession, input_dir: str, name: str, root: str | None = None):
        self.spark = spark
        self.partials, self.merge, self.project = DIMENSIONS[name]
        place = hashlib.sha256(f"{FORMAT_VERSION}|by-day|{input_dir.rstrip('/')}".encode()).hexdigest()[:20]
        self.root = f"{root or storage.checkpoint_root(spark)}/ledgerlint/upserts/{place}/{name}"

    def _newest(self) -> str | None:
        for version in reversed(storage.child_dirs(self.spark, self.root)):
            if storage.exists(self.spark, f"{self.root}/{version}/{self.PARTS[-1]}/_SUCCESS"):
                return version
        return None

    def state(self) -> dict[str, DataFrame] | None:
        """Partial aggregates, and ``batches``: each batch's day, number of lines and digest."""
        newest = self._newest()
        return newest and {part: self.spark.read.parquet(f"{self.root}/{newest}/{part}") for part in self.PARTS}

    def pending(self, raw: DataFrame) -> list[str]:
        """The days whose lines are not those applied last, gone ones included."""
        return self._changed(batch_digests(raw).collect())  # one row a day

    def _changed(self, batches: list[Row]) -> list[str]:
        state = self.state()
        known = {r[DAY]: r.digest for r in state["batches"].collect()} if state else {}
        found = {r[DAY]: r.digest for r in batches}
        return sorted(day for day in known.keys() | found.keys() if known.get(day) != found.get(day))

    def apply(self, raw: DataFrame) -> None:
        """Put the partials of all pending batches into a new version."""
        batches = batch_digests(raw).collect()
        days = self._changed(batches)
        if not days:
            return
        changed = self.spark.createDataFrame([(day,) for day in days], f"{DAY} string")
        lines = with_day(raw).join(F.broadcast(changed), DAY, "left_semi")
        new = self.partials(clean_batch(lines)) | {
            "batches": self.spark.createDataFrame(batches, f"{DAY} string, lines bigint, digest string").coalesce(1)
        }
        newest = self._newest()
        if newest:
            before = self.state()
            for part in ("keys", "values"):
                new[part] = before[part].join(F.broadcast(changed), DAY, "left_anti").unionByName(new[part])
        number = int(newest.split("-")[1]) + 1 if newest else 0
        target = f"{self.root}/version-{number:08d}-{uuid.uuid4().hex}"
        for part in self.PARTS:
            new[part].write.parquet(f"{target}/{part}")

    def dimension(self, raw: DataFrame) -> DataFrame:
        """The dimension as of the last version; before the first, that of no lines of ``raw``."""
        state = self.state() or self.partials(clean_batch(with_day(raw.where("false"))))
        return self.project(self.merge({part: state[part].drop(DAY) for part in ("keys", "values")}))


def batch_digests(raw: DataFrame) -> DataFrame:
    """Each batch's day, number of lines and a digest of them, whatever their order."""
    line = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in raw.columns])
    return with_day(raw).groupBy(DAY).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(line.cast("decimal(38,0)")).cast("string").alias("digest")
    )


def upsert_dimension(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Apply every pending batch to dimension ``name`` and return the dimension."""
    upserter = DimensionUpserter(spark, input_dir, name)
    raw = tables.read_invoice_lines(spark, input_dir)
    upserter.apply(raw)
    return upserter.dimension(raw)


def upsert_product_dimension(spark: SparkSession, input_dir: str) -> DataFrame:
    return upsert_dimension(spark, input_dir, "products")


def upsert_customer_dimension(spark: SparkSession, input_dir: str) -> DataFrame:
    return upsert_dimension(spark, input_dir, "customers")
