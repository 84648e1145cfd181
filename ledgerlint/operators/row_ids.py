"""Dense, stable row ids in the order of an integral ordering column.

Spark has no global row order, and a window without a partition runs in one
task.  Rows are instead put into buckets between quantiles of the ordering
column, so that buckets stay even however the column's values clump, as
numbers with a day prefix do.  Per-bucket counts give each bucket's starting
offset, and a ``row_number`` inside each bucket finishes the id.  Quantiles
are estimates, but any bounds keep the ids dense and ordered.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Target rows per bucket, which one task sorts in memory.
ROWS_PER_BUCKET = 1 << 18
# The bounds and offsets are held by every task, so their number is limited; larger inputs get larger buckets.
MOST_BUCKETS = 1 << 13


def quantile_bounds(source: DataFrame, order_column: str, buckets: int) -> list[int]:
    """At most ``buckets`` - 1 ascending values that cut the column's rows into parts of about equal size."""
    if buckets < 2:
        return []
    shares = [i / buckets for i in range(1, buckets)]
    found = source.agg(F.percentile_approx(F.col(order_column).cast("bigint"), shares, 16 * buckets)).first()[0]
    return sorted(set(found or []))


def bounds_passed(key: Column, bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` are at or below ``key``, by binary search; -1 for a null key."""
    if not bounds:
        return F.when(key.isNull(), -1).otherwise(0)
    held = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))])
    found = F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(held, at + step - 1) <= key, at + step).otherwise(at)
    )
    return F.when(key.isNull(), -1).otherwise(found)


def dealt_by_range(df: DataFrame, rows: int, *columns: str, rows_per_task: int = ROWS_PER_BUCKET) -> DataFrame:
    """``df``, which has ``rows`` rows, dealt to tasks by ranges of ``columns``.

    Ranges are cut by number of rows, so that a task can sort its own in memory
    however large the input is.  Spark cuts the ranges of small inputs.
    """
    ranges = math.ceil(rows / rows_per_task)
    if ranges < 2:
        return df.repartitionByRange(*columns)
    return df.repartitionByRange(max(ranges, df.sparkSession.sparkContext.defaultParallelism), *columns)


def assign_dense_ids(
    df: DataFrame,
    order_column: str,
    tie_breakers: list[str] | None = None,
    id_column: str = "raw_row_id",
    rows_per_bucket: int = ROWS_PER_BUCKET,
    order_source: DataFrame | None = None,
) -> DataFrame:
    """Add ``id_column`` numbering rows 1..N by ``order_column`` (then ``tie_breakers``).

    Rows with a null ordering value come first.  Runs two small aggregates on
    the ordering column, for the number of rows and the bucket bounds.
    ``order_source``, when given, is a cheaper frame with the same rows'
    ordering values (such as a one-column scan of the input); rows are counted
    from it instead of from ``df``.  Rows with one ordering value share a
    bucket.  Each bucket is a task of its own, so tasks don't grow with the input.
    """
    key = F.col(order_column)
    source = (order_source if order_source is not None else df).select(order_column)
    n = source.count()
    if n == 0:
        return df.withColumn(id_column, F.lit(None).cast("long"))
    # At least two buckets per task slot, so small inputs still spread out.
    parallel = 2 * df.sparkSession.sparkContext.defaultParallelism
    buckets = min(n, MOST_BUCKETS, max(math.ceil(n / rows_per_bucket), parallel))
    bounds = quantile_bounds(source, order_column, buckets)
    bucket = bounds_passed(key, bounds)

    counts = source.withColumn("_bucket", bucket).groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select("_bucket", (F.sum("_rows").over(running) - F.col("_rows")).alias("_offset"))

    order = [key.asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in (tie_breakers or [])]
    within = Window.partitionBy("_bucket").orderBy(*order)
    dealt = df.withColumn("_bucket", bucket).repartitionById(len(bounds) + 2, "_bucket")  # the last is for nulls
    numbered = dealt.withColumn("_rank", F.row_number().over(within))
    return (
        numbered.join(F.broadcast(offsets), "_bucket")  # at most MOST_BUCKETS + 1 rows
        .withColumn(id_column, (F.col("_offset") + F.col("_rank")).cast("long"))
        .drop("_bucket", "_rank", "_offset")
    )
