"""Dense row ids equal a brute-force ranking and do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlint.operators.row_ids import assign_dense_ids, bounds_passed, quantile_bounds


def test_dense_ids_match_sorted_positions(spark):
    # Gappy, shuffled ordering values spread over several partitions.
    values = [v * 7 + (v % 3) * 1000 for v in range(500)]
    df = spark.createDataFrame([(v,) for v in reversed(values)], "seq long").repartition(7)
    out = assign_dense_ids(df, "seq", rows_per_bucket=16).select("seq", "raw_row_id").collect()
    got = sorted((r.seq, r.raw_row_id) for r in out)
    assert got == [(v, i + 1) for i, v in enumerate(sorted(values))]


def test_ids_do_not_depend_on_partitioning(spark):
    df = spark.range(1000).select((F.col("id") * 13 % 1000).alias("seq"))
    a = {r.seq: r.raw_row_id for r in assign_dense_ids(df.repartition(3), "seq", rows_per_bucket=50).collect()}
    b = {r.seq: r.raw_row_id for r in assign_dense_ids(df.coalesce(1), "seq", rows_per_bucket=1000).collect()}
    assert a == b and sorted(a.values()) == list(range(1, 1001))


def test_empty_input(spark):
    df = spark.createDataFrame([], "seq long")
    assert assign_dense_ids(df, "seq").count() == 0


def test_clumped_sequences_give_even_buckets(spark):
    # Numbers that start with their day, busy days having more of them.
    day = F.col("id") % 40
    df = spark.range(40_000).where("id % 7 > id % 40 % 7").select(((20_230_100 + day) * 1_000_000_000 + F.col("id")).alias("seq"))
    df = df.union(spark.range(3).select(F.lit(None).cast("long")))
    bounds = quantile_bounds(df, "seq", 32)
    sizes = [r["count"] for r in df.groupBy(bounds_passed(F.col("seq"), bounds)).count().collect()]
    assert max(sizes) < 2 * df.count() / 32
    out = assign_dense_ids(df, "seq", rows_per_bucket=1_000).collect()
    ordered = sorted(out, key=lambda r: r.raw_row_id)
    assert [r.raw_row_id for r in ordered] == list(range(1, len(out) + 1))
    assert [r.seq for r in ordered[:3]] == [None] * 3
    assert [r.seq for r in ordered[3:]] == sorted(r.seq for r in out if r.seq)


def test_rows_between_bounds(spark):
    bounds = [2, 5, 9]
    df = spark.createDataFrame([(v,) for v in (None, *range(12))], "v long")
    found = {r.v: r.b for r in df.select("v", bounds_passed(F.col("v"), bounds).alias("b")).collect()}
    assert found == {None: -1} | {v: sum(b <= v for b in bounds) for v in range(12)}


def test_each_task_sorts_one_bucket(spark):
    """However few shuffle partitions the session has, tasks don't grow with the input."""
    df = spark.range(40_000).select((F.col("id") * 13 % 40_000).alias("seq"))
    out = assign_dense_ids(df, "seq", rows_per_bucket=500)
    sizes = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 40_000 and max(sizes) < 2 * 500
