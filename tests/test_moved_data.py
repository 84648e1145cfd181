"""Writes leave no shuffle files behind, and move only the rows and columns that they need."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from ledgerlint.operators.cleaning import clean_transactions
from ledgerlint.operators.dimensions import customer_dimension, product_dimension
from ledgerlint.operators.issues import ordered_issue_log
from ledgerlint.plans.workspace import Workspace
from ledgerlint.sources import tables


def test_a_written_table_leaves_no_shuffle_files(spark, sf0001, scratch_dir):
    def shuffled() -> set[str]:
        files = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before = shuffled()
    rows = spark.range(1_000).groupBy((F.col("id") % 7).alias("k")).count()
    Workspace(spark, sf0001, root=scratch_dir).materialize("counts", lambda: rows, rows.schema)
    until = time.time() + 20  # files are removed in the background
    while (left := shuffled() - before) and time.time() < until:
        time.sleep(0.2)
    assert not left


def test_issue_log_is_sorted_before_lines_become_records(spark, sf0001):
    log = ordered_issue_log(clean_transactions(tables.read_invoice_lines(spark, sf0001)))
    found = [(r.raw_row_id, r.issue_type) for r in log.collect()]
    assert found and found == sorted(found)
    plan = log._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Sort [raw_row_id")  # a parent is printed first


def test_dimensions_add_lines_up_without_sorting_them(spark, sf0001):
    fact = clean_transactions(tables.read_invoice_lines(spark, sf0001))
    for build in (customer_dimension, product_dimension):
        assert "mode(" not in build(fact)._jdf.queryExecution().optimizedPlan().toString()


def test_issue_log_is_sorted_in_parts_of_bounded_size(spark, sf0001):
    fact = clean_transactions(tables.read_invoice_lines(spark, sf0001)).persist()
    log = ordered_issue_log(fact, lines_per_task=100)
    parts = log.groupBy(F.spark_partition_id()).agg(F.count_distinct("raw_row_id").alias("lines")).collect()
    assert len(parts) > 1 and max(r.lines for r in parts) < 2 * 100
    found = [(r.raw_row_id, r.issue_type) for r in log.collect()]
    assert found == sorted(found)
    fact.unpersist()
