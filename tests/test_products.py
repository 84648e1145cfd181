"""Pairs of products on common invoices, however long an invoice is."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from ledgerlint.operators.products import paired_products


def test_long_invoices_give_each_pair_once(spark):
    baskets = {"A": range(40), "B": range(10, 30), "C": [3], "D": [3, 17]}
    rows = [(invoice, f"{code:05d}") for invoice, codes in baskets.items() for code in codes]
    found = paired_products(spark.createDataFrame(rows, "invoice_no string, stock_code string"), block=4).collect()
    wanted = Counter(pair for codes in baskets.values() for pair in combinations((f"{c:05d}" for c in codes), 2))
    assert Counter(map(tuple, found)) == wanted


def test_a_long_invoice_spreads_over_tasks(spark):
    one = spark.range(4_000).select(F.lit("A").alias("invoice_no"), F.format_string("%05d", "id").alias("stock_code"))
    sizes = paired_products(one).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 4_000 * 3_999 // 2
    assert len(sizes) > 1 and max(r["count"] for r in sizes) < 4_000 * 3_999 // 4
