"""Products in common baskets are counted in full, in however many parts and steps."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from ledgerlint.operators.baskets import number_products, shared_baskets
from ledgerlint.operators.products import products_bought_together


def test_each_pair_is_counted_in_small_parts_and_steps(spark):
    baskets = {"A": range(40), "B": range(10, 30), "C": [3], "D": [3, 17], None: [1, 2]}
    rows = [(basket, f"{code:05d}é") for basket, codes in baskets.items() for code in codes]
    holdings = spark.createDataFrame(rows, "basket string, stock_code string")
    products = number_products(holdings)
    assert [r[0] for r in products.orderBy("product").collect()] == [f"{code:05d}é" for code in range(40)]
    numbered = holdings.join(products, "stock_code").select("basket", "product")
    found = shared_baskets(numbered, products, lambda product, shared, held: np.flatnonzero(shared), cells=300, items=25)
    wanted = Counter(pair for basket, codes in baskets.items() if basket for pair in permutations(codes, 2))
    assert {(a, b): n for a, b, n in found.collect()} == wanted


def sold(spark, baskets: int, products: int):
    """Made-up completed lines: each basket holds all products."""
    return spark.range(baskets * products).select(
        F.lit("Completed").alias("transaction_status"), (F.col("id") % baskets).cast("string").alias("customer_id"),
        (F.col("id") % baskets).cast("string").alias("invoice_no"), F.floor(F.col("id") / baskets).cast("string").alias("stock_code"),
    )


def most_rows(df) -> int:
    """The most rows that any join or aggregate of a finished query gave."""
    df.collect()
    plan, most = [df._jdf.queryExecution().executedPlan()], 0
    while plan:
        node = plan.pop()
        if node.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
            plan.append(node.executedPlan())
        elif node.getClass().getSimpleName().endswith("QueryStageExec"):
            plan.append(node.plan())
        rows = node.metrics().get("numOutputRows")
        most = max(most, rows.get().value() if rows.isDefined() else 0)
        plan.extend(node.children().apply(i) for i in range(node.children().size()))
    return most


def test_products_bought_together_form_only_the_pairs_returned(spark):
    assert most_rows(products_bought_together(sold(spark, 20, 80))) <= 80 * 79 // 2  # 20 invoices have 63,200 pairs
