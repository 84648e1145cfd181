"""Products: prices that look mistyped, and what is bought together."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint import schemas
from ledgerlint.operators.baskets import number_products, shared_baskets


def _completed() -> Column:
    return F.col("transaction_status") == schemas.COMPLETED


def median_prices(sold: DataFrame) -> DataFrame:
    """The exact median ``unit_price`` of each stock code.

    Lines are counted by price first, so a common product is ordered by its
    few prices and not by its lines.
    """
    prices = sold.groupBy("stock_code", "unit_price").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy("stock_code").orderBy("unit_price"))
    lines = F.sum("n").over(Window.partitionBy("stock_code"))
    placed = prices.withColumns({"upto": upto, "lines": lines})
    lower = F.min(F.when(F.col("upto") * 2 >= F.col("lines"), F.col("unit_price")))
    upper = F.min(F.when(F.col("upto") * 2 > F.col("lines"), F.col("unit_price")))
    half = F.lit(Decimal("0.5"))
    return placed.groupBy("stock_code").agg(((lower + upper) * half).cast("decimal(24,5)").alias("median_unit_price"))


def product_price_outliers(fact: DataFrame, factor: float = 5) -> DataFrame:
    """Completed lines priced over ``factor`` times their product's median, or below its ``factor``-th part."""
    sold = fact.where(_completed())
    times = F.lit(Decimal(str(factor))).cast("decimal(10,4)")
    price, median = F.col("unit_price"), F.col("median_unit_price")
    return (
        sold.join(median_prices(sold), "stock_code")
        .where((price > median * times) | (price * times < median))
        .select(
            "raw_row_id", "invoice_no", "stock_code", "unit_price",
            median.cast("decimal(38,5)").alias("median_unit_price"), "completed_sales_amount",
        )
    )


BLOCK = 512  # products of an invoice that are paired in one go


def paired_products(baskets: DataFrame, block: int = BLOCK) -> DataFrame:
    """``stock_code_a`` < ``stock_code_b`` for each pair of products (``invoice_no``, ``stock_code``) on one invoice.

    The products of a long invoice are dealt to blocks, and each two blocks
    are a join key of their own, so its pairs spread over many tasks.
    """
    long = baskets.groupBy("invoice_no").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > block)
    blocks = F.ceil(F.coalesce("size", F.lit(1)) / block)
    dealt = baskets.join(long, "invoice_no", "left").select(
        "invoice_no", "stock_code", F.pmod(F.xxhash64("stock_code"), blocks).alias("own"), (blocks - 1).alias("last")
    )
    one = dealt.select("invoice_no", F.col("stock_code").alias("one"), F.col("own").alias("low"), F.explode(F.sequence("own", "last")).alias("high"))
    other = dealt.select(
        "invoice_no", F.col("stock_code").alias("other"), F.explode(F.sequence(F.lit(0).cast("bigint"), "own")).alias("low"), F.col("own").alias("high")
    )
    met = one.join(other, ["invoice_no", "low", "high"]).where("low < high OR one < other")
    return met.select(F.least("one", "other").alias("stock_code_a"), F.greatest("one", "other").alias("stock_code_b"))


def products_bought_together(fact: DataFrame, min_invoices: int = 10) -> DataFrame:
    """Pairs of stock codes on at least ``min_invoices`` common invoices, with their lift.

    A pair cannot share more invoices than either product has, so rarer
    products are left out before pairs are counted.
    """
    baskets = fact.where(_completed()).select("invoice_no", "stock_code").distinct()
    invoices = fact.where(_completed()).agg(F.count_distinct("invoice_no")).scalar()
    common = number_products(baskets, min_invoices)

    def often(product: int, shared: np.ndarray, held: np.ndarray) -> np.ndarray:
        return np.flatnonzero(shared[product + 1 :] >= max(1, min_invoices)) + product + 1

    def side(number: str, name: str) -> DataFrame:
        return common.withColumnsRenamed({"product": number, "stock_code": f"stock_code_{name}", "held": f"invoice_count_{name}"})

    holdings = baskets.join(common, "stock_code").select(F.col("invoice_no").alias("basket"), "product")
    pairs = shared_baskets(holdings, common, often).withColumnRenamed("shared", "invoice_count")
    both, a, b = (F.col(f"invoice_count{x}").cast("double") for x in ("", "_a", "_b"))
    return pairs.join(side("product", "a"), "product").join(side("other", "b"), "other").select(
        "stock_code_a", "stock_code_b", "invoice_count", "invoice_count_a", "invoice_count_b",
        (both * invoices / (a * b)).alias("lift"),
    )


PRODUCT_PRICE_OUTLIERS_SQL = """
WITH sold AS (SELECT * FROM transactions WHERE transaction_status = 'Completed'),
ranked AS (
  SELECT stock_code, unit_price, row_number() OVER (PARTITION BY stock_code ORDER BY unit_price) AS place,
    count(*) OVER (PARTITION BY stock_code) AS n
  FROM sold
), middle AS (
  SELECT stock_code, min(unit_price) + max(unit_price) AS twice
  FROM ranked WHERE place IN ((n + 1) // 2, n // 2 + 1) GROUP BY stock_code
)
SELECT raw_row_id, invoice_no, stock_code, unit_price, twice / 2, completed_sales_amount
FROM sold JOIN middle USING (stock_code) WHERE unit_price * 2 > twice * 5 OR unit_price * 10 < twice
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT invoice_no, stock_code FROM transactions WHERE transaction_status = 'Completed'),
held AS (SELECT stock_code, count(*) AS n FROM baskets GROUP BY stock_code),
pairs AS (
  SELECT a.stock_code AS a, b.stock_code AS b, count(*) AS n
  FROM baskets a JOIN baskets b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
  GROUP BY ALL HAVING count(*) >= 10
)
SELECT a, b, pairs.n, x.n, y.n,
  pairs.n::DOUBLE * (SELECT count(DISTINCT invoice_no) FROM baskets) / (x.n::DOUBLE * y.n)
FROM pairs JOIN held x ON x.stock_code = a JOIN held y ON y.stock_code = b
"""
