"""Product and customer dimensions and the catalogue-review reports built beside them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint import schemas
from ledgerlint.functions.numeric import half_up_ratio, round2

PRODUCT_CATEGORY = "Retail Product"


def most_common(column: str):
    """Mode of a column; ties go to the smallest value in binary order; nulls ignored."""
    return F.mode(F.col(column), deterministic=True)


def _most_lines(column: str):
    """The non-null value of ``column`` with the highest ``lines``; ties go to the smallest value in binary order."""
    return F.min_by(column, F.when(F.col(column).isNotNull(), F.struct(-F.col("lines"), column)))


def product_dimension(fact: DataFrame) -> DataFrame:
    """One row per non-null stock code: most common description, price range, line counts.

    Price statistics cover every status.  Lines are added up by description
    first, so that no task sorts or holds the lines of a common stock code.
    """
    described = (
        fact.where(F.col("stock_code").isNotNull())
        .groupBy("stock_code", "description")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("transaction_status") == schemas.COMPLETED).alias("completed"),
            F.sum("unit_price").alias("prices"),
            F.count("unit_price").alias("priced"),
            F.min("unit_price").alias("lowest"),
            F.max("unit_price").alias("highest"),
        )
    )
    return described.groupBy("stock_code").agg(
        _most_lines("description").alias("product_description"),
        F.lit(PRODUCT_CATEGORY).alias("product_category"),
        half_up_ratio(F.sum("prices"), F.sum("priced"), 4, 0).alias("avg_unit_price"),
        round2(F.min("lowest")).alias("min_unit_price"),
        round2(F.max("highest")).alias("max_unit_price"),
        F.sum("lines").alias("transaction_line_count"),
        F.sum("completed").alias("completed_line_count"),
    )


def known_customers(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("customer_id") != schemas.UNKNOWN_CUSTOMER)


def customer_dimension(fact: DataFrame) -> DataFrame:
    """One row per known customer: main country, first and last invoice, totals.

    Lines are added up by country first, so that no task sorts or holds them.
    """
    by_country = (
        known_customers(fact)
        .groupBy("customer_id", "country")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("invoice_date").alias("first"),
            F.max("invoice_date").alias("last"),
            F.sum("completed_sales_amount").alias("completed"),
            F.sum("cancelled_amount").alias("cancelled"),
        )
    )
    return by_country.groupBy("customer_id").agg(
        _most_lines("country").alias("country"),
        F.min("first").alias("first_invoice_date"),
        F.max("last").alias("last_invoice_date"),
        F.sum("lines").alias("transaction_line_count"),
        round2(F.coalesce(F.sum("completed"), F.lit(0))).alias("completed_sales_amount"),
        round2(F.coalesce(F.sum("cancelled"), F.lit(0))).alias("cancelled_amount"),
    )


def description_variants(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Stock codes sold under two or more distinct real descriptions.

    Distinct (code, description) pairs are found first, so a very common code
    contributes one row per description, not one per line.
    """
    pairs = (
        fact.where(F.col("stock_code").isNotNull() & (F.col("description") != schemas.UNKNOWN_DESCRIPTION))
        .select("stock_code", "description")
        .distinct()
    )
    variants = (
        pairs.groupBy("stock_code")
        .agg(F.count(F.lit(1)).alias("variant_count"), F.sort_array(F.collect_list("description")).alias("variants"))
        .where(F.col("variant_count") >= 2)
    )
    return variants.join(products.select("stock_code", "product_description"), "stock_code", "left").select(
        "stock_code", "variant_count", "variants", "product_description"
    )


def customer_country_conflicts(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Known customers whose lines name two or more countries, with the kept country."""
    per_country = (
        known_customers(fact)
        .where(F.col("country").isNotNull())
        .groupBy("customer_id", "country")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    conflicts = (
        per_country.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("country_count"),
            F.sort_array(F.collect_list("country")).alias("countries"),
            F.map_from_entries(F.collect_list(F.struct("country", "lines"))).alias("_lines"),
        )
        .where(F.col("country_count") >= 2)
    )
    main = customers.select("customer_id", F.col("country").alias("main_country"))
    return conflicts.join(main, "customer_id", "left").select(
        "customer_id",
        "country_count",
        "countries",
        "main_country",
        F.coalesce(
            F.when(F.col("main_country").isNotNull(), F.try_element_at(F.col("_lines"), F.col("main_country"))),
            F.lit(0),
        ).cast("long").alias("main_country_lines"),
    )


# Reference definitions in DuckDB SQL over a ``transactions`` view.
PRODUCT_DIMENSION_SQL = """
WITH counts AS (
  SELECT stock_code, description, count(*) AS n FROM transactions WHERE stock_code IS NOT NULL GROUP BY ALL
), best AS (
  SELECT stock_code, arg_min(description, (-n, description)) AS product_description FROM counts GROUP BY ALL
)
SELECT t.stock_code, b.product_description, 'Retail Product' AS product_category,
  CASE WHEN count(unit_price) = 0 THEN NULL ELSE CAST(
    sign(sum(unit_price)) * ((2 * abs(CAST(sum(unit_price) * 10000 AS HUGEINT)) * 100 + count(unit_price) * 10000)
    // (2 * count(unit_price) * 10000)) AS DECIMAL(38,0)) / 100 END::DECIMAL(38,2) AS avg_unit_price,
  round(min(unit_price), 2)::DECIMAL(38,2) AS min_unit_price,
  round(max(unit_price), 2)::DECIMAL(38,2) AS max_unit_price,
  count(*)::BIGINT AS transaction_line_count,
  count_if(transaction_status = 'Completed')::BIGINT AS completed_line_count
FROM transactions t JOIN best b ON t.stock_code = b.stock_code
GROUP BY t.stock_code, b.product_description
"""

CUSTOMER_DIMENSION_SQL = """
WITH known AS (SELECT * FROM transactions WHERE customer_id <> 'UNKNOWN'),
counts AS (SELECT customer_id, country, count(*) AS n FROM known WHERE country IS NOT NULL GROUP BY ALL),
best AS (SELECT customer_id, arg_min(country, (-n, country)) AS country FROM counts GROUP BY ALL)
SELECT k.customer_id, b.country, min(invoice_date) AS first_invoice_date, max(invoice_date) AS last_invoice_date,
  count(*)::BIGINT AS transaction_line_count,
  round(coalesce(sum(completed_sales_amount), 0), 2)::DECIMAL(38,2) AS completed_sales_amount,
  round(coalesce(sum(cancelled_amount), 0), 2)::DECIMAL(38,2) AS cancelled_amount
FROM known k LEFT JOIN best b ON k.customer_id = b.customer_id
GROUP BY k.customer_id, b.country
"""
