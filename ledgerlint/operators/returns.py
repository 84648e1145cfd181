"""Returned goods: how much of each product comes back, and which sale a return reverses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint import schemas
from ledgerlint.functions.numeric import half_up_ratio, half_up_ratio_sql, round2


def _completed() -> Column:
    return F.col("transaction_status") == schemas.COMPLETED


def _returned() -> Column:
    return F.col("transaction_status") == schemas.CANCELLED


def returns_by_product(fact: DataFrame) -> DataFrame:
    """Units sold and returned per stock code; the rate is null where nothing was sold."""
    none = F.lit(0).cast("long")
    return (
        fact.groupBy("stock_code")
        .agg(
            F.coalesce(F.sum(F.when(_completed(), F.col("quantity"))), none).alias("units_sold"),
            F.coalesce(F.sum(F.when(_returned(), F.abs("quantity"))), none).alias("returned_units"),
            round2(F.coalesce(F.sum("cancelled_amount"), F.lit(0))).alias("returned_amount"),
        )
        .withColumn("return_rate_percent", half_up_ratio("returned_units", "units_sold", factor=100))
    )


def match_returns_to_sales(fact: DataFrame) -> DataFrame:
    """Each return with the latest earlier sale of at least as many units to the same customer.

    Comparing every return of a customer's product with every sale of it grows
    with the square of a large customer's lines.  Instead, "at least q units"
    is split into ranges by binary digits: a number above q - 1 first differs
    from it at a digit that is 1 in the number and 0 in q - 1.  Sales are
    listed under each of their 1 digits and returns under each 0 digit, so
    the latest sale of a range is the last one before the return in time order.
    """
    key = ["customer_id", "stock_code"]
    sales = fact.where(_completed() & (F.col("quantity") > 0) & (F.col("customer_id") != schemas.UNKNOWN_CUSTOMER))
    returns = fact.where(_returned())
    most = sales.groupBy(*key).agg(F.max("quantity").alias("most"))
    wanted = (
        returns.where(F.col("invoice_date").isNotNull() & (F.col("customer_id") != schemas.UNKNOWN_CUSTOMER))
        .select(*key, "invoice_date", "raw_row_id", F.greatest(F.abs("quantity"), F.lit(1)).alias("units"), F.col("quantity"))
        .where(F.col("quantity").isNotNull())
        .join(most, key)
        .where(F.col("units") <= F.col("most"))
        .withColumn("digit", F.explode(F.sequence(F.lit(0), F.length(F.bin("most")).cast("int") - 1)))
        .withColumn("prefix", F.expr("shiftright(units - 1, digit)"))
        .where("prefix % 2 = 0")
    )
    offered = (
        sales.join(wanted.select(*key).distinct(), key, "left_semi")
        .withColumn("digit", F.explode(F.sequence(F.lit(0), F.length(F.bin("quantity")).cast("int") - 1)))
        .withColumn("prefix", F.expr("shiftright(quantity, digit)"))
        .where("prefix % 2 = 1")
    )
    sale = F.struct("invoice_date", "raw_row_id", "invoice_no")
    entries = offered.select(*key, "digit", "prefix", "invoice_date", "raw_row_id", sale.alias("sale")).unionByName(
        wanted.select(*key, "digit", (F.col("prefix") + 1).alias("prefix"), "invoice_date", "raw_row_id"),
        allowMissingColumns=True,
    )
    # At the same time, sales come before returns.
    in_time = Window.partitionBy(*key, "digit", "prefix").orderBy("invoice_date", F.col("sale").isNull(), "raw_row_id")
    found = (
        entries.withColumn("last_sale", F.last("sale", ignorenulls=True).over(in_time))
        .where(F.col("sale").isNull() & F.col("last_sale").isNotNull())
        .groupBy("raw_row_id")
        .agg(F.max("last_sale").alias("match"))
    )
    days = F.extract(F.lit("DAY"), F.col("invoice_date") - F.col("match.invoice_date")).cast("long")
    return returns.join(found, "raw_row_id", "left").select(
        "raw_row_id", "invoice_no", "stock_code", "customer_id", "quantity", "cancelled_amount",
        F.col("match.raw_row_id").alias("sale_raw_row_id"),
        F.col("match.invoice_no").alias("sale_invoice_no"),
        days.alias("days_since_sale"),
    )


RETURNS_BY_PRODUCT_SQL = f"""
SELECT *, {half_up_ratio_sql('returned_units', 'units_sold', factor=100)} AS return_rate_percent
FROM (
  SELECT stock_code,
    coalesce(sum(quantity) FILTER (transaction_status = 'Completed'), 0)::BIGINT AS units_sold,
    coalesce(sum(abs(quantity)) FILTER (transaction_status = 'Cancelled/Return'), 0)::BIGINT AS returned_units,
    round(coalesce(sum(cancelled_amount), 0), 2)::DECIMAL(38,2) AS returned_amount
  FROM transactions GROUP BY stock_code
)
"""

MATCH_RETURNS_TO_SALES_SQL = """
SELECT r.raw_row_id, r.invoice_no, r.stock_code, r.customer_id, r.quantity, r.cancelled_amount,
  s.raw_row_id AS sale_raw_row_id, s.invoice_no AS sale_invoice_no,
  (epoch(r.invoice_date)::BIGINT - epoch(s.invoice_date)::BIGINT) // 86400 AS days_since_sale
FROM transactions r LEFT JOIN transactions s
  ON s.transaction_status = 'Completed' AND s.customer_id = r.customer_id AND s.stock_code = r.stock_code
  AND r.customer_id <> 'UNKNOWN' AND s.invoice_date <= r.invoice_date AND s.quantity >= abs(r.quantity)
WHERE r.transaction_status = 'Cancelled/Return'
QUALIFY row_number() OVER (PARTITION BY r.raw_row_id ORDER BY s.invoice_date DESC NULLS LAST, s.raw_row_id DESC) = 1
"""
