"""Completed sales looked at closely: why they changed, unusual days, and what is held back."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint import schemas
from ledgerlint.functions.numeric import MONEY, half_up_ratio, half_up_ratio_sql
from ledgerlint.operators.dimensions import most_common


def _completed(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("transaction_status") == schemas.COMPLETED)


def explain_sales_changes(fact: DataFrame) -> DataFrame:
    """Each product's change in sales since the month before, split into a volume and a price effect.

    The month before is the latest earlier one with any sales.  The volume
    effect is the change in units at the earlier average price, and the price
    effect is the rest, so both add up to the change.  A product sold in only
    one of the two months has a volume effect only.

    Every month's figures count once as the month's own and once as the
    earlier ones of the next month, so no product is joined with itself.
    """
    sold = _completed(fact).where(F.col("completed_sales_amount").isNotNull())
    monthly = sold.groupBy("invoice_year_month", "stock_code").agg(
        F.sum("completed_sales_amount").alias("amount"), F.sum("quantity").alias("units")
    )
    in_order = Window.orderBy("invoice_year_month")  # over the few distinct months
    months = sold.select("invoice_year_month").distinct().select(
        "invoice_year_month", F.lead("invoice_year_month").over(in_order).alias("next_month"),
        F.lag("invoice_year_month").over(in_order).isNull().alias("is_first"),
    )
    no_units, no_amount = F.lit(0).cast("bigint"), F.lit(0).cast(MONEY)
    now = F.struct(
        F.when(~F.col("is_first"), F.col("invoice_year_month")).alias("month"), F.col("units").alias("units"),
        no_units.alias("previous_units"), F.col("amount").alias("sales"), no_amount.alias("previous_sales"),
    )
    later = F.struct(
        F.col("next_month").alias("month"), no_units.alias("units"), F.col("units").alias("previous_units"),
        no_amount.alias("sales"), F.col("amount").alias("previous_sales"),
    )
    compared = (
        monthly.join(months, "invoice_year_month")
        .select("stock_code", F.inline(F.array(now, later)))
        .where(F.col("month").isNotNull())
        .groupBy(F.col("month").alias("invoice_year_month"), "stock_code")
        .agg(
            F.sum("units").alias("units"), F.sum("previous_units").alias("previous_units"),
            F.sum("sales").cast(MONEY).alias("sales_amount"),
            F.sum("previous_sales").cast(MONEY).alias("previous_sales_amount"),
        )
    )
    change = (F.col("sales_amount") - F.col("previous_sales_amount")).cast(MONEY)
    more_units = (F.col("units") - F.col("previous_units")).cast("decimal(20,0)")
    at_old_price = half_up_ratio(more_units * F.col("previous_sales_amount"), "previous_units", 4, 0, places=4)
    in_both = (F.col("units") > 0) & (F.col("previous_units") > 0)
    return compared.withColumn("volume_effect", F.when(in_both, at_old_price).otherwise(change)).withColumn(
        "price_effect", (change - F.col("volume_effect")).cast(MONEY)
    )


WEEKS = 8


def daily_sales_alerts(fact: DataFrame, factor: float = 4) -> DataFrame:
    """Days on which a country's sales were over ``factor`` times the usual, or under its ``factor``-th part.

    Usual is the median of the same weekday in the eight weeks before, all of
    which must have sales.  Each day's total is sent to the weekdays that it is
    compared with, so a day without any sales is judged like the others.
    """
    sold = _completed(fact).where(F.col("invoice_date").isNotNull()).withColumn("day", F.to_date("invoice_date"))
    last_day = sold.agg(F.max("day").alias("day")).scalar()
    daily = sold.groupBy("country", "day").agg(F.sum("completed_sales_amount").alias("amount")).where("amount > 0")
    weeks_ago = F.explode(F.sequence(F.lit(0), F.lit(WEEKS))).alias("weeks_ago")
    judged = (
        daily.select("country", "day", "amount", weeks_ago)
        .groupBy("country", F.date_add("day", F.col("weeks_ago") * 7).alias("sales_date"))
        .agg(
            F.coalesce(F.sum(F.when(F.col("weeks_ago") == 0, F.col("amount"))), F.lit(0)).cast(MONEY).alias("sales_amount"),
            F.sort_array(F.collect_list(F.when(F.col("weeks_ago") > 0, F.col("amount")))).alias("before"),
        )
        .where((F.size("before") == WEEKS) & (F.col("sales_date") <= last_day))
    )
    middle = F.col("before")[WEEKS // 2 - 1] + F.col("before")[WEEKS // 2]
    # Whole multiples keep the comparison exact.
    top, bottom = Fraction(str(factor)).as_integer_ratio()
    twice = F.col("sales_amount") * 2
    alert = F.when(twice * bottom > middle * top, F.lit("high")).when(twice * top < middle * bottom, F.lit("low"))
    return judged.select(
        "country", "sales_date", "sales_amount", (middle.cast("decimal(38,5)") / 2).cast("decimal(38,5)").alias("usual_sales_amount"),
        alert.alias("alert"),
    ).where(F.col("alert").isNotNull())


def _most_frequent(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """The most frequent non-null ``value`` of each ``key`` as ``name``; ties go to the smallest."""
    return rows.where(F.col(value).isNotNull()).groupBy(key).agg(most_common(value).alias(name))


def recover_held_back_sales(fact: DataFrame) -> DataFrame:
    """What each line held back as a data issue would have sold for.

    A missing date is taken from the other lines of the invoice, a missing or
    non-positive price from the product's completed lines; the most frequent
    value wins.  Columns stay null where nothing can fill them.
    """
    held = fact.where(F.col("transaction_status") == schemas.DATA_ISSUE).select(
        "raw_row_id", "invoice_no", "stock_code", "quantity", "invoice_date",
        F.when(F.col("unit_price") > 0, F.col("unit_price")).alias("unit_price"),
    )
    undated = held.where(F.col("invoice_date").isNull()).select("invoice_no").distinct()
    dates = _most_frequent(fact.join(undated, "invoice_no", "left_semi"), "invoice_no", "invoice_date", "usual_date")
    prices = _most_frequent(_completed(fact), "stock_code", "unit_price", "usual_price")
    return (
        held.join(dates, "invoice_no", "left").join(prices, "stock_code", "left")
        .select(
            "raw_row_id", "invoice_no", "stock_code", "quantity",
            F.coalesce("invoice_date", "usual_date").alias("filled_invoice_date"),
            F.coalesce("unit_price", "usual_price").alias("filled_unit_price"),
        )
        .withColumn("estimated_sales_amount", (F.col("quantity").cast("decimal(20,0)") * F.col("filled_unit_price")).cast(MONEY))
    )


EXPLAIN_SALES_CHANGES_SQL = f"""
WITH sold AS (
  SELECT invoice_year_month AS month, stock_code, sum(completed_sales_amount) AS amount, sum(quantity)::BIGINT AS units
  FROM transactions WHERE transaction_status = 'Completed' AND completed_sales_amount IS NOT NULL GROUP BY ALL
), months AS (
  SELECT month, lag(month) OVER (ORDER BY month) AS earlier FROM (SELECT DISTINCT month FROM sold)
), compared AS (
  SELECT m.month, stock_code, coalesce(sum(units) FILTER (s.month = m.month), 0)::BIGINT AS units,
    coalesce(sum(units) FILTER (s.month = m.earlier), 0)::BIGINT AS old_units,
    coalesce(sum(amount) FILTER (s.month = m.month), 0)::DECIMAL(38,4) AS amount,
    coalesce(sum(amount) FILTER (s.month = m.earlier), 0)::DECIMAL(38,4) AS old_amount
  FROM months m JOIN sold s ON s.month IN (m.month, m.earlier) WHERE m.earlier IS NOT NULL GROUP BY ALL
), effects AS (
  SELECT *, CASE WHEN units = 0 OR old_units = 0 THEN amount - old_amount
    ELSE {half_up_ratio_sql("(units - old_units) * old_amount", "old_units", 4, 0, places=4)} END AS volume_effect
  FROM compared
)
SELECT month, stock_code, units, old_units, amount, old_amount, volume_effect, amount - old_amount - volume_effect
FROM effects
"""

DAILY_SALES_ALERTS_SQL = """
WITH sold AS (
  SELECT country, invoice_date::DATE AS day, completed_sales_amount AS amount FROM transactions
  WHERE transaction_status = 'Completed'
), days AS (
  SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM sold
), daily AS (
  SELECT c.country, d.day, coalesce(sum(amount), 0) AS amount
  FROM (SELECT DISTINCT country FROM sold) c CROSS JOIN days d LEFT JOIN sold s ON s.country = c.country AND s.day = d.day
  GROUP BY ALL
), usual AS (
  SELECT a.country, a.day, a.amount, list_sort(list(b.amount)) AS before
  FROM daily a JOIN daily b ON a.country = b.country AND (a.day - b.day) IN (7, 14, 21, 28, 35, 42, 49, 56) AND b.amount > 0
  GROUP BY ALL HAVING count(*) = 8
)
SELECT country, day, amount, (before[4] + before[5])::DECIMAL(38,5) / 2,
  CASE WHEN amount * 2 > (before[4] + before[5]) * 4 THEN 'high' ELSE 'low' END
FROM usual WHERE amount * 2 > (before[4] + before[5]) * 4 OR amount * 8 < before[4] + before[5]
"""

RECOVER_HELD_BACK_SALES_SQL = """
WITH dates AS (
  SELECT invoice_no, invoice_date FROM transactions WHERE invoice_date IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY invoice_no ORDER BY count(*) DESC, invoice_date) = 1
), prices AS (
  SELECT stock_code, unit_price FROM transactions WHERE transaction_status = 'Completed' GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, unit_price) = 1
)
SELECT raw_row_id, t.invoice_no, t.stock_code, quantity, coalesce(t.invoice_date, d.invoice_date),
  CASE WHEN t.unit_price > 0 THEN t.unit_price ELSE p.unit_price END AS price, quantity::DECIMAL(20,0) * price
FROM transactions t LEFT JOIN dates d ON d.invoice_no = t.invoice_no LEFT JOIN prices p ON p.stock_code = t.stock_code
WHERE transaction_status = 'Data Issue'
"""
