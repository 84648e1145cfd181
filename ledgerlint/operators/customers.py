"""How customers come back, and how recently, often and for how much they buy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint import schemas
from ledgerlint.functions.numeric import half_up_ratio, half_up_ratio_sql, round2


def _completed() -> Column:
    return F.col("transaction_status") == schemas.COMPLETED


def _known() -> Column:
    return F.col("customer_id") != schemas.UNKNOWN_CUSTOMER


def _month_number(month: str) -> Column:
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")


def customer_retention_cohorts(fact: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many buy again in each later month."""
    monthly = (
        fact.where(_completed() & _known())
        .groupBy("customer_id", "invoice_year_month")
        .agg(F.coalesce(F.sum("completed_sales_amount"), F.lit(0)).alias("amount"))
    )
    first = F.min("invoice_year_month").over(Window.partitionBy("customer_id"))  # one row for each month
    active = (
        monthly.withColumn("cohort_month", first)
        .withColumn("months_since_first", _month_number("invoice_year_month") - _month_number("cohort_month"))
        .groupBy("cohort_month", "months_since_first")
        .agg(F.count(F.lit(1)).alias("active_customers"), round2(F.sum("amount")).alias("completed_sales_amount"))
    )
    # In its first month the whole cohort is active.
    whole = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_customers", whole).select(
        "cohort_month", "months_since_first", "cohort_customers", "active_customers",
        half_up_ratio("active_customers", "cohort_customers", factor=100).alias("retention_rate_percent"),
        "completed_sales_amount",
    )


def _scores(customers: DataFrame, measure: str, score: str, best_first: bool = False) -> DataFrame:
    """A score of 1 to 5 for each value of ``measure``, by the share of customers with a worse value.

    Values are counted in ranges that widen with their size, so each range's
    values are ordered in a task of their own, whatever the spread.
    """
    worth = (-F.col(measure) if best_first else F.col(measure)).cast("decimal(38,2)")
    size = F.floor(F.log2(F.abs("worth").cast("double") + 1) * 64)
    values = (
        customers.groupBy(measure).agg(F.count(F.lit(1)).alias("n"))
        .withColumn("worth", worth)
        .withColumn("span", F.when(F.col("worth") < 0, -size).otherwise(size))
    )
    before = (Window.unboundedPreceding, -1)
    spans = values.groupBy("span").agg(F.sum("n").alias("held")).select(  # a few thousand rows at most
        "span",
        F.coalesce(F.sum("held").over(Window.orderBy("span").rowsBetween(*before)), F.lit(0)).alias("below"),
        F.sum("held").over(Window.partitionBy()).alias("all"),
    )
    inside = F.sum("n").over(Window.partitionBy("span").orderBy("worth").rowsBetween(*before))
    worse = F.col("below") + F.coalesce(F.col("inside"), F.lit(0))
    return values.withColumn("inside", inside).join(spans, "span").select(
        measure, (1 + F.floor(5 * worse / F.col("all"))).cast("int").alias(score)
    )


def customer_value_segments(fact: DataFrame) -> DataFrame:
    """Known customers with a completed sale, scored 1 (worst) to 5 by recency, frequency and value."""
    amount = F.coalesce(F.sum("completed_sales_amount"), F.lit(0)) - F.coalesce(F.sum("cancelled_amount"), F.lit(0))
    lines = fact.where(_known())
    # Distinct invoices are counted in two steps, so that a large customer's lines are combined first.
    invoices = lines.groupBy("customer_id", "invoice_no").agg(
        F.max(F.when(_completed(), F.col("invoice_date"))).alias("latest"), amount.alias("amount")
    )
    latest = fact.where(_known() & _completed()).agg(F.max("invoice_date")).scalar()
    customers = (
        invoices.groupBy("customer_id")
        .agg(
            F.max("latest").alias("latest"),
            F.count("latest").alias("completed_invoice_count"),
            round2(F.sum("amount")).alias("net_sales_amount"),
        )
        .where(F.col("latest").isNotNull())
        .select(
            "customer_id",
            F.extract(F.lit("DAY"), latest - F.col("latest")).cast("long").alias("recency_days"),
            "completed_invoice_count",
            "net_sales_amount",
        )
    )
    return (
        customers.join(_scores(customers, "recency_days", "recency_score", best_first=True), "recency_days")
        .join(_scores(customers, "completed_invoice_count", "frequency_score"), "completed_invoice_count")
        .join(_scores(customers, "net_sales_amount", "value_score"), "net_sales_amount")
        .select(*customers.columns, "recency_score", "frequency_score", "value_score")
    )


CUSTOMER_RETENTION_COHORTS_SQL = f"""
WITH lines AS (
  SELECT *, min(invoice_year_month) OVER (PARTITION BY customer_id) AS cohort_month
  FROM transactions WHERE transaction_status = 'Completed' AND customer_id <> 'UNKNOWN'
), sizes AS (
  SELECT cohort_month, count(DISTINCT customer_id) AS cohort_customers FROM lines GROUP BY cohort_month
), active AS (
  SELECT cohort_month,
    date_diff('month', (cohort_month || '-01')::DATE, (invoice_year_month || '-01')::DATE) AS months_since_first,
    count(DISTINCT customer_id) AS active_customers,
    round(coalesce(sum(completed_sales_amount), 0), 2)::DECIMAL(38,2) AS completed_sales_amount
  FROM lines GROUP BY ALL
)
SELECT cohort_month, months_since_first, cohort_customers, active_customers,
  {half_up_ratio_sql('active_customers', 'cohort_customers', factor=100)} AS retention_rate_percent,
  completed_sales_amount
FROM active JOIN sizes USING (cohort_month)
"""

CUSTOMER_VALUE_SEGMENTS_SQL = """
WITH customers AS (
  SELECT customer_id, max(invoice_date) FILTER (transaction_status = 'Completed') AS latest,
    count(DISTINCT invoice_no) FILTER (transaction_status = 'Completed') AS invoices,
    round(coalesce(sum(completed_sales_amount), 0) - coalesce(sum(cancelled_amount), 0), 2)::DECIMAL(38,2) AS net
  FROM transactions WHERE customer_id <> 'UNKNOWN' GROUP BY customer_id HAVING latest IS NOT NULL
), measured AS (
  SELECT customer_id, (epoch(max(latest) OVER ())::BIGINT - epoch(latest)::BIGINT) // 86400 AS recency, invoices, net
  FROM customers
)
SELECT customer_id, recency, invoices, net,
  1 + 5 * (rank() OVER (ORDER BY recency DESC) - 1) // count(*) OVER (),
  1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // count(*) OVER (),
  1 + 5 * (rank() OVER (ORDER BY net) - 1) // count(*) OVER ()
FROM measured
"""
