"""Month by month: export quality per country, and how closed months still change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint import schemas
from ledgerlint.functions.numeric import half_up_ratio, half_up_ratio_sql, round2
from ledgerlint.operators.cleaning import normalize_values, row_flags, standardize_columns, status_and_amounts

_RATES = {
    "missing_customer_id": "missing_customer_id_rows",
    "duplicate_row": "duplicate_rows",
    "data_issue": "data_issue_rows",
}


def monthly_country_quality_trend(fact: DataFrame) -> DataFrame:
    """Quality rates per country and month, with the change from the country's month before."""
    counts = fact.groupBy("country", "invoice_year_month").agg(
        F.count(F.lit(1)).alias("total_transaction_lines"),
        F.count_if(F.col("customer_id") == schemas.UNKNOWN_CUSTOMER).alias("missing_customer_id_rows"),
        F.count_if("is_duplicate_row").alias("duplicate_rows"),
        F.count_if(F.col("transaction_status") == schemas.DATA_ISSUE).alias("data_issue_rows"),
    )
    rated = counts.select(
        "*", *[half_up_ratio(rows, "total_transaction_lines", factor=100).alias(f"{rate}_rate_percent")
               for rate, rows in _RATES.items()]
    )
    # Lines without a valid date stand apart and come before no month.
    months = Window.partitionBy("country", F.col("invoice_year_month").isNull()).orderBy("invoice_year_month")
    return rated.select(
        "*", *[(F.col(f"{rate}_rate_percent") - F.lag(f"{rate}_rate_percent").over(months))
               .cast("decimal(38,2)").alias(f"{rate}_rate_change") for rate in _RATES]
    )


def month_close_restatements(raw: DataFrame) -> DataFrame:
    """Each month's lines and net sales as known when the month closed, and now.

    A line was known at close if it had landed before the next month began.
    """
    lines = status_and_amounts(row_flags(normalize_values(standardize_columns(raw), keep=["loaded_at"])))
    next_month = F.add_months(F.trunc("invoice_date", "month"), 1).cast("timestamp_ntz")
    closed = F.coalesce(F.col("loaded_at") < next_month, F.lit(False))
    nothing = F.lit(0).cast("decimal(38,4)")
    net = F.coalesce("completed_sales_amount", nothing) - F.coalesce("cancelled_amount", nothing)
    return (
        lines.where(F.col("invoice_date").isNotNull())
        .groupBy("invoice_year_month")
        .agg(
            F.count_if(closed).alias("lines_at_close"),
            F.count(F.lit(1)).alias("lines_now"),
            round2(F.sum(F.when(closed, net).otherwise(nothing))).alias("net_sales_at_close"),
            round2(F.sum(net)).alias("net_sales_now"),
        )
        .withColumn(
            "net_sales_restatement", (F.col("net_sales_now") - F.col("net_sales_at_close")).cast("decimal(38,2)")
        )
    )


_RATES_SQL = ", ".join(
    f"{half_up_ratio_sql(rows, 'total', factor=100)} AS {rate}" for rate, rows in
    {"missing_rate": "missing", "duplicate_rate": "duplicates", "issue_rate": "issues"}.items()
)
MONTHLY_COUNTRY_QUALITY_TREND_SQL = f"""
WITH counts AS (
  SELECT country, invoice_year_month AS month, count(*) AS total, count_if(customer_id = 'UNKNOWN') AS missing,
    count_if(is_duplicate_row) AS duplicates, count_if(transaction_status = 'Data Issue') AS issues
  FROM transactions GROUP BY ALL
), rated AS (SELECT *, {_RATES_SQL} FROM counts)
SELECT *, missing_rate - lag(missing_rate) OVER months, duplicate_rate - lag(duplicate_rate) OVER months,
  issue_rate - lag(issue_rate) OVER months
FROM rated WINDOW months AS (PARTITION BY country, month IS NULL ORDER BY month)
"""

MONTH_CLOSE_RESTATEMENTS_SQL = """
WITH landed AS (
  SELECT loaded_at, row_number() OVER (ORDER BY source_seq) AS raw_row_id FROM invoice_lines
), lines AS (
  SELECT invoice_year_month, coalesce(completed_sales_amount, 0) - coalesce(cancelled_amount, 0) AS net,
    loaded_at < date_trunc('month', invoice_date) + INTERVAL 1 MONTH AS closed
  FROM transactions JOIN landed USING (raw_row_id) WHERE invoice_date IS NOT NULL
), months AS (
  SELECT invoice_year_month, count_if(closed) AS lines_at_close, count(*) AS lines_now,
    round(coalesce(sum(net) FILTER (closed), 0), 2)::DECIMAL(38,2) AS at_close, round(sum(net), 2)::DECIMAL(38,2) AS now
  FROM lines GROUP BY invoice_year_month
)
SELECT *, now - at_close FROM months
"""
