"""Sales and data-quality reports over the transactions fact and issue log.

Each report is one grouped aggregate; Spark combines partial aggregates on
the map side, so a dominant country, customer or stock code never collects
its rows in one task.  Top-k reports use ``orderBy().limit()``, which Spark
plans as a per-partition top-k followed by a small merge.  Ties are broken by
the group key so results are reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlint import schemas
from ledgerlint.functions.numeric import half_up_ratio, round2
from ledgerlint.functions.numeric import half_up_ratio_sql as _ratio
from ledgerlint.operators.kpis import completed_invoices, status_count

TOP_K = 10


def _status(status: str) -> Column:
    return F.col("transaction_status") == status


def _lines() -> Column:
    return F.count(F.lit(1))


def _sum2(column: str) -> Column:
    """Sum of the non-null values rounded half up to two places (null if none)."""
    return round2(F.sum(column))


def _sum2_zero(column: str) -> Column:
    """As :func:`_sum2` but 0 when there is nothing to sum."""
    return round2(F.coalesce(F.sum(column), F.lit(0)))


def customer_id_status() -> Column:
    return (
        F.when(F.col("customer_id") == schemas.UNKNOWN_CUSTOMER, F.lit(schemas.MISSING_CUSTOMER_ID))
        .otherwise(F.lit(schemas.KNOWN_CUSTOMER_ID))
        .alias("customer_id_status")
    )


# -- sales reports -------------------------------------------------------------------


def transaction_status_summary(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy("transaction_status")
        .agg(
            _lines().alias("row_count"),
            _sum2("completed_sales_amount").alias("completed_sales_amount"),
            _sum2("cancelled_amount").alias("cancelled_amount"),
        )
        .orderBy(F.col("row_count").desc(), F.col("transaction_status").asc_nulls_last())
    )


def monthly_sales_trend(fact: DataFrame) -> DataFrame:
    return (
        fact.where(_status(schemas.COMPLETED))
        .groupBy("invoice_year_month")
        .agg(
            _lines().alias("completed_transaction_lines"),
            F.sum("completed_sales_amount").alias("_sum"),
            F.count("completed_sales_amount").alias("_n"),
        )
        .select(
            "invoice_year_month",
            "completed_transaction_lines",
            round2("_sum").alias("monthly_completed_sales"),
            half_up_ratio("_sum", "_n", 4, 0).alias("avg_completed_line_value"),
        )
        .orderBy(F.col("invoice_year_month").asc_nulls_last())
    )


def top_countries_by_sales(fact: DataFrame, k: int = TOP_K) -> DataFrame:
    return (
        fact.where(_status(schemas.COMPLETED))
        .groupBy("country")
        .agg(_lines().alias("completed_transaction_lines"), _sum2("completed_sales_amount").alias("total_completed_sales"))
        .orderBy(F.col("total_completed_sales").desc_nulls_last(), F.col("country").asc_nulls_last())
        .limit(k)
    )


def top_products_by_sales(fact: DataFrame, products: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top products by completed sales, aggregated before the dimension join.

    Joining after the top-k keeps the join to ``k`` rows; the dimension has one
    row per stock code, so the join cannot multiply rows.
    """
    top = (
        fact.where(_status(schemas.COMPLETED))
        .groupBy("stock_code")
        .agg(
            _lines().alias("completed_transaction_lines"),
            F.sum("quantity").alias("units_sold"),
            _sum2("completed_sales_amount").alias("total_completed_sales"),
        )
        .orderBy(F.col("total_completed_sales").desc_nulls_last(), F.col("stock_code").asc_nulls_last())
        .limit(k)
    )
    names = products.select("stock_code", "product_description")
    return (
        top.join(names, "stock_code", "left")
        .select("stock_code", "product_description", "completed_transaction_lines", "units_sold", "total_completed_sales")
        .orderBy(F.col("total_completed_sales").desc_nulls_last(), F.col("stock_code").asc_nulls_last())
    )


def cancellations_by_month(fact: DataFrame) -> DataFrame:
    return (
        fact.where(_status(schemas.CANCELLED))
        .groupBy("invoice_year_month")
        .agg(_lines().alias("cancelled_return_lines"), _sum2("cancelled_amount").alias("total_cancelled_amount"))
        .orderBy(F.col("total_cancelled_amount").desc_nulls_last(), F.col("invoice_year_month").asc_nulls_last())
    )


def data_issue_revenue_impact(fact: DataFrame) -> DataFrame:
    return (
        fact.where(_status(schemas.DATA_ISSUE))
        .groupBy("transaction_status")
        .agg(_lines().alias("issue_row_count"), _sum2("line_revenue").alias("raw_line_revenue_impact"))
    )


def customer_id_coverage(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy(customer_id_status())
        .agg(_lines().alias("transaction_lines"), _sum2("completed_sales_amount").alias("completed_sales_amount"))
        .orderBy(F.col("transaction_lines").desc(), F.col("customer_id_status"))
    )


# -- data-quality reports ----------------------------------------------------------------


def data_quality_issue_summary(issues: DataFrame) -> DataFrame:
    return (
        issues.groupBy("issue_type")
        .agg(_lines().alias("issue_count"))
        .orderBy(F.col("issue_count").desc(), F.col("issue_type").asc_nulls_last())
    )


def missing_customer_by_country(fact: DataFrame, k: int = TOP_K) -> DataFrame:
    return (
        fact.where(F.col("customer_id") == schemas.UNKNOWN_CUSTOMER)
        .groupBy("country")
        .agg(_lines().alias("missing_customer_rows"))
        .orderBy(F.col("missing_customer_rows").desc(), F.col("country").asc_nulls_last())
        .limit(k)
    )


def completed_sales_by_customer_id_status(fact: DataFrame) -> DataFrame:
    return (
        fact.where(_status(schemas.COMPLETED))
        .groupBy(customer_id_status())
        .agg(_lines().alias("transaction_lines"), _sum2("completed_sales_amount").alias("completed_sales_amount"))
        .orderBy(F.col("completed_sales_amount").desc_nulls_last(), F.col("customer_id_status"))
    )


def duplicate_row_summary(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy("is_duplicate_row")
        .agg(_lines().alias("row_count"), _sum2("completed_sales_amount").alias("completed_sales_amount"))
        .orderBy(F.col("row_count").desc(), F.col("is_duplicate_row"))
    )


def cancelled_returns_by_country(fact: DataFrame, k: int = TOP_K) -> DataFrame:
    return (
        fact.where(_status(schemas.CANCELLED))
        .groupBy("country")
        .agg(_lines().alias("cancelled_return_lines"), _sum2("cancelled_amount").alias("total_cancelled_amount"))
        .orderBy(F.col("total_cancelled_amount").desc_nulls_last(), F.col("country").asc_nulls_last())
        .limit(k)
    )


def unit_price_issue_summary(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy("is_zero_or_negative_unit_price")
        .agg(_lines().alias("row_count"), _sum2("line_revenue").alias("raw_line_revenue"))
        .orderBy(F.col("row_count").desc(), F.col("is_zero_or_negative_unit_price"))
    )


def data_issues_by_month(fact: DataFrame) -> DataFrame:
    return (
        fact.where(_status(schemas.DATA_ISSUE))
        .groupBy("invoice_year_month")
        .agg(_lines().alias("data_issue_rows"))
        .orderBy(F.col("data_issue_rows").desc(), F.col("invoice_year_month").asc_nulls_last())
    )


def top_invoices_by_issues(issues: DataFrame, k: int = TOP_K) -> DataFrame:
    return (
        issues.groupBy("invoice_no")
        .agg(_lines().alias("issue_records"))
        .orderBy(F.col("issue_records").desc(), F.col("invoice_no").asc_nulls_last())
        .limit(k)
    )


# -- breakdowns by month, country, product, invoice and customer ------------------------------


def monthly_country_sales(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy("invoice_year_month", "country")
        .agg(
            _lines().alias("total_transaction_lines"),
            status_count(schemas.COMPLETED).alias("completed_transaction_lines"),
            F.sum("completed_sales_amount").alias("_completed"),
            F.sum("cancelled_amount").alias("_cancelled"),
        )
        .select(
            "invoice_year_month",
            "country",
            "total_transaction_lines",
            "completed_transaction_lines",
            round2("_completed").alias("completed_sales_amount"),
            round2("_cancelled").alias("cancelled_amount"),
            round2(F.col("_completed") - F.col("_cancelled")).alias("net_sales_after_cancellations"),
        )
    )


def country_quality_scorecard(fact: DataFrame) -> DataFrame:
    base = fact.groupBy("country").agg(
        _lines().alias("total_transaction_lines"),
        F.count_if(F.col("customer_id") == schemas.UNKNOWN_CUSTOMER).alias("missing_customer_id_rows"),
        F.count_if(F.col("is_duplicate_row")).alias("duplicate_rows"),
        status_count(schemas.DATA_ISSUE).alias("data_issue_rows"),
        status_count(schemas.CANCELLED).alias("cancelled_return_lines"),
        F.coalesce(F.sum("completed_sales_amount"), F.lit(0)).alias("_completed"),
        F.coalesce(F.sum("cancelled_amount"), F.lit(0)).alias("_cancelled"),
    )
    return base.select(
        "country",
        "total_transaction_lines",
        "missing_customer_id_rows",
        "duplicate_rows",
        "data_issue_rows",
        "cancelled_return_lines",
        half_up_ratio("missing_customer_id_rows", "total_transaction_lines", 0, 0, 100).alias(
            "missing_customer_id_rate_percent"
        ),
        half_up_ratio("duplicate_rows", "total_transaction_lines", 0, 0, 100).alias("duplicate_row_rate_percent"),
        half_up_ratio("_cancelled", F.col("_completed") + F.col("_cancelled"), 4, 4, 100).alias(
            "cancellation_amount_rate_percent"
        ),
    )


def _issue_count(fact: DataFrame) -> Column:
    """Issue records a fact row raises: the number of its true flags."""
    total = None
    for flag in schemas.FLAG_COLUMNS:
        term = F.col(flag).cast("long")
        total = term if total is None else total + term
    return total


def product_quality_scorecard(fact: DataFrame) -> DataFrame:
    """Per stock code: lines, issue records and flagged-row counts.

    Issue records are counted from the fact's flags, which is the issue log's
    definition (one record per raised flag), so the log need not be joined.
    """
    return (
        fact.where(F.col("stock_code").isNotNull())
        .groupBy("stock_code")
        .agg(
            _lines().alias("transaction_line_count"),
            F.sum(_issue_count(fact)).cast("long").alias("issue_records"),
            F.count_if(F.col("is_zero_or_negative_unit_price")).alias("zero_or_negative_unit_price_rows"),
            F.count_if(F.col("is_missing_description")).alias("missing_description_rows"),
            F.count_if(F.col("is_duplicate_row")).alias("duplicate_rows"),
            F.count_if(F.col("is_negative_quantity")).alias("negative_quantity_rows"),
            status_count(schemas.CANCELLED).alias("cancelled_return_lines"),
        )
    )


def invoice_totals(fact: DataFrame) -> DataFrame:
    known = F.when(F.col("customer_id") != schemas.UNKNOWN_CUSTOMER, F.col("customer_id"))
    return fact.groupBy("invoice_no").agg(
        _lines().alias("line_count"),
        status_count(schemas.COMPLETED).alias("completed_lines"),
        status_count(schemas.CANCELLED).alias("cancelled_return_lines"),
        status_count(schemas.DATA_ISSUE).alias("data_issue_lines"),
        _sum2_zero("completed_sales_amount").alias("completed_sales_amount"),
        _sum2_zero("cancelled_amount").alias("cancelled_amount"),
        F.min("invoice_date").alias("first_invoice_date"),
        F.max("invoice_date").alias("last_invoice_date"),
        F.count_distinct(known).alias("known_customer_count"),
        F.sum(_issue_count(fact)).cast("long").alias("issue_records"),
    )


def _known(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("customer_id") != schemas.UNKNOWN_CUSTOMER)


def customer_monthly_sales(fact: DataFrame) -> DataFrame:
    return _known(fact).groupBy("customer_id", "invoice_year_month").agg(
        _lines().alias("transaction_lines"),
        status_count(schemas.COMPLETED).alias("completed_transaction_lines"),
        _sum2_zero("completed_sales_amount").alias("completed_sales_amount"),
        _sum2_zero("cancelled_amount").alias("cancelled_amount"),
    )


def top_customers_by_sales(fact: DataFrame, customers: DataFrame, k: int = TOP_K) -> DataFrame:
    top = (
        _known(fact)
        .where(_status(schemas.COMPLETED))
        .groupBy("customer_id")
        .agg(_lines().alias("completed_transaction_lines"), _sum2_zero("completed_sales_amount").alias("total_completed_sales"))
        .orderBy(F.col("total_completed_sales").desc(), F.col("customer_id"))
        .limit(k)
    )
    countries = customers.select("customer_id", "country")
    return (
        top.join(countries, "customer_id", "left")
        .select("customer_id", "country", "completed_transaction_lines", "total_completed_sales")
        .orderBy(F.col("total_completed_sales").desc(), F.col("customer_id"))
    )


def customer_cancellation_rates(fact: DataFrame) -> DataFrame:
    base = _known(fact).groupBy("customer_id").agg(
        F.coalesce(F.sum("completed_sales_amount"), F.lit(0)).alias("_completed"),
        F.coalesce(F.sum("cancelled_amount"), F.lit(0)).alias("_cancelled"),
        status_count(schemas.CANCELLED).alias("cancelled_return_lines"),
    )
    return base.select(
        "customer_id",
        round2("_completed").alias("completed_sales_amount"),
        round2("_cancelled").alias("cancelled_amount"),
        "cancelled_return_lines",
        half_up_ratio("_cancelled", F.col("_completed") + F.col("_cancelled"), 4, 4, 100).alias(
            "cancellation_amount_rate_percent"
        ),
    )


def monthly_issue_type_counts(fact: DataFrame) -> DataFrame:
    """Issue records per invoice month and issue type.

    Each fact row already carries its month and flags, so the records are
    counted from the fact's flags by type, without joining the log back.
    """
    from ledgerlint.operators.issues import ISSUE_TYPES

    counts = fact.groupBy("invoice_year_month").agg(
        *[F.count_if(F.col(flag)).alias(name) for flag, name, _ in ISSUE_TYPES]
    )
    names = [name for _, name, _ in ISSUE_TYPES]
    return (
        counts.unpivot(["invoice_year_month"], names, "issue_type", "issue_records")
        .where(F.col("issue_records") > 0)
        .orderBy(F.col("invoice_year_month").asc_nulls_last(), "issue_type")
    )


def duplicate_groups(fact: DataFrame) -> DataFrame:
    """Every group of two or more rows repeating the same business fields."""
    return (
        fact.where("is_duplicate_row").groupBy(*schemas.DUPLICATE_KEYS)
        .agg(
            _lines().alias("copies"),
            F.min("raw_row_id").alias("first_raw_row_id"),
            F.max("raw_row_id").alias("last_raw_row_id"),
            _sum2_zero("completed_sales_amount").alias("completed_sales_amount"),
        )
        .where(F.col("copies") >= 2)
    )


def late_arrival_summary(normalized: DataFrame, threshold_hours: float = 24.0) -> DataFrame:
    """Lines, late lines and the largest landing delay per invoice month.

    ``normalized`` holds ``invoice_date``, ``invoice_year_month`` and ``loaded_at``.
    """
    micros = F.timestamp_diff("MICROSECOND", F.col("invoice_date"), F.col("loaded_at"))
    threshold_us = int(threshold_hours * 3600 * 1_000_000)
    return (
        normalized.where(F.col("invoice_date").isNotNull())
        .groupBy("invoice_year_month")
        .agg(
            _lines().alias("line_count"),
            F.count_if(micros > F.lit(threshold_us)).alias("late_line_count"),
            F.max(micros).alias("_max_us"),
        )
        .select(
            "invoice_year_month",
            "line_count",
            "late_line_count",
            # Truncate toward zero to whole seconds.
            (F.signum("_max_us") * F.floor(F.abs(F.col("_max_us")) / 1_000_000)).cast("long").alias("max_delay_seconds"),
        )
        .orderBy(F.col("invoice_year_month").asc_nulls_last())
    )


# Reference definitions in DuckDB SQL over ``transactions``, ``data_quality_issues``,
# ``products`` and ``customers`` views; tests compare the reports above with them.


_R2 = "::DECIMAL(38,2)"
_STATUS = "CASE WHEN customer_id = 'UNKNOWN' THEN 'Missing Customer ID' ELSE 'Known Customer ID' END"

REPORT_SQL = {
    "transaction_status_summary": f"""
SELECT transaction_status, count(*)::BIGINT AS row_count, round(sum(completed_sales_amount), 2){_R2} AS completed_sales_amount,
  round(sum(cancelled_amount), 2){_R2} AS cancelled_amount
FROM transactions GROUP BY 1 ORDER BY row_count DESC, transaction_status NULLS LAST""",
    "monthly_sales_trend": f"""
SELECT invoice_year_month, count(*)::BIGINT AS completed_transaction_lines,
  round(sum(completed_sales_amount), 2){_R2} AS monthly_completed_sales,
  {_ratio('sum(completed_sales_amount)', 'count(completed_sales_amount)', 4, 0)} AS avg_completed_line_value
FROM transactions WHERE transaction_status = 'Completed' GROUP BY 1 ORDER BY 1 NULLS LAST""",
    "top_countries_by_sales": f"""
SELECT country, count(*)::BIGINT AS completed_transaction_lines, round(sum(completed_sales_amount), 2){_R2} AS total_completed_sales
FROM transactions WHERE transaction_status = 'Completed' GROUP BY 1
ORDER BY total_completed_sales DESC NULLS LAST, country NULLS LAST LIMIT 10""",
    "top_products_by_sales": f"""
WITH top AS (
  SELECT stock_code, count(*)::BIGINT AS completed_transaction_lines, sum(quantity)::BIGINT AS units_sold,
    round(sum(completed_sales_amount), 2){_R2} AS total_completed_sales
  FROM transactions WHERE transaction_status = 'Completed' GROUP BY 1
  ORDER BY total_completed_sales DESC NULLS LAST, stock_code NULLS LAST LIMIT 10)
SELECT t.stock_code, p.product_description, t.completed_transaction_lines, t.units_sold, t.total_completed_sales
FROM top t LEFT JOIN products p ON t.stock_code = p.stock_code
ORDER BY t.total_completed_sales DESC NULLS LAST, t.stock_code NULLS LAST""",
    "cancellations_by_month": f"""
SELECT invoice_year_month, count(*)::BIGINT AS cancelled_return_lines, round(sum(cancelled_amount), 2){_R2} AS total_cancelled_amount
FROM transactions WHERE transaction_status = 'Cancelled/Return' GROUP BY 1
ORDER BY total_cancelled_amount DESC NULLS LAST, invoice_year_month NULLS LAST""",
    "data_issue_revenue_impact": f"""
SELECT transaction_status, count(*)::BIGINT AS issue_row_count, round(sum(line_revenue), 2){_R2} AS raw_line_revenue_impact
FROM transactions WHERE transaction_status = 'Data Issue' GROUP BY 1""",
    "customer_id_coverage": f"""
SELECT {_STATUS} AS customer_id_status, count(*)::BIGINT AS transaction_lines,
  round(sum(completed_sales_amount), 2){_R2} AS completed_sales_amount
FROM transactions GROUP BY 1 ORDER BY transaction_lines DESC, customer_id_status""",
    "data_quality_issue_summary": """
SELECT issue_type, count(*)::BIGINT AS issue_count FROM data_quality_issues GROUP BY 1
ORDER BY issue_count DESC, issue_type NULLS LAST""",
    "missing_customer_by_country": """
SELECT country, count(*)::BIGINT AS missing_customer_rows FROM transactions WHERE customer_id = 'UNKNOWN' GROUP BY 1
ORDER BY missing_customer_rows DESC, country NULLS LAST LIMIT 10""",
    "completed_sales_by_customer_id_status": f"""
SELECT {_STATUS} AS customer_id_status, count(*)::BIGINT AS transaction_lines,
  round(sum(completed_sales_amount), 2){_R2} AS completed_sales_amount
FROM transactions WHERE transaction_status = 'Completed' GROUP BY 1
ORDER BY completed_sales_amount DESC NULLS LAST, customer_id_status""",
    "duplicate_row_summary": f"""
SELECT is_duplicate_row, count(*)::BIGINT AS row_count, round(sum(completed_sales_amount), 2){_R2} AS completed_sales_amount
FROM transactions GROUP BY 1 ORDER BY row_count DESC, is_duplicate_row""",
    "cancelled_returns_by_country": f"""
SELECT country, count(*)::BIGINT AS cancelled_return_lines, round(sum(cancelled_amount), 2){_R2} AS total_cancelled_amount
FROM transactions WHERE transaction_status = 'Cancelled/Return' GROUP BY 1
ORDER BY total_cancelled_amount DESC NULLS LAST, country NULLS LAST LIMIT 10""",
    "unit_price_issue_summary": f"""
SELECT is_zero_or_negative_unit_price, count(*)::BIGINT AS row_count, round(sum(line_revenue), 2){_R2} AS raw_line_revenue
FROM transactions GROUP BY 1 ORDER BY row_count DESC, is_zero_or_negative_unit_price""",
    "data_issues_by_month": """
SELECT invoice_year_month, count(*)::BIGINT AS data_issue_rows FROM transactions WHERE transaction_status = 'Data Issue'
GROUP BY 1 ORDER BY data_issue_rows DESC, invoice_year_month NULLS LAST""",
    "top_invoices_by_issues": """
SELECT invoice_no, count(*)::BIGINT AS issue_records FROM data_quality_issues GROUP BY 1
ORDER BY issue_records DESC, invoice_no NULLS LAST LIMIT 10""",
    "monthly_country_sales": f"""
SELECT invoice_year_month, country, count(*)::BIGINT AS total_transaction_lines,
  count_if(transaction_status = 'Completed')::BIGINT AS completed_transaction_lines,
  round(sum(completed_sales_amount), 2){_R2} AS completed_sales_amount, round(sum(cancelled_amount), 2){_R2} AS cancelled_amount,
  round(sum(completed_sales_amount) - sum(cancelled_amount), 2){_R2} AS net_sales_after_cancellations
FROM transactions GROUP BY 1, 2""",
    "country_quality_scorecard": f"""
WITH b AS (
  SELECT country, count(*) AS n, count_if(customer_id = 'UNKNOWN') AS m, count_if(is_duplicate_row) AS d,
    count_if(transaction_status = 'Data Issue') AS di, count_if(transaction_status = 'Cancelled/Return') AS cr,
    coalesce(sum(completed_sales_amount), 0) AS c, coalesce(sum(cancelled_amount), 0) AS x
  FROM transactions GROUP BY 1)
SELECT country, n::BIGINT AS total_transaction_lines, m::BIGINT AS missing_customer_id_rows, d::BIGINT AS duplicate_rows,
  di::BIGINT AS data_issue_rows, cr::BIGINT AS cancelled_return_lines,
  {_ratio('m', 'n', 0, 0, 100)} AS missing_customer_id_rate_percent,
  {_ratio('d', 'n', 0, 0, 100)} AS duplicate_row_rate_percent,
  {_ratio('x', 'c + x', 4, 4, 100)} AS cancellation_amount_rate_percent
FROM b""",
    "product_quality_scorecard": """
SELECT t.stock_code, count(*)::BIGINT AS transaction_line_count,
  sum(is_missing_customer_id::INT + is_missing_description::INT + is_cancelled_invoice::INT
      + is_negative_quantity::INT + is_zero_quantity::INT + is_zero_or_negative_unit_price::INT
      + is_invalid_invoice_date::INT + is_duplicate_row::INT)::BIGINT AS issue_records,
  count_if(is_zero_or_negative_unit_price)::BIGINT AS zero_or_negative_unit_price_rows,
  count_if(is_missing_description)::BIGINT AS missing_description_rows,
  count_if(is_duplicate_row)::BIGINT AS duplicate_rows, count_if(is_negative_quantity)::BIGINT AS negative_quantity_rows,
  count_if(transaction_status = 'Cancelled/Return')::BIGINT AS cancelled_return_lines
FROM transactions t WHERE stock_code IS NOT NULL GROUP BY 1""",
    "invoice_totals": f"""
WITH i AS (SELECT invoice_no, count(*) AS issue_records FROM data_quality_issues GROUP BY 1)
SELECT t.invoice_no, count(*)::BIGINT AS line_count,
  count_if(transaction_status = 'Completed')::BIGINT AS completed_lines,
  count_if(transaction_status = 'Cancelled/Return')::BIGINT AS cancelled_return_lines,
  count_if(transaction_status = 'Data Issue')::BIGINT AS data_issue_lines,
  round(coalesce(sum(completed_sales_amount), 0), 2){_R2} AS completed_sales_amount,
  round(coalesce(sum(cancelled_amount), 0), 2){_R2} AS cancelled_amount,
  min(invoice_date) AS first_invoice_date, max(invoice_date) AS last_invoice_date,
  count(DISTINCT CASE WHEN customer_id <> 'UNKNOWN' THEN customer_id END)::BIGINT AS known_customer_count,
  coalesce(any_value(i.issue_records), 0)::BIGINT AS issue_records
FROM transactions t LEFT JOIN i ON t.invoice_no IS NOT DISTINCT FROM i.invoice_no GROUP BY t.invoice_no""",
    "customer_monthly_sales": f"""
SELECT customer_id, invoice_year_month, count(*)::BIGINT AS transaction_lines,
  count_if(transaction_status = 'Completed')::BIGINT AS completed_transaction_lines,
  round(coalesce(sum(completed_sales_amount), 0), 2){_R2} AS completed_sales_amount,
  round(coalesce(sum(cancelled_amount), 0), 2){_R2} AS cancelled_amount
FROM transactions WHERE customer_id <> 'UNKNOWN' GROUP BY 1, 2""",
    "top_customers_by_sales": f"""
WITH top AS (
  SELECT customer_id, count(*)::BIGINT AS completed_transaction_lines,
    round(coalesce(sum(completed_sales_amount), 0), 2){_R2} AS total_completed_sales
  FROM transactions WHERE customer_id <> 'UNKNOWN' AND transaction_status = 'Completed' GROUP BY 1
  ORDER BY total_completed_sales DESC, customer_id LIMIT 10)
SELECT t.customer_id, c.country, t.completed_transaction_lines, t.total_completed_sales
FROM top t LEFT JOIN customers c ON t.customer_id = c.customer_id ORDER BY t.total_completed_sales DESC, t.customer_id""",
    "customer_cancellation_rates": f"""
WITH b AS (
  SELECT customer_id, coalesce(sum(completed_sales_amount), 0) AS c, coalesce(sum(cancelled_amount), 0) AS x,
    count_if(transaction_status = 'Cancelled/Return') AS cr
  FROM transactions WHERE customer_id <> 'UNKNOWN' GROUP BY 1)
SELECT customer_id, round(c, 2){_R2} AS completed_sales_amount, round(x, 2){_R2} AS cancelled_amount,
  cr::BIGINT AS cancelled_return_lines, {_ratio('x', 'c + x', 4, 4, 100)} AS cancellation_amount_rate_percent
FROM b""",
    "duplicate_groups": f"""
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
  count(*)::BIGINT AS copies, min(raw_row_id) AS first_raw_row_id, max(raw_row_id) AS last_raw_row_id,
  round(coalesce(sum(completed_sales_amount), 0), 2){_R2} AS completed_sales_amount
FROM transactions GROUP BY ALL HAVING count(*) >= 2""",
    "monthly_issue_type_counts": """
SELECT t.invoice_year_month, i.issue_type, count(*)::BIGINT AS issue_records
FROM data_quality_issues i JOIN transactions t ON i.raw_row_id = t.raw_row_id
GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2""",
    "duplicate_review": """
SELECT is_duplicate_row, count(*)::BIGINT AS row_count, sum(completed_sales_amount)::DECIMAL(38,4) AS completed_sales_amount
FROM transactions GROUP BY 1 ORDER BY 1""",
    "revenue_summary": """
SELECT metric, value FROM (
  SELECT 1 AS o, 'completed_sales_amount' AS metric, round(coalesce(sum(completed_sales_amount), 0), 2)::DECIMAL(38,2) AS value
  FROM transactions
  UNION ALL SELECT 2, 'cancelled_amount', round(coalesce(sum(cancelled_amount), 0), 2)::DECIMAL(38,2) FROM transactions
  UNION ALL SELECT 3, 'net_sales_after_cancellations',
    round(coalesce(sum(completed_sales_amount), 0) - coalesce(sum(cancelled_amount), 0), 2)::DECIMAL(38,2) FROM transactions
) ORDER BY o""",
    "late_arrival_summary": """
WITH p AS (
  SELECT CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') END AS ts, loaded_at FROM invoice_lines)
SELECT strftime(ts, '%Y-%m') AS invoice_year_month, count(*)::BIGINT AS line_count,
  count_if(epoch_us(loaded_at) - epoch_us(ts) > 86400000000)::BIGINT AS late_line_count,
  CAST(trunc(max(epoch_us(loaded_at) - epoch_us(ts)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM p WHERE ts IS NOT NULL GROUP BY 1 ORDER BY 1 NULLS LAST""",
}
