"""Sales, cancellation and data-quality KPIs over the transactions fact.

Two families of definitions are kept, because published reports use both:

* the executive, monthly and data-quality summaries net the *unrounded* sums
  and give a null ratio when its denominator is zero;
* the core summary nets the *rounded* totals and gives zero instead.

Every ratio is the exact half-up rounding to two places of its quotient.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlint import schemas
from ledgerlint.functions.numeric import MONEY2, half_up_ratio, round2
from ledgerlint.functions.numeric import half_up_ratio_sql as _ratio

_L = T.LongType()
_D2 = T.DecimalType(38, 2)


def _schema(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in cols])


EXECUTIVE_KPI_SCHEMA = _schema(
    [
        ("total_transaction_lines", _L), ("completed_transaction_lines", _L),
        ("cancelled_return_lines", _L), ("data_issue_lines", _L), ("completed_invoice_count", _L),
        ("total_completed_sales_amount", _D2), ("total_cancelled_amount", _D2),
        ("net_sales_after_cancellations", _D2), ("average_order_value", _D2),
        ("average_completed_line_value", _D2), ("cancellation_amount_rate_percent", _D2),
        ("unique_product_count", _L), ("known_customer_count", _L), ("country_count", _L),
        ("missing_customer_id_rows", _L), ("missing_customer_id_rate_percent", _D2),
        ("duplicate_rows", _L), ("duplicate_row_rate_percent", _D2),
    ]
)
EXECUTIVE_KPI_COLUMNS = [f.name for f in EXECUTIVE_KPI_SCHEMA.fields]

DATA_QUALITY_KPI_SCHEMA = _schema(
    [
        ("total_transaction_lines", _L), ("missing_customer_id_rows", _L),
        ("missing_customer_id_rate_percent", _D2), ("duplicate_rows", _L),
        ("duplicate_row_rate_percent", _D2), ("zero_or_negative_unit_price_rows", _L),
        ("missing_description_rows", _L), ("data_issue_rows", _L),
        ("data_quality_issue_records", _L),
    ]
)
DATA_QUALITY_KPI_COLUMNS = [f.name for f in DATA_QUALITY_KPI_SCHEMA.fields]

# -- aggregate Column builders (usable under any groupBy) ---------------------------


def status_count(status: str) -> Column:
    return F.count_if(F.col("transaction_status") == status)


def completed_invoices() -> Column:
    return F.count_distinct(F.when(F.col("transaction_status") == schemas.COMPLETED, F.col("invoice_no")))


def missing_customer_rows() -> Column:
    return F.count_if(F.col("customer_id") == schemas.UNKNOWN_CUSTOMER)


def known_customer_count() -> Column:
    return F.count_distinct(F.when(F.col("customer_id") != schemas.UNKNOWN_CUSTOMER, F.col("customer_id")))


def total_completed_sales() -> Column:
    """Sum of completed amounts rounded half up; 0 when there is nothing to sum."""
    return round2(F.coalesce(F.sum("completed_sales_amount"), F.lit(0)))


def total_cancelled_amount() -> Column:
    return round2(F.coalesce(F.sum("cancelled_amount"), F.lit(0)))


def zero_safe(col: Column) -> Column:
    return F.coalesce(col, F.lit(0).cast(MONEY2))


# -- one-row summaries -------------------------------------------------------------


def executive_kpi_summary(fact: DataFrame) -> DataFrame:
    """The one-row executive summary (18 KPIs)."""
    base = fact.agg(
        F.count(F.lit(1)).alias("total_transaction_lines"),
        status_count(schemas.COMPLETED).alias("completed_transaction_lines"),
        status_count(schemas.CANCELLED).alias("cancelled_return_lines"),
        status_count(schemas.DATA_ISSUE).alias("data_issue_lines"),
        completed_invoices().alias("completed_invoice_count"),
        F.sum("completed_sales_amount").alias("_completed"),
        F.sum("cancelled_amount").alias("_cancelled"),
        F.count_distinct(F.col("stock_code")).alias("unique_product_count"),
        known_customer_count().alias("known_customer_count"),
        F.count_distinct(F.col("country")).alias("country_count"),
        missing_customer_rows().alias("missing_customer_id_rows"),
        F.count_if(F.col("is_duplicate_row")).alias("duplicate_rows"),
    )
    done = round2("_completed")
    cancelled = round2("_cancelled")
    return base.select(
        "total_transaction_lines",
        "completed_transaction_lines",
        "cancelled_return_lines",
        "data_issue_lines",
        "completed_invoice_count",
        done.alias("total_completed_sales_amount"),
        cancelled.alias("total_cancelled_amount"),
        round2(F.col("_completed") - F.col("_cancelled")).alias("net_sales_after_cancellations"),
        half_up_ratio(done, "completed_invoice_count", 2, 0).alias("average_order_value"),
        half_up_ratio(done, "completed_transaction_lines", 2, 0).alias("average_completed_line_value"),
        half_up_ratio(cancelled, done + cancelled, 2, 2, 100).alias("cancellation_amount_rate_percent"),
        "unique_product_count",
        "known_customer_count",
        "country_count",
        "missing_customer_id_rows",
        half_up_ratio("missing_customer_id_rows", "total_transaction_lines", 0, 0, 100).alias(
            "missing_customer_id_rate_percent"
        ),
        "duplicate_rows",
        half_up_ratio("duplicate_rows", "total_transaction_lines", 0, 0, 100).alias("duplicate_row_rate_percent"),
    )


CORE_KPI_COLUMNS = [
    "total_transaction_lines", "completed_transaction_lines", "cancelled_return_lines",
    "data_issue_lines", "completed_invoice_count", "total_completed_sales_amount",
    "total_cancelled_amount", "net_sales_after_cancellations", "average_order_value",
    "cancellation_amount_rate_percent", "missing_customer_id_rows",
    "missing_customer_id_rate_percent", "duplicate_rows", "duplicate_row_rate_percent",
]


def core_kpi_summary(fact: DataFrame) -> DataFrame:
    """Fourteen zero-safe KPIs; net sales and ratios use the rounded totals.

    Needs only ``invoice_no``, ``transaction_status``, the two amounts,
    ``customer_id`` and ``is_duplicate_row`` (any flag type), so it also runs
    on hand-made or partial extracts.
    """
    from ledgerlint.functions.flags import normalize_boolean

    dup = normalize_boolean(fact, "is_duplicate_row")
    base = fact.agg(
        F.count(F.lit(1)).alias("total_transaction_lines"),
        status_count(schemas.COMPLETED).alias("completed_transaction_lines"),
        status_count(schemas.CANCELLED).alias("cancelled_return_lines"),
        status_count(schemas.DATA_ISSUE).alias("data_issue_lines"),
        completed_invoices().alias("completed_invoice_count"),
        total_completed_sales().alias("total_completed_sales_amount"),
        total_cancelled_amount().alias("total_cancelled_amount"),
        missing_customer_rows().alias("missing_customer_id_rows"),
        F.count_if(dup).alias("duplicate_rows"),
    )
    done, cancelled = F.col("total_completed_sales_amount"), F.col("total_cancelled_amount")
    return base.select(
        "total_transaction_lines",
        "completed_transaction_lines",
        "cancelled_return_lines",
        "data_issue_lines",
        "completed_invoice_count",
        "total_completed_sales_amount",
        "total_cancelled_amount",
        round2(done - cancelled).alias("net_sales_after_cancellations"),
        zero_safe(half_up_ratio(done, "completed_invoice_count", 2, 0)).alias("average_order_value"),
        zero_safe(half_up_ratio(cancelled, done + cancelled, 2, 2, 100)).alias("cancellation_amount_rate_percent"),
        "missing_customer_id_rows",
        zero_safe(half_up_ratio("missing_customer_id_rows", "total_transaction_lines", 0, 0, 100)).alias(
            "missing_customer_id_rate_percent"
        ),
        "duplicate_rows",
        zero_safe(half_up_ratio("duplicate_rows", "total_transaction_lines", 0, 0, 100)).alias(
            "duplicate_row_rate_percent"
        ),
    )


def monthly_kpi_summary(fact: DataFrame) -> DataFrame:
    """KPIs per invoice month (null month kept), in month order."""
    base = fact.groupBy("invoice_year_month").agg(
        F.count(F.lit(1)).alias("total_transaction_lines"),
        status_count(schemas.COMPLETED).alias("completed_transaction_lines"),
        completed_invoices().alias("completed_invoice_count"),
        F.sum("completed_sales_amount").alias("_completed"),
        F.sum("cancelled_amount").alias("_cancelled"),
        status_count(schemas.DATA_ISSUE).alias("data_issue_rows"),
    )
    return base.select(
        "invoice_year_month",
        "total_transaction_lines",
        "completed_transaction_lines",
        "completed_invoice_count",
        round2("_completed").alias("completed_sales_amount"),
        round2("_cancelled").alias("cancelled_amount"),
        round2(F.col("_completed") - F.col("_cancelled")).alias("net_sales_after_cancellations"),
        half_up_ratio("_completed", "completed_invoice_count", 4, 0).alias("average_order_value"),
        "data_issue_rows",
    ).orderBy(F.col("invoice_year_month").asc_nulls_last())


def data_quality_kpi_summary(fact: DataFrame, issues: DataFrame) -> DataFrame:
    """One-row data-quality summary; issue records come from the issue log."""
    base = fact.agg(
        F.count(F.lit(1)).alias("total_transaction_lines"),
        missing_customer_rows().alias("missing_customer_id_rows"),
        F.count_if(F.col("is_duplicate_row")).alias("duplicate_rows"),
        F.count_if(F.col("is_zero_or_negative_unit_price")).alias("zero_or_negative_unit_price_rows"),
        F.count_if(F.col("is_missing_description")).alias("missing_description_rows"),
        status_count(schemas.DATA_ISSUE).alias("data_issue_rows"),
        issues.agg(F.count(F.lit(1))).scalar().alias("data_quality_issue_records"),
    )
    return base.select(
        "total_transaction_lines",
        "missing_customer_id_rows",
        half_up_ratio("missing_customer_id_rows", "total_transaction_lines", 0, 0, 100).alias(
            "missing_customer_id_rate_percent"
        ),
        "duplicate_rows",
        half_up_ratio("duplicate_rows", "total_transaction_lines", 0, 0, 100).alias("duplicate_row_rate_percent"),
        "zero_or_negative_unit_price_rows",
        "missing_description_rows",
        "data_issue_rows",
        "data_quality_issue_records",
    )


def _sketch_count(col: Column | str, lg_config_k: int) -> Column:
    """HyperLogLog (Apache DataSketches) estimate of the distinct non-null values.

    Sketches are built per task and merged, so no value is shuffled; they stay
    exact while small, and an input with no value estimates 0.
    """
    value = F.col(col) if isinstance(col, str) else col
    # Hashed first, as sketches leave out empty strings.
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), lg_config_k)).cast("long")


def approx_distinct_kpis(fact: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimates of the summary's distinct counts.

    ``lg_config_k`` 16 (2^16 buckets) gives a relative standard error near
    0.3%, well inside a 2% bound, for 32 KiB per sketch.
    """
    known = F.when(F.col("customer_id") != schemas.UNKNOWN_CUSTOMER, F.col("customer_id"))
    completed = F.when(F.col("transaction_status") == schemas.COMPLETED, F.col("invoice_no"))
    return fact.agg(
        _sketch_count(completed, lg_config_k).alias("completed_invoice_count"),
        _sketch_count("invoice_no", lg_config_k).alias("unique_invoice_count"),
        _sketch_count("stock_code", lg_config_k).alias("unique_product_count"),
        _sketch_count(known, lg_config_k).alias("known_customer_count"),
        _sketch_count("country", lg_config_k).alias("country_count"),
    )


def approx_monthly_distinct_counts(fact: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per-month estimates of completed invoices, known customers and products (3% bound)."""
    known = F.when(F.col("customer_id") != schemas.UNKNOWN_CUSTOMER, F.col("customer_id"))
    completed = F.when(F.col("transaction_status") == schemas.COMPLETED, F.col("invoice_no"))
    return (
        fact.groupBy("invoice_year_month")
        .agg(
            _sketch_count(completed, lg_config_k).alias("completed_invoice_count"),
            _sketch_count(known, lg_config_k).alias("known_customer_count"),
            _sketch_count("stock_code", lg_config_k).alias("product_count"),
        )
        .orderBy(F.col("invoice_year_month").asc_nulls_last())
    )


# Reference definitions in DuckDB SQL over ``transactions`` and
# ``data_quality_issues`` views; tests compare the summaries above with them.

EXECUTIVE_KPI_SUMMARY_SQL = f"""
WITH b AS (
  SELECT count(*) AS total_transaction_lines,
    count_if(transaction_status = 'Completed') AS completed_transaction_lines,
    count_if(transaction_status = 'Cancelled/Return') AS cancelled_return_lines,
    count_if(transaction_status = 'Data Issue') AS data_issue_lines,
    count(DISTINCT CASE WHEN transaction_status = 'Completed' THEN invoice_no END) AS completed_invoice_count,
    sum(completed_sales_amount) AS c, sum(cancelled_amount) AS x,
    count(DISTINCT stock_code) AS unique_product_count,
    count(DISTINCT CASE WHEN customer_id <> 'UNKNOWN' THEN customer_id END) AS known_customer_count,
    count(DISTINCT country) AS country_count,
    count_if(customer_id = 'UNKNOWN') AS missing_customer_id_rows,
    count_if(is_duplicate_row) AS duplicate_rows
  FROM transactions
), r AS (SELECT *, round(c, 2) AS rc, round(x, 2) AS rx FROM b)
SELECT total_transaction_lines::BIGINT AS total_transaction_lines,
  completed_transaction_lines::BIGINT AS completed_transaction_lines,
  cancelled_return_lines::BIGINT AS cancelled_return_lines, data_issue_lines::BIGINT AS data_issue_lines,
  completed_invoice_count::BIGINT AS completed_invoice_count,
  rc::DECIMAL(38,2) AS total_completed_sales_amount, rx::DECIMAL(38,2) AS total_cancelled_amount,
  round(c - x, 2)::DECIMAL(38,2) AS net_sales_after_cancellations,
  {_ratio('rc', 'completed_invoice_count', 2, 0)} AS average_order_value,
  {_ratio('rc', 'completed_transaction_lines', 2, 0)} AS average_completed_line_value,
  {_ratio('rx', 'rc + rx', 2, 2, 100)} AS cancellation_amount_rate_percent,
  unique_product_count::BIGINT AS unique_product_count, known_customer_count::BIGINT AS known_customer_count,
  country_count::BIGINT AS country_count, missing_customer_id_rows::BIGINT AS missing_customer_id_rows,
  {_ratio('missing_customer_id_rows', 'total_transaction_lines', 0, 0, 100)} AS missing_customer_id_rate_percent,
  duplicate_rows::BIGINT AS duplicate_rows,
  {_ratio('duplicate_rows', 'total_transaction_lines', 0, 0, 100)} AS duplicate_row_rate_percent
FROM r
"""

CORE_KPI_SUMMARY_SQL = f"""
WITH b AS (
  SELECT count(*) AS total_transaction_lines,
    count_if(transaction_status = 'Completed') AS completed_transaction_lines,
    count_if(transaction_status = 'Cancelled/Return') AS cancelled_return_lines,
    count_if(transaction_status = 'Data Issue') AS data_issue_lines,
    count(DISTINCT CASE WHEN transaction_status = 'Completed' THEN invoice_no END) AS completed_invoice_count,
    round(coalesce(sum(completed_sales_amount), 0), 2) AS rc, round(coalesce(sum(cancelled_amount), 0), 2) AS rx,
    count_if(customer_id = 'UNKNOWN') AS missing_customer_id_rows,
    count_if(is_duplicate_row) AS duplicate_rows
  FROM transactions
)
SELECT total_transaction_lines::BIGINT AS total_transaction_lines,
  completed_transaction_lines::BIGINT AS completed_transaction_lines,
  cancelled_return_lines::BIGINT AS cancelled_return_lines, data_issue_lines::BIGINT AS data_issue_lines,
  completed_invoice_count::BIGINT AS completed_invoice_count,
  rc::DECIMAL(38,2) AS total_completed_sales_amount, rx::DECIMAL(38,2) AS total_cancelled_amount,
  (rc - rx)::DECIMAL(38,2) AS net_sales_after_cancellations,
  coalesce({_ratio('rc', 'completed_invoice_count', 2, 0)}, 0)::DECIMAL(38,2) AS average_order_value,
  coalesce({_ratio('rx', 'rc + rx', 2, 2, 100)}, 0)::DECIMAL(38,2) AS cancellation_amount_rate_percent,
  missing_customer_id_rows::BIGINT AS missing_customer_id_rows,
  coalesce({_ratio('missing_customer_id_rows', 'total_transaction_lines', 0, 0, 100)}, 0)::DECIMAL(38,2)
    AS missing_customer_id_rate_percent,
  duplicate_rows::BIGINT AS duplicate_rows,
  coalesce({_ratio('duplicate_rows', 'total_transaction_lines', 0, 0, 100)}, 0)::DECIMAL(38,2)
    AS duplicate_row_rate_percent
FROM b
"""

MONTHLY_KPI_SUMMARY_SQL = f"""
WITH b AS (
  SELECT invoice_year_month, count(*) AS total_transaction_lines,
    count_if(transaction_status = 'Completed') AS completed_transaction_lines,
    count(DISTINCT CASE WHEN transaction_status = 'Completed' THEN invoice_no END) AS completed_invoice_count,
    sum(completed_sales_amount) AS c, sum(cancelled_amount) AS x,
    count_if(transaction_status = 'Data Issue') AS data_issue_rows
  FROM transactions GROUP BY invoice_year_month
)
SELECT invoice_year_month, total_transaction_lines::BIGINT AS total_transaction_lines,
  completed_transaction_lines::BIGINT AS completed_transaction_lines,
  completed_invoice_count::BIGINT AS completed_invoice_count,
  round(c, 2)::DECIMAL(38,2) AS completed_sales_amount, round(x, 2)::DECIMAL(38,2) AS cancelled_amount,
  round(c - x, 2)::DECIMAL(38,2) AS net_sales_after_cancellations,
  {_ratio('c', 'completed_invoice_count', 4, 0)} AS average_order_value,
  data_issue_rows::BIGINT AS data_issue_rows
FROM b ORDER BY invoice_year_month NULLS LAST
"""

DATA_QUALITY_KPI_SUMMARY_SQL = f"""
WITH b AS (
  SELECT count(*) AS total_transaction_lines, count_if(customer_id = 'UNKNOWN') AS missing_customer_id_rows,
    count_if(is_duplicate_row) AS duplicate_rows,
    count_if(is_zero_or_negative_unit_price) AS zero_or_negative_unit_price_rows,
    count_if(is_missing_description) AS missing_description_rows,
    count_if(transaction_status = 'Data Issue') AS data_issue_rows
  FROM transactions
)
SELECT total_transaction_lines::BIGINT AS total_transaction_lines,
  missing_customer_id_rows::BIGINT AS missing_customer_id_rows,
  {_ratio('missing_customer_id_rows', 'total_transaction_lines', 0, 0, 100)} AS missing_customer_id_rate_percent,
  duplicate_rows::BIGINT AS duplicate_rows,
  {_ratio('duplicate_rows', 'total_transaction_lines', 0, 0, 100)} AS duplicate_row_rate_percent,
  zero_or_negative_unit_price_rows::BIGINT AS zero_or_negative_unit_price_rows,
  missing_description_rows::BIGINT AS missing_description_rows, data_issue_rows::BIGINT AS data_issue_rows,
  (SELECT count(*) FROM data_quality_issues)::BIGINT AS data_quality_issue_records
FROM b
"""
