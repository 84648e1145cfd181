"""The row-level data-quality issue log and the cleaning summary."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint import schemas
from ledgerlint.functions.numeric import round2

# Issue type raised by each flag, with the explanation stored beside it.
ISSUE_TYPES = [
    ("is_missing_customer_id", "Missing Customer ID",
     "No customer number was recorded, so the line cannot be tied to a customer."),
    ("is_missing_description", "Missing Description",
     "The product description is empty or missing."),
    ("is_cancelled_invoice", "Cancelled Invoice",
     "The invoice number marks a cancellation."),
    ("is_negative_quantity", "Negative Quantity",
     "The quantity is below zero, as for a return or stock write-off."),
    ("is_zero_quantity", "Zero Quantity",
     "The quantity is zero, so the line moves no goods."),
    ("is_zero_or_negative_unit_price", "Zero or Negative Unit Price",
     "The unit price is zero, negative or unreadable."),
    ("is_invalid_invoice_date", "Invalid Invoice Date",
     "The invoice time is missing or not a valid date and time."),
    ("is_duplicate_row", "Duplicate Row",
     "Another line repeats the same invoice, product, quantity, time, price, customer and country."),
]
ISSUE_CONTEXT = ["raw_row_id", "invoice_no", "stock_code", "description", "customer_id", "country",
                 "transaction_status"]
# Lines with an issue that one task sorts in memory.
LINES_PER_TASK = 1 << 18


def issue_log(fact: DataFrame) -> DataFrame:
    """One record per fact row and raised flag, with seven context columns.

    A single pass: each row builds an array of its issues and ``inline``
    expands it, instead of filtering the fact once per issue type.
    """
    issues = [
        F.when(F.col(flag), F.struct(F.lit(name).alias("issue_type"), F.lit(text).alias("issue_description")))
        for flag, name, text in sorted(ISSUE_TYPES, key=lambda issue: issue[1])
    ]
    return fact.select(*ISSUE_CONTEXT, F.inline(F.array_compact(F.array(*issues))))


def ordered_issue_log(fact: DataFrame, lines_per_task: int = LINES_PER_TASK) -> DataFrame:
    """The issue log by ``raw_row_id``, then ``issue_type``.

    Only the lines with an issue are sorted, each once; their records follow
    in order of type.  Ranges of ids are cut by number of lines: their size in
    bytes says little, as lines with the same issues compress well.
    """
    flags = [flag for flag, _, _ in ISSUE_TYPES]
    flagged = fact.where(F.greatest(*flags)).select(*ISSUE_CONTEXT, *flags)
    tasks = max(1, math.ceil(flagged.count() / lines_per_task))
    return issue_log(flagged.repartitionByRange(tasks, "raw_row_id").sortWithinPartitions("raw_row_id"))


SUMMARY_METRICS = [
    "raw_rows", "cleaned_transaction_rows", "total_columns_cleaned", "completed_rows",
    "cancelled_return_rows", "data_issue_rows", "missing_customer_id_rows",
    "missing_description_rows", "duplicate_rows", "zero_or_negative_unit_price_rows",
    "unique_invoice_count", "unique_product_count", "known_customer_count", "country_count",
    "data_quality_issue_records", "total_completed_sales_amount", "total_cancelled_amount",
]


def status_is(status: str):
    return F.col("transaction_status") == status


def summary_aggregates(fact: DataFrame) -> dict:
    """Aggregate columns of the cleaning summary that the fact alone determines."""
    known = F.when(F.col("customer_id") != schemas.UNKNOWN_CUSTOMER, F.col("customer_id"))
    return {
        "cleaned_transaction_rows": F.count(F.lit(1)),
        "total_columns_cleaned": F.lit(len(schemas.TRANSACTION_COLUMNS)),
        "completed_rows": F.count_if(status_is(schemas.COMPLETED)),
        "cancelled_return_rows": F.count_if(status_is(schemas.CANCELLED)),
        "data_issue_rows": F.count_if(status_is(schemas.DATA_ISSUE)),
        "missing_customer_id_rows": F.count_if(F.col("is_missing_customer_id")),
        "missing_description_rows": F.count_if(F.col("is_missing_description")),
        "duplicate_rows": F.count_if(F.col("is_duplicate_row")),
        "zero_or_negative_unit_price_rows": F.count_if(F.col("is_zero_or_negative_unit_price")),
        "unique_invoice_count": F.count_distinct(F.col("invoice_no")),
        "unique_product_count": F.count_distinct(F.col("stock_code")),
        "known_customer_count": F.count_distinct(known),
        "country_count": F.count_distinct(F.col("country")),
        "total_completed_sales_amount": round2(F.coalesce(F.sum("completed_sales_amount"), F.lit(0))),
        "total_cancelled_amount": round2(F.coalesce(F.sum("cancelled_amount"), F.lit(0))),
    }


def to_metric_rows(wide: DataFrame, metrics: list[str], value_type: str = "double") -> DataFrame:
    """Transpose a one-row frame into ``metric, value`` rows in ``metrics`` order."""
    cast = wide.select(*[F.col(m).cast(value_type).alias(m) for m in metrics])
    return cast.unpivot([], metrics, "metric", "value")


def cleaning_summary(raw: DataFrame, fact: DataFrame, issues: DataFrame) -> DataFrame:
    """The 17 ``metric, value`` rows recording what cleaning saw and produced."""
    aggs = summary_aggregates(fact)
    wide = fact.agg(
        raw.agg(F.count(F.lit(1))).scalar().alias("raw_rows"),
        *[col.alias(name) for name, col in aggs.items()],
        issues.agg(F.count(F.lit(1))).scalar().alias("data_quality_issue_records"),
    )
    return to_metric_rows(wide, SUMMARY_METRICS)


# Reference definitions in DuckDB SQL over a ``transactions`` view; tests
# compare the operators above with them.
ISSUE_LOG_SQL = "\nUNION ALL\n".join(
    f"SELECT raw_row_id, invoice_no, stock_code, description, customer_id, country, transaction_status, "
    f"'{name}' AS issue_type, '{text}' AS issue_description FROM transactions WHERE {flag}"
    for flag, name, text in ISSUE_TYPES
)

CLEANING_SUMMARY_SQL = """
WITH t AS (
  SELECT count(*) AS cleaned_transaction_rows, 27 AS total_columns_cleaned,
    count_if(transaction_status = 'Completed') AS completed_rows,
    count_if(transaction_status = 'Cancelled/Return') AS cancelled_return_rows,
    count_if(transaction_status = 'Data Issue') AS data_issue_rows,
    count_if(is_missing_customer_id) AS missing_customer_id_rows,
    count_if(is_missing_description) AS missing_description_rows,
    count_if(is_duplicate_row) AS duplicate_rows,
    count_if(is_zero_or_negative_unit_price) AS zero_or_negative_unit_price_rows,
    count(DISTINCT invoice_no) AS unique_invoice_count, count(DISTINCT stock_code) AS unique_product_count,
    count(DISTINCT CASE WHEN customer_id <> 'UNKNOWN' THEN customer_id END) AS known_customer_count,
    count(DISTINCT country) AS country_count,
    round(coalesce(sum(completed_sales_amount), 0), 2) AS total_completed_sales_amount,
    round(coalesce(sum(cancelled_amount), 0), 2) AS total_cancelled_amount
  FROM transactions
)
SELECT metric, CAST(value AS DOUBLE) AS value FROM (
  SELECT 1 AS o, 'raw_rows' AS metric, (SELECT count(*) FROM invoice_lines)::DOUBLE AS value
  UNION ALL SELECT 2, 'cleaned_transaction_rows', cleaned_transaction_rows::DOUBLE FROM t
  UNION ALL SELECT 3, 'total_columns_cleaned', total_columns_cleaned::DOUBLE FROM t
  UNION ALL SELECT 4, 'completed_rows', completed_rows::DOUBLE FROM t
  UNION ALL SELECT 5, 'cancelled_return_rows', cancelled_return_rows::DOUBLE FROM t
  UNION ALL SELECT 6, 'data_issue_rows', data_issue_rows::DOUBLE FROM t
  UNION ALL SELECT 7, 'missing_customer_id_rows', missing_customer_id_rows::DOUBLE FROM t
  UNION ALL SELECT 8, 'missing_description_rows', missing_description_rows::DOUBLE FROM t
  UNION ALL SELECT 9, 'duplicate_rows', duplicate_rows::DOUBLE FROM t
  UNION ALL SELECT 10, 'zero_or_negative_unit_price_rows', zero_or_negative_unit_price_rows::DOUBLE FROM t
  UNION ALL SELECT 11, 'unique_invoice_count', unique_invoice_count::DOUBLE FROM t
  UNION ALL SELECT 12, 'unique_product_count', unique_product_count::DOUBLE FROM t
  UNION ALL SELECT 13, 'known_customer_count', known_customer_count::DOUBLE FROM t
  UNION ALL SELECT 14, 'country_count', country_count::DOUBLE FROM t
  UNION ALL SELECT 15, 'data_quality_issue_records', (SELECT count(*) FROM data_quality_issues)::DOUBLE
  UNION ALL SELECT 16, 'total_completed_sales_amount', total_completed_sales_amount::DOUBLE FROM t
  UNION ALL SELECT 17, 'total_cancelled_amount', total_cancelled_amount::DOUBLE FROM t
) ORDER BY o
"""
