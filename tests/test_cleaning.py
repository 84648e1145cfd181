"""Cleaning rules on small hand-made invoice lines, with hand-worked expectations."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlint import schemas
from ledgerlint.operators import issues, kpis
from ledgerlint.operators.cleaning import clean_transactions, flag_duplicates, standardize_columns, typed_values
from ledgerlint.operators.dimensions import product_dimension

LOADED = dt.datetime(2023, 1, 6, 8, 0)
WHEN = "2023-01-05 09:30:00"


def raw_rows():
    # Made-up invoice lines covering each cleaning rule.
    rows = [
        (1, "1001", " A1 ", "Mug ", 2, WHEN, "2.50", 17850.0, "France"),
        (2, "1001", "A1", "Mug", 2, WHEN, "2.50", 17850.0, "France"),
        (3, "C1002", "A1", "Cup", -1, WHEN, "2.50", 17850.0, "France"),
        (4, "1003", "B2", None, -4, WHEN, "0", None, "France"),
        (5, "1004", "B2", "  ", 0, WHEN, "1.00", 12.0, "France"),
        (6, "1005", "B2", "Bag", 3, "not a date", "1.00", 12.0, "France"),
        (7, "1006", "C3", "Pen", None, WHEN, "1.00", 12.0, "France"),
        (8, "c1007", "C3", "Ink", 1, WHEN, "n/a", 12.0, "France"),
    ]
    return [r + (LOADED,) for r in rows]


@pytest.fixture()
def fact(spark):
    raw = spark.createDataFrame(raw_rows(), schemas.RAW_INVOICE_LINES)
    return clean_transactions(raw).cache()


def test_row_count_and_ids(fact):
    rows = fact.orderBy("raw_row_id").collect()
    assert [r.raw_row_id for r in rows] == list(range(1, 9))
    assert fact.columns == schemas.TRANSACTION_COLUMNS


def test_statuses(fact):
    status = {r.raw_row_id: r.transaction_status for r in fact.collect()}
    assert status == {
        1: "Completed", 2: "Completed", 3: "Cancelled/Return", 4: "Cancelled/Return",
        5: "Data Issue", 6: "Data Issue", 7: "Completed", 8: "Data Issue",
    }


def test_normalized_values(fact):
    r = {row.raw_row_id: row for row in fact.collect()}
    assert r[1].stock_code == "A1" and r[1].description == "Mug"
    assert r[4].description == schemas.UNKNOWN_DESCRIPTION and r[4].customer_id == "UNKNOWN"
    assert r[5].description == schemas.UNKNOWN_DESCRIPTION and r[5].customer_id == "12"
    assert r[6].invoice_date is None and r[6].invoice_year_month is None
    assert r[7].line_revenue is None and r[7].completed_sales_amount is None
    assert r[8].unit_price is None and not r[8].is_cancelled_invoice
    assert r[1].invoice_year_month == "2023-01" and r[1].invoice_hour == 9
    assert all(getattr(row, f) is not None for row in r.values() for f in schemas.FLAG_COLUMNS)


def test_duplicates_flag_every_copy(fact):
    dup = {r.raw_row_id for r in fact.where("is_duplicate_row").collect()}
    assert dup == {1, 2}


def test_a_line_repeated_very_often_is_spread_over_tasks(spark):
    # Made-up lines: one repeated 4,000 times, pairs, and lines that occur once.
    rows = [(i, "1", "A", "Mug", 1, WHEN, "1.00", None, "France", LOADED) for i in range(4000)]
    rows += [(i, str(i // 2), "B", None, 1, WHEN, "1.00", 2.0, "France", LOADED) for i in range(4000, 4100)]
    rows += [(i, "1", "A", "Mug", i, WHEN, "1.00", 2.0, "France", LOADED) for i in range(4100, 4200)]
    raw = spark.createDataFrame(rows, schemas.RAW_INVOICE_LINES)
    values = typed_values(standardize_columns(raw), keep=["source_seq"]).withColumnRenamed("source_seq", "raw_row_id")
    flagged = flag_duplicates(values, values, many=1000)
    assert {r.raw_row_id for r in flagged.where("is_duplicate_row").collect()} == set(range(4100))
    assert flagged.count() == 4200
    ranges = flagged.where("stock_code = 'A'").groupBy(F.spark_partition_id()).count()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert ranges.agg(F.max("count")).first()[0] < 2000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_copies_are_found_in_tasks_of_bounded_size(spark):
    """However few shuffle partitions the session has, tasks don't grow with the input."""
    # Made-up lines: 10,000 products, each sold twice in one way.
    rows = [(i, "1", str(i // 2), "Mug", 1, WHEN, "1.00", None, "France", LOADED) for i in range(20_000)]
    values = typed_values(standardize_columns(spark.createDataFrame(rows, schemas.RAW_INVOICE_LINES)), keep=["source_seq"])
    flagged = flag_duplicates(values.withColumnRenamed("source_seq", "raw_row_id"), values, lines_per_task=500)
    tasks = flagged.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.every("is_duplicate_row").alias("all")).collect()
    assert sum(r.n for r in tasks) == 20_000 and all(r.all for r in tasks)
    assert max(r.n for r in tasks) < 3 * 500


def test_issue_records_and_kpis(fact):
    log = issues.issue_log(fact)
    assert log.count() == 12
    k = kpis.core_kpi_summary(fact).first()
    assert k.total_completed_sales_amount == Decimal("10.00")
    assert k.total_cancelled_amount == Decimal("2.50")
    assert k.net_sales_after_cancellations == Decimal("7.50")
    assert k.completed_invoice_count == 2
    assert k.average_order_value == Decimal("5.00")
    assert k.cancellation_amount_rate_percent == Decimal("20.00")
    assert k.missing_customer_id_rate_percent == Decimal("12.50")
    assert k.duplicate_row_rate_percent == Decimal("25.00")


def test_product_descriptions_follow_the_mode(fact):
    names = {r.stock_code: r.product_description for r in product_dimension(fact).collect()}
    assert names == {"A1": "Mug", "B2": schemas.UNKNOWN_DESCRIPTION, "C3": "Ink"}


def test_unicode_whitespace_and_odd_values(spark):
    # Made-up lines with tabs, no-break and ideographic spaces, NaN and fractional ids.
    rows = [
        (1, "\t2001\u3000", "X1\xa0", "\u3000Lamp\t", 1, WHEN, "3.00", float("nan"), " Spain "),
        (2, "2001", "X1", "Lamp", 1, WHEN, "3.00", None, "Spain"),
        (3, "2002", "x1", "lamp", 1, "2023-02-30 10:00:00", "1.95 GBP", 17850.9, "spain"),
        (4, "2003", "X1", "Lamp", 1, "31/12/2022 10:00", "0.0001", -3.0, "Spain"),
    ]
    raw = spark.createDataFrame([r + (LOADED,) for r in rows], schemas.RAW_INVOICE_LINES)
    fact = {r.raw_row_id: r for r in clean_transactions(raw).collect()}
    assert (fact[1].invoice_no, fact[1].stock_code, fact[1].description, fact[1].country) == (
        "2001", "X1", "Lamp", "Spain")
    assert fact[1].customer_id == "UNKNOWN" and fact[1].has_customer_id is False
    assert fact[1].is_duplicate_row and fact[2].is_duplicate_row
    assert fact[3].stock_code == "x1" and fact[3].invoice_date is None and fact[3].unit_price is None
    assert fact[3].customer_id == "17850" and not fact[3].is_duplicate_row
    assert fact[4].invoice_date is None and fact[4].unit_price == Decimal("0.0001") and fact[4].customer_id == "-3"


def test_a_trailing_line_break_is_no_plain_value(spark):
    from ledgerlint.functions.numeric import parse_plain_decimal
    from ledgerlint.operators.cleaning import parse_invoice_timestamp

    df = spark.createDataFrame([("2023-01-05 09:30:00\n", "2.50\n")], "t string, p string")
    assert df.select(parse_invoice_timestamp("t"), parse_plain_decimal("p")).first() == (None, None)
