"""KPI definitions on a few lines, with values worked out by hand."""

from __future__ import annotations

from decimal import Decimal

from ledgerlint.operators import kpis


def kpi_extract(spark):
    # Made-up lines with only the columns the core KPIs need.
    done, back, bad = "Completed", "Cancelled/Return", "Data Issue"
    zero = Decimal("0.00")
    rows = [
        ("T-7", done, Decimal("12.40"), zero, "801", False),
        ("T-7", done, Decimal("12.40"), zero, "801", True),
        ("T-7", done, Decimal("0.35"), zero, "801", True),
        ("T-8", done, Decimal("74.85"), zero, "UNKNOWN", False),
        ("T-9", done, Decimal("50.00"), zero, "802", False),
        ("CT-7", back, zero, Decimal("30.00"), "801", False),
        ("CT-9", back, zero, Decimal("20.00"), "802", False),
        ("T-10", bad, zero, zero, "UNKNOWN", False),
    ]
    return spark.createDataFrame(
        rows,
        "invoice_no string, transaction_status string, completed_sales_amount decimal(38,4), "
        "cancelled_amount decimal(38,4), customer_id string, is_duplicate_row boolean",
    )


def test_core_kpis(spark):
    k = kpis.core_kpi_summary(kpi_extract(spark)).first().asDict()
    assert k["total_transaction_lines"] == 8
    assert (k["completed_transaction_lines"], k["cancelled_return_lines"], k["data_issue_lines"]) == (5, 2, 1)
    assert k["completed_invoice_count"] == 3
    assert k["total_completed_sales_amount"] == Decimal("150.00")
    assert k["total_cancelled_amount"] == Decimal("50.00")
    assert k["net_sales_after_cancellations"] == Decimal("100.00")
    assert k["average_order_value"] == Decimal("50.00")
    assert k["cancellation_amount_rate_percent"] == Decimal("25.00")
    assert k["missing_customer_id_rows"] == 2 and k["missing_customer_id_rate_percent"] == Decimal("25.00")
    assert k["duplicate_rows"] == 2 and k["duplicate_row_rate_percent"] == Decimal("25.00")


def test_core_kpis_are_zero_on_an_empty_extract(spark):
    empty = kpi_extract(spark).limit(0)
    k = kpis.core_kpi_summary(empty).first().asDict()
    assert k["total_transaction_lines"] == 0
    assert k["average_order_value"] == Decimal("0.00")
    assert k["cancellation_amount_rate_percent"] == Decimal("0.00")
    assert k["missing_customer_id_rate_percent"] == Decimal("0.00")
    assert k["total_completed_sales_amount"] == Decimal("0.00")


def test_text_flags_follow_strict_spellings(spark):
    from ledgerlint.functions.flags import normalize_boolean

    df = spark.createDataFrame([("True",), ("true",), ("1",), ("yes",), ("TRUE",), (None,), ("0",)], "f string")
    assert [r[0] for r in df.select(normalize_boolean(df, "f")).collect()] == [
        True, True, True, False, False, False, False]
