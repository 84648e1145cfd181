"""Reports, profiles and ticket investigations over eight lines, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest

from ledgerlint import schemas
from ledgerlint.plans import jobs, pipeline

MUG, BOWL = "Mug", "Bowl"
#: Two sales in January and two equal ones in February without a customer; a return; and lines held back for a price of
#: zero, a date that is none and a negative price.  Ticket texts are made up, too.
LINES = [
    ("100", "A", MUG, 10, "2023-01-05 10:00:00", "200.00", 1.0, "France"),
    ("100", "B", BOWL, 5, "2023-01-05 10:00:00", "3.00", 1.0, "France"),
    ("101", "A", MUG, 10, "2023-02-01 09:00:00", "2.00", None, "Spain"),
    ("101", "A", MUG, 10, "2023-02-01 09:00:00", "2.00", None, "Spain"),
    ("C102", "A", MUG, -4, "2023-02-03 12:00:00", "2.00", 1.0, "France"),
    ("103", "B", None, 7, "2023-01-09 08:00:00", "0", 2.0, "Spain"),
    ("104", "B", BOWL, 2, "soon", "3.00", 2.0, "Spain"),
    ("105", "D", "Jug", 1, "2023-02-07 08:00:00", "-1.50", float("nan"), "France"),
]
METRICS = {
    "RPT-001": "net_sales_after_cancellations", "RPT-002": "missing_customer_id_rate_percent", "RPT-003": "duplicate_rows",
    "RPT-004": None, "RPT-005": "zero_or_negative_unit_price_rows", "RPT-006": "Duplicate_Rows",
}


def ticket(ticket_id: str, metric: str | None) -> tuple:
    return (ticket_id, dt.date(2024, 2, 1), "analyst", "Mismatch", "High", f"report {ticket_id}", "summary", "symptom", None, metric,
            None, None, None, "Open", "impact")


@pytest.fixture(scope="module")
def shop(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = [(i, *line, dt.datetime(2023, 3, 1)) for i, line in enumerate(LINES, 1)]
    tables = {
        "invoice_lines": (lines[::-1], schemas.RAW_INVOICE_LINES),
        "support_tickets": ([ticket(*t) for t in METRICS.items()], schemas.SUPPORT_TICKETS),
        "ticket_actions": ([("RPT-001", "Explain the figure", dt.datetime(2024, 3, 1))], schemas.TICKET_ACTIONS),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_profiles(spark, shop):
    nulls = {"Description": 1, "CustomerID": 3}
    assert rows(jobs.profile_raw_columns(spark, shop)) == [
        (f.name, i, f.dataType.simpleString(), 8, nulls.get(f.name, 0)) for i, f in enumerate(schemas.RAW_INVOICE_LINES.fields, 1)
    ]
    assert sorted(rows(jobs.table_shapes(spark, shop))) == [
        ("cleaning_summary", 17, 2), ("customers", 2, 7), ("data_quality_issues", 11, 9), ("products", 3, 8), ("transactions", 8, 27),
    ]
    assert [r[:9] for r in rows(jobs.preview_rows(spark, shop))] == [(i, *line) for i, line in enumerate(LINES[:5], 1)]
    found = rows(jobs.value_counts(spark, shop))
    assert [r[1:] for r in found if r[0] == "transaction_status"] == [("Completed", 4), ("Data Issue", 3), ("Cancelled/Return", 1)]
    assert [r[1:] for r in found if r[0] == "issue_type"] == [
        ("Missing Customer ID", 3), ("Duplicate Row", 2), ("Zero or Negative Unit Price", 2), ("Cancelled Invoice", 1),
        ("Invalid Invoice Date", 1), ("Missing Description", 1), ("Negative Quantity", 1),
    ]


def test_headline_reports(spark, shop):
    assert rows(jobs.missing_customer_summary(spark, shop)) == [
        ("total_rows", D("8.00")), ("missing_customer_id_rows", D("3.00")), ("missing_customer_id_rate_percent", D("37.50")),
    ]
    assert rows(jobs.peak_months(spark, shop)) == [
        ("Highest completed sales month", "2023-01", D("2015.00")),
        ("Highest cancellation amount month", "2023-02", D("8.00")),
        ("Highest data issue row month", "2023-01", D("1.00")),  # each month has one
    ]
    assert rows(jobs.customer_sales_share(spark, shop)) == [
        ("Known Customer ID", 5, D("2015.00"), D("98.05")), ("Missing Customer ID", 3, D("40.00"), D("1.95")),
    ]
    assert {r[0]: r[1:] for r in rows(jobs.kpi_headlines(spark, shop))} == {
        "total_completed_sales_amount": (None, D("2055.00"), "$2,055.00"),
        "total_cancelled_amount": (None, D("8.00"), "$8.00"),
        "net_sales_after_cancellations": (None, D("2047.00"), "$2,047.00"),
        "average_order_value": (None, D("1027.50"), "$1,027.50"),
        "cancellation_amount_rate_percent": (None, D("0.39"), "0.39%"),
        "missing_customer_id_rate_percent": (None, D("37.50"), "37.50%"),
        "duplicate_row_rate_percent": (None, D("25.00"), "25.00%"),
        "top_country": ("France", D("2015.00"), "$2,015.00"),
        "top_product": ("A", D("2040.00"), "$2,040.00"),
    }


def test_metrics_in_long_form(spark, shop):
    assert dict(rows(jobs.executive_kpi_long(spark, shop))) == {
        "total_transaction_lines": 8, "completed_transaction_lines": 4, "cancelled_return_lines": 1, "data_issue_lines": 3,
        "completed_invoice_count": 2, "total_completed_sales_amount": 2055, "total_cancelled_amount": 8,
        "net_sales_after_cancellations": 2047, "average_order_value": 1027.5, "average_completed_line_value": 513.75,
        "cancellation_amount_rate_percent": 0.39, "unique_product_count": 3, "known_customer_count": 2, "country_count": 2,
        "missing_customer_id_rows": 3, "missing_customer_id_rate_percent": 37.5, "duplicate_rows": 2, "duplicate_row_rate_percent": 25,
    }


def test_dashboard_series(spark, shop):
    series = {}
    for name, position, label, value in sorted(rows(jobs.dashboard_series(spark, shop))):
        series.setdefault(name, []).append((position, label, value))
    months = [(1, "2023-01"), (2, "2023-02")]
    assert series == {
        "monthly_completed_sales": [(*m, v) for m, v in zip(months, [D("2015.00"), D("40.00")])],
        "monthly_net_sales": [(*m, v) for m, v in zip(months, [D("2015.00"), D("32.00")])],
        "top_countries": [(1, "Spain", D("40.00")), (2, "France", D("2015.00"))],
        "top_products": [(1, "B - Bowl", D("15.00")), (2, "A - Mug", D("2040.00"))],
        "issue_types": [
            (1, "Cancelled Invoice", D("1.00")), (2, "Invalid Invoice Date", D("1.00")), (3, "Missing Description", D("1.00")),
            (4, "Negative Quantity", D("1.00")), (5, "Duplicate Row", D("2.00")), (6, "Zero or Negative Unit Price", D("2.00")),
            (7, "Missing Customer ID", D("3.00")),
        ],
        "customer_coverage": [(1, "Missing Customer ID", D("40.00")), (2, "Known Customer ID", D("2015.00"))],
    }


@pytest.mark.parametrize("investigate, ticket_id, figures", [
    (jobs.revenue_reconciliation, "RPT-001", (D("2055.00"), D("8.00"), D("2047.00"), D("2047.00"),
                                              "Net sales matches completed sales minus cancelled amount")),
    (jobs.customer_id_impact, "RPT-002", (3, D("37.50"), "Missing Customer ID", 3, D("40.00"))),
    (jobs.duplicate_row_impact, "RPT-003", (True, 2, D("40.00"))),
    (jobs.cancellation_explanation, "RPT-004", ("Cancelled/Return", 1, D("0.00"), D("8.00"))),
    (jobs.invalid_price_review, "RPT-005", (True, 2, D("-1.50"))),
])
def test_ticket_investigations(spark, shop, investigate, ticket_id, figures):
    assert rows(investigate(spark, shop)) == [(ticket_id, "Mismatch", f"report {ticket_id}", "summary", *figures)]
    assert rows(investigate(spark, shop, ticket_id="RPT-999")) == []


def test_ticket_metrics(spark, shop):
    executive, quality = "executive_kpi_summary", "data_quality_kpi_summary"
    found = {r.ticket_id: (r.linked_metric, r.metric_source, r.metric_value) for r in jobs.refresh_ticket_metrics(spark, shop).collect()}
    assert found == {
        "RPT-001": (METRICS["RPT-001"], executive, 2047.0), "RPT-002": (METRICS["RPT-002"], executive, 37.5),
        "RPT-003": ("duplicate_rows", executive, 2.0), "RPT-004": (None, None, None),
        "RPT-005": (METRICS["RPT-005"], quality, 2.0), "RPT-006": ("Duplicate_Rows", None, None),
    }


def test_findings(spark, shop):
    found = {r.ticket_id: r for r in jobs.investigation_findings(spark, shop).collect()}
    assert {i: (r.issue_type, r.key_metric, r.key_value) for i, r in found.items()} == {
        "RPT-001": ("Revenue mismatch", "net_sales_after_cancellations", D("2047.00")),
        "RPT-002": ("Missing customer IDs", "missing_customer_id_rate_percent", D("37.50")),
        "RPT-003": ("Duplicate row risk", "duplicate_row_summary", D("2.00")),
    }
    assert {(r.priority, r.current_status, r.business_impact) for r in found.values()} == {("High", "Open", "impact")}
    assert "2,047" in found["RPT-001"].evidence


def test_written_tables(spark, shop):
    assert sorted(rows(jobs.layout_fact_table(spark, shop)), key=str) == [("2023-01", 3), ("2023-02", 4), (None, 1)]
    counts = {
        "executive_kpi_summary": 1, "data_quality_kpi_summary": 1, "customer_id_coverage": 2, "duplicate_row_summary": 2,
        "transaction_status_summary": 3, "unit_price_issue_summary": 2,
    }
    assert dict(rows(pipeline.materialize_reports(spark, shop))) == counts
    for name in counts:
        assert sorted(rows(spark.table(name))) == sorted(rows(getattr(jobs, name)(spark, shop)))
