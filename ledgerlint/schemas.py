"""Declared schemas of the raw inputs and of the published outputs."""

from __future__ import annotations

from pyspark.sql import types as T

# Sentinels written by cleaning; reports and validation depend on them.
UNKNOWN_CUSTOMER = "UNKNOWN"
UNKNOWN_DESCRIPTION = "UNKNOWN_DESCRIPTION"

# Transaction status values.
COMPLETED = "Completed"
CANCELLED = "Cancelled/Return"
DATA_ISSUE = "Data Issue"
STATUSES = (COMPLETED, CANCELLED, DATA_ISSUE)

# Customer-id status labels used by the coverage reports.
KNOWN_CUSTOMER_ID = "Known Customer ID"
MISSING_CUSTOMER_ID = "Missing Customer ID"

RAW_INVOICE_LINES = T.StructType(
    [
        T.StructField("source_seq", T.LongType()),
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("InvoiceDate", T.StringType()),
        T.StructField("UnitPrice", T.StringType()),
        T.StructField("CustomerID", T.DoubleType()),
        T.StructField("Country", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# Raw export names mapped to the library's snake_case names.
RAW_COLUMN_NAMES = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}

SUPPORT_TICKETS = T.StructType(
    [
        T.StructField("ticket_id", T.StringType()),
        T.StructField("created_date", T.DateType()),
        T.StructField("reported_by", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("priority", T.StringType()),
        T.StructField("affected_report", T.StringType()),
        T.StructField("issue_summary", T.StringType()),
        T.StructField("reported_symptom", T.StringType()),
        T.StructField("suspected_area", T.StringType()),
        T.StructField("linked_metric", T.StringType()),
        T.StructField("expected_value", T.StringType()),
        T.StructField("observed_value", T.StringType()),
        T.StructField("root_cause_hypothesis", T.StringType()),
        T.StructField("current_status", T.StringType()),
        T.StructField("business_impact", T.StringType()),
    ]
)

TICKET_ACTIONS = T.StructType(
    [
        T.StructField("ticket_id", T.StringType()),
        T.StructField("recommended_action", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

METRIC_SNAPSHOTS = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("report_name", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("captured_at", T.TimestampNTZType()),
    ]
)

METRIC_HISTORY = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("captured_at", T.TimestampNTZType()),
        T.StructField("report_name", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

_MONEY = T.DecimalType(38, 4)
_MONEY2 = T.DecimalType(38, 2)

TRANSACTIONS = T.StructType(
    [
        T.StructField("raw_row_id", T.LongType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", T.DecimalType(18, 4)),
        T.StructField("customer_id", T.StringType()),
        T.StructField("has_customer_id", T.BooleanType()),
        T.StructField("country", T.StringType()),
        T.StructField("transaction_status", T.StringType()),
        T.StructField("line_revenue", _MONEY),
        T.StructField("completed_sales_amount", _MONEY),
        T.StructField("cancelled_amount", _MONEY),
        T.StructField("invoice_year", T.IntegerType()),
        T.StructField("invoice_month", T.IntegerType()),
        T.StructField("invoice_day", T.IntegerType()),
        T.StructField("invoice_hour", T.IntegerType()),
        T.StructField("invoice_year_month", T.StringType()),
        T.StructField("is_cancelled_invoice", T.BooleanType()),
        T.StructField("is_negative_quantity", T.BooleanType()),
        T.StructField("is_zero_quantity", T.BooleanType()),
        T.StructField("is_missing_description", T.BooleanType()),
        T.StructField("is_missing_customer_id", T.BooleanType()),
        T.StructField("is_invalid_invoice_date", T.BooleanType()),
        T.StructField("is_zero_or_negative_unit_price", T.BooleanType()),
        T.StructField("is_duplicate_row", T.BooleanType()),
    ]
)
TRANSACTION_COLUMNS = [f.name for f in TRANSACTIONS.fields]

# The same lines from workbooks, traced to their file and row on its tab.
WORKBOOK_TRANSACTIONS = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("sheet_row", T.LongType()), *TRANSACTIONS.fields]
)

NORMALIZED_COLUMNS = [
    "raw_row_id", "invoice_no", "stock_code", "description", "quantity", "invoice_date",
    "unit_price", "customer_id", "has_customer_id", "country", "invoice_year",
    "invoice_month", "invoice_day", "invoice_hour", "invoice_year_month",
]

FLAG_COLUMNS = [
    "is_cancelled_invoice", "is_negative_quantity", "is_zero_quantity",
    "is_missing_description", "is_missing_customer_id", "is_invalid_invoice_date",
    "is_zero_or_negative_unit_price", "is_duplicate_row",
]

# The business fields whose exact repetition marks a duplicate line.
DUPLICATE_KEYS = [
    "invoice_no", "stock_code", "description", "quantity", "invoice_date",
    "unit_price", "customer_id", "country",
]

PRODUCTS = T.StructType(
    [
        T.StructField("stock_code", T.StringType()),
        T.StructField("product_description", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("avg_unit_price", _MONEY2),
        T.StructField("min_unit_price", _MONEY2),
        T.StructField("max_unit_price", _MONEY2),
        T.StructField("transaction_line_count", T.LongType()),
        T.StructField("completed_line_count", T.LongType()),
    ]
)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("first_invoice_date", T.TimestampNTZType()),
        T.StructField("last_invoice_date", T.TimestampNTZType()),
        T.StructField("transaction_line_count", T.LongType()),
        T.StructField("completed_sales_amount", _MONEY2),
        T.StructField("cancelled_amount", _MONEY2),
    ]
)

DATA_QUALITY_ISSUES = T.StructType(
    [
        T.StructField("raw_row_id", T.LongType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("transaction_status", T.StringType()),
        T.StructField("issue_type", T.StringType()),
        T.StructField("issue_description", T.StringType()),
    ]
)

METRIC_VALUE = T.StructType(
    [T.StructField("metric", T.StringType()), T.StructField("value", T.DoubleType())]
)

VALIDATION_RESULTS = T.StructType(
    [
        T.StructField("validation_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("expected", T.StringType()),
        T.StructField("actual", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)

VALIDATION_SUMMARY = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("validation_count", T.LongType()),
    ]
)
