"""Cleaning raw invoice lines into the transactions fact.

Each step is a ``DataFrame -> DataFrame`` function so it can be reused and
tested alone; :func:`clean_transactions` chains them.  Bad rows are flagged,
never dropped: the fact has exactly one row per raw line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlint import schemas
from ledgerlint.functions.numeric import MONEY, PRICE, parse_plain_decimal
from ledgerlint.functions.text import fill_blank, strip_unicode
from ledgerlint.operators.row_ids import ROWS_PER_BUCKET, assign_dense_ids, dealt_by_range

# Invoice times must have exactly this shape (and name a real time) to parse.
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
CANCELLATION_PREFIX = "C"
# Copies of one line that a single task compares; larger groups are counted apart.
MANY_COPIES = 1 << 18


def standardize_columns(raw: DataFrame) -> DataFrame:
    """Rename the raw export columns to the library's snake_case names."""
    present = {k: v for k, v in schemas.RAW_COLUMN_NAMES.items() if k in raw.columns}
    return raw.withColumnsRenamed(present)


def parse_invoice_timestamp(col: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text naming a real time, as ``timestamp_ntz``; else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(TIMESTAMP_SHAPE), c.try_cast("timestamp_ntz"))


def customer_id_text(col: Column | str) -> Column:
    """Customer number as integer text (``17850.0`` -> ``17850``); null -> ``UNKNOWN``."""
    c = F.col(col) if isinstance(col, str) else col
    whole = F.coalesce(c.try_cast("long").cast("string"), c.cast("string"))
    return F.when(c.isNull(), F.lit(schemas.UNKNOWN_CUSTOMER)).otherwise(whole)


def typed_values(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed, stripped business columns (snake_case input), after those named in ``keep``."""
    ts = parse_invoice_timestamp("invoice_date")
    if isinstance(df.schema["customer_id"].dataType, T.NumericType):
        # A NaN customer number is as unknown as a null one.
        cid = F.nanvl(F.col("customer_id").cast("double"), F.lit(None).cast("double"))
        customer = customer_id_text(cid)
    else:
        # Text ids are kept as stripped text; only a null is unknown.
        cid = F.col("customer_id")
        customer = F.coalesce(strip_unicode(cid), F.lit(schemas.UNKNOWN_CUSTOMER))
    return df.select(
        *(keep or []),
        strip_unicode("invoice_no").alias("invoice_no"),
        strip_unicode("stock_code").alias("stock_code"),
        fill_blank("description", schemas.UNKNOWN_DESCRIPTION).alias("description"),
        F.col("quantity").cast("long").alias("quantity"),
        ts.alias("invoice_date"),
        parse_plain_decimal("unit_price", PRICE).alias("unit_price"),
        customer.alias("customer_id"),
        cid.isNotNull().alias("has_customer_id"),
        strip_unicode("country").alias("country"),
    )


def calendar_parts(df: DataFrame) -> DataFrame:
    """Add year, month, day and hour of the invoice time, and ``yyyy-MM`` unless ``df`` has it."""
    parts = {
        "invoice_year": F.year("invoice_date"),
        "invoice_month": F.month("invoice_date"),
        "invoice_day": F.dayofmonth("invoice_date"),
        "invoice_hour": F.hour("invoice_date"),
        "invoice_year_month": F.date_format("invoice_date", "yyyy-MM"),
    }
    return df.withColumns({name: part for name, part in parts.items() if name not in df.columns})


def normalize_values(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed, stripped business columns plus calendar parts (snake_case input).

    Columns named in ``keep`` (such as ``source_seq``) pass through unchanged.
    """
    return calendar_parts(typed_values(df, keep))


def _numbered(normalized: DataFrame, order_column: str, raw: DataFrame) -> DataFrame:
    """Add ``raw_row_id`` by ``order_column``; ties (not expected) fall back to every value."""
    others = [c for c in normalized.columns if c != order_column]
    return assign_dense_ids(
        normalized, order_column, tie_breakers=others, order_source=raw.select(order_column)
    ).drop(order_column, "loaded_at")


def normalize_raw_lines(raw: DataFrame, order_column: str = "source_seq") -> DataFrame:
    """Raw lines -> ``raw_row_id`` plus normalized, typed columns and calendar parts."""
    normalized = normalize_values(standardize_columns(raw), keep=[order_column, "loaded_at"])
    return _numbered(normalized, order_column, raw).select(schemas.NORMALIZED_COLUMNS)


def row_flags(df: DataFrame) -> DataFrame:
    """The seven per-row quality flags; none is ever null."""
    false = F.lit(False)
    return df.withColumns(
        {
            "is_cancelled_invoice": F.coalesce(F.col("invoice_no").startswith(CANCELLATION_PREFIX), false),
            "is_negative_quantity": F.coalesce(F.col("quantity") < 0, false),
            "is_zero_quantity": F.coalesce(F.col("quantity") == 0, false),
            "is_missing_description": F.coalesce(
                F.col("description") == schemas.UNKNOWN_DESCRIPTION, false
            ),
            "is_missing_customer_id": F.coalesce(F.col("customer_id") == schemas.UNKNOWN_CUSTOMER, false),
            "is_invalid_invoice_date": F.col("invoice_date").isNull(),
            "is_zero_or_negative_unit_price": F.coalesce(F.col("unit_price") <= 0, F.lit(True)),
        }
    )


def often_repeated(lines: DataFrame, many: int = MANY_COPIES) -> DataFrame | None:
    """The business fields of lines with ``many`` copies or more; None if no product is that often on one invoice."""
    on_invoice = F.xxhash64("invoice_no", "stock_code")
    top = lines.select(on_invoice.alias("item")).agg(F.expr("approx_top_k(item, 1000, 10000)")).first()[0]
    often = [found["item"] for found in top or [] if found["count"] >= many]
    if not often:
        return None
    copies = lines.where(on_invoice.isin(often)).groupBy(*schemas.DUPLICATE_KEYS).agg(F.count(F.lit(1)).alias("copies"))
    return copies.where(F.col("copies") >= many).drop("copies")


def flag_duplicates(
    df: DataFrame, lines: DataFrame, many: int = MANY_COPIES, lines_per_task: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Flag every member of a group of rows equal on the business fields (nulls equal).

    Rows are dealt out by ranges of month, product and then the other fields,
    so that copies meet and the rows are laid out as the fact is written, in
    one shuffle.  A range has about ``lines_per_task`` rows, which a task sorts
    in memory.  Lines with very many copies are looked up in ``lines``, a
    cheaper frame with the same business fields, and spread over the ranges.
    """
    keys, spread = schemas.DUPLICATE_KEYS, []
    often = often_repeated(lines, many)
    if often is not None:
        df = mark_repeated(df, F.broadcast(often), keys).withColumnRenamed("is_duplicate_row", "_often")
        df, spread = df.withColumn("_spread", F.when(F.col("_often"), F.col("raw_row_id"))), ["_spread"]
    place = ["invoice_year_month", "stock_code"]
    others = [k for k in keys if k not in place]
    dated = df.withColumn("invoice_year_month", F.date_format("invoice_date", "yyyy-MM"))
    dealt = dealt_by_range(dated, lines.count(), *place, *others, *spread, rows_per_task=lines_per_task)
    # Status and country come first, as in the written order, so that one sort serves both.
    copies = Window.partitionBy(*place, "transaction_status", "country", *[k for k in others if k != "country"], *spread)
    repeated = F.count(F.lit(1)).over(copies) > 1
    status = row_flags(dealt).withColumn("transaction_status", line_status()).select(*dealt.columns, "transaction_status")
    return status.withColumn("is_duplicate_row", repeated | F.col("_often") if spread else repeated).drop("_often", "_spread")


def mark_repeated(df: DataFrame, repeated: DataFrame, keys: list[str]) -> DataFrame:
    """Set ``is_duplicate_row`` for the rows whose ``keys`` are in ``repeated`` (nulls equal)."""
    repeated = repeated.select(*[F.col(k).alias(f"_dup_{k}") for k in keys], F.lit(True).alias("_dup_hit"))
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_dup_{k}"))
        cond = term if cond is None else cond & term
    joined = df.join(repeated, cond, "left").withColumn(
        "is_duplicate_row", F.coalesce(F.col("_dup_hit"), F.lit(False))
    )
    return joined.drop(*[f"_dup_{k}" for k in keys], "_dup_hit")


def line_status() -> Column:
    """The status that a line's flags give it; a cancellation outranks data issues."""
    return (
        F.when(F.col("is_cancelled_invoice") | F.col("is_negative_quantity"), F.lit(schemas.CANCELLED))
        .when(
            F.col("is_zero_quantity")
            | F.col("is_zero_or_negative_unit_price")
            | F.col("is_invalid_invoice_date"),
            F.lit(schemas.DATA_ISSUE),
        )
        .otherwise(F.lit(schemas.COMPLETED))
    )


def status_and_amounts(df: DataFrame) -> DataFrame:
    """Status and the three line amounts."""
    return line_amounts(df.withColumn("transaction_status", line_status()))


def line_amounts(df: DataFrame) -> DataFrame:
    """The three amounts of lines that have their status."""
    revenue = (F.col("quantity").cast("decimal(20,0)") * F.col("unit_price")).cast(MONEY)
    zero = F.lit(0).cast(MONEY)
    return df.withColumns(
        {
            "line_revenue": revenue,
            "completed_sales_amount": F.when(
                F.col("transaction_status") == schemas.COMPLETED, F.col("line_revenue")
            ).otherwise(zero),
            "cancelled_amount": F.when(
                F.col("transaction_status") == schemas.CANCELLED, F.abs(F.col("line_revenue"))
            ).otherwise(zero),
        }
    )


def clean_transactions(raw: DataFrame, order_column: str = "source_seq", trace: Sequence[str] = ()) -> DataFrame:
    """Raw invoice lines -> the 27-column transactions fact, one row per raw line.

    Columns named in ``trace`` come first, unchanged.

    Rows are shuffled twice, for their ids and to find duplicates, and only
    with their typed values; all that follows from these is added last.
    """
    values = typed_values(standardize_columns(raw), keep=[order_column, "loaded_at", *trace])
    flagged = flag_duplicates(_numbered(values, order_column, raw), values)
    return line_amounts(row_flags(calendar_parts(flagged))).select(*trace, *schemas.TRANSACTION_COLUMNS)


# Reference definition of the fact in DuckDB SQL over a view ``invoice_lines``;
# tests compare :func:`clean_transactions` with it.
_WS = (
    "[\\x{9}-\\x{d}\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
)


def _strip_sql(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


TRANSACTIONS_SQL = f"""
WITH numbered AS (
  SELECT *, CASE WHEN isnan(CustomerID) THEN NULL ELSE CustomerID END AS cid,
         row_number() OVER (ORDER BY source_seq NULLS FIRST, InvoiceNo NULLS FIRST, StockCode NULLS FIRST,
           Description NULLS FIRST, Quantity NULLS FIRST, InvoiceDate NULLS FIRST, UnitPrice NULLS FIRST,
           CustomerID NULLS FIRST, Country NULLS FIRST, loaded_at NULLS FIRST) AS raw_row_id
  FROM invoice_lines
), norm AS (
  SELECT raw_row_id,
    {_strip_sql('InvoiceNo')} AS invoice_no,
    {_strip_sql('StockCode')} AS stock_code,
    coalesce(nullif({_strip_sql('Description')}, ''), 'UNKNOWN_DESCRIPTION') AS description,
    Quantity AS quantity,
    CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') END AS invoice_date,
    CASE WHEN regexp_full_match(UnitPrice, '-?[0-9]+([.][0-9]{{0,4}})?')
         THEN TRY_CAST(UnitPrice AS DECIMAL(18,4)) END AS unit_price,
    CASE WHEN cid IS NULL THEN 'UNKNOWN' ELSE CAST(CAST(trunc(cid) AS BIGINT) AS VARCHAR) END AS customer_id,
    cid IS NOT NULL AS has_customer_id,
    {_strip_sql('Country')} AS country
  FROM numbered
), flagged AS (
  SELECT *,
    coalesce(starts_with(invoice_no, 'C'), false) AS is_cancelled_invoice,
    coalesce(quantity < 0, false) AS is_negative_quantity,
    coalesce(quantity = 0, false) AS is_zero_quantity,
    description = 'UNKNOWN_DESCRIPTION' AS is_missing_description,
    customer_id = 'UNKNOWN' AS is_missing_customer_id,
    invoice_date IS NULL AS is_invalid_invoice_date,
    coalesce(unit_price <= 0, true) AS is_zero_or_negative_unit_price,
    count(*) OVER (PARTITION BY invoice_no, stock_code, description, quantity, invoice_date, unit_price,
                   customer_id, country) > 1 AS is_duplicate_row
  FROM norm
), status AS (
  SELECT *,
    CASE WHEN is_cancelled_invoice OR is_negative_quantity THEN 'Cancelled/Return'
         WHEN is_zero_quantity OR is_zero_or_negative_unit_price OR is_invalid_invoice_date THEN 'Data Issue'
         ELSE 'Completed' END AS transaction_status,
    CAST(CAST(quantity AS DECIMAL(20,0)) * unit_price AS DECIMAL(38,4)) AS line_revenue
  FROM flagged
)
SELECT raw_row_id, invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
  has_customer_id, country, transaction_status, line_revenue,
  CASE WHEN transaction_status = 'Completed' THEN line_revenue ELSE 0 END::DECIMAL(38,4) AS completed_sales_amount,
  CASE WHEN transaction_status = 'Cancelled/Return' THEN abs(line_revenue) ELSE 0 END::DECIMAL(38,4) AS cancelled_amount,
  CAST(year(invoice_date) AS INTEGER) AS invoice_year, CAST(month(invoice_date) AS INTEGER) AS invoice_month,
  CAST(day(invoice_date) AS INTEGER) AS invoice_day, CAST(hour(invoice_date) AS INTEGER) AS invoice_hour,
  strftime(invoice_date, '%Y-%m') AS invoice_year_month,
  is_cancelled_invoice, is_negative_quantity, is_zero_quantity, is_missing_description, is_missing_customer_id,
  is_invalid_invoice_date, is_zero_or_negative_unit_price, is_duplicate_row
FROM status
"""
