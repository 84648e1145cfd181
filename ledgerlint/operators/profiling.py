"""Profiling: column nulls, table shapes, previews and value frequencies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, type, row count and null count.

    One aggregate pass computes every null count; a NaN double counts as null.
    """
    counts = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        missing = c.isNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        counts.append(F.count_if(missing).alias(f"n{len(counts)}"))
    agg = df.agg(F.count(F.lit(1)).alias("row_count"), *counts)
    rows = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(i + 1).cast("int").alias("column_position"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col("row_count").alias("row_count"),
            F.col(f"n{i}").alias("null_count"),
        )
        for i, field in enumerate(df.schema.fields)
    ]
    return agg.select(F.inline(F.array(*rows)))


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and columns of each named table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).cast("int").alias("columns")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def preview_rows(df: DataFrame, order_column: str = "source_seq", n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order_column`` (a distributed top-k, not a full sort)."""
    return df.orderBy(F.col(order_column).asc_nulls_last()).limit(n)


def value_counts(columns: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Frequency of each non-null value of the given (frame, column) pairs."""
    parts = []
    for i, (label, (df, column)) in enumerate(columns.items()):
        parts.append(
            df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("value_count"))
            .select(F.lit(label).alias("column_name"), "value", "value_count", F.lit(i).alias("_order"))
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.orderBy("_order", F.col("value_count").desc(), "value").drop("_order")


#: Texts of the raw export whose formats are profiled.
TEXT_COLUMNS = ("InvoiceNo", "StockCode", "Description", "InvoiceDate", "UnitPrice", "Country")
_OTHER_LETTERS = r"[\p{Ll}\p{Lt}\p{Lm}\p{Lo}]+"


def profile_value_formats(df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """The formats that each text column is written in, with their rows, lengths and an example.

    A format is the value with runs of upper-case letters, other letters and
    digits shortened to ``A``, ``a`` and ``9``.  Values are counted first, so
    each distinct one is looked at once.
    """
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]
    values = df.select(F.inline(F.array(*pairs))).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    shape = F.regexp_replace("value", _OTHER_LETTERS, "a")
    shape = F.regexp_replace(F.regexp_replace(shape, r"\p{Lu}+", "A"), r"\p{Nd}+", "9")
    return values.groupBy("column_name", shape.alias("value_format")).agg(
        F.sum("n").alias("row_count"),
        F.min(F.length("value")).alias("min_length"),
        F.max(F.length("value")).alias("max_length"),
        F.min("value").alias("example_value"),
    )


PROFILE_VALUE_FORMATS_SQL = r"""
SELECT name, regexp_replace(regexp_replace(regexp_replace(value, '[\p{Ll}\p{Lt}\p{Lm}\p{Lo}]+', 'a', 'g'), '\p{Lu}+', 'A', 'g'),
    '\p{Nd}+', '9', 'g') AS format, count(*), min(length(value)), max(length(value)), min(value)
FROM invoice_lines UNPIVOT INCLUDE NULLS (
  value FOR name IN (InvoiceNo, StockCode, Description, InvoiceDate, UnitPrice, Country)
)
GROUP BY ALL
"""
