"""Headered CSV exports that read back to the same rows.

Quotes are escaped by doubling, fields may span lines, and leading or
trailing spaces are kept, so free text survives the round trip.  An export
has a lasting path: its rows are written beside it and take its place once
they are complete, so a reader never meets half an export.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlint.plans import storage

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "encoding": "UTF-8",
    # Null is written as \N so that an empty string (written as "") stays empty.
    "nullValue": "\\N",
}
WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}


def write_csv_table(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write ``df`` as headered CSV at ``path``, in place of an earlier export there.

    ``single_file`` is for small report tables only.  The earlier export is
    renamed, not removed, and Spark's readers of the folder above skip it.
    """
    folder, name = path.rstrip("/").rsplit("/", 1)
    written = f"{folder}/_new-{name}-{uuid.uuid4().hex}"
    out = df.coalesce(1) if single_file else df
    out.write.options(**WRITE_OPTIONS).csv(written)
    storage.put_in_place(df.sparkSession, written, path)


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headered CSV table with a declared schema."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Export each table to ``folder/<name>`` and return ``output_name, row_count`` read back."""
    counts = []
    for name, df in tables.items():
        path = f"{folder}/{name}"
        write_csv_table(df, path)
        counts.append((name, read_csv_table(spark, path, df.schema).count()))
    return spark.createDataFrame(counts, "output_name string, row_count bigint")
