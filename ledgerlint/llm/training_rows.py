"""Bounded, repeatable samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_BITS = 10  # of the hash that orders rows


def held_out(parts: int, remainder: int) -> Column:
    """Whether the CRC-32 of the id, written out, leaves this remainder; a null id is held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == remainder, F.lit(True))


def sample_labelled(labelled: DataFrame, label: str, most: int, seed: int = 5) -> DataFrame:
    """``doc_id`` and ``label`` of at most ``most`` rows for each label, those with the least seeded hash of the id.

    Rows are counted by ranges of the hash first, so a common label's rows
    are ordered only in the ranges that the sample reaches.
    """
    rows = labelled.select(F.col("doc_id").cast("bigint"), label).dropna()
    rows = rows.withColumn("drawn", F.xxhash64(F.lit(seed), "doc_id")).withColumn("range", F.shiftright("drawn", 64 - RANGE_BITS))
    counts = rows.groupBy(label, "range").agg(F.count("*").alias("held"))
    earlier = Window.partitionBy(label).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("held").over(earlier), F.lit(0))
    reached = counts.withColumn("before", before).where(F.col("before") < most).select(label, "range")
    place = F.row_number().over(Window.partitionBy(label).orderBy("drawn", "doc_id"))
    return rows.join(reached, [label, "range"]).withColumn("place", place).where(F.col("place") <= most).select("doc_id", label)
