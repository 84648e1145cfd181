"""Streams and upserts over lines that land in parts equal the batch jobs over all of them."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerlint.operators import dimensions
from ledgerlint import schemas
from ledgerlint.operators.cleaning import clean_transactions
from ledgerlint.operators.issues import issue_log
from ledgerlint.plans.upserts import DimensionUpserter, upsert_dimension
from ledgerlint.sources import tables
from ledgerlint.streaming.fact_stream import run_fact_stream
from tests.helpers import canon_rows


@pytest.fixture()
def parts(spark, sf0001):
    """The lines in two parts; the cut falls within a landing day."""
    raw = tables.read_invoice_lines(spark, sf0001)
    middle = raw.agg(F.percentile_approx("source_seq", 0.5)).first()[0]
    return raw, raw.where(F.col("source_seq") <= middle), raw.where(F.col("source_seq") > middle)


def same(a, b) -> bool:
    return canon_rows(a.collect()) == canon_rows(b.select(a.columns).collect())


BUILDERS = {"products": dimensions.product_dimension, "customers": dimensions.customer_dimension}


def test_dimensions_take_in_what_lands(spark, parts, scratch_dir):
    raw, first, second = parts
    lines = tables.table_path(scratch_dir, "invoice_lines")
    for part in (first, second):
        part.write.mode("append").parquet(lines)
        days = {str(r[0]) for r in part.select(F.to_date("loaded_at")).distinct().collect()}
        for name in BUILDERS:
            upserter = DimensionUpserter(spark, scratch_dir, name)
            assert set(upserter.pending(tables.read_invoice_lines(spark, scratch_dir))) == days
            upsert_dimension(spark, scratch_dir, name)
            assert not upserter.pending(tables.read_invoice_lines(spark, scratch_dir))
    fact = clean_transactions(raw).persist()
    for name, build in BUILDERS.items():
        assert same(upsert_dimension(spark, scratch_dir, name), build(fact))
        batches = DimensionUpserter(spark, scratch_dir, name).state()["batches"]
        assert batches.agg(F.sum("lines")).first()[0] == raw.count()


def test_dimensions_follow_a_corrected_export(spark, parts, scratch_dir):
    """Lines that a new export lacks or states differently are taken back."""
    raw, path = parts[0], tables.table_path(scratch_dir, "invoice_lines")
    corrected = raw.where("source_seq % 3 <> 0").withColumn(
        "UnitPrice", F.when(F.col("source_seq") % 5 == 0, F.lit("9.99")).otherwise(F.col("UnitPrice"))
    )
    for export in (raw, corrected, raw.limit(0)):
        export.write.mode("overwrite").parquet(path)
        fact = clean_transactions(export).persist()
        for name, build in BUILDERS.items():
            assert same(upsert_dimension(spark, scratch_dir, name), build(fact))
        fact.unpersist()


def test_the_streamed_fact_reads_only_typed_values(spark, scratch_dir):
    from ledgerlint.streaming.fact_stream import FactStreamStore, landed_lines

    landed = dt.datetime(2023, 1, 6)
    rows = [(i, "1", "A", "Mug", 1, "2023-01-05 09:30:00", "1.50", 1.0, "France", landed) for i in range(3)]
    store = FactStreamStore(spark, f"{scratch_dir}/store")
    store.write_epoch(landed_lines(spark.createDataFrame(rows, schemas.RAW_INVOICE_LINES)), 0)
    fact = store.fact()
    scans = [line for line in fact._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line]
    assert scans and not any("line_revenue" in line for line in scans)
    assert [str(r.line_revenue) for r in fact.collect()] == ["1.5000"] * 3


def test_large_files_land_in_batches_of_bounded_size(spark, parts, scratch_dir):
    raw = parts[0]
    raw.repartition(3).write.parquet(f"{scratch_dir}/landing")
    store = run_fact_stream(
        spark, f"{scratch_dir}/landing", f"{scratch_dir}/store", f"{scratch_dir}/progress",
        files_per_trigger=100, bytes_per_trigger=1_000,
    )
    assert store.committed().count() == 3  # each file is larger than that
    assert same(store.fact(), clean_transactions(raw))


def test_counts_of_copies_are_kept_in_parts_that_match_a_batch(spark, parts, scratch_dir):
    parts[0].write.parquet(f"{scratch_dir}/landing")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    store = run_fact_stream(
        spark, f"{scratch_dir}/landing", f"{scratch_dir}/store", f"{scratch_dir}/progress", bytes_per_trigger=64 << 20
    )
    kept = [name for name in os.listdir(f"{scratch_dir}/progress/copies/state/0") if name.isdigit()]
    assert len(kept) == 16 > int(before) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert same(store.fact(), clean_transactions(parts[0]))
