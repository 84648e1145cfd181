"""CSV exports round-trip free text; the fact's plan stays in the JVM and spreads its windows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from ledgerlint import schemas
from ledgerlint.operators.cleaning import clean_transactions
from ledgerlint.plans import layout, storage
from ledgerlint.sources import csv


def test_csv_round_trip_keeps_awkward_text(spark, scratch_dir):
    # Made-up report rows with commas, quotes, line breaks and padding.
    rows = [
        ("a, b", ' "quoted" ', "line one\nline two", Decimal("1.50"), dt.datetime(2023, 1, 5, 9, 30), True),
        ("  leading", "trailing  ", "", Decimal("-0.01"), None, False),
        (None, "x", None, None, dt.datetime(2023, 12, 9, 23, 59, 59), None),
    ]
    df = spark.createDataFrame(
        rows, "a string, b string, c string, d decimal(38,2), t timestamp_ntz, f boolean"
    )
    counts = {r.output_name: r.row_count for r in csv.export_tables(spark, {"report": df}, scratch_dir).collect()}
    assert counts == {"report": 3}
    back = csv.read_csv_table(spark, f"{scratch_dir}/report", df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_an_export_takes_the_place_of_the_one_before(spark, scratch_dir):
    path = f"{scratch_dir}/sales"
    for rows in (100, 3):
        csv.write_csv_table(spark.range(rows), path)
        assert csv.read_csv_table(spark, path, spark.range(1).schema).count() == rows
    assert [name for name in os.listdir(scratch_dir) if not name.startswith("_")] == ["sales"]


def test_an_export_that_fails_leaves_the_one_before(spark, scratch_dir):
    path = f"{scratch_dir}/sales"
    csv.write_csv_table(spark.range(5), path)
    with pytest.raises(Exception, match="late fault"):
        csv.write_csv_table(spark.range(9).selectExpr("if(id = 8, raise_error('late fault'), id) AS id"), path)
    assert csv.read_csv_table(spark, path, spark.range(1).schema).count() == 5


def test_inputs_are_listed_again_only_when_they_change(spark, scratch_dir, monkeypatch):
    listed = []
    digest = storage._digest
    monkeypatch.setattr(storage, "_digest", lambda *a: listed.append(a) or digest(*a))
    path = f"{scratch_dir}/lines.parquet"
    assert storage.fingerprint(spark, path) == storage.fingerprint(spark, path)  # missing so far
    listed.clear()
    spark.range(3).write.parquet(path)
    first = [storage.fingerprint(spark, path) for _ in range(3)]
    assert len(set(first)) == 1 and len(listed) == 1
    spark.range(3).write.mode("append").parquet(path)
    assert storage.fingerprint(spark, path) != first[0] and len(listed) == 2


def test_fact_plan_has_no_python_and_no_global_window(spark):
    raw = spark.createDataFrame(
        [(i, "1", "A", "Mug", 1, "2023-01-05 09:30:00", "1.00", 1.0, "France", dt.datetime(2023, 1, 6)) for i in
         range(1, 50)],
        schemas.RAW_INVOICE_LINES,
    )
    fact = clean_transactions(raw)
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The only single-partition exchange feeds the small per-bucket offset table.
    assert plan.count("SinglePartition") <= 1
    assert fact.count() == 49


def test_lines_are_shuffled_twice_until_the_fact_is_written(spark, scratch_dir, monkeypatch):
    raw = spark.createDataFrame(
        [(i, str(i % 9), "A", "Mug", 1, "2023-01-05 09:30:00", "1.00", 1.0, "France", dt.datetime(2023, 1, 6)) for i in
         range(50)],
        schemas.RAW_INVOICE_LINES,
    )
    sorted_by = []
    sort = type(raw).sortWithinPartitions
    monkeypatch.setattr(type(raw), "sortWithinPartitions", lambda *a: sorted_by.append(sort(*a)) or sorted_by[-1])
    layout.write_fact(clean_transactions(raw), f"{scratch_dir}/fact")
    plan = sorted_by[0]._jdf.queryExecution().executedPlan().toString()
    # For ids and for duplicates; the other two hold the small per-bucket offsets.
    assert plan.count("- Exchange ") == 4
    assert layout.read_fact(spark, f"{scratch_dir}/fact").where("is_duplicate_row").count() == 50
