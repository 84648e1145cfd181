"""What a corrected export changes, line by line."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from ledgerlint import schemas
from ledgerlint.operators.cleaning import clean_transactions
from ledgerlint.operators.dimensions import product_dimension
from ledgerlint.plans.corrections import apply_corrected_export
from tests.helpers import canon_rows


def export(spark, folder, lines):
    landed = dt.datetime(2023, 3, 1)
    rows = [(i, no, "A", "Mug", n, "2023-01-05 10:00:00", price, 1.0, "France", landed) for i, no, n, price in lines]
    raw = spark.createDataFrame(rows, schemas.RAW_INVOICE_LINES)
    raw.write.parquet(f"{folder}/invoice_lines.parquet")
    return raw


def test_a_correction_replaces_the_tables_and_lists_changes(spark, scratch_dir):
    old, new = f"{scratch_dir}/old", f"{scratch_dir}/new"
    export(spark, old, [(1, "100", 2, "3.00"), (2, "100", None, "3.00"), (3, "101", 5, "1.00"), (4, "102", 0, "1.00"), (5, "103", 1, "n/a")])
    raw = export(spark, new, [(1, "100", 2, "3.00"), (2, "100", None, "3.00"), (4, "C102", -3, "1.00"), (5, "103", 1, "2.00"), (6, "104", 7, "1.00")])
    expected = {
        (3, "removed", "Completed", None, D(5), None),
        (4, "changed", "Data Issue", "Cancelled/Return", D(0), D(-3)),
        (5, "changed", "Data Issue", "Completed", D(0), D(2)),
        (6, "added", None, "Completed", None, D(7)),
    }
    for _ in range(2):
        assert {tuple(r) for r in apply_corrected_export(spark, old, new).collect()} == expected
        fact = clean_transactions(raw)
        assert canon_rows(spark.table("transactions").select(fact.columns).collect()) == canon_rows(fact.collect())
        assert canon_rows(spark.table("products").collect()) == canon_rows(product_dimension(fact).collect())
    # An export that did not change anything has an empty list.
    assert apply_corrected_export(spark, new, new).collect() == []
