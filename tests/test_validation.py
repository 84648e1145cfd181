"""Validation rules pass on clean outputs and fail on each corruption."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlint import schemas
from ledgerlint.operators import validation
from ledgerlint.plans import jobs
from ledgerlint.plans.workspace import Workspace


@pytest.fixture(scope="module")
def ws(spark, sf0001):
    return Workspace(spark, sf0001)


def rule_status(rules):
    return {r.validation_name: (r.status, r.offenders) for r in rules.collect()}


def test_suite_passes_on_clean_outputs(spark, sf0001):
    results = jobs.validation_suite(spark, sf0001)
    rows = results.collect()
    assert len(rows) == 50 and len({r.validation_name for r in rows}) == 50
    counts = {(r.status, r.severity): c for r, c in
              [(r, r.validation_count) for r in jobs.validation_summary(spark, sf0001).collect()]}
    assert counts == {("PASS", "critical"): 14, ("PASS", "major"): 36}


def test_sample_scope_skips_reconciliations(spark, sf0001):
    rows = jobs.validate_sample_scope(spark, sf0001).collect()
    assert len(rows) == 19
    assert sorted(r.status for r in rows).count("SKIP") == 2
    assert all(r.status in ("PASS", "SKIP") for r in rows)


def test_unknown_status_fails(ws):
    bad = ws.transactions().withColumn(
        "transaction_status", F.when(F.col("raw_row_id") == 1, F.lit("Pending")).otherwise(F.col("transaction_status"))
    )
    assert rule_status(validation.check_fact_rules(bad))["Transaction status values are controlled"] == ("FAIL", 1)


def test_repeated_or_null_row_id_fails(ws):
    fact = ws.transactions()
    repeated = fact.unionByName(fact.where("raw_row_id = 5"))
    nulled = fact.withColumn("raw_row_id", F.when(F.col("raw_row_id") == 5, None).otherwise(F.col("raw_row_id")))
    assert rule_status(validation.check_fact_rules(repeated))["raw_row_id is complete and unique"] == ("FAIL", 1)
    assert rule_status(validation.check_fact_rules(nulled))["raw_row_id is complete and unique"] == ("FAIL", 1)


@pytest.mark.parametrize("delta, status", [("0.01", "PASS"), ("0.02", "FAIL")])
def test_revenue_tolerance(ws, delta, status):
    fact = ws.transactions()
    target = fact.where("line_revenue is not null").agg(F.min("raw_row_id")).first()[0]
    bad = fact.withColumn(
        "line_revenue",
        F.when(F.col("raw_row_id") == target, F.col("line_revenue") + F.lit(Decimal(delta))).otherwise(F.col("line_revenue")),
    )
    name = "line_revenue equals quantity multiplied by unit_price"
    assert rule_status(validation.check_fact_rules(bad))[name][0] == status


def test_amount_rules(ws):
    fact = ws.transactions()
    cancelled = fact.where("transaction_status = 'Cancelled/Return'").agg(F.min("raw_row_id")).first()[0]
    completed = fact.where("transaction_status = 'Completed'").agg(F.min("raw_row_id")).first()[0]
    bad = fact.withColumn(
        "completed_sales_amount",
        F.when(F.col("raw_row_id") == cancelled, F.lit(Decimal("5"))).otherwise(F.col("completed_sales_amount")),
    ).withColumn(
        "cancelled_amount",
        F.when(F.col("raw_row_id") == completed, F.lit(Decimal("-5"))).otherwise(F.col("cancelled_amount")),
    )
    s = rule_status(validation.check_fact_rules(bad))
    assert s["completed_sales_amount follows transaction status logic"] == ("FAIL", 1)
    assert s["cancelled_amount follows transaction status logic"] == ("FAIL", 1)
    assert s["Reporting amount fields are non-negative"] == ("FAIL", 1)


def test_flag_and_schema_rules(ws):
    fact = ws.transactions()
    flipped = fact.withColumn(
        "is_missing_description",
        F.when(F.col("raw_row_id") == 1, ~F.col("is_missing_description")).otherwise(F.col("is_missing_description")),
    )
    assert rule_status(validation.check_fact_rules(flipped))["is_missing_description flag matches description"][0] == "FAIL"
    dropped = validation.check_fact_rules(fact.drop("line_revenue"))
    s = rule_status(dropped)
    assert s["Transaction table contains expected columns"] == ("FAIL", 1)
    assert s["line_revenue equals quantity multiplied by unit_price"][0] == "SKIP"
    assert s["completed_sales_amount follows transaction status logic"][0] == "SKIP"


def test_dimension_keys(ws):
    products = ws.products()
    s = rule_status(validation.check_dimension_keys(products.unionByName(products.limit(1)), ws.customers()))
    assert s["Product table has unique stock_code values"] == ("FAIL", 1)
    assert s["Customer table has unique customer_id values"] == ("PASS", 0)


def test_published_summary_mismatch_fails(spark, ws):
    summary = ws.cleaning_summary()
    bumped = summary.withColumn(
        "value", F.when(F.col("metric") == "duplicate_rows", F.col("value") + 1).otherwise(F.col("value"))
    )
    rows = validation.reconcile_cleaning_summary(bumped, ws.transactions(), ws.issue_log()).collect()
    failed = [r.metric for r in rows if r.status == "FAIL"]
    assert len(rows) == 15 and failed == ["duplicate_rows"]


def test_published_snapshots_are_judged(spark, sf001):
    rows = jobs.reconcile_published_metrics(spark, sf001).collect()
    assert len(rows) == 186
    assert {r.status for r in rows} <= {"PASS", "FAIL", "UNKNOWN"}
    assert any(r.status == "UNKNOWN" for r in rows)


def test_a_new_run_sees_what_changed(spark, sf0001, scratch_dir):
    ws = Workspace(spark, sf0001, scratch_dir)
    with pytest.raises(validation.ValidationFailed):
        jobs.run_validation(ws)  # nothing has been written yet
    jobs.build_outputs(ws)
    assert jobs.run_validation(ws).where("status = 'FAIL'").isEmpty()
    twice = ws.products().limit(1)
    twice.write.mode("append").parquet(ws.committed_path("products"))
    with pytest.raises(validation.ValidationFailed, match="Product"):
        jobs.run_validation(ws)



def test_a_damaged_file_fails_its_dataset_and_stops_the_suite(spark, sf0001, scratch_dir):
    ws = Workspace(spark, sf0001, scratch_dir)
    jobs.build_outputs(ws)
    damaged = ws.committed_path("products")
    with open(f"{damaged.removeprefix('file:')}/part-damaged.parquet", "wb") as file:
        file.write(b"PAR1 no table")
    with pytest.raises(validation.ValidationFailed, match="products"):
        jobs.run_validation(ws)
    saved = ws.read_existing("validation_results", schemas.VALIDATION_RESULTS).collect()
    assert {r.validation_name.split(": ")[1]: r.status for r in saved} == {
        name: "FAIL" if name == "products" else "PASS" for name in validation.REQUIRED_DATASETS
    }
