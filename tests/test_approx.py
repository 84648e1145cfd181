"""Approximate distinct counts stay within their error bounds of the exact counts."""

from __future__ import annotations

from ledgerlint.plans import jobs


def test_global_estimates_within_two_percent(spark, sf001):
    approx = jobs.approx_distinct_kpis(spark, sf001).first().asDict()
    exact = jobs.executive_kpi_summary(spark, sf001).first().asDict()
    summary = {r.metric: r.value for r in jobs.build_cleaning_summary(spark, sf001).collect()}
    exact["unique_invoice_count"] = summary["unique_invoice_count"]
    for name, estimate in approx.items():
        truth = exact[name]
        assert abs(estimate - truth) <= 0.02 * truth, (name, estimate, truth)


def test_monthly_estimates_within_three_percent(spark, sf001):
    from pyspark.sql import functions as F

    from ledgerlint.operators.kpis import completed_invoices, known_customer_count

    fact = jobs.clean_invoice_lines(spark, sf001)
    exact = {
        r.invoice_year_month: r
        for r in fact.groupBy("invoice_year_month").agg(
            completed_invoices().alias("completed_invoice_count"),
            known_customer_count().alias("known_customer_count"),
            F.count_distinct("stock_code").alias("product_count"),
        ).collect()
    }
    for row in jobs.approx_monthly_distinct_counts(spark, sf001).collect():
        truth = exact[row.invoice_year_month]
        for name in ["completed_invoice_count", "known_customer_count", "product_count"]:
            assert abs(row[name] - truth[name]) <= 0.03 * truth[name], (row, name)


def test_a_blank_value_counts_as_one(spark):
    from ledgerlint.operators.kpis import _sketch_count

    df = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "v string")
    assert df.agg(_sketch_count("v", 12).alias("n")).first().n == 3
