"""Review summaries and display tables built from the reports.

These work on report outputs (a handful of rows each) or on one-pass
aggregates of the fact, so none of them adds a shuffle of fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint import schemas
from ledgerlint.functions.numeric import MONEY2, half_up_ratio, round2
from ledgerlint.operators.issues import to_metric_rows
from ledgerlint.operators.kpis import EXECUTIVE_KPI_COLUMNS


def revenue_summary(fact: DataFrame) -> DataFrame:
    wide = fact.agg(F.sum("completed_sales_amount").alias("c"), F.sum("cancelled_amount").alias("x")).select(
        round2(F.coalesce(F.col("c"), F.lit(0))).alias("completed_sales_amount"),
        round2(F.coalesce(F.col("x"), F.lit(0))).alias("cancelled_amount"),
        round2(F.coalesce(F.col("c"), F.lit(0)) - F.coalesce(F.col("x"), F.lit(0))).alias("net_sales_after_cancellations"),
    )
    return to_metric_rows(wide, ["completed_sales_amount", "cancelled_amount", "net_sales_after_cancellations"], MONEY2)


def missing_customer_summary(fact: DataFrame) -> DataFrame:
    wide = fact.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("customer_id") == schemas.UNKNOWN_CUSTOMER).alias("missing_customer_id_rows"),
    ).withColumn(
        "missing_customer_id_rate_percent",
        F.coalesce(half_up_ratio("missing_customer_id_rows", "total_rows", 0, 0, 100), F.lit(0).cast(MONEY2)),
    )
    return to_metric_rows(wide, ["total_rows", "missing_customer_id_rows", "missing_customer_id_rate_percent"], MONEY2)


def duplicate_review(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy("is_duplicate_row")
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum("completed_sales_amount").cast("decimal(38,4)").alias("completed_sales_amount"))
        .orderBy("is_duplicate_row")
    )


def executive_kpi_long(executive: DataFrame) -> DataFrame:
    """One ``metric, value`` row per executive KPI column, in column order."""
    return to_metric_rows(executive, EXECUTIVE_KPI_COLUMNS, "double")


PEAK_FINDINGS = [
    ("Highest completed sales month", "completed_sales_amount"),
    ("Highest cancellation amount month", "cancelled_amount"),
    ("Highest data issue row month", "data_issue_rows"),
]


def peak_months(monthly: DataFrame) -> DataFrame:
    """The month with the largest value of each measure; earliest month wins ties."""
    long = monthly.select(
        "invoice_year_month",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(finding).alias("finding"), F.col(measure).cast(MONEY2).alias("value"))
                    for finding, measure in PEAK_FINDINGS
                ]
            )
        ),
    )
    best = Window.partitionBy("finding").orderBy(
        F.col("value").desc_nulls_last(), F.col("invoice_year_month").asc_nulls_last()
    )
    order = F.create_map(*[x for i, (f, _) in enumerate(PEAK_FINDINGS) for x in (F.lit(f), F.lit(i))])
    return (
        long.withColumn("_rank", F.row_number().over(best))
        .where("_rank = 1")
        .select("finding", "invoice_year_month", "value")
        .orderBy(order[F.col("finding")])
    )


def customer_sales_share(coverage: DataFrame) -> DataFrame:
    total = F.sum("completed_sales_amount").over(Window.partitionBy())
    return coverage.withColumn(
        "completed_sales_share_percent", half_up_ratio("completed_sales_amount", total, 2, 2, 100)
    )


MONEY_HEADLINES = [
    "total_completed_sales_amount", "total_cancelled_amount", "net_sales_after_cancellations",
    "average_order_value",
]
RATE_HEADLINES = ["cancellation_amount_rate_percent", "missing_customer_id_rate_percent", "duplicate_row_rate_percent"]


def display_value(value: Column, kind: Column) -> Column:
    """``$1,234.50`` for money, ``17.65%`` for rates; the value is already two-place."""
    text = F.format_number(F.abs(value), 2)
    sign = F.when(value < 0, F.lit("-")).otherwise(F.lit(""))
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(kind == "rate", F.concat(sign, text, F.lit("%")))
        .otherwise(F.concat(sign, F.lit("$"), text))
    )


def kpi_headlines(executive: DataFrame, top_countries: DataFrame, top_products: DataFrame) -> DataFrame:
    kpis = executive.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("headline"),
                        F.lit(None).cast("string").alias("label"),
                        F.col(name).cast(MONEY2).alias("value"),
                        F.lit("rate" if name in RATE_HEADLINES else "money").alias("kind"),
                        F.lit(i).alias("_order"),
                    )
                    for i, name in enumerate(MONEY_HEADLINES[:3] + [MONEY_HEADLINES[3]] + RATE_HEADLINES)
                ]
            )
        )
    )
    first_country = top_countries.limit(1).select(
        F.lit("top_country").alias("headline"), F.col("country").alias("label"),
        F.col("total_completed_sales").cast(MONEY2).alias("value"), F.lit("money").alias("kind"), F.lit(7).alias("_order"),
    )
    first_product = top_products.limit(1).select(
        F.lit("top_product").alias("headline"), F.col("stock_code").alias("label"),
        F.col("total_completed_sales").cast(MONEY2).alias("value"), F.lit("money").alias("kind"), F.lit(8).alias("_order"),
    )
    rows = kpis.unionByName(first_country).unionByName(first_product)
    return rows.select(
        "headline", "label", "value", display_value(F.col("value"), F.col("kind")).alias("display"), "_order"
    ).orderBy("_order").drop("_order")


def dashboard_series(
    monthly: DataFrame,
    top_countries: DataFrame,
    top_products: DataFrame,
    issue_summary: DataFrame,
    coverage: DataFrame,
) -> DataFrame:
    """The data behind six charts as ``series, position, label, value``."""
    months = monthly.where(F.col("invoice_year_month").isNotNull())
    by_month = Window.partitionBy("series").orderBy("label")
    month_rows = months.select(
        F.inline(
            F.array(
                F.struct(F.lit("monthly_completed_sales").alias("series"), F.col("invoice_year_month").alias("label"),
                         F.col("completed_sales_amount").cast(MONEY2).alias("value")),
                F.struct(F.lit("monthly_net_sales").alias("series"), F.col("invoice_year_month").alias("label"),
                         F.col("net_sales_after_cancellations").cast(MONEY2).alias("value")),
            )
        )
    ).withColumn("position", F.row_number().over(by_month))
    product_label = F.concat(
        F.col("stock_code"), F.lit(" - "), F.substring(F.coalesce(F.col("product_description"), F.lit("None")), 1, 35)
    )
    ranked = (
        top_countries.select(F.lit("top_countries").alias("series"), F.col("country").alias("label"),
                             F.col("total_completed_sales").cast(MONEY2).alias("value"))
        .unionByName(top_products.select(F.lit("top_products").alias("series"), product_label.alias("label"),
                                         F.col("total_completed_sales").cast(MONEY2).alias("value")))
        .unionByName(issue_summary.select(F.lit("issue_types").alias("series"), F.col("issue_type").alias("label"),
                                          F.col("issue_count").cast(MONEY2).alias("value")))
        .unionByName(coverage.select(F.lit("customer_coverage").alias("series"), F.col("customer_id_status").alias("label"),
                                     F.col("completed_sales_amount").cast(MONEY2).alias("value")))
    )
    by_value = Window.partitionBy("series").orderBy(F.col("value").asc_nulls_first(), F.col("label").asc_nulls_last())
    ranked = ranked.withColumn("position", F.row_number().over(by_value))
    order = F.create_map(*[x for i, s in enumerate(SERIES_ORDER) for x in (F.lit(s), F.lit(i))])
    return (
        month_rows.unionByName(ranked)
        .select("series", F.col("position").cast("int"), "label", "value")
        .orderBy(order[F.col("series")], "position")
    )


SERIES_ORDER = ["monthly_completed_sales", "monthly_net_sales", "top_countries", "top_products", "issue_types",
                "customer_coverage"]
