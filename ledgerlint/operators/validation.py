"""Validation rules and reconciliation of published figures.

A rule is a name, a severity and an aggregate counting offending rows; all
rules on one table run as a single aggregate.  Reconciliations recompute
figures from the written fact and compare them, within a cent, with the
figures a report published.
"""

from __future__ import annotations

from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint import schemas
from ledgerlint.functions.flags import normalize_boolean
from ledgerlint.operators.issues import SUMMARY_METRICS, summary_aggregates, to_metric_rows
from ledgerlint.operators.kpis import EXECUTIVE_KPI_COLUMNS, executive_kpi_summary

CRITICAL, MAJOR = "critical", "major"
PASS, FAIL, SKIP = "PASS", "FAIL", "SKIP"
TOLERANCE = "0.01"

RULE_COLUMNS = ["validation_name", "severity", "status", "offenders"]
RECONCILE_COLUMNS = ["validation_name", "metric", "severity", "status", "expected", "actual", "difference"]
RESULT_COLUMNS = [f.name for f in schemas.VALIDATION_RESULTS.fields]

REQUIRED_DATASETS = [
    "transactions", "products", "customers", "data_quality_issues", "cleaning_summary", "executive_kpi_summary",
]


MISSING = "missing"


def dataset_checks(faults: dict[str, str | None]) -> list[tuple]:
    """Rows for the required-dataset checks (all critical), from each dataset's fault, if any."""
    rows = []
    for name in REQUIRED_DATASETS:
        fault = faults.get(name, MISSING)
        actual = "readable" if fault is None else fault if fault == MISSING else "unreadable"
        note = "Dataset must be readable before the other checks run."
        if actual == "unreadable":
            note += f" {fault}"
        rows.append((f"Required dataset exists: {name}", FAIL if fault else PASS, CRITICAL, "readable", actual, note))
    return rows


def read_fault(df: DataFrame) -> str | None:
    """Why the files of ``df`` can't be read whole; null if they can."""
    try:
        df.write.format("noop").mode("overwrite").save()  # decodes every column and keeps nothing
    except (PySparkException, Py4JJavaError) as error:
        return str(error).strip().splitlines()[0][:500] or type(error).__name__
    return None


def _off(cond: Column) -> Column:
    """Rows where ``cond`` is true; a null condition is not an offence."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _beyond(a: Column, b: Column) -> Column:
    return F.abs(a.cast("decimal(38,4)") - b.cast("decimal(38,4)")) > F.lit(TOLERANCE).cast("decimal(38,4)")


def _fact_rules(fact: DataFrame) -> list[tuple[str, str, list[str], Callable[[], Column], str]]:
    status = F.col("transaction_status")
    completed = status.eqNullSafe(F.lit(schemas.COMPLETED))
    cancelled = status.eqNullSafe(F.lit(schemas.CANCELLED))
    revenue = F.col("line_revenue")
    return [
        ("Transaction status values are controlled", CRITICAL, ["transaction_status"],
         lambda: _off(status.isNotNull() & ~status.isin(*schemas.STATUSES)),
         "Non-null statuses must be Completed, Cancelled/Return or Data Issue."),
        ("raw_row_id is complete and unique", CRITICAL, ["raw_row_id"],
         lambda: F.count_if(F.col("raw_row_id").isNull())
         + (F.count("raw_row_id") - F.count_distinct("raw_row_id")),
         "Null ids plus surplus copies of an id."),
        ("line_revenue equals quantity multiplied by unit_price", CRITICAL, ["line_revenue", "quantity", "unit_price"],
         lambda: _off(_beyond(revenue, F.col("quantity").cast("decimal(20,0)") * F.col("unit_price"))),
         "Lines whose revenue differs from quantity times price by more than 0.01."),
        ("completed_sales_amount follows transaction status logic", CRITICAL,
         ["completed_sales_amount", "line_revenue", "transaction_status"],
         lambda: _off(completed & _beyond(F.col("completed_sales_amount"), revenue))
         + _off(~completed & _beyond(F.col("completed_sales_amount"), F.lit(0))),
         "Completed lines carry their revenue; other lines carry 0."),
        ("cancelled_amount follows transaction status logic", CRITICAL,
         ["cancelled_amount", "line_revenue", "transaction_status"],
         lambda: _off(cancelled & _beyond(F.col("cancelled_amount"), F.abs(revenue)))
         + _off(~cancelled & _beyond(F.col("cancelled_amount"), F.lit(0))),
         "Cancelled/Return lines carry their absolute revenue; other lines carry 0."),
        ("Reporting amount fields are non-negative", CRITICAL, ["completed_sales_amount", "cancelled_amount"],
         lambda: _off(F.col("completed_sales_amount") < 0) + _off(F.col("cancelled_amount") < 0),
         "Negative completed amounts plus negative cancelled amounts."),
        ("is_missing_customer_id flag matches customer_id", CRITICAL, ["is_missing_customer_id", "customer_id"],
         lambda: _off(normalize_boolean(fact, "is_missing_customer_id")
                      != F.col("customer_id").eqNullSafe(F.lit(schemas.UNKNOWN_CUSTOMER))),
         "The flag must be true exactly when customer_id is UNKNOWN."),
        ("is_missing_description flag matches description", MAJOR, ["is_missing_description", "description"],
         lambda: _off(normalize_boolean(fact, "is_missing_description")
                      != F.col("description").eqNullSafe(F.lit(schemas.UNKNOWN_DESCRIPTION))),
         "The flag must be true exactly when description is UNKNOWN_DESCRIPTION."),
    ]


SCHEMA_RULE = "Transaction table contains expected columns"


def check_fact_rules(fact: DataFrame) -> DataFrame:
    """Nine rules on the fact with their offending-row counts, in one aggregate."""
    spark = fact.sparkSession
    missing = [c for c in schemas.TRANSACTION_COLUMNS if c not in fact.columns]
    rules = _fact_rules(fact)
    runnable = [(i, r) for i, r in enumerate(rules) if not set(r[2]) - set(fact.columns)]
    counts = {}
    if runnable:
        row = fact.agg(*[r[3]().alias(f"r{i}") for i, r in runnable]).first()
        counts = {i: row[f"r{i}"] for i, _ in runnable}
    rows = [(SCHEMA_RULE, CRITICAL, PASS if not missing else FAIL, len(missing))]
    for i, (name, severity, _, _, _) in enumerate(rules):
        if i in counts:
            n = int(counts[i])
            rows.append((name, severity, PASS if n == 0 else FAIL, n))
        else:
            rows.append((name, severity, SKIP, None))
    return spark.createDataFrame(rows, "validation_name string, severity string, status string, offenders bigint")


def _key_surplus(df: DataFrame, key: str) -> Column:
    return F.count(F.lit(1)) - F.count_distinct(F.struct(F.col(key)))


def check_dimension_keys(products: DataFrame, customers: DataFrame) -> DataFrame:
    """Products unique on stock_code and customers unique on customer_id (nulls count once)."""
    spark = products.sparkSession
    p = products.agg(_key_surplus(products, "stock_code").alias("n")).first()["n"]
    c = customers.agg(_key_surplus(customers, "customer_id").alias("n")).first()["n"]
    rows = [
        ("Product table has unique stock_code values", MAJOR, PASS if p == 0 else FAIL, int(p)),
        ("Customer table has unique customer_id values", MAJOR, PASS if c == 0 else FAIL, int(c)),
    ]
    return spark.createDataFrame(rows, "validation_name string, severity string, status string, offenders bigint")


def compare_metrics(actual: DataFrame, expected: DataFrame, prefix: str) -> DataFrame:
    """Join recomputed ``metric, value`` rows with published ones and judge each.

    PASS when both are null or they differ by at most 0.01; a metric the
    published table lacks has a null expected value and fails.
    """
    published = expected.groupBy("metric").agg(F.first("value", ignorenulls=True).alias("expected"))
    joined = actual.select("metric", F.col("value").alias("actual"), F.monotonically_increasing_id().alias("_o")).join(
        F.broadcast(published), "metric", "left"
    )
    diff = F.col("actual").cast("decimal(38,4)") - F.col("expected").cast("decimal(38,4)")
    ok = (F.col("actual").isNull() & F.col("expected").isNull()) | (
        F.abs(diff) <= F.lit(TOLERANCE).cast("decimal(38,4)")
    )
    return joined.select(
        F.concat(F.lit(prefix), F.col("metric")).alias("validation_name"),
        "metric",
        F.lit(MAJOR).alias("severity"),
        F.when(F.coalesce(ok, F.lit(False)), F.lit(PASS)).otherwise(F.lit(FAIL)).alias("status"),
        F.col("expected").cast("double").alias("expected"),
        F.col("actual").cast("double").alias("actual"),
        (F.col("actual") - F.col("expected")).cast("double").alias("difference"),
        "_o",
    ).orderBy("_o").drop("_o")


RECONCILED_SUMMARY_METRICS = [
    m for m in SUMMARY_METRICS if m not in ("total_columns_cleaned", "missing_description_rows")
]


def reconcile_cleaning_summary(summary: DataFrame, fact: DataFrame, issues: DataFrame) -> DataFrame:
    aggs = summary_aggregates(fact)
    wide = fact.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        *[col.alias(name) for name, col in aggs.items()],
        issues.agg(F.count(F.lit(1))).scalar().alias("data_quality_issue_records"),
    )
    actual = to_metric_rows(wide, RECONCILED_SUMMARY_METRICS)
    return compare_metrics(actual, summary, "Cleaning summary matches actual data: ")


def reconcile_executive_kpis(published: DataFrame, fact: DataFrame) -> DataFrame:
    actual = to_metric_rows(executive_kpi_summary(fact), EXECUTIVE_KPI_COLUMNS)
    expected = to_metric_rows(published.select(*[c for c in EXECUTIVE_KPI_COLUMNS if c in published.columns]),
                              [c for c in EXECUTIVE_KPI_COLUMNS if c in published.columns])
    return compare_metrics(actual, expected, "Executive KPI matches actual data: ")


def _rule_results(rules: DataFrame, note: str) -> DataFrame:
    return rules.select(
        "validation_name", "status", "severity", F.lit("0").alias("expected"),
        F.coalesce(F.col("offenders").cast("string"), F.lit("not checked")).alias("actual"),
        F.when(F.col("status") == SKIP, F.lit("A required column is missing.")).otherwise(F.lit(note)).alias("notes"),
    )


def _reconcile_results(rows: DataFrame) -> DataFrame:
    return rows.select(
        "validation_name", "status", "severity",
        F.coalesce(F.col("expected").cast("string"), F.lit("missing")).alias("expected"),
        F.coalesce(F.col("actual").cast("string"), F.lit("missing")).alias("actual"),
        F.concat(F.lit("difference "), F.coalesce(F.col("difference").cast("string"), F.lit("n/a")),
                 F.lit("; tolerance " + TOLERANCE)).alias("notes"),
    )


def validation_results(
    spark: SparkSession,
    faults: dict[str, str | None],
    load: Callable[[str], DataFrame],
    scope: str = "full",
) -> DataFrame:
    """All checks as ``validation_name, status, severity, expected, actual, notes``.

    ``faults`` has what is wrong with each of the six datasets, null if it can
    be read; if any has a fault only the dataset rows are returned.  ``load`` reads a dataset by name.  With
    ``scope="sample"`` the two whole-data reconciliations are skipped.
    """
    head = spark.createDataFrame(dataset_checks(faults), schemas.VALIDATION_RESULTS).coalesce(1)
    if any(faults.get(n, MISSING) for n in REQUIRED_DATASETS):
        return head
    fact = load("transactions")
    parts = [
        head,
        _rule_results(check_fact_rules(fact), "Offending rows must be 0."),
        _rule_results(check_dimension_keys(load("products"), load("customers")), "Surplus key copies must be 0."),
    ]
    if scope == "full":
        parts.append(_reconcile_results(
            reconcile_cleaning_summary(load("cleaning_summary"), fact, load("data_quality_issues"))))
        parts.append(_reconcile_results(reconcile_executive_kpis(load("executive_kpi_summary"), fact)))
    else:
        skipped = [
            ("Cleaning summary consistency check", SKIP, MAJOR, "full transactions", "sample",
             "Reconciliation needs the whole fact; skipped on a sample."),
            ("Executive KPI consistency check", SKIP, MAJOR, "full transactions", "sample",
             "Reconciliation needs the whole fact; skipped on a sample."),
        ]
        parts.append(spark.createDataFrame(skipped, schemas.VALIDATION_RESULTS))
    out = parts[0].withColumn("_part", F.lit(0)).withColumn("_pos", F.monotonically_increasing_id())
    for i, part in enumerate(parts[1:], start=1):
        out = out.unionByName(part.withColumn("_part", F.lit(i)).withColumn("_pos", F.monotonically_increasing_id()))
    # Keep checks in suite order: datasets, fact rules, keys, reconciliations.
    return out.orderBy("_part", "_pos").drop("_part", "_pos")


def validation_summary(results: DataFrame) -> DataFrame:
    return (
        results.groupBy("status", "severity")
        .agg(F.count(F.lit(1)).alias("validation_count"))
        .orderBy("status", "severity")
    )


class ValidationFailed(RuntimeError):
    """Raised after saving results when any validation row is FAIL."""


def gate(results: DataFrame) -> None:
    """Fail the run when any result is FAIL."""
    failed = [r["validation_name"] for r in results.where(F.col("status") == FAIL).select("validation_name").collect()]
    if failed:
        raise ValidationFailed("validation failed: " + "; ".join(failed))


def reconcile_published_metrics(snapshots: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compare each captured figure with the recomputed value of its report and metric.

    ``lookup`` holds ``report_name, metric, actual`` for every metric the
    three reports publish (a few dozen rows), so it is broadcast.
    """
    joined = snapshots.join(F.broadcast(lookup.withColumn("_known", F.lit(True))), ["report_name", "metric"], "left")
    diff = F.col("actual").cast("decimal(38,4)") - F.col("value").cast("decimal(38,4)")
    status = (
        F.when(F.col("_known").isNull(), F.lit("UNKNOWN"))
        .when(F.col("actual").isNull() & F.col("value").isNull(), F.lit(PASS))
        .when(F.coalesce(F.abs(diff) <= F.lit(TOLERANCE).cast("decimal(38,4)"), F.lit(False)), F.lit(PASS))
        .otherwise(F.lit(FAIL))
    )
    return joined.select(
        "snapshot_id", "report_name", "metric", "captured_at",
        F.col("value").alias("expected"),
        F.col("actual").cast("double").alias("actual"),
        (F.col("actual") - F.col("value")).cast("double").alias("difference"),
        status.alias("status"),
    )
