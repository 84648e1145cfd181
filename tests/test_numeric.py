"""Exact half-up ratios and plain-decimal parsing."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlint.functions.numeric import half_up_ratio, parse_plain_decimal


def expected_ratio(n: Decimal, d: Decimal, factor: int) -> Decimal | None:
    if d == 0:
        return None
    return (Decimal(factor) * n / d).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6)), min_size=40, max_size=40))
def test_half_up_ratio_matches_decimal_arithmetic(spark, pairs):
    # Numerators carry two decimals (cents), denominators are counts.
    rows = [(Decimal(n) / 100, d) for n, d in pairs] + [
        (Decimal("0.05"), 10), (Decimal("-0.05"), 10), (Decimal("1.005"), 1), (Decimal("2.00"), 0),
        (Decimal("0.00"), 3), (Decimal("1.00"), 3), (Decimal("2.00"), 3), (Decimal("-2.00"), 3),
    ]
    df = spark.createDataFrame(rows, "n decimal(38,2), d long")
    got = df.select("n", "d", half_up_ratio("n", "d", 2, 0, 100).alias("r")).collect()
    for row in got:
        assert row["r"] == expected_ratio(row["n"], Decimal(row["d"]), 100), row


def test_ratio_of_money_operands(spark):
    df = spark.createDataFrame(
        [(Decimal("75.0000"), Decimal("425.0000")), (Decimal("1.0000"), Decimal("3.0000")),
         (Decimal("0.0000"), Decimal("0.0000"))],
        "n decimal(38,4), d decimal(38,4)",
    )
    got = [r["r"] for r in df.select(half_up_ratio("n", "d", 4, 4, 100).alias("r")).collect()]
    assert got == [Decimal("17.65"), Decimal("33.33"), None]


def test_plain_decimal_parsing(spark):
    values = ["2.55", "2.5500", "-1.50", "0", "2,10", "n/a", "", "1.95 GBP", "12.5.0", "0.00001", None, "-", "7."]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r["p"] for r in df.select(parse_plain_decimal("s").alias("p")).collect()]
    assert got == [Decimal("2.5500"), Decimal("2.5500"), Decimal("-1.5000"), Decimal("0.0000"), None, None, None,
                   None, None, None, None, None, Decimal("7.0000")]


def test_two_place_rounding_is_half_up(spark):
    from ledgerlint.functions.numeric import round2

    df = spark.createDataFrame([(Decimal("1.0050"),), (Decimal("-1.0050"),), (Decimal("2.0049"),)], "x decimal(38,4)")
    assert [r[0] for r in df.select(round2(F.col("x"))).collect()] == [Decimal("1.01"), Decimal("-1.01"), Decimal("2.00")]
