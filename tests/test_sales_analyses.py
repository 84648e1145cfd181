"""Forecasts, recommendations, alerts and ticket actions on small rows worked out by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal as D

from ledgerlint import schemas
from ledgerlint.operators import profiling, sales, ticket_actions
from ledgerlint.plans import jobs

FIRST = dt.datetime(2023, 1, 2, 9)


def fact(spark, rows):
    """Completed lines of (day, stock code, quantity, price), with a customer and a country where given."""
    names = "stock_code string, quantity long, invoice_date timestamp_ntz, unit_price decimal(18,4), customer_id string, country string"
    lines = [
        (code, quantity, FIRST + dt.timedelta(days=day), D(price), *(rest or ("UNKNOWN", "France")))
        for day, code, quantity, price, *rest in rows
    ]
    return spark.createDataFrame(lines, names).selectExpr(
        "*", "'Completed' AS transaction_status", "date_format(invoice_date, 'yyyy-MM') AS invoice_year_month",
        "CAST(quantity * unit_price AS decimal(38,4)) AS completed_sales_amount",
    )


def test_forecast_beats_repeating_the_last_period(spark, sf001):
    found = jobs.forecast_product_demand(spark, sf001).collect()
    assert all(r.forecast_units >= 0 and r.test_forecast_units >= 0 for r in found)
    missed = sum(abs(r.test_forecast_units - r.test_actual_units) for r in found)
    assert missed < sum(abs(r.test_previous_units - r.test_actual_units) for r in found)


def test_alerts_need_eight_weeks_with_sales(spark):
    weeks = [(7 * w, "A", 10, 1, "1", "France") for w in range(8)] + [(7 * w, "A", 10, 1, "1", "Malta") for w in range(1, 8)]
    lines = [*weeks, (56, "A", 41, 1, "1", "France"), (56, "A", 900, 1, "1", "Malta")]
    day = (FIRST + dt.timedelta(days=56)).date()
    assert [tuple(r) for r in sales.daily_sales_alerts(fact(spark, lines)).collect()] == [("France", day, D(41), D(10), "high")]
    # Right on the bound, there is none; a day without sales is low while the table goes on.
    on_bound = [*weeks, (56, "A", 40, 1, "1", "France")]
    assert sales.daily_sales_alerts(fact(spark, on_bound)).collect() == []
    silent = [*weeks, (57, "A", 1, 1, "1", "Malta")]
    assert [tuple(r) for r in sales.daily_sales_alerts(fact(spark, silent)).collect()] == [("France", day, D(0), D(10), "low")]


def test_changes_split_into_volume_and_price(spark):
    lines = [(0, "A", 3, "1.00"), (0, "GONE", 2, "5.00"), (70, "A", 4, "1.50"), (70, "NEW", 1, "7.00")]  # nothing in February
    found = {r.stock_code: tuple(r) for r in sales.explain_sales_changes(fact(spark, lines)).collect()}
    assert found == {
        "A": ("2023-03", "A", 4, 3, D(6), D(3), D(1), D(2)),
        "GONE": ("2023-03", "GONE", 0, 2, D(0), D(10), D(-10), D(0)),
        "NEW": ("2023-03", "NEW", 1, 0, D(7), D(0), D(7), D(0)),
    }


def test_formats_of_odd_values(spark):
    values = ["C10001", "c9", "ÀÉ é٣", "", None, None, "Malta ", "Crete "]
    found = profiling.profile_value_formats(spark.createDataFrame([(v,) for v in values], "Country string"), ["Country"])
    assert {tuple(r[1:]) for r in found.collect()} == {
        ("A9", 1, 6, 6, "C10001"), ("a9", 1, 2, 2, "c9"), ("A a9", 1, 5, 5, "ÀÉ é٣"), ("", 1, 0, 0, ""),
        (None, 2, None, None, None), ("Aa ", 2, 6, 6, "Crete "),
    }


def test_suggested_actions_match_brute_force(spark):
    """Made-up tickets of few and many common words, some without any word."""
    pick = random.Random(5)
    words = [f"w{i}" for i in range(40)]
    start = dt.date(2024, 1, 1)
    tickets = []
    for i in range(160):
        text = " ".join(pick.choices(words, weights=[60 / (k + 1) for k in range(40)], k=pick.choice([0, 1, 3, 8, 12])))
        tickets.append((f"T{i:03d}", start + dt.timedelta(days=pick.randrange(5)), text.upper() if i % 2 else text, "?! " + text[:6]))
    tickets.append(("LONE", start, "nobody else says this", ""))
    acted = {t[0]: f"do {t[0]}" for t in tickets[::3] if t[0] != "LONE"}
    actions = [(i, a, None) for i, a in acted.items()] + [("T001", None, None), ("ABSENT", "none", None)]

    def said(t):
        return set(re.findall(r"[a-z0-9]+", f"{t[2]} {t[3]}".lower()))

    expected = {}
    for t in (t for t in tickets if t[0] not in acted):
        near = [
            (-len(said(t) & said(s)) / len(said(t) | said(s)), -s[1].toordinal(), s[0])
            for s in tickets if s[0] in acted and said(t) & said(s)
        ]
        far, _, source = min(near, default=(None, None, None))
        expected[t[0]] = (source, None if source is None else -far, acted.get(source))
    found = ticket_actions.suggest_ticket_actions(
        spark.createDataFrame(tickets, "ticket_id string, created_date date, issue_summary string, reported_symptom string"),
        spark.createDataFrame(actions, schemas.TICKET_ACTIONS),
    ).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected and len(found) == len(expected)
    assert expected["LONE"] == (None, None, None)
