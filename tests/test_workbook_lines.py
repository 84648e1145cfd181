"""Lines cleaned from whole workbooks keep their file and row."""

from __future__ import annotations

from ledgerlint.plans import jobs


def test_every_line_of_every_workbook(spark, sf001):
    fact = jobs.clean_workbook_invoices(spark, sf001)
    rows = fact.select("raw_row_id", "file_name", "sheet_row").orderBy("file_name", "sheet_row").collect()
    assert [r.raw_row_id for r in rows] == list(range(1, len(rows) + 1))
    assert min(r.sheet_row for r in rows) == 2
    # Nearly all dates and prices are number cells, which must parse.
    bad = fact.where("invoice_date is null or unit_price is null").count()
    assert 0 < len(rows) and bad < len(rows) * 0.05
