"""Spreadsheet decoding on small workbooks made up for the tests."""

from __future__ import annotations

import io
import tracemalloc
import zipfile

import pytest

from ledgerlint.sources import workbooks

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINKS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


NAMES = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]


def workbook(rows: str, texts: str = "") -> bytes:
    """The first tab is the second sheet file; style 1 shows a number as a date."""
    sheet = f"<worksheet {MAIN}><sheetData>%s</sheetData></worksheet>"
    parts = {
        "xl/workbook.xml": f'<workbook {MAIN} {LINKS}><sheets><sheet name="Lines" sheetId="2" r:id="b"/>'
                           '<sheet name="Notes" sheetId="1" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships><Relationship Id="a" Target="worksheets/sheet1.xml"/>'
                                      '<Relationship Id="b" Target="worksheets/sheet2.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet {MAIN}><cellXfs><xf/><xf numFmtId="14"/></cellXfs></styleSheet>',
        "xl/sharedStrings.xml": f"<sst {MAIN}>{texts}</sst>",
        "xl/worksheets/sheet1.xml": sheet % '<row r="1"><c r="A1" t="inlineStr"><is><t>notes</t></is></c></row>',
        "xl/worksheets/sheet2.xml": sheet % rows,
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in parts.items():
            zf.writestr(name, text)
    return out.getvalue()


def header(names=NAMES) -> str:
    cells = "".join(f'<c r="{chr(65 + i)}1" t="inlineStr"><is><t>{n}</t></is></c>' for i, n in enumerate(names))
    return f'<row r="1">{cells}</row>'


def decoded(spark, *contents):
    files = spark.createDataFrame([(f"{i}.xlsx", bytearray(c)) for i, c in enumerate(contents)], "file_name string, content binary")
    return [tuple(r) for r in workbooks.decode_workbooks(files).orderBy("file_name", "sheet_row").collect()]


def test_cells_by_column_and_place(spark):
    names = ["Country", "InvoiceNo", "StockCode", "InvoiceDate", "UnitPrice", "Quantity", "Description", "CustomerID"]
    rows = (
        '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="B2"><v>489434</v></c><c r="C2" s="1"><v>85048</v></c><c r="D2" s="1"><v>45000.5</v></c>'
        '<c r="E2"><v>5.4500000000000002</v></c><c r="F2"><v>-12</v></c><c r="G2" t="s"><v>1</v></c><c r="H2"><v>10007</v></c></row>'
        '<row r="5"><c t="inlineStr"><is><t> Spain </t></is></c><c r="D5" t="str"><v>31/12/2022</v></c><c><v>3</v></c></row>'
    )
    texts = '<si><t>France</t><rPh><t>reading aid</t></rPh></si><si><r><t>WHITE </t></r><r><t>MUG</t></r></si>'
    assert decoded(spark, workbook(header(names) + rows, texts)) == [
        ("0.xlsx", 2, "489434", "85048", "WHITE MUG", -12, "2023-03-15 12:00:00", "5.45", 10007.0, "France"),
        ("0.xlsx", 5, None, None, None, None, "31/12/2022", "3", None, " Spain "),
    ]


@pytest.mark.parametrize(
    "column, cell, value",
    [
        ("InvoiceDate", "<v>20231115</v>", None),  # a day typed as a number is no count of days
        ("InvoiceDate", "<v>-800000</v>", None),
        ("InvoiceDate", "<v>1e300</v>", None),
        ("InvoiceDate", "<v>2958465.9999999</v>", None),  # rounds up to the year 10000
        ("InvoiceDate", "<v>0.00001157</v>", "1899-12-30 00:00:01"),
        ("UnitPrice", "<v>0.00005</v>", "0.0001"),
        ("UnitPrice", "<v>-0.00001</v>", "0"),
        ("UnitPrice", "<v>1200</v>", "1200"),
        ("UnitPrice", "<v>1e40</v>", "1" + "0" * 40),
        ("UnitPrice", "<v>many</v>", None),
        ("Quantity", "<v>1e30</v>", None),
        ("Quantity", "<v>NaN</v>", None),
        ("CustomerID", "<v>INF</v>", None),
        ("StockCode", "<v>22.5</v>", "22.5"),
        ("Description", "<v></v>", None),
        ("Description", "", None),
    ],
)
def test_no_cell_ends_the_job(column, cell, value):
    content = workbook(header([column]) + f'<row r="2"><c r="A2" s="1">{cell}</c></row>')
    (line,) = workbooks._lines("a.xlsx", content)
    assert line[2 + NAMES.index(column)] == value


@pytest.mark.parametrize(
    "column, kind, text, value",
    [("Quantity", "inlineStr", "n/a", None), ("Quantity", "inlineStr", "7", 7), ("Country", "e", "#N/A", "#N/A"),
     ("Country", "s", "99", None), ("Country", "b", "1", "TRUE"), ("InvoiceDate", "d", "2023-01-05T10:00:00", "2023-01-05 10:00:00")],
)
def test_text_cells(column, kind, text, value):
    held = f"<is><t>{text}</t></is>" if kind == "inlineStr" else f"<v>{text}</v>"
    (line,) = workbooks._lines("a.xlsx", workbook(header([column]) + f'<row r="2"><c r="A2" t="{kind}">{held}</c></row>'))
    assert line[2 + NAMES.index(column)] == value


def test_memory_does_not_grow_with_the_sheet():
    def peak(rows: int) -> int:
        content = workbook(header() + "".join(f'<row r="{i}"><c r="A{i}"><v>{i}</v></c></row>' for i in range(2, rows + 2)))
        tracemalloc.start()
        try:
            assert sum(1 for _ in workbooks.sheet_rows(content)) == rows + 1
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert peak(40_000) < 1.3 * peak(4_000) + 100_000


def test_small_workbooks_are_decoded_by_many_tasks(spark):
    content = workbook(header() + '<row r="2"><c r="A2"><v>1</v></c></row>')
    assert len(decoded(spark, *[content] * 40)) == 40
    files = spark.createDataFrame([("a", bytearray(content)), ("b", None)], "file_name string, content binary").coalesce(1)
    lines = workbooks.decode_workbooks(files)
    assert lines.count() == 1
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" in plan and "RepartitionByExpression" in plan.split("MapInArrow")[1]
