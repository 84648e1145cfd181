"""Read a folder of spreadsheet workbooks (.xlsx) of raw invoice lines.

Spark has no spreadsheet source, so workbooks are decoded on executors with
the standard library.  A workbook is a zip of XML parts that cannot be split,
so it is one task's work, but its rows are parsed one by one and leave the
task in batches of bounded size; only the table of shared texts is held.  The
column decides what a number cell means, whatever style it is shown in, and a
cell that has no value of its column's type is null.
"""

from __future__ import annotations

import datetime as dt
import io
import math
import re
import zipfile
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Context, Decimal
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
RELATION = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
DAY_ZERO = dt.datetime(1899, 12, 30)
BATCH = 4_096  # rows that leave a task together
ROW_BITS = 21  # a sheet has at most 2^20 rows

LINES = (
    "file_name string, sheet_row bigint, InvoiceNo string, StockCode string, Description string, Quantity bigint, "
    "InvoiceDate string, UnitPrice string, CustomerID double, Country string"
)


def _parsed(part: io.IOBase, tag: str) -> Iterator[ElementTree.Element]:
    """Each element of this name as soon as it has been read; earlier ones are let go."""
    parents: list[ElementTree.Element] = []
    for event, element in ElementTree.iterparse(part, ("start", "end")):
        if event == "start":
            parents.append(element)
            continue
        parents.pop()
        if element.tag == MAIN + tag:
            yield element
            parents[-1].clear()


def _text(element: ElementTree.Element) -> str:
    """Plain or rich text, without the reading aids of East Asian texts."""
    return "".join(t.text or "" for t in (*element.findall(f"{MAIN}t"), *element.findall(f"{MAIN}r/{MAIN}t")))


def _shared_texts(workbook: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in workbook.namelist():
        return []
    with workbook.open("xl/sharedStrings.xml") as part:
        return [_text(item) for item in _parsed(part, "si")]


def _first_tab(workbook: zipfile.ZipFile) -> str:
    """The part that holds the first tab, which need not be the first sheet file."""
    tab = ElementTree.fromstring(workbook.read("xl/workbook.xml")).find(f"{MAIN}sheets/{MAIN}sheet").get(RELATION)
    targets = {r.get("Id"): r.get("Target") for r in ElementTree.fromstring(workbook.read("xl/_rels/workbook.xml.rels"))}
    return targets[tab].lstrip("/") if targets[tab].startswith("/") else f"xl/{targets[tab]}"


def _place(reference: str | None, before: int) -> int:
    """The column of a cell such as ``AB12``, from 0; one without a reference follows the one before."""
    letters = re.match("[A-Z]*", reference or "")[0]
    if not letters:
        return before + 1
    place = 0
    for letter in letters:
        place = place * 26 + ord(letter) - 64
    return place - 1


def _value(cell: ElementTree.Element, texts: list[str]) -> str | float | None:
    """A cell's text, or its number as a float."""
    kind, raw = cell.get("t", "n"), cell.findtext(f"{MAIN}v")
    if kind == "inlineStr":
        return _text(held) if (held := cell.find(f"{MAIN}is")) is not None else None
    if raw is None or kind in ("str", "e"):
        return raw
    if kind == "b":
        return "TRUE" if raw == "1" else "FALSE"
    if kind == "d":
        return raw.replace("T", " ")
    try:
        if kind == "s":
            return texts[int(raw)]
        number = float(raw)
    except (ValueError, IndexError):
        return None
    return number if math.isfinite(number) else None


def sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str | float | None]]]:
    """Number and cells, by column from 0, of each row of the first tab."""
    with zipfile.ZipFile(io.BytesIO(content)) as workbook:
        texts, number = _shared_texts(workbook), 0
        with workbook.open(_first_tab(workbook)) as part:
            for row in _parsed(part, "row"):
                number, place, cells = int(row.get("r", number + 1)), -1, {}
                for cell in row.iterfind(f"{MAIN}c"):
                    place = _place(cell.get("r"), place)
                    cells[place] = _value(cell, texts)
                yield number, cells


# -- what a cell means in its column ----------------------------------------------------------


def as_text(value: str | float | None) -> str | None:
    """Text as it is; a whole number without a decimal point."""
    if isinstance(value, float):
        return str(int(value)) if value.is_integer() else repr(value)
    return value


def as_date_text(value: str | float | None) -> str | None:
    """A number counts days since 1899-12-30; those beyond the year 9999 are no dates."""
    if not isinstance(value, float):
        return value
    try:
        return str(DAY_ZERO + dt.timedelta(seconds=round(value * 86_400)))
    except OverflowError:
        return None


def as_price_text(value: str | float | None) -> str | None:
    """A number as a plain decimal of up to four places: 5.45 is stored as 5.4500000000000002."""
    if not isinstance(value, float):
        return value
    exact = Context(prec=400)
    rounded = Decimal(repr(value)).quantize(Decimal("0.0001"), ROUND_HALF_UP, exact)
    return format(exact.add(rounded.normalize(exact), 0), "f")


def as_number(value: str | float | None) -> float | None:
    try:
        number = float(value)
    except (TypeError, ValueError):
        return None
    return number if math.isfinite(number) else None


def as_count(value: str | float | None) -> int | None:
    number = as_number(value)
    return int(number) if number is not None and abs(number) < 2**63 else None


COLUMNS = {
    "InvoiceNo": as_text, "StockCode": as_text, "Description": as_text, "Quantity": as_count,
    "InvoiceDate": as_date_text, "UnitPrice": as_price_text, "CustomerID": as_number, "Country": as_text,
}
TYPES = [pa.string(), pa.int64(), *map({"Quantity": pa.int64(), "CustomerID": pa.float64()}.get, COLUMNS, [pa.string()] * len(COLUMNS))]


def _lines(file_name: str, content: bytes) -> Iterator[tuple]:
    place = None
    for number, cells in sheet_rows(content):
        if place is None:  # the first row names the columns
            named = {str(name).strip(): i for i, name in cells.items() if name is not None}
            place = [named.get(name) for name in COLUMNS]
            continue
        yield file_name, number, *(mean(cells.get(i)) for mean, i in zip(COLUMNS.values(), place))


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["file_name", "sheet_row", *COLUMNS]

    def together(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), TYPES)], names)

    for batch in batches:
        for file_name, content in zip(batch.column("file_name"), batch.column("content")):
            rows = []
            for line in _lines(file_name.as_py(), content.as_py()):
                rows.append(line)
                if len(rows) == BATCH:
                    yield together(rows)
                    rows = []
            if rows:
                yield together(rows)


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Every line of the workbooks (``file_name``, ``content``), in the columns of ``LINES``.

    Columns are found by the names in the first row, in any order.  A file
    without content has no lines; one that is no workbook ends the job.
    """
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a given number isn't merged for small files
    spread = files.select("file_name", "content").where("content IS NOT NULL").repartition(tasks, "file_name")
    return spread.mapInArrow(_decode, LINES)


def in_file_order(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Adds ``source_seq``, which follows files by name and their rows, and ``loaded_at``, the time a file was saved."""
    ranked = files.select("file_name", F.col("saved_at").alias("loaded_at")).withColumn(
        "file_rank", F.row_number().over(Window.orderBy("file_name")).cast("bigint")  # one narrow row for each file
    )
    place = F.shiftleft("file_rank", ROW_BITS) + F.col("sheet_row")
    return lines.join(ranked, "file_name").withColumn("source_seq", place).drop("file_rank")


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Raw invoice lines from every ``.xlsx`` file under ``folder``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true").load(folder)
    return decode_workbooks(files.select(F.col("path").alias("file_name"), "content"))


def ingest_workbooks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw invoice lines from the workbooks in the table ``invoice_workbooks``."""
    return decode_workbooks(spark.read.parquet(f"{input_dir}/invoice_workbooks.parquet"))
