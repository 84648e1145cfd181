"""Row comparison helpers for tests."""

from __future__ import annotations

import decimal
import math


def canon(value):
    """A comparable form of a cell: decimals and floats as rounded floats, NaN as None."""
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    return value


def canon_rows(rows) -> list[tuple]:
    out = [tuple(canon(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def duckdb_over(input_dir: str):
    import duckdb

    con = duckdb.connect()
    for table in ["invoice_lines", "support_tickets", "ticket_actions", "metric_snapshots", "metric_history"]:
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM '{input_dir}/{table}.parquet'")
    return con
