"""Nearest vectors by cosine: int8 product tiles with error bounds, then exact scores for what is left."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from ledgerlint.llm.vectors import best_rows, distinct_rows, matrix, search

TILE = 256  # queries in a tile


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 values of unit vectors, their scales, and the lengths of what rounding leaves."""
    scale = np.abs(unit).max(axis=1) / 127
    values = np.rint(unit / scale[:, None]).astype(np.int8)
    return values, scale, np.linalg.norm(unit - values * scale[:, None], axis=1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of int8 rows; sums of 1,024 products are whole numbers that float32 holds exactly."""
    return sum(
        (a[:, k : k + 1024].astype(np.float32) @ b[:, k : k + 1024].astype(np.float32).T).astype(np.float64)
        for k in range(0, a.shape[1], 1024)
    )


def nearest_by_cosine(queries: pa.Table, rows: pa.Table, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, row id and cosine of the ``top`` rows of each query."""
    raw, ids, query_ids = matrix(rows), rows.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
    place, members, counts = distinct_rows(raw, ids, top + 1)
    x, y = matrix(queries).astype(np.float64), raw[place].astype(np.float64)
    x_norm, y_norm = np.sqrt((x * x).sum(axis=1)), np.sqrt((y * y).sum(axis=1))
    qx, sx, ex = quantised(x / x_norm[:, None])
    qy, sy, ey = quantised(y / y_norm[:, None])
    k, out = min(top + 1, len(y)), []
    for at in range(0, len(x), TILE):
        tile = slice(at, at + TILE)
        near = _products(qx[tile], qy) * sx[tile, None] * sy
        error = ex[tile, None] * (1 + ey) + ey + 1e-9
        # The top + 1 best distinct vectors hold the best rows besides the query's own.
        sure = np.partition(near - error, len(y) - k, axis=1)[:, len(y) - k]
        query, kind = np.nonzero(near + error >= sure[:, None])
        exact = np.empty(len(query))
        for p in range(0, len(query), 100_000):
            q, r = query[p : p + 100_000] + at, kind[p : p + 100_000]
            exact[p : p + 100_000] = (x[q] * y[r]).sum(axis=1) / (x_norm[q] * y_norm[r])
        cuts = np.searchsorted(query, np.arange(len(near) + 1))
        for i in range(len(near)):
            a, b = cuts[i], cuts[i + 1]
            # Distinct vectors stand in order of their smallest id, which settles ties.
            best = heapq.nsmallest(k, zip((-exact[a:b]).tolist(), kind[a:b].tolist()))
            out += [(at + i, kind_, score) for score, kind_ in best]
    query, kind, score = (np.array(c) for c in zip(*out))
    q, row, minus = best_rows(query, kind, score, query_ids, ids[members], np.cumsum(counts) - counts, counts, top)
    return q, row, -minus


def nearest_vectors(vectors: DataFrame, is_query: Column, top: int = 5) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine in double precision.

    Vectors that are null, zero or hold null, NaN or infinity take no part.
    Queries with fewer candidates than ``top`` return them all.
    """
    return search(vectors, is_query, nearest_by_cosine, top, "score", ascending=False)
