"""Nearest codes equal a comparison with all codes, and few of them are read."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlint.llm.hamming_search import nearest_sign_codes, pairs_at


def clustered(rows: int, width: int, seed: int) -> np.ndarray:
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(rows // 20, width))
    x = np.repeat(centres, 20, axis=0) + draw.normal(scale=0.2, size=(rows // 20 * 20, width))
    x[: rows // 3] = x[0]  # a common code
    x[rows // 3 : rows // 2, : width // 2] = x[0, : width // 2]  # and a common half
    return x


@pytest.mark.parametrize("part", [16_384, 40])
def test_nearest_codes_in_many_parts(spark, part):
    """With small parts, queries visit several parts of an index, and common ones are split."""
    x = clustered(600, 20, 3)
    rows = [(i * 3, v.tolist(), 0, "x") for i, v in enumerate(x)] + [(1, x[5, :8].tolist(), 0, "x"), (2_000, None, 0, "x")]
    rows.append(rows[0])  # a repeated row changes nothing
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, width int, code string")
    found = {}
    for r in nearest_sign_codes(table, F.col("vec_id") % 60 == 0, part=part).collect():
        found.setdefault(r.query_id, []).append((r.distance, r.vec_id, r["rank"]))
    assert set(found) == set(range(0, 1_800, 60))
    for q, best in found.items():
        distance = ((x > 0) != (x[q // 3] > 0)).sum(axis=1)
        wanted = sorted((int(d), 3 * i) for i, d in enumerate(distance) if 3 * i != q)[:10]
        assert sorted(best, key=lambda b: b[2]) == [(*w, k) for k, w in enumerate(wanted, 1)]


def test_few_rows_are_read():
    """Of clustered codes, a query meets those that share its segment, not all."""
    draw = np.random.default_rng(1)
    rows = draw.integers(0, 1 << 14, 10_000)
    queries = rows[:500]
    for flips in (0, 1, 2):
        pairs = list(pairs_at(queries, rows, np.full(500, flips), 14))
        met = np.concatenate([q << 32 | r for q, r in pairs])
        wanted = np.bitwise_count(queries[:, None] ^ rows) == flips
        assert len(np.unique(met)) == len(met) == wanted.sum() < 0.01 * wanted.size
