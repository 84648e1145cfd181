"""Near-duplicate groups of vectors equal a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlint.llm import vector_groups
from ledgerlint.llm.simhash import connect

SCHEMA = "vec_id bigint, embedding array<float>, node string, bucket int"


def by_brute_force(rows, least=0.9):
    """(vec_id, n_links, component_id, kept) from all pairs."""
    x = [np.array(v, float) if v and all(c is not None and np.isfinite(c) for c in v) and any(v) else None for _, v in rows]
    links = [[] for _ in rows]
    for i, a in enumerate(x):
        for j, b in enumerate(x):
            if i != j and a is not None and b is not None and len(a) == len(b):
                if a @ b / np.sqrt((a @ a) * (b @ b)) >= least:
                    links[i].append(j)
    found = []
    for i, (vec_id, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - seen
            seen |= new
            todo += new
        component = min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)
        found.append((vec_id, len(links[i]), component, vec_id == component))
    return sorted(found, key=str)


def grouped(spark, rows, **how):
    df = spark.createDataFrame([(i, v, "extra", 7) for i, v in rows], SCHEMA)
    return sorted(map(tuple, vector_groups.group_vectors(df, **how).collect()), key=str)


def made_up_vectors(seed, clusters, size, spread):
    random = np.random.default_rng(seed)
    centres = random.normal(size=(clusters, 16))
    x = np.repeat(centres, size, axis=0) + random.normal(scale=spread, size=(clusters * size, 16))
    return [(int(i), [float(np.float32(c)) for c in v]) for i, v in zip(random.permutation(len(x)) * 3, x)]


def test_groups_equal_all_pairs(spark):
    rows = made_up_vectors(1, 30, 6, 0.25)  # some pairs in a cluster are linked, others only by a chain
    rows += [(1_000 + i, v) for i, (_, v) in enumerate(rows[:5])]  # equal vectors
    rows += [(1_000, rows[9][1]), (2_001, None), (2_002, []), (2_003, [0.0] * 16), (2_004, [1.0, None] * 8)]
    rows += [(2_005, [float("nan")] * 16), (2_006, [float("inf")] + [1.0] * 15), (None, rows[0][1][::-1]), (2_007, rows[0][1][:8])]
    assert grouped(spark, rows, missed=1e-9) == by_brute_force(rows)


def test_a_large_bucket_is_compared_block_by_block(spark, monkeypatch):
    rows = made_up_vectors(2, 2, 60, 0.2)
    df = spark.createDataFrame([(i, 1, v) for i, v in rows], "node bigint, copies bigint, embedding array<float>")
    found = vector_groups.find_links(df, missed=1e-9, block=16).collect()
    links = {i: 0 for i, _ in rows}
    for row in found:
        links[row.a] += row.links
    truth = by_brute_force(rows)
    assert sorted(links.items()) == sorted((i, n) for i, n, _, _ in truth)
    roots = {r.code: r.root for r in connect(spark.createDataFrame(found).select("a", "b")).collect()}
    assert all(roots.get(i, i) == component for i, _, component, _ in truth)


def test_no_vectors(spark):
    assert grouped(spark, []) == []
    assert grouped(spark, [(4, None)]) == [(4, 0, 4, True)]


@pytest.mark.parametrize("rows", [100, 10**5, 10**9])
def test_tables_find_a_pair_at_the_threshold(rows):
    bits, tables = vector_groups.table_shape(rows, 0.9, 0.01)
    random = np.random.default_rng(0)
    a = random.normal(size=(400, 32))
    a /= np.linalg.norm(a, axis=1)[:, None]
    other = random.normal(size=a.shape)
    other -= (other * a).sum(axis=1)[:, None] * a
    b = 0.9 * a + np.sqrt(1 - 0.81) * other / np.linalg.norm(other, axis=1)[:, None]
    same = vector_groups.sign_codes(a, bits, tables) == vector_groups.sign_codes(b, bits, tables)
    assert same.any(axis=1).mean() > 0.96
