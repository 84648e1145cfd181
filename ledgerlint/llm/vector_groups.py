"""Near-duplicate groups of vectors by cosine.

Random hyperplanes give each vector a sign code in each of several tables.
Vectors that share a code in any table are compared exactly, and the links
found are joined into groups.  The number of tables follows from the chance
allowed to miss a pair right at the threshold; closer pairs are missed far
less often.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.llm.simhash import connect
from ledgerlint.llm.vectors import is_usable, matrix
from ledgerlint.plans.storage import checkpointed

LEAST = 0.9
MISSED = 0.001  # chance to miss a pair whose cosine is just the threshold
BUCKET = 512  # unrelated vectors that share a code, on average
BLOCK = 4_096  # vectors of a bucket that one task compares
TILE = 1_024


def table_shape(rows: int, least: float = LEAST, missed: float = MISSED) -> tuple[int, int]:
    """Bits of a code and number of tables for so many vectors."""
    bits = min(31, max(1, math.ceil(math.log2(max(rows, 1) / BUCKET + 1))))
    together = (1 - math.acos(least) / math.pi) ** bits  # chance that a pair at the threshold shares a code
    return bits, max(1, math.ceil(math.log(missed) / math.log(1 - together)))


def sign_codes(vectors: np.ndarray, bits: int, tables: int, seed: int = 11) -> np.ndarray:
    """For each vector and table, which side of each of the table's random hyperplanes the vector is on."""
    planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], bits * tables))
    above = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return above @ (1 << np.arange(bits))


def _coder(bits: int, tables: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column("embedding").offsets.to_numpy())
            for length in np.unique(lengths):
                rows = pa.table(batch.take(pa.array(np.flatnonzero(lengths == length))))
                codes = sign_codes(matrix(rows).astype(np.float64), bits, tables).astype(np.int32)
                held = pa.FixedSizeListArray.from_arrays(pa.array(codes.ravel()), tables).cast(pa.list_(pa.int32()))
                yield from pa.table({c: rows.column(c) for c in ("node", "copies", "embedding")} | {"codes": held}).to_batches()

    return code


def linked_rows(
    unit: np.ndarray, codes: np.ndarray, table: int, block: np.ndarray, copies: np.ndarray, least: float
) -> tuple[np.ndarray, np.ndarray]:
    """How many vectors each row of a bucket is linked to, and the first row of its group there.

    A pair that shares a code in an earlier table is counted there.  Rows of
    two blocks are only counted against each other.
    """
    n = len(unit)
    links, group = np.zeros(n, np.int64), np.arange(n)
    for a in range(0, n, TILE):
        for b in range(a, n, TILE):
            i, j = np.nonzero(unit[a : a + TILE] @ unit[b : b + TILE].T >= least)
            i, j = i + a, j + b
            own = i < j
            if block[0] != block[-1]:
                own &= block[i] != block[j]
            i, j = i[own], j[own]
            for earlier in range(table):
                new = codes[i, earlier] != codes[j, earlier]
                i, j = i[new], j[new]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            while True:  # the smaller group's first row spreads along the links
                left, right = group[i], group[j]
                apart = left != right
                if not apart.any():
                    break
                i, j, left, right = i[apart], j[apart], left[apart], right[apart]
                np.minimum.at(group, np.maximum(left, right), np.minimum(left, right))
                while (group != group[group]).any():
                    group = group[group]
    return links, group


def _linker(least: float) -> Callable[[pa.Table], pa.Table]:
    def link(part: pa.Table) -> pa.Table:
        part = part.sort_by([("bucket", "ascending"), ("block", "ascending")])
        bucket, node = part.column("bucket").to_numpy(), part.column("node").to_numpy()
        cuts = np.flatnonzero(np.diff(bucket, prepend=bucket[0] ^ 1, append=bucket[-1] ^ 1))
        found = []
        for a, b in zip(cuts, cuts[1:]):
            if b - a < 2:
                continue
            rows = part.slice(a, b - a)
            x = matrix(rows).astype(np.float64)
            codes = rows.column("codes").combine_chunks().flatten().to_numpy().reshape(b - a, -1)
            links, group = linked_rows(
                x / np.sqrt((x * x).sum(axis=1))[:, None], codes, rows.column("table")[0].as_py(),
                rows.column("block").to_numpy(), rows.column("copies").to_numpy(), least,
            )
            some = np.flatnonzero(links)
            found.append((node[a + some], node[a + group[some]], links[some]))
        a, b, links = (np.concatenate(c) for c in zip(*found)) if found else (np.empty(0, np.int64),) * 3
        return pa.table({"a": a, "b": b, "links": links})

    return link


def find_links(distinct: DataFrame, least: float = LEAST, missed: float = MISSED, block: int = BLOCK) -> DataFrame:
    """``a``, ``b`` and ``links``: node ``a`` has so many links in a task and reaches ``b`` by them.

    ``distinct`` has ``node``, ``copies`` and ``embedding`` of distinct
    vectors.  Each link counts in one row only.  A bucket larger than
    ``block`` is compared block by block, each pair of blocks as a unit.
    """
    bits, tables = table_shape(distinct.count(), least, missed)
    coded = checkpointed(
        distinct.select("node", "copies", "embedding")
        .mapInArrow(_coder(bits, tables), "node bigint, copies bigint, embedding array<float>, codes array<int>")
    )
    keyed = coded.select("*", F.posexplode("codes").alias("table", "code")).withColumn(
        "bucket", F.xxhash64(F.size("embedding"), "table", "code")
    )
    large = keyed.groupBy("bucket").agg(F.count("*").alias("size")).where(F.col("size") > block)
    blocks = F.ceil(F.coalesce("size", F.lit(1)) / block)
    dealt = (
        keyed.join(large, "bucket", "left").withColumn("block", F.pmod(F.xxhash64("node"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
        .withColumn("bucket", F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")))
        .select("node", "copies", "embedding", "codes", "table", "block", "bucket")
    )
    groups = -(-coded.count() * tables // block) or 1
    return dealt.groupBy(F.pmod("bucket", F.lit(groups)).alias("part")).applyInArrow(_linker(least), "a bigint, b bigint, links bigint")


def group_vectors(vectors: DataFrame, least: float = LEAST, missed: float = MISSED) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row (``vec_id``, ``embedding``).

    Vectors with a cosine of ``least`` or more are linked, and links chain;
    ``component_id`` is the smallest ``vec_id`` reached, and the row with that
    id is ``kept``.  Equal vectors are compared once and all linked.  Vectors
    that are null, zero or hold null, NaN or infinity have no links, and
    vectors of different lengths aren't linked.  Rows that repeat a
    ``vec_id`` count as vectors of their own.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<float>"))
    keys = [F.xxhash64(F.lit(seed), "embedding").alias(f"key{seed}") for seed in (1, 2)]
    usable = rows.where(is_usable()).select("*", *keys)
    distinct = checkpointed(
        usable.groupBy("key1", "key2").agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    found = checkpointed(find_links(distinct, least, missed))
    roots = checkpointed(connect(found.select("a", "b").distinct()))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    grouped = (
        distinct.drop("embedding").join(links, "node", "left").join(roots.withColumnRenamed("code", "node"), "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    least_ids = grouped.groupBy("root").agg(F.min("least_id").alias("component_id"))
    members = grouped.join(least_ids, "root").select(
        "key1", "key2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    compared = usable.drop("embedding").join(members, ["key1", "key2"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~is_usable()).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return compared.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
