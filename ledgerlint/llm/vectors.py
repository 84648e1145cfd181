"""Query vectors against all vectors, in blocks, for exact searches.

Queries and rows are dealt to blocks by a hash, and each pair of blocks meets
in one task, so a task's size does not grow with the tables.  Each task
returns its best rows for each query, and the best of those are the result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint.plans.storage import checkpointed

ROWS = 16_384  # rows and queries that one task compares
QUERIES = 32_768


def is_usable() -> Column:
    """Whether ``embedding`` is a vector with a direction: not null or zero, without null, NaN and infinity."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists("embedding", lambda x: x != 0), F.lit(False))


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that ``is_usable`` accepts."""
    return vectors.select(F.col("vec_id").cast("bigint"), "embedding").where(is_usable())


def matrix(part: pa.Table) -> np.ndarray:
    """The embeddings of a part whose vectors have one length."""
    flat = part.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(part), -1)


def distinct_rows(keys: np.ndarray, ids: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One row for each distinct row of ``keys``, in order of their smallest id.

    Returns the places of these rows, and the ``keep`` smallest ids of each
    distinct row with their counts: more can't be among the best ``keep``.
    """
    whole = np.ascontiguousarray(keys).view(np.dtype((np.void, keys.dtype.itemsize * keys.shape[1])))[:, 0]
    _, kind = np.unique(whole, return_inverse=True)
    order = np.lexsort((ids, kind))
    starts = np.flatnonzero(np.diff(kind[order], prepend=-1))
    starts = starts[np.argsort(ids[order[starts]], kind="stable")]
    counts = np.bincount(kind)[kind[order[starts]]]
    counts = np.minimum(counts, keep)
    take = np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    return order[starts], order[take], counts


def search(
    vectors: DataFrame, is_query: Column, nearest: Callable, top: int, score: str, ascending: bool,
    rows: int = ROWS, queries: int = QUERIES,
) -> DataFrame:
    """The ``top`` rows for each query by ``nearest``, best first, ties to the smaller ``vec_id``.

    ``nearest(queries, rows, top)`` gets two Arrow tables with the columns
    ``vec_id``, ``copy`` and ``embedding`` and returns columns ``query_id``,
    ``copy``, ``vec_id`` and ``score``.  Vectors of other lengths than the
    query's are no candidates.  Rows that repeat a ``vec_id`` are candidates
    and queries of their own.
    """
    own = F.xxhash64("vec_id", "embedding")
    rest = checkpointed(usable(vectors).withColumn("length", F.size("embedding")))
    asked = rest.where(is_query)
    row_blocks, query_blocks = -(-rest.count() // rows) or 1, -(-asked.count() // queries) or 1

    def dealt(df: DataFrame, into: int, other: int, mine: str, theirs: str) -> DataFrame:
        return df.withColumn(mine, F.pmod(own, F.lit(into)).cast("int")).withColumn(
            theirs, F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
        ).groupBy("length", "query_block", "row_block")

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        found = nearest(left, right, top) if len(left) and len(right) else ([], [], [])
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, found, (pa.int64(), pa.int64(), pa.float64())))))

    best_each = dealt(asked, query_blocks, row_blocks, "query_block", "row_block").cogroup(
        dealt(rest, row_blocks, query_blocks, "row_block", "query_block")
    ).applyInArrow(best, "query_id bigint, vec_id bigint, score double")
    by = F.col("score").asc() if ascending else F.col("score").desc()
    ranked = best_each.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(by, "vec_id")))
    return ranked.where(F.col("rank") <= top).select("query_id", "rank", "vec_id", F.col("score").alias(score))


def best_rows(
    query: np.ndarray, kind: np.ndarray, score: np.ndarray, query_ids: np.ndarray, ids: np.ndarray,
    starts: np.ndarray, counts: np.ndarray, top: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``top`` rows with the lowest scores of each query from scored distinct rows, without the query's own row."""
    n = counts[kind]
    take = np.repeat(starts[kind] - (np.cumsum(n) - n), n) + np.arange(n.sum())
    query, score, row = np.repeat(query, n), np.repeat(score, n), ids[take]
    other = row != query_ids[query]
    query, score, row = query[other], score[other], row[other]
    order = np.lexsort((row, score, query))
    query, score, row = query[order], score[order], row[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    keep = place < top
    return query_ids[query[keep]], row[keep], score[keep]
