"""Exact nearest binary codes by incremental multi-index hashing.

A code is cut into segments of about log2(codes) bits.  Each segment has an
index of its own, whose parts hold the codes that agree in some of the
segment's bits.  A query first reads the codes that share a whole segment with
it.  Only while a nearer code could differ in every segment by more than that,
it goes on to those one bit further away, and so on.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint.llm.vectors import matrix, usable
from ledgerlint.plans.storage import checkpointed

PART = 16_384  # codes of an index that one task holds
PAIRS = 2_000_000  # compared at once


def segment_cuts(width: int, codes: int) -> list[int]:
    """Where the segments of a code begin, and the code's width."""
    segments = max(1, round(width / max(1.0, math.log2(codes + 1))))
    return [width * i // segments for i in range(segments + 1)]


def segment_values(packed: np.ndarray, cuts: list[int]) -> np.ndarray:
    """The number that each segment of packed codes stands for; one column a segment."""
    bits = np.unpackbits(packed, axis=1)[:, : cuts[-1]].astype(np.int64)
    return np.stack([bits[:, a:b] @ (1 << np.arange(b - a)) for a, b in zip(cuts, cuts[1:])], axis=1)


def _packed(codes: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(codes), -1)


def sign_codes(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``asked``, ``width`` and ``code``, which has a bit for each component, set if it is above zero."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths):
                rows = pa.table(batch.take(pa.array(np.flatnonzero(widths == width))))
                codes = [c.tobytes() for c in np.packbits(matrix(rows) > 0, axis=1)]
                yield from rows.drop_columns("embedding").append_column("code", pa.array(codes, pa.binary())).to_batches()

    sized = vectors.select("vec_id", "asked", F.size("embedding").alias("width"), "embedding")
    return sized.mapInArrow(encode, "vec_id bigint, asked boolean, width int, code binary")


def pairs_at(
    queries: np.ndarray, rows: np.ndarray, differing: np.ndarray, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of queries and rows whose numbers of ``bits`` bits differ in just as many bits as the query's ``differing`` says."""
    order = np.argsort(rows, kind="stable")
    held = rows[order]
    for flips in np.unique(differing):
        own = np.flatnonzero(differing == flips)
        if math.comb(bits, int(flips)) > len(rows):  # the rows are fewer than their possible numbers
            step = max(1, PAIRS // len(rows))
            for at in range(0, len(own), step):
                some = own[at : at + step]
                query, row = np.nonzero(np.bitwise_count(queries[some][:, None] ^ rows) == flips)
                yield some[query], row
            continue
        for flipped in combinations(range(bits), int(flips)):
            wanted = queries[own] ^ sum(1 << f for f in flipped)
            first = np.searchsorted(held, wanted, "left")
            count = np.searchsorted(held, wanted, "right") - first
            at = 0
            upto = np.cumsum(count)
            while at < len(own):  # so many queries that their rows fit in memory
                end = max(at + 1, int(np.searchsorted(upto, PAIRS + (upto[at - 1] if at else 0), "right")))
                n = count[at:end]
                within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                yield np.repeat(own[at:end], n), order[np.repeat(first[at:end], n) + within]
                at = end


def _searcher(radius: int, codes: int, prefix: int, top: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each query of a part, its best rows among those whose segment differs from the query's in ``radius`` bits."""

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = [np.empty(0, np.int64)] * 3
        if len(asked) and len(held):
            segment, cuts = held.column("segment")[0].as_py(), segment_cuts(held.column("width")[0].as_py(), codes)
            bits = cuts[segment + 1] - cuts[segment]
            low = min(prefix, bits)
            query, row = _packed(asked.column("code")), _packed(held.column("found"))
            value, own = segment_values(query, cuts)[:, segment], segment_values(row, cuts)[:, segment]
            apart = np.bitwise_count((value ^ own[0]) & ((1 << low) - 1))  # all rows of a part agree in these bits
            far, least = asked.column("far").to_numpy(), held.column("least_id").to_numpy()
            for q, r in pairs_at(value >> low, own >> low, radius - apart.astype(np.int64), bits - low):
                distance = np.bitwise_count(query[q] ^ row[r]).sum(axis=1, dtype=np.int64)
                near = distance <= far[q]
                found = [np.concatenate(c) for c in zip(found, (q[near], r[near], distance[near]))]
                if len(found[0]) > PAIRS:
                    found = _best(*found, least, top)
            found = _best(*found, least, top)
        q, r, distance = found
        return pa.table({
            "width": asked.column("width").take(pa.array(q)), "code": asked.column("code").take(pa.array(q)),
            "found": held.column("found").take(pa.array(r)), "least_id": held.column("least_id").take(pa.array(r)), "distance": distance,
        })

    return search


def _best(query: np.ndarray, row: np.ndarray, distance: np.ndarray, least: np.ndarray, top: int) -> list[np.ndarray]:
    order = np.lexsort((least[row], distance, query))
    query, row, distance = query[order], row[order], distance[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < top
    return [query[kept], row[kept], distance[kept]]


def _parts(codes: int, prefix: int, radius: int, column: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each row once for every part of every segment's index whose bits differ from the row's in ``radius`` bits at most."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths):
                rows, cuts = batch.take(pa.array(np.flatnonzero(widths == width))), segment_cuts(int(width), codes)
                values = segment_values(_packed(rows.column(column)), cuts)
                for segment, value in enumerate(values.T):
                    bits = cuts[segment + 1] - cuts[segment]
                    low = min(prefix, bits)
                    for flips in range(max(0, radius - (bits - low)), min(radius, low) + 1):
                        for flipped in combinations(range(low), flips):
                            part = value & ((1 << low) - 1) ^ sum(1 << f for f in flipped)
                            yield pa.RecordBatch.from_pydict(
                                {c: rows.column(c) for c in rows.schema.names}
                                | {"segment": np.full(len(rows), segment, np.int32), "part": part}
                            )

    return deal


def nearest_codes(codes: DataFrame, asked: DataFrame, top: int, part: int = PART) -> DataFrame:
    """``width``, ``code``, ``found``, ``least_id`` and ``distance`` of the ``top`` nearest codes of each code in ``asked``.

    ``codes`` has distinct ``width`` and ``found`` with ``least_id``, which
    settles ties.  A part with more than twice ``part`` codes is searched
    block by block.
    """
    count = codes.count()
    prefix = max(0, math.ceil(math.log2(max(count, 1) / part)))
    widths = [r.width for r in codes.select("width").distinct().collect()]  # few lengths of vectors
    spans = {w: np.diff(segment_cuts(w, count)) for w in widths}
    key = ["width", "segment", "part"]
    index = checkpointed(
        codes.mapInArrow(_parts(count, prefix, 0, "found"), "width int, found binary, least_id bigint, segment int, part bigint")
    )
    large = index.groupBy(*key).agg(F.ceil(F.count("*") / part).alias("blocks")).where("blocks > 2")

    def dealt(df: DataFrame, column: str, mine: str, theirs: str) -> DataFrame:
        blocks = F.coalesce("blocks", F.lit(1))
        split = df.join(large, key, "left").withColumn(mine, F.pmod(F.xxhash64(column), blocks))
        return split.withColumn(theirs, F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1))).drop("blocks").groupBy(*key, "rows", "queries")

    active = asked.select("width", "code").withColumn("far", F.lit(1 << 30))
    best, place = None, F.row_number().over(Window.partitionBy("width", "code").orderBy("distance", "least_id"))
    for radius in range(max([int(s.max()) for s in spans.values()], default=0) + 1):
        sent = active.mapInArrow(_parts(count, prefix, radius, "code"), "width int, code binary, far int, segment int, part bigint")
        met = dealt(sent, "code", "queries", "rows").cogroup(dealt(index, "found", "rows", "queries")).applyInArrow(
            _searcher(radius, count, prefix, top), "width int, code binary, found binary, least_id bigint, distance bigint"
        )
        met = met.distinct() if best is None else met.union(best.drop("place")).distinct()  # met in several segments
        best = checkpointed(met.withColumn("place", place).where(F.col("place") <= top))
        # A code not met yet differs by more than the radius in every segment.
        sure = F.lit(-1)
        for width, span in spans.items():
            sure = F.when(F.col("width") == width, len(span) * (radius + 1) - 1).otherwise(sure)
        last = best.where(F.col("place") == top).select("width", "code", F.col("distance").cast("int").alias("far"))
        active = checkpointed(
            active.select("width", "code").join(last, ["width", "code"], "left")
            .select("width", "code", F.coalesce("far", F.lit(1 << 30)).alias("far")).where(F.col("far") > sure)
        )
        if active.isEmpty():
            break
    return best


def nearest_sign_codes(vectors: DataFrame, is_query: Column, top: int = 10, part: int = PART) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``distance`` in bits between the vectors' sign codes.

    Ties go to the smaller ``vec_id``.  Vectors that are null, zero or hold
    null, NaN or infinity take no part, and those of other lengths than the
    query's are no candidates.  Repeated rows count once; rows that share a
    ``vec_id`` but not a code are queries of their own.
    """
    rows = checkpointed(sign_codes(usable(vectors).withColumn("asked", F.coalesce(is_query, F.lit(False)))))
    place = F.row_number().over(Window.partitionBy("width", "code").orderBy("vec_id"))
    # Of equal codes, no more than these can be among the best besides the query itself.
    members = checkpointed(rows.select("width", "code", "vec_id").distinct().withColumn("place", place).where(F.col("place") <= top + 1))
    codes = members.where("place = 1").select("width", F.col("code").alias("found"), F.col("vec_id").alias("least_id"))
    asked = rows.where("asked").select("width", "code", F.col("vec_id").alias("query_id")).distinct()
    near = nearest_codes(codes, asked.select("width", "code").distinct(), top + 1, part).select("width", "code", "found", "distance")
    others = members.select("width", F.col("code").alias("found"), "vec_id")
    # Each distinct code's best rows are chosen before they meet its queries.
    first = F.row_number().over(Window.partitionBy("width", "code").orderBy("distance", "vec_id"))
    listed = near.join(others, ["width", "found"]).withColumn("first", first).where(F.col("first") <= top + 1)
    found = asked.join(listed, ["width", "code"]).where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id", "width", "code").orderBy("distance", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "query_id", "rank", "vec_id", F.col("distance").cast("int").alias("distance")
    )
