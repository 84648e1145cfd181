"""Near-duplicate groups by SimHash fingerprints within a few bits of each other.

Distinct fingerprints meet in buckets of those that agree in two of
``radius`` + 2 segments, which any pair within ``radius`` bits does.  Inside
a task they are stored as bit planes, so that one 64-bit operation updates
the distances to 64 fingerprints at once.  Links are joined into groups by
alternating star operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.llm.texts import chunks, rows_of, with_columns
from ledgerlint.plans.storage import checkpointed

SHINGLE = 3
RADIUS = 2
BLOCK = 8_192  # fingerprints compared in one task
ALL = np.uint64(2**64 - 1)


def text_fingerprint_counts(text: str, shingle: int, seed: int = 42) -> tuple[np.ndarray, int]:
    """How many of the text's shingle hashes have each bit set, and how many hashes there are."""
    words = text.encode().lower().split()  # of bytes: lower-cases A-Z only, splits at ASCII white space only
    if not words:
        return np.zeros(64, np.int64), 0
    joined, k = b" ".join(words), min(shingle, len(words))
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(sizes) - 1
    first, last = (ends - sizes + 1)[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(first), 200_000):
        hashes = np.array(
            [digest(joined[a:b], seed) for a, b in zip(first[at : at + 200_000], last[at : at + 200_000])], "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return counts, len(first)


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``code``: a bit is set if it is in over half of the shingles' hashes.

    Shingles are runs of words, repeats included; a text with fewer words is
    one shingle.  A text without words, or null, has the code 0.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in (c for b in batches for c in chunks(b)):
            counted = [text_fingerprint_counts(t, shingle) for t in texts]
            majority = np.array([2 * bits > n for bits, n in counted], np.uint8)
            codes = np.packbits(majority, axis=1, bitorder="little").view("<i8")[:, 0]
            yield with_columns(rows, ["doc_id", "text_hash"], code=pa.array(codes))

    hashed = docs.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("text_hash"))
    return hashed.mapInArrow(code, "doc_id bigint, text_hash bigint, code bigint")


def close_rows(codes: np.ndarray, first: np.ndarray, last: np.ndarray, radius: int) -> tuple[np.ndarray, ...]:
    """For rows i and each word of 64 rows in ``first[i]`` to ``last[i]``: which of them are within ``radius`` bits.

    Returns the row, the word and the mask of close rows, where there are any but the row itself.
    """
    n = len(codes)
    bits = np.unpackbits(np.append(codes, np.zeros(-n % 64, np.uint64)).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(bits, axis=0, bitorder="little").T.copy().view(np.uint64)  # plane b holds bit b of all rows
    words = (last - 1) // 64 - first // 64 + 1
    row = np.repeat(np.arange(n), words)
    word = np.arange(len(row)) - np.repeat(np.cumsum(words) - words, words) + np.repeat(first // 64, words)
    counters = max(1, radius.bit_length())
    found = []
    for at in range(0, len(row), 500_000):
        r, w = row[at : at + 500_000], word[at : at + 500_000]
        count = [np.zeros(len(r), np.uint64) for _ in range(counters)]
        beyond = np.zeros(len(r), np.uint64)
        for b in range(64):
            # Adds this plane's differences to 64 counters at once; a counter that runs over is beyond the radius.
            carry = planes[b][w] ^ (ALL * ((codes[r] >> np.uint64(b)) & np.uint64(1)))
            for k in range(counters):
                count[k], carry = count[k] ^ carry, count[k] & carry
            beyond |= carry
            if b % 8 == 7:
                above, equal = np.zeros(len(r), np.uint64), np.full(len(r), ALL)
                for k in reversed(range(counters)):
                    if radius >> k & 1:
                        equal &= count[k]
                    else:
                        above |= equal & count[k]
                        equal &= ~count[k]
                beyond |= above
                live = beyond != ALL  # the other words have no row within the radius
                r, w, beyond, count = r[live], w[live], beyond[live], [c[live] for c in count]
        close = ~beyond
        own = r // 64 == w
        close[own] &= ~(np.uint64(1) << (r[own] % 64).astype(np.uint64))
        tail = w == n // 64
        close[tail] &= np.uint64((1 << n % 64) - 1)
        found.append((r[close != 0], w[close != 0], close[close != 0]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (row, word, row.astype(np.uint64))


def group_rows(rows: np.ndarray, words: np.ndarray, masks: np.ndarray, n: int) -> np.ndarray:
    """The first row of each row's group, from the links that ``close_rows`` found."""
    starts = np.searchsorted(rows, np.arange(n + 1))
    group = np.arange(n)
    seen = np.zeros(-(-n // 64), np.uint64)
    for i in np.unique(rows).tolist():
        if int(seen[i // 64]) >> (i % 64) & 1:
            continue
        seen[i // 64] |= np.uint64(1 << i % 64)
        todo = [i]
        while todo:
            j = todo.pop()
            a, b = starts[j], starts[j + 1]
            new = masks[a:b] & ~seen[words[a:b]]
            for k in np.flatnonzero(new):
                w, mask = int(words[a + k]), int(new[k])
                seen[w] |= new[k]
                while mask:
                    row = 64 * w + (mask & -mask).bit_length() - 1
                    group[row] = i
                    todo.append(row)
                    mask &= mask - 1
    return group


def _linker(radius: int) -> Callable[[pa.Table], pa.Table]:
    def link(part: pa.Table) -> pa.Table:
        part = part.sort_by([("bucket", "ascending"), ("code", "ascending")])
        codes = part.column("code").to_numpy().view(np.uint64)
        bucket = part.column("bucket").to_numpy()
        first, last = np.searchsorted(bucket, bucket, "left"), np.searchsorted(bucket, bucket, "right")
        found = close_rows(codes, first, last, radius)
        # Fingerprints of neighbouring buckets that share a word are compared too: any link found is a true one.
        group = group_rows(*found, len(codes))
        linked = np.flatnonzero(group != np.arange(len(codes)))
        a, b = codes[linked].view(np.int64), codes[group[linked]].view(np.int64)
        return pa.table({"a": np.maximum(a, b), "b": np.minimum(a, b)})

    return link


def link_codes(codes: DataFrame, radius: int = RADIUS, block: int = BLOCK) -> DataFrame:
    """Links (``a`` > ``b``) that join all distinct ``code`` within ``radius`` bits, and no others.

    A bucket larger than ``block`` is compared block by block, each pair of blocks in a task of its own.
    """
    parts = radius + 2
    cuts = [64 * i // parts for i in range(parts + 1)]

    def segment(i: int):
        return F.shiftrightunsigned("code", cuts[i]).bitwiseAND(F.lit((1 << cuts[i + 1] - cuts[i]) - 1))

    keys = F.array(*[F.xxhash64(F.lit(i), segment(i), F.lit(j), segment(j)) for i, j in combinations(range(parts), 2)])
    keyed = checkpointed(codes.select("code", F.explode(keys).alias("bucket")))
    sizes = keyed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / block)
    own = F.pmod(F.xxhash64("code"), blocks)
    dealt = (
        keyed.join(sizes, "bucket").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
        .select("code", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"))
    )
    dealt = checkpointed(dealt)
    groups = max(1, dealt.count() // block)
    return (
        dealt.groupBy(F.pmod("bucket", F.lit(groups)).alias("part"))
        .applyInArrow(_linker(radius), "a bigint, b bigint").distinct()
    )


def connect(links: DataFrame) -> DataFrame:
    """``code`` and ``root``, the smallest code that links reach, for every code in ``links`` (``a``, ``b``)."""
    edges = checkpointed(links.select("a", "b").where("a <> b"))
    seen = None
    while True:
        # Large star: neighbours above a node are tied to the smallest neighbour.
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Small star: a node and its neighbours below it are tied to the smallest of them.
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(down, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = checkpointed(small.union(down.select("a", "m")).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("code"), F.col("b").alias("root"))
        seen = state


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """Each document's ``fingerprint`` (16 hex digits) and ``component_id``, the smallest ``doc_id`` of its group.

    Takes ``doc_id`` and ``text``.  Fingerprints within ``radius`` bits are
    linked, and links chain.  Texts without words share the fingerprint zero
    and so one group.  ``text_hash`` tells rows without an id apart.
    """
    coded = checkpointed(fingerprints(docs, shingle))
    codes = coded.groupBy("code").agg(F.min("doc_id").alias("least_id"))
    roots = checkpointed(connect(link_codes(codes.select("code"), radius)))
    member = codes.join(roots, "code", "left").withColumn("root", F.coalesce("root", "code"))
    least = member.groupBy("root").agg(F.min("least_id").alias("component_id"))
    groups = member.join(least, "root").select("code", "root", "component_id")
    return coded.join(groups, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id", "root", "text_hash"
    )


def keep_one_of_each_group(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """The rows of ``docs`` with the smallest ``doc_id`` of each near-duplicate group, one for each group."""
    first = near_duplicates(docs, shingle, radius).groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("kept")
    )
    kept = first.select("kept.doc_id", "kept.text_hash")
    return rows_of(docs, kept).dropDuplicates(["doc_id", "text"])
