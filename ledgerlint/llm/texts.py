"""Whole texts as arrays, for operators that work on characters or words in bulk."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK = 2_000_000  # characters handled at once; a longer text is handled alone


def rows_of(docs: DataFrame, chosen: DataFrame, how: str = "left_semi") -> DataFrame:
    """Joins whole rows of ``docs`` to ``chosen`` by ``doc_id``, null or not, and ``text_hash``."""
    picked = chosen.withColumnsRenamed({"doc_id": "chosen id", "text_hash": "chosen hash"})
    same = F.col("doc_id").eqNullSafe(F.col("chosen id")) & (F.xxhash64("text") == F.col("chosen hash"))
    return docs.join(picked, same, how)


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def chunks(batch: pa.RecordBatch, column: str = "text", limit: int = CHUNK) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Runs of rows whose texts hold about ``limit`` characters at most, with null texts as empty."""
    texts = [t or "" for t in batch.column(column).to_pylist()]
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > limit:
            yield batch.slice(start, i - start), texts[start:i]
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield batch.slice(start), texts[start:]


def with_columns(batch: pa.RecordBatch | pa.Table, keep: list[str], **new) -> pa.RecordBatch:
    """The kept columns of a batch and new ones, in that order."""
    return pa.RecordBatch.from_pydict({c: batch.column(c) for c in keep} | new)


def code_points(texts: list[str], gap: str) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, each after ``gap``; and the position of each text's first character."""
    joined = gap + gap.join(texts)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(lengths + len(gap)) - lengths
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32), starts


def lower_letter(code: int) -> int:
    """The lower case of a letter's code point, and 0 for any other."""
    char = chr(code)
    low = char.lower()
    return (ord(low) if len(low) == 1 else code) if char.isalpha() else 0


@functools.cache
def letter_table() -> np.ndarray:
    """For each code point of the basic plane: its lower case if it is a letter, else 0."""
    return np.fromiter(map(lower_letter, range(0x10000)), np.uint32, 0x10000)


def lower_letters(codes: np.ndarray) -> np.ndarray:
    """Letters in lower case, and 0 for all else."""
    low = letter_table()[np.minimum(codes, 0xFFFF)]
    if len(codes) and codes.max() > 0xFFFF:
        past = codes > 0xFFFF  # the basic plane; a text has few different ones
        found, place = np.unique(codes[past], return_inverse=True)
        low[past] = np.array([lower_letter(int(c)) for c in found], np.uint32)[place]
    return low


LONG_RUN = 1024  # elements; runs beyond this are hashed one by one
FACTORS = np.random.default_rng(7).integers(0, 2**64, LONG_RUN, np.uint64) | np.uint64(1)


def hash_runs(values: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First place, place after the last, and 64-bit hash of each run of values between gaps; the last is a gap."""
    edges = np.flatnonzero(np.diff(gap, prepend=True))
    first, last = edges[::2], edges[1::2]
    if not len(first):
        return first, last, np.empty(0, np.uint64)
    begins = np.zeros(len(values), np.int64)
    begins[first] = first
    place = np.arange(len(values)) - np.maximum.accumulate(begins)
    terms = (values.astype(np.uint64) + np.uint64(1)) * FACTORS[np.minimum(place, LONG_RUN - 1)]
    terms[gap] = 0
    hashes = np.add.reduceat(terms, first)
    for i in np.flatnonzero(last - first >= LONG_RUN):
        hashes[i] = xxhash.xxh3_64_intdigest(values[first[i] : last[i]].tobytes())
    return first, last, hashes
