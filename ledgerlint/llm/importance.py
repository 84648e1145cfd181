"""Importance resampling: draws documents that resemble a target collection.

Runs of one to three words are hashed to buckets, and each bucket has a gain:
the log-ratio of its share in the target to its share in the corpus.  A
document's weight is the sum of its runs' gains, read from one array.  Seeded
Gumbel noise turns the highest scores into a draw without replacement.  A
quantile sketch brackets the lowest score drawn, exact counts outside the
bracket confirm or widen it, and only the bracket is sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlint.operators.row_ids import assign_dense_ids
from ledgerlint.plans.storage import checkpointed

BUCKETS = 10_000
RUN = 3  # words in the longest run
WINDOW = 1 << 20  # bytes of a text handled at once
#: Letters A-Z become small; digits, small letters and all bytes past ASCII are kept; the rest separates words.
WORD_BYTES = bytes(
    b | 0x20 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)


class RunHasher:
    """CRC-32 of runs of words from those of the words: the checksum of joined bytes follows from the parts' and a length."""

    def __init__(self) -> None:
        self.places = np.full(1 << 10, -1, np.int64)  # where a length's tables are
        self.tables = np.empty((0, 4, 256), np.uint32)

    def _add(self, length: int) -> None:
        """What each byte of a checksum becomes when ``length`` more bytes follow; this is linear in its bits."""
        zeros = bytes(length)
        none = zlib.crc32(zeros)
        bits = [zlib.crc32(zeros, 1 << b) ^ none for b in range(32)]
        table = np.zeros((4, 256), np.uint32)
        for b, moved in enumerate(bits):
            table[b // 8, np.arange(256) >> b % 8 & 1 == 1] ^= np.uint32(moved)
        if length >= len(self.places):
            self.places = np.append(self.places, np.full(length + 1, -1))
        self.places[length] = len(self.tables)
        self.tables = np.append(self.tables, table[None], axis=0)

    def followed(self, crc: np.ndarray, next_crc: np.ndarray, next_length: np.ndarray) -> np.ndarray:
        """The checksums of two byte strings joined."""
        for length in np.unique(next_length):
            if length >= len(self.places) or self.places[length] < 0:
                self._add(int(length))
        at = self.places[next_length]
        moved = next_crc.copy()
        for byte in range(4):
            moved ^= self.tables[at, byte, crc >> np.uint32(8 * byte) & np.uint32(255)]
        return moved

    def runs(self, words: list[bytes], text: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For runs of one word, two words and so on: the first one's last word, each run's checksum, and whether it is in one text."""
        run = crc = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
        length = np.fromiter(map(len, words), np.int64, len(words))
        spaced = self.followed(np.full(len(words), zlib.crc32(b" "), np.uint32), crc, length)
        yield 0, run, np.ones(len(words), bool)
        for n in range(1, min(RUN, len(words))):
            run = self.followed(run[:-1], spaced[n:], length[n:] + 1)
            yield n, run, text[n:] == text[:-n]


def word_windows(texts: pa.Array, window: int = WINDOW) -> Iterator[tuple[list[bytes], np.ndarray, int]]:
    """Words, the text of each, and how many words at the start were in the window before too.

    Short texts share a window; a long one is cut at spaces, and windows
    overlap by the words that a run can reach back to.
    """
    words, counts, first, held = [], [], 0, 0
    for i, value in enumerate(texts):
        data = (value.as_py() or b"").translate(WORD_BYTES)
        if held + len(data) > window and words:
            yield words, np.repeat(np.arange(first, i), counts), 0
        if held + len(data) > window:
            words, counts, first, held = [], [], i, 0
        if len(data) <= window:
            words += (own := data.split())
            counts.append(len(own))
            held += len(data)
            continue
        carried, at = [], 0
        while at < len(data):
            end = data.find(b" ", at + window)
            end = len(data) if end < 0 else end
            own = carried + data[at:end].split()
            if len(own) > len(carried):
                yield own, np.full(len(own), i), len(carried)
            carried, at = own[-(RUN - 1):], end
        first = i + 1
    if words:
        yield words, np.repeat(np.arange(first, len(texts)), counts), 0


def _window_runs(hasher: RunHasher, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The texts and buckets of runs, and the texts of words, window by window."""
    for words, text, carried in word_windows(texts):
        owners, buckets = [], []
        for last, run, whole in hasher.runs(words, text):
            whole[: max(0, carried - last)] = False  # counted in the window before
            owners.append(text[last:][whole])
            buckets.append(run[whole] % np.uint32(BUCKETS))
        yield np.concatenate(owners), np.concatenate(buckets), text[carried:]


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many runs of a partition each bucket holds."""
    hasher, counts = RunHasher(), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, buckets, _ in _window_runs(hasher, batch.column(0)):
            counts += np.bincount(buckets, minlength=BUCKETS)
    yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS, dtype=np.int32), "runs": counts})


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of words in all whole texts (``text``) each bucket holds; null texts have none."""
    counted = texts.select(F.col("text").cast("binary")).mapInArrow(_count_runs, "bucket int, runs bigint")
    counts = np.zeros(BUCKETS, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("runs").alias("runs")).collect():  # one row a bucket
        counts[row.bucket] = row.runs
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times each bucket's log-ratio of smoothed shares in the target and the corpus, rounded down."""
    more = (target + 1.0) * (corpus.sum() + float(BUCKETS))
    return np.floor(1000 * np.log(more / ((corpus + 1.0) * (target.sum() + float(BUCKETS)))))


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the sum of the gains of a text's runs."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RunHasher()
        for batch in batches:
            n = len(batch)
            words, features, weight = np.zeros(n), np.zeros(n), np.zeros(n)
            for owner, buckets, text in _window_runs(hasher, batch.column("text")):
                words += np.bincount(text, minlength=n)
                features += np.bincount(owner, minlength=n)
                weight += np.bincount(owner, gains[buckets], n)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")} | {
                name: pa.array(x.astype(np.int64)) for name, x in (("n_words", words), ("n_features", features), ("weight", weight))
            })

    read = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    return read.mapInArrow(add_up, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def gumbel_noise(seed: int) -> Column:
    """A thousand times a Gumbel variate that the seed and ``doc_id`` decide, rounded down."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("bigint")
    return F.floor(-1000 * F.ln(-F.ln((drawn + 0.5) / 4294967296.0)))


def find_cutoff(rows: DataFrame, count: int, draw: int, slack: float = 0.001) -> tuple[int, int]:
    """``descending`` and ``id_order`` of the row that comes at place ``draw`` of ``count``, from 1.

    The sketch's quantiles around that place bracket the row.  If the exact
    number of rows before the bracket shows that it misses the place, the
    bracket widens.
    """
    while True:
        around = [min(1.0, max(0.0, draw / count + d)) for d in (-slack, slack)]
        low, high = rows.agg(F.percentile_approx("descending", around, 10_000)).first()[0]
        inside = F.col("descending").between(low, high)
        before, held = rows.agg(F.count_if(F.col("descending") < low), F.count_if(inside)).first()
        if before < draw <= before + held:
            break
        slack = 4 * slack
    bracket = assign_dense_ids(rows.where(inside).select("descending", "id_order"), "descending", ["id_order"], "place")
    found = bracket.where(F.col("place") == draw - before).first()
    return found.descending, found.id_order


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` of each document (``doc_id``, ``text``).

    Of the documents with at least ``least_words`` words, the ``percent`` with
    the highest scores are drawn and ranked from 1, ties to the smaller
    ``doc_id``; the others have no rank.  ``target`` has the column ``text``.
    Null and empty texts weigh 0.  Repeated rows are drawn one by one, and
    rows without an id share the noise of an empty one and come first in ties.
    """
    weighed = weigh(docs, bucket_gains(bucket_counts(docs), bucket_counts(target)))
    scored = checkpointed(weighed.withColumn("score", F.col("weight") + gumbel_noise(seed)))
    can_be_drawn = F.col("n_words") >= least_words
    rows = scored.withColumns({"descending": -F.col("score"), "id_order": F.coalesce("doc_id", F.lit(-(2**63)))})
    count = scored.where(can_be_drawn).count()
    draw = count * percent // 100
    no_rank = F.lit(None).cast("bigint").alias("rank")
    if not draw:
        return scored.select("*", no_rank)
    last, last_id = find_cutoff(rows.where(can_be_drawn), count, draw)
    drawn = can_be_drawn & (
        (F.col("descending") < last) | (F.col("descending") == last) & (F.col("id_order") <= last_id)
    )
    ranked = assign_dense_ids(rows.where(drawn), "descending", ["id_order"], "rank")
    # Rows that repeat the last one's id can outnumber the places left.
    ranked = ranked.select(*scored.columns, F.when(F.col("rank") <= draw, F.col("rank")).alias("rank"))
    return ranked.union(rows.where(~drawn).select(*scored.columns, no_rank))
