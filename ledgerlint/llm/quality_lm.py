"""Quality by perplexity under a language model of trusted text.

The model is an interpolated modified Kneser-Ney model over four characters.
Documents are dealt to blocks.  Each block names the distinct n-grams that it
needs, and adds how often its trusted texts have them.  Joins that are spread
by n-gram turn the counts into probabilities and send each block the ones it
named.  No task or driver so ever holds the whole model.

Texts are dealt to two folds by their hash, and each fold is scored with the
trusted texts of the other.  A trusted text so never meets its own counts, nor
does a copy of it, and its perplexity says what to expect of unseen text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlint.llm.texts import chunks, code_points, rows_of, with_columns
from ledgerlint.plans.storage import checkpointed

ORDER = 4  # characters of 16 bits fill a 64-bit key
BLOCK_BYTES = 32_000_000  # of text in a block
FOLDS = 2
SHARES = 256  # that a language's texts are dealt to
START = "\x02" * (ORDER - 1)  # stands before each text


def _dense(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys below ``size`` in order, and where each key stands among them."""
    if size > 1 << 25:
        return np.unique(keys, return_inverse=True)
    present = np.zeros(size, bool)
    present[keys] = True
    return np.flatnonzero(present), (np.cumsum(present, dtype=np.int32) - 1)[keys]


def text_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams as keys; which one ends at each character; and where each text's characters start.

    Characters past the basic plane count as one.  Places before a text's start have the last n-gram's number + 1.
    """
    codes, starts = code_points(texts, START)
    codes = np.minimum(codes, 0xFFFF).astype(np.int64)
    chars, char = _dense(codes, 0x10000)
    grams, gram = chars, char
    for _ in range(ORDER - 1):
        found, longer = _dense(gram[:-1].astype(np.int64) * len(chars) + char[1:], len(grams) * len(chars))
        grams = grams[found // len(chars)] << 16 | chars[found % len(chars)]
        gram, char = longer, char[1:]
    gram = np.concatenate([np.full(ORDER - 1, len(grams)), gram])
    for k in range(1, ORDER):
        gram[starts - k] = len(grams)
    return grams, gram, starts


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for all rows of a batch that go to the same block, compressed together."""
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=5))
    for batch in batches:
        blocks, place = np.unique(batch.column("block").to_numpy(), return_inverse=True)
        order = np.argsort(place, kind="stable")
        packed = []
        for rows in np.split(order, np.cumsum(np.bincount(place, minlength=len(blocks)))[:-1]):
            with pa.ipc.new_stream(out := pa.BufferOutputStream(), batch.schema, options=options) as stream:
                stream.write_batch(batch.take(pa.array(rows)))
            packed.append(out.getvalue().to_pybytes())
        yield pa.RecordBatch.from_pydict({"block": pa.array(blocks, pa.int32()), "packed": pa.array(packed, pa.binary())})


def _unpacked(part: pa.Table) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    for packed in part.column("packed"):
        for batch in pa.ipc.open_stream(packed.as_py()):
            yield from chunks(batch)


def _count(docs: pa.Table, trusted: pa.Table) -> pa.Table:
    """The n-grams of a block's texts, with their counts in trusted texts."""
    if not len(docs):
        return pa.table({"block": pa.array([], pa.int32()), "gram": pa.array([], pa.int64()), "seen": pa.array([], pa.int64())})
    good, found, counts = np.unique(trusted.column("doc_id").to_numpy()), [], []
    for rows, texts in _unpacked(docs):
        grams, gram, starts = text_grams(texts)
        own = np.isin(rows.column("doc_id").fill_null(-1).to_numpy(zero_copy_only=False), good)
        own &= rows.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
        lengths = np.diff(np.append(starts - len(START), len(gram)))
        found.append(grams)
        counts.append(np.bincount(gram[np.repeat(own, lengths)], minlength=len(grams) + 1)[: len(grams)])
    grams, place = np.unique(np.concatenate(found), return_inverse=True)
    seen = np.bincount(place, np.concatenate(counts), len(grams)).astype(np.int64)
    return pa.table({"block": pa.array(np.full(len(grams), docs.column("block")[0].as_py()), pa.int32()), "gram": grams, "seen": seen})


def _score(docs: pa.Table, known: pa.Table) -> pa.Table:
    """Perplexity of a block's texts by the probabilities of all of its n-grams."""
    known = known.sort_by("gram")
    keys, logs = known.column("gram").to_numpy(), known.column("log_p").to_numpy()
    out = []
    for rows, texts in _unpacked(docs):
        grams, gram, starts = text_grams(texts)
        log_p = np.append(logs[np.searchsorted(keys, grams)], 0.0)
        total = np.add.reduceat(log_p[gram], starts - len(START))
        length = np.fromiter(map(len, texts), np.int64, len(texts))
        perplexity = pa.array(np.exp(-total / np.maximum(length, 1)), mask=length == 0)
        out.append(with_columns(rows, ["doc_id", "text_hash", "lang"], length=pa.array(length), perplexity=perplexity))
    schema = pa.schema(
        [("doc_id", pa.int64()), ("text_hash", pa.int64()), ("lang", pa.string()), ("length", pa.int64()), ("perplexity", pa.float64())]
    )
    return pa.Table.from_batches([b.cast(schema) for b in out], schema)


def _tail(gram: Column, order: int) -> Column:
    """The n-gram's last ``order`` characters."""
    return gram.bitwiseAND(F.lit((1 << 16 * order) - 1))


def _discounts(n: list[int]) -> list[float]:
    """What is taken off counts of one, two, and three or more, from how many n-grams have counts 1 to 4."""
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.0
    return [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.0), k) if n[k - 1] and y else 0.5 for k in (1, 2, 3)]


def _by_fold(values: list) -> Column:
    """The fold's value, or list of values, of a few constants."""
    return F.get(F.array(*[F.array(*map(F.lit, v)) if isinstance(v, list) else F.lit(v) for v in values]), F.col("fold"))


def gram_probabilities(counts: DataFrame) -> DataFrame:
    """``fold``, ``gram`` and ``log_p`` of every row of ``counts`` (``fold``, ``gram``, ``seen``), also of those never seen.

    Each fold has a model of its own.  Each order's results are written, so
    that no plan holds them all.
    """
    tables, needed = {ORDER: counts.where("seen > 0").select("fold", "gram", F.col("seen").alias("n"))}, {ORDER: counts}
    for k in range(ORDER - 1, 0, -1):  # shorter ones count the different characters before them
        tail = _tail(F.col("gram"), k).alias("gram")
        tables[k] = checkpointed(tables[k + 1].groupBy("fold", tail).agg(F.count("*").alias("n")))
        needed[k] = checkpointed(needed[k + 1].select("fold", tail).distinct())
    tagged = None
    for k, table in tables.items():
        row = table.select(F.lit(k).alias("k"), "fold", "n")
        tagged = row if tagged is None else tagged.union(row)
    sizes = tagged.groupBy("k", "fold").agg(F.count("*").alias("all"), *[F.count_if(F.col("n") == c).alias(f"n{c}") for c in (1, 2, 3, 4)])
    stats = {(r.k, r.fold): r for r in sizes.collect()}  # one row for each order and fold
    lower = None
    for k in range(1, ORDER + 1):
        own = [stats.get((k, fold)) for fold in range(FOLDS)]
        taken = _by_fold([_discounts([r.n1, r.n2, r.n3, r.n4] if r else [0] * 4) for r in own])
        off = F.get(taken, F.least("n", F.lit(3)).cast("int") - 1)
        before = F.shiftrightunsigned("gram", 16)
        held = tables[k].groupBy("fold", before.alias("before")).agg(F.sum("n").alias("total"), F.sum(off).alias("spare"))
        joined = needed[k].select("fold", "gram").join(tables[k], ["fold", "gram"], "left").withColumn("before", before)
        joined = joined.join(held, ["fold", "before"], "left")
        if k == 1:
            joined = joined.withColumn("p", _by_fold([1.0 / ((r["all"] if r else 0) + 1) for r in own]))
        else:
            joined = joined.withColumn("tail", _tail(F.col("gram"), k - 1)).join(lower, ["fold", "tail"])
        found = F.coalesce(F.col("n") - off, F.lit(0.0))
        p = F.when(F.col("total") > 0, (found + F.col("spare") * F.col("p")) / F.col("total")).otherwise(F.col("p"))
        lower = joined.select("fold", F.col("gram").alias("tail"), p.alias("p"))
        lower = checkpointed(lower) if k < ORDER else lower
    return lower.select("fold", F.col("tail").alias("gram"), F.log("p").alias("log_p"))


def perplexities(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``lang``, ``length`` and ``perplexity`` of each whole text; null for null and empty ones.

    ``trusted`` has the ``doc_id`` of the texts that the model learns from.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = F.lit(size // (BLOCK_BYTES * FOLDS) + 1)

    def block(key: Column, fold: Column) -> Column:
        return (F.pmod(F.xxhash64(key), blocks) * FOLDS + fold).cast("int").alias("block")

    doc_id, text_hash = F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    dealt = docs.select(
        block(F.coalesce(doc_id, text_hash), F.pmod(text_hash, F.lit(FOLDS))), doc_id, text_hash, "lang", "text"
    ).mapInArrow(_pack, "block int, packed binary")
    folds = F.explode(F.array(*map(F.lit, range(FOLDS)))).alias("fold")  # an id doesn't tell its text's fold
    known = trusted.select(doc_id).dropna().select("doc_id", folds).select(block(F.col("doc_id"), F.col("fold")), "doc_id")
    named = checkpointed(
        dealt.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(_count, "block int, gram bigint, seen bigint")
    )
    # A fold's model needs the n-grams that its texts name, with their counts in the other folds' trusted texts.
    fold = F.col("block") % FOLDS
    of_folds = F.array(*[
        F.struct(
            F.lit(f).alias("fold"), F.sum(F.when(fold != f, F.col("seen")).otherwise(0)).alias("seen"), F.bool_or(fold == f).alias("named")
        ) for f in range(FOLDS)
    ])
    counts = named.groupBy("gram").agg(of_folds.alias("folds")).select("gram", F.inline("folds")).where("named OR seen > 0")
    known_grams = gram_probabilities(checkpointed(counts.select("fold", "gram", "seen")))
    sent = named.withColumn("fold", fold).join(known_grams, ["fold", "gram"]).select("block", "gram", "log_p")
    return dealt.groupBy("block").cogroup(sent.groupBy("block")).applyInArrow(
        _score, "doc_id bigint, text_hash bigint, lang string, length bigint, perplexity double"
    )


def judge_quality(
    docs: DataFrame, trusted: DataFrame, low: float = 0.001, high: float = 0.99, slack: float = 0.05, short: float = 3.0, few: float = 3.0
) -> DataFrame:
    """``doc_id``, ``text_hash``, ``lang``, ``perplexity`` and whether to ``keep`` each document.

    A language's bounds are quantiles of its trusted texts' perplexity, moved
    out by ``slack``, and for a text of n characters by ``short`` / sqrt(n)
    more, as short texts vary more, and by ``few`` / m more for a language of
    m trusted texts, as few texts don't show its whole range.  Text below them
    repeats itself, text above is noise.  Languages without trusted text have
    no bounds, and those with it in one fold only have no lower one, as the
    other fold's texts are scored by a model that knows more.  Empty texts
    aren't kept.
    """
    scored = checkpointed(perplexities(docs, trusted))
    good = scored.join(trusted.select("doc_id").distinct(), "doc_id", "left_semi")
    language = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit("")).alias("language")
    fold = F.when(F.col("perplexity").isNotNull(), F.pmod("text_hash", F.lit(FOLDS)))
    bounds = good.groupBy(language).agg(
        F.percentile_approx("perplexity", [low, high], 10_000).alias("bounds"),
        F.count("perplexity").alias("texts"),
        (F.min(fold) < F.max(fold)).alias("in_folds"),
    )
    room = 1 + slack + short / F.sqrt(F.greatest("length", F.lit(1))) + few / F.greatest("texts", F.lit(1))
    lowest = F.when(F.col("in_folds"), F.col("bounds")[0] / room).otherwise(0.0)
    within = F.col("perplexity").between(lowest, F.col("bounds")[1] * room)
    # A common language's texts meet copies of its bounds in many tasks.
    copies = bounds.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    spread = scored.withColumn("language", language).withColumn("share", F.pmod("text_hash", F.lit(SHARES)).cast("int"))
    return spread.join(copies, ["language", "share"], "left").select(
        "doc_id", "text_hash", "lang", "perplexity", (F.col("perplexity").isNotNull() & F.coalesce(within, F.lit(True))).alias("keep")
    )


def keep_good_text(docs: DataFrame, trusted: DataFrame, **bounds) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps."""
    return rows_of(docs, judge_quality(docs, trusted, **bounds).where("keep").select("doc_id", "text_hash"))
