"""Toxicity scores from a factorization machine over hashed terms.

Each term has a weight, and terms with a weight also have a vector; the
products of vectors say what two terms mean together, which weights alone
can't.  A single harsh word can so be harmless where several are not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.llm.texts import chunks, code_points, hash_runs, lower_letters, with_columns
from ledgerlint.llm.training_rows import held_out, sample_labelled

BITS = 20
FACTORS = 4
ROWS_PER_LABEL = 8_000  # the most rows of a label that a model is fitted on
LEAST_TEXTS = 3  # rarer terms get no weight


def text_terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The text and the place of each term, a run of letters in lower case; repeats included."""
    codes, starts = code_points(texts, "\n")
    low = lower_letters(np.append(codes, np.uint32(10)))
    first, _, hashes = hash_runs(low, low == 0)
    return np.searchsorted(starts, first, "right") - 1, (hashes >> np.uint64(64 - BITS)).astype(np.int32)


@dataclass
class Machine:
    places: np.ndarray  # of the terms with a weight, ascending
    weights: np.ndarray
    vectors: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is toxic."""
        slot = np.full(1 << BITS, -1, np.int32)
        slot[self.places] = np.arange(len(self.places))
        text, place = text_terms(texts)
        term = slot[place]
        pairs = np.unique(text[term >= 0].astype(np.int64) << 32 | term[term >= 0])  # each term counts once
        text, term = pairs >> 32, pairs & 0xFFFFFFFF
        n = len(texts)
        linear = np.bincount(text, self.weights[term], n)
        both = np.zeros(n)
        for v in self.vectors.T:
            both += np.bincount(text, v[term], n) ** 2 - np.bincount(text, v[term] ** 2, n)
        return 1 / (1 + np.exp(-np.clip(self.bias + linear + both / 2, -30, 30)))


def train(
    rows: list[np.ndarray], labels: np.ndarray, rounds: int = 4, alpha: float = 5.0, l1: float = 3.0, l2: float = 0.02, seed: int = 0
) -> Machine:
    """Fits the machine to the sets of places of labelled texts.

    Weights follow the regularised leader, whose L1 penalty leaves only
    telling terms; vectors follow the gradient with a step for each term.
    """
    seen = np.bincount(np.concatenate([*rows, np.empty(0, np.int64)]).astype(np.int64), minlength=1 << BITS)
    kept = np.flatnonzero(seen >= LEAST_TEXTS)
    slot = np.full(1 << BITS, -1)
    slot[kept] = np.arange(len(kept))
    rows = [s[s >= 0] for s in (slot[r] for r in rows)]
    random = np.random.default_rng(seed)
    z, n = np.zeros(len(kept)), np.zeros(len(kept))
    vectors, steps = random.normal(0, 0.02, (len(kept), FACTORS)), np.ones((len(kept), FACTORS))
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3) if len(labels) else 0.5
    bias, bias_step = float(np.log(share / (1 - share))), 1.0

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / alpha + l2))

    for _ in range(rounds):
        for i in random.permutation(len(rows)):
            terms = rows[i]
            zi, ni = z[terms], n[terms]
            w = weights(zi, ni)
            told = terms[w != 0]
            v = vectors[told]
            total = v.sum(axis=0)
            s = bias + w.sum() + (total**2 - (v**2).sum(axis=0)).sum() / 2
            error = 1 / (1 + np.exp(-np.clip(s, -30, 30))) - labels[i]
            squares = ni + error**2
            z[terms] = zi + error - (np.sqrt(squares) - np.sqrt(ni)) / alpha * w
            n[terms] = squares
            if len(told):
                gradient = error * (total - v) + l2 * v
                steps[told] += gradient**2
                vectors[told] = v - 0.05 * gradient / np.sqrt(steps[told])
            bias_step += error**2
            bias -= 0.1 * error / np.sqrt(bias_step)
    w = weights(z, n)
    told = w != 0
    return Machine(kept[told], w[told], vectors[told], bias)


def _collect_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in (c for b in batches for c in chunks(b)):
        text, place = text_terms(texts)
        pairs = np.unique(text.astype(np.int64) << 32 | place)
        own = np.split((pairs & 0xFFFFFFFF).astype("<i4"), np.searchsorted(pairs >> 32, np.arange(1, len(texts))))
        yield with_columns(rows, ["doc_id"], places=pa.array([p.tobytes() for p in own], pa.binary()))


def fit(docs: DataFrame, labels: DataFrame, rows_per_label: int = ROWS_PER_LABEL) -> Machine:
    """A machine fitted to ``toxic`` in ``labels`` (0 or 1) and the texts of the same ``doc_id``.

    The sample can hold a larger share of toxic rows than ``labels`` do; the
    bias is moved by the difference in log-odds.
    """
    held = {r.toxic: r.n for r in labels.select("doc_id", "toxic").dropna().groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    label = {r.doc_id: r.toxic for r in sample_labelled(labels, "toxic", rows_per_label).collect()}
    chosen = docs.sparkSession.createDataFrame([(i,) for i in label], "doc_id bigint")
    rows = docs.select(F.col("doc_id").cast("bigint"), "text").join(F.broadcast(chosen), "doc_id", "left_semi")
    found = rows.mapInArrow(_collect_terms, "doc_id bigint, places binary").collect()
    found.sort(key=lambda r: (r.doc_id, r.places))
    machine = train([np.frombuffer(r.places, "<i4") for r in found], np.array([float(label[r.doc_id]) for r in found]))
    left_out = {t: max(n / rows_per_label, 1.0) for t, n in held.items()}  # labelled rows for each one drawn
    machine.bias += float(np.log(left_out.get(1, 1.0) / left_out.get(0, 1.0)))
    return machine


def score_toxicity(docs: DataFrame, labels: DataFrame, parts: int = 5, remainder: int = 0) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) for each document.

    Rows whose id's CRC-32 leaves ``remainder`` are held out of the fit.  Null
    and empty texts get the score of a text without known terms.
    """
    machine = fit(docs, labels.where(~held_out(parts, remainder)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in (c for b in batches for c in chunks(b)):
            yield with_columns(rows, ["doc_id", "held_out"], score=pa.array(machine.score(texts)))

    read = docs.select(F.col("doc_id").cast("bigint"), held_out(parts, remainder).alias("held_out"), "text")
    scored = read.mapInArrow(score, "doc_id bigint, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
