"""Language identification by sparse multinomial logistic regression on character n-grams.

Features are the n-grams' shares of a text, weighted by inverse document
frequency and hashed to a fixed number of places.  The weights follow the
regularised leader (FTRL-proximal) under L1 and L2 penalties, so most stay
zero.  A temperature fitted on rows kept back makes the scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlint.llm.texts import chunks, code_points, lower_letters, with_columns
from ledgerlint.llm.training_rows import sample_labelled

ORDERS = 3
PLACES = 1 << 16
ROWS_PER_LANGUAGE = 800  # the most rows of a language that a model is fitted on
MIXER = np.uint64(0x9E3779B97F4A7C15)
SCALE = 50.0  # shares are small; this brings them near one
UNKNOWN = "und"
TEXT = "text to identify"  # a name that no kept column has


def gram_places(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """For each order, the place of the n-gram that ends at each character; where texts start; which ones have letters.

    Anything but letters counts as a gap, and n-grams that end in two gaps
    have the place ``PLACES``, which no weight has.
    """
    codes, starts = code_points(texts, "\n\n")
    low = lower_letters(codes).astype(np.uint64)
    letters = np.add.reduceat(low > 0, starts - 2) > 0 if len(texts) else np.empty(0, bool)
    empty = (low == 0) & (np.roll(low, 1) == 0)
    places, key = [], low.copy()
    for order in range(ORDERS):
        if order:
            key = key * np.uint64(0x110000) + np.concatenate([np.zeros(order, np.uint64), low[:-order]])
        place = (((key ^ (key >> np.uint64(29))) * MIXER + np.uint64(order)) >> np.uint64(48)).astype(np.int32)
        place[empty] = PLACES
        places.append(place)
    return places, starts - 2, letters


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # for each language and place, times inverse document frequency; the last place is zero
    bias: np.ndarray
    temperature: float

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability; ``und`` and 0 for texts without letters."""
        places, starts, letters = gram_places(texts)
        count = np.maximum(sum(np.add.reduceat(p < PLACES, starts, dtype=np.int64) for p in places), 1)
        logits = np.stack([
            b + SCALE * sum(np.add.reduceat(w[p], starts) for p in places) / count for w, b in zip(self.weights, self.bias)
        ], axis=1) / self.temperature
        shares = softmax(logits)
        best = shares.argmax(axis=1)
        names = [self.languages[i] if known else UNKNOWN for i, known in zip(best, letters)]
        return names, np.where(letters, shares.max(axis=1), 0.0)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's places and how many of its n-grams have them, as bytes."""
    for rows, texts in (c for b in batches for c in chunks(b)):
        places, starts, _ = gram_places(texts)
        found, counts = [], []
        for a, b in zip(starts, np.append(starts[1:], len(places[0]))):
            own = np.bincount(np.concatenate([p[a:b] for p in places]), minlength=PLACES)[:PLACES]
            found.append(np.flatnonzero(own).astype("<i4").tobytes())
            counts.append(own[own > 0].astype("<i4").tobytes())
        yield with_columns(rows, ["lang"], places=pa.array(found, pa.binary()), counts=pa.array(counts, pa.binary()))


def follow_the_leader(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, rounds: int = 3,
    alpha: float = 0.3, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1, seed: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and biases of a multinomial logistic regression by FTRL-proximal with an elastic net."""
    z, n = np.zeros((classes, PLACES + 1)), np.zeros((classes, PLACES + 1))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    shuffled = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in shuffled.permutation(len(rows)):
            places, values = rows[i]
            zi, ni = z[:, places], n[:, places]
            w = weights(zi, ni)
            error = softmax(w @ values)
            error[labels[i]] -= 1
            gradient = error[:, None] * values
            squares = ni + gradient**2
            z[:, places] = zi + gradient - (np.sqrt(squares) - np.sqrt(ni)) / alpha * w
            n[:, places] = squares
    w = weights(z, n)
    return w[:, :PLACES], w[:, PLACES]


def fit(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel | None:
    """A model of the languages in ``labelled`` (``doc_id``, ``text``, ``lang``), or None if it has none."""
    chosen = F.broadcast(sample_labelled(labelled, "lang", rows_per_language).select("doc_id").distinct())
    rows = labelled.select("doc_id", "text", "lang").dropna().join(chosen, "doc_id", "left_semi").orderBy("doc_id")
    found = rows.mapInArrow(_count_grams, "lang string, places binary, counts binary").collect()
    counted = [(r.lang, np.frombuffer(r.places, "<i4"), np.frombuffer(r.counts, "<i4")) for r in found if r.places]
    languages = sorted({lang for lang, _, _ in counted})
    if not languages:
        return None
    texts_with = np.bincount(np.concatenate([p for _, p, _ in counted]), minlength=PLACES)
    rarity = np.log((1 + len(counted)) / (1 + texts_with)) + 1
    # The last place is the bias, which every text has once.
    vectors = [(np.append(p, PLACES), np.append(SCALE * c / c.sum() * rarity[p], 1.0)) for _, p, c in counted]
    labels = np.array([languages.index(lang) for lang, _, _ in counted])
    kept_back = np.arange(len(vectors)) % 5 == 4
    weights, bias = follow_the_leader([v for v, k in zip(vectors, kept_back) if not k], labels[~kept_back], len(languages))
    temperature = 1.0
    if kept_back.any():
        logits = np.array([weights[:, p[:-1]] @ v[:-1] + bias for (p, v), k in zip(vectors, kept_back) if k])
        rows_of, right = np.arange(len(logits)), labels[kept_back]
        tried = np.geomspace(0.1, 10, 81)
        loss = [-np.log(softmax(logits / t)[rows_of, right] + 1e-12).mean() for t in tried]
        temperature = float(tried[int(np.argmin(loss))])
    scaled = np.concatenate([weights * rarity, np.zeros((len(languages), 1))], axis=1)
    return LanguageModel(languages, scaled, bias, temperature)


def identify(docs: DataFrame, model: LanguageModel | None, keep: list[str | Column]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``lang_pred`` and ``score`` for each whole ``text``.

    Null texts and texts without a letter are ``und`` with score 0, as are all without a model.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in (c for b in batches for c in chunks(b, TEXT)):
            names, scores = model.predict(texts) if model else ([UNKNOWN] * len(texts), np.zeros(len(texts)))
            yield with_columns(rows, kept, lang_pred=pa.array(names, pa.string()), score=pa.array(scores))

    read = docs.select(*keep, F.col("text").alias(TEXT))
    kept = read.columns[:-1]
    schema = "".join(f"`{c}` {t}, " for c, t in read.dtypes[:-1]) + "lang_pred string, score double"
    return read.mapInArrow(predict, schema)
