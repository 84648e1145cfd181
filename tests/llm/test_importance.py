"""Importance resampling equals a plain computation, run by run."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from ledgerlint.llm import importance


def runs_of(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), Counter(zlib.crc32(r.encode()) % 10_000 for r in runs)


def plain(docs, target, percent=5, least=20):
    """doc_id -> (n_words, n_features, weight, score, rank) for distinct ids."""
    corpus, wanted = (sum((runs_of(t)[1] for t in texts), Counter()) for texts in ([t for _, t in docs], target))
    big, small = corpus.total(), wanted.total()
    gain = [
        math.floor(1000 * math.log((wanted[b] + 1) * (big + 10_000) / ((corpus[b] + 1) * (small + 10_000)))) for b in range(10_000)
    ]
    found = {}
    for i, text in docs:
        words, runs = runs_of(text)
        weight = sum(gain[b] * n for b, n in runs.items())
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        found[i] = [words, runs.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((i for i in found if found[i][0] >= least), key=lambda i: (-found[i][3], i))
    for place, i in enumerate(able[: percent * len(able) // 100], 1):
        found[i][4] = place
    return {i: tuple(v) for i, v in found.items()}


@pytest.fixture(scope="module")
def docs():
    draw = random.Random(3)
    words = ["Alpha", "beta", "GAMMA", "ünder", "Éa", "x1", "2024", "naïve", "\U0001f600", "don't", "a-b", "_", "ß\x00c", "z" * 3000]
    texts = [draw.choice([" ", "\n", ", "]).join(draw.choices(words, k=draw.randrange(60))) for _ in range(400)]
    texts += [None, "", "?!", " ".join(["long", "Text", "É"] * 20_000), texts[5], texts[5]]
    return [(i * 7 % 4001, t) for i, t in enumerate(texts)]


def table(spark, rows):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id bigint, text string, weight int, rank string").repartition(3)


@pytest.mark.parametrize("percent", [5, 60])
def test_weights_scores_and_ranks(spark, docs, percent):
    target = ["Beta gamma x1, Beta gamma 2024", None, "under ünder"]
    other = spark.createDataFrame([(t,) for t in target], "text string")
    found = importance.resample(table(spark, docs), other, percent).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == plain(docs, target, percent)


def test_windows_do_not_change_runs(docs):
    """Cutting a long text into overlapping windows finds the same runs as reading it whole."""
    texts = pa.array([t and t.encode() for _, t in docs], pa.binary())
    hasher = importance.RunHasher()

    def all_runs(window):
        found = Counter()
        for words, text, carried in importance.word_windows(texts, window):
            for last, run, whole in hasher.runs(words, text):
                found.update((int(t), int(r)) for k, (t, r) in enumerate(zip(text[last:], run)) if whole[k] and k + last >= carried)
        return found

    whole = all_runs(1 << 30)
    assert all_runs(500) == whole and all_runs(1) == whole
    assert sum(whole.values()) == sum(runs_of(t)[1].total() for _, t in docs)


def test_nothing_to_draw(spark):
    target = spark.createDataFrame([], "text string")
    assert importance.resample(table(spark, []), target).count() == 0
    few = importance.resample(table(spark, [(None, "a b c"), (3, None)]), target).collect()
    assert [(r.doc_id, r.n_features, r["rank"]) for r in sorted(few, key=str)] == [(3, 0, None), (None, 6, None)]


def test_repeated_rows_are_drawn_one_by_one(spark):
    rows = [(i // 4, f"{'word ' * 25}{i // 4}") for i in range(200)]
    found = importance.resample(table(spark, rows), table(spark, rows[:1]), 10).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 21)) and len(found) == 200


def test_a_missed_bracket_widens(spark):
    rows = spark.range(5_000).selectExpr("id % 50 AS descending", "id AS id_order")
    order = sorted((i % 50, i) for i in range(5_000))
    for place in (1, 77, 2_500, 5_000):
        assert importance.find_cutoff(rows, 5_000, place, slack=0.0) == order[place - 1]
