"""Document operators against brute-force versions, on texts made up for the tests."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlint.llm import language_id, mixing, packing, quality_lm, simhash, toxicity
from ledgerlint.llm.queries import tokenizer_path
from ledgerlint.llm.texts import lower_letters

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, code string"
WORDS = "the of stone river walked under bright morning slowly home with bread and salt".split()


def made_up(n: int, seed: int = 0) -> list[tuple]:
    draw = np.random.default_rng(seed)
    rows = [
        (i, " ".join(draw.choice(WORDS, draw.integers(1, 60))).capitalize() + ".", "en", f"s{i % 3}", 0, "x")
        for i in range(n)
    ]
    rows += [(n + i, rows[i][1], "en", "s0", 0, "x") for i in range(5)]  # copies
    odd = [None, "", " \n\t", "Ünïcödé ſtraße 日本語 \U0001f600", "a\x00b <|endoftext|> it's", "long " * 9000]
    rows += [(n + 10 + i, t, None, None, None, None) for i, t in enumerate(odd)]
    return rows + [rows[0], (None, "no id", "en", None, 0, "x"), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(120), SCHEMA).repartition(3).cache()


def test_packing_keeps_every_token(spark, docs):
    rows = packing.pack_documents(docs, tokenizer_path()).collect()
    exact = Tokenizer.from_file(tokenizer_path())
    expected = Counter()
    for r in docs.collect():
        ids = np.array(exact.encode(r.text or "", add_special_tokens=False).ids + [1], "<u4")
        for k, at in enumerate(range(0, len(ids), 4096)):
            part = ids[at : at + 4096]
            expected[(r.doc_id, k, at, len(part), zlib.crc32(part.tobytes()))] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)])]
        assert [at for at, _ in sorted(places)] == ends[:-1] and ends[-1] <= 4096
    assert len(sequences) == packing.lower_bound(np.array([r.length for r in rows]))


def test_groups_exchange_pieces_down_to_the_bound(spark):
    lengths = np.random.default_rng(3).integers(1, 1500, 3000)
    pieces = spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)], "doc_id bigint, length bigint")
    packed = packing.pack_pieces(pieces, group=300).collect()
    assert len(packed) == 3000
    assert len({r.sequence_id for r in packed}) <= packing.lower_bound(lengths) + 2


def brute_code(text: str | None, shingle: int = 3) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(docs):
    rows = docs.collect()
    found = {(r.doc_id, int(r.fingerprint, 16)): r.component_id for r in simhash.near_duplicates(docs).collect()}
    codes = sorted({brute_code(r.text) for r in rows})
    group = {c: c for c in codes}
    for _ in codes:
        for a in codes:
            for b in codes:
                if (a ^ b).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[c]] == group[c] for c in codes):
            break
    for r in rows:
        code = brute_code(r.text)
        ids = [x.doc_id for x in rows if x.doc_id is not None and group[brute_code(x.text)] == group[code]]
        assert found[(r.doc_id, code)] == min(ids, default=None)


@pytest.mark.parametrize("radius", [0, 1, 2, 4])
def test_bit_planes_count_every_difference(radius):
    draw = np.random.default_rng(radius)
    base = draw.integers(0, 2**63, 40, dtype=np.uint64)
    flips = [base ^ (np.uint64(1) << draw.integers(0, 64, 40).astype(np.uint64)) for _ in range(4)]
    codes = np.unique(np.concatenate([base, *flips]))
    n = len(codes)
    rows, words, masks = simhash.close_rows(codes, np.zeros(n, int), np.full(n, n), radius)
    got = {(int(r), 64 * int(w) + b) for r, w, m in zip(rows, words, masks) for b in range(64) if int(m) >> b & 1}
    near = np.bitwise_count(codes[:, None] ^ codes) <= radius
    assert got == {(i, j) for i, j in zip(*np.nonzero(near)) if i != j}


def test_mix_meets_targets(docs):
    docs = docs.where("text IS NULL OR length(text) < 5000")  # a source of one long text can't meet a target
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    total = sum(r.size for r in rows)
    by_source = {r.source: r for r in rows}
    assert sum(r.target for r in by_source.values()) == pytest.approx(1.5 * total)
    for source, r in by_source.items():
        taken = sum(x.taken for x in rows if x.source == source)
        assert r.target <= 2 * r.source_size and abs(taken - r.target) <= 1
    assert all(r.copies in (0, 1, 2) for r in rows)
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_budget_is_met_exactly_where_it_can_be():
    lengths, counts = np.array([3, 5, 250]), np.array([9, 4, 3])
    reachable = {3 * a + 5 * b + 250 * c for a in range(10) for b in range(5) for c in range(4)}
    for budget in range(0, 800):
        take = mixing.fit_budget(lengths, counts, budget)
        assert (take <= counts).all() and (take >= 0).all()
        assert (take * lengths).sum() == max(x for x in reachable if x <= budget)


def test_language_model_learns_and_marks_texts_without_letters(spark):
    german = "der Wald steht still und die Vögel singen über dem Fluss".split()
    draw = np.random.default_rng(1)
    rows = [(i, " ".join(draw.choice(german if i % 2 else WORDS, 12)), "de" if i % 2 else "en") for i in range(200)]
    frame = spark.createDataFrame([*rows, (900, None, "de"), (901, "12 !", "en"), (902, "", None)], "doc_id int, text string, lang string")
    model = language_id.fit(frame)
    found = {r.doc_id: r for r in language_id.identify(frame, model, ["doc_id", "lang"]).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (900, 901, 902))
    none = language_id.fit(frame.limit(0))
    assert language_id.identify(frame, none, ["doc_id"]).where("lang_pred <> 'und'").count() == 0


def test_letters_past_the_basic_plane():
    texts = ["\U0001f600 \U0001f680", "\U00010400", "a\U0001f600", ""]
    assert language_id.gram_places(texts)[2].tolist() == [False, True, True, False]
    assert lower_letters(np.array([0x10400, 0x1F600, 65], np.uint32)).tolist() == [0x10428, 0, 97]


def test_documents_without_a_language_get_the_likeliest(spark):
    german = "der Wald steht still und die Vögel singen über dem Fluss".split()
    draw = np.random.default_rng(1)
    rows = [(i, " ".join(draw.choice(german if i % 2 else WORDS, 12)), (None if i < 20 else "de" if i % 2 else "en"), "s", 0) for i in range(200)]
    frame = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string, n_chars int")
    found = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(spark, frame, "").collect()}
    assert found == {i: "de" if i % 2 else "en" for i in range(200)}


def test_toxicity_learns_what_words_mean_together(spark):
    # Made-up labels: two of these plain words in one text count as toxic, one alone does not.
    harsh = ["gravel", "pebble", "boulder", "shingle"]
    draw = np.random.default_rng(2)
    texts, labels = [], []
    for i in range(600):
        words = [*draw.choice(WORDS, 15), *draw.choice(harsh, (0, 1, 3)[i % 3], replace=False)]
        texts.append((i, " ".join(draw.permutation(words))))
        labels.append((i, int(i % 3 == 2)))
    frame = spark.createDataFrame([*texts, (999, None)], "doc_id bigint, text string")
    scored = toxicity.score_toxicity(frame, spark.createDataFrame(labels, "doc_id bigint, toxic int")).collect()
    held = [r for r in scored if r.held_out and r.doc_id < 600]
    assert len(scored) == 601 and np.mean([r.predicted == (r.doc_id % 3 == 2) for r in held]) > 0.95
    assert all(0 <= r.score <= 1 for r in scored)


def test_toxicity_keeps_the_true_share_in_a_small_sample(spark):
    # Made-up labels: a plain word stands in all of the few toxic texts, and in a tenth of the others.
    draw = np.random.default_rng(3)
    rows = [(i, " ".join([*draw.choice(WORDS, 12), *["gravel"] * (i % 50 == 0 or i % 10 == 3)]), int(i % 50 == 0)) for i in range(5000)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    machine = toxicity.fit(frame, frame, rows_per_label=100)
    scores = machine.score([text for _, text, _ in rows])
    assert np.mean(scores[[not toxic for _, _, toxic in rows]] >= 0.5) < 0.01


def test_perplexity_tells_noise_from_text(spark):
    rows = made_up(300, seed=4)[:300] + [(900 + i, "|x| #q9 $$ %% zzkq ~~ |" * 5, "en", "s", 0, "x") for i in range(5)]
    frame = spark.createDataFrame([*rows, (990, None, "en", None, None, None)], SCHEMA)
    good = spark.createDataFrame([(i,) for i in range(0, 300, 2)], "doc_id bigint")
    found = {r.doc_id: r for r in quality_lm.judge_quality(frame, good).collect()}
    assert sum(found[i].keep for i in range(300)) >= 297
    assert not any(found[900 + i].keep for i in range(5)) and not found[990].keep and found[990].perplexity is None


@pytest.mark.parametrize("trusted", [1, 10])
def test_unseen_text_of_a_rare_language_is_kept(spark, trusted):
    # Made-up words, so that a few texts show only a part of the language.
    draw = np.random.default_rng(6)
    words = ["".join(draw.choice(list("abdeilmnorstuv"), draw.integers(2, 9))) for _ in range(3000)]
    rows = [(i, " ".join(draw.choice(words, 80)), "rare") for i in range(100)]
    rows += [(1000 + i, " ".join(draw.choice(WORDS, 40)), "en") for i in range(200)]
    rows += [(2000 + i, "|x| #q9 $$ %% ZZKQ ~~ |" * 9, "rare") for i in range(5)]
    good = spark.createDataFrame([(i,) for i in [*range(trusted), *range(1000, 1200)]], "doc_id int")
    found = quality_lm.judge_quality(spark.createDataFrame(rows, "doc_id int, text string, lang string"), good)
    kept = {r.doc_id for r in found.where("keep").collect()}
    assert len(kept & set(range(trusted, 100))) >= 0.97 * (100 - trusted)
    assert trusted == 1 or not kept & set(range(2000, 2005))  # one text can't tell noise from the rest of its language


def test_gram_probabilities_sum_to_one(spark):
    text = "\x02\x02\x02abracadabra\x02\x02\x02abcab"
    grams = Counter(text[i - 3 : i + 1] for i in range(3, len(text)) if text[i] != "\x02")
    key = lambda g: sum(ord(c) << 16 * (3 - i) for i, c in enumerate(g))
    letters = sorted(set("".join(g[-1] for g in grams)))
    needed = {g: grams.get(g, 0) for g in [*grams, *("abr" + c for c in letters), *("zzz" + c for c in letters)]}
    rows = [(fold, key(g), n * (fold + 1)) for fold in (0, 1) for g, n in needed.items()]  # the second fold saw each n-gram twice
    counts = spark.createDataFrame(rows, "fold int, gram bigint, seen bigint")
    p = {(r.fold, r.gram): np.exp(r.log_p) for r in quality_lm.gram_probabilities(counts).collect()}
    assert len(p) == 2 * len(needed)
    for fold in (0, 1):
        for history in ("abr", "zzz"):  # the rest of one is for letters never seen
            total = sum(p[fold, key(history + c)] for c in letters)
            assert 0.8 < total <= 1 + 1e-9
    alone = {r.gram: np.exp(r.log_p) for r in quality_lm.gram_probabilities(counts.where("fold = 0")).collect()}
    assert alone == pytest.approx({gram: value for (fold, gram), value in p.items() if fold == 0})


def test_operators_take_empty_tables(spark, docs):
    none = docs.limit(0)
    ids = none.select("doc_id")
    assert packing.pack_documents(none, tokenizer_path()).count() == 0
    assert simhash.near_duplicates(none).count() == 0 and mixing.mix_sources(none).count() == 0
    assert quality_lm.judge_quality(none, ids).count() == 0
    assert quality_lm.judge_quality(docs, ids).count() == docs.count()
