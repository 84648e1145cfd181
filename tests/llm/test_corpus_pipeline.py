"""The whole chain from raw documents to packed sequences, on documents made up for the test."""

from __future__ import annotations

import random
import tempfile

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = {
    "en": "the house stood by a river and every morning people walked along its bank with their dogs talking about weather".split(),
    "de": "das alte haus stand am fluss und jeden morgen gingen leute mit ihren hunden am ufer entlang und sprachen leise".split(),
}


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def write(spark, folder, docs, labels):
    spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t, lang, source in docs], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_odd_documents_go_and_clean_ones_are_packed(spark, folder):
    draw = random.Random(8)
    docs = [
        (i, " ".join(draw.choices(WORDS[lang], k=draw.randrange(60, 120))), lang, draw.choice(["web", "books"]))
        for i in range(120) for lang in [("en", "de")[i % 2]]
    ]
    odd = [(500, None, "en", "web"), (501, "", None, None), (502, "12 34 !!", "en", "web"), (503, docs[7][1], "de", None), docs[3]]
    write(spark, folder, docs + odd, [(i, 1, 0) for i in range(0, 120, 2)] + [(i, 1, 0) for i in range(1, 120, 2)])
    pieces = corpus_pipeline.run(spark, folder).collect()
    kept = {p.doc_id for p in pieces}
    assert kept <= set(range(120)) | {503}  # no text, no letters: gone
    assert not {7, 503} <= kept  # one of two equal texts
    assert len(kept) > 110
    room = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == room.get(p.sequence_id, 0)
        room[p.sequence_id] = p.offset + p.length
    assert max(room.values()) <= 4096


def test_no_documents(spark, folder):
    write(spark, folder, [], [])
    assert corpus_pipeline.run(spark, folder).count() == 0
