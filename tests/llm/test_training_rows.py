"""Samples of labelled rows, on labels made up for the test."""

from __future__ import annotations

from collections import Counter

from ledgerlint.llm.training_rows import sample_labelled


def test_sample_is_bounded_for_each_label_and_repeatable(spark):
    rows = [(i, "common" if i % 10 else "rare") for i in range(5000)] + [(None, "rare"), (9000, None), (9001, "one")]
    frame = spark.createDataFrame(rows, "doc_id int, lang string")
    found = sorted(map(tuple, sample_labelled(frame, "lang", 700).collect()))
    assert Counter(lang for _, lang in found) == {"common": 700, "rare": 500, "one": 1}
    assert set(found) <= set(rows)
    assert sorted(map(tuple, sample_labelled(frame.repartition(7), "lang", 700).collect())) == found
    assert sample_labelled(frame.limit(0), "lang", 700).count() == 0
