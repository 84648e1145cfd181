"""The operators applied to the tables of an input folder; each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.llm import (
    cosine_search, hamming_search, html_text, importance, language_id, mixing, packing, quality_lm, simhash, toxicity, url_rules,
    vector_groups,
)
from ledgerlint.llm.training_rows import held_out

TOKENIZER = "word_bpe_49k.json"  # in the folder that TOKENIZER_DIR names


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 4,096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_path())


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", "fingerprint", "component_id")


def nearest_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest sign codes of every 20th vector."""
    return hamming_search.nearest_sign_codes(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest vectors by cosine of every 50th vector."""
    return cosine_search.nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's near-duplicate group by cosine, and its number of links."""
    return vector_groups.group_vectors(_table(spark, folder, "embeddings"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twentieth of the documents that is most like the benchmark texts, drawn with seeded noise."""
    drawn = importance.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes, by source weights 3, 1, 2."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "taken")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of each page."""
    return html_text.extract_pages(_table(spark, folder, "pages"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, by a model of the labelled ones."""
    return toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


#: Rules (host, path, verdict) for the corpus's pages.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL rules allow or block each page, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, folder, "pages"), rules)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents")
    out = held_out(4, 2)
    return language_id.identify(docs, language_id.fit(docs.where(~out)), [F.col("doc_id"), out.alias("held_out")])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's perplexity under a model of the texts labelled as good, and whether it is kept."""
    good = _table(spark, folder, "labels").where("quality = 1")
    return quality_lm.judge_quality(_table(spark, folder, "documents"), good).drop("text_hash")
