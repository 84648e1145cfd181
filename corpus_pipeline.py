"""From raw documents to packed training sequences, one stage at a time.

``STAGES`` are applied in order.  Each gets the session, what the stage
before kept, and the input folder; the result is written and read again, so a
stage that stops can start over from its input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.llm import language_id, mixing, packing, quality_lm, simhash
from ledgerlint.llm.queries import tokenizer_path
from ledgerlint.plans.storage import checkpoint_root

DOCUMENT = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a letter, for which no language can be told, and names the language of those without one."""
    named = language_id.identify(docs, language_id.fit(docs), DOCUMENT)
    known = named.where(F.col("lang_pred") != language_id.UNKNOWN)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(DOCUMENT)


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that a model of the texts labelled as good finds repetitive or noisy."""
    good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1")
    return quality_lm.keep_good_text(docs, good).select(DOCUMENT)


def keep_first_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return simhash.keep_one_of_each_group(docs).select(DOCUMENT)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats and drops documents so that sources meet their targets."""
    return mixing.mixed_documents(docs).select(DOCUMENT)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document's tokens go in the training sequences."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_text),
    ("near duplicates", keep_first_of_near_duplicates),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the last one's result.

    Results are written below the folder that ``spark.checkpoint.dir`` names.
    """
    root = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
