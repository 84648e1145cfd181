"""Mixes sources to target weights by fitting each source's budget of words.

Targets share a budget by weight, and none may exceed a number of times its
source's size.  A source gives each document as often as its target holds the
source whole.  For the rest of the target, documents are counted by exact
length, most lengths give an even share, and a bounded-knapsack table over
the counts left closes the gap.  Which documents of a length are taken is
decided by a seeded hash, so runs agree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint.llm.texts import rows_of
from ledgerlint.plans.storage import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 256  # parts that a length's documents are numbered in, however many there are


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``target`` for each row (``source``, ``source_size``): ``share`` of all sizes by weight.

    Weights repeat along the sources' order by code point, null last.  What a
    source cannot hold at ``most`` times its size is shared by the others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
    # In order of room for each unit of weight, the full sources are the first ones.
    room = F.lit(float(most)) * F.col("source_size")
    order = Window.orderBy(room / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum(room).over(before), F.lit(0.0))
    level = left / F.sum("weight").over(after)  # words for each unit of weight, if all before are full
    stated = ranked.withColumn("room", room).withColumn("level", level)
    stated = stated.withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("room"), F.col("level"))).over(everything))
    target = F.least("room", F.coalesce(F.col("level") * F.col("weight"), F.col("room")))
    return stated.select("source", "source_size", target.alias("target"))


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take, so that their words come as near ``budget`` as can be found.

    An even share of each length leaves a gap of a few of the longest
    documents; reachable sums up to that gap are tabled over the counts left.
    """
    total = int((lengths * counts).sum())
    if total <= budget:
        return counts.copy()
    longest = int(lengths.max())
    share = max(0.0, (budget - 4 * longest) / total)
    take = np.floor(counts * share).astype(np.int64)
    gap = budget - int((lengths * take).sum())
    for i in np.argsort(-lengths):  # what rounding down left over, down to the table's size
        more = min(int(counts[i] - take[i]), max(0, gap - 4 * longest) // int(lengths[i]))
        take[i] += more
        gap -= more * int(lengths[i])
    reached_by = np.full(gap + 1, -1, np.int32)  # the item that first reached each sum
    reached = np.zeros(gap + 1, bool)
    reached[0] = True
    items: list[tuple[int, int]] = []
    for i in np.argsort(-lengths):
        spare, step = int(counts[i] - take[i]), 1
        while spare > 0 and not reached[gap]:
            n = min(step, spare)
            words = n * int(lengths[i])
            if words <= gap:
                new = np.flatnonzero(reached[: gap + 1 - words] & ~reached[words:]) + words
                reached[new] = True
                reached_by[new] = len(items)
                items.append((int(i), n))
            spare, step = spare - n, 2 * step
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, n = items[reached_by[at]]
        take[i] += n
        at -= n * int(lengths[i])
    return take


def _fit(source: pd.DataFrame) -> pd.DataFrame:
    # A null source is a group like any other; its key is the row's own column.
    budget = int(round(source["rest"].iloc[0]))
    source["picked"] = fit_budget(source["size"].to_numpy(), source["documents"].to_numpy(), budget)
    return source[["source_key", "size", "picked"]]


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 17
) -> DataFrame:
    """How many words the mix takes of each document (``doc_id``, ``text``, ``source``).

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``,
    ``target``, ``copies``, ``taken`` = ``copies`` x ``size``, and
    ``text_hash``, which tells rows without an id apart.  Null texts
    have size 0 and are taken whole times only.  Repeated rows count as rows
    of their own.  No documents give no rows.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))  # equal for null sources too
    text_hash = F.xxhash64("text")
    drawn = F.xxhash64(F.lit(seed), "doc_id", text_hash)
    rows = checkpointed(
        docs.select(
            "doc_id", "source", text_hash.alias("text_hash"), key.alias("source_key"), drawn.alias("drawn"),
            F.pmod(drawn, F.lit(BUCKETS)).alias("bucket"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)).cast("bigint"), F.lit(0).cast("bigint")).alias("size"),
        )
    )
    counted = checkpointed(rows.groupBy("source_key", "source", "size", "bucket").agg(F.count("*").alias("documents")))
    sizes = counted.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    # A hair is added before rounding down, as a full source's target is an exact multiple.
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    targets = checkpointed(
        source_targets(sizes, weights, share, most)
        .withColumn("whole", whole).withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))
        .withColumn("source_key", key).drop("source")
    )
    picked = (
        counted.where("size > 0").groupBy("source_key", "size").agg(F.sum("documents").alias("documents"))
        .join(targets.select("source_key", "rest"), "source_key").groupBy("source_key")
        .applyInPandas(_fit, "source_key string, size bigint, picked bigint")
    )
    # Documents of one length are numbered bucket by bucket, so that a common length is not one task's work.
    by_length = Window.partitionBy("source_key", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    numbered = Window.partitionBy("source_key", "size", "bucket").orderBy("drawn", "doc_id")
    quota = counted.withColumn("before", F.coalesce(F.sum("documents").over(by_length), F.lit(0)))
    quota = quota.join(picked, ["source_key", "size"]).where("picked > before").select(
        "source_key", "size", "bucket", (F.col("picked") - F.col("before")).alias("quota")
    )
    extra: Column = F.when(F.row_number().over(numbered) <= F.coalesce("quota", F.lit(0)), 1).otherwise(0)
    return (
        rows.join(quota, ["source_key", "size", "bucket"], "left").withColumn("extra", extra)
        .join(targets, "source_key")
        .withColumn("copies", (F.col("whole") + F.col("extra")).cast("int"))
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), "text_hash")
    )


def mixed_documents(docs: DataFrame, **how) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them; ``how`` goes to ``mix_sources``."""
    copies = mix_sources(docs, **how).groupBy("doc_id", "text_hash").agg(F.sum("copies").cast("int").alias("copies taken"))
    once = rows_of(docs.dropDuplicates(["doc_id", "text"]), copies.where("`copies taken` > 0"), "inner")
    repeated = once.withColumn("copy taken", F.explode(F.sequence(F.lit(1), F.col("copies taken"))))
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])
