"""Counts of products that are held together, for baskets of any number and size.

Products are numbered, so that the counts of one product with all others are
an array.  A task keeps such arrays for a part of the products and reads every
basket that holds one of them; pairs themselves are never written or shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.operators.row_ids import assign_dense_ids
from ledgerlint.plans.storage import checkpointed

CELLS = 1 << 26  # counts that a task keeps, of 4 bytes each
ITEMS = 1 << 22  # products in baskets that a task counts at once
ROWS = 64  # products whose pairs are returned at once
PAIRS = pa.schema([("product", pa.int32()), ("other", pa.int32()), ("shared", pa.int64())])
# Which products to keep, given a product, its counts with each product, and how many baskets hold each.
Keep = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def number_products(holdings: DataFrame, least: int = 1) -> DataFrame:
    """``stock_code``, ``product`` (from 0, in binary order of the codes) and ``held``, its rows in ``holdings``.

    Products with fewer than ``least`` rows are left out.
    """
    counts = holdings.where(F.col("stock_code").isNotNull()).groupBy("stock_code").agg(F.count(F.lit(1)).alias("held"))
    counts = counts.where(F.col("held") >= least)
    start = F.rpad(F.hex(F.substring(F.encode("stock_code", "utf-8"), 1, 7)), 14, "0")
    counts = checkpointed(counts.withColumn("start", F.conv(start, 16, 10).cast("bigint")))
    numbered = assign_dense_ids(counts, "start", ["stock_code"], "product")
    return checkpointed(numbered.select("stock_code", (F.col("product") - 1).cast("int").alias("product"), "held"))


def _add(shared: np.ndarray, flat: np.ndarray, lengths: np.ndarray, part: int, parts: int) -> None:
    """Count the baskets that ``flat`` holds one after the other."""
    ends = np.cumsum(lengths)
    baskets = [flat[a:b] for a, b in zip((ends - lengths).tolist(), ends.tolist())]
    own = np.flatnonzero(flat % parts == part)
    own = own[np.argsort(flat[own], kind="stable")]
    row, basket = flat[own] // parts, np.repeat(np.arange(len(lengths)), lengths)[own]
    cuts = np.flatnonzero(np.diff(row, prepend=-1, append=-1)).tolist()
    for a, b in zip(cuts, cuts[1:]):
        met = np.concatenate([baskets[i] for i in basket[a:b].tolist()])
        shared[row[a]] += np.bincount(met, minlength=shared.shape[1]).astype(shared.dtype)


def _counter(n: int, parts: int, keep: Keep, items: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shared, held, waiting, size = 0, None, np.zeros(n, np.int64), [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if shared is None:
                part = batch.column("part")[0].as_py()
                shared = np.zeros((len(range(part, n, parts)), n), np.int32)
            flat = batch.column("products").flatten().to_numpy()
            lengths = batch.column("products").value_lengths().to_numpy()
            total = batch.column("held").fill_null(0).to_numpy()
            # A product's total comes as a basket of its own, which adds to no pair.
            held[flat[(np.cumsum(lengths) - lengths)[total > 0]]] = total[total > 0]
            waiting.append((flat, lengths))
            size += len(flat)
            if size >= items:
                _add(shared, *map(np.concatenate, zip(*waiting)), part, parts)
                waiting, size = [], 0
        if waiting:
            _add(shared, *map(np.concatenate, zip(*waiting)), part, parts)
        for first in range(0, 0 if shared is None else len(shared), ROWS):
            found = []
            for row in range(first, min(first + ROWS, len(shared))):
                product = part + row * parts
                shared[row, product] = 0
                others = keep(product, shared[row], held)
                found.append((np.full(len(others), product, np.int32), others.astype(np.int32), shared[row, others].astype(np.int64)))
            yield pa.record_batch([np.concatenate(column) for column in zip(*found)], schema=PAIRS)

    return count


def shared_baskets(
    holdings: DataFrame, products: DataFrame, keep: Keep, cells: int = CELLS, items: int = ITEMS
) -> DataFrame:
    """``product``, ``other`` and ``shared``: how many baskets hold both, for the pairs that ``keep`` picks.

    ``holdings`` has distinct rows of ``basket`` and ``product``; ``products``
    comes from :func:`number_products`.
    """
    n = products.count()
    parts = max(1, math.ceil(n * n / cells))
    baskets = holdings.where(F.col("basket").isNotNull()).groupBy("basket").agg(F.collect_list("product").alias("products"))
    own = F.array_distinct(F.transform("products", lambda p: p % parts))
    dealt = baskets.select(F.explode(own).alias("part"), "products", F.lit(None).cast("bigint").alias("held"))
    totals = products.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.array("product").alias("products"), "held")
    met = dealt.unionByName(totals).repartitionById(parts, "part")
    return met.mapInArrow(_counter(n, parts, keep, items), "product int, other int, shared bigint")
