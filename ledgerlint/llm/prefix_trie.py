"""The trie of all prefixes that conversations share.

Each turn becomes a digest, and a conversation is the string of its turns'
digests.  In the order of these strings every prefix is one stretch, so equal
ranges of them are shards whose tries meet only along the edges.  A shard
numbers its turns densely and packs its trie into the two arrays BASE and
CHECK: the child of node ``s`` by turn ``t`` is ``BASE[s] + t`` if CHECK there
holds ``s``.  The nodes that several shards hold are merged at the end.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint.plans.storage import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
DIGEST = 16  # bytes that stand for a turn
TURNS = 200_000  # that one task packs
NODES = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, sequence string, key string, parent_key string"
)
BEFORE, AFTER = 1, 2  # the last string of the shard before, and the first one of the shard after


class DoubleArray:
    """A trie's BASE and CHECK arrays; node 0 is the root."""

    def __init__(self, room: int) -> None:
        self.base = np.zeros(room + 1, np.int64)
        self.check = np.full(room + 1, -1, np.int64)
        self.check[0] = 0
        self.full = 1  # all places below are taken
        self.crowded = 1  # below, several children of one node hardly find places

    def _reach(self, end: int) -> None:
        if end > len(self.check):
            more = max(end, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1))

    def _next_free(self, count: int) -> np.ndarray:
        found, at = [np.empty(0, np.int64)], self.full
        while count > 0:
            end = at + 2 * count + 64
            self._reach(end)
            free = at + np.flatnonzero(self.check[at:end] < 0)[:count]
            found.append(free)
            count -= len(free)
            at = end if count else int(free[-1]) + 1
        self.full = at
        return np.concatenate(found)

    def _fit(self, offsets: np.ndarray) -> int:
        """The first place from which all offsets are free."""
        step = max(1, min(4_096, 1_000_000 // len(offsets)))
        while True:
            at = self.crowded
            self._reach(at + step + int(offsets[-1]) + 1)
            free = at + np.flatnonzero(self.check[at : at + step] < 0)
            fits = (self.check[free[:, None] + offsets] < 0).all(axis=1)
            if fits.any():
                return int(free[np.argmax(fits)])
            self.crowded = at + step

    def add(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Gives nodes without children theirs; both arrays are ordered by parent, then turn."""
        first = np.flatnonzero(np.diff(parents, prepend=-1))
        count = np.diff(np.append(first, len(parents)))
        for g in np.flatnonzero(count > 1)[np.argsort(-count[count > 1], kind="stable")]:
            own = turns[first[g] : first[g] + count[g]]
            start = self._fit(own - own[0])
            self.base[parents[first[g]]] = start - own[0]
            self.check[start + own - own[0]] = parents[first[g]]
        single = first[count == 1]
        places = self._next_free(len(single))
        self.base[parents[single]] = places - turns[single]
        self.check[places] = parents[single]

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The child of each node by a turn, -1 where there is none."""
        to = self.base[nodes] + turns
        known = (to > 0) & (to < len(self.check))
        return np.where(known & (self.check[np.where(known, to, 0)] == nodes), to, -1)


def dense_turns(digests: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """Numbers equal turns alike, in the order in which levels have them first, so that siblings' numbers are close."""
    order = np.argsort(depth, kind="stable")
    _, first, kind = np.unique(digests[order], return_index=True, return_inverse=True)
    number = np.empty(len(first), np.int64)
    number[np.argsort(first)] = np.arange(len(first))
    turns = np.empty(len(digests), np.int64)
    turns[order] = number[kind.ravel()]
    return turns


def build_trie(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[DoubleArray, np.ndarray, list[np.ndarray]]:
    """The trie of all sequences, the node of each turn, and each level's nodes."""
    trie, nodes, levels = DoubleArray(len(turns)), np.empty(len(turns), np.int64), []
    rows, at, depth = np.flatnonzero(lengths > 0), np.zeros(int((lengths > 0).sum()), np.int64), 0
    while len(rows):
        turn = turns[starts[rows] + depth]
        edges = np.unique(at << 32 | turn)
        trie.add(edges >> 32, edges & 0xFFFFFFFF)
        levels.append(trie.step(edges >> 32, edges & 0xFFFFFFFF))
        at = nodes[starts[rows] + depth] = trie.step(at, turn)
        depth += 1
        longer = lengths[rows] > depth
        rows, at = rows[longer], at[longer]
    return trie, nodes, levels


def _pack_shard(part: pa.Table) -> pa.Table:
    """A shard's nodes; those on the edge strings have a ``key`` and hold this shard's share only."""
    path, edge = part.column("path").to_pylist(), part.column("edge").to_numpy()
    copies = np.where(edge > 0, 0, part.column("copies").to_numpy())
    lengths = np.fromiter(map(len, path), np.int64, len(path)) // DIGEST
    starts = np.cumsum(lengths) - lengths
    depth = np.arange(lengths.sum()) - np.repeat(starts, lengths)
    digests = np.frombuffer(b"".join(path), f"V{DIGEST}")
    trie, nodes, levels = build_trie(dense_turns(digests, depth), starts, lengths)

    size = len(trie.check)
    n, least, words, level = (np.zeros(size, np.int64) for _ in range(4))
    least[:] = np.iinfo(np.int64).max
    np.add.at(n, nodes, np.repeat(copies, lengths))
    own = np.repeat(edge == 0, lengths)
    np.minimum.at(least, nodes[own], np.repeat(part.column("conv_id").to_numpy(), lengths)[own])
    words[nodes] = part.column("words").combine_chunks().flatten().to_numpy()
    level[nodes] = depth + 1
    n[0], least[0] = copies.sum(), part.column("conv_id").to_numpy()[edge == 0].min()

    keys, before = {}, np.zeros(size, bool)
    for row in np.flatnonzero(edge):  # the nodes of these strings belong to two shards or more
        on_path = np.append(0, nodes[starts[row] : starts[row] + lengths[row]])
        before[on_path] |= edge[row] == BEFORE
        digest = hashlib.md5()
        for i, node in enumerate(on_path.tolist()):
            digest.update(path[row][DIGEST * (i - 1) : DIGEST * i] if i else b"")
            if not n[node]:
                break
            keys[node] = digest.hexdigest()

    # What is counted once for a node is counted by the first shard that holds it.
    mine = (n > 0) & ~before
    children, leaves, saved = np.zeros(size, np.int64), np.zeros(size, np.int64), n * words - mine * words
    has_children = np.zeros(size, bool)
    for places in reversed(levels):
        above = trie.check[places]
        has_children[above] = True
        np.add.at(children, above, mine[places])
        leaves[places] += mine[places] & ~has_children[places]
        np.add.at(leaves, above, leaves[places])
        np.add.at(saved, above, saved[places])
    leaves[0] += mine[0] & ~has_children[0]

    found = np.append(0, np.unique(nodes[n[nodes] > 0]))
    above = trie.check[found]
    ends = np.full(size, -1)
    last = np.where(lengths > 0, nodes[np.maximum(starts + lengths - 1, 0)] if len(nodes) else 0, 0)
    ends[last[edge == 0]] = np.flatnonzero(edge == 0)
    of = ends[found]
    key = [keys.get(i) for i in found.tolist()]
    parent_key = [keys.get(i) if child else None for child, i in zip(found.tolist(), above.tolist())]
    known = np.array([k is None for k in parent_key]) & (found > 0)
    return pa.table({
        "conv_id": least[found], "depth": level[found], "parent_conv_id": pa.array(least[above], mask=~known),
        "n_convs": n[found], "n_children": children[found], "n_leaves": leaves[found], "saved_tokens": saved[found],
        "sequence": part.column("sequence").combine_chunks().take(pa.array(of, mask=of < 0)),
        "key": pa.array(key, pa.string()), "parent_key": pa.array(parent_key, pa.string()),
    })


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path``, ``words`` and ``sequence`` of each conversation; equal sequences of turns have one ``sequence``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are
    ordered by ``turn``, null first, equal ones by digest; a null role or text
    counts as empty.  ``conversations`` can name a ``conv_id`` that has no
    turns.  Rows without a ``conv_id`` are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        F.col("turn").isNotNull(), "turn", F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
        F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"),
    )
    rows = turns.select("conv_id", turn.alias("own"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    held = rows.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(
        F.array_sort(F.collect_list("own")).alias("own")
    )
    joined = held.select("conv_id", F.unhex(F.array_join("own.digest", "")).alias("path"), F.col("own.words").alias("words"))
    return joined.withColumn("sequence", F.md5("path"))


def _shards(sequences: DataFrame, turns: int) -> DataFrame:
    """Distinct strings dealt to shards by ranges, each with the neighbours' nearest strings."""
    distinct = checkpointed(
        sequences.groupBy("path", "words", "sequence").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    )
    total = distinct.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    ranged = checkpointed(
        distinct.repartitionByRange(-(-total // turns) or 1, "path").withColumns({"shard": F.spark_partition_id(), "edge": F.lit(0)})
    )
    in_order = Window.orderBy("shard")  # one row a shard
    edges = ranged.groupBy("shard").agg(
        F.min(F.struct("path", "words")).alias("first"), F.max(F.struct("path", "words")).alias("last")
    ).select(
        "shard", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after")
    )
    for side, code in (("before", BEFORE), ("after", AFTER)):
        ranged = ranged.unionByName(
            edges.where(F.col(side).isNotNull()).select("shard", f"{side}.*", F.lit(code).alias("edge")), allowMissingColumns=True
        )
    return ranged


def prefix_nodes(sequences: DataFrame, turns: int = TURNS) -> DataFrame:
    """One row for each distinct run of first turns, the empty one included; takes what ``turn_sequences`` returns.

    Returns ``conv_id``, the smallest one that starts so; ``depth`` in turns;
    ``parent_conv_id``, the ``conv_id`` of the run without its last turn, null
    for the empty run; ``n_convs``, how many conversations start so;
    ``n_children``; ``n_leaves`` and ``saved_tokens`` over the run and all
    longer ones, tokens being the words of a last turn that need not be stored
    again; and ``sequence``, that of the conversations that end here, if any.
    No conversations give no rows.
    """
    schema = [c.split()[0] for c in NODES.split(", ")]
    packed = checkpointed(_shards(sequences, turns).groupBy("shard").applyInArrow(_pack_shard, NODES))
    merged = checkpointed(packed.where("key IS NOT NULL").groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.lit(None).cast("bigint").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("sequence").alias("sequence"), F.max("parent_key").alias("parent_key"),
    ).select(schema))
    every = packed.where("key IS NULL").unionByName(merged)
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent id"))
    below = every.where("parent_key IS NOT NULL").join(parents, "parent_key").withColumn("parent_conv_id", F.col("parent id"))
    nodes = every.where("parent_key IS NULL").select(schema).union(below.select(schema))
    return nodes.drop("key", "parent_key")

