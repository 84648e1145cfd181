"""Best-fit packing of documents into sequences of a fixed number of tokens.

Only a document longer than a sequence is cut, into whole sequences and a
rest.  Pieces are dealt to groups of bounded size, and each group packs its
own by best-fit decreasing.  Lower bounds from dual-feasible functions then
certify how many sequences the group needs.  A group above its bound hands
over the pieces of its loosest sequences, and every group hands over its one
loosest; these are dealt anew and packed again, until one group holds them
all or handing over no longer thins them out.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.llm.texts import chunks, with_columns
from ledgerlint.llm.tokens import word_tokenizer
from ledgerlint.plans.storage import checkpointed

CAPACITY = 4096
END_ID = 1  # closes each document
GROUP = 8_000  # pieces that one task packs
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def cut_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Each document's token ids and ``end_id``, cut every ``capacity`` ids; one row a piece.

    A null or empty text is a single piece of one token.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for rows, texts in (c for b in batches for c in chunks(b)):
            ids, ends = tokenizer.encode(texts)
            owner, piece, start, length, crc = [], [], [], [], []
            for i in range(len(texts)):
                own = np.append(ids[ends[i] : ends[i + 1]], end_id).astype("<u4")
                for k, at in enumerate(range(0, len(own), capacity)):
                    part = own[at : at + capacity]
                    owner.append(i)
                    piece.append(k)
                    start.append(at)
                    length.append(len(part))
                    crc.append(zlib.crc32(part))
            yield with_columns(
                rows.take(pa.array(owner)), ["doc_id"], piece=pa.array(piece, pa.int32()), start=pa.array(start),
                length=pa.array(length), ids_crc32=pa.array(crc),
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, PIECES)


def lower_bound(lengths: np.ndarray, capacity: int = CAPACITY) -> int:
    """A number of sequences below which no packing can go, the best of two families of functions."""
    size = np.arange(capacity + 1)
    count = np.bincount(lengths, minlength=capacity + 1)
    tokens = np.cumsum(count * size)
    above = len(lengths) - np.cumsum(count)
    # Pieces shorter than t count nothing, those that leave less than t free count as a whole sequence.
    t = np.arange(1, capacity // 2 + 1)
    best = int((above[capacity - t] - (-(tokens[capacity - t] - tokens[t - 1]) // capacity)).max(initial=0))
    for k in range(1, 21):  # rounds each length down to a k-th, but exact multiples of 1 / (k + 1)
        share = (k + 1) * size
        value = np.where(share % capacity == 0, k * size, share // capacity * capacity)
        best = max(best, -(-int((count * value).sum()) // (k * capacity)))
    return max(best, -(-int(tokens[-1]) // capacity))


def best_fit_decreasing(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the place there of each piece; each goes where it leaves the least room."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = n = 0  # rooms: bit r is set if some sequence has exactly r free
    for i, need in zip(order := np.argsort(-lengths, kind="stable").tolist(), lengths[order].tolist()):
        if fits := rooms >> need:
            room = need + (fits & -fits).bit_length() - 1
            into = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, into, n = capacity, n, n + 1
        sequence[i], offset[i] = into, capacity - room
        if room > need:
            with_room[room - need].append(into)
            rooms |= 1 << (room - need)
    return sequence, offset


def _packer(turn: int, last: bool, capacity: int) -> Callable[[tuple, pa.Table], pa.Table]:
    def pack(key: tuple, pieces: pa.Table) -> pa.Table:
        lengths = pieces.column("length").to_numpy()
        sequence, offset = best_fit_decreasing(lengths, capacity)
        used = np.bincount(sequence, lengths).astype(np.int64)
        gap = len(used) - lower_bound(lengths, capacity)
        loosest = np.argsort(used, kind="stable")[: 0 if last else 1 + 8 * gap]
        handed = np.isin(sequence, loosest[used[loosest] < capacity])
        first = (turn << 58) + (key[0].as_py() << 24)
        new = {"sequence_id": first + sequence, "offset": offset, "handed_over": handed}
        return pa.table({c: pieces.column(c) for c in pieces.column_names if c not in new and c != "part"} | new)

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group: int = GROUP) -> DataFrame:
    """Adds each piece's ``sequence_id`` and ``offset`` there; ``length`` is at most ``capacity``.

    Ties and repeated rows are pieces of their own.  No pieces give no rows.
    """
    rest, done = checkpointed(pieces), []
    count = rest.count()
    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes) + ", sequence_id bigint, offset bigint, handed_over boolean"
    for turn in range(31):
        parts = -(-count // group) or 1
        deal = F.pmod(F.xxhash64(F.lit(turn), *pieces.columns), F.lit(parts))
        packed = checkpointed(
            rest.select(*pieces.columns, deal.alias("part")).groupBy("part")
            .applyInArrow(_packer(turn, parts == 1, capacity), schema)
        )
        before, count = count, packed.where("handed_over").count()
        if count == 0 or 2 * count > before:
            done.append(packed)
            break
        done.append(packed.where("NOT handed_over"))
        rest = packed.where("handed_over")
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.drop("handed_over")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Packs whole documents (``doc_id``, ``text``) into as few sequences as it can; one row a piece."""
    return pack_pieces(cut_pieces(docs, tokenizer_path, capacity), capacity)
