"""Packing tokenised documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.tables import rank_within, stored
from farebox.llm.tokens import encoder

PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long, tie long"


class Slots(NamedTuple):
    """Places for the pieces of one length ranked ``rank`` and on, ``copies`` to a sequence."""

    length: int
    rank: int
    sequence: int
    copies: int
    offset: int


def plan_slots(counts: dict[int, int], capacity: int) -> list[Slots]:
    """Best-fit decreasing over a length histogram.

    Longest first, each piece goes to the open sequence with the least room that
    holds it. Sequences filled alike are handled together, so the work depends
    on the number of distinct lengths and not on the number of pieces.
    """
    room: dict[int, list[tuple[int, int, int]]] = defaultdict(list)  # room left: (first sequence, how many)
    rooms: list[int] = []
    plan: list[Slots] = []
    opened = 0

    def put(left: int, first: int, many: int) -> None:
        if left and many:
            if not room[left]:
                insort(rooms, left)
            room[left].append((first, many))

    for length in sorted(counts, reverse=True):
        todo, rank = counts[length], 0
        while todo:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                left = rooms[at]
                first, many = room[left].pop()
                if not room[left]:
                    rooms.pop(at)
            else:
                left, first = capacity, opened
                many = -(-todo // (capacity // length))
                opened += many
            copies = min(left // length, todo)
            full = min(many, todo // copies)
            plan.append(Slots(length, rank, first, copies, capacity - left))
            put(left - copies * length, first, full)
            put(left, first + full, many - full)
            rank += full * copies
            todo -= full * copies
    return plan


def token_pieces(documents: DataFrame, tokenizer_file: str, sequence_length: int, end_id: int = 0) -> DataFrame:
    """One row per piece: a document's ids and ``end_id``, cut only if longer than a sequence.

    All pieces of a cut document have the full length but the first, which takes the rest.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_file).encode, np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = encode(text.as_py() or "") + end
                total = len(ids) // 4
                cuts = [0, *range(total % sequence_length or sequence_length, total + 1, sequence_length)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return (
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(cut, "doc_id long, piece int, start long, length int, ids_crc32 long")
        .withColumn("tie", F.xxhash64("doc_id", "piece", "start", "ids_crc32"))
    )


def pack_documents(documents: DataFrame, tokenizer_file: str, sequence_length: int = 2048) -> DataFrame:
    """Place every document (doc_id, text) in training sequences of ``sequence_length`` tokens.

    A document is the ids of its text followed by id 0; a null text counts as
    empty. Returns one row per piece: doc_id, piece (from 0), start (the
    document's tokens before it), length, ids_crc32, sequence_id and offset.
    Pieces of a sequence follow each other without gaps from offset 0.

    Only the histogram of lengths, at most ``sequence_length`` numbers, is
    planned in one place. Pieces take the planned slots by their rank among
    those of equal length. Repeated documents are packed as often as they
    occur; an empty table gives an empty result.
    """
    pieces = stored(token_pieces(documents, tokenizer_file, sequence_length), "token-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = sorted(plan_slots(counts, sequence_length))
    table = np.array(plan or [(0, 0, 0, 1, 0)], dtype=np.int64)
    keys = (table[:, 0] << 48) + table[:, 1]

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch[c].to_numpy().astype(np.int64) for c in ("length", "rank"))
            slot = table[np.searchsorted(keys, (length << 48) + rank, side="right") - 1]
            nth = rank - slot[:, 1]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")),
                    pa.array(slot[:, 2] + nth // slot[:, 3]),
                    pa.array(slot[:, 4] + nth % slot[:, 3] * length),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    return (
        rank_within(pieces, "length", "tie", sum(counts.values()))
        .withColumn("length", F.col("length").cast("long"))
        .mapInArrow(
            place,
            "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
        )
    )
