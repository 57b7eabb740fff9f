"""Removing long passages that occurred before, anywhere in the corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.suffixes import ranges, repeated_rows, suffix_array
from farebox.llm.tables import stored
from farebox.llm.text_arrays import mix, text_slices

# Bytes hashed together to pick an anchor inside each window.
ANCHOR_BYTES = 32
# Bytes of pieces whose suffixes are sorted together.
BLOCK_BYTES = 500_000
# Bytes of text whose windows are taken apart together.
SLICE_BYTES = 500_000
# Occurrences above which an anchor's windows are dealt out one by one.
BUSY = 5_000

# A document is known by its id and a hash of its text, since ids may repeat.
RUNS = "id long, print long, anchor long, start long, windows int"
PIECES = "key long, id long, print long, start long, windows int, piece binary"


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The windows of ``length`` bytes of some documents, in runs with a common anchor.

    A window's anchor is the smallest hash of its ``ANCHOR_BYTES``-byte strings,
    so equal windows have equal anchors wherever they are. Returns each run's
    anchor, document number, first window and number of windows, and whether
    the anchor occurs more than once inside the run.
    """
    grams = length - ANCHOR_BYTES + 1
    n = max(0, len(data) - ANCHOR_BYTES + 1)
    eight = np.ndarray((max(0, len(data) - 7),), "<u8", np.ascontiguousarray(data), strides=(1,)) if n else data[:0]
    gram = np.zeros(n, dtype=np.uint64)
    for i, factor in enumerate((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)):
        gram += eight[8 * i : 8 * i + n] * np.uint64(factor)
    gram = mix(gram)
    least, reach = gram, 1
    while reach < grams:
        step = min(reach, grams - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    start, doc = ranges(offsets[:-1], np.maximum(offsets[1:] - length + 1, offsets[:-1]))
    value = least[start]
    new = np.ones(len(start), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new)
    windows = np.diff(np.append(first, len(start)))
    inner = windows > grams
    short = np.flatnonzero(~inner)
    if len(short):
        reach = windows[short] + grams - 1
        at, _ = ranges(start[first[short]], start[first[short]] + reach)
        again = gram[at] == np.repeat(value[first[short]], reach)
        inner[short] = np.add.reduceat(again, np.cumsum(reach) - reach, dtype=np.int32) > 1
    return mix(value[first]), doc[first], start[first] - offsets[doc[first]], windows, inner


def _vote(buckets: int, length: int):
    """Deal each slice's anchors to buckets: one entry per anchor, and the runs already known to repeat."""

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.stack([batch[c].to_numpy() for c in ("id", "print")])
            for part in text_slices(batch["text"], limit=SLICE_BYTES):
                anchor, doc, start, windows, inner = anchored_runs(part.data, part.offsets, length)
                _, at, which, count = np.unique(anchor, return_index=True, return_inverse=True, return_counts=True)
                sure = (count[which] > 1) | inner
                entry = np.zeros((4, len(anchor)), dtype=np.uint32)
                entry[0], entry[1], entry[2], entry[3] = anchor >> np.uint64(32), doc, start, windows
                bucket = (anchor & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)
                votes = entry[:, at]
                votes[3, sure[at]] = 0
                rows = []
                for known, found, where in ((False, votes, bucket[at]), (True, entry[:, sure], bucket[sure])):
                    order = np.argsort(where, kind="stable")
                    bounds = np.searchsorted(where[order], np.arange(buckets + 1))
                    for b in np.flatnonzero(np.diff(bounds)).tolist():
                        own = found[:, order[bounds[b] : bounds[b + 1]]]
                        docs, own[1] = np.unique(own[1], return_inverse=True)
                        rows.append((b, known, ids[:, part.first + docs].astype("<i8").tobytes(), own.tobytes()))
                kinds = [pa.int32(), pa.bool_(), pa.binary(), pa.binary()]
                columns = zip(*rows, strict=True) if rows else [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["bucket", "known", "docs", "runs"]
                )

    return deal


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs whose anchor several slices have; rows arrive ordered by bucket."""

    def read(row: tuple) -> tuple[np.ndarray, np.ndarray]:
        entry = np.frombuffer(row[3], dtype=np.uint32).reshape(4, -1)
        return np.frombuffer(row[2], dtype="<i8").reshape(2, -1)[:, entry[1]], entry

    def runs(bucket: int, docs: np.ndarray, entry: np.ndarray) -> pa.RecordBatch:
        anchor = (np.int64(bucket) << 32) | entry[0].astype(np.int64)
        columns = [*map(pa.array, docs), pa.array(anchor), pa.array(entry[2].astype(np.int64)), pa.array(entry[3].astype(np.int32))]
        return pa.RecordBatch.from_arrays(columns, ["id", "print", "anchor", "start", "windows"])

    def repeated(bucket: int, votes: list[tuple]) -> pa.RecordBatch:
        docs, entry = (np.concatenate(x, axis=-1) for x in zip(*votes, strict=True))
        _, which, count = np.unique(entry[0], return_inverse=True, return_counts=True)
        keep = (count[which] > 1) & (entry[3] > 0)
        return runs(bucket, docs[:, keep], entry[:, keep])

    bucket, votes = None, []
    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("bucket", "known", "docs", "runs")), strict=True):
            if row[0] != bucket and votes:
                yield repeated(bucket, votes)
                votes = []
            bucket = row[0]
            if row[1]:
                yield runs(bucket, *read(row))
            else:
                votes.append(read(row))
    if votes:
        yield repeated(bucket, votes)


def _pieces_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [*[pa.int64()] * 4, pa.int32(), pa.binary()]
    columns = zip(*rows, strict=True) if rows else [()] * 6
    names = ["key", "id", "print", "start", "windows", "piece"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def _first_of_equals(rows: Iterable[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Of pieces with equal key and bytes, the one that occurs first; and the others, which are repeats.

    The same place in a repeated row counts as one.
    """
    first: dict[tuple, tuple] = {}
    repeats = []
    for row in rows:
        mark = (row[0], row[5])
        other = first.setdefault(mark, row)
        if other[1:4] != row[1:4]:
            if row[1:4] < other[1:4]:
                first[mark], row = row, other
            repeats.append((*row[:5], None))
    return list(first.values()), repeats


def _cut(length: int):
    """Cut each document's repeated runs out of its text as pieces for the exact comparison."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            ids = zip(batch["id"].to_pylist(), batch["print"].to_pylist(), strict=True)
            for own, text, runs in zip(ids, batch["text"], batch["runs"].to_pylist(), strict=True):
                data = text.as_buffer().to_pybytes() if runs and text.is_valid else b""
                for run in runs or ():
                    start, windows = run["start"], run["windows"]
                    if run["busy"]:
                        for at in range(start, start + windows):
                            window = data[at : at + length]
                            key = int.from_bytes(hashlib.blake2b(window, digest_size=8).digest(), "little", signed=True)
                            rows.append((key, *own, at, 1, window))
                    else:
                        rows.append((run["anchor"], *own, start, windows, data[start : start + windows + length - 1]))
            pieces, repeats = _first_of_equals(rows)
            yield _pieces_batch(pieces + repeats)

    return cut


def repeated_windows(pieces: list[tuple], length: int) -> Iterator[tuple[int, int, int, int]]:
    """Windows of some pieces that occur earlier in them, in runs: id, print, first start and number."""
    sizes = np.array([len(p[5]) + 1 for p in pieces])
    data = np.zeros(int(sizes.sum()), dtype=np.int16)  # 0 ends each piece
    ends = np.cumsum(sizes)
    text = np.ones(len(data), dtype=bool)
    text[ends - 1] = False
    data[text] = np.frombuffer(b"".join(p[5] for p in pieces), dtype=np.uint8).astype(np.int16) + 1
    order, _, _ = suffix_array(data, length)
    same = np.zeros(len(data), dtype=bool)
    same[repeated_rows(data, order, length)] = True
    group = np.cumsum(~same)
    keep = same | np.append(same[1:], False)
    position, group = order[keep], group[keep]
    piece = np.searchsorted(ends, position, side="right")
    inside = position + length < ends[piece]
    position, group, piece = position[inside], group[inside], piece[inside]
    owners = sorted({p[1:3] for p in pieces})
    number = {owner: i for i, owner in enumerate(owners)}
    doc = np.array([number[p[1:3]] for p in pieces])[piece]
    start = np.array([p[3] for p in pieces])[piece] + position - (ends - sizes)[piece]
    by_place = np.lexsort((start, doc, group))
    later = np.zeros(len(group), dtype=bool)
    later[1:] = group[by_place][1:] == group[by_place][:-1]
    doc, start = doc[by_place][later], start[by_place][later]
    in_order = np.lexsort((start, doc))
    doc, start = doc[in_order], start[in_order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)
    first, last = start[new], start[np.append(new[1:], True)] if len(start) else start
    runs = zip(doc[new].tolist(), first.tolist(), (last - first + 1).tolist(), strict=True)
    return ((*owners[d], at, many) for d, at, many in runs)


def _match(length: int):
    """Find repeated windows among the pieces; rows arrive ordered by key and keys stay whole."""

    def repeats_itself(piece: bytes, windows: int) -> bool:
        """Whether two windows of a piece may be equal: bytes that all of them hold then occur again."""
        return windows + 16 > length or piece.find(piece[windows - 1 : windows + 15], windows) >= 0

    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def settle(rows: list[tuple]) -> pa.RecordBatch:
            pieces, repeats = _first_of_equals(rows)
            alone: dict[int, int] = {}
            for p in pieces:
                alone[p[0]] = alone.get(p[0], 0) + 1
            pieces = [p for p in pieces if alone[p[0]] > 1 or repeats_itself(p[5], p[4])]
            found = repeated_windows(pieces, length) if pieces else ()
            return _pieces_batch(repeats + [(0, *run, None) for run in found])

        rows, size = [], 0
        for batch in batches:
            done = []
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row[5] is None:
                    done.append(row)
                    continue
                if size > BLOCK_BYTES and row[0] != rows[-1][0]:
                    yield settle(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[5])
            yield _pieces_batch(done)
        yield settle(rows)

    return match


def widen(data: bytes, start: int, end: int) -> tuple[int, int]:
    """A stretch of UTF-8 bytes that takes in the characters it begins and ends within."""
    while 0 < start < len(data) and data[start] & 0xC0 == 0x80:
        start -= 1
    while end < len(data) and data[end] & 0xC0 == 0x80:
        end += 1
    return start, end


def _remove(length: int, whole_characters: bool):
    """What is left of each document without its repeated windows."""

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, left = [], [], [], []
            for text, repeats, copy in zip(batch["text"], batch["repeats"], batch["copy"].to_pylist(), strict=True):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                kept, end, own = [], 0, []
                if copy and len(data) >= length:
                    own, end = [{"start": 0, "end": len(data)}], len(data)
                elif repeats.is_valid and len(repeats):
                    start, windows = (repeats.values.field(k).to_numpy() for k in ("start", "windows"))
                    order = np.argsort(start, kind="stable")
                    start, last = start[order], np.maximum.accumulate((start + windows + length - 1)[order])
                    new = np.append(True, start[1:] > last[:-1])
                    for a, b in zip(start[new].tolist(), last[np.append(new[1:], True)].tolist(), strict=True):
                        if whole_characters:
                            a, b = widen(data, a, b)
                        if own and a <= end:
                            own[-1]["end"] = b
                        else:
                            kept.append(data[end:a])
                            own.append({"start": a, "end": b})
                        end = b
                kept.append(data[end:])
                sizes.append(len(data))
                left.append(b"".join(kept))
                removed.append(len(data) - len(left[-1]))
                spans.append(own)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, kind)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(left, pa.binary()), batch["document"]],
                ["n_bytes", "n_removed", "spans", "kept", "document"],
            )

    return remove


def without_repeats(documents: DataFrame, length: int = 100, whole_characters: bool = False) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts earlier.

    Earlier means in a document with a smaller doc_id, or before it in the same
    one; strings overlap freely and are judged on the documents as given. Rows
    may share a doc_id or have none (null comes first): they are ordered by a
    hash of their texts, and of a repeated row one stays whole.
    Returns doc_id, n_bytes, n_removed, spans (start and end of each removed
    stretch), kept (the remaining UTF-8 bytes) and document (all other columns
    of the row). Texts shorter than ``length`` and empty ones stay as they are;
    null counts as empty. With ``whole_characters``, a character of which a byte
    goes is removed whole, so that what remains is valid text.

    Windows are first grouped by an anchor that equal windows share. Runs of
    windows whose anchor occurs once in the corpus are unique. The others are
    cut out, copies of the same piece are merged, and the rest is matched
    exactly on a Burrows-Wheeler transform.
    """
    text = F.col("text").cast("string")
    whole = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("id"),
        F.xxhash64(text).alias("print"),
        text.alias("text"),
        F.struct(*[c for c in documents.columns if c != "text"]).alias("document"),
    )
    row = ["id", "print"]
    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    votes = whole.select(*row, "text").mapInArrow(_vote(buckets, length), "bucket int, known boolean, docs binary, runs binary")
    runs = stored(
        votes.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(_count, RUNS), "repeated-anchors"
    )
    busy = runs.groupBy("anchor").count().where(F.col("count") > BUSY).select("anchor", F.lit(True).alias("busy"))
    by_document = (
        runs.join(busy, "anchor", "left")
        .groupBy(*row)
        .agg(F.collect_set(F.struct("anchor", "start", "windows", F.coalesce("busy", F.lit(False)).alias("busy"))).alias("runs"))
    )
    # Both joins take the same columns of all documents, so that Spark moves the texts only once.
    pieces = whole.join(by_document, row, "left").mapInArrow(_cut(length), PIECES)
    keyed = pieces.withColumn("_to", F.when(F.col("piece").isNull(), F.col("id")).otherwise(F.col("key")))
    repeats = (
        keyed.repartition("_to")
        .drop("_to")
        .sortWithinPartitions("key")
        .mapInArrow(_match(length), PIECES)
        .groupBy(*row)
        .agg(F.collect_set(F.struct("start", "windows")).alias("repeats"))
    )
    seen = F.count(F.lit(1)).over(Window.partitionBy(*row).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = whole.join(repeats, row, "left").select("text", "repeats", (seen > 1).alias("copy"), "document")
    kind = joined.schema["document"].dataType.simpleString()
    left = joined.mapInArrow(
        _remove(length, whole_characters),
        f"n_bytes long, n_removed long, spans array<struct<start:long,end:long>>, kept binary, document {kind}",
    )
    return left.select(F.col("document.doc_id").cast("long").alias("doc_id"), "*")
