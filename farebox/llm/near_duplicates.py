"""Near-duplicate documents by circulant MinHash, confirmed on their full shingle sets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from math import comb
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.components import connected_components
from farebox.llm.tables import stored
from farebox.llm.text_arrays import NOT_SPACE, mix, span_hashes, text_slices

SHINGLE_WORDS = 5
# Sets alike in 85 % of their union share no band in fewer than one case in a million.
BANDS, ROWS = 24, 5
# Documents of a family that meet in one tile, as probes and as members.
BLOCK = 1_000
# Copies of one text are named in this many parts, as they may be most documents.
PARTS = 64


def _scramble(x: np.ndarray, a: int, b: int) -> np.ndarray:
    """A permutation of the 32-bit integers, in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(a)
    x ^= x >> np.uint32(15)
    x *= np.uint32(b)
    x ^= x >> np.uint32(16)
    return x


def circulant_minhash(elements: np.ndarray, coordinates: int) -> np.ndarray:
    """MinHash coordinates of a set of 64-bit elements from two permutations.

    The first permutation spreads the elements over the 32-bit circle; the
    second, shifted by one place for each further coordinate, orders them.
    """
    low = np.full(coordinates, 0xFFFFFFFF, dtype=np.uint32)
    spread = _scramble((elements >> np.uint64(32)).astype(np.uint32), 0x85EBCA6B, 0xC2B2AE35)
    shifts = np.arange(coordinates, dtype=np.uint32)[:, None]
    for at in range(0, len(spread), 512):
        block = _scramble(spread[None, at : at + 512] + shifts, 0x7FEB352D, 0x846CA68B)
        np.minimum(low, block.min(axis=1), out=low)
    return low


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, as sorted 64-bit hashes.

    A text of fewer words than a shingle has its whole word sequence as one; one without words has none.
    """
    for part in text_slices(column, lower=True):
        start, end, first = part.words(NOT_SPACE)
        words = span_hashes(part.data, start, end)
        sums, factor = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), dtype=np.uint64), 1
        for i in range(SHINGLE_WORDS):
            sums += words[i : len(sums) + i] * np.uint64(factor)
            factor = factor * 0x9E3779B97F4A7C15 % 2**64
        sums = mix(sums)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= SHINGLE_WORDS:
                found = np.sort(sums[a : b - SHINGLE_WORDS + 1])
                keep = np.ones(len(found), dtype=bool)
                np.not_equal(found[1:], found[:-1], out=keep[1:])
                yield found[keep]
            else:
                own = words[a:b] * np.arange(1, 2 * (b - a), 2, dtype=np.uint64)
                yield mix(own.sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a)) if b > a else own


def _signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, prints, sketches, bands = [], [], [], []
        for found in shingle_sets(batch["text"]):
            key, low = np.arange(BANDS, dtype=np.uint64), circulant_minhash(found, BANDS * ROWS)
            for row in low.reshape(BANDS, ROWS).T:
                key = mix(key + row)
            sizes.append(len(found))
            sketches.append(low.astype(np.uint8).tobytes())
            prints.append(np.array([found.sum(dtype=np.uint64), mix(found).sum(dtype=np.uint64)]).tobytes())
            bands.append(key)
        flat = np.concatenate(bands).view(np.int64) if bands else np.zeros(0, np.int64)
        ends = np.arange(0, len(flat) + 1, BANDS, dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                pa.array(sizes, pa.int64()),
                pa.array(prints, pa.binary()),
                pa.array(sketches, pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
            ],
            ["doc_id", "n_shingles", "print", "sketch", "bands"],
        )


def least_agreeing(percent: int) -> int:
    """How many coordinates sets alike in ``percent`` of their union share, but for one case in a hundred million."""
    alike, n, fewer = percent / 100, BANDS * ROWS, 0.0
    for shared in range(n):
        fewer += comb(n, shared) * alike**shared * (1 - alike) ** (n - shared)
        if fewer > 1e-8:
            return shared
    return n


def likely_linked(
    labels: np.ndarray, probes: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, percent: int
) -> np.ndarray:
    """Which documents of a tile may have a link between a probe and another label, by the last bytes of their coordinates."""
    likely, least = np.zeros(len(labels), dtype=bool), least_agreeing(percent)
    for i in np.flatnonzero(probes):
        fits = np.minimum(sizes, sizes[i]) * 100 >= percent * np.maximum(sizes, sizes[i])
        near = np.flatnonzero(fits & (labels != labels[i]))
        near = near[(sketches[near] == sketches[i]).sum(axis=1) >= least]
        likely[near] = True
        likely[i] |= len(near) > 0
    return likely


def tile_links(
    ids: np.ndarray, labels: np.ndarray, probes: np.ndarray, sets: list[np.ndarray], percent: int
) -> list[tuple[int, int]]:
    """Links between the probes and all documents of a tile, one for each two labels they join.

    A probe whose possible partners all bear its own label by now is skipped.
    """
    sizes, labels, links = np.array([len(s) for s in sets]), labels.copy(), []
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    marked = np.zeros(flat.max(initial=0) + 1, dtype=np.int32)
    for i in np.flatnonzero(probes):
        fits = np.minimum(sizes, sizes[i]) * 100 >= percent * np.maximum(sizes, sizes[i])
        if not (fits & (labels != labels[i])).any():
            continue
        own = flat[starts[i] : starts[i] + sizes[i]]
        marked[own] = 1
        shared = np.add.reduceat(marked[flat], starts)
        marked[own] = 0
        linked = np.flatnonzero((shared * 100 >= percent * (sizes + sizes[i] - shared)) & (labels != labels[i]))
        for label, at in zip(*np.unique(labels[linked], return_index=True), strict=True):
            links.append((int(ids[i]), int(ids[linked[at]])))
            labels[labels == label] = labels[i]
    return links


def _compare(groups: DataFrame, sketches: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the probes and the other members of each group, on full shingle sets.

    ``groups`` has family, doc_id, label and probe. A large family is cut into
    blocks of probes and of members; each two blocks meet in one tile. Sketches
    meet first, and only documents that are likely to have a link there bring their texts.
    """
    blocks = groups.groupBy("family").agg(
        F.ceil(F.count_if("probe") / BLOCK).alias("p"), F.ceil(F.count(F.lit(1)) / BLOCK).alias("m")
    )
    tiles = """
        concat(
            transform(sequence(0L, p - 1), x -> struct(x AS i, own_m AS j, probe AND x = own_p AS probe)),
            if(probe, transform(filter(sequence(0L, m - 1), x -> x != own_m),
                                x -> struct(own_p AS i, x AS j, true AS probe)), array())
        )"""
    placed = (
        groups.join(sketches, "doc_id")
        .join(blocks.where("p > 0"), "family")
        .withColumn("own_p", F.expr("pmod(xxhash64(doc_id, 1), p)"))
        .withColumn("own_m", F.expr("pmod(xxhash64(doc_id, 2), m)"))
        .select("family", "doc_id", "label", "n_shingles", "sketch", F.expr(f"inline({tiles})"))
        .select("doc_id", "label", "probe", "n_shingles", "sketch", F.xxhash64("family", "i", "j").alias("tile"))
    )

    def select(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("tile", "doc_id", "label", "probe", "n_shingles", "sketch")
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in names), strict=True))
        for tile, members in groupby(rows, key=itemgetter(0)):
            _, ids, labels, probes, sizes, found = zip(*members, strict=True)
            ids, labels, probes = np.array(ids), np.array(labels), np.array(probes)
            found = np.frombuffer(b"".join(found), dtype=np.uint8).reshape(len(ids), -1)
            likely = np.flatnonzero(likely_linked(labels, probes, np.array(sizes), found, percent))
            columns = [np.full(len(likely), tile), ids[likely], labels[likely], probes[likely]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["tile", "doc_id", "label", "probe"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("tile", "doc_id", "label", "probe")
        rows = (
            row
            for batch in batches
            for row in zip(*(batch[c].to_pylist() for c in names), shingle_sets(batch["text"]), strict=True)
        )
        for _, members in groupby(rows, key=itemgetter(0)):
            _, ids, labels, probes, sets = zip(*members, strict=True)
            found = tile_links(np.array(ids), np.array(labels), np.array(probes), list(sets), percent)
            a, b = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    likely = (
        placed.repartition("tile")
        .sortWithinPartitions("tile")
        .select("tile", "doc_id", "label", "probe", "n_shingles", "sketch")
        .mapInArrow(select, "tile long, doc_id long, label long, probe boolean")
    )
    return (
        likely.distinct()
        .join(texts, "doc_id")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .select("tile", "doc_id", "label", "probe", "text")
        .mapInArrow(compare, "a long, b long")
    )


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents (doc_id, text) whose shingle sets overlap by ``percent`` of their union.

    Shingles are distinct runs of five words, with A-Z lower-cased; a shorter
    text has its whole word sequence as one. Returns doc_id, n_shingles,
    component_id (the smallest doc_id reachable over links) and kept (true for
    that document alone). Null and empty texts and texts of white space have no
    shingles and link with nothing. Copies are one set from the start, however many there are.

    Circulant MinHash puts sets that may be alike into common buckets. Each
    document is first compared with the smallest one of its buckets; what that
    leaves unconnected is then compared with everything it shares a bucket with.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = stored(
        documents.mapInArrow(_signatures, "doc_id long, n_shingles long, print binary, sketch binary, bands array<long>"),
        "shingle-signatures",
    )
    sets = sets.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)))
    classes = (
        sets.where("n_shingles > 0")
        .groupBy("n_shingles", "print")
        .agg(F.min(F.struct("doc_id", "bands")).alias("r"), F.count(F.lit(1)).alias("copies"))
    )
    members = classes.select(F.col("r.doc_id").alias("doc_id"), F.explode("r.bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last"))
    shared = stored(members.join(buckets.where("centre < last").drop("last"), "bucket"), "shared-buckets")
    candidates = shared.select("doc_id").distinct()
    sketches = stored(sets.select("doc_id", "n_shingles", "sketch").join(candidates, "doc_id", "left_semi"), "candidate-sketches")
    texts = stored(documents.join(candidates, "doc_id", "left_semi"), "candidate-texts")

    nearest = shared.groupBy("doc_id").agg(F.min("centre").alias("family")).where("doc_id != family")
    stars = nearest.select("family", "doc_id").union(nearest.select("family", "family")).distinct()
    stars = stars.select("family", "doc_id", F.col("doc_id").alias("label"), (F.col("doc_id") == F.col("family")).alias("probe"))
    links = stored(_compare(stars, sketches, texts, percent), "star-links")
    labels = connected_components(links)

    labelled = shared.join(labels, F.col("doc_id") == F.col("node"), "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("label")
    )
    open_buckets = labelled.groupBy("bucket").agg(F.min("label").alias("family"), F.max("label").alias("last"))
    rest = (
        labelled.join(open_buckets.where("family < last").drop("last"), "bucket")
        .select("family", "doc_id", "label", (F.col("label") != F.col("family")).alias("probe"))
        .distinct()
    )
    components = connected_components(links.union(stored(_compare(rest, sketches, texts, percent), "further-links")))

    # Texts that have no copy and no link stand for themselves.
    named = classes.select("n_shingles", "print", "copies", F.col("r.doc_id").alias("node")).join(components, "node", "left")
    named = named.where("copies > 1 OR component IS NOT NULL")
    named = named.select("n_shingles", "print", F.coalesce("component", "node").alias("component_id"))
    key = ["n_shingles", "print"]
    parts = sets.where("n_shingles > 0").select(*key, "part").distinct().join(named, key)
    return (
        sets.where("n_shingles > 0")
        .join(parts, [*key, "part"], "left")
        .select("doc_id", "n_shingles", "component_id")
        .union(sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.lit(None).cast("long")))
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
