"""Drawing documents that resemble a target text collection, by importance over hashed word runs."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.tables import ranked_by, stored

BUCKETS = 10_000
# Words hashed at a time, and distinct hashes held before they are folded into buckets.
BLOCK_WORDS, HELD_HASHES = 50_000, 300_000

# Lower-cases A-Z; everything in ASCII but letters and digits separates words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def feature_hashes(text: str) -> Iterator[tuple[int, Iterator[int]]]:
    """The CRC-32 of every run of one to three words joined by spaces, in blocks: the number of words and the hashes.

    A longer run continues the checksum of the run it extends.
    """
    words = text.encode().translate(WORD_BYTES).split()
    for at in range(0, len(words), BLOCK_WORDS):
        # The two words before a block begin runs that end in it.
        lead = min(at, 2)
        block = words[at - lead : at + BLOCK_WORDS]
        spaced = [b" " + w for w in block]
        ones = list(map(zlib.crc32, block))
        twos = list(map(zlib.crc32, spaced[1:], ones))
        threes = map(zlib.crc32, spaced[2:], twos)
        yield len(block) - lead, chain(ones[lead:], twos[max(lead - 1, 0) :], threes)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many features of all texts fall into each bucket."""
    total, held = np.zeros(BUCKETS, dtype=np.int64), Counter()

    def fold() -> None:
        hashes = np.fromiter(held.keys(), np.int64, len(held))
        np.add.at(total, hashes % BUCKETS, np.fromiter(held.values(), np.int64, len(held)))
        held.clear()

    for batch in batches:
        for text in batch["text"]:
            for _, hashes in feature_hashes(text.as_py() or ""):
                held.update(hashes)
                if len(held) > HELD_HASHES:
                    fold()
    fold()
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])


def bucket_counts(texts: DataFrame) -> list[int]:
    """Features in each bucket over all rows of ``text``; each task sends at most one number for each bucket."""
    counted = texts.select(F.col("text").cast("string")).mapInArrow(_count, "bucket long, n long")
    counts = [0] * BUCKETS
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: list[int], target: list[int]) -> list[int]:
    """By how much each bucket is more common in the target: 1000 times the log ratio of its shares, rounded down."""
    all_source, all_target = sum(source) + BUCKETS, sum(target) + BUCKETS
    return [
        math.floor(1000 * math.log(float(t + 1) * float(all_source) / (float(s + 1) * float(all_target))))
        for s, t in zip(source, target, strict=True)
    ]


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents (doc_id, text) such that they resemble the ``target`` texts (text).

    Features are runs of one to three words, hashed to buckets; words are runs
    of letters and digits, with A-Z lower-cased. A document weighs the sum of
    its features' gains, and its score adds noise drawn from ``seed`` and doc_id
    alone (Gumbel's, so that the highest scores are a sample without replacement
    in proportion to the exponential of the weight).

    Returns every document's doc_id, n_features, weight, score and rank: 1 for
    the highest score and so on, ties by doc_id, and null if it isn't drawn.
    Documents with fewer than ``least_words`` words are never drawn. Null and
    empty texts have no features and weigh 0; a null doc_id counts as empty in
    the noise; repeated rows are drawn one by one.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    gains = np.array(bucket_gains(bucket_counts(rows), bucket_counts(target)), dtype=np.int64)

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.zeros((3, len(batch)), dtype=np.int64)  # words, features, weight
            for i, text in enumerate(batch["text"]):
                for n, hashes in feature_hashes(text.as_py() or ""):
                    found = np.fromiter(hashes, np.int64)
                    sizes[:, i] += n, len(found), gains[found % BUCKETS].sum()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, sizes)], ["doc_id", "n_words", "n_features", "weight"]
            )

    draw = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(draw, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    weighed = rows.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long").select(
        "*",
        (F.col("n_words") >= least_words).alias("eligible"),
        (F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).cast("long").alias("score"),
    )
    weighed = stored(weighed, "importance-scores")
    drawn = weighed.where("eligible").count() * percent // 100
    in_order = ranked_by(weighed, [F.desc("eligible"), F.desc("score"), F.asc("doc_id")], "importance-order")
    return in_order.select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    )
