"""Finding benchmark passages in training documents with suffix arrays of the documents' words."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.suffixes import ranges, suffix_array
from farebox.llm.tables import stored
from farebox.llm.text_arrays import LETTER_OR_DIGIT, mix, span_hasher, span_hashes, text_slices

# Benchmark text sent to the workers at once; a larger benchmark is searched in several passes.
BENCHMARK_BYTES_PER_PASS = 32_000_000

_PLACES = ("first", "last", "longest_first", "longest_last")
_MATCHES = pa.list_(pa.struct([*((c, pa.int64()) for c in _PLACES), ("item", pa.string())]))
_PLACES_SQL = ",".join(f"{c}:long" for c in _PLACES)
MATCHES = f"doc_id long, n_words long, hits array<struct<{_PLACES_SQL},item:long>>"
JUDGED = (
    "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, "
    f"matches array<struct<{_PLACES_SQL},item:string>>"
)


def find_suffixes(
    order: np.ndarray, words: np.ndarray, wanted: np.ndarray, first: np.ndarray, length: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Where the suffixes that start with wanted[first : first + length] lie in a suffix array.

    All searches advance together: one word at a time, each narrows its own
    interval by binary search. Returns the intervals' ends; empty ones match nothing.
    """
    low, high = np.zeros(len(first), dtype=np.int64), np.full(len(first), len(order), dtype=np.int64)
    for at in range(int(length.max(initial=0))):
        live = np.flatnonzero((low < high) & (at < length))
        if not len(live):
            break
        target = wanted[first[live] + at]
        for side in (0, 1):
            a, b = low[live].copy(), high[live].copy()
            while (open_ := a < b).any():
                middle = (a + b) // 2
                position = order[np.minimum(middle, len(order) - 1)] + at
                word = np.where(position < len(words), words[np.minimum(position, len(words) - 1)], 0)
                right = open_ & (word < target if side == 0 else word <= target)
                a, b = np.where(right, middle + 1, a), np.where(open_ & ~right, middle, b)
            if side == 0:
                start = a
        low[live], high[live] = start, a
    return low, high


def sorted_suffixes(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The benchmark words with a mark after each item, and the suffixes of one item after the other, each item's in order."""
    sizes = np.diff(starts)
    marked = np.insert(words, starts[1:], 1)
    order, _, _ = suffix_array(marked, int(sizes.max(initial=0)) + 1)
    item = np.repeat(np.arange(len(sizes)), sizes + 1)
    is_word = np.ones(len(marked), dtype=bool)
    is_word[starts[1:] + np.arange(len(sizes))] = False
    order = order[is_word[order]]
    return marked, order[np.argsort(item[order], kind="stable")]


def longest_matches(
    words: np.ndarray, at: np.ndarray, marked: np.ndarray, theirs: Callable, order: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """How many words from each place ``at`` on stand in a row in an item, whose sorted suffixes are order[low:high].

    ``theirs`` hashes spans of ``marked``. A binary search for the place's own suffix meets both of its neighbours
    among the item's suffixes, and one of these shares the most words with it.
    """
    ours = span_hasher(words)
    limit, longest = high - low, np.zeros(len(at), dtype=np.int64)
    while len(live := np.flatnonzero(low < high)):
        middle = (low[live] + high[live]) // 2
        place, suffix = at[live], order[middle]
        same, apart = np.zeros(len(live), dtype=np.int64), limit[live] + 1
        apart = np.minimum(apart, np.minimum(len(words) - place, len(marked) - suffix))
        while (same + 1 < apart).any():
            size = (same + apart) // 2
            equal = ours(place, place + size) == theirs(suffix, suffix + size)
            same, apart = np.where(equal, size, same), np.where(equal, apart, size)
        longest[live] = np.maximum(longest[live], same)
        after = marked[suffix + same] < words[place + same]
        low, high = low.copy(), high.copy()
        low[live[after]], high[live[~after]] = middle[after] + 1, middle[~after]
    return longest


def covered(doc: np.ndarray, item: np.ndarray, first: np.ndarray, size: np.ndarray, longest: np.ndarray) -> list[np.ndarray]:
    """Overlapping or touching matches of an item in a document joined.

    Returns doc, item, first and last of each stretch, and first and last of the longest verbatim match inside it.
    """
    order = np.lexsort((first, item, doc))
    doc, item, first, last, longest = doc[order], item[order], first[order], (first + size)[order], longest[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (first[1:] > last[:-1])
    best = np.lexsort((first, -longest, np.cumsum(new)))[new]
    ends = np.append(new, True)[1:]
    return [doc[new], item[new], first[new], last[ends], first[best], (first + longest)[best]]


def _benchmark_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of the items one after the other, and where each item starts."""
    hashes, starts, total = [], [0], 0
    for part in text_slices(pa.array(texts, pa.large_string()), lower=True):
        start, end, first = part.words(LETTER_OR_DIGIT)
        hashes.append(span_hashes(part.data, start, end))
        starts.extend((first[1:] + total).tolist())
        total += len(start)
    return np.concatenate([np.zeros(0, np.uint64), *hashes]), np.array(starts, dtype=np.int64)


def distinct_texts(items: list[tuple[str, str]]) -> tuple[list[str], list[list[str]]]:
    """Each text once, with the ids of all items that have it."""
    named: dict[str, set[str]] = {}
    for name, text in items:
        named.setdefault(text, set()).add(name)
    return list(named), [sorted(names) for names in named.values()]


def benchmark_search(texts: list[str], first_number: int, window: int) -> Callable[[Iterable], Iterator[pa.RecordBatch]]:
    """A search of document batches for the words that stand in a benchmark text, and the longest verbatim matches.

    Each slice of documents is one shard with a suffix array of its own. Every
    benchmark suffix is looked up in it; matches of at least ``window`` words
    (or of a whole shorter text) are kept with their place and the text's number,
    and followed for as long as the text goes on like the document.
    """
    wanted, starts = _benchmark_words(texts)
    sizes = np.diff(starts)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    need = np.minimum(sizes, window)[owner]
    whole = np.flatnonzero(np.arange(len(wanted)) + need <= starts[1:][owner])
    # A text that repeats a stretch is searched for it once.
    stretch = span_hashes(wanted, whole, whole + need[whole]) + mix(owner[whole].astype(np.uint64))
    whole = np.sort(whole[np.unique(stretch, return_index=True)[1]])
    marked, sorted_by_item = sorted_suffixes(wanted, starts)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        theirs = span_hasher(marked)
        for batch in batches:
            for part in text_slices(batch["text"], lower=True):
                start, end, first = part.words(LETTER_OR_DIGIT)
                # An empty word after each document keeps matches inside it.
                docs = np.arange(part.last - part.first)
                words = np.zeros(len(start) + len(docs), dtype=np.uint64)
                words[np.arange(len(start)) + np.repeat(docs, np.diff(first))] = span_hashes(part.data, start, end)
                order, rank, values = suffix_array(words, window)
                at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
                known = np.where(values[at] == wanted, at + 1, -1)
                low, high = find_suffixes(order, rank, known, whole, need[whole])
                place, suffix = ranges(low, high)
                opens = first[:-1] + docs
                doc = np.searchsorted(opens, order[place], side="right") - 1
                item = owner[whole[suffix]]
                longest = longest_matches(words, order[place], marked, theirs, sorted_by_item, starts[item], starts[item + 1])
                hits = covered(doc, item, order[place] - opens[doc], need[whole[suffix]], longest)
                spans = pa.StructArray.from_arrays([*map(pa.array, hits[2:]), pa.array(first_number + hits[1])], [*_PLACES, "item"])
                bounds = np.searchsorted(hits[0], np.arange(len(docs) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(part.first, len(docs)),
                        pa.array(np.diff(first)),
                        pa.ListArray.from_arrays(pa.array(bounds), spans),
                    ],
                    ["doc_id", "n_words", "hits"],
                )

    return search


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20) -> DataFrame:
    """Judge every document (doc_id, text) against benchmark items (item_id, text).

    Words are runs of letters and digits, with A-Z lower-cased. A document word
    is hit if it lies in an occurrence of ``window`` consecutive words of an
    item, or of the whole of a shorter item. A document is contaminated if any
    word is hit and at least one in ``one_in`` of its words is.

    Returns doc_id, n_words, n_hit, n_items, items_sha256 (of the matching item
    ids, sorted as strings and joined by commas), matches and contaminated. A
    match is a stretch of hit words (first, last) of one item, with the longest
    passage in it that the item has verbatim (longest_first, longest_last); ends
    are exclusive. Items with equal texts are searched as one: matches
    name the first of them by id, n_items and the digest take in all. Null and
    empty texts have no words and match nothing; a repeated document is judged
    as often as it occurs.
    """
    members: list[list[str]] = []  # the item ids of each distinct benchmark text

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit, count, digest, named = [], [], [], []
            for matches in batch["hits"].to_pylist():
                end = covered = 0
                for m in sorted(matches, key=lambda m: m["first"]):
                    covered += max(0, m["last"] - max(end, m["first"]))
                    end = max(end, m["last"])
                ids = sorted({name for number in {m["item"] for m in matches} for name in members[number]})
                named.append([{**m, "item": members[m["item"]][0]} for m in matches])
                hit.append(covered)
                count.append(len(ids))
                digest.append(hashlib.sha256(",".join(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    batch["n_words"],
                    pa.array(hit, pa.int64()),
                    pa.array(count, pa.int64()),
                    pa.array(digest, pa.string()),
                    pa.array(named, _MATCHES),
                ],
                ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "matches"],
            )

    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.coalesce("text", F.lit("")).alias("text")
    )
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    total = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    passes = max(1, math.ceil(total / BENCHMARK_BYTES_PER_PASS))

    def search(k: int) -> Callable[[Iterable], Iterator[pa.RecordBatch]]:
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k) if passes > 1 else items
        texts, names = distinct_texts([(r["item"], r["text"]) for r in block.collect()])
        members.extend(names)
        return benchmark_search(texts, len(members) - len(names), window)

    if passes == 1:
        only = search(0)
        judged = rows.mapInArrow(lambda batches: judge(only(batches)), JUDGED)
    else:
        # Several rows may share a doc_id, so passes are merged by row; stored, all passes see the same numbers.
        numbered = stored(rows.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
        by_row = numbered.select(F.col("row").alias("doc_id"), "text")
        # Each pass is done before the next part of the benchmark is read.
        found = reduce(DataFrame.union, [stored(by_row.mapInArrow(search(k), MATCHES), "benchmark-pass") for k in range(passes)])
        found = found.groupBy(F.col("doc_id").alias("row")).agg(
            F.max("n_words").alias("n_words"), F.flatten(F.collect_list("hits")).alias("hits")
        )
        found = found.join(numbered.select("row", "doc_id"), "row").select("doc_id", "n_words", "hits")
        judged = found.mapInArrow(judge, JUDGED)
    return judged.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words")))
