"""Language identification with one piece distribution per language, summed over all segmentations."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.suffixes import ranges
from farebox.llm.text_arrays import LOWER, byte_class, span_hashes, text_slices
from farebox.llm.tokens import encoder

# Lower-case ASCII letters and all characters outside ASCII.
LETTERS = byte_class((0x61, 0x7A), (0x80, 0xFF))
UNKNOWN = "und"
# Words up to this length are scored side by side, longer ones one by one.
WORD_BYTES, WORDS_AT_ONCE = 31, 20_000
SMOOTHING, LEAST_PROBABILITY = 0.1, 1e-9


class KeyIndex:
    """Finds 64-bit keys among known ones, for many at once."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.append(keys, np.uint64(0))
        self.missing = len(keys)
        self.tables, left = [], np.arange(len(keys), dtype=np.int32)
        factor = 0x9E3779B97F4A7C15
        while len(left):  # each table holds what collided in those before
            table = np.full(1 << 19, len(keys), dtype=np.int32)
            at = (self.keys[left] * np.uint64(factor)) >> np.uint64(45)
            table[at] = left
            self.tables.append((np.uint64(factor), table))
            left = left[table[at] != left]
            factor = factor * 0xD6E8FEB86659FD93 % 2**64 | 1

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or ``missing``."""
        found = np.full(len(keys), self.missing, dtype=np.int32)
        for factor, table in self.tables:
            other = np.flatnonzero(self.keys[found] != keys) if factor != self.tables[0][0] else slice(None)
            found[other] = table[(keys[other] * factor) >> np.uint64(45)]
        found[self.keys[found] != keys] = self.missing
        return found


class Pieces:
    """A vocabulary's pieces and their probability by language: short ones are found by their bytes, others by a hash."""

    def __init__(self, spelled: list[bytes], probabilities: np.ndarray):
        sizes = np.array([len(p) for p in spelled])
        self.probabilities = np.vstack([probabilities, np.zeros((1, probabilities.shape[1]))])
        self.short, self.long = np.flatnonzero(sizes <= 8), np.flatnonzero(sizes > 8)
        self.missing = len(spelled)
        self.short_numbers, self.long_numbers = np.append(self.short, self.missing), np.append(self.long, self.missing)
        self.short_index = KeyIndex(np.array([int.from_bytes(spelled[i], "little") for i in self.short], dtype=np.uint64))
        data = np.frombuffer(b"".join(spelled[i] for i in self.long), dtype=np.uint8)
        ends = np.cumsum(sizes[self.long])
        self.long_index = KeyIndex(span_hashes(data, ends - sizes[self.long], ends))
        begins = {spelled[i][:8] for i in self.long}
        self.begins = KeyIndex(np.array([int.from_bytes(b, "little") for b in sorted(begins)], dtype=np.uint64))
        self.long_sizes = np.unique(sizes[self.long])

    def find_short(self, keys: np.ndarray, size: int) -> np.ndarray:
        """Numbers of the pieces of ``size`` bytes with which some eight-byte keys begin."""
        return self.short_numbers[self.short_index.find(keys & np.uint64((1 << 8 * size) - 1))]

    def find_long(self, data: np.ndarray, keys: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
        """Pieces of over eight bytes from ``start`` on and up to ``stop`` at most: which start, size and number."""
        known = np.flatnonzero((start + 8 < stop) & (self.begins.find(keys) != self.begins.missing))
        which, size = np.repeat(known, len(self.long_sizes)), np.tile(self.long_sizes, len(known))
        fits = start[which] + size <= stop[which]
        which, size = which[fits], size[fits]
        number = self.long_numbers[self.long_index.find(span_hashes(data, start[which], start[which] + size))]
        found = number != self.missing
        return which[found], size[found], number[found]


def _keys(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number; ``data`` ends in seven more bytes."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def word_likelihoods(letters: np.ndarray, sizes: np.ndarray, pieces: Pieces) -> np.ndarray:
    """Log-probability of each word in each language, over all ways to cut it into pieces.

    ``letters`` has a word's bytes and eight zeros at least in each row; words
    come longest first. The forward algorithm runs over all words together.
    """
    languages, width = pieces.probabilities.shape[1], letters.shape[1]
    longest = int(sizes.max(initial=0))
    total = np.zeros((len(letters), languages))
    forward = np.zeros((longest + 1, len(letters), languages))
    forward[0] = 1
    flat = np.append(letters.ravel(), np.zeros(7, np.uint8))
    keys = _keys(flat)
    row, start = np.divmod(np.flatnonzero(np.arange(width) + 8 < sizes[:, None]), width)
    which, size, number = pieces.find_long(flat, keys[row * width + start], row * width + start, row * width + sizes[row])
    row, start, end = row[which], start[which], start[which] + size
    by_end = np.argsort(end, kind="stable")
    row, start, number = row[by_end], start[by_end], number[by_end]
    bounds = np.searchsorted(end[by_end], np.arange(longest + 2))
    at = keys.reshape(len(letters), width)
    for end in range(1, longest + 1):
        active = int(np.searchsorted(-sizes, -end, side="right"))
        now = forward[end]
        for size in range(1, min(8, end) + 1):
            found = pieces.find_short(at[:active, end - size], size)
            known = np.flatnonzero(found != pieces.missing)
            now[known] += forward[end - size][known] * pieces.probabilities[found[known]]
        own = slice(bounds[end], bounds[end + 1])
        np.add.at(now, row[own], forward[start[own], row[own]] * pieces.probabilities[number[own]])
        done = int(np.searchsorted(-sizes, -end, side="left"))
        total[done:active] = now[done:active]
    return np.log(np.maximum(total, 1e-300))


def long_word_likelihood(word: np.ndarray, pieces: Pieces) -> np.ndarray:
    """The same for one word of any length; sums are kept as logarithms, so that they don't vanish."""
    data = np.concatenate([word, np.zeros(8, np.uint8)])
    n, keys = len(word), _keys(data)[: len(word)]
    starts, ends, numbers = [], [], []
    for size in range(1, min(8, n) + 1):
        found = pieces.find_short(keys[: n - size + 1], size)
        known = np.flatnonzero(found != pieces.missing)
        starts.append(known)
        ends.append(known + size)
        numbers.append(found[known])
    which, size, number = pieces.find_long(data, keys, np.arange(n), np.full(n, n))
    start, end, number = (np.concatenate(x) for x in ([*starts, which], [*ends, which + size], [*numbers, number]))
    by_end = np.argsort(end, kind="stable")
    start, piece = start[by_end], np.log(pieces.probabilities[number[by_end]])
    bounds = np.searchsorted(end[by_end], np.arange(1, n + 2)).tolist()
    forward = np.full((n + 1, piece.shape[1]), -np.inf)
    forward[0] = 0
    for at, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
        forward[at + 1] = np.logaddexp.reduce(forward[start[a:b]] + piece[a:b], axis=0)
    return forward[n]


def _training_rows(documents: DataFrame) -> DataFrame:
    return documents.where("NOT held_out AND lang IS NOT NULL AND text IS NOT NULL")


def learn_pieces(documents: DataFrame, tokenizer_file: str) -> tuple[list[str], list[bytes], np.ndarray]:
    """Languages, pieces and each piece's probability by language, from all training rows.

    Each task counts the tokens of its rows by language before anything is
    shuffled; what reaches the driver is at most one count per piece and language.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, counts = encoder(tokenizer_file), {}
        for batch in batches:
            for part in text_slices(batch["text"]):
                data = LOWER[part.data]
                data = np.where(LETTERS[data], data, np.uint8(32)).tobytes()
                bounds = part.offsets.tolist()
                for lang, a, b in zip(batch["lang"][part.first : part.last].to_pylist(), bounds, bounds[1:], strict=False):
                    words = b" ".join(data[a:b].split()).decode()
                    ids = np.frombuffer(encode.encode(" " + words), np.uint32)
                    own = counts.setdefault(lang, np.zeros(encode.size, dtype=np.int64))
                    own += np.bincount(ids, minlength=encode.size)
        for lang, own in counts.items():
            seen = np.flatnonzero(own)
            columns = [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(own[seen])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "piece", "n"])

    counted = (
        _training_rows(documents)
        .select("text", "lang")
        .mapInArrow(count, "lang string, piece long, n long")
        .groupBy("lang", "piece")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    spelled = encoder(tokenizer_file).pieces
    usable = [i for i, p in enumerate(spelled) if p and LETTERS[np.frombuffer(p[-1:], np.uint8)[0]]]
    usable = [i for i in usable if LETTERS[np.frombuffer(spelled[i].removeprefix(b" "), np.uint8)].all()]
    usable.append(spelled.index(b" "))
    langs = sorted(counted["lang"].unique())
    counts = np.zeros((len(spelled), len(langs)))
    counts[counted["piece"], [langs.index(x) for x in counted["lang"]]] = counted["n"]
    chosen = counts[usable] + SMOOTHING
    return langs, [spelled[i] for i in usable], np.maximum(chosen / chosen.sum(axis=0), LEAST_PROBABILITY)


def identify_language(documents: DataFrame, tokenizer_file: str, held_out_one_in: int = 5) -> DataFrame:
    """Predict the language of each document's whole text: doc_id, held_out, lang_pred, score and lettered.

    Learns from the rows with a language whose ``crc32(doc_id) % held_out_one_in``
    isn't 0; the others are held out, to measure accuracy on. A word's
    probability in a language is the sum over all ways to cut it into pieces of
    a public tokenizer's vocabulary; a text's is the product over its words.
    The score is the posterior of the predicted language, all being equally
    likely beforehand. A text that is null or has no letter, and every text if
    no row has a language, is ``und`` with score 0; ``lettered`` tells whether it has
    a letter. Ties go to the first language by name.
    """
    rows = documents.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.col("lang").cast("string"),
        (F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % held_out_one_in == 0).alias("held_out"),
    )
    langs, spelled, probabilities = learn_pieces(rows, tokenizer_file)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(spelled, probabilities)
        for batch in batches:
            names, scores = [], []
            for part in text_slices(batch["text"], lower=True):
                start, end, first = part.words(LETTERS)
                doc = np.repeat(np.arange(part.last - part.first), np.diff(first))
                _, at, which = np.unique(span_hashes(part.data, start, end), return_index=True, return_inverse=True)
                start, sizes = start[at], (end - start)[at]
                found = np.empty((len(at), len(langs)))
                for word in np.flatnonzero(sizes > WORD_BYTES):
                    letters = part.data[start[word] : start[word] + sizes[word]]
                    found[word] = long_word_likelihood(np.append(np.uint8(32), letters), pieces)
                short = np.flatnonzero(sizes <= WORD_BYTES)
                short = short[np.argsort(-sizes[short], kind="stable")]
                for some in np.split(short, range(WORDS_AT_ONCE, len(short), WORDS_AT_ONCE)):
                    letters = np.zeros((len(some), WORD_BYTES + 9), dtype=np.uint8)
                    byte, row = ranges(start[some], start[some] + sizes[some])
                    letters[row, byte - start[some][row] + 1] = part.data[byte]
                    letters[:, 0] = 32
                    found[some] = word_likelihoods(letters, sizes[some] + 1, pieces)
                likely = np.stack(
                    [np.bincount(doc, found[which, k], part.last - part.first) for k in range(len(langs))], axis=1
                )
                best = likely.argmax(axis=1)
                scores.append(1 / np.exp(likely - likely.max(axis=1, keepdims=True)).sum(axis=1))
                names.extend(langs[k] for k in best)
            columns = [batch["doc_id"], batch["held_out"], pa.array(names, pa.string())]
            columns.append(pa.array(np.concatenate([np.zeros(0), *scores])))
            yield pa.RecordBatch.from_arrays([*columns, batch["lettered"]], ["doc_id", "held_out", "lang_pred", "score", "lettered"])

    lettered = rows.select("doc_id", "held_out", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    if not langs:
        return lettered.select("doc_id", "held_out", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), "lettered")
    predicted = lettered.mapInArrow(predict, "doc_id long, held_out boolean, lang_pred string, score double, lettered boolean")
    return predicted.select(
        "doc_id",
        "held_out",
        F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"),
        "lettered",
    )
