"""Quality rules for whole texts: counts against fixed limits, then a calibrated classifier over hashed n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.text_arrays import LOWER, NOT_SPACE, Texts, byte_class, mix, span_hashes, text_slices

LETTERS = byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
# Hashed features: half for words, half for runs of characters.
FEATURES = 1 << 19
RUN_CHARACTERS, RUNS_WEIGHT = 4, 100
# Features that fewer judged texts have aren't used.
LEAST_TEXTS = 5
# Judged texts at most that the classifier is fitted on; one in CALIBRATION_ONE_IN of them calibrates it.
TRAINING_ROWS, CALIBRATION_ONE_IN = 10_000, 5
# Texts pass with at least this probability of being good.
LEAST_PROBABILITY = 0.5
LEAST_WORDS, MOST_REPEATED_PERCENT = 50, 50

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``flags`` between consecutive bounds."""
    return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[bounds])


def count_rules(part: Texts) -> dict[str, np.ndarray]:
    """Words, their characters, symbols, repeated lines and words in repeated runs of three, by text."""
    start, end, first = part.words(NOT_SPACE)
    characters = (part.data & 0xC0) != 0x80

    text = np.repeat(np.arange(len(first) - 1), np.diff(first)).astype(np.uint64)
    words = span_hashes(part.data, start, end)
    runs = np.zeros(max(0, len(words) - 2), dtype=np.uint64)
    for i, factor in enumerate((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)):
        runs += mix(words[i : len(runs) + i]) * np.uint64(factor)
    runs = mix(runs) + text[: len(runs)] * np.uint64(0xD6E8FEB86659FD93)
    inside = np.flatnonzero(text[: len(runs)] == text[2:]) if len(runs) else np.zeros(0, np.int64)
    _, which, times = np.unique(runs[inside], return_inverse=True, return_counts=True)
    again = inside[times[which] > 1]
    repeated = np.zeros(len(words), dtype=bool)
    for i in range(3):
        repeated[again + i] = True

    breaks = np.flatnonzero(part.data == 10)
    opens = np.unique(np.concatenate([part.offsets[:-1], breaks + 1]))
    opens = opens[opens < len(part.data)]
    owner = np.searchsorted(part.offsets, opens, side="right") - 1
    # A line ends at its break or with its text.
    stop = np.minimum(np.append(breaks, len(part.data))[np.searchsorted(breaks, opens)], part.offsets[owner + 1])
    worded = np.searchsorted(start, stop) > np.searchsorted(start, opens)
    opens, stop, owner = opens[worded], stop[worded], owner[worded]
    lines = span_hashes(part.data, opens, stop) + owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    later = np.ones(len(lines), dtype=bool)
    later[np.unique(lines, return_index=True)[1]] = False

    return {
        "n_words": np.diff(first),
        "word_chars": _per_text(characters & NOT_SPACE[part.data], part.offsets),
        "n_symbols": _per_text(SYMBOLS[part.data], part.offsets),
        "n_dup_lines": np.bincount(owner[later], minlength=len(first) - 1),
        "n_repeat_words": _per_text(repeated, first),
    }


def ngram_features(part: Texts) -> tuple[np.ndarray, ...]:
    """Hashed features of some texts, with A-Z lower-cased: text numbers, features and how much each counts.

    Every distinct word of a text counts 1; its runs of four characters share ``RUNS_WEIGHT`` among them.
    """
    lower = Texts(part.first, part.last, LOWER[part.data], part.offsets)
    start, end, first = lower.words(LETTERS)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    words = np.unique(text * FEATURES + (span_hashes(lower.data, start, end) % np.uint64(FEATURES // 2)).astype(np.int64))

    characters = np.frombuffer(lower.data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    sizes = _per_text((lower.data & 0xC0) != 0x80, part.offsets)
    runs = np.zeros(max(0, len(characters) - RUN_CHARACTERS + 1), dtype=np.uint64)
    for i in range(RUN_CHARACTERS):
        runs *= np.uint64(0x9E3779B97F4A7C15)
        runs += characters[i : len(runs) + i]
    text = np.repeat(np.arange(len(sizes)), sizes)
    inside = text[: len(runs)] == text[len(text) - len(runs) :]
    text, runs = text[: len(runs)][inside], FEATURES // 2 + (runs[inside] >> np.uint64(32)).astype(np.int64) % (FEATURES // 2)
    share = RUNS_WEIGHT / np.maximum(sizes - RUN_CHARACTERS + 1, 1)
    return (
        np.concatenate([words // FEATURES, text]),
        np.concatenate([words % FEATURES, runs]),
        np.concatenate([np.ones(len(words)), share[text]]),
    )


class Classifier(NamedTuple):
    """A logistic model over features that count by how telling they are, and the calibration of its scores."""

    telling: np.ndarray
    weights: np.ndarray
    slope: float
    intercept: float

    def scores(self, text: np.ndarray, feature: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
        size = np.bincount(text, self.telling[feature] ** 2 * value, n)
        return np.bincount(text, self.weights[feature] * value, n) / np.sqrt(np.maximum(size, 1e-9))

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * scores + self.intercept, -500, 500)))


def fit_weights(text: np.ndarray, feature: np.ndarray, value: np.ndarray, good: np.ndarray, steps: int = 60) -> Classifier:
    """A logistic model, not yet calibrated, of features that enough texts have.

    Each feature is scaled by the squared log ratio of its frequencies in good
    and bad texts. Gradient steps scale each weight by its past gradients.
    """
    have = [np.bincount(feature[good[text] == kind], minlength=FEATURES) for kind in (False, True)]
    ratio = np.log((have[1] + 1) / (good.sum() + 2)) - np.log((have[0] + 1) / ((~good).sum() + 2))
    telling = np.where(have[0] + have[1] >= LEAST_TEXTS, ratio * np.abs(ratio), 0.0)
    known = telling[feature] != 0
    text, feature, value = text[known], feature[known], value[known]
    size = np.bincount(text, telling[feature] ** 2 * value, len(good))
    value = 3 * telling[feature] * value / np.sqrt(np.maximum(size, 1e-9))[text]

    used, feature = np.unique(feature, return_inverse=True)
    weights, past = np.zeros(len(used) + 1), np.full(len(used) + 1, 1e-8)
    for _ in range(steps):
        score = np.bincount(text, weights[feature] * value, len(good)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(score, -50, 50))) - good
        gradient = np.append(np.bincount(feature, error[text] * value, len(used)) + 1e-3 * weights[:-1], error.sum())
        past += gradient**2
        weights -= 0.1 * gradient / np.sqrt(past)
    scaled = np.zeros(FEATURES)
    scaled[used] = 3 * weights[:-1] * telling[used]
    return Classifier(telling, scaled, 1.0, float(weights[-1]))


def calibrate(scores: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept that turn scores into probabilities, by Newton's method on texts kept out of the fit."""
    n_good = int(good.sum())
    # Softened labels keep the slope finite when the scores separate both kinds.
    wanted = np.where(good, (n_good + 1) / (n_good + 2), 1 / (len(good) - n_good + 2))
    rows, line = np.column_stack([scores, np.ones(len(scores))]), np.zeros(2)

    def loss(at: np.ndarray) -> float:
        z = rows @ at
        return float((np.logaddexp(0, z) - wanted * z).sum())

    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ line, -500, 500)))
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + 1e-9 * np.eye(2)
        step = np.linalg.solve(curve, rows.T @ (p - wanted))
        while loss(line - step) > loss(line) and np.abs(step).max() > 1e-9:
            step /= 2
        line = line - step
    return float(line[0]), float(line[1])


def fit_classifier(
    text: np.ndarray, feature: np.ndarray, value: np.ndarray, good: np.ndarray, held_out: np.ndarray
) -> Classifier:
    """Fit on some judged texts and calibrate on the held-out ones; if either lacks a kind, all texts are alike."""
    if any(len(np.unique(good[rows])) < 2 for rows in (held_out, ~held_out)):
        return Classifier(np.zeros(FEATURES), np.zeros(FEATURES), 0.0, float(np.log((good.sum() + 1) / ((~good).sum() + 1))))
    number, fits = np.cumsum(~held_out) - 1, ~held_out[text]
    model = fit_weights(number[text[fits]], feature[fits], value[fits], good[~held_out])
    slope, intercept = calibrate(model.scores(text, feature, value, len(good))[held_out], good[held_out])
    return model._replace(slope=slope, intercept=intercept)


def _judged_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features of judged texts, each once and with all that it counts."""
    for batch in batches:
        for part in text_slices(batch["text"]):
            text, feature, value = ngram_features(part)
            found, which = np.unique(text * FEATURES + feature, return_inverse=True)
            value = np.bincount(which, value, len(found)).astype(np.float32)
            ends = pa.array(np.searchsorted(found, np.arange(part.last - part.first + 1) * FEATURES).astype(np.int32))
            columns = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in ((found % FEATURES).astype(np.int32), value)]
            known = [batch[c].slice(part.first, part.last - part.first) for c in ("good", "held_out")]
            yield pa.RecordBatch.from_arrays([*known, *columns], ["good", "held_out", "features", "counts"])


def learn_quality(documents: DataFrame, labels: DataFrame) -> Classifier:
    """Fit the classifier on judged documents, at most ``TRAINING_ROWS`` of them, chosen by a hash of their ids."""
    judged = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    judged = judged.agg(F.min((F.col("quality") == 1) & ~F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("good"))
    order = F.xxhash64("doc_id")
    # The limit bounds what is sent to all tasks and what they send back.
    chosen = judged.orderBy(order, "doc_id").limit(TRAINING_ROWS)
    chosen = chosen.withColumn("held_out", F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(CALIBRATION_ONE_IN)) == 0)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("good", "held_out", "text")
    taught = sample.mapInArrow(_judged_features, "good boolean, held_out boolean, features array<int>, counts array<float>").toArrow()
    features, counts = (taught[c].combine_chunks() for c in ("features", "counts"))
    text = np.repeat(np.arange(len(taught)), np.diff(features.offsets.to_numpy()))
    good, held_out = (taught[c].to_numpy().astype(bool) for c in ("good", "held_out"))
    return fit_classifier(text, features.flatten().to_numpy(), counts.flatten().to_numpy(), good, held_out)


def apply_quality_rules(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge every whole text (doc_id, text): its counts, base_failed, probability and kept.

    Words are runs of anything but ASCII white space. Counts are n_words,
    word_chars (characters in words), n_symbols (of ``#*$%&|<>``), n_dup_lines
    (lines with a word that equal an earlier one) and n_repeat_words (words in
    runs of three that occur again in the text). A text fails the base rules if
    it has fewer than 50 words or if over half of them are in repeated runs.
    The others are kept if the classifier finds them good with a probability of
    0.5 or more. It learns from ``labels`` (doc_id, quality, toxic as 0 or 1),
    where good means of quality and not toxic; if they lack either kind, all
    texts get the share of good labels.

    Null and empty texts have no words and fail. Repeated rows are judged one
    by one; a document judged twice is good if all judgements say so.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    model = learn_quality(rows, labels)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                n = part.last - part.first
                counts = count_rules(part)
                probability = model.probability(model.scores(*ngram_features(part), n))
                failed = (counts["n_words"] < LEAST_WORDS) | (
                    100 * counts["n_repeat_words"] > MOST_REPEATED_PERCENT * counts["n_words"]
                )
                columns = [pa.array(counts[c].astype(np.int64)) for c in COUNTS]
                columns += map(pa.array, (failed, probability, ~failed & (probability >= LEAST_PROBABILITY)))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(part.first, n), *columns],
                    ["doc_id", *COUNTS, "base_failed", "probability", "kept"],
                )

    counts = ", ".join(f"{c} long" for c in COUNTS)
    return rows.mapInArrow(judge, f"doc_id long, {counts}, base_failed boolean, probability double, kept boolean")
