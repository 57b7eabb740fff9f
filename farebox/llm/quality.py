"""Text quality from overlapping heuristics: a weak-label model teaches a hashed linear scorer."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.language_id import LETTERS
from farebox.llm.tables import stored
from farebox.llm.text_arrays import Texts, byte_class, span_hashes, text_slices

# A word is an insult if at least this share of the judged texts that have it are toxic.
INSULT_SHARE = 0.8
# Judged documents at most that insults are learned from.
JUDGED_ROWS = 200_000
# Judged documents at most that the scorer is fitted on.
TRAINING_ROWS = 20_000
# Words share this many features; each heuristic has one more of its own.
FEATURES = 1 << 18

CAPITALS = byte_class((0x41, 0x5A))
SYMBOLS = byte_class((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
ODD_SYMBOLS = np.isin(np.arange(256), list(b"#$%&*|!@^~=<>{}[]\\"))
HEURISTICS = ("repeats words", "full of symbols", "odd symbols", "shouts", "insults", "without words")


def lower_words(part: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text number and hash of every word, and each text's number of words."""
    lower = Texts(part.first, part.last, np.where(CAPITALS[part.data], part.data + 32, part.data), part.offsets)
    start, end, first = lower.words(LETTERS)
    sizes = np.diff(first)
    return np.repeat(np.arange(part.last - part.first), sizes), span_hashes(lower.data, start, end), sizes


def learn_insults(judged: DataFrame) -> np.ndarray:
    """Hashes of the words that mark toxic texts, from judged ones (text, toxic as 0 or 1).

    A word counts if it is in toxic texts so much more often than toxic texts
    are common that chance would hardly do so for any word (Chernoff's bound).
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch["toxic"].to_numpy()
            for part in text_slices(batch["text"]):
                doc, word, _ = lower_words(part)
                order = np.lexsort((doc, word))
                doc, word = doc[order], word[order]
                new = np.ones(len(doc), dtype=bool)
                new[1:] = (doc[1:] != doc[:-1]) | (word[1:] != word[:-1])
                found, which = np.unique(word[new], return_inverse=True)
                bad = np.bincount(which, toxic[part.first + doc[new]], len(found)).astype(np.int64)
                columns = [pa.array(found.view(np.int64)), pa.array(np.bincount(which, minlength=len(found))), pa.array(bad)]
                yield pa.RecordBatch.from_arrays(columns, ["word", "n", "bad"])

    total = judged.agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("bad")).first()
    if not total["bad"] or total["bad"] == total["n"]:
        return np.zeros(0, np.uint64)
    counted = judged.select("text", "toxic").mapInArrow(count, "word long, n long, bad long")
    counted = stored(counted.groupBy("word").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")), "judged-words")
    usual, share = total["bad"] / total["n"], F.col("bad") / F.col("n")
    surprise = share * F.log(share / usual) + F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - usual))).otherwise(0.0)
    telling = (share >= max(INSULT_SHARE, usual)) & (F.col("n") * surprise > float(np.log(max(counted.count(), 2))))
    return counted.where(telling).select("word").toPandas()["word"].to_numpy(dtype=np.int64).view(np.uint64)


def features_of(part: Texts, insults: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct word features, as text numbers and features, and the heuristics that object to it."""
    rows = part.last - part.first
    doc, words, sizes = lower_words(part)
    pairs = np.unique((doc << 18) | (words & np.uint64(FEATURES - 1)).astype(np.int64))
    distinct = np.bincount(pairs >> 18, minlength=rows)

    def share(kind: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(kind[part.data]))[part.offsets]
        return np.diff(total) / np.maximum(np.diff(part.offsets), 1)

    objections = np.stack(
        [
            (sizes > 30) & (distinct < 0.3 * sizes),
            share(SYMBOLS) > 0.08,
            share(ODD_SYMBOLS) > 0.02,
            share(CAPITALS) > 0.3,
            np.bincount(doc, np.isin(words, insults), rows) > 0,
            sizes == 0,
        ],
        axis=1,
    )
    return pairs >> 18, pairs & (FEATURES - 1), objections


def fit_labellers(votes: np.ndarray, counts: np.ndarray, steps: int = 50) -> np.ndarray:
    """Posterior probability of being unfit, by vote pattern.

    A text is fit or unfit in one of several ways, as many as there are
    labellers; each way starts from the objections of one of them.
    Expectation-maximisation estimates how common each is, and how often every
    labeller objects to it. ``votes`` has a pattern in each row: 1 objects,
    0 doesn't, -1 abstains.
    """
    spoke, objects = votes >= 0, votes == 1
    share = np.column_stack([np.where(objects.any(axis=1), 0.05, 0.95), objects + 0.001])
    for _ in range(steps):
        share /= share.sum(axis=1, keepdims=True)
        weight = share.T * counts
        rate = (weight @ objects + 0.01) / (weight @ spoke + 1)
        likelihood = objects @ np.log(rate).T + (spoke & ~objects) @ np.log1p(-rate).T
        likelihood += np.log((weight.sum(axis=1) + 0.01) / max(counts.sum(), 1))
        share = np.exp(likelihood - likelihood.max(axis=1, keepdims=True))
    return 1 - share[:, 0] / share.sum(axis=1)


def fit_scorer(row: np.ndarray, feature: np.ndarray, fit: np.ndarray, steps: int = 100) -> np.ndarray:
    """Weights of a logistic scorer over binary features, and its intercept at the end, from soft labels.

    Gradient steps are scaled for each weight by its past gradients, so words
    that are rare but telling learn as fast as frequent ones.
    """
    weights, past = np.zeros(FEATURES + len(HEURISTICS) + 1), np.full(FEATURES + len(HEURISTICS) + 1, 1e-8)
    for _ in range(steps if len(fit) else 0):
        sums = np.bincount(row, weights[feature], len(fit)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(sums, -50, 50))) - fit
        gradient = np.bincount(feature, error[row], len(weights)) + 1e-3 * weights
        gradient[-1] = error.sum()
        past += gradient**2
        weights -= 0.1 * gradient / np.sqrt(past)
    return weights


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document (doc_id, text) by how fit for training it is: doc_id, score (0 to 1), kept and objections.

    Heuristic labellers look at all texts, one of them for words that mark the
    texts judged toxic, in whatever language (learned from at most
    ``JUDGED_ROWS`` of them); people who judged some of them
    (``labels``: doc_id, quality and toxic as 0 or 1) are one more labeller that
    mostly abstains. Expectation-maximisation weighs the labellers by how they
    agree. The resulting probabilities are the labels of a linear scorer over
    hashed words and objections, fitted on at most ``TRAINING_ROWS`` documents,
    judged ones first. Documents that score 0.5 or more are kept. Null and
    empty texts count as texts without words.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    judged = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")).alias("people"),
        F.coalesce(F.max((F.col("toxic") == 1).cast("int")), F.lit(0)).alias("toxic"),
    )
    # The limit keeps what is sent to all workers small.
    some = judged.orderBy(F.xxhash64("doc_id"), "doc_id").limit(JUDGED_ROWS)
    insults = learn_insults(rows.join(F.broadcast(some), "doc_id"))

    def vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [features_of(part, insults)[2] @ (1 << np.arange(len(HEURISTICS))) for part in text_slices(batch["text"])]
            objections = pa.array(np.concatenate([np.zeros(0, np.int64), *bits]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], objections], ["doc_id", "objections"])

    voted = stored(rows.mapInArrow(vote, "doc_id long, objections long"), "quality-votes")
    voted = voted.join(judged.drop("toxic"), "doc_id", "left").withColumn("people", F.coalesce("people", F.lit(-1)).cast("long"))
    patterns = voted.groupBy("objections", "people").count().toPandas()  # three for each set of heuristics at most
    votes = (patterns["objections"].to_numpy()[:, None] >> np.arange(len(HEURISTICS))) & 1
    votes = np.column_stack([votes, patterns["people"]])
    unfit = fit_labellers(votes, patterns["count"].to_numpy(dtype=float))
    posterior = {tuple(k): u for k, u in zip(patterns[["objections", "people"]].to_numpy().tolist(), unfit, strict=True)}

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                doc, feature, _ = features_of(part, insults)
                ends = np.searchsorted(doc, np.arange(part.last - part.first + 1)).astype(np.int32)
                found = pa.ListArray.from_arrays(pa.array(ends), pa.array(feature))
                known = [batch[c].slice(part.first, part.last - part.first) for c in ("objections", "people")]
                yield pa.RecordBatch.from_arrays([*known, found], ["objections", "people", "features"])

    chosen = voted.orderBy(F.col("people") < 0, F.xxhash64("doc_id")).limit(TRAINING_ROWS)
    sample = rows.join(F.broadcast(chosen), "doc_id").select("objections", "people", "text")
    taught = sample.mapInArrow(describe, "objections long, people long, features array<long>").toArrow()
    features = taught["features"].combine_chunks()
    row = np.repeat(np.arange(len(taught)), np.diff(features.offsets.to_numpy()))
    marks = taught["objections"].to_numpy()
    marked, mark = np.nonzero((marks[:, None] >> np.arange(len(HEURISTICS))) & 1)
    fit = 1 - np.array([posterior[k] for k in zip(marks.tolist(), taught["people"].to_pylist(), strict=True)])
    feature = np.concatenate([features.flatten().to_numpy(), FEATURES + mark])
    weights = fit_scorer(np.concatenate([row, marked]), feature, fit)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, reasons = [np.zeros(0)], []
            for part in text_slices(batch["text"]):
                doc, feature, objections = features_of(part, insults)
                own = np.bincount(doc, weights[feature], part.last - part.first)
                sums.append(own + objections @ weights[FEATURES:-1] + weights[-1])
                reasons.extend([h for h, o in zip(HEURISTICS, row, strict=True) if o] for row in objections.tolist())
            scores = 1 / (1 + np.exp(-np.clip(np.concatenate(sums), -50, 50)))
            columns = [batch["doc_id"], pa.array(scores), pa.array(scores >= 0.5), pa.array(reasons, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "kept", "objections"])

    return rows.mapInArrow(score, "doc_id long, score double, kept boolean, objections array<string>")
