"""Resampling, quality rules and the source audit against direct statements of what they return, on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from farebox.llm import resampling, source_audit
from farebox.llm.quality_rules import apply_quality_rules, calibrate
from farebox.llm.resampling import resample
from farebox.llm.source_audit import audit_sources

DOCUMENT = "doc_id long, text string, lang string, source string, rank string, kept string"


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def frame(spark, rows):
    """Documents with columns named like those of the results."""
    return spark.createDataFrame([(*row, None, "x") for row in rows], DOCUMENT)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    some = ["alpha", "Beta", "gamma", "été", "Ünder", "x1", "delta", "eps", "zeta"]
    found = [(1, None, None, None), (2, "", "en", "a"), (3, " \n\t 12 !", "en", "b"), (4, "one", "fr", None), (4, "one", "fr", None)]
    for i in range(5, 80):
        text = "".join(rng.choice(some) + rng.choice([" ", " ", ", ", "\n", "-"]) for _ in range(rng.randrange(1, 60)))
        found.append((i, text, rng.choice(["en", "fr"]), rng.choice("abc")))
    found.append((90, found[-1][1], "de", "a"))
    return [*found, (91, "Alpha\x0bbeta\x00gamma " * 30_000, "en", "a")]


@pytest.mark.parametrize("block", [50_000, 3])
def test_documents_are_drawn_by_their_likeness_to_the_target(spark, rows, monkeypatch, block):
    monkeypatch.setattr(resampling, "BLOCK_WORDS", block)
    rows = rows if block > 3 else rows[:-1]
    target = ["alpha beta", "alpha été alpha", None]

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        return [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)], len(words)

    def bucket(feature):
        return zlib.crc32(feature.encode()) % 10_000

    source = Counter(bucket(f) for _, text, *_ in rows for f in features(text)[0])
    wanted = Counter(bucket(f) for text in target for f in features(text)[0])
    s_all, t_all = sum(source.values()) + 10_000, sum(wanted.values()) + 10_000
    expected = []
    for doc_id, text, *_ in rows:
        found, n_words = features(text)
        counts = Counter(map(bucket, found))
        weight = sum(n * math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b, n in counts.items())
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        expected.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n_words >= 20])
    chosen = sorted((e for e in expected if e[4]), key=lambda e: (-e[3], e[0]))
    chosen = {e[0]: i + 1 for i, e in enumerate(chosen[: 20 * len(chosen) // 100])}
    found = resample(frame(spark, rows), spark.createDataFrame([(t,) for t in target], "text string"), percent=20).collect()
    assert sorted(map(tuple, found), key=str) == sorted(((*e[:4], chosen.get(e[0])) for e in expected), key=str)
    assert chosen


def test_rules_count_words_lines_and_repeats(spark):
    rng = random.Random(2)
    texts = [None, "", " \n \n", "a a a a", "x\nx\n x\nx\n\n\n", "é# b* <|> é# b* <|>\n", "a b c\nd e f\r\na b c\n", "one\x0ctwo three " * 40_000]
    texts += [" ".join(rng.choice("ab cd é <x> #".split()) + rng.choice(["", "", "\n"]) for _ in range(n)) for n in (3, 49, 50, 51, 90)]
    texts += [" ".join(str(rng.random()) for _ in range(60)), "\xa0 " * 60]
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r for r in apply_quality_rules(frame(spark, [(i, t, "en", "a") for i, t in enumerate(texts)]), labels).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:], strict=False)) if windows[w] > 1 for k in range(3)}
        seen, again = set(), 0
        for line in (text or "").split("\n"):
            if re.search(r"[^\x20\x09-\x0D]", line):
                again += line in seen
                seen.add(line)
        expected = (len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(inside))
        failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
        assert tuple(found[i])[1:7] == (*expected, failed), (i, text and text[:50])
        assert found[i].kept == (not failed)


def test_classifier_tells_unseen_texts_apart(spark):
    rng = random.Random(3)

    def text(bad):
        own = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(80)]
        # Made-up bad texts: one telling word, or symbols all over.
        return " ".join(own if not bad else [*own, "blödmann"] if rng.random() < 0.5 else [w + "$%" for w in own])

    rows = [(i, text(i % 4 == 0), "en", "a") for i in range(900)]
    labels = [(i, 1, int(i % 4 == 0)) if i % 8 else (i, 0, None) for i in range(600)] + [(5, 1, 0), (None, 1, 0), (7000, 0, 0)]
    found = apply_quality_rules(frame(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    unseen = [r for r in found if r.doc_id >= 600]
    assert np.mean([r.kept == bool(r.doc_id % 4) for r in unseen]) > 0.95
    # Calibrated: the probabilities add up to about the number of good texts.
    assert abs(sum(r.probability for r in unseen) - 225) < 15


def test_calibration_gives_observed_shares():
    rng = np.random.default_rng(4)
    scores = rng.normal(size=20_000)
    slope, intercept = calibrate(scores, rng.random(20_000) < 1 / (1 + np.exp(1 - 3 * scores)))
    assert abs(slope - 3) < 0.2 and abs(intercept + 1) < 0.1


@pytest.mark.parametrize("small", [False, True])
def test_sources_diverge_by_their_shares_of_common_terms(spark, rows, monkeypatch, small):
    if small:
        for name in ("SLICE_BYTES", "HELD_ROWS", "SHARD_CELLS"):
            monkeypatch.setattr(source_audit, name, 10)
    counts, docs, groups = {}, {}, set()
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        terms = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text)))
        counts.setdefault((lang, source), Counter()).update(terms)
        docs.setdefault(lang, Counter()).update(terms.keys())
    expected = []
    for lang, source in groups:
        kept = {t for t, n in docs[lang].items() if n >= 3}
        own = [s for x, s in groups if x == lang]
        all_counts = sum((counts[lang, s] for s in own), Counter())

        def share(c, t, kept=kept):
            return 1 + 10**9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept))

        pairs, p = [], {t: share(counts[lang, source], t) for t in kept}
        for other in own:
            q = {t: share(counts[lang, other], t) for t in kept}
            if other != source:
                pairs.append((sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other))
        usual = {t: share(all_counts, t) for t in kept}
        terms = [((p[t] - usual[t]) ** 2 // usual[t], t) for t in kept if counts[lang, source][t] and p[t] > usual[t]]
        for part, found, top in (("pair", pairs, 99), ("term", terms, 2)):
            found.sort(key=lambda x: (-x[0], x[1].encode()))
            expected += [(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(found[:top])]
    found = audit_sources(frame(spark, rows), top_terms=2).collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    assert {part for _, _, part, *_ in expected} == {"pair", "term"}


def test_empty_tables_give_no_rows(spark):
    none = frame(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (resample(none, none), apply_quality_rules(none, labels), audit_sources(none)):
        assert result.count() == 0
