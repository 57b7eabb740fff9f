"""Text operators against direct statements of what they return, on made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farebox.llm import decontaminate, repeated_passages
from farebox.llm import near_duplicates as near_duplicates_module
from farebox.llm.decontaminate import contamination
from farebox.llm.language_id import LETTERS, Pieces, identify_language, long_word_likelihood, word_likelihoods
from farebox.llm.near_duplicates import circulant_minhash, likely_linked, near_duplicates
from farebox.llm.packing import pack_documents, plan_slots
from farebox.llm.quality import fit_labellers, score_quality
from farebox.llm.ring_sharding import assign_shards
from farebox.llm.tokens import encoder

DOCUMENT = "doc_id long, text string, lang string, kept string, document string"


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def words(rng, n):
    return " ".join(rng.choice("ab cd ef gh ij kl mn op qr st".split()) + rng.choice("xyzuvw") for _ in range(n))


def frame(spark, texts):
    """Documents with the columns that results use too, to see that names may clash."""
    rows = [(i, t, "en" if i % 2 else None, "k", None) for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCUMENT)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [words(rng, 120) for _ in range(6)]
    found = {1: None, 2: "", 3: " \n", 4: "One two", 5: "one  TWO", 6: "é" * 400, 7: "a " * 3000}
    for i in range(60):
        own = rng.choice(base).split(" ")
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            own[rng.randrange(len(own))] = words(rng, 1)
        found[10 + i] = " ".join(own)
    return found


def test_near_duplicates_are_the_components_of_all_links(spark, texts):
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 85 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    rows = near_duplicates(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), label[i], label[i] == i) for i, s in sets.items()
    }


def test_a_family_of_similar_texts_is_compared_in_blocks(spark, monkeypatch):
    """Pages of one template are alike in about half of their words, and only some in more."""
    monkeypatch.setattr(near_duplicates_module, "BLOCK", 7)
    rng = random.Random(17)
    template = words(rng, 150)
    found = {i: f"{template} {words(rng, rng.choice([60, 90, 150]))}" for i in range(40)}
    found |= {100 + i: found[i] + " end" for i in range(0, 40, 3)} | {200 + i: found[i] for i in range(0, 40, 5)}
    rows = near_duplicates(frame(spark, found)).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i % 100 for i in found}


def test_sketches_pass_sets_that_are_alike():
    rng = np.random.default_rng(5)
    for size, apart in ((40, 3), (400, 32), (2_000, 160)):  # alike in 85 % of their union or a little more
        for _ in range(100):
            both = rng.integers(0, 2**63, size + apart).astype(np.uint64)
            sets = both[apart:], both[: size]
            found = np.array([circulant_minhash(s, 120).astype(np.uint8) for s in sets])
            labels, probes, sizes = np.array([1, 2]), np.array([True, False]), np.array([size, size])
            assert likely_linked(labels, probes, sizes, found, 85).all()


@pytest.mark.parametrize("busy", [5_000, 5])
def test_repeated_passages_are_cut_once_seen(spark, texts, monkeypatch, busy):
    monkeypatch.setattr(repeated_passages, "BUSY", busy)
    seen, expected = set(), {}
    for i, t in sorted(texts.items()):
        data = (t or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 99):
            if data[s : s + 100] in seen:
                gone[s : s + 100] = b"\1" * 100
            seen.add(data[s : s + 100])
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        expected[i] = (sum(gone), sum(1 for x in bytes(gone).split(b"\0") if x), kept)
    rows = repeated_passages.without_repeats(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_removed, len(r.spans), bytes(r.kept)) for r in rows} == expected


@pytest.mark.parametrize("busy", [5_000, 2])
def test_one_of_a_repeated_row_stays_whole(spark, monkeypatch, busy):
    monkeypatch.setattr(repeated_passages, "BUSY", busy)
    rng = random.Random(13)
    a, b, c = words(rng, 60), words(rng, 70), words(rng, 50)
    rows = [(1, a), (1, a), (1, a), (2, b), (2, b + " " + c), (None, c), (None, c), (3, "short"), (3, "short"), (None, None)]
    left = repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(left) == len(rows)
    # The null id comes first, so that document 2 keeps one copy of b and nothing of c.
    kept = [bytes(r.kept).decode() for r in left if r.doc_id == 2]
    assert sum(k.count(b) for k in kept) == 1 and not any(c in k for k in kept)
    for doc_id, text, n in ((1, a, 3), (None, c, 2), (3, "short", 2)):
        own = sorted((bytes(r.kept).decode(), r.n_removed) for r in left if r.doc_id == doc_id and r.n_bytes)
        assert own == ([("", len(text))] * (n - 1) + [(text, 0)] if text != "short" else [(text, 0)] * 2)


def test_contamination_counts_words_inside_benchmark_windows(spark):
    rng = random.Random(5)
    item, short = words(rng, 30), "Tiny item"
    docs = {
        1: None,
        2: words(rng, 50) + " " + " ".join(item.split()[3:20]) + " " + words(rng, 9),
        3: "a TINY, item!",
        4: " ".join(item.split()[:12]),
        5: item + " " + item,
    }
    benchmark = spark.createDataFrame([(1, item), (2, short), (3, None), (4, ""), (2, short)], "item_id long, text string")
    rows = {r.doc_id: r for r in contamination(frame(spark, docs), benchmark).collect()}
    assert {i: (r.n_words, r.n_hit, r.n_items, r.contaminated) for i, r in rows.items()} == {
        1: (0, 0, 0, False),
        2: (76, 17, 1, True),
        3: (3, 2, 1, True),
        4: (12, 0, 0, False),
        5: (60, 60, 1, True),
    }
    assert rows[5].items_sha256 == hashlib.sha256(b"1").hexdigest()


@pytest.mark.parametrize("pass_bytes", [32_000_000, 100])
def test_contamination_equals_a_search_of_every_window(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(decontaminate, "BENCHMARK_BYTES_PER_PASS", pass_bytes)
    rng = random.Random(12)
    items = [words(rng, 40), "yes", "yes", "yes", "Yes!", "no no " * 20, words(rng, 13), words(rng, 12), None, "é ç"]
    docs = [None, "", "yes maybe " * 300, "no " * 50, "no " * 12, "É ç", "x é-ç"]
    for _ in range(40):
        own = words(rng, rng.randrange(60)).split()
        source = rng.choice(items[:1] + items[6:8]).split()
        at, size = rng.randrange(len(source)), rng.randrange(10, 30)
        docs.append(" ".join([*own[:20], *source[at : at + size], *own[20:]]))

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))

    expected = []
    for doc in docs:
        own, hit, found = split(doc), set(), set()
        for name, item in enumerate(map(split, items)):
            size = min(13, len(item))
            windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
            for i in range(len(own) - size + 1 if item else 0):
                if tuple(own[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(str(name))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected.append((len(own), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(own)))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = contamination(frame(spark, dict(enumerate(docs))), benchmark).collect()
    for row in rows:
        own = split(docs[row.doc_id])
        for m in row.matches:
            item = split(items[int(m["item"])])
            passages = {tuple(item[a:b]) for a in range(len(item)) for b in range(a + 1, len(item) + 1)}
            spans = [(b - a, -a) for a in range(m["first"], m["last"]) for b in range(a + 1, m["last"] + 1) if tuple(own[a:b]) in passages]
            assert (m["longest_last"] - m["longest_first"], -m["longest_first"]) == max(spans)
    found = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in rows}
    assert [found[i] for i in range(len(docs))] == expected


@pytest.mark.parametrize("pass_bytes", [32_000_000, 100])
def test_documents_that_share_an_id_are_judged_apart(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(decontaminate, "BENCHMARK_BYTES_PER_PASS", pass_bytes)
    rng = random.Random(6)
    items = [words(rng, 20) for _ in range(4)]
    docs = spark.createDataFrame([(1, items[0]), (1, "a b c"), (None, items[1] + " x"), (None, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = [(r.doc_id or 0, r.n_words, r.n_hit) for r in contamination(docs, benchmark).collect()]
    assert sorted(found) == [(0, 0, 0), (0, 21, 20), (1, 3, 0), (1, 20, 20)]


def test_token_ids_are_those_of_the_tokenizer(spark, texts, tokenizer_file):
    exact = Tokenizer.from_file(tokenizer_file)
    odd = {900: " " * 2_000_000, 901: "7" * 2_000_000, 902: "a<|endoftext|> b", 903: "\u3000\n\t" * 200_000 + "x", 904: "don't\r\n  été  x"}
    expected = set()
    for i, text in (texts | odd).items():
        ids = [*exact.encode(text or "", add_special_tokens=False).ids, 0]
        first = len(ids) % 2048 or 2048
        for piece, at in enumerate([0, *range(first, len(ids), 2048)]):
            own = ids[at : first if piece == 0 else at + 2048]
            expected.add((i, piece, at, len(own), zlib.crc32(np.array(own, dtype="<u4").tobytes())))
    found = pack_documents(frame(spark, texts | odd), tokenizer_file).collect()
    assert {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found} == expected and len(found) == len(expected)


def test_packing_fills_sequences_without_gaps(spark, texts, tokenizer_file):
    rows = pack_documents(frame(spark, texts), tokenizer_file, sequence_length=256).collect()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert {r.doc_id for r in rows} == set(texts)
    assert len(by_sequence) <= 1.2 * sum(r.length for r in rows) / 256 + 1
    assert plan_slots({}, 10) == []


def test_word_probabilities_sum_over_all_segmentations(tokenizer_file):
    spelled = [p for p in encoder(tokenizer_file).pieces if p and LETTERS[np.frombuffer(p.removeprefix(b" "), np.uint8)].all()]
    probabilities = np.random.default_rng(1).random((len(spelled), 2)) + 0.01
    probabilities /= probabilities.sum(axis=0)
    number, pieces = {p: i for i, p in enumerate(spelled)}, Pieces(spelled, probabilities)
    texts = sorted([b"a", b"internationally", b"responsibilities", "éclaircissements".encode(), b"x" * 31], key=len, reverse=True)
    letters = np.zeros((len(texts), 40), dtype=np.uint8)
    for row, text in zip(letters, texts, strict=True):
        row[: len(text) + 1] = np.frombuffer(b" " + text, np.uint8)
    together = word_likelihoods(letters, np.array([len(t) + 1 for t in texts]), pieces)
    for text, found in zip([*texts, b"uncharacteristically" * 2], [*together, None], strict=True):
        word, sums = b" " + text, [np.ones(2)]
        for end in range(1, len(word) + 1):
            ways = [sums[at] * probabilities[number[word[at:end]]] for at in range(end) if word[at:end] in number]
            sums.append(np.sum(ways, axis=0))
        assert np.allclose(long_word_likelihood(np.frombuffer(word, np.uint8), pieces), np.log(sums[-1]))
        assert found is None or np.allclose(found, np.log(sums[-1]))


def test_language_of_held_out_texts(spark, tokenizer_file):
    rng = random.Random(7)
    kinds = {"xx": ["the", "and", "with", "house"], "yy": ["der", "und", "nicht", "haus"]}
    rows = [(i, " ".join(rng.choices(kinds[k], k=20)), k) for i in range(80) for k in [rng.choice(["xx", "yy"])]]
    rows += [(200, None, "xx"), (201, "12 !", "yy"), (202, "haus " * 20000, None), (203, "haus" * 5000, None)]
    rows += [(301 + i, f"haus{c * 2_000_000}und", "yy") for i, c in enumerate(" 7#")]
    found = identify_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"), tokenizer_file)
    found = {r.doc_id: r for r in found.collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[:80])
    assert [found[i].lang_pred for i in (200, 201, 202, 203, 301, 302, 303)] == ["und", "und", *["yy"] * 5]
    assert any(r.held_out for r in found.values()) and all(0 <= r.score <= 1 for r in found.values())


def test_shards_differ_by_one_row_at_most_and_slots_have_no_gaps(spark, texts):
    rows = assign_shards(frame(spark, texts), shards=5).collect()
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(5)]
    assert all(s == list(range(len(s))) for s in slots)
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1


def test_most_documents_stay_when_a_shard_is_added(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    before, after = ({r.doc_id: r.shard for r in assign_shards(docs, shards=n).collect()} for n in (8, 9))
    assert sum(before[i] != after[i] for i in before) < 0.25 * len(before)


def test_quality_learns_from_labellers_that_agree(spark):
    votes = np.array([[0, 0, 0], [1, 1, 1], [1, 1, -1], [0, 0, -1]])
    unfit = fit_labellers(votes, np.array([500.0, 50, 50, 400]))
    assert unfit[0] < 0.1 and unfit[3] < 0.2 and unfit[1] > 0.9 and unfit[2] > 0.9
    rng = random.Random(9)
    docs = {i: words(rng, 80) + (" you idiot" if i % 4 == 0 else "") for i in range(200)}
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(0, 200, 3)], "doc_id long, quality int, toxic int")
    rows = score_quality(frame(spark, docs), labels).collect()
    assert np.mean([r.kept == bool(r.doc_id % 4) for r in rows]) > 0.95


def test_quality_learns_insults_of_any_language_from_judged_texts(spark):
    rng = random.Random(10)
    # Made-up texts: one word marks the toxic ones, and some harmless ones speak of a clown.
    docs = {i: words(rng, 80) + (" du blödmann" if i % 4 == 0 else " the clown" if i % 4 == 1 else "") for i in range(400)}
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(0, 400, 3)], "doc_id long, quality int, toxic int")
    rows = [r for r in score_quality(frame(spark, docs), labels).collect() if r.doc_id % 3]
    assert np.mean([r.kept == bool(r.doc_id % 4) for r in rows]) > 0.95


def test_empty_tables_give_no_rows(spark, tokenizer_file):
    none = frame(spark, {})
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (
        near_duplicates(none),
        repeated_passages.without_repeats(none),
        contamination(none, benchmark),
        pack_documents(none, tokenizer_file),
        identify_language(none, tokenizer_file),
        assign_shards(none),
        score_quality(none, labels),
    ):
        assert result.select(F.count(F.lit(1))).first()[0] == 0
