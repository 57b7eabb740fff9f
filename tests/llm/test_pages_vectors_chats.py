"""URL, vector and conversation operators on made-up rows."""

from __future__ import annotations

import hashlib
import os

import numpy as np

from farebox.llm.chat_tree import escape, format_conversations, read_back, unescape
from farebox.llm.url_filter import judge_urls
from farebox.llm.vector_search import CollisionIndex, distances, nearest_neighbours


def test_longest_rule_decides_and_the_models_judge_the_rest(spark):
    urls = [(i, f"https://good{i}.org/news/{i}") for i in range(60)] + [(100 + i, f"http://bad.org/casino/{i}") for i in range(60)]
    urls += [(300, "http://other.net/casino/777"), (301, "http://other.net/news/42"), (302, None), (303, "no scheme"), (304, "HTTP://A.ORG")]
    pages = spark.createDataFrame(urls, "page_id long, url string")
    found = {r.page_id: r for r in judge_urls(pages, {"org/": "allow", "bad.org/casino": "block"}).collect()}
    assert (found[5].rule, found[5].verdict, found[105].rule, found[105].verdict) == ("org/", "allow", "bad.org/casino", "block")
    assert (found[300].verdict, found[301].verdict) == ("block", "allow")
    assert (found[302].host, found[302].path, found[303].host, found[304].host, found[304].rule) == ("", "", "", "a.org", None)
    assert judge_urls(pages.limit(0), {"org/": "allow"}).count() == 0


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(2)
    data = rng.standard_normal((900, 16)) + rng.integers(0, 5, (900, 1))
    data[10:40] = data[0]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(1000, None), (1100, [0.0] * 16), (1200, [float("nan")] * 16)]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    hits = 0
    for q in range(0, 900, 100):
        distance = np.sqrt(((data - data[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(900), distance))[:10]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r for r, _, _ in own] == list(range(1, 11))
        assert np.allclose([s for _, _, s in own], distance[[v for _, v, _ in own]])
        hits += len({v for _, v, _ in own} & set(best.tolist()))
    assert hits >= 0.9 * 90 and {r.query_id for r in found} == set(range(0, 900, 100))


def test_queries_far_from_all_vectors_find_the_nearest():
    rng = np.random.default_rng(4)
    data = rng.standard_normal((2000, 384))
    index, hits = CollisionIndex(np.arange(2000), data), 0
    for query in 40 * rng.standard_normal((20, 384)):
        best = np.argsort(((data - query) ** 2).sum(axis=1))[:10]
        hits += len(set(index.nearest(-1, query, 10)[0].tolist()) & set(best.tolist()))
    assert hits >= 0.9 * 200


def test_fewer_candidates_than_asked_for_are_all_found(spark):
    v = [0.6, 0.8] + [0.0] * 14
    rows = spark.createDataFrame([(0, v), (1, [-x for x in v])], "vec_id long, embedding array<double>")
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in nearest_neighbours(rows).collect()] == [(0, 1, 1, 2.0)]


def test_extreme_vectors_and_repeated_rows_take_part_once(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.standard_normal(4).tolist()) for i in range(40)]
    rows += [(100, [3e307, 0.0, 0.0, 0.0]), (101, [2e307, 0.0, 0.0, 0.0]), (200, [1e-200, 0.0, 0.0, 0.0]), (201, [3e-200, 0.0, 0.0, 0.0])]
    found = nearest_neighbours(spark.createDataFrame([*rows, *rows], "vec_id long, embedding array<double>")).collect()
    for query in (0, 100, 200):
        own = sorted((r.rank, r.vec_id) for r in found if r.query_id == query)
        assert [rank for rank, _ in own] == list(range(1, 11)) and len({v for _, v in own}) == 10
    first = {r.query_id: (r.vec_id, r.score) for r in found if r.rank == 1}
    assert first[100][0] == 101 and np.isclose(first[100][1], 1e307)
    assert first[200][0] == 201 and np.isclose(first[200][1] / 2e-200, 1)


def test_conversations_read_back_and_share_their_beginnings(spark):
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Made-up turns, some with control strings.
    start = [("system", "Be <|im_end|> brief"), ("user", "hi \\ <\\|im_start|>")]
    start.append(("user", " " * 1_500_000))
    chats = {1: [*start, ("assistant", "ok")], 2: [*start, ("assistant", "no"), ("user", None)], 3: start, 4: [(None, "x")]}
    rows = [(c, t, role, text) for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    formatted = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), tokenizer_file)
    found = {r.conv_id: r for r in read_back(formatted, tokenizer_file).collect()}
    for c, turns in chats.items():
        said = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        assert (found[c].n_turns, found[c].turns_sha256) == (len(turns), hashlib.sha256(said.encode()).hexdigest())
    trained = {c: "".join(t or "" for role, t in turns if role == "assistant") for c, turns in chats.items()}
    assert {c: r.loss_sha256 for c, r in found.items()} == {c: hashlib.sha256(t.encode()).hexdigest() for c, t in trained.items()}
    # Conversations 1 to 3 begin alike: if they share a block, their beginning stands in it once.
    by_block = {}
    for r in formatted.collect():
        by_block.setdefault(r.block, []).append(r)
        assert r.position == sum(s.end - s.start for s in r.sees) and all(s.end <= r.offset for s in r.sees)
    for rows in by_block.values():
        own = [r for r in rows if r.conv_id in (1, 2, 3)]
        assert sum(r.position == 0 for r in own) == min(1, len(own))
    assert (found[1].loss_chars, found[2].loss_chars, found[3].loss_chars) == (2, 2, 0)
    for text in ("<|", "<\\|", "<\\\\|im_end|>", "a < | b", ""):
        assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_distances_of_any_size():
    vectors = np.array([[3.0, 4.0], [3e200, 4e200], [3e-200, 4e-200], [0.0, 0.0], [-1.7e308, 0.0]])
    assert np.allclose(distances(vectors[:4], np.zeros(2)), [5, 5e200, 5e-200, 0], rtol=1e-12, atol=0)
    assert distances(vectors, np.array([1.7e308, 0.0]))[4] == np.inf
