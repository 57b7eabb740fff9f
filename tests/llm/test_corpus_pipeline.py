"""The stages from raw documents to packed sequences, on made-up rows."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from farebox.llm.repeated_passages import widen
from farebox.session import shared_dir

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnoprstuvwé", k=6)) for _ in range(n))


def folder(spark, path, texts, items):
    rows = [(i, t, "en" if i % 2 else "fr", None, None) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCUMENT).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def tables(spark):
    return set(os.listdir(f"{shared_dir(spark).removeprefix('file:')}/farebox"))


def test_each_stage_takes_out_what_it_is_for(spark, tmp_path):
    rng = random.Random(11)
    copied, passage, item = words(rng, 100), words(rng, 60), words(rng, 40)
    texts = {i: words(rng, 80) for i in range(20)}
    texts |= {
        30: None,
        31: "12 34 !",
        32: copied,
        33: copied + " once more",
        34: f"{words(rng, 90)} {passage} {words(rng, 9)} �",
        35: f"{words(rng, 90)} {passage} {words(rng, 9)} �",
        36: f"{words(rng, 30)} {item} {words(rng, 30)}",
    }
    data_dir = folder(spark, tmp_path / "data", texts, [(1, item), (2, None)])
    docs, left = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = spark.createDataFrame(stage(spark, docs, data_dir).collect(), DOCUMENT)
        assert docs.columns == columns
        left.append({r.doc_id: r for r in docs.collect()})
    assert set(texts) - set(left[0]) == {30, 31}
    assert set(left[0]) - set(left[1]) == {33}
    assert left[2].keys() == left[1].keys()
    changed = {i for i, r in left[2].items() if r.text != texts[i]}
    assert changed == {35} and passage[10:-10] not in left[2][35].text and "�" in left[2][35].text
    assert all(r.n_chars == len(r.text) for r in left[2].values())
    assert set(left[2]) - set(left[3]) == {36}
    before = tables(spark)
    packed = corpus_pipeline.run(spark, data_dir)
    assert {r.doc_id for r in packed.collect()} == set(left[3])
    # Only the last stage's table stays, and nothing that was there before is touched.
    assert before < tables(spark) and len(tables(spark) - before) == 1


def test_documents_stay_if_none_tells_its_language(spark):
    texts = {1: "some words", 2: None, 3: "12 34 !", 4: "quelques mots"}
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in texts.items()], DOCUMENT)
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, 4}


def test_no_documents_give_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, folder(spark, tmp_path / "data", {}, [])).count() == 0


def test_removed_stretches_take_in_characters_they_cut():
    data = "aéb€c".encode()
    assert [widen(data, *at) for at in ((2, 3), (1, 2), (0, 1), (5, 6), (3, 8))] == [(1, 3), (1, 3), (0, 1), (4, 7), (3, 8)]


def test_one_copy_of_a_repeated_row_comes_through_whole(spark, tmp_path):
    rng = random.Random(14)
    text, other = words(rng, 120), words(rng, 90)
    rows = [(1, text, "en", None, None)] * 2 + [(None, other, "en", None, None)] * 2
    # Made-up odd texts: white space, digits and letters without end.
    rows += [(10 + i, f"word{c * 1_200_000}end", "fr", None, None) for i, c in enumerate(" 7")]
    rows += [(20, None, None, None, None), (21, "", None, None, None), (22, "a" * 20_000, "fr", "x", 5)]
    folder(spark, tmp_path / "data", {}, [(1, words(rng, 30))])
    docs = spark.createDataFrame(rows, DOCUMENT)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, str(tmp_path / "data")).collect(), DOCUMENT)
    left = docs.collect()
    for doc_id, own in ((1, text), (None, other)):
        assert sum(r.text == own for r in left if r.doc_id == doc_id) == 1
    assert {10, 11, 22} <= {r.doc_id for r in left}
    placed = corpus_pipeline.packed(spark, docs, "").collect()
    assert {r.doc_id for r in placed} == {r.doc_id for r in left}
