"""Quality and language models: held-out accuracy on made-up texts, and odd rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from farewatch.llm import language_id, quality
from farewatch.llm.shared import bounded_sample
from tests.conftest import spark

RNG = random.Random(4)
SOUNDS = {"xa": ["ka", "lo", "mi", "ru"], "yb": ["sch", "ein", "cht", "ung"]}


def text(language: str, words: int) -> str:
    return " ".join("".join(RNG.choice(SOUNDS[language]) for _ in range(RNG.randint(1, 4))) for _ in range(words))


def test_quality_on_held_out_texts(spark):
    rows = []
    for i in range(400):
        good = text("xa", RNG.randint(5, 60))
        rows.append((i, good if i % 2 else " ".join(w + RNG.choice(["$$$", "%%"]) for w in good.split()), i % 2))
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in rows] + [(900, None, ""), (901, "", "")], "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 4] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = quality.train(docs.drop("quality"), labels)
    scored = {r[0]: r[1] for r in docs.select("doc_id", quality.quality_score(model)).collect()}
    assert np.mean([(scored[i] >= 0.3) == bool(q) for i, _, q in rows if i % 4 == 0]) > 0.97
    assert all(0 <= s <= 1 for s in scored.values()) and scored[900] == scored[901]


def test_quality_without_labels_is_one_half():
    assert quality.fit([], []).scores(["a b", None]).tolist() == [0.5, 0.5]


def test_languages_on_held_out_texts(spark):
    rows = [(i, text(("xa", "yb")[i % 2], RNG.randint(3, 40)), ("xa", "yb")[i % 2]) for i in range(200)]
    mixed = text("xa", 30) + " " + text("yb", 6)
    odd = [(900, None, None), (901, "12 34 !", None), (902, mixed, None), (903, text("yb", 30_000), None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    found = language_id.with_language(docs, language_id.train(docs.where("doc_id % 3 > 0 and doc_id < 900")))
    got = {r.doc_id: (r.lang_pred, r.score) for r in found.collect()}
    assert np.mean([got[i][0] == lang for i, _, lang in rows if i % 3 == 0]) > 0.97
    assert got[900] == got[901] == ("und", 0.0)
    assert got[902][0] == "xa" and 0.6 < got[902][1] < 0.95
    assert got[903][0] == "yb"


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(1)
    lengths, moves = np.array([3, 1, 0, 4]), rng.normal(size=(2, 2))
    scores = rng.normal(size=(8, 2))
    packed = language_id.Packed(lengths)
    laid = np.empty_like(scores)
    laid[packed.place] = scores
    got = language_id.forward_backward(laid, moves, packed)[0][packed.place]
    begin = 0
    for n in lengths:
        own = scores[begin : begin + n]
        total = np.zeros((n, 2))
        for path in np.ndindex(*[2] * n):
            weight = np.exp(sum(own[i, y] for i, y in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
            for i, y in enumerate(path):
                total[i, y] += weight
        if n:
            np.testing.assert_allclose(got[begin : begin + n], total / total.sum(axis=1, keepdims=True))
        begin += n


def test_bounded_sample_takes_the_lowest_hashes_of_each_class(spark):
    rows = spark.range(6_000).select(F.col("id").alias("key"), F.when(F.col("id") % 20 > 0, "common").otherwise("rare").alias("kind"))
    odd = spark.createDataFrame([(None, "rare"), (7, None), (8, "common"), (9_999, "single")], "key long, kind string")
    got = {tuple(r) for r in bounded_sample(rows.unionByName(odd), "key", 100, "kind").collect()}
    hashed = sorted((h, key, kind) for key, kind, h in rows.withColumn("h", F.xxhash64("key")).collect())
    want = {row[1:] for kind in ("common", "rare") for row in [r for r in hashed if r[2] == kind][:100]}
    assert got == want | {(9_999, "single")}
    assert bounded_sample(rows.limit(0), "key", 100, "kind").isEmpty()


def test_a_long_text_leaves_words_to_other_languages():
    texts = ["uno dos " * 50_000, "eins zwei " * 50, "one two " * 50]
    model = language_id.fit(texts, ["es", "de", "en"], most_words=300)
    assert [language for language, _ in model.label_texts(["dos uno", "zwei eins", "two one"])] == ["es", "de", "en"]
