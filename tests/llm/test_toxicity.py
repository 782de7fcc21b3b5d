"""The learned lexicon on made-up insults, disguised spellings and held-out labels."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from railyard.llm.tables import read_corpus_table
from railyard.llm.toxicity import ToxicityModel, drop_toxic, fold, learn_toxicity, toxicity_report, toxicity_score


def test_fold_undoes_disguises():
    # disguised spellings made up for the test
    assert fold("1D10T") == fold("idiot") == fold("іdіоt") == fold("ｉｄｉｏｔ") == fold("id​iot")
    assert fold("Worth1ess!") == " worthiess  "
    assert fold(None) == "  "


def test_terms_exceptions_and_length(spark, documents):
    model = ToxicityModel({"ciown": 4.0}, frozenset({"ciown fish"}), 1.0, -0.5)
    texts = ["you clown", "a clownish act", "the clown fish swims", "no luck", "you clown" + " word" * 500, None, "", "xclown"]
    scores = [r.s for r in documents(texts).orderBy("doc_id").select(toxicity_score(model)(F.col("text")).alias("s")).collect()]
    clean = scores[3]
    assert scores[0] > scores[4] > clean and scores[1] > clean
    assert scores[2] == scores[5] == scores[6] == scores[7] == clean
    kept = drop_toxic(documents(texts), model, threshold=clean + 1e-9)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 5, 6, 7]


def test_learning_without_examples(spark, documents):
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert [r.score for r in toxicity_report(documents(["text", None]), none).collect()] == [0.0, 0.0]
    assert toxicity_report(documents([]), none).count() == 0


def test_copies_of_one_text_make_no_term(spark, documents):
    rng = random.Random(2)
    prose = lambda: [rng.choice("ba ce di fo gu ha".split()) + rng.choice("xyz") for _ in range(30)]
    texts = [" ".join(prose()) for _ in range(60)] + ["onlycopied word here"] * 40
    for i in range(60):
        words = prose()
        words[rng.randint(0, 28)] = f"grumpf{rng.choice('abc')}"  # an insult made up for the test
        texts.append(" ".join(words))
    labels = [(i, 1, int(i >= 60)) for i in range(len(texts))]
    model = learn_toxicity(documents(texts), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))
    assert set(model.weights) == {"grumpf"}


def test_scores_do_not_depend_on_the_sample_size(spark, documents):
    rng = random.Random(3)
    prose = lambda: [rng.choice("ba ce di fo gu ha".split()) + rng.choice("xyz") for _ in range(30)]
    texts = [" ".join(prose()) for _ in range(840)]
    for i in range(100):
        words = prose()
        words[rng.randint(0, 28)] = "grumpf"  # an insult made up for the test
        texts.append(" ".join(words))
    labels = spark.createDataFrame([(i, 1, int(i >= 800)) for i in range(len(texts))], "doc_id bigint, quality int, toxic int")
    for most_rows in (4000, 100):
        model = learn_toxicity(documents(texts), labels, most_rows=most_rows)
        (row,) = documents(["bax cey"]).select(toxicity_score(model)(F.col("text")).alias("score")).collect()
        assert model.weights and 0.02 < row.score < 0.1  # 40 of the 840 texts without the insult are toxic


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    documents, labels = (read_corpus_table(spark, folder, name) for name in ("documents", "labels"))
    judged = toxicity_report(documents, labels).filter("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count()
    count = {(r.toxic, r.predicted): r["count"] for r in judged.collect()}
    # about one toxic label in ten there marks a text without any insult
    assert count[1, 1] / (count[1, 1] + count.get((1, 0), 0)) > 0.85
    assert count[0, 0] / (count[0, 0] + count.get((0, 1), 0)) > 0.98
