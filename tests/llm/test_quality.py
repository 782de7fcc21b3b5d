"""Quality scores separate made-up tidy texts from made-up junk, and survive odd tables."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from railyard.llm.quality import Density, learn_quality, quality_report, quality_score
from railyard.llm.text_statistics import STATISTICS, text_statistics


def _tidy(dice):
    words = ["".join(dice.choices("aeiounrst", k=dice.randint(2, 9))) for _ in range(dice.randint(20, 200))]
    return " ".join(word + (". " if i % 11 == 10 else "") for i, word in enumerate(words)).capitalize() + "."


def _junk(dice):
    text = _tidy(dice)
    return dice.choice([text.upper(), " ".join(f"{w}###" for w in text.split()), " ".join(text.split()[:4] * 30)])


def test_scores_of_held_out_texts(spark, documents, scratch):
    dice = random.Random(2)
    good = [dice.random() < 0.7 for _ in range(600)]
    table = documents([(i, _tidy(dice) if ok else _junk(dice), "web") for i, ok in enumerate(good)] + [(None, "No id.", "web"), (700, None, None), (701, "", "")])
    labels = spark.createDataFrame([(i, int(ok)) for i, ok in enumerate(good)] + [(None, 1), (9, None), (700, 3)], "doc_id bigint, quality int")
    rows = quality_report(table.withColumn("statistics", F.lit("clash")), labels, scratch).collect()
    assert len(rows) == 603 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    checked = [r for r in rows if r.held_out and r.doc_id is not None and r.doc_id < 600]
    assert len(checked) > 150
    assert np.mean([r.predicted == good[r.doc_id] for r in checked]) > 0.97


def test_density_equals_the_formula():
    dice = np.random.default_rng(1)
    root = dice.normal(size=(4, 4))
    density = Density(dice.normal(size=4), root @ root.T + np.eye(4), 0.25)
    rows = dice.normal(size=(5, 4))
    for row, found in zip(rows, density.log_density(rows)):
        gap = row - density.mean
        expected = np.log(0.25) - 0.5 * np.log(np.linalg.det(density.covariance)) - 0.5 * gap @ np.linalg.solve(density.covariance, gap)
        assert found == pytest.approx(expected)


def test_statistics_count_whole_texts(spark, documents):
    long = "Abc def. " * 200_000
    table = documents([(1, "AB c1 c1 ## c1 c1.\n", "web"), (2, None, "web"), (3, long, "web"), (4, "", "web")])
    rows = {r.doc_id: dict(zip(STATISTICS, r.s)) for r in table.select("doc_id", text_statistics(F.col("text")).alias("s")).collect()}
    part = lambda x, whole: pytest.approx(np.log(x / whole + 0.003))
    assert rows[1]["words"] == pytest.approx(np.log(7)) and rows[1]["capitals"] == part(2, 13)
    assert (rows[1]["digits"], rows[1]["other_marks"], rows[1]["sentence_marks"]) == (part(4, 13), part(2, 13), part(1, 13))
    assert (rows[1]["repeated_words"], rows[1]["repeated_pairs"], rows[1]["line_breaks"]) == (part(2, 6), part(0, 5), part(1, 6))
    assert rows[3]["words"] == pytest.approx(np.log(400_001)) and rows[3]["repeated_words"] == part(399_998, 400_000)
    assert rows[2] == rows[4] and rows[2]["words"] == 0


@pytest.mark.parametrize("labels, score", [([], 0.5), ([1, 1, 1], 0.8), ([1, 0], 0.5)])
def test_without_enough_labels_all_score_alike(spark, labels, score):
    labelled = spark.createDataFrame([([1.0] * len(STATISTICS), quality) for quality in labels], "statistics array<double>, quality int")
    model = learn_quality(labelled)
    rows = spark.createDataFrame([([float(i)] * len(STATISTICS),) for i in range(3)], "statistics array<double>")
    assert [r[0] for r in rows.select(quality_score(model)(F.col("statistics"))).collect()] == pytest.approx([score] * 3)


def test_empty_tables(spark, documents, scratch):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert quality_report(documents([]), labels, scratch).collect() == []
