"""Scores of made-up good and bad texts that training has not seen, and odd tables."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketrecon.llm.quality import labelled_sample, logistic_curve, train
from tests.llm.tables import docs, odd_rows, prose


def _text(rng, good):
    words = prose(rng, rng.randrange(30, 400), 800)
    return words if good else words.upper().replace(" ", "!! ")


def _tables(spark, n, seed):
    rng = random.Random(seed)
    rows = [(i, _text(rng, i % 4 > 0)) for i in range(n)]
    return docs(spark, rows), spark.createDataFrame([(i, i % 4 > 0) for i in range(n)], "doc_id bigint, good boolean")


def test_unseen_texts_are_told_apart_and_scores_are_probabilities(spark):
    model = train(*_tables(spark, 1200, 1))
    unseen, labels = _tables(spark, 400, 2)
    scored = unseen.withColumn("score", model.score("text")).join(labels, "doc_id").collect()
    assert np.mean([(r.score >= 0.5) == r.good for r in scored]) > 0.97
    assert np.mean([r.score for r in scored]) == pytest.approx(0.75, abs=0.05)


def test_logistic_curve_finds_the_curve_that_made_the_labels():
    rng = np.random.default_rng(4)
    x = rng.normal(0, 2, 50_000)
    good = (rng.random(len(x)) < 1 / (1 + np.exp(-(1.5 * x - 0.7)))).astype(float)
    assert logistic_curve(x, good, np.ones(len(x))) == pytest.approx((1.5, -0.7), abs=0.1)
    # Kinds that never overlap still give a finite curve.
    assert np.isfinite(logistic_curve(np.array([-1.0, 1.0]), np.array([0.0, 1.0]), np.ones(2))).all()


def test_sample_is_bounded_and_weighted(spark):
    table, labels = _tables(spark, 1200, 3)
    sample = labelled_sample(table, labels, sample_rows=100)
    found = {r.good: (r.n, r.w) for r in sample.groupBy("good").agg(F.count("*").alias("n"), F.sum("weight").alias("w")).collect()}
    assert all(60 < n < 150 for n, _ in found.values())
    assert found[True][1] == pytest.approx(900, rel=0.4) and found[False][1] == pytest.approx(300, rel=0.4)


def test_odd_rows_have_scores(spark):
    table, labels = _tables(spark, 300, 5)
    odd = docs(spark, odd_rows()).withColumn("good", F.lit("x"))
    unclear = spark.createDataFrame([(None, True), (3, None), (3, True), (3, True)], "doc_id bigint, good boolean")
    model = train(table.unionByName(odd.drop("good")), labels.unionByName(unclear))
    scores = [r.s for r in odd.select(model.score("text").alias("s")).collect()]
    assert len(scores) == 9 and all(0 <= s <= 1 for s in scores)


@pytest.mark.parametrize("kinds, low, high", [([], 0.5, 0.5), ([True], 0.9, 1), ([False], 0, 0.1)])
def test_labels_of_fewer_than_two_kinds(spark, kinds, low, high):
    table, labels = _tables(spark, 60, 6)
    model = train(table, labels.where(F.col("good").isin(kinds) if kinds else F.lit(False)))
    scores = {r.s for r in table.select(model.score("text").alias("s")).collect()}
    assert len(scores) == 1 and low <= scores.pop() <= high
