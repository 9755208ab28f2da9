"""Tests for the weakly supervised quality classifier. The low-quality texts are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from fenceline.llm.labellers import LabelModel
from fenceline.llm.quality import classify_quality, drop_low_quality, fit_quality_model
from fenceline.llm.queries import read_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_prose,
    with_conflicting_columns,
)

CORRUPTIONS = (
    lambda words: " | ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: "### ".join(words),
    lambda words: " ".join(word for word in words[:4] for _ in range(20)),
)


def generate_corpus(rng, count):
    """Generate `count` texts, corrupting every fifth one."""
    return [
        (
            rng.choice(CORRUPTIONS)(random_prose(rng).split())
            if i % 5 == 0
            else random_prose(rng)
        )
        for i in range(count)
    ]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(12)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    true_labels = np.where(rng.random((50_000, 1)) < 0.75, 1, -1)
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.7)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert [model.good_share, *model.accuracies] == pytest.approx(
        [0.75, *accuracies], abs=0.015
    )


def test_held_out_accuracy_on_labelled_documents(spark, data_root):
    docs = read_documents(spark, str(data_root / "sf0.01"))
    is_held_out = col("doc_id") % 2 == 0
    labels = spark.read.parquet(str(data_root / "sf0.01" / "labels.parquet"))
    predictions = classify_quality(
        docs.filter(is_held_out), fit_quality_model(docs.filter(~is_held_out))
    ).join(labels, "doc_id")
    keep_rate_by_label = dict(
        predictions.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.98
    assert keep_rate_by_label[0] < 0.1


def test_generalizes_from_sampled_training_data_with_many_duplicates(spark):
    rng = random.Random(13)
    training_corpus = generate_corpus(rng, 400)
    model = fit_quality_model(
        documents(
            spark, [*training_corpus, *EDGE_CASE_TEXTS, *[training_corpus[0]] * 2000]
        ),
        training_texts=200,
    )
    rows = collect_sorted_by_id(
        classify_quality(
            documents(
                spark,
                [
                    *generate_corpus(rng, 100),
                    random_prose(rng, 20_000),
                    None,
                    "",
                    " \n",
                ],
            ),
            model,
        )
    )
    assert [row.kept for row in rows] == [i % 5 != 0 for i in range(100)] + [
        True,
        False,
        False,
        False,
    ]


def test_empty_input_ties_duplicate_and_null_ids_and_conflicting_columns(spark):
    model = fit_quality_model(documents(spark, []))
    docs = with_conflicting_columns(
        documents(spark, ["a b"] * 3, [1, 1, None]), "kept", "quality_score", "draw"
    )
    assert [
        (row.quality_score, row.kept) for row in classify_quality(docs, model).collect()
    ] == [(0.5, True)] * 3
    assert drop_low_quality(docs, fit_quality_model(docs)).collect() == docs.collect()
    assert classify_quality(documents(spark, []), model).collect() == []
