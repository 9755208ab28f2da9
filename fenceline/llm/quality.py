"""A weakly supervised quality classifier that needs no labelled data.

Heuristic labelling functions vote on every distinct text. Their accuracies are estimated from the vote pattern counts,
which gives each text a posterior label. Those labels train a linear classifier on hashed words and word shapes, which
also scores the texts on which the labelling functions abstain or disagree.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from fenceline.llm.expressions import with_struct_fields, make_struct
from fenceline.llm.labellers import (
    LABELLERS,
    LabelModel,
    WordFeatures,
    apply_labellers,
    sigmoid,
)
from fenceline.llm.words import (
    binary_array,
    combine,
    chunk_texts,
    mix,
    run_starts,
    unpack_binary_array,
)

_FEATURE_BITS = 16
_TRAINING_SHARD_BYTES = 3 << 20
_STEPS = 120
_STEP_SIZE = 4.0
_MOMENTUM = 0.9
_RIDGE = 1e-5


@dataclass(frozen=True)
class QualityModel:
    """The label model and the classifier weights: one per hashed feature, followed by the bias."""

    labels: LabelModel
    weights: np.ndarray


def fit_quality_model(
    docs: DataFrame, training_texts: int = 10_000, seed: int = 0
) -> QualityModel:
    """Fit the label model on every distinct `text`, and train the classifier on about `training_texts` of them.

    Texts are deduplicated, so a frequently repeated text cannot bias either model. Sampling uses a hash of `seed` and
    the text. One classifier is trained per shard of the sample and the weights are averaged; only the weights and the
    vote pattern counts are collected to the driver. Null and empty texts are excluded. If there is no training data,
    all weights are zero.
    """
    texts = docs.filter(octet_length("text") > 0).select(
        "text", xxhash64(lit(seed), "text").alias("draw")
    )
    votes = texts.mapInArrow(
        _label_batches, "draw long, votes binary, bytes long"
    ).distinct()
    patterns = votes.groupBy("votes").agg(
        count("*").alias("count"), F.sum("bytes").alias("bytes")
    )
    patterns = patterns.toArrow().sort_by("votes")
    counts = patterns["count"].to_numpy()
    label_model = LabelModel.fit(
        unpack_binary_array(patterns["votes"], np.int8)[0].reshape(-1, len(LABELLERS)),
        counts,
    )

    fraction = min(1.0, training_texts / max(int(counts.sum()), 1))
    n_shards = max(
        1,
        math.ceil(
            fraction * patterns["bytes"].to_numpy().sum() / _TRAINING_SHARD_BYTES
        ),
    )
    sample = texts.filter(col("draw") / 2.0**64 + 0.5 <= fraction).distinct()
    shards = sample.groupBy(pmod("draw", lit(n_shards)).alias("shard"))
    shard_weights = shards.applyInArrow(
        lambda shard: _train_shard(shard, label_model), "feature long, weight double"
    )
    sums = shard_weights.groupBy("feature").agg(F.sum("weight"), count("*")).toArrow()
    # Every shard returns a bias, so the largest count is the number of non-empty shards.
    weights = np.bincount(
        sums[0].to_numpy(), sums[1].to_numpy(), (1 << _FEATURE_BITS) + 1
    )
    return QualityModel(label_model, weights / sums[2].to_numpy().max(initial=1))


def classify_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Add `quality_score`, the probability that the whole `text` is prose, and `kept` (`quality_score >= min_score`).

    Rows are scored independently, so duplicates get the same score and empty input gives empty output. Null texts and
    texts without words score 0. Existing columns of any type are preserved, except that those with the same name as
    an added column are overwritten.
    """
    scored = with_struct_fields(
        docs, make_struct(quality_score=_score_texts(docs, model))
    )
    return with_struct_fields(
        scored, make_struct(kept=col("quality_score") >= min_score)
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Filter to the rows that `classify_quality` marks as `kept`, leaving the schema unchanged."""
    return docs.filter(_score_texts(docs, model) >= min_score)


def _score_texts(docs: DataFrame, model: QualityModel) -> Column:
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weights, scores = broadcast_weights.value, []
        for features in map(WordFeatures, chunk_texts(texts)):
            logits = weights[-1] + features.mean(
                weights[_hash_features(features)].sum(axis=0)
            )
            scores.append(sigmoid(logits) * (features.words.counts > 0))
        return pa.array(np.concatenate(scores))

    return score("text")


def _label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text_hashes = batch["draw"]
        for features in map(WordFeatures, chunk_texts(batch["text"])):
            votes = apply_labellers(features)
            sizes = np.diff(features.words.origins)
            packed_votes = binary_array(
                votes.ravel(), np.arange(len(votes) + 1) * len(LABELLERS)
            )
            yield pa.record_batch(
                {
                    "draw": text_hashes[: len(votes)],
                    "votes": packed_votes,
                    "bytes": sizes,
                }
            )
            text_hashes = text_hashes[len(votes) :]


def _hash_features(features: WordFeatures) -> np.ndarray:
    """Return three hashed feature indexes per word: the word, its shape, and the shape bigram ending at it."""
    shape_hashes = mix(features.shapes())
    hashes = np.stack(
        [
            features.hashes,
            shape_hashes,
            combine(features.before(shape_hashes), shape_hashes),
        ]
    )
    return (hashes >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)


def _train_shard(shard: pa.Table, label_model: LabelModel) -> pa.Table:
    """Fit a logistic regression to the posterior labels using gradient descent with momentum.

    Each text is represented by the mean of its words' feature vectors.
    """
    features = WordFeatures(shard.sort_by("draw")["text"])
    targets = label_model.posterior(apply_labellers(features))
    n_texts = len(shard)
    flat_indexes = np.sort(
        (features.words.owners() << _FEATURE_BITS | _hash_features(features)).ravel()
    )
    run_offsets = np.flatnonzero(run_starts(flat_indexes))
    text_ids, feature_ids = np.divmod(flat_indexes[run_offsets], 1 << _FEATURE_BITS)
    values = (
        np.diff(run_offsets, append=len(flat_indexes)) / features.words.counts[text_ids]
    )

    weights, velocity = np.zeros((2, (1 << _FEATURE_BITS) + 1))
    for _ in range(_STEPS):
        errors = (
            sigmoid(
                weights[-1]
                + np.bincount(text_ids, weights[feature_ids] * values, n_texts)
            )
            - targets
        ) / n_texts
        gradient = (
            np.bincount(feature_ids, errors[text_ids] * values, len(weights))
            + _RIDGE * weights
        )
        gradient[-1] = errors.sum()
        velocity = _MOMENTUM * velocity - _STEP_SIZE * gradient
        weights = weights + velocity
    active_ids = np.append(np.flatnonzero(weights[:-1]), len(weights) - 1)
    return pa.table({"feature": active_ids, "weight": weights[active_ids]})
