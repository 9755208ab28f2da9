"""Tests for lattice likelihoods against brute-force enumeration of all segmentations."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from fenceline.llm.language_model import PieceModel, fit_language_model, score_texts
from fenceline.llm.queries import SUBWORD_VOCABULARY
from fenceline.llm.vocabularies import (
    BPE,
    UNIGRAM,
    Piece,
    parse_model,
    serialize_model,
    tokenizer_file_path,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_sorted_by_id,
    documents,
    random_prose,
    with_conflicting_columns,
    split_words,
)


@pytest.fixture
def vocabulary(tmp_path):
    scores = {
        "▁": -2.0,
        "a": -2.5,
        "b": -3.0,
        "▁a": -2.2,
        "ab": -1.5,
        "AB": -4.0,
        "bab": -3.5,
        "é": -5.0,
        "▁▁": -1.0,
    }
    path = tmp_path / "small.model"
    path.write_bytes(
        serialize_model([Piece(*entry) for entry in scores.items()], UNIGRAM)
    )
    return PieceModel.from_file(str(path))


def enumerate_segmentations(data, model):
    """Return every segmentation of `data` as a (probability, piece IDs) pair."""
    if not data:
        return [(1.0, [])]
    return [
        (math.exp(model.log_probabilities[piece_id]) * probability, [piece_id, *rest])
        for piece_id, piece in enumerate(model.pieces)
        if data.startswith(piece)
        for probability, rest in enumerate_segmentations(data[len(piece) :], model)
    ]


def tokenize(text):
    return [*split_words(ascii_lower(text)), None]


def test_unigram_scores_are_normalized_to_probabilities(vocabulary):
    probabilities = dict(zip(vocabulary.pieces, np.exp(vocabulary.log_probabilities)))
    assert np.exp(vocabulary.log_probabilities).sum() == pytest.approx(1)
    assert probabilities[b"ab"] / probabilities[b"b"] == pytest.approx(
        math.exp(1.5) + math.exp(-1)
    )


def test_parse_model_matches_sentencepiece():
    processor = SentencePieceProcessor(
        model_file=tokenizer_file_path(SUBWORD_VOCABULARY)
    )
    pieces, algorithm = parse_model(processor.serialized_model_proto())
    expected = [
        (processor.id_to_piece(piece_id), processor.get_score(piece_id))
        for piece_id in range(len(processor))
    ]
    assert [(piece.text, piece.score) for piece in pieces] == expected
    assert algorithm == BPE


def test_adaptation_and_scores_match_brute_force(spark, vocabulary):
    rng = random.Random(10)
    texts = [
        "".join(rng.choices(["a", "B", "ab", "é", " ", "\n"], k=rng.randrange(14)))
        for _ in range(60)
    ]
    texts = [*EDGE_CASE_TEXTS[:-1], *texts]
    counts = Counter(token for text in texts[:40] for token in tokenize(text))
    model = fit_language_model(documents(spark, texts[:40]), vocabulary, prior_weight=5)

    piece_counts = 5 * np.exp(vocabulary.log_probabilities)
    for word, count in counts.items():
        segmentations = (
            enumerate_segmentations(f" {word}".encode(), vocabulary)
            if word
            else [(1, [-1])]
        )
        for probability, piece_ids in segmentations:
            np.add.at(
                piece_counts,
                piece_ids,
                count * probability / sum(p for p, _ in segmentations),
            )
    assert np.exp(model.piece_model.log_probabilities) == pytest.approx(
        piece_counts / piece_counts.sum()
    )
    assert model.n_tokens == counts.total()

    for row, text in zip(
        collect_sorted_by_id(score_texts(documents(spark, texts), model)),
        texts,
        strict=True,
    ):
        tokens, smoothed_total = tokenize(text), counts.total() + 0.1 * (
            len(counts) + 1
        )
        word_probabilities = [
            sum(
                p
                for p, _ in enumerate_segmentations(
                    f" {word}".encode(), model.piece_model
                )
            )
            for word in tokens[:-1]
        ]
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens)
        )
        assert row.score == pytest.approx(
            sum(
                map(
                    math.log10,
                    [*word_probabilities, piece_counts[-1] / piece_counts.sum()],
                )
            )
        )


def test_adaptation_improves_held_out_score_and_long_text_scores_are_finite(spark):
    rng = random.Random(11)
    vocabulary = PieceModel.from_file(tokenizer_file_path(SUBWORD_VOCABULARY))
    training_docs = documents(spark, [random_prose(rng) for _ in range(200)])
    sample = random_prose(rng)
    held_out_docs = documents(
        spark, [sample, sample[::-1], random_prose(rng, 10_000), "ba" * 10_000]
    )
    baseline, adapted = (
        collect_sorted_by_id(
            score_texts(held_out_docs, fit_language_model(training_docs, vocabulary, n))
        )
        for n in (0, 1)
    )
    assert adapted[0].score > max(baseline[0].score, adapted[1].score)
    assert all(-math.inf < row.score < 0 for row in adapted)


def test_empty_input_duplicate_and_null_ids_and_conflicting_columns(spark, vocabulary):
    model = fit_language_model(documents(spark, []), vocabulary)
    docs = with_conflicting_columns(
        documents(spark, ["a b"] * 3, [1, 1, None]), "word", "count", "score"
    )
    actual = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score)
        for row in collect_sorted_by_id(score_texts(docs, model))
    ]
    assert actual == [(1, 3, 0, 0), (1, 3, 0, 0), (None, 3, 0, 0)]
    assert score_texts(documents(spark, []), model).collect() == []
