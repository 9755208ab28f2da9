"""Score texts by their likelihood under a subword unigram model, marginalised over all segmentations.

Pieces and their scores are loaded from an existing SentencePiece vocabulary. The pieces are fixed, but their
probabilities can be adapted to a corpus by expectation-maximisation (EM), using the original values as the prior.

Pieces never cross word boundaries, so a text's lattice factorises into word lattices and the forward algorithm only
needs to run once per distinct word. The word counts also provide a smoothed word unigram score as a baseline.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from fenceline.llm.lattice import WORD_START, Lattice, Trie
from fenceline.llm.shards import SHARD_BYTES, Shards
from fenceline.llm.vocabularies import UNIGRAM, PieceType, parse_model
from fenceline.llm.words import Words, chunk_texts
from fenceline.sources.workspace import materialize_to_parquet

_LATTICE_BYTES = 1 << 17
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
# Default end-of-text probability, used until the model is adapted to a corpus.
_END_PROBABILITY = 1e-3


@dataclass(frozen=True)
class PieceModel:
    """Subword pieces as bytes, with their natural log-probabilities. The last log-probability is for end-of-text."""

    pieces: list[bytes]
    log_probabilities: np.ndarray

    @classmethod
    def from_file(cls, path: str) -> "PieceModel":
        """Load a SentencePiece model. The file only needs to exist on the driver.

        Unigram scores are log-probabilities. BPE scores are negative ranks, converted to probabilities by Zipf's law.
        Pieces are lower-cased to match the texts, and missing single bytes fall back to the minimum probability.
        """
        entries, algorithm = parse_model(Path(path).read_bytes())
        weights: dict[bytes, float] = defaultdict(float)
        for text, score, piece_type in entries:
            piece = text.encode().replace("▁".encode(), WORD_START).lower()
            unprefixed = piece.removeprefix(WORD_START)
            if piece_type == PieceType.NORMAL and (
                not unprefixed or unprefixed.split() == [unprefixed]
            ):
                weights[piece] += (
                    math.exp(score) if algorithm == UNIGRAM else 1 / (1 - score)
                )
        min_weight = min(weights.values())
        for byte in (bytes([value]) for value in range(256)):
            if byte == WORD_START or not byte.isspace():
                weights.setdefault(byte, min_weight)
        probabilities = (
            np.array(list(weights.values()))
            / sum(weights.values())
            * (1 - _END_PROBABILITY)
        )
        return cls(list(weights), np.log(np.append(probabilities, _END_PROBABILITY)))


@dataclass(frozen=True)
class LanguageModel:
    """A piece model and the (`word`, `count`) DataFrame it was fitted on, which is never collected to the driver."""

    piece_model: PieceModel
    word_counts: DataFrame
    n_texts: int
    n_words: int
    n_distinct_words: int

    @property
    def n_tokens(self) -> int:
        """Number of training tokens: all words plus one end-of-text token per text."""
        return self.n_words + self.n_texts


def fit_language_model(
    docs: DataFrame,
    vocabulary: PieceModel,
    passes: int = 1,
    prior_weight: float = 10_000.0,
) -> LanguageModel:
    """Count the words in each full `text` and adapt the vocabulary's probabilities with `passes` EM iterations.

    The original probabilities act as a prior with a total pseudo-count of `prior_weight` pieces. They are unchanged
    with zero passes or empty input. Null text is treated as empty, and duplicate rows are all counted.
    """
    partial_counts = docs.select("text").mapInArrow(
        _count_words, "word binary, count long"
    )
    word_counts = materialize_to_parquet(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    n_words, n_distinct_words = word_counts.agg(F.sum("count"), count("*")).first()
    n_texts, adapted_model = docs.count(), vocabulary
    for _ in range(passes):
        counts = _expected_counts(word_counts, adapted_model) + prior_weight * np.exp(
            vocabulary.log_probabilities
        )
        counts[-1] += n_texts
        adapted_model = replace(
            vocabulary, log_probabilities=np.log(counts / counts.sum())
        )
    return LanguageModel(
        adapted_model, word_counts, n_texts, n_words or 0, n_distinct_words
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    smoothing: float = 0.1,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Score each full `text` as a sequence of words, with A-Z lower-cased, followed by an end-of-text token.

    Returns one row per input row: `doc_id`; `n_tokens`; `n_known`, the number of tokens seen in training; `score`, the
    log10 probability over all segmentations; and `base_score`, the word unigram equivalent with additive `smoothing`.

    Null text is treated as empty, so only its end-of-text token is scored. Rows are scored independently, so ids may
    be null or duplicated. Other columns are ignored. Empty input produces empty output.
    """
    shards = Shards.of(docs, shard_bytes)
    # Deduplicate words per shard before the join, so even the most frequent word adds only one row per shard.
    shard_words = shards.apply(_distinct_words, "shard int, slot int, word binary")
    lookup_df = _with_likelihoods(
        shard_words.join(model.word_counts.hint("merge"), "word", "left"),
        model.piece_model,
    )

    n_texts = model.n_texts
    end_score = model.piece_model.log_probabilities[-1]
    vocab_size = model.n_distinct_words + (n_texts > 0)
    smoothed_total = model.n_tokens + smoothing * (vocab_size + 1)

    def score_shard(texts: pa.Table, lookup: pa.Table) -> pa.Table:
        texts = texts.sort_by("text")
        words = Words.of(texts["text"], lower=True)
        slots = words.to_arrow().dictionary_encode().indices.to_numpy()
        lookup = lookup.sort_by("slot")
        counts = lookup["count"].to_numpy()
        base_scores = np.log10(
            (np.append(counts, n_texts) + smoothing) / smoothed_total
        )
        return pa.table(
            {
                "doc_id": texts["doc_id"],
                "n_tokens": words.counts + 1,
                "n_known": words.sum_by_text(counts[slots] > 0).astype(np.int64)
                + (n_texts > 0),
                "base_score": words.sum_by_text(base_scores[slots]) + base_scores[-1],
                "score": (
                    words.sum_by_text(lookup["likelihood"].to_numpy()[slots])
                    + end_score
                )
                / math.log(10),
            }
        )

    return shards.apply(score_shard, _SCORES_SCHEMA, given=lookup_df)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in chunk_texts(batch["text"], SHARD_BYTES):
            yield pa.record_batch(
                Words.of(texts, lower=True).to_arrow().value_counts().flatten(),
                ["word", "count"],
            )


def _distinct_words(texts: pa.Table) -> pa.Table:
    """Index a shard's distinct words by first occurrence. Texts are sorted so that shuffle order has no effect."""
    words = (
        Words.of(texts.sort_by("text")["text"], lower=True)
        .to_arrow()
        .dictionary_encode()
        .dictionary
    )
    slots = np.arange(len(words), dtype=np.int32)
    return pa.table(
        {
            "shard": pa.repeat(texts["shard"][0], len(words)),
            "slot": slots,
            "word": words,
        }
    )


def _expected_counts(word_counts: DataFrame, model: PieceModel) -> np.ndarray:
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(
        (*Trie.of(model.pieces), model.log_probabilities)
    )

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *trie, log_probabilities = broadcast_model.value
        piece_counts = np.zeros(len(log_probabilities))
        for batch in batches:
            counts = batch["count"].to_numpy()
            for words in chunk_texts(batch["word"], _LATTICE_BYTES):
                piece_counts += Lattice(
                    words, Trie(*trie), log_probabilities
                ).expected_counts(counts[: len(words)])
                counts = counts[len(words) :]
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts > 0],
            }
        )

    # Collects at most one row per vocabulary piece to the driver.
    totals = (
        word_counts.mapInArrow(run_e_step, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
        .toArrow()
    )
    return np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), len(model.log_probabilities)
    )


def _with_likelihoods(shard_words: DataFrame, model: PieceModel) -> DataFrame:
    """Replace `word` with its `likelihood`. A sort-merge join keeps equal words adjacent, so most are scored once."""
    broadcast_model = shard_words.sparkSession.sparkContext.broadcast(
        (*Trie.of(model.pieces), model.log_probabilities)
    )

    def compute_likelihoods(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        *trie, log_probabilities = broadcast_model.value
        for batch in batches:
            encoded = batch["word"].dictionary_encode()
            chunks = chunk_texts(encoded.dictionary, _LATTICE_BYTES)
            chunk_likelihoods = [
                Lattice(words, Trie(*trie), log_probabilities).log_likelihoods()
                for words in chunks
            ]
            likelihoods = np.concatenate(chunk_likelihoods)[encoded.indices.to_numpy()]
            columns = [
                batch["shard"],
                batch["slot"],
                batch["count"].fill_null(0),
                likelihoods,
            ]
            yield pa.record_batch(columns, ["shard", "slot", "count", "likelihood"])

    return shard_words.mapInArrow(
        compute_likelihoods, "shard int, slot int, count long, likelihood double"
    )
