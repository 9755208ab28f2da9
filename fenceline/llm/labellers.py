"""Heuristic labelling functions that vote on whether a text is prose, and a label model that learns their accuracy."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fenceline.llm.words import Texts, Words, combine, lookup_indexes, run_starts

GOOD, ABSTAIN, BAD = 1, 0, -1
LABELLERS = (
    "plain_words",
    "function_words",
    "sentences",
    "shouting",
    "symbols",
    "stutter",
    "variety",
)

# Common function words of English, German, French and Spanish.
_FUNCTION_WORDS = """
    a an and are as at be by for from have in is it not of on or that the this to was with
    auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du elle en est et il la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
"""

# Bit flags for character classes. Non-ASCII bytes are treated as uncased letters.
_LOWER, _UPPER, _UNCASED, _STOP, _SYMBOL = (1 << bit for bit in range(5))
_ASCII_KINDS = {
    _LOWER: string.ascii_lowercase,
    _UPPER: string.ascii_uppercase,
    _STOP: ".!?",
    _SYMBOL: "#$%&*<=>^{|}~",
}
_KINDS = np.array(
    [
        sum(flag for flag, chars in _ASCII_KINDS.items() if chr(byte) in chars)
        for byte in range(128)
    ]
    + [_UNCASED] * 128,
    np.uint8,
)

# Below this word count, a missing feature is not evidence of low quality.
_MIN_EVIDENCE_WORDS = 30


class WordFeatures:
    """Per-word features for a batch of texts, used by the labellers and the scorer."""

    def __init__(self, texts: Texts) -> None:
        self.words = words = Words.of(texts)
        byte_flags = _KINDS[words.data]
        word_flags = np.bitwise_or.reduceat(byte_flags, words.starts)
        self.hashes = words.hashes()
        self.opens_text = run_starts(words.owners())
        self.has_letter = word_flags & (_LOWER | _UPPER | _UNCASED) > 0
        self.has_symbol = word_flags & _SYMBOL > 0
        self.shouts = word_flags & (_LOWER | _UPPER) == _UPPER
        self.continues_sentence = byte_flags[words.starts] & (_LOWER | _SYMBOL) > 0
        self.stops = byte_flags[words.ends - 1] == _STOP
        self.stops_twice = self.stops & (byte_flags[words.ends - 2] == _STOP)
        self.stutters = self.hashes == self.before(self.hashes)

    def shapes(self) -> np.ndarray:
        """Encode each word's shape as a positive integer. Cardinality is low, so even short texts have known shapes."""
        flags = (
            self.has_letter,
            self.has_symbol,
            self.shouts,
            self.stops,
            self.stops_twice,
            self.stutters,
        )
        return sum(
            flag.view(np.uint8) << bit for bit, flag in enumerate(flags)
        ) + np.uint64(1)

    def before(self, values: np.ndarray) -> np.ndarray:
        """Return the previous word's value for each word, or 0 at the start of a text."""
        return np.roll(values, 1) * ~self.opens_text

    def after(self, values: np.ndarray) -> np.ndarray:
        """Return the next word's value for each word, or 0 at the end of a text."""
        return np.roll(values * ~self.opens_text, -1)

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Average per-word values by text, returning 0 for texts with no words."""
        return self.words.sum_by_text(values) / np.maximum(self.words.counts, 1)


def apply_labellers(features: WordFeatures) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per entry in `LABELLERS`."""
    n_words = features.words.counts
    is_noisy = features.has_symbol | features.stops_twice
    is_long = n_words >= _MIN_EVIDENCE_WORDS
    is_plain = features.has_letter & ~is_noisy & ~features.stutters
    is_function_word = (
        lookup_indexes(features.hashes, Words.of(pa.array([_FUNCTION_WORDS])).hashes())
        >= 0
    )
    ends_sentence = (
        is_plain & features.stops & ~features.after(features.continues_sentence)
    )

    plain_ratio = features.mean(is_plain)
    function_word_ratio = features.mean(is_function_word & ~features.stutters)
    sentence_end_ratio = features.mean(
        ends_sentence & ~features.after(features.stutters)
    )
    votes = {
        "plain_words": _vote(good=plain_ratio >= 0.8, bad=plain_ratio < 0.6),
        "function_words": _vote(
            good=function_word_ratio >= 0.1, bad=is_long & (function_word_ratio < 0.04)
        ),
        "sentences": _vote(
            good=sentence_end_ratio >= 0.02, bad=is_long & (sentence_end_ratio < 0.005)
        ),
        "shouting": _vote(bad=features.mean(features.shouts) > 0.5),
        "symbols": _vote(bad=features.mean(is_noisy) > 0.25),
        "stutter": _vote(bad=features.mean(features.stutters) > 0.25),
        "variety": _vote(bad=_count_distinct_bigrams(features) < 0.3 * n_words),
    }
    return np.column_stack([votes[name] for name in LABELLERS])


def _vote(bad: np.ndarray, good: np.ndarray | bool = False) -> np.ndarray:
    return np.where(bad, BAD, np.where(good, GOOD, ABSTAIN)).astype(np.int8)


def _count_distinct_bigrams(features: WordFeatures) -> np.ndarray:
    """Count the distinct word bigrams in each text."""
    bigrams = combine(features.before(features.hashes), features.hashes).astype(
        np.uint32
    )
    bigrams = np.sort(features.words.owners() << 32 | bigrams)
    return np.bincount(
        bigrams[run_starts(bigrams)] >> 32, minlength=len(features.words.counts)
    )


@dataclass(frozen=True)
class LabelModel:
    """Weak supervision model holding the prior for good texts and each labeller's accuracy when not abstaining."""

    good_share: float
    accuracies: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, max_steps: int = 500
    ) -> "LabelModel":
        """Fit the model by expectation-maximisation on distinct rows of `votes` and their `counts`.

        No ground truth is needed: labeller errors are assumed independent, so agreement indicates accuracy. A prior of
        8 correct votes out of 10 smooths low-coverage labellers, and accuracies are clipped to at least 0.5.
        """
        model = cls(0.5, np.full(votes.shape[1], 0.8))
        for _ in range(max_steps):
            good = model.posterior(votes) * counts
            n_correct = good @ (votes == GOOD) + (counts - good) @ (votes == BAD)
            accuracies = np.maximum(
                (n_correct + 8) / (counts @ (votes != ABSTAIN) + 10), 0.5
            )
            model, previous = (
                cls((good.sum() + 1) / (counts.sum() + 2), accuracies),
                model,
            )
            if np.allclose(
                [model.good_share, *accuracies],
                [previous.good_share, *previous.accuracies],
                0,
                1e-9,
            ):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a text is good for each row of `votes`."""
        return sigmoid(_logit(self.good_share) + votes @ _logit(self.accuracies))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)
