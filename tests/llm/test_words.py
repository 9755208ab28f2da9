"""Tests for word splitting and hashing against a pure Python reference."""

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from fenceline.llm.labellers import LABELLERS, WordFeatures, apply_labellers
from fenceline.llm.words import Words, chunk_texts, window_hashes
from tests.llm.corpora import ascii_lower, split_words

TEXTS = st.lists(st.none() | st.text("aAé\x00 \n\x1c", max_size=40), max_size=8)


@settings(database=None, deadline=None)
@given(TEXTS)
@example([])
@example([None, ""])
def test_words_match_reference_and_map_one_to_one_to_hashes(texts):
    words = Words.of(pa.array(texts, pa.string()), lower=True)
    expected = [split_words(ascii_lower(text)) for text in texts]
    encoded_words = [word.encode() for doc_words in expected for word in doc_words]
    assert (words.to_arrow().to_pylist(), words.counts.tolist()) == (
        encoded_words,
        [len(doc_words) for doc_words in expected],
    )
    assert (
        len(set(zip(encoded_words, words.hashes())))
        == len(set(encoded_words))
        == len(set(words.hashes()))
    )


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 50))
@example([], 1)
def test_labeller_votes_are_independent_of_chunking(texts, chunk_bytes):
    texts = pa.array(texts, pa.string())
    batch_votes = apply_labellers(WordFeatures(texts))
    chunked_votes = [
        votes
        for chunk in chunk_texts(texts, chunk_bytes)
        for votes in apply_labellers(WordFeatures(chunk)).tolist()
    ]
    assert (batch_votes.tolist(), batch_votes.shape) == (
        chunked_votes,
        (len(texts), len(LABELLERS)),
    )


def test_hashes_differ_for_sequences_that_collide_under_polynomial_hashing():
    thue_morse, complement = (
        [letters[n.bit_count() % 2] for n in range(4096)] for letters in ("ab", "ba")
    )
    word_hashes = Words.of(
        pa.array(["".join(thue_morse), "".join(complement)])
    ).hashes()
    ngram_hashes = window_hashes(
        Words.of(pa.array(thue_morse + complement)).hashes(), 4096
    )
    assert word_hashes[0] != word_hashes[1] and ngram_hashes[0] != ngram_hashes[4096]
