"""Tests for SentencePiece-based byte-pair encoding: parity with tiktoken and round-trip decoding."""

import random
import unicodedata

import numpy as np
import pytest
import tiktoken

from fenceline.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, decode_tokens, encode_texts
from fenceline.llm.vocabularies import read_ranks, tokenizer_file_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_prose,
    with_conflicting_columns,
)

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.mark.parametrize(
    ("name", "packed"),
    [("byte_bpe_50k.tiktoken", True), ("byte_bpe_multi_50k.tiktoken", False)],
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name, packed):
    rng = random.Random(9)
    ranks = read_ranks(tokenizer_file_path(name))
    fragments = [
        *" \n\t\x1c\x85\xa0 ﻿'a1é日😀▁Ā!\x00",
        "'ll",
        "  ",
        "<|endoftext|>",
        "<unk>",
        "aaa",
        "the",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)]
    texts += [
        "".join(token.decode(errors="ignore") for token in rng.sample(list(ranks), 200))
        for _ in range(100)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        random_prose(rng, 20_000),
        " " * 5_000,
        "".join(rng.choices("abc", k=70_000)),
    ]
    # Libraries built on different Unicode versions only agree on characters assigned in both versions.
    texts.append(
        "'s".join(
            c
            for c in map(chr, range(0x20000))
            if unicodedata.category(c) not in ("Cn", "Cs")
        )
    )
    reference_tokenizer = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    tokenizer = ByteBpe.from_ranks(ranks)
    rows = collect_sorted_by_id(
        decode_tokens(
            encode_texts(documents(spark, texts), tokenizer, packed), tokenizer
        )
    )
    for row in rows:
        token_ids = np.frombuffer(row.token_ids, "<u4") if packed else row.token_ids
        assert np.array_equal(
            token_ids, reference_tokenizer.encode_ordinary(row.text or "")
        ), row.doc_id
        assert (row.n_tokens, row.decoded) == (
            len(token_ids),
            (row.text or "").encode(),
        )


def test_ties_merge_leftmost_and_whole_token_matches_take_precedence(spark):
    tokenizer = ByteBpe.from_ranks(BYTE_VOCAB | {b"aa": 256, b"xyz": 300})
    docs = with_conflicting_columns(
        documents(spark, ["aaa", "aaa", "xyz"], [1, 1, None]), "token_ids", "n_tokens"
    )
    assert [
        row.token_ids for row in collect_sorted_by_id(encode_texts(docs, tokenizer))
    ] == [[256, 97], [256, 97], [300]]


def test_out_of_vocabulary_ids_decode_to_null(spark):
    token_ids = [[104, 300], None, [], [299], [301], [-1], [None], [255]]
    encoded = with_conflicting_columns(
        spark.createDataFrame(
            list(enumerate(token_ids)), "doc_id long, token_ids array<int>"
        ),
        "decoded",
    )
    decoded = decode_tokens(encoded, ByteBpe.from_ranks(BYTE_VOCAB | {b"ey": 300}))
    assert [row.decoded for row in collect_sorted_by_id(decoded)] == [
        b"hey",
        b"",
        b"",
        None,
        None,
        None,
        None,
        b"\xff",
    ]


def test_handles_empty_input_and_rejects_incomplete_vocabulary(spark):
    tokenizer = ByteBpe.from_ranks(BYTE_VOCAB)
    assert (
        decode_tokens(
            encode_texts(documents(spark, []), tokenizer), tokenizer
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="every byte"):
        ByteBpe.from_ranks({b"a": 0})
