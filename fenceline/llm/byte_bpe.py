"""Byte-level byte-pair encoding (BPE) backed by SentencePiece.

The SentencePiece model is built directly from the rank table, without training. Each byte is mapped to a unique
character, a token's piece is its mapped bytes, and its score is its negative rank. SentencePiece merges the
highest-scoring pair first and the leftmost on a tie, which matches the BPE merge rule. Which characters count as
letters or numbers depends on the Unicode version of the `regex` package.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from fenceline.llm.expressions import with_struct_fields, make_struct, text_or_empty
from fenceline.llm.vocabularies import (
    BPE,
    Piece,
    PieceType,
    read_ranks,
    serialize_model,
)
from fenceline.llm.words import (
    binary_array,
    chunk_texts,
    lengths_to_offsets,
    unpack_binary_array,
)

# Pre-tokenizer of the public 50,000-token vocabularies: contractions, letters, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map bytes to the 256 letters starting at U+0100, none of which has a special meaning in SentencePiece.
_TO_LETTERS = {byte: 0x100 + byte for byte in range(256)}
_TO_BYTES = {letter: byte for byte, letter in _TO_LETTERS.items()}

_PACKED_ID = "<u4"
_PIECE_BYTES = 1 << 18
_PRE_TOKEN_CACHE_SIZE = 150_000
_MAX_CACHED_LENGTH = 64


@dataclass(frozen=True)
class ByteBpe:
    """A serialized SentencePiece model whose token ids are the BPE ranks, and its pre-tokenization pattern."""

    model: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "ByteBpe":
        """Build the model from a rank table. All 256 single-byte tokens are required; ranks may have gaps."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary has a token for every byte.")
        by_rank = {
            rank: Piece(_to_letters(token), float(-rank))
            for token, rank in ranks.items()
        }
        pieces = [
            by_rank.get(rank) or Piece(f"<{rank}>", 0.0, PieceType.CONTROL)
            for rank in range(max(by_rank) + 1)
        ]
        return cls(
            serialize_model([*pieces, Piece("<unk>", 0.0, PieceType.UNKNOWN)], BPE),
            pattern,
        )

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Build the model from a `.tiktoken` file, which only needs to exist on the driver."""
        return cls.from_ranks(read_ranks(path), pattern)


def encode_texts(
    docs: DataFrame, tokenizer: ByteBpe, packed: bool = False, round_trip: bool = False
) -> DataFrame:
    """Tokenize each full `text` without special tokens, adding `token_ids` and `n_tokens`.

    The ids are an array or, if `packed`, a binary of little-endian uint32 values, the format that trainers read.
    `round_trip` also adds the `decoded` column that `decode_tokens` would produce, in the same pass.

    Rows are encoded independently, so duplicate rows get the same ids and empty input gives empty output. Null text is
    treated as empty and has no tokens. Other columns pass through unchanged unless an output column replaces them.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer.model, tokenizer.pattern)
    )
    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long{', decoded binary' * round_trip}"

    @arrow_udf(schema)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, pattern = tokenizer_broadcast.value
        encoder = _Encoder(model, pattern)
        vocab = _tokens_by_id(model) if round_trip else None
        for texts in _chunk_batches(batches):
            blobs = encoder.encode(texts)
            token_counts = pc.binary_length(blobs).to_numpy().astype(np.int64) // 4
            fields = {
                "token_ids": blobs if packed else _to_lists(blobs),
                "n_tokens": token_counts,
            }
            if round_trip:
                fields["decoded"] = _decode(blobs, vocab)
            yield pa.record_batch(fields).to_struct_array()

    return with_struct_fields(docs, encode(text_or_empty()))


def decode_tokens(df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode `token_ids`, given as an array or packed binary, into a binary `decoded` column.

    Null `token_ids` is treated as empty. A row containing a null or out-of-vocabulary id decodes to null. Other columns
    pass through unchanged; an existing `decoded` column is replaced.
    """
    model_broadcast = df.sparkSession.sparkContext.broadcast(tokenizer.model)

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = _tokens_by_id(model_broadcast.value)
        for blobs in _chunk_batches(
            _to_blobs(ids) if pa.types.is_list(ids.type) else ids for ids in batches
        ):
            yield _decode(blobs, vocab)

    return with_struct_fields(df, make_struct(decoded=decode("token_ids")))


class _Encoder(dict):
    """Text encoder that caches the packed ids of recent pre-tokens, since most of them recur."""

    def __init__(self, model: bytes, pattern: str) -> None:
        self._processor = SentencePieceProcessor(model_proto=model)
        self._split = regex.compile(pattern).findall

    def encode(self, texts: pa.Array) -> pa.Array:
        if len(self) > _PRE_TOKEN_CACHE_SIZE:
            self.clear()
        texts = [
            self._split(text.decode(errors="replace"))
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        cache_misses = list(set().union(*texts).difference(self))
        self.update(zip(cache_misses, self._merge(cache_misses)))
        blobs = pa.array(
            [b"".join(map(self.__getitem__, pre_tokens)) for pre_tokens in texts],
            pa.binary(),
        )
        for pre_token in cache_misses:
            if len(pre_token) > _MAX_CACHED_LENGTH:
                del self[pre_token]
        return blobs

    def _merge(self, pre_tokens: list[str]) -> list[bytes]:
        letters = [_to_letters(pre_token.encode()) for pre_token in pre_tokens]
        unk_id = self._processor.unk_id()
        merged_ids = self._processor.encode(letters, num_threads=1)
        piece_ids = self._processor.piece_to_id(letters)
        # A pre-token that is in the vocabulary encodes as a single token, even if BPE merges would not produce it.
        ids = [
            merged if piece_id == unk_id else [piece_id]
            for merged, piece_id in zip(merged_ids, piece_ids)
        ]
        flat_ids = np.array(
            [token_id for token_ids in ids for token_id in token_ids], _PACKED_ID
        )
        return binary_array(
            flat_ids, lengths_to_offsets(np.fromiter(map(len, ids), np.int64))
        ).to_pylist()


def _chunk_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return (chunk for batch in batches for chunk in chunk_texts(batch, _PIECE_BYTES))


def _to_letters(token: bytes) -> str:
    return token.decode("latin-1").translate(_TO_LETTERS)


def _tokens_by_id(model: bytes) -> pa.Array:
    """Return each token's original bytes, indexed by id. Unused ranks and the last entry are null."""
    processor = SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(len(processor))))
    return pa.array(
        [
            None if piece[0] == "<" else piece.translate(_TO_BYTES).encode("latin-1")
            for piece in pieces
        ]
    )


def _decode(blobs: pa.Array, vocab: pa.Array) -> pa.Array:
    ids, offsets = unpack_binary_array(blobs, _PACKED_ID)
    token_bytes = pa.ListArray.from_arrays(
        offsets.astype(np.int32), vocab.take(np.minimum(ids, len(vocab) - 1))
    )
    return pc.binary_join(token_bytes, b"")


def _to_lists(blobs: pa.Array) -> pa.Array:
    ids, offsets = unpack_binary_array(blobs, "<i4")
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def _to_blobs(id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten().cast(pa.int32()).fill_null(-1).to_numpy()
    return binary_array(
        ids, lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    )
