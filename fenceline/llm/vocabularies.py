"""Tokenizer vocabulary formats: BPE rank tables and SentencePiece protobuf models."""

import base64
import os
import struct
from collections.abc import Iterable, Iterator
from enum import IntEnum
from pathlib import Path
from typing import NamedTuple


class PieceType(IntEnum):
    """SentencePiece piece types."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A SentencePiece vocabulary entry."""

    text: str
    score: float
    type: int = PieceType.NORMAL


UNIGRAM, BPE = 1, 2

# Field numbers in SentencePiece's model format.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_TRAINER_ALGORITHM = 3
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5

# Protobuf wire types.
_VARINT, _FIXED64, _SIZED, _FIXED32 = 0, 1, 2, 5


def tokenizer_file_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return str(Path(tokenizer_dir, name))


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one Base64-encoded token and its rank per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def serialize_model(pieces: Iterable[Piece], algorithm: int) -> bytes:
    """Serialise `pieces` as a SentencePiece model with normalisation and special whitespace handling disabled."""
    entries = (
        _encode_field(_PIECE_TEXT, piece.text.encode())
        + _encode_field(_PIECE_SCORE, piece.score)
        + _encode_field(_PIECE_TYPE, piece.type)
        for piece in pieces
    )
    disabled_flags = (
        _encode_field(flag, 0)
        for flag in (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES)
    )
    return (
        b"".join(_encode_field(_MODEL_PIECE, entry) for entry in entries)
        + _encode_field(_MODEL_TRAINER, _encode_field(_TRAINER_ALGORITHM, algorithm))
        + _encode_field(
            _MODEL_NORMALIZER,
            _encode_field(_NORMALIZER_NAME, b"identity") + b"".join(disabled_flags),
        )
    )


def parse_model(model: bytes) -> tuple[list[Piece], int]:
    """Parse a serialised SentencePiece model and return its pieces and algorithm."""
    pieces, algorithm = [], UNIGRAM
    for field_number, message in _iter_fields(model):
        if field_number == _MODEL_PIECE:
            entry = dict(_iter_fields(message))
            (score,) = struct.unpack("<f", entry.get(_PIECE_SCORE, bytes(4)))
            pieces.append(
                Piece(
                    entry[_PIECE_TEXT].decode(),
                    score,
                    entry.get(_PIECE_TYPE, PieceType.NORMAL),
                )
            )
        elif field_number == _MODEL_TRAINER:
            algorithm = dict(_iter_fields(message)).get(_TRAINER_ALGORITHM, UNIGRAM)
    return pieces, algorithm


def _encode_field(field_number: int, value: bytes | float | int) -> bytes:
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | _SIZED)
            + _encode_varint(len(value))
            + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | _FIXED32) + struct.pack("<f", value)
    return _encode_varint(field_number << 3 | _VARINT) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _iter_fields(message: bytes) -> Iterator[tuple[int, bytes | int]]:
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        if tag & 7 == _VARINT:
            value, position = _read_varint(message, position)
        else:
            if tag & 7 == _SIZED:
                size, position = _read_varint(message, position)
            else:
                size = {_FIXED32: 4, _FIXED64: 8}[tag & 7]
            value = message[position : position + size]
            position = position + size
        yield tag >> 3, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    if message[position] < 0x80:
        return message[position], position + 1
    high_bits, end = _read_varint(message, position + 1)
    return high_bits << 7 | message[position] & 0x7F, end
