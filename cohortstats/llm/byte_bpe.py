"""Rank-based byte-level BPE, implemented with SentencePiece.

SentencePiece merges the adjacent pair that forms the highest-scoring piece, leftmost first. Mapping
each byte to one character and each token to a piece scored by its negative rank makes this equivalent
to rank-based BPE. The model is built directly from the vocabulary, without training.
"""

import base64
import codecs
import struct
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame

from cohortstats.functions.columns import column
from cohortstats.llm.texts import (
    BatchFunction,
    map_in_batches,
    text_or_empty,
    with_struct_fields,
)
from cohortstats.llm.word_cache import SPLIT_PATTERN, WordCache

# Byte b maps to U+0100 + b, which is never whitespace or a control character.
_BYTE_ALPHABET = "".join(chr(0x100 + byte) for byte in range(256))
_CHAR_TO_BYTE = {ord(character): byte for byte, character in enumerate(_BYTE_ALPHABET)}

# Field numbers and enum values from the SentencePiece model protobuf.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE, _SCORE, _TYPE, _TYPE_UNKNOWN = 1, 2, 3, 2
_MODEL_TYPE, _MODEL_TYPE_BPE = 3, 2
_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5


def read_ranks(path: str) -> list[bytes]:
    """Read a file with one base64 token and its rank per line, and return the tokens in rank order."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
    if tokens_by_rank.keys() != set(range(len(tokens_by_rank))):
        raise ValueError(f"the ranks in {path} do not count up from 0")
    return [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))]


def _token_to_piece(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _BYTE_ALPHABET)[0]


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def build_sentencepiece_model(tokens: Sequence[bytes]) -> bytes:
    """Build a serialised BPE model with normalisation disabled. Each token's id is its index in ``tokens``."""
    if not {bytes([byte]) for byte in range(256)} <= set(tokens):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    pieces = [
        _encode_protobuf_field(_PIECE, _token_to_piece(token).encode())
        + _encode_protobuf_field(_SCORE, -float(rank))
        for rank, token in enumerate(tokens)
    ]
    # The format requires an <unk> piece. It is appended last, and no input can produce it.
    pieces.append(
        _encode_protobuf_field(_PIECE, b"<unk>")
        + _encode_protobuf_field(_TYPE, _TYPE_UNKNOWN)
    )
    disabled_flags = (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES, _ESCAPE_WHITESPACES)
    normalizer_spec = _encode_protobuf_field(_NAME, b"identity") + b"".join(
        _encode_protobuf_field(flag, 0) for flag in disabled_flags
    )
    return b"".join(
        [
            *(_encode_protobuf_field(_PIECES, piece) for piece in pieces),
            _encode_protobuf_field(
                _TRAINER_SPEC, _encode_protobuf_field(_MODEL_TYPE, _MODEL_TYPE_BPE)
            ),
            _encode_protobuf_field(_NORMALIZER_SPEC, normalizer_spec),
        ]
    )


def _load_model(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, list[str]]:
    """Load a model and return its processor and its pieces in id order, excluding ``<unk>``."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    return processor, processor.id_to_piece(list(range(processor.unk_id())))


def make_encoder(model: bytes) -> BatchFunction:
    """Return a batch function that encodes an array of texts into token ids."""
    processor, pieces = _load_model(model)
    piece_to_ids = {piece: [rank] for rank, piece in enumerate(pieces)}
    pre_tokenize = regex.compile(SPLIT_PATTERN).findall

    def encode_pre_tokens(texts: list[str]) -> Iterator[list[int]]:
        pre_tokens = [
            _token_to_piece(match.encode())
            for text in texts
            for match in pre_tokenize(text)
        ]
        # A pre-token in the vocabulary encodes as a single token, even if no merge sequence produces it.
        return map(
            piece_to_ids.get, pre_tokens, processor.encode(pre_tokens, num_threads=1)
        )

    return WordCache(encode_pre_tokens, list(map(len, pieces)))


def make_decoder(model: bytes) -> BatchFunction:
    """Return a batch function that decodes an array of token id lists into bytes."""
    tokens = pa.array(
        [
            piece.translate(_CHAR_TO_BYTE).encode("latin-1")
            for piece in _load_model(model)[1]
        ]
    )

    def decode_ids(ids: pa.ListArray) -> pa.Array:
        offsets = np.concatenate(
            [[0], np.cumsum(pc.list_value_length(ids).fill_null(0))]
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens.take(ids.flatten())), b""
        )

    return decode_ids


def encode(docs: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """Add the token ``ids`` of each full text using a model from ``build_sentencepiece_model``, without a shuffle.

    Each ``SPLIT_PATTERN`` match is encoded independently, with no special tokens. Null and empty
    texts produce an empty array, and duplicate rows get identical ids.
    """
    return docs.withColumn(
        "ids",
        map_in_batches(
            text_or_empty(text_col), "array<int>", lambda: make_encoder(model)
        ),
    )


def decode(encoded_df: DataFrame, model: bytes, ids_col: str = "ids") -> DataFrame:
    """Decode token ids into a binary ``decoded`` column, which is valid UTF-8 unless truncated mid-character.

    A null array decodes to empty bytes, an array containing a null decodes to null, and an
    out-of-vocabulary id raises an error.
    """
    return encoded_df.withColumn(
        "decoded",
        map_in_batches(column(ids_col), "binary", lambda: make_decoder(model)),
    )


def round_trip(docs: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """Apply ``encode`` and ``decode`` in one step to avoid transferring the ids to a second Python worker."""

    def make_round_trip_fn() -> BatchFunction:
        encoder = make_encoder(model)
        decoder = make_decoder(model)
        return lambda texts: pa.StructArray.from_arrays(
            [ids := encoder(texts), decoder(ids)], ["ids", "decoded"]
        )

    return with_struct_fields(
        docs,
        map_in_batches(
            text_or_empty(text_col),
            "ids array<int>, decoded binary",
            make_round_trip_fn,
        ),
    )
