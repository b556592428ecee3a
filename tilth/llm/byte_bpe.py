"""Byte-level BPE encoding and decoding, backed by SentencePiece.

A rank file lists byte strings in merge order. SentencePiece's BPE always merges the adjacent pair with the highest
score, leftmost first. Mapping each byte to one character, using the negated rank as the score and disabling
normalization therefore reproduces the same merges. The model is serialized directly from the ranks, without
training.

Encoding and decoding are column functions, so row ids, duplicate rows and other columns have no effect, and empty
input gives empty output. Null text is treated as empty. Texts are never truncated, and special token strings are
encoded as ordinary text.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from tilth.llm.batches import map_texts
from tilth.llm.pre_tokens import SPLIT_PATTERN, make_pre_tokenizer
from tilth.llm.tokenizing import (
    ENCODE_BATCH_BYTES,
    ID_TYPE,
    Tokenizer,
    CachedWordEncoder,
    to_string_list,
    concat_binary_groups,
    from_symbols,
    pack_ids,
    bytes_to_symbols,
    vocabulary_version,
)

# Field numbers and enum values from SentencePiece's ModelProto.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_UNKNOWN_TYPE = 2
_MODEL_TYPE, _BPE_TYPE = 3, 2
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
# SentencePiece requires an unknown piece. This one is outside the byte alphabet, so it is never emitted.
_UNKNOWN_PIECE = "\ufffd"


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_message(fields: Mapping[int, bytes | float | int]) -> bytes:
    """Serialize a mapping of field numbers to values in the Protocol Buffers wire format."""
    chunks = []
    for field_number, value in fields.items():
        if isinstance(value, bytes):
            chunks += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(value)),
                value,
            ]
        elif isinstance(value, float):
            chunks += [_encode_varint(field_number << 3 | 5), struct.pack("<f", value)]
        else:
            chunks += [_encode_varint(field_number << 3), _encode_varint(value)]
    return b"".join(chunks)


def serialize_model(tokens: Sequence[bytes]) -> bytes:
    """Serialize ``tokens`` as a SentencePiece BPE model in which each token's id is its rank."""
    texts = (bytes_to_symbols(token).encode() for token in tokens)
    pieces = [
        {_PIECE_TEXT: text, _PIECE_SCORE: -float(rank)}
        for rank, text in enumerate(texts)
    ]
    pieces.append({_PIECE_TEXT: _UNKNOWN_PIECE.encode(), _PIECE_TYPE: _UNKNOWN_TYPE})
    normalizer_spec = {
        _NORMALIZER_NAME: b"identity",
        _ADD_DUMMY_PREFIX: 0,
        _REMOVE_EXTRA_SPACES: 0,
        _ESCAPE_SPACES: 0,
    }
    settings = _encode_message(
        {
            _TRAINER: _encode_message({_MODEL_TYPE: _BPE_TYPE}),
            _NORMALIZER: _encode_message(normalizer_spec),
        }
    )
    return (
        b"".join(_encode_message({_PIECES: _encode_message(piece)}) for piece in pieces)
        + settings
    )


@dataclass(frozen=True)
class ByteBpe(Tokenizer):
    """Byte-level BPE tokenizer, defined by a serialized SentencePiece ``model`` and a ``split`` pre-tokenizer.

    A pre-token found in the vocabulary always encodes to a single token. ``unmerged`` holds the vocabulary entries
    (usually none) that BPE merges alone cannot produce.
    """

    version: str
    model: bytes
    unmerged: Mapping[str, list[int]]
    split: Callable[[pa.Array], pa.ListArray]

    @classmethod
    def from_tokens(
        cls, tokens: Sequence[bytes], version: str, pattern: str = SPLIT_PATTERN
    ) -> ByteBpe:
        """Build a tokenizer using each token's index in ``tokens`` as its rank."""
        if sum(len(token) == 1 for token in set(tokens)) < 256:
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        model = serialize_model(tokens)
        pieces = [bytes_to_symbols(token) for token in tokens]
        merged = SentencePieceProcessor(model_proto=model).encode(pieces, num_threads=1)
        unmerged = {
            pieces[rank]: [rank] for rank, ids in enumerate(merged) if ids != [rank]
        }
        return cls(version, model, unmerged, make_pre_tokenizer(pattern))

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a rank file in which each line holds a Base64-encoded token followed by its rank."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        if sorted(tokens) != list(range(len(tokens))):
            raise ValueError(f"The ranks in {path} must count from 0 without gaps.")
        return cls.from_tokens(
            [tokens[rank] for rank in range(len(tokens))],
            vocabulary_version(Path(path)),
            pattern,
        )

    def encoder(self) -> Callable[[pa.Array], pa.Array]:
        processor = SentencePieceProcessor(model_proto=self.model)

        def encode_pre_tokens(pre_tokens: pa.Array) -> pa.Array:
            pieces = [
                bytes_to_symbols(pre_token.encode())
                for pre_token in to_string_list(pre_tokens)
            ]
            return pack_ids(
                map(self.unmerged.get, pieces, processor.encode(pieces, num_threads=1))
            )

        cached_encoder = CachedWordEncoder(encode_pre_tokens)
        return lambda texts: cached_encoder(self.split(texts))

    def decoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that decodes token ids to bytes, for use within a single task."""
        processor = SentencePieceProcessor(model_proto=self.model)
        pieces = processor.id_to_piece(list(range(processor.unk_id())))
        tokens = pa.array([*map(from_symbols, pieces), None], pa.binary())

        def decode(packed_ids: pa.Array) -> pa.Array:
            counts, remainders = np.divmod(
                pc.binary_length(packed_ids).to_numpy(), ID_TYPE.itemsize
            )
            if remainders.any():
                raise ValueError("Ids must be whole 32-bit numbers.")
            ids = np.frombuffer(b"".join(packed_ids.to_pylist()), ID_TYPE)
            return concat_binary_groups(
                tokens.take(np.minimum(ids, len(pieces))), counts
            )

        return decode

    def decode(self, ids: Column | str) -> Column:
        """Decode each row's ids to bytes. Returns empty bytes for null input and null for an out-of-vocabulary id."""
        return map_texts(ids, "binary", self.decoder, ENCODE_BATCH_BYTES)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of each text's ``ids`` and ``decoded`` bytes, using one Python worker instead of two."""

        def make_mapper() -> Callable[[pa.Array], pa.Array]:
            encode, decode = self.encoder(), self.decoder()
            return lambda texts: pa.StructArray.from_arrays(
                [ids := encode(texts), decode(ids)], ["ids", "decoded"]
            )

        return map_texts(
            text,
            "struct<ids: binary, decoded: binary>",
            make_mapper,
            ENCODE_BATCH_BYTES,
        )
