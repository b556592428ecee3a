"""SentencePiece encoding and decoding for BPE vocabularies with byte fallback, as used by Llama-style models.

The model file is read only for its pieces and settings; ``merge_agenda`` applies the merges. No piece crosses a word
boundary, so a task merges each distinct word once. By default, every Arrow batch of newly merged words is validated
against the ``sentencepiece`` library, and any mismatch fails the job.

Encoding and decoding are column functions, so row ids, duplicate rows and other columns have no effect, and empty
input produces an empty result. A null text is treated as empty. Texts are not truncated, special token strings are
encoded as ordinary text, and ties between pairs go to the leftmost. As in the library, U+2581 in the input is
treated as a space and decodes as one.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from tilth.llm.batches import map_texts, iter_text_batches
from tilth.llm.merge_agenda import MergeTable
from tilth.llm.tokenizing import (
    ENCODE_BATCH_BYTES,
    ID_TYPE,
    Tokenizer,
    CachedWordEncoder,
    to_string_list,
    concat_binary_groups,
    pack_ids,
    vocabulary_version,
)

SPACE_MARK = "▁"
# Field numbers and enum values from SentencePiece's ModelProto.
_PIECES, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_MODEL_TYPE, _BPE_TYPE, _SPACE_AS_SUFFIX, _UNKNOWN_SURFACE = 3, 2, 24, 44
_CHARACTER_MAP, _ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
# Appending this to a serialised model disables the normaliser's dummy prefix, so words can be encoded as is.
_WITHOUT_DUMMY_PREFIX = bytes([_NORMALIZER << 3 | 2, 2, _ADD_DUMMY_PREFIX << 3, 0])
_MERGE_BATCH_BYTES = 2**19


def _fields(message: bytes) -> Iterator[tuple[int, bytes | int]]:
    """Yield (field number, value) pairs from a message in protobuf wire format."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        byte, pos = message[pos], pos + 1
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[pos : (pos := pos + length)]


def _to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of a string or binary array, including the final end offset."""
    _, offsets, data = (values := values.cast(pa.binary())).buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _from_buffers(
    data_type: pa.DataType, data: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    buffers = (offsets * data.itemsize).astype(np.int32), data
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def _split_before_spaces(texts: pa.Array) -> pa.ListArray:
    """Split each text before every run of spaces."""
    data, offsets = _to_buffers(texts)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] > is_space[:-1]
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, offsets).astype(np.int32),
        _from_buffers(pa.string(), data, word_offsets),
    )


@dataclass(frozen=True)
class PieceBpe(Tokenizer):
    """BPE tokenizer for a SentencePiece ``model``, with piece types (``kinds``) and decoded bytes (``surfaces``) by id.

    Each text's ids are wrapped in the ``begin`` (BOS) and ``end`` (EOS) ids. ``prefix`` is prepended to non-empty texts.
    """

    version: str
    model: bytes
    agenda: MergeTable
    kinds: np.ndarray
    surfaces: pa.Array
    byte_ids: np.ndarray
    prefix: str
    begin: list[int]
    end: list[int]
    checked: bool

    @classmethod
    def load(
        cls, path: str | Path, begin_and_end: bool = True, checked: bool = True
    ) -> PieceBpe:
        """Load a model file. Reject models that need more than merges and byte fallback, such as normalisation."""
        model = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=model)
        fields = list(_fields(model))
        trainer, normalizer, denormalizer = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        pieces = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        piece_types = np.array(
            [piece.get(_PIECE_TYPE, _NORMAL) for piece in pieces], np.int8
        )
        texts = [
            piece[_PIECE_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces
        ]
        ids = {
            texts[piece_id]: piece_id
            for piece_id in np.flatnonzero(piece_types == _NORMAL).tolist()
        }
        byte_ids = {
            int(texts[piece_id][1:-1], 16): piece_id
            for piece_id in np.flatnonzero(piece_types == _BYTE)
        }
        requirements = {
            "be of the BPE type": trainer.get(_MODEL_TYPE) == _BPE_TYPE,
            "fall back to bytes": len(byte_ids) == 256,
            "map no characters": not normalizer.get(_CHARACTER_MAP)
            and not denormalizer.get(_CHARACTER_MAP),
            "keep and mark all spaces": normalizer.get(_REMOVE_EXTRA_SPACES) == 0
            and normalizer.get(_ESCAPE_SPACES, 1),
            "have spaces only before words": not trainer.get(_SPACE_AS_SUFFIX)
            and not any(" " in piece.lstrip(" ") for piece in ids),
            "have no unused or user-defined pieces": np.isin(
                piece_types, (_NORMAL, _UNKNOWN, _CONTROL, _BYTE)
            ).all(),
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"The model {path} must {' and '.join(unmet)}.")

        surfaces = {piece_id: piece.encode() for piece, piece_id in ids.items()}
        surfaces |= {piece_id: bytes([byte]) for byte, piece_id in byte_ids.items()}
        surfaces[processor.unk_id()] = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
        scores = np.array(
            [
                struct.unpack("<f", piece.get(_PIECE_SCORE, bytes(4)))[0]
                for piece in pieces
            ]
        )
        return cls(
            vocabulary_version(Path(path)),
            model,
            MergeTable.of(ids, scores),
            piece_types,
            pa.array(
                [surfaces.get(piece_id, b"") for piece_id in range(len(pieces))],
                pa.binary(),
            ),
            np.array([byte_ids[byte] for byte in range(256)]),
            " " * normalizer.get(_ADD_DUMMY_PREFIX, 1),
            *(
                [piece_id] * (begin_and_end and piece_id >= 0)
                for piece_id in (processor.bos_id(), processor.eos_id())
            ),
            checked,
        )

    def _merge(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Out-of-vocabulary characters fall back to their UTF-8 byte pieces."""
        code_points = np.frombuffer(
            _to_buffers(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        lengths = pc.utf8_length(words).to_numpy()
        symbols, starts = self.agenda.merge(code_points, np.cumsum(lengths) - lengths)
        is_oov = symbols >= self.agenda.size
        id_counts = np.ones(len(symbols), np.int64)
        oov_points = (symbols[is_oov] - self.agenda.size).astype("<u4")
        id_counts[is_oov] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], oov_points, side="right"
        )
        ids = symbols.repeat(id_counts).astype(ID_TYPE)
        oov_bytes = oov_points.tobytes().decode("utf-32-le").encode()
        ids[is_oov.repeat(id_counts)] = self.byte_ids[
            np.frombuffer(oov_bytes, np.uint8)
        ]
        return _from_buffers(
            pa.binary(),
            ids,
            np.append((np.cumsum(id_counts) - id_counts)[starts], len(ids)),
        )

    def encoder(self) -> Callable[[pa.Array], pa.Array]:
        processor = SentencePieceProcessor(
            model_proto=self.model + _WITHOUT_DUMMY_PREFIX
        )
        bos, eos = pack_ids([self.begin, self.end])

        def merge_and_validate(words: pa.Array) -> pa.Array:
            ids = self._merge(words)
            if self.checked and ids != (
                expected := pack_ids(
                    processor.encode(to_string_list(words), num_threads=1)
                )
            ):
                word = words.filter(pc.not_equal(ids, expected))[0].as_py()
                raise RuntimeError(
                    f"The sentencepiece library encodes {word!r} differently."
                )
            return ids

        def encode_words(words: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    pack_ids([]),
                    *map(
                        merge_and_validate, iter_text_batches(words, _MERGE_BATCH_BYTES)
                    ),
                ]
            )

        def encode(texts: pa.Array) -> pa.Array:
            texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
            prefixes = pc.if_else(pc.equal(texts, ""), "", self.prefix)
            ids = cached_encoder(
                _split_before_spaces(pc.binary_join_element_wise(prefixes, texts, ""))
            )
            return pc.binary_join_element_wise(bos, ids, eos, b"")

        cached_encoder = CachedWordEncoder(encode_words)
        return encode

    def _spelled_out(self, ids: np.ndarray) -> bytes:
        """Decode ids whose byte pieces may not form valid UTF-8, replacing each invalid byte with U+FFFD."""
        runs = groupby(ids.tolist(), lambda piece_id: self.kinds[piece_id] == _BYTE)
        parts = (b"".join(self.surfaces.take(list(run)).to_pylist()) for _, run in runs)
        return re.sub(
            "[\udc80-\udcff]",
            "�",
            "".join(part.decode(errors="surrogateescape") for part in parts),
        ).encode()

    def decoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that decodes token ids to text, for use within a single task."""
        surfaces = pa.concat_arrays([self.surfaces, pa.nulls(1, pa.binary())])
        piece_types = np.append(self.kinds, 0)
        first_byte = np.array(
            [(surface or b"\0")[0] for surface in surfaces.to_pylist()]
        )
        is_control = piece_types == _CONTROL
        is_continuation = first_byte >> 6 == 2
        has_prefix = (
            (piece_types == _NORMAL) & (first_byte == ord(" ")) & bool(self.prefix)
        )

        def decode(rows: pa.Array) -> pa.Array:
            data, offsets = _to_buffers(rows)
            if (offsets % ID_TYPE.itemsize).any():
                raise ValueError("Ids must be whole 32-bit numbers.")
            ids = np.minimum(data.view(ID_TYPE), len(self.kinds))
            id_offsets = offsets // ID_TYPE.itemsize
            texts = concat_binary_groups(surfaces.take(ids), np.diff(id_offsets))
            control_mask = is_control.take(ids)
            has_invalid_utf8 = is_continuation[ids[1:][control_mask[:-1]]].any()
            try:
                texts.cast(pa.string())
            except pa.ArrowInvalid:
                has_invalid_utf8 = True
            if has_invalid_utf8:
                by_row = zip(
                    np.split(ids, id_offsets[1:-1]), texts.is_valid().to_pylist()
                )
                texts = pa.array(
                    [
                        self._spelled_out(row_ids) if in_vocab else None
                        for row_ids, in_vocab in by_row
                    ],
                    pa.binary(),
                )
            # Strip the dummy prefix from each row's first non-control piece.
            content_positions = np.append(np.flatnonzero(~control_mask), len(ids))
            first_positions = content_positions[
                np.searchsorted(content_positions, id_offsets[:-1])
            ]
            should_strip = first_positions < id_offsets[1:]
            should_strip[should_strip] = has_prefix[ids[first_positions[should_strip]]]
            return pc.if_else(
                should_strip, pc.binary_replace_slice(texts, 0, 1, b""), texts
            ).cast(pa.string())

        return decode

    def decode(self, ids: Column | str) -> Column:
        """Decode each row's ids to text. Null input gives an empty string; an out-of-vocabulary id gives null."""
        return map_texts(ids, "string", self.decoder, ENCODE_BATCH_BYTES)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of each text's ``ids`` and their ``decoded`` text, using one Python worker instead of two."""

        def make_round_trip_fn() -> Callable[[pa.Array], pa.Array]:
            encode, decode = self.encoder(), self.decoder()
            return lambda texts: pa.StructArray.from_arrays(
                [ids := encode(texts), decode(ids)], ["ids", "decoded"]
            )

        return map_texts(
            text,
            "struct<ids: binary, decoded: string>",
            make_round_trip_fn,
            ENCODE_BATCH_BYTES,
        )
