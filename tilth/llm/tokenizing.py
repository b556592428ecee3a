"""Shared tokenizer utilities. Token ids are packed as little-endian uint32, the format data loaders memory-map."""

from __future__ import annotations

import codecs
import hashlib
import os
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tilth.llm.batches import map_texts

ID_TYPE = np.dtype("<u4")
# The batch size for encoding texts, and the number of words whose ids a task caches between batches.
ENCODE_BATCH_BYTES = 3 * 2**20
REMEMBERED_WORDS = 400_000

# GPT-2's byte alphabet: printable Latin-1 characters map to themselves, other bytes to code points from U+0100 up.
_NON_PRINTABLE_BYTES = [*range(0x00, 0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_SYMBOLS = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)
_SYMBOL_TO_BYTE = {ord(symbol): byte for byte, symbol in enumerate(BYTE_SYMBOLS)}


def bytes_to_symbols(data: bytes) -> str:
    """Map each byte to a printable character."""
    return codecs.charmap_decode(data, "strict", BYTE_SYMBOLS)[0]


def from_symbols(symbols: str) -> bytes:
    """Convert symbols back to bytes; the inverse of ``bytes_to_symbols``."""
    return symbols.translate(_SYMBOL_TO_BYTE).encode("latin-1")


def vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("Name the folder of the vocabularies, or set TOKENIZER_DIR.")
    return Path(directory, filename)


def vocabulary_version(path: Path) -> str:
    """Return a version string made of the vocabulary's file stem and content hash."""
    return f"{path.stem}@{hashlib.sha256(path.read_bytes()).hexdigest()[:8]}"


def token_count(ids: Column | str) -> Column:
    """Return the number of tokens in a binary column of ids."""
    return (F.octet_length(ids) / ID_TYPE.itemsize).cast("long")


def concat_binary_groups(parts: pa.Array, group_sizes: np.ndarray) -> pa.Array:
    """Concatenate binary ``parts`` in consecutive groups of the given sizes."""
    offsets = np.concatenate([[0], np.cumsum(group_sizes)]).astype(np.int32)
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, parts), pa.scalar(b"", parts.type)
    )


def pack_ids(rows: Iterable[list[int]]) -> pa.Array:
    """Pack each list of token ids into a binary value."""
    flat_ids, offsets = [], [0]
    for ids in rows:
        flat_ids += ids
        offsets.append(len(flat_ids))
    buffers = np.array(offsets, np.int32) * ID_TYPE.itemsize, np.array(
        flat_ids, ID_TYPE
    )
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def to_string_list(words: pa.Array) -> list[str]:
    """Convert an Arrow string array to a Python list without creating an Arrow scalar per element."""
    return words.to_numpy(zero_copy_only=False).tolist()


class CachedWordEncoder:
    """Encodes texts already split into independent words, caching the ``encode_words`` result per distinct word."""

    def __init__(
        self, encode_words: Callable[[pa.Array], pa.Array], capacity: int | None = None
    ) -> None:
        self.encode_words = encode_words
        self.capacity = capacity or REMEMBERED_WORDS
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.ListArray) -> pa.Array:
        # Frequent words tend to appear early, so the cache keeps its earliest entries.
        num_cached = min(len(self.words), self.capacity)
        dict_encoded = pa.concat_arrays(
            [self.words[:num_cached], texts.flatten().cast(pa.string())]
        ).dictionary_encode()
        self.words = dict_encoded.dictionary
        self.ids = pa.concat_arrays(
            [self.ids[:num_cached], self.encode_words(self.words[num_cached:])]
        )
        return concat_binary_groups(
            self.ids.take(dict_encoded.indices[num_cached:]),
            texts.value_lengths().to_numpy(),
        )


class Tokenizer(ABC):
    """A tokenizer whose fixed vocabulary is loaded once and shipped with tasks, so executors do not need the file."""

    version: str

    @abstractmethod
    def encoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that maps texts to token ids, for use within a single task."""

    def encode(self, text: Column | str) -> Column:
        """Encode each row's text independently and without truncation. Null and empty texts produce no ids."""
        return map_texts(text, "binary", self.encoder, ENCODE_BATCH_BYTES)
