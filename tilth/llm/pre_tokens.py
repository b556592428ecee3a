"""Pre-tokenization: split texts into the segments that byte-level BPE merges never cross.

The default pattern depends on whether a character is a letter, a number, whitespace or none of these, so matching
is vectorised across texts by comparing adjacent bytes. Any other pattern falls back to per-text regex matching.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# The GPT-2 pre-tokenization pattern and the contraction suffixes it matches after an apostrophe.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTION_SUFFIXES = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_LETTER, _NUMBER, _SPACE = 1, 2, 3


def _build_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def _utf8_lengths(code_points: np.ndarray) -> np.ndarray:
    return np.searchsorted([0, 0x80, 0x800, 0x10000], code_points, "right")


def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class, with 0 for symbols and other characters.

    Letters and numbers are classified by Arrow, which follows Unicode 16 like tiktoken. ``regex`` uses a newer version.
    """
    code_points = np.r_[:0xD800, 0xE000:0x110000].astype(np.uint32)
    char_classes = np.zeros(0x110000, np.uint8)
    text = code_points.tobytes().decode("utf-32-le")
    characters = _build_string_array(
        np.frombuffer(text.encode(), np.uint8),
        np.append(0, np.cumsum(_utf8_lengths(code_points))),
    )
    char_classes[code_points[pc.indices_nonzero(pc.utf8_is_alpha(characters))]] = (
        _LETTER
    )
    char_classes[code_points[pc.indices_nonzero(pc.utf8_is_numeric(characters))]] = (
        _NUMBER
    )
    char_classes[list(map(ord, regex.findall(r"\p{White_Space}", text)))] = _SPACE
    return char_classes


def _split_by_char_class(kinds: np.ndarray, texts: pa.Array) -> pa.ListArray:
    """Return the matches of ``SPLIT_PATTERN`` in each text, using the character class table ``kinds``."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(b"".join([*encoded, b"."]), np.uint8)
    offsets = np.cumsum([0, *map(len, encoded)])
    byte_classes = kinds[data]
    non_ascii_positions = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii_positions].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    byte_classes[non_ascii_positions] = np.repeat(
        kinds[code_points], _utf8_lengths(code_points)
    )
    within_text = np.ones(len(data), bool)
    within_text[offsets] = False
    is_start = ~within_text
    is_start[1:] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last whitespace character before non-whitespace. If it is an ASCII space, it joins the next pre-token.
    last_spaces = np.flatnonzero(
        (byte_classes[:-1] == _SPACE) & is_start[1:] & within_text[1:]
    )
    is_start[last_spaces + 1] = data[last_spaces] != ord(" ")
    while (is_continuation := data[last_spaces] >> 6 == 0b10).any():
        last_spaces -= is_continuation
    is_start[last_spaces] = True

    apostrophes = np.flatnonzero(is_start & (data == ord("'")))
    for suffix in _CONTRACTION_SUFFIXES:
        matches = apostrophes
        for i, byte in enumerate(suffix, 1):
            matches = matches[(data[matches + i] == byte) & within_text[matches + i]]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

    starts = np.flatnonzero(is_start)
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets).astype(np.int32),
        _build_string_array(data, starts),
    )


def make_pre_tokenizer(
    pattern: str = SPLIT_PATTERN,
) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that finds all matches of ``pattern`` in each text. Texts must not be null."""
    if pattern == SPLIT_PATTERN:
        return partial(_split_by_char_class, _build_char_class_table())
    compiled = regex.compile(pattern)
    return lambda texts: pa.array(
        map(compiled.findall, texts.to_pylist()), pa.list_(pa.string())
    )
