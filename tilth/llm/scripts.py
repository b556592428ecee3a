"""Unicode script lookup by code point range, and script-based word tokenisation."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tilth.llm.batches import to_code_points

# Commonly used Unicode scripts. A letter shared by several scripts is assigned to the first one listed.
SCRIPTS = (
    *(
        "Latin",
        "Greek",
        "Cyrillic",
        "Armenian",
        "Hebrew",
        "Arabic",
        "Thaana",
        "Devanagari",
        "Bengali",
        "Gurmukhi",
    ),
    *(
        "Gujarati",
        "Oriya",
        "Tamil",
        "Telugu",
        "Kannada",
        "Malayalam",
        "Sinhala",
        "Thai",
        "Lao",
        "Tibetan",
        "Myanmar",
    ),
    *(
        "Georgian",
        "Hangul",
        "Ethiopic",
        "Khmer",
        "Mongolian",
        "Hiragana",
        "Katakana",
        "Han",
    ),
)
# Script ids are 1-based indices into SCRIPTS. Other letters and combining marks use the ids below; all else is 0.
OTHER_SCRIPT = len(SCRIPTS) + 1
COMBINING_MARK = OTHER_SCRIPT + 1


def build_script_ranges() -> np.ndarray:
    """Run-length encode the script ids of all code points, returning a row of ids and a row of run lengths."""
    all_chars = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )

    def match_property(unicode_property: str) -> np.ndarray:
        mask = np.zeros(len(all_chars), bool)
        for match in regex.finditer(rf"\p{{{unicode_property}}}+", all_chars):
            mask[match.start() : match.end()] = True
        return mask

    is_letter = match_property("Letter")
    masks = [
        *(is_letter & match_property(f"Script_Extensions={name}") for name in SCRIPTS),
        is_letter,
        match_property("Mark"),
    ]
    script_ids = np.select(
        masks, np.arange(1, len(masks) + 1, dtype=np.int8), np.int8(0)
    )
    run_starts = np.flatnonzero(np.diff(script_ids, prepend=-1))
    return np.array(
        [script_ids[run_starts], np.diff(run_starts, append=len(script_ids))]
    )


def build_script_table(ranges: np.ndarray) -> np.ndarray:
    """Expand run-length encoded ``ranges`` into a lookup table from code point to script id."""
    return np.repeat(ranges[0].astype(np.int8), ranges[1])


class Words(NamedTuple):
    """Runs of same-script letters as parallel arrays: ``text`` index, ``start`` in that text, ``length``, ``script`` id."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    script: np.ndarray


def split_words(texts: pa.Array, script_table: np.ndarray) -> tuple[Words, np.ndarray]:
    """Return the words in ``texts`` and the lower-cased code points, with non-word characters set to zero.

    ``script_table`` comes from ``build_script_table``. A combining mark inherits the script of the preceding letter.
    """
    code_points, text_offsets = to_code_points(pc.utf8_lower(texts))
    script_ids = script_table[code_points]
    if (is_mark := script_ids == COMBINING_MARK).any():
        script_ids = script_ids[
            np.maximum.accumulate(np.where(is_mark, 0, np.arange(len(script_ids))))
        ]
    boundaries = np.flatnonzero(script_ids[1:] != script_ids[:-1]) + 1
    is_word = script_ids[boundaries[:-1]] > 0
    starts = boundaries[:-1][is_word]
    ends = boundaries[1:][is_word]
    text_indices = np.searchsorted(text_offsets, starts, "right") - 1
    return Words(
        text_indices,
        starts - text_offsets[text_indices],
        ends - starts,
        script_ids[starts],
    ), code_points * (script_ids > 0)
