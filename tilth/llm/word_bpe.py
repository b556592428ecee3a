"""CLIP-style BPE with end-of-word markers, from a ``tokenizers`` file that lower-cases text and drops whitespace."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers

from tilth.llm.tokenizing import (
    Tokenizer,
    CachedWordEncoder,
    to_string_list,
    pack_ids,
    bytes_to_symbols,
    vocabulary_version,
)

# Per-task cache size for raw words. Rarer words mostly differ from cached ones only in case or punctuation.
FREQUENT_WORDS = 50_000

# The required normalisers and pre-tokenizers. They guarantee that each word is tokenized independently.
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Printable Latin characters: unchanged by NFC, with the same categories and case mappings in all Unicode versions.
_LATIN_CHARS = "".join(map(chr, [*range(0x21, 0x7F), *range(0xA1, 0x180)]))
_NON_LATIN_PATTERN = r"[^\x21-\x7e\xa1-\x{17f}]"


def _latin_split_pattern() -> str:
    """Return the split pattern with explicit Latin character classes, which are much faster. Also matches a space."""
    letters, numbers = (
        "".join(regex.findall(category, _LATIN_CHARS))
        for category in (r"\p{L}", r"\p{N}")
    )
    return " |" + _SPLIT_PATTERN.replace(r"\p{L}", letters).replace(r"\p{N}", numbers)


@dataclass(frozen=True)
class WordBpe(Tokenizer):
    """Produces the same ids as encoding the full text with ``tokenizers`` and ``add_special_tokens=False``.

    Each distinct pre-token is encoded once per task. The library spends most of its time tracking offsets through
    normalisation, so Latin words are lower-cased and split here and passed directly to its BPE model.
    """

    version: str
    definition: str

    @classmethod
    def load(cls, path: str | Path) -> WordBpe:
        """Load a ``tokenizers`` JSON file, rejecting other configurations, for which word splitting may be unsafe."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        normalizers = (config["normalizer"] or {}).get("normalizers")
        if (
            normalizers != _NORMALIZERS
            or (config["pre_tokenizer"] or {}).get("pretokenizers") != _PRE_TOKENIZERS
        ):
            raise ValueError(
                f"{path} is not a lower-casing BPE vocabulary with word ends."
            )
        return cls(vocabulary_version(Path(path)), definition)

    def encoder(self) -> Callable[[pa.Array], pa.Array]:
        tokenizer = tokenizers.Tokenizer.from_str(self.definition)
        split = re.compile(_latin_split_pattern()).findall
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]

        def encode_pre_tokens(pre_tokens: pa.Array) -> pa.Array:
            trimmed = to_string_list(pc.ascii_trim_whitespace(pre_tokens))
            symbols = [
                (
                    pre_token
                    if pre_token.isascii()
                    else bytes_to_symbols(pre_token.encode())
                )
                for pre_token in trimmed
            ]
            return pack_ids(
                [token.id for token in tokens]
                for tokens in map(tokenizer.model.tokenize, symbols)
            )

        def encode_latin_words(words: pa.Array) -> pa.Array:
            # Split all words in one call. The space after each word becomes a pre-token that produces no ids.
            pre_tokens = pa.array(
                split(" ".join([*to_string_list(words), ""]).lower()), pa.string()
            )
            end_offsets = pc.indices_nonzero(pc.equal(pre_tokens, " ")).to_numpy() + 1
            return pre_token_encoder(
                pa.ListArray.from_arrays(
                    np.append(0, end_offsets).astype(np.int32), pre_tokens
                )
            )

        def encode_words(words: pa.Array) -> pa.Array:
            needs_fallback = pc.match_substring_regex(words, _NON_LATIN_PATTERN)
            for token in added_tokens:
                needs_fallback = pc.or_(
                    needs_fallback, pc.match_substring(words, token)
                )
            fallback_encodings = (
                tokenizer.encode(word, add_special_tokens=False)
                for word in to_string_list(words.filter(needs_fallback))
            )
            latin_ids = encode_latin_words(pc.if_else(needs_fallback, "", words))
            return pc.replace_with_mask(
                latin_ids,
                needs_fallback,
                pack_ids(encoding.ids for encoding in fallback_encodings),
            )

        pre_token_encoder = CachedWordEncoder(encode_pre_tokens)
        word_encoder = CachedWordEncoder(encode_words, FREQUENT_WORDS)
        return lambda texts: word_encoder(pc.ascii_split_whitespace(texts))
