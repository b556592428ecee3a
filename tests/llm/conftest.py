"""Tokenizer fixtures: the vocabularies in ``TOKENIZER_DIR``, loaded by this package and by the reference libraries."""

import base64

import pytest
import tiktoken
import tokenizers

from tilth.llm.byte_bpe import ByteBpe
from tilth.llm.jobs import BYTE_BPE_VOCAB_FILE, WORD_BPE_VOCAB_FILE
from tilth.llm.pre_tokens import SPLIT_PATTERN
from tilth.llm.tokenizing import vocabulary_path
from tilth.llm.word_bpe import WordBpe


@pytest.fixture(scope="session")
def byte_bpe():
    return ByteBpe.load(vocabulary_path(BYTE_BPE_VOCAB_FILE))


@pytest.fixture(scope="session")
def word_bpe():
    return WordBpe.load(vocabulary_path(WORD_BPE_VOCAB_FILE))


@pytest.fixture(scope="session")
def byte_ids():
    lines = map(
        bytes.split, vocabulary_path(BYTE_BPE_VOCAB_FILE).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="session")
def word_ids():
    tokenizer = tokenizers.Tokenizer.from_file(
        str(vocabulary_path(WORD_BPE_VOCAB_FILE))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
