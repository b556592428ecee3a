"""Language identification that labels the spans of mixed-language text.

A word's script narrows its candidates to the languages written in that script. Each candidate scores the word using
character unigram, character trigram and whole-word features. Viterbi decoding then assigns a language to every
word, with a penalty for each language switch. The model is built from feature counts over all training texts.

The result depends only on the full text, so identical texts get identical labels. A null text, or one with no
letters, is ``und`` with score 0. Words in a script that no trained language uses form ``und`` spans; a text with
only such words gets the most frequent language and score 0. Ties are broken by descending language frequency, then
by name. A model with no languages labels every text ``und``. Empty input produces an empty result.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.llm.batches import (
    count_features,
    map_texts,
    combine_hashes,
    pieces,
    iter_text_batches,
    hash_words,
)
from tilth.llm.scripts import (
    OTHER_SCRIPT,
    Words,
    build_script_ranges,
    build_script_table,
    split_words,
)
from tilth.operators.bounded import collect_bounded
from tilth.sources.sinks import load_parameters, save_parameters
from tilth.sources.storage import checkpoint

logger = logging.getLogger(__name__)

UNDETERMINED = "und"
HASH_BITS = 16
# Exceeding this many labels is treated as a data error. Each language adds 256 KiB to the model.
MAX_LANGUAGES = 500
# In natural-log units. A word's weight is capped at half the penalty, so a single name or code never starts a span.
SWITCH_PENALTY = 12.0
# Each letter is counted as a unigram and in three trigrams, so unweighted log likelihoods would be overconfident.
EVIDENCE_WEIGHT = 1 / 3
# Interpolation weight of the distribution pooled over all languages.
SMOOTHING = 0.01
# Texts are decoded in batches of roughly this size divided by the number of languages.
DECODED_BYTES = 24 * 2**20

# Feature layout: the hashed features, then one word count per script, then the document count.
_SCRIPT_FEATURE_OFFSET = 2**HASH_BITS
_DOC_COUNT_FEATURE = _SCRIPT_FEATURE_OFFSET + OTHER_SCRIPT + 1
_RESULT_SCHEMA = "struct<lang: string, score: double, spans: array<struct<start: int, end: int, lang: string>>>"
_LETTER_BATCH_SIZE = 2**19
_NON_LETTER_PATTERN = re.compile(r"[\s!-@]")

# The words, their decoded states, and a function that takes one state per text and sums the scores of its words.
_Decoded = tuple[Words, np.ndarray, Callable[[np.ndarray], np.ndarray]]


def _extract_features(
    words: Words, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed features for each letter, the trigram centred on each letter, and each word."""
    is_letter = points[1:-1] > 0
    letters = points[1:-1][is_letter]
    trigrams = combine_hashes(points[:-2], points[1:-1], points[2:], seed=1)[is_letter]
    return tuple(
        hashes >> (32 - HASH_BITS)
        for hashes in (
            combine_hashes(letters),
            trigrams,
            hash_words(letters, words.length),
        )
    )


def viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Return each row's state on the best path through its sequence, where a state change costs ``penalty``.

    ``scores`` holds the concatenated rows of all sequences, with one column per state. Decoding is vectorised across
    sequences: they are sorted by length and stored in time-major order, so the active ones form a contiguous slice.
    """
    active_counts = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
    offsets = np.cumsum(active_counts) - active_counts
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    steps = np.arange(len(scores)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    positions = offsets[steps] + np.repeat(length_ranks, lengths)
    trellis = np.empty(scores.shape[::-1], scores.dtype)
    trellis[:, positions] = scores.T
    transitions = list(
        zip(offsets[:-1].tolist(), offsets[1:].tolist(), active_counts[1:].tolist())
    )
    for prev, curr, count in transitions:
        prev_scores = trellis[:, prev : prev + count]
        trellis[:, curr : curr + count] += np.maximum(
            prev_scores - np.maximum.reduce(prev_scores), -penalty
        )
    path = trellis.argmax(axis=0)
    keeps_state = trellis >= trellis.max(axis=0) - penalty
    rows = np.arange(len(scores))
    for prev, curr, count in reversed(transitions):
        next_states = path[curr : curr + count]
        np.copyto(
            path[prev : prev + count],
            next_states,
            where=keeps_state[next_states, rows[prev : prev + count]],
        )
    return path[positions]


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with log ``priors`` and per-feature log ``likelihoods`` for ``languages``, most frequent first.

    ``written`` is a boolean matrix marking which languages use each script in ``ranges``.
    """

    languages: list[str]
    priors: np.ndarray
    likelihoods: np.ndarray
    written: np.ndarray
    ranges: np.ndarray

    def identify(self, text: Column | str, penalty: float = SWITCH_PENALTY) -> Column:
        """Return a struct column of ``lang`` (the language covering the most letters), ``score`` and ``spans``.

        The score, from 0 to 1, is that language's share of the letters times its probability on those letters. Each
        span covers a single-language run from its first letter to its last, in code points, end exclusive.
        """
        batch_size = DECODED_BYTES // (len(self.languages) + 4)

        def label_batch(script_table: np.ndarray, texts: pa.Array) -> pa.Array:
            # Only the last text in a batch can exceed the batch size.
            if len(last_text := texts[-1].as_py()) <= batch_size:
                return self._label(
                    len(texts), self._decode(texts, script_table, penalty)
                )
            last_result = self._label(
                1, self._decode_long(last_text, batch_size, script_table, penalty)
            )
            return (
                pa.concat_arrays([label_batch(script_table, texts[:-1]), last_result])
                if len(texts) > 1
                else last_result
            )

        return map_texts(
            text,
            _RESULT_SCHEMA,
            lambda: partial(label_batch, build_script_table(self.ranges)),
            batch_size,
        )

    def _word_scores(
        self, texts: pa.Array, script_table: np.ndarray, max_margin: float
    ) -> tuple[Words, np.ndarray]:
        """Return the words and their scores per language, with ``und`` last. States ruled out by script score -inf."""
        word_batches = []
        score_batches = []
        text_offset = 0
        for batch in iter_text_batches(texts):
            words, points = split_words(batch, script_table)
            (unigrams, trigrams, word_hashes), starts = (
                _extract_features(words, points),
                np.cumsum(words.length) - words.length,
            )
            # Score a few languages at a time to limit memory use on very long words.
            groups = np.array_split(
                self.likelihoods,
                min(1 + len(unigrams) // _LETTER_BATCH_SIZE, MAX_LANGUAGES),
                axis=1,
            )
            sums = (
                np.add.reduceat(
                    group.take(unigrams, axis=0) + group.take(trigrams, axis=0), starts
                )
                for group in groups
            )
            score_batches.append(
                np.hstack(list(sums)) + self.likelihoods.take(word_hashes, axis=0)
            )
            word_batches.append(words._replace(text=words.text + text_offset))
            text_offset += len(batch)
        words = Words(*map(np.concatenate, zip(*word_batches)))
        is_candidate = np.column_stack([self.written, ~self.written.any(axis=1)]).T[
            :, words.script
        ]
        scores = np.zeros(is_candidate.shape, np.float32)
        scores[:-1] = np.concatenate(score_batches).T * EVIDENCE_WEIGHT
        scores -= scores.max(axis=0, where=is_candidate, initial=-np.inf)
        return words, np.where(is_candidate, np.maximum(scores, -max_margin), -np.inf).T

    def _decode(
        self, texts: pa.Array, script_table: np.ndarray, penalty: float
    ) -> _Decoded:
        words, scores = self._word_scores(texts, script_table, penalty / 2)
        scores[np.diff(words.text, prepend=-1) > 0, :-1] += self.priors
        path = viterbi(scores, np.bincount(words.text, minlength=len(texts)), penalty)

        def sum_scores(best_states: np.ndarray) -> np.ndarray:
            word_indices = np.flatnonzero(path == best_states[words.text])
            return np.array(
                [
                    np.bincount(
                        words.text[word_indices], column[word_indices], len(texts)
                    )
                    for column in scores.T
                ],
                float,
            )

        return words, path, sum_scores

    def _decode_long(
        self, text: str, size: int, script_table: np.ndarray, penalty: float
    ) -> _Decoded:
        """Decode one long text like ``_decode``, holding scores for only ``size`` characters at a time.

        The forward pass stores only the path scores at the start of each chunk; the backward pass rescores the chunk.
        """
        num_states, checkpoints, path_scores, start = (
            len(self.languages) + 1,
            [],
            None,
            0,
        )

        def score_chunk(
            chunk: str, path_scores: np.ndarray | None
        ) -> tuple[Words, np.ndarray, np.ndarray]:
            words, scores = self._word_scores(
                pa.array([chunk]), script_table, penalty / 2
            )
            if path_scores is None:
                scores[:1, :-1] += self.priors
            return (
                words,
                scores,
                (
                    np.zeros(num_states, np.float32)
                    if path_scores is None
                    else path_scores
                ),
            )

        for chunk in pieces(text, size, _NON_LETTER_PATTERN):
            checkpoints.append((chunk, start, path_scores))
            (_, scores, prev_scores), start = score_chunk(
                chunk, path_scores
            ), start + len(chunk)
            for row in scores:
                path_scores = prev_scores = row + np.maximum(
                    prev_scores - prev_scores.max(), -penalty
                )
        results = []
        scores_by_state = np.zeros((num_states, num_states))
        next_scores = np.empty((0, num_states), np.float32)
        for chunk, start, path_scores in reversed(checkpoints):
            words, scores, prev_scores = score_chunk(chunk, path_scores)
            rows = np.vstack([prev_scores, scores, next_scores])
            path = viterbi(rows, np.array([len(rows)]), penalty)[1 : 1 + len(scores)]
            for state in np.unique(path):
                scores_by_state[state] += scores[path == state].sum(axis=0, dtype=float)
            if len(path):
                next_scores = np.where(
                    np.arange(num_states) == path[:1, None], np.float32(0), -np.inf
                )
            results.append((*words._replace(start=words.start + start), path))
        *columns, path = map(np.concatenate, zip(*reversed(results)))
        return Words(*columns), path, lambda best_states: scores_by_state[best_states].T

    def _label(self, count: int, decoded: _Decoded) -> pa.Array:
        (words, path, sum_scores), labels = decoded, pa.array(
            [*self.languages, UNDETERMINED]
        )
        num_states = len(labels)
        is_first_word = np.diff(words.text, prepend=-1) > 0
        letter_counts = np.bincount(
            words.text * num_states + path, words.length, count * num_states
        ).reshape(count, num_states)
        total_letters = letter_counts.sum(axis=1)
        letter_counts[:, -1] = 0
        best_states = np.where(
            total_letters > 0, letter_counts.argmax(axis=1), num_states - 1
        )
        log_scores = sum_scores(best_states)
        confidence = np.exp(
            log_scores[best_states, np.arange(count)] - np.logaddexp.reduce(log_scores)
        )
        score = confidence * letter_counts.max(axis=1) / np.maximum(total_letters, 1)

        first_words = np.flatnonzero(is_first_word | (np.diff(path, prepend=-1) != 0))
        last_words = np.append(first_words, len(path))[1:] - 1
        bounds = (
            words.start[first_words],
            words.start[last_words] + words.length[last_words],
        )
        spans = pa.StructArray.from_arrays(
            [
                *(bound.astype(np.int32) for bound in bounds),
                labels.take(path[first_words]),
            ],
            ["start", "end", "lang"],
        )
        offsets = np.searchsorted(words.text[first_words], np.arange(count + 1)).astype(
            np.int32
        )
        return pa.StructArray.from_arrays(
            [labels.take(best_states), score, pa.ListArray.from_arrays(offsets, spans)],
            ["lang", "score", "spans"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``, overwriting any existing model."""
        save_parameters(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by ``save``."""
        params = load_parameters(spark, path)
        likelihoods = np.array(params["likelihoods"], np.float32)
        script_mask = np.array(params["written"], bool)
        return cls(
            params["languages"],
            np.array(params["priors"]),
            likelihoods,
            script_mask,
            np.array(params["ranges"]),
        )


def _count_by_language(
    examples: DataFrame, script_ranges: np.ndarray
) -> tuple[list[str], np.ndarray]:
    """Return the languages, most frequent first, and a feature-by-language count matrix."""

    def make_extractor() -> Callable[[pa.Array], np.ndarray]:
        script_table = build_script_table(script_ranges)

        def extract(texts: pa.Array) -> np.ndarray:
            words, points = split_words(texts, script_table)
            extra_features = (
                words.script.astype(np.uint32) + _SCRIPT_FEATURE_OFFSET,
                np.full(len(texts), _DOC_COUNT_FEATURE, np.uint32),
            )
            return np.concatenate([*_extract_features(words, points), *extra_features])

        return extract

    labelled_df = examples.where(F.col("lang") != UNDETERMINED).selectExpr(
        "lang AS label", "text"
    )
    counts_df = checkpoint(
        count_features(labelled_df, _DOC_COUNT_FEATURE + 1, make_extractor)
    )
    doc_counts = collect_bounded(
        counts_df.where(F.col("feature") == _DOC_COUNT_FEATURE),
        "languages",
        MAX_LANGUAGES,
    )
    languages = [
        row.label
        for row in sorted(doc_counts, key=lambda row: (-row["count"], row.label))
    ]
    table = counts_df.toArrow()
    counts = np.zeros((_DOC_COUNT_FEATURE + 1, len(languages)))
    columns = pc.index_in(table["label"], pa.array(languages, pa.string()))
    counts[table["feature"].to_numpy(), columns.to_numpy()] = table["count"].to_numpy()
    return languages, counts


def fit_language_model(
    examples: DataFrame, min_script_share: float = 0.02
) -> LanguageModel:
    """Fit a model on every ``text`` whose ``lang`` is neither null nor ``und``. Rows are not deduplicated.

    A language is a candidate for a script if at least ``min_script_share`` of its words use that script.
    """
    script_ranges = build_script_ranges()
    languages, counts = _count_by_language(examples, script_ranges)
    feature_counts = counts[:_SCRIPT_FEATURE_OFFSET]
    script_counts = counts[_SCRIPT_FEATURE_OFFSET:_DOC_COUNT_FEATURE]
    doc_counts = counts[_DOC_COUNT_FEATURE]
    probs = feature_counts / np.maximum(feature_counts.sum(axis=0), 1)
    pooled_probs = (probs.sum(axis=1, keepdims=True) + 1 / len(feature_counts)) / (
        len(languages) + 1
    )
    likelihoods = np.log((1 - SMOOTHING) * probs + SMOOTHING * pooled_probs).astype(
        np.float32
    )
    script_mask = (script_counts > 0) & (
        script_counts >= min_script_share * script_counts.sum(axis=0)
    )
    return LanguageModel(
        languages,
        np.log(doc_counts / doc_counts.sum()),
        likelihoods,
        script_mask,
        script_ranges,
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``language`` struct column using ``LanguageModel.identify``. Does not shuffle."""
    return docs.withColumn("language", model.identify("text"))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose dominant language scores at least ``min_score``, leaving the columns unchanged.

    The default threshold drops texts with no letters, in an unknown script, or where no language covers half the
    letters. If the model has no languages, a warning is logged and all rows are kept.
    """
    if not model.languages:
        logger.warning(
            "No text was labelled with a language, so none is rejected for its language."
        )
        return docs
    return docs.where(model.identify("text")["score"] >= min_score)
