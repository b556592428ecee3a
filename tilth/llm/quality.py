"""A text-quality classifier: a support vector machine on naive Bayes features (Wang and Manning, 2012).

Each text is represented by binary features for its hashed word and word-shape n-grams. Shapes capture signals that
do not depend on vocabulary, such as all caps, runs of symbols and repeated words. Each feature is scaled by its
log-count ratio between good and bad texts, and each vector is L2-normalised. A linear hinge-loss model is fitted
by dual coordinate descent (Hsieh et al., 2008), and a sigmoid calibrates its margin into a score (Platt, 1999).

Spark counts n-grams over all examples and selects the vocabulary. The solver runs on a bounded sample.

A score depends only on the full text, so identical texts get the same score. A null text is treated as empty and
scores the same as a text with no in-vocabulary n-grams. An empty input produces an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.draws import SEED, hash_uniform
from tilth.llm.batches import (
    SLICE_BYTES,
    to_code_points,
    count_features,
    map_texts,
    combine_hashes,
    pieces,
    hash_words,
)
from tilth.llm.sieve import join_details
from tilth.sources.sinks import load_parameters, save_parameters
from tilth.sources.storage import checkpoint

DEFAULT_THRESHOLD = 0.7
HASH_BITS = 18
WORD_NGRAM_SIZES = (1, 2)
SHAPE_NGRAM_SIZES = (1, 2, 4)
# The minority class is sampled at a higher rate if needed to reach this fraction of the sample.
MIN_CLASS_FRACTION = 0.1

# A sentinel feature outside the hash range. Every text has it, so its count is the number of examples.
_DOC_COUNT_FEATURE = 2**HASH_BITS
_SPACE = ord(" ")
_WHITESPACE_PATTERN = re.compile(r"\s")


def _build_shape_table() -> np.ndarray:
    """Build a lookup table from code point to character class: a, A, 0 or a space. Symbols map to themselves."""
    code_points = np.arange(0x110000, dtype=np.uint32)
    chars = code_points.view("U1")
    checks = {
        "A": np.strings.isupper,
        "a": np.strings.isalpha,
        "0": np.strings.isdigit,
        " ": np.strings.isspace,
    }
    return np.select(
        [check(chars) for check in checks.values()],
        [np.uint32(ord(shape)) for shape in checks],
        code_points,
    )


def _hash_ngrams(
    texts: pa.Array,
    shape_table: np.ndarray,
    vocab_mask: np.ndarray | None,
    skip_words: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the distinct n-grams of each text in a batch, skipping any that start in the batch's first ``skip_words`` words."""
    code_points, text_offsets = to_code_points(texts)
    char_shapes = shape_table[code_points]
    is_non_space = char_shapes != _SPACE
    boundaries = np.flatnonzero(is_non_space[1:] != is_non_space[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    text_indices = np.searchsorted(text_offsets, starts, "right") - 1
    word_hashes = hash_words(code_points[is_non_space], ends - starts)
    is_repeat = np.zeros(len(word_hashes), np.uint32)
    is_repeat[1:] = (word_hashes[1:] == word_hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    shape_hashes = combine_hashes(
        char_shapes[starts], char_shapes[ends - 2], char_shapes[ends - 1], is_repeat
    )
    keys = []
    for tokens, sizes in (
        (word_hashes, WORD_NGRAM_SIZES),
        (shape_hashes, SHAPE_NGRAM_SIZES),
    ):
        for size in sizes:
            num_ngrams = max(0, len(tokens) - size + 1)
            features = combine_hashes(
                *(tokens[i : i + num_ngrams] for i in range(size)), seed=size
            ) >> (32 - HASH_BITS)
            is_valid = text_indices[:num_ngrams] == text_indices[size - 1 :]
            is_valid[:skip_words] = False
            if vocab_mask is not None:
                is_valid &= vocab_mask[features]
            keys.append((text_indices[:num_ngrams] << HASH_BITS | features)[is_valid])
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return keys >> HASH_BITS, keys & (2**HASH_BITS - 1)


def _extract_binary_features(
    texts: pa.Array, shape_table: np.ndarray, vocab_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-grams as parallel text index and feature arrays, filtered by ``vocab_mask`` if given.

    Only the last text in a slice can be oversized. If so, it is processed in chunks that overlap by the longest n-gram.
    """
    if len(last_text := texts[-1].as_py()) <= SLICE_BYTES:
        return _hash_ngrams(texts, shape_table, vocab_mask)
    seen = np.zeros(2**HASH_BITS, bool)
    words = []
    overlap = max(*WORD_NGRAM_SIZES, *SHAPE_NGRAM_SIZES)
    for chunk in pieces(last_text, SLICE_BYTES, _WHITESPACE_PATTERN):
        # The first word of a full overlap is only needed to detect whether the second word repeats it.
        skip_words = int(len(words) >= overlap)
        words = words[-overlap:] + chunk.split()
        seen[
            _hash_ngrams(
                pa.array([" ".join(words)]), shape_table, vocab_mask, skip_words
            )[1]
        ] = True
    (text_indices, features), last_features = _hash_ngrams(
        texts[:-1], shape_table, vocab_mask
    ), np.flatnonzero(seen)
    return np.append(
        text_indices, np.full(len(last_features), len(texts) - 1)
    ), np.append(features, last_features)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier: the vocabulary's hashed ``features``, their log-count ``ratios``, ``weights`` and a ``bias``.

    Calibration is included in the weights and bias, so the margin is the log odds that a text is good.
    """

    features: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def vectorizer(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """Return a function that maps texts to sparse binary features, as text indices and vocabulary indices."""
        shape_table = _build_shape_table()
        vocab_lookup = np.full(2**HASH_BITS, -1, np.int32)
        vocab_lookup[self.features] = np.arange(len(self.features))
        vocab_mask = vocab_lookup >= 0

        def vectorize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            text_indices, features = _extract_binary_features(
                texts, shape_table, vocab_mask
            )
            return text_indices, vocab_lookup[features]

        return vectorize

    def scorer(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that scores a batch of texts, for use within a single task."""
        vectorize = self.vectorizer()

        def score_batch(texts: pa.Array) -> pa.Array:
            text_indices, vocab_indices = vectorize(texts)
            values = self.ratios[vocab_indices]
            norms = np.sqrt(np.bincount(text_indices, values**2, len(texts)))
            margins = np.bincount(
                text_indices, values * self.weights[vocab_indices], len(texts)
            ) / np.where(norms, norms, 1)
            return pa.array(_sigmoid(margins + self.bias))

        return score_batch

    def score(self, text: Column | str) -> Column:
        """Return the probability, from 0 to 1, that the text is good."""
        return map_texts(text, "double", self.scorer)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``, overwriting any existing model."""
        save_parameters(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a model written by ``save``."""
        params = load_parameters(spark, path)
        ratios = np.array(params["ratios"])
        weights = np.array(params["weights"])
        return cls(np.array(params["features"], int), ratios, weights, params["bias"])


def dual_coordinate_descent(
    rows: list[np.ndarray],
    ratios: np.ndarray,
    signs: np.ndarray,
    cost: float,
    tolerance: float = 0.01,
    epochs: int = 100,
) -> tuple[np.ndarray, float, np.ndarray]:
    """Minimise ``(|w|^2 + b^2) / 2 + cost * hinge loss`` and return ``w``, ``b`` and each row's margin.

    Each row lists the indices of its active features; its vector is ``ratios`` at those indices, L2-normalised.
    Each step solves for one row's dual variable. An epoch visits the rows that violate the optimality conditions.
    """
    norms = np.array([np.linalg.norm(ratios[row]) for row in rows])
    scales = 1 / np.where(norms, norms, 1)
    hessian_diag = 1.0 + (norms > 0)
    weights, bias, duals, rng = (
        np.zeros(len(ratios)),
        0.0,
        np.zeros(len(rows)),
        np.random.default_rng(SEED),
    )

    def compute_margins() -> np.ndarray:
        scaled_weights = weights * ratios
        return np.array([scaled_weights[row].sum() for row in rows]) * scales + bias

    for _ in range(epochs):
        gradients = signs * compute_margins() - 1
        violating_rows = np.flatnonzero(
            (gradients < -tolerance) & (duals < cost)
            | (gradients > tolerance) & (duals > 0)
        )
        if not len(violating_rows):
            break
        for i in rng.permutation(violating_rows):
            values = ratios[rows[i]] * scales[i]
            gradient = signs[i] * (weights[rows[i]] @ values + bias) - 1
            new_dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost)
            if step := (new_dual - duals[i]) * signs[i]:
                weights[rows[i]] += step * values
                bias += step
                duals[i] = new_dual
    return weights, bias, compute_margins()


def _fit_platt_scaling(margins: np.ndarray, is_good: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept of Platt's sigmoid with Newton's method. Smoothed targets keep both finite."""
    targets = np.where(
        is_good, (is_good.sum() + 1) / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = _sigmoid(design_matrix @ coefficients)
        hessian = design_matrix.T * (
            probabilities * (1 - probabilities)
        ) @ design_matrix + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(
            hessian, design_matrix.T @ (probabilities - targets)
        )
    return coefficients


def _count_ngrams(examples: DataFrame) -> DataFrame:
    """Count the ``good`` and ``bad`` examples that contain each ``feature``."""

    def make_extractor() -> Callable[[pa.Array], np.ndarray]:
        shape_table = _build_shape_table()
        return lambda texts: np.append(
            _extract_binary_features(texts, shape_table)[1],
            np.full(len(texts), _DOC_COUNT_FEATURE),
        )

    counts = count_features(
        examples.selectExpr("if(good, 'good', 'bad') AS label", "text"),
        _DOC_COUNT_FEATURE + 1,
        make_extractor,
    )
    totals = (
        F.expr(f"sum(if(label = '{label}', count, 0)) AS {label}")
        for label in ("good", "bad")
    )
    return counts.groupBy("feature").agg(*totals)


def _fit_naive_bayes(
    counts: DataFrame, num_good: int, num_bad: int, size: int
) -> QualityModel:
    """Select the top ``size`` n-grams by chi-squared and return a model with their log-count ratios and zero weights."""
    doc_frequency = (F.col("good") + F.col("bad")) / (num_good + num_bad)
    chi2_score = F.try_divide(
        F.pow(F.col("good") / num_good - F.col("bad") / num_bad, 2),
        doc_frequency * (1 - doc_frequency),
    )
    vocab = (
        counts.where(chi2_score > 0)
        .orderBy(chi2_score.desc(), "feature")
        .limit(size)
        .toArrow()
    )
    # Smooth both classes with the same rate so that rare n-grams are not biased towards the minority class.
    smoothing = 1 / (min(num_good, num_bad) + 1)
    ratios = np.log(
        (vocab["good"].to_numpy() / num_good + smoothing)
        / (vocab["bad"].to_numpy() / num_bad + smoothing)
    )
    return QualityModel(vocab["feature"].to_numpy(), ratios, np.zeros(len(ratios)), 0.0)


def _sample_examples(
    examples: DataFrame, num_good: int, num_bad: int, model: QualityModel, max_rows: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return features and labels for up to ``max_rows`` distinct examples, hash-sampled at rates set by the class counts."""

    def make_vectorizer() -> Callable[[pa.Array], pa.Array]:
        vectorize = model.vectorizer()

        def to_index_lists(texts: pa.Array) -> pa.Array:
            text_indices, vocab_indices = vectorize(texts)
            return pa.ListArray.from_arrays(
                np.searchsorted(text_indices, np.arange(len(texts) + 1)).astype(
                    np.int32
                ),
                vocab_indices,
            )

        return to_index_lists

    min_odds = MIN_CLASS_FRACTION / (1 - MIN_CLASS_FRACTION)
    good_weight = max(1, min_odds * num_bad / num_good)
    bad_weight = max(1, min_odds * num_good / num_bad)
    sample_key = hash_uniform("text") / F.when(F.col("good"), good_weight).otherwise(
        bad_weight
    )
    fraction = max_rows / (num_good * good_weight + num_bad * bad_weight)
    indices_col = map_texts("text", "array<int>", make_vectorizer).alias("places")
    while True:
        candidates = examples.withColumn("draw", sample_key).where(
            F.col("draw") < fraction
        )
        sample = (
            candidates.select("draw", "good", indices_col)
            .distinct()
            .orderBy("draw", "good")
            .limit(max_rows)
            .toArrow()
        )
        if fraction >= 1 or 2 * sample.num_rows >= max_rows:
            return list(sample["places"].to_numpy()), sample["good"].to_numpy()
        # Most examples are duplicates, so retry with a larger sampling fraction.
        fraction *= 8


def fit_quality_model(
    examples: DataFrame,
    max_rows: int = 20_000,
    vocab_size: int = 16_384,
    cost: float = 1.0,
) -> QualityModel:
    """Train a model on ``text`` and ``label`` (1 for good, 0 for bad). Other labels and columns are ignored.

    All examples are used to compute the ratios and select up to ``vocab_size`` features. The SVM is fitted on a
    sample of at most ``max_rows`` distinct examples, and only those are collected to the driver. If a class is
    missing, the model accepts every text, or rejects every text if it has only seen bad ones.
    """
    examples = examples.where("label IN (0, 1)").selectExpr("text", "label = 1 AS good")
    counts = checkpoint(_count_ngrams(examples))
    num_good, num_bad = counts.where(F.col("feature") == _DOC_COUNT_FEATURE).select(
        "good", "bad"
    ).first() or (0, 0)
    if not num_good or not num_bad:
        return QualityModel(
            np.empty(0, int), np.empty(0), np.empty(0), -np.inf if num_bad else np.inf
        )
    model = _fit_naive_bayes(counts, num_good, num_bad, vocab_size)
    rows, is_good = _sample_examples(examples, num_good, num_bad, model, max_rows)
    weights, bias, margins = dual_coordinate_descent(
        rows, model.ratios, np.where(is_good, 1.0, -1.0), cost
    )
    slope, intercept = _fit_platt_scaling(margins, is_good)
    return replace(model, weights=slope * weights, bias=float(slope * bias + intercept))


def build_labelled_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``text`` and ``label`` for the documents that have a ``quality`` in ``labels``.

    Labels are deduplicated. Null ids, null qualities and conflicting labels are ignored.
    """
    unanimous_label = F.when(F.min("quality") == F.max("quality"), F.min("quality"))
    doc_labels = labels.groupBy("doc_id").agg(unanimous_label.alias("label")).dropna()
    labelled = join_details(
        docs.select("doc_id", "text"),
        "doc_id",
        doc_labels.toDF("id", "label"),
        keep_unmatched=False,
    )
    return labelled.select("text", "label")


def with_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add or replace ``score`` and ``predicted``, which is 1 if the score is at least ``threshold`` and 0 otherwise."""
    scored = docs.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    return docs.where(model.score("text") >= threshold)
