"""Tests for quality, language and similarity scores against pure-Python reference implementations."""

import math
import re
from collections import Counter
from itertools import pairwise, product

import pytest

from tests.llm.support import make_documents_df, random_text
from tests.llm.test_syncmers import closed_syncmer_positions, compare_fingerprints
from tilth.llm import language, quality
from tilth.operators.bounded import create_local_df


def mix(*parts, seed=0):
    state = seed << 24
    for part in parts:
        state = (state ^ part) * 0x9E3779B1 % 2**32
        state = (state ^ state >> 15) * 0x9E3779B1 % 2**32
    return state


def word_hash(word):
    return mix(
        sum(mix(ord(char) + (position << 21)) for position, char in enumerate(word))
        % 2**32
    )


def reference_ngrams(text):
    def classify_char(char):
        return ord(
            "A"
            if char.isupper()
            else "a" if char.isalpha() else "0" if char.isdigit() else char
        )

    words = text.split()
    shapes = [
        mix(*map(classify_char, word[0] + f" {word}"[-2:]), word == prev_word)
        for prev_word, word in pairwise([None, *words])
    ]
    return {
        mix(*hashes[start : start + size], seed=size) >> 32 - quality.HASH_BITS
        for hashes, sizes in (
            (list(map(word_hash, words)), (1, 2)),
            (shapes, (1, 2, 4)),
        )
        for size in sizes
        for start in range(len(hashes) - size + 1)
    }


def test_quality_ratios_and_scores_match_reference(spark):
    good_texts = [f"It is {random_text(12, seed)}." for seed in range(30)]
    bad_texts = [f"BUY {random_text(4, seed)} now now $9!!" for seed in range(12)]
    rows = [*((text, 1) for text in good_texts), *((text, 0) for text in bad_texts)]
    model = quality.fit_quality_model(
        create_local_df(spark, rows, "text string, label int").coalesce(2)
    )
    good_counts, bad_counts = (
        Counter(ngram for text in texts for ngram in reference_ngrams(text))
        for texts in (good_texts, bad_texts)
    )
    informative_ngrams = [
        ngram
        for ngram in good_counts | bad_counts
        if good_counts[ngram] * 12 != bad_counts[ngram] * 30
    ]
    ratios = {
        ngram: math.log(
            (good_counts[ngram] / 30 + 1 / 13) / (bad_counts[ngram] / 12 + 1 / 13)
        )
        for ngram in informative_ngrams
    }
    assert dict(zip(model.features.tolist(), model.ratios)) == pytest.approx(ratios)

    def reference_score(text):
        known_ngrams = reference_ngrams(text) & ratios.keys()
        weights = dict(zip(model.features.tolist(), model.weights))
        margin = sum(ratios[ngram] * weights[ngram] for ngram in known_ngrams) / (
            math.hypot(*map(ratios.get, known_ngrams)) or 1
        )
        return 1 / (1 + math.exp(-margin - model.bias))

    texts = [
        "",
        "x",
        f"It is {random_text(9, 77)}.",
        "BUY it now now É 42!!",
        good_texts[0],
        bad_texts[0],
    ]
    scored = quality.with_quality(make_documents_df(spark, texts), model).collect()
    assert [row.score for row in scored] == pytest.approx(
        list(map(reference_score, texts))
    )


def test_training_sample_includes_minority_class(spark):
    rows = [
        *((random_text(30, seed), 1) for seed in range(3_000)),
        *((f"{random_text(1, seed)} !!! " * 9, 0) for seed in range(12)),
    ]
    model = quality.fit_quality_model(
        create_local_df(spark, rows, "text string, label int").coalesce(2), max_rows=100
    )
    scored = quality.with_quality(
        make_documents_df(spark, [random_text(30, -1), "spam !!! " * 9]), model
    ).collect()
    assert [row.predicted for row in scored] == [1, 0]


def test_language_predictions_and_scores_match_reference(spark):
    def extract_features(word):
        code_points = [0, *map(ord, word), 0]
        trigrams = (
            mix(*code_points[start : start + 3], seed=1) for start in range(len(word))
        )
        return [
            hash_value >> 16
            for hash_value in (*map(mix, code_points[1:-1]), *trigrams, word_hash(word))
        ]

    alphabets = {"north": "aeiklmnst", "south": "aeoubdmrt"}
    langs = ["north", "south", "north"]
    texts = [random_text(300, seed, alphabets[lang]) for seed, lang in enumerate(langs)]
    model = language.fit_language_model(make_documents_df(spark, texts, langs=langs))
    counts = {lang: Counter() for lang in alphabets}
    for lang, text in zip(langs, texts):
        counts[lang].update(
            feature for word in text.split() for feature in extract_features(word)
        )

    def log_likelihood(feature, lang):
        frequencies = {
            name: feature_counts[feature] / feature_counts.total()
            for name, feature_counts in counts.items()
        }
        return math.log(
            0.99 * frequencies[lang] + 0.01 * (sum(frequencies.values()) + 2**-16) / 3
        )

    def reference_identify(text):
        words = re.findall("[a-z]+", text.lower())
        raw_scores = [
            {
                lang: sum(
                    log_likelihood(feature, lang) for feature in extract_features(word)
                )
                / 3
                for lang in alphabets
            }
            for word in words
        ]
        scores = [
            {
                lang: max(word_scores[lang] - max(word_scores.values()), -6)
                for lang in word_scores
            }
            for word_scores in raw_scores
        ]
        scores[0] = {
            lang: scores[0][lang] + math.log(langs.count(lang) / 3)
            for lang in alphabets
        }
        best_path = max(
            product(alphabets, repeat=len(words)),
            key=lambda path: sum(map(dict.get, scores, path))
            - 12 * sum(a != b for a, b in pairwise(path)),
        )
        ((best_lang, covered_chars),) = Counter(
            lang for word, lang in zip(words, best_path) for _ in word
        ).most_common(1)
        odds = {
            lang: math.exp(
                sum(
                    word_scores[lang]
                    for word_scores, word_lang in zip(scores, best_path)
                    if word_lang == best_lang
                )
            )
            for lang in alphabets
        }
        return best_lang, pytest.approx(
            odds[best_lang] / sum(odds.values()) * covered_chars / len("".join(words)),
            abs=1e-4,
        )

    test_texts = [
        "Mate, team!",
        "tame",
        "dumb met",
        f"{random_text(5, 8, alphabets['south'])} 42 {random_text(7, 9, alphabets['north'])}",
    ]
    results = language.with_language(
        make_documents_df(spark, test_texts), model
    ).collect()
    assert [row.language[:2] for row in results] == list(
        map(reference_identify, test_texts)
    )


def test_syncmer_similarity_matches_reference(spark):
    def get_first_anchor_positions(text):
        return {
            tuple(text.split()[start : start + 5]): start
            for start in reversed(closed_syncmer_positions(text, 5, 2))
        }

    def reference_similarity(*texts):
        left, right = map(get_first_anchor_positions, texts)
        shifts = Counter(
            right[anchor] - left[anchor] for anchor in left.keys() & right.keys()
        )
        return sum(
            count for shift, count in shifts.items() if count > 1 or not shift
        ) / len(left | right)

    a = random_text(90, 1)
    b = random_text(60, 2)
    c = random_text(40, 3)
    phrase = random_text(6, 4)
    pairs = [
        (f"{a} {b}", other) for other in (f"{a} {c}", f"{b} {a}", f"{c} {a} {a}", c)
    ]
    pairs.append((f"{phrase} {a}", f"{b} {phrase}"))
    assert [
        similarity for similarity, _ in compare_fingerprints(spark, pairs)
    ] == pytest.approx([reference_similarity(*pair) for pair in pairs])
