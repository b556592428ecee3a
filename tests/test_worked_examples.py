"""Tests against hand-computed results, on synthetic rows with ties, boundary values and nulls."""

from datetime import datetime

import pytest

from tests.support import write_input_table
from tilth.plans import advice, preferences


def probs(**by_crop):
    return [{"crop": crop, "prob": prob} for crop, prob in by_crop.items()]


def round_rows(rows):
    return [
        tuple(round(value, 6) if isinstance(value, float) else value for value in row)
        for row in rows
    ]


@pytest.fixture(scope="module")
def village(spark, tmp_path_factory):
    """User a has similarity 3/5 to b and 4/5 to c, so a's estimate for rice is (0.6 * 4 + 0.8 * 3) / 1.4 = 24/7."""
    data_dir = tmp_path_factory.mktemp("village")
    ratings = [
        *[
            ("a", "maize", 5.0, 1),
            ("a", "maize", 2.0, 2),
            ("a", "maize", 3.4, 2),
            ("a", "maize", None, 3),
        ],
        *[
            ("b", "maize", 3.0, 1),
            ("b", "rice", 4.0, 1),
            ("c", "maize", 4.0, 1),
            ("c", "rice", 3.0, 1),
        ],
        *[("d", "tea", 9.0, 1), (None, "rice", 1.0, 1)],
    ]
    columns = ("user_id", "crop", "rating", "rated_at")
    write_input_table(
        data_dir,
        "crop_ratings",
        [dict(zip(columns, (*row, datetime(2024, 1, day)))) for *row, day in ratings],
    )
    interactions = [
        ("a", "rice"),
        ("a", "rice"),
        ("a", "maize"),
        ("a", "tea"),
        ("d", "tea"),
        ("e", "rice"),
        (None, "rice"),
    ]
    write_input_table(
        data_dir,
        "interactions",
        [{"user_id": user, "recommended_crop": crop} for user, crop in interactions],
    )
    requests = [
        ("a", None, probs(tea=0.5, rice=0.5)),
        ("a", None, probs(maize=0.75, rice=0.25)),
        ("b", None, probs(rice=0.5)),
        ("d", None, probs(tea=0.75)),
        (
            "a",
            {"max_budget": 60.0},
            probs(rice=0.5, cotton=0.25, coffee=0.125, maize=0.0625),
        ),
        ("a", {"max_budget": 59.0}, probs(rice=0.5, maize=0.25)),
        (None, None, None),
    ]
    request_rows = [
        {"request_id": i, "user_id": user, "limits": limits}
        for i, (user, limits, _) in enumerate(requests)
    ]
    write_input_table(data_dir, "farm_requests", request_rows * 2)
    return write_input_table(
        data_dir,
        "request_scores",
        [
            {"request_id": i, "probs": request[2]}
            for i, request in enumerate(requests[:-1])
        ],
    )


def test_predicted_ratings(spark, village):
    assert round_rows(
        preferences.predict_ratings(spark, village).orderBy("user_id", "crop").collect()
    ) == [
        ("a", "maize", 3.4, "own", 0.6),
        ("a", "rice", 3.428571, "neighbors", 0.607143),
        ("a", "tea", None, "none", None),
        ("d", "tea", 9.0, "own", 2.0),
        ("e", "rice", None, "none", None),
    ]


def test_hybrid_recommendations(spark, village):
    assert round_rows(
        sorted(advice.hybrid_recommendations(spark, village).collect())
    ) == [
        (0, "rice", 50.178571, "hybrid"),
        (1, "maize", 75.0, "svm_only"),
        (2, "rice", 50.0, "svm_only"),
        (3, "tea", 100.0, "hybrid"),
        (4, "maize", 6.25, "constrained"),
        (5, None, None, "constrained"),
        (6, "Unknown", 0.0, "error"),
    ]


def test_personalization_details(spark, village):
    rows = sorted(advice.explain_personalization(spark, village).collect())
    assert round_rows(row[:-1] for row in rows) == [
        (0, "rice", "hybrid", ["rice", "tea"], [50, 50], 0.607143, True, 60.714286),
        (1, "maize", "svm_only", ["maize", "rice"], [75, 25], 0.6, False, None),
        (2, "rice", "svm_only", ["rice"], [50], None, False, None),
        (3, "tea", "hybrid", ["tea"], [75], 2.0, True, 200.0),
        (
            4,
            "maize",
            "constrained",
            ["rice", "cotton", "coffee"],
            [50, 25, 12.5],
            0.607143,
            True,
            None,
        ),
    ]
    assert (
        all(row.recommended_crop in row.explanation for row in rows)
        and "60.7%" in rows[0].explanation
    )
