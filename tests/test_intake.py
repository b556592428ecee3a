"""Tests that ratings and reactions are ingested exactly once, regardless of batching, and inform later advice."""

import re
from datetime import datetime

import pytest

from tests.support import (
    DEFAULT_MEASUREMENTS,
    assert_same_rows,
    read_complete_samples,
    read_pandas,
    read_complete_requests,
    read_records,
    read_csv_report,
    run_sql,
    nearest_crops_hit_rate,
    stopped_at,
    write_input_table,
)
from tilth.models.classifier import Classifier
from tilth.models.user_neighbors import NeighborModel
from tilth.operators.bounded import create_local_df
from tilth.operators.intake import ingest_reactions
from tilth.plans import (
    advice,
    advice_sql,
    feedback,
    feedback_sql,
    preferences,
    preferences_sql,
)
from tilth.sources import logs
from tilth.sources.manifest import Manifest, get_version_dir
from tilth.sources.schemas import NEW_REACTIONS_SCHEMA


def test_ratings_are_logged_exactly_once_when_input_is_rebatched_or_grows(
    spark, small, out, tmp_path
):
    ratings = read_records(small, "crop_ratings")
    log = logs.rating_log(spark, out)
    new_rating = {
        "crop": "rice",
        "rating": 4.0,
        "rating_type": "explicit",
        "rated_at": datetime(2099, 1, 1),
    }
    # Fail after the second batch's receipts are written but before its ratings are appended.
    with stopped_at(logs.AppendOnlyLog, "append", 3):
        feedback.log_explicit_ratings(spark, small, out)
    for data_dir, num_batches in (
        (small, 2),
        (write_input_table(tmp_path, "crop_ratings", [*ratings, new_rating]), 3),
    ):
        expected = run_sql(data_dir, feedback_sql.RATING_RECEIPTS)
        assert_same_rows(
            feedback.log_explicit_ratings(spark, data_dir, out, num_batches).toArrow(),
            expected,
        )
        assert log.read().count() == expected.to_pandas().total_ratings.max()


def make_feedback_df(spark, keys):
    """Build synthetic reactions that vary only by user and action, so many keys share the same payload."""
    actions = ("planted_rice", "rejected", "REJECTED", None)
    users = ("ann", "ann", "ann", "", None)
    rows = [
        (
            str(key),
            users[key % 5],
            *DEFAULT_MEASUREMENTS.values(),
            "rice",
            90.0,
            "hybrid",
            actions[key % 4],
        )
        for key in keys
    ]
    return create_local_df(spark, rows, NEW_REACTIONS_SCHEMA)


@pytest.mark.parametrize(
    "stop",
    [
        (Manifest, "commit", 1),
        (logs.AppendOnlyLog, "append", 2),
        (Manifest, "commit", 2),
    ],
)
def test_reaction_id_and_timestamp_are_stable_across_failures_and_redeliveries(
    spark, out, stop
):
    first_receipts = ingest_reactions(
        make_feedback_df(spark, [*range(15), 0, 0]), out
    ).collect()
    with stopped_at(*stop):
        ingest_reactions(make_feedback_df(spark, range(10, 30)), out)
    receipts = ingest_reactions(make_feedback_df(spark, range(40)), out).collect()
    assert (
        len(first_receipts) == 15
        and set(first_receipts) < set(receipts)
        and len({row.interaction_id for row in receipts}) == len(receipts) == 40
    )
    assert all(
        re.fullmatch(
            f"INT_{row.logged_at:%Y%m%d%H%M%S}_[0-9a-f]{{32}}", row.interaction_id
        )
        for row in receipts
    )
    interactions = (
        logs.interaction_log(spark, out)
        .read()
        .select("interaction_id", "logged_at", "crop_planted")
        .collect()
    )
    assert sorted(interactions) == sorted(
        (*row[1:], None if int(row[0]) % 4 else "rice") for row in receipts
    )
    ratings = (
        logs.rating_log(spark, out)
        .read()
        .select("interaction_id", "rated_at", "rating")
        .collect()
    )
    known_user_reactions = [
        (int(key) % 4, rest) for key, *rest in receipts if int(key) % 5 < 3
    ]
    assert sorted(ratings) == sorted(
        (*rest, (3.0, 1.0)[action_index])
        for action_index, rest in known_user_reactions
        if action_index < 2
    )


@pytest.fixture(scope="module")
def published(spark, small, tmp_path_factory):
    """Return the paths of both saved models and the advice from the run that saved them."""
    model_dir = str(tmp_path_factory.mktemp("models"))
    advice_df = advice.advise_from_saved_models(spark, small, model_dir)
    return {
        "model": f"{model_dir}/serving_model",
        "neighbor_model": f"{model_dir}/neighbor_model",
    }, advice_df


@pytest.fixture
def serving_tables(published, small, tmp_path, monkeypatch):
    """Disable model fitting and return a data directory without samples or ratings."""
    monkeypatch.setattr(Classifier, "fit", None)
    monkeypatch.setattr(NeighborModel, "fit", None)
    for table_name in ("farm_requests", "interactions", "crop_resources"):
        write_input_table(
            tmp_path / "tables", table_name, read_records(small, table_name)
        )
    return str(tmp_path / "tables")


def test_saved_model_advice_matches_hybrid_recommendations_for_same_scores(
    published, small, serving_tables
):
    advice_df = published[1]
    write_input_table(
        serving_tables, "crop_ratings", read_records(small, "crop_ratings")
    )
    write_input_table(
        serving_tables,
        "request_scores",
        advice_df.where("probs IS NOT NULL").toArrow().to_pylist(),
    )
    expected = run_sql(serving_tables, advice_sql.HYBRID_RECOMMENDATIONS)
    assert_same_rows(advice_df.select(expected.column_names).toArrow(), expected)
    scored_rows = sorted(advice_df.where("probs IS NOT NULL").collect())
    assert {tuple(entry.crop for entry in row.probs) for row in scored_rows} == {
        tuple(sorted(set(read_complete_samples(small).label)))
    }
    best_crops = [
        max(row.probs, key=lambda entry: entry.prob).crop for row in scored_rows
    ]
    assert (
        nearest_crops_hit_rate(
            read_complete_samples(small), read_complete_requests(small), best_crops
        )
        >= 0.8
    )


def test_reactions_to_saved_model_advice_are_logged_once_with_new_ids(
    spark, published, serving_tables, out
):
    advice_df = advice.advise_from_saved_models(
        spark, serving_tables, out, **published[0]
    )
    assert_same_rows(
        advice_df.drop("probs").toArrow(), published[1].drop("probs").toArrow()
    )
    assert read_csv_report(f"{out}/active_models").active.all()
    requests_df = spark.read.parquet(f"{serving_tables}/farm_requests.parquet").drop(
        "user_id"
    )
    planted_df = (
        advice_df.dropna(subset="recommended_crop")
        .join(requests_df, "request_id")
        .drop("probs", "limits")
    )
    reactions_df = planted_df.selectExpr(
        "*", "'planted_' || recommended_crop AS action", "string(NULL) AS crop_planted"
    )
    reactions_df.write.parquet(f"{serving_tables}/new_reactions.parquet")
    receipts, rerun_receipts = (
        sorted(feedback.record_reactions(spark, serving_tables, out).collect())
        for _ in range(2)
    )
    assert (
        receipts == rerun_receipts
        and len(receipts)
        == reactions_df.count()
        == logs.interaction_log(spark, out).read().count()
    )
    assert (
        logs.rating_log(spark, out).read().count()
        == reactions_df.where("user_id != ''").count()
    )


def test_advice_falls_back_when_either_model_is_missing(
    spark, published, serving_tables, out
):
    missing_path, results = f"{out}/absent", {}
    for model_name in published[0]:
        results[model_name] = advice.advise_from_saved_models(
            spark, serving_tables, out, **published[0] | {model_name: missing_path}
        )
        results[model_name] = results[model_name].toPandas()
        assert read_csv_report(f"{out}/active_models").query(
            "not active"
        ).path.tolist() == [missing_path]
        assert (
            results[model_name].cf_score.isna().all()
            and len(results[model_name]) == published[1].count()
        )
    assert set(results["neighbor_model"].method) == {"svm_only", "constrained", "error"}
    assert results["model"].iloc[:, 3:6].drop_duplicates().values.tolist() == [
        ["Unknown", 0, "error"]
    ]


def test_single_user_lookup_uses_saved_neighbor_model(
    spark, published, small, serving_tables
):
    model_kwargs = {"neighbor_model": published[0]["neighbor_model"]}
    user_id = run_sql(
        small, f"SELECT min(user_id) FROM ({preferences_sql.UNRATED_CROP_SUGGESTIONS})"
    )[0][0].as_py()
    for job, sql in (
        (preferences.similar_users, preferences_sql.SIMILAR_USERS),
        (preferences.recommend_unrated_crops, preferences_sql.UNRATED_CROP_SUGGESTIONS),
    ):
        expected = run_sql(small, f"FROM ({sql}) WHERE user_id = '{user_id}'")
        assert_same_rows(
            job(spark, serving_tables, user_id=user_id, **model_kwargs).toArrow(),
            expected,
        )
        assert (
            len(expected)
            and job(spark, serving_tables, user_id="nobody", **model_kwargs).isEmpty()
        )


def test_repeated_retraining_does_not_duplicate_ratings_or_roll_back_model(
    spark, odd, out
):
    expected = run_sql(odd, advice_sql.ADVICE_BEFORE_AND_AFTER_FEEDBACK)
    model_path = f"{out}/neighbor_model"
    for _ in range(2):
        assert_same_rows(
            advice.retrain_from_feedback(spark, odd, out).toArrow(), expected
        )
    rating_counts = [
        read_csv_report(
            f"{get_version_dir(spark, model_path, version)}/metadata"
        ).ratings[0]
        for version in (1, 2, 3)
    ]
    initial_count = len(read_pandas(odd, "crop_ratings"))
    merged_count = len(run_sql(odd, feedback_sql.MERGED_RATING_LOG))
    assert (
        rating_counts == [initial_count, merged_count, merged_count]
        and merged_count > initial_count
        and Manifest(spark, model_path).version() == 3
    )
