"""Tests for the rating models: partition independence, held-out accuracy and save/load round trips."""

import numpy as np
import pytest

from tests.sql_twins import SQL_BY_JOB
from tests.support import (
    assert_same_rows,
    read_pandas,
    read_records,
    read_csv_report,
    run_sql,
    write_input_table,
)
from tilth.models import user_neighbors
from tilth.models.user_neighbors import NeighborModel
from tilth.operators import neighbors, skew
from tilth.operators.bounded import create_local_df
from tilth.plans import advice, preferences, preferences_sql
from tilth.sources.manifest import get_version_dir
from tilth.sources.tables import read_table

parametrize_datasets = pytest.mark.parametrize("tables", ["medium", "odd"])
RATING_KEY = ["user_id", "crop"]


def read_valid_ratings(data_dir):
    return read_pandas(data_dir, "crop_ratings").dropna(subset=["user_id", "rating"])


def rmse(errors):
    return np.sqrt((errors**2).mean())


@pytest.mark.parametrize(
    "job",
    [
        preferences.train_neighbor_model,
        preferences.similar_users,
        preferences.predict_ratings,
        preferences.recommend_unrated_crops,
        advice.hybrid_recommendations,
        advice.blended_ranking,
    ],
)
@pytest.mark.parametrize("tables, cell_rows", [("medium", 30), ("odd", 3)])
def test_results_do_not_depend_on_cell_size_or_salting(
    spark, request, monkeypatch, job, tables, cell_rows
):
    monkeypatch.setattr(user_neighbors, "BLOCK_ROWS", cell_rows)
    monkeypatch.setattr(neighbors, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 10)
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(job(spark, data_dir).toArrow(), run_sql(data_dir, SQL_BY_JOB[job]))


@pytest.mark.parametrize("block_rows", [300, 10_000])
def test_sums_over_deduplicated_profiles_match_brute_force(
    spark, monkeypatch, block_rows
):
    monkeypatch.setattr(user_neighbors, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    rng = np.random.default_rng(7)
    ratings, is_rated = (
        rng.integers(0, 6, (1_200, 9)).astype(float),
        rng.random((1_200, 9)) < 0.4,
    )
    # A third of the users share one normalized rating vector; half of those have their ratings scaled by two.
    ratings[:400], is_rated[:400], is_rated[:, 0] = (
        np.tile([[1.0], [2.0]], (200, 9)),
        np.arange(9) < 3,
        True,
    )
    rows = [
        (f"{user:04d}", str(crop), ratings[user, crop], 0)
        for user, crop in zip(*np.nonzero(is_rated))
    ]
    ratings_df = create_local_df(
        spark, rows, "user_id string, crop string, rating double, rated_at long"
    )
    model = NeighborModel.fit(
        ratings_df.selectExpr(
            "*", "'explicit' AS rating_type", "string(NULL) AS interaction_id"
        )
    )

    ratings *= is_rated
    unit_vectors = ratings / np.linalg.norm(ratings, axis=1, keepdims=True).clip(1)
    similarity = (unit_vectors @ unit_vectors.T).round(9) * ~np.eye(
        len(unit_vectors), dtype=bool
    )
    similarity[similarity < 0.1] = 0
    connections = model.connections().toPandas().sort_values("user_id")
    assert (
        connections.neighbors.tolist() == np.count_nonzero(similarity, axis=1).tolist()
    )
    assert connections.similarity_sum.to_numpy() == pytest.approx(
        similarity.sum(axis=1)
    )
    rater_counts = (similarity > 0).astype(int) @ is_rated
    has_estimate = (rater_counts > 0) & ~is_rated
    estimates = model.estimates().toPandas().sort_values(RATING_KEY)
    weighted_means = (similarity @ ratings)[has_estimate] / (similarity @ is_rated)[
        has_estimate
    ]
    assert estimates.raters.tolist() == rater_counts[has_estimate].tolist()
    assert estimates.rating.to_numpy() == pytest.approx(weighted_means.clip(1, 5))


def test_approx_similar_users_are_close_to_exact(spark, medium, monkeypatch):
    monkeypatch.setattr(neighbors, "CELL_ROWS", 30)
    approx = preferences.approx_similar_users(spark, medium).toPandas()
    exact = run_sql(medium, preferences_sql.SIMILAR_USERS).to_pandas()
    joined = exact.merge(approx, "left", ["user_id", "place"], suffixes=("", "_found"))
    assert (joined.similarity_found >= joined.similarity - 0.02).mean() >= 0.9
    assert not (joined.similarity_found > joined.similarity + 1e-9).any()
    assert (
        not approx.duplicated(["user_id", "similar_user"]).any()
        and (approx.user_id != approx.similar_user).all()
    )


def test_approx_predictions_are_within_error_bound(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    approx = preferences.approx_predict_ratings(spark, data_dir, error=0.3).toPandas()
    exact = run_sql(data_dir, preferences_sql.PREDICTED_RATINGS).to_pandas()
    joined = exact.merge(approx, on=[*RATING_KEY, "basis"], suffixes=("", "_found"))
    errors = (joined.predicted_rating_found - joined.predicted_rating)[
        joined.basis == "neighbors"
    ]
    assert (
        len(approx) == len(exact) == len(joined)
        and rmse(errors[errors.abs() > 1e-9]) < 0.3
    )
    assert 0.001 < errors.abs().mean() < 0.1 and abs(errors.mean()) < 0.03


def test_approx_predictions_are_exact_when_all_users_are_sampled(spark, odd):
    actual = preferences.approx_predict_ratings(spark, odd).toArrow()
    assert_same_rows(actual, run_sql(odd, preferences_sql.PREDICTED_RATINGS))


def test_neighbor_model_predictions_are_unchanged_after_reload(spark, odd, out):
    preferences.train_neighbor_model(spark, odd, out)
    expected_df = NeighborModel.fit(
        read_table(spark, odd, "crop_ratings")
    ).predictions()
    assert_same_rows(
        NeighborModel.load(spark, f"{out}/neighbor_model").predictions().toArrow(),
        expected_df.toArrow(),
    )
    version_dir = get_version_dir(spark, f"{out}/neighbor_model")
    assert read_csv_report(f"{version_dir}/metadata").ratings.tolist() == [
        len(read_pandas(odd, "crop_ratings"))
    ]


@parametrize_datasets
def test_rating_model_beats_crop_mean_baseline_and_drives_recommendations(
    spark, request, out, caplog, tables
):
    data_dir = request.getfixturevalue(tables)
    ratings = read_valid_ratings(data_dir)
    result = preferences.retrain_rating_model(spark, data_dir, out).toPandas()
    assert (
        len(result) == ratings.user_id.nunique() * ratings.crop.nunique()
        and not result.duplicated(RATING_KEY).any()
    )
    rating_counts = result.query("times_rated > 0").set_index(RATING_KEY).times_rated
    assert rating_counts.to_dict() == ratings.value_counts(RATING_KEY).to_dict()
    assert result.predicted_rating.between(1, 5).all()
    joined = ratings.merge(result, on=RATING_KEY)
    baseline = joined.groupby("crop").rating.transform("mean")
    assert rmse(joined.predicted_rating - joined.rating) < rmse(
        baseline - joined.rating
    )
    (run,) = read_csv_report(f"{out}/training_log").itertuples()
    assert (run.ratings, run.model_path) == (len(ratings), f"{out}/rating_model")
    assert run.rmse == pytest.approx(
        read_csv_report(f"{out}/rating_model_folds").rmse.mean()
    )
    assert "outside 1 to 5" in caplog.text

    recs = advice.hybrid_recommendations(
        spark, data_dir, rating_model=run.model_path
    ).toPandas()
    recs = recs.merge(read_pandas(data_dir, "farm_requests"), on="request_id").query(
        "method in ('hybrid', 'svm_only')"
    )
    recs = recs.merge(
        result, "left", left_on=["user_id", "recommended_crop"], right_on=RATING_KEY
    )
    expect_hybrid = (recs.predicted_rating > 3.4) & recs.user_id.isin(
        read_pandas(data_dir, "interactions").user_id
    )
    assert (recs.method == "hybrid").equals(expect_hybrid) and expect_hybrid.any()


def test_rating_model_generalizes_to_held_out_ratings(spark, medium):
    ratings = read_valid_ratings(medium)
    result = preferences.cross_validate_rating_model(spark, medium).toPandas()
    rating_columns = [*RATING_KEY, "rated_at", "rating"]
    assert (
        result.value_counts(rating_columns).to_dict()
        == ratings.value_counts(rating_columns).to_dict()
    )
    assert result.fold.value_counts(normalize=True).between(0.19, 0.21).sum() == 5
    assert result.predicted_rating.between(1, 5).all()
    errors_by_fold = (
        (result.predicted_rating - result.rating).abs().groupby(result.fold)
    )
    assert result.fold_rmse.to_numpy() == pytest.approx(
        errors_by_fold.transform(rmse).to_numpy()
    )
    assert result.fold_mae.to_numpy() == pytest.approx(
        errors_by_fold.transform("mean").to_numpy()
    )
    assert errors_by_fold.apply(rmse).mean() < 0.9 * ratings.rating.std()


def test_cross_validation_does_not_leak_held_out_ratings(spark, small, tmp_path):
    template = read_records(small, "crop_ratings")[0]
    one_rating_per_user = [
        template | {"user_id": f"user {i}", "rating": 1.0 + i % 2 * 4}
        for i in range(100)
    ]
    result = preferences.cross_validate_rating_model(
        spark, write_input_table(tmp_path, "crop_ratings", one_rating_per_user)
    ).toPandas()
    assert (result.groupby("fold").predicted_rating.std() < 1e-9).all()


@parametrize_datasets
def test_implicit_model_separates_rated_from_unrated_crops(spark, request, out, tables):
    data_dir = request.getfixturevalue(tables)
    strengths = read_valid_ratings(data_dir).groupby(RATING_KEY).rating.sum()
    result = (
        preferences.train_implicit_model(spark, data_dir, out)
        .toPandas()
        .set_index(RATING_KEY)
        .sort_index()
    )
    assert result.strength.to_numpy() == pytest.approx(
        strengths.unstack(fill_value=0).stack().to_numpy()
    )
    assert (
        result.score[result.strength > 0].mean()
        - result.score[result.strength <= 0].mean()
        >= 0.3
    )
    assert read_csv_report(f"{out}/implicit_model_fit").density[0] == pytest.approx(
        len(strengths) / len(result)
    )
