"""Tests for classifier holdout accuracy and exact save/load round trips."""

from dataclasses import replace

import numpy as np
import pytest

from tests.support import (
    MEASUREMENT_COLUMNS,
    assert_same_rows,
    read_complete_samples,
    read_pandas,
    read_complete_requests,
    read_records,
    read_csv_report,
    nearest_crops_hit_rate,
    write_input_table,
)
from tilth.models.boosting import Boosting
from tilth.models.classifier import Classifier
from tilth.models.forests import Forest
from tilth.models.kernel import RadialKernel
from tilth.models.voting import NeighborVote
from tilth.plans import advice, dashboard
from tilth.sources.tables import filter_complete_samples, read_samples

CLASSIFIERS = [
    Forest(trees=10),
    Boosting(iterations=10),
    RadialKernel(),
    NeighborVote(),
]


def is_correct_prediction(predictions):
    return predictions.label == predictions.predicted_crop


@pytest.mark.parametrize(
    "learner", CLASSIFIERS, ids=lambda learner: type(learner).__name__
)
def test_save_and_load_preserves_predictions_on_edge_case_rows(
    spark, odd, out, learner
):
    samples_df = filter_complete_samples(read_samples(spark, odd))
    classifier = Classifier.fit(samples_df, learner, "codes")
    classifier.save(spark, out)
    predictions = classifier.predict(samples_df).orderBy("sample_id").collect()
    assert (
        Classifier.load(spark, out)
        .predict(samples_df.repartition(7))
        .orderBy("sample_id")
        .collect()
        == predictions
    )
    assert len(predictions) == samples_df.count()
    probs_by_features = {}
    for row in predictions:
        assert sum(entry.prob for entry in row.probs) == pytest.approx(1)
        assert (
            row.predicted_crop
            == min(row.probs, key=lambda entry: (-entry.prob, entry.crop)).crop
        )
        assert (
            probs_by_features.setdefault(
                tuple(row[name] for name in MEASUREMENT_COLUMNS), row.probs
            )
            == row.probs
        )


@pytest.mark.parametrize(
    "learner", CLASSIFIERS, ids=lambda learner: type(learner).__name__
)
def test_training_on_identical_samples_gives_full_confidence(spark, tmp_path, learner):
    rows = [
        {"sample_id": i, **dict.fromkeys(MEASUREMENT_COLUMNS, 0.1), "label": "rice"}
        for i in range(20_000)
    ]
    samples_df = read_samples(spark, write_input_table(tmp_path, "soil_samples", rows))
    predictions_df = Classifier.fit(samples_df, learner).predict(
        samples_df.where("sample_id < 3")
    )
    assert (
        predictions_df.select("predicted_crop", "confidence").collect()
        == [("rice", 100.0)] * 3
    )


def test_split_gains_sum_to_total_gini_impurity(spark, small):
    forest = Classifier.fit(
        filter_complete_samples(read_samples(spark, small)),
        Forest(trees=3, bootstrap=False),
    )
    class_counts = read_complete_samples(small).label.value_counts()
    impurity = class_counts.sum() - (class_counts**2).sum() / class_counts.sum()
    assert forest.model.split_gains().sum() == pytest.approx(3 * impurity, rel=0.005)


def test_requests_get_three_plausible_crops(spark, medium, out):
    top_crops = (
        advice.recommend_crops(spark, medium, out)
        .toPandas()
        .sort_values(["request_id", "place"])
    )
    samples = read_complete_samples(medium)
    requests = read_complete_requests(medium)
    assert top_crops.request_id.tolist() == requests.request_id.repeat(3).tolist()
    assert top_crops.equals(
        top_crops.sort_values(
            ["request_id", "confidence", "crop"], ascending=[True, False, True]
        )
    )
    assert top_crops.groupby("request_id").confidence.sum().max() <= 100
    assert (
        nearest_crops_hit_rate(samples, requests, top_crops.crop[top_crops.place == 1])
        >= 0.8
    )
    assert (
        spark.read.parquet(f"{out}/crop_rankings").count()
        == len(requests) * samples.label.nunique()
    )


def test_downstream_advice_jobs_use_saved_classifier(spark, small, out, tmp_path):
    Classifier.fit(
        filter_complete_samples(read_samples(spark, small)), Forest(trees=30)
    ).save(spark, out)
    for table_name in ("farm_requests", "crop_resources"):
        data_dir = write_input_table(
            tmp_path, table_name, read_records(small, table_name)
        )
    advice.score_requests(spark, data_dir, model=out).write.parquet(
        f"{data_dir}/request_scores.parquet"
    )
    top_crops_df = advice.top_crops_with_costs(spark, data_dir).select(
        "request_id", "place", "crop", "confidence"
    )
    assert_same_rows(
        top_crops_df.toArrow(),
        advice.recommend_crops(spark, data_dir, model=out).toArrow(),
    )
    best_crops = top_crops_df.where("place = 1").orderBy("request_id").toPandas().crop
    assert (
        nearest_crops_hit_rate(
            read_complete_samples(small), read_complete_requests(small), best_crops
        )
        >= 0.8
    )


def test_climate_change_rescore_uses_shifted_measurements(spark, medium):
    result = (
        advice.climate_change_rescore(spark, medium)
        .toPandas()
        .sort_values("request_id")
    )
    samples = read_complete_samples(medium)
    baseline = read_complete_requests(medium)
    shifted = baseline.assign(
        temperature=baseline.temperature + 2,
        rainfall=(baseline.rainfall - 10).clip(lower=0),
    )
    assert result.new_temperature.tolist() == shifted.temperature.tolist()
    assert result.new_rainfall.tolist() == shifted.rainfall.tolist()
    assert (
        result.changed.tolist() == (result.crop_now != result.crop_after).tolist()
        and result.changed.any()
    )
    assert nearest_crops_hit_rate(samples, baseline, result.crop_now) >= 0.8
    assert nearest_crops_hit_rate(samples, shifted, result.crop_after) >= 0.8


@pytest.mark.parametrize("tables, accuracy", [("medium", 0.9), ("odd", 0)])
def test_dashboard_bundle_scores_every_sample(spark, request, out, tables, accuracy):
    data_dir = request.getfixturevalue(tables)
    samples = read_pandas(data_dir, "soil_samples").set_index("sample_id").sort_index()
    scored = (
        dashboard.export_dashboard_bundle(spark, data_dir, out)
        .toPandas()
        .set_index("sample_id")
        .sort_index()
    )
    assert scored.label.equals(samples.label)
    is_incomplete = samples[MEASUREMENT_COLUMNS].isna().any(axis=1)
    assert scored.predicted_crop.isna().equals(
        is_incomplete
    ) and scored.confidence.isna().equals(is_incomplete)
    assert scored.correct_prediction.tolist() == is_correct_prediction(scored).tolist()
    assert scored.confidence.equals(scored.confidence.round(2))
    holdout_accuracy = scored.correct_prediction[
        read_complete_samples(data_dir).query("fold == 5").sample_id
    ].mean()
    assert (
        read_csv_report(f"{out}/dashboard/model_performance").accuracy[0]
        == pytest.approx(holdout_accuracy)
        and holdout_accuracy >= accuracy
    )
    row_counts = dict(read_csv_report(f"{out}/dashboard/row_counts").to_numpy())
    assert (
        row_counts
        == {
            name: len(read_csv_report(f"{out}/dashboard/{name}")) for name in row_counts
        }
        and len(row_counts) == 4
    )
