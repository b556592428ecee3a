"""Tests that approximate quantiles and distinct counts stay within their error bounds."""

import pytest

from tests.support import MEASUREMENT_COLUMNS, read_pandas
from tilth.operators.feedback import estimate_distinct_raters
from tilth.plans import exploration, feedback

parametrize_datasets = pytest.mark.parametrize("tables", ["medium", "odd"])


@parametrize_datasets
def test_quartile_rank_error_is_within_one_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    groups = (
        read_pandas(data_dir, "soil_samples")
        .melt("label", MEASUREMENT_COLUMNS)
        .dropna()
        .groupby(["label", "variable"])
        .value
    )
    rows = exploration.approx_crop_quartiles(spark, data_dir).collect()
    assert {
        (row.crop, row.measurement): row.samples for row in rows
    } == groups.size().to_dict()
    for row in rows:
        values = groups.get_group((row.crop, row.measurement))
        for probability, estimate in (
            (0.25, row.q1),
            (0.5, row.median),
            (0.75, row.q3),
        ):
            assert (values < estimate).mean() <= probability + 0.01 and (
                values <= estimate
            ).mean() >= probability - 0.01


@parametrize_datasets
def test_distinct_count_is_exact_at_low_cardinality(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ratings = read_pandas(data_dir, "crop_ratings")
    expected = [
        (crop, len(group), group.user_id.nunique())
        for crop, group in [("*", ratings), *ratings.groupby("crop")]
    ]
    assert sorted(feedback.approx_distinct_users(spark, data_dir).collect()) == sorted(
        expected
    )


def test_high_cardinality_estimate_is_accurate_and_ignores_duplicates(spark):
    ratings_df = spark.range(0, 150_000, numPartitions=1).selectExpr(
        "if(id = 0, NULL, string(id % 100000)) AS user_id",
        "if(id = 0, 'rye', if(id % 3 = 0, 'tea', 'rice')) AS crop",
    )
    estimates = dict(
        estimate_distinct_raters(ratings_df).select("crop", "users").collect()
    )
    assert estimates == pytest.approx(
        {"*": 100_000, "tea": 50_000, "rice": 83_333, "rye": 0}, rel=0.05
    )
    assert (
        dict(
            estimate_distinct_raters(ratings_df.union(ratings_df).repartition(5))
            .select("crop", "users")
            .collect()
        )
        == estimates
    )
