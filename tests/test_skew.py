"""Tests that operators handling hot keys, large groups and broadcast limits match their plain equivalents."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import MEASUREMENT_COLUMNS, assert_same_rows, write_input_table
from tilth.operators import bounded, passes, quantiles, skew
from tilth.operators.requirements import self_join_crops
from tilth.operators.statistics import TrainingStatistics
from tilth.sources.tables import read_samples


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame: half the rows share one key, and the IDs fall in two widely separated ranges."""
    return spark.range(2000).selectExpr(
        "if(id < 1900, id - 700, 9000000000000000000 + id) AS id",
        "if(id % 2 = 0, 'hot', string(id % 7)) AS key",
    )


def test_row_numbers_match_plain_window(lopsided):
    window = Window.partitionBy("key")
    expected_df = lopsided.withColumns(
        {
            "row_no": F.row_number().over(window.orderBy("id")),
            "group_rows": F.count("*").over(window),
        }
    )
    assert_same_rows(
        skew.add_row_numbers(lopsided, ["key"], ["id"]).toArrow(), expected_df.toArrow()
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join(spark, lopsided, monkeypatch, how):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    skewed_df = lopsided.withColumn("key", F.expr("nullif(key, '3')"))
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("1", 2), ("unused", 3)], "key string, detail int"
    )
    joined_df = skew.salted_join(skewed_df, lookup_df, "key", salt="id", how=how)
    assert_same_rows(
        joined_df.toArrow(), skewed_df.join(lookup_df, "key", how).toArrow()
    )


def test_df_over_broadcast_limit_is_not_broadcast_or_truncated(lopsided, monkeypatch):
    assert bounded.broadcast_if_small(lopsided).count() == 2000
    monkeypatch.setattr(bounded, "MAX_BROADCAST_ROWS", 10)
    assert bounded.broadcast_if_small(lopsided) is lopsided
    assert bounded.materialize(lopsided).count() == 2000


def test_too_many_crops_raises_instead_of_truncating(lopsided):
    crops_df = lopsided.selectExpr("string(id) AS crop")
    with pytest.raises(ValueError, match="more than 1000 crops"):
        bounded.collect_crop_names(crops_df, "crop")
    with pytest.raises(Exception, match="More than 1000 crops"):
        self_join_crops(crops_df).collect()


def test_partial_sums_merge_in_stages(spark, monkeypatch):
    monkeypatch.setattr(passes, "FAN_IN", 3)
    df = spark.range(0, 100, numPartitions=12).where("id >= 20")
    total = passes.sum_over_batches(
        df, lambda batch: np.array([batch.num_rows, batch["id"].to_numpy().sum()])
    )
    assert total.tolist() == [80, sum(range(20, 100))]


def test_sum_over_batches_recovers_from_cache_eviction(spark):
    def sum_ids(batch):
        return np.array([batch["id"].to_numpy().sum()])

    with passes.cached(passes.repartition_if_small(spark.range(1000), 1000, 200)) as df:
        sum_before_eviction = passes.sum_over_batches(df, sum_ids)
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        assert (
            passes.sum_over_batches(df, sum_ids)
            == sum_before_eviction
            == sum(range(1000))
        )


def test_quantiles_are_exact_with_ties_outliers_and_nulls(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(quantiles, "BINS", 16)
    rng = np.random.default_rng(1)
    columns = [
        rng.normal(size=302),
        np.r_[np.full(200, 7.0), rng.normal(size=102)],
        np.r_[rng.random(300) * 1e-9, 1e150, -1e150],
        rng.integers(0, 3, 302).astype(float),
        [4.5] * 302,
        [2.0] + [None] * 301,
        [None] * 302,
    ]
    rows = [
        {"sample_id": i, **dict(zip(MEASUREMENT_COLUMNS, values))}
        for i, values in enumerate(zip(*columns))
    ]
    samples_df = read_samples(spark, write_input_table(tmp_path, "soil_samples", rows))
    probabilities = (0, 0.25, 0.5, 0.9, 1)
    actual = quantiles.exact_quantiles(
        samples_df, TrainingStatistics.fit(samples_df).summaries, probabilities
    )
    for name, values in zip(MEASUREMENT_COLUMNS[:-1], columns):
        expected = np.quantile(
            [value for value in values if value is not None], probabilities
        )
        assert actual[name] == pytest.approx(expected, rel=1e-12, abs=0)
    assert actual["rainfall"] == [None] * len(probabilities)
