"""Tests for the cogroup that streams one side, and for batching wide rows through it."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.test_trees import POINTS, assert_same_trees, reference_forest, training_set
from tilth.models import forests, lots
from tilth.models.binning import BinnedSets
from tilth.models.forests import Forest, merge_tree_params
from tilth.operators.cogroups import rebatch_by_size, stream_cogroups
from tilth.sources.storage import settle


@pytest.mark.parametrize("batch_rows", [1, 3, 100])
def test_rebatching_is_independent_of_input_batch_size(batch_rows):
    batches = pa.table({"size": [2, 2, 1, 9, 5, 1, 1]}).to_batches(batch_rows)
    chunks = rebatch_by_size(iter(batches), 5, lambda batch: batch["size"].to_numpy())
    assert [chunk["size"].to_pylist() for chunk in chunks] == [
        [2, 2, 1],
        [9],
        [5],
        [1, 1],
    ]


def test_keys_present_on_both_sides_receive_all_rows_in_order(spark):
    def summarize_group(buffered, batches):
        ids = np.concatenate([batch["id"].to_numpy() for batch in batches])
        yield pa.table(
            {
                "falling": [(np.diff(ids) == -3).all()],
                "rows": [len(ids)],
                "held": [buffered["id"].to_pylist()],
            }
        )

    buffered_df = spark.range(6).selectExpr("id", "id % 3 + 1 AS key")
    streamed_df = spark.range(75_000).selectExpr("id", "-id AS place", "id % 3 AS key")
    schema = "held array<long>, rows long, falling boolean"
    result = stream_cogroups(
        buffered_df,
        streamed_df,
        ["key"],
        2,
        F.col("key"),
        summarize_group,
        schema,
        ["place"],
    ).collect()
    assert sorted((sorted(ids), *rest) for ids, *rest in result) == [
        ([0, 3], 25_000, True),
        ([1, 4], 25_000, True),
    ]


def test_large_group_is_streamed_in_small_batches(spark):
    def count_batch_rows(_, batches):
        return (pa.table({"rows": [len(batch)]}) for batch in batches)

    buffered_df = spark.range(1).selectExpr("id", "0 AS key")
    wide_df = spark.range(40).selectExpr(
        "0 AS key", f"binary(rpad(string(id), {2**20}, 'x')) AS block"
    )
    batch_sizes = (
        settle(
            stream_cogroups(
                buffered_df,
                wide_df,
                ["key"],
                1,
                F.col("key"),
                count_batch_rows,
                "rows long",
            )
        )
        .toPandas()
        .rows
    )
    assert batch_sizes.sum() == 40 and batch_sizes.max() <= 9


def test_wide_row_batches_are_bounded_in_bytes_and_match_reference_forest(
    spark, monkeypatch
):
    monkeypatch.setattr(lots, "SUBTREE_BYTES", 12_000)
    forest = Forest(4, 3)
    datasets = BinnedSets.of([training_set(spark, points=np.tile(POINTS, 10))])
    subtree_batches = next(
        forests.grow(datasets, merge_tree_params([forest], datasets)[0])
    ).ripe
    batch_sizes = subtree_batches.meet(
        lambda block, _: pa.table({"bytes": [sum(array.nbytes for array in block)]}),
        "bytes long",
    ).collect()
    assert len(batch_sizes) > 4 and max(batch_sizes).bytes <= 2.2 * lots.SUBTREE_BYTES
    assert_same_trees(forest.fit_each(datasets)[0], reference_forest(forest, datasets))
