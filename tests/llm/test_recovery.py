"""Tests that results are unchanged after losing an executor's cached blocks and shuffle outputs."""

from collections import Counter

import pytest

import corpus_pipeline
from tilth.llm import jobs


def simulate_executor_loss(spark):
    """Drop the cached blocks and shuffle outputs of a local session's only executor, as if it had failed."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def test_simulated_executor_loss_forces_recomputation(spark):
    map_calls = spark.sparkContext.accumulator(0)
    pairs = spark.sparkContext.range(4, numSlices=2).map(
        lambda number: (number, map_calls.add(1))
    )
    grouped = pairs.groupByKey().persist()
    assert (grouped.count(), grouped.count(), map_calls.value) == (4, 4, 4)
    simulate_executor_loss(spark)
    assert (grouped.count(), map_calls.value) == (4, 8)
    grouped.unpersist()


@pytest.mark.parametrize(
    "job",
    [
        jobs.format_chats,
        jobs.scan_secrets,
        jobs.search_embeddings,
        jobs.group_near_duplicates,
        jobs.plan_sequences,
        jobs.add_token_counts,
        jobs.index_conversations,
        jobs.group_spelling_variants,
    ],
)
def test_job_result_is_unchanged_after_executor_loss(spark, small, job):
    result = job(spark, small)
    before = Counter(map(repr, result.collect()))
    simulate_executor_loss(spark)
    assert before and Counter(map(repr, result.collect())) == before


def test_pipeline_recovers_from_executor_loss_after_every_checkpoint(
    spark, small, monkeypatch
):
    def run_pipeline():
        segments = corpus_pipeline.run(spark, small)
        sequence_lengths = segments.groupBy("sequence_id").sum("length")
        return sorted(segments.drop("sequence_id", "offset").collect()), sorted(
            sequence_lengths.collect()
        )

    baseline = run_pipeline()
    dataframe_class = type(spark.range(0))
    executor_losses = []
    original_checkpoint = dataframe_class.checkpoint

    def checkpoint_then_lose_executor(df):
        checkpointed_df = original_checkpoint(df)
        executor_losses.append(simulate_executor_loss(spark))
        return checkpointed_df

    monkeypatch.setattr(dataframe_class, "checkpoint", checkpoint_then_lose_executor)
    assert run_pipeline() == baseline and len(executor_losses) >= len(
        corpus_pipeline.STAGES
    )
