"""Streaming jobs that use the input tables as file sources.

By default, a job processes all available files and returns its output table. With a trigger ``interval`` such as
``"1 minute"``, it keeps running instead. Checkpoints are stored under ``out_dir``, so a job restarted with the same
directory resumes where it stopped. All sinks are idempotent, so batches are safe to replay.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tilth.functions.measurements import MEASUREMENTS
from tilth.models.classifier import Classifier
from tilth.models.serving import publish_serving_model, serving_path
from tilth.operators import feedback
from tilth.operators.advice import apply_prediction_guardrails
from tilth.operators.passes import cached, run_concurrently
from tilth.operators.requirements import requirements_by_measurement
from tilth.operators.statistics import TrainingStatistics
from tilth.session import default_settings
from tilth.sources import logs
from tilth.sources.keyed_table import KeyedTable
from tilth.sources.manifest import is_saved
from tilth.sources.storage import resolve_output_dir
from tilth.sources.tables import filter_complete_samples, read_samples, stream_table

# State grows with the number of users, so keep it on disk. Changelog checkpointing uploads only each batch's changes.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _run_streaming_query(
    stream_df: DataFrame,
    sink: Callable[[DataFrame], None],
    checkpoint_dir: str,
    interval: str | None,
    settings: Mapping[str, str] | None = None,
) -> None:
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    # A streaming query copies the session config when it starts.
    with default_settings(stream_df.sparkSession, settings or {}):
        query = writer.foreachBatch(lambda batch_df, _: sink(batch_df)).start()
    query.awaitTermination()


def _upsert_totals(
    agg_df: DataFrame,
    path: str,
    key: tuple[str, ...],
    interval: str | None,
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Upsert a streaming aggregate. The state store holds the totals, so a replayed batch writes the same rows."""
    table = KeyedTable(
        agg_df.sparkSession, path, agg_df.schema.toNullable().toDDL(), key
    )
    _run_streaming_query(agg_df, table.upsert, f"{path}_progress", interval, settings)
    return table.read()


def stream_feedback_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Log incoming farmer interactions and derive implicit ratings from plant and reject actions."""
    out_dir = resolve_output_dir(spark, out_dir)
    key = ["interaction_id"]
    interaction_log = logs.interaction_log(spark, out_dir)
    rating_log = logs.rating_log(spark, out_dir)

    def write_batch(batch_df: DataFrame) -> None:
        with cached(batch_df.dropDuplicates(key)) as deduped_df:
            interactions_df = interaction_log.unseen(
                feedback.loggable_interactions(deduped_df), key, same_time=True
            )
            ratings_df = rating_log.unseen(
                feedback.derive_implicit_ratings(deduped_df), key, same_time=True
            )
            run_concurrently(
                lambda: interaction_log.append(interactions_df),
                lambda: rating_log.append(ratings_df),
            )

    stream_df = stream_table(spark, data_dir, "interactions", files_per_batch)
    _run_streaming_query(
        stream_df, write_batch, f"{interaction_log.path}_progress", interval
    )
    return rating_log.read().select(
        "interaction_id", "user_id", "crop", "rating", "rating_type", "rated_at"
    )


def stream_rating_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain global, per-crop and per-user rating aggregates in the ``rating_totals`` table."""
    agg_df = feedback.aggregate_ratings(
        stream_table(spark, data_dir, "crop_ratings", files_per_batch)
    )
    path = f"{resolve_output_dir(spark, out_dir)}/rating_totals"
    return _upsert_totals(
        agg_df, path, ("scope", "name"), interval, ROCKSDB_STATE_STORE_CONF
    )


def stream_crop_requirements(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the ``live_requirements`` table as samples arrive, without rereading earlier samples."""
    agg_df = requirements_by_measurement(
        stream_table(spark, data_dir, "soil_samples", files_per_batch)
    )
    path = f"{resolve_output_dir(spark, out_dir)}/live_requirements"
    return _upsert_totals(agg_df, path, ("crop", "measurement"), interval)


def _load_or_fit_scoring_artifacts(
    spark: SparkSession, data_dir: str, out_dir: str
) -> tuple[Classifier, TrainingStatistics]:
    """Load the classifier and training statistics, fitting only if missing to keep scores stable across restarts."""
    statistics_path = f"{out_dir}/training_statistics"

    def load_or_fit_classifier() -> Classifier:
        if not Classifier.is_saved(spark, serving_path(out_dir)):
            publish_serving_model(
                filter_complete_samples(read_samples(spark, data_dir)), out_dir
            )
        return Classifier.load(spark, serving_path(out_dir))

    def load_or_fit_statistics() -> TrainingStatistics:
        if not is_saved(spark, statistics_path):
            TrainingStatistics.fit(read_samples(spark, data_dir)).save(
                spark, statistics_path
            )
        return TrainingStatistics.load(spark, statistics_path)

    return run_concurrently(load_or_fit_classifier, load_or_fit_statistics)


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score incoming requests, reduce confidence for outliers and append the results to the advice log."""
    out_dir = resolve_output_dir(spark, out_dir)
    key = ["request_id"]
    classifier, training_stats = _load_or_fit_scoring_artifacts(
        spark, data_dir, out_dir
    )
    log = logs.get_advice_log(spark, out_dir)

    def score_batch(batch_df: DataFrame) -> None:
        new_requests_df = log.unseen(batch_df.dropDuplicates(key), key, same_time=True)
        log.append(
            apply_prediction_guardrails(
                classifier.predict(new_requests_df, "request_id"), training_stats
            )
        )

    df = stream_table(spark, data_dir, "farm_requests", files_per_batch)
    _run_streaming_query(
        df.select(*key, "requested_at", *MEASUREMENTS),
        score_batch,
        f"{log.path}_progress",
        interval,
    )
    return log.read().drop("requested_at")
