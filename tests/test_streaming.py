"""Tests that streaming jobs match a single batch run regardless of micro-batch boundaries, failures and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.sql_twins import SQL_BY_JOB
from tests.support import (
    MEASUREMENT_COLUMNS,
    assert_same_rows,
    read_complete_samples,
    read_pandas,
    read_records,
    run_sql,
    nearest_crops_hit_rate,
    write_input_table,
)
from tilth.plans import feedback_sql
from tilth.sources import logs
from tilth.sources.keyed_table import KeyedTable
from tilth.streaming import jobs


def run_with_restart(spark, job, table, rows, data_dir, out, monkeypatch, patch_target):
    """Run the job over three files, restarting after one failure between a micro-batch's write and its commit."""
    write_input_table(data_dir, table, rows[0::3], "part-0")
    job(spark, data_dir, out)
    write_input_table(data_dir, table, rows[1::3], "part-1")
    write_input_table(data_dir, table, rows[2::3], "part-2")
    sink_class, method_name = patch_target
    original_write = getattr(sink_class, method_name)

    def write_then_fail(*args):
        original_write(*args)
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(sink_class, method_name, write_then_fail)
        job(spark, data_dir, out, files_per_batch=1)
    return job(spark, data_dir, out, files_per_batch=1).toArrow()


@pytest.mark.parametrize(
    "job, table",
    [
        (jobs.stream_rating_counts, "crop_ratings"),
        (jobs.stream_crop_requirements, "soil_samples"),
    ],
)
def test_aggregates_do_not_double_count_replayed_batch(
    spark, odd, out, tmp_path, monkeypatch, job, table
):
    rows = read_records(odd, table)
    patch_target = (KeyedTable, "upsert")
    result = run_with_restart(
        spark, job, table, rows, str(tmp_path), out, monkeypatch, patch_target
    )
    assert_same_rows(result, run_sql(odd, SQL_BY_JOB[job]))
    assert any(Path(out).rglob("*.changelog")) == (job is jobs.stream_rating_counts)
    assert not any(spark.conf.get(key, None) for key in jobs.ROCKSDB_STATE_STORE_CONF)


def test_stream_with_trigger_interval_picks_up_new_files(spark, odd, out, tmp_path):
    job = jobs.stream_rating_counts
    rows = read_records(odd, "crop_ratings")
    data_dir = write_input_table(tmp_path, "crop_ratings", rows[:50])
    source_dir = tmp_path / "crop_ratings.parquet"
    write_input_table(tmp_path, "crop_ratings", rows[50:], "_arriving")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, spark, data_dir, out, interval="1 second")
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            (source_dir / "_arriving.parquet").rename(source_dir / "part-1.parquet")
            query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(future.result().toArrow(), run_sql(odd, SQL_BY_JOB[job]))


def test_interactions_are_logged_and_rated_exactly_once(
    spark, odd, out, tmp_path, monkeypatch
):
    job = jobs.stream_feedback_ratings
    rows = read_records(odd, "interactions")
    result = run_with_restart(
        spark,
        job,
        "interactions",
        rows,
        str(tmp_path),
        out,
        monkeypatch,
        (logs.AppendOnlyLog, "append"),
    )
    assert_same_rows(result, run_sql(odd, SQL_BY_JOB[job]))
    logged_df = logs.interaction_log(spark, out).read()
    assert_same_rows(logged_df.toArrow(), run_sql(odd, feedback_sql.INTERACTION_LOG))


def test_requests_are_scored_exactly_once_and_consistently_across_restarts(
    spark, odd, out, tmp_path, monkeypatch
):
    job = jobs.stream_score_requests
    rows = read_records(odd, "farm_requests")
    data_dir = write_input_table(
        tmp_path, "soil_samples", read_records(odd, "soil_samples")
    )
    result = run_with_restart(
        spark,
        job,
        "farm_requests",
        rows,
        data_dir,
        out,
        monkeypatch,
        (logs.AppendOnlyLog, "append"),
    )
    assert_same_rows(result, job(spark, data_dir).toArrow())
    assert sorted(result["request_id"].to_pylist()) == sorted(
        {row["request_id"] for row in rows}
    )


def test_streamed_recommendations_are_plausible_and_lower_confidence_for_outliers(
    spark, medium
):
    recs = (
        jobs.stream_score_requests(spark, medium)
        .toPandas()
        .set_index("request_id")
        .sort_index()
    )
    requests = (
        read_pandas(medium, "farm_requests")
        .drop_duplicates("request_id")
        .set_index("request_id")
        .sort_index()
    )
    samples = read_pandas(medium, "soil_samples")[MEASUREMENT_COLUMNS]
    is_complete = requests[MEASUREMENT_COLUMNS].notna().all(axis=1)
    is_outlier = (
        (requests[MEASUREMENT_COLUMNS] - samples.mean()).abs() / samples.std() > 2.5
    ).any(axis=1)
    assert recs.unusual.equals(is_outlier)
    assert recs.adjusted_confidence.to_numpy() == pytest.approx(
        (recs.confidence * (1 - 0.3 * is_outlier)).to_numpy()
    )
    assert set(recs.recommended_crop[~is_complete]) == {"Unknown"} and set(
        recs.confidence[~is_complete]
    ) == {0}
    assert (
        nearest_crops_hit_rate(
            read_complete_samples(medium),
            requests[is_complete],
            recs.recommended_crop[is_complete],
        )
        >= 0.8
    )
