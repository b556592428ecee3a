"""Tests for job inputs and outputs, idempotent reruns and recovery from interrupted writes."""

import shutil
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tests.sql_twins import SQL_BY_JOB
from tests.support import (
    assert_same_rows,
    read_pandas,
    read_records,
    read_csv_report,
    run_sql,
    stopped_at,
    write_input_table,
)
from tilth.operators.bounded import create_local_df
from tilth.plans import advice, exploration, feedback, requirements
from tilth.session import default_settings
from tilth.sources import logs, tables
from tilth.sources.keyed_table import KeyedTable
from tilth.sources.manifest import Manifest
from tilth.sources.storage import resolve_output_dir


@pytest.mark.parametrize(
    "job",
    [
        requirements.build_crop_database,
        requirements.export_crop_requirements,
        feedback.log_interactions,
        feedback.log_implicit_ratings,
        feedback.log_explicit_ratings,
        feedback.merge_latest_ratings,
    ],
)
def test_job_is_idempotent(spark, odd, out, job):
    job(spark, odd, out)
    assert_same_rows(job(spark, odd, out).toArrow(), run_sql(odd, SQL_BY_JOB[job]))


@pytest.mark.parametrize(
    "job, growing, fixed",
    [
        (feedback.log_interactions, "interactions", []),
        (feedback.log_implicit_ratings, "interactions", ["crop_ratings"]),
        (feedback.merge_latest_ratings, "crop_ratings", []),
    ],
)
def test_overlapping_incremental_loads_match_full_load(
    spark, odd, out, tmp_path, job, growing, fixed
):
    rows = read_records(odd, growing)
    third = len(rows) // 3
    for name, batch in (("first", rows[third:]), ("second", rows[: 2 * third])):
        for table in fixed:
            write_input_table(tmp_path / name, table, read_records(odd, table))
        result_df = job(spark, write_input_table(tmp_path / name, growing, batch), out)
    assert_same_rows(result_df.toArrow(), run_sql(odd, SQL_BY_JOB[job]))


@pytest.mark.parametrize(
    "job, log",
    [
        (feedback.log_interactions, "interaction_log"),
        (feedback.log_implicit_ratings, "rating_log"),
    ],
)
def test_uncommitted_files_from_killed_append_do_not_create_duplicates(
    spark, odd, out, tmp_path, job, log
):
    job(spark, odd, str(tmp_path / "whole"))
    # The output committer stages a finished task's files here until the job commits.
    staging_dir = (
        f"{out}/{log}/_temporary/0/task_202401010000_0001_m_000000/month=202401"
    )
    shutil.copytree(tmp_path / "whole" / log / "month=202401", staging_dir)
    assert_same_rows(job(spark, odd, out).toArrow(), run_sql(odd, SQL_BY_JOB[job]))


def test_expert_feedback_is_appended_on_every_run(spark, odd, out):
    initial_count = feedback.log_expert_feedback(spark, odd, out).count()
    assert feedback.log_expert_feedback(spark, odd, out).count() == 2 * initial_count


def test_create_logs_preserves_existing_logs(spark, odd, out):
    logged_count = feedback.log_implicit_ratings(spark, odd, out).count()
    logs.create_logs(spark, out)
    assert logs.rating_log(spark, out).read().count() == logged_count
    assert logs.interaction_log(spark, out).read().isEmpty()
    assert (
        read_csv_report(f"{out}/training_log").columns.tolist()
        == logs.training_log(spark, out).read().columns
    )


special_text_strategy = st.text(
    st.sampled_from(' ,"\\\r\n\t\0#é🌾a\N{BOM}\N{LINE SEPARATOR}'), max_size=6
)


@settings(deadline=None, database=None, max_examples=8, phases=[Phase.generate])
@given(texts=st.lists(special_text_strategy, min_size=100, max_size=100, unique=True))
def test_csv_log_round_trips_special_characters(spark, texts):
    log = logs.AppendOnlyLog(
        spark,
        resolve_output_dir(spark, None),
        "first string, at timestamp_ntz, last string",
        "at",
        "csv",
    )
    rows = [(text, datetime(2024, 3, 31, 2, 30, 0, 1), text) for text in texts]
    log.append(create_local_df(spark, rows, log.schema))
    assert sorted(log.read().collect()) == sorted(rows)


def test_interrupted_upsert_is_not_visible_until_retried(spark, out):
    table = KeyedTable(spark, out, "name string, total int", ("name",))
    table.upsert(create_local_df(spark, [("a", 1), ("b", 1)], table.schema))
    with stopped_at(Manifest, "commit"):
        table.upsert(
            updates_df := create_local_df(spark, [("b", 2), ("c", 2)], table.schema)
        )
    assert sorted(table.read().collect()) == [("a", 1), ("b", 1)]
    table.upsert(updates_df)
    assert sorted(table.read().collect()) == [("a", 1), ("b", 2), ("c", 2)]


def test_small_upserts_do_not_rewrite_large_segment(spark, out):
    def stat_parquet_files():
        return {path: path.stat() for path in Path(out).rglob("*.parquet")}

    table = KeyedTable(spark, out, "id long, total long", ("id",), max_segments=3)
    table.upsert(spark.range(100_000).selectExpr("id", "xxhash64(id) AS total"))
    initial_files = {
        path: (stat.st_size, stat.st_mtime_ns)
        for path, stat in stat_parquet_files().items()
    }
    for batch_id in range(6):
        table.upsert(
            create_local_df(
                spark, [(0, batch_id), (-1 - batch_id, batch_id)], table.schema
            ).coalesce(1)
        )
    assert all(
        (stat_parquet_files()[path].st_size, stat_parquet_files()[path].st_mtime_ns)
        == state
        for path, state in initial_files.items()
    )
    assert sum(stat.st_size for stat in stat_parquet_files().values()) < 1.05 * sum(
        size for size, _ in initial_files.values()
    )
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3
    assert dict(table.read().where("id <= 0").collect()) == {0: 5} | {
        -1 - batch_id: batch_id for batch_id in range(6)
    }
    assert table.read().count() == 100_006


def test_deduplication_reads_only_keys_from_matching_day_partitions(spark, tmp_path):
    log = logs.AppendOnlyLog(
        spark, str(tmp_path / "a log"), "id int, at timestamp_ntz", "at", "csv"
    )
    log.append(
        create_local_df(
            spark, [(day, datetime(2024, 3, day)) for day in range(1, 9)], log.schema
        )
    )
    batch_df = create_local_df(
        spark, [(5, datetime(2024, 3, 5)), (9, datetime(2024, 3, 5, 9))], log.schema
    )
    new_df = log.unseen(batch_df, ["id"], same_time=True)
    assert {Path(file).parent.name for file in new_df.inputFiles()} == {"day=20240305"}
    for file in Path(log.path).rglob("*.csv"):
        # Corrupted on purpose: an indexed file must not be parsed again.
        file.write_text("made up for the test")
    log.append(new_df)
    assert [row.id for row in new_df.collect()] == [9] and log.unseen(
        batch_df, ["id"], same_time=True
    ).isEmpty()


def make_timestamped_df(spark, *ids):
    return create_local_df(
        spark,
        [(row_id, datetime(2024, 1 + row_id // 10, 5)) for row_id in ids],
        "id int, at timestamp_ntz",
    )


def get_unseen_ids(log, *ids):
    return sorted(
        row.id
        for row in log.unseen(
            make_timestamped_df(log.spark, *ids), ["id"], same_time=True
        ).collect()
    )


def test_each_month_partition_is_listed_once_across_batches(
    spark, tmp_path, monkeypatch
):
    log = logs.AppendOnlyLog(
        spark, str(tmp_path / "log"), "id int, at timestamp_ntz", "at"
    )
    listed_paths = []
    original_load = logs.AppendOnlyLog._load
    monkeypatch.setattr(
        logs.AppendOnlyLog,
        "_load",
        lambda self, paths: listed_paths.extend(paths) or original_load(self, paths),
    )
    log.append(make_timestamped_df(spark, 0, 10))
    for batch_id in range(1, 4):
        assert get_unseen_ids(log, *range(batch_id + 1)) == [batch_id]
        log.append(make_timestamped_df(spark, batch_id, 10 + batch_id))
    assert get_unseen_ids(log, 3, 10, 13, 14, 20) == [14, 20]
    assert [Path(partition_dir).name for partition_dir in listed_paths] == [
        "month=202401",
        "month=202402",
    ]


@pytest.mark.parametrize(("failing", "still_new"), [("save", [2, 3]), ("parquet", [3])])
def test_index_and_log_stay_consistent_after_partial_write(
    spark, tmp_path, monkeypatch, failing, still_new
):
    log = logs.AppendOnlyLog(
        spark, str(tmp_path / "log"), "id int, at timestamp_ntz", "at"
    )
    log.append(make_timestamped_df(spark, 1))
    assert get_unseen_ids(log, 1, 2) == [2]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            f"pyspark.sql.readwriter.DataFrameWriter.{failing}",
            Mock(side_effect=OSError),
        )
        log.append(make_timestamped_df(spark, 2))
    assert get_unseen_ids(log, 1, 2, 3) == still_new


def test_exploration_writes_reports(spark, odd, out):
    samples = read_pandas(odd, "soil_samples")
    exploration.explore_samples_report(spark, odd, out)
    assert (
        dict(read_csv_report(f"{out}/missing_values").to_numpy())["*"]
        == samples.isna().sum().sum()
    )
    assert (
        read_csv_report(f"{out}/samples_per_crop").samples.sum()
        == samples.label.count()
    )
    assert set(read_csv_report(f"{out}/humidity_above_100").sample_id) == set(
        samples.sample_id[samples.humidity > 100]
    )
    means = read_csv_report(f"{out}/crop_means").set_index("crop").n
    assert means["rice"] == round(samples.n[samples.label == "rice"].mean(), 2)
    assert spark.read.parquet(f"{out}/explored_samples").count() == len(samples)
    assert (
        exploration.box_plot_outliers(spark, odd, out).count()
        == read_csv_report(f"{out}/box_plots").outliers.sum()
    )


def test_crop_column_is_resolved_by_name(spark, small, tmp_path):
    samples = read_pandas(small, "soil_samples")
    samples.rename(columns={"label": "crop"}).to_parquet(
        tmp_path / "soil_samples.parquet"
    )
    assert (
        requirements.export_crop_requirements(spark, str(tmp_path)).count()
        == samples.label.nunique()
    )
    samples.rename(columns={"label": "plant"}).to_parquet(
        tmp_path / "soil_samples.parquet"
    )
    with pytest.raises(ValueError, match="No crop column"):
        requirements.export_crop_requirements(spark, str(tmp_path))


def test_reads_samples_from_csv_without_ids(spark, tmp_path):
    lines = [
        "label,N,P,K,temperature,humidity,ph,rainfall",
        "rice,90,42,43,21,82,6.5,202",
        "tea,,1,2,3,4,5,6",
    ]
    (tmp_path / "soil_samples.csv").write_text("\n".join(lines))
    expected = [
        (0, 90, 42, 43, 21, 82, 6.5, 202, "rice"),
        (1, None, 1, 2, 3, 4, 5, 6, "tea"),
    ]
    assert tables.read_samples(spark, str(tmp_path)).collect() == expected


def test_generated_sample_ids_do_not_depend_on_file_splits(spark, tmp_path):
    (csv_dir := tmp_path / "soil_samples.csv").mkdir()
    for name, row_numbers in (("a", range(40)), ("b", range(40, 300))):
        lines = [
            "label,N,P,K,temperature,humidity,ph,rainfall",
            *(f"rice,{i},1,1,1,1,1,1" for i in row_numbers),
        ]
        (csv_dir / f"{name}.csv").write_text("\n".join(lines))
    for max_partition_bytes in ("900", "1m"):
        with default_settings(
            spark, {"spark.sql.files.maxPartitionBytes": max_partition_bytes}
        ):
            samples_df = (
                tables.read_samples_with_inferred_label(spark, str(tmp_path))
                .where("n % 2 = 0")
                .select("sample_id", "n")
            )
            assert sorted(samples_df.collect()) == [(i, i) for i in range(0, 300, 2)]


def test_falls_back_to_default_resources_when_table_is_missing(spark, tmp_path):
    write_input_table(
        tmp_path, "farm_requests", [{"request_id": 1, "limits": {"irrigation": False}}]
    )
    probs = [{"crop": "rice", "prob": 0.75}, {"crop": "maize", "prob": 0.25}]
    write_input_table(tmp_path, "request_scores", [{"request_id": 1, "probs": probs}])
    write_input_table(tmp_path, "interactions", [])
    data_dir = write_input_table(tmp_path, "crop_ratings", [])
    assert advice.hybrid_recommendations(spark, data_dir).collect() == [
        (1, "maize", 25.0, "constrained")
    ]


def test_output_dir_defaults_to_unique_path_under_checkpoint_dir(spark):
    assert resolve_output_dir(spark, None).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert resolve_output_dir(spark, None) != resolve_output_dir(spark, None)


def test_checkpoint_dir_is_required_outside_local_mode():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_output_dir(session, None)
    session.sparkContext.setCheckpointDir.assert_not_called()
    session.sparkContext.master = "local[2]"
    resolve_output_dir(session, None)
    session.sparkContext.setCheckpointDir.assert_called_once()
