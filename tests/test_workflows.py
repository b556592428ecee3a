"""Tests of jobs that read the stored output of other jobs."""

from datetime import datetime
from unittest.mock import Mock

import pandas as pd
import pytest

from tests.support import read_pandas, write_input_table
from tilth.cli import main
from tilth.plans import feedback, requirements
from tilth.sources import logs
from tilth.sources.tables import filter_complete_samples, read_samples

KEY_COLUMNS = ["source", "source_id", "line_no"]


def test_query_reads_latest_stored_database(spark, small, odd, out, capsys):
    count_args = [
        "query_crop_database",
        "--database",
        out,
        "--sql",
        "SELECT count(*) AS samples FROM crops",
    ]
    assert main(count_args) == 1 and "holds no crop database" in capsys.readouterr().err
    for data_dir in (small, odd):
        requirements.build_crop_database(spark, data_dir, out)
        assert (
            main(count_args) == 0
            and f" {len(read_pandas(data_dir, 'soil_samples'))}|"
            in capsys.readouterr().out
        )


def test_database_accepts_only_read_only_queries(spark, odd, out):
    requirements.build_crop_database(spark, odd, out)
    for sql in (
        "INSERT INTO crops SELECT * FROM crops",
        f"INSERT OVERWRITE DIRECTORY '{out}/crops' USING parquet SELECT 1",
        f"WITH one AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{out}/crops' USING parquet SELECT * FROM one",
        f"FROM crops INSERT OVERWRITE DIRECTORY '{out}/crops' USING parquet SELECT 1",
        f"CREATE TABLE copy USING parquet LOCATION '{out}/crops' AS SELECT 1",
        "EXECUTE IMMEDIATE 'DROP VIEW crops'",
        "BEGIN DROP VIEW crops; END",
        "SELECT 1; DROP VIEW crops",
        "SET spark.sql.ansi.enabled = false",
        "SELECT TRANSFORM(n) USING 'cat' FROM crops",
        "SELECT (SELECT java_method('java.lang.System', 'nanoTime'))",
    ):
        with pytest.raises(ValueError, match="answers only queries"):
            requirements.query_crop_database(spark, None, out, sql)
    sql = "-- insert nothing\nWITH it AS (FROM crops) SELECT count(*), 'DROP' FROM it WHERE 1 IN (SELECT 1);\n"
    assert requirements.query_crop_database(spark, None, out, sql).first()[0] == len(
        read_pandas(odd, "soil_samples")
    )


def test_rating_batch_is_logged_exactly_once_after_interruption(
    spark, out, tmp_path, monkeypatch
):
    rating = {
        "crop": "rice",
        "rating": 4.0,
        "rating_type": "explicit",
        "rated_at": datetime(2024, 5, 1),
    }
    data_dir = write_input_table(
        tmp_path, "crop_ratings", [rating] * 30 + [rating | {"rating": 4.5}]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(logs.AppendOnlyLog, "append", Mock(side_effect=InterruptedError))
        feedback.submit_ratings(spark, data_dir, out, "monday")
    for batch, log_size, milestones in (
        ("monday", 30, []),
        ("monday", 30, []),
        ("tuesday", 60, [50]),
    ):
        receipts = feedback.submit_ratings(spark, data_dir, out, batch).collect()
        assert {row.total_ratings for row in receipts} == {
            None,
            *range(log_size - 29, log_size + 1),
        }
        assert [row.total_ratings for row in receipts if row.at_milestone] == milestones
        assert logs.rating_log(spark, out).read().count() == log_size
