"""Tests that ingesting a batch does not recount or shuffle previously logged rows."""

import shutil
from datetime import datetime
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support import stopped_at
from tilth.operators import bounded
from tilth.operators.bounded import create_local_df
from tilth.operators.intake import ingest_ratings
from tilth.session import default_settings
from tilth.sources import logs
from tilth.sources.journal import Journal
from tilth.sources.manifest import Manifest
from tilth.sources.schemas import TABLE_SCHEMAS

TIMESTAMPED_SCHEMA = "id int, at timestamp_ntz"


def make_timestamped_df(spark, *ids):
    return create_local_df(
        spark,
        [(row_id, datetime(2024, 1 + row_id % 2, 5)) for row_id in ids],
        TIMESTAMPED_SCHEMA,
    )


@pytest.fixture
def log(spark, out):
    log = logs.AppendOnlyLog(spark, f"{out}/log", TIMESTAMPED_SCHEMA, "at")
    assert log.size() == 0
    log.append(make_timestamped_df(spark, 1, 2))
    assert log.size() == 2
    return log


def test_append_updates_size_and_keys_without_reading_the_log(spark, log, monkeypatch):
    new_df = log.unseen(make_timestamped_df(spark, 1, 2, 3), ["id"], same_time=True)
    monkeypatch.setattr(
        logs.AppendOnlyLog,
        "_load",
        Mock(side_effect=AssertionError("The log was read.")),
    )
    for batch_df, expected_size in (
        (new_df, 3),
        (make_timestamped_df(spark), 3),
        (make_timestamped_df(spark, 4, 4), 5),
    ):
        log.append(batch_df)
        assert log.size() == expected_size
    assert [
        row.id
        for row in log.unseen(
            make_timestamped_df(spark, 3, 4, 5), ["id"], same_time=True
        ).collect()
    ] == [5]


@pytest.mark.parametrize(
    ("stop", "size"),
    [
        ((Manifest, "commit", 1), 2),
        ((logs.AppendOnlyLog, "_write"), 2),
        ((Manifest, "commit", 2), 3),
    ],
)
def test_size_is_correct_after_interrupted_append(spark, log, stop, size):
    with stopped_at(*stop):
        log.append(make_timestamped_df(spark, 3))
    log.append(make_timestamped_df(spark, 4))
    assert log.size() == log.read().count() == size + 1


def test_size_resets_when_log_is_deleted(spark, log):
    shutil.rmtree(log.path)
    assert log.size() == 0
    log.append(make_timestamped_df(spark, 7))
    assert log.size() == 1


def test_later_ratings_are_numbered_without_reading_the_log(spark, out, monkeypatch):
    def ingest_and_get_total(day):
        rating = ("ann", "rice", 4.0, "explicit", None, datetime(2024, 1, day))
        return (
            ingest_ratings(
                create_local_df(spark, [rating], TABLE_SCHEMAS["crop_ratings"]), out
            )
            .first()
            .total_ratings
        )

    assert ingest_and_get_total(1) == 1
    monkeypatch.setattr(
        logs.AppendOnlyLog,
        "_load",
        Mock(side_effect=AssertionError("The log was read.")),
    )
    assert ingest_and_get_total(2) == 2


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10, True), (1, False)])
def test_only_small_batches_are_broadcast_when_joining_existing_rows(
    spark, out, monkeypatch, capsys, limit, is_broadcast
):
    def check_join_strategy(df):
        df.explain("formatted")
        assert ("BroadcastHashJoin LeftSemi" in capsys.readouterr().out) == is_broadcast
        return df

    monkeypatch.setattr(bounded, "MAX_BROADCAST_ROWS", limit)
    log = logs.AppendOnlyLog(spark, f"{out}/log", TIMESTAMPED_SCHEMA, "at")
    journal = Journal(
        spark,
        f"{out}/journal",
        TIMESTAMPED_SCHEMA,
        "id",
        {log: lambda entries_df: entries_df},
        "id",
    )
    journal.take_in(make_timestamped_df(spark, 1, 2, 3), lambda new_df: new_df)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert [
            row.id
            for row in check_join_strategy(
                log.unseen(make_timestamped_df(spark, 3, 4), ["id"])
            ).collect()
        ] == [4]
        assert sorted(
            row.id
            for row in journal.take_in(
                make_timestamped_df(spark, 3, 4), check_join_strategy
            ).collect()
        ) == [3, 4]
    assert sorted(row.id for row in log.read().collect()) == [1, 2, 3, 4]
