"""Tests that commits are atomic and do not rely on directory listings or Spark's _SUCCESS markers."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.support import stopped_at
from tilth.models import classifier, voting
from tilth.models.classifier import Classifier
from tilth.models.voting import NeighborVote
from tilth.operators.bounded import create_local_df
from tilth.session import default_settings
from tilth.sources import storage
from tilth.sources.keyed_table import KeyedTable
from tilth.sources.manifest import (
    Manifest,
    make_attempt_dir_name,
    restore_version,
    get_version_dir,
)
from tilth.sources.tables import filter_complete_samples, read_samples


@pytest.fixture(autouse=True)
def without_success_markers(spark):
    with default_settings(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        yield


def test_manifest_finds_latest_version_and_rejects_conflicting_commit(spark, out):
    manifest = Manifest(spark, out)
    for version in range(1, 20):
        assert manifest.version() == version - 1
        manifest.commit(version, note=f"é🌾 {version}")
    with pytest.raises(FileExistsError, match="another writer"):
        manifest.commit(19, note="late")
    assert manifest.state(19) == {"note": "é🌾 19"}


def test_keyed_table_works_without_success_markers(spark, out):
    table = KeyedTable(spark, out, "name string, total int", ("name",), max_segments=2)
    for total, name in enumerate("abab"):
        table.upsert(create_local_df(spark, [(name, total)], table.schema))
    assert sorted(table.read().collect()) == [("a", 2), ("b", 3)] and table.changes(
        3
    ).collect() == [("a", 2)]
    assert not any(Path(out).rglob("_SUCCESS"))


def test_file_existence_checks_per_upsert_grow_logarithmically(spark, out, monkeypatch):
    table = KeyedTable(spark, out, "name string", ("name",))
    files = {}
    exists_call_counts = []
    monkeypatch.setattr(
        KeyedTable, "_write", lambda _, df, batch: (make_attempt_dir_name(batch), 1)
    )
    monkeypatch.setattr(KeyedTable, "_resolved", lambda _, segments: segments)
    monkeypatch.setattr(
        storage, "publish_text", lambda _, path, text: files.setdefault(path, text)
    )
    monkeypatch.setattr(storage, "read_text", lambda _, path: files[path])
    monkeypatch.setattr(storage, "_on_file_system", None)
    for _ in range(200):
        monkeypatch.setattr(
            storage, "exists", Mock(side_effect=lambda _, path: path in files)
        )
        table.upsert(None)
        exists_call_counts.append(storage.exists.call_count)
        assert len(table.read()) <= table.max_segments
    assert exists_call_counts[19] == 10 and exists_call_counts[199] == 16


def test_previous_model_loads_after_failure_at_any_save_step(spark, odd, out):
    samples_df = filter_complete_samples(read_samples(spark, odd))
    old_model = Classifier.fit(samples_df, NeighborVote(3))
    new_model = Classifier.fit(samples_df.limit(9), NeighborVote(7))

    def load_model_summary():
        loaded = Classifier.load(spark, out)
        return (
            loaded.model.neighbors,
            loaded.encoder.scaler.row_count,
            loaded.model.voters.count(),
        )

    with stopped_at(storage, "publish_text"):
        old_model.save(spark, out)
    with pytest.raises(FileNotFoundError, match="Nothing is saved"):
        Classifier.load(spark, out)
    old_model.save(spark, out)
    serving_model = Classifier.load(spark, out)
    row_count = samples_df.count()
    write_steps = [
        (voting, "save_parameters"),
        (voting, "write_table"),
        (classifier, "save_parameters"),
    ]
    for step in [*write_steps, (storage, "publish_text")]:
        with stopped_at(*step):
            new_model.save(spark, out)
        assert load_model_summary() == (3, row_count, row_count)
    new_model.save(spark, out)
    assert (
        load_model_summary() == (7, 9, 9)
        and serving_model.model.voters.count() == row_count
    )
    restore_version(spark, out, 1)
    assert load_model_summary() == (3, row_count, row_count)
    with pytest.raises(FileNotFoundError, match="no version 4"):
        get_version_dir(spark, out, 4)
