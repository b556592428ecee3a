"""Tests for token totals under inserts, deletes, updates, replays and interrupted commits."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, with_extra_columns
from tests.support import read_records, stopped_at
from tilth.llm import jobs
from tilth.llm.token_ledger import (
    TokenLedger,
    count_tokens,
    delete_deltas,
    insert_deltas,
    update_deltas,
)
from tilth.operators.bounded import create_local_df
from tilth.session import default_settings
from tilth.sources.manifest import Manifest


def make_counts_df(spark, rows):
    return create_local_df(
        spark, rows, "source string, lang string, tokenizer string, n_tokens long"
    )


def reference_totals(rows):
    doc_counts = Counter(row[:3] for row in rows)
    token_counts = Counter()
    for *group, n_tokens in rows:
        token_counts[tuple(group)] += n_tokens
    return {(*group, doc_counts[group], token_counts[group]) for group in doc_counts}


def test_totals_match_full_recount_after_every_batch(spark, out):
    rng = random.Random(9)
    corpus = []
    ledger = TokenLedger(spark, out, snapshot_every=2)

    def generate_rows(size):
        key_values = ["web", "wiki", None], ["en", None], ["1", "2"]
        return [(*map(rng.choice, key_values), rng.randrange(99)) for _ in range(size)]

    for batch_id in range(5):
        deleted = corpus[:6]
        before = corpus[6:10]
        inserted = generate_rows(14)
        after = generate_rows(len(before))
        corpus = [*corpus[10:], *after, *inserted]
        updates = update_deltas(
            make_counts_df(spark, before), make_counts_df(spark, after)
        )
        assert ledger.commit(
            batch_id,
            insert_deltas(make_counts_df(spark, inserted)),
            delete_deltas(make_counts_df(spark, deleted)),
            updates,
        )
        assert not TokenLedger(spark, out).commit(
            batch_id // 2, insert_deltas(make_counts_df(spark, inserted))
        )
        assert set(ledger.totals().collect()) == reference_totals(corpus)
        assert len({Path(file).parent for file in ledger.totals().inputFiles()}) <= 2
    ledger.commit("clear-all", delete_deltas(make_counts_df(spark, corpus)))
    assert ledger.totals().collect() == [] and ledger.batches() == [
        *"01234",
        "clear-all",
    ]


def test_interrupted_commit_is_applied_only_on_retry(spark, out):
    ledger = TokenLedger(spark, out)
    deltas = insert_deltas(make_counts_df(spark, [("web", "en", "1", 5)]))
    with stopped_at(Manifest, "commit"):
        ledger.commit("day-1", deltas)
    assert ledger.totals().collect() == []
    with default_settings(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        assert ledger.commit("day-1", deltas) and not ledger.commit("day-1", deltas)
    assert (
        ledger.totals().collect() == [("web", "en", "1", 1, 5)]
        and len([*Path(out).rglob("_SUCCESS")]) == 1
    )
    with pytest.raises(ValueError, match="named by"):
        ledger.commit("../elsewhere", deltas)


def test_edge_case_documents_are_counted_per_tokenizer_version(
    spark, out, byte_bpe, word_bpe, byte_ids, word_ids
):
    texts = EDGE_CASE_TEXTS * 2
    ledger = TokenLedger(spark, out)
    nulls = [None] * len(texts)
    docs = with_extra_columns(
        make_documents_df(spark, texts, nulls, nulls), "tokenizer", "n_tokens", "tokens"
    )
    ledger.commit("nothing", insert_deltas(count_tokens(docs.limit(0), byte_bpe)))
    ledger.commit(
        "both",
        insert_deltas(count_tokens(docs, byte_bpe)),
        insert_deltas(count_tokens(docs, word_bpe)),
    )
    assert set(ledger.totals().collect()) == {
        (
            "web",
            None,
            tokenizer.version,
            len(texts),
            sum(len(reference_encode(text)) for text in texts),
        )
        for tokenizer, reference_encode in ((byte_bpe, byte_ids), (word_bpe, word_ids))
    }


def test_job_is_idempotent_per_batch(spark, small, out, byte_bpe, byte_ids):
    docs = read_records(small, "documents")
    rows = [
        (doc["source"], doc["lang"], byte_bpe.version, len(byte_ids(doc["text"])))
        for doc in docs
    ]
    for batch_id, num_batches in (("monday", 1), ("monday", 1), ("tuesday", 2)):
        assert set(
            jobs.add_token_counts(spark, small, out, batch_id).collect()
        ) == reference_totals(rows * num_batches)


def test_stream_failure_after_commit_counts_batch_exactly_once(
    spark, tmp_path, monkeypatch
):
    ledger = TokenLedger(spark, str(tmp_path / "ledger"))
    input_dir = str(tmp_path / "inbox")
    original_commit = TokenLedger.commit
    batch_df = spark.range(1, 4).selectExpr(
        "'web' AS source", "'en' AS lang", "'v1' AS tokenizer", "id AS n_tokens"
    )

    def append_batch_and_run_stream():
        batch_df.write.mode("append").parquet(input_dir)
        stream_df = spark.readStream.schema(batch_df.schema).parquet(input_dir)
        ledger.follow("crawl", insert_deltas(stream_df)).trigger(
            availableNow=True
        ).start().awaitTermination()

    def commit_then_fail(*args):
        original_commit(*args)
        raise OSError("lost before the progress was stored")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost before"
    ):
        patch.setattr(TokenLedger, "commit", commit_then_fail)
        append_batch_and_run_stream()
    append_batch_and_run_stream()
    assert ledger.batches() == ["crawl.0", "crawl.1"]
    assert ledger.totals().collect() == [("web", "en", "v1", 6, 12)]
