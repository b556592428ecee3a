"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. Every stage except
the last preserves the input schema, including any extra columns. Empty input produces empty output, and texts
are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilth.llm import packing
from tilth.llm.jobs import END_OF_DOCUMENT_ID, WORD_BPE_VOCAB_FILE
from tilth.llm.language import fit_language_model, filter_by_language_score
from tilth.llm.quality import (
    fit_quality_model,
    filter_by_quality_score,
    build_labelled_examples,
)
from tilth.llm.secret_scan import redact_secrets
from tilth.llm.simhash import drop_near_duplicates
from tilth.llm.tables import read_corpus_table, read_documents
from tilth.llm.tokenizing import vocabulary_path
from tilth.llm.word_bpe import WordBpe
from tilth.sources.sinks import write_table
from tilth.sources.storage import make_scratch_dir


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the documents labelled with ``lang`` and keep those in a recognized language.

    Drops texts that are null, empty, contain no letters or have no dominant language. A document does not need
    its own ``lang`` label to pass, and duplicate rows get the same result. If no document is labelled, all are
    kept and a warning is logged.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier using the ``labels`` table and keep the documents it predicts as good.

    Null text is scored as an empty string, and duplicate rows get the same result. If no document is labelled
    bad, all are kept.
    """
    return filter_by_quality_score(
        docs,
        fit_quality_model(
            build_labelled_examples(docs, read_corpus_table(spark, sf_dir, "labels"))
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) from each group of near duplicates.

    Exact duplicate rows are also removed, and null and blank texts form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars``. No rows are dropped, and null or secret-free texts are unchanged."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into training sequences. Null or empty text yields only the end-of-document id."""
    return packing.manifest(
        docs, WordBpe.load(vocabulary_path(WORD_BPE_VOCAB_FILE)), END_OF_DOCUMENT_ID
    )


STAGES = [
    ("language_id", filter_languages),
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents and return the packing manifest.

    Each stage's output is written as Parquet under the stage name, in ``out_dir`` or, by default, a new directory
    next to the checkpoints. The next stage reads it back, so losing an executor never recomputes an earlier stage.
    """
    docs = read_documents(spark, sf_dir)
    base_dir = out_dir or make_scratch_dir(spark)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs
