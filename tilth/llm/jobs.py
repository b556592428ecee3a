"""Corpus jobs. Each takes a Spark session and a data directory, and processes every row of its input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.llm import packing
from tilth.llm.block_search import quantize, top_k
from tilth.llm.byte_bpe import ByteBpe
from tilth.llm.chat import format_conversations
from tilth.llm.columns import in_fold
from tilth.llm.language import fit_language_model, with_language
from tilth.llm.piece_bpe import PieceBpe
from tilth.llm.prefix_trie import build_trie, build_trie_steps
from tilth.llm.quality import fit_quality_model, build_labelled_examples, with_quality
from tilth.llm.secret_scan import BASE_RULES, find_secrets
from tilth.llm.simhash import find_near_duplicate_groups
from tilth.llm.spelling import count_words, group_variants, extract_words
from tilth.llm.syncmers import with_fingerprints
from tilth.llm.tables import read_corpus_table, read_documents
from tilth.llm.token_ledger import TokenLedger, count_tokens, insert_deltas
from tilth.llm.tokenizing import token_count, vocabulary_path
from tilth.llm.word_bpe import WordBpe
from tilth.sources.sinks import write_table
from tilth.sources.storage import resolve_output_dir

BYTE_BPE_VOCAB_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_BPE_VOCAB_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 1


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicate and prefix conversations, then render the rest with their loss mask spans."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def index_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct conversation prefix with the savings from caching it and its trie descendants."""
    return build_trie(
        build_trie_steps(read_corpus_table(spark, data_dir, "conversations"))
    ).summary()


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in each document without exposing their values.

    ``spans`` lists the matches of all rules as kind:start:end. ``base_sha256`` is a hash of the base rules' spans.
    """
    secrets = F.col("secrets")
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(secrets, lambda span: span.kind.isin(*kinds))

    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(_format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        _format_spans(secrets).alias("spans"),
    )


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's syncmer anchors, which can be used to align edited versions of it."""
    return with_fingerprints(read_documents(spark, data_dir)).select(
        "doc_id", "anchors"
    )


def search_embeddings(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Find the nearest neighbors by quantized inner product for each embedding whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        F.col("vec_id").alias("id"), quantize("embedding").alias("weights")
    )
    return top_k(vectors.where("id % 100 = 0"), vectors, count).withColumnRenamed(
        "id", "vec_id"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash and the smallest id in its connected component of near duplicates."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def group_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each long, repeated word to the much more frequent word that it is likely a misspelling of."""
    return group_variants(count_words(extract_words(read_documents(spark, data_dir))))


def _round_trip_digests(docs: DataFrame, tokenizer: ByteBpe | PieceBpe) -> DataFrame:
    return docs.select("doc_id", tokenizer.round_trip("text").alias("coded")).select(
        "doc_id",
        token_count("coded.ids").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def round_trip_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE; return the token count and both SHA-256 digests."""
    tokenizer = ByteBpe.load(vocabulary_path(BYTE_BPE_VOCAB_FILE, tokenizer_dir))
    return _round_trip_digests(read_documents(spark, data_dir), tokenizer)


def round_trip_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece; return the token count and both SHA-256 digests."""
    tokenizer = PieceBpe.load(vocabulary_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir))
    return _round_trip_digests(read_documents(spark, data_dir), tokenizer)


def plan_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign documents to training sequences with best-fit bin packing, chunking any that are too long."""
    tokenizer = WordBpe.load(vocabulary_path(WORD_BPE_VOCAB_FILE, tokenizer_dir))
    return packing.manifest(
        read_documents(spark, data_dir), tokenizer, END_OF_DOCUMENT_ID
    )


def write_sequences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack the documents and write the training sequences with their document boundaries."""
    tokenizer = WordBpe.load(vocabulary_path(WORD_BPE_VOCAB_FILE, tokenizer_dir))
    chunks = packing.chunk_documents(
        read_documents(spark, data_dir), tokenizer, END_OF_DOCUMENT_ID
    )
    return write_table(
        packing.assemble_sequences(packing.pack_chunks(chunks)),
        f"{resolve_output_dir(spark, out_dir)}/sequences",
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with a quarter of the documents held out, then score every document."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold("doc_id", 4, 2)
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    scored = with_quality(
        docs, fit_quality_model(build_labelled_examples(docs.where(~held_out), labels))
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, holding out a third of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold("doc_id", 3, 1)
    predictions = with_language(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        F.expr("language.lang AS lang_pred"),
        "language.score",
        "language.spans",
    )


def add_token_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch: str = "first",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Commit token counts to the ledger as one batch, skipping an existing batch name; return the ledger totals."""
    tokenizer = ByteBpe.load(vocabulary_path(BYTE_BPE_VOCAB_FILE, tokenizer_dir))
    ledger = TokenLedger(spark, f"{resolve_output_dir(spark, out_dir)}/token_ledger")
    ledger.commit(
        batch, insert_deltas(count_tokens(read_documents(spark, data_dir), tokenizer))
    )
    return ledger.totals()
