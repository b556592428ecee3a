"""Exactly-once ingestion of farmers' star ratings and new reactions into the logs under an output directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.operators import feedback
from tilth.sources import logs, schemas
from tilth.sources.journal import Journal
from tilth.sources.storage import checkpoint

logger = logging.getLogger(__name__)

_SUBMISSION_COLUMNS = ("user_id", "crop", "rating", "interaction_id", "rated_at")
_DUPLICATE_BATCH_SIZE = 65_536


def rating_journal(spark: SparkSession, out_dir: str) -> Journal:
    """Return the journal of receipts for all submitted ratings. Accepted ratings are written to the rating log."""

    def select_accepted(receipts: DataFrame) -> DataFrame:
        return receipts.where("accepted").selectExpr(
            "*", "'explicit' AS rating_type", "false AS added"
        )

    targets = {logs.get_submitted_rating_log(spark, out_dir): select_accepted}
    return Journal(
        spark,
        f"{out_dir}/rating_receipts",
        schemas.RECEIPTS_SCHEMA,
        "submission",
        targets,
        "submission",
    )


def _with_submission_key(submissions: DataFrame, series: str | None) -> DataFrame:
    """Add the ``submission`` key: a hash of the row and its ``series``, plus its sequence number among duplicates."""
    payload = F.struct(
        F.lit(series or "").alias("series"),
        *(F.col(c).cast("string").alias(c) for c in _SUBMISSION_COLUMNS),
    )
    numbered = (
        submissions.groupBy(*_SUBMISSION_COLUMNS)
        .count()
        .withColumn(
            "first", F.expr(f"explode(sequence(1, count, {_DUPLICATE_BATCH_SIZE}))")
        )
        .withColumn(
            "copy",
            F.expr(
                f"explode(sequence(first, least(first + {_DUPLICATE_BATCH_SIZE - 1}, count)))"
            ),
        )
    )
    return numbered.select(
        F.concat_ws("/", F.md5(F.to_json(payload)), "copy").alias("submission"),
        *_SUBMISSION_COLUMNS,
    )


def ingest_ratings(
    submissions: DataFrame, out_dir: str, series: str | None = None
) -> DataFrame:
    """Append a batch's new, valid star ratings to the log and return a receipt for every submission.

    A submission is keyed by its five columns and its sequence number among duplicates in the batch. Batches may
    therefore overlap and be split anywhere except between duplicates. Submissions in different ``series`` are distinct.
    """
    spark = submissions.sparkSession
    log = logs.rating_log(spark, out_dir)
    keyed = checkpoint(_with_submission_key(submissions, series))
    min_ts, max_ts = keyed.selectExpr(
        "string(min(rated_at))", "string(max(rated_at))"
    ).first()
    time_filter = F.col("rated_at").between(
        *(F.lit(ts).cast("timestamp_ntz") for ts in (min_ts, max_ts))
    )
    journal = rating_journal(spark, out_dir)
    receipts = journal.take_in(
        keyed,
        lambda df: feedback.build_receipts(checkpoint(df), log.size()),
        time_filter,
    )
    log_size, milestone_count = receipts.selectExpr(
        "max(total_ratings)", "count_if(at_milestone)"
    ).first()
    logger.info(
        "The batch brings the rating log to %s rows and reaches %d milestones.",
        log_size,
        milestone_count,
    )
    return receipts.drop("submission")


def ingest_reactions(reactions: DataFrame, out_dir: str) -> DataFrame:
    """Assign IDs and timestamps to new reactions and log them along with their implicit ratings.

    Rows are deduplicated on the required, client-supplied ``submission_key``. Returns each key's
    ``interaction_id`` and ``logged_at``, which are assigned on first ingestion and never change.
    """
    spark = reactions.sparkSession
    key = "submission_key"

    def add_id_and_timestamp(df: DataFrame) -> DataFrame:
        timestamped = df.withColumn("logged_at", F.localtimestamp())
        interaction_id = F.concat_ws(
            "_", F.lit("INT"), F.date_format("logged_at", "yyyyMMddHHmmss"), F.md5(key)
        )
        return timestamped.withColumn("interaction_id", interaction_id)

    targets = {
        logs.interaction_log(spark, out_dir): feedback.loggable_interactions,
        logs.rating_log(
            spark, out_dir
        ): lambda entries: feedback.derive_implicit_ratings(
            entries.where("user_id != ''")
        ),
    }
    schema = f"{schemas.NEW_REACTIONS_SCHEMA}, logged_at timestamp_ntz, interaction_id string"
    journal = Journal(
        spark, f"{out_dir}/reaction_journal", schema, key, targets, "interaction_id"
    )
    keyed = reactions.withColumn(
        key, F.coalesce(key, F.raise_error(f"Every reaction needs a {key}."))
    )
    deduplicated = schemas.conform_to_schema(
        keyed, schemas.NEW_REACTIONS_SCHEMA
    ).dropDuplicates([key])
    return journal.take_in(deduplicated, add_id_and_timestamp).select(
        key, "interaction_id", "logged_at"
    )
