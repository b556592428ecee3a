"""Jobs that derive crop requirements from the samples and query them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions import vectors
from tilth.operators import requirements as needs
from tilth.operators.bounded import collect_bounded, materialize
from tilth.operators.passes import run_concurrently
from tilth.operators.shortlists import (
    CROP_COLUMN_BY_VIEW,
    register_views,
    run_shortlists,
)
from tilth.sources.database import query_database
from tilth.sources.sinks import read_csv, write_csv, write_table
from tilth.sources.storage import resolve_output_dir
from tilth.sources.tables import (
    read_samples_with_inferred_label,
    read_requests,
    read_samples,
)

logger = logging.getLogger(__name__)

_SAMPLES_WITH_REQUIREMENTS_SQL = """
SELECT crops.*, n_avg, p_avg, k_avg, temp_avg, humidity_avg, ph_avg, rainfall_avg
FROM crops LEFT JOIN crop_requirements ON label = crop
"""


def _compute_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    return needs.crop_requirements(read_samples(spark, data_dir))


def build_crop_database(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``crops`` and ``crop_requirements``, register them as views and return their row and crop counts."""
    out_dir, samples = resolve_output_dir(spark, out_dir), read_samples(spark, data_dir)
    tables = run_concurrently(
        lambda: write_table(samples, f"{out_dir}/crops"),
        lambda: write_table(
            needs.crop_requirements(samples), f"{out_dir}/crop_requirements"
        ),
    )
    register_views(*tables)
    table_names = [
        table.tableName
        for table in spark.sql(
            f"SHOW TABLES LIKE '{'|'.join(CROP_COLUMN_BY_VIEW)}'"
        ).collect()
    ]
    count_sql = "SELECT '{0}' AS table_name, count(*) AS row_count, count(DISTINCT {1}) AS total_crops FROM {0}"
    return spark.sql(
        " UNION ALL ".join(
            count_sql.format(name, CROP_COLUMN_BY_VIEW[name])
            for name in sorted(set(table_names))
        )
    )


def query_crop_database(
    spark: SparkSession,
    data_dir: str | None,
    database: str | None = None,
    sql: str | None = None,
) -> DataFrame:
    """Run a SQL query against the stored ``crops`` and ``crop_requirements`` tables.

    The default query joins each sample to its crop's mean measurements. If no ``database`` path is given, the
    database is built from the samples first.
    """
    if not database:
        database = resolve_output_dir(spark, None)
        build_crop_database(spark, data_dir, database)
    return query_database(spark, database, sql or _SAMPLES_WITH_REQUIREMENTS_SQL)


def export_crop_requirements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the per-crop summary ``crop_requirements_summary`` as CSV, then read it back and return it.

    The crop column in the samples may be named ``label`` or ``crop``.
    """
    path = f"{resolve_output_dir(spark, out_dir)}/crop_requirements_summary"
    summary = materialize(
        needs.crop_requirements(
            read_samples_with_inferred_label(spark, data_dir, ("label", "crop"))
        )
    )
    write_csv(summary, path)
    exported_df = read_csv(spark, path, summary.schema)
    written_count, read_count = run_concurrently(
        summary.count, lambda: len(collect_bounded(exported_df, "crops"))
    )
    if read_count != written_count:
        raise OSError(
            f"Wrote {written_count} crops to {path} but read back {read_count}."
        )
    logger.info("Exported the requirements of %d crops to %s", read_count, path)
    return exported_df


def crop_shortlists(
    spark: SparkSession, data_dir: str, shortlist: str | None = None
) -> DataFrame:
    """Return the crop shortlists for nutrient, temperature, rainfall and pH conditions, or only ``shortlist``."""
    samples = read_samples(spark, data_dir)
    register_views(samples, needs.crop_requirements(samples))
    return run_shortlists(spark, shortlist) if shortlist else run_shortlists(spark)


def crop_requirement_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every crop by its nitrogen, climate and water requirements."""
    return needs.classify_requirements(_compute_requirements(spark, data_dir))


def crops_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the crops in each nitrogen class and each climate type."""
    return needs.crops_by_class(_compute_requirements(spark, data_dir))


def crop_rotation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign crops to a three-stage rotation by their nitrogen requirements."""
    return needs.assign_rotation_stages(_compute_requirements(spark, data_dir))


def overall_requirement_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each measurement across crops, weighting crops equally regardless of sample count."""
    return needs.overall_ranges(_compute_requirements(spark, data_dir))


def suitable_crops(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request, find the crops whose observed ranges contain all of its measurements."""
    matches = needs.join_on_observed_ranges(
        read_requests(spark, data_dir), _compute_requirements(spark, data_dir)
    )
    ideal_columns = [
        f"{prefix}_avg AS ideal_{prefix}" for prefix in ("n", "p", "k", "temp")
    ]
    return matches.selectExpr("request_id", "crop", *ideal_columns)


def similar_crops_by_nutrients(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Find each crop's closest substitutes by nutrient requirements."""
    return needs.find_nutrient_substitutes(
        needs.crop_means(read_samples(spark, data_dir)), count
    )


def similar_crops(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find each crop's closest substitutes by distance over all seven standardized requirements."""
    crop_vectors = needs.crop_points(read_samples(spark, data_dir)).rows.select(
        "crop", "vector"
    )
    pairs = needs.self_join_crops(crop_vectors).withColumn(
        "distance", vectors.distance("vector", "other.vector")
    )
    closest_pairs = needs.closest_crops(pairs, F.round("distance", 9), count)
    return closest_pairs.select("crop", "place", "similar_crop", "distance")


def crop_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap of observed ranges for each pair of crops, which helps explain misclassifications."""
    return needs.range_overlaps(
        needs.requirements_by_measurement(read_samples(spark, data_dir))
    )
