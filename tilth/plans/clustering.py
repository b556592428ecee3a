"""Jobs that cluster crops, samples and sites by their standardised growing conditions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions import grades
from tilth.functions.measurements import MEASUREMENTS
from tilth.operators.bounded import materialize
from tilth.operators.cluster_quality import (
    SILHOUETTE_ERROR,
    separation_scores,
    sweep_cluster_counts,
    with_silhouettes,
)
from tilth.operators.density import find_density_clusters
from tilth.operators.hierarchy import bisecting_kmeans, ward_clusters
from tilth.operators.kmeans import assign_clusters
from tilth.operators.passes import repartition_if_small, run_concurrently
from tilth.operators.principal import PrincipalComponents
from tilth.operators.requirements import (
    sorted_crop_list,
    crop_points,
    crop_requirements,
)
from tilth.operators.scaling import StandardizedPoints
from tilth.sources.sinks import write_csv, write_reports, write_table
from tilth.sources.storage import resolve_output_dir
from tilth.sources.tables import filter_complete_samples, read_samples, read_table

DEFAULT_NUM_CLUSTERS = 5
MAX_CLUSTERS = 10
# Maximum standardised distance at which two crops, or two sites, count as neighbours.
CROP_RADIUS = 1.5
SITE_RADIUS = 0.25
_SILHOUETTES_PER_TASK = 8_192


def _load_sample_points(spark: SparkSession, data_dir: str) -> StandardizedPoints:
    return StandardizedPoints.of(read_samples(spark, data_dir), "sample_id")


def _load_site_points(spark: SparkSession, data_dir: str) -> StandardizedPoints:
    return StandardizedPoints.of(read_table(spark, data_dir, "sites"), "site_id")


def _select_group_members(rows: DataFrame, group: str) -> DataFrame:
    return rows.selectExpr("id", "vector", f"{group} AS group")


def _build_measurement_averages() -> list[Column]:
    return [F.avg(name).alias(f"avg_{name}") for name in MEASUREMENTS]


def _write_cluster_reports(
    crops: StandardizedPoints, samples: DataFrame, out_dir: str
) -> DataFrame:
    members = materialize(
        _select_group_members(
            assign_clusters(crops, DEFAULT_NUM_CLUSTERS), "cluster_id"
        )
    )
    crop_silhouettes = materialize(
        with_silhouettes(members).selectExpr(
            "id AS crop", "group AS cluster_id", "silhouette"
        )
    )
    mean_silhouette = F.lit(crop_silhouettes.agg(F.avg("silhouette")).first()[0]).cast(
        "double"
    )
    quality_metrics = separation_scores(members).withColumn(
        "silhouette", mean_silhouette
    )
    reports = {
        "crop_clusters": crop_requirements(samples).join(
            crop_silhouettes.drop("silhouette"), "crop"
        ),
        "cluster_quality": quality_metrics.withColumn(
            "silhouette_verdict", grades.silhouette_grade("silhouette")
        ),
    }
    write_reports(out_dir, reports)
    return crop_silhouettes


def _write_pca_reports(crops: StandardizedPoints, out_dir: str) -> None:
    pca = PrincipalComponents.fit(crops)
    reports = {
        "crop_coordinates": pca.project(crops, 3).select("crop", "pc1", "pc2", "pc3"),
        "crop_loadings": pca.loadings(crops.rows.sparkSession).coalesce(1),
    }
    write_reports(out_dir, reports)


def crop_clustering_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group crops with similar requirements into five clusters and write the clustering reports.

    The reports also cover the cluster count sweep, quality metrics, outlier crops, Ward hierarchical
    clustering and PCA.
    """
    out_dir, samples = resolve_output_dir(spark, out_dir), read_samples(spark, data_dir)
    crops = crop_points(samples)

    def write_crop_report(name: str, rows: DataFrame) -> None:
        write_csv(rows.withColumnRenamed("id", "crop"), f"{out_dir}/{name}")

    clustered, *_ = run_concurrently(
        lambda: _write_cluster_reports(crops, samples, out_dir),
        lambda: _write_pca_reports(crops, out_dir),
        lambda: write_crop_report(
            "cluster_counts", sweep_cluster_counts(crops, MAX_CLUSTERS).drop("centres")
        ),
        lambda: write_crop_report(
            "isolated_crops",
            find_density_clusters(crops, CROP_RADIUS)
            .where("neighbors = 0")
            .select("id"),
        ),
        lambda: write_crop_report(
            "crop_hierarchy", ward_clusters(crops, range(2, DEFAULT_NUM_CLUSTERS + 1))
        ),
    )
    return clustered


def crop_cluster_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarise and label each of the five crop clusters, and write ``cluster_summary`` with advice."""
    clustered = assign_clusters(
        crop_points(read_samples(spark, data_dir)), DEFAULT_NUM_CLUSTERS
    )
    summary = materialize(
        clustered.groupBy("cluster_id")
        .agg(
            F.count("*").alias("crop_count"),
            sorted_crop_list().alias("crops"),
            *_build_measurement_averages(),
        )
        .withColumn("cluster_type", grades.cluster_type("avg_n", "avg_rainfall"))
        .withColumn("insight", grades.cluster_insight("avg_n", "avg_rainfall"))
    )
    summary_with_advice = summary.withColumn("advice", grades.cluster_advice("insight"))
    write_csv(
        summary_with_advice, f"{resolve_output_dir(spark, out_dir)}/cluster_summary"
    )
    return summary


def crop_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster crops with Ward linkage, cutting the tree at two to five clusters, each labelled by its first crop."""
    crops = crop_points(read_samples(spark, data_dir))
    return ward_clusters(crops, range(2, DEFAULT_NUM_CLUSTERS + 1)).withColumnRenamed(
        "id", "crop"
    )


def crop_density_outliers(
    spark: SparkSession, data_dir: str, radius: float = CROP_RADIUS
) -> DataFrame:
    """Run density-based clustering on the crops and flag those with no neighbours as outliers."""
    clusters = find_density_clusters(crop_points(read_samples(spark, data_dir)), radius)
    cluster_index_expr = "dense_rank() OVER (ORDER BY cluster_id NULLS LAST) - 1"
    return clusters.selectExpr(
        "id AS crop",
        "neighbors",
        f"if(neighbors = 0, -1, {cluster_index_expr}) AS cluster_id",
        "neighbors = 0 AS is_outlier",
    )


def cluster_samples(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clusters: int = DEFAULT_NUM_CLUSTERS,
) -> DataFrame:
    """Cluster the samples by growing conditions, and write ``clustered_samples`` and ``sample_clusters``."""
    out_dir = resolve_output_dir(spark, out_dir)
    assignments = assign_clusters(_load_sample_points(spark, data_dir), clusters).drop(
        "id", "vector"
    )
    clustered_samples = write_table(assignments, f"{out_dir}/clustered_samples")
    cluster_stats = clustered_samples.groupBy("cluster_id").agg(
        F.count("*").alias("samples"), *_build_measurement_averages()
    )
    write_csv(cluster_stats, f"{out_dir}/sample_clusters")
    return clustered_samples.select("sample_id", "cluster_id", "distance")


def cluster_count_sweep(
    spark: SparkSession,
    data_dir: str,
    most: int = MAX_CLUSTERS,
    error: float = SILHOUETTE_ERROR,
) -> DataFrame:
    """Compute inertia and silhouette scores on the samples for k = 2 to ``most`` clusters, to help choose k."""
    return sweep_cluster_counts(_load_sample_points(spark, data_dir), most, error)


def crop_separation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how compact and well separated the samples of different crops are."""
    points = StandardizedPoints.of(
        filter_complete_samples(read_samples(spark, data_dir)), "sample_id"
    )
    scores = separation_scores(_select_group_members(points.rows, "label"))
    return scores.withColumnsRenamed({"points": "samples", "groups": "crops"})


def approx_crop_silhouette(
    spark: SparkSession, data_dir: str, error: float = SILHOUETTE_ERROR
) -> DataFrame:
    """Estimate the mean silhouette score of each crop's samples, treating crop labels as clusters."""
    points = StandardizedPoints.of(
        filter_complete_samples(read_samples(spark, data_dir)), "sample_id"
    )
    return (
        with_silhouettes(
            repartition_if_small(
                _select_group_members(points.rows, "label"),
                points.count,
                _SILHOUETTES_PER_TASK,
            ),
            error,
        )
        .groupBy(F.col("group").alias("crop"))
        .agg(F.count("*").alias("samples"), F.avg("silhouette").alias("silhouette"))
        .withColumn("verdict", grades.silhouette_grade("silhouette"))
    )


def site_density_clusters(
    spark: SparkSession, data_dir: str, radius: float = SITE_RADIUS
) -> DataFrame:
    """Run density-based clustering on the sites and identify those with no neighbours."""
    return find_density_clusters(
        _load_site_points(spark, data_dir), radius
    ).withColumnRenamed("id", "site_id")


def site_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites with bisecting k-means, cutting the tree at two to five clusters."""
    return bisecting_kmeans(
        _load_site_points(spark, data_dir), DEFAULT_NUM_CLUSTERS
    ).withColumnRenamed("id", "site_id")


def principal_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measurement's loadings on the principal components of the samples."""
    return PrincipalComponents.fit(_load_sample_points(spark, data_dir)).loadings(spark)


def principal_projection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Place every sample in three principal coordinates, and write their ``explained_variance``."""
    points = _load_sample_points(spark, data_dir)
    pca = PrincipalComponents.fit(points)
    explained_variance = pca.variances(spark).where("component <= 3").coalesce(1)
    write_csv(
        explained_variance, f"{resolve_output_dir(spark, out_dir)}/explained_variance"
    )
    return pca.project(points, 3).select("sample_id", "label", "pc1", "pc2", "pc3")
