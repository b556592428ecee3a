"""SparkSession setup for the CLI and tests."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Iterative jobs reuse more distinct stages than fit in the default codegen cache of 100 compiled classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every column costs more than planning the wide feature projections.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Disabling this lets DataFrame and RDD tasks share one Python worker pool instead of starting separate pools.
    "spark.sql.execution.pyspark.udf.simplifiedTraceback.enabled": "false",
}
# TCP sockets add about 40 ms per Python task. Local only: cluster temp paths may be too long for Unix domain sockets.
LOCAL_SPARK_CONF = {"spark.python.unix.domain.socket.enabled": "true"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    local_conf = LOCAL_SPARK_CONF if (master or "").startswith("local[") else {}
    builder = SparkSession.builder.appName("tilth").config(
        map={**DEFAULT_SPARK_CONF, **local_conf, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def task_count(spark: SparkSession) -> int:
    """Return the target number of tasks for a wide stage on this cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
