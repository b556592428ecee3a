"""Path, checkpoint and file utilities for storage shared by all executors."""

from __future__ import annotations

import logging
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tilth.session import default_settings

_log = logging.getLogger(__name__)
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Arrow batches of large rows reach 64 MB by default, and three copies are held off-heap during transfer to Python.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
_planning_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-process session may go without the setting."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tilth-"))
    return configured_dir or sc.getCheckpointDir()


def make_scratch_dir(spark: SparkSession) -> str:
    """Return a unique directory path for intermediate tables, which may be cleaned up along with the checkpoints."""
    return f"{get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set; otherwise generate and log a new path under the warehouse directory.

    Spark's default warehouse is on the local file system, so sessions without a custom warehouse use
    ``outputs`` in the shared directory instead.
    """
    if out_dir:
        return out_dir
    warehouse = (spark.conf.get("spark.sql.warehouse.dir", None) or "").rstrip("/")
    is_default = not warehouse or (
        warehouse.startswith("file:") and warehouse.endswith("/spark-warehouse")
    )
    root = f"{get_shared_dir(spark)}/outputs" if is_default else f"{warehouse}/tilth"
    out_dir = f"{root}/{uuid.uuid4().hex}"
    _log.warning("No output folder was named; writing to %s", out_dir)
    return out_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def settle(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and clean up its shuffle files immediately instead of waiting for garbage collection."""
    # Spark reads this config at DataFrame creation, so it need not stay enabled while other threads plan queries.
    with _planning_lock, default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows = rows.select("*")
    with default_settings(rows.sparkSession, _SMALL_ARROW_BATCH_CONF):
        return checkpoint(rows)


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint ``rows`` with ``settle``, yield the result and delete the checkpoint files on exit."""
    checkpointed_df = settle(rows)
    checkpoint_path = checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    try:
        yield checkpointed_df
    finally:
        fs, hadoop_path = _on_file_system(rows.sparkSession, checkpoint_path)
        fs.delete(hadoop_path, True)


def _on_file_system(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists on its Hadoop file system."""
    fs, hadoop_path = _on_file_system(spark, path)
    return fs.exists(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _on_file_system(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Never overwrites an existing file."""
    fs, hadoop_path = _on_file_system(spark, path)
    _, temp_path = _on_file_system(spark, f"{path}.{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(
            f"{path} could not be created; another writer may be at work."
        )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes."""
    fs, hadoop_path = _on_file_system(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def resolve_save_mode(spark: SparkSession, path: str) -> str:
    """Return the save mode for ``path``, raising rather than overwriting anything but previous Spark output."""
    fs, hadoop_path = _on_file_system(spark, path)
    if not fs.exists(hadoop_path):
        return "errorifexists"
    for entry in fs.listStatus(hadoop_path):
        if (
            not (name := entry.getPath().getName())
            .removeprefix(".")
            .startswith(("part-", "_temporary", "_SUCCESS"))
        ):
            raise FileExistsError(
                f"{path} is not just the output of an earlier run: it holds {name}."
            )
    return "overwrite"
