"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.files import Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Create an empty folder under the checkpoint directory. It is deleted when the application exits."""
    return Folder(spark, _get_checkpoint_dir(spark)).new_temporary(prefix)


def is_scratch(folder: Folder) -> bool:
    """Return whether ``folder`` is under the checkpoint directory and is therefore temporary."""
    return folder.qualified().startswith(
        Folder(folder.spark, _get_checkpoint_dir(folder.spark)).qualified() + "/"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate size statistics.
    """
    return _materialize_to_parquet(
        create_scratch_folder(rows.sparkSession, "step") / "rows", rows
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on context exit so that long-running jobs don't accumulate them."""
    with Folder(
        rows.sparkSession, _get_checkpoint_dir(rows.sparkSession)
    ).workspace() as workspace:
        yield _materialize_to_parquet(workspace / "rows", rows)


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` on executor disks until the context exits. Lost partitions are recomputed.

    This preserves partitioning, whereas a scan would pack many small ``materialized`` files into one task.
    """
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        # Populate the cache eagerly; otherwise concurrent readers would each compute the rows.
        rows.write.format("noop").save(mode="append")
        yield rows
    finally:
        rows.unpersist()


def _materialize_to_parquet(folder: Folder, rows: DataFrame) -> DataFrame:
    folder.write(rows)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)
