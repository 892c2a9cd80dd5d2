"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tankbook.sources.folders import Folder

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _get_shared_folder(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if path is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tankbook-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Create a folder in the shared checkpoint directory that is deleted on application exit."""
    folder = _get_shared_folder(spark) / f"{label}-{uuid.uuid4().hex}"
    filesystem, path = folder.resolve()
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return folder


@contextmanager
def short_lived_folder(spark: SparkSession, label: str) -> Iterator[Folder]:
    """Yield a scratch folder and delete it when the block exits. Intended for long-running jobs."""
    folder = create_scratch_folder(spark, label)
    try:
        yield folder
    finally:
        filesystem, path = folder.resolve()
        filesystem.delete(path, True)
        filesystem.cancelDeleteOnExit(path)


def materialize(df: DataFrame, label: str, folder: Folder | None = None) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    Like a checkpoint, this truncates the lineage and survives executor loss. Unlike a checkpoint,
    it supports column pruning and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = ((folder or create_scratch_folder(spark, "table")) / label).path
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
