"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from duskline.folders import OwnedFolder

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF_KEY} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="duskline-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> OwnedFolder:
    """Create an empty shared folder that is removed when the application exits."""
    folder = OwnedFolder(spark, get_checkpoint_root(spark), "duskline")
    folder.remove_on_exit()
    return folder


def materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a scratch table for later reuse, truncating their lineage.

    Unlike a checkpoint, a table gives the optimizer accurate size statistics and supports column pruning.
    """
    return materialize_to_parquet(
        rows, create_scratch_folder(rows.sparkSession).child("rows")
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table after the block so long-running streams do not accumulate files."""
    folder = OwnedFolder(
        rows.sparkSession, get_checkpoint_root(rows.sparkSession), "duskline"
    )
    try:
        yield materialize_to_parquet(rows, folder.child("rows"))
    finally:
        folder.remove()
