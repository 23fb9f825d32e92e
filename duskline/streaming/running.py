"""Utilities for starting streaming jobs and replaying a table as a stream."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from duskline.folders import OwnedFolder
from duskline.functions.times import epoch_seconds

_MIN_ROWS_PER_FILE = 25_000
# Spark sizes input partitions by compressed bytes plus a fixed cost per file, so this caps the rows per task.
_MAX_ROWS_PER_FILE = 100_000


@dataclass(frozen=True)
class StreamRunConfig:
    """Checkpoint location and trigger mode (hourly or ``availableNow``) for a streaming job."""

    checkpoint: str
    hourly: bool = False

    def for_each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch and its ID. It must be idempotent across restarts."""
        trigger = (
            {"processingTime": "1 hour"} if self.hourly else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", self.checkpoint
        )
        return writer.trigger(**trigger).start()


def replay(
    df: DataFrame,
    time_col: str,
    num_batches: int,
    work_dir: str,
    job: Callable[..., StreamingQuery],
) -> None:
    """Replay a table through ``job(stream, run=...)`` as a file stream, in roughly equal batches by ``time_col``.

    Rows with the same timestamp share a batch, and null timestamps go in the first batch. After each batch is
    written to ``work_dir``, the job resumes from its checkpoint there, processes the available input and stops.
    The landing files are deleted at the end.
    """
    spark = df.sparkSession
    run_config = StreamRunConfig(OwnedFolder(spark, work_dir, "checkpoint").path)
    landing_dir = OwnedFolder(spark, work_dir, "landing")
    batch_id_expr, rows_per_file = _plan_batches(df, time_col, num_batches)
    for batch_id in range(num_batches):
        # A single partitioned write for all batches would force every task to sort its entire input.
        batch_df = df.filter(batch_id_expr == batch_id)
        batch_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            landing_dir.child(f"inbox/{batch_id}")
        )
        stream_df = spark.readStream.schema(df.schema).parquet(
            landing_dir.child("inbox"), recursiveFileLookup=True
        )
        job(stream_df, run=run_config).awaitTermination()
    landing_dir.remove()


def _plan_batches(df: DataFrame, time_col: str, num_batches: int) -> tuple[Column, int]:
    """Return a batch ID expression and a rows-per-file limit that uses all cores without overloading a task."""
    seconds = epoch_seconds(F.col(time_col))
    quantiles = F.percentile_approx(
        seconds, [(i + 1) / num_batches for i in range(num_batches)], 100
    )
    row_count, bounds = df.agg(F.count("*"), quantiles).first()
    batch_id_expr = sum(
        (F.when(seconds > bound, 1).otherwise(0) for bound in (bounds or [])[:-1]),
        F.lit(0),
    )
    rows_per_core = row_count // (
        num_batches * df.sparkSession.sparkContext.defaultParallelism
    )
    return batch_id_expr, min(
        max(rows_per_core, _MIN_ROWS_PER_FILE), _MAX_ROWS_PER_FILE
    )
