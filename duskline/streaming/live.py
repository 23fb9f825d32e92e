"""Incrementally maintained streaming tables whose update cost depends only on the current micro-batch."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from duskline.stores.partitioned import PartitionedTable
from duskline.streaming.running import StreamRunConfig


class _Summaries(PartitionedTable):
    """A table of per-key partial aggregates, written directly by the tasks that computed them."""

    def _arrange(self, df: DataFrame) -> DataFrame:
        # Each write contains a single batch, so shuffling by the partition column would be redundant.
        return df.sortWithinPartitions(self.partition_column, *self.key)


class LiveTable(ABC):
    """A running aggregate over a single stream, with merge-on-read upserts.

    Each batch writes only its own partial aggregates to the partition ``batch=<id>``, so replayed batches are
    detected. The stream is stateless and never drops late data. ``compact`` merges the partitions into one.
    """

    summary_schema: str
    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType.fromDDL(f"{self.summary_schema}, batch_id bigint")
        self.summaries = _Summaries(
            spark, path, schema, self.key, "batch", F.col("batch_id")
        )

    @abstractmethod
    def summarize(self, df: DataFrame) -> DataFrame:
        """Convert input rows to ``summary_schema``. The result may contain multiple rows per key."""

    @abstractmethod
    def combine(self, summaries: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per key. Must be commutative and associative."""

    def read(self) -> DataFrame:
        """Return the current aggregate for each key."""
        return self.combine(self.summaries.read())

    def follow(
        self, stream_df: DataFrame, run_config: StreamRunConfig
    ) -> StreamingQuery:
        """Start a streaming query that updates the table. Rows may arrive in any order."""
        return run_config.for_each_batch(stream_df, self.add)

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the partial aggregates of the next micro-batch. Replaying that batch is a no-op."""
        with self.summaries.turn():
            if batch_id < (last_id := self.last_batch()):
                raise ValueError(
                    f"{self.summaries.folder.path} is at batch {last_id}; it belongs to another checkpoint"
                )
            if batch_id > last_id:
                self.summaries.append(
                    self._as_batch(self.summarize(batch_df), batch_id)
                )

    def last_batch(self) -> int:
        """Return the ID of the last batch that changed the table, or -1 if there is none."""
        return max(map(int, self.summaries.partitions()), default=-1)

    def compact(self) -> None:
        """Merge the partial aggregates of all batches into a single partition to speed up reads."""
        with self.summaries.turn():
            combined_df = self._as_batch(self.summaries.read(), self.last_batch())
            self.summaries.overwrite(combined_df, also=self.summaries.partitions())

    def _as_batch(self, summaries: DataFrame, batch_id: int) -> DataFrame:
        return self.combine(summaries).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        )
