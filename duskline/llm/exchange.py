"""Batched shuffle for very small records, such as one per word of a corpus.

With one Spark row per record, row overhead would be several times the record size and dominate the runtime. Instead,
each task packs its records for a bucket into a single compressed payload, stored in the ``parcel`` column.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from duskline.llm.arrays import run_bounds
from duskline.llm.batches import Batches

PAYLOAD_SCHEMA = "bucket long, parcel binary"
RECORDS_PER_BUCKET = 1_000_000


def bucket_count(
    spark: SparkSession, records: int, capacity: int = RECORDS_PER_BUCKET
) -> int:
    """Return a bucket count that keeps buckets well within task memory, with at least one per shuffle partition."""
    return max(
        math.ceil(records / capacity),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def build_records(dtype: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    """Build a structured array from columns in field order. All but the first may be scalars."""
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def concat_records(chunks: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate structured arrays as raw bytes, which is much faster than copying field by field."""
    return np.concatenate([chunk.view(np.uint8) for chunk in chunks]).view(
        chunks[0].dtype
    )


def rebatch_records(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Combine small chunks into batches of roughly ``RECORDS_PER_BUCKET`` records."""
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        size += len(chunk)
        if size >= RECORDS_PER_BUCKET:
            records = concat_records(buffer)
            buffer = []
            size = 0
            yield records
    if buffer:
        yield concat_records(buffer)


def pack(records: np.ndarray) -> bytes:
    """Compress records one byte plane at a time, so high bytes and constant fields take almost no space."""
    planes = (
        np.ascontiguousarray(records).view(np.uint8).reshape(-1, records.itemsize).T
    )
    stream = zstandard.ZstdCompressor(level=1).compressobj(records.nbytes)
    blocks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*blocks, stream.flush()])


def unpack(payload: bytes, dtype: np.dtype) -> np.ndarray:
    """Decompress a payload produced by ``pack`` into records."""
    planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return planes.T.ravel().view(dtype)


@dataclass(frozen=True)
class Exchange:
    """Partitions records by their 64-bit ``hash_of`` value. Call ``send``, ``deliver`` and ``receive`` in order.

    Each task splits its records at most ``fan_out`` ways. Larger bucket counts use multiple shuffle rounds, as in
    a radix sort, so payloads stay large regardless of corpus size.
    """

    dtype: np.dtype
    hash_of: Callable[[np.ndarray], np.ndarray]
    buckets: int
    fan_out: int = 2048

    def send(self, records: np.ndarray) -> pa.RecordBatch:
        """Pack records into ``PAYLOAD_SCHEMA`` rows. Runs on executors."""
        return self._parcels(records, self._strides()[0])

    def deliver(
        self, payloads: DataFrame, whole: bool = True, also: DataFrame | None = None
    ) -> DataFrame:
        """Shuffle payloads to their buckets. If ``whole`` is false, Spark splits large buckets across partitions.

        ``also`` holds additional payloads that are already assigned to their final bucket.
        """
        for stride in self._strides()[1:]:
            payloads = self._hop(payloads, stride)
        payloads = payloads if also is None else payloads.union(also)
        partitioned = (
            payloads.repartition("bucket")
            if whole
            else payloads.hint("rebalance", "bucket")
        )
        return partitioned.sortWithinPartitions("bucket")

    def receive(
        self, batches: Batches, whole: bool = True
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(bucket, records)`` once per bucket if ``whole``, otherwise in batches. Runs on executors."""
        rows = (
            row
            for batch in batches
            for row in zip(batch["bucket"].to_pylist(), batch["parcel"])
        )
        for bucket, bucket_rows in groupby(rows, itemgetter(0)):
            chunks = (unpack(payload.as_py(), self.dtype) for _, payload in bucket_rows)
            for records in (
                [concat_records(list(chunks))] if whole else rebatch_records(chunks)
            ):
                yield bucket, records

    def _strides(self) -> list[int]:
        strides = [1]
        while strides[0] * self.fan_out < self.buckets:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def _hop(self, payloads: DataFrame, stride: int) -> DataFrame:
        def rebucket(batches: Batches) -> Batches:
            return (
                self._parcels(records, stride)
                for _, records in self.receive(batches, whole=False)
            )

        return (
            payloads.hint("rebalance", "bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(rebucket, PAYLOAD_SCHEMA)
        )

    def _parcels(self, records: np.ndarray, stride: int) -> pa.RecordBatch:
        # Bucket by hash range so that the shared leading bits compress well.
        buckets = ((self.hash_of(records) >> 32) * self.buckets >> 32) // stride
        buckets = buckets.astype(np.min_scalar_type(self.buckets))
        order = np.argsort(buckets, kind="stable")
        bounds = run_bounds(buckets[order])
        payloads = [
            pack(records.take(order[start:end]))
            for start, end in zip(bounds, bounds[1:])
        ]
        bucket_ids = buckets[order[bounds[:-1]]].astype(np.int64)
        return pa.record_batch(
            {"bucket": bucket_ids, "parcel": pa.array(payloads, pa.binary())}
        )
