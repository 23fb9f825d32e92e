"""Distributed listing and reading of directory trees with many small text files.

Spark's file sources collect the full listing in driver memory for every scan and plan one task per few dozen
files. Here the listing is a regular DataFrame that can be filtered and joined before any file is opened.
"""

from codecs import BOM_UTF8
from collections.abc import Iterator
from io import BufferedReader
from itertools import count

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duskline.folders import Folder
from duskline.scratch import create_scratch_folder, materialize_to_parquet
from duskline.sources.csv_files import split_body_into_lines
from duskline.sources.landed import split_relative_path

# Matches the files and folders that Spark's built-in readers ignore.
_HIDDEN_PATH_PATTERN = r"/(_[^/=]*|\.[^/]*|[^/]*\._COPYING_)\z"
_COMPRESSED_FILE_PATTERN = r"\.(gz|bz2|zst)\z"
_SPLIT_SIZE_BYTES = 4 << 20


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the ``folder``, ``file_name``, ``path`` and ``size`` of the files currently under ``root``.

    The tree is traversed breadth-first, with each level's folders distributed across tasks.
    """
    uri = Folder(spark, root).uri
    schema = pa.schema(
        {"path": pa.string(), "size": pa.int64(), "is_folder": pa.bool_()}
    )

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = FileSystem.from_uri(uri)
        for folder in (path for batch in batches for path in batch["path"].to_pylist()):
            entries = fs.get_file_info(FileSelector(root_path + folder))
            paths = [f"{folder}/{entry.base_name}" for entry in entries]
            is_folder = [entry.type == FileType.Directory for entry in entries]
            yield pa.record_batch(
                [paths, [entry.size for entry in entries], is_folder], schema
            )

    scratch_folder = create_scratch_folder(spark)
    folders = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    for depth in count():
        if not (num_tasks := min(folders.count(), _get_num_tasks(spark))):
            break
        children = folders.repartition(num_tasks, "path").mapInArrow(
            list_folders, "path string, size long, is_folder boolean"
        )
        level_entries = materialize_to_parquet(
            children.filter(~F.col("path").rlike(_HIDDEN_PATH_PATTERN)),
            scratch_folder.child(f"level-{depth}"),
        )
        folders = level_entries.filter("is_folder").select("path")

    files = (
        spark.read.schema(level_entries.schema)
        .parquet(scratch_folder.path, recursiveFileLookup=True)
        .filter("NOT is_folder")
    )
    folder, file_name = split_relative_path(F.expr("substr(path, 2)"))
    return files.select(
        folder.alias("folder"), file_name.alias("file_name"), "path", "size"
    )


def read_file_lines(
    files: DataFrame, root: str, split_size_bytes: int = _SPLIT_SIZE_BYTES
) -> DataFrame:
    """Read ``files``, a subset of the ``list_files`` output for ``root``, into lines for the CSV readers.

    Large files are read in parallel splits of ``split_size_bytes``. A line belongs to the split in which it starts.
    """
    uri = Folder(files.sparkSession, root).uri
    schema = pa.schema(
        {"folder": pa.string(), "file_name": pa.string(), "body": pa.binary()}
    )

    def read_split_with_header(fs: FileSystem, path: str, offset: int | None) -> bytes:
        if offset is None:
            with fs.open_input_stream(path) as file:
                return file.read()
        with BufferedReader(fs.open_input_file(path)) as file:
            header = file.readline()
            if offset:
                file.seek(offset - 1)
                file.readline()
            remaining = offset + split_size_bytes - file.tell()
            return (
                header + file.read(remaining - 1) + file.readline()
                if remaining > 0
                else header
            )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = FileSystem.from_uri(uri)
        buffer, buffered_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            body = read_split_with_header(
                fs, root_path + split["path"], split["offset"]
            ).removeprefix(BOM_UTF8)
            buffer.append({**split, "body": body})
            buffered_bytes += len(split["path"]) + len(body)
            if buffered_bytes >= split_size_bytes:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    should_split = (F.col("size") > split_size_bytes) & ~F.col("path").rlike(
        _COMPRESSED_FILE_PATTERN
    )
    offsets = F.when(should_split, F.expr(f"sequence(0, size - 1, {split_size_bytes})"))
    splits = files.select(
        "folder", "file_name", "path", F.explode_outer(offsets).alias("offset")
    )
    repartitioned = splits.repartition(
        _get_num_tasks(files.sparkSession), "path", "offset"
    )
    contents = repartitioned.mapInArrow(
        read_splits, "folder string, file_name string, body binary"
    )
    return split_body_into_lines(
        contents.withColumn("body", F.col("body").cast("string"))
    )


def _get_num_tasks(spark: SparkSession) -> int:
    """Return a fixed task count, since AQE would size partitions by the path rows rather than the data they point to."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
