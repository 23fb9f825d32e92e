"""Distributed writer for text files with custom file names, which Spark's built-in writers do not support."""

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from duskline.folders import Folder

_FILE_KEY = ("folder", "file_name")


def write_named_files(
    chunks: DataFrame, root: str, sort_columns: Sequence[str] = (), header: str = ""
) -> None:
    """Write ``header``, then each row's ``text`` ordered by ``sort_columns``, to ``<root>/<folder>/<file_name>``.

    Each file is streamed to a hidden temporary path and then renamed, so it replaces any existing file atomically
    and task retries are safe. ``chunks`` must not be derived from the files being overwritten.
    """
    uri = Folder(chunks.sparkSession, root).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = FileSystem.from_uri(uri)
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for (folder, file_name), file_rows in groupby(rows, itemgetter(0, 1)):
            directory = f"{root_path}/{folder}".rstrip("/")
            temp_path = f"{directory}/.{uuid4().hex}.tmp"
            fs.create_dir(directory)
            with fs.open_output_stream(temp_path, buffer_size=1 << 20) as file:
                file.write(header.encode())
                file.writelines(text.encode() for *_, text in file_rows)
            fs.move(temp_path, f"{directory}/{file_name}")
        yield from ()

    sorted_chunks = (
        chunks.repartition(*_FILE_KEY)
        .sortWithinPartitions(*_FILE_KEY, *sort_columns)
        .select(*_FILE_KEY, "text")
    )
    sorted_chunks.mapInArrow(write_partition, "nothing int").write.format("noop").mode(
        "append"
    ).save()
