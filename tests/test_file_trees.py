"""Tests for distributed listing and reading of CSV directory trees."""

import gzip
from codecs import BOM_UTF8

import pyarrow.parquet as pq
import pytest
from duskline.schemas import STANDARD_HEADER
from duskline.sources.csv_files import read_folder_lines, read_readings_csv
from duskline.sources.file_trees import list_files, read_file_lines
from tests.rows import collect_sorted_rows


@pytest.mark.parametrize("piece_bytes", [1, 50, 1 << 20])
def test_distributed_reader_matches_spark_text_source(spark, tmp_path, piece_bytes):
    lines = [
        f"Zoné,{number},2024-01-01 10:00:00,,,,{number},,,,"
        for number in (1, 22, 22, 333)
    ]
    csv_bytes = "\n".join([STANDARD_HEADER, *lines]).encode()
    valid_files = {
        "top.csv": csv_bytes,
        "a b+%41/deep/er/returns.csv": csv_bytes.replace(b"\n", b"\r\n") + b"\r\n",
        "a/marked.csv": BOM_UTF8 + csv_bytes + f"\n\n{STANDARD_HEADER}\n".encode(),
        "folder=x%2Fy/segment=parts.csv/part-0.csv": csv_bytes,
        "folder=x%2Fy/segment=parts.csv/part-1.csv.gz": gzip.compress(csv_bytes),
    }
    ignored_files = {
        "a/empty.csv": b"",
        "a/headless.csv": b"\n" + csv_bytes,
        "a/.hidden.csv": csv_bytes,
        "_replaced/old.csv": csv_bytes,
    }
    for name, content in (valid_files | ignored_files).items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)

    root = str(tmp_path)
    actual = collect_sorted_rows(
        read_readings_csv(read_file_lines(list_files(spark, root), root, piece_bytes))
    )
    assert len(actual) == len(valid_files) * len(lines)
    assert actual == collect_sorted_rows(
        read_readings_csv(read_folder_lines(spark, root, decode_folders=False))
    )


def test_empty_directory_returns_no_lines(spark, tmp_path):
    assert read_file_lines(list_files(spark, str(tmp_path)), str(tmp_path)).count() == 0
