"""Read files from a collector's landing folder, tagging each row with its source file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duskline.folders import Folder

# Spark's placeholder for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def get_file_identity_columns(
    spark: SparkSession, root: str, decode_folders: bool = True
) -> list[Column]:
    """Return ``folder`` (relative to ``root``) and ``file_name`` for a file scan. Filters on them prune whole files.

    Part files of a segment written by this library, ``folder=<a>/segment=<b>/part-*``, map to the file ``a/b``.
    If ``decode_folders`` is false, the segment's folder keeps its raw partition directory name.
    """
    relative_path = F.regexp_replace(
        "_metadata.file_path",
        rf"\A[^/]*/+(?:[^/]+/){{{Folder(spark, root).depth}}}",
        "",
    )
    folder, file_name = split_relative_path(_decode_uri_part(relative_path))
    encoded_folder = F.regexp_replace(
        folder, rf"\Afolder=({_HIVE_DEFAULT_PARTITION})?", ""
    )
    decoded_folder = F.when(
        folder.rlike(r"\Afolder=[^/]+\z"),
        F.try_url_decode(_decode_uri_part(encoded_folder)),
    )
    folder = F.coalesce(decoded_folder, folder) if decode_folders else folder
    return [folder.alias("folder"), file_name.alias("file_name")]


def split_relative_path(relative_path: Column) -> tuple[Column, Column]:
    """Split a path into folder and file name. A segment's part files use the segment name as their file name."""
    path = F.regexp_replace(
        relative_path, r"(\A|/)segment=([^/]+)/part-[^/]+\z", "$1$2"
    )
    return F.regexp_replace(path, r"/?[^/]+\z", ""), F.substring_index(path, "/", -1)


def read_landed_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under ``path`` as one row, with its contents in ``body``, for the JSON response readers.

    Files have no status line, so ``http_status`` is always 200.
    """
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files.select(
        *get_file_identity_columns(spark, path),
        F.lit(200).alias("http_status"),
        F.col("value").alias("body"),
    )


def _decode_uri_part(uri_part: Column) -> Column:
    return F.try_url_decode(F.replace(uri_part, F.lit("+"), F.lit("%2B")))
