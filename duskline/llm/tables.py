"""Input locations for the built-in queries and the pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path to the byte-level BPE vocabulary in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
