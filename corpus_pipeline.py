"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables, and processes the full
output of the previous stage. All stages except the last preserve their input columns, including extra ones. Empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duskline.llm.bpe import Tokenizer
from duskline.llm.decontamination import Decontaminator
from duskline.llm.near_duplicates import drop_near_duplicates
from duskline.llm.personal_data import redact
from duskline.llm.quality import drop_low_quality
from duskline.llm.tables import read_corpus_table, tokenizer_file
from duskline.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty ones. Rows are evaluated independently."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows and near duplicates (by 5-word shingles). Rows with a null id are all kept."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty documents are kept."""
    return Decontaminator(
        read_corpus_table(spark, sf_dir, "benchmark")
    ).drop_contaminated(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` for the redacted texts. No rows are dropped."""
    return redact(docs, length_column="n_chars" if "n_chars" in docs.columns else None)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids``, ``n_tokens`` and decoded ``text`` per row. Null text is treated as empty."""
    tokenizer = Tokenizer(spark, tokenizer_file())
    return tokenizer.encode(docs).withColumns(
        {"n_tokens": F.size("ids").cast("long"), "text": tokenizer.decode("ids")}
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the ``documents`` table, materializing the output of each."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
