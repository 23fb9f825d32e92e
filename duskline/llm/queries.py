"""Queries that run each corpus operator on the full tables in a directory, reducing long outputs to counts and digests."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duskline.llm.bpe import Tokenizer
from duskline.llm.de_bruijn import remove_repeated_passages
from duskline.llm.decontamination import Decontaminator
from duskline.llm.language_model import LanguageModel
from duskline.llm.near_duplicates import near_duplicate_groups
from duskline.llm.personal_data import DISCOVERED_KIND, PII_RULES, find_personal_data
from duskline.llm.quality import assess_quality
from duskline.llm.sketches import MinHash
from duskline.llm.suffix_dedup import remove_repeated_bytes
from duskline.llm.tables import read_corpus_table, tokenizer_file
from duskline.llm.toxicity import ToxicityModel
from duskline.llm.url_filter import (
    ALLOW,
    BLOCK,
    AccessListEntry,
    apply_access_list,
    classify_urls,
    mine_rules,
)

URL_ACCESS_LIST = (
    AccessListEntry(ALLOW, "com", "/"),
    AccessListEntry(BLOCK, "example.com", "/en/"),
    AccessListEntry(ALLOW, "www.example.com", "/en/"),
    AccessListEntry(BLOCK, "net", "/es/"),
    AccessListEntry(BLOCK, "net", "/fr/"),
)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on 6/7 of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, 7)
    scores = LanguageModel.train_and_score(documents, ~is_held_out)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once and summarize the result per document."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed").alias("n_removed"),
        _size("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning token counts and digests."""

    @F.arrow_udf("string")
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in id_lists
            ],
            pa.string(),
        )

    tokenizer = Tokenizer(spark, tokenizer_file())
    return tokenizer.encode(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        _size("ids").alias("n_tokens"),
        hash_token_ids("ids").alias("ids_sha256"),
        F.sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on the labels for 4/5 of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, 5)
    model = ToxicityModel.train(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(documents).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams that occur in an earlier document and summarize the result per document."""
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        _total_span_length("removed").alias("n_removed"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    decontaminator = Decontaminator(read_corpus_table(spark, data_dir, "benchmark"))
    return decontaminator.find(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_hit",
        _size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by ``URL_ACCESS_LIST``, falling back to rules mined from the pages that the list labels."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return classify_urls(
        pages, URL_ACCESS_LIST, mine_rules(apply_access_list(pages, URL_ACCESS_LIST))
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document, returning pattern match counts by kind and all detected spans."""

    def count_spans(kind: str) -> Column:
        return _size(F.filter("spans", lambda span: span["kind"] == kind)).alias(
            f"n_{kind}"
        )

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(rule.kind) for rule in PII_RULES),
        F.sha2(
            format_spans(
                F.filter("spans", lambda span: span["kind"] != DISCOVERED_KIND)
            ),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), MinHash(shingle_words=2)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text counts, a flag for short or repetitive text, and the full rule results."""
    return assess_quality(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed",
        "kept",
        "array_join(failed, ',') AS failed_rules",
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a row hashes to the given holdout fold. Rows with a null ``doc_id`` are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _size(array_col: Column | str) -> Column:
    return F.size(array_col).cast("long")


def _total_span_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
