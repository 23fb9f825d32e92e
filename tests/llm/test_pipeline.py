import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from duskline.scratch import materialize
from tests.llm.corpora import (
    replace_random_words,
    make_documents_df,
    to_sorted_tuples,
    generate_prose,
)

QUESTION = generate_prose(900, 20)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    # The email address is synthetic test data.
    texts = [
        generate_prose(1, 200),
        replace_random_words(generate_prose(1, 200), 1, 1),
        "too short",
        f"{generate_prose(2, 100)} {QUESTION.title()}",
        f"{generate_prose(3, 100)} someone@mail.test",
        None,
        generate_prose(4, 9000),
    ]
    documents_df = make_documents_df(spark, list(enumerate(texts))).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    documents_df.write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame([(1, QUESTION.title())], ["item_id", "text"]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, data_dir):
    tokens_df = corpus_pipeline.run(spark, data_dir).filter("n_tokens = size(ids)")
    expected = [
        (0, generate_prose(1, 200)),
        (4, f"{generate_prose(3, 100)} [EMAIL]"),
        (6, generate_prose(4, 9000)),
    ]
    assert to_sorted_tuples(tokens_df.select("doc_id", "text")) == expected


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(
    spark, awkward, data_dir, name, stage
):
    documents_df = make_documents_df(spark, awkward).withColumn(
        "n_chars", F.lit(None).cast("long")
    )
    result_df = materialize(stage(spark, documents_df, data_dir))
    assert 0 < result_df.count() <= len(awkward)
    if name != "tokenization":
        assert result_df.dtypes == documents_df.dtypes
        assert result_df.exceptAll(documents_df).count() == 0
    assert stage(spark, documents_df.limit(0), data_dir).count() == 0
