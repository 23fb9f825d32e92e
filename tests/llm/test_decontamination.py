import pytest

from duskline.llm import queries
from duskline.llm.decontamination import Decontaminator
from duskline.llm.tables import read_corpus_table
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, to_sorted_tuples, generate_prose

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_ITEMS = [
    (9, generate_prose(2, 25)),
    (10, generate_prose(2, 12)),
    (10, "One, two!"),
    (5, "ab"),
]
BENCHMARK_ITEMS += [(None, generate_prose(1, 40)), (3, None), (4, "?!")]


@pytest.mark.parametrize("max_bytes", [1500, 1 << 20])
def test_matches_brute_force_on_edge_cases_with_one_or_multiple_automata(
    spark, awkward, max_bytes
):
    decontaminator = Decontaminator(
        spark.createDataFrame(BENCHMARK_ITEMS, BENCHMARK_SCHEMA), max_bytes=max_bytes
    )
    documents_df = make_documents_df(spark, awkward)
    expected = list(brute_force.compute_contamination(awkward, BENCHMARK_ITEMS))
    assert to_sorted_tuples(
        decontaminator.find(documents_df).drop("spans")
    ) == to_sorted_tuples(expected)

    clean_df = decontaminator.drop_contaminated(documents_df)
    assert clean_df.columns == documents_df.columns
    assert to_sorted_tuples(clean_df.select("doc_id", "key")) == to_sorted_tuples(
        (row[0], "key") for row in expected if not row[2]
    )


def test_matches_brute_force_on_sample_without_shuffle(spark, sample, sample_dir):
    benchmark_items = read_corpus_table(spark, sample_dir, "benchmark").collect()
    expected = [
        (
            doc_id,
            num_words,
            num_matched,
            len(item_ids),
            brute_force.sha256(",".join(item_ids)),
            num_matched > 0,
        )
        for doc_id, num_words, num_matched, item_ids in brute_force.compute_contamination(
            sample, benchmark_items
        )
    ]
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected)
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_span_offsets_refer_to_original_text(spark):
    text = "😀 Qué?  WHAT -- is\nsix times seven... whatever is six times sevens"
    decontaminator = Decontaminator(
        spark.createDataFrame([(1, "What is six times seven?")], BENCHMARK_SCHEMA)
    )
    spans = decontaminator.find(make_documents_df(spark, [(1, text)])).first().spans
    assert [text[start:end] for start, end in spans] == ["WHAT -- is\nsix times seven"]


def test_empty_tables(spark):
    decontaminator = Decontaminator(spark.createDataFrame([], BENCHMARK_SCHEMA))
    assert decontaminator.find(
        make_documents_df(spark, [(1, "two words")])
    ).collect() == [(1, 2, 0, [], [])]
    assert decontaminator.find(make_documents_df(spark, [])).count() == 0
