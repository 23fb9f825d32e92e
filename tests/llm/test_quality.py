from pyspark.sql import functions as F

from duskline.llm import queries
from duskline.llm.quality import QualityRule, assess_quality, drop_low_quality
from duskline.llm.tables import read_corpus_table
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, to_sorted_tuples, generate_prose

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def test_counts_match_brute_force_on_edge_cases(spark, awkward):
    rows = [
        *awkward,
        (400, "a b\n\n \n \na b\na b\r\n<#> a a a a"),
        (401, "x y z x y q x y z"),
    ]
    expected = [
        (doc_id, *brute_force.compute_quality_counts(text)) for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        assess_quality(make_documents_df(spark, rows)).select(COUNT_COLUMNS)
    ) == to_sorted_tuples(expected)
    assert assess_quality(make_documents_df(spark, [])).count() == 0


def test_sample_counts_match_brute_force_and_verdicts_match_labels(
    spark, sample, sample_dir
):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    expected = [
        (doc_id, *brute_force.compute_quality_counts(text)) for doc_id, text in sample
    ]
    assert to_sorted_tuples(verdicts_df.select(COUNT_COLUMNS)) == to_sorted_tuples(
        expected
    )
    assert verdicts_df.filter("base_failed AND kept").count() == 0
    labelled_df = verdicts_df.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rate_by_label = dict(
        labelled_df.groupBy("quality")
        .agg(F.expr("avg(int(kept)) FILTER (WHERE n_words >= 50)"))
        .collect()
    )
    assert pass_rate_by_label[1] > 0.99 and pass_rate_by_label[0] < 0.1


def test_each_rule_flags_only_its_target_defect(spark):
    words = generate_prose(1, 120).split()
    lines = [" ".join(words[start : start + 12]) for start in range(0, 120, 12)]
    # Synthetic texts, each built to violate one rule.
    failing_text_by_rule = {
        "words": generate_prose(1, 49),
        "mean_word_length": " ".join(
            word if len(word) < 5 else word * 4 for word in words
        ),
        "symbols_per_word": "##\n".join(lines),
        "stop_word_share": " ".join(f"q{word}" for word in words),
        "repeated_word_share": " ".join(words * 2),
        "capital_share": " ".join(
            word if len(word) < 5 else word.upper() for word in words
        ),
        "digit_share": " ".join(
            word if len(word) < 5 else f"{word[:4]}12345" for word in words
        ),
        "repeated_line_share": "\nmenu\nhome\n".join(lines),
        "bullet_line_share": "\n".join(f" - {line}" for line in lines),
        "cut_off_line_share": "... \n".join(lines),
    }
    verdicts_df = assess_quality(
        make_documents_df(
            spark,
            list(enumerate([*failing_text_by_rule.values(), generate_prose(1, 50)])),
        )
    ).orderBy("doc_id")
    assert verdicts_df.select("failed", "kept").collect() == [
        *(([rule_name], False) for rule_name in failing_text_by_rule),
        ([], True),
    ]


def test_custom_rules_filter_in_single_pass_without_python_udfs(spark):
    documents_df = make_documents_df(
        spark, [(1, "a b"), (None, "a b c"), (None, "a b c"), (3, "a b c d"), (4, None)]
    )
    filtered_df = drop_low_quality(documents_df, [QualityRule("words", 3, 3)])
    assert filtered_df.columns == documents_df.columns
    assert filtered_df.select("doc_id", "quality").collect() == [(None, "quality")] * 2
    plan = assess_quality(documents_df)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Exchange", "Generate", "EvalPython"))
