import random

from pyspark.sql import functions as F

from duskline.llm import queries
from duskline.llm.personal_data import BootstrapConfig, find_personal_data, redact
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, to_sorted_tuples, generate_prose

# All addresses and numbers in this module are synthetic test data.
PII_FRAGMENTS = ["a@b.c", "@", ".", "-", " ", "+1", "(22)", "1.2.3.4", "256", "007"]
PII_FRAGMENTS += ["4111 1111 1111 1111", "555 123", "x_", "😀"]
PATHOLOGICAL_TEXTS = [
    "a@b.c_d@e.f+g@h.i",
    "1" * 9000,
    "1 " * 99_000 + "1x",
    "a@b" + ".c" * 9000,
]
PATHOLOGICAL_TEXTS += ["a" * 9000 + "@", "1.2.3.4, " * 5000]


def collect_spans(spans_df):
    return [
        (doc_id, [tuple(span) for span in spans if span.kind != "id"])
        for doc_id, spans in spans_df.collect()
    ]


def test_pii_spans_match_reference_regexes_on_edge_cases(spark, awkward):
    rng = random.Random(5)
    texts = [
        *PATHOLOGICAL_TEXTS,
        *(
            "".join(rng.choices(PII_FRAGMENTS, k=rng.randrange(1, 15)))
            for _ in range(600)
        ),
    ]
    rows = [*awkward, *enumerate(texts), (None, "a@b.c"), (None, "a@b.c")]
    expected = [(doc_id, brute_force.personal_data(text)) for doc_id, text in rows]
    assert to_sorted_tuples(
        collect_spans(find_personal_data(make_documents_df(spark, rows)))
    ) == to_sorted_tuples(expected)


def test_pii_spans_match_reference_regexes_on_sample(spark, sample, sample_dir):
    rows_by_doc_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, sample_dir).collect()
    }
    assert len(rows_by_doc_id) == len(sample)
    for doc_id, text in sample:
        spans = brute_force.personal_data(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        counts = [
            sum(span[2] == kind for span in spans) for kind in brute_force.PII_PATTERNS
        ]
        assert rows_by_doc_id[doc_id][1:6] == (
            *counts,
            brute_force.sha256(serialized_spans),
        )
        assert rows_by_doc_id[doc_id].spans.startswith(serialized_spans)


def test_bootstrapping_iteratively_discovers_identifiers_and_patterns(spark):
    texts = [
        *(f"Reach me at user{number}@mail.test" for number in range(200)),
        *(f"reach me at QX-{number}77" for number in range(10, 30)),
        *(f"badge QX-{number}77" for number in range(10, 30)),
        "badge ZZ/9001",
        *(f"built on 2020-01-{day}" for day in range(10, 30)),
    ]

    def discover_identifiers(iterations):
        rows = find_personal_data(
            make_documents_df(spark, list(enumerate(texts))),
            BootstrapConfig(iterations, 0.8),
        ).collect()
        return {
            texts[doc_id][start:end]
            for doc_id, spans in rows
            for start, end, kind in spans
            if kind == "id"
        }

    expected_ids = {f"QX-{number}77" for number in range(10, 30)}
    assert discover_identifiers(1) == expected_ids
    assert discover_identifiers(2) == expected_ids | {"ZZ/9001"}


def test_redaction_replaces_only_pii_spans(spark):
    cases = [
        (
            "😀 Write to a.b@mail.test, or call +1 (555) 555-0100.\n",
            "😀 Write to [EMAIL], or call [PHONE].\n",
        ),
        (
            "4111-1111-1111-1111 or 4111-1111-1111-1112 at 10.0.0.1",
            "[CARD] or 4111-1111-1111-1112 at [IP]",
        ),
        ("x@10.0.0.1", "[EMAIL]"),
        *((text, text) for text in (None, "", "version 2.0", generate_prose(1, 5000))),
    ]
    documents_df = make_documents_df(
        spark, [(None, before) for before, _ in cases * 2]
    ).withColumn("size", F.length("text"))
    redacted_df = redact(documents_df, length_column="size")
    assert redacted_df.dtypes == documents_df.dtypes
    expected = [
        (after, None if after is None else len(after), "spans")
        for _, after in cases * 2
    ]
    assert to_sorted_tuples(
        redacted_df.select("text", "size", "spans")
    ) == to_sorted_tuples(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(make_documents_df(spark, [])).count() == 0
