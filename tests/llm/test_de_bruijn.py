import random

import pytest

from duskline.llm import queries
from duskline.llm.de_bruijn import (
    compact,
    remove_repeated_passages,
    find_repeated_walks,
    verify_occurrences,
)
from duskline.llm.frames import keyed_texts
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, to_sorted_tuples


def make_cyclic_graph_rows():
    """Generate texts from a three-word vocabulary so the de Bruijn graph has many branches and cycles."""
    rng = random.Random(3)
    return [
        (rng.randrange(40), " ".join(rng.choices("abc", k=rng.randrange(40))))
        for _ in range(30)
    ]


@pytest.mark.parametrize("k", [5, 13])
def test_passage_removal_matches_brute_force_on_edge_cases(spark, awkward, k):
    rows = awkward + make_cyclic_graph_rows()
    result = remove_repeated_passages(make_documents_df(spark, rows), k).collect()
    actual = [
        (doc_id, num_words, list(map(tuple, spans)), kept_text)
        for doc_id, num_words, spans, kept_text in result
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force.repeated_passages(rows, k)
    )


def test_passage_removal_matches_brute_force_on_sample(spark, sample, sample_dir):
    expected = [
        (
            doc_id,
            num_words,
            num_words - len(brute_force.words(kept_text)),
            brute_force.sha256(kept_text),
        )
        for doc_id, num_words, _, kept_text in brute_force.repeated_passages(sample)
    ]
    assert to_sorted_tuples(
        queries.repeated_passage_removal(spark, sample_dir)
    ) == to_sorted_tuples(expected)


def test_compact_splits_paths_at_branch_nodes(spark):
    texts_df = keyed_texts(
        make_documents_df(
            spark, [(1, "a b c d e f"), (2, "a b c d e f"), (3, "x x c d e y")]
        )
    )
    unitigs_df = compact(find_repeated_walks(texts_df, 2)).select(
        "doc_id", "offset", "source_id", "source_offset", "edges"
    )
    assert to_sorted_tuples(unitigs_df) == [
        (2, 0, 1, 0, 2),
        (2, 2, 1, 2, 2),
        (2, 4, 1, 4, 1),
        (3, 2, 1, 2, 2),
    ]


def test_rejects_occurrence_that_differs_from_source(spark):
    matching_df = keyed_texts(
        make_documents_df(spark, [(1, "a b c"), (2, "a b c"), (3, "a b c")])
    )
    mismatched_df = keyed_texts(
        make_documents_df(spark, [(1, "a b c"), (2, "a b c"), (3, "a b z")])
    )
    assert verify_occurrences(
        mismatched_df, compact(find_repeated_walks(matching_df, 2)), 2
    ).collect() == [(2, 0, 0, 3)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).count() == 0
