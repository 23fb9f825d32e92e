import random
from collections import Counter

import pytest

from duskline.llm import queries
from duskline.llm.frames import keyed_texts
from duskline.llm.suffix_dedup import remove_repeated_bytes
from duskline.llm.suffix_index import SuffixSampling, SuffixIndex
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, to_sorted_tuples, generate_prose


def make_periodic_rows():
    """Build rows of variable-length runs of short patterns that start and end inside each other's matches."""
    rng = random.Random(2)
    units = ["-", "ab", "aaaaaaaaaaaab", "na ", "é", "0" * 20 + "1", "x", "y"]
    runs = (
        [rng.choice(units) * rng.randrange(1, 260) for _ in range(3)] for _ in range(60)
    )
    return list(enumerate(map("".join, runs), 1000))


@pytest.mark.parametrize(
    "sampling, batches, group_size",
    [(SuffixSampling(), 3, 2048), (SuffixSampling(40, 8), 1, 3)],
)
def test_deduplication_matches_brute_force_on_edge_cases(
    spark, awkward, sampling, batches, group_size
):
    rows = awkward + make_periodic_rows()
    result_rows = remove_repeated_bytes(
        make_documents_df(spark, rows), sampling, batches, group_size
    ).collect()
    actual = [
        (doc_id, size, list(map(tuple, removed_spans)), bytes(retained_bytes))
        for doc_id, size, removed_spans, retained_bytes in result_rows
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force.repeated_bytes(rows, sampling.window)
    )


def test_deduplication_matches_brute_force_on_sample(spark, sample, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(removed_spans),
            brute_force.sha256(retained_bytes),
        )
        for doc_id, size, removed_spans, retained_bytes in brute_force.repeated_bytes(
            sample
        )
    ]
    assert to_sorted_tuples(
        queries.repeated_byte_removal(spark, sample_dir)
    ) == to_sorted_tuples(expected)


def test_match_requires_full_window_within_one_document(spark):
    full_window, partial_window = (
        generate_prose(seed, 99).encode("ascii", "ignore").decode()[:size]
        for seed, size in ((1, 200), (2, 199))
    )
    texts = [
        f"<{full_window}>",
        f"({full_window})",
        f"<{partial_window}>",
        f"({partial_window})",
        partial_window[:100],
        partial_window[100:] + ">",
    ]
    result_df = remove_repeated_bytes(
        make_documents_df(spark, list(enumerate(texts)), 1), batches=1
    )
    assert to_sorted_tuples(
        result_df.filter("size(removed) > 0").select("doc_id", "kept")
    ) == [(0, b"<>"), (1, b"()")]


@pytest.mark.parametrize("unit", [b"-", b"ab ", b"0" * 20 + b"1"])
def test_periodic_text_is_indexed_sparsely(unit):
    text = unit * (100_000 // len(unit))
    assert (
        SuffixSampling().needed(SuffixSampling().anchors([text])).sum() < len(text) / 90
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(make_documents_df(spark, []), batches=2).count() == 0


def test_index_merges_equal_size_levels_and_matches_across_batches(spark):
    index = SuffixIndex(spark)
    level_sizes = []
    match_dfs = []
    for doc_id, seed in enumerate([1, 2, 3, 4, 2]):
        match_dfs.append(
            index.add(
                keyed_texts(
                    make_documents_df(spark, [(doc_id, generate_prose(seed, 200))], 1)
                )
            )
        )
        level_sizes.append([level.batches for level in index.levels])
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    assert [df.count() > 0 for df in match_dfs] == [False, False, False, False, True]
    match_counts = Counter(row.doc_id for row in index.locate(match_dfs[-1]).collect())
    assert match_counts == {1: match_dfs[-1].count(), 4: match_dfs[-1].count()}

    suffix_rows = (
        index.levels[0]
        .suffixes.orderBy("_metadata.file_name", "_metadata.row_index")
        .collect()
    )
    assert [row.prefix for row in suffix_rows] == sorted(
        row.prefix for row in suffix_rows
    )
    assert all(
        generate_prose(row.doc_id + 1, 200).encode().startswith(row.prefix, row.offset)
        for row in suffix_rows
    )
    index.close()
