import numpy as np
import pytest

from duskline.llm import queries
from duskline.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from duskline.llm.sketches import MinHash
from tests.llm import brute_force
from tests.llm.corpora import (
    replace_random_words,
    make_documents_df,
    to_sorted_tuples,
    generate_prose,
)


def make_near_threshold_rows():
    """Build a large cluster with many near-threshold edges that bypass the smallest ids.

    Also includes two pairs whose similarity is exactly at the threshold.
    """
    original = generate_prose(11, 120)
    words = [f"w{i}" for i in range(11)]
    variants = [replace_random_words(original, seed, 7) for seed in range(40)]
    texts = [
        *variants,
        *(
            replace_random_words(text, -seed, 5 + seed % 3)
            for seed, text in enumerate(variants, 1)
        ),
        original,
    ]
    return list(
        enumerate(
            [*texts, " ".join(words), " ".join(words[:9]), " ".join(words[3:])], 1000
        )
    )


@pytest.mark.parametrize("width, tile_size", [(2, 7), (5, 1024)])
def test_groups_match_brute_force_on_edge_cases(spark, awkward, width, tile_size):
    rows = awkward + make_near_threshold_rows()
    actual_df = near_duplicate_groups(
        make_documents_df(spark, rows), MinHash(width), tile_size
    )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(
        brute_force.near_duplicates(rows, width)
    )


def test_groups_match_brute_force_on_sample(spark, sample, sample_dir):
    expected = brute_force.near_duplicates(sample, 2)
    assert to_sorted_tuples(
        queries.near_duplicate_components(spark, sample_dir)
    ) == to_sorted_tuples(expected)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_prose(1, 200)
    documents_df = make_documents_df(
        spark,
        [
            (2, text),
            (2, text),
            (5, replace_random_words(text, 1, 1)),
            (None, text),
            (7, None),
            (8, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert to_sorted_tuples(deduplicated_df.select("doc_id", "row")) == [
        (2, "row"),
        (7, "row"),
        (8, "row"),
        (None, "row"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_jaccard_estimate_corrects_for_hash_collisions(bits):
    minhash, errors = MinHash(2, bits=bits), []
    for seed in range(200):
        texts = [
            generate_prose(seed, 100),
            replace_random_words(generate_prose(seed, 100), seed, seed % 40),
        ]
        shingles_a, shingles_b = (brute_force.hash_shingles(text, 2) for text in texts)
        signatures = minhash.signatures(
            minhash.minima(minhash.shingle_sets([text.encode() for text in texts]))
        )
        errors.append(
            minhash.similarity(*signatures)
            - len(shingles_a & shingles_b) / len(shingles_a | shingles_b)
        )
    assert signatures.nbytes == 2 * minhash.permutations * bits // 8
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.05
