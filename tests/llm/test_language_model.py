import zlib

import numpy as np
import pytest

from duskline.llm import language_model, queries
from duskline.llm.language_model import LanguageModel, SmoothingConfig
from duskline.llm.ngram_trie import Level, Trie
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df


def assert_scores(actual, expected):
    """Assert that counts match exactly and scores differ by at most half a quantisation step per token."""
    for actual_row, expected_row in zip(
        *(
            sorted(rows, key=lambda row: (repr(row[:3]), row[4]))
            for rows in (actual, expected)
        )
    ):
        assert actual_row[:4] == expected_row[:4]
        assert actual_row[4] == pytest.approx(expected_row[4], rel=1e-9)
        assert actual_row[5] == pytest.approx(
            expected_row[5], abs=actual_row[1] / 64 + 1e-9
        )
    assert len(actual) == len(expected)


@pytest.mark.parametrize("busy_from", [2, 10**6])
def test_saved_model_scores_match_brute_force_on_edge_cases(
    spark, awkward, tmp_path, monkeypatch, busy_from
):
    monkeypatch.setattr(language_model, "_BUSY_PAIR_COUNT", busy_from)
    train_rows = awkward[::2]
    smoothing = SmoothingConfig(trigram_prior=5.0)
    LanguageModel.train(
        make_documents_df(spark, train_rows), str(tmp_path / "model"), smoothing
    )
    model = LanguageModel.load(spark, str(tmp_path / "model"))
    actual = list(map(tuple, model.score(make_documents_df(spark, awkward)).collect()))
    assert_scores(
        actual,
        list(brute_force.compute_language_model_scores(train_rows, awkward, smoothing)),
    )
    assert spark.read.parquet(str(tmp_path / "model" / "busy_pairs")).isEmpty() == (
        busy_from > 2
    )


def test_sample_scores_match_brute_force_and_beat_unigram_baseline_on_holdout(
    spark, sample, sample_dir
):
    scores = queries.language_model_scores(spark, sample_dir).collect()
    train_rows = [row for row in sample if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    assert {row.doc_id for row in scores if not row.held_out} == {
        doc_id for doc_id, _ in train_rows
    }
    expected = list(
        brute_force.compute_language_model_scores(train_rows, sample, SmoothingConfig())
    )
    assert_scores([(row[0], *row[2:]) for row in scores], expected)
    assert np.mean([row.score > row.base_score for row in scores if row.held_out]) > 0.7


def test_model_trained_on_empty_corpus_returns_zero_log_probability(spark):
    model = LanguageModel.train(make_documents_df(spark, []))
    assert model.score(make_documents_df(spark, [(1, "two words")])).collect() == [
        (1, 3, 0, 0, 0.0, 0.0)
    ]
    assert model.score(make_documents_df(spark, [])).count() == 0


def test_load_rejects_incomplete_model(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        LanguageModel.load(spark, str(tmp_path))


def test_memory_mapped_trie_scopes_child_lookup_to_parent(tmp_path):
    parent_level = Level.of(
        1, np.array([0, 0, 0]), np.array([3, 5, 9]), np.array([30, 50, 90])
    )
    child_level = Level.of(
        3, np.array([0, 0, 2]), np.array([0, 4, 1]), np.array([1, -2, 3])
    )
    Trie([parent_level, child_level]).save(str(tmp_path / "trie"))
    trie = Trie.open(str(tmp_path / "trie"))
    depths, values = trie.deepest(
        np.array([(3, 0), (3, 4), (3, 6), (5, 1), (9, 1), (9, 0), (4, 4), (10, 1)]).T
    )
    assert depths.tolist() == [2, 2, 1, 1, 2, 1, 0, 0]
    assert values.tolist() == [1, -2, 30, 50, 3, 90, 0, 0]
    assert not trie.levels[0].labels.upper.flags.owndata
