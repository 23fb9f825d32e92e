import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from duskline.llm import queries
from duskline.llm.tables import read_corpus_table
from duskline.llm.toxicity import FtrlConfig, ToxicityModel
from tests.llm.corpora import make_documents_df, to_sorted_tuples, generate_prose

LABELS_SCHEMA = "doc_id long, toxic int"


def make_toxicity_rows():
    """Build synthetic texts whose toxicity depends only on word order.

    Every text contains the same two marker words, separated by an arbitrary word.
    """
    templates = ["Grobble {} snarf", "snarf {} grobble"]
    return [
        (
            seed,
            f"{generate_prose(seed, 8)} {templates[seed % 2].format(generate_prose(-seed, 1))}",
        )
        for seed in range(600)
    ]


def test_sharded_training_learns_sparse_skip_gram_model_regardless_of_partitioning(
    spark,
):
    rows = make_toxicity_rows()
    labels_df = spark.createDataFrame(
        [(seed, seed % 2) for seed in range(500)] + [(None, 1), (501, None), (1, 0)],
        LABELS_SCHEMA,
    )
    model, repartitioned_model = (
        ToxicityModel.train(
            make_documents_df(spark, rows, num_partitions),
            labels_df,
            shard_examples=250,
        )
        for num_partitions in (1, 5)
    )
    held_out_scores = model.score(make_documents_df(spark, rows[500:])).collect()
    assert all((score >= 0.5) == doc_id % 2 for doc_id, score in held_out_scores)
    assert len(model.weights) < 50
    assert np.array_equal(model.weights, repartitioned_model.weights)


def test_classifies_held_out_sample_documents(spark, sample_dir):
    data_dir = os.path.join(os.path.dirname(sample_dir), "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = scores_df.join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
    positive_rate_by_label = dict(
        labelled_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.02


def test_empty_training_set_yields_low_scores_on_edge_cases(spark, awkward):
    model = ToxicityModel.train(
        make_documents_df(spark, awkward), spark.createDataFrame([], LABELS_SCHEMA)
    )
    scores_df = model.score(make_documents_df(spark, awkward))
    assert to_sorted_tuples(
        scores_df.filter("score BETWEEN 0 AND 0.2").select("doc_id")
    ) == to_sorted_tuples(row[:1] for row in awkward)
    assert model.score(make_documents_df(spark, [])).count() == 0


def test_training_handles_edge_cases(spark, awkward):
    labels_df = spark.createDataFrame(
        [(doc_id, i % 2) for i, (doc_id, _) in enumerate(awkward)], LABELS_SCHEMA
    )
    model = ToxicityModel.train(
        make_documents_df(spark, awkward), labels_df, FtrlConfig(epochs=1)
    )
    assert model.score(make_documents_df(spark, awkward)).filter(
        "score BETWEEN 0 AND 1"
    ).count() == len(awkward)


def test_ftrl_update_matches_hand_computed_values():
    ftrl = FtrlConfig(alpha=0.5, beta=1, l1=1, l2=0)
    state = np.array([(-9.0, 1.0), (0.5, 4.0), (7.0, 7.0)])
    assert ftrl.weights(*state[:2].T).tolist() == [2, 0]
    ftrl.learn(state, np.array([0, 1]), np.ones(2), 0)
    assert state == pytest.approx(
        np.array([(-8.5 - 4 * (math.sqrt(1.25) - 1), 1.25), (1, 4.25), (7, 7)])
    )
