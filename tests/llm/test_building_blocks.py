import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from duskline.llm.arrays import (
    first_occurrences,
    merge_spans,
    mix64,
    radix_argsort,
    window_hashes,
)
from duskline.llm.batches import rebatch_by_key
from duskline.llm.components import connected_components
from duskline.llm.elias_fano import EliasFano, PackedInts
from duskline.llm.exchange import PAYLOAD_SCHEMA, Exchange, pack, build_records, unpack
from duskline.llm.expressions import merged_spans, prefix_sums
from duskline.llm.frames import releasing_shuffles
from duskline.llm.words import Words
from tests.llm import brute_force

no_deadline = settings(deadline=None, database=None)
numbers = st.lists(st.integers(0, 40) | st.integers(0, 2**50), max_size=200)


@no_deadline
@given(
    st.lists(
        st.text("aB \n\0é😀", max_size=30) | st.text("ab", min_size=60, max_size=70),
        max_size=6,
    )
)
def test_word_splitting_spacing_and_hashing_match_reference(texts):
    words = Words.split([text.encode() for text in texts])
    expected = [word.encode() for text in texts for word in brute_force.words(text)]
    assert words.to_arrow().to_pylist() == expected
    assert words.counts.tolist() == [len(brute_force.words(text)) for text in texts]
    assert words.spaced()[0] == b" ".join([b"", *expected, b""])
    assert (
        len(set(words.hashes()))
        == len(set(expected))
        == len(set(zip(expected, words.hashes())))
    )


@no_deadline
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 14))
def test_window_hashes_match_only_for_equal_windows(items, width):
    windows = brute_force.windows(items, width)
    hashes = window_hashes(mix64(np.array(items, np.int64) + 1), width)
    assert first_occurrences(hashes).tolist() == [
        windows.index(window) for window in windows
    ]


@no_deadline
@given(st.lists(st.integers(0, 50)), st.integers(1, 6))
def test_merges_overlapping_and_adjacent_spans(starts, width):
    merged = merge_spans(np.array(starts, int), np.array(starts, int) + width)
    assert list(zip(*merged)) == brute_force.find_marked_spans(
        brute_force.build_coverage_mask(starts, width, 60)
    )


@no_deadline
@given(st.lists(st.integers(0, 3) | st.integers(0, 2**63 - 1)))
def test_radix_argsort_matches_stable_sort(keys):
    assert radix_argsort(np.array(keys, np.int64)).tolist() == sorted(
        range(len(keys)), key=keys.__getitem__
    )


@no_deadline
@given(numbers, numbers)
def test_elias_fano_indexing_and_search_match_sorted_array(values, targets):
    values = np.sort(np.array(values, np.int64))
    targets = np.concatenate([np.array(targets, np.int64), values, values + 1])
    sequence = EliasFano.of(values)
    indices = np.arange(len(values))
    positions, is_exact_match = sequence.successor(targets)
    assert len(sequence) == len(values)
    assert (
        sequence[indices].tolist()
        == PackedInts.of(values)[indices].tolist()
        == values.tolist()
    )
    assert positions.tolist() == np.searchsorted(values, targets).tolist()
    assert is_exact_match.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2000, 50_000))
    assert (
        sum(array.nbytes for array in EliasFano.of(values).arrays) * 8 / len(values)
        < 10 + 2.1
    )


def test_pack_round_trips_and_compresses_constant_fields():
    dtype = np.dtype([("a", "u1"), ("b", "i8")])
    records = build_records(
        dtype, np.random.default_rng(0).integers(0, 256, 10_000), 2**60
    )
    assert (unpack(pack(records), dtype) == records).all()
    assert len(pack(records)) < 10_200
    assert len(unpack(pack(records[:0]), dtype)) == 0


def test_rebatch_by_key_does_not_split_groups():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2], [2, 3, 4], [5])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, ["key"])] == [
        [1, 1],
        [2, 2, 2],
        [3],
        [4],
        [5],
    ]


@pytest.mark.parametrize("fan_out", [3, 2048])
def test_exchange_colocates_equal_keys_regardless_of_fan_out(spark, fan_out):
    exchange = Exchange(
        np.dtype([("key", "i8")]), lambda records: mix64(records["key"]), 20, fan_out
    )

    def send(batches):
        return (
            exchange.send(build_records(exchange.dtype, batch["id"].to_numpy() % 500))
            for batch in batches
        )

    def receive(batches):
        return (
            pa.record_batch({"keys": [records["key"]]})
            for _, records in exchange.receive(batches)
        )

    payloads_df = exchange.deliver(
        spark.range(0, 2000, 1, 3).mapInArrow(send, PAYLOAD_SCHEMA)
    )
    buckets = [
        row["keys"]
        for row in payloads_df.mapInArrow(receive, "keys array<long>").collect()
    ]
    assert len(buckets) == 20 and sum(map(len, buckets)) == 2000
    assert sum(len(set(keys)) for keys in buckets) == 500


def test_connected_components_handles_long_unordered_chains(spark):
    chain = np.random.default_rng(1).permutation(40).tolist()
    edges_df = spark.createDataFrame(
        [*zip(chain, chain[1:]), (70, 60), (60, 70), (80, 80), (None, 5)],
        "a long, b long",
    )
    assert dict(connected_components(edges_df).collect()) == {
        **dict.fromkeys(range(1, 40), 0),
        70: 60,
    }


def test_array_expressions(spark):
    spans = F.expr("array((7, 9), (0, 5), (1, 2), (5, 6))").cast(
        "array<struct<start: int, end: int>>"
    )
    totals = [prefix_sums(F.array_repeat(F.lit(1), size)) for size in range(10)]
    merged, *totals = spark.range(1).select(merged_spans(spans), *totals).first()
    assert merged == [(0, 6), (7, 9)]
    assert totals == [list(range(1, size + 1)) for size in range(10)]


def test_releasing_shuffles_restores_session_config_on_error(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(conf_key)
    with pytest.raises(KeyError), releasing_shuffles(spark):
        raise KeyError
    assert spark.conf.get(conf_key) == original_value
