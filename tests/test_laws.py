"""Tests that results are invariant to batch size, partitioning, row order and duplicates."""

from random import Random

import pytest

from duskline.concurrency import run_concurrently
from duskline.queries import loads, streams
from duskline.queries.streams_sql import DISTINCT_SAMPLE_KEYS
from tests.awkward_tables import EdgeCaseTables, write_tables
from tests.comparing import assert_same_table, run_sql, get_reference_sql


@pytest.fixture(scope="module")
def tables() -> dict[str, list]:
    return EdgeCaseTables(2).tables()


@pytest.fixture(scope="module")
def folder(spark, tables, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("tables"), tables)


@pytest.mark.parametrize("batches", [1, 5])
def test_streaming_results_are_independent_of_batch_count(spark, folder, batches):
    def assert_matches_reference(query) -> None:
        expected = run_sql(folder, get_reference_sql(query) or DISTINCT_SAMPLE_KEYS)
        assert_same_table(
            query(spark, folder, batches).select(expected.column_names), expected
        )

    queries = [
        streams.stream_ingest,
        streams.stream_hourly_segments,
        streams.stream_silence_alerts,
        streams.stream_zone_hourly_averages,
        streams.stream_latest_values,
        streams.stream_dedup,
        streams.stream_hourly_arrivals,
    ]
    run_concurrently(spark, assert_matches_reference, queries)
