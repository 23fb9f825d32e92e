"""Compare every query with its DuckDB reference SQL on sample, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from duskline.queries import models_sql
from duskline.queries.audits_sql import SORTED_LOG_KEYS
from duskline.queries.catalog import all_queries
from duskline.queries.streams_sql import DISTINCT_SAMPLE_KEYS
from tests.awkward_tables import EdgeCaseTables, write_tables
from tests.comparing import assert_same_table, run_sql, get_reference_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]

pytestmark = pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])


@pytest.fixture(scope="module")
def folders(spark, sample_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": sample_dir,
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), EdgeCaseTables(1).tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def started(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected tests' queries concurrently, since on small tables they spend most of their time waiting."""

    def run_query(name: str, tables: str) -> pa.Table:
        return QUERIES[name](spark, folders[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], case["tables"]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started, name, tables) -> pa.Table:
    return started[name, tables].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(result, folders, name, tables):
    assert_same_table(
        result, run_sql(folders[tables], get_reference_sql(QUERIES[name]))
    )


@pytest.mark.parametrize("name", ["sort_log_values"])
def test_sort_log_values_orders_and_preserves_rows(result, folders, tables):
    expected_keys = run_sql(folders[tables], SORTED_LOG_KEYS)
    assert_same_table(result.select(expected_keys.column_names), expected_keys)
    assert_same_table(
        result.drop_columns("row_no"), run_sql(folders[tables], "FROM log_values")
    )


@pytest.mark.parametrize("name", ["stream_dedup"])
def test_stream_dedup_keeps_one_source_row_per_sample(result, folders, tables):
    expected_keys = run_sql(folders[tables], DISTINCT_SAMPLE_KEYS)
    assert_same_table(result.select(expected_keys.column_names), expected_keys)
    unmatched_rows_sql = (
        f"FROM result EXCEPT SELECT {', '.join(result.column_names)} FROM log_values"
    )
    assert run_sql(folders[tables], unmatched_rows_sql, result=result).num_rows == 0


@pytest.mark.parametrize("name", ["column_profile_approx"])
def test_approx_profile_is_within_error_bounds(result, folders, tables):
    assert result.num_rows == 11
    for row in result.to_pylist():
        column = row["column_name"]
        median = row["approx_median"]
        exact_counts_sql = f"SELECT count({column}) AS filled, count(DISTINCT {column}) AS different FROM readings"
        non_null_count, distinct_count = (
            run_sql(folders[tables], exact_counts_sql).to_pylist()[0].values()
        )
        assert row["non_null_count"] == non_null_count
        assert abs(row["approx_distinct"] - distinct_count) <= max(
            2, 0.05 * distinct_count
        )
        assert (median is None) == (
            column in ("zone_path", "lamp_name") or not non_null_count
        )
        if median is not None:
            numeric_expr = (
                f"epoch({column})"
                if column.endswith("_time")
                else f"CAST({column} AS DOUBLE)"
            )
            values = (
                run_sql(folders[tables], f"SELECT {numeric_expr} FROM readings")[0]
                .drop_null()
                .to_numpy()
            )
            assert median in values
            assert (
                max((values < median).sum(), (values > median).sum())
                <= 0.51 * non_null_count
            )


@pytest.mark.parametrize("name", ["zone_quartiles_approx"])
def test_approx_quartiles_are_within_error_bounds(result, folders, tables):
    cast_sql = "SELECT zone_path, CAST(COLUMNS(* EXCLUDE (zone_path, lamp_name, event_time, update_time)) AS DOUBLE)"
    unpivot_sql = f"UNPIVOT ({cast_sql} FROM readings) ON COLUMNS(* EXCLUDE zone_path) INTO NAME measure VALUE amount"
    groups = run_sql(
        folders[tables],
        f"SELECT zone_path, measure, list(amount) AS amounts FROM ({unpivot_sql}) GROUP BY ALL",
    )
    values_by_group = {
        (row["zone_path"], row["measure"]): row["amounts"] for row in groups.to_pylist()
    }
    assert result.num_rows == len(values_by_group)
    for row in result.to_pylist():
        values = values_by_group[row["zone_path"], row["measure"]]
        assert row["value_count"] == len(values)
        for probability, quartile in (
            (0.25, row["lower_quartile"]),
            (0.5, row["median"]),
            (0.75, row["upper_quartile"]),
        ):
            assert quartile in values
            assert sum(value < quartile for value in values) <= (
                probability + 0.01
            ) * len(values)
            assert sum(value > quartile for value in values) <= (
                1.01 - probability
            ) * len(values)


@pytest.mark.parametrize(
    ("name", "fixed_part", "valid"),
    [
        (
            "estimate_metered_power",
            models_sql.READINGS_TO_ESTIMATE,
            "estimated_power BETWEEN 0 AND 1e9",
        ),
        (
            "voltage_profile_clusters",
            models_sql.DAILY_VOLTAGE_CURVES,
            "cluster BETWEEN 0 AND 3",
        ),
        ("lamp_failure_risk", models_sql.FAILURE_LABELS, "risk BETWEEN 0 AND 1"),
        (
            "unusual_lamps",
            models_sql.LIT_LAMPS,
            "coalesce(score, 0) BETWEEN 0 AND 1e9 AND is_unusual IS NOT NULL",
        ),
    ],
    ids=["power", "clusters", "risk", "unusual"],
)
def test_model_returns_valid_predictions_for_expected_rows(
    result, folders, tables, fixed_part, valid
):
    expected = run_sql(folders[tables], fixed_part)
    assert_same_table(result.select(expected.column_names), expected)
    assert (
        run_sql(
            folders[tables], f"FROM result WHERE ({valid}) IS NOT TRUE", result=result
        ).num_rows
        == 0
    )
