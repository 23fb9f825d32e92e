import duckdb
import pyarrow as pa
import pytest

from duskline.llm import queries
from tests.comparing import assert_same_table, get_reference_sql


@pytest.mark.parametrize(
    "query", [queries.repeated_passage_removal, queries.benchmark_contamination]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        assert_same_table(
            query(spark, sample_dir), pa.table(connection.sql(get_reference_sql(query)))
        )
