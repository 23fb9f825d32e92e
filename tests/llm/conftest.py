import pytest

from duskline.llm.tables import read_corpus_table
from tests.llm.corpora import Rows, make_edge_case_rows


@pytest.fixture(scope="session")
def awkward() -> Rows:
    return make_edge_case_rows()


@pytest.fixture(scope="session")
def sample(spark, sample_dir) -> Rows:
    """The sample corpus as (doc_id, text) tuples."""
    return [
        tuple(row)
        for row in read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    ]
