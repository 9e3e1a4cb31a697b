import pytest

from gridtally.llm.tables import read_table
from tests.llm.support import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def sample_docs(spark, sample_dir):
    """Return the sample corpus as a sorted list of (doc_id, text)."""
    return sorted(
        map(
            tuple,
            read_table(spark, sample_dir, "documents")
            .select("doc_id", "text")
            .collect(),
        )
    )


@pytest.fixture
def odd_docs(spark):
    return documents(spark, EDGE_CASE_ROWS, clashing=True)


@pytest.fixture
def no_docs(spark):
    return documents(spark, [], clashing=True)
