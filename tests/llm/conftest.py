import pytest

from fitloom.llm import tables
from fitloom.runtime import create_local_df
from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with nulls in every column, empty and very long texts, duplicate rows and conflicting extra columns."""
    return corpus.with_conflicting_columns(
        create_local_df(spark, corpus.EDGE_CASE_ROWS, corpus.SCHEMA).coalesce(3)
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return corpus.with_conflicting_columns(create_local_df(spark, [], corpus.SCHEMA))


@pytest.fixture
def without_broadcasts(monkeypatch):
    """Force every lookup to use a salted shuffle join, as it would on a large corpus."""
    monkeypatch.setattr(tables, "_MAX_BROADCAST_BYTES", 0)
