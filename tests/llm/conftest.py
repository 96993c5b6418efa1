"""Shared fixtures for the corpus operator tests."""

import duckdb
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge cases: nulls, empty and very long texts, a duplicate row and conflicting column names."""
    return with_conflicting_columns(create_corpus(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_corpus(spark, [])


@pytest.fixture(scope="session")
def run_sql(medium_dir):
    """Run a query in DuckDB over the generated documents and return the sorted rows."""

    def run_query(query: str) -> list[tuple]:
        with duckdb.connect() as conn:
            conn.read_parquet(f"{medium_dir}/documents.parquet").create_view(
                "documents"
            )
            return sorted(conn.sql(query).fetchall())

    return run_query
