import os

import duckdb
import pytest

from tests.llm.texts import EDGE_CASE_DOCUMENTS, SCHEMA, make_document


@pytest.fixture(scope="session")
def documents(frame):
    """Return a factory that builds a documents DataFrame from texts, with IDs starting at 0."""
    return lambda texts: frame(
        [make_document(*id_and_text) for id_and_text in enumerate(texts)], SCHEMA
    )


@pytest.fixture(scope="session")
def odd_docs(frame):
    """Edge cases: nulls, empty and long texts, ties, duplicate rows and IDs, column name clashes."""
    return frame(EDGE_CASE_DOCUMENTS, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(frame):
    return frame([], SCHEMA)


@pytest.fixture(scope="session")
def sample_sql(sample_dir):
    """Yield a function that runs DuckDB SQL against the sample corpus."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "labels"):
            connection.read_parquet(
                os.path.join(sample_dir, f"{table}.parquet")
            ).create_view(table)
        yield lambda sql: connection.sql(sql).to_arrow_table()
