"""Compare the corpus queries that can be expressed in SQL with DuckDB's results."""

import duckdb
import pytest

from tillhouse.llm import queries, queries_sql
from tillhouse.sources.stored import get_table_path

REFERENCE_SQL = {
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
    queries.duplicate_documents: queries_sql.DUPLICATE_DOCUMENTS,
    queries.chat_examples: queries_sql.CHAT_EXAMPLES,
}


def run_reference_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "conversations"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{get_table_path(data_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_sample_corpus_matches_reference_sql(spark, sample_dir, query):
    actual = query(spark, sample_dir).toArrow().to_pylist()
    assert (
        sorted(actual, key=repr)
        == sorted(run_reference_sql(REFERENCE_SQL[query], sample_dir), key=repr)
        != []
    )
