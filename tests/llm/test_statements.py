import duckdb
import pytest

from micspark.llm import queries, statements
from tests.compare import assert_matches_sql

STATEMENTS_BY_NAME = {
    "benchmark_overlap": statements.BENCHMARK_OVERLAP_SQL,
    "archived_pages": statements.ARCHIVED_PAGES_SQL,
}


@pytest.mark.parametrize("name", STATEMENTS_BY_NAME)
def test_query_matches_reference_sql(spark, data_dir, name):
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "pages"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    assert_matches_sql(
        getattr(queries, name)(spark, data_dir), connection, STATEMENTS_BY_NAME[name]
    )
