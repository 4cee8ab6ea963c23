"""Compare a job's output with the result of running its SQL statement in DuckDB."""

import duckdb

from polypin.sources.tables import SCHEMAS
from polypin.statements import load_statement
from tests.support.compare import assert_same, rows


def run_statement(query, database):
    """Run a SQL query against the Parquet tables in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{database}/{table}.parquet").create_view(table)
        return connection.sql(query).to_arrow_table()


def assert_agrees_with_sql(actual_df, job, database):
    """Assert that column names, types and rows match the job's SQL result, if it has a statement."""
    if query := load_statement(job):
        expected = run_statement(query, database)
        assert expected.schema.names == actual_df.columns
        assert expected.schema.types == actual_df.limit(0).toArrow().schema.types
        assert_same(
            rows(actual_df), zip(*(column.to_pylist() for column in expected.columns))
        )
