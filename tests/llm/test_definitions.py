"""Test that jobs with exact results match their SQL definitions on the sample tables."""

import duckdb
import pytest

from tests.compare import assert_same_rows
from tillroll.llm import definitions, queries


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.embedding_duplicates, definitions.EMBEDDING_DUPLICATES_SQL),
        (queries.minhash_duplicates, definitions.MINHASH_DUPLICATES_SQL),
        (queries.repeated_substrings, definitions.REPEATED_SUBSTRINGS_SQL),
        (queries.common_lines, definitions.COMMON_LINES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_sql_definition(spark, sample, job, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{sample}/{table}.parquet").create_view(table)
        expected = connection.sql(sql)
        result_df = job(spark, sample)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())
