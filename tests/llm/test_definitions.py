"""Test corpus queries against their reference SQL definitions, where one exists."""

import duckdb
import pytest

from tests.compare import assert_same_rows
from txrisk.llm import definitions, queries

REFERENCE_SQL = {
    queries.repeated_word_removal: definitions.REPEATED_WORD_REMOVAL_SQL,
    queries.repeated_byte_removal: definitions.REPEATED_BYTE_REMOVAL_SQL,
    queries.boilerplate_removal: definitions.BOILERPLATE_REMOVAL_SQL,
    queries.near_duplicate_groups: definitions.NEAR_DUPLICATE_GROUPS_SQL,
    queries.nearest_embeddings: definitions.NEAREST_EMBEDDINGS_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, sample_data, query):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(str(sample_data / f"{table}.parquet")).create_view(
                table
            )
        expected = connection.sql(REFERENCE_SQL[query])
        actual = query(spark, str(sample_data))
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected)
