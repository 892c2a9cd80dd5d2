"""Tests for publishing, using a database embedded in the Spark process."""

import pytest
from tankbook.sources.database import Database
from tankbook.sources.tables import WriteMetrics
from tests.comparing import values


@pytest.fixture
def database(spark):
    with Database.of_session(spark) as embedded_db:
        yield embedded_db


def test_upsert_merges_by_key_and_deduplicates_staged_rows(spark, database):
    def upsert(*rows):
        return database.upsert(
            spark.createDataFrame(rows, "id int, lower double"), "bands", ["id"]
        )

    assert upsert((1, 1.0), (2, None)) == WriteMetrics(inserted=2)
    assert upsert((2, 5.0), (2, 5.0), (3, None)) == WriteMetrics(inserted=1, updated=1)
    with pytest.raises(Exception, match="duplicate key"):
        upsert((1, 8.0), (1, 9.0))
    assert values(database.read("bands"), "id", "lower") == [
        (1, 1.0),
        (2, 5.0),
        (3, None),
    ]
    assert database.count("sys.systables WHERE tabletype = 'T'") == 1


def test_missing_schema_is_not_treated_as_missing_table(spark, database):
    with pytest.raises(
        Exception, match="Schema 'ELSEWHERE' does not exist"
    ) as exc_info:
        database.upsert(spark.range(1), "elsewhere.bands", ["id"])
    assert "executeQuery" in str(exc_info.value)
