"""A failed write must preserve the existing data and must never be read as an empty table."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from branchvoice import schemas
from branchvoice.sources import scratch
from branchvoice.sources.files import MissingInputError
from tests.tables import make_df, make_review, table


def inject_write_failure(df, column: str):
    """``rows`` with a made-up failure that strikes while they are being written."""
    return scratch.stored(df).withColumn(
        column, F.raise_error("made-up failure").cast(dict(df.dtypes)[column])
    )


@pytest.fixture
def reviews(spark):
    return table(spark, "raw_reviews", [make_review(i) for i in range(5)])


def test_failed_replace_preserves_table_for_readers_and_catalog(spark, warehouse):
    df = make_df(spark, [{"review_id": i} for i in range(3)], schemas.REVIEW_TOPICS)
    warehouse.replace("review_topics", df)
    with pytest.raises(PySparkException):
        warehouse.replace("review_topics", inject_write_failure(df, "topic_score"))
    assert (
        warehouse.read("review_topics").count()
        == spark.table(warehouse.sql_name("review_topics")).count()
        == 3
    )
    warehouse.replace("review_topics", df.limit(1))
    assert spark.table(warehouse.sql_name("review_topics")).count() == 1
