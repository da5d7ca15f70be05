from datetime import date

import pytest
from branchvoice.sources.database import Database
from branchvoice.sources.files import MissingInputError
from tests.tables import table


def test_jdbc_options_are_passed_to_embedded_database(spark, setting):
    with setting("spark.branchvoice.jdbc.batchsize", "7"):
        assert Database.from_session(spark).options["batchsize"] == "7"


def test_connection_options_are_read_from_session_config(spark, setting):
    # The URL and password are dummy values; no connection is opened.
    with (
        setting("spark.branchvoice.jdbc.url", "jdbc:example:db"),
        setting("spark.branchvoice.jdbc.password", "made-up"),
    ):
        database = Database.from_session(spark)
    assert database.options == {"url": "jdbc:example:db", "password": "made-up"}
    assert "made-up" not in repr(database)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_master_requires_jdbc_url(spark, monkeypatch, master):
    monkeypatch.setattr(spark.sparkContext, "master", master)
    with pytest.raises(RuntimeError, match="jdbc.url"):
        Database.from_session(spark)
