"""Publishing tables again, and database URLs (with made-up credentials)."""

import pytest
from pyspark.sql import functions as F

from sparkmarts.sources.catalog import publish_table
from sparkmarts.sources.jdbc import jdbc_target


def test_publishing_again_never_drops_the_table(spark, scratch, monkeypatch):
    statements, run = [], type(spark).sql
    monkeypatch.setattr(type(spark), "sql", lambda self, q, *a, **k: statements.append(q) or run(self, q, *a, **k))
    for n in (3, 5):
        stored = publish_table(spark.range(n).select("id", F.lit("x").alias("y")), "republished.marts", scratch)
        assert stored.count() == n
    assert not [q for q in statements if q.startswith("DROP")]


def test_database_url_becomes_a_jdbc_url_with_a_login():
    url, login = jdbc_target("postgresql://ann:p%40ss@db.example:5433/shop?sslmode=require")
    assert url == "jdbc:postgresql://db.example:5433/shop?sslmode=require"
    assert login == {"user": "ann", "password": "p@ss"}
    assert jdbc_target("jdbc:postgresql://db/shop") == ("jdbc:postgresql://db/shop", {})
    with pytest.raises(ValueError):
        jdbc_target("mysql://db/shop")
