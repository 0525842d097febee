"""Exports of the marts to operational databases over JDBC.

Executors write the rows (``numPartitions`` parallel connections, batched
inserts); no table row passes through the Spark driver.  Key checks run in
Spark before anything is written, so a failed check leaves the target as it
was.  Connection URLs and passwords are never logged or put in messages.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmarts.plans import export
from sparkmarts.workspace import Workspace


class DuplicateKeyError(ValueError):
    """Raised when export rows repeat a key of the target table."""


def key_profile(df: DataFrame, key: Sequence[str]) -> tuple[int, bool]:
    """(number of repeated key values, whether a key column holds NULL), in
    one job over ``df``.  Keys compare NULL-safely here, so a NULL key that
    occurs twice counts as repeated."""
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), F.first(any_null).alias("_null"))
    row = per_key.agg(
        F.count_if(F.col("_n") > 1).alias("repeated"),
        F.coalesce(F.max(F.col("_null").cast("int")), F.lit(0)).alias("has_null"),
    ).first()
    return row["repeated"], bool(row["has_null"])


def assert_unique_key(df: DataFrame, key: Sequence[str], table: str) -> bool:
    """Fails when a key value repeats; returns whether a key column holds
    NULL (such a key is declared UNIQUE, since a primary key forbids NULL)."""
    dup, has_null = key_profile(df, key)
    if dup:
        raise DuplicateKeyError(f"{dup} key values of {list(key)} repeat; {table} was not changed")
    return has_null


def _execute(df: DataFrame, url: str, properties: Mapping[str, str], statement: str) -> None:
    # One DDL statement on the Spark driver through the JVM's JDBC driver
    # manager; Spark's JDBC writer has no way to declare a key.
    jvm = df.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(statement)
        stmt.close()
    finally:
        conn.close()


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    num_partitions: int = 8,
    batch_size: int = 1000,
) -> None:
    """Drops, recreates and loads ``table`` from the executors."""
    (
        df.write.mode("overwrite")
        .option("numPartitions", num_partitions)
        .option("batchsize", batch_size)
        .jdbc(url, table, properties=dict(properties or {}))
    )


def stored_once(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder and read back."""
    path = Workspace.for_run(df.sparkSession, "export").path("rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sync_keyed(
    df: DataFrame,
    url: str,
    table: str,
    key: Sequence[str],
    properties: Mapping[str, str] | None = None,
    num_partitions: int = 8,
) -> int:
    """Replaces ``table`` with ``df`` and declares its key: a primary key,
    or a unique constraint when a key column holds NULL.  A repeated key
    fails before anything is written.  Returns the rows written."""
    props = dict(properties or {})
    has_null = assert_unique_key(df, key, table)
    write_jdbc(df, url, table, props, num_partitions)
    kind = "UNIQUE" if has_null else "PRIMARY KEY"
    _execute(df, url, props, f"ALTER TABLE {table} ADD CONSTRAINT {table}_key {kind} ({', '.join(key)})")
    return df.count()


def reverse_etl_sync(
    dim: DataFrame,
    fct: DataFrame,
    url: str,
    synced_at: str,
    properties: Mapping[str, str] | None = None,
) -> dict[str, int]:
    """Copies the customer dimension and the daily fact into the keyed
    operational tables with one sync time.  Both inputs are checked before
    either target is touched.  Each export is computed and stored once; the
    checks, the load and the count read it from there."""
    profiles = stored_once(export.customer_profiles_export(dim, synced_at))
    metrics = stored_once(export.daily_metrics_export(fct, synced_at))
    targets = [
        (profiles, export.CUSTOMER_PROFILES_TABLE, export.CUSTOMER_PROFILES_KEY),
        (metrics, export.DAILY_METRICS_TABLE, export.DAILY_METRICS_KEY),
    ]
    for df, table, key in targets:
        assert_unique_key(df, key, table)
    return {table: sync_keyed(df, url, table, key, properties) for df, table, key in targets}


def database_url() -> str:
    """The target database from ``POSTGRES_URL``, else ``DATABASE_URL``."""
    url = os.environ.get("POSTGRES_URL") or os.environ.get("DATABASE_URL")
    if not url:
        raise RuntimeError("set POSTGRES_URL or DATABASE_URL to the target database")
    return url


def jdbc_target(url: str) -> tuple[str, dict[str, str]]:
    """A ``postgresql://user:password@host:port/database`` URL as the JDBC URL
    and connection properties that Spark's writer takes.  JDBC URLs pass as
    they are."""
    if url.startswith("jdbc:"):
        return url, {}
    parts = urlsplit(url)
    if parts.scheme not in ("postgres", "postgresql"):
        raise ValueError(f"not a PostgreSQL URL: scheme {parts.scheme!r}")
    host = parts.netloc.rpartition("@")[2]
    login = {"user": parts.username, "password": parts.password}
    query = f"?{parts.query}" if parts.query else ""
    return f"jdbc:postgresql://{host}{parts.path}{query}", {k: unquote(v) for k, v in login.items() if v is not None}


def sync_native(
    dim: DataFrame,
    fct: DataFrame,
    synced_at: str,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> dict[str, int]:
    """Replaces both operational tables with the marts in their own types
    plus a ``synced_at`` timestamp, without keys (repeated rows allowed)."""
    target, login = jdbc_target(url or database_url())
    written = {}
    for df, table in [
        (stored_once(export.native_copy(dim, synced_at)), export.CUSTOMER_PROFILES_TABLE),
        (stored_once(export.native_copy(fct, synced_at)), export.DAILY_METRICS_TABLE),
    ]:
        write_jdbc(df, target, table, {**login, **(properties or {})})
        written[table] = df.count()
    return written
