"""Views and tables in the session catalog.

A published table is never overwritten in place.  Its rows are written to a
new version folder first; only when that write has succeeded does the catalog
entry switch to the new folder.  Readers therefore see the old version or the
new one, never a half-written table, and a plan may read a table while
computing its next version (overwriting a path that the same plan reads would
destroy its input).  Old version folders are left for the retention policy of
the storage they live on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Creates or replaces a session view (an unmaterialised staging layer)."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scans a published table."""
    return spark.table(name)


def _split(name: str) -> tuple[str | None, str]:
    parts = name.split(".")
    return (parts[0], parts[1]) if len(parts) == 2 else (None, name)


def ensure_database(spark: SparkSession, db: str, location_root: str) -> None:
    if not spark.catalog.databaseExists(db):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location_root}/{db}.db'")


def switch_table(spark: SparkSession, name: str, path: str, schema: T.StructType) -> None:
    """Points the catalog entry ``name`` at the Parquet folder ``path``."""
    if spark.catalog.tableExists(name):
        current = spark.catalog.getTable(name)
        if current.tableType not in ("EXTERNAL", "VIEW", "TEMPORARY"):
            raise RuntimeError(f"{name} is a managed table; refusing to replace it")
        # Stored tables read back as nullable; only names and types tell a new layout.
        if [(f.name, f.dataType) for f in spark.table(name).schema] == [(f.name, f.dataType) for f in schema]:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.sql(f"REFRESH TABLE {name}")
            return
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def switch_tables(spark: SparkSession, versions: dict[str, tuple[str, T.StructType]]) -> None:
    """Points several catalog entries at new folders (name: path and schema):
    all of them, or none when one fails."""
    before = {}
    try:
        for name, (path, schema) in versions.items():
            before[name] = _location(spark, name)
            switch_table(spark, name, path, schema)
    except Exception:
        for name, old in before.items():
            if old is not None:
                switch_table(spark, name, *old)
            elif spark.catalog.tableExists(name):
                spark.sql(f"DROP TABLE {name}")  # an entry made above; its files stay
        raise


def _location(spark: SparkSession, name: str) -> tuple[str, T.StructType] | None:
    """Folder and schema of a published table."""
    if not spark.catalog.tableExists(name):
        return None
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
    return described["data_type"], spark.table(name).schema


def new_version_path(location_root: str, name: str) -> str:
    db, table = _split(name)
    return f"{location_root}/{db or 'default'}/{table}/v-{uuid.uuid4().hex}"


def publish_table(df: DataFrame, name: str, location_root: str) -> DataFrame:
    """Replaces table ``name`` in full with the rows of ``df``.

    Creates the table's database if it is missing, writes a new version folder
    below ``location_root`` and switches the catalog entry to it.
    """
    spark = df.sparkSession
    db, _ = _split(name)
    if db:
        ensure_database(spark, db, location_root)
    path = new_version_path(location_root, name)
    df.write.mode("errorifexists").parquet(path)
    switch_table(spark, name, path, df.schema)
    return spark.table(name)
