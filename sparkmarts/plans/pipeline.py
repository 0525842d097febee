"""Warehouse builds: the checked refresh, the direct build and the daily build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmarts.plans import cdc, customer_history, incremental, marts, quality, reports, staging
from sparkmarts.sources.catalog import (
    ensure_database,
    new_version_path,
    publish_table,
    publish_view,
    switch_tables,
)
from sparkmarts.sources.files import read_raw

MART_TABLES = {"dim_customers": "marts.dim_customers", "fct_daily_sales": "marts.fct_daily_sales"}

REFRESH_SCHEMA = T.StructType(
    [
        T.StructField("relation", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("published", T.BooleanType()),
    ]
)


def stage_views(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Reads the three raw sources with declared schemas and publishes the
    staging views."""
    return {
        "stg_customers": publish_view(staging.stg_customers(read_raw(spark, source_dir, "shop_customers")), "stg_customers"),
        "stg_orders": publish_view(staging.stg_orders(read_raw(spark, source_dir, "shop_orders")), "stg_orders"),
        "stg_order_items": publish_view(
            staging.stg_order_items(read_raw(spark, source_dir, "shop_order_lines")), "stg_order_items"
        ),
    }


def build_marts(staged: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The two marts in their storage layout."""
    return {
        "dim_customers": marts.dim_customers(staged["stg_customers"], staged["stg_orders"]),
        "fct_daily_sales": marts.fct_storage_order(
            marts.fct_daily_sales(staged["stg_orders"], staged["stg_order_items"])
        ),
    }


def _failures(spark: SparkSession, relations: dict[str, DataFrame], now: str) -> dict[tuple[str, str], int]:
    # One job for all assertions of these relations; the result has one row
    # per assertion, so collecting it is bounded.
    rows = quality.assertion_failures(relations, now).collect()
    return {(r["relation"], r["check_name"]): r["failures"] for r in rows}


def checked_marts(
    spark: SparkSession, staged: dict[str, DataFrame], now: str, location_root: str
) -> tuple[dict[tuple[str, str], int], bool]:
    """Runs the staging assertions; when all pass, writes the marts to new
    version folders, runs their assertions on the written rows and switches
    the catalog to them only when those pass too.  Returns the failure count
    of every assertion that ran and whether the marts were published."""
    results = _failures(spark, staged, now)
    if any(v != 0 for v in results.values()):
        return results, False
    ensure_database(spark, "marts", location_root)
    written = {}
    for rel, df in build_marts(staged).items():
        path = new_version_path(location_root, MART_TABLES[rel])
        df.write.mode("errorifexists").parquet(path)
        written[rel] = (path, spark.read.schema(df.schema).parquet(path), df.schema)
    mart_results = _failures(spark, {rel: w[1] for rel, w in written.items()}, now)
    results.update(mart_results)
    if any(v != 0 for v in mart_results.values()):
        return results, False
    switch_tables(spark, {MART_TABLES[rel]: (path, schema) for rel, (path, _, schema) in written.items()})
    return results, True


def refresh_warehouse(spark: SparkSession, source_dir: str, now: str, location_root: str) -> DataFrame:
    """Stages, checks staging, builds and checks the marts, and publishes the
    marts only when every assertion passed.

    A failed staging assertion stops the build before any mart is built.  The
    marts are written to new version folders and checked there; the catalog
    switches to them only when their assertions pass, so on any failure the
    previously published marts stay untouched.  Returns one row per
    assertion: failures, outcome (pass, fail, skipped) and whether the marts
    were published.
    """
    staged = stage_views(spark, source_dir)
    results, published = checked_marts(spark, staged, now, location_root)
    rows = []
    for rel in (*quality.STAGING, *quality.MARTS):
        for name in quality.declared_assertions(rel):
            failures = results.get((rel, name))
            outcome = "skipped" if failures is None else ("pass" if failures == 0 else "fail")
            rows.append((rel, name, failures, outcome, published))
    return spark.createDataFrame(rows, REFRESH_SCHEMA)


def _row_count(df: DataFrame, relation: str, kind: str) -> DataFrame:
    return df.agg(
        F.lit(relation).alias("relation"), F.lit(kind).alias("kind"), F.count(F.lit(1)).alias("row_count")
    )


def run_elt(spark: SparkSession, source_dir: str, location_root: str, show_samples: bool = True) -> DataFrame:
    """Direct build without checks: three staging views and two marts
    rebuilt in full.  Prints the top five customers and the six latest
    category-days as a sample, and returns (relation, kind, row_count)."""
    staged = stage_views(spark, source_dir)
    tables = {
        rel: publish_table(df, MART_TABLES[rel], location_root) for rel, df in build_marts(staged).items()
    }
    if show_samples:
        reports.top_customers_brief(tables["dim_customers"]).show(truncate=False)
        reports.recent_category_sales(tables["fct_daily_sales"]).show(truncate=False)
    parts = [_row_count(df, rel, "view") for rel, df in staged.items()]
    parts += [_row_count(df, rel, "table") for rel, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DAILY_BUILD_SCHEMA = T.StructType(
    [
        T.StructField("step", T.IntegerType()),
        T.StructField("relation", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("failed_assertions", T.LongType()),
    ]
)


def daily_build(
    spark: SparkSession,
    source_dir: str,
    now: str,
    location_root: str,
    database: str,
) -> DataFrame:
    """The scheduled daily build, in dependency order: staging views and
    their assertions; the marts, built, checked and published only when
    staging and their own assertions pass; the incremental orders table (one
    run over everything landed so far); the customer history (every extract
    newer than the stored history); and the change-log current-state view.
    The incremental table and the history read the raw sources, so a failed
    staging assertion does not hold them back.

    Returns one row per step: the relation, its kind, whether it was built,
    published or skipped, its row count, and how many of its declared
    assertions failed (NULL where none ran).
    """
    staged = stage_views(spark, source_dir)
    results, published = checked_marts(spark, staged, now, location_root)

    def failed(rel: str):
        ran = [v for (r, _), v in results.items() if r == rel]
        return sum(1 for v in ran if v) if ran else None

    steps: list[tuple] = []
    for rel, df in staged.items():
        steps.append((rel, "view", "built", df, failed(rel)))
    for rel, name in MART_TABLES.items():
        if published:
            steps.append((rel, "table", "published", spark.table(name), failed(rel)))
        else:
            steps.append((rel, "table", "skipped", None, failed(rel)))
    orders_table = f"{database}.fct_orders_incremental"
    landed = staging.stg_orders_landed(read_raw(spark, source_dir, "shop_orders"))
    steps.append(("fct_orders_incremental", "table", "built",
                  incremental.run_incremental(spark, orders_table, landed, location_root), None))
    history_table = f"{database}.customers_snapshot"
    extracts = read_raw(spark, source_dir, "customer_extracts")
    history = customer_history.continue_history(spark, history_table, extracts, location_root)
    steps.append(("customers_snapshot", "table", "built", history, None))
    log = read_raw(spark, source_dir, "order_change_log")
    steps.append(("stg_orders_cdc_current", "view", "built",
                  publish_view(cdc.cdc_current_state(log), "stg_orders_cdc_current"), None))

    counted = [
        (i + 1, rel, kind, outcome, df.count() if df is not None else None, fails)
        for i, (rel, kind, outcome, df, fails) in enumerate(steps)
    ]
    return spark.createDataFrame(counted, DAILY_BUILD_SCHEMA)
