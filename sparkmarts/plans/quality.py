"""The warehouse's declared data assertions.

Twenty-nine assertions over the staged relations and the two marts.  Each
relation is scanned once for its uniqueness and all of its row-level
assertions (conditional counts per key, then their totals); relationships add
one anti join each.  Shared inputs appear once in the combined plan, so Spark
reuses their scans and shuffles.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmarts.functions.scalars import ts_literal
from sparkmarts.operators.checks import (
    check_accepted_values,
    check_relationship,
    check_unique,
    null_counts,
)
from sparkmarts.operators.tasks import task_count

# Statuses an order may have in the landing table.
ACCEPTED_STATUSES = ("completed", "returned", "cancelled")

# How far ahead of "now" an order date may lie before it counts as future.
FUTURE_TOLERANCE = "INTERVAL 1 HOUR"

# Rows of a relation that one task checks for repeated keys or missing parents.
ROWS_PER_TASK = 1_000_000

STAGING = ("stg_customers", "stg_orders", "stg_order_items")
MARTS = ("dim_customers", "fct_daily_sales")

NOT_NULL = {
    "stg_customers": ["customer_id", "email", "created_at"],
    "stg_orders": ["order_id", "customer_id", "status", "order_date"],
    "stg_order_items": ["order_item_id", "order_id", "unit_price", "quantity"],
    "dim_customers": ["customer_id", "total_orders", "lifetime_spend"],
    "fct_daily_sales": ["order_day", "category", "total_orders", "gross_revenue", "net_revenue"],
}

UNIQUE = {
    "stg_customers": "customer_id",
    "stg_orders": "order_id",
    "stg_order_items": "order_item_id",
    "dim_customers": "customer_id",
}

# (child relation, child column, parent relation, parent column)
RELATIONSHIPS = [
    ("stg_orders", "customer_id", "stg_customers", "customer_id"),
    ("stg_order_items", "order_id", "stg_orders", "order_id"),
]


def future_order(now: str) -> Column:
    """Order dated strictly more than one hour after ``now``."""
    return F.col("order_date") > ts_literal(now) + F.expr(FUTURE_TOLERANCE)


def non_positive_amount() -> Column:
    """Price, subtotal or quantity zero or less; NULL fails none of them."""
    return (F.col("unit_price") <= 0) | (F.col("subtotal") <= 0) | (F.col("quantity") <= 0)


def net_above_gross() -> Column:
    return F.col("net_revenue") > F.col("gross_revenue")


def accepted_status_violation() -> Column:
    s = F.col("status")
    return s.isNotNull() & ~s.isin(list(ACCEPTED_STATUSES))


def row_assertions(now: str) -> dict[str, dict[str, Column]]:
    """Per relation: assertion name -> condition true on a violating row."""
    return {
        "stg_orders": {
            "accepted_values_status": accepted_status_violation(),
            "no_future_orders": future_order(now),
        },
        "stg_order_items": {"positive_item_amounts": non_positive_amount()},
        "fct_daily_sales": {"net_le_gross": net_above_gross()},
    }


def check_no_future_orders(orders: DataFrame, now: str) -> DataFrame:
    return orders.where(future_order(now)).select("order_id", "customer_id", "order_date")


def check_positive_item_amounts(items: DataFrame) -> DataFrame:
    return items.where(non_positive_amount())


def check_net_le_gross(fct: DataFrame) -> DataFrame:
    return fct.where(net_above_gross()).select("order_day", "category", "gross_revenue", "net_revenue")


def check_accepted_status(orders: DataFrame) -> DataFrame:
    return check_accepted_values(orders, "status", ACCEPTED_STATUSES)


def unique_violations(relations: Mapping[str, DataFrame]) -> DataFrame:
    """(relation, key_value, occurrences) for every repeated key value."""
    parts = [
        check_unique(relations[rel], [key]).select(
            F.lit(rel).alias("relation"), F.col(key).alias("key_value"), "occurrences"
        )
        for rel, key in UNIQUE.items()
        if rel in relations
    ]
    return _union(parts)


def not_null_counts(relations: Mapping[str, DataFrame]) -> DataFrame:
    """(relation, column_name, null_rows) for every declared not-null column,
    zero counts included; one scan per relation."""
    parts = [
        null_counts(relations[rel], cols).select(F.lit(rel).alias("relation"), "column_name", "null_rows")
        for rel, cols in NOT_NULL.items()
        if rel in relations
    ]
    return _union(parts)


def orphan_rows(relations: Mapping[str, DataFrame]) -> DataFrame:
    """(relation, row_id, missing_key) for child rows without a parent."""
    ids = {"stg_orders": "order_id", "stg_order_items": "order_item_id"}
    parts = [
        check_relationship(relations[child], col, relations[parent], field).select(
            F.lit(child).alias("relation"),
            F.col(ids[child]).alias("row_id"),
            F.col(col).alias("missing_key"),
        )
        for child, col, parent, field in RELATIONSHIPS
        if child in relations and parent in relations
    ]
    return _union(parts)


def assertion_failures(
    relations: Mapping[str, DataFrame],
    now: str,
    not_null: Mapping[str, list[str]] | None = None,
    unique: Mapping[str, str] | None = None,
    relationships: list[tuple[str, str, str, str]] | None = None,
    row_checks: Mapping[str, Mapping[str, Column]] | None = None,
) -> DataFrame:
    """(relation, check_name, failures) for every declared assertion whose
    relations are given: repeated key values for uniqueness, violating rows
    otherwise.  The declarations default to the shop warehouse's; pass your
    own to check other relations the same way.  Uniqueness and row-level
    assertions of one relation share a single pass: counts per key value, then
    their totals.  Relations with keys are counted first, so that the tasks which
    hold their keys grow in number, not in size."""
    not_null = NOT_NULL if not_null is None else not_null
    unique = UNIQUE if unique is None else unique
    relationships = RELATIONSHIPS if relationships is None else relationships
    rows = row_assertions(now) if row_checks is None else row_checks
    keyed = {*unique, *(child for child, *_ in relationships)}
    tasks = {rel: task_count(df, ROWS_PER_TASK) for rel, df in relations.items() if rel in keyed}
    parts: list[DataFrame] = []
    for rel, df in relations.items():
        counts = {f"not_null_{c}": F.count_if(F.col(c).isNull()) for c in not_null.get(rel, [])}
        counts.update({name: F.count_if(cond) for name, cond in rows.get(rel, {}).items()})
        if rel in unique:
            key = unique[rel]
            df = df.repartition(tasks[rel], key).groupBy(key)
            df = df.agg(F.count(F.lit(1)).alias("_rows"), *[agg.alias(name) for name, agg in counts.items()])
            counts = {name: F.coalesce(F.sum(name), F.lit(0)) for name in counts}
            counts[f"unique_{key}"] = F.count_if(F.col(key).isNotNull() & (F.col("_rows") > 1))
        if counts:
            wide = df.agg(*[agg.alias(name) for name, agg in counts.items()])
            parts.append(
                wide.unpivot([], list(counts), "check_name", "failures").select(
                    F.lit(rel).alias("relation"), "check_name", "failures"
                )
            )
    for child, col, parent, field in relationships:
        if child in relations and parent in relations:
            # The join takes its number of tasks from the parents.
            parents = relations[parent].repartition(tasks[child], field)
            orphans = check_relationship(relations[child], col, parents, field)
            parts.append(
                orphans.agg(
                    F.lit(child).alias("relation"),
                    F.lit(f"relationships_{col}").alias("check_name"),
                    F.count(F.lit(1)).alias("failures"),
                )
            )
    return _union(parts).select("relation", "check_name", F.col("failures").cast("bigint").alias("failures"))


def quality_report(relations: Mapping[str, DataFrame], now: str) -> DataFrame:
    """Every assertion with its failure count and whether it passed; each runs
    regardless of the others."""
    return assertion_failures(relations, now).withColumn("passed", F.col("failures") == 0)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def declared_assertions(relation: str) -> list[str]:
    """Names of the assertions declared on ``relation``."""
    names = []
    if relation in UNIQUE:
        names.append(f"unique_{UNIQUE[relation]}")
    names += [f"not_null_{c}" for c in NOT_NULL.get(relation, [])]
    names += [f"relationships_{col}" for child, col, _, _ in RELATIONSHIPS if child == relation]
    names += list(row_assertions("1970-01-01 00:00:00").get(relation, {}))
    return names
