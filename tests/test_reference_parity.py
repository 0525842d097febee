"""Every job with a reference statement returns the same rows as DuckDB
running that statement over the same raw files."""

import os

import pytest

from sparkmarts import jobs
from sparkmarts.plans.reference_sql import SQL_DIR, reference_sql
from tests.conftest import data_root
from tests.parity import compare, duckdb_rows

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference(spark, name, table_set):
    source_dir = os.path.join(data_root(), table_set)
    df = getattr(jobs, name)(spark, source_dir)
    rows = [tuple(r) for r in df.collect()]
    ref_cols, ref_rows = duckdb_rows(source_dir, reference_sql(name))
    assert compare(df.columns, rows, ref_cols, ref_rows) == []


def test_every_reference_has_a_job():
    assert all(hasattr(jobs, n) for n in NAMES)
