"""Every job that has DuckDB SQL beside it returns the same rows as DuckDB on that SQL."""

import os

import pytest

from linkrank.plans import jobs

from .compare import assert_same_rows, duckdb_result

SQL_DIR = os.path.join(os.path.dirname(jobs.__file__), "sql")
NAMES = sorted(n[:-4] for n in os.listdir(SQL_DIR) if n.endswith(".sql"))


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, tables_dir, name):
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        sql = f.read()
    got = getattr(jobs, name)(spark, tables_dir).toPandas()
    ref = duckdb_result(sql, tables_dir)
    assert_same_rows(got, ref)
