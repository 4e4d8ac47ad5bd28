"""Each job with reference SQL returns the same rows and columns as DuckDB running it."""

from __future__ import annotations

import pytest

from fleetlens.plans import jobs
from fleetlens.plans.sql import reference_sql
from tests.oracle import assert_same_rows, duckdb_rows, duckdb_types, spark_rows

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, name):
    tables_dir = request.getfixturevalue(folder)
    cols, rows = spark_rows(getattr(jobs, name)(spark, tables_dir))
    ref_cols, ref_rows = duckdb_rows(SQL[name], tables_dir)
    assert cols == ref_cols
    assert_same_rows(rows, ref_rows)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_types_match_reference_sql(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    assert [f.dataType.simpleString() for f in df.schema.fields] == duckdb_types(SQL[name], sf0001)
