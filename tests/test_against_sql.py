"""Every result with an SQL statement equals that statement run in DuckDB over the same tables.

Runs on the smallest data set and on the small table with nulls, repeats and
repeated keys.  The SQL follows the definitions literally (row-level full
join, medians over expanded rows, kernel sums over every value), so it checks
the shortcuts the DataFrame code takes.
"""

from __future__ import annotations

import duckdb
import pytest

from labgaps import jobs
from labgaps.operators import sql_definitions as sql
from tests.frames import assert_same_rows

TABLES = ("observations", "clinical_course", "lab_bounds", "lab_map")
NAMES = sorted(n[: -len("_SQL")].lower() for n in dir(sql) if n.endswith("_SQL"))
# The density over the grid is slow in DuckDB; it is checked on the smallest set only.
HEAVY = {"lab_value_density"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return request.param, folder, con


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, tables, name):
    label, folder, con = tables
    if name in HEAVY and label != "sf0.001":
        pytest.skip("checked on the smallest set")
    actual = getattr(jobs, name)(spark, folder).toPandas()
    expected = con.execute(getattr(sql, name.upper() + "_SQL")).fetchdf()
    expected = expected[list(actual.columns)] if set(actual.columns) == set(expected.columns) else expected
    assert_same_rows(actual, expected)
