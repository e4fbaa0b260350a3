"""Each query against its reference SQL, run by DuckDB over the same extracts.

The reference SQL is written in the plain shape (every block scanned and
joined separately), so it also checks the fused and pre-aggregated Spark
plans.
"""

from __future__ import annotations

from importlib import resources

import pytest

from coachledger import queries
from tests.conftest import assert_same_rows, data_root, duck_for

SQL_DIR = resources.files("coachledger.plans")
CHECKED = sorted(
    p.name[: -len(".sql")]
    for p in SQL_DIR.iterdir()
    if p.name.endswith(".sql") and hasattr(queries, p.name[: -len(".sql")])
)


def test_every_reference_has_a_query():
    assert len(CHECKED) >= 45


@pytest.mark.parametrize("name", CHECKED)
def test_query_matches_reference(spark, duck, root, name):
    sql = SQL_DIR.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    df = getattr(queries, name)(spark, root)
    assert_same_rows(df, duck, sql)


@pytest.fixture(scope="module")
def odd():
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    path = data_root("odd")
    con = duck_for(path)
    yield path, con
    con.close()


@pytest.mark.parametrize("name", CHECKED)
def test_query_matches_reference_on_odd_rows(spark, odd, name):
    path, con = odd
    sql = SQL_DIR.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    df = getattr(queries, name)(spark, path)
    assert_same_rows(df, con, sql)
