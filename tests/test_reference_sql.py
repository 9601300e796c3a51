"""Every report with reference SQL gives the same rows in Spark and in DuckDB.

The six published views that many reports read are computed by Spark and registered in
DuckDB; test_views.py and test_season_edges.py hold them to hand-written rows.
"""

import os

import duckdb
import pytest

from heatsheet import catalog
from heatsheet.plans.reference_sql import VIEWS, available, reads_views, season_sql
from heatsheet.spec import TABLE_ORDER

# Jobs that write stored outputs are covered in test_jobs.py.
STORING = {"season_extract", "season_load", "mart_export", "season_refresh", "weekly_incremental_publish", "csv_sink"}


def canon(rows):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(spark, sf_small):
    con = duckdb.connect()
    for t in TABLE_ORDER:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_small, t)}.parquet')")
    for view in VIEWS:
        con.register(view, getattr(catalog, view)(spark, sf_small).toArrow())
    return con


@pytest.mark.parametrize("name", [n for n in available() if n not in STORING])
def test_matches_reference(spark, duck, sf_small, name):
    df = getattr(catalog, name)(spark, sf_small)
    expected = duck.execute(season_sql(name))
    assert [c.lower() for c in df.columns] == [d[0].lower() for d in expected.description]
    assert canon(df.collect()) == canon(expected.fetchall())


def test_odd_tables(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    con = duckdb.connect()
    for t in TABLE_ORDER:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(odd, t)}.parquet')")
    for name in ("constraint_audit", "repair_audit", "place_time_consistency"):
        assert not reads_views(name)
        assert canon(getattr(catalog, name)(spark, odd).collect()) == canon(con.execute(season_sql(name)).fetchall()), name
