"""Every job with a DuckDB statement, over the small tables with NULLs,
repeated rows and repeated keys."""

import pytest

from strata.jobs import checks, compliance, extract, history, incremental, layers, profiling
from tests.compare import assert_same_rows
from tests.conftest import TABLES

MODULES = [layers, checks, compliance, profiling, incremental, history, extract]
CASES = [(m, name[:-4].lower()) for m in MODULES for name in dir(m)
         if name.endswith("_SQL") and callable(getattr(m, name[:-4].lower(), None))]


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def duck_odd(odd):
    import duckdb
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{odd}/{name}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_on_odd_tables(spark, odd, duck_odd, module, name):
    sql = getattr(module, name.upper() + "_SQL")
    assert_same_rows(getattr(module, name)(spark, odd), duck_odd, sql)
