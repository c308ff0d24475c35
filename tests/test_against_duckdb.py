"""Each query with a DuckDB statement of its result is run on the smallest table folder
and compared with DuckDB row for row (as multisets)."""

import datetime
import decimal
from collections import Counter

import duckdb
import pytest

from strata.plans import queries, runs
from strata.plans.duckdb_sql import STATEMENTS

TABLES = ["landing_sales", "channel_lookup", "table_configs", "dq_rules", "run_log", "file_arrivals"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime) and v.tzinfo:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/sf0.001/{t}.parquet'")
    return con


CASES = [n for n in STATEMENTS if hasattr(queries, n) or hasattr(runs, n)]


@pytest.mark.parametrize("name", CASES)
def test_query_matches_duckdb(spark, duck, data_dir, name):
    fn = getattr(queries, name, None) or getattr(runs, name)
    df = fn(spark, f"{data_dir}/sf0.001")
    ours = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    res = duck.execute(STATEMENTS[name])
    cols = [d[0] for d in res.description]
    theirs = Counter(tuple(_norm(x) for x in r) for r in res.fetchall())
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert ours == theirs


# Queries that join the channel lookup into silver rows; on the odd tables one channel has
# two different lookup rows, so these must fail instead of repeating sales rows.
NEEDS_UNIQUE_LOOKUP = {"refresh_silver_months", "lenient_clean_sales", "conform_silver_schema", "enrich_with_channel",
                       "silver_partition_summary", "silver_month_slice", "dim_time", "dim_time_calendar",
                       "dim_brand", "dim_trade_group", "dim_region", "top_trade_groups_by_region",
                       "sql_over_gold", "brand_sales_by_month", "brand_sales_by_month_name",
                       "brand_sales_by_period", "lowest_brand_by_region", "brand_month_growth",
                       "brand_share_by_region", "monthly_volume_extent", "layer_row_counts",
                       "dq_silver_ruleset", "dq_gold_fact_ruleset"}


@pytest.fixture(scope="module")
def duck_odd(data_dir):
    import os
    folder = f"{data_dir}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", [n for n in CASES if n not in NEEDS_UNIQUE_LOOKUP])
def test_query_matches_duckdb_on_odd_tables(spark, duck_odd, data_dir, name):
    fn = getattr(queries, name, None) or getattr(runs, name)
    df = fn(spark, f"{data_dir}/odd")
    ours = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    theirs = Counter(tuple(_norm(x) for x in r) for r in duck_odd.execute(STATEMENTS[name]).fetchall())
    assert ours == theirs


@pytest.mark.parametrize("name", sorted(NEEDS_UNIQUE_LOOKUP))
def test_conflicting_lookup_fails_silver_queries(spark, duck_odd, data_dir, name):
    from strata.operators.lookup import LookupKeyConflict
    with pytest.raises(LookupKeyConflict):
        (getattr(queries, name, None) or getattr(runs, name))(spark, f"{data_dir}/odd").collect()
