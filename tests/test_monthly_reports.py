"""Outages, restatements, date formats and monthly totals, on small rows made up for the tests."""

import datetime as dt

from strata.plans import jobs, reports, sales
from tests.fixtures import DIRTY, LOOKUP, LOOKUP_SCHEMA, SCHEMA, sales_config

UTC = dt.timezone.utc


def test_matrix_and_mart_keep_all_sales(spark, scratch):
    channels = spark.createDataFrame(LOOKUP, LOOKUP_SCHEMA)
    silver = sales.enrich_with_channel(sales.clean_by_config(spark.createDataFrame(DIRTY, SCHEMA), sales_config()), channels)
    matrix = {(r[0], r[1]): r[2] for r in reports.region_channel_matrix(silver, channels).collect()}
    assert matrix == {("WEST", "GROCERY"): 27.0, ("WEST", "ENTERTAINMENT"): -2.5, ("WEST", "SERVICES"): 0.0,
                      ("CANADA", "GROCERY"): 0.0, ("CANADA", "ENTERTAINMENT"): 0.0, ("CANADA", "SERVICES"): 4.0}
    layout = jobs.Layout(scratch)
    for _ in range(2):
        mart = jobs.publish_monthly_mart(spark, silver, layout).collect()
        assert sum(r["sales_rows"] for r in mart) == silver.count()
        assert sum(r["total_sales_volume"] or 0 for r in mart) == 32.5
    assert spark.table("gold_db.monthly_sales_mart").count() == len(mart)
