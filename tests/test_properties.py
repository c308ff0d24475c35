"""Laws that hold on the real tables, checked at sf0.01."""

import pytest
from pyspark.sql import functions as F

from strata.plans import queries


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_kept_plus_rejected_equals_landed(spark, folder):
    landed = queries.SalesSources(spark, folder).landing.count()
    kept = queries.clean_by_config(spark, folder).count()
    rejected = queries.rejected_rows(spark, folder).count()
    funnel = queries.cleaning_funnel(spark, folder).orderBy("step_no").collect()
    assert kept + rejected == landed
    assert funnel[-1]["remaining"] == kept
    assert sum(r["removed"] for r in funnel) == landed - kept


def test_lake_star_laws(spark, folder):
    star = queries.lake_star(spark, folder)
    silver = queries.silver_rows(spark, folder)
    fact = star.fact
    totals = fact.agg(F.count(F.lit(1)), F.sum("volume")).first()
    expected = silver.agg(F.count(F.lit(1)), F.sum("volume")).first()
    assert totals[0] == expected[0]
    assert totals[1] == pytest.approx(expected[1])
    assert fact.select("sales_id").distinct().count() == totals[0]
    for dim, key in ((star.dim_time, "date_key"), (star.dim_brand, "brand_key"),
                     (star.dim_trade_group, "trade_group_key"), (star.dim_region, "region_key")):
        stats = dim.agg(F.count(F.lit(1)).alias("n"), F.countDistinct(key).alias("d"),
                        F.min(key).alias("lo"), F.max(key).alias("hi")).first()
        assert (stats["d"], stats["lo"], stats["hi"]) == (stats["n"], 0, stats["n"] - 1)
        assert fact.join(dim, key, "left_anti").count() == 0


def test_detail_fact_keeps_cleaned_rows(spark, folder):
    strict = queries.strict_clean_sales(spark, folder)
    fact = queries.fact_sales_detail(spark, folder)
    assert fact.count() == strict.count()
    assert fact.filter(F.col("date_id").isNull() | F.col("product_id").isNull()).count() == 0


def test_approximate_profile_is_within_five_percent(spark, folder):
    exact = {r["column_name"]: r for r in queries.profile_landing_columns(spark, folder).collect()}
    approx = {r["column_name"]: r for r in queries.approx_landing_profile(spark, folder).collect()}
    assert set(exact) == set(approx)
    for name, e in exact.items():
        a = approx[name]
        assert (a["non_null"], a["nulls"]) == (e["non_null"], e["nulls"])
        assert abs(a["approx_distinct"] - e["distinct_values"]) <= 0.05 * max(e["distinct_values"], 1)


def test_stable_keys_are_unique_per_dimension(spark, folder):
    keys = queries.stable_member_keys(spark, folder)
    per_dim = keys.groupBy("dimension").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("member_key").alias("k"))
    assert all(r["n"] == r["k"] for r in per_dim.collect())
    assert keys.filter(F.col("member_key").isNull()).count() == 0
