import pytest
from pyspark.sql import functions as F

from strata.operators.keys import with_dense_key, with_stable_keys
from strata.plans import lake, reports, sales
from tests.fixtures import DIRTY, LOOKUP, LOOKUP_SCHEMA, SCHEMA, sales_config


def test_dense_keys_follow_member_order_whatever_the_partitioning(spark):
    values = [("b",), (None,), ("a",), (" a",), ("é",), ("b",), ("Z",)]
    expected = [(0, None), (1, " a"), (2, "Z"), (3, "a"), (4, "b"), (5, "é")]
    for parts in (1, 3, 7):
        df = spark.createDataFrame(values, "m string").repartition(parts)
        got = [(r[0], r[1]) for r in with_dense_key(df.distinct(), "k", ["m"]).orderBy("k").collect()]
        assert got == expected


def test_stable_keys_depend_only_on_text(spark):
    a = spark.createDataFrame([("brand", "x"), ("brand", None), ("region", "x")], "dimension string, member string")
    b = spark.createDataFrame([("region", "x"), ("brand", "x"), ("brand", None), ("brand", "x")],
                              "dimension string, member string").repartition(3)
    ka = {(r[0], r[1]): r[2] for r in with_stable_keys(a, "dimension", "member", "k").collect()}
    kb = {(r[0], r[1]): r[2] for r in with_stable_keys(b, "dimension", "member", "k").collect()}
    assert ka == kb and len(set(ka.values())) == 3 and all(v is not None for v in ka.values())


@pytest.fixture()
def star(spark):
    landing = spark.createDataFrame(DIRTY, SCHEMA)
    channels = spark.createDataFrame(LOOKUP, LOOKUP_SCHEMA)
    silver = sales.enrich_with_channel(sales.clean_by_config(landing, sales_config()), channels)
    return silver, lake.build_lake_star(silver)


def test_fact_keeps_rows_and_total_and_every_key_exists(star):
    silver, s = star
    fact = s.fact
    assert fact.count() == silver.count()
    assert fact.select("sales_id").distinct().count() == fact.count()
    for key, dim in (("date_key", s.dim_time), ("brand_key", s.dim_brand),
                     ("trade_group_key", s.dim_trade_group), ("region_key", s.dim_region)):
        assert fact.filter(F.col(key).isNull()).count() == 0
        assert fact.join(dim, key, "left_anti").count() == 0
    assert lake.denormalize(s).count() == fact.count()


def test_lake_reports_on_the_dirty_fixture(star):
    _, s = star
    top = [(r[0], r[1], r[2], r[3]) for r in reports.top_trade_groups_by_region(s).collect()]
    # The lake path keeps the row with a bad date (null date), so WEST GROCERY is 10 + 10 + 7.
    assert top == [("CANADA", "SERVICES", 4.0, 1), ("WEST", "GROCERY", 27.0, 1), ("WEST", "ENTERTAINMENT", -2.5, 2)]
    low = [(r[0], r[1], r[2]) for r in reports.lowest_brand_by_region(s).collect()]
    assert low == [("CANADA", "GRAPE", 4.0), ("WEST", "GRAPE", -2.5)]
    names = {r["month_name"] for r in reports.brand_sales_by_month_name(s).collect()}
    assert names == {"January", "February", "March"}
    share = {(r[0], r[1]): r[4] for r in reports.brand_share_by_region(s).collect()}
    assert share[("CANADA", "GRAPE")] == pytest.approx(0.5)


def test_detail_star_answers_under_the_strict_policy(spark):
    from strata.plans import detail
    landing = spark.createDataFrame(DIRTY, SCHEMA)
    channels = spark.createDataFrame(LOOKUP, LOOKUP_SCHEMA)
    star = detail.build_detail_star(sales.strict_clean(landing), sales.channel_lookup_clean(channels))
    assert star.fact.count() == 5
    assert star.fact.filter(F.col("channel_id").isNull()).count() == 1
    top = [(r[0], r[1], r[2]) for r in reports.top_trade_groups_detail_star(star).collect()]
    assert top == [("CANADA", "SERVICES", 4.0), ("WEST", "GROCERY", 20.0), ("WEST", "ENTERTAINMENT", -2.5)]
    low = [(r[0], r[1], r[2]) for r in reports.lowest_brand_by_region_detail(detail.denormalize(star)).collect()]
    assert low == [("CANADA", "GRAPE", 4.0), ("WEST", "GRAPE", -2.5)]
    answers = reports.business_answers(sales.lenient_clean(landing.filter(F.col("DATE") != "not a date"), channels))
    months = {(r[1], r[2]): r[4] for r in answers.filter(F.col("question") == "brand_month").collect()}
    assert months[("LEMON", "2006-01")] == 30.0


def test_dense_keys_by_first_appearance(spark):
    from strata.operators.keys import dense_dimension_by_first_appearance
    rows = spark.createDataFrame([(3, "b"), (1, "c"), (2, "b"), (5, "a"), (1, None)], "pos int, m string")
    got = [(r["k"], r["m"]) for r in dense_dimension_by_first_appearance(rows, ["m"], "pos", "k").orderBy("k").collect()]
    assert got == [(0, None), (1, "c"), (2, "b"), (3, "a")]
