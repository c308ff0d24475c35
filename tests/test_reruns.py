"""Repeated runs, binding gates, exact totals and published sets."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions.exact import exact_sum
from strata.functions.names import standard_name
from strata.operators.cleaning import add_lineage_columns
from strata.plans import jobs
from strata.sources.layers import publish_version, published_tables, register_table, write_layer
from tests.fixtures import SCHEMA, line
from tests.test_jobs import CLEAN, CONFIG, CONFIG_SCHEMA, LOOKUP, LOOKUP_SCHEMA, NOW, RULES, RULES_SCHEMA


@pytest.fixture()
def control(spark):
    return [spark.createDataFrame(LOOKUP, LOOKUP_SCHEMA), spark.createDataFrame(CONFIG, CONFIG_SCHEMA),
            spark.createDataFrame(RULES, RULES_SCHEMA)]


def test_a_second_run_changes_no_count(spark, control, scratch):
    layout, landed = jobs.Layout(scratch), spark.createDataFrame(CLEAN, SCHEMA)
    for _ in range(2):
        status = jobs.medallion_end_to_end(spark, landed, *control, layout, NOW).collect()
        assert [(r["status"], r["rows_out"]) for r in status] == [("success", 3)] * 3


def test_empty_silver_with_a_failing_rule_publishes_nothing(spark, control, scratch):
    # An unmet column count fails whatever the rows are.
    channels, configs, rules = control
    strict = rules.union(spark.createDataFrame(
        [("s#9", "silver_consistency", "silver", 9, "ColumnCount > 99", "ColumnCount", None, None, 99)], RULES_SCHEMA))
    landed = spark.createDataFrame([line("2006-01-01", "LEMON", "WEST", "SUPERMARKET", None)], SCHEMA)
    layout = jobs.Layout(scratch)
    status = {r["layer"]: r["status"] for r in jobs.medallion_end_to_end(spark, landed, channels, configs, strict, layout, NOW).collect()}
    assert status == {"bronze": "success", "silver": "failed", "gold": "skipped"}
    with pytest.raises(FileNotFoundError):
        published_tables(spark, layout.gold)


def test_totals_are_exact_or_fail(spark):
    small = spark.createDataFrame([(0.00004,)] * 10 + [(1e15,)], "v double")
    assert small.where("v < 1").agg(exact_sum("v")).first()[0] == 0.0004
    assert small.agg(exact_sum("v")).first()[0] == 1e15 + 0.0004
    with pytest.raises(Exception, match="can't be summed exactly"):
        spark.createDataFrame([(1e30,)], "v double").agg(exact_sum("v")).collect()


def test_tables_published_together_are_read_together(spark, scratch):
    one, two = (spark.createDataFrame([(n,)], "n int") for n in (1, 2))
    publish_version(spark, scratch, {"a": one, "b": one})
    tables = published_tables(spark, scratch)
    first = tables["a"].first()["n"]
    publish_version(spark, scratch, {"a": two, "b": two})
    assert (first, tables["b"].first()["n"]) == (1, 1)
    assert published_tables(spark, scratch)["b"].first()["n"] == 2


def test_registering_again_shows_new_columns(spark, scratch):
    spark.range(1).write.parquet(f"{scratch}/one")
    register_table(spark, "rerun_db", "grown", f"{scratch}/one")
    spark.range(1).withColumn("added", F.lit(1)).write.parquet(f"{scratch}/two")
    register_table(spark, "rerun_db", "grown", f"{scratch}/two")
    assert spark.table("rerun_db.grown").columns == ["id", "added"]


def test_a_hot_month_is_written_by_several_tasks(spark, scratch):
    rows = spark.range(400_000).select(F.lit(2024).alias("year"), F.lit(1).alias("month"), F.sha2(F.col("id").cast("string"), 256).alias("x"))
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        write_layer(rows, f"{scratch}/hot", ["year", "month"])
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert len(spark.read.parquet(f"{scratch}/hot").inputFiles()) > 1


def test_processing_time_is_utc(spark):
    stamped = add_lineage_columns(spark.range(1), "silver", "job", dt.datetime(2025, 1, 8), True)
    assert stamped.select(F.unix_seconds("processed_timestamp")).first()[0] == 1736294400


def test_standard_names():
    raw = ["SALES_VOLUME", "Unit-Price", "a.b", "$ Volume", "Größe (kg)"]
    assert [standard_name(r) for r in raw] == ["sales_volume", "unit_price", "ab", "_volume", "größe_kg"]
