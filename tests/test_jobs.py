import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from strata.config import UnknownTableError
from strata.plans import jobs
from tests.fixtures import LOOKUP, LOOKUP_SCHEMA, SCHEMA, line

NOW = dt.datetime(2025, 1, 8)
RULES_SCHEMA = ("rule_id string, ruleset_name string, layer string, rule_no int, rule_text string, rule_type string, "
                "column_name string, expected_type string, threshold bigint")
RULES = [
    ("b#1", "bronze_structure", "bronze", 1, "ColumnCount > 0", "ColumnCount", None, None, 0),
    ("b#2", "bronze_structure", "bronze", 2, 'IsComplete "DATE"', "IsComplete", "DATE", None, None),
    ("s#1", "silver_consistency", "silver", 1, 'IsComplete "DATE"', "IsComplete", "DATE", None, None),
    ("s#2", "silver_consistency", "silver", 2, 'IsComplete "TRADE_GROUP_DESC"', "IsComplete", "TRADE_GROUP_DESC", None, None),
    ("s#3", "silver_consistency", "silver", 3, 'ColumnDataType "VOLUME" = "double"', "ColumnDataType", "VOLUME", "double", None),
    ("g#1", "gold_fact_accuracy", "gold", 1, 'IsComplete "VOLUME"', "IsComplete", "VOLUME", None, None),
    ("g#2", "gold_fact_accuracy", "gold", 2, 'IsComplete "date_key"', "IsComplete", "date_key", None, None),
]
CONFIG_SCHEMA = ("table_name string, source_path string, bronze_path string, silver_path string, gold_path string, "
                 "format string, schema_version string, delimiter string, partition_columns array<string>, "
                 "partition_keys array<string>, quality_rules struct<remove_duplicates:boolean,critical_columns:array<string>>, "
                 "column_renames array<struct<column_name:string,target_name:string>>, "
                 "schema_mapping array<struct<column_name:string,target_type:string>>, "
                 "data_quality_rules struct<bronze:array<string>,silver:array<string>,gold:array<string>>")
CONFIG = [("sales_data", "l/", "b/", "s/", "g/", "parquet", "1.0", "\t", ["year", "month"], ["year", "month"],
           (True, ["date", "brand_nm", "btlr_org_lvl_c_desc", "volume"]), [("sales_volume", "volume")],
           [("date", "date"), ("year", "integer"), ("month", "integer"), ("volume", "double")], None)]

CLEAN = [line("2006-01-01", "LEMON", "WEST", "SUPERMARKET", "10.00"),
         line("2006-02-01", "GRAPE", "WEST", "LODGING", "-2.50", month="2"),
         line("2006-03-29", "LEMON", "CANADA", "SUPERETTE", "4.00", month="3")]


@pytest.fixture()
def inputs(spark):
    return (spark.createDataFrame(LOOKUP, LOOKUP_SCHEMA), spark.createDataFrame(CONFIG, CONFIG_SCHEMA),
            spark.createDataFrame(RULES, RULES_SCHEMA))


def test_unknown_table_fails_before_reading(spark, inputs, scratch):
    channels, configs, rules = inputs
    # Any read of these rows raises, so the job must stop before touching them.
    never_read = spark.createDataFrame(CLEAN, SCHEMA).withColumn("DATE", F.raise_error(F.lit("rows were read")))
    with pytest.raises(UnknownTableError):
        jobs.bronze_to_silver(spark, never_read, channels, configs, rules, jobs.Layout(scratch), "unknown", NOW)


def test_silver_gate_pass_writes_partitioned_silver_and_logs(spark, inputs, scratch):
    channels, configs, rules = inputs
    layout = jobs.Layout(scratch)
    out = jobs.bronze_to_silver(spark, spark.createDataFrame(CLEAN, SCHEMA), channels, configs, rules, layout, now=NOW)
    assert out.count() == 3
    assert out.filter(~F.col("data_quality_passed")).count() == 0
    assert glob.glob(f"{layout.silver}/sales/v=*/year=2006/month=2")
    assert spark.table("silver_db.sales_data_silver").count() == 3
    log = jobs.RunLog(spark, layout.run_log).read().collect()
    assert [(r["layer"], r["processing_status"], r["record_count"]) for r in log] == [("silver", "completed", 3)]


def test_silver_gate_failure_writes_nothing(spark, inputs, scratch):
    channels, configs, rules = inputs
    layout = jobs.Layout(scratch)
    bad = CLEAN + [line("not a date", "LEMON", "WEST", "SUPERMARKET", "1.00")]
    out = jobs.bronze_to_silver(spark, spark.createDataFrame(bad, SCHEMA), channels, configs, rules, layout, now=NOW)
    assert out.filter(F.col("data_quality_passed")).count() == 0
    assert not os.path.exists(layout.silver)
    log = jobs.RunLog(spark, layout.run_log).read().first()
    assert (log["processing_status"], log["record_count"]) == ("failed", 0)
    assert 'IsComplete "DATE"' in log["error_message"]


def test_medallion_runs_all_layers_when_gates_pass(spark, inputs, scratch):
    channels, configs, rules = inputs
    layout = jobs.Layout(scratch)
    status = jobs.medallion_end_to_end(spark, spark.createDataFrame(CLEAN, SCHEMA), channels, configs, rules, layout, NOW)
    got = {r["layer"]: (r["status"], r["rows_in"], r["rows_out"]) for r in status.collect()}
    assert got == {"bronze": ("success", 3, 3), "silver": ("success", 3, 3), "gold": ("success", 3, 3)}
    from strata.sources.layers import read_published
    assert read_published(spark, layout.gold, "dim_region").count() == 2
    assert spark.table("gold_db.fact_sales").count() == 3


def test_medallion_stops_after_a_failed_gate(spark, inputs, scratch):
    channels, configs, rules = inputs
    layout = jobs.Layout(scratch)
    landed = spark.createDataFrame(CLEAN + [line(None, "LEMON", "WEST", "SUPERMARKET", "1.00")], SCHEMA)
    status = {r["layer"]: r["status"] for r in jobs.medallion_end_to_end(spark, landed, channels, configs, rules, layout, NOW).collect()}
    assert status == {"bronze": "failed", "silver": "skipped", "gold": "skipped"}
    assert not os.path.exists(layout.silver) and not os.path.exists(layout.gold)


def test_detail_star_job_writes_csv_and_reports_negatives(spark, inputs, scratch):
    channels, _, _ = inputs
    landing = spark.createDataFrame(CLEAN, SCHEMA)
    fact, negatives = jobs.raw_to_detail_star(spark, landing, channels, scratch)
    assert fact.count() == 3 and negatives == 1
    for name in ("dim_date", "dim_product", "dim_location", "dim_channel", "fact_sales_detail", "negative_volume_audit"):
        assert os.path.isdir(f"{scratch}/{name}")
    audit = spark.read.option("header", True).csv(f"{scratch}/negative_volume_audit").first()
    assert (audit["rows"], audit["negative_rows"]) == ("3", "1")
