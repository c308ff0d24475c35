"""Landing by header, new columns and broken runs, on files made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F
from strata.plans import jobs
from strata.sources.layers import publish_version, register_published


def land(root, name, *lines):
    os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
    with open(f"{root}/{name}", "w", encoding="utf-8") as file:
        file.writelines("\t".join(line) + "\n" for line in lines)


def drifting_files(root):
    land(root, "2024/a.tsv", ["DATE", "BRAND_NM"], ["2024-01-01", "LEMON"])
    land(root, "2024/b [1] 50%+.tsv", ["BRAND_NM", "DATE", "NEW_COL"], ["GRAPE", "2024-01-02", "n"], ["LIME"])
    land(root, "c.tsv", ["﻿date", '"BRAND_NM"', "", "new_col "], ["2024-01-03", '"a ""b"" c"', "x"], ["junk"] * 3000)
    land(root, "header only.tsv", ["DATE", "LATER"])


EXPECTED = {("2024/a.tsv", "2024-01-01", "LEMON", None), ("2024/b [1] 50%+.tsv", "2024-01-02", "GRAPE", "n"),
            ("2024/b [1] 50%+.tsv", None, "LIME", None), ("c.tsv", "2024-01-03", 'a "b" c', None), ("c.tsv", "junk", "junk", "junk")}


def found(bronze):
    rows = bronze.select("source_file", "DATE", "BRAND_NM", "NEW_COL").collect()
    assert len(rows) == len(EXPECTED)
    return {tuple(r) for r in rows}


def test_old_silver_stays_until_the_new_one_is_complete(spark, scratch):
    layout = jobs.Layout(scratch)
    rows = spark.createDataFrame([(1, 2024, 1)], "x int, year int, month int")
    jobs.publish_silver(spark, rows, layout, "kept", ["year", "month"])
    failing = rows.withColumn("x", F.raise_error(F.lit("lost")).cast("int"))
    with pytest.raises(Exception, match="lost"):
        jobs.publish_silver(spark, failing, layout, "kept", ["year", "month"])
    assert [tuple(r) for r in spark.table("silver_db.kept_silver").collect()] == [(1, 2024, 1)]


def test_sql_views_switch_together(spark, scratch):
    def publish(n):
        table = spark.createDataFrame([(n,)], "n int")
        publish_version(spark, scratch, {"a": table, "b": table})

    publish(1)
    register_published(spark, "together_db", scratch, {"a": "a", "b": "b"})
    earlier = spark.table("together_db.a").withColumnRenamed("n", "m")  # its files are looked up here
    publish(2)
    later = spark.table("together_db.b")
    assert [tuple(r) for r in earlier.crossJoin(later).collect()] == [(1, 1)]
    register_published(spark, "together_db", scratch, {"a": "a", "b": "b"}, settle_seconds=0)
    assert spark.table("together_db.a").first()["n"] == 2
