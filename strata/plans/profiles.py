"""Profiles of landed files, stored once per file and merged into a history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.operators.profiling import group_profiles
from strata.plans.batches import new_bronze_loads
from strata.plans.control import landing_months
from strata.plans.jobs import Layout
from strata.plans.sales import FILE_KEY
from strata.sources.loads import add_load, read_loads


def profile_new_files(spark: SparkSession, layout: Layout) -> DataFrame:
    """Profile the files that came to bronze since the last call, reading only their loads; returns the stored
    profiles of all files, one row per file and column."""
    if new := new_bronze_loads(spark, layout, layout.profiles):
        profiles = group_profiles(read_loads(spark, layout.bronze, new), FILE_KEY)
        add_load(spark, layout.profiles, profiles, spark.createDataFrame([(v,) for v in new], "key string"))
    return read_loads(spark, layout.profiles)


def profile_history(profiles: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per landing month (UTC, null for files without a notification) and column: nulls, and the distinct values
    in that month's files and in all files up to then.

    A column that empties out shows in ``nulls``, new brands or channels in the growth of the last figure.
    """
    months = profiles.join(landing_months(profiles, arrivals), FILE_KEY).groupBy("month", "column_name").agg(
        F.sum("non_null").alias("non_null"), F.sum("nulls").alias("nulls"), F.hll_union_agg("sketch").alias("sketch"))
    to_date = Window.partitionBy("column_name").orderBy(F.asc_nulls_last("month"))  # one row per month
    return months.select(
        F.col("month").alias("landing_month"), "column_name", "non_null", "nulls", F.hll_sketch_estimate("sketch").alias("approx_distinct"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(to_date)).alias("approx_distinct_to_date"))
