"""Column profiles and type inference for raw text tables.

Exact profiles unpivot the table into (column, value) pairs and aggregate them twice:
first per distinct value (combined on the map side), then per column.  That computes
exact distinct counts for every column with one shuffle, instead of one distinct
aggregation per column.  The cheap profile keeps one HyperLogLog sketch per column and
shuffles no values at all.  Profiles of groups keep their sketches, so they can be stored and merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.parsing import ISO_DATE, PLAIN_DECIMAL, PLAIN_INTEGER
from strata.operators.cleaning import spread_by_value

SKETCH_BITS = 14
_WS_ONLY = r"^\s*$"
_PADDED = r"^\s|\s$"


def profile_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: non_null, nulls, distinct_values (exact), blank_values, padded_values,
    min_length and max_length (in characters, over non-null values)."""
    cols = list(columns or df.columns)
    order = {c: i for i, c in enumerate(cols)}
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        ids=[], values=cols, variableColumnName="column_name", valueColumnName="value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    v = F.col("value")
    known = F.col("value").isNotNull()
    prof = per_value.groupBy("column_name").agg(
        F.sum(F.when(known, F.col("_n")).otherwise(0)).cast("long").alias("non_null"),
        F.sum(F.when(~known, F.col("_n")).otherwise(0)).cast("long").alias("nulls"),
        F.count_if(known).cast("long").alias("distinct_values"),
        F.sum(F.when(known & v.rlike(_WS_ONLY), F.col("_n")).otherwise(0)).cast("long").alias("blank_values"),
        F.sum(F.when(known & v.rlike(_PADDED), F.col("_n")).otherwise(0)).cast("long").alias("padded_values"),
        F.min(F.length(v)).cast("int").alias("min_length"),
        F.max(F.length(v)).cast("int").alias("max_length"))
    position = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(order[c]))])
    return prof.withColumn("_pos", position[F.col("column_name")]).orderBy("_pos").drop("_pos")


def approx_profile(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """Per column: exact non_null and nulls, and an approximate distinct count (HyperLogLog
    with relative standard deviation ``rsd``).

    Values are unpivoted and aggregated per column name: each map task keeps one sketch per
    column and the shuffle carries one row per column and task, never the values.
    """
    cols = list(columns or df.columns)
    order = {c: i for i, c in enumerate(cols)}
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        ids=[], values=cols, variableColumnName="column_name", valueColumnName="value")
    prof = long.groupBy("column_name").agg(
        F.count("value").cast("long").alias("non_null"),
        F.count_if(F.col("value").isNull()).cast("long").alias("nulls"),
        F.approx_count_distinct("value", rsd).cast("long").alias("approx_distinct"))
    position = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(order[c]))])
    return prof.withColumn("_pos", position[F.col("column_name")]).orderBy("_pos").drop("_pos")


def group_profiles(df: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Per value of ``key`` and column: exact ``non_null`` and ``nulls``, and a mergeable ``sketch`` of the distinct values.

    Spark sorts all rows of a task that has many groups, so rows are spread by group first, over more tasks the more
    there are.  Those of a large group stay apart by the part of the input they come from.  With 2^14 registers an
    estimate is within 5 % of the truth at over six standard deviations.
    """
    columns = [c for c in columns or df.columns if c != key]
    # Hashes take less space than texts, and sketches don't skip those of empty texts.
    hashes = df.select(key, F.spark_partition_id().alias("_part"), *[F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias(c) for c in columns])
    profiles = [F.struct(F.lit(c).alias("column_name"), F.count(c).alias("non_null"), F.count_if(F.col(c).isNull()).alias("nulls"),
                         F.hll_sketch_agg(c, F.lit(SKETCH_BITS)).alias("sketch")) for c in columns]
    return spread_by_value(hashes, [key, "_part"], df.count()).groupBy(key).agg(F.array(*profiles).alias("_profiles")).select(key, F.inline("_profiles"))


def infer_text_types(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Infer a type per text column from its trimmed non-null values, in one aggregation.

    'int' if all are whole numbers within 32 bits; else 'bigint' within 64 bits; else
    'double' if all are plain decimal numbers; else 'date' if all are yyyy-MM-dd real days;
    else 'string'.  A column without non-null values is 'string'.
    """
    cols = list(columns or df.columns)
    aggs = []
    for i, c in enumerate(cols):
        t = F.trim(F.col(c).cast("string"))
        nn = F.col(c).isNotNull()
        whole = t.rlike(PLAIN_INTEGER)
        aggs += [
            F.count(F.col(c)).alias(f"_n{i}"),
            F.count_if(nn & ~(whole & t.try_cast("int").isNotNull())).alias(f"_i{i}"),
            F.count_if(nn & ~(whole & t.try_cast("long").isNotNull())).alias(f"_l{i}"),
            F.count_if(nn & ~t.rlike(PLAIN_DECIMAL)).alias(f"_d{i}"),
            F.count_if(nn & ~(t.rlike(ISO_DATE) & t.try_cast("date").isNotNull())).alias(f"_t{i}"),
        ]
    one = df.agg(*aggs)

    def decide(i: int):
        return (F.when(F.col(f"_n{i}") == 0, F.lit("string"))
                .when(F.col(f"_i{i}") == 0, F.lit("int"))
                .when(F.col(f"_l{i}") == 0, F.lit("bigint"))
                .when(F.col(f"_d{i}") == 0, F.lit("double"))
                .when(F.col(f"_t{i}") == 0, F.lit("date"))
                .otherwise(F.lit("string")))

    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                     decide(i).alias("inferred_type")) for i, c in enumerate(cols)]
    return one.select(F.inline(F.array(*rows)))
