"""Lookups: attaching attributes from a small lookup table and swapping natural keys
for surrogate keys.

A lookup must never multiply fact rows.  ``unique_lookup`` checks that each key has one
distinct row (an aggregation over the small lookup table that returns at most one row)
and fails otherwise, so the join that follows is one-to-one.  No join here forces a strategy: Spark broadcasts a side
whose estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and adaptive
execution re-plans from measured sizes; anything larger stays a shuffle join, with the
skew-join optimization splitting hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class LookupKeyConflict(ValueError):
    """A lookup table has two different rows for one key."""


def check_unique_keys(lookup: DataFrame, key: str, values: Sequence[str]) -> None:
    """Fail if a non-null key has two different rows (exact repeats count once).

    A distributed aggregation over the lookup table that returns at most one row to
    the driver; it runs before the join is planned, so it holds however the join is
    optimized later.
    """
    distinct = lookup.select(key, *values).dropDuplicates().filter(F.col(key).isNotNull())
    clash = distinct.groupBy(key).count().filter(F.col("count") > 1).limit(1).collect()
    if clash:
        raise LookupKeyConflict(f"lookup key {clash[0][key]!r} has {clash[0]['count']} different rows")


def unique_lookup(lookup: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """One row per non-null ``key`` of a lookup table, exact repeated lines removed.

    Fails (``LookupKeyConflict``) if a key has two different rows.
    """
    check_unique_keys(lookup, key, values)
    return lookup.select(key, *values).dropDuplicates().filter(F.col(key).isNotNull())


def enrich(df: DataFrame, lookup: DataFrame, left_on: str, right_on: str,
           values: Sequence[str]) -> DataFrame:
    """Left-join attribute columns from a lookup table by exact key equality.

    Unmatched rows, and rows whose key is null, keep nulls.  The lookup table must
    have one distinct row per key (checked first), so the output has one row per input row.
    """
    ref = unique_lookup(lookup, right_on, values)
    if right_on != left_on:
        ref = ref.withColumnRenamed(right_on, "_lookup_key")
        cond = F.col(left_on) == F.col("_lookup_key")
        return df.join(ref, cond, "left").drop("_lookup_key")
    return df.join(ref, on=left_on, how="left")


def lookup_key(df: DataFrame, dim: DataFrame, natural: Sequence[str], key: str,
               how: str = "left") -> DataFrame:
    """Add a dimension's surrogate key by null-safe equality on its natural key columns.

    ``dim`` must have one row per natural key (dimensions built here do).  Null matches
    null, so a null attribute finds its null member.
    """
    renamed = dim.select(F.col(key), *[F.col(c).alias(f"_nk_{i}") for i, c in enumerate(natural)])
    cond = None
    for i, c in enumerate(natural):
        term = F.col(c).eqNullSafe(F.col(f"_nk_{i}"))
        cond = term if cond is None else cond & term
    joined = df.join(renamed, cond, how)
    return joined.drop(*[f"_nk_{i}" for i in range(len(natural))])


def key_conflicts(lookup: DataFrame, key: str, label: str) -> DataFrame:
    """Keys with two or more distinct rows (exact repeats count once): the number of rows
    and the distinct labels, ascending by code point, nulls left out."""
    distinct = lookup.dropDuplicates()
    return (distinct.groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.array_sort(F.collect_set(label)).alias("groups"))
            .filter(F.col("n_rows") > 1))
