"""Surrogate keys for dimension members and row ids for facts.

Dense keys (0, 1, 2, ... in the members' sort order) are given without moving all members into
one task: members are range-partitioned and sorted, each row gets its position inside its
partition, the per-partition counts are turned into offsets, and key = offset + position.  The
positions are stored in the shared folder first, so counting and numbering see the same
partitioning.

Stable keys depend only on the member text: a 64-bit hash of a null-marked,
dimension-tagged encoding.  A collision between two different members of a dimension
raises an error at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import materialize

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its lower 33 bits


def _ordering(order_by: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order_by]


def with_dense_key(members: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Number distinct ``members`` 0..n-1 in ascending order of ``order_by`` (nulls first,
    text by code point); ``key`` becomes the first column.

    ``members`` must be distinct on ``order_by``, which makes the numbering independent of
    partitioning and input order.  The result is a table of known size, so Spark broadcasts it to
    joins if it is small and shuffles it otherwise.
    """
    order = _ordering(order_by)
    # Range partitioning reads its input twice; the stored members spare the larger rows behind them.
    numbered = materialize(materialize(members, "members").repartitionByRange(*order).sortWithinPartitions(*order)
                           .withColumn("_mid", F.monotonically_increasing_id()), "numbered-members")
    part = F.shiftright(F.col("_mid"), _POS_BITS).cast("int")
    position = F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    # One number per partition comes back: how many members are in it.
    sizes = dict(numbered.groupBy(part.alias("part")).count().collect())
    before = [sum(n for p, n in sizes.items() if p < i) for i in range(max(sizes, default=0) + 1)]
    offsets = F.array(*[F.lit(n).cast("bigint") for n in before])
    return numbered.select((F.element_at(offsets, part + 1) + position).alias(key), *members.columns)


def dense_dimension(rows: DataFrame, attributes: Sequence[str], key: str) -> DataFrame:
    """Distinct members of ``attributes`` (null is a member) with a dense key."""
    return with_dense_key(rows.select(*attributes).distinct(), key, attributes)


def with_stable_keys(members: DataFrame, dimension_col: str, member_col: str, key: str) -> DataFrame:
    """Distinct (dimension, member) pairs with a text-derived key; fails on a collision.

    Grouping by (dimension, key) keeps one row per key; a key shared by two different
    members makes reading the member raise an error.
    """
    distinct = members.select(dimension_col, member_col).distinct()
    keyed = distinct.withColumn(key, member_text_key_col(dimension_col, member_col))
    per_key = keyed.groupBy(dimension_col, key).agg(
        F.count(F.lit(1)).alias("_members"), F.any_value(member_col, ignoreNulls=False).alias(member_col))
    message = F.concat(F.lit("stable key collision in dimension "), F.col(dimension_col))
    return per_key.select(
        dimension_col,
        F.when(F.col("_members") > 1, F.raise_error(message)).otherwise(F.col(member_col)).alias(member_col),
        key)


def dense_dimension_by_first_appearance(rows: DataFrame, attributes: Sequence[str], order_col: str,
                                        key: str) -> DataFrame:
    """Distinct members numbered 0..n-1 in order of their first appearance in ``order_col``
    (ties between members first seen at the same position broken by the members' values)."""
    firsts = rows.groupBy(*attributes).agg(F.min(order_col).alias("_first"))
    keyed = with_dense_key(firsts, key, ["_first", *attributes])
    return keyed.select(key, *attributes)


def member_text_key_col(dimension_col: str, member_col: str) -> Column:
    """64-bit key of a (dimension, member text) pair; 'N' marks null, 'V' prefixes text."""
    m = F.col(member_col)
    encoded = F.when(m.isNull(), F.lit("N")).otherwise(F.concat(F.lit("V"), m.cast("string")))
    return F.xxhash64(F.col(dimension_col), encoded)


def with_row_id(df: DataFrame, name: str) -> DataFrame:
    """A unique, non-null 64-bit id per row.  Values are not consecutive and are fixed
    only once the rows are written."""
    return df.select(F.monotonically_increasing_id().alias(name), *df.columns)
