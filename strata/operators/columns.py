"""Projections that rename or reshape columns without touching values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from strata.functions.names import standard_names


def standardize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to its standardized name in one projection; fails on collisions."""
    return df.toDF(*standard_names(df.columns))


def strip_column_names(df: DataFrame) -> DataFrame:
    """Trim white space around header names, keeping case.  Values are untouched."""
    return df.toDF(*[c.strip() for c in df.columns])


def rename_columns(df: DataFrame, renames: Iterable[tuple[str, str]]) -> DataFrame:
    """Apply ``old -> new`` renames one after another; a rename whose source column is
    absent is skipped, as a configuration written for another table version may name it."""
    for old, new in renames:
        if old in df.columns and old != new:
            if new in df.columns:
                raise ValueError(f"renaming {old!r} to {new!r} would duplicate a column")
            df = df.withColumnRenamed(old, new)
    return df


def select_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Project the keys of ``mapping`` and alias each to its value, in mapping order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def conform(df: DataFrame, schema: StructType | Iterable[tuple[str, DataType | str]]) -> DataFrame:
    """Shape a frame to a declared table: column order and types fixed, typed nulls for
    declared columns the frame lacks, other columns dropped.  Values are converted with
    ``try_cast`` so a value that does not fit becomes null instead of failing."""
    fields = [(f.name, f.dataType) for f in schema.fields] if isinstance(schema, StructType) else list(schema)
    present = {c.lower(): c for c in df.columns}
    cols = []
    for name, dtype in fields:
        src = present.get(name.lower())
        if src is None:
            cols.append(F.lit(None).cast(dtype).alias(name))
        else:
            cols.append(F.col(src).try_cast(dtype).alias(name))
    return df.select(*cols)
