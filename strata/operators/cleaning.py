"""Row cleaning: exact-repeat removal, critical-column checks, configured casts, and the
bookkeeping that makes removed rows countable and reviewable.

Exact-repeat removal spreads rows by value and then aggregates over all columns, whose texts travel as
one.  Larger tables are spread over more tasks, so a task's memory doesn't grow with the input and nothing spills.  All
copies of a row meet in one task, which streams over them and holds one.  The funnel and the
rejected-row listing need the number of copies and combine them on the map side, before the
shuffle; no per-row window ever gathers a group of copies into one task.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.functions.parsing import cast_by_name

COPIES = "_copies"
#: A task that looks for copies among so many landed lines takes about 300 MB of memory, or 170 MB if their texts are joined.
ROWS_PER_TASK = 500_000
#: What stands between joined texts, and for a null.
BETWEEN, NULL = "\x1f", "\x1e"


def spread_by_value(df: DataFrame, columns: Sequence[str], rows: int | None = None) -> DataFrame:
    """Deal rows out by their values in ``columns``: equal ones meet in one task, and no task gets many more than
    ``ROWS_PER_TASK`` different ones.

    ``rows`` is the number of rows; without it they are counted, for which Parquet files needn't be read.
    """
    keys = [df[f"`{c}`"] for c in columns]
    tasks = math.ceil((df.count() if rows is None else rows) / ROWS_PER_TASK)
    # Up to the usual number of tasks, adaptive execution may join small ones.
    return df.repartition(tasks, *keys) if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df.repartition(*keys)


def drop_duplicate_rows(df: DataFrame, columns: Sequence[str] | None = None, rows: int | None = None) -> DataFrame:
    """Keep one row of each group of rows equal in ``columns`` (all by default), nulls equal.

    Rows are spread by value before copies are looked for.  Few rows are copies, so combining them
    first would only make each task hold nearly all distinct rows of its part of the input.  ``rows`` is
    the number of rows, if it is known.  Filter rows before this step, not after it: Spark moves a later
    filter ahead of the shuffle and would take the joined texts apart there too.
    """
    texts = [c for c, kind in df.dtypes if kind == "string"]
    if columns or len(texts) < 2:
        keys = list(columns or df.columns)
        return spread_by_value(df, keys, rows).dropDuplicates(keys)
    joined = _join_texts(df, texts)
    return _split_texts(spread_by_value(joined, joined.columns, rows).dropDuplicates(), texts).select(*[f"`{c}`" for c in df.columns])


def _join_texts(df: DataFrame, texts: Sequence[str]) -> DataFrame:
    """The text columns as one text, ``_joined``, which takes less than half the space in a shuffle.

    Rows with a text that couldn't be told apart again keep their texts as they are, in ``_apart``.
    """
    values = [F.col(f"`{c}`") for c in texts]
    joined, together = F.concat_ws(BETWEEN, *[F.coalesce(v, F.lit(NULL)) for v in values]), F.concat_ws("", *values)
    separable = ~together.contains(BETWEEN) & ~together.contains(NULL) & F.is_valid_utf8(joined)
    return df.select(*[f"`{c}`" for c in df.columns if c not in texts],
                     F.when(separable, joined).alias("_joined"), F.when(~separable, F.array(*values)).alias("_apart"))


def _split_texts(df: DataFrame, texts: Sequence[str]) -> DataFrame:
    """Undo ``_join_texts``."""
    split = df.withColumn("_joined", F.split("_joined", BETWEEN, -1))
    joined, apart = F.col("_joined"), F.col("_apart")
    return split.select(*[f"`{c}`" for c in df.columns if c not in ("_joined", "_apart")],
                        *[F.when(joined.isNull(), apart[i]).when(joined[i] != NULL, joined[i]).alias(c) for i, c in enumerate(texts)])


def not_null_all(columns: Iterable[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_null_critical(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows null in any listed column; listed columns the frame lacks are skipped."""
    present = [c for c in columns if c in df.columns]
    return df.filter(not_null_all(present)) if present else df


def cast_by_mapping(df: DataFrame, mapping: Iterable[tuple[str, str]]) -> DataFrame:
    """Convert columns by type name in one projection.  Absent columns and unknown type
    names are left alone; a value that does not convert becomes null and its row stays."""
    exprs = {}
    for column, type_name in mapping:
        if column in df.columns:
            converted = cast_by_name(F.col(column), type_name)
            if converted is not None:
                exprs[column] = converted
    return df.withColumns(exprs) if exprs else df


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """Label of the first failing check, in order, or null when all pass.

    ``checks`` pairs a label with a condition that is true when the row FAILS.
    """
    expr = None
    for label, failed in checks:
        expr = F.when(failed, F.lit(label)) if expr is None else expr.when(failed, F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")


def null_checks(columns: Iterable[str], present: Sequence[str]) -> list[tuple[str, Column]]:
    return [(f"null:{c}", F.col(c).isNull()) for c in columns if c in present]


def group_copies(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct row with the number of its copies (column ``_copies``)."""
    cols = list(columns) if columns else df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(COPIES))


def cleaning_funnel(df: DataFrame, critical: Sequence[str], dedup: bool = True) -> DataFrame:
    """Rows removed by each cleaning step, with the rows remaining after it.

    Steps: 0 'input', 1 'duplicate' (extra copies), then one step per critical column in
    order; a row counts once, at its first null critical column.  One aggregation over the
    grouped form computes every count in a single pass.
    """
    present = [c for c in critical if c in df.columns]
    if dedup:
        grouped = group_copies(df)
        copies = F.col(COPIES)
        extra = copies - F.lit(1)
    else:
        grouped = df.withColumn(COPIES, F.lit(1))
        copies = F.col(COPIES)
        extra = F.lit(0)
    reason = first_failure(null_checks(present, present))
    aggs = [F.sum(copies).alias("input"), F.sum(extra).alias("duplicate")]
    aggs += [F.count_if(reason == F.lit(f"null:{c}")).alias(f"null:{c}") for c in present]
    totals = grouped.agg(*aggs)
    steps = ["input", "duplicate"] + [f"null:{c}" for c in present]
    rows = F.array(*[F.struct(F.lit(i).alias("step_no"), F.lit(s).alias("step"),
                              (F.lit(0) if s == "input" else F.coalesce(F.col(f"`{s}`"), F.lit(0))).cast("long").alias("removed"))
                     for i, s in enumerate(steps)])
    input_rows = F.coalesce(F.col("input"), F.lit(0)).cast("long")
    exploded = totals.select(input_rows.alias("_input"), F.inline(rows))
    # The funnel has one row per step (a handful), so a running total over it is trivial.
    w = Window.orderBy("step_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return exploded.select(
        F.col("step_no").cast("int").alias("step_no"), "step", "removed",
        (F.col("_input") - F.sum("removed").over(w)).alias("remaining"))


def rejected_rows(df: DataFrame, critical: Sequence[str], dedup: bool = True,
                  chunk: int = 100_000) -> DataFrame:
    """Every row the cleaning steps remove, once, with the first reason it failed.

    Extra copies of a row are listed as 'duplicate' (the kept copy is not); a kept copy
    that is null in a critical column is listed as 'null:<column>'.  Rows are regenerated
    from the grouped form: a group with many copies is first split into chunks of at most
    ``chunk`` rows, spread over tasks, and only then expanded, so one large group of copies
    does not land in one task.
    """
    cols = df.columns
    present = [c for c in critical if c in cols]
    reason = first_failure(null_checks(present, present))
    if not dedup:
        return df.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    # Each distinct row yields (copies - 1) 'duplicate' rows plus one row with its reason if it fails.
    removed = F.array(F.struct(F.lit("duplicate").alias("reason"), (F.col(COPIES) - 1).alias("_n")),
                      F.struct(reason.alias("reason"), F.lit(1).cast("long").alias("_n")))
    kept = F.filter(removed, lambda r: r["reason"].isNotNull() & (r["_n"] > 0))
    parts = group_copies(df).select(*cols, F.inline(kept))
    n_chunks = F.ceil(F.col("_n") / F.lit(chunk)).cast("int")
    chunked = (parts
               .withColumn("_chunk", F.explode(F.sequence(F.lit(0), n_chunks - F.lit(1))))
               .withColumn("_size", F.least(F.lit(chunk).cast("long"), F.col("_n") - F.col("_chunk") * F.lit(chunk)))
               .repartition("_chunk", *cols))
    return (chunked
            .withColumn("_i", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_size"))))
            .select(*cols, "reason"))


class UnparseableValue(ValueError):
    """A value could not be converted under the 'raise' policy."""


def coerce(df: DataFrame, column: str, type_name: str, on_error: str = "null") -> DataFrame:
    """Convert one text column by type name with a policy for values that do not convert.

    'null' keeps the row with a null; 'drop' removes the row; 'zero' puts 0 (numbers only);
    'raise' fails if any non-null value does not convert (checked with a one-row action).
    A null input stays null except under 'zero'.
    """
    converted = cast_by_name(F.col(column), type_name)
    if converted is None:
        raise ValueError(f"no conversion for type {type_name!r}")
    if on_error == "null":
        return df.withColumn(column, converted)
    if on_error == "drop":
        return df.filter(converted.isNotNull()).withColumn(column, converted)
    if on_error == "zero":
        return df.withColumn(column, F.coalesce(converted, F.lit(0).cast(converted_type(type_name))))
    if on_error == "raise":
        bad = df.filter(F.col(column).isNotNull() & converted.isNull()).select(column).limit(1).collect()
        if bad:
            raise UnparseableValue(f"{column}: cannot convert {bad[0][0]!r} to {type_name}")
        return df.withColumn(column, converted)
    raise ValueError(f"unknown policy {on_error!r}")


def converted_type(type_name: str) -> str:
    return {"integer": "int", "int": "int", "double": "double", "date": "date",
            "timestamp": "timestamp"}[type_name.lower()]


def add_lineage_columns(df: DataFrame, layer: str, job_name: str, processed_at, passed: bool) -> DataFrame:
    """Stamp rows with when and by which job they were processed, the layer, and whether
    the layer's quality gate passed.  ``processed_at`` is one fixed time for the whole run;
    without a zone it is UTC."""
    if processed_at.tzinfo is None:
        processed_at = processed_at.replace(tzinfo=dt.timezone.utc)
    return df.withColumns({
        "processed_timestamp": F.lit(processed_at).cast("timestamp"),
        "processing_layer": F.lit(layer),
        "job_name": F.lit(job_name),
        "data_quality_passed": F.lit(bool(passed)),
    })
