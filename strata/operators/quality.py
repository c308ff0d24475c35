"""Table-level data quality rules, evaluated in one pass per table.

A rule reports; it never drops rows.  Every rule of a ruleset becomes one aggregate
expression, so a whole ruleset is one aggregation over the table (a single scan, with
partial aggregation on the map side).  The one-row result is turned into one row per
rule with ``inline`` inside Spark.

Supported rule types:

* ``ColumnCount`` -- observed is the number of columns; passes if above the threshold.
* ``IsComplete`` -- observed is the number of nulls; passes if 0 (an empty table passes).
* ``ColumnDataType`` -- observed is the number of non-null values that are not of the
  expected type (text must be a trimmed plain number; numeric columns of the type count 0).

Rule column names match table columns regardless of case; a missing column gives a null
observation and a failed rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DateType, DecimalType, DoubleType, FloatType, IntegerType,
                               LongType, ShortType, StringType, TimestampType)

from strata.functions.parsing import PLAIN_DECIMAL, PLAIN_INTEGER, parse_date


@dataclass(frozen=True)
class Rule:
    """One quality rule of a ruleset."""

    rule_no: int
    rule_type: str
    column: str | None = None
    expected_type: str | None = None
    threshold: int | None = None
    text: str | None = None
    rule_id: str | None = None
    ruleset: str | None = None


def rules_from_table(rules: DataFrame, ruleset: str | None = None) -> list[Rule]:
    """Read rule definitions from a rules table (a small control table) in rule order."""
    df = rules if ruleset is None else rules.filter(F.col("ruleset_name") == ruleset)
    rows = df.orderBy("ruleset_name", "rule_no").collect()
    return [Rule(rule_no=r["rule_no"], rule_type=r["rule_type"], column=r["column_name"],
                 expected_type=r["expected_type"], threshold=r["threshold"], text=r["rule_text"],
                 rule_id=r["rule_id"], ruleset=r["ruleset_name"]) for r in rows]


_NUMERIC = {
    "double": (DoubleType, FloatType, DecimalType, IntegerType, LongType, ShortType, ByteType),
    "integer": (IntegerType, LongType, ShortType, ByteType),
    "int": (IntegerType, LongType, ShortType, ByteType),
}


def _type_violations(df: DataFrame, column: str, expected: str) -> Column:
    dtype = df.schema[column].dataType
    expected = (expected or "").lower()
    c = F.col(column)
    if isinstance(dtype, _NUMERIC.get(expected, ())):
        return F.lit(0).cast("long")
    if expected == "date" and isinstance(dtype, (DateType, TimestampType)):
        return F.lit(0).cast("long")
    if isinstance(dtype, StringType):
        t = F.trim(c)
        if expected == "double":
            ok = t.rlike(PLAIN_DECIMAL)
        elif expected in ("integer", "int"):
            ok = t.rlike(PLAIN_INTEGER) & t.try_cast("int").isNotNull()
        elif expected == "date":
            ok = parse_date(c).isNotNull()
        elif expected == "string":
            ok = F.lit(True)
        else:
            ok = F.lit(False)
        return F.count_if(c.isNotNull() & ~ok).cast("long")
    if expected == "string":
        return F.lit(0).cast("long")
    return F.count_if(c.isNotNull()).cast("long")


def rule_observation(df: DataFrame, rule: Rule) -> tuple[Column, Column]:
    """(observed, passed) aggregate expressions of one rule over ``df``."""
    by_lower = {c.lower(): c for c in df.columns}
    kind = rule.rule_type
    if kind == "ColumnCount":
        observed = F.lit(len(df.columns)).cast("long")
        return observed, observed > F.lit(rule.threshold if rule.threshold is not None else 0)
    column = by_lower.get((rule.column or "").lower())
    if column is None:
        return F.lit(None).cast("long"), F.lit(False)
    if kind == "IsComplete":
        observed = F.count_if(F.col(column).isNull()).cast("long")
        return observed, observed == 0
    if kind == "ColumnDataType":
        observed = _type_violations(df, column, rule.expected_type or "")
        return observed, observed == 0
    return F.lit(None).cast("long"), F.lit(False)


def evaluate(df: DataFrame, rules: Sequence[Rule], ruleset: str | None = None) -> DataFrame:
    """One row per rule: ruleset, rule_no, rule, column, observed, passed -- one scan of ``df``."""
    if not rules:
        return df.sparkSession.createDataFrame(
            [], "ruleset string, rule_no int, rule string, column string, observed bigint, passed boolean")
    aggs = []
    for i, rule in enumerate(rules):
        observed, passed = rule_observation(df, rule)
        aggs += [observed.alias(f"_o{i}"), passed.alias(f"_p{i}")]
    one_row = df.agg(*aggs)
    structs = [F.struct(F.lit(ruleset or r.ruleset).cast("string").alias("ruleset"),
                        F.lit(r.rule_no).cast("int").alias("rule_no"),
                        F.lit(r.text).cast("string").alias("rule"),
                        F.lit(r.column).cast("string").alias("column"),
                        F.col(f"_o{i}").cast("long").alias("observed"),
                        F.coalesce(F.col(f"_p{i}"), F.lit(False)).alias("passed"))
               for i, r in enumerate(rules)]
    return one_row.select(F.inline(F.array(*structs)))


def gate(results: DataFrame, layer_col: str = "layer") -> DataFrame:
    """Reduce rule results to one row per layer: status 'success' if every rule passed,
    else 'failed'; the number of failing rules; their texts in rule order."""
    failed = F.filter(F.array_sort(F.collect_list(F.struct("rule_no", "rule", "passed"))),
                      lambda s: ~s["passed"])
    return (results.groupBy(layer_col)
            .agg(failed.alias("_failed"))
            .select(layer_col,
                    F.when(F.size("_failed") == 0, F.lit("success")).otherwise(F.lit("failed")).alias("status"),
                    F.size("_failed").cast("int").alias("failed_rules"),
                    F.transform("_failed", lambda s: s["rule"]).alias("failed")))


def passed_all(results: DataFrame) -> bool:
    """True when every rule passed (a small action over the per-rule results)."""
    return results.filter(~F.col("passed")).isEmpty()
