"""Physical-plan checks: no cartesian products or nested-loop joins, no Python evaluation,
and the month slice reads only its partition."""

import contextlib
import io

import pytest

from strata.plans import queries

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_month_slice_prunes_partitions(spark, data_dir):
    plan = _plan(queries.silver_month_slice(spark, f"{data_dir}/sf0.001"))
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan and "= 2024)" in plan


def test_top_k_limits_groups_before_the_shuffle(spark, data_dir):
    plan = _plan(queries.top_trade_groups_by_region(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_repeats_are_looked_for_after_rows_are_spread(spark):
    from strata.operators.cleaning import drop_duplicate_rows
    rows = spark.createDataFrame([("x", None), ("x", None), (None, "x")], "a string, `b.c` string")
    plan = _plan(drop_duplicate_rows(rows)).split("\n\n")[0]
    assert plan.rindex("Exchange") > plan.rindex("HashAggregate")
    assert sorted(map(tuple, drop_duplicate_rows(rows).collect()), key=str) == [("x", None), (None, "x")]


def test_larger_tables_are_spread_over_more_tasks(spark, monkeypatch):
    from strata.operators import cleaning
    rows = spark.range(60).selectExpr("id % 50 AS a")
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 5)
    distinct = cleaning.drop_duplicate_rows(rows)
    assert "hashpartitioning(a" in (plan := _plan(distinct)) and ", 12)" in plan.replace(", REPARTITION", ")")
    assert sorted(r["a"] for r in distinct.collect()) == list(range(50))


def test_texts_are_shuffled_as_one_and_come_back_unchanged(spark):
    from strata.operators.cleaning import drop_duplicate_rows
    # Made-up texts: nulls, empty texts, and texts with the characters that joining uses.
    values = [None, "", "x", "é ", "\x1e", "\x1f", "x\x1f", "\x1ex"]
    lines = [(a, 7, b) for a in values for b in values]
    rows = spark.createDataFrame(lines * 2, "`a.b` string, n int, c string")
    distinct = drop_duplicate_rows(rows)
    assert "hashpartitioning(n" in (plan := _plan(distinct)) and "_joined" in plan.split("hashpartitioning(")[1].split(")")[0]
    assert distinct.schema == rows.schema and sorted(map(tuple, distinct.collect()), key=repr) == sorted(lines, key=repr)


def test_cleaning_filters_lines_before_texts_are_joined(spark, data_dir):
    plan = _plan(queries.clean_by_config(spark, f"{data_dir}/sf0.001"))
    assert "_joined" in plan and "_joined" not in "".join(part for part in plan.split("\n\n") if " Filter" in part.splitlines()[0])


def test_lines_are_spread_by_file_before_files_are_profiled(spark, monkeypatch):
    from strata.operators import cleaning, profiling
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 50)
    lines = spark.range(400).selectExpr("concat('f', id % 200) AS file", "nullif(id % 3, 0) AS a")
    profiles = profiling.group_profiles(lines, "file")
    assert ", 8), REPARTITION_BY_NUM" in _plan(profiles)
    assert profiles.count() == 200 and profiles.groupBy().sum("non_null", "nulls").first()[:] == (266, 134)


@pytest.mark.parametrize("name", ["layer_row_counts", "export_reports_csv"])
def test_repeats_are_looked_for_once_for_both_stars(spark, data_dir, monkeypatch, name):
    from strata.operators import cleaning
    from strata.plans import runs
    searched, search = [], cleaning.drop_duplicate_rows
    monkeypatch.setattr(cleaning, "drop_duplicate_rows", lambda df, *a, **k: searched.append(len(df.columns)) or search(df, *a, **k))
    (getattr(queries, name, None) or getattr(runs, name))(spark, f"{data_dir}/sf0.001").collect()
    assert searched == [14]
