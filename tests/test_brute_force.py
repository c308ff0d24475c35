"""Queries without a SQL statement of their result, checked against plain Python/pandas
recomputations on the smallest tables."""

import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata.functions.names import standard_name
from strata.plans import queries


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def landing_pd(folder):
    return pd.read_parquet(f"{folder}/landing_sales.parquet")


def test_exact_profile_matches_pandas(spark, folder, landing_pd):
    got = {r["column_name"]: r.asDict() for r in queries.profile_landing_columns(spark, folder).collect()}
    assert list(got) == list(landing_pd.columns)
    for col in landing_pd.columns:
        values = landing_pd[col].dropna()
        expected = {
            "non_null": len(values), "nulls": int(landing_pd[col].isna().sum()),
            "distinct_values": values.nunique(),
            "blank_values": int(values.map(lambda v: v.strip(" \t\n\r\f\v") == "").sum()),
            "padded_values": int(values.map(lambda v: bool(re.search(r"^[ \t\n\r\f\v]|[ \t\n\r\f\v]$", v))).sum()),
            "min_length": int(values.str.len().min()) if len(values) else None,
            "max_length": int(values.str.len().max()) if len(values) else None,
        }
        assert {k: got[col][k] for k in expected} == expected, col


def _inferred(values: pd.Series) -> str:
    vals = [v.strip(" ") for v in values.dropna()]
    if not vals:
        return "string"
    whole = all(re.fullmatch(r"-?[0-9]+", v) for v in vals)
    if whole and all(-2**31 <= int(v) < 2**31 for v in vals):
        return "int"
    if whole and all(-2**63 <= int(v) < 2**63 for v in vals):
        return "bigint"
    if all(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v) for v in vals):
        return "double"
    if all(re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v) and _real_day(v) for v in vals):
        return "date"
    return "string"


def _real_day(text: str) -> bool:
    import datetime as dt
    try:
        dt.date.fromisoformat(text)
        return True
    except ValueError:
        return False


def test_type_inference_matches_python(spark, folder, landing_pd):
    got = [(r["position"], r["column_name"], r["inferred_type"]) for r in
           queries.infer_landing_schema(spark, folder).orderBy("position").collect()]
    expected = [(i + 1, c, _inferred(landing_pd[c])) for i, c in enumerate(landing_pd.columns)]
    assert got == expected


def test_standardized_names_match_python(spark, folder, landing_pd):
    got = {(r["table_name"], r["raw_name"]): r["standard_name"]
           for r in queries.standardize_column_names(spark, folder).collect()}
    lookup = pd.read_parquet(f"{folder}/channel_lookup.parquet")
    for table, cols in (("landing_sales", landing_pd.columns), ("channel_lookup", lookup.columns)):
        for c in cols:
            assert got[(table, c)] == standard_name(c)


def test_gate_agrees_with_rulesets(spark, folder):
    gate = {r["layer"]: r.asDict() for r in queries.dq_gate(spark, folder).collect()}
    for layer, fn in (("bronze", queries.dq_bronze_ruleset), ("silver", queries.dq_silver_ruleset),
                      ("gold", queries.dq_gold_fact_ruleset)):
        rules = fn(spark, folder).orderBy("rule_no").collect()
        failed = [r["rule"] for r in rules if not r["passed"]]
        assert gate[layer]["failed"] == failed
        assert gate[layer]["failed_rules"] == len(failed)
        assert gate[layer]["status"] == ("success" if not failed else "failed")


def test_configured_rules_agree_with_rulesets(spark, folder):
    every = {r["rule_id"]: (r["observed"], r["passed"]) for r in queries.evaluate_configured_rules(spark, folder).collect()}
    for ruleset, fn in (("bronze_structure", queries.dq_bronze_ruleset), ("silver_consistency", queries.dq_silver_ruleset),
                        ("gold_fact_accuracy", queries.dq_gold_fact_ruleset), ("gold_wide_rules", queries.dq_gold_wide_ruleset)):
        for r in fn(spark, folder).collect():
            assert every[f"{ruleset}#{r['rule_no']}"] == (r["observed"], r["passed"])


def test_wide_star_rules_count_nulls_of_the_denormalized_rows(spark, folder):
    wide = queries.denormalize_star(spark, folder)
    rules = {r["rule_no"]: r for r in queries.dq_gold_wide_ruleset(spark, folder).collect()}
    assert rules[1]["observed"] == wide.filter(F.col("date").isNull()).count()
    assert rules[3]["observed"] == wide.filter(F.col("trade_group_desc").isNull()).count()


def test_stable_keys_do_not_depend_on_partitioning(spark, folder):
    a = {(r[0], r[1]): r[2] for r in queries.stable_member_keys(spark, folder).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        b = {(r[0], r[1]): r[2] for r in queries.stable_member_keys(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert a == b


def test_denormalized_star_keeps_rows_and_total(spark, folder):
    silver = queries.silver_rows(spark, folder).agg(F.count(F.lit(1)), F.sum("volume")).first()
    wide = queries.denormalize_star(spark, folder).agg(F.count(F.lit(1)), F.sum("volume")).first()
    assert wide[0] == silver[0] and wide[1] == pytest.approx(silver[1])
