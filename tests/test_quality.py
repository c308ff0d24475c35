from pyspark.sql import functions as F

from strata.operators.quality import Rule, evaluate, gate, passed_all

RULES = [Rule(1, "ColumnCount", threshold=0, text="ColumnCount > 0"),
         Rule(2, "IsComplete", column="date", text='IsComplete "DATE"'),
         Rule(3, "ColumnDataType", column="VOLUME", expected_type="double", text='ColumnDataType "VOLUME" = "double"'),
         Rule(4, "IsComplete", column="missing", text='IsComplete "MISSING"')]


def test_rules_report_counts_and_match_columns_without_case(spark):
    df = spark.createDataFrame([("2024-01-01", "1.5"), (None, "abc"), ("2024-01-02", None)], "Date string, volume string")
    got = {r["rule_no"]: (r["observed"], r["passed"]) for r in evaluate(df, RULES, "s").collect()}
    assert got == {1: (2, True), 2: (1, False), 3: (1, False), 4: (None, False)}


def test_empty_table_is_complete_and_numeric_columns_are_doubles(spark):
    df = spark.createDataFrame([], "date string, volume double")
    got = {r["rule_no"]: (r["observed"], r["passed"]) for r in evaluate(df, RULES[:3], "s").collect()}
    assert got == {1: (2, True), 2: (0, True), 3: (0, True)}


def test_gate_names_failing_rules_in_order(spark):
    df = spark.createDataFrame([(None, "x")], "date string, volume string")
    results = evaluate(df, RULES, "s").withColumn("layer", F.lit("silver"))
    row = gate(results).first()
    assert (row["status"], row["failed_rules"]) == ("failed", 3)
    assert row["failed"] == ['IsComplete "DATE"', 'ColumnDataType "VOLUME" = "double"', 'IsComplete "MISSING"']
    assert not passed_all(results)
    ok = evaluate(spark.createDataFrame([("d", "1")], "date string, volume string"), RULES[:3], "s")
    assert passed_all(ok)
    assert gate(ok.withColumn("layer", F.lit("bronze"))).first()["failed"] == []
