import pytest
from pyspark.sql import functions as F

from strata.operators.cleaning import rejected_rows as generic_rejected
from strata.operators.lookup import LookupKeyConflict
from strata.plans import sales
from tests.fixtures import DIRTY, LOOKUP, LOOKUP_SCHEMA, SCHEMA, line, sales_config


@pytest.fixture()
def landing(spark):
    return spark.createDataFrame(DIRTY, SCHEMA)


@pytest.fixture()
def channels(spark):
    return spark.createDataFrame(LOOKUP, LOOKUP_SCHEMA)


def _total(df):
    return round(df.agg(F.sum("volume")).first()[0], 2)


def test_configured_policy_keeps_failed_casts(landing):
    out = sales.clean_by_config(landing, sales_config())
    assert out.count() == 7
    assert _total(out) == 32.5
    assert out.columns == sales.CLEAN_COLUMNS
    assert out.filter(F.col("date").isNull()).count() == 1
    assert out.filter(F.col("volume").isNull()).count() == 1


def test_strict_policy(landing):
    out = sales.strict_clean(landing)
    assert out.count() == 5
    assert _total(out) == 25.5


def test_lenient_policy_keeps_every_row(landing, channels):
    out = sales.lenient_clean(landing, channels)
    assert out.count() == 9
    assert _total(out) == 47.5
    unmatched = out.filter(F.col("trade_group_desc").isNull()).select("trade_chnl_desc").collect()
    assert [r[0] for r in unmatched] == ["UNLISTED"]


def test_funnel_and_rejected_rows_account_for_every_row(landing):
    cfg = sales_config()
    funnel = {r["step"]: (r["removed"], r["remaining"]) for r in sales.cleaning_funnel(landing, cfg).collect()}
    assert funnel["input"] == (0, 9)
    assert funnel["duplicate"] == (1, 8)
    assert funnel["null:brand_nm"] == (1, 7)
    assert funnel["null:volume"][1] == 7
    rejected = sales.rejected_rows(landing, cfg)
    assert sorted(r["reason"] for r in rejected.collect()) == ["duplicate", "null:brand_nm"]
    assert rejected.count() + sales.clean_by_config(landing, cfg).count() == landing.count()


def test_rejected_rows_split_large_copy_groups(spark):
    # Made-up rows: one line copied 25 times and another line whose brand is null, copied 3 times.
    rows = [line("2006-01-01", "LEMON", "WEST", "SUPERMARKET", "1.00")] * 25 + \
           [line("2006-01-02", None, "WEST", "SUPERMARKET", "1.00")] * 3
    df = sales.configured_input(spark.createDataFrame(rows, SCHEMA), sales_config())
    out = generic_rejected(df, ["date", "brand_nm"], chunk=4)
    counts = {r["reason"]: r["count"] for r in out.groupBy("reason").count().collect()}
    assert counts == {"duplicate": 26, "null:brand_nm": 1}


def test_enrich_is_one_to_one_and_conflicts_fail(spark, landing, channels):
    cleaned = sales.clean_by_config(landing, sales_config())
    enriched = sales.enrich_with_channel(cleaned, channels)
    assert enriched.count() == cleaned.count()
    bad = spark.createDataFrame(LOOKUP + [("LODGING", "HOTELS", "MIX")], LOOKUP_SCHEMA)
    with pytest.raises(LookupKeyConflict):
        sales.enrich_with_channel(cleaned, bad)
    conflicts = sales.lookup_key_conflicts(bad).collect()
    assert [(r[0], r[1], r[2]) for r in conflicts] == [("LODGING", 2, ["ENTERTAINMENT", "HOTELS"])]


def test_unmatched_channels_counts_null_channel(spark, channels):
    rows = DIRTY + [line("2006-01-01", "LEMON", "WEST", None, "3.00")]
    cleaned = sales.clean_by_config(spark.createDataFrame(rows, SCHEMA), sales_config())
    got = {r[0]: (r[1], r[2]) for r in sales.unmatched_channels(cleaned, channels).collect()}
    assert got == {"UNLISTED": (1, 4.0), None: (1, 3.0)}


def test_negative_volume_audit(landing):
    row = sales.negative_volume_audit(sales.strict_clean(landing)).first()
    assert (row["rows"], row["negative_rows"], row["negative_volume"]) == (5, 1, -2.5)
    assert row["share"] == pytest.approx(0.2)


def test_product_fanout(spark):
    rows = [line("2006-01-01", "LEMON", "WEST", "SUPERMARKET", "1.00"),
            line("2006-01-02", "LEMON", "WEST", "SUPERMARKET", "1.00")]
    other = list(rows[0])
    other[8] = "2L NRP 8L"
    df = sales.strict_clean(spark.createDataFrame(rows + [tuple(other)], SCHEMA))
    r = sales.product_key_fanout(df).first()
    assert (r["products"], r["sales_rows"], r["extra_rows"]) == (2, 3, 3)


def test_spelling_variants_group_case_spaces_and_normal_forms(spark):
    import unicodedata
    nfc = "VÉLORA"
    names = [nfc, unicodedata.normalize("NFD", nfc), " vélora", "VELORA", "Other", None, nfc]
    df = spark.createDataFrame([(n,) for n in names], "BRAND_NM string")
    got = {(r["name"], r["spelling"]): (r["rows"], r["name_rows"], r["spellings"])
           for r in sales.spelling_variants(df, "BRAND_NM").collect()}
    assert set(s for _, s in got) == {nfc, unicodedata.normalize("NFD", nfc), " vélora"}
    assert got[(" vélora", nfc)] == (2, 4, 3)


def test_coerce_policies(spark):
    from strata.operators.cleaning import UnparseableValue, coerce
    df = spark.createDataFrame([("1.5",), ("abc",), (None,)], "v string")
    assert [r[0] for r in coerce(df, "v", "double", "null").collect()] == [1.5, None, None]
    assert [r[0] for r in coerce(df, "v", "double", "drop").collect()] == [1.5]
    assert [r[0] for r in coerce(df, "v", "double", "zero").collect()] == [1.5, 0.0, 0.0]
    with pytest.raises(UnparseableValue):
        coerce(df, "v", "double", "raise")
    assert coerce(df.filter(F.col("v") != "abc"), "v", "double", "raise").count() == 1


def test_lineage_columns(spark):
    import datetime as dt
    from strata.operators.cleaning import add_lineage_columns
    row = add_lineage_columns(spark.createDataFrame([(1,)], "x int"), "silver", "job", dt.datetime(2025, 1, 8), False).first()
    assert (row["processing_layer"], row["job_name"], row["data_quality_passed"]) == ("silver", "job", False)
    assert row["processed_timestamp"] == dt.datetime(2025, 1, 8)
