"""Silver refreshed month by month and profiles stored per landed file, on rows made up for the tests."""

import random
from collections import Counter, defaultdict

import pytest

from strata.plans import jobs, profiles, sales
from strata.sources.partitions import read_partitions, replace_partitions
from tests.fixtures import  SCHEMA, line
from tests.test_gold_and_batches import ARRIVALS, enriched, rows_of

ARRIVAL_SCHEMA = "event_id bigint, bucket_name string, key string, event_time timestamp"


def some_lines(rng, source, count):
    dates = [("2006-01-05", "2006", "1"), ("2006-02-05", "2006", "2"), ("2006-03-05", "2006", "3"), ("junk", None, "3"), (None, "2006", "1")]
    picked = (rng.choice(dates) for _ in range(count))
    return [line(date, rng.choice(["LEMON", "LIME", None]), "WEST", "LODGING", rng.choice(["1", "1.0", "x", None]), source, year, month)
            for date, year, month in picked]


def assert_equals_rebuild(spark, layout, lines):
    expected = enriched(spark, lines)
    assert rows_of(read_partitions(spark, layout.silver_months).select(expected.columns)) == rows_of(expected)


def test_partitions_can_be_emptied_and_read_as_they_were(spark, scratch):
    none = spark.createDataFrame([], "key string")
    rows = spark.createDataFrame([("a b/c=d", 1), (None, 2), ("", 3)], "k string, n int")
    with pytest.raises(FileNotFoundError):
        read_partitions(spark, scratch)
    first = replace_partitions(spark, scratch, rows.where("n < 3"), ["k"], rows.where("n < 3"), none)
    replace_partitions(spark, scratch, rows.limit(0), ["k"], rows.where("n = 2"), none)
    assert rows_of(read_partitions(spark, scratch)) == {("a b/c=d", 1): 1}
    assert rows_of(read_partitions(spark, scratch, first)) == {("a b/c=d", 1): 1, (None, 2): 1}
    with pytest.raises(ValueError):
        replace_partitions(spark, scratch, rows, [], rows, none)


def test_profiles_are_stored_once_and_merge_into_a_history(spark, scratch, monkeypatch):
    rng, layout = random.Random(7), jobs.Layout(scratch)
    files = ["jan.tsv", "feb.tsv", "new.tsv", "unannounced.tsv"]
    lines = [line("2006-01-01", rng.choice([None, "", f"B{rng.randrange(4000)}"]), "WEST", None, str(i % 3), source)
             for source in files for i in range(3000)]
    for upto in (1, 4, 4):
        jobs.land_to_bronze(spark, spark.createDataFrame([x for x in lines if x[-1] in files[:upto]], SCHEMA), layout.bronze)
        stored = profiles.profile_new_files(spark, layout)
        assert stored.count() == upto * len(sales.RAW_COLUMNS)
    with monkeypatch.context() as patch:  # nothing is read again
        patch.setattr(profiles, "group_profiles", lambda *_: 1 / 0)
        stored = profiles.profile_new_files(spark, layout)
    got = {(r["landing_month"], r["column_name"]): r for r in profiles.profile_history(stored, spark.createDataFrame(ARRIVALS, ARRIVAL_SCHEMA)).collect()}
    months = {"jan.tsv": "2006-01", "feb.tsv": "2006-02", "new.tsv": "2006-02", "unannounced.tsv": None}
    assert len(got) == 3 * len(sales.RAW_COLUMNS)
    for i, column in enumerate(sales.RAW_COLUMNS):
        values, seen = defaultdict(Counter), set()
        for row in lines:
            values[months[row[-1]]][row[i]] += 1
        for month in ("2006-01", "2006-02", None):
            row, known = got[month, column], set(values[month]) - {None}
            seen |= known
            assert row["nulls"] == values[month][None] and row["non_null"] == values[month].total() - row["nulls"]
            assert row["approx_distinct"] == pytest.approx(len(known), rel=0.05)
            assert row["approx_distinct_to_date"] == pytest.approx(len(seen), rel=0.05)
