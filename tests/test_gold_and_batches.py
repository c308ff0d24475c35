"""Quarantined rows, monthly batch loads and conformed spellings, on rows made up for the tests."""

import datetime as dt
import random
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from strata.operators.lookup import LookupKeyConflict
from strata.plans import jobs, sales
from strata.sources.layers import published_tables, read_published
from tests.fixtures import DIRTY, LOOKUP, LOOKUP_SCHEMA, SCHEMA, line, sales_config
from tests.test_jobs import NOW, RULES, RULES_SCHEMA


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def enriched(spark, lines, lookup=None):
    return sales.enrich_with_channel(sales.clean_by_config(spark.createDataFrame(lines, SCHEMA), sales_config()),
                                     spark.createDataFrame(lookup or LOOKUP, LOOKUP_SCHEMA))


def test_rows_without_required_values_are_set_aside_and_the_rest_is_published(spark, scratch):
    layout, rules = jobs.Layout(scratch), spark.createDataFrame(RULES, RULES_SCHEMA)
    rows = enriched(spark, [*DIRTY, line("bad", "LEMON", "WEST", "UNLISTED", "x", source="f2.tsv")])
    for _ in range(2):  # the second run leaves every table as it was
        checked = jobs.quarantine_to_gold(spark, rows, rules, layout, ["year", "month"], NOW)
        assert rows_of(checked.drop("reason")) == rows_of(rows)
        assert Counter(r["reason"] for r in checked.collect()) == {None: 4, "date": 2, "volume": 1, "trade_group_desc": 1}
        aside, fit = read_published(spark, layout.quarantine, "sales"), read_published(spark, layout.silver, "sales")
        assert rows_of(aside) == rows_of(checked.where("reason IS NOT NULL"))
        assert rows_of(fit.select(rows.columns)) == rows_of(checked.where("reason IS NULL").select(rows.columns))
        fact = published_tables(spark, layout.gold)["fact_sales"]
        assert (fact.count(), fact.agg(F.sum("volume")).first()[0]) == (4, fit.agg(F.sum("volume")).first()[0])
    log = Counter((r["layer"], r["processing_status"]) for r in jobs.RunLog(spark, layout.run_log).read().collect())
    assert log == {(layer, "completed"): 2 for layer in ("quarantine", "silver", "gold")}


def test_a_rule_that_still_fails_publishes_nothing(spark, scratch):
    rule = ("g#9", "gold_wide_rules", "gold", 1, "ColumnCount > 99", "ColumnCount", None, None, 99)
    layout, rules = jobs.Layout(scratch), spark.createDataFrame([*RULES, rule], RULES_SCHEMA)
    rows = enriched(spark, DIRTY)
    assert rows_of(jobs.quarantine_to_gold(spark, rows, rules, layout, ["year", "month"], NOW).drop("reason")) == rows_of(rows)
    for root in (layout.silver, layout.gold):
        with pytest.raises(FileNotFoundError):
            published_tables(spark, root)


LINES = [line("2006-01-01", "LEMON", "WEST", "LODGING", "1.5", "jan.tsv"), line("2006-01-01", "LEMON", "WEST", "LODGING", "1.5", "jan.tsv"),
         line("2006-01-01", "LEMON", "WEST", "LODGING", "1.5", "feb.tsv"),  # sent again
         line("2006-01-01", "LEMON", "WEST", "LODGING", "1.50", "feb.tsv"), line("junk", "LEMON", "WEST", "LODGING", None, "feb.tsv"),
         line("junk", "LIME", "WEST", "LODGING", "2", "old.tsv", year=None), line("junk", "LIME", "WEST", "LODGING", "2", "new.tsv", year=None)]
ARRIVALS = [(1, "b", "jan.tsv", dt.datetime(2006, 2, 1)), (2, "b", "jan.tsv", dt.datetime(2006, 1, 31, 23, 59)),
            (3, "b", "feb.tsv", dt.datetime(2006, 2, 2)), (4, "b", "new.tsv", dt.datetime(2006, 2, 3)), (5, "b", "_SUCCESS", dt.datetime(2005, 1, 1))]
REPORT = [("2006-01", 1, 2, 1, 1, 1.5), ("2006-02", 2, 4, 2, 3, 5.0), (None, 1, 1, 0, 3, 5.0)]


def test_each_name_gets_its_usual_spelling(spark):
    rng = random.Random(6)
    spellings = ["Café", "Café", " café", "CAFÉ ", "cafe", "Lemon", "LEMON", "lemon ", "ß", "SS", "\tLemon", None, ""]
    rows = [(i, *(rng.choice(spellings) for _ in range(3))) for i in range(400)]
    clean = spark.createDataFrame(rows, "volume int, brand_nm string, btlr_org_lvl_c_desc string, trade_chnl_desc string")
    lookup = spark.createDataFrame([("CAFÉ", "FOOD", None), (" café ", "FOOD", None), ("LeMon", "FRUIT", "MIX"), (None, "x", "y"), (None, "z", "y")],
                                   LOOKUP_SCHEMA)

    def name(text):
        return unicodedata.normalize("NFC", text).lower().strip(" ")

    usual = [defaultdict(Counter) for _ in range(3)]
    for row in rows:
        for counts, text in zip(usual, row[1:], strict=True):
            if text is not None:
                counts[name(text)][text] += 1
    expected = {i: tuple(None if text is None else min(counts[name(text)].items(), key=lambda c: (-c[1], c[0]))[0]
                         for counts, text in zip(usual, texts, strict=True)) + {"café": ("FOOD", None), "lemon": ("FRUIT", "MIX")}.get(name(texts[2] or ""), (None, None))
                for i, *texts in rows}
    got = sales.conformed_sales(clean, lookup).collect()
    assert {r["volume"]: tuple(r)[1:] for r in got} == expected and len(got) == len(rows)
    with pytest.raises(LookupKeyConflict):
        sales.conformed_sales(clean, lookup.union(spark.createDataFrame([("lemon", "FRUIT", None)], LOOKUP_SCHEMA)))
