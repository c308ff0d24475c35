"""License scans against plain searches, on texts made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from strata.llm import licenses
from strata.llm.license_rules import license_rules

STATEMENTS = {
    "This work is licensed under the GNU General Public License, version 3.": {"gpl-3.0", "gpl"},
    "Licensed under CC BY-NC 4.0.": {"cc-by", "cc-by-nc-4.0"},
    "Released under the MIT License.": {"mit"},
    "Licensed under the Apache License,\n * Version 2.0": {"apache-2.0"},
    "SPDX-License-Identifier: BSD-3-Clause": {"bsd-3-clause"},
    "under the GNU Lesser General Public\n# License v2.1": {"lgpl-2.1", "gpl"},
    "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, "
    "or (at your option) any later version.": {"gpl-2.0-or-later", "gpl"},
    "GPLv2, not for profit": {"gpl-2.0"},
    "ALL RIGHTS RESERVED": {"reserved"},
    "Creative Commons Attribution-ShareAlike 4.0": {"cc-by-sa-4.0"},
    "Neither the name of the holder nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission.": {"bsd-3-clause"},
    "Apache attacked a general; public opinion of the license was mixed, by cc.": set(),
    "xcc by, cc bye; general public licenses": set(),
    "": set(),
}


def scan(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for name in ("n_words", "phrases", "licenses", "label"):
        docs = docs.withColumn(name, F.lit("clash"))
    return {r["doc_id"]: r for r in licenses.license_labels(licenses.scan_licenses(docs)).collect()}


def test_statements_give_their_labels(spark):
    got = scan(spark, [f"Ünd so {text} Weiter" for text in STATEMENTS])
    for i, labels in enumerate(STATEMENTS.values()):
        assert got[i]["labels"] == ",".join(sorted(labels)), list(STATEMENTS)[i]
        assert (got[i]["score"] > 0) == bool(labels)


def test_phrases_are_counted_everywhere(spark):
    rng = random.Random(8)
    parts = ["cc", "BY", "by-cc", "General", "public", "LICENSE", "all rights", "reserved", "é", "№1", "\x00", "_", "x y", "cc by"]
    texts = [rng.choice([" ", "-", "\n", ". "]).join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(300)]
    texts += [None, "cc by " * 50_000, "z" * 300_000, "all rights reserved reserved"]
    got = scan(spark, texts)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(at, label) for phrase, label in licenses.PHRASES.items() for at in range(len(words))
                  if words[at] == phrase.split()[0] and words[at:at + len(phrase.split())] == phrase.split()]
        r, starts = got[i], [at for at, _ in places]
        assert (r["n_words"], r["n_base"]) == (len(words), len(places))
        assert (r["first_word"], r["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert r["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert {label for _, label in places} <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1


def test_contained_findings_give_way():
    rng = random.Random(9)
    for _ in range(500):
        found = {(a, a + rng.randint(1, 6), rng.randint(0, 3), rng.randint(0, 5)) for a in rng.choices(range(12), k=8)}

        def within(a, b):
            return b[0] <= a[0] and a[1] <= b[1] and (b[2] > a[2] or b[2] == a[2] and (b[1] - b[0] > a[1] - a[0] or b[:2] == a[:2] and b[3] < a[3]))

        assert set(licenses.without_contained(list(found))) == {a for a in found if not any(within(a, b) for b in found)}


def test_every_match_holds_the_keywords_of_its_rule():
    for rule in license_rules():
        needed, before = rule.pattern.pattern.decode().removeprefix(" (?:").removesuffix(")(?= )"), None
        while needed != before:  # what is optional or one of several choices, from the inside out
            needed, before = re.sub(r"\(\?:[^()]*\)(\?|\{0,\d+\})|\(\?:[^()]*\|[^()]*\)", "", needed), needed
        assert rule.keywords <= set(re.findall(rb"[a-z0-9]+(?![a-z0-9]*\?)", needed.encode())), rule


def test_no_documents(spark):
    assert scan(spark, []) == {}
