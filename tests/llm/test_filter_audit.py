"""The audit of filter interactions against plain loops, on rows made up for the tests."""

import random
import re
from collections import defaultdict
from itertools import permutations

from pyspark.sql import functions as F

from strata.llm import filter_audit

COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def brute_force(rows, labels):
    """Apply the filters one by one, in every order, to (doc_id, lang, text) rows."""
    texts, parts = [(i, text or "") for i, _, text in rows], defaultdict(list)
    for i, lang, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": any(other < i and same == text for other, same in texts)}
        parts[lang or ""].append(({f for f in fails if fails[f]}, *labels.get(i, (0, 0))))
    result = {}
    for part, docs in parts.items():
        share = defaultdict(int)
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                share[f] += len(gone)
                result[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in d[0] for d in docs) - len(gone), sum(d[0] == {f} for d in docs),
                    sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone)]
        for order in permutations("ABCDE"):
            for step, f in enumerate(order, 1):
                result[part, "".join(order), step].append(share[f])
    return result


def audit(spark, rows, labels):
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string")
    for name in ("part", "failed", "rows", "good", "removed"):
        docs = docs.withColumn(name, F.lit("clash"))
    marks = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id bigint, quality int, toxic int")
    got = filter_audit.filter_interactions(filter_audit.tally_failures(docs, marks), filter_audit.FILTERS).collect()
    found = {(r["part"], r["filter_order"], r["step"]): [r[c] for c in COLUMNS] for r in got}
    assert len(found) == len(got)
    return found


def test_every_order_equals_filtering_step_by_step(spark):
    rng = random.Random(11)
    texts = [None, "", " \t\r\n ", "x" * 100_000, "A b", "word " * 120, "é b c " * 60]
    for _ in range(120):
        words = [rng.choice(["Ab", "CD", "e", "#", "ü|"]) + str(rng.randint(0, rng.choice([9, 9999]))) for _ in range(rng.choice([5, 99, 100, 140]))]
        texts.append(rng.choice([" ", "\x0b", "\n\n"]).join(words if rng.random() < 0.5 else [w.strip("#|").lower() for w in words]))
    rows = [(i, rng.choice(["en", "de", None, ""]), rng.choice(texts)) for i in range(300)]
    rows += [rows[5], (rows[5][0], "fr", rows[5][2])]  # a repeated row, and one id in two languages
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 300, 2)}
    expected = brute_force(rows, labels)
    assert audit(spark, rows, labels) == expected
    assert len(expected) == 600 * 4


def test_no_documents(spark):
    assert audit(spark, [], {}) == {}
    assert len(audit(spark, [(1, "en", "only")], {})) == 600


def test_shapley_weights_equal_the_average_over_orders():
    rng = random.Random(3)
    for n in range(1, 6):
        worth = [0] + [rng.randint(-50, 50) for _ in range((1 << n) - 1)]
        total, orders = [0] * n, list(permutations(range(n)))
        for order in orders:
            so_far = 0
            for player in order:
                total[player] += worth[so_far | 1 << player] - worth[so_far]
                so_far |= 1 << player
        solved = [sum(w * v for w, v in zip(row, worth, strict=True)) for row in filter_audit.shapley_weights(n)]
        assert [x * len(orders) for x in solved] == total
