"""Conversation repair against exhaustive search, on turns made up for the tests."""

import hashlib
import itertools
import random
import re
from functools import cache

from pyspark.sql import functions as F

from strata.llm import conversation_repairs

GOOD = re.compile("(s?(ua)+)?")


def in_order(rows):
    rows = [(turn, role if role is not None else " ", text if text is not None else " ") for turn, role, text in rows]
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))


def faults(rows):
    found, seen = [], set()
    for _, role, text in rows:
        body = re.findall(r"[^\x20\x09-\x0D]", text)
        found.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def apply(rows, found, audit):
    """(cost, repaired lines) of an edit string, or None if it isn't allowed."""
    cost, out, left = 0, [], list(zip(rows, found, strict=True))
    system = bool(audit.strip("D")) and audit.strip("D")[0] == "K" and next(r for r, e in zip(rows, [e for e in audit if e != "I"], strict=True) if e != "D")[1][:1] == "s"
    for edit in audit:
        role = ("user", "assistant")[(len(out) - system) % 2]
        if edit == "I":
            out.append((role, ""))
            cost += 2
            continue
        (_, old, text), fault = left.pop(0)
        if edit == "D":
            cost += 3
            continue
        if fault in ("blank", "duplicate"):
            return None
        cost += (fault == "truncated") + 2 * (edit == "R")
        out.append((old if edit == "K" else role, text))
    return (cost, out) if GOOD.fullmatch("".join((role or "?")[:1] for role, _ in out)) else None


def exhaustive(rows):
    found = faults(rows)
    inserted = ["", "I", "II", "III"]
    edits = itertools.product(*[[i + e for i in inserted[:3] for e in "KRD"] for _ in rows], inserted)
    best = min((done[0], audit) for audit in map("".join, edits) if (done := apply(rows, found, audit)))
    return found, *best


def backward(rows):
    """The same from the end, where equally cheap rests can be compared as plain strings."""
    found, after = faults(rows), {"": "u", "s": "u", "a": "u", "u": "a"}

    @cache
    def rest(i, state):
        ways = [(2 + rest(i, "a")[0], "I" + rest(i, "a")[1])] if state == "u" else []
        if i == len(rows):
            return min(ways + [(0, "")] * (state in ("", "a")) + [(4, "II")] * (state == "s"))
        ways.append((3 + rest(i + 1, state)[0], "D" + rest(i + 1, state)[1]))
        if found[i] not in ("blank", "duplicate"):
            extra, initial = found[i] == "truncated", rows[i][1][:1]
            for inserts in range(2):
                new = after[state] if not inserts else after[after[state]]
                for edit, cost in (("K", 0), ("R", 2)):
                    if edit == "R" or initial == new:
                        ways.append((2 * inserts + cost + extra + rest(i + 1, new)[0], "I" * inserts + edit + rest(i + 1, new)[1]))
            if state == "" and initial == "s":
                ways.append((extra + rest(i + 1, "s")[0], "K" + rest(i + 1, "s")[1]))
        return min(ways)

    return found, *rest(0, "")


def report(spark, conversations, **kwargs):
    rows = [(c, *row) for c, turns in conversations.items() for row in turns]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").withColumn("fault", F.lit("clash"))
    return {r["conv_id"]: r for r in conversation_repairs.repair_report(table, **kwargs).collect()}


def check(got, rows, search):
    rows = in_order(rows)
    found, cost, audit = search(rows)
    assert (got["cost"], got["audit"]) == (cost, audit)
    assert [got[x] for x in ("blank", "duplicate", "truncated")] == [found.count(x) for x in ("blank", "duplicate", "truncated")]
    initials = [role[:1] for _, role, _ in rows]
    assert got["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
    turns = {turn for turn, _, _ in rows if turn is not None}
    assert got["gaps"] == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
    repaired = "\n".join(f"{role}:{text}" for role, text in apply(rows, found, audit)[1])
    assert got["repaired_sha256"] == hashlib.sha256(repaired.encode()).hexdigest()


def made_up(rng, n):
    roles = rng.choice([["user", "assistant"], ["user", "assistant", "system", None, "", "tool"], ["user"], ["other"]])
    texts = ["Fine.", "Yes!", "Why?  \n", "cut off", " ", "", None, "é", *(f"Nr {i}." for i in range(40))]
    return [(rng.choice([None, i, i, i, i // 2, i + 3]), rng.choice(roles), rng.choice(texts)) for i in range(n)]


def test_short_conversations_get_the_cheapest_and_smallest_edits(spark):
    rng = random.Random(4)
    conversations = {i: made_up(rng, 1 + i % 4) for i in range(160)}
    got = report(spark, conversations)
    assert set(got) == set(conversations)
    for i, rows in conversations.items():
        check(got[i], rows, exhaustive)


def test_long_conversations(spark):
    rng = random.Random(5)
    conversations = {i: made_up(rng, 60) for i in range(60)}
    conversations[100] = [(i, "user", f"{i}.") for i in range(301)]  # nothing is settled before the end
    got = report(spark, conversations)
    for i, rows in conversations.items():
        check(got[i], rows, backward)


def test_settled_rows_leave_memory():
    search = conversation_repairs.Repair(1)
    for i in range(10_000):
        role = "user" if i % 2 == 0 or i % 50 == 3 else "assistant"
        list(search.add((i, role, "x", "blank" if i % 70 == 0 else None)))
        held, below = 0, [search.root]
        while below:
            held, below = held + len(below), [child for node in below for child in node.after]
        assert held < 30


def test_conversations_without_rows(spark):
    ids = spark.createDataFrame([(1,), (2,), (2,), (None,)], "conv_id bigint")
    got = report(spark, {1: [(0, "user", "Hi."), (1, "assistant", "Hello.")]}, conv_ids=ids)
    assert set(got) == {1, 2} and got[1]["audit"] == "KK"
    assert got[2].asDict() == {"conv_id": 2, "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0, "audit": "",
                               "repaired_sha256": hashlib.sha256(b"").hexdigest()}
    assert report(spark, {}) == {}
