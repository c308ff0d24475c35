"""Chat formatting, mixing, archives and vector search, on small rows made up for the tests."""

import math
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from strata.llm import chat, fixity, mixing, neighbours

MESSAGES = "tree_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"


def test_reply_tree_paths_are_ranked_and_formatted(spark):
    rows = [(1, 1, None, "user", "hi", None), (1, 2, 1, "assistant", "a", 0.2), (1, 3, 1, "assistant", "b", 0.9),
            (1, 4, 3, "user", "more", 0.5), (2, 1, 99, None, None, None), (3, 1, 2, "user", "circle", 1.0), (3, 2, 1, "user", "circle", 1.0)]
    tree = spark.createDataFrame(rows + rows[:1], MESSAGES).withColumn("rank", F.lit("clash"))
    done = chat.format_conversations(tree).withColumn("turns", chat.read_turns(F.col("formatted"))).orderBy("tree_id", "rank").collect()
    assert [(r["tree_id"], r["leaf_id"], [t["text"] for t in r["turns"]]) for r in done] == [
        (1, 4, ["hi", "b", "more"]), (1, 2, ["hi", "a"]), (2, 1, [""])]
    assert [r["leaf_id"] for r in chat.format_conversations(tree.where("tree_id = 1"), branches=1).collect()] == [4]
    assert chat.format_conversations(tree.limit(0)).count() == 0


def test_any_text_comes_back_from_a_conversation(spark):
    rng = random.Random(2)
    parts = ["<", "[", "\\", "/", "s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<|end|>", "<|text|>", "|>", "é", "\n", "$1", "SYS>>"]
    said = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(400)]
    rows = [(i // 10, i % 10, ("user", "assistant")[i % 2] if i % 7 else said[i - 1], text) for i, text in enumerate(said)]
    done = chat.format_conversations(chat.as_reply_chain(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")))
    got = done.select("tree_id", chat.read_turns(F.col("formatted")).alias("turns"),
                      chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()
    for r in got:
        own = [x for x in rows if x[0] == r["tree_id"]]
        assert [(t["role"], t["text"]) for t in r["turns"]] == [x[2:] for x in own]
        assert r["loss"] == "".join(x[3] for x in own if x[2] == "assistant")


def test_long_chains(spark):
    rows = [(0, i, str(i), "user") for i in range(100)]
    turns = chat.format_conversations(chat.as_reply_chain(spark.createDataFrame(rows, "conv_id int, turn int, text string, role string"))) \
        .select(chat.read_turns(F.col("formatted")).alias("t")).first()["t"]
    assert [t["text"] for t in turns] == [str(i) for i in range(100)]


def test_mix_meets_its_targets(spark):
    rng = random.Random(5)
    rows = [(i, ["a", "b", "c", None][i % 4], " ".join(["w"] * rng.randint(1, 40))) for i in range(2000)]
    rows += [(3000, "a", None), (3001, "zero", ""), (3002, "a", "x  y\tz")]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string").withColumn("copies", F.lit("clash"))
    got = mixing.mix(docs, mixing.mixing_plan(docs)).collect()
    again = mixing.mix(docs.repartition(7), mixing.mixing_plan(docs.repartition(3))).collect()
    assert {r["doc_id"]: r["copies"] for r in got} == {r["doc_id"]: r["copies"] for r in again}
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 3
    # Weights in order of the sources a, b, c, zero, null; "zero" has no words to give.
    everything, weights = sum(size.values()), {"a": 5, "b": 2, "c": 1, "zero": 5, None: 2}
    level = everything / 10
    want = {s: 0 if s == "zero" else min(3 * size[s], w * level) for s, w in weights.items()}
    assert all(math.isclose(target[s], want[s], rel_tol=1e-6) for s in want)
    assert all(abs(taken[s] - target[s]) <= 40 for s in want)
    assert mixing.mix(docs.limit(0), mixing.mixing_plan(docs.limit(0))).count() == 0


def test_audit_finds_exactly_the_damage(spark):
    pages = spark.range(2500).select(F.col("id").alias("page_id"), F.lit(None).cast("string").alias("url"),
                                     F.repeat(F.sha2(F.col("id").cast("string"), 256), 20).alias("html"), F.lit(1).alias("digest"))
    records = fixity.archived_records(pages)
    copy = fixity.archived_records(pages.withColumn("html", F.when(F.col("page_id") == 77, F.reverse("html")).otherwise(F.col("html"))))
    assert fixity.audit(records, records).count() == 0
    found = fixity.audit(records.where("record_id <> 1999"), copy.where("record_id <> 2100").union(copy.limit(5))).collect()
    assert sorted((r["record_id"], r["status"]) for r in found) == [(77, "changed"), (1999, "extra"), (2100, "missing")]
    assert fixity.audit(records.limit(0), records.limit(0)).count() == 0


def test_every_query_gets_all_its_neighbours(spark):
    """Few vectors, and two opposite groups of which one is smaller than the number wanted."""
    rng = np.random.default_rng(3)
    centre = rng.normal(size=32)
    for sizes in ((1, 1), (7, 5), (3, 60)):
        points = [sign * centre + 0.01 * rng.normal(size=32) for sign, n in zip((1, -1), sizes) for _ in range(n)]
        vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id bigint, embedding array<double>")
        found = neighbours.nearest_neighbours(vectors, F.col("vec_id") == 0).orderBy("rank").collect()
        wanted = sorted(range(1, len(points)), key=lambda i: math.dist(points[i], points[0]))[:10]
        assert [r["vec_id"] for r in found] == wanted


def test_repeated_vectors_take_one_place(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=32)
    rows = [(i, ((base if i < 12 else -base) + 0.01 * rng.normal(size=32)).tolist()) for i in range(50)]
    vectors = spark.createDataFrame(rows + rows[1:2] * 20 + rows, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, F.col("vec_id") == 0).collect()
    distance = {i: math.dist(v, rows[0][1]) for i, v in rows[1:]}
    assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"])] == sorted(distance, key=distance.get)[:10]


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 32))
    vectors[50:60] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1100, [0.0] * 32), (1200, [float("nan")] * 32), (1300, [None] * 32), (1400, [1.0]), (1500, [])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>").withColumn("rank", F.lit("clash"))
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["distance"]))
    assert sorted(found) == [0, 100, 200, 300, 400, 500]
    assert [i for i, _ in found[0]] == list(range(50, 60))
    hits = 0
    for query, got in found.items():
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        hits += len({i for i, _ in got} & set(np.lexsort((np.arange(600), distance))[:10].tolist()))
        assert all(math.isclose(d, distance[i]) for i, d in got)
    assert hits >= 54
    assert neighbours.nearest_neighbours(table.where("vec_id > 900"), F.lit(True)).count() <= 1
