"""How quality filters interact: what each removes, in every order in which they could run.

Each document gets one bit for every filter that it fails.  How many documents a set of filters
removes doesn't depend on their order, so 2 ** n numbers (one per coalition of filters) answer for
all n! orders: a step removes what its coalition removes beyond the one before it.  Each filter's
fair share of all removals, its Shapley value, is the solution of a least-squares problem over the
same numbers.  It is solved once, exactly, in fractions, as weights of the coalitions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

FILTERS = "ABCDE"
LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
SYMBOLS = b"#$%&*|"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
REPEATED = 1 << FILTERS.index("E")


def shapley_weights(n: int) -> list[list[Fraction]]:
    """For each of ``n`` players, the weight of every coalition's worth (by bit mask) in the player's
    Shapley value.

    The values x minimise the kernel-weighted squares of worth(S) - sum of x over S, for all
    coalitions S but none and all, under the constraint that x sums to the worth of all.  With a
    multiplier for the constraint this is a linear system; its right-hand side is kept as one column
    per coalition, so that one elimination serves every worth.
    """
    everyone = (1 << n) - 1
    system = [[Fraction(0)] * (n + 1) + [Fraction(0)] * (everyone + 1) for _ in range(n + 1)]
    for coalition in range(1, everyone):
        size = coalition.bit_count()
        kernel = Fraction(n - 1, comb(n, size) * size * (n - size))
        members = [i for i in range(n) if coalition >> i & 1]
        for i in members:
            for j in members:
                system[i][j] += kernel
            system[i][n + 1 + coalition] += kernel
    for i in range(n):
        system[i][n] = system[n][i] = Fraction(1)
    system[n][n + 1 + everyone] = Fraction(1)
    for place in range(n + 1):
        pivot = next(row for row in range(place, n + 1) if system[row][place])
        system[place], system[pivot] = system[pivot], system[place]
        system[place] = [x / system[place][place] for x in system[place]]
        for row in range(n + 1):
            if row != place and system[row][place]:
                factor = system[row][place]
                system[row] = [x - factor * y for x, y in zip(system[row], system[place], strict=True)]
    return [row[n + 1:] for row in system[:n]]


def filter_interactions(tallies: DataFrame, filters: str) -> DataFrame:
    """Every step of every order of ``filters`` (one letter each), per part of the documents.

    ``tallies`` counts documents: ``part``, ``failed`` (bit i set: they fail the i-th filter), ``rows``,
    and how many of them are ``good`` and ``toxic``; several rows may have the same part and bits.
    Returns ``part``, ``filter_order``, ``step`` (from 1) and, for the filter at that step: ``kept`` after
    it, ``removed`` by it, ``redundant`` (fail it, but were removed before), ``unique_fails`` (fail no
    other filter), ``good_lost`` and ``toxic_lost`` (among the removed), and ``shapley``: what the filter
    removes, summed over all orders.  Parts without documents have no rows.
    """
    n = len(filters)
    everyone = (1 << n) - 1

    def removals(count: str) -> Column:
        return F.array(*[F.sum(F.when(F.col("failed").bitwiseAND(s) != 0, F.col(count)).otherwise(0)) for s in range(everyone + 1)])

    weights = [[int(x * factorial(n)) for x in row] for row in shapley_weights(n)]
    shares = F.array(*[F.aggregate(F.zip_with("removals", F.array(*map(F.lit, row)), lambda v, w: v * w), F.lit(0).cast("bigint"),
                                   lambda total, x: total + x) for row in weights])
    parts = tallies.groupBy("part").agg(F.sum("rows").alias("all"), removals("rows").alias("removals"),
                                        removals("good").alias("good"), removals("toxic").alias("toxic")).withColumn("shares", shares)
    orders = F.array(*[F.lit("".join(order)) for order in permutations(filters)])
    bit = F.create_map(*[F.lit(x) for i, letter in enumerate(filters) for x in (letter, 1 << i)])
    steps = parts.select("*", F.explode(orders).alias("filter_order")).select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step"))
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    earlier = F.aggregate(F.sequence(F.lit(1), F.col("step")), F.lit(0), lambda bits, k: bits + bit[F.substring("filter_order", k, F.lit(1))])
    steps = steps.withColumn("own", bit[letter]).withColumn("through", earlier).withColumn("before", F.col("through") - F.col("own"))

    def removed(tally: str, coalition: Column) -> Column:
        return F.element_at(tally, coalition + 1)

    def gained(tally: str) -> Column:
        return removed(tally, F.col("through")) - removed(tally, F.col("before"))

    return steps.select(
        "part", "filter_order", "step", (F.col("all") - removed("removals", F.col("through"))).alias("kept"),
        gained("removals").alias("removed"), (removed("removals", F.col("own")) - gained("removals")).alias("redundant"),
        (removed("removals", F.lit(everyone)) - removed("removals", everyone - F.col("own"))).alias("unique_fails"),
        gained("good").alias("good_lost"), gained("toxic").alias("toxic_lost"),
        F.element_at("shares", F.instr(F.lit(filters), letter)).alias("shapley"))


def failed_text_filters(text: bytes, code_points: int) -> int:
    """Bits of the filters that a UTF-8 text fails by itself: A too few words, B too few distinct
    words, C too many capitals, D symbols.  Words are what ASCII white space separates."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return ((len(words) < LEAST_WORDS)
            | (100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MOST_CAPITALS_PERCENT * code_points) << 2
            | (len(text.translate(None, SYMBOLS)) < len(text)) << 3)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
        failed, digests = [], []
        for text, code_points in zip(texts.cast(pa.large_binary()), pc.utf8_length(texts).to_pylist(), strict=True):
            text = text.as_py()
            failed.append(failed_text_filters(text, code_points))
            digests.append(hashlib.blake2b(text, digest_size=16).digest())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), pa.array(failed, pa.int32()),
                                          pa.array(digests, pa.binary())], names=["doc_id", "part", "failed", "digest"])


def tally_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` (their lang) and set of ``failed`` filters, as ``filter_interactions`` takes
    them.  Filter E fails documents whose text a smaller doc_id has too, in any part.

    A null text is empty and a null lang is the empty string.  Repeated rows count each, and don't
    fail E for each other.  Documents without labels, or with null ones, are neither good nor
    toxic; of several labels the largest counts.  Only 16-byte digests of texts are shuffled.
    """
    judged = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"), "text") \
        .mapInArrow(_judge, "doc_id bigint, part string, failed int, digest binary")
    marks = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    kinds = ["digest", "part", "failed", "good", "toxic"]
    rows = judged.join(marks, "doc_id", "left").groupBy("doc_id", *kinds).agg(F.count(F.lit(1)).alias("rows"))
    copies = rows.groupBy(*kinds).agg(F.sum("rows").alias("rows"), F.min(F.struct("doc_id", "rows")).alias("first"))
    # Copies were combined above, so a text has only one row per kind here, however often it occurs.
    smallest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    originals = F.when(F.col("first.doc_id").eqNullSafe(smallest), F.col("first.rows")).otherwise(0)
    split = copies.withColumn("originals", originals).select("part", "good", "toxic", F.inline(F.array(
        F.struct("failed", F.col("originals").alias("rows")),
        F.struct(F.col("failed").bitwiseOR(REPEATED).alias("failed"), (F.col("rows") - F.col("originals")).alias("rows")))))
    return split.groupBy("part", "failed").agg(
        F.sum("rows").alias("rows"), F.sum(F.when(F.col("good"), F.col("rows")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("rows")).otherwise(0)).alias("toxic")).where("rows > 0")


def filter_interactions_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How five text filters interact on all documents, per language and order of the filters."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return filter_interactions(tally_failures(docs, labels), FILTERS)
