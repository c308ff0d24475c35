"""Mix documents of many sources to target weights by Pareto order sampling.

Each source gets a target number of words.  Within a source every document has an expected number
of copies; its whole part is certain, and the rest is an inclusion probability.  Documents are
ranked by random odds divided by inclusion odds (Rosén's Pareto sampling), and the first ones are
taken until the source's target is met.  What decides on a document is its source's row of a small
table, so applying a mix moves no text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.operators.keys import with_dense_key
from strata.session import materialize

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
RANK_BINS = 1024
SEED = 11


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fill(rows: DataFrame, groups: list[str], total: str, cap: str, weight: str) -> DataFrame:
    """Per group the ``level`` at which ``least(cap, level * weight)`` sums to ``total``.

    What a capped row can't take is shared again by weight among the others, until no row is
    above its cap.  Every pass is one aggregation; the level only rises and settles after a few.
    A group whose caps together stay below the total has every row at its cap.  Groups aren't null.
    """
    levels = rows.groupBy(*groups).agg((F.first(total) / F.nullif(F.sum(weight), F.lit(0.0))).alias("level"))
    settled = None
    while True:
        levels = materialize(levels, "levels")
        joined = rows.join(levels, groups)
        capped = F.col("level") * F.col(weight) >= F.col(cap)
        free = F.sum(F.when(capped, 0.0).otherwise(F.col(weight)))
        after = joined.groupBy(*groups).agg(
            F.when(free > 0, (F.first(total) - F.sum(F.when(capped, F.col(cap)).otherwise(0.0))) / free)
            .otherwise(F.first("level")).alias("level"), F.sum(capped.cast("long")).alias("capped"))
        after = materialize(after, "levels")
        now = after.agg(F.sum("capped")).first()[0]
        if now == settled or not now:
            return after.select(*groups, "level")
        settled, levels = now, after.select(*groups, "level")


def _copies(size: Column, preference: Column, level: Column) -> Column:
    """Expected copies of a document."""
    return F.when(size > 0, F.least(F.lit(float(MOST_COPIES)), F.coalesce(level, F.lit(0.0)) * preference)).otherwise(0.0)


def _rank(key: Column, chance: Column) -> Column:
    """Pareto rank in 0..1: q / (1 + q) with q the random odds over the inclusion odds."""
    draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(SEED)), 11).cast("double") + 0.5) / float(1 << 53)
    odds = draw * (1 - chance)
    return F.when(chance > 0, odds / (odds + (1 - draw) * chance)).otherwise(1.0)


def preference(size: Column) -> Column:
    """Longer documents are somewhat likelier to be taken, since fragments teach less."""
    return F.log(F.lit(10.0) + size)


def mixing_plan(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """One row per source: its ``source_size`` and ``target`` in words, the ``level`` that gives its
    documents' expected copies and the Pareto rank ``cut`` up to which documents are taken.

    Sources in code-point order, null last, have the ``weights`` in turn and share all words by
    them; no target exceeds ``MOST_COPIES`` times its source.  An empty input gives no rows.
    """
    sized = materialize(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                    word_count(F.col(text_col)).alias("size")), "document-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.sum(F.col("size") * preference(F.col("size"))).alias("liking")) \
        .withColumn("missing", F.col("source").isNull())
    sources = with_dense_key(sources, "place", ["missing", "source"])
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    everything = sized.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    sources = materialize(sources.select(
        "place", "source", "source_size", weight.alias("weight"), (F.col("source_size") * float(MOST_COPIES)).alias("cap"),
        F.lit(float(everything)).alias("everything"), F.lit(0).alias("all")), "sources")
    shares = fill(sources, ["all"], "everything", "cap", "weight")
    targets = materialize(sources.join(shares, "all").select(
        "place", "source", "source_size",
        F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0))).alias("target")), "targets")

    wanted = materialize(
        sized.where("size > 0").join(targets.withColumnRenamed("source", "its_source"),
                                     F.col("source").eqNullSafe(F.col("its_source")))
        .select("place", "id", "size", "target", (F.col("size") * float(MOST_COPIES)).alias("cap"),
                (F.col("size") * preference(F.col("size"))).alias("liking")), "wanted")
    levels = materialize(fill(wanted, ["place"], "target", "cap", "liking"), "document-levels")

    copies = _copies(F.col("size"), preference(F.col("size")), F.col("level"))
    ranked = materialize(
        wanted.join(levels, "place").select("place", "id", "size", "target", copies.alias("copies"))
        .withColumn("whole", F.floor("copies")).withColumn("rank", _rank(F.col("id"), F.col("copies") - F.col("whole")))
        .withColumn("bin", F.least(F.floor(F.col("rank") * RANK_BINS), F.lit(RANK_BINS - 1)))
        .drop("id"), "ranked")
    rest = ranked.groupBy("place").agg((F.first("target") - F.sum(F.col("size") * F.col("whole"))).alias("rest"))
    # The bins' totals show in which bin of ranks the target is met; only its documents are sorted.
    uncertain = ranked.where("copies > whole")
    so_far = Window.partitionBy("place").orderBy("bin")
    last = materialize(
        uncertain.groupBy("place", "bin").agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(so_far) - F.col("words")).join(rest, "place").where("before < rest")
        .groupBy("place").agg(F.max("bin").alias("bin"), F.max("before").alias("before"), F.first("rest").alias("rest")),
        "last-bins")
    edge = uncertain.select("place", "bin", "rank", "size").join(last, ["place", "bin"])
    running = F.sum("size").over(Window.partitionBy("place").orderBy("rank", "size").rowsBetween(Window.unboundedPreceding, -1))
    taken = edge.withColumn("before", F.col("before") + F.coalesce(running, F.lit(0))) \
        .where("before + size / 2 <= rest").groupBy("place").agg(F.max("rank").alias("cut"))
    cuts = last.join(taken, "place", "left").select("place", F.coalesce("cut", F.col("bin") / RANK_BINS).alias("cut"))
    return materialize(targets.join(levels, "place", "left").join(cuts, "place", "left").select(
        "source", "source_size", "target", "level", F.coalesce("cut", F.lit(0.0)).alias("cut")), "mixing-plan")


def mix(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", source_col: str = "source",
        text_col: str = "text") -> DataFrame:
    """``docs`` with the columns ``size`` (words), ``source_size``, ``target`` and ``copies``, the
    number of times that the mix takes the document (0 to 3).  Existing columns of these names are
    replaced.  The choice depends on id, source and size alone, so reruns agree and repeated rows
    are treated alike; a null or empty text is never taken."""
    own = ["size", "source_size", "target", "copies"]
    plan = plan.select(F.col("source").alias("__source"), F.col("source_size").alias("__source_size"),
                       F.col("target").alias("__target"), F.col("level").alias("__level"), F.col("cut").alias("__cut"))
    expected = _copies(F.col("__size"), preference(F.col("__size")), F.col("__level"))
    whole = F.floor("__expected")
    chance = F.col("__expected") - whole
    extra = (chance > 0) & (_rank(F.col(id_col), chance) <= F.col("__cut"))
    return (docs.withColumn("__size", word_count(F.col(text_col)))
            .join(plan, F.col(source_col).eqNullSafe(F.col("__source")), "left").withColumn("__expected", expected)
            .select(*[c for c in docs.columns if c.lower() not in own], F.col("__size").alias("size"),
                    F.col("__source_size").alias("source_size"), F.col("__target").alias("target"),
                    (whole + extra.cast("long")).alias("copies")))


def mixed_documents(spark, folder: str) -> DataFrame:
    """What a mix of all sources to 5 : 2 : 1 takes of every document, in words."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mix(docs, mixing_plan(docs)).select("doc_id", "size", "source_size", "target",
                                               (F.col("size") * F.col("copies")).alias("taken"))
