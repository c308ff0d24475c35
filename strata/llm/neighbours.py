"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

Vectors become 64-bit codes: the signs after a rotation learned on a bounded sample (iterative
quantization).  Each code is split into substrings, and every substring has its own index.  Two
codes within Hamming radius ``r`` agree in at least one substring up to its share of ``r``
(pigeonhole), so probing all substring values that near finds every such code.  What the probes
meet is ranked by exact distance inside its bucket, and only the best few leave it.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.session import materialize

BITS = 64
PARTS = 8
RADIUS = 23
SAMPLE = 10_000
BUCKET_ROWS = 20_000
QUERY_ROWS = 4_000
FOUND = "query_id bigint, vec_id bigint, distance double"


def learn_rotation(sample: np.ndarray, bits: int = BITS, steps: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """(mean, projection): signs of ``(x - mean) @ projection`` are the code.  Principal directions,
    repeated where the vectors have fewer dimensions than the code has bits, then the rotation that
    brings the sample closest to its own signs."""
    mean = sample.mean(axis=0)
    centred = sample - mean
    _, directions = np.linalg.eigh(centred.T @ centred)
    directions = directions[:, ::-1]
    rng = np.random.default_rng(3)
    blocks = []
    for start in range(0, bits, directions.shape[1]):
        own = directions[:, :min(bits - start, directions.shape[1])]
        flat = centred @ own
        turn = np.linalg.qr(rng.normal(size=(own.shape[1], own.shape[1])))[0]
        for _ in range(steps):
            left, _, right = np.linalg.svd(np.where(flat @ turn >= 0, 1.0, -1.0).T @ flat)
            turn = right.T @ left.T
        blocks.append(own @ turn)
    return mean, np.concatenate(blocks, axis=1)


def part_radii(radius: int = RADIUS, parts: int = PARTS) -> list[int]:
    """How far to probe each substring so that every code within ``radius`` is met: if each
    substring differed by more than its share, the total would exceed the radius."""
    share, more = divmod(radius, parts)
    return [share if part <= more else share - 1 for part in range(parts)]


def _part_values(vector: Column, mean: np.ndarray, projection: np.ndarray, parts: int) -> Column:
    """The substring values of each vector's code."""
    width = projection.shape[1] // parts

    @F.arrow_udf("array<int>")
    def encode(vectors: pa.Array) -> pa.Array:
        flat = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), len(mean))
        ones = ((flat - mean) @ projection >= 0).reshape(-1, width)
        values = (ones << np.arange(width)).sum(axis=1).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(np.arange(0, len(values) + 1, parts, dtype=np.int32)), pa.array(values))
    return encode(vector)


def _nearest(k: int):
    """Cogrouped function: the ``k`` vectors of a bucket nearest to each query that probes it."""
    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        asked, found, distances = [], [], []
        if len(queries) and len(rows):
            ids = rows["vec_id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            ids, vectors = ids[order], np.stack(rows["vector"].to_numpy())[order].astype(np.float64)
            squares = (vectors ** 2).sum(axis=1)
            for start in range(0, len(queries), 64):
                part = queries.iloc[start:start + 64]
                wanted = np.stack(part["vector"].to_numpy()).astype(np.float64)
                near = squares - 2 * wanted @ vectors.T
                for own, vector, row in zip(part["query_id"], wanted, near, strict=True):
                    row[ids == own] = np.inf
                    limit = np.partition(row, min(k, len(row)) - 1)[min(k, len(row)) - 1]
                    # Rounding may reorder near ties, so a little more than k is measured exactly.
                    close = np.flatnonzero((row <= limit + 1e-9 * (1 + abs(limit))) & np.isfinite(row))
                    exact = np.sqrt(((vectors[close] - vector) ** 2).sum(axis=1))
                    best = np.lexsort((ids[close], exact))[:k]
                    asked.append(np.full(len(best), own))
                    found.append(ids[close][best])
                    distances.append(exact[best])
        none = [np.empty(0, dtype=np.int64)]
        return pd.DataFrame({"query_id": np.concatenate(asked or none), "vec_id": np.concatenate(found or none),
                             "distance": np.concatenate(distances or none).astype(float)})
    return run


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: neither null, empty nor zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _search(asking: DataFrame, coded: DataFrame, radii: list[int], k: int) -> DataFrame:
    """The best ``k`` vectors of every bucket that a query of ``asking`` meets, if each substring is
    probed up to its radius; one of -1 leaves the substring out."""
    width = BITS // PARTS
    flips = [sorted(sum(1 << bit for bit in bits) for n in range(reach + 1) for bits in combinations(range(width), n))
             for reach in radii]
    probes = asking.select("query_id", "vector", F.posexplode("values").alias("part", "value")).select(
        "query_id", "vector", "part", "value",
        F.explode(F.element_at(F.array(*[F.array(*map(F.lit, f)).cast("array<int>") for f in flips]), F.col("part") + 1)).alias("flip")) \
        .withColumn("value", F.col("value").bitwiseXOR(F.col("flip"))).drop("flip")
    indexed = coded.select("vec_id", "vector", F.posexplode("values").alias("part", "value"))
    # At most PARTS * 2 ** width buckets: how many pieces each is split into.
    pieces = materialize(
        indexed.groupBy("part", "value").count().select("part", "value", F.ceil(F.col("count") / BUCKET_ROWS).cast("int").alias("pieces"))
        .join(probes.groupBy("part", "value").agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("asked")), ["part", "value"]),
        "buckets")
    left = probes.join(F.broadcast(pieces), ["part", "value"]).withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))) \
        .withColumn("batch", F.pmod(F.xxhash64("query_id"), "asked"))
    right = indexed.join(F.broadcast(pieces), ["part", "value"]).withColumn("batch", F.explode(F.sequence(F.lit(0), F.col("asked") - 1))) \
        .withColumn("piece", F.pmod(F.xxhash64("vec_id"), "pieces"))
    key = ["part", "value", "piece", "batch"]
    left, right = (side.select(*[F.col(c).alias(c) for c in (owner, "vector")], *[F.col(c).cast("int").alias(c) for c in key])
                   for side, owner in ((left, "query_id"), (right, "vec_id")))  # new columns, as both stem from one table
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(_nearest(k), FOUND).distinct()


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", radius: int = RADIUS) -> DataFrame:
    """For each row of ``vectors`` where ``is_query`` holds, the ``k`` nearest other rows found, or
    all if there are fewer: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``distance`` (Euclidean, double precision).
    Ties go to the smaller id.

    Every row within Hamming distance ``radius`` of the query's code is compared exactly, and so is
    whatever else shares its buckets; if those are fewer than ``k``, the search widens up to all
    rows.  Buckets of more than ``BUCKET_ROWS`` rows are split, and each
    piece gives its own best ``k``, so no row is skipped.  Vectors that are null, zero, of another
    length than most or have a null or non-finite component take no part.  Repeated rows of one id
    count once if their vectors are equal.  With nothing to compare the result is empty.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).where(usable(F.col("vector")) & F.col("vec_id").isNotNull())
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, distance double")
    rows = rows.where(F.size("vector") == common["size"]).groupBy("vec_id", "vector").agg(F.max("asks").alias("asks"))
    sample = rows.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow().column("vector").combine_chunks()
    mean, projection = learn_rotation(sample.flatten().to_numpy().reshape(len(sample), common["size"]))
    coded = materialize(rows.withColumn("values", _part_values(F.col("vector"), mean, projection, PARTS)), "codes")

    asking = coded.where("asks").select(F.col("vec_id").alias("query_id"), "vector", "values")
    found = materialize(_search(asking, coded, part_radii(radius), k), "neighbours")
    # Queries that met too few vectors look farther, at last at every vector: all values of one substring.
    for reach in (part_radii(min(radius + PARTS, BITS)), [BITS // PARTS] + [-1] * (PARTS - 1)):
        enough = found.groupBy("query_id").count().where(F.col("count") >= k).select("query_id")
        short = materialize(asking.join(enough, "query_id", "left_anti"), "short-queries")
        if short.isEmpty():
            break
        found = materialize(found.union(_search(short, coded, reach, k)).distinct(), "neighbours")
    best = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "distance")


def neighbours_of_every_hundredth(spark, folder: str) -> DataFrame:
    """The 10 nearest neighbours of each vector whose id is divisible by 100, among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 100 == 0).withColumnRenamed("distance", "score")
