"""Fixity audit of web archives with Merkle trees.

Pages are laid out as WARC records.  Records are hashed, the hashes of each range of offsets are
hashed together, and so on up to one root per archive.  Two replicas are compared from the roots
down, and only branches whose hashes differ are opened, so intact archives cost one comparison.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.session import materialize

RANGE_BYTES = 1 << 18
FANOUT = 8
ARCHIVE_PAGES = 1000


def warc_record(url: Column, content: Column) -> Column:
    """A page as the text of a WARC/1.1 resource record.  Null url or content is empty."""
    content = F.coalesce(content, F.lit(""))
    return F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(content).cast("string"),
                    F.lit("\r\n\r\n"), content, F.lit("\r\n\r\n"))


def archived_records(pages: DataFrame) -> DataFrame:
    """Where each page (page_id, url, html) stands in its archive: ``archive``, ``offset``,
    ``length`` in bytes, ``record_id`` and ``digest`` (SHA-256).  ``ARCHIVE_PAGES`` consecutive page
    ids share an archive, in the order of their ids; rows without an id are left out."""
    record = warc_record(F.col("url"), F.col("html"))
    rows = pages.where("page_id is not null").select(
        F.floor(F.col("page_id") / ARCHIVE_PAGES).cast("bigint").alias("archive"), F.col("page_id").alias("record_id"),
        F.octet_length(record).cast("bigint").alias("length"), F.sha2(record, 256).alias("digest"))
    before = Window.partitionBy("archive").orderBy("record_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("archive", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), "length", "record_id", "digest")


def _parents(nodes: DataFrame, place: Column) -> DataFrame:
    """One node above those that share a ``place``: the hash of their ordered hashes."""
    child = F.struct("place", "digest")
    return nodes.groupBy("archive", place.alias("above")).agg(F.array_sort(F.collect_list(child)).alias("children")).select(
        "archive", F.col("above").alias("place"),
        F.sha2(F.array_join(F.transform("children", lambda c: F.concat_ws(":", c["place"].cast("string"), c["digest"])), "|"), 256)
        .alias("digest"))


def merkle_levels(records: DataFrame, levels: int) -> list[DataFrame]:
    """The tree of each archive over ``records`` (archive, offset, digest): first the nodes of
    offset ranges of ``RANGE_BYTES``, last the roots.  A node covers a bounded number of bytes or
    ``FANOUT`` nodes, so none gathers more than a few thousand hashes."""
    leaves = records.select("archive", F.col("offset").alias("place"), "digest")
    nodes = [materialize(_parents(leaves, F.floor(F.col("place") / RANGE_BYTES)), "tree")]
    for _ in range(levels - 1):
        nodes.append(materialize(_parents(nodes[-1], F.floor(F.col("place") / FANOUT)), "tree"))
    return nodes


def _differing(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
    """Keys whose digests differ or that only one side has."""
    right = right.select(*key, F.col("digest").alias("other"))
    return left.select(*key, "digest").join(right, key, "full").where("not (digest <=> other)").select(*key)


def audit(records: DataFrame, replica: DataFrame) -> DataFrame:
    """The records in which two replicas differ: ``archive``, ``offset``, ``record_id`` and
    ``status``, which is 'changed', 'missing' (from the replica) or 'extra' (only there).

    Both sides have (archive, offset, record_id, digest), as ``archived_records`` gives them.
    Repeated rows count once; several records at one offset are compared as a set.  Rows with a null
    archive or offset are left out.  An archive that only one side has differs in all its records.
    """
    sides = [materialize(side.where("archive is not null and offset is not null").groupBy("archive", "offset").agg(
        F.min("record_id").alias("record_id"), F.array_join(F.array_sort(F.collect_set("digest")), "+").alias("digest")),
        "record-digests") for side in (records, replica)]
    furthest = max(side.agg(F.coalesce(F.max("offset"), F.lit(0))).first()[0] for side in sides) // RANGE_BYTES
    levels = 1
    while furthest:
        furthest //= FANOUT
        levels += 1
    trees = [merkle_levels(side, levels) for side in sides]
    branch = materialize(_differing(trees[0][-1], trees[1][-1], ["archive", "place"]), "branches")
    for level in reversed(range(levels - 1)):
        opened = [tree[level].withColumn("above", F.floor(F.col("place") / FANOUT))
                  .join(branch.withColumnRenamed("place", "above"), ["archive", "above"], "left_semi") for tree in trees]
        branch = materialize(_differing(*opened, ["archive", "place"]), "branches")
    left, right = (side.withColumn("place", F.floor(F.col("offset") / RANGE_BYTES)).join(branch, ["archive", "place"], "left_semi")
                   .select("archive", "offset", *[F.col(c).alias(f"{c}_{n}") for c in ("record_id", "digest")])
                   for n, side in enumerate(sides))
    status = reduce(lambda rest, case: F.when(F.col(case[0]).isNull(), case[1]).otherwise(rest),
                    [("digest_1", "missing"), ("digest_0", "extra")], F.lit("changed"))
    return left.join(right, ["archive", "offset"], "full").where("not (digest_0 <=> digest_1)").select(
        "archive", "offset", F.coalesce("record_id_0", "record_id_1").alias("record_id"), status.alias("status"))
