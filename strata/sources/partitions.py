"""Partitioned tables of which single partitions are replaced.

A commit brings complete new contents for some partitions; the others stay as they are, and their files
aren't touched.  Rows are written before the commit record that makes them visible, so a run that dies
loses nothing, and each earlier state of the table can still be read.  One job at a time may write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.sources.layers import commit_version, commits, new_version, version_path, write_layer
from strata.sources.loads import ROWS, TAKEN, union_of_columns

REPLACED = "replaced"


def replace_partitions(spark: SparkSession, root: str, rows: DataFrame, partition_keys: Sequence[str], replaced: DataFrame,
                       taken: DataFrame) -> str:
    """Make ``rows`` the contents of the partitions in ``replaced`` (one row of ``partition_keys`` each); a partition
    without rows is emptied.  ``taken`` holds the keys of the inputs that went in.  Returns the new version."""
    if not partition_keys:
        raise ValueError("a table without partition keys has no partitions to replace")
    version = new_version()
    write_layer(rows, version_path(root, ROWS, version), partition_keys)
    replaced.select(*partition_keys).write.parquet(version_path(root, REPLACED, version))
    taken.toDF("key").write.parquet(version_path(root, TAKEN, version))
    commit_version(spark, root, version, [ROWS, REPLACED, TAKEN], schema=rows.schema)
    return version


def read_partitions(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The table's rows now, or as they were after version ``as_of``.

    Every partition is read from the version that replaced it last.  The list of these has one entry per
    partition and selects folders, so files of replaced partitions aren't opened.
    """
    done = commits(spark, root)
    records = [] if done is None else done.orderBy("committed_at", "version").select("version", "schema").collect()
    order = [r["version"] for r in records]
    if not order or as_of not in (None, *order):
        raise FileNotFoundError(f"version {as_of or 'of any kind'} isn't committed under {root}")
    order = order[:order.index(as_of) + 1] if as_of else order
    fields = union_of_columns(records)
    replaced = spark.read.option("basePath", f"{root}/{REPLACED}").parquet(*(version_path(root, REPLACED, v) for v in order))
    keys = [c for c in replaced.columns if c != "v"]
    newest = replaced.groupBy(*keys).agg(F.max_by("v", F.array_position(F.lit(order), F.col("v"))).alias("v"))
    folder = F.to_json(F.struct("v", *keys))
    current = newest.select("v", folder.alias("folder")).collect()
    paths = [version_path(root, ROWS, v) for v in sorted({r["v"] for r in current}) or order[-1:]]
    rows = spark.read.option("basePath", f"{root}/{ROWS}").schema(StructType([*fields, StructField("v", StringType())])).parquet(*paths)
    return rows.where(folder.isin([r["folder"] for r in current])).select(*(field.name for field in fields))
