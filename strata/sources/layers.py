"""Parquet layers, catalog registration, versioned publishing and CSV export."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_layer(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    """Read a Parquet layer; ``key=value`` folders become partition columns.

    With ``merge_schema`` columns added by later writes join the table and older files
    read null there.
    """
    return spark.read.option("mergeSchema", merge_schema).parquet(path)


def existing_layer(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet layer at ``path``, or None if nothing has been written there yet.  Any other
    error is raised.  With its ``schema`` given, no file is opened to find it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return None
    if schema:
        return spark.read.schema(schema).parquet(path)
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "UNABLE_TO_INFER_SCHEMA":  # the folder has no finished file yet
            return None
        raise


def write_layer(df: DataFrame, path: str, partition_keys: Sequence[str] = (), mode: str = "append",
                fmt: str = "parquet") -> None:
    """Write Snappy Parquet (or another format), partitioned by ``partition_keys``.

    Rows are first clustered by the partition keys, so each task writes few folders and files stay
    large.  The hint lets adaptive execution split a key with very many rows over several tasks.
    """
    keys = list(partition_keys)
    writer_df = df.hint("rebalance", *keys) if keys else df
    writer = writer_df.write.mode(mode).option("compression", "snappy")
    if keys:
        writer = writer.partitionBy(*keys)
    writer.format(fmt).save(path)


def register_table(spark: SparkSession, database: str, name: str, path: str) -> str:
    """Make the Parquet files at ``path`` known to SQL as ``database.name``; returns that name.

    The entry is a view, so replacing it is one step for the catalog and readers always find it.  Files
    and partition folders are looked up by each query; registering again makes new columns visible.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT * FROM parquet.`{path}`")
    return f"{database}.{name}"


#: A commit record: the version, its tables, what the caller calls it, and rows and schema of a load.
COMMITS = {"version": "string", "tables": "string", "label": "string", "rows": "bigint", "schema": "string", "committed_at": "timestamp"}


def new_version() -> str:
    """A name for a version; it starts with a letter, so that partition discovery leaves it a text."""
    return f"v{uuid.uuid4().hex[:16]}"


def version_path(root: str, name: str, version: str) -> str:
    return f"{root}/{name}/v={version}"


def commit_version(spark: SparkSession, root: str, version: str, names: Sequence[str], label: str | None = None,
                   rows: int | None = None, schema: StructType | None = None) -> None:
    """Make a written version visible: one row appended to ``<root>/_commits``, in one file."""
    values = version, ",".join(names), label, rows, schema.json() if schema else None, F.current_timestamp()
    fields = (F.lit(value).cast(kind).alias(name) for value, (name, kind) in zip(values, COMMITS.items(), strict=True))
    spark.range(1, numPartitions=1).select(*fields).write.mode("append").parquet(f"{root}/_commits")


def commits(spark: SparkSession, root: str) -> DataFrame | None:
    """The commit records under ``root``, one per version; None before the first."""
    return existing_layer(spark, f"{root}/_commits", ", ".join(f"{name} {kind}" for name, kind in COMMITS.items()))


def publish_version(spark: SparkSession, root: str, tables: Mapping[str, DataFrame],
                    fmt: str = "parquet", partition_keys: Sequence[str] = ()) -> str:
    """Write a set of tables as one new version and commit it; returns the version id.

    Every table is written to ``<root>/<table>/v=<version>`` first, in the order given (dimensions before
    the fact).  Only when all writes have succeeded is the version committed; readers take the newest
    committed version, so they see the previous set of tables or the new one, never a mix.  A failed
    run leaves folders that no reader looks at.
    """
    version = new_version()
    for name, table in tables.items():
        write_layer(table, version_path(root, name, version), partition_keys, "errorifexists", fmt)
    commit_version(spark, root, version, list(tables))
    return version


def _newest(spark: SparkSession, root: str) -> Row | None:
    done = commits(spark, root)
    return None if done is None else done.orderBy(F.desc("committed_at"), F.desc("version")).first()


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version under ``root``, or None before the first commit."""
    newest = _newest(spark, root)
    return newest["version"] if newest else None


def read_published(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` of the newest committed version."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing has been published under {root}")
    return spark.read.format(fmt).load(version_path(root, name, version))


def published_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """All tables of the newest committed version, which is looked up once: whatever is published
    meanwhile, they belong together."""
    newest = _newest(spark, root)
    if newest is None:
        raise FileNotFoundError(f"nothing has been published under {root}")
    return {name: spark.read.format(fmt).load(version_path(root, name, newest["version"])) for name in newest["tables"].split(",")}


def register_published(spark: SparkSession, database: str, root: str, names: Mapping[str, str], settle_seconds: int = 30) -> None:
    """Make published tables known to SQL: ``names`` maps each view to create to its table under ``root``.

    The views look up the version themselves, so one commit switches all of them and they need no
    registering again unless columns change.  A query reads each view's files at a slightly different
    moment.  So that all of its views agree, it takes the newest version that was committed at least
    ``settle_seconds`` before the query began, or the first one if none is that old.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    newest = f"""SELECT coalesce(max(struct(committed_at, version))
                          FILTER (WHERE committed_at <= current_timestamp() - INTERVAL {int(settle_seconds)} SECONDS),
                        min(struct(committed_at, version))).version FROM parquet.`{root}/_commits`"""
    version = current_version(spark, root)
    for view, name in names.items():
        columns = ", ".join(f"`{c}`" for c in spark.read.parquet(version_path(root, name, version)).columns)
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{view}` AS SELECT {columns} FROM parquet.`{root}/{name}` WHERE v = ({newest})")


def export_csv(df: DataFrame, path: str) -> None:
    """Write a CSV folder with one header line: values exactly as they are (leading and
    trailing spaces kept, quoting where needed), null as an empty field."""
    (df.write.mode("overwrite")
     .option("header", True)
     .option("quote", '"')
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("dateFormat", "yyyy-MM-dd")
     .csv(path))


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a folder written by ``export_csv`` back with its schema."""
    return (spark.read.schema(schema)
            .option("header", True).option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("dateFormat", "yyyy-MM-dd")
            .csv(path))
