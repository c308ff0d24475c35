"""Per-table configuration.

A configuration record says where a table's layers live, how its landed files are
delimited and how it is cleaned: whether exact repeats are removed, which columns must
not be null, which columns are renamed and converted, how silver is partitioned and which
quality rules apply per layer.  Records live in a small control table keyed by
``table_name``; ``load_table_config`` reads exactly one record (configuration is driver
state that decides the plan), and an unknown name fails before any data is read.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TableConfig:
    table_name: str
    source_path: str | None = None
    bronze_path: str | None = None
    silver_path: str | None = None
    gold_path: str | None = None
    format: str = "parquet"
    delimiter: str = ","
    remove_duplicates: bool = True
    critical_columns: tuple[str, ...] = ()
    partition_keys: tuple[str, ...] = ()
    renames: tuple[tuple[str, str], ...] = ()
    schema_mapping: tuple[tuple[str, str], ...] = ()
    layer_rules: dict[str, tuple[str, ...]] = field(default_factory=dict)


class UnknownTableError(KeyError):
    """No configuration record exists for the requested table."""


def _default_delimiter(table_name: F.Column) -> F.Column:
    return F.when(table_name.contains("sales"), F.lit("\t")).otherwise(F.lit(","))


def resolve_configs(configs: DataFrame) -> DataFrame:
    """Effective cleaning settings of every configuration record, computed in Spark.

    delimiter: the record's, else tab for a name containing 'sales', else ','.
    remove_duplicates: null means true.  Lists default to empty.  renames are
    'old->new' and cast_types 'column:type' texts, in configured order.
    """
    qr = F.col("quality_rules")
    empty = F.array().cast("array<string>")
    partition_keys = F.coalesce(F.col("partition_keys"), empty)
    return configs.select(
        "table_name", "source_path",
        F.coalesce(F.col("delimiter"), _default_delimiter(F.col("table_name"))).alias("delimiter"),
        F.coalesce(qr["remove_duplicates"], F.lit(True)).alias("remove_duplicates"),
        F.coalesce(qr["critical_columns"], empty).alias("critical_columns"),
        partition_keys.alias("partition_keys"),
        F.coalesce(F.transform("column_renames", lambda r: F.concat(r["column_name"], F.lit("->"), r["target_name"])),
                   empty).alias("renames"),
        F.coalesce(F.transform("schema_mapping", lambda m: F.concat(m["column_name"], F.lit(":"), m["target_type"])),
                   empty).alias("cast_types"),
    )


def load_table_config(configs: DataFrame, table_name: str) -> TableConfig:
    """The configuration of one table; raises ``UnknownTableError`` if there is none."""
    rows = configs.filter(F.col("table_name") == table_name).limit(2).collect()
    if not rows:
        raise UnknownTableError(f"no configuration for table {table_name!r}")
    if len(rows) > 1:
        raise ValueError(f"several configuration records for table {table_name!r}")
    r = rows[0].asDict(recursive=True)
    qr = r.get("quality_rules") or {}
    remove = qr.get("remove_duplicates")
    dq = r.get("data_quality_rules") or {}
    keys = r.get("partition_keys")
    if keys is None:
        keys = r.get("partition_columns") or []
    return TableConfig(
        table_name=table_name,
        source_path=r.get("source_path"),
        bronze_path=r.get("bronze_path"),
        silver_path=r.get("silver_path"),
        gold_path=r.get("gold_path"),
        format=r.get("format") or "parquet",
        delimiter=r.get("delimiter") or ("\t" if "sales" in table_name else ","),
        remove_duplicates=True if remove is None else bool(remove),
        critical_columns=tuple(qr.get("critical_columns") or ()),
        partition_keys=tuple(keys),
        renames=tuple((x["column_name"], x["target_name"]) for x in (r.get("column_renames") or [])),
        schema_mapping=tuple((x["column_name"], x["target_type"]) for x in (r.get("schema_mapping") or [])),
        layer_rules={k: tuple(v or ()) for k, v in dq.items()},
    )
