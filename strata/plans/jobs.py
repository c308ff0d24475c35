"""Layer jobs: landing -> bronze -> silver -> gold, with quality gates and a run log.

Each job reads its input, checks its quality gate before writing anything, writes its
layer, and appends a record to the append-only run log.  An error inside a job appends a
'failed' record with the error text and is raised again.  A job's output rows are
persisted while the gate and the write both read them, so the input is scanned once.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from strata.config import TableConfig, load_table_config
from strata.operators import quality
from strata.operators.cleaning import add_lineage_columns, first_failure
from strata.plans import detail, lake, reports, sales, stars
from strata.session import materialize
from strata.sources.delimited import list_landed_files, read_by_header, text_schema
from strata.sources.layers import (current_version, export_csv, publish_version, published_tables, read_csv_export, read_layer,
                                   read_published, register_published, version_path, write_layer)
from strata.sources.loads import add_load, loads, read_loads, taken_keys

LOG = logging.getLogger("strata.jobs")

#: Silver's table under ``Layout.silver``.
SILVER = "sales"

RUN_LOG_SCHEMA = ("run_id bigint, table_name string, layer string, processing_status string, "
                  "last_processed string, record_count bigint, error_message string, job_name string")


@dataclass(frozen=True)
class Layout:
    """Where one deployment keeps its layers, catalog databases and run log."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/sales"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/sales"

    @property
    def silver_loads(self) -> str:
        return f"{self.root}/silver/sales_loads"

    @property
    def silver_months(self) -> str:
        return f"{self.root}/silver/sales_months"

    @property
    def profiles(self) -> str:
        return f"{self.root}/bronze/sales_profiles"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine/sales"

    @property
    def silver_channel(self) -> str:
        return f"{self.root}/silver/channel"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold/sales"

    @property
    def mart(self) -> str:
        return f"{self.root}/gold/monthly_sales"

    @property
    def run_log(self) -> str:
        return f"{self.root}/_run_log"

    @property
    def exports(self) -> str:
        return f"{self.root}/exports"

    bronze_db: str = "bronze_db"
    silver_db: str = "silver_db"
    gold_db: str = "gold_db"


class RunLog:
    """Append-only status records, one per job run and layer, as a Parquet table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def record(self, table_name: str, layer: str, status: str, record_count: int,
               job_name: str, now: dt.datetime, error: str | None = None) -> None:
        values = (uuid.uuid4().int >> 65, table_name, layer, status, now.strftime("%Y-%m-%dT%H:%M:%S.%f"),
                  int(record_count), error, job_name)
        fields = (field.split() for field in RUN_LOG_SCHEMA.split(", "))
        self.spark.range(1, numPartitions=1).select(
            *[F.lit(value).cast(kind).alias(name) for value, (name, kind) in zip(values, fields, strict=True)]
        ).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)


def _now(now: dt.datetime | None) -> dt.datetime:
    return now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def not_taken(spark: SparkSession, files: DataFrame, bronze_path: str) -> DataFrame:
    """The landed files whose lines bronze doesn't hold yet, by the object key in ``source_file``."""
    taken = taken_keys(spark, bronze_path)
    return files if taken is None else files.join(taken.select(F.col("key").alias(sales.FILE_KEY)), sales.FILE_KEY, "left_anti")


def land_to_bronze(spark: SparkSession, landed: DataFrame, bronze_path: str,
                   run_log: RunLog | None = None, now: dt.datetime | None = None,
                   job_name: str = "land_to_bronze", label: str | None = None) -> DataFrame:
    """Append the lines of files that bronze hasn't taken yet, values unchanged; landed files stay
    in place, and a repeated run adds nothing.  Returns all of bronze.

    Lines and the record of their files become visible together, so a run that dies is simply repeated.
    Columns that bronze doesn't have yet are added to it.
    """
    files, rows = not_taken(spark, landed.select(sales.FILE_KEY).distinct(), bronze_path), 0
    first = loads(spark, bronze_path) is None
    if first or not files.isEmpty():
        lines = landed if first else landed.join(files, sales.FILE_KEY, "left_semi")
        others = [c for c in landed.columns if c not in (*sales.RAW_COLUMNS, sales.FILE_KEY)]
        rows = add_load(spark, bronze_path, lines.select(*sales.RAW_COLUMNS, *others, sales.FILE_KEY), files, label=label)
    if run_log is not None:
        run_log.record(sales.SALES_TABLE, "bronze", "completed", rows, job_name, _now(now))
    return read_loads(spark, bronze_path)


def load_files(spark: SparkSession, landing_root: str, files: list[Row], bronze_path: str, sep: str = "\t") -> int:
    """Append the lines of the given files (``source_file``, ``path``) to bronze as one load, their columns
    matched by header; returns the number of lines."""
    lines = read_by_header(spark, landing_root, sales.RAW_COLUMNS, sep, sales.FILE_KEY, [f["path"] for f in files])
    return add_load(spark, bronze_path, lines, keys_of(spark, files))


def keys_of(spark: SparkSession, files: list[Row]) -> DataFrame:
    """The object keys of listed files as a table; made from Arrow data, it needs no Python workers."""
    return spark.createDataFrame(pa.table({"key": pa.array([f[sales.FILE_KEY] for f in files], pa.string())}))


def land_files_to_bronze(spark: SparkSession, landing_root: str, bronze_path: str, sep: str = "\t",
                         files_per_load: int = 10_000, run_log: RunLog | None = None, now: dt.datetime | None = None,
                         job_name: str = "land_files_to_bronze") -> DataFrame:
    """Append the lines of all files under ``landing_root`` that bronze hasn't taken yet, in loads of so many
    files.  Files taken before are listed, but not opened.  Returns all of bronze."""
    listed, rows = list_landed_files(spark, landing_root, sales.FILE_KEY), 0
    while files := not_taken(spark, listed, bronze_path).select(sales.FILE_KEY, "path").orderBy("path").limit(files_per_load).collect():
        rows += load_files(spark, landing_root, files, bronze_path, sep)
    if loads(spark, bronze_path) is None:
        add_load(spark, bronze_path, spark.createDataFrame([], text_schema([*sales.RAW_COLUMNS, sales.FILE_KEY])),
                 spark.createDataFrame([], "key string"))
    if run_log is not None:
        run_log.record(sales.SALES_TABLE, "bronze", "completed", rows, job_name, _now(now))
    return read_loads(spark, bronze_path)


@dataclass
class LayerRun:
    """What a layer job produced: its rows, how many were written and which rules failed."""

    rows: DataFrame
    written: int
    failed_rules: list[str]


def _failed_rules(rows: DataFrame, rules: DataFrame, ruleset: str) -> list[str]:
    results = quality.evaluate(rows, quality.rules_from_table(rules, ruleset), ruleset)
    return [r["rule"] for r in results.filter(~F.col("passed")).orderBy("rule_no").collect()]


@contextmanager
def _failures_logged(log: RunLog, table_name: str, layer: str, job_name: str, stamp: dt.datetime) -> Iterator[None]:
    """Append a 'failed' record when the job inside raises; the job's own error goes on even if
    the record can't be written."""
    try:
        yield
    except Exception as exc:
        try:
            log.record(table_name, layer, "failed", 0, job_name, stamp, f"{type(exc).__name__}: {exc}")
        except Exception:
            LOG.exception("the failure of %s couldn't be recorded", job_name)
        raise


def publish_silver(spark: SparkSession, rows: DataFrame, layout: Layout, table_name: str, partition_keys: Sequence[str]) -> int:
    """Write silver as a new version, which takes the place of the last one once it is complete, and make it
    known to SQL; returns its number of rows."""
    publish_version(spark, layout.silver, {SILVER: rows}, partition_keys=partition_keys)
    register_published(spark, layout.silver_db, layout.silver, {f"{table_name}_silver": SILVER})
    return spark.read.schema(rows.schema).parquet(version_path(layout.silver, SILVER, current_version(spark, layout.silver))).count()


def _run_silver(spark: SparkSession, bronze: DataFrame, channels: DataFrame, configs: DataFrame, rules: DataFrame,
                layout: Layout, table_name: str, now: dt.datetime | None, job_name: str, ruleset: str) -> LayerRun:
    cfg: TableConfig = load_table_config(configs, table_name)
    log, stamp = RunLog(spark, layout.run_log), _now(now)
    enriched = sales.enrich_with_channel(sales.clean_by_config(bronze, cfg), channels).persist(StorageLevel.MEMORY_AND_DISK)
    gives_cached = False
    try:
        with _failures_logged(log, table_name, "silver", job_name, stamp):
            failed = _failed_rules(enriched, rules, ruleset)
            out = add_lineage_columns(enriched, "silver", job_name, stamp, not failed)
            if failed:
                gives_cached = True
                log.record(table_name, "silver", "failed", 0, job_name, stamp, "silver quality gate failed: " + "; ".join(failed))
                return LayerRun(out, 0, failed)
            written = publish_silver(spark, out, layout, table_name, cfg.partition_keys)
            log.record(table_name, "silver", "completed", written, job_name, stamp)
            gives_cached = not written
            rows = out if gives_cached else read_published(spark, layout.silver, SILVER)
            return LayerRun(rows.select(*out.columns), written, [])
    finally:
        if not gives_cached:
            enriched.unpersist()


def bronze_to_silver(spark: SparkSession, bronze: DataFrame, channels: DataFrame, configs: DataFrame,
                     rules: DataFrame, layout: Layout, table_name: str = sales.SALES_TABLE,
                     now: dt.datetime | None = None, job_name: str = "bronze_to_silver",
                     ruleset: str = "silver_consistency") -> DataFrame:
    """Clean all of bronze by configuration, add channel group and type, gate, stamp lineage, and
    replace silver with the result.  Repeats are removed across files, and a repeated run gives the
    same silver.

    The configuration is resolved first, so an unknown table fails before any read.  If
    any rule of ``ruleset`` fails, nothing is written, a 'failed' record is appended and
    the rows are returned with ``data_quality_passed`` false.
    """
    return _run_silver(spark, bronze, channels, configs, rules, layout, table_name, now, job_name, ruleset).rows


def publish_gold(spark: SparkSession, star: lake.LakeStar, layout: Layout) -> None:
    """Publish the star's five tables as one version, and make them known to SQL."""
    publish_version(spark, layout.gold, star.tables())
    register_published(spark, layout.gold_db, layout.gold, {name: name for name in star.tables()})


def _run_gold(spark: SparkSession, silver: DataFrame, rules: DataFrame, layout: Layout, now: dt.datetime | None,
              job_name: str, ruleset: str, table_name: str, persist_input: bool) -> LayerRun:
    log, stamp = RunLog(spark, layout.run_log), _now(now)
    with _failures_logged(log, table_name, "gold", job_name, stamp):
        star = lake.build_lake_star(silver, persist=persist_input)
        fact = star.fact = star.fact.persist(StorageLevel.MEMORY_AND_DISK)
        failed = _failed_rules(fact, rules, ruleset)
        if failed:
            log.record(table_name, "gold", "failed", 0, job_name, stamp, "gold quality gate failed: " + "; ".join(failed))
            return LayerRun(fact, 0, failed)
        publish_gold(spark, star, layout)
        published = published_tables(spark, layout.gold)["fact_sales"]
        written = published.count()
        log.record(table_name, "gold", "completed", written, job_name, stamp)
        fact.unpersist()
        return LayerRun(published, written, [])


def silver_to_gold(spark: SparkSession, silver: DataFrame, rules: DataFrame, layout: Layout,
                   now: dt.datetime | None = None, job_name: str = "silver_to_gold",
                   ruleset: str = "gold_fact_accuracy", table_name: str = sales.SALES_TABLE,
                   persist_input: bool = True) -> DataFrame:
    """Build the lake star from all of silver, gate on the fact, publish all five tables
    as one version.  Returns the fact (as published when the gate passes).

    ``persist_input`` keeps computed silver rows for the star's five reads; leave it off
    when ``silver`` is read from the silver layer."""
    return _run_gold(spark, silver, rules, layout, now, job_name, ruleset, table_name, persist_input).rows


#: What silver and gold need in every row, in the order in which a missing value is named.
REQUIRED_COLUMNS = ["date", "brand_nm", "trade_group_desc", "btlr_org_lvl_c_desc", "volume"]


def quarantine_to_gold(spark: SparkSession, rows: DataFrame, rules: DataFrame, layout: Layout, partition_keys: Sequence[str],
                       now: dt.datetime | None = None, job_name: str = "quarantine_to_gold",
                       table_name: str = sales.SALES_TABLE) -> DataFrame:
    """Set aside enriched sales rows that lack a required value, and publish the rest as silver and gold.

    Returns all rows with the ``reason``: the first required column that is null, or null for rows fit to
    publish.  The quarantine table is replaced on every run.  Silver and gold are published only if the
    remaining rows pass the silver ruleset and both gold rulesets; else the run log says what failed.
    """
    log, stamp = RunLog(spark, layout.run_log), _now(now)
    with _failures_logged(log, table_name, "quarantine", job_name, stamp):
        reason = first_failure([(c, F.col(c).isNull()) for c in REQUIRED_COLUMNS])
        checked = materialize(rows.withColumn("reason", reason), "checked-sales")
        publish_version(spark, layout.quarantine, {SILVER: checked.where("reason IS NOT NULL")})
        log.record(table_name, "quarantine", "completed", read_published(spark, layout.quarantine, SILVER).count(), job_name, stamp)
    fit = checked.where("reason IS NULL").drop("reason")
    with _failures_logged(log, table_name, "gold", job_name, stamp):
        star = lake.build_lake_star(fit, persist=False)
        star.fact = materialize(star.fact, "checked-fact")
        failed = {"silver": _failed_rules(fit, rules, "silver_consistency"),
                  "gold": _failed_rules(star.fact, rules, "gold_fact_accuracy") + _failed_rules(lake.denormalize(star), rules, "gold_wide_rules")}
        if any(failed.values()):
            for layer, names in failed.items():
                log.record(table_name, layer, "failed", 0, job_name, stamp, f"not published; failed rules: {'; '.join(names) or 'none in this layer'}")
            return checked
        written = publish_silver(spark, add_lineage_columns(fit, "silver", job_name, stamp, True), layout, table_name, partition_keys)
        log.record(table_name, "silver", "completed", written, job_name, stamp)
        publish_gold(spark, star, layout)
        log.record(table_name, "gold", "completed", written, job_name, stamp)
    return checked


def publish_monthly_mart(spark: SparkSession, silver: DataFrame, layout: Layout, now: dt.datetime | None = None,
                         job_name: str = "monthly_sales_mart") -> DataFrame:
    """Publish the monthly sales mart as a new version, which replaces the last one as a whole, and
    register it as a gold table.  Returns the mart as published."""
    log, stamp = RunLog(spark, layout.run_log), _now(now)
    with _failures_logged(log, "monthly_sales_mart", "gold", job_name, stamp):
        publish_version(spark, layout.mart, {"monthly_sales_mart": reports.monthly_sales_mart(silver)})
        register_published(spark, layout.gold_db, layout.mart, {"monthly_sales_mart": "monthly_sales_mart"})
        mart = published_tables(spark, layout.mart)["monthly_sales_mart"]
        log.record("monthly_sales_mart", "gold", "completed", mart.count(), job_name, stamp)
        return mart


def channel_lookup_to_silver(spark: SparkSession, channels: DataFrame, configs: DataFrame, layout: Layout,
                             table_name: str = sales.CHANNEL_TABLE, now: dt.datetime | None = None,
                             job_name: str = "channel_lookup_to_silver") -> DataFrame:
    """Clean the trade-channel lookup by its configuration and write it as silver."""
    cfg = load_table_config(configs, table_name)
    log = RunLog(spark, layout.run_log)
    stamp = _now(now)
    try:
        cleaned = sales.channel_lookup_clean(channels, cfg)
        obs = Observation("channels")
        write_layer(cleaned.observe(obs, F.count(F.lit(1)).alias("rows")), layout.silver_channel,
                    cfg.partition_keys, mode="overwrite")
        log.record(table_name, "silver", "completed", obs.get["rows"], job_name, stamp)
        return read_layer(spark, layout.silver_channel)
    except Exception as exc:
        log.record(table_name, "silver", "failed", 0, job_name, stamp, f"{type(exc).__name__}: {exc}")
        raise


def medallion_end_to_end(spark: SparkSession, landed: DataFrame, channels: DataFrame, configs: DataFrame,
                         rules: DataFrame, layout: Layout, now: dt.datetime | None = None) -> DataFrame:
    """Landing to gold as one application, with a quality gate after each layer.

    Returns one row per layer: status 'success', 'failed' or 'skipped' (an earlier layer
    failed), the number of failing rules, rows read and rows produced.
    """
    stamp = _now(now)
    log = RunLog(spark, layout.run_log)
    status: list[tuple] = []

    bronze = land_to_bronze(spark, landed, layout.bronze)
    bronze_rows = loads(spark, layout.bronze).agg(F.sum("rows")).first()[0]
    results = quality.evaluate(bronze, quality.rules_from_table(rules, "bronze_structure"), "bronze_structure")
    failed = results.filter(~F.col("passed")).count()
    log.record(sales.SALES_TABLE, "bronze", "completed" if failed == 0 else "failed",
               bronze_rows if failed == 0 else 0, "medallion_end_to_end", stamp,
               None if failed == 0 else "bronze quality gate failed")
    landed_rows = landed.count()
    status.append(("bronze", "success" if failed == 0 else "failed", failed, landed_rows, bronze_rows))

    if failed == 0:
        job = "medallion_end_to_end"
        silver = _run_silver(spark, bronze, channels, configs, rules, layout, sales.SALES_TABLE, stamp, job, "silver_consistency")
        if not silver.failed_rules:
            status.append(("silver", "success", 0, bronze_rows, silver.written))
            gold = _run_gold(spark, silver.rows, rules, layout, stamp, job, "gold_fact_accuracy", sales.SALES_TABLE, False)
            rows_out = gold.written if not gold.failed_rules else gold.rows.count()
            status.append(("gold", "failed" if gold.failed_rules else "success", len(gold.failed_rules), silver.written, rows_out))
        else:
            status.append(("silver", "failed", len(silver.failed_rules), bronze_rows, silver.rows.count()))
            log.record(sales.SALES_TABLE, "gold", "skipped", 0, job, stamp, "silver gate failed")
            status.append(("gold", "skipped", None, None, None))
    else:
        for layer in ("silver", "gold"):
            log.record(sales.SALES_TABLE, layer, "skipped", 0, "medallion_end_to_end", stamp,
                       "bronze gate failed")
            status.append((layer, "skipped", None, None, None))
    return spark.createDataFrame(status, "layer string, status string, failed_rules int, rows_in bigint, rows_out bigint")


def raw_to_detail_star(spark: SparkSession, landing: DataFrame, channels: DataFrame, out_root: str) -> tuple[DataFrame, int]:
    """Strictly clean both inputs, build the detail star, write its five tables as CSV
    folders with a header, and report the negative-volume audit of the written fact (a
    one-row CSV folder ``negative_volume_audit`` and a log line).  Returns (fact, count)."""
    strict = sales.strict_clean(landing)
    star = detail.build_detail_star(strict, sales.channel_lookup_clean(channels))
    for name, df in star.tables().items():
        export_csv(df, f"{out_root}/{name}")
    fact = read_csv_back(spark, f"{out_root}/fact_sales_detail", star.fact.schema)
    audit = sales.negative_volume_audit(fact).first()
    export_csv(spark.createDataFrame([audit], sales.negative_volume_audit(fact).schema),
               f"{out_root}/negative_volume_audit")
    LOG.info("detail star: %s of %s fact rows have a negative volume (total %s)",
             audit["negative_rows"], audit["rows"], audit["negative_volume"])
    return fact, int(audit["negative_rows"])


def read_csv_back(spark: SparkSession, path: str, schema) -> DataFrame:
    return read_csv_export(spark, path, schema)


def export_reports_csv(spark: SparkSession, landing: DataFrame, channels: DataFrame, cfg: TableConfig,
                       out_root: str) -> DataFrame:
    """Write the detail star and the three business answers as CSV folders; one row per
    dataset with its row and column counts (counted while writing)."""
    star, lake_star = stars.both_stars(landing, channels, cfg)
    datasets = dict(star.tables())
    datasets["top_trade_groups_by_region"] = reports.top_trade_groups_by_region(lake_star)
    datasets["brand_sales_by_month"] = reports.brand_sales_by_month(lake_star)
    datasets["lowest_brand_by_region"] = reports.lowest_brand_by_region(lake_star)
    out = []
    for name, df in datasets.items():
        obs = Observation(name)
        export_csv(df.observe(obs, F.count(F.lit(1)).alias("rows")), f"{out_root}/{name}")
        out.append((name, int(obs.get["rows"]), len(df.columns)))
    return spark.createDataFrame(out, "dataset string, rows bigint, columns int")
