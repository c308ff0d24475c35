"""The tables one sales run reads, from a folder of ``<name>.parquet`` tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from strata.config import TableConfig, load_table_config
from strata.sources.tables import read_table


class SalesSources:
    """Lazily opened input tables of the sales pipeline stored under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def landing(self) -> DataFrame:
        """Landed sales lines: 14 text columns and ``source_file``."""
        return self.table("landing_sales")

    @cached_property
    def channels(self) -> DataFrame:
        """The trade-channel lookup file as text."""
        return self.table("channel_lookup")

    @cached_property
    def configs(self) -> DataFrame:
        return self.table("table_configs")

    @cached_property
    def rules(self) -> DataFrame:
        return self.table("dq_rules")

    @cached_property
    def run_log(self) -> DataFrame:
        return self.table("run_log")

    @cached_property
    def arrivals(self) -> DataFrame:
        return self.table("file_arrivals")

    def config(self, table_name: str) -> TableConfig:
        return load_table_config(self.configs, table_name)
