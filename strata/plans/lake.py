"""The lake star: time, brand, trade-group and region dimensions and the sales fact.

Dimensions are the distinct observed members of silver (null is a member) numbered densely
in member order, so keys do not depend on partitioning or file order.  The fact keeps one
row per silver row and swaps each natural key for its surrogate key by null-safe equality,
so no key is null and no row is lost or repeated.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.calendar import calendar_parts
from strata.operators.keys import dense_dimension, with_row_id, with_stable_keys
from strata.operators.lookup import lookup_key

TIME_ATTRS = ["date", "year", "month"]
BRAND_ATTRS = ["brand_nm"]
TRADE_GROUP_ATTRS = ["trade_group_desc"]
REGION_ATTRS = ["btlr_org_lvl_c_desc"]
#: What the star reads of silver.
SILVER_COLUMNS = [*TIME_ATTRS, *BRAND_ATTRS, *TRADE_GROUP_ATTRS, *REGION_ATTRS, "volume"]


class LakeStar:
    """The lake tables over silver rows; each is built when first asked for."""

    def __init__(self, silver: DataFrame) -> None:
        self.silver = silver

    @cached_property
    def dim_time(self) -> DataFrame:
        return dim_time(self.silver)

    @cached_property
    def dim_brand(self) -> DataFrame:
        return dim_brand(self.silver)

    @cached_property
    def dim_trade_group(self) -> DataFrame:
        return dim_trade_group(self.silver)

    @cached_property
    def dim_region(self) -> DataFrame:
        return dim_region(self.silver)

    @cached_property
    def fact(self) -> DataFrame:
        return fact_sales(self.silver, self.dim_time, self.dim_brand, self.dim_trade_group, self.dim_region)

    def keyed(self, *keys: str) -> DataFrame:
        """The fact's volume with these surrogate keys only, building no other dimension."""
        members = {"date_key": ("dim_time", TIME_ATTRS), "brand_key": ("dim_brand", BRAND_ATTRS),
                   "trade_group_key": ("dim_trade_group", TRADE_GROUP_ATTRS), "region_key": ("dim_region", REGION_ATTRS)}
        rows = self.silver
        for key in keys:
            dimension, attributes = members[key]
            rows = lookup_key(rows, getattr(self, dimension), attributes, key)
        return rows.select(*keys, "volume")

    def tables(self) -> dict[str, DataFrame]:
        """Tables in publishing order: dimensions first, the fact last."""
        return {"dim_time": self.dim_time, "dim_brand": self.dim_brand,
                "dim_trade_group": self.dim_trade_group, "dim_region": self.dim_region,
                "fact_sales": self.fact}


def dim_time(silver: DataFrame) -> DataFrame:
    """Distinct observed (date, year, month) triples with ``date_key``."""
    return dense_dimension(silver, TIME_ATTRS, "date_key")


def dim_time_calendar(dim: DataFrame) -> DataFrame:
    """``dim_time`` with day, quarter, month name and weekday filled from the date."""
    parts = calendar_parts("date")
    return dim.select("date_key", "date", "year", "month",
                      *[expr.alias(name) for name, expr in parts.items()])


def dim_brand(silver: DataFrame) -> DataFrame:
    return dense_dimension(silver, BRAND_ATTRS, "brand_key").withColumn(
        "brand_category", F.lit(None).cast("string"))


def dim_trade_group(silver: DataFrame) -> DataFrame:
    return dense_dimension(silver, TRADE_GROUP_ATTRS, "trade_group_key").withColumn(
        "trade_type", F.lit(None).cast("string"))


def dim_region(silver: DataFrame) -> DataFrame:
    return dense_dimension(silver, REGION_ATTRS, "region_key").withColumn(
        "region_type", F.lit(None).cast("string"))


def fact_sales(silver: DataFrame, time: DataFrame, brand: DataFrame, trade_group: DataFrame,
               region: DataFrame) -> DataFrame:
    """One row per silver row: ``sales_id``, the four surrogate keys and the volume."""
    f = with_row_id(silver.select(*TIME_ATTRS, *BRAND_ATTRS, *TRADE_GROUP_ATTRS, *REGION_ATTRS, "volume"),
                    "sales_id")
    f = lookup_key(f, time, TIME_ATTRS, "date_key")
    f = lookup_key(f, brand, BRAND_ATTRS, "brand_key")
    f = lookup_key(f, trade_group, TRADE_GROUP_ATTRS, "trade_group_key")
    f = lookup_key(f, region, REGION_ATTRS, "region_key")
    return f.select("sales_id", "date_key", "brand_key", "trade_group_key", "region_key", "volume")


def build_lake_star(silver: DataFrame, persist: bool = True) -> LakeStar:
    """The lake tables over silver rows.

    Silver is read five times (four member sets and the fact).  When it is computed from
    landed lines rather than read from the silver layer, ``persist`` keeps it in executor
    memory and disk for those reads; lost blocks are recomputed from lineage.
    """
    if persist:
        silver = silver.persist(StorageLevel.MEMORY_AND_DISK)
    return LakeStar(silver)


def denormalize(star: LakeStar) -> DataFrame:
    """The fact widened with all four dimensions; a key without a member gives nulls."""
    f = star.fact
    f = f.join(star.dim_time.select("date_key", "date", "year", "month"), "date_key", "left")
    f = f.join(star.dim_brand.select("brand_key", "brand_nm"), "brand_key", "left")
    f = f.join(star.dim_trade_group.select("trade_group_key", "trade_group_desc"), "trade_group_key", "left")
    f = f.join(star.dim_region.select("region_key", "btlr_org_lvl_c_desc"), "region_key", "left")
    return f.select("sales_id", "date", "year", "month", "brand_nm", "trade_group_desc",
                    "btlr_org_lvl_c_desc", "volume")


def stable_member_keys(silver: DataFrame) -> DataFrame:
    """Reload-proof keys for brand, trade-group and region members (text-derived)."""
    members = (silver.select(F.lit("brand").alias("dimension"), F.col("brand_nm").alias("member"))
               .unionByName(silver.select(F.lit("trade_group").alias("dimension"),
                                          F.col("trade_group_desc").alias("member")))
               .unionByName(silver.select(F.lit("region").alias("dimension"),
                                          F.col("btlr_org_lvl_c_desc").alias("member"))))
    return with_stable_keys(members, "dimension", "member", "member_key")


def register_views(star: LakeStar, prefix: str = "") -> list[str]:
    """Register the five lake tables as temporary views so SQL can query them by name."""
    names = []
    for name, df in star.tables().items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names


# Goods returned per region and quarter: an example of SQL over the registered views.
RETURNS_BY_QUARTER_SQL = """
SELECT btlr_org_lvl_c_desc AS region, year, quarter(date) AS quarter,
       count(*) AS lines, count_if(volume < 0) AS return_lines
FROM fact_sales JOIN dim_time USING (date_key) JOIN dim_region USING (region_key)
WHERE date IS NOT NULL
GROUP BY ALL
HAVING count_if(volume < 0) > 0
ORDER BY ALL
"""
