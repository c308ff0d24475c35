"""The detail star: date, product, location and channel dimensions and a fact of ids.

Built from strictly cleaned sales.  Products are matched on all five product columns and
dates on all four date columns, so the fact never has more rows than the cleaned sales.
The channel dimension comes from the cleaned lookup, so channels without sales appear.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.keys import dense_dimension
from strata.operators.lookup import enrich, lookup_key

DATE_ATTRS = ["date", "year", "month", "period"]
PRODUCT_ATTRS = ["ce_brand_flvr", "brand_nm", "pkg_cat", "pkg_cat_desc", "tsr_pckg_nm"]
LOCATION_ATTRS = ["btlr_org_lvl_c_desc"]
CHANNEL_ATTRS = ["trade_chnl_desc", "trade_group_desc", "trade_type_desc"]
#: What the star reads of strictly cleaned sales.
STRICT_COLUMNS = [*DATE_ATTRS, *PRODUCT_ATTRS, *LOCATION_ATTRS, "trade_chnl_desc", "volume"]


@dataclass
class DetailStar:
    fact: DataFrame
    dim_date: DataFrame
    dim_product: DataFrame
    dim_location: DataFrame
    dim_channel: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_date": self.dim_date, "dim_product": self.dim_product,
                "dim_location": self.dim_location, "dim_channel": self.dim_channel,
                "fact_sales_detail": self.fact}


def dim_date(strict: DataFrame) -> DataFrame:
    return dense_dimension(strict, DATE_ATTRS, "date_id")


def dim_product(strict: DataFrame) -> DataFrame:
    return dense_dimension(strict, PRODUCT_ATTRS, "product_id")


def dim_location(strict: DataFrame) -> DataFrame:
    return dense_dimension(strict, LOCATION_ATTRS, "location_id")


def dim_channel(lookup_clean: DataFrame) -> DataFrame:
    """Members of the cleaned lookup (repeats removed, rows with a null dropped)."""
    return dense_dimension(lookup_clean, CHANNEL_ATTRS, "channel_id")


def fact_sales_detail(strict: DataFrame, date: DataFrame, product: DataFrame,
                      location: DataFrame, channel: DataFrame) -> DataFrame:
    """One row per cleaned row: the four ids and the volume.  ``channel_id`` is the member
    whose channel equals the row's exactly (null if none); a channel with two members
    fails the job."""
    f = strict.select(*STRICT_COLUMNS)
    f = lookup_key(f, date, DATE_ATTRS, "date_id")
    f = lookup_key(f, product, PRODUCT_ATTRS, "product_id")
    f = lookup_key(f, location, LOCATION_ATTRS, "location_id")
    ref = channel.select(F.col("trade_chnl_desc").alias("_channel"), "channel_id")
    f = enrich(f, ref, "trade_chnl_desc", "_channel", ["channel_id"])
    return f.select("date_id", "product_id", "location_id", "channel_id", "volume")


def build_detail_star(strict: DataFrame, lookup_clean: DataFrame, persist: bool = True) -> DetailStar:
    """All five detail tables; strict rows are persisted for their four reads."""
    if persist:
        strict = strict.persist(StorageLevel.MEMORY_AND_DISK)
    d, p, l_, c = dim_date(strict), dim_product(strict), dim_location(strict), dim_channel(lookup_clean)
    return DetailStar(fact_sales_detail(strict, d, p, l_, c), d, p, l_, c)


def denormalize(star: DetailStar) -> DataFrame:
    """The detail fact widened with its dimensions; an id without a member gives nulls."""
    f = star.fact
    f = f.join(star.dim_date, "date_id", "left")
    f = f.join(star.dim_product, "product_id", "left")
    f = f.join(star.dim_location, "location_id", "left")
    f = f.join(star.dim_channel, "channel_id", "left")
    return f.select(*DATE_ATTRS, *PRODUCT_ATTRS, *LOCATION_ATTRS, *CHANNEL_ATTRS, "volume")
