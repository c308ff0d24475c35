"""Business reports over the stars and silver rows.

Every total is an exact sum (``functions.exact``).  Reports join the fact to the few small
dimensions they need, aggregate (partial aggregation happens before the shuffle, so a hot
region or brand costs one row per map task), then rank the small aggregated table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.functions.calendar import month_period
from strata.functions.exact import exact_sum, exact_total
from strata.operators.aggregates import sum_by
from strata.operators.ranking import bottom_n, top_n
from strata.plans.detail import DetailStar
from strata.plans.lake import LakeStar, denormalize, dim_time_calendar

TOTAL = "total_sales_volume"


def _key_totals(star: LakeStar, keys: list[str]) -> DataFrame:
    """Exact partial totals of the fact per combination of surrogate keys.

    Aggregating on the integer keys before joining labels keeps the large join input down
    to one row per key combination; keys and members are one-to-one, so grouping by keys
    is grouping by members.
    """
    return star.keyed(*keys).groupBy(*keys).agg(exact_total("volume").alias("_total"), F.count(F.lit(1)).alias("_rows"))


def _with_labels(totals: DataFrame, star: LakeStar, labels: dict[str, str]) -> DataFrame:
    dims = {"region": (star.dim_region, "region_key", "btlr_org_lvl_c_desc"),
            "trade_group": (star.dim_trade_group, "trade_group_key", "trade_group_desc"),
            "brand": (star.dim_brand, "brand_key", "brand_nm")}
    out = totals
    for name in labels:
        dim, key, attr = dims[name]
        out = out.join(dim.select(key, F.col(attr).alias(name)), key)
    return out


def _ranked_totals(star: LakeStar, region_label: str, item: str) -> DataFrame:
    item_key = {"trade_group": "trade_group_key", "brand": "brand_key"}[item]
    totals = _key_totals(star, ["region_key", item_key])
    return _with_labels(totals, star, {"region": region_label, item: item}).select(
        "region", item, F.col("_total").cast("double").alias(TOTAL))


def top_groups(rows: DataFrame, region: str, group: str, n: int = 3) -> DataFrame:
    """The ``n`` groups with the largest totals per region, ranked 1..n."""
    totals = sum_by(rows, [region, group], "volume", TOTAL)
    ranked = top_n(totals, [region], TOTAL, n, [group], name="rank_in_region")
    return ranked.select(F.col(region).alias("region"), F.col(group).alias("trade_group"), TOTAL,
                         F.col("rank_in_region").cast("int")).orderBy("region", "rank_in_region")


def lowest_item(rows: DataFrame, region: str, item: str, out_item: str = "brand") -> DataFrame:
    """Per region, the item with the smallest total (null totals last, ties by item)."""
    totals = sum_by(rows, [region, item], "volume", TOTAL, drop_null_keys=False).filter(F.col(region).isNotNull())
    low = bottom_n(totals, [region], TOTAL, 1, [item], name="_rank")
    return low.select(F.col(region).alias("region"), F.col(item).alias(out_item), TOTAL).orderBy("region")


def top_trade_groups_by_region(star: LakeStar, n: int = 3) -> DataFrame:
    """The ``n`` trade groups with the largest volume per region, from the lake star."""
    totals = _ranked_totals(star, "region", "trade_group").filter(
        F.col("region").isNotNull() & F.col("trade_group").isNotNull())
    ranked = top_n(totals, ["region"], TOTAL, n, ["trade_group"], name="rank_in_region")
    return ranked.select("region", "trade_group", TOTAL, F.col("rank_in_region").cast("int")) \
        .orderBy("region", "rank_in_region")


def brand_sales_by_month(star: LakeStar) -> DataFrame:
    """Volume per brand, year and month number (months without sales are not filled).

    Totals are taken per (brand key, date key) first, then per (brand, year, month) over
    that small table; several dates share a month.
    """
    totals = _key_totals(star, ["brand_key", "date_key"])
    labelled = (totals.join(star.dim_brand.select("brand_key", F.col("brand_nm").alias("brand")), "brand_key")
                .join(star.dim_time.select("date_key", "year", "month"), "date_key")
                .filter(F.col("year").isNotNull() & F.col("month").isNotNull()))
    out = labelled.groupBy("brand", "year", "month").agg(F.sum("_total").alias("_total"))
    return out.select("brand", "year", "month", F.col("_total").cast("double").alias(TOTAL)).orderBy("brand", "year", "month")


def brand_sales_by_month_name(star: LakeStar) -> DataFrame:
    """Volume per brand, year and month, labelled by English month name, calendar order."""
    cal = dim_time_calendar(star.dim_time).select("date_key", "year", "month", "month_name")
    totals = _key_totals(star, ["brand_key", "date_key"])
    rows = (totals.join(star.dim_brand.select("brand_key", F.col("brand_nm").alias("brand")), "brand_key")
            .join(cal, "date_key"))
    rows = rows.filter(F.col("brand").isNotNull() & F.col("year").isNotNull()
                       & F.col("month").isNotNull() & F.col("month_name").isNotNull())
    out = rows.groupBy("brand", "year", "month", "month_name").agg(F.sum("_total").alias("_total"))
    return out.select("brand", "year", "month", "month_name", F.col("_total").cast("double").alias(TOTAL)) \
        .orderBy("brand", "year", "month")


def brand_sales_by_period(silver: DataFrame) -> DataFrame:
    """Volume per brand and ``yyyy-MM`` month of the sale date, straight from silver rows."""
    rows = silver.filter(F.col("date").isNotNull()).select(
        F.col("brand_nm").alias("brand"), month_period("date").alias("month"), "volume")
    totals = rows.groupBy("brand", "month").agg(_sum("volume").alias(TOTAL))
    return totals.orderBy("brand", "month")


def lowest_brand_by_region(star: LakeStar) -> DataFrame:
    """Per region, the brand with the smallest total among brands sold there."""
    totals = _ranked_totals(star, "region", "brand").filter(F.col("region").isNotNull())
    low = bottom_n(totals, ["region"], TOTAL, 1, ["brand"], name="_rank")
    return low.select("region", "brand", TOTAL).orderBy("region")


def brand_month_growth(period_totals: DataFrame) -> DataFrame:
    """Month-over-month change of each brand's total (previous calendar month only)."""
    t = period_totals.withColumn("_month_start", F.to_date(F.concat(F.col("month"), F.lit("-01"))))
    prev = period_totals.select(F.col("brand").alias("_b"),
                                F.to_date(F.concat(F.col("month"), F.lit("-01"))).alias("_prev_start"),
                                F.col(TOTAL).alias("prev_total"))
    joined = t.join(prev, (F.col("brand").eqNullSafe(F.col("_b")))
                    & (F.col("_prev_start") == F.add_months(F.col("_month_start"), -1)), "left")
    change = F.col(TOTAL) - F.col("prev_total")
    growth = F.when(F.col("prev_total") != 0, change / F.abs(F.col("prev_total")) * F.lit(100.0))
    return joined.select("brand", "month", TOTAL, "prev_total", change.alias("change"),
                         growth.alias("growth_pct")).orderBy("brand", "month")


def brand_share_by_region(star: LakeStar) -> DataFrame:
    """Each brand's total and its share of the region's total (totals may be negative)."""
    totals = _key_totals(star, ["region_key", "brand_key"])
    per_brand = (_with_labels(totals, star, {"region": "region", "brand": "brand"})
                 .filter(F.col("region").isNotNull())
                 .select("region", "brand", F.col("_total").alias("_t")))
    # The per-region total is summed from the (small) per-brand table.
    region_total = F.sum("_t").over(Window.partitionBy("region"))
    out = per_brand.select("region", "brand", F.col("_t").cast("double").alias(TOTAL),
                           region_total.cast("double").alias("region_total"))
    share = F.when(F.col("region_total") != 0, F.col(TOTAL) / F.col("region_total"))
    return out.withColumn("share", share).orderBy("region", "brand")


def monthly_volume_extent(brand_month: DataFrame) -> DataFrame:
    """Smallest and largest brand-month total and the highest month number."""
    return brand_month.agg(F.min(TOTAL).alias("min_total"), F.max(TOTAL).alias("max_total"),
                           F.max("month").cast("int").alias("max_month"))


def _sum(c: str):
    return exact_sum(c)


# Detail-star reports -------------------------------------------------------------------

def brand_sales_by_month_detail(wide: DataFrame) -> DataFrame:
    rows = wide.filter(F.col("year").isNotNull() & F.col("month").isNotNull())
    totals = rows.groupBy(F.col("brand_nm").alias("brand"), "year", "month").agg(_sum("volume").alias(TOTAL))
    return totals.orderBy("brand", "year", "month")


def lowest_brand_by_region_detail(wide: DataFrame) -> DataFrame:
    rows = wide.select(F.col("btlr_org_lvl_c_desc").alias("region"), F.col("brand_nm").alias("brand"), "volume")
    return lowest_item(rows, "region", "brand")


def top_trade_groups_detail_star(star: DetailStar, n: int = 3) -> DataFrame:
    rows = (star.fact.filter(F.col("channel_id").isNotNull())
            .join(star.dim_location.select("location_id", F.col("btlr_org_lvl_c_desc").alias("region")), "location_id")
            .join(star.dim_channel.select("channel_id", F.col("trade_group_desc").alias("trade_group")), "channel_id"))
    return top_groups(rows, "region", "trade_group", n)


# Answers straight from lenient rows ------------------------------------------------------

def business_answers(rows: DataFrame) -> DataFrame:
    """The three business answers from lenient rows, tagged by question."""
    top = top_groups(rows.filter(F.col("btlr_org_lvl_c_desc").isNotNull() & F.col("trade_group_desc").isNotNull()),
                     "btlr_org_lvl_c_desc", "trade_group_desc", 3)
    top = top.select(F.lit("top_trade_groups").alias("question"), F.col("region").alias("group_label"),
                     F.col("trade_group").alias("item_label"), F.col("rank_in_region").alias("rank"), TOTAL)
    monthly = (rows.filter(F.col("brand_nm").isNotNull() & F.col("date").isNotNull())
               .groupBy(F.col("brand_nm").alias("group_label"), month_period("date").alias("item_label"))
               .agg(_sum("volume").alias(TOTAL))
               .select(F.lit("brand_month").alias("question"), "group_label", "item_label",
                       F.lit(None).cast("int").alias("rank"), TOTAL))
    low = lowest_item(rows.filter(F.col("brand_nm").isNotNull()), "btlr_org_lvl_c_desc", "brand_nm")
    low = low.select(F.lit("lowest_brand").alias("question"), F.col("region").alias("group_label"),
                     F.col("brand").alias("item_label"), F.lit(1).cast("int").alias("rank"), TOTAL)
    return top.unionByName(monthly).unionByName(low)


def monthly_sales_mart(silver: DataFrame) -> DataFrame:
    """Rows and exact volume per month of sale, region, trade group and brand; null is a value of
    its own in each, so no sale is lost."""
    return silver.groupBy(month_period("date").alias("month"), F.col("btlr_org_lvl_c_desc").alias("region"),
                          F.col("trade_group_desc").alias("trade_group"), F.col("brand_nm").alias("brand")) \
        .agg(F.count(F.lit(1)).alias("sales_rows"), exact_sum("volume").alias(TOTAL))


def region_channel_matrix(silver: DataFrame, channels: DataFrame) -> DataFrame:
    """Volume of every region in every trade group of the lookup, 0 where nothing was sold.

    The report has one row for each pair of the two short label lists, hence their product."""
    sold = silver.where("btlr_org_lvl_c_desc is not null").groupBy(
        F.col("btlr_org_lvl_c_desc").alias("region"), F.col("trade_group_desc").alias("trade_group")) \
        .agg(exact_sum("volume").alias(TOTAL))
    groups = channels.select(F.col("TRADE_GROUP_DESC").alias("trade_group")).where("trade_group is not null").distinct()
    pairs = sold.select("region").distinct().crossJoin(groups)
    return pairs.join(sold, ["region", "trade_group"], "left").withColumn(TOTAL, F.coalesce(TOTAL, F.lit(0.0)))
