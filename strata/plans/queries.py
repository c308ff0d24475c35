"""Read-only jobs over a folder of input tables.

Each function takes a session and the folder holding ``landing_sales``, ``channel_lookup``,
``table_configs``, ``dq_rules``, ``run_log`` and ``file_arrivals`` as Parquet tables, and
returns a lazy DataFrame.  Jobs that write layers live in ``strata.plans.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import resolve_configs
from strata.functions.names import standard_names
from strata.operators import profiling, quality
from strata.plans import detail, lake, reports, sales, stars
from strata.plans.sources import SalesSources
from strata.functions.exact import exact_sum
from strata.functions.parsing import parse_date
from strata.session import materialize, run_folder
from strata.sources.layers import read_layer, write_layer

SILVER_RULESET = "silver_consistency"
BRONZE_RULESET = "bronze_structure"
GOLD_FACT_RULESET = "gold_fact_accuracy"
GOLD_WIDE_RULESET = "gold_wide_rules"


# Cleaning --------------------------------------------------------------------------------

def clean_by_config(spark: SparkSession, folder: str) -> DataFrame:
    """Landed sales cleaned by the 'sales_data' configuration."""
    src = SalesSources(spark, folder)
    return sales.clean_by_config(src.landing, src.config(sales.SALES_TABLE))


def strict_clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Landed sales cleaned by the strict detail-path policy."""
    return sales.strict_clean(SalesSources(spark, folder).landing)


def lenient_clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed row with a zero-filled volume and channel attributes."""
    src = SalesSources(spark, folder)
    return sales.lenient_clean(src.landing, src.channels)


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows the configured cleaning removes, with the first reason."""
    src = SalesSources(spark, folder)
    return sales.rejected_rows(src.landing, src.config(sales.SALES_TABLE))


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows removed at each configured cleaning step."""
    src = SalesSources(spark, folder)
    return sales.cleaning_funnel(src.landing, src.config(sales.SALES_TABLE))


def negative_volume_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count and exact total of strictly cleaned rows with a negative volume."""
    return sales.negative_volume_audit(strict_clean_sales(spark, folder))


def silver_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows: configured cleaning plus channel group and type."""
    src = SalesSources(spark, folder)
    cleaned = sales.clean_by_config(src.landing, src.config(sales.SALES_TABLE))
    return sales.enrich_with_channel(cleaned, src.channels)


def enrich_with_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Configured-clean sales with trade group and type attached."""
    return silver_rows(spark, folder)


def conform_silver_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows shaped to the declared silver table."""
    return sales.conform_silver(silver_rows(spark, folder))


def unmatched_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Sales channels with no entry in the channel lookup."""
    src = SalesSources(spark, folder)
    cleaned = sales.clean_by_config(src.landing, src.config(sales.SALES_TABLE))
    return sales.unmatched_channels(cleaned, src.channels)


def lookup_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup channels with several different rows."""
    return sales.lookup_key_conflicts(SalesSources(spark, folder).channels)


def silver_partition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, exact volume and date range per (year, month) of silver rows."""
    s = silver_rows(spark, folder)
    return s.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"), exact_sum("volume").alias("total_volume"),
        F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def silver_month_slice(spark: SparkSession, folder: str, year: int = 2024, month: int = 3) -> DataFrame:
    """Silver rows of one landed (year, month), read from silver written partitioned by year
    and month, so only that partition's files are listed and read."""
    rows = silver_rows(spark, folder)
    path = run_folder(spark, "silver-layer")
    write_layer(rows, path, ["year", "month"], mode="errorifexists")
    return month_slice(read_layer(spark, path), year, month).select(*rows.columns)


def month_slice(silver_layer: DataFrame, year: int, month: int) -> DataFrame:
    """One (year, month) of a silver layer partitioned by year and month (partition pruning)."""
    return silver_layer.filter((F.col("year") == year) & (F.col("month") == month))


def channel_lookup_clean(spark: SparkSession, folder: str) -> DataFrame:
    """The lookup cleaned by its own configuration."""
    src = SalesSources(spark, folder)
    return sales.channel_lookup_clean(src.channels, src.config(sales.CHANNEL_TABLE))


# Lake star --------------------------------------------------------------------------------

def staged_silver(spark: SparkSession, folder: str) -> DataFrame:
    """The silver columns the lake star uses, written once as a table in the shared folder;
    the star reads them five times.  Repeats are still removed over all landed columns."""
    return materialize(silver_rows(spark, folder).select(*lake.SILVER_COLUMNS), "silver")


def _silver_and_star(spark: SparkSession, folder: str) -> tuple[DataFrame, lake.LakeStar]:
    """Silver rows staged once with all columns, and the lake star built from them."""
    silver = materialize(silver_rows(spark, folder), "silver")
    return silver, lake.build_lake_star(silver.select(*lake.SILVER_COLUMNS), persist=False)


def lake_star(spark: SparkSession, folder: str) -> lake.LakeStar:
    """The five lake tables built from silver rows staged once in the shared folder."""
    return lake.build_lake_star(staged_silver(spark, folder), persist=False)


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """Observed (date, year, month) members of silver with a dense key."""
    return lake.dim_time(silver_rows(spark, folder))


def dim_time_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The time dimension with day, quarter, month name and weekday filled from the date."""
    return lake.dim_time_calendar(dim_time(spark, folder))


def dim_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct brand names of silver (null a member) with a dense key."""
    return lake.dim_brand(silver_rows(spark, folder))


def dim_trade_group(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trade groups of silver (null a member) with a dense key."""
    return lake.dim_trade_group(silver_rows(spark, folder))


def dim_region(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sales regions of silver (null a member) with a dense key."""
    return lake.dim_region(silver_rows(spark, folder))


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The lake fact: one row per silver row with a row id, four keys and the volume."""
    return lake_star(spark, folder).fact


def denormalize_star(spark: SparkSession, folder: str) -> DataFrame:
    """The lake fact widened with all four dimensions, every fact row kept."""
    return lake.denormalize(lake_star(spark, folder))


def stable_member_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Reload-proof keys for brand, trade-group and region members."""
    return lake.stable_member_keys(silver_rows(spark, folder))


def top_trade_groups_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Top three trade groups per region by volume, from the lake star."""
    return reports.top_trade_groups_by_region(lake_star(spark, folder))


def brand_sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Volume per brand, year and month number from the lake star."""
    return reports.brand_sales_by_month(lake_star(spark, folder))


def brand_sales_by_month_name(spark: SparkSession, folder: str) -> DataFrame:
    """Volume per brand, year and month labelled by English month name."""
    return reports.brand_sales_by_month_name(lake_star(spark, folder))


def brand_sales_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Volume per brand and yyyy-MM month of the sale date, from silver rows."""
    return reports.brand_sales_by_period(silver_rows(spark, folder))


def lowest_brand_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """The brand with the smallest volume in each region, from the lake star."""
    return reports.lowest_brand_by_region(lake_star(spark, folder))


def brand_month_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month change of each brand's volume."""
    return reports.brand_month_growth(brand_sales_by_period(spark, folder))


def brand_share_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Each brand's volume and its share of the region's volume."""
    return reports.brand_share_by_region(lake_star(spark, folder))


def monthly_volume_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest and largest brand-month total and the highest month number."""
    return reports.monthly_volume_extent(brand_sales_by_month(spark, folder))


# Detail star -------------------------------------------------------------------------------

def detail_star(spark: SparkSession, folder: str) -> detail.DetailStar:
    """The five detail tables built from strictly cleaned rows staged once in the shared folder."""
    src = SalesSources(spark, folder)
    strict = materialize(sales.strict_clean(src.landing), "strict")
    return detail.build_detail_star(strict, sales.channel_lookup_clean(src.channels), persist=False)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (date, year, month, period) members of strictly cleaned sales with a dense id."""
    return detail.dim_date(strict_clean_sales(spark, folder))


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct products (flavour code, brand, three package columns) with a dense id."""
    return detail.dim_product(strict_clean_sales(spark, folder))


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sales regions of strictly cleaned sales with a dense id."""
    return detail.dim_location(strict_clean_sales(spark, folder))


def dim_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Channels of the cleaned lookup with a dense id, sold or not."""
    return detail.dim_channel(sales.channel_lookup_clean(SalesSources(spark, folder).channels))


def fact_sales_detail(spark: SparkSession, folder: str) -> DataFrame:
    """The detail fact: one row per strictly cleaned row with four ids and the volume."""
    return detail_star(spark, folder).fact


def denormalize_detail_star(spark: SparkSession, folder: str) -> DataFrame:
    """The detail fact widened with its dimensions, every fact row kept."""
    return detail.denormalize(detail_star(spark, folder))


def brand_sales_by_month_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Volume per brand, year and month number on the detail star."""
    return reports.brand_sales_by_month_detail(denormalize_detail_star(spark, folder))


def lowest_brand_by_region_detail(spark: SparkSession, folder: str) -> DataFrame:
    """The brand with the smallest volume in each region, on the detail star."""
    return reports.lowest_brand_by_region_detail(denormalize_detail_star(spark, folder))


def top_trade_groups_detail_star(spark: SparkSession, folder: str) -> DataFrame:
    """Top three trade groups per region on the detail star."""
    return reports.top_trade_groups_detail_star(detail_star(spark, folder))


def product_key_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Flavour-code and brand pairs that cover several products."""
    return sales.product_key_fanout(strict_clean_sales(spark, folder))


def raw_to_answers(spark: SparkSession, folder: str) -> DataFrame:
    """The three answers straight from raw lines; fails if a non-null date does not parse."""
    src = SalesSources(spark, folder)
    bad = src.landing.filter(F.col("DATE").isNotNull() & parse_date("DATE").isNull())
    if not bad.isEmpty():
        sample = bad.select("DATE").first()["DATE"]
        raise ValueError(f"unparseable sale date in landed sales, for example {sample!r}")
    return reports.business_answers(sales.lenient_clean(src.landing, src.channels))


# Quality -----------------------------------------------------------------------------------

def _ruleset(src: SalesSources, name: str) -> list[quality.Rule]:
    return quality.rules_from_table(src.rules, name)


def dq_bronze_ruleset(spark: SparkSession, folder: str) -> DataFrame:
    """The bronze structure ruleset on the landed lines, one row per rule."""
    src = SalesSources(spark, folder)
    return quality.evaluate(src.landing, _ruleset(src, BRONZE_RULESET), BRONZE_RULESET)


def dq_silver_ruleset(spark: SparkSession, folder: str) -> DataFrame:
    """The silver consistency ruleset on silver rows, one row per rule."""
    src = SalesSources(spark, folder)
    return quality.evaluate(silver_rows(spark, folder), _ruleset(src, SILVER_RULESET), SILVER_RULESET)


def dq_gold_fact_ruleset(spark: SparkSession, folder: str) -> DataFrame:
    """The gold accuracy ruleset on the lake fact, one row per rule."""
    src = SalesSources(spark, folder)
    return quality.evaluate(fact_sales(spark, folder), _ruleset(src, GOLD_FACT_RULESET), GOLD_FACT_RULESET)


def dq_gold_wide_ruleset(spark: SparkSession, folder: str) -> DataFrame:
    """The gold ruleset on the denormalized lake star, one row per rule."""
    src = SalesSources(spark, folder)
    return quality.evaluate(denormalize_star(spark, folder), _ruleset(src, GOLD_WIDE_RULESET), GOLD_WIDE_RULESET)


def dq_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Success or failure per layer from the bronze, silver and gold-fact rulesets."""
    silver, star = _silver_and_star(spark, folder)
    src = SalesSources(spark, folder)
    results = (quality.evaluate(src.landing, _ruleset(src, BRONZE_RULESET)).withColumn("layer", F.lit("bronze"))
               .unionByName(quality.evaluate(silver, _ruleset(src, SILVER_RULESET))
                            .withColumn("layer", F.lit("silver")))
               .unionByName(quality.evaluate(star.fact, _ruleset(src, GOLD_FACT_RULESET))
                            .withColumn("layer", F.lit("gold"))))
    return quality.gate(results)


def evaluate_configured_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every configured rule against its ruleset's table, one pass per table."""
    src = SalesSources(spark, folder)
    silver, star = _silver_and_star(spark, folder)
    targets = {BRONZE_RULESET: src.landing, SILVER_RULESET: silver,
               GOLD_FACT_RULESET: star.fact, GOLD_WIDE_RULESET: lake.denormalize(star)}
    all_rules = quality.rules_from_table(src.rules)
    out = None
    by_set: dict[str, list[quality.Rule]] = {}
    for r in all_rules:
        by_set.setdefault(r.ruleset, []).append(r)
    for name, rules in by_set.items():
        table = targets.get(name)
        if table is None:
            part = spark.createDataFrame([(r.rule_id, name) for r in rules], "rule_id string, ruleset_name string") \
                .select("rule_id", "ruleset_name", F.lit(None).cast("long").alias("observed"), F.lit(False).alias("passed"))
        else:
            ids = F.create_map(*[x for r in rules for x in (F.lit(r.rule_no), F.lit(r.rule_id))])
            part = quality.evaluate(table, rules, name).select(
                ids[F.col("rule_no")].alias("rule_id"), F.col("ruleset").alias("ruleset_name"), "observed", "passed")
        out = part if out is None else out.unionByName(part)
    return out


# Profiling and metadata --------------------------------------------------------------------

def profile_landing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Exact profile of every landed column: nulls, distinct, blank and padded values, lengths."""
    return profiling.profile_columns(SalesSources(spark, folder).landing)


def approx_landing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Cheap profile of every landed column: exact null counts, approximate distinct counts."""
    return profiling.approx_profile(SalesSources(spark, folder).landing)


def infer_landing_schema(spark: SparkSession, folder: str) -> DataFrame:
    """A type per landed column inferred from its text values."""
    return profiling.infer_text_types(SalesSources(spark, folder).landing)


def standardize_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """Raw header -> standardized name for each landed table, failing on collisions."""
    src = SalesSources(spark, folder)
    rows = []
    for table, df in (("landing_sales", src.landing), ("channel_lookup", src.channels)):
        names = standard_names(df.columns)
        rows += [(table, i + 1, raw, std) for i, (raw, std) in enumerate(zip(df.columns, names))]
    return spark.createDataFrame(rows, "table_name string, position int, raw_name string, standard_name string")


def resolve_table_config(spark: SparkSession, folder: str) -> DataFrame:
    """Effective cleaning settings of every configuration record."""
    return resolve_configs(SalesSources(spark, folder).configs)


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per layer of one run: landing, silver, lake fact and detail fact."""
    src = SalesSources(spark, folder)
    details, star = stars.both_stars(src.landing, src.channels, src.config(sales.SALES_TABLE))
    parts = [("landing", src.landing), ("silver", star.silver), ("gold_fact", star.fact), ("detail_fact", details.fact)]
    out = None
    for name, df in parts:
        one = df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(name).alias("layer"), "row_count")
        out = one if out is None else out.unionByName(one)
    return out


# Control data -------------------------------------------------------------------------------


def sql_over_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines and returns per region and quarter, as user SQL over the lake star's views."""
    lake.register_views(lake_star(spark, folder))
    return spark.sql(lake.RETURNS_BY_QUARTER_SQL)


def brand_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Landed brand names that differ only by case, spaces or Unicode form, per spelling."""
    return sales.spelling_variants(SalesSources(spark, folder).landing, "BRAND_NM")


def region_channel_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Volume of every region in every trade group of the lookup, zeros included."""
    columns = ["btlr_org_lvl_c_desc", "trade_group_desc", "volume"]
    silver = materialize(silver_rows(spark, folder).select(*columns), "silver")
    return reports.region_channel_matrix(silver, SalesSources(spark, folder).channels)
