"""The sales model: landed columns, the three cleaning policies, and channel enrichment.

Landed sales lines carry 14 text columns plus ``source_file``.  Three cleaning policies
exist, one per consumer:

* configured (``clean_by_config``): standardize names, apply configured renames, drop rows
  null in a critical column, drop exact repeats, then convert configured columns; a value
  that does not convert becomes null and the row stays.  This feeds the lake star.
* strict (``strict_clean``): as above with a fixed list of critical columns, and rows whose
  volume or date does not parse are dropped.  This feeds the detail star.
* lenient (``lenient_clean``): nothing is dropped, a bad volume counts as 0.  This answers
  the business questions straight from raw lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.config import TableConfig
from strata.functions.exact import exact_sum
from strata.functions.parsing import parse_date, plain_decimal
from strata.operators import cleaning
from strata.operators.columns import conform, rename_columns, standardize_column_names
from strata.operators.lookup import enrich, key_conflicts
from strata.operators.spelling import conform_spellings, name_of, store_spellings
from strata.session import materialize

# The 14 data columns of a landed sales file, in file order, then the object key.
RAW_COLUMNS = ["DATE", "YEAR", "MONTH", "PERIOD", "CE_BRAND_FLVR", "BRAND_NM", "PKG_CAT",
               "PKG_CAT_DESC", "TSR_PCKG_NM", "BTLR_ORG_LVL_C_DESC", "CHNL_GROUP",
               "TRADE_CHNL_DESC", "SALES_VOLUME", "PROMO_CD"]
FILE_KEY = "source_file"
# The trade-channel lookup file's columns.
LOOKUP_COLUMNS = ["TRADE_CHNL_DESC", "TRADE_GROUP_DESC", "TRADE_TYPE_DESC"]

SALES_TABLE = "sales_data"
CHANNEL_TABLE = "channel_lookup"

# Cleaned column names, in landed order, with the volume rename applied.
CLEAN_COLUMNS = ["date", "year", "month", "period", "ce_brand_flvr", "brand_nm", "pkg_cat",
                 "pkg_cat_desc", "tsr_pckg_nm", "btlr_org_lvl_c_desc", "chnl_group",
                 "trade_chnl_desc", "volume", "promo_cd"]
VOLUME_RENAME = (("sales_volume", "volume"),)
# Conversions of the detail path (the lake path takes them from configuration).
DETAIL_TYPES = (("date", "date"), ("year", "integer"), ("month", "integer"), ("period", "integer"),
                ("ce_brand_flvr", "integer"), ("volume", "double"))
# Columns the strict path requires, by landed name.
STRICT_CRITICAL = ["DATE", "BRAND_NM", "BTLR_ORG_LVL_C_DESC", "CHNL_GROUP", "SALES_VOLUME"]
ENRICH_COLUMNS = ["trade_group_desc", "trade_type_desc"]
# Labels that bottlers spell in several ways.
CONFORMED_COLUMNS = ["brand_nm", "btlr_org_lvl_c_desc", "trade_chnl_desc"]

# The declared silver table: column order and types.
SILVER_DECLARED = [("date", "date"), ("brand_nm", "string"), ("trade_group_desc", "string"),
                   ("btlr_org_lvl_c_desc", "string"), ("volume", "double"), ("year", "int"),
                   ("month", "int"), ("day", "int")]


def standardized(landing: DataFrame, renames: Sequence[tuple[str, str]] = VOLUME_RENAME) -> DataFrame:
    """Landed columns under standardized names with renames applied."""
    return rename_columns(standardize_column_names(landing), renames)


def data_columns(df: DataFrame, key: str = FILE_KEY) -> list[str]:
    return [c for c in df.columns if c != key]


def configured_input(landing: DataFrame, cfg: TableConfig, keep_file_key: bool = False) -> DataFrame:
    """Standardized, renamed landed rows; the object key is dropped unless kept."""
    df = standardized(landing, cfg.renames)
    return df if keep_file_key else df.drop(FILE_KEY)


def clean_by_config(landing: DataFrame, cfg: TableConfig, per_file: bool = False, distinct: bool = False) -> DataFrame:
    """Configured cleaning: critical nulls and repeats go, then values are converted.

    With ``per_file`` the object key is kept and repeats are removed within a file only.  ``distinct`` lines
    have no repeats left to look for.
    """
    df = cleaning.drop_null_critical(configured_input(landing, cfg, keep_file_key=per_file), cfg.critical_columns)
    if cfg.remove_duplicates and not distinct:
        df = cleaning.drop_duplicate_rows(df, rows=landing.count())
    return cleaning.cast_by_mapping(df, cfg.schema_mapping)


def cleaning_funnel(landing: DataFrame, cfg: TableConfig) -> DataFrame:
    """Rows removed by each configured cleaning step and the rows remaining after it."""
    df = configured_input(landing, cfg)
    return cleaning.cleaning_funnel(df, cfg.critical_columns, dedup=cfg.remove_duplicates)


def rejected_rows(landing: DataFrame, cfg: TableConfig) -> DataFrame:
    """Every landed row configured cleaning removes, as raw text, with its first reason."""
    df = configured_input(landing, cfg)
    return cleaning.rejected_rows(df, cfg.critical_columns, dedup=cfg.remove_duplicates)


def strict_clean(landing: DataFrame, distinct: bool = False) -> DataFrame:
    """Strict cleaning: repeats, nulls in the strict critical columns, and unparseable
    volume or date rows are dropped; typed output under cleaned names.  ``distinct`` lines have
    no repeats left to look for."""
    df = cleaning.drop_null_critical(landing.select(*RAW_COLUMNS), STRICT_CRITICAL)
    df = df.filter(plain_decimal("SALES_VOLUME").isNotNull() & parse_date("DATE").isNotNull())
    if not distinct:
        df = cleaning.drop_duplicate_rows(df, rows=landing.count())
    return cleaning.cast_by_mapping(standardized(df), DETAIL_TYPES)


def clean_both_ways(landing: DataFrame, cfg: TableConfig) -> tuple[DataFrame, DataFrame]:
    """``clean_by_config`` and ``strict_clean`` of the same lines.

    Most of their work is looking for repeats.  If both compare the same columns, that is done once, and the
    distinct lines are stored in the shared folder.
    """
    shared = cfg.remove_duplicates and set(data_columns(landing)) == set(RAW_COLUMNS)
    if shared:
        landing = materialize(cleaning.drop_duplicate_rows(landing.select(*RAW_COLUMNS), rows=landing.count()), "distinct-lines")
    return clean_by_config(landing, cfg, distinct=shared), strict_clean(landing, distinct=shared)


def channel_lookup_clean(channels: DataFrame, cfg: TableConfig | None = None) -> DataFrame:
    """The lookup under standardized names; exact repeats removed (unless configured
    otherwise), then rows null in a critical column dropped.  Values are untouched."""
    df = standardize_column_names(channels)
    if cfg is None or cfg.remove_duplicates:
        df = df.dropDuplicates()
    critical = cfg.critical_columns if cfg is not None else tuple(df.columns)
    return cleaning.drop_null_critical(df, critical)


def enrich_with_channel(clean: DataFrame, channels: DataFrame) -> DataFrame:
    """Attach trade group and type by exact channel equality; unmatched rows keep nulls.

    A channel with two different lookup rows fails the job instead of repeating rows.
    """
    ref = channels.select(
        F.col("TRADE_CHNL_DESC").alias("_channel"),
        F.col("TRADE_GROUP_DESC").alias("trade_group_desc"),
        F.col("TRADE_TYPE_DESC").alias("trade_type_desc"))
    return enrich(clean, ref, "trade_chnl_desc", "_channel", ENRICH_COLUMNS)


def conformed_sales(clean: DataFrame, channels: DataFrame) -> DataFrame:
    """Cleaned sales with one spelling for each brand, region and trade channel, and with the trade group
    and type of the lookup line that spells the channel in any way.

    Every row stays.  The lookup fails the job if lines for one channel, however spelled, differ.
    """
    spellings = store_spellings(clean, CONFORMED_COLUMNS)
    ref = channels.select(name_of("TRADE_CHNL_DESC").alias("name"), F.col("TRADE_GROUP_DESC").alias("trade_group_desc"),
                          F.col("TRADE_TYPE_DESC").alias("trade_type_desc"))
    # The lookup joins the few channels first, by their names; sales rows then find it by the usual spelling.
    channel = spellings.where("column = 'trade_chnl_desc'").select("name", F.col("usual").alias("_channel")).distinct()
    groups = enrich(channel, ref, "name", "name", ENRICH_COLUMNS).drop("name")
    rows = clean
    for column in CONFORMED_COLUMNS:
        rows = conform_spellings(rows, spellings, column)
    return rows.join(groups, F.col("trade_chnl_desc") == F.col("_channel"), "left").select(*clean.columns, *ENRICH_COLUMNS)


def lenient_clean(landing: DataFrame, channels: DataFrame) -> DataFrame:
    """Every landed row kept: volume zero-filled, date parsed or null, channel attributes
    attached, labels as landed."""
    df = landing.select(
        parse_date("DATE").alias("date"),
        F.col("BRAND_NM").alias("brand_nm"),
        F.col("BTLR_ORG_LVL_C_DESC").alias("btlr_org_lvl_c_desc"),
        F.col("TRADE_CHNL_DESC").alias("trade_chnl_desc"),
        F.coalesce(plain_decimal("SALES_VOLUME"), F.lit(0.0)).alias("volume"),
        F.col(FILE_KEY).alias(FILE_KEY))
    out = enrich_with_channel(df, channels)
    return out.select("date", "brand_nm", "btlr_org_lvl_c_desc", "trade_chnl_desc",
                      "trade_group_desc", "trade_type_desc", "volume", FILE_KEY)


def unmatched_channels(clean: DataFrame, channels: DataFrame) -> DataFrame:
    """Channels of cleaned sales with no exactly equal lookup channel (null included),
    with their row counts and exact volume totals."""
    known = channels.select(F.col("TRADE_CHNL_DESC").alias("_channel")).filter(
        F.col("_channel").isNotNull()).distinct()
    missing = clean.join(known, clean["trade_chnl_desc"] == known["_channel"], "left_anti")
    return missing.groupBy("trade_chnl_desc").agg(
        F.count(F.lit(1)).alias("rows"), exact_sum("volume").alias("total_volume"))


def lookup_key_conflicts(channels: DataFrame) -> DataFrame:
    """Channels with several distinct lookup rows, their count and distinct groups."""
    out = key_conflicts(channels.select(*LOOKUP_COLUMNS), "TRADE_CHNL_DESC", "TRADE_GROUP_DESC")
    return out.select(F.col("TRADE_CHNL_DESC").alias("trade_chnl_desc"), "n_rows", "groups")


def conform_silver(enriched: DataFrame) -> DataFrame:
    """Silver rows shaped to the declared silver table (typed nulls for unfilled columns)."""
    return conform(enriched, SILVER_DECLARED)


def negative_volume_audit(rows: DataFrame, measure: str = "volume") -> DataFrame:
    """Row count, rows with a negative measure, their exact total and their share."""
    neg = F.col(measure) < 0
    agg = rows.agg(F.count(F.lit(1)).alias("rows"),
                   F.count_if(neg).alias("negative_rows"),
                   exact_sum(F.when(neg, F.col(measure))).alias("negative_volume"))
    return agg.select(
        F.col("rows").cast("long"), F.col("negative_rows").cast("long"), "negative_volume",
        F.when(F.col("rows") > 0, F.col("negative_rows") / F.col("rows")).alias("share"))


def product_key_fanout(rows: DataFrame) -> DataFrame:
    """Flavour-code and brand pairs covering several products (null a value, text exact).

    Two aggregations: distinct products per pair (combined map-side), then per pair.
    """
    pair = ["ce_brand_flvr", "brand_nm"]
    per_product = rows.groupBy(*pair, "pkg_cat", "pkg_cat_desc", "tsr_pckg_nm").agg(
        F.count(F.lit(1)).alias("_rows"))
    per_pair = per_product.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("products"), F.sum("_rows").alias("sales_rows"))
    return (per_pair.filter(F.col("products") >= 2)
            .select(*pair, F.col("products").cast("long"), F.col("sales_rows").cast("long"),
                    (F.col("sales_rows") * (F.col("products") - 1)).cast("long").alias("extra_rows")))


def spelling_variants(rows: DataFrame, column: str) -> DataFrame:
    """Spellings of one name that differ only by case, surrounding spaces or Unicode normal
    form (for example a decomposed accent), one row per spelling.

    Spellings are counted first (combined on the map side, so a dominant name costs one row
    per task), then grouped under the case-insensitive Unicode collation, which treats
    canonically equivalent forms as equal.  ``name`` is the group's smallest spelling by code
    point; only groups with two or more spellings are returned.
    """
    per_spelling = (rows.filter(F.col(column).isNotNull())
                    .groupBy(F.col(column).alias("spelling")).agg(F.count(F.lit(1)).alias("rows")))
    group = F.collate(F.trim(F.col("spelling")), "UNICODE_CI")
    # One window partition holds the distinct spellings of one name.
    w = Window.partitionBy(group)
    out = per_spelling.select(
        F.min("spelling").over(w).alias("name"), "spelling", F.col("rows").cast("long"),
        F.sum("rows").over(w).cast("long").alias("name_rows"),
        F.count(F.lit(1)).over(w).cast("long").alias("spellings"))
    return out.filter(F.col("spellings") >= 2)
