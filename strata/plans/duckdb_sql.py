"""The results of the sales queries stated as DuckDB SQL, written independently of the
Spark code, over the input tables registered as views under their own names
(landing_sales, channel_lookup, table_configs, dq_rules, run_log, file_arrivals).

Tests run both and compare.  Only queries whose result SQL states exactly have an entry:
row ids and hash keys are open values, and jobs that stream or write files are checked by
round trips instead.  Totals are exact decimal sums; the 'sales_data' configuration
(repeats removed; date, brand, region and volume critical; sales_volume renamed volume;
the six conversions) is spelled out here as it is stored.
"""

from __future__ import annotations

RAW = ("DATE, YEAR, MONTH, PERIOD, CE_BRAND_FLVR, BRAND_NM, PKG_CAT, PKG_CAT_DESC, TSR_PCKG_NM, "
       "BTLR_ORG_LVL_C_DESC, CHNL_GROUP, TRADE_CHNL_DESC, SALES_VOLUME, PROMO_CD")


def _is_plain(x: str) -> str:
    return f"regexp_matches(trim({x}), '^-?[0-9]+(\\.[0-9]+)?$')"


def _plain(x: str) -> str:
    return f"(CASE WHEN {_is_plain(x)} THEN try_cast(trim({x}) AS DOUBLE) END)"


def _int_part(x: str) -> str:
    return f"(CASE WHEN {_is_plain(x)} THEN try_cast(regexp_extract(trim({x}), '^(-?[0-9]+)', 1) AS INTEGER) END)"


def _date(x: str) -> str:
    return (f"(CASE WHEN regexp_matches(trim({x}), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_cast(trim({x}) AS DATE) "
            f"WHEN regexp_matches(trim({x}), '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') "
            f"THEN CAST(try_strptime(trim({x}), '%m/%d/%Y') AS DATE) END)")


def _sum(x: str) -> str:
    return f"CAST(sum(CAST({x} AS DECIMAL(38, 4))) AS DOUBLE)"


TYPED = (f"{_date('DATE')} AS date, {_int_part('YEAR')} AS year, {_int_part('MONTH')} AS month, "
         f"{_int_part('PERIOD')} AS period, {_int_part('CE_BRAND_FLVR')} AS ce_brand_flvr, BRAND_NM AS brand_nm, "
         "PKG_CAT AS pkg_cat, PKG_CAT_DESC AS pkg_cat_desc, TSR_PCKG_NM AS tsr_pckg_nm, "
         "BTLR_ORG_LVL_C_DESC AS btlr_org_lvl_c_desc, CHNL_GROUP AS chnl_group, TRADE_CHNL_DESC AS trade_chnl_desc, "
         f"{_plain('SALES_VOLUME')} AS volume, PROMO_CD AS promo_cd")

CLEAN_CTE = (f"clean AS (SELECT {TYPED} FROM (SELECT DISTINCT {RAW} FROM landing_sales) d "
             "WHERE DATE IS NOT NULL AND BRAND_NM IS NOT NULL AND BTLR_ORG_LVL_C_DESC IS NOT NULL "
             "AND SALES_VOLUME IS NOT NULL)")
LOOKUP_CTE = ("lk AS (SELECT DISTINCT TRADE_CHNL_DESC, TRADE_GROUP_DESC, TRADE_TYPE_DESC FROM channel_lookup "
              "WHERE TRADE_CHNL_DESC IS NOT NULL)")
SILVER_CTES = (f"{CLEAN_CTE}, {LOOKUP_CTE}, silver AS (SELECT clean.*, lk.TRADE_GROUP_DESC AS trade_group_desc, "
               "lk.TRADE_TYPE_DESC AS trade_type_desc FROM clean LEFT JOIN lk ON clean.trade_chnl_desc = lk.TRADE_CHNL_DESC)")
STRICT_CTE = (f"strict AS (SELECT {TYPED} FROM (SELECT DISTINCT {RAW} FROM landing_sales) d "
              "WHERE DATE IS NOT NULL AND BRAND_NM IS NOT NULL AND BTLR_ORG_LVL_C_DESC IS NOT NULL "
              f"AND CHNL_GROUP IS NOT NULL AND SALES_VOLUME IS NOT NULL AND {_is_plain('SALES_VOLUME')} "
              f"AND {_date('DATE')} IS NOT NULL)")
CHANNEL_CTE = ("chan AS (SELECT DISTINCT TRADE_CHNL_DESC AS trade_chnl_desc, TRADE_GROUP_DESC AS trade_group_desc, "
               "TRADE_TYPE_DESC AS trade_type_desc FROM channel_lookup WHERE TRADE_CHNL_DESC IS NOT NULL "
               "AND TRADE_GROUP_DESC IS NOT NULL AND TRADE_TYPE_DESC IS NOT NULL)")


def _dense(name: str, key: str, cols: list[str], source: str) -> str:
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in cols)
    return (f"{name} AS (SELECT CAST(row_number() OVER (ORDER BY {order}) - 1 AS BIGINT) AS {key}, {', '.join(cols)} "
            f"FROM (SELECT DISTINCT {', '.join(cols)} FROM {source}) m)")


DETAIL_CTES = (f"{STRICT_CTE}, {CHANNEL_CTE}, "
               + _dense("dim_date", "date_id", ["date", "year", "month", "period"], "strict") + ", "
               + _dense("dim_product", "product_id", ["ce_brand_flvr", "brand_nm", "pkg_cat", "pkg_cat_desc", "tsr_pckg_nm"], "strict") + ", "
               + _dense("dim_location", "location_id", ["btlr_org_lvl_c_desc"], "strict") + ", "
               + _dense("dim_channel", "channel_id", ["trade_chnl_desc", "trade_group_desc", "trade_type_desc"], "chan") + ", "
               "fact AS (SELECT d.date_id, p.product_id, l.location_id, c.channel_id, s.volume FROM strict s "
               "LEFT JOIN dim_date d ON s.date IS NOT DISTINCT FROM d.date AND s.year IS NOT DISTINCT FROM d.year "
               "AND s.month IS NOT DISTINCT FROM d.month AND s.period IS NOT DISTINCT FROM d.period "
               "LEFT JOIN dim_product p ON s.ce_brand_flvr IS NOT DISTINCT FROM p.ce_brand_flvr "
               "AND s.brand_nm IS NOT DISTINCT FROM p.brand_nm AND s.pkg_cat IS NOT DISTINCT FROM p.pkg_cat "
               "AND s.pkg_cat_desc IS NOT DISTINCT FROM p.pkg_cat_desc AND s.tsr_pckg_nm IS NOT DISTINCT FROM p.tsr_pckg_nm "
               "LEFT JOIN dim_location l ON s.btlr_org_lvl_c_desc IS NOT DISTINCT FROM l.btlr_org_lvl_c_desc "
               "LEFT JOIN dim_channel c ON s.trade_chnl_desc = c.trade_chnl_desc), "
               "wide AS (SELECT d.date, d.year, d.month, d.period, p.ce_brand_flvr, p.brand_nm, p.pkg_cat, p.pkg_cat_desc, "
               "p.tsr_pckg_nm, l.btlr_org_lvl_c_desc, c.trade_chnl_desc, c.trade_group_desc, c.trade_type_desc, f.volume "
               "FROM fact f LEFT JOIN dim_date d USING (date_id) LEFT JOIN dim_product p USING (product_id) "
               "LEFT JOIN dim_location l USING (location_id) LEFT JOIN dim_channel c USING (channel_id))")

CLEAN_BY_CONFIG = f"WITH {CLEAN_CTE} SELECT * FROM clean"
STRICT_CLEAN_SALES = f"WITH {STRICT_CTE} SELECT * FROM strict"
ENRICH_WITH_CHANNEL = f"WITH {SILVER_CTES} SELECT * FROM silver"
LENIENT_CLEAN_SALES = (f"WITH {LOOKUP_CTE} SELECT {_date('DATE')} AS date, BRAND_NM AS brand_nm, "
                       "BTLR_ORG_LVL_C_DESC AS btlr_org_lvl_c_desc, landing_sales.TRADE_CHNL_DESC AS trade_chnl_desc, "
                       "lk.TRADE_GROUP_DESC AS trade_group_desc, lk.TRADE_TYPE_DESC AS trade_type_desc, "
                       f"coalesce({_plain('SALES_VOLUME')}, 0.0) AS volume, source_file "
                       "FROM landing_sales LEFT JOIN lk ON landing_sales.TRADE_CHNL_DESC = lk.TRADE_CHNL_DESC")
CONFORM_SILVER_SCHEMA = (f"WITH {SILVER_CTES} SELECT date, brand_nm, trade_group_desc, btlr_org_lvl_c_desc, volume, "
                         "year, month, CAST(NULL AS INTEGER) AS day FROM silver")
SILVER_MONTH_SLICE = f"WITH {SILVER_CTES} SELECT * FROM silver WHERE year = 2024 AND month = 3"

_NULL_REASON = ("CASE WHEN DATE IS NULL THEN 'null:date' WHEN BRAND_NM IS NULL THEN 'null:brand_nm' "
                "WHEN BTLR_ORG_LVL_C_DESC IS NULL THEN 'null:btlr_org_lvl_c_desc' "
                "WHEN SALES_VOLUME IS NULL THEN 'null:volume' END")
REJECTED_ROWS = (f"WITH g AS (SELECT {RAW}, count(*) AS n FROM landing_sales GROUP BY ALL), "
                 f"d AS (SELECT {RAW}, 'duplicate' AS reason FROM (SELECT *, unnest(range(n - 1)) AS i FROM g WHERE n > 1) x), "
                 f"r AS (SELECT {RAW}, {_NULL_REASON} AS reason FROM g), "
                 "u AS (SELECT * FROM d UNION ALL SELECT * FROM r WHERE reason IS NOT NULL) "
                 "SELECT DATE AS date, YEAR AS year, MONTH AS month, PERIOD AS period, CE_BRAND_FLVR AS ce_brand_flvr, "
                 "BRAND_NM AS brand_nm, PKG_CAT AS pkg_cat, PKG_CAT_DESC AS pkg_cat_desc, TSR_PCKG_NM AS tsr_pckg_nm, "
                 "BTLR_ORG_LVL_C_DESC AS btlr_org_lvl_c_desc, CHNL_GROUP AS chnl_group, TRADE_CHNL_DESC AS trade_chnl_desc, "
                 "SALES_VOLUME AS volume, PROMO_CD AS promo_cd, reason FROM u")
CLEANING_FUNNEL = (f"WITH g AS (SELECT {RAW}, count(*) AS n FROM landing_sales GROUP BY ALL), "
                   f"r AS (SELECT n, {_NULL_REASON} AS reason FROM g), "
                   "s AS (SELECT 0 AS step_no, 'input' AS step, 0 AS removed UNION ALL "
                   "SELECT 1, 'duplicate', (SELECT sum(n - 1) FROM g) UNION ALL "
                   "SELECT 2, 'null:date', (SELECT count(*) FROM r WHERE reason = 'null:date') UNION ALL "
                   "SELECT 3, 'null:brand_nm', (SELECT count(*) FROM r WHERE reason = 'null:brand_nm') UNION ALL "
                   "SELECT 4, 'null:btlr_org_lvl_c_desc', (SELECT count(*) FROM r WHERE reason = 'null:btlr_org_lvl_c_desc') UNION ALL "
                   "SELECT 5, 'null:volume', (SELECT count(*) FROM r WHERE reason = 'null:volume')) "
                   "SELECT CAST(step_no AS INTEGER) AS step_no, step, CAST(removed AS BIGINT) AS removed, "
                   "CAST((SELECT count(*) FROM landing_sales) - sum(removed) OVER (ORDER BY step_no) AS BIGINT) AS remaining "
                   "FROM s ORDER BY step_no")
NEGATIVE_VOLUME_AUDIT = (f"WITH {STRICT_CTE} SELECT CAST(count(*) AS BIGINT) AS rows, "
                         "CAST(count(*) FILTER (WHERE volume < 0) AS BIGINT) AS negative_rows, "
                         "CAST(sum(CAST(volume AS DECIMAL(38, 4))) FILTER (WHERE volume < 0) AS DOUBLE) AS negative_volume, "
                         "CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE volume < 0) / count(*) END AS share FROM strict")
UNMATCHED_CHANNELS = (f"WITH {CLEAN_CTE} SELECT trade_chnl_desc, CAST(count(*) AS BIGINT) AS rows, "
                      f"{_sum('volume')} AS total_volume FROM clean WHERE NOT EXISTS (SELECT 1 FROM channel_lookup c "
                      "WHERE c.TRADE_CHNL_DESC = clean.trade_chnl_desc) GROUP BY trade_chnl_desc")
LOOKUP_KEY_CONFLICTS = ("WITH d AS (SELECT DISTINCT * FROM channel_lookup) SELECT TRADE_CHNL_DESC AS trade_chnl_desc, "
                        "CAST(count(*) AS BIGINT) AS n_rows, list_sort(list_distinct(list(TRADE_GROUP_DESC) "
                        "FILTER (WHERE TRADE_GROUP_DESC IS NOT NULL))) AS groups FROM d GROUP BY TRADE_CHNL_DESC HAVING count(*) > 1")
SILVER_PARTITION_SUMMARY = (f"WITH {SILVER_CTES} SELECT year, month, CAST(count(*) AS BIGINT) AS rows, "
                            f"{_sum('volume')} AS total_volume, min(date) AS min_date, max(date) AS max_date "
                            "FROM silver GROUP BY year, month")
CHANNEL_LOOKUP_TO_SILVER = ("SELECT DISTINCT TRADE_CHNL_DESC AS trade_chnl_desc, TRADE_GROUP_DESC AS trade_group_desc, "
                            "TRADE_TYPE_DESC AS trade_type_desc FROM channel_lookup WHERE TRADE_CHNL_DESC IS NOT NULL "
                            "AND TRADE_GROUP_DESC IS NOT NULL AND TRADE_TYPE_DESC IS NOT NULL")
LAND_TO_BRONZE = f"SELECT {RAW}, source_file FROM landing_sales"

DIM_TIME = f"WITH {SILVER_CTES}, " + _dense("d", "date_key", ["date", "year", "month"], "silver") + " SELECT * FROM d"
DIM_TIME_CALENDAR = (f"WITH {SILVER_CTES}, " + _dense("d", "date_key", ["date", "year", "month"], "silver")
                     + " SELECT date_key, date, year, month, CAST(dayofmonth(date) AS INTEGER) AS day, "
                     "CAST(quarter(date) AS INTEGER) AS quarter, strftime(date, '%B') AS month_name, "
                     "CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week, strftime(date, '%A') AS day_name FROM d")
DIM_BRAND = (f"WITH {SILVER_CTES}, " + _dense("d", "brand_key", ["brand_nm"], "silver")
             + " SELECT *, CAST(NULL AS VARCHAR) AS brand_category FROM d")
DIM_TRADE_GROUP = (f"WITH {SILVER_CTES}, " + _dense("d", "trade_group_key", ["trade_group_desc"], "silver")
                   + " SELECT *, CAST(NULL AS VARCHAR) AS trade_type FROM d")
DIM_REGION = (f"WITH {SILVER_CTES}, " + _dense("d", "region_key", ["btlr_org_lvl_c_desc"], "silver")
              + " SELECT *, CAST(NULL AS VARCHAR) AS region_type FROM d")

# The lake star's surrogate keys are a one-to-one renaming of silver's attributes, so the
# lake reports are stated over silver attributes directly.
_TOP3 = ("SELECT region, trade_group, total_sales_volume, CAST(rn AS INTEGER) AS rank_in_region FROM ("
         "SELECT *, row_number() OVER (PARTITION BY region ORDER BY total_sales_volume DESC NULLS LAST, trade_group ASC) AS rn "
         "FROM t) x WHERE rn <= 3 ORDER BY region, rn")
TOP_TRADE_GROUPS_BY_REGION = (f"WITH {SILVER_CTES}, t AS (SELECT btlr_org_lvl_c_desc AS region, trade_group_desc AS trade_group, "
                              f"{_sum('volume')} AS total_sales_volume FROM silver WHERE btlr_org_lvl_c_desc IS NOT NULL "
                              f"AND trade_group_desc IS NOT NULL GROUP BY 1, 2) {_TOP3}")
RETURNS_BY_QUARTER = (f"WITH {SILVER_CTES} SELECT btlr_org_lvl_c_desc AS region, year, quarter(date) AS quarter, count(*) AS lines, "
                      "count_if(volume < 0) AS return_lines FROM silver WHERE date IS NOT NULL "
                      "GROUP BY 1, 2, 3 HAVING count_if(volume < 0) > 0 ORDER BY 1, 2, 3")
BRAND_SALES_BY_MONTH = (f"WITH {SILVER_CTES} SELECT brand_nm AS brand, year, month, {_sum('volume')} AS total_sales_volume "
                        "FROM silver WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2, 3 ORDER BY 1, 2, 3")
BRAND_SALES_BY_MONTH_NAME = (f"WITH {SILVER_CTES} SELECT brand_nm AS brand, year, month, strftime(date, '%B') AS month_name, "
                             f"{_sum('volume')} AS total_sales_volume FROM silver WHERE brand_nm IS NOT NULL AND year IS NOT NULL "
                             "AND month IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2, 3, 4 ORDER BY 1, 2, 3")
BRAND_SALES_BY_PERIOD = (f"WITH {SILVER_CTES} SELECT brand_nm AS brand, strftime(date, '%Y-%m') AS month, "
                         f"{_sum('volume')} AS total_sales_volume FROM silver WHERE date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2")
_LOWEST = ("SELECT region, brand, total_sales_volume FROM (SELECT *, row_number() OVER (PARTITION BY region "
           "ORDER BY total_sales_volume ASC NULLS LAST, brand ASC) AS rn FROM t) x WHERE rn = 1 ORDER BY region")
LOWEST_BRAND_BY_REGION = (f"WITH {SILVER_CTES}, t AS (SELECT btlr_org_lvl_c_desc AS region, brand_nm AS brand, "
                          f"{_sum('volume')} AS total_sales_volume FROM silver WHERE btlr_org_lvl_c_desc IS NOT NULL "
                          f"GROUP BY 1, 2) {_LOWEST}")
BRAND_MONTH_GROWTH = (f"WITH {SILVER_CTES}, p AS (SELECT brand_nm AS brand, strftime(date, '%Y-%m') AS month, "
                      f"{_sum('volume')} AS total_sales_volume FROM silver WHERE date IS NOT NULL GROUP BY 1, 2) "
                      "SELECT a.brand, a.month, a.total_sales_volume, b.total_sales_volume AS prev_total, "
                      "a.total_sales_volume - b.total_sales_volume AS change, "
                      "CASE WHEN b.total_sales_volume <> 0 THEN (a.total_sales_volume - b.total_sales_volume) "
                      "/ abs(b.total_sales_volume) * 100 END AS growth_pct FROM p a LEFT JOIN p b ON a.brand = b.brand "
                      "AND b.month = strftime(strptime(a.month || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH, '%Y-%m') ORDER BY 1, 2")
BRAND_SHARE_BY_REGION = (f"WITH {SILVER_CTES}, t AS (SELECT btlr_org_lvl_c_desc AS region, brand_nm AS brand, "
                         "sum(CAST(volume AS DECIMAL(38, 4))) AS tot FROM silver WHERE btlr_org_lvl_c_desc IS NOT NULL "
                         "GROUP BY 1, 2), r AS (SELECT region, sum(tot) AS rt FROM t GROUP BY 1) "
                         "SELECT t.region, t.brand, CAST(t.tot AS DOUBLE) AS total_sales_volume, CAST(r.rt AS DOUBLE) AS region_total, "
                         "CASE WHEN r.rt <> 0 THEN CAST(t.tot AS DOUBLE) / CAST(r.rt AS DOUBLE) END AS share "
                         "FROM t JOIN r USING (region) ORDER BY 1, 2")
MONTHLY_VOLUME_EXTENT = (f"WITH {SILVER_CTES}, b AS (SELECT brand_nm, year, month, {_sum('volume')} AS total_sales_volume "
                         "FROM silver WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2, 3) "
                         "SELECT min(total_sales_volume) AS min_total, max(total_sales_volume) AS max_total, "
                         "CAST(max(month) AS INTEGER) AS max_month FROM b")

DIM_DATE = f"WITH {DETAIL_CTES} SELECT * FROM dim_date"
DIM_PRODUCT = f"WITH {DETAIL_CTES} SELECT * FROM dim_product"
DIM_LOCATION = f"WITH {DETAIL_CTES} SELECT * FROM dim_location"
DIM_CHANNEL = f"WITH {DETAIL_CTES} SELECT * FROM dim_channel"
FACT_SALES_DETAIL = f"WITH {DETAIL_CTES} SELECT * FROM fact"
DENORMALIZE_DETAIL_STAR = f"WITH {DETAIL_CTES} SELECT * FROM wide"
BRAND_SALES_BY_MONTH_DETAIL = (f"WITH {DETAIL_CTES} SELECT brand_nm AS brand, year, month, {_sum('volume')} AS total_sales_volume "
                               "FROM wide WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2, 3 ORDER BY 1, 2, 3")
LOWEST_BRAND_BY_REGION_DETAIL = (f"WITH {DETAIL_CTES}, t AS (SELECT btlr_org_lvl_c_desc AS region, brand_nm AS brand, "
                                 f"{_sum('volume')} AS total_sales_volume FROM wide WHERE btlr_org_lvl_c_desc IS NOT NULL "
                                 f"GROUP BY 1, 2) {_LOWEST}")
TOP_TRADE_GROUPS_DETAIL_STAR = (f"WITH {DETAIL_CTES}, t AS (SELECT l.btlr_org_lvl_c_desc AS region, c.trade_group_desc AS trade_group, "
                                f"{_sum('f.volume')} AS total_sales_volume FROM fact f JOIN dim_location l USING (location_id) "
                                "JOIN dim_channel c USING (channel_id) WHERE f.channel_id IS NOT NULL GROUP BY 1, 2) " + _TOP3)
PRODUCT_KEY_FANOUT = (f"WITH {STRICT_CTE}, p AS (SELECT ce_brand_flvr, brand_nm, pkg_cat, pkg_cat_desc, tsr_pckg_nm, count(*) AS n "
                      "FROM strict GROUP BY ALL) SELECT ce_brand_flvr, brand_nm, CAST(count(*) AS BIGINT) AS products, "
                      "CAST(sum(n) AS BIGINT) AS sales_rows, CAST(sum(n) * (count(*) - 1) AS BIGINT) AS extra_rows "
                      "FROM p GROUP BY ce_brand_flvr, brand_nm HAVING count(*) >= 2")
LAYER_ROW_COUNTS = (f"WITH {SILVER_CTES}, {DETAIL_CTES.replace('WITH ', '')} "
                    "SELECT 'landing' AS layer, CAST(count(*) AS BIGINT) AS row_count FROM landing_sales UNION ALL "
                    "SELECT 'silver', count(*) FROM silver UNION ALL SELECT 'gold_fact', count(*) FROM silver UNION ALL "
                    "SELECT 'detail_fact', count(*) FROM fact")

_TS = "CAST(last_processed AS TIMESTAMP)"
RUN_STATUS = (f"SELECT table_name, layer, run_id, processing_status, {_TS} AS last_processed, record_count, error_message "
              f"FROM (SELECT *, row_number() OVER (PARTITION BY table_name, layer ORDER BY {_TS} DESC, run_id DESC) AS rn "
              "FROM run_log) x WHERE rn = 1")
RUN_HISTORY_SUMMARY = ("SELECT table_name, layer, CAST(count(*) AS BIGINT) AS runs, "
                       "CAST(count(*) FILTER (WHERE processing_status = 'completed') AS BIGINT) AS completed, "
                       "CAST(count(*) FILTER (WHERE processing_status = 'failed') AS BIGINT) AS failed, "
                       "CAST(sum(record_count) FILTER (WHERE processing_status = 'completed') AS BIGINT) AS records_completed, "
                       f"max({_TS}) FILTER (WHERE processing_status = 'failed') AS last_failure FROM run_log GROUP BY 1, 2")
FILE_ARRIVAL_MANIFEST = ("WITH l AS (SELECT source_file, count(*) AS n FROM landing_sales GROUP BY 1) "
                         "SELECT bucket_name, key, min(event_time) AS first_event_time, CAST(count(*) AS BIGINT) AS notifications, "
                         "CAST(coalesce(any_value(l.n), 0) AS BIGINT) AS sales_lines FROM file_arrivals a "
                         "LEFT JOIN l ON a.key = l.source_file GROUP BY bucket_name, key")
ARRIVAL_EVENTS_DEDUP = ("SELECT event_id, bucket_name, key, event_time FROM (SELECT *, row_number() OVER "
                        "(PARTITION BY bucket_name, key ORDER BY event_time, event_id) AS rn FROM file_arrivals) x WHERE rn = 1")
RESOLVE_TABLE_CONFIG = ("SELECT table_name, source_path, coalesce(delimiter, CASE WHEN contains(table_name, 'sales') "
                        "THEN chr(9) ELSE ',' END) AS delimiter, coalesce(quality_rules.remove_duplicates, true) AS remove_duplicates, "
                        "coalesce(quality_rules.critical_columns, []::VARCHAR[]) AS critical_columns, "
                        "coalesce(partition_keys, []::VARCHAR[]) AS partition_keys, "
                        "coalesce(list_transform(column_renames, lambda r: r.column_name || '->' || r.target_name), []::VARCHAR[]) AS renames, "
                        "coalesce(list_transform(schema_mapping, lambda m: m.column_name || ':' || m.target_type), []::VARCHAR[]) AS cast_types "
                        "FROM table_configs")
INCREMENTAL_SILVER = (f"WITH {LOOKUP_CTE}, c AS (SELECT {TYPED}, source_file FROM (SELECT DISTINCT {RAW}, source_file FROM landing_sales) d "
                      "WHERE DATE IS NOT NULL AND BRAND_NM IS NOT NULL AND BTLR_ORG_LVL_C_DESC IS NOT NULL AND SALES_VOLUME IS NOT NULL) "
                      "SELECT c.date, c.year, c.month, c.period, c.ce_brand_flvr, c.brand_nm, c.pkg_cat, c.pkg_cat_desc, c.tsr_pckg_nm, "
                      "c.btlr_org_lvl_c_desc, c.chnl_group, c.trade_chnl_desc, c.volume, c.promo_cd, lk.TRADE_GROUP_DESC AS trade_group_desc, "
                      "lk.TRADE_TYPE_DESC AS trade_type_desc, c.source_file FROM c LEFT JOIN lk ON c.trade_chnl_desc = lk.TRADE_CHNL_DESC")

_BRONZE_METRICS = ("SELECT count(*) FILTER (WHERE DATE IS NULL) AS date_nulls, count(*) FILTER (WHERE BRAND_NM IS NULL) AS brand_nulls "
                   "FROM landing_sales")
DQ_BRONZE_RULESET = (f"WITH m AS ({_BRONZE_METRICS}) SELECT ruleset_name AS ruleset, rule_no, rule_text AS rule, column_name AS \"column\", "
                     "CAST(CASE WHEN rule_type = 'ColumnCount' THEN 15 WHEN upper(column_name) = 'DATE' THEN m.date_nulls "
                     "WHEN upper(column_name) = 'BRAND_NM' THEN m.brand_nulls END AS BIGINT) AS observed, "
                     "CASE WHEN rule_type = 'ColumnCount' THEN 15 > threshold WHEN upper(column_name) = 'DATE' THEN m.date_nulls = 0 "
                     "WHEN upper(column_name) = 'BRAND_NM' THEN m.brand_nulls = 0 ELSE false END AS passed "
                     "FROM dq_rules, m WHERE ruleset_name = 'bronze_structure'")
DQ_SILVER_RULESET = (f"WITH {SILVER_CTES}, m AS (SELECT count(*) FILTER (WHERE date IS NULL) AS date_nulls, "
                     "count(*) FILTER (WHERE brand_nm IS NULL) AS brand_nulls, count(*) FILTER (WHERE trade_group_desc IS NULL) AS group_nulls "
                     "FROM silver) SELECT ruleset_name AS ruleset, rule_no, rule_text AS rule, column_name AS \"column\", "
                     "CAST(CASE WHEN rule_type = 'ColumnDataType' THEN 0 WHEN upper(column_name) = 'DATE' THEN m.date_nulls "
                     "WHEN upper(column_name) = 'BRAND_NM' THEN m.brand_nulls WHEN upper(column_name) = 'TRADE_GROUP_DESC' THEN m.group_nulls END AS BIGINT) AS observed, "
                     "CASE WHEN rule_type = 'ColumnDataType' THEN true WHEN upper(column_name) = 'DATE' THEN m.date_nulls = 0 "
                     "WHEN upper(column_name) = 'BRAND_NM' THEN m.brand_nulls = 0 WHEN upper(column_name) = 'TRADE_GROUP_DESC' THEN m.group_nulls = 0 "
                     "ELSE false END AS passed FROM dq_rules, m WHERE ruleset_name = 'silver_consistency'")
DQ_GOLD_FACT_RULESET = (f"WITH {SILVER_CTES}, m AS (SELECT count(*) FILTER (WHERE volume IS NULL) AS volume_nulls FROM silver) "
                        "SELECT ruleset_name AS ruleset, rule_no, rule_text AS rule, column_name AS \"column\", "
                        "CAST(CASE WHEN upper(column_name) = 'VOLUME' AND rule_type = 'IsComplete' THEN m.volume_nulls ELSE 0 END AS BIGINT) AS observed, "
                        "CASE WHEN upper(column_name) = 'VOLUME' AND rule_type = 'IsComplete' THEN m.volume_nulls = 0 ELSE true END AS passed "
                        "FROM dq_rules, m WHERE ruleset_name = 'gold_fact_accuracy'")

LATE_LINES_BY_FILE = (f"WITH l AS (SELECT source_file, {_date('DATE')} AS sale_date FROM landing_sales), "
                      "a AS (SELECT key, CAST(min(event_time) AS DATE) AS arrived FROM file_arrivals GROUP BY key) "
                      "SELECT source_file, strftime(sale_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS lines, "
                      "CAST(count(*) FILTER (WHERE date_diff('day', sale_date, arrived) > 7) AS BIGINT) AS late_lines, "
                      "CAST(max(date_diff('day', sale_date, arrived)) AS INTEGER) AS max_days_late "
                      "FROM l JOIN a ON l.source_file = a.key WHERE sale_date IS NOT NULL GROUP BY 1, 2")

BRAND_SPELLING_VARIANTS = ("WITH s AS (SELECT BRAND_NM AS spelling, count(*) AS rows FROM landing_sales WHERE BRAND_NM IS NOT NULL "
                           "GROUP BY 1), g AS (SELECT *, lower(nfc_normalize(trim(spelling))) AS k FROM s) "
                           "SELECT * EXCLUDE (k) FROM (SELECT min(spelling) OVER (PARTITION BY k) AS name, spelling, "
                           "CAST(rows AS BIGINT) AS rows, CAST(sum(rows) OVER (PARTITION BY k) AS BIGINT) AS name_rows, "
                           "CAST(count(*) OVER (PARTITION BY k) AS BIGINT) AS spellings, k FROM g) x WHERE spellings >= 2")

_LINE_TEXT = "concat_ws(chr(31), coalesce('V' || DATE, 'N'), coalesce('V' || YEAR, 'N'), coalesce('V' || MONTH, 'N'), coalesce('V' || PERIOD, 'N'), coalesce('V' || CE_BRAND_FLVR, 'N'), coalesce('V' || BRAND_NM, 'N'), coalesce('V' || PKG_CAT, 'N'), coalesce('V' || PKG_CAT_DESC, 'N'), coalesce('V' || TSR_PCKG_NM, 'N'), coalesce('V' || BTLR_ORG_LVL_C_DESC, 'N'), coalesce('V' || CHNL_GROUP, 'N'), coalesce('V' || TRADE_CHNL_DESC, 'N'), coalesce('V' || SALES_VOLUME, 'N'), coalesce('V' || PROMO_CD, 'N'))"
RESENT_FILES = ("WITH r AS (SELECT source_file, " + _LINE_TEXT + " AS t FROM landing_sales), "
                "f AS (SELECT source_file, list_sort(list(t)) AS content, count(*) AS lines FROM r GROUP BY 1), "
                "a AS (SELECT key, min(event_time) AS landed FROM file_arrivals GROUP BY key), "
                "g AS (SELECT f.source_file, f.lines, row_number() OVER w AS rn, first_value(f.source_file) OVER w AS original_file "
                "FROM f LEFT JOIN a ON f.source_file = a.key "
                "WINDOW w AS (PARTITION BY content ORDER BY a.landed ASC NULLS LAST, f.source_file "
                "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) "
                "SELECT source_file, original_file, CAST(lines AS BIGINT) AS lines FROM g WHERE rn > 1")

REPEATED_LINES_BY_FILE = (f"WITH g AS (SELECT source_file, {RAW}, count(*) AS n FROM landing_sales GROUP BY ALL) "
                          "SELECT source_file, CAST(sum(n) AS BIGINT) AS lines, CAST(count(*) AS BIGINT) AS distinct_lines, "
                          "CAST(sum(n - 1) AS BIGINT) AS repeated_lines FROM g GROUP BY source_file")

REFRESH_SILVER_MONTHS = (
    "WITH f AS (SELECT source_file, strftime(min(event_time), '%Y-%m') AS landed FROM (SELECT DISTINCT source_file FROM landing_sales) "
    "LEFT JOIN file_arrivals ON key = source_file GROUP BY 1), "
    "earlier AS (SELECT l.* FROM landing_sales l JOIN f USING (source_file) WHERE landed < (SELECT max(landed) FROM f)), "
    f"{CLEAN_CTE}, {CLEAN_CTE.replace('clean AS', 'held AS').replace('landing_sales', 'earlier')}, "
    "r AS (SELECT year, month, volume, 0 AS b, 1 AS a FROM clean UNION ALL SELECT year, month, NULL, 1, 0 FROM held) "
    f"SELECT year, month, CAST(sum(b) AS BIGINT) AS rows_before, CAST(sum(a) AS BIGINT) AS rows_after, {_sum('volume')} AS total_volume "
    "FROM r GROUP BY year, month")

TRACE_SALES_TO_FILES = (
    "WITH a AS (SELECT key, min(event_time) AS landed FROM file_arrivals GROUP BY 1), "
    f"first AS (SELECT {RAW}, source_file FROM landing_sales LEFT JOIN a ON key = source_file "
    f"QUALIFY row_number() OVER (PARTITION BY {RAW} ORDER BY landed NULLS LAST, source_file) = 1), "
    f"rows AS (SELECT {TYPED}, source_file FROM first WHERE DATE IS NOT NULL AND BRAND_NM IS NOT NULL "
    "AND BTLR_ORG_LVL_C_DESC IS NOT NULL AND SALES_VOLUME IS NOT NULL) "
    "SELECT strftime(date, '%Y-%m') AS month, source_file, CAST(count(*) AS BIGINT) AS sales_rows, "
    f"{_sum('volume')} AS total_sales_volume FROM rows GROUP BY 1, 2")

_VOLUME = f"CAST(coalesce({_plain('SALES_VOLUME')}, 0) AS DECIMAL(38, 4))"
EXPLAIN_REPORT_GAPS = (
    f"WITH l AS (SELECT *, {_VOLUME} AS v, {_date('DATE')} AS day, row_number() OVER (PARTITION BY {RAW}) > 1 AS repeated "
    "FROM landing_sales WHERE BTLR_ORG_LVL_C_DESC IS NOT NULL), "
    "p AS (SELECT BTLR_ORG_LVL_C_DESC AS region, v, CASE WHEN repeated THEN 1 WHEN DATE IS NULL OR BRAND_NM IS NULL THEN 2 "
    "WHEN CHNL_GROUP IS NULL THEN 3 WHEN day IS NULL THEN 4 ELSE 5 END AS part FROM l) SELECT region, "
    + ", ".join(f"CAST(coalesce(sum(v) FILTER (WHERE {rule}), 0) AS DOUBLE) AS {name}_volume" for name, rule in {
        "direct": "true", "repeated": "part = 1", "incomplete": "part = 2", "lake": "part > 2", "no_account": "part = 3",
        "unread_date": "part = 4", "detail": "part = 5"}.items()) + " FROM p GROUP BY region")


STATEMENTS: dict[str, str] = {
    "clean_by_config": CLEAN_BY_CONFIG,
    "refresh_silver_months": REFRESH_SILVER_MONTHS,
    "trace_sales_to_files": TRACE_SALES_TO_FILES,
    "explain_report_gaps": EXPLAIN_REPORT_GAPS,
    "strict_clean_sales": STRICT_CLEAN_SALES,
    "lenient_clean_sales": LENIENT_CLEAN_SALES,
    "rejected_rows": REJECTED_ROWS,
    "cleaning_funnel": CLEANING_FUNNEL,
    "negative_volume_audit": NEGATIVE_VOLUME_AUDIT,
    "conform_silver_schema": CONFORM_SILVER_SCHEMA,
    "enrich_with_channel": ENRICH_WITH_CHANNEL,
    "unmatched_channels": UNMATCHED_CHANNELS,
    "lookup_key_conflicts": LOOKUP_KEY_CONFLICTS,
    "silver_partition_summary": SILVER_PARTITION_SUMMARY,
    "silver_month_slice": SILVER_MONTH_SLICE,
    "channel_lookup_to_silver": CHANNEL_LOOKUP_TO_SILVER,
    "land_to_bronze": LAND_TO_BRONZE,
    "merge_new_columns": LAND_TO_BRONZE,
    "ingest_new_files": LAND_TO_BRONZE,
    "incremental_silver": INCREMENTAL_SILVER,
    "dim_time": DIM_TIME,
    "dim_time_calendar": DIM_TIME_CALENDAR,
    "dim_brand": DIM_BRAND,
    "dim_trade_group": DIM_TRADE_GROUP,
    "dim_region": DIM_REGION,
    "top_trade_groups_by_region": TOP_TRADE_GROUPS_BY_REGION,
    "sql_over_gold": RETURNS_BY_QUARTER,
    "brand_sales_by_month": BRAND_SALES_BY_MONTH,
    "brand_sales_by_month_name": BRAND_SALES_BY_MONTH_NAME,
    "brand_sales_by_period": BRAND_SALES_BY_PERIOD,
    "lowest_brand_by_region": LOWEST_BRAND_BY_REGION,
    "brand_month_growth": BRAND_MONTH_GROWTH,
    "brand_share_by_region": BRAND_SHARE_BY_REGION,
    "monthly_volume_extent": MONTHLY_VOLUME_EXTENT,
    "dim_date": DIM_DATE,
    "dim_product": DIM_PRODUCT,
    "dim_location": DIM_LOCATION,
    "dim_channel": DIM_CHANNEL,
    "fact_sales_detail": FACT_SALES_DETAIL,
    "raw_to_detail_star": FACT_SALES_DETAIL,
    "denormalize_detail_star": DENORMALIZE_DETAIL_STAR,
    "brand_sales_by_month_detail": BRAND_SALES_BY_MONTH_DETAIL,
    "lowest_brand_by_region_detail": LOWEST_BRAND_BY_REGION_DETAIL,
    "top_trade_groups_detail_star": TOP_TRADE_GROUPS_DETAIL_STAR,
    "product_key_fanout": PRODUCT_KEY_FANOUT,
    "layer_row_counts": LAYER_ROW_COUNTS,
    "run_status": RUN_STATUS,
    "run_history_summary": RUN_HISTORY_SUMMARY,
    "file_arrival_manifest": FILE_ARRIVAL_MANIFEST,
    "resent_files": RESENT_FILES,
    "repeated_lines_by_file": REPEATED_LINES_BY_FILE,
    "late_lines_by_file": LATE_LINES_BY_FILE,
    "brand_spelling_variants": BRAND_SPELLING_VARIANTS,
    "arrival_events_dedup": ARRIVAL_EVENTS_DEDUP,
    "resolve_table_config": RESOLVE_TABLE_CONFIG,
    "dq_bronze_ruleset": DQ_BRONZE_RULESET,
    "dq_silver_ruleset": DQ_SILVER_RULESET,
    "dq_gold_fact_ruleset": DQ_GOLD_FACT_RULESET,
}
