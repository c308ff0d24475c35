"""Hand-built landed sales lines for the cleaning tests (made up for the tests).

Rows 1-9 follow the dirty fixture: an exact repeat, a repeat equal only after conversion,
a null brand, a bad date, a bad number, a negative volume, an unlisted channel and a tie.
"""

from __future__ import annotations

RAW = ["DATE", "YEAR", "MONTH", "PERIOD", "CE_BRAND_FLVR", "BRAND_NM", "PKG_CAT", "PKG_CAT_DESC",
       "TSR_PCKG_NM", "BTLR_ORG_LVL_C_DESC", "CHNL_GROUP", "TRADE_CHNL_DESC", "SALES_VOLUME", "PROMO_CD"]
SCHEMA = ", ".join(f"{c} string" for c in RAW + ["source_file"])


def line(date, brand, region, channel, volume, source="f1.tsv", year="2006", month="1"):
    return (date, year, month, "1", "3440", brand, "N20O", "20Z/600ML", ".591L NRP 24L", region, "DSD",
            channel, volume, None, source)


DIRTY = [
    line("2006-01-01", "LEMON", "WEST", "SUPERMARKET", "10.00"),
    line("2006-01-01", "LEMON", "WEST", "SUPERMARKET", "10.00"),
    line("2006-01-01", "LEMON", "WEST", "SUPERMARKET", "10.0"),
    line("2006-01-08", None, "WEST", "SUPERMARKET", "5.00"),
    line("not a date", "LEMON", "WEST", "SUPERMARKET", "7.00"),
    line("2006-02-01", "GRAPE", "WEST", "LODGING", "abc", month="2"),
    line("2006-02-01", "GRAPE", "WEST", "LODGING", "-2.50", month="2"),
    line("2006-02-08", "GRAPE", "CANADA", "UNLISTED", "4.00", month="2"),
    line("2006-03-29", "LEMON", "CANADA", "SUPERETTE", "4.00", month="3"),
]

LOOKUP = [("SUPERMARKET", "GROCERY", "ALCOHOLIC"), ("LODGING", "ENTERTAINMENT", "MIX"),
          ("SUPERETTE", "SERVICES", "NON ALCOHOLIC"), ("SUPERMARKET", "GROCERY", "ALCOHOLIC")]
LOOKUP_SCHEMA = "TRADE_CHNL_DESC string, TRADE_GROUP_DESC string, TRADE_TYPE_DESC string"


def sales_config():
    from strata.config import TableConfig
    return TableConfig(
        table_name="sales_data", delimiter="\t", remove_duplicates=True,
        critical_columns=("date", "brand_nm", "btlr_org_lvl_c_desc", "volume"),
        partition_keys=("year", "month"), renames=(("sales_volume", "volume"),),
        schema_mapping=(("date", "date"), ("year", "integer"), ("month", "integer"), ("period", "integer"),
                        ("ce_brand_flvr", "integer"), ("volume", "double")))
