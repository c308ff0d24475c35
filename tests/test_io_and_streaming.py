import os

from pyspark.sql import functions as F
from strata.plans import sales
from strata.plans.jobs import land_files_to_bronze
from strata.sources.layers import export_csv, publish_version, read_csv_export, read_published


def _write(path, header, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\t".join(header) + "\n")
        for r in rows:
            fh.write("\t".join("" if v is None else v for v in r) + "\n")


# Made-up landed files: an older file without PROMO_CD and a newer one with it.
OLD = [("2024-01-01", "2024", "1", "1", "3440", " LEMON", "N20O", "20Z/600ML", ".591L", "WEST", "DSD", "SUPERMARKET", "1.50")]
NEW = [("2024-05-01", "2024", "5", "1", "3440", "LEMON ", "N20O", "20Z/600ML", ".591L", "WEST", "DSD", "LODGING", "2", "PR-1"),
       ("2024-05-01", "2024", "5", "1", None, "LEMON ", "N20O", "20Z/600ML", ".591L", "WEST", "DSD", "LODGING", "2", "PR-1")]


def _land(root):
    _write(f"{root}/landing/sales/2024/01/02/a.tsv", sales.RAW_COLUMNS[:-1], OLD)
    _write(f"{root}/landing/sales/2024/05/02/b.tsv", sales.RAW_COLUMNS, NEW)


def test_land_files_to_bronze_appends_unchanged_lines(spark, scratch):
    _land(scratch)
    bronze = land_files_to_bronze(spark, scratch, f"{scratch}/bronze")
    assert bronze.count() == 3
    assert bronze.filter(F.col("SALES_VOLUME") == "1.50").count() == 1
    assert os.path.exists(f"{scratch}/landing/sales/2024/01/02/a.tsv")


def test_csv_export_round_trip_keeps_spaces_and_nulls(spark, scratch):
    df = spark.createDataFrame([(" a ", None, 1.5), ('q"x', "b,c", None)], "s string, t string, v double")
    export_csv(df, f"{scratch}/out")
    back = read_csv_export(spark, f"{scratch}/out", df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_publish_version_is_read_as_one_set(spark, scratch):
    a = spark.createDataFrame([(1,)], "x int")
    v1 = publish_version(spark, f"{scratch}/gold", {"dim": a, "fact": a})
    v2 = publish_version(spark, f"{scratch}/gold", {"dim": a.union(a), "fact": a.union(a)})
    assert v1 != v2
    assert read_published(spark, f"{scratch}/gold", "fact").count() == 2
