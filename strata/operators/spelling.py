"""One spelling for each name.

Two texts are spellings of one name if they are equal after Unicode composition (NFC), lower-casing and
removal of leading and trailing spaces.  Only distinct spellings are compared, so the Python function
behind this sees each of them once, however many rows there are.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from strata.session import materialize


@F.pandas_udf(StringType())
def name_of(spellings: pd.Series) -> pd.Series:
    """What all spellings of one name have in common; null stays null."""
    return spellings.map(lambda text: unicodedata.normalize("NFC", text).lower().strip(" "), na_action="ignore")


def usual_spellings(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, spelling, name, usual) for every spelling found in ``columns``: ``usual`` is the one that most rows
    have for the name in that column, the smallest by code point if several do."""
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("spelling")) for c in columns]))
    counted = rows.select(values).where("spelling IS NOT NULL").groupBy("column", "spelling").agg(F.count(F.lit(1)).alias("rows"))
    by_use = Window.partitionBy("column", "name").orderBy(F.desc("rows"), "spelling")
    return counted.withColumn("name", name_of("spelling")).withColumn("usual", F.first("spelling").over(by_use)).drop("rows")


def conform_spellings(rows: DataFrame, spellings: DataFrame, column: str) -> DataFrame:
    """``rows`` with the usual spelling in ``column``, by a table of spellings that covers it; null stays null."""
    usual = spellings.where(F.col("column") == column).select(F.col("spelling").alias("_spelling"), F.col("usual").alias("_usual"))
    return rows.join(usual, F.col(column) == F.col("_spelling"), "left").withColumn(column, F.col("_usual")).drop("_spelling", "_usual")


def store_spellings(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``usual_spellings`` as a stored table, whose size Spark knows when it plans the joins."""
    return materialize(usual_spellings(rows, columns), "spellings")
