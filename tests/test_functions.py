import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from strata.functions import exact_sum, integer_part, parse_date, plain_decimal
from strata.functions.names import standard_name, standard_names


def test_plain_decimal_accepts_only_plain_numbers(spark):
    values = ["10.00", "10", " -2.50 ", "1,234.50", "NaN", "N/A", "abc", "+5", ".5", "5.", "1e3", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(plain_decimal("v")).collect()]
    assert got == [10.0, 10.0, -2.5, None, None, None, None, None, None, None, None, None]


def test_integer_part_truncates_toward_zero(spark):
    values = ["2023", "12.9", "-3.7", "007", "99999999999", "x", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(integer_part("v")).collect()] == [2023, 12, -3, 7, None, None, None]


def test_parse_date_two_formats_real_days_only(spark):
    values = ["2024-02-29", "2024-02-30", "2024-13-45", "8/7/2023", "08/07/2023", "2/30/2024",
              " 2024-01-05 ", "2024-1-5", "not a date", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_date("v")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, dt.date(2023, 8, 7), dt.date(2023, 8, 7), None,
                   dt.date(2024, 1, 5), None, None, None]


def test_exact_sum_is_exact_and_null_for_all_nulls(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (-0.3,), (None,)], "v double")
    assert df.agg(exact_sum("v")).first()[0] == 0.0
    nulls = spark.createDataFrame([(None,)], "v double")
    assert nulls.agg(exact_sum("v")).first()[0] is None


def test_standard_names():
    assert standard_name("SALES_VOLUME") == "sales_volume"
    assert standard_name("$ Volume") == "_volume"
    assert standard_name("Unit-Price") == "unit_price"
    assert standard_name("a.b") == "ab"
    assert standard_name("Größe") == "größe"
    with pytest.raises(ValueError):
        standard_names(["A B", "a-b"])
    with pytest.raises(ValueError):
        standard_names(["$$"])


def _py_plain(text):
    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t) else None


def _py_int_part(text):
    if _py_plain(text) is None:
        return None
    v = int(text.strip(" ").split(".")[0])
    return v if -2**31 <= v < 2**31 else None


def _py_date(text):
    if text is None:
        return None
    t = text.strip(" ")
    try:
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
            return dt.date.fromisoformat(t)
        m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", t)
        if m:
            return dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None
    return None


def test_parsers_agree_with_python_on_random_text(spark):
    import random
    rng = random.Random(20240101)
    pieces = ["0", "1", "2", "9", "12", "31", "2024", "-", ".", "/", " ", "a", "NaN", ",", "+", "e"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 6))) for _ in range(3000)]
    texts += [f"{rng.randint(1, 13)}/{rng.randint(0, 32)}/{rng.randint(1999, 2025)}" for _ in range(500)]
    texts += [f"{rng.randint(1999, 2025)}-{rng.randint(0, 13):02d}-{rng.randint(0, 32):02d}" for _ in range(500)]
    texts += [None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", plain_decimal("t").alias("d"), integer_part("t").alias("n"), parse_date("t").alias("dt")).collect()
    for r in rows:
        t = texts[r["i"]]
        assert (r["d"], r["n"], r["dt"]) == (_py_plain(t), _py_int_part(t), _py_date(t)), t
