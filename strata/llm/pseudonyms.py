"""Format-preserving pseudonyms for personal data, with DataFrame functions only.

Validated values (payment cards, telephone and social security numbers, IPv4 addresses, dates and
e-mail addresses) are permuted within their own format by a keyed Feistel network.  The same value
gets the same pseudonym in every document, two values never share one, and a card number still
passes its check digit.  Without the key the originals can't be read back, so the key must stay secret:
``hide_personal_data`` keeps it out of query plans, which Spark prints and logs.
"""

from __future__ import annotations

import logging
import secrets
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = logging.getLogger("strata.pseudonyms")

ROUNDS = 8
KEY_SETTING = "strata.pseudonyms.key"

_EMAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
_DATE = r"(?<![\w./-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}([/.])\d{1,2}\1\d{4})(?![\w/-]|\.\d)"
_ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)"
_PHONE = r"(?:\+\d{1,3}[ .-]?|(?<![\w.+-]))(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])"
_ABROAD = r"\+\d{1,3}(?:[ .-]\(?\d{1,12}\)?){1,4}(?![\w-])"
_SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
_CARD = r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-]|\.\d)"
_ANY = "|".join([_EMAIL, _DATE, _ADDRESS, _PHONE, _ABROAD, _SOCIAL, _CARD])

_FIRST_DAY, _DAYS = "1900-01-01", (250, 292)  # dates change within spans of 73,000 days, one of which starts then
_FIRST_SPAN, _LAST_SPAN = -9, 39  # those that lie between the years 1 and 9999 as a whole


def _keyed(key: Column | str, *parts: Column) -> Column:
    """A 60-bit number that depends on the key and all parts."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def permute(index: Column, high: Column, low: Column, key: Column | str, kind: str) -> Column:
    """A keyed permutation of the whole numbers below ``high * low``: a Feistel network whose two
    halves are counted modulo ``high`` and ``low``."""
    start = F.struct(F.floor(index / low).cast("bigint").alias("x"), F.pmod(index, low).cast("bigint").alias("y"))

    def turn(state: Column, i: Column) -> Column:
        size = F.when(i % 2 == 1, high).otherwise(low)
        return F.struct(state["y"].alias("x"), F.pmod(state["x"] + _keyed(key, F.lit(kind), i, state["y"]), size)
                        .cast("bigint").alias("y"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: s["x"] * low + s["y"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _permute_digits(digits: Column, key: Column | str, kind: str) -> Column:
    """Permute digit strings of up to 18 digits among those of the same length."""
    size = F.length(digits)
    high, low = (F.pow(F.lit(10.0), half).cast("bigint") for half in (F.floor(size / 2), F.ceil(size / 2)))
    mixed = permute(digits.cast("bigint"), high, low, key, kind)
    return F.lpad(mixed.cast("string"), size, F.lit("0"))


def _refill(layout: Column, digits: Column) -> Column:
    """The layout of a number with its digits replaced one by one."""
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(layout)), lambda i: F.when(
        F.substring(layout, i, F.lit(1)).rlike(r"\d"),
        F.substring(digits, F.length(_digits(F.substring(layout, F.lit(1), i))), F.lit(1)))
        .otherwise(F.substring(layout, i, F.lit(1)))), "")


def luhn_sum(digits: Column, doubled: int) -> Column:
    """Sum of the digits with every second one doubled, from the right; ``doubled`` is 1 to start
    with the second digit, 0 with the last."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int") * F.when(i % 2 == doubled, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _card(value: Column, key: Column | str) -> Column:
    """A valid card number keeps its first digit and length and stays valid."""
    digits = _digits(value)
    body = F.concat(F.substring(digits, 1, 1), _permute_digits(F.substring(digits, F.lit(2), F.length(digits) - 2), key, "card"))
    check = F.pmod(10 - luhn_sum(body, 0) % 10, F.lit(10)).cast("string")
    return F.when(luhn_sum(digits, 1) % 10 == 0, _refill(value, F.concat(body, check)))


def _phone(value: Column, key: Column | str) -> Column:
    """The last ten digits change; a country code stays."""
    digits = _digits(value)
    return _refill(value, F.concat(F.substring(digits, F.lit(1), F.length(digits) - 10),
                                   _permute_digits(F.substring(digits, -10, 10), key, "phone")))


def _abroad(value: Column, key: Column | str) -> Column:
    """All digits after the country code change, if there are 7 to 14."""
    code = F.regexp_extract(value, r"^\+(\d+)", 1)
    number = F.substring(_digits(value), F.length(code) + 1, F.length(value))
    return F.when(F.length(number).between(7, 14), _refill(value, F.concat(code, _permute_digits(number, key, "phone"))))


def _address(value: Column, key: Column | str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("bigint"))
    number = F.aggregate(octets, F.lit(0).cast("bigint"), lambda total, o: total * 256 + o)
    mixed = permute(number, F.lit(65536), F.lit(65536), key, "address")
    text = F.array_join(F.transform(F.array(*[F.lit(s) for s in (24, 16, 8, 0)]), lambda s: F.pmod(
        F.floor(mixed / F.pow(F.lit(2.0), s)), F.lit(256)).cast("string")), ".")
    return F.when(F.forall(octets, lambda o: o < 256), text)


def _date(value: Column, key: Column | str) -> Column:
    """Dates change within a span of 200 years (1900 to 2099, for example), in the order of year, month and day they had.
    With the year last, the first number is the month, or the day if only that gives a date."""
    separator = F.regexp_extract(value, r"[/.]", 0)
    parts = F.split(value, "[/.]")
    first_two = [F.lpad(parts[i], 2, "0") for i in (0, 1)]
    by_month = F.when(separator == "/", F.try_to_date(F.concat_ws("-", parts[2], *first_two), "yyyy-MM-dd"))
    by_day = F.try_to_date(F.concat_ws("-", parts[2], *first_two[::-1]), "yyyy-MM-dd")
    found = F.when(separator == "", F.try_to_date(value, "yyyy-MM-dd")).otherwise(F.coalesce(by_month, by_day))
    day = F.datediff(found, F.lit(_FIRST_DAY).cast("date")).cast("bigint")
    size = _DAYS[0] * _DAYS[1]
    span = F.floor(day / size)
    place = permute(F.pmod(day, F.lit(size)), F.lit(_DAYS[0]), F.lit(_DAYS[1]), key, "date")
    moved = F.date_add(F.lit(_FIRST_DAY).cast("date"), (span * size + place).cast("int"))
    text = F.when(separator == "", F.date_format(moved, "yyyy-MM-dd")).when(
        by_month.isNotNull(), F.date_format(moved, "MM/dd/yyyy")).when(
        separator == "/", F.date_format(moved, "dd/MM/yyyy")).otherwise(F.date_format(moved, "dd.MM.yyyy"))
    return F.when(span.between(_FIRST_SPAN, _LAST_SPAN), text)


def _shift(text: Column, stream: Column) -> Column:
    """Move every letter and digit on within its kind, each by its own part of ``stream`` (hex)."""
    def one(i: Column) -> Column:
        char = F.substring(text, i, F.lit(1))
        by = F.conv(F.substring(stream, F.pmod(i - 1, F.lit(31)) * 2 + 1, F.lit(4)), 16, 10).cast("int")
        moved = char
        for kind, first, size in (("[a-z]", 97, 26), ("[A-Z]", 65, 26), ("[0-9]", 48, 10)):
            moved = F.when(char.rlike(kind), F.char(first + F.pmod(F.ascii(char) - first + by, F.lit(size)))).otherwise(moved)
        return moved
    return F.when(F.length(text) == 0, text).otherwise(
        F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), one), ""))


def _email(value: Column, key: Column | str) -> Column:
    """The local part changes letter by letter; the domain stays."""
    local, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    half = F.floor(F.length(local) / 2).cast("int")
    start = F.struct(F.substring(local, F.lit(1), half).alias("x"), F.substring(local, half + 1, F.length(local)).alias("y"))

    def turn(state: Column, i: Column) -> Column:
        stream = F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), i.cast("string"), F.lower(domain), state["y"]), 256)
        return F.struct(state["y"].alias("x"), _shift(state["x"], stream).alias("y"))
    mixed = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: F.concat(s["x"], s["y"]))
    return F.concat(mixed, F.lit("@"), domain)


def pseudonym(value: Column, key: Column | str) -> Column:
    """The pseudonym of one matched value, or the value itself if it isn't valid in its format."""
    date, address, phone, abroad, social = (value.rlike(f"^(?:{p})$") for p in (_DATE, _ADDRESS, _PHONE, _ABROAD, _SOCIAL))
    changed = F.when(F.contains(value, F.lit("@")), _email(value, key)).when(date, _date(value, key)) \
        .when(address, _address(value, key)).when(phone, _phone(value, key)).when(abroad, _abroad(value, key)) \
        .when(social, _refill(value, _permute_digits(_digits(value), key, "social"))).otherwise(_card(value, key))
    return F.coalesce(changed, value)


def pseudonymize(text: Column, key: Column | str) -> Column:
    """``text`` with all personal data replaced by pseudonyms.  Null stays null, and texts without
    such data stay as they are.  A key given as a text shows in the query plan; see ``hide_personal_data``."""
    found, between = F.regexp_extract_all(text, F.lit(_ANY), F.lit(0)), F.split(text, _ANY, -1)
    replaced = F.array_join(F.zip_with(between, found, lambda gap, value: F.concat(
        gap, F.when(value.isNull(), "").otherwise(pseudonym(value, key)))), "")
    return F.when(text.rlike("[0-9@]") & text.rlike(_ANY), replaced).otherwise(text)


@cache
def _passing_key() -> str:
    LOG.warning("%s isn't set: pseudonyms use a random key, and won't match those of other runs", KEY_SETTING)
    return secrets.token_hex(32)


def hide_personal_data(docs: DataFrame, column: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in place of the personal data in ``column``; all other columns, null texts and
    repeated rows stay as they are.

    The key is the session setting ``strata.pseudonyms.key``.  Without it a random key serves until the program
    ends, so nobody can reverse the pseudonyms.  The key reaches the texts as data, not as part of the plan.
    """
    spark = docs.sparkSession
    key = spark.createDataFrame([(spark.conf.get(KEY_SETTING, None) or _passing_key(),)], "key string").scalar()
    name = "_" + max([*docs.columns, "key"], key=len)  # longer than any column, so it clashes with none
    return docs.withColumn(name, key).withColumn(column, pseudonymize(F.col(column), F.col(name))).drop(name)


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with pseudonyms in place of personal data."""
    return hide_personal_data(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
