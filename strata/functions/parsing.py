"""Lenient text -> value conversions.

Spark runs in ANSI mode, where a plain ``cast('abc' as int)`` raises.  Every conversion
here validates the text with a pattern first and converts with ``try_cast``, so a bad
value becomes null and never fails the job.  All of them are JVM expressions and stay
inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional minus sign, digits, optional '.' and fraction digits.
# 'NaN', 'N/A', '1,234.50', '+5', '.5' and '5.' do not match.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
PLAIN_INTEGER = r"^-?[0-9]+$"
# Dates the landed files use: ISO yyyy-MM-dd, and whole files in M/d/yyyy.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_decimal(c: Column | str) -> Column:
    """Double value of trimmed text that is a plain decimal number, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def integer_part(c: Column | str) -> Column:
    """Integer part (toward zero) of trimmed text that is a plain decimal number, else null.

    Values outside the 32-bit range are null as well.
    """
    t = F.trim(_col(c))
    # The text before the first '.' is the integer part; no second pattern match needed.
    return F.when(t.rlike(PLAIN_DECIMAL), F.substring_index(t, ".", 1).try_cast("int"))


def plain_integer(c: Column | str, type_name: str = "int") -> Column:
    """Whole number of the given integral type from trimmed digit text, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_INTEGER), t.try_cast(type_name))


def parse_date(c: Column | str) -> Column:
    """Date from trimmed ``yyyy-MM-dd`` or ``M/d/yyyy`` text naming a real day, else null."""
    t = F.trim(_col(c))
    # The patterns fix the shape; the conversions reject days that do not exist.
    return (F.when(t.rlike(ISO_DATE), t.try_cast("date"))
            .when(t.rlike(US_DATE), F.try_to_date(t, "M/d/yyyy")))


def parse_timestamp_utc(c: Column | str) -> Column:
    """Timestamp from ISO-8601 text: ``yyyy-MM-dd``, or that with ``THH:mm:ss[.ffffff]`` and
    optionally ``Z`` or an offset such as ``+02:00``.

    A date alone means midnight; without an offset the time is UTC, whatever the session's
    time zone.  Anything else is null.
    """
    t = F.regexp_replace(F.trim(_col(c)), " ", "T")
    local = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$")
    placed = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$")
    text = (F.when(t.rlike(ISO_DATE), F.concat(t, F.lit("T00:00:00Z")))
            .when(local, F.concat(t, F.lit("Z"))).when(placed, t))
    return text.try_cast("timestamp")


def parse_date_as(c: Column | str, pattern: str) -> Column:
    """Date from trimmed text in one format of ``yyyy``, ``MM``, ``dd``, ``M`` and ``d`` (one or two
    digits for the single letters) and separators; null if it doesn't match or names no real day."""
    t = F.trim(_col(c))
    digits = {"yyyy": "[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}", "M": "[0-9]{1,2}", "d": "[0-9]{1,2}"}
    shape = "".join(digits.get(part) or re.escape(part) for part in re.findall(r"yyyy|MM?|dd?|.", pattern))
    return F.when(t.rlike(f"^{shape}$"), F.try_to_date(t, pattern))


def cast_by_name(c: Column | str, type_name: str) -> Column | None:
    """The conversion a configuration names ('integer', 'double', 'date', 'timestamp').

    Returns None for a type name no conversion exists for; callers leave such columns alone.
    """
    conversions = {
        "integer": integer_part,
        "int": integer_part,
        "double": plain_decimal,
        "date": parse_date,
        "timestamp": parse_timestamp_utc,
    }
    fn = conversions.get((type_name or "").strip().lower())
    return fn(c) if fn else None
