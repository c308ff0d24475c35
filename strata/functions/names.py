"""Standardized column names."""

from __future__ import annotations

import re

# What a standardized name is made of: runs of letters, digits and '_', and the characters that
# separate words in raw headers.
_NAME_PARTS = re.compile(r"(?P<word>\w+)|(?P<separator>[ -])")


def standard_name(raw: str) -> str:
    """Lower-case; space and '-' become '_'; every other character that is not a
    letter, a digit or '_' is removed.  Letters and digits of any script are kept.

    'SALES_VOLUME' -> 'sales_volume', 'Unit-Price' -> 'unit_price', 'a.b' -> 'ab',
    '$ Volume' -> '_volume'.
    """
    return "".join(part["word"] or "_" for part in _NAME_PARTS.finditer(raw.lower()))


def standard_names(raw_names: list[str]) -> list[str]:
    """Standardize a table's header, failing on an empty result or a collision."""
    out: list[str] = []
    seen: dict[str, str] = {}
    for raw in raw_names:
        name = standard_name(raw)
        if not name:
            raise ValueError(f"column {raw!r} has an empty standardized name")
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {raw!r} both standardize to {name!r}")
        seen[name] = raw
        out.append(name)
    return out
