"""Parsing of Python-dict-literal texts such as ``{'cpus': 0.02, 'memory': 0.01}``.

The trace stores each resource pair as the text of a Python dict.  We read it
with JVM-side regular expressions (no Python UDF): a text counts only if the
whole string is a dict literal (any spacing, key order, a trailing comma,
exponent notation), and a key's value counts only if it is a number or a
quoted number.  Everything else - null, blank, ``{}``, truncated or list text,
an absent key, ``None`` - gives null, and a ``None`` for one key never nulls
the other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUM = r"[-+]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?"
_KEY = r"""(?:'[^'\\]*'|"[^"\\]*")"""
_VALUE = (
    r"(?:" + _NUM + r"|'[^'\\]*'|\"[^\"\\]*\"|None|True|False|-?inf|nan)"
)
_ITEM = _KEY + r"\s*:\s*" + _VALUE
# A complete dict literal: braces, items separated by commas, optional
# trailing comma, any surrounding white space.
DICT_LITERAL = (
    r"^\s*\{\s*(?:" + _ITEM + r"(?:\s*,\s*" + _ITEM + r")*\s*,?\s*)?\}\s*$"
)


def value_pattern(key: str) -> str:
    # The key in either quote style, then a bare or quoted number, then the
    # end of the item.  Group 1 holds the number text.
    return (
        r"[{,]\s*(?:'" + key + r"'|\"" + key + r"\")\s*:\s*(?:'\s*|\"\s*)?("
        + _NUM
        + r")\s*(?:'|\")?\s*[,}]"
    )


def _usual(text: Column) -> tuple[Column, dict[str, Column]]:
    """Whether a text is written as nearly all are, ``{'cpus': 0.02, 'memory': 0.01}``, and its values then."""
    cpus = F.substring_index(F.substring_index(text, ", 'memory': ", 1), "{'cpus': ", -1)
    memory = F.substring_index(F.substring_index(text, ", 'memory': ", -1), "}", 1)
    same = text == F.concat(F.lit("{'cpus': "), cpus, F.lit(", 'memory': "), memory, F.lit("}"))
    for value in (cpus, memory):
        same = same & value.rlike(r"^(?:None|" + _NUM + r")\z")
    # A failed cast takes as long as many good ones.
    return same, {"cpus": F.nullif(cpus, F.lit("None")), "memory": F.nullif(memory, F.lit("None"))}


def dict_value(text: Column, key: str) -> Column:
    """The double held by ``key`` in a dict-literal text, else null.

    Texts in the usual form are cut at fixed places, which takes a fraction of the time of the patterns.
    """
    number = F.regexp_extract(text, value_pattern(key), 1)
    value = F.when(text.rlike(DICT_LITERAL), number.try_cast("double"))
    usual, values = _usual(text)
    return F.when(usual, values[key].try_cast("double")).otherwise(value) if key in values else value


def dict_is_readable(text: Column) -> Column:
    """True when the text is a complete dict literal."""
    return F.coalesce(text.rlike(DICT_LITERAL), F.lit(False))


def dict_or_struct_value(column: Column, key: str, is_struct: bool) -> Column:
    """Read ``key`` from a dict text, or from a struct/map column that holds
    real dicts already."""
    if is_struct:
        return column.getField(key).try_cast("double")
    return dict_value(column, key)
