"""Column expressions for tab-separated integer pairs.

A field is an integer when it is an optional '+' or '-' followed by one or
more decimal digits and lies in the signed 32-bit range.  Any Unicode decimal
digit counts, by its value, as Java's ``Integer.parseInt`` accepts them: the
field is first mapped onto ASCII digits with one ``translate``, whose table is
derived from the Unicode database rather than written out, and then checked
and cast by built-in expressions.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from isobar.functions.columns import as_column as _col

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

_ASCII_INTEGER = r"\A[+-]?[0-9]+\z"


@lru_cache(maxsize=1)
def decimal_digit_table() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit and the ASCII digit of its value."""
    source, target = [], []
    for code in range(0x80, sys.maxunicode + 1):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd":
            source.append(ch)
            target.append(str(unicodedata.decimal(ch)))
    return "".join(source), "".join(target)


def ascii_digits(text: str | Column) -> Column:
    """Replace every Unicode decimal digit by the ASCII digit of equal value."""
    source, target = decimal_digit_table()
    return F.translate(_col(text), source, target)


def int32_field(text: str | Column) -> Column:
    """The field as an int, or NULL when it is not a 32-bit decimal integer."""
    normal = ascii_digits(text)
    # Leading zeros never change the value, but would overflow the decimal.
    trimmed = F.regexp_replace(normal, r"\A([+-]?)0+(?=[0-9])", "$1")
    wide = F.when(normal.rlike(_ASCII_INTEGER), trimmed.try_cast("decimal(38,0)"))
    return F.when(wide.between(INT32_MIN, INT32_MAX), wide.cast("int"))


def tab_field(value: str | Column, index: int) -> Column:
    """The index-th (1-based) tab-separated field; '' when the line has fewer."""
    return F.split_part(_col(value), F.lit("\t"), F.lit(index))
