"""Column expressions for text, bytes, paths and key buckets."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from isobar.functions.columns import as_column as _col

# Largest signed 32-bit int; masking with it clears the sign bit.
INT32_MASK = 2147483647


def hash_bucket(key: str | Column, buckets: int) -> Column:
    """``(key AND 0x7fffffff) mod buckets`` for a 32-bit int key.

    This is the placement rule of the keyed index: a lookup recomputes it for
    one key to read a single bucket.  It differs from ``pmod`` for negative
    keys (-11 goes to bucket 0 of 3, not 1).
    """
    if buckets < 1:
        raise ValueError("buckets must be at least 1")
    return (_col(key).bitwiseAND(F.lit(INT32_MASK)) % F.lit(buckets)).cast("int")


def bucket_of(key: int, buckets: int) -> int:
    """The same rule on the driver, for one lookup key."""
    return (key & INT32_MASK) % buckets


def code_points(text: str | Column) -> Column:
    """Array of the text's characters; one element per Unicode code point."""
    return F.regexp_extract_all(_col(text), F.lit("(?s)."), 0)


def code_point_hex(ch: str | Column) -> Column:
    """Lower-case hexadecimal value of a one-character string, no leading zeros."""
    return F.lower(F.hex(F.ascii(_col(ch))))


def file_name(path: str | Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(_col(path), "/", -1)


def is_hidden(path: str | Column) -> Column:
    """File names starting with '_' or '.' are hidden, as Hadoop and Spark treat them."""
    return file_name(path).rlike(r"\A[_.]")


def glob_to_regex(glob: str) -> str:
    """Anchored Java regex for a path glob.

    ``*`` matches any run of characters except '/', ``?`` one such character,
    ``[...]`` a character class and ``{a,b}`` one of the alternatives.
    """
    out, i, depth = [], 0, 0
    while i < len(glob):
        c = glob[i]
        if c == "*":
            out.append("[^/]*")
        elif c == "?":
            out.append("[^/]")
        elif c == "[":
            j = glob.find("]", i + 1)
            if j < 0:
                out.append(re.escape(c))
            else:
                body = glob[i + 1 : j]
                if body.startswith("!") or body.startswith("^"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        elif c == "{":
            depth += 1
            out.append("(?:")
        elif c == "}" and depth:
            depth -= 1
            out.append(")")
        elif c == "," and depth:
            out.append("|")
        elif c == "\\" and i + 1 < len(glob):
            i += 1
            out.append(re.escape(glob[i]))
        else:
            out.append(re.escape(c))
        i += 1
    return r"\A" + "".join(out) + r"\z"


def matches_whole(text: str | Column, regex: str) -> Column:
    """True when the regular expression matches the entire text."""
    return _col(text).rlike(r"\A(?:" + regex + r")\z")
