"""Text helpers shared by the cleaning rules, built only from Spark built-ins.

The catalogue's fields are loose text typed by people: padded with spaces, tabs,
newlines and no-break spaces.  Every rule here stays inside the JVM so that a
projection over billions of rows keeps whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Python's str.isspace() accepts: the Unicode white space
# that the catalogue's cleaning strips from both ends of a value.
WHITESPACE = "".join(ch for ch in map(chr, range(0x110000)) if ch.isspace())



def _class_of(chars: str) -> str:
    """A Java regex character class for chars, consecutive code points merged into ranges."""
    points = sorted(map(ord, chars))
    ranges, start = [], points[0]
    for prev, cur in zip(points, points[1:] + [None]):
        if cur != prev + 1:
            ranges.append(f"\\u{start:04x}" if start == prev else f"\\u{start:04x}-\\u{prev:04x}")
            start = cur
    return "[" + "".join(ranges) + "]"


# The same set as a Java regular-expression character class, for splitting and
# collapsing runs.
WHITESPACE_CLASS = _class_of(WHITESPACE)

# The same set written for DuckDB's trim(x, characters), used by the SQL checks.
WHITESPACE_SQL = "".join(ch if ch != "'" else "''" for ch in WHITESPACE)


def strip(c: Column) -> Column:
    """Remove Unicode white space from both ends; null stays null."""
    return F.btrim(c, F.lit(WHITESPACE))


def collapse_whitespace(c: Column) -> Column:
    """Replace every run of Unicode white space by one space."""
    return F.regexp_replace(c, WHITESPACE_CLASS + "+", " ")


def first_int(c: Column, pattern: str) -> Column:
    """First match of an ASCII-digit pattern as an INT; no match or overflow gives null."""
    return F.regexp_extract(c, pattern, 0).try_cast("int")


def items(c: Column) -> Column:
    """Split on every comma and strip each item; order, repeats and empty items stay.

    A literal split plus a per-item trim measured faster than one regex split
    on white-space-padded commas, even though the lambda is evaluated outside
    generated code.
    """
    return F.transform(F.split(c, ",", -1), strip)


def whole_int(c: Column) -> Column:
    """The whole text read as an integer (sign allowed, white space around it), else null."""
    t = strip(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))
