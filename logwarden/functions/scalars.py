"""Column expressions shared by the operators: text, numbers and time.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it (Unicode spaces and \x1c-\x1f).
_WS = r"[\s\x1c-\x1f]"


def strip(col: Column) -> Column:
    """Remove leading and trailing white space, tabs and carriage returns included."""
    return F.regexp_replace(col, rf"(?U)^{_WS}+|{_WS}+$", "")


def blank_to_null(col: Column) -> Column:
    return F.nullif(col, F.lit(""))


def to_double(col: Column) -> Column:
    """Numeric text to double, NULL when not numeric."""
    return _try_cast(strip(col), "double")


def _try_cast(col: Column, to: str) -> Column:
    return col.try_cast(to)


def to_int_loose(col: Column) -> Column:
    """Numeric text to int, accepting ``443.0``; NULL when not a finite number."""
    as_double = _try_cast(strip(col), "double")
    finite = as_double.isNotNull() & ~F.isnan(as_double) & (F.abs(as_double) < F.lit(float("inf")))
    return F.when(finite, _try_cast(as_double, "int"))


def to_long_finite(col: Column) -> Column:
    """Numeric text to bigint; empty, ``NaN``, ``Infinity``, ``-`` and the like give NULL."""
    text = strip(col)
    exact = _try_cast(text, "bigint")
    as_double = _try_cast(text, "double")
    finite = as_double.isNotNull() & ~F.isnan(as_double) & (F.abs(as_double) < F.lit(float("inf")))
    return F.coalesce(exact, F.when(finite, _try_cast(as_double, "bigint")))


def to_double_finite(col: Column) -> Column:
    text = strip(col)
    as_double = _try_cast(text, "double")
    finite = as_double.isNotNull() & ~F.isnan(as_double) & (F.abs(as_double) < F.lit(float("inf")))
    return F.when(finite, as_double)


def round_half_even(col: Column, places: int) -> Column:
    """Round like NumPy: ``rint(x * 10^p) / 10^p``."""
    scale = float(10 ** places)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def first_timestamp(text: Column, patterns: list[str]) -> Column:
    """The first pattern that parses the text, else NULL (never an error)."""
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(p)) for p in patterns])


# Flow exports: day first, minutes or seconds; else ISO with 'T' or a space.
FLOW_TIME_PATTERNS = ["d/M/yyyy H:mm[:ss]", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd HH:mm:ss"]

# Windows exports: ISO with optional fraction and 'Z', or a space and a zero offset.
WINDOWS_TIME_PATTERNS = ["yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]'Z'", "yyyy-MM-dd HH:mm:ss'+00:00'"]


def flow_timestamp(col: Column) -> Column:
    return first_timestamp(strip(col), FLOW_TIME_PATTERNS)


def windows_timestamp(col: Column) -> Column:
    return first_timestamp(strip(col), WINDOWS_TIME_PATTERNS)


def hour_of_day(ts: Column) -> Column:
    """Hour of the UTC time, 12 when there is no time."""
    return F.coalesce(F.hour(ts), F.lit(12)).cast("int")


def is_night(ts: Column) -> Column:
    """1 from 22:00 to 05:59, else 0 (also without a time)."""
    h = F.hour(ts)
    return F.when(ts.isNotNull() & ((h >= 22) | (h <= 5)), 1).otherwise(0).cast("int")


def is_weekend(ts: Column) -> Column:
    """1 on Saturday or Sunday, else 0 (also without a time)."""
    return F.when(F.weekday(ts) >= 5, 1).otherwise(0).cast("int")


def micros(ts: Column) -> Column:
    return F.unix_micros(ts.cast("timestamp"))


def lookup(mapping: dict, key: Column, default=None) -> Column:
    """Literal map lookup with a default; Catalyst folds the map to a constant."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    found = F.try_element_at(F.create_map(*pairs), key)
    return found if default is None else F.coalesce(found, F.lit(default))


def text_or_unknown(col: Column) -> Column:
    """A value for human-readable text: NULL and empty print as ``unknown``."""
    return F.coalesce(F.nullif(col.cast("string"), F.lit("")), F.lit("unknown"))
