"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage code generation
and push no Python onto the executors.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that reads as a decimal number: optional sign, digits, optional fraction, with
# surrounding ASCII white space (space, tab, line feed, carriage return, form feed,
# vertical tab) allowed. Anything else (including 'NA' and empty text) is missing.
# \z anchors at the very end (a Java $ would also match before a final line break).
DECIMAL_TEXT = r"^[ \t\n\r\f\x0B]*([+-]?[0-9]+(\.[0-9]+)?)[ \t\n\r\f\x0B]*\z"


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_from_text(c: str | Column) -> Column:
    """Double read from decimal text, or null when the text is not a decimal number."""
    c = as_col(c)
    return F.when(c.rlike(DECIMAL_TEXT), F.regexp_extract(c, DECIMAL_TEXT, 1).cast("double"))


def int_from_text(c: str | Column) -> Column:
    """Integer read from decimal text, truncated toward zero; null when not a number."""
    return decimal_from_text(c).try_cast("int")


def present(c: str | Column) -> Column:
    """True when the value is neither null nor NaN."""
    c = as_col(c)
    return c.isNotNull() & ~F.isnan(c)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; other values pass through."""
    c = as_col(c)
    return F.when(~F.isnan(c), c)


def missing(c: str | Column, is_floating: bool = True) -> Column:
    """True for null, and for NaN when the column is floating point."""
    c = as_col(c)
    return (c.isNull() | F.isnan(c)) if is_floating else c.isNull()


def recode(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Replace exact text values by their mapped text; other values and null pass through."""
    c = as_col(c)
    expr = None
    for source, target in mapping.items():
        expr = (F.when(c == F.lit(source), F.lit(target)) if expr is None
                else expr.when(c == F.lit(source), F.lit(target)))
    return c if expr is None else expr.otherwise(c)


def lookup_rules(keys: list[str | Column], rules: Mapping[tuple, object],
                 default: Column | None = None) -> Column:
    """One CASE expression giving ``rules[(k1, k2, ...)]`` for the row's key values."""
    key_cols = [as_col(k) for k in keys]
    expr = None
    for key_values, value in rules.items():
        cond = None
        for kc, kv in zip(key_cols, key_values):
            term = kc == F.lit(kv)
            cond = term if cond is None else cond & term
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    if expr is None:
        return default if default is not None else F.lit(None)
    return expr.otherwise(default) if default is not None else expr


def flag(condition: Column) -> Column:
    """1 when the condition holds, else 0 (a null condition gives 0)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def threshold(score: str | Column, cutoff: float = 0.5) -> Column:
    """1 when the score, cast to float, is strictly above ``cutoff``; else 0 (null gives 0)."""
    return flag(as_col(score).cast("float") > F.lit(cutoff))


def text_of(c: str | Column) -> Column:
    """Value as text; numbers in plain decimal form such as '2008'."""
    return as_col(c).cast("string")
