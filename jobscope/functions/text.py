"""Column expressions for attribute values: flags, integers, text cleaning.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Word characters for whole-name citations: Unicode letters, digits and '_'.
WORD_CLASS = r"\p{L}\p{Nd}_"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def flag(col: Column | str) -> Column:
    """Three-valued flag: exactly 'true' is true, exactly 'false' is false, else null."""
    c = _c(col)
    return F.when(c == "true", F.lit(True)).when(c == "false", F.lit(False)).otherwise(F.lit(None).cast("boolean"))


def flag_true_unless_false(col: Column | str) -> Column:
    """True unless the value is exactly 'false' (absent counts as true)."""
    c = _c(col)
    return F.when(c == "false", F.lit(False)).otherwise(F.lit(True))


def flag_false_unless_true(col: Column | str) -> Column:
    """False unless the value is exactly 'true' (absent counts as false)."""
    c = _c(col)
    return F.when(c == "true", F.lit(True)).otherwise(F.lit(False))


def whole_number(col: Column | str) -> Column:
    """The attribute as an int when it is a whole number, else null (blank, text, overflow)."""
    c = _c(col)
    return F.when(c.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(c).try_cast("int")).otherwise(F.lit(None).cast("int"))


def newlines_to_spaces(col: Column | str) -> Column:
    """Each line feed becomes one space, as the lineage tables store expressions."""
    return F.replace(_c(col), F.lit("\n"), F.lit(" "))


def has_text(col: Column | str) -> Column:
    """Non-null and holding at least one non-white-space character."""
    return F.coalesce(_c(col).rlike(r"(?U)\S"), F.lit(False))


def non_empty(col: Column | str) -> Column:
    """Non-null and not the empty string."""
    c = _c(col)
    return c.isNotNull() & (c != "")


def cites(expression: Column | str, flow: Column | str, column: Column | str) -> Column:
    """True when the expression contains ``flow + '.' + column`` (case-sensitive substring)."""
    e = _c(expression)
    needle = F.concat(_c(flow), F.lit("."), _c(column))
    return F.coalesce(e.contains(needle), F.lit(False))
