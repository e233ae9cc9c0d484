"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_key(column: Column | str) -> Column:
    """Trim surrounding white space and lower-case; NULL stays NULL.

    Used wherever a name is compared without regard to case or stray blanks:
    channels, categories, role names, fetch and edit kinds.
    """
    return F.lower(strip_blanks(column))


def strip_blanks(column: Column | str) -> Column:
    """Remove white space (any Unicode space, tabs, line breaks) around a
    value; NULL stays NULL."""
    c = F.col(column) if isinstance(column, str) else column
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def name_matches(column: Column | str, name: str) -> Column:
    """True where ``column`` equals ``name`` after folding both."""
    return fold_key(column) == name.strip().lower()


def append_suffix(column: Column | str, suffix: str) -> Column:
    """String concatenation as a SQL ``+`` on text does it: NULL in, NULL out."""
    c = F.col(column) if isinstance(column, str) else column
    return F.concat(c, F.lit(suffix))
