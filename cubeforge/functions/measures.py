"""Choosing measures by name and by run-time conditions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cubeforge.functions.text import fold_key

# The two measure groups of the sales cube and the channel names that select them.
MEASURE_GROUPS = {"internet": "Internet Sales", "reseller": "Reseller Sales"}


def channel_to_measure_group(channel: Column | str) -> Column:
    """'Internet Sales' or 'Reseller Sales' from a raw channel, NULL otherwise."""
    folded = fold_key(channel)
    expr = F.lit(None).cast("string")
    for name, group in MEASURE_GROUPS.items():
        expr = F.when(folded == name, F.lit(group)).otherwise(expr)
    return expr


def now_is_positive() -> Column:
    """True when the current time, in seconds since 1970, is positive.

    The clock is converted explicitly; a timestamp is never compared with a
    number directly.
    """
    return F.unix_seconds(F.current_timestamp()) > 0


def channel_from_clock() -> Column:
    """A calculated member naming the channel: 'Internet' while the clock is
    positive (always), else 'Reseller'."""
    return F.when(now_is_positive(), F.lit("Internet")).otherwise(F.lit("Reseller"))


def measure_by_name(name: Column, measures: Mapping[str, Column]) -> Column:
    """Pick one of ``measures`` by a computed name, ignoring case and blanks.

    A NULL name gives NULL; a name that is not a known measure raises an error
    when the row is evaluated.  Nothing is parsed: the choice is a ``CASE``
    over the known names, which Catalyst folds when the name is constant.
    """
    folded = fold_key(name)
    expr = F.raise_error(F.concat(F.lit("unknown measure: "), name))
    for key, value in reversed(list(measures.items())):
        expr = F.when(folded == key.strip().lower(), value).otherwise(expr)
    return F.when(name.isNull(), F.lit(None)).otherwise(expr)
