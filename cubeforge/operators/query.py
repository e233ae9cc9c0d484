"""Cube queries put together from levels, measures and filters.

:func:`query_cube` answers what a hand-written job would: which levels the rows
are made of, which measures they show, what is calculated from them, which
members count, and whether empty rows stay.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cubeforge.functions.calendar import semester_of
from cubeforge.functions.text import fold_key
from cubeforge.operators.cube import STORED_MEASURES, attach_cells, cross_members, line_measures, readd_measures
from cubeforge.operators.periods import latest_with_value
from cubeforge.operators.slices import lines_on_days

ORDER_DATE_LEVELS = ["calendar_year", "calendar_semester", "calendar_quarter", "month_number", "full_date"]
# Order-date levels that another one settles.
_SETTLED_BY = {
    "full_date": set(ORDER_DATE_LEVELS), "month_number": {"calendar_semester", "calendar_quarter"},
    "calendar_quarter": {"calendar_semester"},
}
SHIP_DATE_LEVELS = {
    "ship_year": lambda: F.year("ship_date"),
    "ship_semester": lambda: semester_of("ship_date"),
    "ship_quarter": lambda: F.quarter("ship_date"),
    "ship_month": lambda: F.month("ship_date"),
    "ship_date": lambda: F.col("ship_date"),
}
PRODUCT_LEVELS = ["product_key", "product_code", "product_name", "subcategory", "category", "color"]
EMPLOYEE_LEVELS = ["employee_key", "full_name", "title", "department"]
_FOLDED = {"subcategory", "category"}


@dataclass
class Cube:
    """The clean lines and their dimensions."""

    lines: DataFrame
    products: DataFrame
    employees: DataFrame
    calendar: DataFrame


@dataclass
class PreviousPeriod:
    """A calculated measure: ``measure`` one member earlier on the order-date
    levels in the rows (January follows December), all other levels equal."""

    measure: str


@dataclass
class LatestValue:
    """A calculated measure: ``measure`` on the last order date that has a value for it
    in the row.  The date is a column of its own, named after it with ``_date``."""

    measure: str


@dataclass
class PinnedValue:
    """A calculated measure: ``measure`` at listed ``members`` of some levels, whatever
    the row says about them, all other levels equal."""

    measure: str
    members: Mapping[str, Sequence]


def _dimensions(cube: Cube) -> dict[str, tuple[DataFrame, list[str]]]:
    """The key of each dimension in the fact, its members and its levels."""
    products = cube.products.select(*[
        (fold_key(c) if c in _FOLDED else F.col(c)).alias(c) for c in PRODUCT_LEVELS
    ])
    # the calendar attributes of a ship date need no table
    shipped = cube.calendar.select(F.col("full_date").alias("ship_date")).select(
        *[level().alias(name) for name, level in SHIP_DATE_LEVELS.items()]
    )
    return {
        "product_key": (products, PRODUCT_LEVELS),
        "employee_key": (cube.employees.select(*EMPLOYEE_LEVELS), EMPLOYEE_LEVELS),
        "full_date": (cube.calendar.select(*ORDER_DATE_LEVELS), ORDER_DATE_LEVELS),
        "ship_date": (shipped, list(SHIP_DATE_LEVELS)),
    }


def _is_member(level: str, members: Sequence) -> Column:
    listed = F.col(level).isin([m for m in members if m is not None])
    return F.coalesce(listed, F.lit(False)) | (F.col(level).isNull() & F.lit(None in members))


def _are_members(members: Mapping[str, Sequence]) -> Column:
    return reduce(lambda a, b: a & b, [_is_member(level, wanted) for level, wanted in members.items()], F.lit(True))


def _next_period(calendar: DataFrame, levels: list[str]) -> DataFrame:
    """Each member of the order-date levels beside the next one in time.  The window
    runs over the calendar, whose size does not depend on the fact."""
    starts = calendar.groupBy(*levels).agg(F.min("full_date").alias("_start"))
    later = starts.select(
        F.struct(*levels).alias("_at"), F.lead(F.struct(*levels)).over(Window.orderBy("_start")).alias("_then")
    ).where("_then is not null")
    return later.select(
        *[F.col(f"_at.{c}").alias(f"_at_{c}") for c in levels], *[F.col(f"_then.{c}").alias(f"_then_{c}") for c in levels]
    )


def query_cube(cube: Cube, rows: Sequence[str], measures: Sequence[str] | None = None,
               calculated: Mapping[str, Column | PreviousPeriod | LatestValue | PinnedValue] | None = None,
               members: Mapping[str, Sequence] | None = None, keep_empty: bool = False) -> DataFrame:
    """One row per combination of the levels in ``rows``.

    * ``measures``: stored measures to show; all by default.
    * ``calculated``: further measures by name, each a column expression over
      stored and earlier calculated measures, or a :class:`PreviousPeriod`,
      :class:`LatestValue` or :class:`PinnedValue` of a stored one.
    * ``members``: the members that count, by level; the levels need not be shown.
      Filters on order dates also limit which partitions of a stored fact are read.
    * ``keep_empty``: every combination of members stays; otherwise only rows
      with some value.  Zero is a value.

    A previous period is that of the whole calendar: with the year 2024 alone in
    ``members``, its row still shows 2023 as the year before.

    Lines outside the calendar count nowhere; lines without a ship date, or
    with an unknown product or employee, fall under the NULL member.  Unknown
    level and measure names raise ``ValueError``.
    """
    rows, calculated, members = list(rows), dict(calculated or {}), dict(members or {})
    stored = [name for name, _ in STORED_MEASURES]
    shown = stored if measures is None else list(measures)
    dimensions = _dimensions(cube)
    known = {level for _, levels in dimensions.values() for level in levels}
    pinned = {name: c for name, c in calculated.items() if isinstance(c, PinnedValue)}
    if unknown := [name for name in [*rows, *members, *(c for p in pinned.values() for c in p.members)] if name not in known]:
        raise ValueError(f"unknown levels {unknown}")
    previous = {name: c.measure for name, c in calculated.items() if isinstance(c, PreviousPeriod)}
    latest = {name: c.measure for name, c in calculated.items() if isinstance(c, LatestValue)}
    of_stored = [*shown, *previous.values(), *latest.values(), *(p.measure for p in pinned.values())]
    if unknown := [name for name in of_stored if name not in stored]:
        raise ValueError(f"unknown measures {unknown}")
    if previous and not set(rows) & set(ORDER_DATE_LEVELS):
        raise ValueError("a previous period needs an order-date level in the rows")

    # A filter that narrows the periods shown must wait until each has found the one before.
    settled = set(rows).union(*[_SETTLED_BY.get(level, set()) for level in rows]) & set(ORDER_DATE_LEVELS)
    narrowing = {level: wanted for level, wanted in members.items() if previous and level in settled}
    members = {level: wanted for level, wanted in members.items() if level not in narrowing}
    axes = [*rows, *[level for level in narrowing if level not in rows]]
    periods = [level for level in axes if level in ORDER_DATE_LEVELS]

    needed = {*axes, *members, *(["full_date"] if latest else [])}
    used = {key: [c for c in levels if c in needed] for key, (_, levels) in dimensions.items()}
    keys = [key for key, levels in used.items() if levels or key == "full_date"]
    lines = cube.lines
    if of_dates := {level: wanted for level, wanted in members.items() if level in ORDER_DATE_LEVELS}:
        lines = lines_on_days(lines, cube.calendar.where(_are_members(of_dates)))
    cells = lines.withColumnRenamed("order_date", "full_date").groupBy(*keys).agg(*line_measures())
    for key in keys:
        others = [c for c in cells.columns if c != key]
        table = dimensions[key][0].select(F.col(key).alias("_key"), *used[key])
        joined = cells.withColumnRenamed(key, "_of_fact").join(
            table, F.col("_of_fact") == F.col("_key"), "inner" if key == "full_date" else "left"
        )
        cells = joined.select(*others, *used[key])
    facts = cells.where(_are_members(members))
    cells = facts.groupBy(*axes).agg(*readd_measures())

    if keep_empty and rows:
        grids = []
        for key in keys:
            axis = dimensions[key][0].where(_are_members({c: members[c] for c in used[key] if c in members}))
            if levels := [c for c in used[key] if c in axes]:
                grids.append(axis.select(*levels).distinct())
        grid = reduce(cross_members, grids).select(*axes)
        cells = attach_cells(grid.unionByName(cells.select(*axes)).distinct(), cells, axes)

    if previous:
        moves = _next_period(cube.calendar, periods)
        moved = cells.join(moves, [F.col(c).eqNullSafe(F.col(f"_at_{c}")) for c in periods]).select(
            *[F.col(f"_then_{c}").alias(c) if c in periods else F.col(c) for c in axes],
            *[F.col(measure).alias(name) for name, measure in previous.items()],
        )
        cells = cells.unionByName(moved, allowMissingColumns=True).groupBy(*axes).agg(
            *[F.max(c).alias(c) for c in [*stored, *previous]]
        ).where(_are_members(narrowing))
    if latest:
        by_day = facts.groupBy(*{*axes, "full_date"}).agg(*readd_measures())
        day = by_day.withColumn("_day", F.col("full_date"))
        for name, measure in latest.items():
            found = latest_with_value(day.select(*axes, "_day", F.col(measure).alias(name)), "_day", name, axes)
            cells = attach_cells(cells, found.withColumnRenamed("_day", f"{name}_date"), axes)
    for name, pin in pinned.items():
        cells = _with_pinned(cube, cells, name, pin, rows, {**members, **narrowing})
    for name, value in calculated.items():
        if isinstance(value, Column):
            cells = cells.withColumn(name, value)
    values = [*shown, *(c for name in calculated for c in ([name, f"{name}_date"] if name in latest else [name]))]
    result = cells.select(*rows, *values)
    return result if keep_empty else result.where(F.coalesce(*[F.col(c).cast("string") for c in values]).isNotNull())


def _with_pinned(cube: Cube, cells: DataFrame, name: str, pin: PinnedValue, rows: list[str],
                 members: Mapping[str, Sequence]) -> DataFrame:
    """``cells`` with the pinned measure, found by a cube query of its own over the
    levels that are not pinned, which also replaces filters on the pinned ones."""
    settled = set(pin.members).union(*[_SETTLED_BY.get(level, set()) for level in pin.members])
    left = [level for level in rows if level not in settled]
    others = {level: wanted for level, wanted in members.items() if level not in settled}
    value = query_cube(cube, left, [pin.measure], members={**others, **pin.members}).withColumnRenamed(pin.measure, name)
    return attach_cells(cells, value, left)
