"""cubeforge: dimensional analytics and set-based table maintenance on Spark.

The package answers cube questions (hierarchy rollups, latest and previous
periods, calculated measures, dense and sparse grids, cross-tabs, role-based
views) over a star schema, maintains partitioned facts and summary tables, and
offers positional access and conflict-checked batch edits on ordinary tables.
Every operator is a function from DataFrames to DataFrames built from Spark's
public DataFrame API, so Catalyst plans, prunes and distributes the work.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
