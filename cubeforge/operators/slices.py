"""Reading only the partitions of a stored fact that a slice can touch.

The clean fact is partitioned by order year.  A filter on the year alone prunes
folders when the query is planned; a filter on any other calendar attribute does not,
since the fact holds none of them.  Joined to the calendar days that satisfy the
filter, on the date *and* the partition column, the fact is pruned at run time: Spark
collects the days' years first and lists no other folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lines_on_days(lines: DataFrame, days: DataFrame) -> DataFrame:
    """The clean ``lines`` ordered on one of ``days(full_date)``, usually a calendar
    with filters on its attributes.

    Lines without an order date match no day; repeated days repeat no line.
    """
    on = days.select(F.col("full_date").alias("_day"), F.year("full_date").alias("_year"))
    return lines.join(on, (F.col("order_date") == F.col("_day")) & (F.col("order_year") == F.col("_year")), "left_semi")
