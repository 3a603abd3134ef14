"""Numbering rows in sorted order without sorting any group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.joins import sized
from ordermill.sources.store import materialize

_PARTITION_SHIFT = 33  # monotonically_increasing_id holds the partition above these bits


def number_rows(rows: DataFrame, within: list[str], order: list[str | Column]) -> DataFrame:
    """Add `place`, the position of each row in its group from 0, and `group_rows`, the size of the group.

    Groups are rows with equal `within` columns, which must not be null.  The
    rows are sorted by range, so a group of any size is spread over many tasks.
    Each task's share of a group is counted, and what comes before it is added
    to the row's position in the task.  Rows that tie in `order` get different
    places in no set order.  `rows` is read twice, so pass a stored table.
    """
    keys = [F.col(c) for c in within] + [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id())
    ranged = materialize(ranged.withColumn("_part", F.shiftright("_row", _PARTITION_SHIFT)), "ranked")
    shares = ranged.groupBy(*within, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    group = Window.partitionBy(*within)
    before = F.sum("_n").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    shares = shares.select(*within, "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"),
                           F.sum("_n").over(group).alias("group_rows"))
    return (ranged.join(sized(materialize(shares, "ranked")), [*within, "_part"])
            .select(*rows.columns, (F.col("_row") + F.col("_shift")).alias("place"), "group_rows"))
