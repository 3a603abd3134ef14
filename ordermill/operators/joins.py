"""Joins against lookup-sized tables.

A side is broadcast only after its row count has been measured and found under
a limit; beyond it the join is left to Spark's shuffle join (with adaptive
skew handling).  Lookups that grow with the data, such as label spellings of
free-text columns, take the shuffle path automatically when they get large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Conf key and default for the largest row count this library broadcasts.
BROADCAST_ROWS_CONF = "ordermill.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))


def sized(small: DataFrame) -> DataFrame:
    """Mark `small` for broadcast if its measured row count is under the limit.

    The count is an action, so callers pass a materialized (checkpointed or
    stored) frame; the hint is attached only when the bound holds.
    """
    spark = small.sparkSession
    n = small.count()
    return F.broadcast(small) if n <= broadcast_limit(spark) else small
