"""Reading the landed order feed and the existing lookup rows.

The feed is read with a fixed all-text schema selected by column name; nothing
is inferred.  A missing column fails the read before any job runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.text import drop_null_words, trim_space
from ordermill.schema import FEED_BUSINESS, FEED_META, ddl_names

FEED_READ_SCHEMA = ", ".join(
    ["feed_seq bigint", "batch_id bigint", "received_at timestamp_ntz"]
    + [f"{c} string" for c in FEED_BUSINESS]
)

DIM_SCHEMAS = {
    "city_dim": "location_id bigint, city string",
    "cuisine_dim": "cuisine_id bigint, cuisine_name string",
    "route_dim": "route_id bigint, route_name string, route_type string, small_route boolean, bike_friendly boolean",
}


class MissingColumnsError(ValueError):
    """The landed file lacks columns the feed contract requires."""


def table_path(folder: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of landed tables."""
    return os.path.join(folder, f"{name}.parquet")


def _require_columns(spark: SparkSession, path: str, required: list[str]) -> None:
    present = set(spark.read.parquet(path).columns)  # footer only, no data read
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{path} lacks required columns: {', '.join(missing)}")


def read_raw_feed(spark: SparkSession, path: str) -> DataFrame:
    """The feed exactly as landed, with the fixed schema and no value changes.

    Parquet is read by column name.  A headed CSV (path ending in .csv) is read
    with every column as text, quotes escaped by doubling, and its header checked
    for the same columns; the bookkeeping columns are then cast to their types.
    """
    required = FEED_META + FEED_BUSINESS
    if path.lower().endswith(".csv"):
        header = spark.read.option("header", True).csv(path).columns
        missing = [c for c in required if c not in header]
        if missing:
            raise MissingColumnsError(f"{path} lacks required columns: {', '.join(missing)}")
        text = spark.read.option("header", True).option("escape", '"').option("multiLine", True).schema(
            ", ".join(f"`{c}` string" for c in header)).csv(path)
        return text.select(F.col("feed_seq").cast("bigint"), F.col("batch_id").cast("bigint"),
                           F.col("received_at").cast("timestamp_ntz"), *[F.col(c) for c in FEED_BUSINESS])
    _require_columns(spark, path, required)
    return spark.read.schema(FEED_READ_SCHEMA).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it has fewer splits than the cluster has task slots.

    Parsing the feed is CPU-heavy; a feed landed as one small file would
    otherwise parse in a single task.  A large feed already has at least one
    split per slot and is left unshuffled.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def normalize_feed(raw: DataFrame) -> DataFrame:
    """Trim every business value of Unicode white space; blanks and null words become null."""
    trimmed = spread(raw).select(*FEED_META, *[trim_space(F.col(c)).alias(c) for c in FEED_BUSINESS])
    return trimmed.select(*FEED_META, *[drop_null_words(F.col(c)).alias(c) for c in FEED_BUSINESS])


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The landed feed, one row per feed row, business values trimmed and null words nulled."""
    return normalize_feed(read_raw_feed(spark, path))


def read_dim(spark: SparkSession, path: str, name: str) -> DataFrame:
    _require_columns(spark, path, ddl_names(DIM_SCHEMAS[name]))
    return spark.read.schema(DIM_SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    _require_columns(spark, path, ddl_names(ddl))
    return spark.read.schema(ddl).parquet(path)
