"""The feed reads the same from a headed CSV as from Parquet, and a missing column fails the read."""

import tempfile

import pytest

from helpers import rows
from ordermill.sources.feed import MissingColumnsError, read_feed, read_raw_feed, table_path


def test_csv_feed_reads_like_parquet(spark, small_dir):
    raw = read_raw_feed(spark, table_path(small_dir, "order_feed"))
    folder = tempfile.mkdtemp(prefix="csv-feed-")
    raw.coalesce(1).write.option("header", True).option("escape", '"').csv(f"{folder}/out")
    part = [p for p in __import__("os").listdir(f"{folder}/out") if p.endswith(".csv")][0]
    csv_path = f"{folder}/out/{part}"
    assert rows(read_feed(spark, csv_path)) == rows(read_feed(spark, table_path(small_dir, "order_feed")))


def test_missing_column_fails(spark, small_dir):
    raw = read_raw_feed(spark, table_path(small_dir, "order_feed")).drop("food_condition")
    folder = tempfile.mkdtemp(prefix="short-feed-")
    raw.write.parquet(f"{folder}/order_feed.parquet")
    with pytest.raises(MissingColumnsError):
        read_feed(spark, f"{folder}/order_feed.parquet")
