"""Copies of the orders sorted by restaurant, customer, time and delay, so that lookups open few files.

Each copy keeps a small table of its files with their lowest and highest key.
A lookup reads only the files whose range it meets.  A load adds sorted files
for its own orders; where changes have rewritten stored orders, or too many
loads have piled up, the copies are sorted anew.
"""

from __future__ import annotations

import json
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.plans.warehouse import ORDER_FACTS, ORDER_FACTS_SCHEMA, Warehouse, read_segments
from ordermill.sources import files

KEYS = {"restaurant": "restaurant_id", "customer": "customer_id", "time": "order_time", "delay": "delivery_delay"}
FILE_ROWS = 25_000
MOST_PARTS = 8


class OrderIndex:
    """The sorted copies under one root folder; a pointer names the parts that belong to the current version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _state(self) -> dict[str, list[str]]:
        pointer = os.path.join(self.root, "_CURRENT")
        return json.loads(files.read_text(self.spark, pointer)) if files.exists(self.spark, pointer) else {"folders": [], "parts": []}

    def refresh(self, w: Warehouse) -> None:
        """Bring the copies up to date with the warehouse, in one commit; without new orders nothing is written."""
        state, folders = self._state(), w.manifest["tables"][ORDER_FACTS]
        new = [f for f in folders if f not in set(state["folders"])]
        rebuilt = set(state["folders"]) - set(folders) or (new and len(state["parts"]) >= MOST_PARTS)
        if not new and not rebuilt:
            return
        part = os.path.join(self.root, uuid.uuid4().hex)
        self._write(read_segments(self.spark, ORDER_FACTS, folders if rebuilt else new), part)
        parts = [part] if rebuilt else [*state["parts"], part]
        files.replace_atomically(self.spark, os.path.join(self.root, "_CURRENT"), json.dumps({"folders": folders, "parts": parts}))

    def _write(self, orders: DataFrame, part: str) -> None:
        n_files = max(1, orders.count() // FILE_ROWS)
        for name, key in KEYS.items():
            ranges = orders.repartitionByRange(n_files, key, "order_id").sortWithinPartitions(key, "order_id")
            ranges.write.option("maxRecordsPerFile", FILE_ROWS).parquet(f"{part}/{name}/orders")
            stored = self.spark.read.schema(ORDER_FACTS_SCHEMA).parquet(f"{part}/{name}/orders")
            stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(
                F.min(key).alias("lowest"), F.max(key).alias("highest"), F.count("*").alias("n_rows")).coalesce(1).write.parquet(f"{part}/{name}/files")

    def find(self, name: str, low: object, high: object = None) -> tuple[DataFrame, int]:
        """Orders whose key lies between low and high (no upper limit if null), and the number of rows in the files to open."""
        key, parts = KEYS[name], self._state()["parts"]
        within = lambda lowest, highest: (F.col(highest) >= F.lit(low)) & (F.lit(True) if high is None else F.col(lowest) <= F.lit(high))
        tables = [self.spark.read.parquet(f"{p}/{name}/files") for p in parts]
        met = reduce(DataFrame.unionByName, tables).where(within("lowest", "highest")).collect() if tables else []
        reader = self.spark.read.schema(ORDER_FACTS_SCHEMA)
        rows = reader.parquet(*(r.file for r in met)) if met else self.spark.createDataFrame([], ORDER_FACTS_SCHEMA)
        return rows.where(within(key, key)), sum(r.n_rows for r in met)


def lookup_report(w: Warehouse, index: OrderIndex, late_minutes: float) -> DataFrame:
    """How much four usual lookups read: the busiest restaurant and customer, the latest day, and late deliveries."""
    orders = w["orders"]
    busiest = lambda key: orders.where(F.col(key).isNotNull()).groupBy(key).count().orderBy(F.desc("count"), key).first()
    restaurant, customer = busiest("restaurant_id"), busiest("customer_id")
    day = orders.agg(F.date_trunc("day", F.max("order_time")).cast("timestamp_ntz")).first()[0]
    asked = {"restaurant": ("restaurant", restaurant and restaurant[0], restaurant and restaurant[0]),
             "customer": ("customer", customer and customer[0], customer and customer[0]),
             "day": ("time", day, None), "late": ("delay", late_minutes, None)}
    n_orders, out = orders.count(), []
    for lookup, (name, low, high) in asked.items():
        found, n_read = index.find(name, low, high) if n_orders else (orders, 0)
        out.append((lookup, n_orders, found.count(), n_read))
    return w["orders"].sparkSession.createDataFrame(out, "lookup string, n_orders bigint, n_found bigint, n_read bigint")
