"""Runnable jobs: each takes a Spark session and the folder of landed tables.

The folder holds ``order_feed``, ``city_dim``, ``cuisine_dim``, ``route_dim``,
``load_batches`` and ``change_requests`` as Parquet.  Reports run on the
warehouse loaded from that folder: the first job that needs it loads and
publishes it under the shared checkpoint folder, keyed by a fingerprint of the
input files, and later jobs open the published snapshot instead of loading
again.
"""

from __future__ import annotations

import functools
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.clean import Lookups
from ordermill.plans.warehouse import Warehouse, WarehouseStore, load_feed
from ordermill.sources.feed import read_dim, read_feed, read_table, table_path
from ordermill.sources.store import checkpoint_root

LOAD_BATCHES_SCHEMA = "attempt_id bigint, batch_id bigint, status string, started_at timestamp_ntz, finished_at timestamp_ntz"
CHANGE_REQUESTS_SCHEMA = ("request_id bigint, entity string, action string, old_key string, new_key string, "
                          "requested_at timestamp_ntz")


def feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, table_path(folder, "order_feed"))


def dims(spark: SparkSession, folder: str) -> Lookups:
    return Lookups(*[read_dim(spark, table_path(folder, n), n) for n in ("city_dim", "cuisine_dim", "route_dim")])


def load_batches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "load_batches"), LOAD_BATCHES_SCHEMA)


def change_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "change_requests"), CHANGE_REQUESTS_SCHEMA)


def input_fingerprint(spark: SparkSession, folder: str, names: tuple[str, ...]) -> str:
    """Hash of the input files' paths, sizes and modification times (metadata only)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    h = hashlib.sha256()
    for n in names:
        p = jvm.org.apache.hadoop.fs.Path(table_path(folder, n))
        fs = p.getFileSystem(conf)
        qualified = fs.makeQualified(p)
        found, entries = fs.listFiles(qualified, True), []
        while found.hasNext():
            st = found.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}\n")
        h.update("".join(sorted(entries)).encode())
    return h.hexdigest()[:24]


def home(spark: SparkSession, folder: str, job: str) -> str:
    """Lasting place of a job's state for one folder of landed tables: a later run goes on from there."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path)
    key = hashlib.sha256(path.toString().encode()).hexdigest()[:24]
    return os.path.join(checkpoint_root(spark), "ordermill", "jobs", key, job)


@functools.lru_cache(maxsize=1)
def code_fingerprint() -> str:
    """Hash of this library's source, so a snapshot built by other code is never reused."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    h = hashlib.sha256()
    for dirpath, _, names in sorted(os.walk(root)):
        for name in sorted(n for n in names if n.endswith(".py")):
            with open(os.path.join(dirpath, name), "rb") as fh:
                h.update(fh.read())
    return h.hexdigest()[:12]


def warehouse_root(spark: SparkSession, folder: str) -> str:
    key = input_fingerprint(spark, folder, ("order_feed", "city_dim", "cuisine_dim", "route_dim"))
    return os.path.join(checkpoint_root(spark), "ordermill", "warehouse", f"{key}-{code_fingerprint()}")


def warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse loaded from `folder`'s feed, loading and publishing it on first use."""
    store = WarehouseStore(spark, warehouse_root(spark, folder))
    current = store.open()
    if current is None:
        current = load_feed(store, feed(spark, folder), dims(spark, folder)).warehouse
    return current
