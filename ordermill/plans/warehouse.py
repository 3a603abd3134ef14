"""The warehouse: nine tables published as atomic, append-only snapshots.

Layout under a warehouse root (any Hadoop-compatible path):

    segments/<load id>/<table>/     Parquet rows one load added to one table;
                                    tables with rows for each order have a folder
                                    in there for each bucket of order ids
    manifests/<snapshot id>.json    the segment folders making up a snapshot
    _CURRENT                        id of the published snapshot

A load writes only its new rows as fresh segments, audits keys against the
published snapshot, then writes a manifest and swaps ``_CURRENT`` in one
rename.  A run that fails before the swap leaves the published snapshot as it
was; its segment folders are simply never referenced.  Readers open the
snapshot ``_CURRENT`` names and see whole loads only.

A manifest lists the buckets' folders one by one.  A change to some orders
rewrites their buckets and keeps the folders of all others.
"""

from __future__ import annotations

import json
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import normalize as N
from ordermill.operators.changes import Changed
from ordermill.operators.clean import Lookups, apply_spellings, candidate_rows, cleaning_counts
from ordermill.operators.clean import (first_row_per_key, fixed_spellings, label_values, reject_rows, spelling_map,
                                       stage_feed)
from ordermill.operators.integrity import doubtful_orders, new_key_conflicts, new_orphans
from ordermill.schema import TABLE_NAMES, TABLE_SCHEMAS
from ordermill.sources import files
from ordermill.sources.store import materialize

# Tables kept beside the nine: rejected rows, label spellings and per-load cleaning counts.
REJECTS = "rejects"
LABELS = "labels"
CLEANING = "cleaning_report"
ORDER_FACTS = "order_facts"
# The clean feed rows of all loads, as they were loaded; later changes to stored orders leave them as they are.
CLEAN_ROWS = "clean_rows"
# One row per order: the order left-joined to its delivery (with route name and type) and feedback.
ORDER_FACTS_SCHEMA = (
    "order_id string, customer_id string, restaurant_id int, order_time timestamp_ntz, order_value decimal(10,2), "
    "delivery_method string, delivery_time timestamp_ntz, delivery_distance decimal(8,2), "
    "delivery_delay decimal(8,2), traffic_condition string, weather_condition string, route_id bigint, "
    "route_efficiency decimal(8,4), traffic_avoidance boolean, route_name string, route_type string, "
    "customer_rating int, customer_satisfaction int, food_temperature string, food_freshness int, "
    "packaging_quality int, food_condition string, has_delivery boolean, has_feedback boolean"
)
SIDE_SCHEMAS = {
    ORDER_FACTS: ORDER_FACTS_SCHEMA,
    REJECTS: "feed_seq bigint, order_id string, column_name string, rule string",
    LABELS: "column_name string, fold string, label string",
    CLEANING: "load_id string, rows_in bigint, dropped_missing_keys bigint, rejected bigint, "
              "dropped_duplicates bigint, rows_out bigint",
}
ALL_SCHEMAS = {**TABLE_SCHEMAS, **SIDE_SCHEMAS}
# Tables with rows for each order.
ORDER_TABLES = ["orders", "order_items", "deliveries", "feedback"]
BUCKETED = [*ORDER_TABLES, ORDER_FACTS]
MIN_BUCKETS = 16
ROWS_PER_BUCKET = 500_000  # of the feed that the first load reads; later loads keep its buckets
WRITERS = 4  # tables that a load writes at the same time

# Key each table is appended by: a stored row with the same key always wins.
APPEND_KEYS = {
    "locations": ["location_id"], "cuisines": ["cuisine_id"], "routes": ["route_id"],
    "restaurants": ["restaurant_id"], "customers": ["customer_id"], "orders": ["order_id"],
    "order_items": ["order_id", "food_item"], "deliveries": ["order_id"], "feedback": ["order_id"],
    REJECTS: ["feed_seq"], LABELS: ["column_name", "fold"], ORDER_FACTS: ["order_id"],
}


class IntegrityError(RuntimeError):
    """The audit found duplicate keys or orphan foreign keys; nothing was published."""


@dataclass
class Warehouse:
    """The nine tables (and side tables) of one published snapshot."""

    tables: dict[str, DataFrame]
    snapshot_id: str | None = None
    manifest: dict = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    @property
    def core(self) -> dict[str, DataFrame]:
        return {t: self.tables[t] for t in TABLE_NAMES}

    def lookups(self) -> Lookups:
        return Lookups(self["locations"], self["cuisines"], self["routes"])

    @property
    def batches(self) -> dict[int, int | None]:
        """Feed batches the snapshot holds, with the orders each added (none where several were loaded at once)."""
        return {int(b): n for b, n in self.manifest.get("note", {}).get("batches", {}).items()}

    @property
    def held(self) -> dict[int, tuple[int, int]]:
        """For each feed batch the snapshot holds: how many rows of it were read, and the last one's feed_seq."""
        return {int(b): tuple(h) for b, h in self.manifest.get("note", {}).get("held", {}).items()}

    @property
    def buckets(self) -> int:
        return self.manifest["note"]["buckets"]

    @property
    def has_facts(self) -> bool:
        """The snapshot maintains order_facts in step with orders, deliveries, routes and feedback."""
        return bool(self.manifest.get("note", {}).get("order_facts"))


def empty_frame(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], ALL_SCHEMAS[table])


def bucket_of(order_id: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(order_id), F.lit(buckets)).cast("int")


def in_buckets(folders: list[str], buckets: set[int]) -> list[str]:
    """Those of a table's folders that belong to the given buckets."""
    return [f for f in folders if int(f.rsplit("=", 1)[1]) in buckets]


def read_segments(spark: SparkSession, table: str, folders: list[str]) -> DataFrame:
    if not folders:
        return empty_frame(spark, table)
    return spark.read.schema(ALL_SCHEMAS[table]).parquet(*folders)


class WarehouseStore:
    """Reads and publishes warehouse snapshots under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def current_id(self) -> str | None:
        pointer = self._path("_CURRENT")
        if not files.exists(self.spark, pointer):
            return None
        return files.read_text(self.spark, pointer).strip() or None

    def manifest(self, snapshot_id: str) -> dict:
        return json.loads(files.read_text(self.spark, self._path("manifests", f"{snapshot_id}.json")))

    def open(self, snapshot_id: str | None = None) -> Warehouse | None:
        snapshot_id = snapshot_id or self.current_id()
        if snapshot_id is None:
            return None
        m = self.manifest(snapshot_id)
        tables = {t: read_segments(self.spark, t, m["tables"].get(t, [])) for t in ALL_SCHEMAS}
        for t, segs in m["tables"].items():
            if t not in tables and segs:
                tables[t] = self.spark.read.parquet(*segs)
        return Warehouse(tables, snapshot_id, m)

    def write_segment(self, load_id: str, table: str, df: DataFrame, buckets: int) -> list[str]:
        """Write rows of one table and return their folders; rows of one bucket should lie together."""
        path = self._path("segments", load_id, table)
        if table not in BUCKETED:
            df.write.mode("errorifexists").parquet(path)
            return [path]
        df.withColumn("bucket", bucket_of(F.col("order_id"), buckets)).write.partitionBy("bucket").parquet(path)
        return files.subfolders(self.spark, path)

    def publish(self, load_id: str, segments: dict[str, list[str]], base: Warehouse | None,
                replaced: frozenset[str] = frozenset(), note: dict | None = None) -> str:
        """Write a manifest and swap _CURRENT.

        Tables in `replaced` consist of the new segments only; every other table
        keeps the base snapshot's segments and gains the new ones.
        """
        names = set(ALL_SCHEMAS) | set(segments) | set(base.manifest["tables"] if base is not None else [])
        tables = {t: list(base.manifest["tables"].get(t, [])) if base is not None else [] for t in names}
        for t, segs in segments.items():
            tables[t] = list(segs) if t in replaced else tables[t] + list(segs)
        kept = base.manifest.get("note", {}) if base is not None else {}
        manifest = {"snapshot_id": load_id, "parent": base.snapshot_id if base else None,
                    "tables": tables, "note": kept | (note or {})}
        files.write_text(self.spark, self._path("manifests", f"{load_id}.json"), json.dumps(manifest))
        files.replace_atomically(self.spark, self._path("_CURRENT"), load_id)
        return load_id


def new_load_id() -> str:
    return uuid.uuid4().hex


def append_only(new: DataFrame, old: DataFrame | None, keys: list[str]) -> DataFrame:
    """New rows whose key is not stored yet: stored rows always win."""
    if old is None:
        return new
    return new.join(old.select(*keys), keys, "left_anti")


def clean_with_spellings(staged: DataFrame, lookups: Lookups, known: DataFrame | None,
                         stored: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Clean feed rows (from a staged feed) and the spelling map used for their labels.

    Rows of orders that are `stored` already are resends and leave first.
    """
    candidates = candidate_rows(staged)
    if stored is not None:
        candidates = candidates.join(stored.select("order_id"), "order_id", "left_anti").select(*candidates.columns)
    winners = materialize(first_row_per_key(candidates, "order_id"))
    values = materialize(label_values(winners))
    spellings = materialize(spelling_map(values, fixed_spellings(lookups, known)))
    return apply_spellings(winners, spellings, values), spellings


def build_tables(clean: DataFrame, lookups: Lookups, by_batch: bool = False) -> dict[str, DataFrame]:
    """The nine tables from clean rows, starting from the given lookup members.

    Lookups are materialized first: they are small, and each of them feeds a
    broadcast join into a larger table.  With `by_batch`, their new members get
    the ids that they get when the batches are loaded one at a time.
    """
    locations = materialize(N.build_locations(clean, lookups.city_dim, by_batch))
    cuisines = materialize(N.build_cuisines(clean, lookups.cuisine_dim, by_batch))
    routes = materialize(N.build_routes(clean, lookups.route_dim, by_batch))
    return {
        "locations": locations,
        "cuisines": cuisines,
        "routes": routes,
        "restaurants": N.build_restaurants(clean),
        "customers": N.build_customers(clean, locations, cuisines),
        "orders": N.build_orders(clean),
        "order_items": N.build_order_items(clean),
        "deliveries": N.build_deliveries(clean, routes),
        "feedback": N.build_feedback(clean),
    }


def facts_from_tables(t: dict[str, DataFrame]) -> DataFrame:
    """order_facts by joining the tables: orders left-joined to deliveries, routes and feedback."""
    from ordermill.operators.joins import sized

    deliveries = t["deliveries"].join(sized(t["routes"].select("route_id", "route_name", "route_type")),
                                      "route_id", "left").withColumn("has_delivery", F.lit(True))
    feedback = t["feedback"].withColumn("has_feedback", F.lit(True))
    out = t["orders"].join(deliveries, "order_id", "left").join(feedback, "order_id", "left")
    return N.conform_to(out.fillna(False, ["has_delivery", "has_feedback"]), ORDER_FACTS_SCHEMA)


def facts_from_clean(clean: DataFrame, routes: DataFrame) -> DataFrame:
    """order_facts for the orders of one load, straight from their clean rows.

    Each clean row yields exactly one order, one delivery and one feedback row,
    so their join is a projection of the clean rows (with the not-null
    defaults) plus a broadcast route lookup: no shuffle.
    """
    from ordermill.operators.joins import sized

    r = routes.select(F.col("route_name").alias("route_taken"), "route_id", "route_name", "route_type")
    rows = clean.drop("route_type").join(sized(r), "route_taken", "left").select(
        "*", F.coalesce(F.col("order_value"), F.lit(0).cast("decimal(10,2)")).alias("_value"),
        F.coalesce(F.col("delivery_method"), F.lit("unknown")).alias("_method"),
        F.lit(True).alias("has_delivery"), F.lit(True).alias("has_feedback"))
    rows = rows.drop("order_value", "delivery_method").withColumnRenamed("_value", "order_value") \
        .withColumnRenamed("_method", "delivery_method")
    return N.conform_to(rows, ORDER_FACTS_SCHEMA)


def dims_as_lookups(dims: Lookups) -> Lookups:
    return Lookups(N.conform(dims.city_dim, "locations"), N.conform(dims.cuisine_dim, "cuisines"),
                   N.conform(dims.route_dim, "routes"))


def examples(breaches: DataFrame) -> list[Row]:
    """The first few breaches of an audit.

    A plain limit has Spark search one partition, then a few more, and so on,
    which leaves most cores idle where there are no breaches.  Sorted ones are
    searched for in all partitions at once.
    """
    return breaches.orderBy(*breaches.columns).limit(5).collect()


def audit_new_rows(new: dict[str, DataFrame], old: dict[str, DataFrame] | None) -> None:
    """Raise IntegrityError if appending `new` would duplicate a key or orphan a foreign key.

    A load brings one row for each order to each of the ORDER_TABLES.  Where one pass over them confirms it, their keys
    are sound, and only those of the other tables are compared one by one.
    """
    sound = doubtful_orders([new[t] for t in ORDER_TABLES]).count() == 0
    keyed = {t: df for t, df in new.items() if not (sound and t in ORDER_TABLES)}
    with ThreadPoolExecutor(WRITERS) as pool:
        dupes, orphan_rows = pool.map(examples, [
            new_key_conflicts(keyed, old), new_orphans(new, old, frozenset({"orders"} if sound else ()))])
    if dupes or orphan_rows:
        raise IntegrityError(f"load refused: duplicate keys {dupes}, orphan foreign keys {orphan_rows}")


@dataclass
class LoadResult:
    snapshot_id: str
    warehouse: Warehouse


def load_feed(store: WarehouseStore, feed: DataFrame, dims: Lookups, derived=None,
              batches: dict[int, tuple[int, int]] | None = None, by_batch: bool = False) -> LoadResult:
    """Load feed rows onto the published snapshot (or onto the lookup rows if there is none).

    Insert-only: stored rows, ids and spellings always win; a feed already
    loaded adds nothing.  Rejected rows go to the rejects table.  The new rows
    are audited against the snapshot before one atomic publish.

    `derived(new_clean_rows, base)` may return further tables computed from the
    newly stored clean rows, as {name: (frame, replace)}; they are written and
    published in the same commit, so they can never drift from the tables.
    `batches` tells which feed batches the rows are from, for the snapshot's
    record: how many rows each has by now, and the last one's feed_seq.  With
    `by_batch`, lookup ids and the record are as if each had been loaded alone.
    """
    spark = store.spark
    base = store.open()
    old = base.tables if base is not None else None
    lookups = base.lookups() if base is not None else dims_as_lookups(dims)
    known = base[LABELS] if base is not None else None

    staged = stage_feed(feed)
    clean, spellings = clean_with_spellings(staged, lookups, known, old["orders"] if old else None)
    buckets = base.buckets if base is not None else max(MIN_BUCKETS, staged.count() // ROWS_PER_BUCKET)
    load_id = new_load_id()
    clean_folders = store.write_segment(load_id, CLEAN_ROWS, clean.repartition(bucket_of(F.col("order_id"), buckets)), buckets)
    clean = spark.read.schema(clean.schema).parquet(*clean_folders)
    built = build_tables(clean, lookups, by_batch)

    # All orders left are new, so only the other tables are compared with stored rows.
    new = {t: append_only(df, old[t] if old and t not in ORDER_TABLES else None, APPEND_KEYS[t]) for t, df in built.items()}
    if base is None:
        # The first load also stores the existing lookup rows themselves.
        new.update({t: built[t] for t in ("locations", "cuisines", "routes")})
    new[REJECTS] = append_only(reject_rows(staged), old[REJECTS] if old else None, APPEND_KEYS[REJECTS])
    new[LABELS] = append_only(spellings, old[LABELS] if old else None, APPEND_KEYS[LABELS])
    new[CLEANING] = cleaning_counts(staged).select(F.lit(load_id).alias("load_id"), "*")
    facts_kept = base is None or base.has_facts
    if facts_kept:
        new[ORDER_FACTS] = facts_from_clean(clean, built["routes"])
    replaced = set()
    if derived is not None:
        for name, (frame, replace) in derived(clean, base).items():
            new[name] = frame
            if replace:
                replaced.add(name)

    with ThreadPoolExecutor(WRITERS) as pool:
        segments = dict(zip(new, pool.map(lambda t: store.write_segment(load_id, t, new[t], buckets), new)))
    segments[CLEAN_ROWS] = clean_folders
    new = {t: read_segments(spark, t, segments[t]) for t in TABLE_NAMES}
    audit_new_rows(new, {t: old[t] for t in TABLE_NAMES if t not in ORDER_TABLES} if old else None)
    note = {"order_facts": facts_kept, "buckets": buckets}
    if batches:
        each = by_batch or len(batches) == 1
        added = {r.batch_id: r["count"] for r in clean.groupBy("batch_id").count().collect()} if each else {}
        before = base.batches if base is not None else {}
        note["batches"] = before | {b: added.get(b, 0) + (before.get(b) or 0) if each else None for b in batches}
        note["held"] = (base.held if base is not None else {}) | batches
    snapshot_id = store.publish(load_id, segments, base, replaced=frozenset(replaced), note=note)
    return LoadResult(snapshot_id, store.open(snapshot_id))


def table_row_counts(warehouse: Warehouse) -> DataFrame:
    """table_name, n_rows for the nine tables, counted in one job per table and unioned."""
    parts = [warehouse[t].agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(t).alias("table_name"), "n_rows")
             for t in TABLE_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fork(base: Warehouse, store: WarehouseStore) -> Warehouse:
    """Start `store` from `base`'s snapshot without copying data: the first manifest lists base's segments."""
    load_id = new_load_id()
    segments = {t: list(base.manifest["tables"].get(t, [])) for t in ALL_SCHEMAS}
    store.publish(load_id, segments, None, replaced=frozenset(ALL_SCHEMAS),
                  note=base.manifest["note"] | {"forked_from": base.snapshot_id})
    return store.open(load_id)


def publish_changes(store: WarehouseStore, base: Warehouse, changed: Changed) -> Warehouse:
    """Write what changed as new segments, audit keys on the result, and publish it in one commit.

    Of the tables with rows for each order, only the buckets of touched orders are read and written.
    """
    from ordermill.operators.integrity import check_foreign_keys, check_unique_keys

    spark, load_id, folders = store.spark, new_load_id(), {t: base.manifest["tables"][t] for t in ALL_SCHEMAS}
    key = bucket_of(F.col("order_id"), base.buckets)
    touched = {t: {r[0] for r in ids.select(key).distinct().collect()} for t, ids in changed.touched.items()}
    part = changed.apply(base.core | {t: read_segments(spark, t, in_buckets(folders[t], touched.get(t, set()))) for t in ORDER_TABLES})
    others = [t for t, df in changed.items() if t not in ORDER_TABLES and df is not base.tables[t]]
    for t in [t for t in ORDER_TABLES if touched.get(t)] + others:
        kept = [f for f in folders[t] if f not in in_buckets(folders[t], touched[t])] if t in ORDER_TABLES else []
        rows = part[t].repartition(key) if t in ORDER_TABLES else part[t]
        folders[t] = kept + store.write_segment(load_id, t, rows, base.buckets)
    again = set().union(*touched.values())
    near = {t: read_segments(spark, t, in_buckets(folders[t], again) if t in ORDER_TABLES else folders[t]) for t in TABLE_NAMES}
    if base.has_facts and again:
        kept = [f for f in folders[ORDER_FACTS] if f not in in_buckets(folders[ORDER_FACTS], again)]
        facts = facts_from_tables(near).repartition(key)
        folders[ORDER_FACTS] = kept + store.write_segment(load_id, ORDER_FACTS, facts, base.buckets)
    # Equal keys share a bucket.  Parents that went may be missed by any order.
    dupes = examples(check_unique_keys(near))
    orphan_rows = examples(check_foreign_keys({t: read_segments(spark, t, folders[t]) for t in TABLE_NAMES} if others else near))
    if dupes or orphan_rows:
        raise IntegrityError(f"change refused: duplicate keys {dupes}, orphan foreign keys {orphan_rows}")
    return store.open(store.publish(load_id, folders, base, replaced=frozenset(folders)))
