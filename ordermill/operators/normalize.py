"""Normalizing clean feed rows into the nine warehouse tables.

Lookups (locations, cuisines, routes) keep every existing member and id; new
names get the next ids after the current maximum, in code-point order of the
name.  Lookups are
small and are joined by broadcast after their size is measured; the
order-grain tables are plain projections of the clean rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.text import fold_label
from ordermill.operators.clean import first_row_per_key
from ordermill.operators.joins import sized
from ordermill.schema import TABLE_SCHEMAS, ddl_columns, ddl_names
from ordermill.sources.store import materialize


@dataclass(frozen=True)
class LookupSpec:
    table: str
    id_col: str
    name_col: str
    feed_col: str


LOCATIONS = LookupSpec("locations", "location_id", "city", "location")
CUISINES = LookupSpec("cuisines", "cuisine_id", "cuisine_name", "preferred_cuisine")
ROUTES = LookupSpec("routes", "route_id", "route_name", "route_taken")
LOOKUP_SPECS = [LOCATIONS, CUISINES, ROUTES]


def columns_of(table: str) -> list[str]:
    return ddl_names(TABLE_SCHEMAS[table])


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast to the table's declared columns and types."""
    return conform_to(df, TABLE_SCHEMAS[table])


def conform_to(df: DataFrame, ddl: str) -> DataFrame:
    """Select and cast to the columns and types of a DDL column list."""
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in ddl_columns(ddl)])


def new_lookup_members(clean: DataFrame, existing: DataFrame, spec: LookupSpec, by_batch: bool = False) -> DataFrame:
    """Names in the clean rows that fold to no existing member, with the batch that brings them first if asked for.

    The distinct names are stored before they are folded, as Spark would otherwise fold the name of every row.
    """
    batch = F.min("batch_id") if by_batch else F.min(F.lit(0))
    names = materialize(clean.where(F.col(spec.feed_col).isNotNull()).groupBy(F.col(spec.feed_col).alias("name")).agg(batch.alias("batch")), "names")
    known = existing.select(fold_label(F.col(spec.name_col)).alias("_fold"))
    fresh = names.withColumn("_fold", fold_label(F.col("name"))).join(sized(known), "_fold", "left_anti")
    return fresh.select("name", "batch")


def assign_ids(existing: DataFrame, fresh: DataFrame, spec: LookupSpec) -> DataFrame:
    """New members numbered from max(existing id) + 1.

    Ordered by batch, then by name in code-point order.  The window spans only the new names of one lookup, a set
    bounded by the distinct spellings, not by the rows.
    """
    start = existing.agg(F.max(spec.id_col)).first()[0] or 0
    numbered = fresh.withColumn("_rn", F.row_number().over(Window.orderBy("batch", "name")))
    return numbered.select(
        (F.lit(start) + F.col("_rn")).cast("bigint").alias(spec.id_col), F.col("name").alias(spec.name_col))


def build_lookup(clean: DataFrame, existing: DataFrame, spec: LookupSpec, by_batch: bool = False) -> DataFrame:
    """Existing members unchanged plus new names with the next ids (locations, cuisines)."""
    fresh = assign_ids(existing, new_lookup_members(clean, existing, spec, by_batch), spec)
    return existing.select(spec.id_col, spec.name_col).unionByName(fresh.select(spec.id_col, spec.name_col))


def build_locations(clean: DataFrame, city_dim: DataFrame, by_batch: bool = False) -> DataFrame:
    return conform(build_lookup(clean, city_dim, LOCATIONS, by_batch), "locations")


def build_cuisines(clean: DataFrame, cuisine_dim: DataFrame, by_batch: bool = False) -> DataFrame:
    return conform(build_lookup(clean, cuisine_dim, CUISINES, by_batch), "cuisines")


def build_routes(clean: DataFrame, route_dim: DataFrame, by_batch: bool = False) -> DataFrame:
    """Existing routes unchanged; a new route takes type and flags from its first clean row.

    A null route_type becomes 'unknown'; later, conflicting rows change nothing.
    """
    fresh = materialize(assign_ids(route_dim, new_lookup_members(clean, route_dim, ROUTES, by_batch), ROUTES), "new-routes")
    taken = clean.withColumnRenamed("route_taken", "route_name").join(sized(fresh.select("route_name")), "route_name", "left_semi")
    firsts = taken.groupBy("route_name").agg(
        F.min(F.struct("feed_seq", "route_type", "small_route", "bike_friendly_route")).alias("_f"))
    new_rows = fresh.join(firsts, "route_name").select(
        "route_id", "route_name",
        F.coalesce(F.col("_f.route_type"), F.lit("unknown")).alias("route_type"),
        F.col("_f.small_route").alias("small_route"),
        F.col("_f.bike_friendly_route").alias("bike_friendly"),
    )
    return conform(route_dim.unionByName(new_rows, allowMissingColumns=True), "routes")


def build_restaurants(clean: DataFrame) -> DataFrame:
    """Distinct restaurant ids; partial aggregation keeps the busiest restaurant cheap."""
    return conform(clean.select("restaurant_id").distinct(), "restaurants")


def build_customers(clean: DataFrame, locations: DataFrame, cuisines: DataFrame) -> DataFrame:
    """One row per customer, attributes from their first clean row, city and cuisine as lookup ids."""
    attrs = ["customer_id", "feed_seq", "age", "gender", "location", "order_history", "order_frequency",
             "loyalty_program", "preferred_cuisine"]
    first = first_row_per_key(clean.select(*attrs), "customer_id")
    loc = locations.select(F.col("city").alias("location"), "location_id")
    cui = cuisines.select(F.col("cuisine_name").alias("preferred_cuisine"), "cuisine_id")
    out = first.join(sized(loc), "location", "left").join(sized(cui), "preferred_cuisine", "left")
    return conform(out, "customers")


def build_orders(clean: DataFrame) -> DataFrame:
    """Order rows with the not-null defaults: missing value 0, missing method 'unknown'."""
    return conform(clean.select(
        "order_id", "customer_id", "restaurant_id", "order_time",
        F.coalesce(F.col("order_value"), F.lit(0).cast("decimal(10,2)")).alias("order_value"),
        F.coalesce(F.col("delivery_method"), F.lit("unknown")).alias("delivery_method"),
    ), "orders")


def build_order_items(clean: DataFrame) -> DataFrame:
    """One item per clean order, text unsplit.

    order_item_id is the feed_seq of the clean row: unique, stable across
    reloads and free of any global numbering window.
    """
    return conform(clean.select(
        F.col("feed_seq").alias("order_item_id"), "order_id",
        F.coalesce(F.col("food_item"), F.lit("unknown")).alias("food_item"),
    ), "order_items")


def build_deliveries(clean: DataFrame, routes: DataFrame) -> DataFrame:
    """One delivery per clean order; the recorded delay is kept, never recomputed."""
    r = routes.select(F.col("route_name").alias("route_taken"), "route_id")
    return conform(clean.join(sized(r), "route_taken", "left"), "deliveries")


def build_feedback(clean: DataFrame) -> DataFrame:
    """One feedback row per clean order, even when every score is null; scores not range-checked."""
    return conform(clean, "feedback")
