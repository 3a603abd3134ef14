"""Which dishes are ordered together more or less often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.text import fold_label, trim_space
from ordermill.operators.joins import sized
from ordermill.plans.warehouse import Warehouse
from ordermill.sources.store import materialize


def dishes_ordered_together(w: Warehouse) -> DataFrame:
    """Pairs of dishes that share an order, with their lift over independent choice.

    Item texts are lists split at commas.  Spellings that fold to one label are
    one dish, named as where it came first.  Item texts are at most 150
    characters long, which bounds the pairs of an order.
    """
    items = w["order_items"].where("food_item <> 'unknown'")
    parts = items.select("order_id", "order_item_id", F.posexplode(F.split("food_item", ",")).alias("place", "part"))
    parts = parts.withColumn("part", trim_space(F.col("part"))).where("part <> ''").withColumn("dish", fold_label(F.col("part")))
    baskets = materialize(parts.groupBy("order_id").agg(F.sort_array(F.collect_set("dish")).alias("dishes")), "baskets")
    names = parts.groupBy("dish").agg(F.min_by("part", F.struct("order_item_id", "place")).alias("name"))
    counts = baskets.select(F.explode("dishes").alias("dish")).groupBy("dish").agg(F.count("*").alias("n"))
    dishes = materialize(names.join(counts, "dish"), "dishes")

    after = lambda i: F.slice("dishes", i + 2, F.size("dishes"))
    pairs = F.flatten(F.transform("dishes", lambda x, i: F.transform(after(i), lambda y: F.struct(x.alias("x"), y.alias("y")))))
    pairs = baskets.select(F.explode(pairs).alias("pair")).groupBy("pair.x", "pair.y").agg(F.count("*").alias("n_orders"))
    for side in ("x", "y"):
        named = dishes.select(F.col("dish").alias(side), F.struct("name", "n").alias(f"dish_{side}"))
        pairs = pairs.join(sized(named), side)
    a, b = F.least("dish_x", "dish_y"), F.greatest("dish_x", "dish_y")
    lift = F.col("n_orders").cast("double") * F.lit(baskets.count()) / (a["n"] * b["n"])
    return pairs.select(a["name"].alias("dish_a"), b["name"].alias("dish_b"), "n_orders", a["n"].alias("n_a"), b["n"].alias("n_b"), lift.alias("lift"))
