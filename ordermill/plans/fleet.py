"""Orders under way at the same moment, and whether the route score can be trusted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.plans.reports import delivered_orders, order_facts
from ordermill.plans.warehouse import Warehouse
from ordermill.sources.store import materialize


def _seconds(a: Column, b: Column) -> Column:
    return (b - a).cast("interval second").cast("decimal(20,6)")


def fleet_peaks(w: Warehouse, max_hours: int) -> DataFrame:
    """Most orders under way at once, when that was, and the busy minutes, for each delivery method and day.

    An order is under way from order_time until just before delivery_time.
    Orders of more than `max_hours`, or that end before they begin, are left out
    as recording errors.  Orders are cut at full hours, so each hour is counted
    on its own and a day with very many orders isn't gathered in one task.
    """
    hour = F.expr("INTERVAL '1' HOUR")
    at_hour = lambda c: F.date_trunc("hour", c).cast("timestamp_ntz")
    took = _seconds(F.col("order_time"), F.col("delivery_time"))
    rows = order_facts(w).where((took > 0) & (took <= max_hours * 3600)).select("delivery_method", "order_time", "delivery_time")
    last = at_hour(F.col("delivery_time") - F.expr("INTERVAL '0.000001' SECOND"))
    parts = rows.withColumn("hour", F.explode(F.sequence(at_hour(F.col("order_time")), last, hour))).select(
        "delivery_method", "hour", F.greatest("order_time", "hour").alias("start"), F.least("delivery_time", F.col("hour") + hour).alias("end"))

    steps = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))))
    length = _seconds(F.col("start"), F.col("end"))
    moments = parts.select("delivery_method", "hour", length.alias("seconds"), steps.alias("step")).groupBy("delivery_method", "hour", "step.at").agg(
        F.sum("step.change").alias("change"), F.sum(F.when(F.col("step.change") > 0, F.col("seconds"))).alias("seconds"))
    under_way = F.sum("change").over(Window.partitionBy("delivery_method", "hour").orderBy("at"))
    return moments.withColumn("n", under_way).groupBy("delivery_method", F.to_date("hour").alias("day")).agg(
        F.max("n").alias("peak"), F.min_by("at", F.struct(-F.col("n"), "at")).alias("peak_at"),
        (F.sum("seconds").cast("double") / 60).alias("busy_minutes"))


CONDITIONS = ["traffic_condition", "weather_condition", "delivery_method"]


def efficiency_pair_accuracy(w: Warehouse) -> DataFrame:
    """Of two deliveries under equal conditions, how often the one with the higher route score has less delay.

    All pairs count, but none are formed.  Two scores differ first in one of
    their binary digits: for each digit, deliveries that agree in those above it
    are split by it, and those with a 1 are compared with those with a 0 by
    running totals over their delays.  A total has a row for each different
    delay, however many deliveries share it.
    """
    rated = delivered_orders(w).where("route_efficiency IS NOT NULL AND delivery_delay IS NOT NULL")
    score = (F.col("route_efficiency") * 10_000).cast("bigint")
    cells = materialize(rated.groupBy(*CONDITIONS, score.alias("score"), "delivery_delay").agg(F.count("*").alias("n")), "scores")
    digits = int(cells.agg(F.max("score")).first()[0] or 0).bit_length()
    split = cells.withColumn("digit", F.explode(F.sequence(F.lit(0), F.lit(max(digits, 1) - 1))))
    above, bit = F.expr("shiftright(score, digit + 1)"), F.expr("shiftright(score, digit) & 1")
    group = [*CONDITIONS, "digit", "above"]
    delays = split.withColumn("above", above).groupBy(*group, "delivery_delay").agg(
        F.sum(F.when(bit == 1, F.col("n")).otherwise(0)).alias("high"), F.sum(F.when(bit == 0, F.col("n")).otherwise(0)).alias("low"))
    faster = F.sum("high").over(Window.partitionBy(*group).orderBy("delivery_delay").rowsBetween(Window.unboundedPreceding, -1))
    groups = delays.withColumn("faster", F.coalesce(faster, F.lit(0))).groupBy(*group).agg(
        F.sum(F.col("high") + F.col("low")).alias("n"), (F.sum("high") * F.sum("low")).alias("n_pairs"),
        F.sum(F.col("low") * F.col("faster")).alias("n_right"), F.sum(F.col("low") * F.col("high")).alias("n_tied"))
    return groups.groupBy(*CONDITIONS).agg(
        F.sum(F.when(F.col("digit") == 0, F.col("n"))).alias("n_deliveries"), F.sum("n_pairs").alias("n_pairs"),
        F.sum("n_right").alias("n_right"), F.sum("n_tied").alias("n_tied")).where("n_pairs > 0").withColumn(
        "accuracy", (F.col("n_right") + F.col("n_tied") / 2) / F.col("n_pairs"))
