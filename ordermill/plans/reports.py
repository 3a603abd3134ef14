"""Standing reports on the warehouse: the six views and five parameterized reports.

Every average is the exact mean of non-null values rounded half away from zero
(``avg2``: two places); sums of money are exact decimals.  Where a report joins
customers to their orders, orders are first reduced to one row of partial sums
per customer, so the join is one-to-one and a customer with a third of all
orders costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.stats import avg2, avg_from_sums, exact_avg, unscaled
from ordermill.operators.joins import sized
from ordermill.plans.warehouse import Warehouse

MONEY = "decimal(20,2)"

# Scales of the measured columns, for exact averaging.
SCALES = {"order_value": 2, "delivery_delay": 2, "delivery_distance": 2, "route_efficiency": 4,
          "customer_rating": 0, "customer_satisfaction": 0, "food_freshness": 0, "packaging_quality": 0,
          "order_history": 0}


def money_sum(col: str) -> Column:
    return F.sum(col).cast(MONEY)


def a2(col: str) -> Column:
    return avg2(F.col(col), SCALES[col])


def order_facts(w: Warehouse) -> DataFrame:
    """Orders left-joined to deliveries (with route name and type) and feedback: one row per order.

    Read from the stored order_facts table when the snapshot maintains it, so
    reports scan one table instead of shuffling three on order_id.
    """
    if w.has_facts:
        return w["order_facts"]
    routes = w["routes"].select("route_id", "route_name", "route_type")
    deliveries = w["deliveries"].join(sized(routes), "route_id", "left").withColumn("has_delivery", F.lit(True))
    feedback = w["feedback"].withColumn("has_feedback", F.lit(True))
    return (w["orders"].join(deliveries, "order_id", "left").join(feedback, "order_id", "left")
            .fillna(False, ["has_delivery", "has_feedback"]))


def delivered_orders(w: Warehouse) -> DataFrame:
    """Orders inner-joined to deliveries and left-joined to feedback: one row per delivered order."""
    return order_facts(w).where(F.col("has_delivery"))


def by_key_desc(df: DataFrame, measure: str, keys: list[str]) -> DataFrame:
    """Sort by a measure descending, ties by the keys ascending, nulls last."""
    return df.orderBy(F.col(measure).desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys])


# ---------------------------------------------------------------- views


def order_summary(w: Warehouse) -> DataFrame:
    """One wide row per ordered item (or per order without items) with customer, city, delivery, route, feedback."""
    customers = w["customers"]
    loc = w["locations"].select("location_id", "city")
    cui = w["cuisines"].select("cuisine_id", F.col("cuisine_name").alias("preferred_cuisine"))
    cust = customers.join(sized(loc), "location_id", "left").join(sized(cui), "cuisine_id", "left")
    out = (order_facts(w).join(w["order_items"].select("order_id", "food_item"), "order_id", "left")
           .join(cust, "customer_id", "left"))
    return out.select(
        "order_id", "order_time", "order_value", "delivery_method", "restaurant_id", "food_item",
        "customer_id", "age", "gender", "loyalty_program", "order_history", "order_frequency", "city",
        "preferred_cuisine", "delivery_distance", "delivery_delay", "traffic_condition", "weather_condition",
        "route_efficiency", "route_name", "route_type", "customer_rating", "customer_satisfaction",
        "food_temperature", "food_freshness", "packaging_quality", "food_condition",
    )


def delay_drivers(w: Warehouse) -> DataFrame:
    """Delay and rating per delivery method x traffic x weather; a null is its own group."""
    keys = ["delivery_method", "traffic_condition", "weather_condition"]
    out = delivered_orders(w).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_orders"), a2("delivery_delay").alias("avg_delay_min"),
        F.max("delivery_delay").alias("max_delay_min"), a2("customer_rating").alias("avg_rating"),
    )
    return by_key_desc(out, "avg_delay_min", keys)


def route_performance(w: Warehouse) -> DataFrame:
    """Efficiency score, delay, distance and rating per route; deliveries without a route drop out."""
    facts = delivered_orders(w).where(F.col("route_name").isNotNull())
    keys = ["route_name", "route_type"]
    out = facts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        exact_avg(F.col("route_efficiency"), 4, 3).alias("avg_efficiency"),
        a2("delivery_delay").alias("avg_delay_min"), a2("delivery_distance").alias("avg_distance_km"),
        a2("customer_rating").alias("avg_rating"),
    )
    return by_key_desc(out, "avg_delay_min", keys)


def satisfaction_drivers(w: Warehouse) -> DataFrame:
    """Satisfaction, rating, freshness and packaging by food temperature and condition."""
    keys = ["food_temperature", "food_condition"]
    out = w["feedback"].groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_orders"), a2("customer_satisfaction").alias("avg_satisfaction"),
        a2("customer_rating").alias("avg_rating"), a2("food_freshness").alias("avg_freshness"),
        a2("packaging_quality").alias("avg_packaging"),
    )
    return by_key_desc(out, "avg_satisfaction", keys)


def customer_order_sums(w: Warehouse, with_delivery: bool = False) -> DataFrame:
    """Per customer: order count and exact partial sums of value, rating, satisfaction (and delay).

    Computed with one partially aggregated group-by over the order facts, so the
    later join to customers is one row to one row.
    """
    facts = order_facts(w)
    aggs = [
        F.count(F.lit(1)).alias("n_orders"),
        F.sum(unscaled(F.col("order_value"), 2)).alias("s_value"), F.count("order_value").alias("c_value"),
        F.sum(unscaled(F.col("customer_rating"), 0)).alias("s_rating"),
        F.count("customer_rating").alias("c_rating"),
        F.sum(unscaled(F.col("customer_satisfaction"), 0)).alias("s_sat"),
        F.count("customer_satisfaction").alias("c_sat"),
    ]
    if with_delivery:
        aggs += [F.sum(unscaled(F.col("delivery_delay"), 2)).alias("s_delay"),
                 F.count("delivery_delay").alias("c_delay")]
    return facts.groupBy("customer_id").agg(*aggs)


def _revenue(s_value: str = "s_value") -> Column:
    """Exact revenue from summed cents; null when there were no orders."""
    return (F.sum(s_value).cast("decimal(38,0)") / F.lit(100)).cast(MONEY)


def loyalty_analysis(w: Warehouse) -> DataFrame:
    """Members vs non-members: customers, orders, spend, revenue, rating and order history.

    order_history is averaged over customer-order pairs (a customer counts once
    per order, or once with none), as the joined rows weigh it.
    """
    per = w["customers"].select("customer_id", "loyalty_program", "order_history").join(
        customer_order_sums(w), "customer_id", "left")
    weight = F.greatest(F.coalesce(F.col("n_orders"), F.lit(0)), F.lit(1))
    return per.groupBy("loyalty_program").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.coalesce(F.sum("n_orders"), F.lit(0)).cast("bigint").alias("n_orders"),
        avg_from_sums(F.sum("s_value"), F.sum("c_value"), 2).alias("avg_order_value"),
        _revenue().alias("total_revenue"),
        avg_from_sums(F.sum("s_rating"), F.sum("c_rating"), 0).alias("avg_rating"),
        avg_from_sums(F.sum(F.col("order_history") * weight),
                      F.sum(F.when(F.col("order_history").isNotNull(), weight)), 0).alias("avg_order_history"),
    ).orderBy(F.col("loyalty_program").asc_nulls_last())


def city_metrics(w: Warehouse) -> DataFrame:
    """Orders, revenue, order value, delay and satisfaction per customer city (cities holding a customer)."""
    loc = w["locations"].select("location_id", "city")
    per = (w["customers"].select("customer_id", "location_id").join(sized(loc), "location_id")
           .join(customer_order_sums(w, with_delivery=True), "customer_id", "left"))
    out = per.groupBy("city").agg(
        F.coalesce(F.sum("n_orders"), F.lit(0)).cast("bigint").alias("n_orders"),
        _revenue().alias("total_revenue"),
        avg_from_sums(F.sum("s_value"), F.sum("c_value"), 2).alias("avg_order_value"),
        avg_from_sums(F.sum("s_delay"), F.sum("c_delay"), 2).alias("avg_delay_min"),
        avg_from_sums(F.sum("s_sat"), F.sum("c_sat"), 0).alias("avg_satisfaction"),
    )
    return by_key_desc(out, "total_revenue", ["city"])


# ---------------------------------------------------------------- parameterized reports


def _restaurant_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n_orders"), money_sum("order_value").alias("total_revenue"),
        a2("order_value").alias("avg_order_value"), a2("delivery_delay").alias("avg_delay_min"),
        a2("customer_rating").alias("avg_rating"), a2("customer_satisfaction").alias("avg_satisfaction"),
    ]


def restaurant_report(w: Warehouse, restaurant_id: int) -> DataFrame:
    """Scorecard of one restaurant; none when it has no orders."""
    facts = order_facts(w).where(F.col("restaurant_id") == F.lit(int(restaurant_id)))
    return facts.groupBy("restaurant_id").agg(*_restaurant_aggs())


def restaurant_scorecard(w: Warehouse) -> DataFrame:
    """restaurant_report for every restaurant with orders, in one aggregation."""
    return order_facts(w).groupBy("restaurant_id").agg(*_restaurant_aggs()).orderBy("restaurant_id")


def late_deliveries(w: Warehouse, min_delay: float = 15, limit: int = 100) -> DataFrame:
    """The `limit` largest delays at or above `min_delay` minutes, ties by order_id (a top-k report)."""
    loc = w["locations"].select("location_id", "city")
    order = [F.col("delivery_delay").desc(), F.col("order_id").asc()]
    # Every order has its customer, so the latest can be picked before the join.
    facts = (delivered_orders(w).where(F.col("delivery_delay") >= F.lit(min_delay)).orderBy(*order).limit(int(limit))
             .join(w["customers"].select("customer_id", "location_id"), "customer_id")
             .join(sized(loc), "location_id", "left"))
    return facts.select(
        "order_id", "order_time", "delivery_delay", "traffic_condition", "weather_condition",
        "delivery_method", "city", "customer_rating",
    ).orderBy(*order)


def _profile(customers: DataFrame, w: Warehouse) -> DataFrame:
    loc = w["locations"].select("location_id", "city")
    cui = w["cuisines"].select("cuisine_id", F.col("cuisine_name").alias("preferred_cuisine"))
    sums = customer_order_sums(w)
    out = (customers.join(sized(loc), "location_id", "left").join(sized(cui), "cuisine_id", "left")
           .join(sums, "customer_id", "left"))
    return out.select(
        "customer_id", "age", "gender", "city", "preferred_cuisine", "loyalty_program", "order_frequency",
        F.coalesce(F.col("n_orders"), F.lit(0)).cast("bigint").alias("n_orders"),
        (F.col("s_value").cast("decimal(38,0)") / F.lit(100)).cast(MONEY).alias("total_spend"),
        avg_from_sums(F.col("s_value"), F.col("c_value"), 2).alias("avg_order_value"),
        avg_from_sums(F.col("s_rating"), F.col("c_rating"), 0).alias("avg_rating"),
    )


def customer_profile(w: Warehouse, customer_id: str) -> DataFrame:
    """Profile of one customer (id trimmed, compared exactly); none for an unknown id."""
    return _profile(w["customers"].where(F.col("customer_id") == F.lit(customer_id.strip())), w)


def customer_profiles(w: Warehouse) -> DataFrame:
    """customer_profile for every customer at once."""
    return _profile(w["customers"], w)


def delivery_stats_by_method(w: Warehouse) -> DataFrame:
    """Delay, distance and rating statistics per delivery method."""
    out = delivered_orders(w).groupBy("delivery_method").agg(
        F.count(F.lit(1)).alias("n_orders"), a2("delivery_delay").alias("avg_delay_min"),
        F.min("delivery_delay").alias("min_delay_min"), F.max("delivery_delay").alias("max_delay_min"),
        a2("delivery_distance").alias("avg_distance_km"), a2("customer_rating").alias("avg_rating"),
    )
    return by_key_desc(out, "avg_delay_min", ["delivery_method"])


def top_food_items(w: Warehouse, k: int = 10) -> DataFrame:
    """The k most ordered items (whole text), each credited its orders' whole value (a top-k report)."""
    facts = w["order_items"].select("order_id", "food_item").join(
        w["orders"].select("order_id", "order_value"), "order_id")
    out = facts.groupBy("food_item").agg(
        F.count(F.lit(1)).alias("n_orders"), money_sum("order_value").alias("total_revenue"),
        a2("order_value").alias("avg_order_value"),
    )
    return out.orderBy(F.col("n_orders").desc(), F.col("food_item").asc()).limit(int(k))


# ---------------------------------------------------------------- notebook queries


def city_revenue(w: Warehouse) -> DataFrame:
    """Orders, revenue and average order value per customer city, cities with orders only."""
    loc = w["locations"].select("location_id", "city")
    per = (w["customers"].select("customer_id", "location_id").join(sized(loc), "location_id")
           .join(customer_order_sums(w), "customer_id"))
    out = per.groupBy("city").agg(
        F.sum("n_orders").cast("bigint").alias("n_orders"), _revenue().alias("total_revenue"),
        avg_from_sums(F.sum("s_value"), F.sum("c_value"), 2).alias("avg_order_value"),
    )
    return by_key_desc(out, "total_revenue", ["city"])


def delay_by_traffic(w: Warehouse) -> DataFrame:
    out = w["deliveries"].groupBy("traffic_condition").agg(
        F.count(F.lit(1)).alias("n"), a2("delivery_delay").alias("avg_delay_min"))
    return by_key_desc(out, "avg_delay_min", ["traffic_condition"])


def delay_by_traffic_weather(w: Warehouse) -> DataFrame:
    return w["deliveries"].groupBy("traffic_condition", "weather_condition").agg(
        a2("delivery_delay").alias("avg_delay")).orderBy(
        F.col("traffic_condition").asc_nulls_last(), F.col("weather_condition").asc_nulls_last())


def delay_heatmap(w: Warehouse) -> DataFrame:
    """Traffic x weather matrix of average delay: one row per traffic level, one column per weather.

    The weather levels are read from the data first (a small distinct set), so
    the pivot needs no second pass to discover them.
    """
    levels = [r[0] for r in w["deliveries"].where(F.col("weather_condition").isNotNull())
              .select("weather_condition").distinct().orderBy("weather_condition").collect()]
    return (w["deliveries"].groupBy("traffic_condition").pivot("weather_condition", levels)
            .agg(a2("delivery_delay")).orderBy(F.col("traffic_condition").asc_nulls_last()))


def report_head(report: DataFrame, n: int, name: str) -> DataFrame:
    """The first n rows of an already ordered report, tagged with the report's name and row position."""
    cols = report.columns
    head = report.limit(int(n)).withColumn("_at", F.monotonically_increasing_id())  # one partition, still in order
    return head.select(F.lit(name).alias("report_name"), (F.col("_at") + 1).cast("int").alias("position"),
                       F.to_json(F.struct(*[F.col(c) for c in cols])).alias("row_json"))
