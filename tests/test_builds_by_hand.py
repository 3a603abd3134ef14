"""The nine tables from three made-up clean rows, and broken keys and rules, all worked out by hand."""

from decimal import Decimal as D

import pytest

from helpers import rows, ts
from ordermill.operators.clean import Lookups
from ordermill.operators.integrity import check_foreign_keys
from ordermill.plans import reports as R
from ordermill.plans.warehouse import Warehouse, build_tables
from ordermill.schema import CLEAN_SCHEMA, ddl_names

T = ts("2025-01-01 10:00:00")
ORDERS = [
    # A first order with a new city and route and hardly any values.
    dict(feed_seq=5, order_id="o1", customer_id="c1", restaurant_id=7, age=30, location="Rome", preferred_cuisine="Thai", route_taken="Spur",
         bike_friendly_route=True, delivery_delay=D("-1.50")),
    # The same customer has moved; the route's type comes too late.
    dict(feed_seq=6, order_id="o2", customer_id="c1", restaurant_id=7, age=31, location="Oslo", route_taken="Spur", route_type="Line",
         loyalty_program=True, order_value=D("3.50"), delivery_method="bike", food_item="pie", customer_rating=4),
    # A known route, whose stored type stays, and no delivery details.
    dict(feed_seq=7, order_id="o3", customer_id="c2", restaurant_id=8, location="Bern", preferred_cuisine="Peruvian", route_taken="Loop", route_type="Other"),
]
FLAGS = dict(loyalty_program=False, small_route=False, bike_friendly_route=False, traffic_avoidance=False)


@pytest.fixture(scope="module")
def tables(spark):
    clean = spark.createDataFrame([tuple((FLAGS | {"order_time": T} | o).get(c) for c in ddl_names(CLEAN_SCHEMA)) for o in ORDERS], CLEAN_SCHEMA)
    return build_tables(clean, Lookups(
        spark.createDataFrame([(4, "Oslo")], "location_id long, city string"), spark.createDataFrame([(2, "Thai")], "cuisine_id long, cuisine_name string"),
        spark.createDataFrame([(9, "Loop", "Ring", True, False)], "route_id long, route_name string, route_type string, small_route boolean, bike_friendly boolean")))


EXPECTED = {
    "locations": [(4, "Oslo"), (5, "Bern"), (6, "Rome")],
    "cuisines": [(2, "Thai"), (3, "Peruvian")],
    "routes": [(9, "Loop", "Ring", True, False), (10, "Spur", "unknown", False, True)],
    "restaurants": [(7,), (8,)],
    "customers": [("c1", 30, None, 6, None, None, False, 2), ("c2", None, None, 5, None, None, False, 3)],
    "orders": [("o1", "c1", 7, T, 0.0, "unknown"), ("o2", "c1", 7, T, 3.5, "bike"), ("o3", "c2", 8, T, 0.0, "unknown")],
    "order_items": [(5, "o1", "unknown"), (6, "o2", "pie"), (7, "o3", "unknown")],
    "deliveries": [("o1", None, None, -1.5, None, None, 10, None, False), ("o2", None, None, None, None, None, 10, None, False),
                   ("o3", None, None, None, None, None, 9, None, False)],
    "feedback": [("o1", None, None, None, None, None, None), ("o2", 4, None, None, None, None, None), ("o3", None, None, None, None, None, None)],
}


@pytest.mark.parametrize("table", EXPECTED)
def test_table(tables, table):
    assert rows(tables[table]) == EXPECTED[table]


def test_order_summary(tables):
    out = {r.order_id: {k: v for k, v in r.asDict().items() if v is not None} for r in R.order_summary(Warehouse(tables)).collect()}
    assert len(out) == 3 and out["o2"] == dict(
        order_id="o2", order_time=T, order_value=D("3.50"), delivery_method="bike", restaurant_id=7, food_item="pie", customer_id="c1", age=30,
        loyalty_program=False, city="Rome", preferred_cuisine="Thai", route_name="Spur", route_type="unknown", customer_rating=4)


def test_missing_parents(spark, tables):
    """A missing city is named once with its rows; a customer without a city is sound."""
    tables = tables | {"locations": tables["locations"].where("city <> 'Rome'"), "orders": tables["orders"].where("order_id <> 'o3'"),
                       "customers": tables["customers"].unionByName(tables["customers"].selectExpr(
                           "'c3' customer_id", "age", "gender", "CASE WHEN customer_id = 'c1' THEN location_id END location_id", "order_history",
                           "order_frequency", "loyalty_program", "cuisine_id"))}
    assert rows(check_foreign_keys(tables)) == [
        ("customers", "location_id", "6", 2), ("deliveries", "order_id", "o3", 1), ("feedback", "order_id", "o3", 1), ("order_items", "order_id", "o3", 1)]


def test_customer_profile(tables):
    assert rows(R.customer_profile(Warehouse(tables), " c1 ")) == [("c1", 30, None, "Rome", "Thai", False, None, 2, 3.5, 1.75, 4.0)]
