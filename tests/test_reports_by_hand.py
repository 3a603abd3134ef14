"""Reports on a made-up warehouse whose every figure is worked out by hand.

It has a customer without orders, an order without a delivery, one with two items, ties and nulls.
"""

import statistics
from decimal import Decimal as D

import pytest

from helpers import norm, ts
from ordermill.plans import reports as R
from ordermill.plans.warehouse import Warehouse

T = ts("2025-01-01 10:00:00")


@pytest.fixture(scope="module")
def w(spark):
    frame = lambda rows, ddl: spark.createDataFrame(rows, ddl)
    return Warehouse({
        "locations": frame([(1, "Oslo"), (2, "Rome")], "location_id long, city string"),
        "routes": frame([(1, "Loop", "Ring")], "route_id long, route_name string, route_type string"),
        "customers": frame([("c1", 1, True, 4), ("c2", 1, False, None), ("c3", 2, False, 7)],
                           "customer_id string, location_id long, loyalty_program boolean, order_history int"),
        "orders": frame([("o1", "c1", 7, T, D("10.00"), "bike"), ("o2", "c1", 7, T, D("20.01"), "bike"), ("o3", "c2", 8, T, D("5.00"), "car")],
                        "order_id string, customer_id string, restaurant_id int, order_time timestamp_ntz, order_value decimal(10,2), delivery_method string"),
        "order_items": frame([("o1", "soup"), ("o1", "rice"), ("o2", "soup"), ("o3", "pie")], "order_id string, food_item string"),
        "deliveries": frame([("o1", D("10.00"), D("2.00"), "L", "dry", 1, D("0.5")), ("o2", D("15.01"), None, "L", "dry", None, None)],
                            "order_id string, delivery_delay decimal(8,2), delivery_distance decimal(8,2), traffic_condition string, "
                            "weather_condition string, route_id long, route_efficiency decimal(8,4)"),
        "feedback": frame([("o1", 4, 5, "hot", 3, 4, "ok"), ("o3", None, 2, None, 1, None, "ok")],
                          "order_id string, customer_rating int, customer_satisfaction int, food_temperature string, food_freshness int, "
                          "packaging_quality int, food_condition string")})


def test_parameters(w):
    assert [norm(r) for r in R.top_food_items(w, 2).collect()] == [("soup", 2, 30.01, 15.01), ("pie", 1, 5.0, 5.0)]
    assert [r.n_orders for r in R.restaurant_report(w, 8).collect()] == [1] and R.restaurant_report(w, 9).isEmpty()


def test_head_keeps_rows_and_positions(w):
    head = R.report_head(R.satisfaction_drivers(w), 5, "satisfaction").collect()
    assert [(r.position, '"hot"' in r.row_json) for r in head] == [(1, True), (2, False)]
