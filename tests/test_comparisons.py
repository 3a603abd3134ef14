"""Fleet peaks, pairs of deliveries and joining customers, against plain Python on made-up orders."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import combinations
from statistics import mean

import pytest
from ordermill.plans.fleet import efficiency_pair_accuracy, fleet_peaks
from ordermill.plans.warehouse import Warehouse


def facts(spark, rows, ddl):
    return Warehouse({"order_facts": spark.createDataFrame(rows, ddl).repartition(3)}, manifest={"note": {"order_facts": True}})


def test_fleet_peaks(spark):
    rng, start = random.Random(4), datetime(2025, 3, 1, 20)
    orders = []
    for _ in range(250):
        begin = start + timedelta(minutes=rng.randrange(600))
        orders.append((rng.choice(["bike", "car"]), begin, begin + timedelta(minutes=rng.choice([-5, 0, 7, 45, 60, 239, 240, 241]), seconds=rng.randrange(2))))
    midnight = datetime(2025, 3, 5)
    orders += [("foot", midnight - timedelta(minutes=30), midnight), ("foot", midnight + timedelta(days=9), None)]

    parts = defaultdict(list)
    for method, begin, end in orders:
        if end is None or not timedelta(0) < end - begin <= timedelta(hours=4):
            continue
        night = datetime(begin.year, begin.month, begin.day) + timedelta(days=1)
        for a, b in ((begin, min(end, night)), (night, end)):
            if a < b:
                parts[method, a.date()].append((a, b))
    expected = {}
    for key, own in parts.items():
        count = {t: sum(a <= t < b for a, b in own) for t, _ in own}
        peak = max(count.values())
        expected[key] = (peak, min(t for t in count if count[t] == peak), pytest.approx(sum((b - a).total_seconds() for a, b in own) / 60))
    out = fleet_peaks(facts(spark, orders, "delivery_method string, order_time timestamp_ntz, delivery_time timestamp_ntz"), 4).collect()
    assert {(r.delivery_method, r.day): tuple(r)[2:] for r in out} == expected and ("foot", midnight.date()) not in expected


PAIRS = ("traffic_condition string, weather_condition string, delivery_method string, route_efficiency decimal(8,4), "
         "delivery_delay decimal(8,2), has_delivery boolean")


def test_pair_accuracy(spark):
    rng = random.Random(6)
    score = lambda: rng.choice([None, Decimal("0"), Decimal("1"), Decimal(rng.randrange(10_001)) / 10_000])
    rows = [(rng.choice(["L", None]), rng.choice(["dry", "wet"]), "bike", score(), rng.choice([None, Decimal(rng.randrange(-8, 8)) / 4]), True) for _ in range(300)]
    rows += [("H", "dry", "car", Decimal("0.5"), Decimal(i), True) for i in range(3)]  # equal scores: nothing to compare
    groups, expected = defaultdict(list), {}
    for *key, efficiency, delay, _ in rows:
        if None not in (efficiency, delay):
            groups[tuple(key)].append((efficiency, delay))
    for key, own in groups.items():
        pairs = [sorted(p) for p in combinations(own, 2) if p[0][0] != p[1][0]]
        right, tied = sum(b[1] < a[1] for a, b in pairs), sum(b[1] == a[1] for a, b in pairs)
        if pairs:
            expected[key] = (len(own), len(pairs), right, tied, pytest.approx((right + tied / 2) / len(pairs)))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in efficiency_pair_accuracy(facts(spark, rows, PAIRS)).collect()} == expected
    assert len(expected) == 4 and efficiency_pair_accuracy(facts(spark, [], PAIRS)).count() == 0


CLEAN = "customer_id string, feed_seq long, order_time timestamp_ntz, loyalty_program boolean, order_value decimal(10,2), customer_rating int"
