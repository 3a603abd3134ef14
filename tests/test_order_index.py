"""Lookups on the sorted copies find the right orders in few files, also after loads and changes."""

import tempfile

from pyspark.sql import functions as F

from ordermill.plans import order_index as O
from ordermill.plans.warehouse import ORDER_FACTS, ORDER_FACTS_SCHEMA, Warehouse


def test_lookups_open_few_files(spark, monkeypatch):
    monkeypatch.setattr(O, "FILE_ROWS", 100)
    monkeypatch.setattr(O, "MOST_PARTS", 2)
    root = tempfile.mkdtemp(prefix="index-")
    ids = spark.range(3_000)
    made = {"order_id": F.concat(F.lit("O"), "id"), "customer_id": F.concat(F.lit("C"), F.col("id") % 211),
            "restaurant_id": F.when(F.col("id") % 4 == 0, 17).otherwise(F.col("id") % 50), "delivery_delay": F.when(F.col("id") % 7 > 0, F.col("id") % 41),
            "order_time": F.expr("TIMESTAMP_NTZ'2025-01-01' + make_dt_interval(0, CAST(id % 900 AS INT))"), "order_value": F.lit(1)}
    names = [c.split()[0] for c in ORDER_FACTS_SCHEMA.split(", ")]
    types = dict(f.split(" ", 1) for f in ORDER_FACTS_SCHEMA.split(", "))
    facts = ids.select("id", *(made.get(c, F.lit(None)).cast(types[c]).alias(c) for c in names))
    folders = []
    for i in range(3):
        folders.append(f"{root}/load{i}/bucket=0")
        facts.where(f"id % 3 = {i}").drop("id").write.parquet(folders[-1])

    def warehouse(some):
        return Warehouse({"orders": spark.read.schema(ORDER_FACTS_SCHEMA).parquet(*some)}, "s", {"tables": {ORDER_FACTS: some}})

    index = O.OrderIndex(spark, f"{root}/index")
    for some in (folders[:1], folders[:2], folders, folders[1:]):   # two loads are added, the third sorts anew, as does a change
        w = warehouse(some)
        index.refresh(w)
        state = index._state()
        index.refresh(w)
        assert index._state() == state and len(state["parts"]) == (2 if some == folders[:2] else 1)
        rows = w["orders"].collect()
        for name, low, high in (("restaurant", 17, 17), ("customer", "C7", "C7"), ("delay", 35, None), ("delay", 99, None)):
            found, n_read = index.find(name, low, high)
            expected = sorted(r.order_id for r in rows if r[O.KEYS[name]] is not None and r[O.KEYS[name]] >= low and (high is None or r[O.KEYS[name]] <= high))
            assert sorted(r.order_id for r in found.collect()) == expected
            assert len(expected) <= n_read <= len(expected) + 400 < len(rows)
    last = max(r.order_time for r in rows).date()
    report = {r.lookup: tuple(r)[1:3] for r in O.lookup_report(w, index, 15).collect()}
    assert report["day"] == (2_000, sum(r.order_time.date() == last for r in rows))
    assert report["late"] == (2_000, sum((r.delivery_delay or 0) >= 15 for r in rows))


def test_no_orders(spark):
    w = Warehouse({"orders": spark.createDataFrame([], ORDER_FACTS_SCHEMA)}, "s", {"tables": {ORDER_FACTS: []}})
    index = O.OrderIndex(spark, tempfile.mkdtemp(prefix="index-"))
    index.refresh(w)
    assert [tuple(r)[1:] for r in O.lookup_report(w, index, 15).collect()] == [(0, 0, 0)] * 4
