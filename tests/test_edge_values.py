"""Hand-made edge values: every expected result here was worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from ordermill.functions.parse import parse_number
from ordermill.functions.text import fold_label, fold_python
from ordermill.operators.clean import apply_spellings
from ordermill.operators.integrity import _repeated
from ordermill.operators.joins import BROADCAST_ROWS_CONF
from ordermill.schema import LABEL_COLUMNS, NumberRule


def test_labels_fold_case_fully(spark):
    pairs = [("Straße", "STRASSE"), ("ΟΔΟΣ", "οδοσ"), ("οδος", "ΟΔΟΣ"), ("Ölmstad", "ÖLMSTAD")]
    for r in spark.createDataFrame(pairs, "a string, b string").select("a", "b", fold_label(F.col("a")).alias("fa"), fold_label(F.col("b")).alias("fb")).collect():
        assert r.fa == r.fb == fold_python(r.a) == fold_python(r.b)


def test_joined_keys_do_not_collide(spark):
    rows = spark.createDataFrame([("a|b", "c"), ("a", "b|c"), ("d", "e"), ("d", "e")], "k string, l string")
    assert [(r.key_value, r.n_rows) for r in _repeated("pairs", rows).collect()] == [("d|e", 2)]


def test_number_with_many_digits_counts_as_clamped(spark):
    rule = NumberRule(precision=10, scale=0, low=0, high=120)
    p = parse_number(F.lit("1" * 25), rule)
    assert tuple(spark.range(1).select(p.value.cast("int"), p.clamped).first()) == (120, True)


def test_only_small_label_maps_are_broadcast(spark):
    rows = spark.createDataFrame([tuple("x" for _ in LABEL_COLUMNS)], ", ".join(f"{c} string" for c in LABEL_COLUMNS))
    maps = [("gender", "x", "X")] + [("food_item", f"dish{i}", "D") for i in range(50)]
    spark.conf.set(BROADCAST_ROWS_CONF, "10")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = apply_spellings(rows, spark.createDataFrame(maps, "column_name string, fold string, label string"))
        plan = out._jdf.queryExecution().optimizedPlan().toString()
        assert "strategy=broadcast" in plan and plan.count("strategy=broadcast") == 1
        assert out.first().gender == "X"
    finally:
        spark.conf.unset(BROADCAST_ROWS_CONF)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
