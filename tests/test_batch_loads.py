"""Loads batch by batch: each in its own commit, never twice, and equal to the whole load (lookup ids aside)."""

import tempfile

import pytest
from pyspark.sql import Row
from ordermill.plans import warehouse as plans
from ordermill.plans.jobs import  warehouse
from ordermill.plans.warehouse import IntegrityError, WarehouseStore, audit_new_rows, examples

LOG_DDL = "attempt_id bigint, batch_id bigint, status string, started_at timestamp_ntz, finished_at timestamp_ntz"


@pytest.fixture
def store(spark):
    return WarehouseStore(spark, tempfile.mkdtemp(prefix="batches-"))


def test_audit_reads_the_keys_of_orders_once_and_still_finds_every_breach(spark, small_dir, monkeypatch):
    new = warehouse(spark, small_dir).core
    compared = []
    conflicts = plans.new_key_conflicts
    monkeypatch.setattr(plans, "new_key_conflicts", lambda keyed, old: compared.append(set(keyed)) or conflicts(keyed, old))
    audit_new_rows(new, None)
    assert compared == [set(new) - set(plans.ORDER_TABLES)]
    for t in plans.ORDER_TABLES:
        one = new[t].limit(1)
        with pytest.raises(IntegrityError, match="duplicate keys .Row.table_name='" + t):
            audit_new_rows(new | {t: new[t].unionByName(one)}, None)
    lost = new["orders"].join(new["orders"].limit(1).select("order_id"), "order_id", "left_anti")
    with pytest.raises(IntegrityError, match="duplicate keys .., orphan foreign keys .Row.child_table='deliveries'"):
        audit_new_rows(new | {"orders": lost}, None)


def test_audit_looks_at_all_partitions_at_once(spark):
    """Where nothing is wrong, an audit must not search one partition after the other."""
    sound = spark.range(0, 64, 1, 16).where("id % 2 > 2").selectExpr("'orders' AS table_name", "id")
    spark.sparkContext.setJobGroup("audit", "one audit")
    assert examples(sound) == []
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("audit")) == 1
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [r.id for r in examples(spark.range(9, 0, -1, 4))] == [1, 2, 3, 4, 5]
