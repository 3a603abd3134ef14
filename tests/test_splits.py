"""Scans are cut finely enough to keep all cores busy."""

from ordermill.sources.store import materialize


def test_files_are_read_in_several_splits_for_each_core(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    spark.range(8 * cores).repartition(8 * cores, "id").write.option("maxRecordsPerFile", 1).parquet(str(tmp_path / "many"))
    materialize(spark.range(1))
    assert spark.read.parquet(str(tmp_path / "many")).rdd.getNumPartitions() >= 2 * cores
