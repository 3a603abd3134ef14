"""Where intermediate and published data lives.

All working data goes under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), read from the session.  Only when no folder is
configured in a local session, as in tests, does the library pick one itself;
on a cluster, a folder on one machine would hide files from the others.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

LARGEST_FUNCTION_CONF = "spark.sql.codegen.hugeMethodLimit"
LEAST_SPLITS_CONF = "spark.sql.files.minPartitionNum"
SPLITS_PER_CORE = 4


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names; chosen here only where it is unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    if not sc.getCheckpointDir():
        if not sc.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordermill-checkpoints-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), "ordermill", purpose, uuid.uuid4().hex)


def compile_in_parts(spark: SparkSession) -> None:
    """Have Spark split the code it generates for wide rows, unless the session says otherwise.

    The JVM never compiles functions of more than 8,000 bytes and interprets
    them many times slower, but Spark's default allows up to 65,535.
    """
    if spark.conf.get(LARGEST_FUNCTION_CONF, "65535") == "65535":
        spark.conf.set(LARGEST_FUNCTION_CONF, "8000")


def share_work_evenly(spark: SparkSession) -> None:
    """Have Spark read files in several splits for each core, unless the session says otherwise.

    By default Spark makes about as many splits as there are cores.  With a few
    more than that, most cores wait while the last ones run.
    """
    if spark.conf.get(LEAST_SPLITS_CONF, None) is None:
        spark.conf.set(LEAST_SPLITS_CONF, str(SPLITS_PER_CORE * spark.sparkContext.defaultParallelism))


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write `df` as Parquet under the shared checkpoint folder and read it back.

    Used where one intermediate result feeds several later steps, so it is
    computed once, later filters see plain columns, and a lost executor does
    not force recomputing its inputs.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    compile_in_parts(spark)
    share_work_evenly(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
