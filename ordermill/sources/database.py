"""Exporting the warehouse to a relational database over JDBC.

Each table is written by the executors in batches (``batchsize`` rows per
round trip) into a staging table named for this export; then one transaction
on the driver's connection swaps every staging table in under its real name.
Readers of the database therefore see the old nine tables or the new nine,
never a mix.  The JDBC driver for the target database must be on the classpath.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from ordermill.plans.warehouse import Warehouse
from ordermill.schema import TABLE_NAMES

DEFAULT_BATCH_ROWS = 1000


def export_to_database(spark: SparkSession, w: Warehouse, url: str, properties: dict[str, str],
                       batch_rows: int = DEFAULT_BATCH_ROWS) -> dict[str, str]:
    """Write the nine tables through staging tables and publish them in one transaction; returns staging names."""
    suffix = uuid.uuid4().hex[:8]
    staging = {t: f"{t}_staging_{suffix}" for t in TABLE_NAMES}
    for t in TABLE_NAMES:
        w[t].write.option("batchsize", batch_rows).jdbc(url, staging[t], mode="errorifexists",
                                                        properties=properties)
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for t in TABLE_NAMES:
            stmt.executeUpdate(f"DROP TABLE IF EXISTS {t}")
            stmt.executeUpdate(f"ALTER TABLE {staging[t]} RENAME TO {t}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
    return staging
