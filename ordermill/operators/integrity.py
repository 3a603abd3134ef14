"""Key and column-rule checks that stand in for database constraints.

Parquet enforces no keys, so each constraint is a set-based job: duplicate
keys are a grouped count, orphan foreign keys an anti join, column rules one
conditional count per rule in a single aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.text import fold_label
from ordermill.schema import FOREIGN_KEYS, PRIMARY_KEYS, UNIQUE_NAMES


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_text(cols: list[Column]) -> Column:
    """A key as text; two-column keys are joined by '|'."""
    return F.concat_ws("|", *[c.cast("string") for c in cols])


def unique_key_specs(tables: dict[str, DataFrame]) -> list[tuple[str, list[Column]]]:
    """(table, key expressions) for every primary key and folded lookup name present."""
    specs = []
    for t, keys in PRIMARY_KEYS.items():
        if t in tables:
            specs.append((t, [F.col(k) for k in keys]))
    for t, name in UNIQUE_NAMES.items():
        if t in tables:
            specs.append((t, [fold_label(F.col(name))]))
    return specs


def _numbered(cols: list[Column]) -> list[Column]:
    return [c.alias(f"_key{i}") for i, c in enumerate(cols)]


def _repeated(table: str, keys: DataFrame) -> DataFrame:
    """Keys of several rows; they are compared by column and only then written as text."""
    held = keys.groupBy(*keys.columns).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
    return held.select(F.lit(table).alias("table_name"), key_text([F.col(c) for c in keys.columns]).alias("key_value"), "n_rows")


def check_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, key_value, n_rows for every key value held by more than one row."""
    parts = []
    for t, cols in unique_key_specs(tables):
        parts.append(_repeated(t, tables[t].select(*_numbered(cols))))
    return _union(parts)


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-null foreign key has no parent row (null keys pass)."""
    keys = parent.select(F.col(parent_column).alias(column))
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """child_table, fk_column, fk_value, n_rows for every missing parent value."""
    parts = []
    for fk in FOREIGN_KEYS:
        if fk.child in tables and fk.parent in tables:
            parts.append(
                orphans(tables[fk.child], fk.column, tables[fk.parent], fk.parent_column)
                .groupBy(F.col(fk.column).cast("string").alias("fk_value"))
                .agg(F.count(F.lit(1)).alias("n_rows"))
                .select(F.lit(fk.child).alias("child_table"), F.lit(fk.column).alias("fk_column"),
                        "fk_value", "n_rows")
            )
    return _union(parts)


def doubtful_orders(tables: list[DataFrame]) -> DataFrame:
    """Hashes of the order ids that don't have exactly one row in each of the tables.

    One pass over 64-bit hashes tells whether the keys of these tables need a closer look: without any such hash, no
    table holds an order id twice and no order id is missing in another table.
    """
    rows = _union([t.select(F.xxhash64("order_id").alias("hash"), F.lit(1 << i).alias("table")) for i, t in enumerate(tables)])
    held = rows.groupBy("hash").agg(F.count(F.lit(1)).alias("n_rows"), F.bit_or("table").alias("tables"))
    return held.where((F.col("n_rows") != len(tables)) | (F.col("tables") != (1 << len(tables)) - 1))


def new_key_conflicts(new: dict[str, DataFrame], old: dict[str, DataFrame] | None) -> DataFrame:
    """Unique-key breaches caused by appending `new` rows to `old` tables.

    Only keys present in the new rows are examined: the old rows' matching keys
    are found with a semi join, so the check grows with the batch, not the
    warehouse.
    """
    parts = []
    for t, cols in unique_key_specs(new):
        keys = new[t].select(*_numbered(cols))
        if old is not None and t in old:
            old_keys = old[t].select(*_numbered(cols))
            keys = keys.unionByName(old_keys.join(keys.distinct(), keys.columns, "left_semi"))
        parts.append(_repeated(t, keys))
    return _union(parts)


def new_orphans(new: dict[str, DataFrame], old: dict[str, DataFrame] | None, sound: frozenset[str] = frozenset()) -> DataFrame:
    """Foreign-key breaches among the new rows, against old plus new parents; parents that are `sound` lack no row."""
    parts = []
    for fk in FOREIGN_KEYS:
        if fk.child not in new or fk.parent in sound:
            continue
        parents = [new[fk.parent]] if fk.parent in new else []
        if old is not None and fk.parent in old:
            parents.append(old[fk.parent])
        parent = _union([p.select(fk.parent_column) for p in parents])
        parts.append(orphans(new[fk.child], fk.column, parent, fk.parent_column)
                     .groupBy(F.col(fk.column).cast("string").alias("fk_value"))
                     .agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(fk.child).alias("child_table"), F.lit(fk.column).alias("fk_column"),
                             "fk_value", "n_rows"))
    return _union(parts)
