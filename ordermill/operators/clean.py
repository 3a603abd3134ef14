"""Cleaning the landed feed into one typed row per order.

Steps, in order (the order matters: the first *valid* row of an order wins):

1. parse numbers, times and flags (ordermill.functions.parse);
2. drop rows lacking order_id, customer_id, restaurant_id or order_time;
3. reject rows that break a warehouse column rule, with the first breach;
4. keep the row with the smallest feed_seq per order_id;
5. unify label spellings: values equal after folding are one label, spelled as
   the lookup row names it, else as the earliest clean row spells it.

Deduplication is a hash aggregation of ``min(struct(feed_seq, ...))`` rather
than a window, so resends of one hot order collapse map-side before the
shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.parse import (ParsedNumber, bounded_number, fits_type, number_base, number_final, parse_flag,
                                       parse_time)
from ordermill.functions.text import fold_label
from ordermill.operators.joins import broadcast_limit
from ordermill.sources.store import materialize
from ordermill.schema import (
    CLEAN_SCHEMA,
    FEED_BUSINESS,
    FEED_META,
    FLAG_COLUMNS,
    LABEL_COLUMNS,
    NUMBER_RULES,
    TEXT_COLUMNS,
    TIME_COLUMNS,
    ddl_columns,
    ddl_names,
    text_limit,
)

CLEAN_COLUMNS = ddl_names(CLEAN_SCHEMA)
_CLEAN_TYPES = dict(ddl_columns(CLEAN_SCHEMA))

# Label columns whose spelling a lookup table fixes: column -> (lookup, name column).
DIM_LABELS = {"location": ("city_dim", "city"), "preferred_cuisine": ("cuisine_dim", "cuisine_name"),
              "route_taken": ("route_dim", "route_name")}


@dataclass(frozen=True)
class Lookups:
    """The lookup rows the warehouse holds before a load."""

    city_dim: DataFrame
    cuisine_dim: DataFrame
    route_dim: DataFrame


def parse_base(feed: DataFrame) -> DataFrame:
    """Feed columns plus the first parsing stage of every number and time column."""
    cols = [F.col(c) for c in FEED_META + FEED_BUSINESS]
    for c, rule in NUMBER_RULES.items():
        cols += [expr.alias(f"_{part}_{c}") for part, expr in number_base(F.col(c), rule).items()]
    cols += [parse_time(F.col(c)).alias(f"_t_{c}") for c in TIME_COLUMNS]
    return feed.select(*cols)


def parsed_numbers(base: DataFrame) -> dict[str, ParsedNumber]:
    """Second parsing stage of every number column of a `parse_base` frame."""
    out = {}
    for c, rule in NUMBER_RULES.items():
        parts = {p: F.col(f"_{p}_{c}") for p in ("ok", "rounded", "negative", "precise") if f"_{p}_{c}" in base.columns}
        out[c] = number_final(parts, F.col(c).isNotNull(), rule)
    return out


def first_breach(out_of_range: dict[str, Column]) -> Column:
    """struct(column_name, rule) of the row's first breach in feed order, or null."""
    breaches = {c: F.length(c) > text_limit(c) for c in TEXT_COLUMNS} | out_of_range
    columns = [c for c in FEED_BUSINESS if c in breaches]
    rules = {c: "too_long" if c in TEXT_COLUMNS else "out_of_range" for c in columns}
    return F.coalesce(*[F.when(breaches[c], F.struct(F.lit(c).alias("column_name"), F.lit(rules[c]).alias("rule"))) for c in columns])


def has_keys() -> Column:
    """The row has order_id, customer_id, a parseable restaurant_id and a valid order_time.

    An out-of-range restaurant_id is still present; the row is then rejected, not dropped.
    """
    return (
        F.col("order_id").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("_ok_restaurant_id")
        & F.col("_t_order_time").isNotNull()
    )


def parse_feed(feed: DataFrame) -> DataFrame:
    """Typed feed rows with `_has_keys` and `_breach` (first rule breach) columns; nothing dropped.

    Labels stay as written.
    """
    base = feed.select(*FEED_META, *FEED_BUSINESS, *[parse_time(F.col(c)).alias(f"_t_{c}") for c in TIME_COLUMNS],
                       *[bounded_number(F.col(c), rule).alias(f"_n_{c}") for c, rule in NUMBER_RULES.items()])
    base = base.withColumn("_ok_restaurant_id", F.col("_n_restaurant_id").isNotNull())
    fits = {c: fits_type(F.col(f"_n_{c}"), rule) for c, rule in NUMBER_RULES.items()}
    typed = {c: F.when(fits[c], F.col(f"_n_{c}").cast(_CLEAN_TYPES[c])) for c in NUMBER_RULES}
    typed |= {c: F.col(f"_t_{c}") for c in TIME_COLUMNS} | {c: parse_flag(F.col(c)) for c in FLAG_COLUMNS}
    return base.select(
        *[typed.get(c, F.col(c)).cast(_CLEAN_TYPES[c]).alias(c) for c in FEED_META + FEED_BUSINESS],
        has_keys().alias("_has_keys"),
        first_breach({c: ~fit for c, fit in fits.items()}).alias("_breach"),
    )


def stage_feed(feed: DataFrame) -> DataFrame:
    """The typed feed with key and rule flags, written once to the shared folder.

    Parsing is the expensive step of cleaning; staging it means every later
    step (rejects, deduplication, audits) filters plain columns instead of
    re-parsing, and Spark cannot copy the parse expressions into those filters.
    """
    return materialize(parse_feed(feed), "staged_feed")


def reject_rows(staged: DataFrame) -> DataFrame:
    """Keyed feed rows that break a column rule: feed_seq, order_id, column_name, rule."""
    return staged.where(F.col("_has_keys") & F.col("_breach").isNotNull()).select(
        "feed_seq", "order_id", F.col("_breach.column_name").alias("column_name"),
        F.col("_breach.rule").alias("rule"),
    )


def candidate_rows(staged: DataFrame) -> DataFrame:
    """Typed rows that keep all keys and break no rule: the rows deduplication chooses from."""
    return staged.where(F.col("_has_keys") & F.col("_breach").isNull()).select(*CLEAN_COLUMNS)


def first_row_per_key(rows: DataFrame, key: str, order: str = "feed_seq") -> DataFrame:
    """The row with the smallest `order` per `key`, via a partially aggregated min(struct).

    A hash aggregate combines map-side, so a key holding a large share of the
    rows never lands whole in one task.
    """
    others = [c for c in rows.columns if c not in (key, order)]
    packed = F.min(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_first")
    return rows.groupBy(key).agg(packed).select(
        F.col(f"_first.{order}").alias(order), F.col(key), *[F.col(f"_first.{c}").alias(c) for c in others]
    ).select(*rows.columns)


def dim_spellings(lookups: Lookups) -> DataFrame:
    """(column_name, fold, label) fixed by the lookup rows."""
    parts = []
    for column, (dim, name) in DIM_LABELS.items():
        df = getattr(lookups, dim)
        parts.append(df.select(F.lit(column).alias("column_name"), fold_label(F.col(name)).alias("fold"),
                               F.col(name).alias("label")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _unpivoted(rows: DataFrame, columns: list[str] = LABEL_COLUMNS) -> DataFrame:
    """Unpivot label columns to (feed_seq, column_name, value), non-null values only."""
    return rows.select(
        "feed_seq",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns
        ])).alias("_l"),
    ).where(F.col("_l.value").isNotNull()).select("feed_seq", "_l.column_name", "_l.value")


def label_long(rows: DataFrame, columns: list[str] = LABEL_COLUMNS) -> DataFrame:
    """Unpivoted label columns with their fold keys: (feed_seq, column_name, value, fold)."""
    return _unpivoted(rows, columns).withColumn("fold", fold_label(F.col("value")))


def label_values(rows: DataFrame) -> DataFrame:
    """(column_name, value, feed_seq, fold): the distinct labels, where each comes first, and their fold keys.

    Folding is slow, so it comes after the rows are brought down to distinct values.
    """
    values = _unpivoted(rows).groupBy("column_name", "value").agg(F.min("feed_seq").alias("feed_seq"))
    return values.withColumn("fold", fold_label(F.col("value")))


def spelling_map(values: DataFrame, known: DataFrame) -> DataFrame:
    """Known spellings win; other fold groups of the `label_values` take their earliest row's spelling."""
    earliest = values.groupBy("column_name", "fold").agg(F.min(F.struct("feed_seq", "value")).alias("_m"))
    fresh = earliest.join(known.select("column_name", "fold"), ["column_name", "fold"], "left_anti")
    return known.select("column_name", "fold", "label").unionByName(
        fresh.select("column_name", "fold", F.col("_m.value").alias("label")))


def apply_spellings(rows: DataFrame, spellings: DataFrame, values: DataFrame | None = None) -> DataFrame:
    """Replace each label by its group's spelling (one lookup join per label column).

    Only the values that are spelled otherwise are looked up.  They are stored
    and measured once, and each column's are broadcast if their rows, and their
    text at 100 bytes a row, are under the limit.  `values` are the stored
    `label_values` of the rows, if there are any.
    """
    if values is None:
        values = label_values(rows.withColumn("feed_seq", F.lit(0)))
    respelled = materialize(values.join(spellings, ["column_name", "fold"])
                            .where("value <> label").select("column_name", "value", "label"), "respelled")
    limit = broadcast_limit(spellings.sparkSession)
    small = {r["column_name"]: r["n"] <= limit and r["size"] <= 100 * limit for r in respelled.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("value") + F.octet_length("label")).alias("size")).collect()}
    out = rows
    for c in [c for c in LABEL_COLUMNS if c in small]:
        m = respelled.where(F.col("column_name") == c).select(F.col("value").alias(c), F.col("label").alias("_label"))
        out = out.join(F.broadcast(m) if small[c] else m, c, "left").withColumn(c, F.coalesce("_label", c)).drop("_label")
    return out.select(*rows.columns)


def fixed_spellings(lookups: Lookups, known: DataFrame | None = None) -> DataFrame:
    """Spellings decided before this data: lookup names, then spellings stored earlier."""
    fixed = dim_spellings(lookups)
    if known is not None:
        extra = known.join(fixed.select("column_name", "fold"), ["column_name", "fold"], "left_anti")
        fixed = fixed.unionByName(extra.select("column_name", "fold", "label"))
    return fixed


def clean_feed(staged: DataFrame, lookups: Lookups, known: DataFrame | None = None) -> DataFrame:
    """One clean, typed row per order_id: the first valid row, labels spelled consistently.

    `staged` is the output of `stage_feed`.  `known` holds spellings already
    fixed by stored data; the lookup rows' names are always known.  The
    deduplicated rows are materialized once, because both the spelling map and
    the final rows are computed from them.
    """
    winners = materialize(first_row_per_key(candidate_rows(staged), "order_id"))
    values = materialize(label_values(winners))
    spellings = materialize(spelling_map(values, fixed_spellings(lookups, known)))
    return apply_spellings(winners, spellings, values)


def cleaning_counts(staged: DataFrame) -> DataFrame:
    """rows_in, dropped_missing_keys, rejected, dropped_duplicates, rows_out in one aggregation."""
    parsed = staged.select("order_id", "_has_keys", F.col("_breach").isNotNull().alias("_bad"))
    candidate = F.col("_has_keys") & ~F.col("_bad")
    return parsed.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~F.col("_has_keys")).alias("dropped_missing_keys"),
        F.count_if(F.col("_has_keys") & F.col("_bad")).alias("rejected"),
        F.count_if(candidate).alias("_candidates"),
        F.count_distinct(F.when(candidate, F.col("order_id"))).alias("rows_out"),
    ).select(
        "rows_in", "dropped_missing_keys", "rejected",
        (F.col("_candidates") - F.col("rows_out")).alias("dropped_duplicates"), "rows_out",
    )
