"""Landing plain CSV order files as the raw feed that every load starts from."""

from __future__ import annotations

import csv
import datetime
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.schema import FEED_BUSINESS
from ordermill.sources import files
from ordermill.sources.csv_records import csv_records
from ordermill.sources.feed import FEED_READ_SCHEMA, MissingColumnsError
from ordermill.sources.store import materialize

# Quotes inside a field are doubled; fields may hold line breaks.
CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True}


def _header(spark: SparkSession, path: str, first: str | None) -> list[str]:
    """The file's column names, from its first record if that is at hand; surplus and unnamed ones get made-up names."""
    if first is None:
        header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    else:
        names = next(csv.reader([first.removeprefix("\ufeff")], strict=True))
        header = [n if n in FEED_BUSINESS and names.count(n) == 1 else f"_c{i}" for i, n in enumerate(names)]
    missing = [c for c in FEED_BUSINESS if c not in header]
    if missing:
        raise MissingColumnsError(f"{path} lacks required columns: {', '.join(missing)}")
    return header


def _text_schema(header: tuple[str, ...] | list[str]) -> str:
    return ", ".join(f"`{c}` string" for c in header)


def _read_whole(spark: SparkSession, path: str, header: list[str]) -> DataFrame:
    """One file read by one task, so that the record numbers rise by one from record to record."""
    rows = spark.read.options(**CSV_OPTIONS).schema(_text_schema(header)).csv(path)
    return rows.select(F.monotonically_increasing_id().alias("record"), *FEED_BUSINESS)


def _read(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The business columns of all files, found by name, with each record's file and place.

    Files are read in splits, but for those whose stray quotes only a parser
    that starts at the top can place.
    """
    records, unsound = csv_records(spark, paths)
    first = {r.file: r.text for r in records.where("record = 0").collect()}
    headers = [_header(spark, path, first.get(i)) for i, path in enumerate(paths)]
    parts = []
    for header in dict.fromkeys(tuple(h) for i, h in enumerate(headers) if i not in unsound):
        same = [i for i, h in enumerate(headers) if tuple(h) == header]
        fields = F.from_csv("text", F.lit(_text_schema(header)), {"escape": '"', "multiLine": "true"})
        parts.append(records.where(F.col("file").isin(same) & (F.col("record") > 0)).select("file", "record", fields.alias("f"))
                     .select("file", "record", *[F.col("f")[c].alias(c) for c in FEED_BUSINESS]))
    parts += [_read_whole(spark, paths[i], headers[i]).select(F.lit(i).alias("file"), "*") for i in sorted(unsound)]
    return reduce(DataFrame.unionByName, parts).select(
        "file", "record", *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in FEED_BUSINESS])


def land_csv_files(spark: SparkSession, paths: list[str], feed_path: str) -> DataFrame:
    """Append CSV files to the feed at `feed_path`, in the order given, and return the whole feed.

    Stamps each record's position over all files (feed_seq), its file's
    position (batch_id) and the landing time.  Values stay as written; empty
    fields are null.  A file that has landed before adds nothing.
    """
    landed, next_seq, next_batch = set(), 0, 0
    if files.exists(spark, feed_path):
        feed = spark.read.parquet(feed_path)
        landed = {r.landed_from for r in feed.select("landed_from").distinct().collect()}
        last = feed.agg(F.max("feed_seq"), F.max("batch_id")).first()
        next_seq, next_batch = last[0] + 1, last[1] + 1
    new = [p for p in dict.fromkeys(paths) if p not in landed]
    if new:
        rows = materialize(_read(spark, new), "landing")
        sizes = {r.file: (r.n, r.first) for r in rows.groupBy("file").agg(F.count("*").alias("n"), F.min("record").alias("first")).collect()}
        starts = accumulate([sizes.get(i, (0, 0))[0] for i in range(len(new))], initial=next_seq)
        shifts = spark.createDataFrame([(i, new[i], s - sizes.get(i, (0, 0))[1]) for i, s in zip(range(len(new)), starts)],
                                       "file int, landed_from string, shift bigint")
        rows.join(F.broadcast(shifts), "file").select(
            (F.col("record") + F.col("shift")).alias("feed_seq"), (F.col("file") + next_batch).cast("bigint").alias("batch_id"),
            F.lit(datetime.datetime.now()).cast("timestamp_ntz").alias("received_at"), *FEED_BUSINESS, "landed_from",
        ).write.mode("append").parquet(feed_path)
    return spark.read.schema(FEED_READ_SCHEMA).parquet(feed_path)
