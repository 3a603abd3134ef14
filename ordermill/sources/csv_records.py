"""Records of quoted CSV files whose fields may hold line breaks, read in splits.

A line break inside quotes belongs to a field, so whether a line starts a
record depends on all quotes before it in the file.  Each split therefore
counts its record starts for both cases, beginning outside and inside quotes.
The splits' quote counts then tell which case holds, and only records that
cross lines are put together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.operators.joins import sized
from ordermill.sources import files
from ordermill.sources.store import materialize

_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD = rf"(?s)^{_FIELD}(?:,{_FIELD})*+\r?\z"


def _plain(path: str) -> Column:
    """A file's full path with one slash after its scheme, as not all of Spark writes three."""
    return F.regexp_replace(path, "^file:/+", "file:/")


def _lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Every line with its split and, from the split's own quotes, its state and record number in either case."""
    numbers = spark.createDataFrame([(f, i) for i, p in enumerate(paths) for f in files.members(spark, p)], "path string, file int")
    # All files are one input, so that the plan doesn't grow with their number.
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        _plain("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"), "value")
    lines = lines.join(F.broadcast(numbers.withColumn("path", _plain("path"))), "path").drop("path")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    split = Window.partitionBy("file", "split").orderBy("line")
    before = F.sum("odd").over(split.rowsBetween(Window.unboundedPreceding, -1))
    lines = lines.withColumn("odd", quotes % 2).withColumn("turned", F.coalesce(before, F.lit(0)) % 2)
    filled = ~F.col("value").isin("", "\r")
    starts = [F.count_if(filled & (F.col("turned") == inside)).over(split.rowsBetween(Window.unboundedPreceding, 0)) for inside in (0, 1)]
    return lines.select("*", starts[0].alias("from_outside"), starts[1].alias("from_inside"))


def _splits(lines: DataFrame) -> DataFrame:
    """Per split: whether it begins inside quotes, and how many records start before it in the file."""
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "split").agg(F.sum("odd").alias("odd"), F.max("from_outside").alias("from_outside"),
                                                F.max("from_inside").alias("from_inside"))
    splits = splits.withColumn("inside", F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2)
    started = F.when(F.col("inside") == 1, F.col("from_inside")).otherwise(F.col("from_outside"))
    return splits.withColumn("started", started).select(
        "file", "split", "inside", F.coalesce(F.sum("started").over(earlier), F.lit(0)).alias("records_before"))


def csv_records(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, set[int]]:
    """(file, record, text) of all records, and the files that can't be read this way.

    `file` is the path's position and `record` counts from 0, the header.
    Empty lines between records are skipped; lines end in \\n or \\r\\n.  A file
    with a quote inside an unquoted field, or with a quote that never closes,
    is named in the second result and has no records in the first, since its
    quotes don't tell where records start.
    """
    lines = materialize(_lines(spark, paths), "csv-lines")
    lines = lines.join(sized(materialize(_splits(lines), "csv-splits")), ["file", "split"])
    inside = (F.col("turned") + F.col("inside")) % 2
    nth = F.when(F.col("inside") == 1, F.col("from_inside")).otherwise(F.col("from_outside"))
    lines = lines.select("file", "split", "line", "value", (inside == 1).alias("continues"), (inside != F.col("odd")).alias("open"),
                         (F.col("records_before") + nth - 1).alias("record"))
    # With the quotes of fields that go on before or after it, each line must be a sound record by itself.
    closed = F.concat(F.when(F.col("continues"), '"').otherwise(""), "value", F.when(F.col("open"), '"').otherwise(""))
    last = F.max_by("open", F.struct("split", "line"))
    states = lines.groupBy("file").agg(F.count_if(~closed.rlike(_RECORD)).alias("n_unsound"), last.alias("open")).collect()
    unsound = {r.file for r in states if r.n_unsound or r.open}

    lines = lines.where(~F.col("file").isin(*unsound)) if unsound else lines
    rest = lines.where("continues").groupBy("file", "record").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("split", "line", "value"))), lambda x: x["value"]), "\n").alias("rest"))
    first = lines.where(~F.col("continues") & ~F.col("value").isin("", "\r"))
    text = F.regexp_replace(F.concat_ws("\n", "value", "rest"), r"\r\z", "")
    return first.join(sized(materialize(rest, "csv-fields")), ["file", "record"], "left").select("file", "record", text.alias("text")), unsound
