"""Mix sources to target sizes by entropy balancing.

Each document gets a rate between 0 and `most`, as close to 1 as the targets
allow in terms of relative entropy.  The solution is a tilted rate
most / (1 + exp(-t * length)) with one t for each source; Newton steps on the
convex dual find t.  Documents of one source and length have one rate, so the
steps run on counts of lengths, not on documents.  Rates are then rounded to
whole copies so that each source comes out near its target.

Everything is DataFrame code; the driver sees totals only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.columns import put_back, set_aside
from ordermill.operators.joins import sized
from ordermill.sources.store import materialize

WORDS = r"[^\x20\x09-\x0D]+"
STEPS = 8              # Newton steps in one job
TOLERANCE = 1e-6
FILL_PASSES = 6
DOCS_PER_TASK = 50_000


def _numbered(sources: DataFrame) -> DataFrame:
    """Add the position of each `origin` in sorted order, counted within ranges and then across them."""
    ranged = materialize(sources.repartitionByRange("origin").withColumn("range", F.spark_partition_id()), "source-order")
    before = F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = ranged.groupBy("range").agg(F.count("*").alias("n")).select("range", F.coalesce(before, F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("range").orderBy("origin")) - 1
    return ranged.join(offsets, "range").withColumn("position", place + F.col("offset")).drop("range", "offset")


def share_out(sources: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Add `target` to sources with their source_size.

    The targets add up to `share` times all sizes, in proportion to the weights,
    which the sources take in turn.  None exceeds `most` times its source's
    size; what is cut off is shared out again among the others.
    """
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("position") % len(weights) + 1).cast("int"))
    sources = materialize(_numbered(sources).withColumn("weight", weight), "source-weights")
    cap = most * F.col("source_size")
    total = share * float(sources.agg(F.sum("source_size")).first()[0] or 0)
    level, capped = 0.0, -1
    while True:
        full = F.col("weight") * level >= cap
        row = sources.agg(F.sum(full.cast("int")).alias("n"), F.sum(F.when(full, cap)).alias("full"),
                          F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if not row["open"] or row["n"] == capped:
            break
        capped, level = row["n"], (total - (row["full"] or 0)) / row["open"]
    return sources.withColumn("target", F.least(F.col("weight") * level, cap)).drop("weight", "position")


def _rates(lengths: DataFrame, most: float) -> DataFrame:
    """Add `rate` to counts of lengths, so that each source's expected size is its target."""
    own = Window.partitionBy("origin")
    scaled = F.col("size") * F.sum("n").over(own) / F.col("source_size")
    rows = materialize(lengths.withColumns({"scaled": scaled, "tilt": F.lit(0.0)}), "tilts")
    rate = most / (1 + (most - 1) * F.exp(-F.col("tilt") * F.col("scaled")))
    words = F.col("n") * F.col("size")
    full = F.col("target") >= F.col("source_size") * most * (1 - 1e-9)
    for _ in range(12):
        for _ in range(STEPS):
            # Starting from 0 the dual's slope has one curvature up to the solution, so no step overshoots.
            rows = rows.withColumn("rate", rate)
            slope = F.sum(words * F.col("scaled") * F.col("rate") * (1 - F.col("rate") / most)).over(own)
            step = (F.col("target") - F.sum(words * F.col("rate")).over(own)) / slope
            rows = rows.withColumn("step", F.when(slope > 0, step).otherwise(0.0)).withColumn("tilt", F.col("tilt") + F.col("step"))
        rows = materialize(rows.withColumn("rate", F.when(full, F.lit(float(most))).otherwise(rate)), "tilts")
        off = rows.groupBy("origin").agg(F.abs(F.sum(words * F.col("rate")) / F.first("target") - 1).alias("off"))
        if (off.agg(F.max("off")).first()[0] or 0) < TOLERANCE:
            break
    return rows.drop("step", "scaled", "tilt")


def _whole_copies(lengths: DataFrame, most: float) -> DataFrame:
    """Add `copies` for all documents of a source and length together.

    Expected copies are rounded down.  What a source then lacks is filled with
    single copies, first where most was rounded off, then from long to short.
    """
    own = Window.partitionBy("origin")
    words = lambda n: F.sum(F.col("size") * n).over(own)
    rows = lengths.withColumn("copies", F.floor(F.col("n") * F.col("rate") + 1e-9))
    rows = rows.withColumn("lost", F.col("n") * F.col("rate") - F.col("copies")).withColumn("lack", F.col("target") - words(F.col("copies")))
    for i in range(FILL_PASSES):
        fits = (F.col("copies") < most * F.col("n")) & (F.col("size") <= F.col("lack"))
        order = [F.desc("lost"), F.desc("size")] if i == 0 else [F.desc("size")]
        so_far = F.sum(F.when(fits, F.col("size")).otherwise(0)).over(own.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
        rows = rows.withColumn("more", (fits & (so_far <= F.col("lack"))).cast("int"))
        rows = rows.withColumn("lack", F.col("lack") - words(F.col("more"))).withColumn("copies", F.col("copies") + F.col("more"))
    return rows.select("origin", "size", "n", "rate", "copies")


def mix_sources(docs: DataFrame, weights: list[float], source: str = "source", share: float = 1.5, most: int = 2) -> DataFrame:
    """Decide how many copies of each document a mix takes.

    `docs` needs doc_id, text and the column named by `source`; documents
    without a source form the last one.  Returns one row per input row: doc_id,
    size (words), source_size, target (both of its source), rate, copies (0 to
    `most`) and taken (words).  Null and empty texts have size 0 and are not
    taken.  Repeated rows count each.  The same input gives the same mix.
    """
    return _decided(docs.select("doc_id", "text", source), weights, source, share, most)


def take_mix(docs: DataFrame, weights: list[float], source: str = "source", share: float = 1.5, most: int = 2) -> DataFrame:
    """The mix itself: documents with all their columns, as often as mix_sources would take their source and length.

    Documents may share an id or have none; each row is decided on its own.  The
    rows draw lots.  Of one source and length, those up to a limit get one copy
    more than the others, so only the limits are computed and joined, and the
    documents stay where they are.
    """
    needed = "doc_id", "text", source
    # Stored, as the numbers of rows that are computed twice could differ.
    rows = materialize(_measured(set_aside(docs, *needed).withColumn("_row", F.monotonically_increasing_id()), source, "_origin", "_size"),
                       "numbered-documents")
    lots = rows.select(F.col("_origin").alias("origin"), F.col("_size").alias("size"), F.xxhash64("_row").alias("lot"))
    copies = _planned(lots, weights, share, most)[1]
    limits = materialize(_limits(lots, copies).select(*(F.col(c).alias(f"_{c}") for c in ("origin", "size", "each", "limit"))), "mix-limits")
    extra = F.coalesce(F.xxhash64("_row") <= F.col("_limit"), F.lit(False)).cast("long")
    taken = rows.join(sized(limits), ["_origin", "_size"]).withColumn("_copies", F.col("_each") + extra)
    taken = taken.where("_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies")))
    return put_back(taken, docs, *needed)


def _limits(lots: DataFrame, copies: DataFrame) -> DataFrame:
    """For each origin and size: the copies that each document gets, and the highest lot that gets one more, if any."""
    group = ["origin", "size"]
    shares = materialize(copies.select(*group, F.floor(F.col("copies") / F.col("n")).alias("each"), (F.col("copies") % F.col("n")).alias("more"),
                                       F.ceil(F.col("n") / DOCS_PER_TASK).alias("parts")), "mix-shares")
    # Large groups are cut into ranges of lots, of which only the one with the limit is sorted.
    part = F.floor((F.col("lot") / 2.0**64 + 0.5) * F.col("parts"))
    drawn = lots.join(sized(shares.where("more > 0")), group).withColumn("part", part)
    upto = F.sum("in_part").over(Window.partitionBy(*group).orderBy("part"))
    parts = drawn.groupBy(*group, "part", "more").agg(F.count("*").alias("in_part")).withColumn("upto", upto)
    wanted = parts.where("more > upto - in_part AND more <= upto").select(*group, "part", (F.col("more") - F.col("upto") + F.col("in_part")).alias("rank"))
    place = F.row_number().over(Window.partitionBy(*group).orderBy("lot"))
    limits = drawn.join(sized(materialize(wanted, "mix-limits")), [*group, "part"]).withColumn("place", place).where("place = rank")
    return shares.join(limits.select(*group, F.col("lot").alias("limit")), group, "left")


def _measured(docs: DataFrame, source: str, origin: str, size: str) -> DataFrame:
    """Add a name for the source that is never null and sorts like it, null last, and the number of words."""
    return docs.withColumns({origin: F.coalesce(F.concat(F.lit("0"), F.col(source).cast("string")), F.lit("1")),
                             size: F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")})


def _planned(docs: DataFrame, weights: list[float], share: float, most: int) -> tuple[DataFrame, DataFrame]:
    """The sources with their targets, and the copies of each origin and size, from documents with these two columns."""
    sources = share_out(docs.groupBy("origin").agg(F.sum("size").alias("source_size")), weights, share, most)
    sources = materialize(sources, "source-targets")
    lengths = docs.where("size > 0").groupBy("origin", "size").agg(F.count("*").alias("n")).join(sources, "origin")
    return sources, materialize(_whole_copies(_rates(lengths, float(most)), most), "copies")


def _decided(docs: DataFrame, weights: list[float], source: str, share: float, most: int) -> DataFrame:
    """What mix_sources returns, with all columns of `docs` but text and source."""
    own = [c for c in docs.columns if c not in ("text", source)]
    measured = materialize(_measured(docs, source, "origin", "size").select(*own, "origin", "size"), "sizes")
    sources, copies = _planned(measured, weights, share, most)

    # Documents of one source and length share its copies by their place in a fixed order.  Large groups are split.
    part = F.pmod(F.xxhash64("doc_id"), F.greatest(F.lit(1), F.floor(F.col("n") / DOCS_PER_TASK)))
    placed = measured.join(copies, ["origin", "size"], "left").withColumn("part", F.coalesce(part, F.lit(0)))
    before = F.sum("in_part").over(Window.partitionBy("origin", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = (copies.where(F.col("n") >= 2 * DOCS_PER_TASK).select("origin", "size").join(placed, ["origin", "size"])
             .groupBy("origin", "size", "part").agg(F.count("*").alias("in_part"))
             .select("origin", "size", "part", F.coalesce(before, F.lit(0)).alias("before")))
    inner = Window.partitionBy("origin", "size", "part").orderBy(F.xxhash64("doc_id", F.lit(1)), *own)
    placed = placed.where("size > 0").withColumn("place", F.row_number().over(inner) - 1).unionByName(
        placed.where("size = 0").withColumn("place", F.lit(0)))
    place = F.col("place") + F.coalesce("before", F.lit(0))
    upto = lambda k: F.floor(k * F.col("copies") / F.col("n"))
    return (placed.join(parts, ["origin", "size", "part"], "left").join(sources, "origin")
            .withColumn("copies", F.coalesce(upto(place + 1) - upto(place), F.lit(0)).cast("long"))
            .select(*own, "size", "source_size", "target", F.coalesce("rate", F.lit(0.0)).alias("rate"), "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))
