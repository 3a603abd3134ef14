"""A Merkle tree over a dataset: proves for each document that it belongs to the dataset and is unchanged.

Each document is a leaf.  The leaves of a source stand in order of doc_id; every
FANOUT consecutive nodes are hashed into a parent until one is left, the
source's subroot.  The subroots, in order of source, form a tree of their own
up to the root.

Trees are built level by level.  A window over each run of siblings gives every
node the hashes before and after it by lag and lead with fixed offsets; the
first child of a run thereby hashes the parent.  Paths to the root are then
handed down from parents to children, so each join meets a table of a sixteenth
of the rows.  Texts are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.ranking import number_rows
from ordermill.sources.store import materialize

FANOUT = 16
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf(*values: Column) -> Column:
    """Hash of a row: each value as its length in bytes, a colon and its text; null as a dash."""
    text = [v.cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in text))


def _siblings(nodes: DataFrame) -> DataFrame:
    """Add `before` and `after`: the hashes of a node's siblings to its left and right, joined."""
    run = Window.partitionBy("tree", "parent").orderBy("place")
    slot = F.col("place") % FANOUT
    length = F.least(F.lit(FANOUT), F.col("level_nodes") - F.col("parent") * FANOUT)
    offsets = range(1, FANOUT)
    return nodes.withColumns({
        "before": F.concat_ws("", *(F.when(slot >= k, F.lag("hash", k).over(run)) for k in reversed(offsets))),
        "after": F.concat_ws("", *(F.when(slot + k < length, F.lead("hash", k).over(run)) for k in offsets))})


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of all trees by level, from the leaves (tree, place, level_nodes, hash) up; done trees drop out."""
    levels = [leaves.withColumn("parent", F.floor(F.col("place") / FANOUT))]
    while (levels[-1].agg(F.max("level_nodes")).first()[0] or 0) > 1:
        first = _siblings(levels[-1].where("level_nodes > 1")).where(F.col("place") % FANOUT == 0)
        parents = first.select("tree", F.col("parent").alias("place"), F.ceil(F.col("level_nodes") / FANOUT).alias("level_nodes"),
                               digest(F.col("hash"), F.col("after")).alias("hash"))
        levels.append(materialize(parents.withColumn("parent", F.floor(F.col("place") / FANOUT)), "merkle-nodes"))
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """tree and hash of the node that each tree ends in."""
    tops = [level.where("level_nodes = 1").select("tree", "hash") for level in levels]
    out = tops[0]
    for t in tops[1:]:
        out = out.unionByName(t)
    return materialize(out, "merkle-roots")


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Add `subroot` and `path` to the leaves.

    `tops` gives the top of each tree (tree, subroot) and the path from there.
    A path lists the siblings before and after the node on each level upwards.
    """
    above = None
    for i, level in reversed(list(enumerate(levels))):
        found = level.where("level_nodes = 1").join(tops, "tree")
        if above is not None:
            step = F.array(F.struct("before", "after"))
            children = _siblings(level.where("level_nodes > 1")).join(above, ["tree", "parent"])
            found = found.unionByName(children.withColumn("path", F.concat(step, "path")).drop("before", "after"))
        if i:
            above = materialize(found.select("tree", F.col("place").alias("parent"), "subroot", "path"), "merkle-paths")
    return found


def prove_documents(docs: DataFrame, found: str = "text") -> DataFrame:
    """Build the tree over `docs` and check each document, as found later, against the root.

    `docs` needs doc_id, source, lang, n_chars and text.  The column named by
    `found` holds the text as it was found; by default it is the text itself.
    Returns, for each row,

    * doc_id, leaf, subroot (of the source), root;
    * proof_sha256: hash of all siblings on the way to the root, from left to right and upwards;
    * folded_root: the root that the found text and these siblings lead to;
    * verified: whether that is the root.

    Any value may be null; documents without a source form the first source.
    Rows with one doc_id follow each other by their leaf's hash, so repeated
    rows are leaves of their own.  An empty table gives an empty result.
    """
    own = [F.col(c) for c in COLUMNS]
    tree = F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit(""))  # sorts like the source, null first
    found_leaf = leaf(*own[:-1], F.col(found)) if found != "text" else F.col("hash")
    leaves = docs.select(tree.alias("tree"), *own, *([found] if found != "text" else [])).withColumn("hash", leaf(*own))
    leaves = materialize(leaves.select("tree", "doc_id", "hash", found_leaf.alias("found_leaf")), "merkle-leaves")
    placed = number_rows(leaves, ["tree"], ["doc_id", "hash"]).withColumnRenamed("group_rows", "level_nodes")
    levels = _levels(materialize(placed, "merkle-leaves"))

    subroots = _tops(levels).withColumnRenamed("tree", "member")
    order = number_rows(subroots, [], ["member"]).withColumnRenamed("group_rows", "level_nodes")
    upper = _levels(materialize(order.withColumn("tree", F.lit("")), "merkle-subroots"))
    top = _tops(upper)
    root = top.first()
    start = top.select("tree", F.lit("").alias("subroot"), F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    tops = _with_paths(upper, start).select(F.col("member").alias("tree"), F.col("hash").alias("subroot"), "path")

    fold = F.aggregate("path", F.col("found_leaf"), lambda h, s: digest(s["before"], h, s["after"]))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    root = F.lit(root["hash"] if root else None).cast("string")
    return (_with_paths(levels, materialize(tops, "merkle-paths"))
            .select("doc_id", F.col("hash").alias("leaf"), "subroot", root.alias("root"), F.sha2(siblings, 256).alias("proof_sha256"),
                    fold.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root")))
