"""Join texts whose sets of word n-grams are similar.

MinHash signatures are cut into bands, and texts that share a band become
candidates.  The number of bands and of rows in each follow from the similarity
and the recall that are asked for.  Every candidate pair is then verified on
the full n-gram sets.

A group of m near copies has m * m pairs, so pairs are never rows.  Candidates
are brought together in blocks of bounded size, compared there as matrices, and
leave as one row per text: how many texts it is similar to, and one of them.
Equal texts are compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm import textblocks as tb
from ordermill.llm.columns import put_back, set_aside
from ordermill.llm.components import connected_components
from ordermill.operators.joins import sized
from ordermill.sources.store import materialize

MOST_HASHES = 128
BLOCK_TEXTS = 400


def choose_bands(similarity: float, recall: float) -> tuple[int, int]:
    """The most selective (bands, rows) within MOST_HASHES that find a pair of this similarity with this chance."""
    best = None
    for rows in range(1, MOST_HASHES + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)) if similarity < 1 else 1
        if bands * rows <= MOST_HASHES:
            best = bands, rows
    return best or (MOST_HASHES, 1)


def _ngrams(data: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word n-grams and where each text's begin; a text of fewer words has one of them all.

    Words are letters and digits without case; accented Latin capitals are lowered too.
    """
    low = tb.LOWER[data]
    accented = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97) & (data[:-1] == 0xC3)) + 1
    low[accented] += 32
    starts, ends, first = tb.words(low, bounds, tb.NOT_ALNUM)
    word = tb.span_hashes(tb.prefix_hashes(low), starts, ends)
    count = np.diff(first)
    runs = tb.run_hashes(word, n)
    own = np.maximum(count - n + 1, (count > 0).astype(np.int64))
    begin = np.concatenate([[0], np.cumsum(own)])
    at = np.arange(begin[-1]) - np.repeat(begin[:-1], own) + np.repeat(first[:-1], own)
    short = np.repeat(count < n, own)
    out = np.zeros(len(at), np.uint64)
    out[~short] = runs[at[~short]]
    for i in np.flatnonzero((count > 0) & (count < n)):
        out[begin[i]] = tb.run_hashes(word[first[i] : first[i + 1]], int(count[i]))[0]
    return out, begin


def _signatures(n: int, bands: int, rows: int):
    factors = tb.mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    shifts = tb.mix(factors)

    def signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in tb.blocks(batch.column(2)):
                grams, begin = _ngrams(data, bounds, n)
                full = np.flatnonzero(np.diff(begin))
                keys = np.zeros((len(full), bands), np.uint64)
                for i in range(bands * rows):
                    least = np.minimum.reduceat(grams * factors[i] + shifts[i], begin[full]) if len(full) else np.zeros(0, np.uint64)
                    keys[:, i // rows] = tb.mix(keys[:, i // rows] * np.uint64(tb.MULTIPLIER) + least + np.uint64(i))
                cuts = np.concatenate([[0], np.cumsum(np.diff(begin) > 0) * bands]).astype(np.int32)
                texts = len(bounds) - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, texts), batch.column(1).slice(row, texts),
                     pa.ListArray.from_arrays(pa.array(cuts), pa.array(keys.ravel().view(np.int64)))], names=["doc_id", "node", "bands"])
    return signed


def _gram_sets(n: int):
    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for _, data, bounds in tb.blocks(batch.column(1)):
                grams, begin = _ngrams(data, bounds, n)
                out += [np.unique(grams[a:b]).tobytes() for a, b in zip(begin[:-1], begin[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(out, pa.binary())], names=["node", "component", "grams"])
    return sets


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two sets share."""
    m = len(sets)
    owner = np.repeat(np.arange(m), [len(s) for s in sets])
    order = np.argsort(np.concatenate(sets), kind="stable")
    value, owner = np.concatenate(sets)[order], owner[order]
    begin = np.flatnonzero(np.r_[True, value[1:] != value[:-1]]) if len(value) else np.zeros(0, np.int64)
    size = np.diff(np.r_[begin, len(value)])
    out = np.zeros(m * m, np.int64)
    for k in range(2, 9):  # elements of few sets: count their pairs
        at = begin[size == k]
        for i in range(k):
            for j in range(i + 1, k):
                out += np.bincount(owner[at + i] * m + owner[at + j], minlength=m * m) if len(at) else 0
    out = out.reshape(m, m)
    out = out + out.T
    often = np.flatnonzero(size > 8)  # elements of many sets: multiply matrices
    for part in np.array_split(often, max(1, len(often) // 4096)):
        matrix = np.zeros((m, len(part)), np.float32)
        column = np.repeat(np.arange(len(part)), size[part])
        inner = np.arange(len(column)) - np.repeat(np.cumsum(size[part]) - size[part], size[part])
        matrix[owner[np.repeat(begin[part], size[part]) + inner], column] = 1
        out += (matrix @ matrix.T).astype(np.int64)
    return out


def _compared(similarity: float):
    def compare(rows: pa.Table) -> pa.Table:
        node, at = np.unique(rows["node"].to_numpy(), return_index=True)
        component, part = rows["component"].to_numpy()[at], rows["part"].to_numpy()[at]
        grams = rows["grams"].combine_chunks()
        sets = [np.frombuffer(grams[int(i)].as_py(), np.uint64) for i in at]
        size = np.array([len(s) for s in sets])
        common = _common(sets)
        near = common >= similarity * (size[:, None] + size - common) - 1e-9
        near &= component[:, None] == component
        near &= (part[:, None] != part) | (len(np.unique(part)) == 1)  # two blocks meet for the pairs across them
        np.fill_diagonal(near, False)
        label, last = np.arange(len(node)), None
        while last is None or (label != last).any():
            last = label
            label = np.minimum(label, np.where(near, label, len(node)).min(axis=1, initial=len(node)))
        links = near.sum(1)
        kept = links > 0
        return pa.table({"node": node[kept], "other": node[label[kept]], "links": links[kept].astype(np.int64)})
    return compare


def _blocks(members: DataFrame) -> DataFrame:
    """Deal out candidates so that any two of one component meet in exactly one block.

    Small components share blocks.  Large ones are cut into parts, and a block takes one part or two.
    """
    sizes = members.groupBy("component").agg(F.count("*").alias("size"))
    packs = int(members.count() // BLOCK_TEXTS + 1)
    parts = F.ceil(F.col("size") / BLOCK_TEXTS)
    dealt = members.join(sizes, "component").withColumn("parts", parts).withColumn(
        "part", F.when(F.col("parts") > 1, F.pmod(F.xxhash64("node"), "parts")).otherwise(0))
    dealt = dealt.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    block = F.when(F.col("parts") > 1, F.struct("component", F.least("part", "with").alias("i"), F.greatest("part", "with").alias("j"))).otherwise(
        F.struct(F.pmod("component", F.lit(packs)).alias("component"), F.lit(-1).cast("long").alias("i"), F.lit(-1).cast("long").alias("j")))
    return dealt.select("node", "component", "part", block.alias("block"), "grams")


def _text_node() -> Column:
    """Stands for a text in joins; null without text."""
    return F.when(F.length("text") > 0, F.xxhash64("text"))


def _grouped(docs: DataFrame, n: int, similarity: float, recall: float) -> DataFrame:
    """doc_id, node, group (null without text) and n_links of every input row."""
    bands, rows = choose_bands(similarity, recall)
    node = _text_node()
    signed = materialize(docs.select("doc_id", node.alias("node"), "text").mapInArrow(
        _signatures(n, bands, rows), "doc_id long, node long, bands array<long>"), "signatures")
    texts = signed.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    banded = materialize(texts.select("node", F.explode("bands").alias("band")), "bands")
    shared = banded.groupBy("band").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    candidates = materialize(connected_components(banded.join(shared, "band").select(F.col("node").alias("a"), "b")), "candidates")

    keyed = docs.select(node.alias("node"), "text", "doc_id")
    chosen = candidates.join(texts.select("node", "doc_id"), "node")
    chosen = sized(materialize(chosen, "chosen-texts"))
    same = keyed["doc_id"].eqNullSafe(chosen["doc_id"]) & (keyed["node"] == chosen["node"])
    sets = (keyed.join(chosen, same).select(keyed["node"], "text", "component")
            .mapInArrow(_gram_sets(n), "node long, component long, grams binary"))
    compared = materialize(_blocks(materialize(sets, "gram-sets")).groupBy("block").applyInArrow(
        _compared(similarity), "node long, other long, links long"), "links")
    groups = connected_components(compared.select(F.col("node").alias("a"), F.col("other").alias("b")))
    links = compared.groupBy("node").agg(F.sum("links").alias("n_links")).join(groups, "node")
    return materialize(signed.drop("bands").join(links, "node", "left").select(
        "doc_id", "node", F.coalesce("component", "node").alias("group"), F.coalesce("n_links", F.lit(0)).alias("n_links")), "grouped")


def join_similar_texts(docs: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.9995) -> DataFrame:
    """Find, for every document, which group of similar texts it is in and how many texts it is similar to.

    Two texts are linked if the Jaccard similarity of their word n-grams is at
    least `similarity`; such a pair is found with a chance of `recall` or more.
    Returns one row per input row: doc_id, class_id (the smallest doc_id among
    all documents that links and equal texts connect) and n_links (different
    texts linked to this one).  Documents without text are in no group: their
    class_id is their own id.  Repeated rows count as copies.
    """
    found = _grouped(docs, n, similarity, recall)
    first = found.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("class_id"))
    return found.join(first, "group", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), "n_links")


def keep_one_of_each(docs: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.9995) -> DataFrame:
    """Keep one document of every group of similar texts, and all documents without text.

    The one with the smallest id stays; documents without an id come last.
    Different texts under one id are documents of their own.  Of a repeated row
    one copy stays.
    """
    key = F.xxhash64("doc_id", "node")
    found = _grouped(docs, n, similarity, recall).where("group IS NOT NULL").select("doc_id", "group", key.alias("_key"))
    first = found.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key"))["_key"].alias("stays"))
    rows = materialize(found.join(first, "group").groupBy("_key").agg(
        F.first(F.col("_key") == F.col("stays")).alias("stays"), F.count("*").alias("n")).where("NOT stays OR n > 1"), "extra-copies")

    needed = "doc_id", "text"
    keyed = set_aside(docs, *needed).withColumn("_key", F.when(_text_node().isNotNull(), F.xxhash64("doc_id", _text_node())))
    kept = keyed.join(sized(rows.select("_key")), "_key", "left_anti")
    repeated = materialize(rows.where("stays").select("_key"), "repeated-rows")
    if not repeated.isEmpty():
        kept = kept.unionByName(keyed.join(sized(repeated), "_key", "left_semi").dropDuplicates(["_key"]))
    return put_back(kept, docs, *needed)
