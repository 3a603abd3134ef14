"""Class-based bigram language model, trained and applied with Spark.

Every word belongs to a class.  The model takes the probability of a text from
which classes follow each other and how often a class emits the word:
P(word | before) = P(class of word | class of before) * P(word | its class).

Classes come from exchange clustering: words move between classes as long as
the training text gets likelier.  The most frequent words move one by one, with
all others in groups that end alike.  Then every other word leaves its group:
Spark counts how often it stands next to each class, and it moves to the class
that makes these places likeliest.  Moves of rarer words hardly change the
classes, so they are made at once, in ROUNDS rounds.

Counts cover every training text.  Words are told apart by 64-bit hashes.
Frequent words are looked up in a bounded table that every task holds; the rest
meet their counts and classes in a join, which has no hot keys, as no frequent
word is left.  As the word before, a word outside the table stands for those
that end alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm import textblocks as tb
from ordermill.sources.store import materialize

HEAD_WORDS = 200_000  # words whose counts every task holds
OWN_UNITS = 512       # of these, the most frequent that move one by one
ENDINGS = 128         # groups of other words, by their last two bytes
CLASSES = 40
ROUNDS = 2            # in which all other words move
END = OWN_UNITS + ENDINGS  # the unit of the end of a text, alone in the last class
UNITS = END + 1
END_WORD = np.uint64(2**64 - 1)
FLUSH_WORDS = 1 << 19  # keys that a task counts before it passes them on; it holds four times as many at most


@dataclass
class Lookup:
    """What a task needs to know of the words; all arrays have bounded sizes."""

    words: np.ndarray        # sorted hashes of frequent words
    counts: np.ndarray
    before: np.ndarray       # class of each as the word before
    classes: np.ndarray      # class of each
    of_ending: np.ndarray    # class of groups that end alike: for other words as the word before, and for new ones
    log_step: np.ndarray     # log10 P(class | class before)
    log_size: np.ndarray     # by class: log10 of what emission counts are divided by


@dataclass
class ClassModel:
    vocabulary: DataFrame    # word (hash), n, class
    rarest_head: int         # words with at least this count are in the lookup
    lookup: Lookup
    tokens: int
    distinct: int
    texts: int


def _tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending group of every word, and where each text's words begin."""
    low = tb.LOWER[data]
    starts, ends, first = tb.words(low, bounds, tb.BLANKS)
    before = np.where(ends - starts > 1, low[ends - 2] if len(ends) else 0, 0).astype(np.int64)
    group = (31 * before + (low[ends - 1] if len(ends) else 0)) % ENDINGS
    return tb.span_hashes(tb.prefix_hashes(low), starts, ends), group, first


def _grouped(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, and where in it each key begins."""
    order = np.argsort(key)
    key, first = key[order], np.ones(len(key), bool)
    first[1:] = key[1:] != key[:-1]
    return order, np.flatnonzero(first)


def _tallied(parts: Iterable[tuple[np.ndarray, ...]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Count equal keys in parts of (key, columns that it determines), a bounded number of keys at a time."""
    held: list[tuple[np.ndarray, ...]] = []
    size = 0

    def merged() -> tuple[np.ndarray, ...]:
        key, *columns, n = (np.concatenate(x) for x in zip(*held, strict=True))
        held.clear()
        order, starts = _grouped(key)
        at = order[starts]
        return key[at], *(c[at] for c in columns), np.add.reduceat(n[order], starts)

    def batch_of(rows: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        word, group, n = rows[1:]
        return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(group.astype(np.int32)), pa.array(n)], names=names)

    for key, *columns in parts:
        order, starts = _grouped(key)
        at = order[starts]
        held.append((key[at], *(c[at] for c in columns), np.diff(starts, append=len(key))))
        size += len(at)
        if size > 4 * FLUSH_WORDS:
            held = [merged()]
            size = len(held[0][0])
            if size > FLUSH_WORDS:
                yield batch_of(held[0])
                held, size = [], 0
    if held:
        yield batch_of(merged())


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokens = (_tokens(data, bounds) for batch in batches for _, data, bounds in tb.blocks(batch.column(0)))
    yield from _tallied(((word, word, group) for word, group, _ in tokens), ["word", "ending", "n"])


def _places(word: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Place of every word in a sorted table, or -1."""
    if not len(words):
        return np.full(len(word), -1)
    at = np.minimum(np.searchsorted(words, word), len(words) - 1)
    return np.where(words[at] == word, at, -1)


def _looked_up(at: np.ndarray, values: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
    return np.where(at >= 0, values[at], otherwise) if len(values) else otherwise


def _with_ends(values: np.ndarray, first: np.ndarray, end: int) -> np.ndarray:
    """The sequence of all texts with `end` before the first and after every text."""
    return np.concatenate([[end], np.insert(values, first[1:], end)])


def _pair_counts(table) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, units = table.value
        total = np.zeros(UNITS * UNITS, np.int64)
        for batch in batches:
            for _, data, bounds in tb.blocks(batch.column(0)):
                word, group, first = _tokens(data, bounds)
                seq = _with_ends(_looked_up(_places(word, words), units, OWN_UNITS + group), first, END)
                pair, n = np.unique(seq[:-1] * UNITS + seq[1:], return_counts=True)
                total[pair] += n
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair.astype(np.int32)), pa.array(total[pair])], names=["pair", "n"])
    return rows


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


def exchange_clusters(pairs: np.ndarray, classes: int, rounds: int = 12) -> np.ndarray:
    """Assign units to classes so that class bigrams explain the pair counts best.

    pairs[i, j] counts unit j after unit i.  Units start by frequency in turn,
    then each moves to the class that raises the likelihood most, until none
    moves.  The last unit keeps the last class for itself.
    """
    n = len(pairs)
    weight = pairs.sum(0) + pairs.sum(1)
    order = np.argsort(-weight[:-1], kind="stable")
    of = np.empty(n, np.int64)
    of[order] = np.arange(n - 1) % classes
    of[-1] = classes
    member = np.zeros((n, classes + 1))
    member[np.arange(n), of] = 1
    table = member.T @ pairs @ member
    diagonal = np.arange(classes)
    for _ in range(rounds):
        moved = 0
        for u in order[weight[order] > 0]:
            old, own = of[u], pairs[u, u]
            member[u, old] = 0
            after, before = pairs[u] @ member, pairs[:, u] @ member
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= own
            rows, columns = table[:classes], table[:, :classes].T
            gain = (_xlogx(rows + after) - _xlogx(rows)).sum(1) + (_xlogx(columns + before) - _xlogx(columns)).sum(1)
            same = table[diagonal, diagonal]
            gain += (_xlogx(same + after[:classes] + before[:classes] + own) + _xlogx(same)
                     - _xlogx(same + after[:classes]) - _xlogx(same + before[:classes]))
            out, into = rows.sum(1), columns.sum(1)
            gain -= (_xlogx(out + after.sum() + own) - _xlogx(out)) + (_xlogx(into + before.sum() + own) - _xlogx(into))
            new = int(np.argmax(gain))
            new = new if gain[new] > gain[old] + 1e-9 else old
            moved += new != old
            of[u] = new
            member[u, new] = 1
            table[new] += after
            table[:, new] += before
            table[new, new] += own
        if not moved:
            break
    return of


def _neighbours(shared) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How often each word, or the end of a text, follows a class, and how often a word precedes one."""
    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        m: Lookup = shared.value
        for batch in batches:
            for _, data, bounds in tb.blocks(batch.column(0)):
                word, group, first = _tokens(data, bounds)
                classes = _with_ends(_looked_up(_places(word, m.words), m.before, m.of_ending[group]), first, CLASSES)
                word = _with_ends(word, first, END_WORD)
                inner = np.flatnonzero(word[:-1] != END_WORD)
                word = np.concatenate([word[1:], word[inner]])
                beside = np.concatenate([classes[:-1], CLASSES + 1 + classes[inner + 1]])
                yield (word + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) + beside.astype(np.uint64), word, beside

    return lambda batches: _tallied(places(batches), ["word", "beside", "n"])


def _chosen(shared) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The likeliest class for each word, given the classes it stands next to."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, classes, log_places, log_size = shared.value
        for whole in batches:
            for i in range(0, len(whole), 1000):
                batch = whole.slice(i, 1000)
                word = batch.column(0).to_numpy().view(np.uint64)
                places, starts = batch.column(1).flatten(), batch.column(1).offsets.to_numpy()
                beside, n = (places.field(c).to_numpy() for c in (0, 1))
                starts = starts[:-1] - starts[0]
                total = np.add.reduceat(np.where(beside <= CLASSES, n, 0), starts)
                gain = np.add.reduceat(log_places[beside] * n[:, None], starts) - total[:, None] * log_size
                best = _looked_up(_places(word, words), classes, np.argmax(gain, axis=1))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(total), pa.array(best.astype(np.int32))],
                                                 names=["word", "places", "n", "class"])
    return rows


def _head(vocabulary: DataFrame) -> int:
    """The lowest count with at most HEAD_WORDS words at or above it, found from counts of counts in narrow steps."""
    step = F.floor(8 * F.log2("n")).cast("int")
    sizes = vocabulary.groupBy(step.alias("step")).agg(F.count("*").alias("words"), F.min("n").alias("least")).collect()
    least, total = 1 << 62, 0
    for r in sorted(sizes, key=lambda r: -r["step"]):
        total += r["words"]
        if total > HEAD_WORDS:
            break
        least = r["least"]
    return least


def train(texts: DataFrame) -> ClassModel:
    """Count all words and class pairs of the column `text` and cluster the words."""
    spark = texts.sparkSession
    texts = texts.select("text")
    vocabulary = materialize(
        texts.mapInArrow(_word_counts, "word long, ending int, n long").groupBy("word")
        .agg(F.sum("n").alias("n"), F.min("ending").alias("ending")), "vocabulary")
    least = _head(vocabulary)
    head = vocabulary.where(F.col("n") >= least).toPandas()
    words = head["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    words, counts, ending = words[order], head["n"].to_numpy(np.int64)[order], head["ending"].to_numpy(np.int64)[order]
    units = np.full(len(words), -1)
    top = np.lexsort((words, -counts))[:OWN_UNITS]
    units[top] = np.arange(len(top))

    table = spark.sparkContext.broadcast((words[np.sort(top)], units[np.sort(top)]))
    found = texts.mapInArrow(_pair_counts(table), "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    pairs = np.zeros(UNITS * UNITS)
    pairs[found["pair"].to_numpy(np.int64)] = found["n"].to_numpy(float)
    pairs = pairs.reshape(UNITS, UNITS)
    n_texts = int(texts.count())
    class_of = exchange_clusters(pairs, CLASSES)

    member = np.zeros((UNITS, CLASSES + 1))
    member[np.arange(UNITS), class_of] = 1
    steps = member.T @ pairs @ member
    sizes = steps.sum(0)
    before = class_of[np.where(units >= 0, units, OWN_UNITS + ending)]
    lookup = Lookup(words, counts, before, before, class_of[OWN_UNITS:END], np.empty(0), np.empty(0))
    settled = np.sort(top)
    settled = (np.append(words[settled], END_WORD), np.append(class_of[units[settled]], CLASSES))
    for _ in range(ROUNDS):
        lookup.before = lookup.classes
        near = texts.mapInArrow(_neighbours(spark.sparkContext.broadcast(lookup)), "word long, beside int, n long")
        near = near.repartition("word").groupBy("word", "beside").agg(F.sum("n").alias("n")).groupBy("word").agg(
            F.collect_list(F.struct("beside", "n")).alias("places"))
        share = np.log((steps + 0.5) / (steps + 0.5).sum(1, keepdims=True))
        log_places = np.concatenate([share[:, :CLASSES], share[:CLASSES].T])
        table = spark.sparkContext.broadcast((*settled, log_places, np.log(sizes[:CLASSES] + 1)))
        vocabulary = materialize(near.mapInArrow(_chosen(table), f"word long, places {near.schema['places'].dataType.simpleString()}, n long, class int"),
                                 "word-classes")
        steps = np.zeros((CLASSES + 1, CLASSES + 1))
        for r in (vocabulary.select("class", F.inline("places")).where(F.col("beside") <= CLASSES)
                  .groupBy("beside", "class").agg(F.sum("n").alias("n")).collect()):
            steps[r["beside"], r["class"]] = r["n"]
        sizes = steps.sum(0)
        found = vocabulary.where((F.col("n") >= least) & (F.col("class") < CLASSES)).select("word", "class").toPandas()
        lookup.classes = np.zeros(len(words), np.int64)
        lookup.classes[np.searchsorted(words, found["word"].to_numpy(np.int64).view(np.uint64))] = found["class"]

    distinct = np.zeros(CLASSES + 1)
    for r in vocabulary.groupBy("class").count().collect():
        distinct[r["class"]] = r["count"]
    steps += 0.5
    lookup.log_step = np.log10(steps / steps.sum(1, keepdims=True))
    lookup.log_size = np.log10(np.append((sizes + distinct)[:CLASSES], 0) + 1)
    return ClassModel(vocabulary.where(F.col("class") < CLASSES).select("word", "n", "class"), least, lookup,
                      int(sizes.sum()), int(distinct.sum()), n_texts)


def _scored(shared) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m: Lookup = shared.value
        log_count = np.log10(m.counts + 1)
        for batch in batches:
            for row, data, bounds in tb.blocks(batch.column(1)):
                texts = len(bounds) - 1
                word, group, first = _tokens(data, bounds)
                at = _places(word, m.words)
                ending = m.of_ending[group]
                before = _with_ends(_looked_up(at, m.before, ending), first, CLASSES)[:-1]
                ends = first[1:] + np.arange(texts)  # places of the texts' ends among all tokens
                known, rare = np.flatnonzero(at >= 0), np.flatnonzero(at < 0)
                sums = lambda x, where: np.diff(np.concatenate([[0], np.cumsum(x)])[where])
                counts, model = np.zeros(len(word)), np.zeros(len(word))
                own = m.classes[at[known]]
                inner = np.delete(before, ends)
                counts[known] = log_count[at[known]]
                model[known] = counts[known] + m.log_step[inner[known], own] - m.log_size[own]
                cuts = np.searchsorted(rare, first).astype(np.int32)
                others = pa.StructArray.from_arrays([pa.array(word[rare].view(np.int64)), pa.array(inner[rare].astype(np.int32)),
                                                     pa.array(ending[rare].astype(np.int32))], names=["word", "before", "ending"])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, texts), batch.column(2).slice(row, texts), pa.array(np.diff(first) + 1),
                    pa.array(sums(at >= 0, first)), pa.array(sums(counts, first)),
                    pa.array(sums(model, first) + m.log_step[before[ends], CLASSES]), pa.ListArray.from_arrays(pa.array(cuts), others)],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "log_counts", "log_classes", "rare"])
    return rows


def score(model: ClassModel, docs: DataFrame) -> DataFrame:
    """log10 probability of every text under the class model, and under single words for comparison.

    `docs` has doc_id, text and held_out.  Tokens are the words, split at white
    space with A-Z lower-cased, and one end.  n_known counts tokens seen in
    training; base_score sums log10((c + 1) / (N + V + 1)) over tokens with c
    training occurrences of N, V different; score is the model's.  A null or
    empty text is its end alone.  Repeated rows are scored each.
    """
    spark, m = docs.sparkSession, model.lookup
    parts = materialize(
        docs.select("doc_id", "text", "held_out").mapInArrow(
            _scored(spark.sparkContext.broadcast(m)),
            "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, log_classes double, "
            "rare array<struct<word: long, before: int, ending: int>>")
        .withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    steps = [(b, c, float(m.log_step[b, c] - m.log_size[c])) for b in range(CLASSES + 1) for c in range(CLASSES)]
    tail = model.vocabulary.where(F.col("n") < model.rarest_head)
    rare = (parts.select("row", F.inline("rare")).join(tail, "word", "left").withColumn("class", F.coalesce("class", "ending"))
            .join(F.broadcast(spark.createDataFrame(steps, "before int, class int, log_step double")), ["before", "class"])
            .groupBy("row").agg(F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_counts"),
                                F.sum("log_step").alias("rare_steps")))
    rare_counts = F.coalesce("rare_counts", F.lit(0.0))
    log_counts = F.col("log_counts") + rare_counts + float(np.log10(model.texts + 1))
    return parts.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0)) + int(model.texts > 0)).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * float(np.log10(model.tokens + model.distinct + 1))).alias("base_score"),
        (F.col("log_classes") + rare_counts + F.coalesce("rare_steps", F.lit(0.0))).alias("score"))
