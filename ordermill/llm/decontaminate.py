"""Find and remove passages of benchmark items in a corpus.

All items go into one suffix automaton, whose states stand for the word
sequences that occur in them.  The words of a document drive it along, and the
length of the current match says where a whole window of an item has been read.
The automaton's size is bounded: items beyond the bound go into further
automata, and the documents are read once for each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.llm import textblocks as tb
from ordermill.llm.columns import put_back, set_aside
from ordermill.sources.store import materialize

AUTOMATON_BYTES = 500_000

# A-Z become a-z; everything that is neither a letter, a digit nor beyond ASCII separates words.
_WORD_BYTES = bytes(32 if tb.NOT_ALNUM[tb.LOWER[b]] else int(tb.LOWER[b]) for b in range(256))


def split_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class Passages:
    """Suffix automaton of several word sequences that tells which of them a read window belongs to."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.step: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.whole: dict[int, set[str | None]] = {}  # by state: items with this window
        self.short: dict[int, tuple[int, set[str | None]]] = {}  # by state: length and ids of items shorter than a window
        read = []
        for name, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in split_words((text or "").encode())]
            if words:
                read.append((name, words))
                last = 0
                for w in words:
                    last = self._extend(last, w)
        self.least = min([window, *(len(words) for _, words in read)])
        for name, words in read:
            state, size = 0, min(window, len(words))
            for i, w in enumerate(words):
                state = self.step[state][w]
                if i + 1 >= size:
                    state = self._suffix(state, size)
                    if size == window:
                        self.whole.setdefault(state, set()).add(name)
            if size < window:
                self.short.setdefault(state, (size, set()))[1].add(name)

    def _add(self, length: int, step: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.step.append(step)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for exactly `state` plus `word`, cut off from a longer one if needed."""
        target = self.step[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, dict(self.step[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.step[last]:
            return self._split(last, word)
        new, state = self._add(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.step[state]:
            self.step[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def _suffix(self, state: int, size: int) -> int:
        """The state of the last `size` words of what `state` stands for."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Ranges of words inside windows of the items, and those items."""
        ranges: list[tuple[int, int]] = []
        items: set[str | None] = set()
        codes = np.fromiter(map(self.vocabulary.get, words, [-1] * len(words)), np.int64, len(words))
        # A match can't reach over a word that no item has.
        edges = np.flatnonzero(np.diff(np.concatenate([[False], codes >= 0, [False]]).astype(np.int8)))
        for begin, end in edges.reshape(-1, 2)[(edges[1::2] - edges[::2]) >= self.least].tolist():
            state = size = 0
            for i, word in enumerate(codes[begin:end].tolist(), begin):
                while word not in self.step[state]:
                    state = self.link[state]
                    size = self.length[state]
                state, size = self.step[state][word], size + 1
                if size >= self.window:
                    state, size = self._suffix(state, self.window), self.window
                    items |= self.whole[state]
                    ranges.append((i + 1 - self.window, i + 1))
                at = state if self.short else 0
                while at > 0:
                    found = self.short.get(at)
                    if found and found[0] <= size:
                        items |= found[1]
                        ranges.append((i + 1 - found[0], i + 1))
                    at = self.link[at]
        return ranges, items


def _union(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def _without_hits(batch: pa.RecordBatch) -> pa.RecordBatch:
    at = batch.schema.get_field_index("text")
    hits = batch.column(batch.schema.get_field_index("hits"))
    found = np.flatnonzero(hits.value_lengths().to_numpy(zero_copy_only=False))
    if not len(found):
        return batch
    parts, done_rows = [], 0
    for i in found.tolist():
        data = np.frombuffer(batch.column(at)[i].as_py().encode(), np.uint8)
        starts, ends, _ = tb.words(tb.LOWER[data], np.array([0, len(data)]), tb.NOT_ALNUM)
        kept, done = [], 0
        for hit in hits[i].as_py():
            kept.append(data[done : starts[hit["first"]]].tobytes())
            done = ends[hit["last"]]
        text = b"".join([*kept, data[done:].tobytes()]).decode()
        parts += [batch.column(at).slice(done_rows, i - done_rows), pa.array([text], batch.column(at).type)]
        done_rows = i + 1
    return batch.set_column(at, "text", pa.concat_arrays([*parts, batch.column(at).slice(done_rows)]))


def _scan(passages, cut: bool) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = passages.value
        for batch in batches:
            n_words, hits, items = [], [], []
            earlier = [batch.column(batch.schema.get_field_index(c)) for c in ("hits", "items")]
            for row, data, bounds in tb.blocks(batch.column(batch.schema.get_field_index("text"))):
                for i in range(len(bounds) - 1):
                    words = split_words(data[bounds[i] : bounds[i + 1]].tobytes())
                    ranges, names = found.find(words)
                    old = earlier[0][row + i].as_py()
                    n_words.append(len(words))
                    hits.append([{"first": a, "last": b - 1} for a, b in _union(ranges + [(h["first"], h["last"] + 1) for h in old])])
                    items.append(sorted({*earlier[1][row + i].as_py(), *(n for n in names if n is not None)}))
            new = {"n_words": pa.array(n_words, pa.int64()), "items": pa.array(items, pa.list_(pa.string())),
                   "hits": pa.array(hits, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))}
            out = pa.RecordBatch.from_arrays([new.get(n, batch.column(i)) for i, n in enumerate(batch.schema.names)], names=batch.schema.names)
            yield _without_hits(out) if cut else out
    return rows


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, cut: bool = False) -> DataFrame:
    """Add n_words, hits and items to every document.

    A window is `window` consecutive words of an item, or a whole item of fewer
    words.  hits: the document's words inside windows, as ranges of word
    positions with both ends included; items: ids of the items whose windows
    occur, as sorted strings.  Null texts have no words.  An item without an id
    marks its words but isn't listed.  Columns of these names are replaced.
    With `cut`, the hits are taken out of the texts.
    """
    spark = docs.sparkSession
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // AUTOMATON_BYTES + 1
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    out = docs.drop("n_words", "hits", "items").withColumns({
        "n_words": F.lit(0).cast("long"), "hits": F.expr("CAST(array() AS array<struct<first:int,last:int>>)"),
        "items": F.expr("CAST(array() AS array<string>)")})
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in out.schema.fields])
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        passages = spark.sparkContext.broadcast(Passages([tuple(r) for r in rows], window))
        out = out.mapInArrow(_scan(passages, cut and part + 1 == parts), schema)
        if part + 1 < parts:
            out = materialize(out, "benchmark-hits")
    return out


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_coverage: float = 0.8) -> DataFrame:
    """Cut the benchmark's passages out of the texts; documents that hold little else are dropped.

    A document goes when more than `max_coverage` of its words lie in passages.
    All columns of `docs` are returned; only texts with a passage change.
    """
    found = find_passages(set_aside(docs, "text"), benchmark, window, cut=True)
    n_hit = F.aggregate("hits", F.lit(0), lambda total, h: total + h["last"] - h["first"] + 1)
    return put_back(found.where(n_hit <= max_coverage * F.col("n_words")), docs, "text")
