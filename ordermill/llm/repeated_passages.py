"""Remove every byte that lies in a long byte string found more than once in the corpus.

A suffix array of the corpus would answer this by comparing neighbouring
suffixes, but sorting a suffix for every byte moves many times the corpus.
Only the first `length` bytes of a suffix matter here, so a difference cover
chosen by content does the same work on far fewer rows:

1. Sample: of every `length`-byte window, the position whose short block has
   the smallest hash.  Equal windows sample the same place, and neighbouring
   windows mostly share theirs, so about one position in a hundred is kept.
2. Name: the block at a sampled position is named by its hash.  A window can
   only repeat if the name of its sample does.
3. Recurse: where all windows of a sample have the same surroundings elsewhere,
   they are settled at once.  The others are named in short pieces by the bytes
   that all windows of a piece share, which is nearly all of them.
4. Compare: equal full hashes mark both windows; the union of marked windows goes.

Steps 2 to 4 are shuffles on names.  Tasks fold their rows in chunks and keep
one row per name, before the first shuffle as well as after it.  So a line that
stands in every document sends a few rows from each task instead of all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm import textblocks as tb
from ordermill.sources.store import materialize

FOLD_ROWS = 1 << 21
EARLY_ROWS = 1 << 18
RUN = ["name", "around", "row_key", "first", "last", "lead"]  # lead: from the first start to the sampled position
PIECES = 12  # a piece has a twelfth as many windows as a window has bytes


def _sample_windows(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of window starts that share a sampled position: (name, hash of surroundings, first, last start, position)."""
    width = max(1, length // 3)
    reach = length - width + 1
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none.astype(np.uint64), none, none, none
    sums = tb.prefix_hashes(data)
    at = np.arange(len(data) - width + 1)
    names = tb.span_hashes(sums, at, at + width)
    low = np.uint64((1 << max(24, len(data).bit_length())) - 1)
    # Smallest (hash, position) of each stretch of `reach` blocks, from running minima within fixed tiles.
    tiles = np.full(-(-len(names) // reach) * reach, ~np.uint64(0))
    tiles[: len(names)] = (names & ~low) | at.astype(np.uint64)
    tiles = tiles.reshape(-1, reach)
    ahead = np.minimum.accumulate(tiles, axis=1).ravel()
    behind = np.minimum.accumulate(tiles[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(data) - length + 1
    sample = (np.minimum(behind[:n], ahead[reach - 1 : reach - 1 + n]) & low).astype(np.int64)
    crosses = np.zeros(len(data) + 1, np.int32)  # windows that would run into the next text
    np.add.at(crosses, np.maximum(bounds[:-1], bounds[1:] - length + 1), 1)
    np.add.at(crosses, bounds[1:], -1)
    starts = np.flatnonzero(np.cumsum(crosses)[:n] == 0)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none.astype(np.uint64), none, none, none
    sample = sample[starts]
    opens = np.flatnonzero(np.r_[True, (sample[1:] != sample[:-1]) | (starts[1:] != starts[:-1] + 1)])
    first, last = starts[opens], starts[np.r_[opens[1:], len(starts)] - 1]
    sample = sample[opens]
    around = tb.span_hashes(sums, first, last + length) ^ tb.mix((sample - first).astype(np.uint64))
    return names[sample], around, first, last, sample


def _sampled_rows(length: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for row, data, bounds in tb.blocks(batch.column(1)):
                name, around, first, last, sample = _sample_windows(data, bounds, length)
                text = np.searchsorted(bounds, first, "right") - 1
                base = bounds[text]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(name.view(np.int64)), pa.array(around.view(np.int64)), pa.array(keys[row + text]),
                     pa.array((first - base).astype(np.int32)), pa.array((last - base).astype(np.int32)),
                     pa.array((sample - first).astype(np.int32))], names=RUN)
    return rows


def _fold(name: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For rows with a name and surroundings: repeated as a whole; needs a closer look; first row of its name."""
    order = np.lexsort((around, name))
    n, a = name[order], around[order]
    new_name = np.r_[True, n[1:] != n[:-1]]
    new_pair = new_name | np.r_[True, a[1:] != a[:-1]]
    pair = np.cumsum(new_pair) - 1
    group = np.cumsum(new_name) - 1
    repeated, closer, keep = (np.zeros(len(order), bool) for _ in range(3))
    repeated[order] = (np.bincount(pair) > 1)[pair]
    closer[order] = new_pair & (np.bincount(group, weights=new_pair) > 1)[group]
    keep[order] = new_name
    return repeated, closer, keep


def _judge_runs(runs: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Runs that repeat or need a closer look, and one run of each name for others to meet."""
    repeated, closer, keep = _fold(runs["name"].to_numpy(), runs["around"].to_numpy())
    told = pa.array(repeated | closer)
    out = runs.select(["row_key", "first", "last", "lead"]).filter(told)
    return (out.append_column("repeated", pa.array(repeated).filter(told))
               .append_column("closer", pa.array(closer).filter(told)), runs.filter(pa.array(keep)))


def _judged_early(length: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The runs of a task's texts, judged among themselves; those without a name are told already."""

    def judged(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = pa.concat_tables(_judge_runs(pa.Table.from_batches(held)), promote_options="default")
        yield from both.select([*RUN, "repeated", "closer"]).to_batches()

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in _sampled_rows(length)(batches):
            held.append(batch)
            size += batch.num_rows
            if size >= EARLY_ROWS:
                yield from judged(held)
                held, size = [], 0
        if size:
            yield from judged(held)
    return rows


def _judged(fold_rows: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Judge chunks of a partition's runs; later chunks meet one run of each name of those before."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            is_open = pc.is_valid(batch.column(0))
            yield batch.filter(pc.invert(is_open)).select(["row_key", "first", "last", "lead", "repeated", "closer"])
            held.append(batch.filter(is_open).select(RUN))
            size += held[-1].num_rows
            if size >= fold_rows:
                told, kept = _judge_runs(pa.Table.from_batches(held))
                yield from told.to_batches()
                held, size = kept.combine_chunks().to_batches(), 0
        if size:
            yield from _judge_runs(pa.Table.from_batches(held))[0].to_batches()
    return rows


def _window_names(length: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Hashes of the single windows of runs that need a closer look, in pieces.

    Pieces are cut at fixed distances from the sampled position, so equal
    windows lie in pieces that share the bytes common to all their windows.
    """
    width = max(1, length // PIECES)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, marks = batch.column(0).to_numpy(), batch.column(2)
            per_text = marks.value_lengths().to_numpy(zero_copy_only=False)
            at = np.concatenate([[0], np.cumsum(per_text)])
            flat = marks.flatten()
            first, last, lead = (flat.field(i).to_numpy().astype(np.int64) for i in range(3))
            for row, data, bounds in tb.blocks(batch.column(1)):
                own = slice(at[row], at[row + len(bounds) - 1])
                if own.start == own.stop:
                    continue
                text = np.repeat(np.arange(len(bounds) - 1), per_text[row : row + len(bounds) - 1])
                begin = bounds[text] + first[own]
                count = np.minimum(last[own] - first[own] + 1, np.maximum(0, bounds[text + 1] - length - begin + 1))
                nearest = (lead[own] - count + 1) // width
                pieces = np.where(count > 0, lead[own] // width - nearest + 1, 0)
                run = np.repeat(np.arange(len(count)), pieces)
                # The last start of a whole piece, which is also where the bytes that all its windows share begin.
                shared = begin[run] + lead[own][run] - width * (nearest[run] + np.arange(len(run)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
                piece = np.maximum(begin[run], shared - width + 1)
                count = np.minimum(begin[run] + count[run] - 1, shared) - piece + 1
                sums = tb.prefix_hashes(data)
                ends = np.cumsum(count)
                starts = np.arange(count.sum()) + np.repeat(piece - ends + count, count)
                names = tb.span_hashes(sums, starts, starts + length).astype("<u8")
                cuts = pa.py_buffer(np.concatenate([[0], ends * 8]).astype(np.int32).tobytes())
                hashes = pa.Array.from_buffers(pa.binary(), len(count), [None, cuts, pa.py_buffer(names.tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tb.span_hashes(sums, shared, shared - width + 1 + length).view(np.int64)), pa.array(keys[row + text[run]]),
                     pa.array((piece - bounds[text[run]]).astype(np.int32)), hashes], names=["name", "row_key", "first", "hashes"])
    return rows


def _runs_of(keys: np.ndarray, starts: np.ndarray) -> pa.Table:
    """Consecutive starts of one text as runs."""
    order = np.lexsort((starts, keys))
    k, s = keys[order], starts[order]
    opens = np.r_[True, (k[1:] != k[:-1]) | (s[1:] > s[:-1] + 1)] if len(k) else np.zeros(0, bool)
    closes = np.r_[opens[1:], True] if len(k) else opens
    return pa.table({"row_key": k[opens], "first": s[opens].astype(np.int32), "last": s[closes].astype(np.int32)})


def _equal_windows(fold_rows: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Runs of windows whose hash occurs again; one row per hash is held between chunks."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64))
        chunk, size = [held], 0

        def judge() -> tuple[pa.Table, tuple[np.ndarray, ...]]:
            h, k, s = (np.concatenate(x) for x in zip(*chunk, strict=True))
            repeated, _, keep = _fold(h, np.zeros(len(h), np.uint8))
            return _runs_of(k[repeated], s[repeated]), (h[keep], k[keep], s[keep])

        for batch in batches:
            counts = pc.binary_length(batch.column(3)).to_numpy() // 8
            if not counts.sum():
                continue
            hashes = np.frombuffer(b"".join(batch.column(3).to_pylist()), "<u8")
            inner = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
            chunk.append((hashes, np.repeat(batch.column(1).to_numpy(), counts),
                          np.repeat(batch.column(2).to_numpy().astype(np.int64), counts) + inner))
            size += len(hashes)
            if size >= fold_rows:
                told, held = judge()
                yield from told.to_batches()
                chunk, size = [held], 0
        if size:
            yield from judge()[0].to_batches()
    return rows


def _without_marked(length: int, with_text: bool) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, runs = batch.column(1), batch.column(2)
            removed, spans, digests, kept_texts = [], [], [], []
            for row, data, bounds in tb.blocks(texts):
                for i in range(len(bounds) - 1):
                    text = data[bounds[i] : bounds[i + 1]]
                    cover = np.zeros(len(text) + 1, np.int32)
                    if runs[row + i].is_valid and len(text) >= length:
                        marked = runs[row + i].values
                        first, last = (np.minimum(marked.field(j).to_numpy(), len(text) - length) for j in (0, 1))
                        np.add.at(cover, first, 1)
                        np.add.at(cover, last + length, -1)
                        gone = np.cumsum(cover[:-1]) > 0
                        removed.append(int(gone.sum()))
                        spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
                        text = text[~gone]
                    else:
                        removed.append(0)
                        spans.append(0)
                    digests.append(hashlib.sha256(text).hexdigest())
                    if with_text:
                        kept_texts.append(text.tobytes())
            out = [batch.column(0), pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()),
                   pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(digests, pa.string())]
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            if with_text:
                out.append(pa.array(kept_texts, pa.binary()))
                names.append("kept")
            yield pa.RecordBatch.from_arrays(out, names=names)
    return rows


def remove_repeated_passages(docs: DataFrame, length: int = 400, with_text: bool = False) -> DataFrame:
    """Drop the bytes covered by any `length`-byte string that also starts at another place of the corpus.

    `docs` needs `doc_id` and `text`; other columns are ignored.  Matches never
    cross texts, and are judged on the input, not on what is left.  Returns one
    row per input row: doc_id, n_bytes, n_removed, n_spans (removed stretches),
    kept_sha256, and with `with_text` also the remaining bytes as `kept`
    (binary, as a cut may fall inside a character).

    A null text counts as empty, repeated rows as copies of each other, and an
    empty table gives an empty result.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    runs = keyed.select("row_key", "text").mapInArrow(
        _judged_early(length), "name long, around long, row_key long, first int, last int, lead int, repeated boolean, closer boolean")
    marks = materialize(
        runs.repartition(F.coalesce("name", F.xxhash64("row_key", "first"))).mapInArrow(
            _judged(FOLD_ROWS), "row_key long, first int, last int, lead int, repeated boolean, closer boolean"), "repeated-runs")
    # A run is marked once for each chunk that it was held for, and must not count as its own repetition.
    unsettled = (marks.where("closer").select("row_key", "first", "last", "lead").repartition("row_key").distinct()
                 .groupBy("row_key").agg(F.collect_list(F.struct("first", "last", "lead")).alias("runs")))
    # A repeated row has one key; its windows are named once and repeat anyway.
    windows = (keyed.select("row_key", "text").join(unsettled.hint("shuffle_hash"), "row_key")
               .select("row_key", "text", "runs")
               .mapInArrow(_window_names(length), "name long, row_key long, first int, hashes binary"))
    equal = windows.repartition("name").mapInArrow(_equal_windows(FOLD_ROWS), "row_key long, first int, last int")
    covered = (marks.where("repeated").select("row_key", "first", "last").unionByName(equal)
               .groupBy("row_key").agg(F.collect_list(F.struct("first", "last")).alias("runs")))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return (keyed.join(covered.hint("shuffle_hash"), "row_key", "left").select("doc_id", "text", "runs")
            .mapInArrow(_without_marked(length, with_text), schema + (", kept binary" if with_text else "")))
