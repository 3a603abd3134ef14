"""Rule-based quality filtering that takes the record of a document's host into account.

Some rules are hard: very short or very repetitive texts go.  The others are
signs that may mislead on a single page (a price list is full of symbols).  For
these, failures are counted per host, and each host's failure rate is drawn
towards the overall rate by a beta prior fitted to all hosts, so a host with
three pages is not judged by them alone.  A document that shows a sign is
rejected where its host's rate says that this failure is usual there.
Documents that fail no rule are always kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.llm import textblocks as tb
from ordermill.llm.columns import put_back, set_aside
from ordermill.operators.joins import sized
from ordermill.sources.store import materialize

WINDOW = 8

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_small", "n_doubled"]

# Signs of low quality, as conditions on the measures.
SIGNS = {
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "n_dup_lines > 2 AND 10 * n_dup_lines > 3 * n_lines",
    "capitals": "n_capitals > n_small",
    "doubled_words": "10 * n_doubled > 3 * n_words",
    "long_words": "word_chars > 20 * n_words",
}

# So strong a sign that no host's good record makes up for it.
EXTREME = "n_words > 0 AND 3 * n_symbols > word_chars"

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


def _repeats(hashes: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows have an equal one in their group, and which have an earlier equal one."""
    order = np.lexsort((hashes, group))
    h, g = hashes[order], group[order]
    same = (h[1:] == h[:-1]) & (g[1:] == g[:-1])
    any_equal, later = np.zeros(len(h), bool), np.zeros(len(h), bool)
    any_equal[order] = np.r_[same, False] | np.r_[False, same] if len(h) else any_equal
    later[order] = np.r_[False, same] if len(h) else later
    return any_equal, later


def _measure_block(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The measures of every text of a block, one column each."""
    texts = len(bounds) - 1
    total = lambda flags, at=bounds: np.diff(np.concatenate([[0], np.cumsum(flags)])[at])
    starts, ends, first = tb.words(data, bounds, tb.BLANKS)
    sums = tb.prefix_hashes(data)
    n_words = np.diff(first)
    text_of = np.repeat(np.arange(texts), n_words)

    word = tb.span_hashes(sums, starts, ends)
    doubled = np.r_[False, (word[1:] == word[:-1]) & (text_of[1:] == text_of[:-1])][: len(word)]
    windows = tb.run_hashes(word, WINDOW)
    whole = np.flatnonzero(first[text_of[: len(windows)] + 1] >= np.arange(len(windows)) + WINDOW)
    repeated = whole[_repeats(windows[whole], text_of[whole])[0]]
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, repeated, 1)
    np.add.at(cover, repeated + WINDOW, -1)

    breaks = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate([bounds[:-1], breaks + 1]), kind="stable")
    line_ends = np.sort(np.concatenate([bounds[1:], breaks]), kind="stable")
    line_text = np.sort(np.concatenate([np.arange(texts), np.searchsorted(bounds, breaks, "right") - 1]), kind="stable")
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_text = line_starts[filled], line_ends[filled], line_text[filled]
    again = _repeats(tb.span_hashes(sums, line_starts, line_ends), line_text)[1]

    begins_char = (data & 0xC0) != 0x80
    return np.stack([
        n_words,
        total(begins_char & ~tb.BLANKS[data]),
        total(_SYMBOLS[data]),
        np.bincount(line_text[again], minlength=texts),
        total(np.cumsum(cover[:-1]) > 0, first),
        np.bincount(line_text, minlength=texts),
        total((data >= 65) & (data <= 90)),
        total((data >= 97) & (data <= 122)),
        total(doubled, first),
    ], axis=1).astype(np.int64)


def _measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [_measure_block(data, bounds) for _, data, bounds in tb.blocks(batch.column(batch.schema.get_field_index("text")))]
        table = np.concatenate([np.zeros((0, len(MEASURES)), np.int64), *parts])
        columns = [pa.array(np.ascontiguousarray(table[:, i])) for i in range(len(MEASURES))]
        yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, *MEASURES])


def measure(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules use to every document; columns of the same names are replaced.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines
    equal to an earlier one), n_repeat_words (words inside 8-word windows that
    the text holds more than once), n_lines (lines with a word), n_capitals,
    n_small, n_doubled (words equal to the one before).  A null text has zeros.
    """
    docs = docs.drop(*MEASURES)
    schema = T.StructType([*docs.schema.fields, *(T.StructField(m, T.LongType()) for m in MEASURES)])
    return docs.mapInArrow(_measured, schema)


def _prior(hosts: DataFrame) -> dict[str, tuple[float, float]]:
    """For each sign, the beta distribution with the mean and spread that the hosts' rates have."""
    spread = hosts.agg(
        F.sum("n_docs").alias("docs"), F.count("*").alias("hosts"),
        *(F.sum(s).alias(f"{s}_sum") for s in SIGNS),
        *(F.sum(F.col(s) * F.col(s) / F.col("n_docs")).alias(f"{s}_sq") for s in SIGNS)).first()
    docs = spread["docs"] or 0
    out = {}
    for s in SIGNS:
        mean = min(max(((spread[f"{s}_sum"] or 0) + 0.5) / (docs + 1), 1e-6), 1 - 1e-6)
        between = (spread[f"{s}_sq"] or 0) / max(docs, 1) - mean * mean
        chance = mean * (1 - mean) * spread["hosts"] / max(docs, 1)  # what sampling alone adds to the spread
        weight = mean * (1 - mean) / max(between - chance, 1e-6) - 1
        weight = min(max(weight, 1.0), 1e4)
        out[s] = mean * weight, (1 - mean) * weight
    return out


def judge_by_host(measured: DataFrame, host: str, min_words: int = 20, max_repeat_pct: int = 30, usual: float = 0.02) -> DataFrame:
    """Add base_failed and kept to measured documents.

    base_failed: fewer than `min_words` words, or more than `max_repeat_pct`
    percent of them in repeated windows.  kept: neither that, nor a text that is
    over a third symbols, nor a sign that at least a share `usual` of the host's
    documents show.  `measured` is read twice, once for the hosts' records.
    Documents without a host form one host; an empty table gives an empty result.
    """
    hosted = measured.withColumns({f"_{s}": F.expr(f"n_words > 0 AND {c}").cast("int") for s, c in SIGNS.items()})
    hosts = materialize(hosted.groupBy(F.col(host).alias("_host")).agg(
        F.count("*").alias("n_docs"), *(F.sum(f"_{s}").alias(s) for s in SIGNS)), "hosts")
    prior = _prior(hosts)
    record = hosts.select("_host", *(((F.col(s) + prior[s][0]) / (F.col("n_docs") + sum(prior[s]))).alias(f"_{s}_rate") for s in SIGNS))
    judged = hosted.join(sized(record), F.col(host).eqNullSafe(F.col("_host")), "left")
    base = F.expr(f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_pct} * n_words")
    rejected = F.greatest(*(F.when(F.col(f"_{s}_rate") >= usual, F.col(f"_{s}")).otherwise(0) for s in SIGNS)) > 0
    rejected = rejected | F.expr(EXTREME)
    return (judged.withColumn("base_failed", base).withColumn("kept", ~F.col("base_failed") & ~rejected)
            .drop("_host", *(f"_{s}" for s in SIGNS), *(f"_{s}_rate" for s in SIGNS)))


def drop_rejected(docs: DataFrame, host: str, **limits: float) -> DataFrame:
    """The documents that the rules keep, with all their columns as they were.

    `limits` are those of judge_by_host.  Null and empty texts have no words and go.
    """
    needed = host, "text"
    return put_back(judge_by_host(measure(set_aside(docs, *needed)), host, **limits).where("kept"), docs, *needed)
