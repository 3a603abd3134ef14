"""Repairs the structure of conversations with the cheapest edits.

A sound conversation has an optional system message, then user and assistant in
turn, the assistant last.  Messages that are blank, repeat an earlier one or
break off are at fault.  Going through the messages in order, each is

* K kept, * R given the role user or assistant, or * D deleted,

and I inserts an empty message of user or assistant anywhere.  Deleted messages
aside, broken-off ones cost extra.  Of the cheapest edits, those that come first
in ASCII order are taken.

Messages are reduced to one symbol each, so a conversation's structure is a short
string.  An iterative-deepening search finds its edits.  A second pass reads the
messages in order and applies the edits as it goes; it holds no conversation
whole, so one may be as long as it likes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.sources.store import materialize

KEEP, RENAME, DELETE, INSERT, BROKEN = 0, 1, 2, 5, 5   # costs
BLOCK = 12            # messages that one search covers
CHUNK = 1 << 16       # messages whose symbols are joined at a time
BLANKS = " \t\n\x0b\f\r"

# States name the last role; "^" is the start.  A sound conversation ends in the start or with the assistant.
NEXT = {("^", "s"): "s", ("^", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
REACHED = {"^": "^sua", "s": "sua", "u": "ua", "a": "ua"}   # states that can follow each, by any edits
ENDS = frozenset("^a")
ROLES = {"u": "user", "a": "assistant"}


def due(state: str) -> str:
    """The role, user or assistant, that may follow."""
    return "a" if state == "u" else "u"


@lru_cache(maxsize=200_000)
def cheapest_edits(symbols: str, state: str, ends: frozenset[str], last: bool) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits that lead from `state` to one of `ends`; ties go to ASCII order.

    Symbols are the roles' initials (s, u, a, or x for others), in capitals
    where the message breaks off, and "-" for messages that have to go.  Only
    after the `last` messages may anything be inserted at the end.

    Iterative-deepening A*: a depth-first search tries the edits in ASCII order
    within a bound on the cost, which then rises.  States that failed are
    remembered with what they had left to spend.  The first path to get through
    is the answer.
    """
    least = [0]   # what the messages from each on cost at least
    for s in reversed(symbols):
        least.append(least[-1] + (0 if s.islower() else DELETE))
    least.reverse()
    failed: dict[tuple[int, str], int] = {}

    def moves(i: int, state: str) -> Iterator[tuple[str, int, int, str]]:
        symbol = symbols[i : i + 1]
        extra = BROKEN if symbol.isupper() else 0
        if symbol:
            yield "D", DELETE, i + 1, state
        if symbol or last:
            yield "I", INSERT, i, due(state)
        if symbol and symbol != "-":
            if (state, symbol.lower()) in NEXT:
                yield "K", KEEP + extra, i + 1, NEXT[state, symbol.lower()]
            yield "R", RENAME + extra, i + 1, due(state)

    def search(i: int, state: str, left: int) -> str | None:
        if i == len(symbols) and state in ends:
            return ""
        if failed.get((i, state), -1) < left:
            for edit, cost, at, then in moves(i, state):
                if cost + least[at] <= left:
                    rest = search(at, then, left - cost)
                    if rest is not None:
                        return edit + rest
            failed[i, state] = left
        return None

    for bound in range(least[0], DELETE * len(symbols) + 2 * INSERT + 1):  # deleting all and inserting two leads anywhere
        found = search(0, state, bound)
        if found is not None:
            return bound, found
    return None


def repair(symbols: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits for a whole conversation, searched block by block.

    Each block has one best way between any two states.  From the last block
    back, costs tell what each state still needs; then the first letters decide.
    Two ways through a block differ before either ends, as both end with an edit
    of its last message.
    """
    blocks = [symbols[i : i + BLOCK] for i in range(0, len(symbols), BLOCK)] or [""]
    ahead = {"": 0}   # cost from each state after a block; the last block has a common end
    ways = []
    for i, block in reversed(list(enumerate(blocks))):
        last = i == len(blocks) - 1
        goals = {"": ENDS} if last else {s: frozenset(s) for s in ahead}
        best = {}
        for state in "^sua" if i else "^":
            found = [(way[0] + ahead[end], way[1], end) for end, goal in goals.items()
                     if (last or end in REACHED[state]) and (way := cheapest_edits(block, state, goal, last)) is not None]
            if found:
                best[state] = min(found)
        ways.append(best)
        ahead = {state: cost for state, (cost, _, _) in best.items()}
    state, edits = "^", []
    for best in reversed(ways):
        _, letters, state = best[state]
        edits.append(letters)
    return ahead["^"], "".join(edits)


def _repairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [repair(s) for s in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([c for c, _ in found], pa.int64()), pa.array([e for _, e in found], pa.string())],
                                         names=["conv_id", "cost", "edits"])


def _judged(messages: DataFrame) -> DataFrame:
    """Messages in order (by `row`), with their fault."""
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("text", "role"))
    rows = messages.select("conv_id", F.col("turn").cast("long"), role, text)
    # Ranges split long conversations too.  Ties in turn go by role, then text.
    order = ["conv_id", "turn", "role", F.substring("text", 1, 32)]
    rows = materialize(rows.repartitionByRange(*order).sortWithinPartitions("conv_id", "turn", "role", "text")
                       .withColumn("row", F.monotonically_increasing_id()).withColumn("same", F.sha2(F.concat("role", F.lit(":"), "text"), 256)),
                       "messages")
    repeated = (rows.groupBy(F.col("conv_id").alias("_conv"), F.col("same").alias("_same")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
                .where("n > 1").drop("n"))
    rows = rows.join(repeated, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("same") == F.col("_same")), "left")
    end = F.rtrim("text", F.lit(BLANKS))
    fault = (F.when(F.ltrim(end, F.lit(BLANKS)) == "", "blank").when(F.col("row") > F.col("first"), "duplicate")
             .when(~F.right(end, F.lit(1)).isin(*".!?"), "truncated"))
    return materialize(rows.select("conv_id", "turn", "role", "text", "row", fault.alias("fault")), "messages")


def _with_edits(messages: DataFrame) -> DataFrame:
    """All messages, sorted within tasks: each conversation follows a row with its edits and their cost."""
    rows = _judged(messages)
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    symbol = F.when(F.col("fault") == "truncated", F.upper(known)).when(F.col("fault").isNotNull(), "-").otherwise(known)
    joined = lambda place, text: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(place, text))), lambda s: s[text]), "")
    parts = (rows.select("conv_id", "row", symbol.alias("symbol")).groupBy("conv_id", F.floor(F.col("row") / CHUNK).alias("part"))
             .agg(joined("row", "symbol").alias("symbols")))
    patterns = parts.groupBy("conv_id").agg(joined("part", "symbols").alias("symbols"))
    conv = rows.schema["conv_id"].dataType.simpleString()
    edits = patterns.mapInArrow(_repairs, f"conv_id {conv}, cost long, edits string")
    return (rows.unionByName(edits, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.asc_nulls_first("row")))


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict, Iterator[dict]]]:
    """The edits of each conversation and its messages, as they come in."""
    rows = (row for batch in batches for part in range(0, batch.num_rows, 1000) for row in batch.slice(part, 1000).to_pylist())
    for _, own in groupby(rows, key=lambda r: r["conv_id"]):
        yield next(own), own


def _apply(edits: str, messages: Iterator[dict]) -> Iterator[tuple[str, str]]:
    """Role and text of every message after the edits."""
    state = "^"
    for edit in edits:
        if edit == "I":
            state = due(state)
            yield ROLES[state], ""
            continue
        message = next(messages)
        if edit == "K":
            state = NEXT[state, message["role"][0]]
            yield message["role"], message["text"]
        elif edit == "R":
            state = due(state)
            yield ROLES[state], message["text"]


def _repaired(schema: pa.Schema) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for head, messages in _conversations(batches):
            for turn, (role, text) in enumerate(_apply(head["edits"], messages)):
                out.append({"conv_id": head["conv_id"], "turn": turn, "role": role, "text": text})
                if len(out) == 1000:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out = []
        yield pa.RecordBatch.from_pylist(out, schema)
    return rows


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _reported(schema: pa.Schema) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def report(head: dict, messages: Iterator[dict]) -> dict:
        counts = dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal"], 0)
        before: dict = {}

        def watched() -> Iterator[dict]:
            nonlocal before
            for m in messages:
                if m["fault"]:
                    counts[m["fault"]] += 1
                if before:
                    counts["illegal"] += before["role"][:1] + m["role"][:1] not in ("su", "ua", "au")
                    if before["turn"] is not None:
                        counts["gaps"] += max(m["turn"] - before["turn"] - 1, 0)
                before = m
                yield m

        sha = hashlib.sha256()
        for i, (role, text) in enumerate(_apply(head["edits"], watched())):
            sha.update(f"{chr(10) * (i > 0)}{role}:{text}".encode())
        return {"conv_id": head["conv_id"], **counts, "cost": head["cost"], "audit": head["edits"], "repaired_sha256": sha.hexdigest()}

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for head, messages in _conversations(batches):
            out.append(report(head, messages))
            if len(out) == 1000:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        yield pa.RecordBatch.from_pylist(out, schema)
    return rows


def _run(messages: DataFrame, worker: Callable, columns: str) -> DataFrame:
    rows = _with_edits(messages)
    conv = rows.select("conv_id").limit(0).toArrow().schema.field(0)
    types = {"long": pa.int64(), "string": pa.string()}
    schema = pa.schema([conv, *((name, types[kind]) for name, kind in map(str.split, columns.split(",")))])
    return rows.mapInArrow(worker(schema), f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {columns}")


def repair_conversations(messages: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, turn (from 0), role and text.

    `messages` needs conv_id, turn, role and text; other columns are ignored.
    A null role or text counts as a space.  Messages without a turn come first;
    those that share one follow each other by role and text.  Messages without a
    conv_id form one conversation.  Conversations without a sound message vanish.
    """
    return _run(messages, _repaired, "turn long, role string, text string")


def report_repairs(messages: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and what repair_conversations does about it.

    One row for each conv_id: gaps (turns that are missing between the first and
    the last), messages that are blank, duplicate or truncated by their first
    fault, illegal neighbours, cost and letters (audit) of the edits, and the hash
    of the repaired messages as lines of role:text.
    """
    return _run(messages, _reported, REPORT)
