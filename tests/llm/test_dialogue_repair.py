"""Edits are the cheapest by a plain search, and repaired conversations are what the edits say."""

import hashlib
import heapq
import random

import pytest

from ordermill.llm import dialogue_repair as D

ALLOWED = {("^", "s"), ("^", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def plain_search(symbols):
    """The first sound end among all edits, by cost and then by letters."""
    heap, seen = [(0, "", 0, "^")], set()
    while True:
        cost, letters, i, last = heapq.heappop(heap)
        if i == len(symbols) and last in "^a":
            return cost, letters
        if (i, last) in seen:
            continue
        seen.add((i, last))
        other = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 5, letters + "I", i, other))
        if i < len(symbols):
            s = symbols[i]
            heapq.heappush(heap, (cost + 2, letters + "D", i + 1, last))
            if s != "-":
                late = 5 if s.isupper() else 0
                heapq.heappush(heap, (cost + 1 + late, letters + "R", i + 1, other))
                if (last, s.lower()) in ALLOWED:
                    heapq.heappush(heap, (cost + late, letters + "K", i + 1, s.lower()))


@pytest.mark.parametrize("block", [1, 3, 100])
def test_edits_are_the_cheapest_and_first(block, monkeypatch):
    monkeypatch.setattr(D, "BLOCK", block)
    rng = random.Random(block)
    for _ in range(1_500):
        symbols = "".join(rng.choices("suaxSUAX-", [1, 6, 6, 1, 1, 2, 2, 1, 2], k=rng.randrange(12)))
        assert D.repair(symbols) == plain_search(symbols), symbols


def test_long_conversations():
    symbols = "".join(random.Random(1).choices("suaUA-", [1, 40, 40, 2, 2, 3], k=2_000))
    assert D.repair(symbols) == plain_search(symbols)


# Invented chats with faults put in for the test.
CHATS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hello?"), (2, "assistant", "Hi.")],
    2: [(0, "user", "One."), (0, "user", "One."), (3, "user", " \n"), (5, "assistant", "Two"), (None, "user", "First!")],
    3: [(7, None, None)],
    4: [(1, "assistant", "Yes."), (2, "tool", "No.")],
}


def test_reports_and_repairs(spark):
    rows = [(c, t, r, x, "other") for c, chat in CHATS.items() for t, r, x in chat]
    chats = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, edits string").repartition(4)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    got = {r.conv_id: tuple(r)[1:] for r in D.report_repairs(chats).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.\nuser:Hello?\nassistant:Hi.")),
        # First!, One., its copy, a blank one, and an answer that breaks off.
        2: (3, 1, 1, 1, 3, 7, "KRDDD", sha("user:First!\nassistant:One.")),
        3: (0, 1, 0, 0, 0, 2, "D", sha("")),
        4: (0, 0, 0, 0, 1, 2, "RR", sha("user:Yes.\nassistant:No.")),
    }
    fixed = sorted(map(tuple, D.repair_conversations(chats).collect()))
    assert fixed == [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
                     (2, 0, "user", "First!"), (2, 1, "assistant", "One."), (4, 0, "user", "Yes."), (4, 1, "assistant", "No.")]
    assert D.report_repairs(chats.limit(0)).count() == 0


def test_missing_ids_and_very_long_texts(spark):
    long = "word " * 100_000 + "."
    chats = spark.createDataFrame([(None, 0, "user", long), (None, 1, "assistant", long), ("b", 0, "user", long), (None, 1, "assistant", long)],
                                  "conv_id string, turn long, role string, text string")
    got = {r.conv_id: (r.duplicate, r.cost, r.audit) for r in D.report_repairs(chats).collect()}
    assert got == {None: (1, 2, "KKD"), "b": (0, 2, "D")}
