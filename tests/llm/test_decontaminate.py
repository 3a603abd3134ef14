"""Passages found by the automaton against a direct search for every window."""

import random
import re

from ordermill.llm import decontaminate as d

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text, items, window):
    have, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        size = min(window, len(item))
        for i in range(len(item) - size + 1) if item else ():
            for j in range(len(have) - size + 1):
                if have[j : j + size] == item[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(name))
    return len(have), sorted(hit), sorted(found)


def test_matches_direct_search(spark, texts, monkeypatch):
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["a", "b", "Été", "c,", "d-e", "9", "f"]) for _ in range(n))
    items = [(i, text(rng.randrange(1, 14))) for i in range(12)] + [(3, text(9)), (50, None), (51, "!!")]
    docs = [text(60) for _ in range(40)] + [None, "", "a", items[0][1], "x " + items[1][1].upper() + " x"]
    expected = {i: by_hand(t, items, 5) for i, t in enumerate(docs)}
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (d.AUTOMATON_BYTES, 100):  # one automaton, then several
        monkeypatch.setattr(d, "AUTOMATON_BYTES", size)
        got = {r.doc_id: (r.n_words, [w for h in r.hits for w in range(h.first, h.last + 1)], r["items"])
               for r in d.find_passages(texts(docs), benchmark, 5).collect()}
        assert got == expected


def test_removal(spark, texts):
    item = "one two three four five six"
    docs = texts(["Before: One, two three FOUR five; six! after all of these other words", item, "clean text", None], items=list("abcd"))
    out = d.remove_passages(docs, spark.createDataFrame([(1, item)], "item_id long, text string"), 5)
    assert out.columns == docs.columns
    assert {r.doc_id: r.text for r in out.collect()} == {0: "Before: ! after all of these other words", 2: "clean text", 3: None}
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert d.remove_passages(docs, nothing).count() == 4
