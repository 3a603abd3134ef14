import random
import re

import pytest

from ordermill.llm import similar_texts as st
from ordermill.llm.components import connected_components


def by_hand(texts, n, similarity):
    def grams(t):
        w = re.findall(r"[^\W_]+", (t or "").lower())
        return {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()

    different = {t: grams(t) for t in texts if t}
    near = {t: {u for u, b in different.items() if u != t and (a or b) and len(a & b) >= similarity * len(a | b)} for t, a in different.items()}
    group = {t: t for t in different}
    changed = True
    while changed:
        changed = False
        for t in different:
            least = min(group[u] for u in near[t] | {t})
            if least != group[t]:
                group[t], changed = least, True
    first = {}
    for i, t in enumerate(texts):
        if t:
            first.setdefault(group[t], i)
    return {i: (first[group[t]], len(near[t])) if t else (i, 0) for i, t in enumerate(texts)}


def invented(seed, n_bases=12, copies=9):
    """Random texts with copies that have more and more of their words replaced, changed case or new line breaks."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=4))
    rows = []
    for _ in range(n_bases):
        base = [word() for _ in range(rng.choice([3, 30, 120]))]
        rows.append(" ".join(base))
        for k in range(copies):
            w = list(base)
            for _ in range(k // 2):
                w[rng.randrange(len(w))] = word()
            rows.append((", " if k % 3 else "\n").join(w).upper() if k % 2 else " ".join(w))
    return rows + ["", None, "!!", "!!", rows[0], "one", "One!"]


@pytest.mark.parametrize("block", [400, 15])
def test_matches_comparing_all(texts, monkeypatch, block):
    monkeypatch.setattr(st, "BLOCK_TEXTS", block)
    rows = invented(8)
    got = {r.doc_id: (r.class_id, r.n_links) for r in st.join_similar_texts(texts(rows), recall=0.999999).collect()}
    assert got == by_hand(rows, 5, 0.8)


def test_band_choice():
    bands, rows = st.choose_bands(0.8, 0.9995)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.9995 and bands * rows <= st.MOST_HASHES


def test_one_of_each_stays(texts):
    rows = ["a b c d e f g", "A b c d e f g!", "other text", None, None, ""]
    docs = texts(rows, bands=list("uvwxyz"))
    kept = st.keep_one_of_each(docs.unionByName(docs.limit(1)))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4, 5]
    assert st.keep_one_of_each(docs.limit(0)).count() == 0


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (102, 101), (7, 7), (200, 200)]
    random.Random(1).shuffle(edges)
    out = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert out == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100, 102: 100, 200: 200}
