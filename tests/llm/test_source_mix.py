import random

import pytest
from pyspark.sql import functions as F

from ordermill.llm import source_mix as sm


def targets_by_hand(sizes, weights, share, most):
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, capped = share * sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in capped]
        rest = total - sum(capped.values())
        target = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if target[s] > most * sizes[s]]
        if not over:
            return target | capped
        capped |= {s: most * sizes[s] for s in over}


@pytest.mark.parametrize("per_task", [50_000, 10])
def test_mix_meets_targets(texts, monkeypatch, per_task):
    monkeypatch.setattr(sm, "DOCS_PER_TASK", per_task)
    rng = random.Random(1)
    names = ["b", "a", None, "é", "zz", "big", "tiny"]
    rows, sources = [], []
    for i in range(900):
        s = "big" if i % 3 == 0 else names[i % 7]
        if s == "tiny" and i > 60:
            s = "a"
        rows.append(" ".join(["w"] * (40 if i % 5 == 0 else int(rng.paretovariate(1) * 10) % 900)))
        sources.append(s)
    rows[5], rows[6] = None, ""
    docs = texts(rows, source=sources)
    out = {r.doc_id: r for r in sm.mix_sources(docs, [3, 1, 2]).collect()}
    size = [len((t or "").split()) for t in rows]
    totals = {s: sum(n for n, x in zip(size, sources) if x == s) for s in set(sources)}
    expected = targets_by_hand(totals, [3, 1, 2], 1.5, 2)
    assert len(out) == len(rows)
    for s in totals:
        own = [out[i] for i in range(len(rows)) if sources[i] == s]
        assert all(r.source_size == totals[s] and r.target == pytest.approx(expected[s]) for r in own)
        assert sum(r.taken for r in own) == pytest.approx(expected[s], abs=max(3, 0.01 * expected[s]))
    assert all(r.size == size[i] and r.taken == r.copies * r.size <= 2 * r.size for i, r in out.items())


def test_rates_are_tilted_by_length(texts):
    docs = texts([" ".join(["w"] * n) for n in range(1, 200)], source=["a" if n % 2 else "b" for n in range(1, 200)])
    mixed = sm.mix_sources(docs, [1, 2], share=1.0)
    (fewer, short), (more, long) = sorted(mixed.groupBy("target").agg(F.corr("size", "rate")).collect())
    assert fewer < more and short < -0.8 and long > 0.8


def test_odd_tables(texts):
    docs = texts(["a b", None, ""], source=[None, "x", "x"])
    assert sm.mix_sources(docs.limit(0), [1]).count() == 0
    assert sorted((r.doc_id, r.taken) for r in sm.mix_sources(docs, [3, 1, 2]).collect()) == [(0, 2), (1, 0), (2, 0)]
    twice = sm.mix_sources(docs.unionByName(docs), [3, 1, 2]).collect()
    assert len(twice) == 6 and sum(r.taken for r in twice) == 6


@pytest.mark.parametrize("per_task", [50_000, 7])
def test_taken_rows_equal_the_plan(texts, monkeypatch, per_task):
    monkeypatch.setattr(sm, "DOCS_PER_TASK", per_task)
    lengths = [1 + i % 4 for i in range(400)]
    docs = texts([" ".join(["w"] * n) for n in lengths], source=["a" if i % 3 else "b" for i in range(400)]).withColumn("doc_id", F.lit(1))
    count = lambda rows: {(r[0], r[1]): r[2] for r in rows.collect() if r[2]}
    planned = count(sm.mix_sources(docs, [1, 3]).groupBy("source_size", "size").agg(F.sum("copies")))
    taken = sm.take_mix(docs, [1, 3])
    size_of = {r[0]: r[1] for r in docs.groupBy("source").agg(F.sum(F.size(F.split("text", " ")))).collect()}
    got = count(taken.groupBy("source", F.size(F.split("text", " "))).count())
    assert {(size_of[s], n): c for (s, n), c in got.items()} == planned
