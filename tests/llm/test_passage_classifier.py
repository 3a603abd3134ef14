import random

import numpy as np

from ordermill.llm import passage_classifier as pc


def test_gradient_matches_differences():
    rng = np.random.default_rng(2)
    x, first, y = rng.normal(size=(7, pc.FEATURES)), np.array([0, 1, 4, 7]), np.array([0.0, 1.0, 1.0])
    draw = lambda *s: rng.normal(size=s) / 4
    m = {"encode": draw(pc.FEATURES, 3) / 4, "encode_bias": draw(3), "tone": draw(3, 2), "gate": draw(3, 2), "attend": draw(2),
         "out": draw(3), "out_bias": draw(1)}
    loss = lambda: -np.mean(y * np.log(p := pc._forward(m, x, first)["score"]) + (1 - y) * np.log(1 - p))
    for k, g in pc._gradient(m, x, first, y).items():
        at = tuple(0 for _ in m[k].shape)
        old = m[k][at]
        m[k][at] = old + 1e-5
        up = loss()
        m[k][at] = old - 1e-5
        down = loss()
        m[k][at] = old
        assert abs((up - down) / 2e-5 - g[at]) < 1e-6, k


def test_held_out_accuracy(spark, texts):
    """Invented texts: good ones vary their words, bad ones have a long passage of symbols or loops."""
    rng = random.Random(4)
    good = lambda n: " ".join("".join(rng.choices("etaoinshr", k=rng.randrange(2, 9))) for _ in range(n))
    rows, quality = [], []
    for i in range(400):
        bad = i % 4 == 0
        rows.append(good(rng.randrange(20, 300)) + (rng.choice([" $$$ ab*** %%%", " again"]) * 60 + " " + good(20) if bad else ""))
        quality.append(int(not bad))
    docs = texts([*rows, None, ""])
    labels = spark.createDataFrame([(i, q) for i, q in enumerate(quality) if i % 3] + [(1, None), (None, 1)], "doc_id long, quality int")
    out = {r.doc_id: r.score for r in pc.score(pc.train(docs, labels, "quality"), docs).collect()}
    assert len(out) == 402 and all(0 <= s <= 1 for s in out.values())
    held = [i for i in range(400) if i % 3 == 0]
    assert np.mean([(out[i] >= 0.5) == quality[i] for i in held]) > 0.95


def test_without_labels(spark, texts):
    none = spark.createDataFrame([], "doc_id long, quality int")
    docs = texts(["a"])
    assert pc.train(docs, none, "quality") is None
    assert pc.score(None, docs).first().score == 0.5
