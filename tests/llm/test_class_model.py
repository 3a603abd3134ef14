import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from ordermill.llm import class_model as cm

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture()
def two_tongues(texts):
    """Invented texts, each in one of two vocabularies, so that the word before tells much about the next."""
    rng = random.Random(3)
    tongues = [[f"{a}{b}{c}" for b in "aeiou" for c in "nrst"] for a in "kb"]
    rows = [" ".join(rng.choices(tongues[i % 2], range(20, 0, -1), k=rng.randrange(5, 40))) for i in range(300)]
    rows += [None, "", "Kan unseen", "Été ZZ"]
    return rows, texts(rows, held_out=["y" if i % 3 == 0 or i >= 300 else "n" for i in range(len(rows))]).selectExpr(
        "doc_id", "text", "held_out = 'y' AS held_out")


@pytest.mark.parametrize("head", [200_000, 7, 0])
def test_scores(two_tongues, monkeypatch, head):
    monkeypatch.setattr(cm, "HEAD_WORDS", head)
    rows, docs = two_tongues
    out = cm.score(cm.train(docs.where("NOT held_out")), docs).collect()
    count = Counter()
    for r in out:
        if not r.held_out:
            count.update([*words(rows[r.doc_id]), None])
    total, distinct = sum(count.values()), len(count)
    assert len(out) == len(rows)
    for r in out:
        tokens = [*words(rows[r.doc_id]), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in count for t in tokens), total)
        assert r.base_score == pytest.approx(sum(math.log10((count[t] + 1) / (total + distinct + 1)) for t in tokens))
        assert r.score < 0
    if head == 200_000:  # with fewer, words are told apart by endings, which both vocabularies share
        held = [r for r in out if r.held_out]
        assert sum(r.score for r in held) > sum(r.base_score for r in held)  # likelier held-out text


def test_probabilities_sum_to_one(two_tongues):
    """After any class, the known words, one unseen word a class, and the end share all probability."""
    model = cm.train(two_tongues[1].where("NOT held_out"))
    m = model.lookup
    share = np.zeros(cm.CLASSES + 1)
    for _, n, own in model.vocabulary.collect():
        share[own] += (n + 1) / 10 ** m.log_size[own]
    share += 1 / 10 ** m.log_size
    assert np.allclose(share, 1)
    assert np.allclose((10 ** m.log_step).sum(1), 1)


def test_clusters_beat_their_start():
    rng = np.random.default_rng(1)
    groups = rng.integers(0, 3, 30)
    rate = np.array([[8, 1, 1], [1, 1, 8], [1, 8, 1]])
    pairs = np.zeros((31, 31))
    pairs[:30, :30] = rng.poisson(rate[groups][:, groups] * 20)
    found = cm.exchange_clusters(pairs, 3)
    assert len({(g, f) for g, f in zip(groups, found[:30])}) == 3


def test_empty_tables(texts):
    docs = texts(["a b"]).selectExpr("doc_id", "text", "true AS held_out")
    model = cm.train(docs.where("NOT held_out"))
    row = cm.score(model, docs).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert cm.score(model, docs.limit(0)).count() == 0


def test_counting_words_takes_little_memory():
    """Every core of an executor may run such a task beside Spark's own memory."""
    rng = np.random.default_rng(5)
    parts = [rng.integers(0, 8_000_000, 200_000).astype(np.uint64) for _ in range(60)]
    total = n_rows = 0
    tracemalloc.start()
    for batch in cm._tallied(((word, word, (word % 7).astype(np.int64)) for word in parts), ["word", "ending", "n"]):
        total += int(batch.column(2).to_numpy().sum())
        n_rows += len(batch)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total == 60 * 200_000 and n_rows >= len(np.unique(np.concatenate(parts)))
    assert peak < 300e6
