"""Repeated byte strings against a direct search over small invented texts."""

import hashlib
import random
from collections import Counter

import pytest

from ordermill.llm import repeated_passages
from ordermill.llm.repeated_passages import remove_repeated_passages


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = {}
    for k, d in enumerate(data):
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[k] = (len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("length", [1, 7, 40])
def test_matches_direct_search(texts, length):
    rng = random.Random(length)
    words = ["ab", "é", "the", "x", "ou nd", "\n", "tion"]
    text = lambda n: " ".join(rng.choice(words) + rng.choice("abcdefghij") for _ in range(n))
    shared = text(30)
    rows = [text(40) for _ in range(20)]
    rows += [rows[0], rows[1][5:], text(5) + shared + text(9), shared + text(3), text(4) + shared, "ab" * 90, "", None, "a"]
    edited = list(rows[2]); edited[60] = "Z"; rows.append("".join(edited))
    got = {r[0]: tuple(r[1:]) for r in remove_repeated_passages(texts(rows), length).collect()}
    assert got == brute_force(rows, length)


def test_repeated_rows_and_empty_table(spark, texts):
    docs = texts(["q" * 3 + "abcdefghijklmnop", "zz"])
    got = remove_repeated_passages(docs.unionByName(docs), 10).collect()
    assert sorted((r.doc_id, r.n_removed) for r in got) == [(0, 19), (0, 19), (1, 0), (1, 0)]
    assert remove_repeated_passages(docs.limit(0), 10).count() == 0


def test_kept_text(texts):
    got = remove_repeated_passages(texts(["aa0123456789", "0123456789bb"]), 10, with_text=True).collect()
    assert sorted(bytes(r.kept) for r in got) == [b"aa", b"bb"]


def test_small_chunks_keep_unique_text(spark, texts, monkeypatch):
    """A short line in many texts is met again in every chunk of a partition; what stands around it is unique."""
    monkeypatch.setattr(repeated_passages, "FOLD_ROWS", 3)
    monkeypatch.setattr(repeated_passages, "EARLY_ROWS", 5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        rng = random.Random(5)
        letters = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
        shared = letters(50)
        rows = [letters(60) + " Licensed to all readers. " + letters(60) for _ in range(40)]
        rows += [letters(9) + shared + letters(9), shared, rows[3], rows[4][20:90]]
        got = {r[0]: tuple(r[1:]) for r in remove_repeated_passages(texts(rows), 40).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == brute_force(rows, 40)


def test_long_texts_and_a_line_in_every_text(texts):
    """A line shorter than the limit stays however common; texts go on over many blocks."""
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    line, passage = letters(60), letters(120)
    rows = [letters(90) + line + letters(70) + line for _ in range(60)] + [letters(300_000) + passage + letters(9), letters(50) + passage]
    got = {r[0]: tuple(r[1:]) for r in remove_repeated_passages(texts(rows), 100).collect()}
    assert got == brute_force(rows, 100)
