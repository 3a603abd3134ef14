"""The tree, proofs and verdicts equal a plain computation over small tables."""

import hashlib
from itertools import groupby

from pyspark.sql import functions as F

from ordermill.llm.merkle import prove_documents

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, hash string, tree long"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row[0], row[1], row[2], row[3], text]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root of a list of hashes, and for each the siblings before and after it on every level."""
    paths, where = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for path, i in zip(paths, where):
            run = runs[i // 16]
            path.append((run[: i % 16], run[i % 16 + 1 :]))
        nodes, where = [digest(*run) for run in runs], [i // 16 for i in where]
    return nodes[0], paths


def expected(rows, found):
    low = lambda v: (v is not None, v)
    rows = sorted(rows, key=lambda r: ((r[1] is not None, (r[1] or "").encode()), low(r[0]), leaf(r, r[4])))
    sources = [list(members) for _, members in groupby(rows, key=lambda r: r[1])]
    trees = [tree([leaf(r, r[4]) for r in members]) for members in sources]
    root, above = tree([subroot for subroot, _ in trees])
    out = []
    for members, (subroot, paths), upper in zip(sources, trees, above):
        for r, path in zip(members, paths):
            h = leaf(r, found(r[4]))
            for before, after in path + upper:
                h = digest(*before, h, *after)
            proof = digest(*(x for before, after in path + upper for x in before + after))
            out.append((r[0], leaf(r, r[4]), subroot, root, proof, h, h == root))
    return sorted(out, key=str)


def test_proofs_equal_a_plain_computation(spark):
    # One source holds most documents (three levels); others have one, none have a name, or sort by their bytes.
    source = lambda i: "hot" if i % 5 else [None, "", "é", "z", "Z"][i // 5 % 5] if i < 60 else f"s{i}"
    rows = [(i if i % 97 else None, source(i), None if i % 7 == 0 else "en", i % 3 or None, None if i % 11 == 0 else f"Text É {i}", "x", i)
            for i in range(700)]
    rows += [rows[3], rows[3], (3, "hot", "en", 1, "another", "x", 1), (7_000, "hot", "en", 1, "ab" * 200_000, "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert sorted(map(tuple, prove_documents(docs).collect()), key=str) == expected(rows, lambda t: t)
    lower = docs.withColumn("now", F.lower("text"))
    assert sorted(map(tuple, prove_documents(lower, "now").collect()), key=str) == expected(rows, lambda t: t and t.lower())


def test_one_document_and_none(spark):
    row = (1, "a", "en", 4, "text", "x", 1)
    docs = spark.createDataFrame([row], SCHEMA)
    assert [tuple(r) for r in prove_documents(docs).collect()] == expected([row], lambda t: t)
    assert prove_documents(docs.limit(0)).count() == 0
