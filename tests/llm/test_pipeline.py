"""All stages on odd rows, and on columns that have the names the stages use themselves."""

from collections import Counter

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from ordermill.llm.source_mix import mix_sources

CLASHING = ["n_words", "kept", "base_failed", "symbols", "capitals", "hits", "items", "key", "_key", "_cuts", "group", "node", "class_id",
            "n_links", "size", "rate", "target", "origin", "part"]


def sentence(seed, n=40):
    return " ".join(f"word{(seed * 7919 + i * i * 31) % 9973}" for i in range(n))


ITEM = sentence(99, 12)

# (doc_id, source, text): made up for this test.
ROWS = [
    (1, "a", sentence(1)), (2, "a", sentence(1)), (2, "b", sentence(2)), (3, "b", sentence(2)), (4, "b", sentence(4)), (4, "b", sentence(4)),
    (5, None, sentence(5) + " write to someone@example.org today"), (6, "a", sentence(6) + " " + ITEM + " " + sentence(7)),
    (None, "c", sentence(8)), (None, "c", sentence(8)), (None, None, sentence(9)), (7, "a", None), (8, "a", ""), (9, "c", "short"),
]


@pytest.fixture()
def folder(spark, tmp_path):
    def write(rows):
        schema = "doc_id long, source string, text string" + "".join(f", {c} string" for c in CLASHING)
        docs = [(*r, *(f"{i}-{c}" for c in CLASHING)) for i, r in enumerate(rows)]
        spark.createDataFrame(docs, schema).write.parquet(str(tmp_path / "documents.parquet"))
        spark.createDataFrame([("x", ITEM)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
        return str(tmp_path)
    return write


def test_stages_keep_columns_and_clean_documents(spark, folder):
    at = folder(ROWS)
    docs = spark.read.parquet(f"{at}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, at)
        assert out.schema.names == docs.schema.names
        kept[name] = {}
        for r in out.collect():
            row = int(r.n_words.split("-")[0])
            assert [r[c] for c in CLASHING] == [f"{row}-{c}" for c in CLASHING]
            assert (r.doc_id, r.source) == ROWS[row][:2]
            kept[name][row] = r.text
    texts = {i: r[2] for i, r in enumerate(ROWS)}
    assert kept["quality"] == {i: t for i, t in texts.items() if i < 11}
    # Equal texts: rows 0 and 1, 2 and 3, 4 and 5, 8 and 9.  Rows 1 and 2 only share their id.
    singles = {0, 2, 6, 7, 10, 11, 12, 13}
    assert singles < kept["near_duplicates"].keys() and len(kept["near_duplicates"]) == len(singles) + 2
    assert len({4, 5} & kept["near_duplicates"].keys()) == len({8, 9} & kept["near_duplicates"].keys()) == 1
    assert kept["decontamination"] == texts | {7: sentence(6) + "  " + sentence(7)}
    assert kept["personal_data"] == texts | {6: sentence(5) + " write to [PERSONAL DATA] today"}


def test_mix_returns_the_documents_it_takes(spark, folder):
    at = folder(ROWS)
    docs = spark.read.parquet(f"{at}/documents.parquet")
    out = dict(corpus_pipeline.STAGES)["mix"](spark, docs, at)
    assert out.schema.names == docs.schema.names
    taken = Counter()
    for r in out.collect():
        row = int(r.n_words.split("-")[0])
        taken[row] += 1
        assert (r.doc_id, r.source, r.text) == ROWS[row] and [r[c] for c in CLASHING] == [f"{row}-{c}" for c in CLASHING]
    decided = mix_sources(docs, weights=[3, 1, 2]).groupBy("target", "size").agg(F.sum("copies")).collect()
    sizes = Counter()
    for row, n in taken.items():
        sizes[len(ROWS[row][2].split())] += n
    expected = Counter()
    for _, size, n in decided:
        expected[size] += n
    assert sizes == +expected and 0 < min(taken.values()) < max(taken.values()) == 2 and len(taken) < len(ROWS) - 2


def test_run(spark, folder):
    got = Counter((r.doc_id, r.text) for r in corpus_pipeline.run(spark, folder(ROWS)).collect())
    # Sources a, b, c and none hold 120, 80, 40 and 85 words; their targets are 178, 59, 80 and 170.
    one_of_b = got.keys() & {(2, sentence(2)), (3, sentence(2)), (4, sentence(4))}
    assert len(one_of_b) == 1
    assert got == dict.fromkeys(one_of_b, 1) | {
        (1, sentence(1)): 2, (6, sentence(6) + "  " + sentence(7)): 1, (None, sentence(8)): 2, (None, sentence(9)): 2,
        (5, sentence(5) + " write to [PERSONAL DATA] today"): 2}


def test_run_on_empty_table(spark, folder):
    assert corpus_pipeline.run(spark, folder([])).count() == 0
