"""Quality classifier that reads a document as a bag of passages.

Only whole documents are labelled, though often a few passages decide.  Every
passage is encoded, a gated attention weighs the passages of a document, and
the weighted sum is scored.  Weights, attention and encoder are learned together
from the document labels (attention-based multiple-instance learning).

Passages are described by how often each byte occurs and by how much their
words repeat, so the classifier needs no vocabulary and takes any language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm import textblocks as tb

PASSAGE_BYTES = 512
FEATURES = 256 + 3


def encode(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows of all passages, and where each text's passages begin; an empty text has one empty passage."""
    sizes = np.diff(bounds)
    n = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    first = np.concatenate([[0], np.cumsum(n)])
    text = np.repeat(np.arange(len(sizes)), sizes)
    passage = first[text] + (np.arange(len(data)) - bounds[text]) // PASSAGE_BYTES
    out = np.zeros((first[-1], FEATURES), np.float32)
    counts = np.bincount(passage * 256 + data, minlength=first[-1] * 256).reshape(-1, 256)
    length = counts.sum(1)
    out[:, :256] = np.sqrt(counts / np.maximum(length, 1)[:, None])

    starts, ends, begin = tb.words(data, bounds, tb.BLANKS)
    word = tb.span_hashes(tb.prefix_hashes(data), starts, ends)
    owner = passage[starts] if len(starts) else np.zeros(0, np.int64)
    words = np.maximum(np.bincount(owner, minlength=first[-1]), 1)
    doubled = np.r_[False, word[1:] == word[:-1]][: len(word)]
    order = np.lexsort((word, owner))
    again = np.r_[False, (word[order][1:] == word[order][:-1]) & (owner[order][1:] == owner[order][:-1])][: len(word)]
    out[:, 256] = np.bincount(owner[doubled], minlength=first[-1]) / words
    out[:, 257] = np.bincount(owner[order][again], minlength=first[-1]) / words
    out[:, 258] = length / PASSAGE_BYTES
    return out, first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(m: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    hidden = np.tanh(x @ m["encode"] + m["encode_bias"])
    tone, gate = np.tanh(hidden @ m["tone"]), _sigmoid(hidden @ m["gate"])
    weight = np.exp(np.clip((tone * gate) @ m["attend"], -30, 30))
    weight /= np.repeat(np.add.reduceat(weight, first[:-1]), np.diff(first))
    bag = np.add.reduceat(weight[:, None] * hidden, first[:-1])
    return {"hidden": hidden, "tone": tone, "gate": gate, "weight": weight, "bag": bag, "score": _sigmoid(bag @ m["out"] + m["out_bias"])}


def _gradient(m: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
    s, sizes = _forward(m, x, first), np.diff(first)
    error = (s["score"] - label) / len(label)
    bag = np.repeat(error, sizes)[:, None] * m["out"]
    pull = (s["hidden"] * bag).sum(1)
    pull = s["weight"] * (pull - np.repeat(np.add.reduceat(s["weight"] * pull, first[:-1]), sizes))
    both = pull[:, None] * m["attend"]
    tone, gate = both * s["gate"] * (1 - s["tone"] ** 2), both * s["tone"] * s["gate"] * (1 - s["gate"])
    hidden = (s["weight"][:, None] * bag + tone @ m["tone"].T + gate @ m["gate"].T) * (1 - s["hidden"] ** 2)
    return {"encode": x.T @ hidden, "encode_bias": hidden.sum(0), "tone": s["hidden"].T @ tone, "gate": s["hidden"].T @ gate,
            "attend": (s["tone"] * s["gate"]).T @ pull, "out": s["bag"].T @ error, "out_bias": error.sum(keepdims=True)}


def fit(bags: list[np.ndarray], labels: np.ndarray, width: int = 24, attention: int = 12, passes: int = 40, batch: int = 200) -> dict[str, np.ndarray]:
    """Learn all weights by Adam on the log loss; the same input gives the same model."""
    rng = np.random.default_rng(0)
    draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
    m = {"encode": draw(FEATURES, width) * 4, "encode_bias": np.zeros(width, np.float32), "tone": draw(width, attention),
         "gate": draw(width, attention), "attend": draw(attention), "out": draw(width), "out_bias": np.zeros(1, np.float32)}
    mean, square = ({k: np.zeros_like(v) for k, v in m.items()} for _ in range(2))
    t = 0
    for done in range(passes):
        order = rng.permutation(len(bags))
        for i in range(0, len(order), batch):
            part = [bags[j] for j in order[i : i + batch]]
            first = np.concatenate([[0], np.cumsum([len(b) for b in part])])
            t += 1
            for k, g in _gradient(m, np.concatenate(part), first, labels[order[i : i + batch]]).items():
                g = g + 1e-5 * m[k]
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                rate = 0.01 * (1 - done / passes) + 0.0005
                m[k] = (m[k] - rate * (mean[k] / (1 - 0.9**t)) / (np.sqrt(square[k] / (1 - 0.999**t)) + 1e-8)).astype(np.float32)
    return m


def _bags(most: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in tb.blocks(batch.column(0)):
                x, first = encode(data, bounds)
                bags = []
                for a, b in zip(first[:-1], first[1:], strict=True):
                    pick = np.unique(np.linspace(a, b - 1, min(most, b - a)).astype(int))
                    bags.append(x[pick].astype(np.float16).tobytes())
                yield pa.RecordBatch.from_arrays([pa.array(bags, pa.binary()), batch.column(1).slice(row, len(bags))], names=["bag", "label"])
    return rows


def train(docs: DataFrame, labels: DataFrame, label: str, sample: int = 3000, passages: int = 32) -> dict[str, np.ndarray] | None:
    """Fit on at most `sample` labelled documents, and of each at most `passages` evenly spaced passages.

    The sample is the ids with the smallest hashes, so it doesn't depend on
    order or partitions.  Conflicting labels of an id are averaged.  Returns
    None if no document has a label.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id")
              .agg(F.avg(label).cast("float").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label", "doc_id")
            .mapInArrow(_bags(passages), "bag binary, label float").collect())
    if not rows:
        return None
    rows.sort(key=lambda r: (bytes(r["bag"]), r["label"]))
    return fit([np.frombuffer(r["bag"], np.float16).reshape(-1, FEATURES).astype(np.float32) for r in rows],
               np.array([r["label"] for r in rows], np.float32))


def _scores(shared) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_forward(shared.value, *encode(data, bounds))["score"] if shared.value else np.full(len(bounds) - 1, 0.5)
                     for _, data, bounds in tb.blocks(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([np.zeros(0), *parts]).astype(float))], names=["doc_id", "score"])
    return rows


def score(model: dict[str, np.ndarray] | None, docs: DataFrame) -> DataFrame:
    """doc_id and score (0 to 1) of every row, over all its passages.

    Null and empty texts are scored as one empty passage; without a model all
    scores are 0.5.  Only the text has an influence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(_scores(shared), "doc_id long, score double")
