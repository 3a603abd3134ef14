"""Exact token counts of whole texts and of all their prefixes.

The tokenizer splits texts at white space before it merges anything, so the
count of a prefix that ends after a word is the count of the prefix before that
word plus the word's own.  Running sums over the words therefore give every
such prefix from one pass, and questions about truncation or budgets need no
second encoding.  Each different word is encoded once and remembered.  Only the
word that crosses the budget is looked into, token by token.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ordermill.llm import textblocks as tb

CACHED_WORDS = 400_000

SCHEMA = "n_bytes long, n_tokens long, fit_bytes long"
PREFIXES = ", prefix_bytes array<int>, prefix_tokens array<int>"


def _counter(tokenizer_file: str) -> tuple[Callable[[list[bytes]], np.ndarray], Callable[[bytes, int], int]]:
    """Two functions: token counts of words, of which a bounded number is remembered, and the bytes of a word that fit a budget."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    known: dict[bytes, int] = {}

    def count(words: list[bytes]) -> np.ndarray:
        new = [w for w in set(words) if w not in known]
        if len(known) + len(new) > CACHED_WORDS:
            known.clear()
            new = list(set(words))
        for i in range(0, len(new), 10_000):
            part = new[i : i + 10_000]
            coded = tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
            known.update(zip(part, map(len, coded), strict=True))
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))

    def fitting(word: bytes, budget: int) -> int:
        text = word.decode()
        ends = [end for _, end in tokenizer.encode(text, add_special_tokens=False).offsets[:budget]]
        # A cut can change the last tokens before it, so the part is counted by itself.
        while ends and len(tokenizer.encode(text[: ends[-1]], add_special_tokens=False)) > budget:
            ends.pop()
        return len(text[: ends[-1]].encode()) if ends else 0

    return count, fitting


def _counts(tokenizer_file: str, budget: int, with_prefixes: bool) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, fitting = _counter(tokenizer_file)
        for batch in batches:
            n_tokens, fits, ends_of, sums_of = [], [], [], []
            for _, data, bounds in tb.blocks(batch.column(batch.schema.get_field_index("text"))):
                split = [data[a:b].tobytes().split() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                each = count([w for words in split for w in words])
                _, ends, first = tb.words(data, bounds, tb.BLANKS)
                for i in range(len(split)):
                    sums = np.cumsum(each[first[i] : first[i + 1]])
                    total = int(sums[-1]) if len(sums) else 0
                    whole = int(np.searchsorted(sums, budget, "right"))  # words that fit
                    n_tokens.append(total)
                    if total <= budget:
                        fits.append(int(bounds[i + 1] - bounds[i]))
                    else:
                        held = int(sums[whole - 1]) if whole else 0
                        part = fitting(split[i][whole], budget - held)
                        upto = ends[first[i] + whole] - len(split[i][whole]) + part if part else ends[first[i] + whole - 1] if whole else bounds[i]
                        fits.append(int(upto - bounds[i]))
                    if with_prefixes:
                        ends_of.append((ends[first[i] : first[i + 1]] - bounds[i]).astype(np.int32))
                        sums_of.append(sums.astype(np.int32))
            size = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index("text"))), 0)
            new = [size.cast(pa.int64()), pa.array(n_tokens, pa.int64()), pa.array(fits, pa.int64())]
            if with_prefixes:
                new += [pa.array(x, pa.list_(pa.int32())) for x in (ends_of, sums_of)]
            kept = [i for i, name in enumerate(batch.schema.names) if name != "text"]
            names = [batch.schema.names[i] for i in kept] + [f.split()[0] for f in (SCHEMA + PREFIXES * with_prefixes).split(", ")]
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in kept] + new, names=names)
    return rows


def count_prefix_tokens(docs: DataFrame, tokenizer_file: str, budget: int = 2048, with_prefixes: bool = False) -> DataFrame:
    """Count the tokens of every text as the tokenizers library does, without special tokens, padding or truncation.

    `tokenizer_file` must name a tokenizer that splits at white space and drops
    it, and be readable at that path on every executor.  Returns doc_id with

    * n_bytes, n_tokens: size of the text in UTF-8 and in tokens;
    * fit_bytes: length of the longest prefix that `budget` tokens can hold and that ends with a word, or with a token of the next word;
    * with `with_prefixes`, prefix_bytes and prefix_tokens: the end of every word and the token count up to there.

    Null and empty texts have no tokens; repeated rows are counted each;
    an empty table gives an empty result; other columns are ignored.
    """
    schema = "doc_id long, " + SCHEMA + PREFIXES * with_prefixes
    return docs.select("doc_id", "text").mapInArrow(_counts(tokenizer_file, budget, with_prefixes), schema)
