import os

import pytest
from tokenizers import Tokenizer

from ordermill.llm.token_prefixes import count_prefix_tokens

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR names no tokenizer files")

# Invented texts with odd characters, marker strings of the tokenizer, and combining accents.
TEXTS = ["It's a test, isn't it?  1234 ÉTÉ", "<|endoftext|> in <|startoftext|>the middle<|endoftext|>", "", None, " \n\t ",
         "é ́x a b c\u0085d \x1c y", "ΟΔΟΣ ΣΑΣ İstanbul ß", "word " * 3000, "x" * 20_000, "日本語 テキスト 🎉🎉", "a\x00b"]


def test_counts_equal_the_library(texts):
    t = Tokenizer.from_file(FILE)
    got = {r.doc_id: r for r in count_prefix_tokens(texts(TEXTS), FILE, 7, with_prefixes=True).collect()}
    for i, text in enumerate(TEXTS):
        whole = (text or "").encode()
        size = lambda b: len(t.encode(b.decode(), add_special_tokens=False))
        assert (got[i].n_bytes, got[i].n_tokens) == (len(whole), size(whole))
        for end, n in list(zip(got[i].prefix_bytes, got[i].prefix_tokens))[:50]:
            assert n == size(whole[:end])
        fits = [e for e, n in zip(got[i].prefix_bytes, got[i].prefix_tokens) if n <= 7]
        fit = got[i].fit_bytes
        if size(whole) <= 7:
            assert fit == len(whole)
        else:  # at least all words that fit, and no more than the budget holds
            assert fit >= max(fits, default=0) and 0 < size(whole[:fit]) <= 7
        if text == "x" * 20_000:  # one word: the next longer part with other tokens is too much
            assert min(size(whole[:n]) for n in range(fit + 8, fit + 60)) > 7


def test_empty_table(texts):
    assert count_prefix_tokens(texts(["a"]).limit(0), FILE).count() == 0
