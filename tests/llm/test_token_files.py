"""Packed token files hold exactly what the tokenizers library gives, whatever the texts and however often they are split."""

import glob
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from ordermill.llm import token_files as T

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_file = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR names no tokenizer files")

# Invented texts: odd spaces in all combinations, marker strings, long and empty ones.
SPACES = [" ", "  ", "\t ", " \n", "  ", "  ", "    ", "　 ", "  ", "\u0085 ", " \r\n "]
TEXTS = ["It's a test, isn't it?  1234 'll ÉTÉ", "<|endoftext|> in <|endoftext|>the <|endoftext|>", "", None, " ", "  a", "a  ",
         "日本語 テキスト 🎉 🎉", "a\x00b \x1c c", "x" * 9_000, "long text " * 40_000,
         *(f"w{s}é{s}日{s}.{s}" for s in SPACES)]


@pytest.mark.parametrize("bits", [1, 7, 8, 15, 16, 17, 31, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1003, dtype=np.uint64).astype(np.uint32)
    packed = T.pack(ids, bits)
    assert len(packed) == -(-len(ids) // 8) * bits
    assert (T.unpack(np.frombuffer(packed, np.uint8), bits)[: len(ids)] == ids).all()


def expected(rows):
    tokenizer, start, out = Tokenizer.from_file(FILE), 0, []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        out.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    return out


@needs_file
def test_files_hold_what_the_library_gives(spark, texts, tmp_path, monkeypatch):
    monkeypatch.setattr(T, "CACHED_PIECES", 5)
    T.write_token_files(texts(TEXTS).repartition(3), str(tmp_path / "ids"), FILE)
    got = [tuple(r) for r in T.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()]
    assert [(*r[:3], bytes(r[3])) for r in got] == expected(enumerate(TEXTS))


@needs_file
def test_random_access(spark, texts, tmp_path):
    T.write_token_files(texts(TEXTS), str(tmp_path / "ids"), FILE)
    files = [T.TokenFile(np.memmap(p, np.uint8, "r")) for p in glob.glob(str(tmp_path / "ids" / "part-*"))]
    everything = np.frombuffer(b"".join(r[3] for r in expected(enumerate(TEXTS))), "<u4")
    ids = [f.ids(0, f.n_ids) for f in sorted(files, key=lambda f: f.number)]
    assert (np.concatenate(ids) == everything).all()
    largest = max(files, key=lambda f: f.n_ids)
    whole = largest.ids(0, largest.n_ids)
    for a, b in [(0, 0), (3, 4), (5, 30), (T.BLOCK_IDS - 3, T.BLOCK_IDS + 9), (largest.n_ids - 1, largest.n_ids)]:
        assert (largest.ids(a, b) == whole[a:b]).all()


@needs_file
def test_repeated_and_missing_ids_and_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([(2, "b", "x"), (None, "n", "y"), (2, "b", "x"), (1, None, None)], "doc_id long, text string, ids string")
    T.write_token_files(docs, str(tmp_path / "a"), FILE)
    got = T.read_token_files(spark, str(tmp_path / "a")).orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in got] == [(None, 0, 2), (1, 2, 1), (2, 3, 2), (2, 5, 2)]
    T.write_token_files(docs.limit(0), str(tmp_path / "b"), FILE)
    assert T.read_token_files(spark, str(tmp_path / "b")).count() == 0


@needs_file
def test_new_words_are_encoded_in_joined_runs(monkeypatch):
    encoder, strings = T._Encoder(FILE, 0), []

    class Counting:
        def encode_batch_fast(self, batch, **options):
            strings.extend(batch)
            return words.encode_batch_fast(batch, **options)

    words = encoder.words
    monkeypatch.setattr(encoder, "words", Counting())
    text = "".join(f" w{'aeiouéxyzq'[i % 10]}{'bcdfgñhjkl'[i // 10 % 10]}{'mnprstvwüz'[i // 100]}" for i in range(1000))  # made-up words
    data = np.frombuffer(text.encode(), np.uint8)
    ids, sizes = encoder.encode(data, np.array([0, len(data)]))
    assert ids.tolist() == [*Tokenizer.from_file(FILE).encode(text, add_special_tokens=False).ids, 0] and sizes.tolist() == [len(ids)]
    assert len(strings) == 10


@needs_file
def test_words_are_remembered_among_many_others():
    encoder, learned = T._Encoder(FILE, 0), []
    learn = encoder._encode_words
    encoder._encode_words = lambda words, lengths: learned.extend(words) or learn(words, lengths)
    letters = "abcdefghijklmnopqrstuvwxyz"
    made_up = [f" {a}{b}{c}{d}" for a in letters[:16] for b in letters for c in letters for d in letters]  # 281,216 made-up words
    blocks = [np.frombuffer("".join(made_up[i : i + 50_000]).encode(), np.uint8) for i in range(0, len(made_up), 50_000)]
    for data in [*blocks, blocks[0]]:
        ids, _ = encoder.encode(data, np.array([0, len(data)]))
    assert len(learned) == len(made_up)
    text = "".join(made_up[:50_000])
    assert ids.tolist() == [*Tokenizer.from_file(FILE).encode(text, add_special_tokens=False).ids, 0]
