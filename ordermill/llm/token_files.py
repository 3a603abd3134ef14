"""Token ids of a corpus in bit-packed files, and random access to them.

Every id takes the fewest bits that hold the largest id of the vocabulary.  A
file consists of

* blocks of BLOCK_IDS ids (the last is shorter), each followed by a line end;
* the documents, as an Arrow stream of doc_id and first (position of the first id in this file);
* the offset of each block in the file, as 64-bit numbers;
* a trailer (TRAILER) with the sizes of these parts, followed by a line end.

A file can be mapped into memory and read from any position: the block offsets
lead to the bytes, and eight ids always fill whole bytes.

Spark's text writer stores bytes as they are and ends each record with a line
end.  It also commits whole files only, so lost or repeated tasks leave no half
files and no file twice.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.llm import textblocks as tb
from ordermill.operators.joins import sized
from ordermill.sources.store import materialize

BLOCK_IDS = 1 << 16
FILE_BYTES = 32 << 20      # text that goes into one file, which a reader holds whole
TRAILER = "<4sIIQQQ"  # mark, bits of an id, number of the file, ids, blocks, bytes of the document list
TRAILER_BYTES = struct.calcsize(TRAILER)
MARK = b"ids1"
CACHED_PIECES, CACHED_IDS = 1_000_000, 5_000_000
DOCUMENTS = pa.schema({"doc_id": pa.int64(), "first": pa.int64()})

BLOCK_BYTES = 1 << 19      # text that is encoded at a time
JOINED_WORDS = 100         # words that the tokenizer gets as one string
WORD = re.compile("[ ]?[A-Za-zÀ-ÖØ-öø-ɏ]+")

# First bytes of characters that are not white space.  A lead byte that some white space shares is left out.
SOLID = np.zeros(256, bool)
SOLID[0x21:0x7F] = SOLID[0xC3:0xE0] = SOLID[0xE4:0xF5] = True
VISIBLE, LETTER, SENTENCE_MARK = np.zeros(256, bool), np.zeros(256, bool), np.zeros(256, bool)
VISIBLE[0x21:0x7F] = LETTER[65:91] = LETTER[97:123] = True
SENTENCE_MARK[np.frombuffer(b".,;:!?", np.uint8)] = True


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Store each id in `bits` bits (32 at most), lowest bit first; the last bytes are filled up to eight ids."""
    rows = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    rows.ravel()[: len(ids)] = ids
    out = np.zeros((len(rows), bits), np.uint8)
    for i in range(8):
        byte, shift = divmod(i * bits, 8)
        value = rows[:, i] << np.uint64(shift)
        for j in range(byte, (i * bits + bits + 7) // 8):
            out[:, j] |= (value & np.uint64(255)).astype(np.uint8)
            value >>= np.uint64(8)
    return out.tobytes()


def unpack(data: np.ndarray, bits: int) -> np.ndarray:
    """The ids that pack() stored in these bytes, and the zeros that filled them up."""
    rows = data.reshape(-1, bits)
    out = np.empty((len(rows), 8), np.uint32)
    for i in range(8):
        byte, shift = divmod(i * bits, 8)
        value = np.zeros(len(rows), np.uint64)
        for place, j in enumerate(range(byte, (i * bits + bits + 7) // 8)):
            value |= rows[:, j].astype(np.uint64) << np.uint64(8 * place)
        out[:, i] = (value >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return out.ravel()


class TokenFile:
    """Random access to one file, given as bytes or as np.memmap(path, np.uint8, "r")."""

    def __init__(self, data: bytes | np.ndarray):
        self._data = np.frombuffer(data, np.uint8) if isinstance(data, bytes) else data
        end = len(self._data) - 1 - TRAILER_BYTES
        mark, self.bits, self.number, self.n_ids, n_blocks, n_list = struct.unpack(TRAILER, self._data[end:-1].tobytes())
        if mark != MARK:
            raise ValueError("not a file of packed token ids")
        table = end - 8 * n_blocks
        self._offsets = np.frombuffer(self._data[table:end].tobytes(), "<u8").astype(np.int64)
        self.documents = pa.ipc.open_stream(self._data[table - n_list : table].tobytes()).read_all()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids at the positions from start up to, not including, stop."""
        parts = [np.zeros(0, np.uint32)]
        for block in range(start // BLOCK_IDS, -(-stop // BLOCK_IDS)):
            a, b = max(start - block * BLOCK_IDS, 0), min(stop - block * BLOCK_IDS, BLOCK_IDS)
            base, first = self._offsets[block], a // 8
            packed = self._data[base + first * self.bits : base + -(-b // 8) * self.bits]
            parts.append(unpack(packed, self.bits)[a - 8 * first : b - 8 * first])
        return np.concatenate(parts)


def _piece_bounds(data: np.ndarray) -> np.ndarray:
    """Mark places where a byte-level tokenizer starts a new piece whatever stands around them.

    These are the space before a word, a sentence mark after a letter, and both sides of a single line end.
    """
    cut = np.zeros(len(data) + 1, bool)
    here, after = data[:-1], data[1:]
    cut[:-2] |= (here == 32) & SOLID[after]
    cut[1:-1] |= LETTER[here] & SENTENCE_MARK[after]
    alone = (data[1:-1] == 10) & VISIBLE[data[:-2]] & VISIBLE[data[2:]]
    cut[1:-2] |= alone
    cut[2:-1] |= alone
    return cut


class _Encoder:
    """Encodes blocks of texts; remembers the ids of a bounded number of pieces.

    Texts for a byte-level tokenizer are cut where it would cut them, and each
    different piece is encoded once.  Other tokenizers get whole texts.  Pieces
    are told apart by 64-bit hashes, which take less memory and time than bytes.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.end_id = end_id
        kind = json.loads(self.tokenizer.to_str())
        split = kind["pre_tokenizer"] or {}
        # An added token matters if a cut could fall into it or if it takes the space around it.
        added = [(t, np.frombuffer(t["content"].encode(), np.uint8)) for t in kind["added_tokens"]]
        self.in_pieces = (kind["normalizer"] is None and split.get("type") == "ByteLevel" and split.get("use_regex", False)
                          and not split["add_prefix_space"]
                          and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or _piece_bounds(c).any() for t, c in added))
        # A word of plain letters is one piece for sure, which saves the search for pieces and added tokens in it.
        # Words are encoded in joined runs, so every token must tell how many bytes it stands for and none may be lost.
        model, vocab = kind["model"], self.tokenizer.get_vocab(with_added_tokens=False)
        self.plain_words = (self.in_pieces and not any(WORD.fullmatch(t["content"]) for t, _ in added) and model["type"] == "BPE"
                            and not model["continuing_subword_prefix"] and not model["end_of_word_suffix"]
                            and vocab.keys() >= set(pre_tokenizers.ByteLevel.alphabet()))
        self.widths = np.zeros(max(vocab.values(), default=0) + 1, np.int64)
        self.widths[list(vocab.values())] = [len(token) for token in vocab]
        self.words = Tokenizer(self.tokenizer.model)
        self.words.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.CharDelimiterSplit("\n"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self._forget()

    def _forget(self) -> None:
        self.known, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # sorted hashes, and the piece of each
        self.ids, self.at = np.array([self.end_id], np.uint32), np.array([0, 1])  # piece 0 ends a document

    def _encode_words(self, words: list[str], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of plain words of the given lengths in bytes, and the number of ids of each word."""
        runs = ["\n".join(words[i : i + JOINED_WORDS]) for i in range(0, len(words), JOINED_WORDS)]
        coded = self.words.encode_batch_fast(runs, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(c.ids for c in coded), np.uint32)
        return ids, np.diff(np.searchsorted(np.cumsum(self.widths[ids]), np.cumsum(lengths)) + 1, prepend=0)

    def _learn(self, new: list[bytes]) -> None:
        """Encode new pieces and number them from the last one on."""
        for i in range(0, len(new), 10_000):
            raw = new[i : i + 10_000]
            pieces = [p.decode() for p in raw]
            plain = np.array([self.plain_words and WORD.fullmatch(p) is not None for p in pieces])
            lengths = np.fromiter(map(len, raw), np.int64, len(raw))
            word_ids, word_sizes = self._encode_words(list(compress(pieces, plain)), lengths[plain])
            others = [c.ids for c in self.tokenizer.encode_batch_fast(list(compress(pieces, ~plain)), add_special_tokens=False)]
            sizes = np.empty(len(raw), np.int64)
            sizes[plain], sizes[~plain] = word_sizes, [len(ids) for ids in others]
            ids, of_word = np.empty(sizes.sum(), np.uint32), np.repeat(plain, sizes)
            ids[of_word], ids[~of_word] = word_ids, np.fromiter(chain.from_iterable(others), np.uint32)
            self.at = np.concatenate([self.at, self.at[-1] + np.cumsum(sizes)])
            self.ids = np.concatenate([self.ids, ids])

    def _numbered(self, hashes: np.ndarray, raw: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Numbers of different pieces, given by ascending hashes and by where they stand in `raw`; new ones are encoded."""
        place = np.searchsorted(self.known, hashes)
        new = np.append(self.known, np.uint64(0))[place] != hashes
        new |= place == len(self.known)
        first = len(self.at) - 1
        self._learn([raw[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist())])
        self.known = np.insert(self.known, place[new], hashes[new])
        self.numbers = np.insert(self.numbers, place[new], np.arange(first, len(self.at) - 1))
        return self.numbers[np.searchsorted(self.known, hashes)]

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block of texts, each text closed by the end id, and the number of ids of each text."""
        if len(self.known) > CACHED_PIECES or len(self.ids) > CACHED_IDS:
            self._forget()
        cut = _piece_bounds(data) if self.in_pieces and len(data) > 1 else np.zeros(len(data) + 1, bool)
        cut[bounds] = True
        at = np.flatnonzero(cut)
        hashes = tb.span_hashes(tb.prefix_hashes(data), at[:-1], at[1:])
        different, one, same = np.unique(hashes, return_index=True, return_inverse=True)
        numbers = self._numbered(different, data.tobytes(), at[one], at[one + 1])[same]
        ends = np.searchsorted(at, bounds[1:])
        numbers = np.insert(numbers, ends, 0)
        sizes = self.at[numbers + 1] - self.at[numbers]
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.at[numbers] - before[:-1], sizes) + np.arange(before[-1])]
        return ids, np.diff(before[ends + np.arange(1, len(ends) + 1)], prepend=0)


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str, end_id: int) -> _Encoder:
    """One encoder for all tasks of a Python worker, so that later tasks profit from what earlier ones encoded."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
    return _Encoder(tokenizer_file, end_id)


def _file_records(tokenizer_file: str, end_id: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn the documents of one partition into the records of one file."""
    def record(data: bytes) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], names=["record"])

    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file, end_id)
        bits = max(1, max(encoder.tokenizer.get_vocab_size() - 1, end_id).bit_length())
        open_ids, n_ids, lists, offsets = np.zeros(0, np.uint32), 0, [], [0]
        for batch in batches:
            doc_ids = batch.column(batch.schema.get_field_index("doc_id"))
            for row, data, bounds in tb.blocks(batch.column(batch.schema.get_field_index("text")), BLOCK_BYTES):
                ids, sizes = encoder.encode(data, bounds)
                first = pa.array(n_ids + np.cumsum(sizes) - sizes, pa.int64())
                lists.append(pa.RecordBatch.from_arrays([doc_ids.slice(row, len(sizes)), first], schema=DOCUMENTS))
                n_ids += len(ids)
                open_ids = np.concatenate([open_ids, ids])
                whole = len(open_ids) // BLOCK_IDS * BLOCK_IDS
                for i in range(0, whole, BLOCK_IDS):
                    packed = pack(open_ids[i : i + BLOCK_IDS], bits)
                    offsets.append(offsets[-1] + len(packed) + 1)
                    yield record(packed)
                open_ids = open_ids[whole:]
        if not lists:
            return
        if len(open_ids):
            yield record(pack(open_ids, bits))
        else:
            offsets.pop()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, DOCUMENTS) as stream:
            stream.write_table(pa.Table.from_batches(lists).combine_chunks())
        listed = sink.getvalue().to_pybytes()
        yield record(listed + np.array(offsets, "<u8").tobytes()
                     + struct.pack(TRAILER, MARK, bits, TaskContext.get().partitionId(), n_ids, len(offsets), len(listed)))
    return records


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Encode every text and write the ids to files in a new folder, in ascending order of doc_id.

    `tokenizer_file` is read by the tokenizers library, without begin, end or
    padding tokens, and must be readable at that path on every executor.
    `end_id` closes each document.  Documents without an id come first; those
    that share an id follow each other.  Null and empty texts consist of the end
    id; other columns are ignored; an empty table gives no files.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_files = max(docs.sparkSession.sparkContext.defaultParallelism * 2, -(-size // FILE_BYTES))
    order = [F.col("doc_id"), F.xxhash64("text")]  # the hash spreads documents that share an id
    ranges = docs.repartitionByRange(n_files, *order).sortWithinPartitions(*order, "text")
    ranges.mapInArrow(_file_records(tokenizer_file, end_id), "record binary").select(F.col("record").cast("string")).write.text(folder)


def _sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [struct.unpack(TRAILER, t)[2:4] for t in batch.column(0).to_pylist()]
        yield pa.RecordBatch.from_pylist([dict(zip(("file", "n_ids"), r)) for r in rows], pa.schema({"file": pa.int64(), "n_ids": pa.int64()}))


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, file, first and ids of all documents in the given files."""
    _encoder.cache_clear()  # this worker may have written files before
    for batch in batches:
        for content in batch.column(0):
            file = TokenFile(np.frombuffer(content.as_buffer(), np.uint8))
            first = np.append(file.documents["first"].to_numpy(), file.n_ids)
            row = 0
            while row < len(first) - 1:
                last = max(row + 1, int(np.searchsorted(first, first[row] + 16 * BLOCK_IDS, "right")) - 1)
                ids = file.ids(int(first[row]), int(first[last])).astype("<u4")
                own = ((first[row : last + 1] - first[row]) * 4).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [file.documents["doc_id"].slice(row, last - row).combine_chunks(), pa.array(np.full(last - row, file.number, np.int64)),
                     pa.array(first[row:last]), pa.BinaryArray.from_buffers(pa.binary(), last - row, [None, pa.py_buffer(own), pa.py_buffer(ids)])],
                    names=["doc_id", "file", "first", "ids"])
                row = last


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder of token files.

    Returns doc_id, start (ids of all documents before it), n_tokens (with the
    end id) and ids (little-endian, 32 bits each).  A folder without documents
    gives an empty table.
    """
    files = spark.read.format("binaryFile").load(folder).where("length > 0")
    trailer = F.expr(f"substring(content, {-TRAILER_BYTES - 1}, {TRAILER_BYTES})")
    # One short row for each file, so one task can add them up.
    before = F.sum("n_ids").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select(trailer).mapInArrow(_sizes, "file long, n_ids long").select("file", F.coalesce(before, F.lit(0)).alias("before"))
    docs = files.select("content").mapInArrow(_documents, "doc_id long, file long, first long, ids binary")
    return docs.join(sized(materialize(starts, "token-files")), "file").select(
        "doc_id", (F.col("before") + F.col("first")).alias("start"), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")
