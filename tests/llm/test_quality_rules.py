import re
from collections import Counter

from ordermill.llm.quality_rules import judge_by_host, measure

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text):
    text = text or ""
    words = WORDS.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    found, hit = Counter(windows), set()
    for i, w in enumerate(windows):
        if found[w] > 1:
            hit.update(range(i, i + 8))
    lines, seen = 0, set()
    for line in text.split("\n"):
        if WORDS.search(line):
            lines += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(hit)


# Invented texts: loops, repeated lines, blank lines, control characters, other scripts.
TEXTS = ["a b c d e f g h i " * 3, "one line\none line\n one line\n\n\none line", None, "", "  \n \n", "x\x0by\x1cz é日本 #*$ <b>|",
         "la " * 40, "a b c d e f g h", "fine words that differ from each other in every place of this short but whole and honest line of text here",
         "\n".join(f"row {i % 3}" for i in range(50))]


def test_measures(texts):
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in measure(texts(TEXTS)).collect()}
    assert got == {i: by_hand(t) for i, t in enumerate(TEXTS)}


def test_host_record_decides_on_signs(texts):
    good = " ".join(f"word{i}" for i in range(30))
    listed = " ".join(f"item{i}|" for i in range(30))
    rows = [good] * 300 + [listed] + [good] * 50 + [listed] * 50 + ["short"] + [listed]
    hosts = ["clean"] * 301 + ["lists"] * 101 + [None]
    out = judge_by_host(measure(texts(rows, site=hosts)), "site").collect()
    kept = {r.doc_id: r.kept for r in out}
    assert len(out) == len(rows)
    assert all(kept[i] for i in range(301))  # the one list on a clean host stays
    assert all(kept[i] for i in range(301, 351)) and not any(kept[i] for i in range(351, 402))


def test_pages_of_symbols_go_on_any_host(texts):
    good = " ".join(f"word{i}" for i in range(30))
    out = judge_by_host(measure(texts([good] * 200 + ["|| ## a$b <> " * 3 + good[:90]] * 2, site=["clean"] * 202)), "site").collect()
    assert [r.doc_id for r in out if not r.kept] == [200, 201]


def test_empty_table(texts):
    assert judge_by_host(measure(texts(["a"], site=["b"]).limit(0)), "site").count() == 0
