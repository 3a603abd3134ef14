"""Personal data found in invented texts; every address and number here is made up."""

import hashlib
import re

from pyspark.sql import functions as F

from ordermill.llm.personal_data import redact, span_digest

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def by_hand(text):
    spans = []
    for kind, form in FORMS.items():
        for m in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15):
                spans.append((kind, f"{kind}:{m.start()}:{m.end()}"))
    return spans


TEXTS = [
    "Mail ann@example.org or a@b.c_d@e.f, not x@localhost; é🎉 bob@mail.example.com.", "10.0.0.1 256.1.1.1 1.2.3.4.5.6.7.8 300.1.2.3.4 010.000.1.255 1.2.3",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 41111111111111110000000 4111111111111111 5 4111  1111 1111 1111", "+1 (555) 555-0100 +49 30 1234567.89 +1 2 + 12345678901 +12 345 6789 0123 4567 8901",
    None, "", "no data", "5", "a" * 50_000, "1" * 50_000, "1 " * 20_000, ("1." * 20_000), "+" * 9 + "1 " * 9000, "x@y.zz" * 400,
    "0.0.0.0 00000000000000 ann@example.org10.1.1.1+1 555 555 0100",
]


def test_known_forms(texts):
    out = {r.doc_id: r for r in span_digest(texts(TEXTS)).collect()}
    assert len(out) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        spans = by_hand(text)
        r = out[i]
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(k == kind for k, _ in spans) for kind in FORMS), text
        assert r.base_sha256 == hashlib.sha256(",".join(s for _, s in spans).encode()).hexdigest()


def test_context_finds_other_identifiers(texts):
    rows = [f"Please contact: user{i}@example.org today" for i in range(20)] + [f"serial: PART-{i}12345 here" for i in range(5)]
    rows += ["Please contact: ZK-88812345 today", "ask ZK-88812345 again"]
    out = {r.doc_id: r.spans for r in span_digest(texts(rows)).collect()}
    assert out[25] == "id:16:27" and out[26] == "id:4:15" and out[0] == "email:16:33" and out[20] == ""


def test_found_identifiers_show_new_patterns(texts):
    rows = [f"contact: user{i}@example.org" for i in range(300)]
    rows += [f"{word} QX-{i}77121" for word in ("contact:", "badge:") for i in range(10, 30)]
    rows += ["badge: QX-9977121", "part: QX-8877121"]
    out = {r.doc_id: r.spans for r in span_digest(texts(rows)).collect()}
    assert out[340] == "id:7:17" and out[341] == ""


def test_context_finds_numbers_in_groups(texts):
    rows = [f"Phone: +1 555 555 01{i}" for i in range(10, 40)]
    rows += ["Phone: (555) 555-0100 or later", "Phone: 555 555 0100", "ask 555 555 0100 again", "Phone: DE89 3704 0044", "pages 555 555 0111"]
    out = {r.doc_id: r.spans for r in span_digest(texts(rows)).collect()}
    assert [out[i] for i in range(30, 35)] == ["id:7:21", "id:7:19", "id:4:16", "id:7:21", ""]


def test_redaction(texts):
    rows = ["Ping 10.0.0.1, mail é@x ann@example.org.", "+1 555 555 0100", "plain", None]
    docs = texts([*rows, rows[0]], key=list("abcde")).withColumn("cuts", F.lit(1))
    out = redact(docs)
    assert out.columns == docs.columns
    got = {r.doc_id: r.text for r in out.collect()}
    assert got == {0: "Ping [PERSONAL DATA], mail é@x [PERSONAL DATA].", 1: "[PERSONAL DATA]", 2: "plain", 3: None, 4: got[0]}
    assert redact(docs.limit(0)).count() == 0


def test_repeated_rows(texts):
    docs = texts(["a@b.c"])
    assert [r.n_email for r in span_digest(docs.unionByName(docs)).collect()] == [1, 1]
