"""Labels fold as the Unicode rules say, whatever script and form they are written in."""

import unicodedata

from ordermill.functions.text import fold_label, fold_python


def test_labels_fold_like_unicode(spark):
    letters = [chr(c) for c in range(0x21, 0x3000) if unicodedata.category(chr(c))[0] == "L"]
    words = ["Ölmstad", "OLMSTAD", "Straße", "STRASSE", "STRAẞE", "ΟΔΟΣ", "οδος", "ﬁsh", "FISH", "eﬃcient", "서울 강남", "뷁각", "ſiſter", "İstanbul", "µm", None, ""]
    texts = words + ["".join(letters[i : i + 7]) for i in range(0, len(letters), 7)]
    texts += [unicodedata.normalize("NFD", t) for t in texts if t]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.fold for r in rows.select("i", fold_label(rows.t).alias("fold")).collect()}
    differing = [(t, got[i], fold_python(t)) for i, t in enumerate(texts) if got[i] != fold_python(t)]
    assert not differing
    fold = dict(zip(texts, (got[i] for i in range(len(texts)))))
    assert fold["서울 강남"] == fold[unicodedata.normalize("NFD", "서울 강남")] and fold["ﬁsh"] == fold["FISH"] and fold["Straße"] == fold["STRAẞE"]
