"""Replies rebuilt from an invented mail thread with nested, cut and unknown quotes."""

from ordermill.llm.quotations import link_quotations

MESSAGES = [
    (1, 0, "user", "Where is the key?\nI need it today."),
    (1, 1, "assistant", "> Where is the key?\n> I need it today.\nUnder the mat."),
    (1, 2, "user", ">> Where is the key?\n>> I need it today.\n> Under  the MAT.\nThere is no mat."),
    (1, 3, "user", "> I need it today.\nMe too."),            # a cut quote
    (1, 4, "assistant", "> Never written by anyone\nWhat?"),
    (1, 5, "user", "> There is no mat.\n\n> Me too.\nBoth are right."),
    (2, 0, "user", "> Where is the key?\nAnother talk."),      # not this conversation's
    (2, 1, "user", None), (2, None, "user", "> Another talk.\nlost"), (None, 3, "user", "alone"), (2, 2, "user", ""),
]
SCHEMA = "conv_id long, turn int, role string, text string"


def test_threads(spark):
    out = {(r.conv_id, r.turn): r for r in link_quotations(spark.createDataFrame(MESSAGES, SCHEMA)).collect()}
    assert len(out) == len(MESSAGES)
    got = {k: (r.reply_to, r.root_turn, r.depth) for k, r in out.items()}
    assert [got[1, t] for t in range(6)] == [(None, 0, 0), (0, 0, 1), (1, 0, 2), (0, 0, 1), (None, 4, 0), (3, 0, 2)]
    assert got[2, 0] == (None, 0, 0) and got[2, 1] == (None, 1, 0)
    assert out[1, 2].text == "There is no mat." and out[1, 5].text == "Both are right." and out[2, 1].text is None
    assert (out[1, 2].n_quotes, out[1, 2].n_linked, out[1, 4].n_linked) == (2, 2, 0)


def test_repeated_answers(spark, monkeypatch):
    """A quote belongs to the latest earlier message with its text, also one many turns ago."""
    said = ["Yes", "What?", "Yes", "> Yes\nAll right.", "> What?\nThat.", "> All right.\n>> Yes\nYes", "> yes\nFine."]
    expected = [None, None, None, 2, 1, 3, 5]
    for stretch in (4096, 2):
        monkeypatch.setattr("ordermill.llm.quotations.STRETCH", stretch)
        out = link_quotations(spark.createDataFrame([(c, i, "user", t) for c in (1, None) for i, t in enumerate(said)], SCHEMA)).collect()
        assert {r.turn: r.reply_to for r in out if r.conv_id} == dict(enumerate(expected))
        assert not any(r.reply_to for r in out if not r.conv_id) and len(out) == 2 * len(said)


def test_long_thread_and_repeated_rows(spark):
    chain = [(7, i, "user", (f"> line {i - 1}\n" if i else "") + f"line {i}") for i in range(600)]  # spans several blocks of turns
    out = link_quotations(spark.createDataFrame(chain + chain[:5], SCHEMA)).collect()
    assert len(out) == 605 and all((r.root_turn, r.depth) == (0, r.turn) for r in out)


def test_empty_table(spark):
    assert link_quotations(spark.createDataFrame([], SCHEMA)).count() == 0
