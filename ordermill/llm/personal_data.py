"""Find personal data by fixed forms, and more of it by the words it stands after.

Email addresses, IP addresses, card and phone numbers have forms that regular
expressions and check digits recognise.  Other identifiers have none, but stand
in the same places.  The known ones therefore serve as seeds:

1. The word before a seed is a pattern.  All identifier-like strings after the
   same word are the pattern's other instances.
2. A pattern is trusted as far as its instances are known, and an instance as
   far as its patterns are trusted.  The two scores are computed in turn.
3. Instances of trusted patterns are reported as kind "id".

Everything is DataFrame code.  Most texts hold no digit or "@" and are only
scanned once; the graph holds a row for each pair of word and string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.columns import put_back, set_aside
from ordermill.sources.store import materialize

# A match can only begin where its first run of characters does, or right after the match before (\G).
# Saying so, and forbidding retries with possessive quantifiers, keeps the scan linear on long runs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
# Whole chains of digits with single separators, of a length that cards have.
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# Strings of eight or more letters, digits, "_" and "-" with four digits.
OTHER = r"(?<![A-Za-z0-9_-])(?=(?:[A-Za-z_-]*+[0-9]){4})[A-Za-z0-9_-]{8,}+"
# Groups of digits, perhaps after capitals, with separators as in "(555) 555-0100" or "DE89 3704 0044".
GROUPS = r"(?<![A-Za-z0-9_-])\(?[A-Z]{0,4}[0-9]++(?:(?:[ ./-]|\)[ -]?| ?\(| - )[A-Z]{0,4}[0-9]++)++"

MARKS = "[0-9@]"  # every match of the above holds one of these

KINDS = ["email", "ip", "card", "phone", "id"]
CONTEXT_CHARS = 60


def _valid(kind: Column, value: Column) -> Column:
    """Whether a match passes the check that its kind asks for."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    small = F.rlike(value, F.lit(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2}|)(?:\.|$)){4}$"))
    return (F.when(kind == "ip", small).when(kind == "card", F.call_function("luhn_check", digits))
            .when(kind == "phone", F.length(digits).between(9, 15))
            # Without such a separator it is a single string, which OTHER finds.
            .when(kind == "groups", F.rlike(value, F.lit("[ ()./]")) & (F.length(value) >= 8) & (F.length(digits) >= 4)).otherwise(True))


def _matches(kind: str, pattern: str) -> Column:
    """All matches in order; before: length of the text since the last match; context: its end."""
    gaps = F.transform(F.split("text", pattern, -1), lambda gap: F.struct(
        F.length(gap).alias("before"), F.substring(gap, -CONTEXT_CHARS, CONTEXT_CHARS).alias("context")))
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    # Paired at once: looking up a gap for each match would split the text anew each time.  The last gap has no match.
    pairs = F.filter(F.zip_with(found, gaps, lambda value, gap: F.struct(
        gap["before"].alias("before"), gap["context"].alias("context"), value.alias("value"))), lambda pair: pair["value"].isNotNull())
    return F.transform(pairs, lambda pair, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("number"), pair["before"].alias("before"), pair["context"].alias("context"), pair["value"].alias("value")))


def _strings(docs: DataFrame) -> DataFrame:
    """Every string of a known form, and every other that looks like an identifier, with its place."""
    patterns = dict(zip(KINDS, [EMAIL, IP, CARD, PHONE, OTHER], strict=True)) | {"groups": GROUPS}
    marked = docs.where(F.rlike("text", F.lit(MARKS)))
    found = marked.select("key", F.explode(F.array(*(_matches(k, p) for k, p in patterns.items()))).alias("found"))
    found = found.select("key", F.inline("found")).distinct()  # a repeated row adds nothing
    upto = Window.partitionBy("key", "kind").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("before") + F.length("value")).over(upto)
    word = F.lower(F.regexp_extract("context", r"(\S*)\s*$", 1))
    placed = found.select("key", "kind", (end - F.length("value")).alias("start"), end.alias("end"), "value", word.alias("word"))
    placed = placed.where(_valid(F.col("kind"), F.col("value")))
    placed = placed.withColumn("kind", F.when(F.col("kind") == "groups", "id").otherwise(F.col("kind")))
    # What a known form covers isn't another identifier.
    in_text = Window.partitionBy("key").orderBy("start", F.desc("end"))
    known = F.col("kind") != "id"
    before = F.max(F.when(known, F.col("end"))).over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(known, F.col("start"))).over(in_text.rowsBetween(1, Window.unboundedFollowing))
    apart = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    return placed.withColumn("apart", apart).where(known | F.col("apart")).drop("apart")


def trusted_strings(strings: DataFrame, rounds: int = 3, seeds: int = 3, least: float = 0.8) -> DataFrame:
    """Values of kind "id" that follow words which mostly precede known personal data.

    A word needs `seeds` different strings that are known, or trusted by an
    earlier round, and a score of `least`: the mean score of its instances,
    with one unknown added.  An instance has the score of its best word.
    """
    edges = materialize(strings.where("word <> ''").groupBy("word", "value").agg(F.max((F.col("kind") != "id").cast("double")).alias("seed")),
                        "pattern-instances")
    scored = edges.withColumn("score", F.col("seed"))
    for _ in range(rounds):
        words = scored.groupBy("word").agg((F.sum("score") / (F.count("*") + 1)).alias("trust"), F.count_if(F.col("score") > 0).alias("known"))
        words = words.where(F.col("known") >= seeds)
        best = edges.join(words, "word").groupBy("value").agg(F.max("trust").alias("best"))
        scored = materialize(edges.join(best, "value", "left").withColumn(
            "score", F.greatest("seed", F.when(F.col("best") >= least, F.col("best")).otherwise(0.0))).drop("best"), "pattern-instances")
    return scored.where("seed = 0 AND score > 0").select("value").distinct()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data: key, kind, start, end (code points, end exclusive).

    `docs` needs doc_id and text; key is text_key() of both.  Null and empty
    texts have no spans, and repeated rows share theirs.
    """
    strings = materialize(_strings(docs.select(text_key().alias("key"), "text")), "identifier-strings")
    more = strings.where("kind = 'id'").join(trusted_strings(strings), "value", "left_semi")
    return strings.where("kind <> 'id'").unionByName(more.select(strings.columns)).select("key", "kind", "start", "end")


def text_key() -> Column:
    """Stands for a document's id and text in joins; two differing documents share it once in 2**64 pairs."""
    return F.xxhash64("doc_id", "text")


def redact(docs: DataFrame) -> DataFrame:
    """Put [PERSONAL DATA] in place of every span; all other text and all columns stay."""
    spans = find_personal_data(docs)
    # Overlapping spans of different kinds become one.
    in_text = Window.partitionBy("key").orderBy("start", "end")
    reach = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    islands = spans.withColumn("new", F.coalesce(F.col("start") > reach, F.lit(True)).cast("int"))
    islands = islands.withColumn("island", F.sum("new").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
    islands = islands.groupBy("key", "island").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    cuts = islands.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    after = lambda cut, i: F.substring(F.col("text"), (cut["end"] + 1).cast("int"), (
        F.coalesce(F.get("_cuts", i + 1)["start"], F.length("text")) - cut["end"]).cast("int"))
    kept = F.concat(F.substring(F.col("text"), F.lit(1), F.get("_cuts", F.lit(0))["start"].cast("int")),
                    F.array_join(F.transform("_cuts", lambda cut, i: F.concat(F.lit("[PERSONAL DATA]"), after(cut, i))), ""))
    needed = "doc_id", "text"
    # Texts that can't hold any stay where they are.
    rows, marked = set_aside(docs, *needed), F.coalesce(F.rlike("text", F.lit(MARKS)), F.lit(False))
    out = rows.where(marked).withColumn("_key", text_key()).join(
        cuts.select(F.col("key").alias("_key"), F.col("cuts").alias("_cuts")), "_key", "left")
    text = F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(kept)
    return put_back(out.withColumn("text", text).select(rows.columns).unionByName(rows.where(~marked)), docs, *needed)


def span_digest(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, counts by kind, and all spans as text.

    n_email, n_ip, n_card and n_phone count spans of the known forms.
    base_sha256 is the SHA-256 of these, written kind:start:end and joined by
    commas in the order of kinds and places; spans lists all, with those of
    kind "id" last.
    """
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    listed = F.concat_ws(":", "kind", "start", "end")
    by_text = find_personal_data(docs).groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct(order.alias("order"), "start", "end", "kind", listed.alias("listed")))).alias("all"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: s["listed"]), ",")
    spans = F.coalesce(F.col("all"), F.expr("CAST(array() AS array<struct<order:bigint,start:bigint,end:bigint,kind:string,listed:string>>)"))
    count = lambda kind: F.size(F.filter("all", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    out = docs.select("doc_id", text_key().alias("key")).join(by_text, "key", "left").withColumn("all", spans)
    return out.select(
        "doc_id", *map(count, KINDS[:-1]),
        F.sha2(joined(F.filter("all", lambda s: s["kind"] != "id")), 256).alias("base_sha256"), joined(F.col("all")).alias("spans"))
