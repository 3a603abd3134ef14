"""Parsing rules against a plain-Python statement of them, over generated odd inputs."""

import decimal
import random
import re
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ordermill.functions.parse import bounded_number, fits_type, parse_flag, parse_number, parse_time
from ordermill.functions.text import NULL_WORDS, WHITE_SPACE, clean_text, fold_label, fold_python
from ordermill.schema import NUMBER_RULES

PLAIN = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def expected_number(text, rule):
    decimal.getcontext().prec = 120
    if text is None or not PLAIN.fullmatch(text):
        return None, False
    d = Decimal(text)
    if rule.low is not None and d < rule.low:
        d = Decimal(rule.low)
    if rule.high is not None and d > rule.high:
        d = Decimal(rule.high)
    if rule.is_integer:
        v = Decimal(int(d))
        fits = -(2**31) <= v <= 2**31 - 1
    else:
        v = d.quantize(Decimal(1).scaleb(-rule.scale), rounding=ROUND_HALF_UP)
        fits = abs(v) < Decimal(10) ** (rule.precision - rule.scale)
    return (v if fits else None), not fits


def number_strings(seed=7, n=400):
    rng = random.Random(seed)
    pieces = ["", "+", "-"]
    out = ["1e2", "12d", "inf", "$19.90", "1,250.00", "3 km", "five", ".5", "5.", "-0.005", "10.005", "14.995",
           "123456789.99", "99999999.995", "-0", "0000120.5", "2147483647", "2147483648", "-2147483649", "1.4",
           "150", "-3", "0.6", "9" * 45, "-" + "9" * 45, "0." + "0" * 30 + "1"]
    for _ in range(n):
        digits = "".join(rng.choice("0123456789") for _ in range(rng.randint(1, 12)))
        frac = "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 6)))
        out.append(rng.choice(pieces) + digits + ("." + frac if frac else ""))
    return out


def test_numbers_match_plain_rules(spark):
    values = number_strings()
    df = spark.createDataFrame([(v,) for v in values], "t string")
    for name, rule in NUMBER_RULES.items():
        p = parse_number(F.col("t"), rule)
        got = df.select("t", p.value.alias("v"), p.out_of_range.alias("oor")).collect()
        for r in got:
            value, oor = expected_number(r.t, rule)
            assert (r.v, r.oor) == (value, oor), (name, r.t)


def test_times_flags_and_text(spark):
    times = ["2025-03-14 14:19:44", "2025-03-14T14:19:44", "2025-03-14", "2025-03-14 14:19:44.250",
             "03/02/2024", "2025-02-30", "0000-00-00 00:00:00", "bad", "2024", "2025-03-14 24:00:00"]
    rows = spark.createDataFrame([(t,) for t in times], "t string").select(
        "t", parse_time(F.col("t")).cast("string").alias("v")).collect()
    parsed = {r.t: r.v for r in rows}
    assert parsed["2025-03-14T14:19:44"] == "2025-03-14 14:19:44"
    assert parsed["2025-03-14"] == "2025-03-14 00:00:00"
    assert parsed["2025-03-14 14:19:44.250"] == "2025-03-14 14:19:44.25"
    for bad in ("03/02/2024", "2025-02-30", "0000-00-00 00:00:00", "bad", "2024", "2025-03-14 24:00:00"):
        assert parsed[bad] is None
    flags = ["yes", " T ", "Y", "1", "true", "no", "maybe", None, "f", "TRUE"]
    got = spark.createDataFrame([(f,) for f in flags], "t string").select(
        parse_flag(clean_text(F.col("t"))).alias("v")).collect()
    assert [r.v for r in got] == [True, True, True, True, True, False, False, False, False, True]
    # made-up padded values: every white-space character at both ends, null words as written
    texts = [ws + "Bike" + ws for ws in WHITE_SPACE] + NULL_WORDS + ["na", "", "  \t"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(clean_text(F.col("t")).alias("v")).collect()
    assert [r.v for r in got] == ["Bike"] * len(WHITE_SPACE) + [None] * len(NULL_WORDS) + ["na", None, None]


def test_fold_matches_python(spark):
    names = ["Ölmstad", "Ölmstad", "OLMSTAD", "Saint-Édrain", "Saint-Edrain", "Crème Brûlée Tart",
             "Jalapeño Melt", "Nuevo Caldín", "Straße", "ÅNGSTRÖM", "Ǆemal"]
    got = spark.createDataFrame([(n,) for n in names], "t string").select(
        "t", fold_label(F.col("t")).alias("v")).collect()
    for r in got:
        assert r.v == fold_python(r.t), r.t


def test_numbers_in_64_bits_equal_those_with_38_digits(spark):
    # made-up numbers, many of them longer than any column holds
    texts = ["0", "-0.5", "+7", "12.345", "-12.345", "0.99995", "1.00004", "150", "2147483647", "2147483648", "-2147483649", "99999999.994",
             "99999999.995", "99999999.49", "999999.5", "999999.49", "0000000000000000012.50", "-0000000000000000012.505", "3.14159265358979323846", "0.1249999999999999999",
             "1234567890123", "-1234567890123.4", "9" * 45, "-" + "9" * 45, "1" * 20 + ".5", "0" * 50 + "3", "0." + "0" * 50 + "3", "1e2", "12d", ".5", "5.",
             "1234567890123x", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    for c, rule in NUMBER_RULES.items():
        whole, value = parse_number(F.col("t"), rule), bounded_number(F.col("t"), rule)
        fits = fits_type(value, rule)
        out = rows.select("t", whole.value.alias("expected"), whole.out_of_range.alias("expected_out"),
                          F.when(fits, value).cast("decimal(38,4)").alias("value"), F.coalesce(~fits, F.lit(False)).alias("out"))
        for r in out.collect():
            assert (r.value, r.out) == (r.expected, r.expected_out), (c, r)
