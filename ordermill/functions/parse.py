"""Lenient parsing of feed text into typed values, as Column expressions.

Numbers must be plain decimals (optional sign, digits, optional fraction);
anything else, such as '1e2', '12d', 'inf' or '$19.90', is unparseable.
Decimal columns are clamped, then rounded half away from zero to their scale;
integer columns truncate toward zero.  A parseable number that does not fit
the column's type is reported as out of range rather than silently changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.schema import NumberRule

PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$"

# Lower-cased flag spellings that mean true; everything else, null included, is false.
TRUE_WORDS = ["yes", "true", "1", "y", "t"]

SHORT_NUMBER = 12
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


@dataclass(frozen=True)
class ParsedNumber:
    """A parsed numeric column.

    value: clamped and rounded (or truncated) number as decimal(38, scale),
        null when unparseable or out of range.
    invalid: the text is present but not a plain decimal.
    clamped: the parsed number lay outside the column's bounds.
    out_of_range: the clamped number does not fit the column's type.
    """

    value: Column
    invalid: Column
    clamped: Column
    out_of_range: Column


def _bounded(v: Column, rule: NumberRule) -> Column:
    if rule.low is not None:
        v = F.when(v < F.lit(rule.low), F.lit(rule.low)).otherwise(v)
    if rule.high is not None:
        v = F.when(v > F.lit(rule.high), F.lit(rule.high)).otherwise(v)
    return v


def number_base(text: Column, rule: NumberRule) -> dict[str, Column]:
    """First stage of parsing a number: syntax check, rounded (or truncated) value, precise value.

    Kept as separate columns so the second stage refers to them instead of
    repeating the parse, which keeps generated code small.
    """
    syntax_ok = F.coalesce(text.rlike(PLAIN_NUMBER), F.lit(False))
    if rule.is_integer:
        rounded = F.when(syntax_ok, F.regexp_extract(text, r"^[+-]?[0-9]+", 0).try_cast("decimal(38,0)"))
    else:
        rounded = F.when(syntax_ok, text.try_cast(f"decimal(38,{rule.scale})"))
    base = {"ok": syntax_ok, "rounded": rounded, "negative": F.coalesce(text.startswith("-"), F.lit(False))}
    if rule.low is not None or rule.high is not None:
        base["precise"] = F.when(syntax_ok, text.try_cast("decimal(38,18)"))
    return base


def number_final(base: dict[str, Column], present: Column, rule: NumberRule) -> ParsedNumber:
    """Second stage: clamp, type-fit check and the audit flags, from `number_base` columns."""
    syntax_ok, rounded, negative = base["ok"], base["rounded"], base["negative"]
    dec = f"decimal(38,{rule.scale})"
    # With many digits only the rounded number fits its type; it lies as far out of bounds.
    precise = F.coalesce(base["precise"], rounded) if "precise" in base else rounded
    # More digits than decimal(38, s) holds: the sign decides which bound applies.
    huge = syntax_ok & rounded.isNull()
    value = _bounded(rounded, rule).cast(dec)
    clamped = F.lit(False)
    if rule.low is not None:
        clamped = clamped | (precise < F.lit(rule.low)) | (huge & negative)
        value = F.when(huge & negative, F.lit(rule.low).cast(dec)).otherwise(value)
    if rule.high is not None:
        clamped = clamped | (precise > F.lit(rule.high)) | (huge & ~negative)
        value = F.when(huge & ~negative, F.lit(rule.high).cast(dec)).otherwise(value)
    if rule.is_integer:
        fits = (value >= F.lit(_INT_MIN)) & (value <= F.lit(_INT_MAX))
    else:
        fits = F.abs(value) < F.lit(10 ** (rule.precision - rule.scale)).cast("decimal(38,0)")
    out_of_range = syntax_ok & (value.isNull() | ~fits)
    return ParsedNumber(
        value=F.when(~out_of_range, value),
        invalid=present & ~syntax_ok,
        clamped=F.coalesce(syntax_ok & clamped, F.lit(False)),
        out_of_range=F.coalesce(out_of_range, F.lit(False)),
    )


def parse_number(text: Column, rule: NumberRule) -> ParsedNumber:
    """Both stages in one expression, for small inputs such as parameters and tests."""
    return number_final(number_base(text, rule), text.isNotNull(), rule)


def bounded_number(text: Column, rule: NumberRule) -> Column:
    """The value that `parse_number` gives for a plain decimal, still unchecked for its type, in 64 bits; else null.

    Longer numbers lose leading zeros and digits too small to round by, and
    count as a number of 12 nines where they have more digits before the point,
    as that fits no column either.
    """
    trimmed = F.regexp_replace(text, rf"^([+-]?)0+(?=[0-9])|(?<=\.[0-9]{{{rule.scale + 1}}})[0-9]+$", "$1")
    shorter = F.regexp_replace(trimmed, r"^([+-]?)[0-9]{13,}(\.[0-9]+)?$", f"$1{'9' * SHORT_NUMBER}")
    text = F.when(F.octet_length(text) > SHORT_NUMBER, shorter).otherwise(text)
    dtype = "bigint" if rule.is_integer else f"decimal(18,{rule.scale})"
    value = (F.substring_index(text, ".", 1) if rule.is_integer else text).try_cast(dtype)
    if rule.low is not None:
        value = F.greatest(value, F.lit(rule.low).cast(dtype))
    if rule.high is not None:
        value = F.least(value, F.lit(rule.high).cast(dtype))
    return F.when(text.rlike(PLAIN_NUMBER), value)


def fits_type(value: Column, rule: NumberRule) -> Column:
    """Whether a `bounded_number` fits its column's type; null for null.

    As in `parse_number`, a decimal must fit when rounded to a whole number too.
    """
    if rule.is_integer:
        return value.between(_INT_MIN, _INT_MAX)
    return F.round(F.abs(value)) < F.lit(10 ** (rule.precision - rule.scale))


def parse_time(text: Column) -> Column:
    """ISO date or date-time (space or T, optional fraction); anything else, impossible dates included, is null."""
    return F.when(text.rlike(ISO_TIME), text.try_cast("timestamp_ntz"))


def parse_flag(text: Column) -> Column:
    return F.coalesce(F.lower(text).isin(TRUE_WORDS), F.lit(False))
