"""Text column expressions: Unicode trimming, null words and label folding.

Everything here is a JVM-side Column expression, so it stays inside
whole-stage codegen and never leaves the executor for Python.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that mean "no value" in the landed feed, compared case as written.
NULL_WORDS = ["NA", "N/A", "null", "None", "NaN", "nan", "-"]

# The Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, Ogham space mark, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_space(col: Column) -> Column:
    """Strip leading and trailing Unicode white space (a character-set trim, no regex).

    Such a trim is slow, so values that begin and end with a visible ASCII character pass as they are.
    """
    visible = lambda c: c.between("!", "~")
    return F.when(visible(col) & visible(F.substring(col, -1, 1)), col).otherwise(F.trim(col, F.lit(WHITE_SPACE)))


def drop_null_words(col: Column) -> Column:
    """Blank values and null words become null."""
    return F.when(~col.isin([""] + NULL_WORDS), col)


def clean_text(col: Column) -> Column:
    """Trim Unicode white space; blank values and null words become null."""
    return drop_null_words(trim_space(col))


@functools.lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Map every precomposed BMP character to the base of its canonical decomposition.

    Built from the Unicode database by rule: a character whose NFD form is one
    non-mark base followed only by combining marks (or a single other character)
    maps to that base.  Hangul syllables decompose into several letters and are
    left alone.
    """
    src, dst = [], []
    for cp in range(0x80, 0x10000):
        if 0xAC00 <= cp <= 0xD7A3 or 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        if unicodedata.category(ch).startswith("M"):
            continue
        nfd = unicodedata.normalize("NFD", ch)
        if nfd == ch:
            continue
        base, rest = nfd[0], nfd[1:]
        if unicodedata.category(base).startswith("M"):
            continue
        if all(unicodedata.category(c).startswith("M") for c in rest):
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


@functools.lru_cache(maxsize=1)
def _case_tables() -> tuple[str, str, dict[str, str]]:
    """Characters that case folding changes although lower-casing keeps them.

    Built from the Unicode database by rule: first those with one letter in
    their place, such as a final sigma or a long s, and the letters, then those
    with several, such as a sharp s or a ligature.
    """
    one, several = {}, {}
    for cp in range(0x80, 0x10000):
        ch = chr(cp)
        if not 0xD800 <= cp <= 0xDFFF and ch.lower() == ch != ch.casefold() and unicodedata.normalize("NFD", ch) == ch:
            (one if len(ch.casefold()) == 1 else several)[ch] = ch.casefold()
    return "".join(one), "".join(one.values()), several


def _split_syllables(col: Column) -> Column:
    """Write every composed Hangul syllable as its letters, which follow from its number."""
    def letters(syllable: Column) -> Column:
        number = F.ascii(syllable) - 0xAC00
        letter = lambda first, place: F.decode(F.unhex(F.hex(first + F.floor(place))), "UTF-16BE")
        last = F.when(number % 28 > 0, letter(F.lit(0x11A7), number % 28)).otherwise("")
        return F.concat(letter(F.lit(0x1100), number / 588), letter(F.lit(0x1161), number % 588 / 28), last)

    parts = F.transform(F.split(col, ""), lambda c: F.when(c.between("\uac00", "\ud7a3"), letters(c)).otherwise(c))
    return F.array_join(parts, "")


def fold_label(col: Column) -> Column:
    """Fold key of a label: decompose, drop combining marks, fold case.

    Two spellings are the same label iff their fold keys are equal, e.g.
    'Ölmstad', 'O\u0308lmstad', 'olmstad' and 'OLMSTAD'.  Characters that turn
    into several letters are rare, so only labels that hold one pay for them.
    """
    src, dst = _accent_table()
    no_marks = F.regexp_replace(F.translate(col, src, dst), r"\p{M}+", "")
    one, letter, several = _case_tables()
    folded = F.translate(F.lower(no_marks), one, letter)
    expanded = _split_syllables(folded)
    for ch, letters in several.items():
        expanded = F.replace(expanded, F.lit(ch), F.lit(letters))
    # A capital sharp s is the only capital among them.
    return F.when(F.rlike(col, F.lit(f"[\uac00-\ud7a3\u1e9e{''.join(several)}]")), expanded).otherwise(folded)


def fold_python(text: str | None) -> str | None:
    """The same fold in plain Python, for small driver-side values such as parameters."""
    if text is None:
        return None
    nfd = unicodedata.normalize("NFD", text)
    return "".join(c for c in nfd if not unicodedata.category(c).startswith("M")).casefold()
