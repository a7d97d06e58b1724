"""Text cleaning for personal names, as JVM-side column expressions.

The character tables below are the catalogue's cleaning rules; they are kept
as plain text in natural order so they can be checked against the rules.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Superscript and subscript digits, mapped to 0-9.
SUPERSCRIPT_DIGITS = "⁰¹²³⁴⁵⁶⁷⁸⁹"
SUBSCRIPT_DIGITS = "₀₁₂₃₄₅₆₇₈₉"

# Ligatures and letters that expand to two Latin letters.
EXPANSIONS = [("Æ", "AE"), ("æ", "ae"), ("Œ", "OE"), ("œ", "oe"), ("Þ", "TH"), ("þ", "th"), ("ß", "SS")]

# Letters that map to one Latin letter: Đ đ Ð ð ı Ơ ơ Ư ư Ø ø.
SINGLE_FROM = "ĐđÐðıƠơƯưØø"
SINGLE_TO = "DdDdiOoUuOo"

# Symbols removed outright.
REMOVED = "©℗®™°±‰ʾʿ·'[]"

# Punctuation that becomes a space.
TO_SPACE = "!\"(){}<>;:?¿¡,/\\*|%=ℤ‘’‛“”„‧"

# Mathematical signs mapped in the same pass: minus, times, divide.
MATH_FROM = "−×÷"
MATH_TO = "-x/"

# Cyrillic letters kept whole by the fold: base letter and the mark that makes
# Й/й (breve) and Ё/ё, Ї/ї (diaeresis).
FOLD_KEEP = {("И", "\u0306"), ("и", "\u0306"), ("Е", "\u0308"), ("е", "\u0308"), ("І", "\u0308"), ("і", "\u0308")}


def collapse_spaces(c: Column) -> Column:
    """Unicode white-space runs to one space, ends trimmed."""
    return F.regexp_replace(F.regexp_replace(c, r"(?U)\s+", " "), r"^ | $", "")


def clean_text(c: Column) -> Column:
    """Standardise a name subfield, keeping case; NULL or blank gives ''."""
    t = F.coalesce(c, F.lit(""))
    t = F.translate(t, SUPERSCRIPT_DIGITS + SUBSCRIPT_DIGITS, "0123456789" * 2)
    for src, dst in EXPANSIONS:
        t = F.replace(t, F.lit(src), F.lit(dst))
    t = F.translate(t, SINGLE_FROM, SINGLE_TO)
    # translate() deletes matched characters that have no counterpart, so the
    # removed symbols go last in the matching string.
    t = F.translate(t, TO_SPACE + MATH_FROM + REMOVED, " " * len(TO_SPACE) + MATH_TO)
    t = collapse_spaces(t)
    return F.regexp_replace(t, r"[\x00-\x1F\x7F]", "")


def _fold_one(text: str | None) -> str | None:
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    out = []
    for ch in decomposed:
        if unicodedata.category(ch) == "Mn" and not (out and (out[-1], ch) in FOLD_KEEP):
            continue
        out.append(ch)
    return unicodedata.normalize("NFC", "".join(out))


@F.pandas_udf(StringType())
def fold_diacritics(s: pd.Series) -> pd.Series:
    """Strip all combining marks, keeping Й, Ё and Ї (Arrow-batched)."""
    return s.map(_fold_one)


def _nfkc_one(text: str | None) -> str | None:
    return None if text is None else unicodedata.normalize("NFKC", text)


@F.pandas_udf(StringType())
def nfkc(s: pd.Series) -> pd.Series:
    """Unicode NFKC normalisation, which Spark SQL lacks (Arrow-batched)."""
    return s.map(_nfkc_one)


def clean_text_folded(c: Column) -> Column:
    """``clean_text`` followed by the diacritic fold."""
    return F.coalesce(fold_diacritics(clean_text(c)), F.lit(""))


# Look-alike letters, pair by pair: Cyrillic first, its Latin twin second.
CYRILLIC_LOOKALIKES = "ІіАаВЕеКМНОоРрСсТуХх"
LATIN_LOOKALIKES = "IiAaBEeKMHOoPpCcTyXx"

CYRILLIC_RANGE = "Ѐ-ӿ"


def has_ascii_letter(c: Column) -> Column:
    return c.rlike("[A-Za-z]")


def has_cyrillic(c: Column) -> Column:
    return c.rlike(f"[{CYRILLIC_RANGE}]")


def to_latin_lookalikes(c: Column) -> Column:
    return F.translate(c, CYRILLIC_LOOKALIKES, LATIN_LOOKALIKES)


def to_cyrillic_lookalikes(c: Column) -> Column:
    return F.translate(c, LATIN_LOOKALIKES, CYRILLIC_LOOKALIKES)
