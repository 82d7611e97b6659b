"""Cleaning of hand-typed text fields."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Spellings of "no value" found in hand-typed fields, compared trimmed and lower-cased.
NONE_SPELLINGS = ("", "null", "nan")

_INT_TOKEN = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_none_text(c) -> Column:
    """True when the text is NULL or, trimmed and in any case, '', 'null' or 'NaN'."""
    c = _col(c)
    return c.isNull() | F.lower(F.trim(c)).isin(*NONE_SPELLINGS)


def none_to_null(c) -> Column:
    """Trimmed text, or NULL for any spelling of "no value"."""
    c = _col(c)
    return F.when(~is_none_text(c), F.trim(c))


def leading_decimal(c, precision: int = 9, scale: int = 2) -> Column:
    """Leading decimal number of a text such as '8.7 km' as a decimal; NULL if there is none."""
    c = _col(c)
    num = F.regexp_substr(F.trim(c), F.lit(r"^[0-9]+([.][0-9]+)?"))
    return F.when(~is_none_text(c), num.try_cast(f"decimal({precision},{scale})"))


def leading_int(c) -> Column:
    """Leading integer of a text such as '25 mins'; NULL if there is none."""
    c = _col(c)
    num = F.regexp_substr(F.trim(c), F.lit(r"^[0-9]+"))
    return F.when(~is_none_text(c), num.try_cast("int"))


def id_list(c) -> Column:
    """Comma-separated ids as ``array<int>``.

    Tokens are trimmed; empty and non-integer tokens are dropped; order and repeats
    follow the text. Any spelling of "no value" gives an empty array.
    """
    c = _col(c)
    tokens = F.transform(F.split(F.coalesce(c, F.lit("")), ","), lambda t: F.trim(t))
    ints = F.transform(F.filter(tokens, lambda t: t.rlike(_INT_TOKEN)), lambda t: t.try_cast("int"))
    parsed = F.filter(ints, lambda t: t.isNotNull())
    return F.when(is_none_text(c), F.array().cast("array<int>")).otherwise(parsed)


def title_words(c) -> Column:
    """Upper-cases the first letter of each space-separated word and lower-cases the rest."""
    c = _col(c)
    words = F.split(c, " ")
    return F.array_join(
        F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30)))),
        " ",
    )
