"""Derived features as Column expressions.

Dates are compared with an ``as_of`` date instead of the clock, so a job run
twice on the same data gives the same features; ``as_of=None`` means today.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when deciding whether text is blank:
# every Unicode white-space character plus the four ASCII separators
# U+001C..U+001F, which Python's str.strip also removes.
NON_BLANK_PATTERN = r"(?U)[^\s\x{1c}-\x{1f}]"

# Months of each season; every other value is the fall-back season.
WINTER_MONTHS = (12, 1, 2)
SPRING_MONTHS = (3, 4, 5)
SUMMER_MONTHS = (6, 7, 8)


def as_of_year(as_of: dt.date | None) -> Column:
    """The calendar year of ``as_of`` (today when None) as a long."""
    if as_of is None:
        return F.year(F.current_date()).cast("long")
    return F.lit(as_of.year).cast("long")


def as_of_date(as_of: dt.date | None) -> Column:
    """``as_of`` (today when None) as a date literal."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of).cast("date")


def swear_ratio(swear_it: Column, swear_en: Column, n_tokens: Column) -> Column:
    """Swear words over tokens, Italian and English counts together.

    NULL when any input is NULL or there are no tokens.
    """
    return F.try_divide((swear_it + swear_en).cast("double"), n_tokens.cast("double")).alias("swear_ratio")


def starting_age(active_start: Column, birth_date: Column) -> Column:
    """Years from birth to the start of activity, half-even to one decimal."""
    return F.bround(F.datediff(active_start, birth_date).cast("double") / F.lit(365.25), 1)


def birth_year(birth_date: Column) -> Column:
    """Calendar year of a date, as a long."""
    return F.year(birth_date).cast("long")


def years_since(year: Column, as_of: dt.date | None = None) -> Column:
    """The ``as_of`` year minus ``year``; negative for years after it, no clamping."""
    return as_of_year(as_of) - year.cast("long")


def artist_age(birth_date: Column, as_of: dt.date | None = None) -> Column:
    """Age in whole years as of the ``as_of`` year, ignoring the birthday."""
    return years_since(birth_year(birth_date), as_of)


def song_age(year: Column, as_of: dt.date | None = None) -> Column:
    """Years since the release year as of the ``as_of`` year."""
    return years_since(year, as_of)


def release_season(month: Column, other: str = "Fall") -> Column:
    """Season of a month number; every value that is not a winter, spring or
    summer month, NULL and out-of-range numbers included, is ``other``."""
    return (
        F.when(month.isin(*WINTER_MONTHS), F.lit("Winter"))
        .when(month.isin(*SPRING_MONTHS), F.lit("Spring"))
        .when(month.isin(*SUMMER_MONTHS), F.lit("Summer"))
        .otherwise(F.lit(other))
    )


def is_not_blank(text: Column) -> Column:
    """True when the text holds a character that is not white space; NULL is blank."""
    return F.coalesce(text.rlike(NON_BLANK_PATTERN), F.lit(False))


def has_collaboration(featured_artists: Column) -> Column:
    """1 when the guest list names anyone, else 0; never NULL."""
    return is_not_blank(featured_artists).cast("int")


def fill_missing(column: Column, value) -> Column:
    """``column`` with NULL replaced by ``value``."""
    return F.coalesce(column, F.lit(value))


def category_label(column: Column, is_boolean: bool = False) -> Column:
    """A display label: the value as text, ``True``/``False`` for flags, ``nan`` for missing."""
    if is_boolean:
        text = F.when(column, F.lit("True")).when(~column, F.lit("False"))
    else:
        text = column.cast("string")
    return F.coalesce(text, F.lit("nan"))


def map_with_fallback(column: Column, mapping: Mapping[str, str]) -> Column:
    """Recode through a small literal dictionary; unmapped values stay as they are.

    For dictionaries held in a table use :func:`vaglio.operators.joins.recode`,
    which joins instead of building a literal.
    """
    if not mapping:
        return column
    literal = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(literal, column), column)
