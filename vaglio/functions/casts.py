"""Tolerant casts from delivered text to typed columns.

Each cast is one Spark SQL expression over a named text column, available as
SQL text (``*_sql``, for building a whole cast plan in one projection) and as
a :class:`~pyspark.sql.Column`. Missing-value tokens are expected to be NULL
already (see :func:`vaglio.sources.tables.null_na_tokens`); the casts keep
NULL as missing.

Two casts reject bad input instead of hiding it: an integer column holding a
real fraction, and a flag column holding anything but a flag, stop the job
with an error, because such values mean the column was mapped wrongly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vaglio.functions.sql import ident, in_list, string

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Number text without an exponent whose fraction has a digit other than 0, and
# number text with an exponent and any digit other than 0 before it.
FRACTION_PATTERN = r"^[^eE]*\.[0-9]*[1-9][0-9]*$"
SCALED_PATTERN = r"^[^eE]*[1-9][^eE]*[eE]"

# An ISO calendar date, four digits, two digits and two digits.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# One quoted string of a list literal, in single or double quotes, with
# backslash escapes. Possessive quantifiers keep the matcher from nesting once
# per character or item, so lists of any length fit its stack.
_QUOTED = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""

# A flat list literal of quoted strings: brackets, items separated by commas
# with any spacing, an optional trailing comma.
LIST_PATTERN = rf"^[ \t]*\[\s*(?:{_QUOTED}(?:\s*,\s*{_QUOTED})*+\s*,?)?\s*\]\s*$"

# Flag text accepted as true and as false.
TRUE_TOKENS = ("True", "true", "1")
FALSE_TOKENS = ("False", "false", "0")

CATEGORICAL_KEY = "vaglio.categorical"

EMPTY_LIST_SQL = "CAST(array() AS ARRAY<STRING>)"

# The largest finite double; anything of larger magnitude is infinite or NaN.
LARGEST_DOUBLE = "1.7976931348623157E308D"


def text_sql(name: str) -> str:
    """Text; NULL stays NULL."""
    return f"CAST({ident(name)} AS STRING)"


def date_sql(name: str, formats: tuple[str, ...] = ("yyyy-MM-dd",)) -> str:
    """A date from text that matches one of ``formats`` and names a real day; otherwise NULL.

    With the default format the text must be exactly ``yyyy-MM-dd``: a bare
    year, a short month, padding or an impossible day such as 2019-02-30 give
    NULL. Further formats are tried in order.
    """
    c = ident(name)
    parsed = [f"try_to_date({c}, {string(f)})" for f in formats]
    value = parsed[0] if len(parsed) == 1 else f"coalesce({', '.join(parsed)})"
    if formats == ("yyyy-MM-dd",):
        return f"CASE WHEN {c} RLIKE {string(ISO_DATE_PATTERN)} THEN {value} END"
    return value


def number_text_sql(name: str) -> str:
    """Number text as a 38-digit decimal (18 after the point); junk gives NULL.

    Going through a decimal keeps integers beyond 2^53 exact and lets
    ``2019.0`` and ``1e3`` count as whole numbers.
    """
    c = ident(name)
    return f"try_cast(CASE WHEN {c} RLIKE {string(NUMBER_PATTERN)} THEN {c} END AS DECIMAL(38,18))"


def _scaled_fraction_sql(name: str) -> str:
    """Whether number text with an exponent has more digits after the point than the exponent moves before it."""
    part = lambda pattern: f"regexp_extract({ident(name)}, {string(pattern)}, 1)"
    digits, zeros, exponent = part(r"\.([0-9]*)"), part(r"([0.]*)[eE]"), part(r"[eE](.*)$")
    longer = f"length({digits}) - length(replace({zeros}, '.', '')) > try_cast({exponent} AS BIGINT)"
    return f"({ident(name)} RLIKE {string(SCALED_PATTERN)} AND {longer})"


def whole_to_long_sql(number: str, text_name: str, fail_on_fraction: bool = True) -> str:
    """The integer value of the decimal expression ``number`` (see :func:`number_text_sql`).

    A non-zero fraction stops the job with an error naming the text, or gives
    NULL when ``fail_on_fraction`` is false; a value beyond 64 bits gives NULL.
    """
    c = ident(text_name)
    # digits beyond the decimal's scale are rounded off, so the text itself decides
    fraction = f"({c} RLIKE {string(FRACTION_PATTERN)} OR {_scaled_fraction_sql(text_name)})"
    whole = f"WHEN {number} = floor({number}) AND NOT {fraction} THEN try_cast({number} AS BIGINT)"
    if not fail_on_fraction:
        return f"CASE {whole} END"
    error = f"CAST(raise_error(concat('not a whole number: ', {ident(text_name)})) AS BIGINT)"
    return f"CASE WHEN {number} IS NULL THEN NULL {whole} ELSE {error} END"


def long_sql(name: str, fail_on_fraction: bool = True) -> str:
    """A 64-bit integer from number text with a whole value.

    ``7``, ``2019.0``, ``1e3`` and ``-1`` are accepted; junk gives NULL; a
    number with a non-zero fraction stops the job (or gives NULL). When
    casting many columns, compute :func:`number_text_sql` in one projection
    and :func:`whole_to_long_sql` in the next, so each text is parsed once.
    """
    return whole_to_long_sql(f"({number_text_sql(name)})", name, fail_on_fraction)


def double_text_sql(name: str) -> str:
    """Decimal number text as a double, possibly infinite when it overflows; junk gives NULL."""
    c = ident(name)
    return f"CASE WHEN {c} RLIKE {string(NUMBER_PATTERN)} THEN try_cast({c} AS DOUBLE) END"


def finite_sql(number: str) -> str:
    """The double expression ``number`` where it is finite; NaN and infinities give NULL."""
    return f"CASE WHEN abs({number}) <= {LARGEST_DOUBLE} THEN {number} END"


def double_sql(name: str, parsed: str | None = None) -> str:
    """A double from decimal number text; junk, NaN, infinity text and overflow give NULL.

    A number too large for a double (such as ``1e400``) is no usable value,
    like NaN, so it is missing rather than infinite. When casting many
    columns, compute :func:`double_text_sql` in one projection and pass that
    column as ``parsed``, so each text is parsed once.
    """
    return finite_sql(parsed if parsed is not None else f"({double_text_sql(name)})")


def boolean_sql(name: str, fail_on_other: bool = True) -> str:
    """A boolean from flag text: True/true/1 and False/false/0; NULL stays NULL.

    Any other text stops the job with an error, or gives NULL when
    ``fail_on_other`` is false.
    """
    c = ident(name)
    known = f"WHEN {c} IN {in_list(TRUE_TOKENS)} THEN true WHEN {c} IN {in_list(FALSE_TOKENS)} THEN false"
    if not fail_on_other:
        return f"CASE {known} END"
    error = f"CAST(raise_error(concat('not a flag: ', {c})) AS BOOLEAN)"
    return f"CASE WHEN {c} IS NULL THEN NULL {known} ELSE {error} END"


def list_sql(name: str) -> str:
    """A string array from a flat list literal of quoted strings; never NULL.

    Single or double quotes, backslash-escaped quotes and any spacing after
    the commas are accepted; items keep their order and duplicates. NULL and
    anything that is not such a literal (unclosed, not a list, nested, bare
    numbers) give an empty array.
    """
    c = ident(name)
    trimmed = f"regexp_replace({c}, {string(r',\s*\]\s*$')}, ']')"
    parsed = f"coalesce(from_json({trimmed}, 'array<string>', map('allowUnquotedControlChars', 'true')), {EMPTY_LIST_SQL})"
    return f"CASE WHEN {c} RLIKE {string(LIST_PATTERN)} THEN {parsed} ELSE {EMPTY_LIST_SQL} END"


def to_text(name: str) -> Column:
    return F.expr(text_sql(name))


def to_date(name: str, formats: tuple[str, ...] = ("yyyy-MM-dd",)) -> Column:
    return F.expr(date_sql(name, formats))


def to_long(name: str, *, fail_on_fraction: bool = True) -> Column:
    return F.expr(long_sql(name, fail_on_fraction))


def to_double(name: str) -> Column:
    return F.expr(double_sql(name))


def to_boolean(name: str, *, fail_on_other: bool = True) -> Column:
    return F.expr(boolean_sql(name, fail_on_other))


def parse_list(name: str) -> Column:
    return F.expr(list_sql(name))


def to_category(name: str) -> Column:
    """Text kept unchanged and tagged categorical in the column metadata."""
    return F.col(ident(name)).cast("string").alias(name, metadata={CATEGORICAL_KEY: True})
