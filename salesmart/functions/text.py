"""Text rules.

Mart text compares ignoring case and trailing blanks, lengths ignore trailing
blanks (leading and doubled blanks still count), and a full name is the first
name, one blank and the last name with a missing part taken as empty text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_key(c) -> Column:
    """Comparison form of a text: lower case, trailing blanks removed."""
    return F.lower(F.rtrim(_col(c)))


def trimmed_length(c) -> Column:
    """Number of characters once trailing blanks are removed."""
    return F.char_length(F.rtrim(_col(c)))


def blank_count(c) -> Column:
    """Blanks in a text after trailing blanks are removed."""
    trimmed = F.rtrim(_col(c))
    return F.char_length(trimmed) - F.char_length(F.replace(trimmed, F.lit(" "), F.lit("")))


def full_name(first, last) -> Column:
    """First name, one blank, last name; a missing part counts as empty text."""
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "),
                    F.coalesce(_col(last), F.lit("")))


def matches_any(c, values: Iterable[str]) -> Column:
    """True when the text equals one of the values, ignoring case and trailing blanks."""
    keys = [v.rstrip(" ").lower() for v in values]
    return text_key(c).isin(keys)


def starts_with_text(c, prefix: str) -> Column:
    """Case-insensitive literal prefix test."""
    return F.startswith(F.lower(_col(c)), F.lower(F.lit(prefix)))


def starts_with_pattern(c, prefix: str | None) -> Column:
    """Case-insensitive prefix test whose ``%`` and ``_`` act as wildcards.

    Every other character, a backslash too, stands for itself. A missing prefix matches nothing.
    """
    if prefix is None:
        return F.lit(False)
    return _col(c).ilike(prefix.replace("\\", "\\\\") + "%")


def contains_text(c, text: str) -> Column:
    """Case-insensitive literal substring test."""
    return F.contains(F.lower(_col(c)), F.lower(F.lit(text)))
