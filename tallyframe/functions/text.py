"""String helpers built from Spark's JVM-side functions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def sentence_case(col: str | Column) -> Column:
    """First character upper case, the rest lower case; null and '' unchanged.

    Unlike ``initcap`` this does not capitalise every word, and it does not
    trim: a leading space stays the first character.
    """
    c = _c(col)
    return F.concat(F.upper(F.substr(c, F.lit(1), F.lit(1))), F.lower(F.substr(c, F.lit(2))))


def email_pattern(domain: str) -> str:
    """Anchored Java regex for one ASCII letter, then letters, digits or ``_.-``,
    then ``@`` and exactly ``domain``."""
    return "^[A-Za-z][A-Za-z0-9_.\\-]*@\\Q" + domain + "\\E\\z"


def is_valid_email(col: str | Column, domain: str) -> Column:
    """Whether ``col`` is a well-formed address at ``domain`` (case-sensitive)."""
    return F.coalesce(_c(col).rlike(email_pattern(domain)), F.lit(False))


def leading_street_token(address: str | Column) -> Column:
    """First space-separated token of an address, or the second when the first
    is all digits (a house number); lower-cased; null when absent."""
    parts = F.split(_c(address), " ")
    first = F.get(parts, 0)
    second = F.get(parts, 1)
    token = F.when(first.rlike("^[0-9]+$"), second).otherwise(first)
    return F.lower(token)


# A word character for whole-word matching: any Unicode letter, digit or
# underscore. Spelled out so that accented letters count as word characters.
WORD_CHAR = "[\\p{L}\\p{N}_]"


def whole_word_count(text: str | Column, term: str) -> Column:
    """Case-insensitive occurrences of ``term`` not touching another word character."""
    pattern = "(?iu)(?<!" + WORD_CHAR + ")\\Q" + term + "\\E(?!" + WORD_CHAR + ")"
    return F.coalesce(F.regexp_count(_c(text), F.lit(pattern)), F.lit(0))
