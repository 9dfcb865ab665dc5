"""Text expressions, all native Spark ``Column`` functions.

Spark's regular expressions are Java's, whose ``\\w`` and ``\\s`` are ASCII
only; the patterns in :mod:`newslens.config` spell out the Unicode classes so
that Korean text is tokenised like any other script.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newslens.config import CLEAN_PATTERN, SPACE_PATTERN, WORD_PATTERN


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_tokens(c) -> Column:
    """Headline words: runs of letters, decimal digits, '_' and apostrophes.

    Words are matched first and lower-cased afterwards, so lower-casing never
    changes where a word starts or ends.  Null text gives null (no words).
    """
    return F.transform(F.regexp_extract_all(_col(c), F.lit(WORD_PATTERN), 0), F.lower)


def clean_text(c, pattern: str = CLEAN_PATTERN) -> Column:
    """Lower-case, then replace each character outside ``pattern``'s set by a space."""
    return F.regexp_replace(F.lower(_col(c)), pattern, " ")


def split_tokens(c, min_len: int = 2) -> Column:
    """Split cleaned text on spaces, dropping empty and too-short tokens.

    Order and repeats are kept; null text gives an empty array.
    """
    parts = F.split(_col(c), " ")
    kept = F.filter(parts, lambda t: F.length(t) >= min_len)
    return F.coalesce(kept, F.array().cast("array<string>"))


def normalize_space(c) -> Column:
    """Collapse each run of Unicode whitespace to one space and strip the ends."""
    return F.trim(F.regexp_replace(_col(c), SPACE_PATTERN, " "))


def strip_space(c) -> Column:
    """Remove leading and trailing Unicode whitespace (Python's ``str.strip()``)."""
    return F.regexp_replace(_col(c), r"\A" + SPACE_PATTERN + r"|" + SPACE_PATTERN + r"\z", "")


def strip_quotes(c) -> Column:
    """Remove apostrophes at both ends."""
    return F.regexp_replace(_col(c), r"\A'+|'+\z", "")


def repair_mojibake(c) -> Column:
    """Undo UTF-8 text that was decoded as Latin-1.

    When every character is below U+0100 and those characters, taken as
    Latin-1 bytes, form valid UTF-8, return the decoded text; otherwise return
    the value unchanged.  ASCII text decodes to itself.
    """
    c = _col(c)
    decoded = F.try_validate_utf8(F.encode(c, "ISO-8859-1").cast("string"))
    return F.when(c.rlike(r"\A[\x00-\xFF]*\z"), F.coalesce(decoded, c)).otherwise(c)


def keyword_from_line(c) -> Column:
    """Keyword of a raw keyword-file line.

    Deletes every decimal digit (any script), strips whitespace, removes
    apostrophes at both ends and strips again; blank results become null.
    """
    no_digits = F.regexp_replace(_col(c), r"\p{Nd}", "")
    kw = strip_space(strip_quotes(strip_space(no_digits)))
    return F.when(kw != "", kw)
