"""Word tokens of post text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokenize(text: Column | str = "text") -> Column:
    """Split on the space U+0020 only, delete non-ASCII-letters, lowercase, drop empties.

    Deleting every character but ASCII letters and spaces from the whole text
    and then splitting is the same as splitting first and cleaning each piece,
    and costs one regex per text instead of one per token. 'good,bad' becomes
    the single token 'goodbad'; null text gives an empty list.
    """
    col = F.col(text) if isinstance(text, str) else text
    cleaned = F.lower(F.regexp_replace(F.coalesce(col, F.lit("")), "[^A-Za-z ]", ""))
    return F.filter(F.split(cleaned, " "), lambda t: t != "")


def hashtags(text: Column | str) -> Column:
    """The hashtags of a text in lower case, without the mark.

    A hashtag is a run of letters, combining marks, digits and underscores with
    at least one letter, after a '#' that does not itself follow a word.
    """
    found = F.regexp_extract_all(F.col(text) if isinstance(text, str) else text, F.lit(r"(?<![\p{L}\p{Nd}_])#([\p{L}\p{M}\p{Nd}_]+)"), 1)
    return F.transform(F.filter(found, lambda tag: tag.rlike(r"\p{L}")), F.lower)
