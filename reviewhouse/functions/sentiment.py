"""Sentiment labels as JVM-side column expressions.

Two rules, both usable on any rating and text columns:

* :func:`keyword_label` looks only at text.  The text is lower-cased and split
  on runs of Unicode ``White_Space`` characters or U+001C..U+001F (the
  separators Python's ``str.split()`` uses).  The first token that equals a
  keyword decides; punctuation stays part of a token and negation is ignored.
* :func:`rating_first_label` trusts a non-NULL rating (``>= 4`` positive,
  ``= 3`` neutral, anything else negative, NaN included) and falls back to
  :func:`keyword_label` when the rating is NULL.

The keyword search is one regular-expression scan per text, so no token array
is materialised even for very long reviews.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentiment keywords: the first token equal to one of these decides a text's label.
POSITIVE_KEYWORDS = ("excellent", "amazing", "love", "perfect", "beautiful", "great", "fantastic")
NEGATIVE_KEYWORDS = ("disappointed", "poor", "terrible", "awful", "broken", "bad", "worst")

POSITIVE = "positive"
NEUTRAL = "neutral"
NEGATIVE = "negative"

# Character class of token separators: Unicode White_Space plus U+001C..U+001F.
SEPARATOR_CLASS = r"\p{IsWhite_Space}\x{1C}-\x{1F}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _keyword_pattern(keywords: Sequence[str]) -> str:
    # A keyword token starts at the text start or after a separator and ends
    # at the text end or before one; the leftmost such match is the first
    # keyword token of the split text.
    alternatives = "|".join(sorted({_escape(k.lower()) for k in keywords}, key=len, reverse=True))
    return f"(?<![^{SEPARATOR_CLASS}])({alternatives})(?![^{SEPARATOR_CLASS}])"


def _escape(word: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in word)


def first_keyword(
    text: Column | str,
    keywords: Sequence[str] = POSITIVE_KEYWORDS + NEGATIVE_KEYWORDS,
) -> Column:
    """The first whitespace-separated token of ``lower(text)`` equal to a keyword, else NULL."""
    hit = F.regexp_extract(F.lower(_col(text)), _keyword_pattern(keywords), 1)
    return F.when(hit != "", hit)


def label_of_keyword(keyword: Column, negative: Sequence[str] = NEGATIVE_KEYWORDS) -> Column:
    """positive / negative for a found keyword, neutral when there is none."""
    neg = [k.lower() for k in negative]
    return (
        F.when(keyword.isNull(), F.lit(NEUTRAL))
        .when(keyword.isin(neg), F.lit(NEGATIVE))
        .otherwise(F.lit(POSITIVE))
    )


def keyword_label(
    text: Column | str,
    positive: Sequence[str] = POSITIVE_KEYWORDS,
    negative: Sequence[str] = NEGATIVE_KEYWORDS,
) -> Column:
    """positive / negative by the first keyword token of the text, else neutral (also for NULL)."""
    return label_of_keyword(first_keyword(text, tuple(positive) + tuple(negative)), negative)


def rating_label(rating: Column | str) -> Column:
    """Label of a non-NULL rating: >= 4 positive, exactly 3 neutral, anything else negative."""
    r = _col(rating).cast("double")
    return (
        F.when(F.isnan(r), F.lit(NEGATIVE))
        .when(r >= 4, F.lit(POSITIVE))
        .when(r == 3, F.lit(NEUTRAL))
        .otherwise(F.lit(NEGATIVE))
    )


def rating_first_label(
    rating: Column | str,
    text: Column | str,
    positive: Sequence[str] = POSITIVE_KEYWORDS,
    negative: Sequence[str] = NEGATIVE_KEYWORDS,
) -> Column:
    """Rating decides when present, otherwise the text's first keyword."""
    r = _col(rating)
    return F.when(r.isNotNull(), rating_label(r)).otherwise(keyword_label(text, positive, negative))
