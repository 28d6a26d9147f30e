"""Column expressions: sentiment rules, rounding and time parsing."""

from reviewhouse.functions.numeric import majority_label, round2
from reviewhouse.functions.sentiment import (
    NEGATIVE_KEYWORDS,
    POSITIVE_KEYWORDS,
    first_keyword,
    keyword_label,
    rating_first_label,
    rating_label,
)
from reviewhouse.functions.times import parse_iso_timestamp, today_utc, utc_date

__all__ = [
    "NEGATIVE_KEYWORDS",
    "POSITIVE_KEYWORDS",
    "first_keyword",
    "keyword_label",
    "majority_label",
    "parse_iso_timestamp",
    "rating_first_label",
    "rating_label",
    "round2",
    "today_utc",
    "utc_date",
]
