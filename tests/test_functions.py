"""Column functions: sentiment rules, rounding, time parsing."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewhouse.functions import (
    NEGATIVE_KEYWORDS,
    POSITIVE_KEYWORDS,
    keyword_label,
    parse_iso_timestamp,
    rating_first_label,
    round2,
)


def python_label(rating, text):
    """Brute-force statement of the rating-first rule with Python's own split()."""
    if rating is not None:
        if isinstance(rating, float) and math.isnan(rating):
            return "negative"
        if rating >= 4:
            return "positive"
        if rating == 3:
            return "neutral"
        return "negative"
    for token in (text or "").lower().split():
        if token in POSITIVE_KEYWORDS:
            return "positive"
        if token in NEGATIVE_KEYWORDS:
            return "negative"
    return "neutral"


CASES = [
    (4.0, "terrible", "positive"),
    (3.0, "great", "neutral"),
    (3.5, "great", "negative"),
    (2.0, "great", "negative"),
    (0.0, "great", "negative"),
    (float("nan"), "great", "negative"),
    (None, "Great gift", "positive"),
    (None, "great!", "neutral"),
    (None, "poor box excellent mug", "negative"),
    (None, "not bad", "negative"),
    (None, "lovely", "neutral"),
    (None, "", "neutral"),
    (None, None, "neutral"),
    (None, "so great", "positive"),
    (None, "x bad", "negative"),
    (None, "x\u001cgreat", "positive"),
    (None, "badly​great", "neutral"),
]


def test_rating_first_cases(spark):
    df = spark.createDataFrame([(r, t) for r, t, _ in CASES], "r double, t string")
    got = [row["label"] for row in df.select(rating_first_label("r", "t").alias("label")).collect()]
    assert got == [label for _, _, label in CASES]


WORDS = list(POSITIVE_KEYWORDS + NEGATIVE_KEYWORDS) + ["Great", "BAD!", "lovely", "not", "x", "é", "ǅ"]
SEPARATORS = [" ", "\t", "\n", " ", " ", " ", "　", " ", "\u001d", "\u0085", "  "]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(WORDS), st.sampled_from(SEPARATORS)), max_size=8),
       st.sampled_from(["", " ", "　"]))
def test_keyword_rule_matches_python_split(spark, parts, lead):
    text = lead + "".join(w + s for w, s in parts)
    got = spark.createDataFrame([(text,)], "t string").select(keyword_label("t").alias("l")).first()["l"]
    assert got == python_label(None, text)


def test_round2_half_away_from_zero(spark):
    values = [41 / 40, -41 / 40, 2.675, 1.005, -0.004, 3.0, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r["y"] for r in df.select(round2(F.col("x")).alias("y")).collect()]
    expected = []
    for v in values:
        if v is None:
            expected.append(None)
            continue
        scaled = v * 100
        r = math.floor(abs(scaled) + 0.5) * (1 if scaled >= 0 else -1)
        expected.append(r / 100 + 0.0)
    assert got == expected
    assert math.copysign(1.0, got[4]) == 1.0


def test_parse_iso_timestamp(spark):
    texts = ["2026-10-06T09:08:07Z", "2026-10-06T09:08:07+00:00", "2026-10-06 09:08:07.5Z",
             "2026-10-06T11:08:07+02:00", "2026-10-06T09:08:07", "2026-10-06", "yesterday", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["ts"] for r in df.select(parse_iso_timestamp(F.col("t")).alias("ts")).collect()]
    base = dt.datetime(2026, 10, 6, 9, 8, 7)
    assert got == [base, base, base.replace(microsecond=500000), base, base, None, None, None]
