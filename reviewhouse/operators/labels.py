"""Sentiment labelling jobs over stored lines and catalog records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.functions.sentiment import first_keyword, label_of_keyword, rating_first_label


def rating_sentiment(lines: DataFrame) -> DataFrame:
    """_row_id, label: the rating decides when present, else the first keyword of the text.

    Rows sharing a ``_row_id`` are copies, so the label is computed per row and
    the (id, label) pairs are de-duplicated with a map-side combined aggregate.
    """
    label = rating_first_label(F.col("rating__rating"), F.col("review"))
    return lines.select("_row_id", label.alias("label")).distinct()


def keyword_sentiment(lines: DataFrame) -> DataFrame:
    """_row_id, label, keyword from the line's text alone (one regex scan per text)."""
    found = lines.select("_row_id", first_keyword(F.col("review")).alias("keyword"))
    return found.select("_row_id", label_of_keyword(F.col("keyword")).alias("label"), "keyword").distinct()


def catalog_categories(ratings: DataFrame) -> DataFrame:
    """_row_id, sku, category from each catalog record's average rating and review text."""
    return ratings.select(
        "_row_id", "sku",
        rating_first_label(F.col("average_rating"), F.col("review_text")).alias("category"),
    )


def sentiment_mix_by_product(lines: DataFrame) -> DataFrame:
    """Per SKU (NULL its own group): lines labelled positive, neutral, negative, and their sum.

    Each distinct line (by ``_row_id``) counts once.
    """
    label = rating_first_label(F.col("rating__rating"), F.col("review"))
    distinct_lines = lines.select("_row_id", "product__sku", label.alias("label")).distinct()
    lab = F.col("label")
    return distinct_lines.groupBy(F.col("product__sku").alias("product_sku")).agg(
        F.count_if(lab == "positive").alias("positive"),
        F.count_if(lab == "neutral").alias("neutral"),
        F.count_if(lab == "negative").alias("negative"),
        F.count(F.lit(1)).alias("lines"),
    )


# Reference SQL (DuckDB).  Tokens come from splitting the lower-cased text on
# runs of the Unicode White_Space characters and U+001C..U+001F, listed out
# because DuckDB's regular expressions treat \s as ASCII only.
WHITESPACE_RUN_RE = (
    r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
)

_KEYWORD_CASE = """
CASE
    WHEN kw IS NULL THEN 'neutral'
    WHEN kw IN ('disappointed', 'poor', 'terrible', 'awful', 'broken', 'bad', 'worst') THEN 'negative'
    ELSE 'positive'
END"""


def _first_keyword_sql(text: str) -> str:
    return (
        f"list_filter(string_split_regex(lower({text}), '{WHITESPACE_RUN_RE}'), "
        "lambda t: t IN ('excellent', 'amazing', 'love', 'perfect', 'beautiful', 'great', 'fantastic', "
        "'disappointed', 'poor', 'terrible', 'awful', 'broken', 'bad', 'worst'))[1]"
    )


def _rating_first_sql(rating: str) -> str:
    return f"""
CASE
    WHEN {rating} IS NOT NULL THEN
        CASE WHEN isnan({rating}::DOUBLE) THEN 'negative'
             WHEN {rating} >= 4 THEN 'positive'
             WHEN {rating} = 3 THEN 'neutral'
             ELSE 'negative' END
    ELSE {_KEYWORD_CASE}
END"""


RATING_SENTIMENT_SQL = f"""
SELECT DISTINCT _row_id, {_rating_first_sql('rating__rating')} AS label
FROM (SELECT *, {_first_keyword_sql('review')} AS kw FROM bronze_review_lines)
"""

KEYWORD_SENTIMENT_SQL = f"""
SELECT DISTINCT _row_id, {_KEYWORD_CASE} AS label, kw AS keyword
FROM (SELECT *, {_first_keyword_sql('review')} AS kw FROM bronze_review_lines)
"""

CATALOG_CATEGORIES_SQL = f"""
SELECT _row_id, sku, {_rating_first_sql('average_rating')} AS category
FROM (SELECT *, {_first_keyword_sql('review_text')} AS kw FROM bronze_product_ratings)
"""

SENTIMENT_MIX_BY_PRODUCT_SQL = f"""
WITH labelled AS (
    SELECT DISTINCT _row_id, product__sku, {_rating_first_sql('rating__rating')} AS label
    FROM (SELECT *, {_first_keyword_sql('review')} AS kw FROM bronze_review_lines)
)
SELECT product__sku AS product_sku,
       count(*) FILTER (WHERE label = 'positive') AS positive,
       count(*) FILTER (WHERE label = 'neutral') AS neutral,
       count(*) FILTER (WHERE label = 'negative') AS negative,
       count(*) AS lines
FROM labelled
GROUP BY product__sku
"""
