"""What customers hold against a product: terms of bad reviews, days on which ratings turned, stars that contradict the words."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse.functions.sentiment import NEGATIVE, NEUTRAL, POSITIVE, rating_label
from reviewhouse.functions.times import utc_date
from reviewhouse.functions.words import words
from reviewhouse.operators.skew import salted_left_join

LABELS = (NEGATIVE, NEUTRAL, POSITIVE)


def _terms(found: str) -> Column:
    """The different words of the column ``found``, and pairs of successive ones with a space between."""
    later = F.slice(found, F.lit(2), F.greatest(F.size(found), F.lit(1)))
    # The last word has no partner.
    pairs = F.filter(F.zip_with(found, later, lambda a, b: F.concat(a, F.lit(" "), b)), lambda pair: pair.isNotNull())
    return F.array_distinct(F.concat(found, pairs))


def complaint_terms(lines: DataFrame, survey: DataFrame, least_score: float = 10.83, rows_per_task: int = 2_000_000) -> DataFrame:
    """Terms that a greater share of a product's bad lines (rated 2 or lower) hold than of its good ones (4 or higher).

    ``score`` is the log-likelihood ratio of term and rating within the product;
    the default limit of 10.83 is reached by chance once in a thousand terms.
    ``lines`` are stored review lines, each ``_row_id`` counted once, and
    ``survey`` those collected by survey.  Lines without a SKU, a word or a
    clear rating don't count.

    No term tells more than the ratings themselves: the best one is held by all bad
    lines and no good one.  Products whose ratings are too few for that to reach
    ``least_score`` are left out before their texts are taken apart.
    """
    columns = ("product__sku", "rating__rating", "review")
    both = lines.dropDuplicates(["_row_id"]).select(*columns).unionByName(survey.select(*columns))
    rated = both.where("product__sku is not null and (rating__rating <= 2 or rating__rating >= 4)") \
        .select("product__sku", (F.col("rating__rating") <= 2).cast("long").alias("bad"), "review") \
        .where(F.size(words(F.col("review"))) > 0)
    counts = (F.sum("bad").alias("bad_lines"), F.sum(1 - F.col("bad")).alias("good_lines"))
    per_sku = rated.groupBy("product__sku").agg(counts[0].alias("all_bad"), counts[1].alias("all_good"))

    bad, good, all_bad, all_good = (F.col(c).cast("double") for c in ("bad_lines", "good_lines", "all_bad", "all_good"))
    n, held = all_bad + all_good, bad + good

    def surprise(observed: Column, by_rating: Column, by_term: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed * n / (by_rating * by_term))).otherwise(0.0)

    # The limit is lowered a little, as rounding may differ from that of the score below.
    telling = per_sku.where("all_bad > 0 and all_good > 0").where(2 * (all_bad * F.log(n / all_bad) + all_good * F.log(n / all_good)) >= least_score * (1 - 1e-9))
    hot = telling.where(n > rows_per_task).select("product__sku", F.ceil(n / rows_per_task).cast("int").alias("_buckets"))
    kept = salted_left_join(rated, telling, "product__sku", ["review"], hot=hot).where("all_bad is not null").withColumn("words", words(F.col("review")))
    per_term = kept.select("product__sku", "bad", "all_bad", "all_good", F.explode(_terms("words")).alias("term")) \
        .groupBy("product__sku", "term").agg(*counts, F.first("all_bad").alias("all_bad"), F.first("all_good").alias("all_good"))

    score = 2 * (surprise(bad, all_bad, held) + surprise(good, all_good, held)
                 + surprise(all_bad - bad, all_bad, n - held) + surprise(all_good - good, all_good, n - held))
    return (per_term.where(bad * all_good > good * all_bad).withColumn("score", score)
            .where(F.col("score") >= least_score).select("product__sku", "term", "bad_lines", "good_lines", "score"))


def rating_breaks(lines: DataFrame) -> DataFrame:
    """Per product the day that best splits its ratings into a time before and a time after.

    Of all days but the first, it is the one with the greatest part of the
    ratings' variance between the two times, the earliest if several are equal;
    ``strength`` is that part times the number of lines.  Each ``_row_id`` counts
    once.  Lines without SKU, date or a rating from 1 to 5 don't count, and
    products whose mean never changes give no row.
    """
    rating = F.col("rating")
    days = (lines.dropDuplicates(["_row_id"]).where("product__sku is not null and created_at is not null and rating__rating between 1 and 5")
            .select("product__sku", utc_date(F.col("created_at")).alias("day"), F.col("rating__rating").cast("long").alias("rating"))
            .groupBy("product__sku", "day").agg(F.count("*").alias("n"), F.sum(rating).alias("total"), F.sum(rating * rating).alias("squares")))
    # One row for each product and day, however many lines there are.
    product = Window.partitionBy("product__sku")
    earlier = product.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    split = days.select("product__sku", "day", F.sum("n").over(earlier).alias("before"), F.sum("total").over(earlier).alias("total_before"),
                        *(F.sum(c).over(product).alias(f"all_{c}") for c in ("n", "total", "squares"))).where("before is not null")
    after, total_after = F.col("all_n") - F.col("before"), F.col("all_total") - F.col("total_before")
    # Whole numbers up to the last division, so that equal jumps compare as equal.
    gap = (F.col("before") * F.col("all_total") - F.col("all_n") * F.col("total_before")).cast("double")
    split = split.withColumn("jump", gap * gap / (F.col("before") * after)).where("jump > 0")
    best = split.withColumn("place", F.row_number().over(product.orderBy(F.desc("jump"), "day"))).where("place = 1")
    spread = (F.col("all_n") * F.col("all_squares") - F.col("all_total") * F.col("all_total")).cast("double")
    return best.select("product__sku", F.col("day").alias("break_day"), F.col("before").alias("lines_before"), after.alias("lines_after"),
                       (F.col("total_before") / F.col("before")).alias("rating_before"), (total_after / after).alias("rating_after"),
                       (F.col("jump") * F.col("all_n") / spread).alias("strength"))


def misrated_reviews(reviews: DataFrame, smoothing: float = 1.0, rows_per_task: int = 2_000_000) -> DataFrame:
    """Each rated line's ``rating_label``, the ``text_label`` that its words suggest, and whether they contradict (``misrated``).

    The words' weights are those of naive Bayes with equal priors, learned from
    all other lines: a line's own words are taken out of the counts before it is
    judged, so its own rating can't confirm itself.  Lines without a rating from
    1 to 5 or without a word are left out.  Words of very many lines are split
    over several tasks.
    """
    lines = reviews.where("rating__rating between 1 and 5").select(
        "line_id", rating_label(F.col("rating__rating")).alias("rating_label"), F.array_distinct(words(F.col("review"))).alias("words")) \
        .where(F.size("words") > 0)
    each = lines.select("line_id", "rating_label", F.size("words").alias("size"), F.explode("words").alias("word"))
    of = [(F.col("rating_label") == label).cast("long") for label in LABELS]
    held = each.groupBy("word").agg(*(F.sum(o).alias(label) for o, label in zip(of, LABELS)))
    totals = held.agg(F.count("*").alias("n"), *(F.coalesce(F.sum(label), F.lit(0)).alias(label) for label in LABELS)).first()

    lines_with = reduce(lambda a, b: a + b, map(F.col, LABELS))
    hot = held.where(lines_with > rows_per_task).select("word", F.ceil(lines_with / rows_per_task).cast("int").alias("_buckets"))
    counted = salted_left_join(each, held, "word", ["line_id"], hot=hot)

    def weight(label: str, own: Column) -> Column:
        return F.log((F.col(label) - own + smoothing) / (totals[label] - own * F.col("size") + smoothing * totals["n"]))

    scores = counted.groupBy("line_id", "rating_label").agg(*(F.sum(weight(label, o)).alias(label) for label, o in zip(LABELS, of)))
    best = F.greatest(*LABELS)
    text_label = F.when(F.col(POSITIVE) == best, POSITIVE).when(F.col(NEGATIVE) == best, NEGATIVE).otherwise(NEUTRAL)
    opposite = (F.col("rating_label") != F.col("text_label")) & (F.col("rating_label") != NEUTRAL) & (F.col("text_label") != NEUTRAL)
    return scores.withColumn("text_label", text_label).select("line_id", "rating_label", "text_label", opposite.alias("misrated"))


# Reference SQL (DuckDB).
COMPLAINT_TERMS_SQL = r"""
WITH lines AS (
    SELECT product__sku, rating__rating, review FROM (SELECT DISTINCT _row_id, product__sku, rating__rating, review FROM bronze_review_lines)
    UNION ALL SELECT product__sku, rating__rating, review FROM survey_reviews
),
rated AS (
    SELECT row_number() OVER () AS id, product__sku, rating__rating <= 2 AS bad, regexp_extract_all(lower(review), '[\p{L}\p{Nd}]+') AS words
    FROM lines WHERE product__sku IS NOT NULL AND (rating__rating <= 2 OR rating__rating >= 4)
),
terms AS (
    SELECT DISTINCT id, product__sku, bad, unnest(words) AS term FROM rated
    UNION SELECT id, product__sku, bad, unnest([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) FROM rated
),
totals AS (
    SELECT product__sku, (count(*) FILTER (bad))::DOUBLE AS b, (count(*) FILTER (NOT bad))::DOUBLE AS g
    FROM rated WHERE len(words) > 0 GROUP BY product__sku
),
cells AS (
    SELECT t.product__sku, t.term, count(*) FILTER (t.bad) AS x, count(*) FILTER (NOT t.bad) AS y, any_value(b) AS b, any_value(g) AS g
    FROM terms AS t JOIN totals USING (product__sku) GROUP BY t.product__sku, t.term
),
scored AS (
    SELECT *, 2 * (CASE WHEN x > 0 THEN x * ln(x / (b * (x + y) / (b + g))) ELSE 0 END
                 + CASE WHEN y > 0 THEN y * ln(y / (g * (x + y) / (b + g))) ELSE 0 END
                 + CASE WHEN b > x THEN (b - x) * ln((b - x) / (b * (b + g - x - y) / (b + g))) ELSE 0 END
                 + CASE WHEN g > y THEN (g - y) * ln((g - y) / (g * (b + g - x - y) / (b + g))) ELSE 0 END) AS score
    FROM cells WHERE b > 0 AND g > 0 AND x / b > y / g
)
SELECT product__sku, term, x AS bad_lines, y AS good_lines, score FROM scored WHERE score >= 10.83
"""

# Reference SQL (DuckDB).
RATING_BREAKS_SQL = """
WITH lines AS (
    SELECT DISTINCT _row_id, product__sku AS sku, (created_at AT TIME ZONE 'UTC')::DATE AS day, rating__rating AS r
    FROM bronze_review_lines WHERE product__sku IS NOT NULL AND created_at IS NOT NULL AND rating__rating BETWEEN 1 AND 5
),
days AS (SELECT sku, day, count(*) AS n, sum(r) AS s FROM lines GROUP BY sku, day),
-- In whole numbers, so that the order of the lines doesn't change the last digits.
whole AS (SELECT sku, (count(*) * sum(r * r) - sum(r) * sum(r))::DOUBLE AS spread FROM lines GROUP BY sku),
splits AS (
    SELECT d.sku, d.day, (sum(e.n) FILTER (e.day < d.day))::BIGINT AS a, (sum(e.n) FILTER (e.day >= d.day))::BIGINT AS b,
           (sum(e.s) FILTER (e.day < d.day))::BIGINT AS s, (sum(e.s) FILTER (e.day >= d.day))::BIGINT AS t
    FROM days AS d JOIN days AS e ON e.sku = d.sku GROUP BY d.sku, d.day
),
jumps AS (
    SELECT *, (a * t - b * s)::DOUBLE * (a * t - b * s) / (a * b) AS jump FROM splits WHERE a IS NOT NULL AND a * t <> b * s
)
SELECT sku AS product__sku, day AS break_day, a AS lines_before, b AS lines_after, s / a AS rating_before, t / b AS rating_after,
       jump * (a + b) / spread AS strength
FROM jumps JOIN whole USING (sku) QUALIFY row_number() OVER (PARTITION BY sku ORDER BY jump DESC, day) = 1
"""
