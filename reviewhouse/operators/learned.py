"""Learned sentiment for unrated review lines.

Rated lines label themselves through the rating rule (>= 4 positive, 3
neutral, else negative).  A multinomial naive Bayes model over hashed term
frequencies of the line text is trained on them with Spark ML (one
distributed aggregation pass) and labels the lines that have text but no
rating.  Tokens are the same whitespace-separated, lower-cased tokens the
keyword rule uses.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.functions.sentiment import SEPARATOR_CLASS, rating_label

LABELS = ("negative", "neutral", "positive")


def _label_index(label):
    return (
        F.when(label == "negative", F.lit(0.0))
        .when(label == "neutral", F.lit(1.0))
        .otherwise(F.lit(2.0))
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per line id with its text and rating (rows sharing an id are copies)."""
    return lines.select("_row_id", "review", "rating__rating").distinct()


def training_rows(lines: DataFrame) -> DataFrame:
    """Rated lines with text, labelled by their rating."""
    rated = lines.where(F.col("rating__rating").isNotNull() & F.col("review").isNotNull())
    label = rating_label(F.col("rating__rating"))
    return rated.select("_row_id", "review", label.alias("label_name"), _label_index(label).alias("label"))


def sentiment_pipeline(num_features: int = 1 << 18, smoothing: float = 1.0) -> Pipeline:
    tokenizer = RegexTokenizer(
        inputCol="review", outputCol="tokens", pattern=f"[{SEPARATOR_CLASS}]+", toLowercase=True,
    )
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features)
    idf = IDF(inputCol="tf", outputCol="features")
    nb = NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial")
    return Pipeline(stages=[tokenizer, tf, idf, nb])


def fit_sentiment(lines: DataFrame) -> PipelineModel:
    return sentiment_pipeline().fit(training_rows(distinct_lines(lines)))


def predict_labels(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """_row_id, label, confidence for rows with a ``review`` column."""
    scored = model.transform(rows.where(F.col("review").isNotNull()))
    names = F.array(*[F.lit(n) for n in LABELS])
    prob = F.col("probability")
    from pyspark.ml.functions import vector_to_array

    probs = vector_to_array(prob)
    return scored.select(
        "_row_id",
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("label"),
        F.array_max(probs).alias("confidence"),
    )


def learned_line_sentiment(lines: DataFrame) -> DataFrame:
    """_row_id, label, confidence for every distinct unrated line with text."""
    unique = distinct_lines(lines)
    model = sentiment_pipeline().fit(training_rows(unique))
    unrated = unique.where(F.col("rating__rating").isNull())
    return predict_labels(model, unrated)
