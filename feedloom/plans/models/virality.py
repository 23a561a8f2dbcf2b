"""Predict whether a story will reach a high score from the metrics of its first hours."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.times import hours_between, to_utc, is_within_hours_after
from feedloom.operators.frames import materialize
from feedloom.settings import STORIES


def build_labeled_examples(
    stories: DataFrame, readings: DataFrame, hours: int = 2, viral_score: int = 100
) -> DataFrame:
    """Return early metrics and the `is_viral` label for each story with readings in its first `hours` hours.

    Only min and max aggregates are used, so duplicate readings don't affect the result.
    """
    labels = stories.select(
        "source_item_id", "posted_at", (F.col("score") >= viral_score).alias("is_viral")
    )
    age_hours = hours_between(F.col("posted_at"), F.col("observed_at"))
    return (
        readings.filter(F.col("source_name") == STORIES)
        .join(labels, "source_item_id")
        .filter(is_within_hours_after(F.col("observed_at"), F.col("posted_at"), hours))
        .groupBy(*labels.columns)
        .agg(
            F.max("score").alias("early_score"),
            F.min("score").alias("first_score"),
            F.max("comments_count").alias("early_comments"),
            F.min(age_hours).alias("first_age"),
            F.max(age_hours).alias("last_age"),
        )
    )


def _feature_columns() -> list[Column]:
    # Scores grow multiplicatively and matter more the sooner they are reached; a log transform linearizes both effects.
    log_counts = [
        F.log1p(F.greatest(name, F.lit(0)))
        for name in ("early_score", "first_score", "early_comments")
    ]
    log_ages = [F.log(F.col(name) + 1 / 60) for name in ("first_age", "last_age")]
    return [*log_counts, *log_ages]


def fit(examples: DataFrame) -> Column:
    """Fit a logistic regression on `build_labeled_examples` output and return the probability as a column expression.

    Unless both classes are present, no classifier can be trained and the observed positive rate is returned instead.
    """
    train_df = examples.select(
        array_to_vector(F.array(*_feature_columns())).alias("features"),
        F.col("is_viral").cast("double").alias("label"),
    )
    positive_rate = train_df.agg(F.avg("label")).first()[0] or 0.0
    if positive_rate in (0, 1):
        return F.lit(positive_rate)
    model = LogisticRegression(regParam=1e-3, maxIter=40, tol=1e-5).fit(train_df)
    margin = sum(
        (
            float(weight) * feature
            for weight, feature in zip(model.coefficients, _feature_columns())
        ),
        model.intercept,
    )
    return 1 / (1 + F.exp(-margin))


def train_and_predict(examples: DataFrame, train_cutoff: datetime) -> DataFrame:
    """Train on the examples posted before `train_cutoff` and predict a `probability` for the rest."""
    examples = materialize(examples)
    is_training = F.col("posted_at") < to_utc(train_cutoff)
    probability = fit(examples.filter(is_training))
    return examples.filter(~is_training).select(
        "source_item_id", "early_score", "is_viral", probability.alias("probability")
    )
