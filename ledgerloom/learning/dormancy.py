"""Predict which users are about to stop recording transactions."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.times import DAY, instant, to_micros, to_utc
from ledgerloom.operators.frames import materialize


def predict_dormant_users(
    ledger: DataFrame, cutoff: datetime, horizon_days: int = 28
) -> DataFrame:
    """Return each user's ``probability`` of inactivity over the horizon from ``cutoff``, with the observed label.

    Trains a logistic regression on examples from one horizon earlier, whose labels are known by
    ``cutoff``. If the training set has only one class, predicts the smoothed base rate instead.
    """
    examples = materialize(
        _build_labeled_examples(
            ledger, [to_utc(cutoff) - horizon_days * DAY, cutoff], horizon_days
        )
    )
    examples = examples.withColumn("features", array_to_vector("features"))
    is_current = F.col("asked_at") == instant(cutoff)
    training = examples.filter(~is_current).withColumn(
        "label", F.col("went_dormant").cast("double")
    )
    scoring = examples.filter(is_current)

    n_train, n_dormant = training.agg(F.count("*"), F.count_if("went_dormant")).first()
    if 0 < n_dormant < n_train:
        scoring = (
            LogisticRegression(regParam=1 / n_train, maxIter=30, tol=1e-4)
            .fit(training)
            .transform(scoring)
        )
        probability = vector_to_array("probability")[1]
    else:
        probability = F.lit((n_dormant + 1) / (n_train + 2))
    return scoring.select("user_id", probability.alias("probability"), "went_dormant")


def _build_labeled_examples(
    ledger: DataFrame, cutoffs: list[datetime], horizon_days: int
) -> DataFrame:
    """Build each user's activity features before each cutoff and dormancy label after it, in one ledger scan."""
    age = F.col("age_days")
    past_age = F.when(age > 0, F.least(age, F.lit(2 * horizon_days)))
    inactive_days = F.least(F.min(past_age), F.lit(horizon_days))
    # Add a week to the denominator so a single busy day does not inflate the rate.
    rate = F.count_if((age > 0) & (age <= 2 * horizon_days)) / (
        F.max(past_age) - F.min(past_age) + 7
    )
    recent_counts = [
        F.count_if((age > 0) & (age <= horizon_days * fraction))
        for fraction in (0.25, 0.5, 1)
    ]
    features = [
        F.log1p(value)
        for value in (F.min(past_age), inactive_days * rate, *recent_counts)
    ]
    return (
        ledger.filter("user_id is not null")
        .withColumn("asked_at", F.explode(F.array(*map(instant, cutoffs))))
        .withColumn(
            "age_days",
            (F.unix_micros("asked_at") - F.unix_micros("occurred_at")) / to_micros(DAY),
        )
        .groupBy("user_id", "asked_at")
        .agg(
            F.array(*features).alias("features"),
            F.count(past_age).alias("past_rows"),
            (F.count_if((age <= 0) & (age > -horizon_days)) == 0).alias("went_dormant"),
        )
        .filter("past_rows > 0")
    )
