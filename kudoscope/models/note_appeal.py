"""Predict how many reactions a note will receive."""

import math
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kudoscope.functions.text import hashtags
from kudoscope.functions.times import to_local_timestamp
from kudoscope.models.linear import linear_score
from kudoscope.operators.joins import split_join
from kudoscope.plans.facts import with_reaction_counts
from kudoscope.scratch import materialize

# Prior weight, in notes, for smoothing an account's mean label towards the global mean.
_PRIOR_NOTES = 5
# Patterns for a link, a mention, a question mark, and an emoji or other symbol.
_TEXT_PATTERNS = (r"https?://", r"(^|\s)@\w", r"[?？]", r"\p{So}")


def predict_note_reactions(
    notes: DataFrame, reactions: DataFrame, zone: str, start: datetime
) -> DataFrame:
    """Predict ln(1 + reactions) as `predicted_log` for each note posted at or after `start`.

    Trains a ridge regression on the earlier notes, using account history, time of day and text
    features. The `reactions` output column is the stored count. It is included for evaluation and
    does not affect the prediction.
    """
    latest_notes = (
        notes.dropna(subset=["noteid", "timestamp"])
        .withColumn("traits", _note_features(zone))
        .groupBy("noteid")
        .agg(F.max(F.struct("timestamp", "accountid", "traits")).alias("row"))
        .select("noteid", "row.*")
    )
    label = F.when(F.col("timestamp") < F.lit(start), F.log1p("reactions"))
    examples = materialize(
        with_reaction_counts(latest_notes, reactions).withColumn("label", label)
    )
    global_mean, has_variance = examples.agg(
        F.zeroifnull(F.avg("label")), F.var_pop("label") > 0
    ).first()
    examples = _with_features(examples, global_mean)
    prediction = F.lit(global_mean)
    if has_variance:
        training = examples.dropna(subset="label").select(
            array_to_vector(F.col("features")).alias("features"), "label"
        )
        model = LinearRegression(regParam=0.01, solver="normal").fit(training)
        prediction = linear_score(model, "features")
    unlabelled = examples.filter(F.col("label").isNull())
    return unlabelled.select("noteid", "reactions", prediction.alias("predicted_log"))


def _note_features(zone: str) -> Column:
    """Extract numeric time and text features, so that the raw text need not be shuffled."""
    local_time = to_local_timestamp("timestamp", zone)
    hour_angle = F.hour(local_time) * (2 * math.pi / 24)
    features = [
        *[
            trig_fn(hour_angle * harmonic)
            for harmonic in (1, 2, 3)
            for trig_fn in (F.sin, F.cos)
        ],
        F.weekday(local_time) >= 5,
        F.log1p(F.length("text")),
        F.log1p(F.array_size(hashtags("text"))),
        *[F.col("text").rlike(pattern) for pattern in _TEXT_PATTERNS],
    ]
    return F.array(*[feature.cast("double") for feature in features])


def _with_features(examples: DataFrame, global_mean: float) -> DataFrame:
    """Add `features`: `traits` plus a smoothed leave-one-out target encoding of the account."""
    account_stats = examples.groupBy("accountid").agg(
        F.sum("label").alias("label_sum"), F.count("label").alias("labelled")
    )
    loo_sum = F.zeroifnull("label_sum") - F.zeroifnull("label")
    loo_count = F.col("labelled") - F.col("label").isNotNull().cast("int")
    smoothed_mean = (loo_sum + _PRIOR_NOTES * global_mean) / (loo_count + _PRIOR_NOTES)
    features = F.array_append("traits", smoothed_mean)
    return split_join(examples, account_stats, "accountid").withColumn(
        "features", features
    )
