"""Retention model that predicts which users will react again soon.

A reaction to a viral note is a weak signal, since it may come from a one-off visitor. Each reaction
therefore has a `weight` that is close to 1 for typical notes and decays for more popular ones.
"""

from bisect import bisect_left
from datetime import date, timedelta
from itertools import accumulate

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from kudoscope.models.linear import linear_score
from kudoscope.operators.joins import split_join
from kudoscope.plans import facts
from kudoscope.scratch import materialize

_HALF_LIVES_IN_DAYS = (3, 10, 30)
# A reaction's weight is 0.5 when its note's reaction count is _VIRAL_FACTOR times the count at
# _POPULAR_QUANTILE.
_VIRAL_FACTOR, _POPULAR_QUANTILE = 3, 0.99


def predict_returning_reactors(
    notes: DataFrame,
    reactions: DataFrame,
    zone: str,
    start: date,
    horizon_days: int = 14,
) -> DataFrame:
    """Predict the `probability` that each user seen before `start` reacts within the horizon.

    A logistic regression is trained on features as of one horizon earlier and the outcomes that
    followed, so no data dated on or after `start` leaks into the prediction. `returned` is the
    actual outcome according to the data stored so far, and is included for evaluation.
    """
    training_start = start - timedelta(days=horizon_days)
    weighted = _weighted_reactions(notes, reactions, zone, start)
    snapshots = materialize(
        _build_user_features(weighted, [training_start, start], horizon_days)
    )
    probability = _fit(snapshots.filter(F.col("start") == F.lit(training_start)))
    current = snapshots.filter(F.col("start") == F.lit(start))
    return current.select(
        "userid", "past_reactions", "returned", probability.alias("probability")
    )


def _fit(training: DataFrame) -> Column:
    """Fit the model and return its predicted probability as an expression over `features`."""
    user_count = F.count("*")
    returned_count = F.count_if("returned")
    total_users, total_returned = training.agg(user_count, returned_count).first()
    if not 0 < total_returned < total_users:
        return F.lit((total_returned + 1) / (total_users + 2))
    # Collapse users with identical features into one weighted example.
    grouped = training.groupBy("features")
    examples = materialize(
        grouped.agg(
            (returned_count / user_count).alias("label"), user_count.alias("weight")
        )
    )
    # With so few features, this Newton solver needs far fewer passes than a gradient method.
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=1e-3, weightCol="weight"
    )
    model = regression.fit(
        examples.withColumn("features", array_to_vector(F.col("features")))
    )
    return 1 / (1 + F.exp(-linear_score(model, "features")))


def _weighted_reactions(
    notes: DataFrame, reactions: DataFrame, zone: str, start: date
) -> DataFrame:
    """Return distinct dated reactions with their note's `day`, `accountid`, `crowd` and `weight`."""
    authors = notes.groupBy("noteid").agg(F.min("accountid").alias("accountid"))
    popularity = facts.reactions_per_note(reactions).withColumnRenamed(
        "reactions", "crowd"
    )
    dated_notes = materialize(
        facts.get_note_dates(notes, zone)
        .join(authors, "noteid")
        .join(popularity, "noteid")
    )
    # Safe to collect: one row per distinct count, and n reactions yield fewer than sqrt(2n) of those.
    histogram = sorted(
        dated_notes.filter(F.col("day") < start).groupBy("crowd").count().collect()
    )
    reaction_counts, frequencies = zip(*histogram or [(1, 1)])
    quantile = reaction_counts[
        bisect_left(list(accumulate(frequencies)), _POPULAR_QUANTILE * sum(frequencies))
    ]
    weight = 1 / (1 + F.pow(F.col("crowd") / (_VIRAL_FACTOR * quantile), 2))
    weighted_notes = dated_notes.withColumn("weight", weight)
    return split_join(facts.distinct_reactions(reactions), weighted_notes, "noteid")


def _build_user_features(
    reactions: DataFrame, start_dates: list[date], horizon_days: int
) -> DataFrame:
    """Build point-in-time `features` and the `returned` label for each user and start date."""
    age = F.datediff("start", "day")

    def when_past(value: Column | str) -> Column:
        return F.when(age > 0, F.col(value) if isinstance(value, str) else value)

    def group_by_user_and_start(df: DataFrame) -> GroupedData:
        return df.withColumn("start", F.explode(F.lit(start_dates))).groupBy(
            "userid", "start"
        )

    activity = materialize(
        reactions.groupBy("userid", "day", "accountid").agg(
            F.count("*").alias("reactions"),
            F.sum("weight").alias("weight"),
            F.sum(F.ln("crowd")).alias("log_crowds"),
        )
    )
    sums = [F.sum(name).alias(name) for name in ("reactions", "weight", "log_crowds")]
    capped_weight = F.least("weight", F.lit(1.0))
    past_reactions = F.sum(when_past("reactions"))
    signals = [
        F.sum(when_past("weight")),
        F.sum(when_past(capped_weight)),
        # Weighted recency: a low-weight day counts as less recent.
        F.min(when_past(age / capped_weight)),
        F.max(when_past(age)),
        F.exp(F.sum(when_past("log_crowds")) / past_reactions),
        *[
            F.sum(when_past(capped_weight * F.pow(0.5, age / days)))
            for days in _HALF_LIVES_IN_DAYS
        ],
    ]
    user_stats = group_by_user_and_start(
        activity.groupBy("userid", "day").agg(*sums)
    ).agg(
        past_reactions.alias("past_reactions"),
        F.array(*signals).alias("signals"),
        F.bool_or(age.between(1 - horizon_days, 0)).alias("returned"),
    )
    first_activity = activity.groupBy("userid", "accountid").agg(
        F.min("day").alias("day")
    )
    account_counts = group_by_user_and_start(first_activity).agg(
        F.count(when_past(age)).cast("double").alias("accounts")
    )
    features = F.transform(
        F.array_append("signals", F.col("accounts")),
        lambda signal: F.round(F.log1p(signal), 6),
    )
    known_users = user_stats.dropna(subset="past_reactions").join(
        account_counts, ["userid", "start"]
    )
    return known_users.select(
        "userid", "start", "past_reactions", "returned", features.alias("features")
    )
