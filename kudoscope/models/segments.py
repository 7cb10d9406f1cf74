"""User segmentation by reaction volume, frequency and recency."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kudoscope.plans.facts import count_daily_user_reactions
from kudoscope.scratch import materialize
from kudoscope.settings import Settings

_FEATURE_COLUMNS = ("reactions", "active_days", "idle_days")


def reactor_segments(
    notes: DataFrame,
    reactions: DataFrame,
    settings: Settings,
    k: int = 5,
    restarts: int = 2,
) -> DataFrame:
    """Return each user's `reactions`, `active_days`, `idle_days` and one of `k` segments.

    Segments come from k-means on the log-transformed, standardised features, and are numbered
    from 0 for the least active. Users with identical features are clustered as one weighted point.
    """
    idle_days = F.greatest(F.datediff(F.lit(settings.as_of), F.max("day")), F.lit(0))
    users = materialize(
        count_daily_user_reactions(notes, reactions, settings.zone)
        .groupBy("userid")
        .agg(
            F.sum("reactions").alias("reactions"),
            F.count("*").alias("active_days"),
            idle_days.alias("idle_days"),
        )
    )
    stddevs = users.agg(
        *[F.stddev_pop(F.log1p(name)).alias(name) for name in _FEATURE_COLUMNS]
    ).first()
    # Centring does not affect distances, so the features only need scaling.
    scaled = [
        F.log1p(name) / stddevs[name] for name in _FEATURE_COLUMNS if stddevs[name]
    ]
    if not scaled:
        return users.withColumn("segment", F.lit(0))
    features = array_to_vector(F.array(*scaled))
    points = materialize(
        users.groupBy(*_FEATURE_COLUMNS).count().sortWithinPartitions(*_FEATURE_COLUMNS)
    )
    model = _fit_best_model(points.withColumn("features", features), k, restarts)

    activity_levels = [center[0] for center in model.clusterCenters()]
    cluster_order = sorted(range(len(activity_levels)), key=activity_levels.__getitem__)
    segment = (F.array_position(F.lit(cluster_order), F.col("prediction")) - 1).cast(
        "int"
    )
    predictions = model.transform(users.withColumn("features", features))
    return predictions.select("userid", *_FEATURE_COLUMNS, segment.alias("segment"))


def _fit_best_model(points: DataFrame, k: int, restarts: int) -> KMeansModel:
    models = (
        KMeans(k=k, seed=seed, weightCol="count", tol=0.01).fit(points)
        for seed in range(restarts)
    )
    return min(models, key=lambda model: model.summary.trainingCost)
