"""Heavy hitters and approximate percentiles, computed from bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kudoscope.plans import facts

# A percentile's relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def heavy_reactors(
    reactions: DataFrame, excluded: DataFrame, min_share: float
) -> DataFrame:
    """Find users with at least `min_share` of all reactions, without counting every user.

    The first pass keeps `2 / min_share` counters per task, which guarantees no false negatives
    regardless of row order. The second pass computes exact counts for those candidates only.
    """
    users = facts.counted_reactions(reactions, excluded).select("userid")
    frequent_ids = users.freqItems(["userid"], support=min_share / 2).first()[0]
    candidate_id = F.when(F.col("userid").isin(frequent_ids), F.col("userid"))
    counts = users.groupBy(candidate_id.alias("userid")).agg(
        F.count("*").alias("est_num")
    )
    return (
        counts.agg(
            F.collect_list(F.struct("userid", "est_num")).alias("suspects"),
            F.sum("est_num").alias("total"),
        )
        .select(F.inline("suspects"), "total")
        .filter(
            F.col("userid").isNotNull()
            & (F.col("est_num") / F.col("total") >= min_share)
        )
    )


def estimate_count_quantiles(
    reactions: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of reaction counts per `user` and per `note`, excluding zero counts."""
    subjects = F.create_map(F.lit("user"), "userid", F.lit("note"), "noteid")
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("count", fractions, _PERCENTILE_ACCURACY)
    return (
        facts.distinct_reactions(reactions)
        .select(F.explode(subjects).alias("subject", "id"))
        .groupBy("subject", "id")
        .count()
        .groupBy("subject")
        .agg(
            F.count("*").alias("population"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select(
            "subject", "population", F.explode("estimates").alias("percentile", "num")
        )
        .select("subject", "percentile", "population", "num")
    )
