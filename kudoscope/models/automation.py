"""Detect users whose reactions look automated.

High volume alone does not indicate a bot, since loyal users are also very active. Bots are instead
more regular than chance would allow at their volume. Two signals measure this, each from 0 to 1:

- `coverage`: the fraction of an account's notes that a user reacts to, averaged over the user's
  reactions. A bot that reacts to everything an account posts scores close to 1.
- `steadiness`: the relative reduction in the variance of daily counts, compared with distributing
  the same reactions randomly over those days. Bursty human activity scores 0; a fixed daily quota
  scores close to 1.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kudoscope.operators.joins import split_join
from kudoscope.plans import facts

# Pseudo-count of missed notes that smooths coverage, so small samples such as 2 of 2 score low.
_PRIOR_MISSES = 10
# Number of standard errors subtracted from steadiness to discount sampling noise.
_ERROR_MARGIN = 1.0


def automated_reactor_scores(
    notes: DataFrame,
    reactions: DataFrame,
    excluded: DataFrame,
    zone: str,
    min_score: float = 0.5,
) -> DataFrame:
    """Return both signals, a `score` from 0 to 1 and the `main_signal` for each reacting user.

    The score combines the signals as independent probabilities (noisy-OR). A user who reacted only
    to unknown notes scores 0. `proposed` flags users who reach `min_score` and are not `excluded`.
    """
    distinct_reactions = (
        reactions.select(facts.REACTION_KEY).dropna(subset="userid").distinct()
    )
    coverage = F.col("coverage")
    steadiness = F.col("steadiness")
    score = F.col("score")
    main_signal = F.when(coverage >= steadiness, "coverage").otherwise("steadiness")
    return (
        distinct_reactions.groupBy("userid")
        .agg(F.count("noteid").alias("reactions"))
        .join(_coverage_signal(notes, reactions), "userid", "left")
        .join(_regularity_signal(notes, reactions, zone), "userid", "left")
        .fillna(0.0, ["coverage", "steadiness"])
        .withColumn("score", 1 - (1 - coverage) * (1 - steadiness))
        .withColumn("main_signal", F.when(score > 0, main_signal))
        .join(excluded.withColumn("excluded", F.lit(True)), "userid", "left")
        .fillna({"excluded": False})
        .withColumn("proposed", (score >= min_score) & ~F.col("excluded"))
    )


def _coverage_signal(notes: DataFrame, reactions: DataFrame) -> DataFrame:
    coverage = F.col("num") / (F.col("notes") + _PRIOR_MISSES)
    return (
        split_join(
            facts.build_account_audiences(notes, reactions),
            facts.count_notes_per_account(notes),
            "accountid",
        )
        .groupBy("userid")
        .agg(
            F.round(F.sum(coverage * F.col("num")) / F.sum("num"), 6).alias("coverage")
        )
    )


def _regularity_signal(notes: DataFrame, reactions: DataFrame, zone: str) -> DataFrame:
    """Score the underdispersion of each user's daily reaction counts.

    Random (Poisson) counts have a variance-to-mean ratio of 1, regardless of volume.
    """
    count = F.col("reactions").cast("double")
    dof = F.datediff(F.max("day"), F.min("day"))
    chi_square = (dof + 1) * F.sum(count * count) / F.sum(count) - F.sum(count)
    underdispersion = 1 - chi_square / dof - _ERROR_MARGIN * F.sqrt(2 / dof)
    steadiness = F.when(dof > 0, F.greatest(underdispersion, F.lit(0.0)))
    daily_counts = facts.count_daily_user_reactions(notes, reactions, zone)
    return daily_counts.groupBy("userid").agg(
        F.round(steadiness, 6).alias("steadiness")
    )
