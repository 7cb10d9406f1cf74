"""Similarity search and identity clustering for users and accounts."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kudoscope.operators.graphs import connected_components
from kudoscope.operators.joins import split_join
from kudoscope.operators.similarity import similar_sets
from kudoscope.plans import facts
from kudoscope.scratch import materialize

# A pair remains a candidate if its estimated similarity is below the minimum by less than this
# many standard errors.
_ERROR_MARGIN = 3.0


def similar_reactors(
    reactions: DataFrame, min_jaccard: float = 0.5, min_shared: int = 6
) -> DataFrame:
    """Find all user pairs that react to nearly the same notes, e.g. alt accounts or voting rings."""
    members = (
        facts.distinct_reactions(reactions)
        .select("userid", "noteid")
        .toDF("owner", "item")
    )
    pairs = similar_sets(members, min_jaccard, min_shared)
    return pairs.withColumnsRenamed({"owner_a": "user_a", "owner_b": "user_b"})


def handle_clusters(reactions: DataFrame) -> DataFrame:
    """Cluster user ids that are transitively linked by the same username on the same host.

    Each user is linked only to the minimum user id of a handle, so the number of edges is linear
    in the handle's users. `cluster_id` is the minimum id in the cluster.
    """
    handle_keys = ["username", "host"]
    user_handles = materialize(
        reactions.select("userid", *handle_keys).dropna(subset="userid").distinct()
    )
    valid_handles = user_handles.dropna()
    min_user_ids = valid_handles.groupBy(handle_keys).agg(F.min("userid").alias("dst"))
    edges = split_join(valid_handles, min_user_ids, handle_keys).withColumnRenamed(
        "userid", "src"
    )
    components = connected_components(edges).toDF("userid", "cluster_id")
    sizes = components.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    users = (
        user_handles.select("userid")
        .distinct()
        .join(components, "userid", "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "userid"))
    )
    user_clusters = split_join(users, sizes, "cluster_id", "left").fillna(
        {"cluster_size": 1}
    )
    return user_clusters.select("userid", "cluster_id", "cluster_size")


def audience_overlap(
    notes: DataFrame,
    reactions: DataFrame,
    min_similarity: float = 0.2,
    min_audience: int = 50,
    slots: int = 1024,
) -> DataFrame:
    """Find account pairs whose audiences have a Jaccard similarity of at least `min_similarity`.

    Each audience gets a MinHash signature: its users are hashed into `slots` bins, and each bin
    keeps its minimum hash (Li, Owen and Zhang, "One Permutation Hashing", 2012). Similar signatures
    generate candidate pairs, which are then verified. All reported values are exact; the only error
    is a false negative rate of about 0.1% for pairs right at the threshold.
    """
    members = materialize(facts.build_account_audiences(notes, reactions).drop("num"))
    sizes = members.groupBy("accountid").agg(F.count("*").alias("size"))
    user_hash = F.xxhash64("userid")
    signatures = (
        members.groupBy("accountid", F.pmod(user_hash, slots))
        .agg(F.min(user_hash).alias("item"))
        .join(sizes.filter(F.col("size") >= min_audience), "accountid")
        .select(F.struct("size", "accountid").alias("owner"), "item")
    )
    standard_error = math.sqrt(min_similarity * (1 - min_similarity) / slots)
    min_match_rate = max(
        min_similarity - _ERROR_MARGIN * standard_error, min_similarity / 2
    )
    # A slot in which two signatures differ adds two items to their union.
    signature_matches = similar_sets(
        signatures, min_match_rate / (2 - min_match_rate), 1
    )
    candidates = materialize(
        signature_matches.select(
            F.col("owner_a").alias("small"), F.col("owner_b").alias("large")
        ).filter(F.col("small.size") / F.col("large.size") >= min_similarity)
    )

    small_audiences = split_join(
        members, candidates.select("*", "small.accountid"), "accountid"
    )
    lookups = small_audiences.select("small", "large", "large.accountid", "userid")
    shared_users = split_join(lookups, members, ["accountid", "userid"], "left_semi")
    is_ordered = F.col("small.accountid") < F.col("large.accountid")
    first = F.when(is_ordered, F.col("small")).otherwise(F.col("large"))
    second = F.when(is_ordered, F.col("large")).otherwise(F.col("small"))
    union_size = F.col("small.size") + F.col("large.size") - F.col("count")
    return (
        shared_users.groupBy("small", "large")
        .count()
        .select(
            first["accountid"].alias("account_a"),
            second["accountid"].alias("account_b"),
            first["size"].alias("size_a"),
            second["size"].alias("size_b"),
            (F.col("count") / union_size).alias("similarity"),
        )
        .filter(F.col("similarity") >= min_similarity)
    )
