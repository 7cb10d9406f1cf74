"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

The MCD estimate is the mean and covariance of the half of a group's points with the smallest
covariance determinant. As in Rousseeuw and Van Driessen's FAST-MCD (1999), the search uses
concentration steps (C-steps): fit, select the closest half, and refit. Multiple initialisations
are tried within each shard of a group, the best subsets are pooled, and C-steps then continue on
the whole group.

A fixed variance is added to each feature, as in the regularised MCD of Boudt et al. (2020).
Otherwise a feature that is constant in half of the points would give the rest infinite distance.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kudoscope.llm.tasks import map_column, ship_library
from kudoscope.operators.joins import split_join
from kudoscope.scratch import materialize

# Squared distances within about 1% of each other are treated as ties.
_BINS_PER_LOG_UNIT = 100
# A whole-group C-step is accepted only if it lowers the log determinant by more than this.
_MIN_IMPROVEMENT = 0.01


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    term = math.exp(shape * math.log(half_value) - half_value - math.lgamma(shape + 1))
    probability = 0.0
    while term > 1e-17 * probability:
        probability += term
        shape += 1
        term *= half_value / shape
    return probability


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert `chi_square_cdf` by bisection."""
    low, high = 0.0, 100.0 + 4 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        too_low = chi_square_cdf(middle, dof) < probability
        low, high = (middle, high) if too_low else (low, middle)
    return high


@dataclass(frozen=True)
class RobustCovariance:
    """Distributed, regularised MCD estimator.

    Attributes:
        least_spreads: Per-feature standard deviation, added as variance to regularise the estimate.
        support: Fraction of a group's points used for the estimate.
        shard_points: Approximate number of points that one task searches at a time.
        random_starts: Number of random initialisations per shard, in addition to its median.
    """

    least_spreads: Sequence[float]
    support: float = 0.5
    shard_points: int = 4096
    random_starts: int = 10

    def __post_init__(self) -> None:
        if not 0.5 <= self.support < 1 or min(self.least_spreads) <= 0:
            raise ValueError(
                "support lies from 0.5 to below 1, and spreads are positive"
            )

    def fit(self, points: DataFrame) -> DataFrame:
        """Estimate `(group, size, centre, whitening, log_det)` from distinct `(group, point)` rows.

        `group` must be a non-null string. `whitening` is the inverse of the covariance's Cholesky
        factor, in row-major order. Estimates are never collected to the driver, and no task holds
        more than one shard in memory.
        """
        points = materialize(points)
        group_sizes = materialize(
            points.groupBy("group").agg(F.count("*").alias("size"))
        )
        active = materialize(self._estimates(self._search_shards(points, group_sizes)))
        converged = active.limit(0)
        while True:
            updated = self._estimates(
                self._closest_rings(split_join(points, active, "group"))
            )
            previous = active.select("group", F.col("log_det").alias("before"))
            has_improved = F.col("log_det") < F.col("before") - _MIN_IMPROVEMENT
            improved = materialize(
                updated.join(previous, "group").filter(has_improved).drop("before")
            )
            if improved.isEmpty():
                return converged.unionByName(active)
            converged = converged.unionByName(
                active.join(improved, "group", "left_anti")
            )
            active = improved

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance of `point`, given `centre` and `whitening`."""
        n_features = len(self.least_spreads)
        centred = [f"(point[{j}] - centre[{j}])" for j in range(n_features)]
        whitened = (
            " + ".join(
                f"whitening[{i * n_features + j}] * {centred[j]}" for j in range(i + 1)
            )
            for i in range(n_features)
        )
        return F.expr(" + ".join(f"pow({coordinate}, 2)" for coordinate in whitened))

    @cached_property
    def _consistency(self) -> float:
        """Consistency factor correcting the subset's underestimated covariance for normal data."""
        dof = len(self.least_spreads)
        return self.support / chi_square_cdf(
            chi_square_quantile(self.support, dof), dof + 2
        )

    @cached_property
    def _cells(self) -> list[tuple[int, int]]:
        """Upper-triangle indices of the moment matrix, the summed outer products of (1, point)."""
        return list(
            combinations_with_replacement(range(len(self.least_spreads) + 1), 2)
        )

    def _moments(self, points: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([np.ones(len(points)), points])
        return (augmented.T @ augmented)[tuple(zip(*self._cells))]

    def _estimate(
        self, moments: Sequence[float]
    ) -> tuple[np.ndarray, np.ndarray, float]:
        rows, columns = zip(*self._cells)
        means = np.empty([len(self.least_spreads) + 1] * 2)
        means[rows, columns] = means[columns, rows] = np.divide(moments, moments[0])
        centre = means[0, 1:]
        covariance = self._consistency * (means[1:, 1:] - np.outer(centre, centre))
        cholesky = np.linalg.cholesky(
            covariance + np.diag(np.square(self.least_spreads))
        )
        return centre, np.linalg.inv(cholesky), 2 * np.log(cholesky.diagonal()).sum()

    def _concentrate(
        self, points: np.ndarray, initial_subset: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Run C-steps from `initial_subset` until the determinant stops decreasing."""
        n_support = math.ceil(self.support * len(points))
        centre, whitening, _ = self._estimate(self._moments(initial_subset))
        best_log_det = math.inf
        while True:
            distances = np.square((points - centre) @ whitening.T).sum(axis=1)
            moments = self._moments(
                points[np.argpartition(distances, n_support - 1)[:n_support]]
            )
            centre, whitening, log_det = self._estimate(moments)
            if log_det > best_log_det - 1e-6:
                return log_det, moments
            best_log_det = log_det

    def _search_shards(self, points: DataFrame, group_sizes: DataFrame) -> DataFrame:
        """Return the moments of the best subset found in each shard."""
        n_features = len(self.least_spreads)

        def search_shard(table: pa.Table) -> pa.Table:
            values = (
                table["point"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(-1, n_features)
            )
            # Sort so that the initial subsets do not depend on input row order.
            values = values[np.lexsort(values.T)]
            samples = np.random.default_rng(0).choice(
                values, (self.random_starts, n_features + 1)
            )
            initial_subsets = [np.median(values, axis=0, keepdims=True), *samples]
            results = (self._concentrate(values, subset) for subset in initial_subsets)
            _, moments = min(results, key=lambda result: result[0])
            return table.select(["group", "size"])[:1].append_column(
                "moments", [[moments]]
            )

        ship_library(points.sparkSession)
        shard_id = F.pmod(
            F.xxhash64("point"), F.ceil(F.col("size") / self.shard_points)
        )
        return (
            split_join(points, group_sizes, "group")
            .withColumn("shard", shard_id)
            .groupBy("group", "shard")
            .applyInArrow(
                search_shard, "group STRING, size BIGINT, moments ARRAY<DOUBLE>"
            )
            .withColumn("weight", F.lit(1.0))
        )

    def _closest_rings(self, joined_df: DataFrame) -> DataFrame:
        """Aggregate moments by distance bin, weighted to select each group's closest points.

        Binning avoids sorting a whole group by distance. The bin in which the support size is
        reached gets a fractional weight.
        """
        augmented = [
            "1D",
            *(f"point[{index}]" for index in range(len(self.least_spreads))),
        ]
        sums = ", ".join(
            f"sum({augmented[i]} * {augmented[j]})" for i, j in self._cells
        )
        bin_id = F.floor(F.log1p(self.squared_distance()) * _BINS_PER_LOG_UNIT).alias(
            "ring"
        )
        bins = joined_df.groupBy("group", "size", bin_id).agg(
            F.expr(f"array({sums})").alias("moments")
        )
        count = F.col("moments")[0]
        n_closer = (
            F.sum(count).over(Window.partitionBy("group").orderBy("ring")) - count
        )
        n_needed = F.ceil(self.support * F.col("size")) - n_closer
        return bins.withColumn("weight", F.least(n_needed / count, F.lit(1.0))).filter(
            "weight > 0"
        )

    def _estimates(self, moments_df: DataFrame) -> DataFrame:
        """Compute one estimate per group from the weighted sum of its partial moments."""

        def estimate_batch(moments: pa.Array) -> list[Sequence]:
            centres, whitening_matrices, log_dets = zip(
                *map(self._estimate, moments.to_pylist())
            )
            return [
                centres,
                [matrix.ravel() for matrix in whitening_matrices],
                log_dets,
            ]

        sums = ", ".join(
            f"sum(weight * moments[{index}])" for index in range(len(self._cells))
        )
        pooled = moments_df.groupBy("group", "size").agg(
            F.expr(f"array({sums})").alias("moments")
        )
        schema = "centre ARRAY<DOUBLE>, whitening ARRAY<DOUBLE>, log_det DOUBLE"
        return map_column(pooled, "moments", schema, estimate_batch)
