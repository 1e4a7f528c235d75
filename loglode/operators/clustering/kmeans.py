"""K-means over weighted sites.

``pyspark.ml``'s k-means can't start from stored centers, lets floating-point error break ties, and ignores weights
during initialization. Here each Lloyd iteration is a single pass that aggregates the sites into per-center sums.

When there are too many centers for that, they stay in a distributed table, and per-site distance bounds avoid most
distance computations.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglode.functions.geometry import nearest_centers
from loglode.functions.metrics import squared_distance
from loglode.operators.clustering.center_table import CenterTable, run_lloyd_iterations
from loglode.operators.clustering.seeding import (
    CANDIDATES_PER_CENTER,
    select_seeds_local,
    select_seeds_distributed,
)
from loglode.operators.core.batches import as_list_array, as_matrix, reduce_batches
from loglode.operators.core.snapshots import materialize, snapshot
from loglode.operators.spatial.sites import Sites
from loglode.session import CENTER_VALUES, MODEL_VALUES

SEED = 42
MAX_ITERATIONS = 20

_NEAREST_CENTER_TYPE = "struct<sq_distance: double, center_id: long>"

# Seeding on the driver takes time quadratic in k.
_MAX_LOCAL_SEEDS = 256


@dataclass(frozen=True)
class KMeansModel:
    """Fitted ``centers``, with each cluster's total weight (``sizes``) and sum of squared distances (``costs``)."""

    centers: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray

    def assign(self, points: DataFrame) -> DataFrame:
        """Add the nearest center's ``cluster_id`` and the ``sq_distance`` to it. Ties go to the lowest id."""
        nearest = _nearest_center_column(np.arange(len(self.centers)), self.centers)
        assigned_df = points.where(F.lit(len(self.centers) > 0)).withColumn(
            "_nearest", nearest
        )
        return assigned_df.select(
            *points.columns,
            F.col("_nearest.center_id").alias("cluster_id"),
            "_nearest.sq_distance",
        )

    def clusters(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``cluster_id`` with its ``center``, ``n_points`` and ``cost``."""
        ids = np.arange(len(self.centers), dtype=np.int32)
        columns = [ids, as_list_array(self.centers), self.sizes, self.costs]
        return spark.createDataFrame(
            pa.table(columns, names=["cluster_id", "center", "n_points", "cost"])
        )


@dataclass(frozen=True)
class Moments:
    """The sites' total ``weight``, their ``mean``, and the sum of squared distances to that mean (``cost``)."""

    weight: int
    mean: np.ndarray
    cost: float

    @classmethod
    def of(cls, sites: Sites) -> "Moments":
        """Compute the moments in one pass, merging partial moments to avoid precision loss at large offsets."""

        def summarize(batch: pa.RecordBatch) -> Moments:
            coords = as_matrix(batch["coords"])
            weights = batch["weight"].to_numpy()
            mean = np.average(coords, axis=0, weights=weights)
            return cls(
                int(weights.sum()),
                mean,
                float(weights @ np.square(coords - mean).sum(axis=1)),
            )

        def merge(a: Moments, b: Moments) -> Moments:
            weight = a.weight + b.weight
            delta = b.mean - a.mean
            between_cost = float(delta @ delta) * a.weight * b.weight / weight
            return cls(
                weight,
                a.mean + delta * (b.weight / weight),
                a.cost + b.cost + between_cost,
            )

        return reduce_batches(sites.df, summarize, merge) or cls(
            0, np.zeros(sites.dims), 0.0
        )

    @property
    def importance(self) -> Column:
        """A site's sampling importance: its fraction of the total weight plus its fraction of the total cost."""
        sq_distance = squared_distance(
            F.col("coords"), F.lit(self.mean), len(self.mean)
        )
        return F.col("weight") * (sq_distance / (self.cost or 1.0) + 1 / self.weight)


def fit_kmeans(
    sites: Sites, k: int, max_iterations: int = MAX_ITERATIONS, seed: int = SEED
) -> KMeansModel | CenterTable:
    """Fit ``k`` centers, or fewer if there are fewer distinct points. ``k`` can be arbitrarily large.

    Stops early only on exact convergence, when no center moves.
    """
    _validate_settings([k], max_iterations)
    moments = Moments.of(sites)
    k = min(k, max(1, sites.rows))
    if k <= _max_centers_per_pass(sites):
        return _fit_models(sites, moments, [k], max_iterations, seed)[0]
    if k > _MAX_LOCAL_SEEDS:
        return run_lloyd_iterations(
            sites,
            select_seeds_distributed(sites, moments.importance, k, seed),
            max_iterations,
        )
    seeds = select_seeds_local(sites, moments.importance, [k], seed)[k]
    seed_table = pa.table(
        {"site_id": np.arange(len(seeds)), "coords": as_list_array(seeds)}
    )
    return run_lloyd_iterations(
        sites, sites.df.sparkSession.createDataFrame(seed_table), max_iterations
    )


def sweep_k(
    sites: Sites,
    k_values: Sequence[int],
    max_iterations: int = MAX_ITERATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Return one row per ``k`` with the fitted ``centers``, ``cost``, ``n_points`` and single-center ``total_cost``.

    All models are trained in the same passes over the sites. Each row holds all centers of its model, so they must
    fit in a single task.
    """
    if max(k_values) > (max_centers := _max_local_centers(sites.df, sites.dims)):
        raise ValueError(
            f"Every task holds all centers of a sweep, and at most {max_centers} fit. See {MODEL_VALUES.key}."
        )
    moments = Moments.of(sites)
    models = _fit_models(sites, moments, k_values, max_iterations, seed)
    report = {
        "k": pa.array(k_values, pa.int32()),
        "n_points": [moments.weight] * len(k_values),
        "total_cost": [moments.cost] * len(k_values),
        "centers": pa.array(
            [model.centers.tolist() for model in models],
            pa.list_(pa.list_(pa.float64())),
        ),
        "cost": [float(model.costs.sum()) for model in models],
    }
    return sites.df.sparkSession.createDataFrame(pa.table(report)).where("n_points > 0")


def refine_centers(
    points: DataFrame, centers: DataFrame, iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Run up to ``iterations`` Lloyd iterations from stored centers. Centers with no points are left unchanged.

    Returns ``center_id``, the final ``coords``, and the ``n_points`` of the last iteration.
    """
    sites = Sites.of(points)
    max_centers = _max_centers_per_pass(sites)
    local_centers = (
        centers.select("center_id", "coords")
        .limit(max_centers + 1)
        .toArrow()
        .sort_by("center_id")
    )
    if not (local_centers.num_rows and sites.rows and iterations):
        return centers.select(
            "center_id", "coords", F.lit(0).cast("long").alias("n_points")
        )
    if local_centers.num_rows > max_centers:
        refined = run_lloyd_iterations(
            sites, centers.selectExpr("center_id AS site_id", "coords"), iterations - 1
        )
        return refined.centers.df.selectExpr(
            "site_id AS center_id", "mean AS coords", "n_points"
        )
    coords = as_matrix(local_centers["coords"])
    sizes = np.zeros(local_centers.num_rows, np.int64)
    for _ in range(iterations):
        [(model, coords)] = _lloyd_step(sites, [coords])
        sizes = model.sizes
        if np.array_equal(coords, model.centers):
            break
    refined = pa.table(
        {
            "center_id": local_centers["center_id"],
            "coords": as_list_array(coords),
            "n_points": sizes,
        }
    )
    return points.sparkSession.createDataFrame(refined)


def assign_to_centers(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Add the nearest stored center's ``center_id`` and the ``sq_distance`` to it. Ties go to the lowest id.

    The points are never shuffled. If the centers don't fit in a single task, they are processed in batches.
    """
    stored = snapshot(
        centers.select("center_id", "coords"), dims=F.max(F.size("coords"))
    )
    batch_size = _max_local_centers(points, stored.stats["dims"] or 1)
    sorted_centers = (
        sorted(stored.df.collect())
        if stored.rows <= batch_size
        else stored.df.orderBy("center_id").toLocalIterator()
    )
    assigned_df = points.withColumn(
        "_nearest", F.lit(None).cast(_NEAREST_CENTER_TYPE)
    ).where(F.lit(stored.rows > 0))
    for batch_index, batch in enumerate(batched(sorted_centers, batch_size)):
        ids, coords = map(np.array, zip(*batch))
        previous_df = materialize(assigned_df) if batch_index else assigned_df
        assigned_df = previous_df.withColumn(
            "_nearest", F.least("_nearest", _nearest_center_column(ids, coords))
        )
    return assigned_df.select(
        *points.columns, "_nearest.center_id", "_nearest.sq_distance"
    )


def _nearest_center_column(ids: np.ndarray, centers: np.ndarray) -> Column:
    @F.arrow_udf(_NEAREST_CENTER_TYPE)
    def nearest_center(coords: pa.Array) -> pa.Array:
        nearest, sq_distances = nearest_centers(as_matrix(coords), centers)
        return pa.StructArray.from_arrays(
            [sq_distances, ids[nearest]], ["sq_distance", "center_id"]
        )

    return nearest_center("coords")


def _max_local_centers(df: DataFrame, dims: int) -> int:
    return max(1, MODEL_VALUES.of(df) // (dims * CANDIDATES_PER_CENTER))


def _max_centers_per_pass(sites: Sites) -> int:
    return min(
        _max_local_centers(sites.df, sites.dims),
        max(1, CENTER_VALUES.of(sites.df) // sites.dims),
    )


def _validate_settings(k_values: Sequence[int], max_iterations: int) -> None:
    if min(k_values) < 1 or max_iterations < 1:
        raise ValueError("k and the number of iterations must be at least 1.")


def _fit_models(
    sites: Sites,
    moments: Moments,
    k_values: Sequence[int],
    max_iterations: int,
    seed: int,
) -> list[KMeansModel]:
    _validate_settings(k_values, max_iterations)
    if not sites.rows:
        return [
            KMeansModel(np.empty((0, sites.dims)), np.empty(0, np.int64), np.empty(0))
            for _ in k_values
        ]
    local_k_values = [k for k in k_values if k <= _MAX_LOCAL_SEEDS]
    active_centers = (
        select_seeds_local(sites, moments.importance, local_k_values, seed)
        if local_k_values
        else {}
    )
    for k in set(k_values) - set(local_k_values):
        active_centers[k] = as_matrix(
            select_seeds_distributed(sites, moments.importance, k, seed)
            .toArrow()
            .sort_by("site_id")["coords"]
        )
    models: dict[int, KMeansModel] = {}
    # Each step evaluates its input centers, so one extra step is needed to evaluate the final ones.
    for _ in range(max_iterations + 1):
        for k, (model, means) in zip(
            list(active_centers), _lloyd_step(sites, list(active_centers.values()))
        ):
            if np.array_equal(means, model.centers):
                del active_centers[k]
            else:
                active_centers[k] = means
            models[k] = model
        if not active_centers:
            break
    return [models[k] for k in k_values]


def _lloyd_step(
    sites: Sites, center_sets: list[np.ndarray]
) -> list[tuple[KMeansModel, np.ndarray]]:
    """For each set of centers, return the model evaluated at those centers and the new cluster means."""

    def summarize(batch: pa.RecordBatch) -> list[np.ndarray]:
        """Return one matrix per center set, with a row per center: total weight, cost and coordinate sums."""
        coords = as_matrix(batch["coords"])
        weights = batch["weight"].to_numpy()
        partial_sums = []
        for centers in center_sets:
            nearest, sq_distances = nearest_centers(coords, centers)
            columns = [
                np.bincount(nearest, weights * value, len(centers))
                for value in (1, sq_distances, *coords.T)
            ]
            partial_sums.append(np.column_stack(columns))
        return partial_sums

    results = []
    for centers, totals in zip(
        center_sets,
        reduce_batches(sites.df, summarize, lambda a, b: list(map(np.add, a, b))),
    ):
        sizes = totals[:, :1]
        costs = totals[:, 1]
        sums = totals[:, 2:]
        means = np.where(sizes > 0, sums / np.maximum(sizes, 1), centers)
        results.append(
            (KMeansModel(centers, sizes.ravel().astype(np.int64), costs), means)
        )
    return results
