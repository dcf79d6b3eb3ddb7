"""Distributed k-means clustering of points, fitted independently for each group."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_min,
    array_position,
    col,
    collect_list,
    count,
    floor,
    get,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    try_divide,
)

from doorstep.batches import to_complex_points, batch_udf
from doorstep.functions.columns import evaluate_once, point_bounds
from doorstep.functions.shapes import RING_TYPE, rings_to_arrow
from doorstep.operators.joins import (
    attach,
    join_summary,
    broadcast_if_small,
    union_by_name,
)
from doorstep.schema import POINT_COLUMNS
from doorstep.session import stage, stage_table

_SUMMARY_GRID_SIZE = 64
_KMEANS_RESTARTS = 3
_SUMMARY_ITERATIONS = 40


def fit_centres(
    points: DataFrame, key: str, zone_count: int, tolerance: float
) -> DataFrame:
    """Fit the ``centres`` of ``zone_count`` non-empty zones per key, or fewer if it has too few points.

    Centres are initialised by clustering a grid summary of bounded size. Lloyd iterations then run
    over all points until the relative reduction in the sum of squared distances is at most
    ``tolerance``. Sums use exact decimals, so the result does not depend on partitioning.
    """
    centres = stage(_initialise_centres(points, key, zone_count))
    converged_dfs = []
    while True:
        assigned = with_zones(points, centres, key, zone_count)
        step = stage(_lloyd_step(assigned, key, zone_count, tolerance))
        converged_dfs.append(
            attach(
                centres, step.filter("converged AND NOT lacking"), [key], "left_semi"
            )
        )
        unconverged = step.filter("lacking OR NOT converged")
        if unconverged.isEmpty():
            return stage(union_by_name(*converged_dfs))
        centres = stage_table(_reseed_empty_zones(unconverged, assigned, key))


def with_zones(
    points: DataFrame, centres: DataFrame, key: str, zone_count: int
) -> DataFrame:
    """Add each point's nearest ``centre``, its ``zone_no`` and the ``squared`` distance to it."""

    def squared_distance(zone_index: int) -> Column:
        centre = get("centres", zone_index)
        dx = col("longitude") - centre.x
        dy = col("latitude") - centre.y
        return dx * dx + dy * dy

    distances = array(*map(squared_distance, range(zone_count))).alias("distances")
    return (
        attach(points, broadcast_if_small(centres), [key], "inner")
        .select("*", evaluate_once(distances))
        .withColumn("squared", array_min("distances"))
        .withColumn(
            "zone_no", (array_position("distances", col("squared")) - 1).cast("int")
        )
        .withColumn("centre", get("centres", "zone_no"))
        .drop("centres", "distances")
    )


def _mean_point_aggregates() -> list[Column]:
    """Return aggregates for the mean point as ``x`` and ``y``.

    The mean is clamped to the input range so that a single point exactly equals its own mean.
    """
    means = []
    for axis, name in zip(POINT_COLUMNS, "xy"):
        total = F.sum(floor(col(axis) * 2.0**48).cast("decimal(19,0)")).cast("double")
        mean = total / count("*") / 2.0**48
        means.append(greatest(F.min(axis), least(F.max(axis), mean)).alias(name))
    return means


def _initialise_centres(points: DataFrame, key: str, zone_count: int) -> DataFrame:
    cell_size = (
        greatest(col("xmax") - col("xmin"), col("ymax") - col("ymin"))
        / _SUMMARY_GRID_SIZE
    )
    cell_indices = (
        floor(try_divide(col(axis) - col(min_column), cell_size)).alias(
            f"{min_column}_cell"
        )
        for axis, min_column in zip(POINT_COLUMNS, ("xmin", "ymin"))
    )
    return (
        join_summary(points, points.groupBy(key).agg(*point_bounds()), [key])
        .groupBy(key, *cell_indices)
        .agg(*_mean_point_aggregates(), count("*").alias("weight"))
        .groupBy(key)
        .agg(sort_array(collect_list(struct("x", "y", "weight"))).alias("summary"))
        .select(key, _cluster_summary("summary", lit(zone_count)).alias("centres"))
    )


def _lloyd_step(
    assigned: DataFrame, key: str, zone_count: int, tolerance: float
) -> DataFrame:
    """Run one Lloyd iteration, returning each key's zone means as ``centres``.

    ``converged`` marks keys within the tolerance, and ``lacking`` marks keys that need more zones.
    """
    dx = col("x") - col("centre.x")
    dy = col("y") - col("centre.y")
    cost_reduction = F.sum(col("rows") * (dx * dx + dy * dy))
    cost = F.sum("squared")
    return (
        assigned.groupBy(key, "centre")
        .agg(*_mean_point_aggregates(), count("*").alias("rows"), cost.alias("squared"))
        .groupBy(key)
        .agg(
            sort_array(collect_list(struct("x", "y"))).alias("centres"),
            (cost_reduction <= cost * tolerance).alias("converged"),
            ((count("*") < zone_count) & (cost > 0)).alias("lacking"),
        )
    )


def _reseed_empty_zones(step: DataFrame, assigned: DataFrame, key: str) -> DataFrame:
    """For each key with too few zones, add the point farthest from its centre as a new centre."""
    candidate = struct(
        "squared", col("longitude").alias("x"), col("latitude").alias("y")
    )
    new_centres = (
        join_summary(assigned, step.filter("lacking").select(key), [key], "left_semi")
        .groupBy(key)
        .agg(F.max(candidate).dropFields("squared").alias("founder"))
    )
    centres = array_compact(array_append("centres", col("founder")))
    return attach(step, new_centres, [key]).select(key, centres.alias("centres"))


@batch_udf(RING_TYPE)
def _cluster_summary(summaries: pa.Array, zone_counts: pa.Array) -> pa.Array:
    best_centres = []
    for summary, zone_count in zip(summaries, zone_counts.to_pylist()):
        x, y, weights = summary.values.flatten()
        cells, weights = to_complex_points(x, y), weights.to_numpy()
        fits = [
            _weighted_kmeans(cells, weights, zone_count, seed)
            for seed in range(_KMEANS_RESTARTS)
        ]
        best_centres.append(np.sort(min(fits, key=lambda fit: fit[0])[1]))
    return rings_to_arrow(best_centres)


def _weighted_kmeans(
    cells: np.ndarray, weights: np.ndarray, zone_count: int, seed: int
) -> tuple[float, np.ndarray]:
    """Run weighted k-means with k-means++ initialisation and return the cost and the centres."""
    rng = np.random.default_rng(seed)
    centres = cells[:0]
    sampling_weights = weights.astype(float)
    while len(centres) < zone_count and sampling_weights.any():
        centres = np.append(
            centres, rng.choice(cells, p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * np.abs(cells[:, None] - centres).min(axis=1) ** 2
    for _ in range(_SUMMARY_ITERATIONS):
        labels = np.abs(cells[:, None] - centres).argmin(axis=1)
        zone_weights, x, y = (
            np.bincount(labels, weights * value)
            for value in (1, cells.real, cells.imag)
        )
        previous_centres = centres
        centres = (x + 1j * y)[zone_weights > 0] / zone_weights[zone_weights > 0]
        if np.array_equal(previous_centres, centres):
            break
    return float(weights @ np.abs(cells[:, None] - centres).min(axis=1) ** 2), centres
