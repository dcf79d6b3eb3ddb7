"""Douglas-Peucker simplification that gives the same result on both sides of a shared border."""

import numpy as np

from doorstep.geometry.segments import distances, find_run_starts
from doorstep.geometry.wkb import Ring
from doorstep.units import EPSILON_DEG


def simplify_ring(ring: Ring, junctions: np.ndarray, tolerance: float) -> Ring:
    """Simplify each arc between the junctions of an open ring.

    A ring without junctions is anchored at its lexicographically smallest vertex. All arcs are
    split together, one recursion level per pass.
    """
    if len(ring) < 3:
        return ring
    keep_mask = np.isin(ring, junctions)
    if not keep_mask.any():
        keep_mask = ring == ring.min()
    rotated_idx = (keep_mask.argmax() + np.arange(len(ring) + 1)) % len(ring)
    ring = ring[rotated_idx]
    keep_mask = keep_mask[rotated_idx]

    pending_idx = np.flatnonzero(~keep_mask)
    while len(pending_idx):
        endpoint_idx = np.flatnonzero(keep_mask)
        arc_idx = np.searchsorted(endpoint_idx, pending_idx)
        start, end = np.sort(
            [ring[endpoint_idx[arc_idx - 1]], ring[endpoint_idx[arc_idx]]], axis=0
        )
        dists = distances(ring[pending_idx], start, end)
        max_dists = np.zeros(len(endpoint_idx))
        np.maximum.at(max_dists, arc_idx, dists)
        needs_split = max_dists[arc_idx] > tolerance + EPSILON_DEG
        farthest_idx = np.flatnonzero(
            needs_split & (dists >= max_dists[arc_idx] - EPSILON_DEG)
        )
        farthest_idx = farthest_idx[
            np.lexsort((ring[pending_idx[farthest_idx]], arc_idx[farthest_idx]))
        ]
        keep_mask[pending_idx[farthest_idx[find_run_starts(arc_idx[farthest_idx])]]] = (
            True
        )
        pending_idx = pending_idx[needs_split & ~keep_mask[pending_idx]]
    return ring[keep_mask][:-1]
