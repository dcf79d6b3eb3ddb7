"""Split boundaries into short edge chains so that only nearby parts of geometries are compared."""

import numpy as np
import pyarrow as pa

from doorstep.arrays import (
    to_binary_array,
    expand_counts,
    flatten_bytes,
    mix64,
    expand_ranges,
)
from doorstep.batches import to_list_array, batch_udf
from doorstep.functions.shape_batch import ShapeBatch
from doorstep.functions.shapes import GAP_FIELDS, GAP_TYPE, compute_bounding_boxes
from doorstep.geometry.overlay import find_crossings
from doorstep.geometry.segments import closest_points
from doorstep.schema import BBOX_TYPE, POINT_COLUMNS
from doorstep.units import EPSILON_DEG

_EDGES_PER_CHAIN = 16
_PAIRS_PER_CHUNK = 1_024


@batch_udf(
    f"array<struct<box:{BBOX_TYPE},path:binary,"
    "landmark:struct<longitude:double,latitude:double>,opens_ring:boolean>>"
)
def to_stretches(geometry: pa.Array) -> pa.Array:
    """Split each geometry's rings into short chains of edges.

    A chain's ``landmark`` is its vertex with the minimum hash, so geometries with a shared border
    have most of its landmarks in common regardless of where their chains start.
    """
    start, end, ring_idx, shape_idx = ShapeBatch(geometry).edges()
    _, ring_positions = expand_counts(np.bincount(ring_idx))
    is_chain_start = ring_positions % _EDGES_PER_CHAIN == 0
    edge_offsets = np.flatnonzero(np.append(is_chain_start, True))
    first_edges = edge_offsets[:-1]
    path_offsets = edge_offsets + np.arange(len(edge_offsets))
    paths = np.insert(start, edge_offsets[1:], end[edge_offsets[1:] - 1])

    x_bits, y_bits = start.view(np.uint64).reshape(-1, 2).T
    landmarks = start[
        np.lexsort((mix64(mix64(x_bits) + y_bits), np.cumsum(is_chain_start)))[
            first_edges
        ]
    ]
    fields = {
        "box": compute_bounding_boxes(paths, path_offsets),
        "path": to_binary_array(paths, path_offsets),
        "landmark": pa.StructArray.from_arrays(
            [landmarks.real, landmarks.imag], POINT_COLUMNS
        ),
        "opens_ring": ring_positions[first_edges] == 0,
    }
    chain_counts = np.bincount(shape_idx[first_edges], minlength=len(geometry))
    return to_list_array(chain_counts, pa.record_batch(fields).to_struct_array())


@batch_udf(GAP_TYPE)
def path_gap(a: pa.Array, b: pa.Array, reach: pa.Array) -> pa.Array:
    """Return the length and midpoint of the shortest line between two paths.

    The length is 0 if the paths cross, and the result is null if they are more than ``reach``
    apart. A path's last vertex is handled by the chain that starts at that vertex.
    """
    batches = pa.table([a, b, reach], ["a", "b", "reach"]).to_batches(_PAIRS_PER_CHUNK)
    return pa.concat_arrays([_shortest_lines(*batch.columns) for batch in batches])


def _shortest_lines(a: pa.Array, b: pa.Array, reach: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(pa.concat_arrays([a, b]))
    start = data.view(complex)
    num_pairs = len(a)
    reach = reach.to_numpy() + EPSILON_DEG
    first_idx = offsets[:-1] // start.itemsize
    last_idx = offsets[1:] // start.itemsize - 1
    end = np.roll(start, -1)
    centres = (start + end) / 2
    radii = np.abs(end - start) / 2

    pair_idx, edge_a = expand_ranges(first_idx[:num_pairs], last_idx[:num_pairs])
    parent_idx, edge_b = expand_ranges(
        first_idx[num_pairs:][pair_idx], last_idx[num_pairs:][pair_idx]
    )
    pair_idx = pair_idx[parent_idx]
    edge_a = edge_a[parent_idx]
    is_near = (
        np.abs(centres[edge_a] - centres[edge_b])
        <= radii[edge_a] + radii[edge_b] + reach[pair_idx]
    )
    pair_idx = pair_idx[is_near]
    edge_a = edge_a[is_near]
    edge_b = edge_b[is_near]

    vertices = start[np.append(edge_a, edge_b)]
    edges = np.append(edge_b, edge_a)
    projections = closest_points(vertices, start[edges], end[edges])
    midpoints = (vertices + projections) / 2
    lines = np.stack([np.abs(vertices - projections), midpoints.real, midpoints.imag])
    line_pair_idx = np.tile(pair_idx, 2)
    shortest = np.full((len(lines), num_pairs), np.inf)
    for field_idx, min_values in enumerate(shortest):
        np.minimum.at(min_values, line_pair_idx, lines[field_idx])
        is_tied = lines[field_idx] <= min_values[line_pair_idx] + EPSILON_DEG
        lines = lines[:, is_tied]
        line_pair_idx = line_pair_idx[is_tied]
    shortest[
        0, np.searchsorted(last_idx, find_crossings(start, end, edge_a, edge_b)[0])
    ] = 0
    return pa.StructArray.from_arrays(
        list(shortest), GAP_FIELDS, mask=pa.array(shortest[0] > reach)
    )
