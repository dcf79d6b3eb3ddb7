"""Check geometry helpers against brute-force implementations on hand-written and random rings."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from doorstep.functions.shape_batch import ShapeBatch
from doorstep.functions.shapes import to_polygons
from doorstep.geometry import pairs, rings, validity, wkb
from doorstep.geometry.segments import SegmentTree
from tests.support import plane
from tests.support.build import box, make_multipolygon_wkb, polygon

# A coarse grid makes shared vertices, overlapping edges and vertices on edges common.
VERTEX_STRATEGY = st.tuples(st.integers(0, 6), st.integers(0, 6))
RING_STRATEGY = st.lists(VERTEX_STRATEGY, min_size=3, max_size=7).filter(
    lambda ring: len(set(ring)) > 1
)
SHAPE_STRATEGY = st.lists(
    st.lists(RING_STRATEGY, min_size=1, max_size=2), min_size=1, max_size=2
).map(lambda parts: make_multipolygon_wkb(*(polygon(*part) for part in parts)))
property_test_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)

SQUARE = box(0, 0, 6, 6)


def repaired(shape: bytes) -> bytes | None:
    return wkb.write_closed(validity.even_odd_polygons(rings.open_rings(shape)))


@pytest.mark.parametrize(
    ("shape", "rule", "polygon_count"),
    [
        (polygon(SQUARE, box(1, 1, 2, 2)), None, 1),
        (polygon(SQUARE, [(0, 3), (2, 2), (2, 4)]), None, 1),
        (
            make_multipolygon_wkb(polygon(box(0, 0, 1, 1)), polygon(box(1, 1, 2, 2))),
            None,
            2,
        ),
        (
            make_multipolygon_wkb(
                polygon(SQUARE, box(1, 1, 5, 5)), polygon(box(2, 2, 3, 3))
            ),
            None,
            2,
        ),
        (polygon([(0, 0), (1, 1), (0, 0)]), "fewer than three", 0),
        (polygon([(0, 0), (1, 1), (2, 2)]), "retraces itself", 0),
        (polygon([(0, 0), (2, 2), (2, 0), (0, 2)]), "crosses", 2),
        (polygon([(0, 0), (2, 0), (4, 0), (2, 0), (2, 2)]), "retraces itself", 1),
        (polygon([*SQUARE, (1, 2), (2, 1)]), "touches", 1),
        (polygon(SQUARE, box(5, 1, 7, 2)), "two rings cross", 2),
        (polygon(SQUARE, box(0, 1, 2, 2)), "share a line", 1),
        (polygon(SQUARE, box(7, 1, 8, 2)), "outside its shell", 2),
        (polygon(SQUARE, box(1, 1, 5, 5), box(2, 2, 3, 3)), "another hole", 2),
        (polygon(SQUARE, [(0, 3), (3, 2), (6, 3), (3, 4)]), "cut the interior", 2),
        (
            make_multipolygon_wkb(polygon(SQUARE), polygon(box(2, 2, 3, 3))),
            "share interior",
            1,
        ),
    ],
)
def test_each_validity_rule(shape, rule, polygon_count):
    reason = validity.find_validity_error(rings.open_polygons(shape))
    assert reason is None if rule is None else rule in reason
    assert len(plane.parse_wkb_polygons(repaired(shape))) == polygon_count


@pytest.mark.parametrize(
    "data",
    [
        b"\x02" + polygon(SQUARE)[1:],
        b"\x01\x01\0\0\0" + bytes(16),
        b"\x01\x03\0\0\0\xff\xff\xff\xff",
        polygon(SQUARE)[:-1],
        polygon(SQUARE) + b"\0",
        polygon([(0, 0), (1, float("nan")), (1, 1)]),
        make_multipolygon_wkb(make_multipolygon_wkb(polygon(SQUARE))),
    ],
)
def test_malformed_wkb_is_treated_as_missing(data):
    assert wkb.read(data) == []
    assert ShapeBatch(pa.array([polygon(SQUARE), data])).present.tolist() == [
        True,
        False,
    ]
    with pytest.raises(ValueError):
        wkb.decode(data)


@st.composite
def stored_values(draw) -> bytes | None:
    """Generate WKB with mixed byte orders and empty parts, sometimes null, truncated or corrupted."""
    byte_orders = st.sampled_from("<>")
    parts = st.lists(st.lists(VERTEX_STRATEGY, max_size=3), max_size=2)
    polygons = [
        polygon(*part, order=draw(byte_orders))
        for part in draw(st.lists(parts, max_size=2))
    ]
    value = draw(
        st.sampled_from(
            [make_multipolygon_wkb(*polygons, order=draw(byte_orders)), *polygons]
        )
    )
    offset = draw(st.integers(0, len(value)))
    byte = draw(st.sampled_from([b"\0", b"\6", b"\xff"]))
    corrupted = value[:offset], value[:offset] + byte + value[offset + 1 :]
    return draw(st.sampled_from([value, value, None, *corrupted]))


@property_test_settings
@given(st.lists(stored_values(), max_size=5))
def test_batch_decoding_matches_scalar_decoding(values):
    decoded = to_polygons.__wrapped__(pa.array(values, pa.binary())).to_pylist()
    for value, shape in zip(values, decoded, strict=True):
        points = [
            [[complex(v["x"], v["y"]) for v in ring] for ring in part] for part in shape
        ]
        assert points == [[ring.tolist() for ring in part] for part in wkb.read(value)]


@property_test_settings
@given(SHAPE_STRATEGY)
def test_validity_matches_brute_force(shape):
    assert (
        validity.find_validity_error(rings.open_polygons(shape)) is None
    ) == plane.is_valid(shape)


@property_test_settings
@given(st.lists(RING_STRATEGY.map(polygon) | SHAPE_STRATEGY, max_size=4))
def test_simple_ring_check_accepts_exactly_the_valid_single_rings(shapes):
    expected = [
        len(plane.parse_wkb_rings(shape)) == 1 and plane.is_valid(shape)
        for shape in shapes
    ]
    assert (
        validity.are_simple_rings(
            [rings.open_rings(shape) for shape in shapes]
        ).tolist()
        == expected
    )


@property_test_settings
@given(SHAPE_STRATEGY)
def test_repair_is_valid_and_preserves_even_odd_area(shape):
    repaired_shape = repaired(shape)
    assert plane.symmetric_difference_area(shape, repaired_shape) < 1e-9
    if repaired_shape:
        assert plane.is_valid(repaired_shape)
        assert validity.find_validity_error(rings.open_polygons(repaired_shape)) is None


@property_test_settings
@given(SHAPE_STRATEGY, st.sampled_from([1e-14, 5e-12, 2e-11]), st.integers(0, 99))
def test_repair_is_robust_to_noise_near_tolerance(shape, noise, seed):
    rng = np.random.default_rng(seed)
    perturbed_rings = [
        12.5
        + 41.7j
        + ring / 1_000
        + noise * rng.normal(size=2 * len(ring)).view(complex)
        for ring in rings.open_rings(shape)
    ]
    repaired_polygons = validity.even_odd_polygons(perturbed_rings)
    assert rings.area(repaired_polygons) == pytest.approx(
        plane.area_of(shape) / 1e6, abs=1e-11
    )
    assert (
        not repaired_polygons or validity.find_validity_error(repaired_polygons) is None
    )


@property_test_settings
@given(SHAPE_STRATEGY, SHAPE_STRATEGY, st.integers(0, 8))
def test_pairwise_distance_and_relations_match_brute_force(first, second, shift):
    second = wkb.write([[ring + shift for ring in part] for part in wkb.read(second)])
    length, midpoint = pairs.shortest_line(
        rings.open_rings(first), rings.open_rings(second), 99
    )
    expected_length, expected_midpoint = plane.shortest_gap(
        plane.edges_of(first), plane.edges_of(second), 99
    )
    assert length == pytest.approx(expected_length, abs=1e-12)
    if expected_length > 1e-9:
        assert midpoint == pytest.approx(complex(*expected_midpoint))

    a, b = repaired(first), repaired(second)
    assume(a and b)
    relations = pairs.relate([(rings.open_rings(a), rings.open_rings(b))])
    areas = plane.areas_by_covering_shapes(
        {"a": plane.edges_of(a), "b": plane.edges_of(b)}
    )
    overlap, only_a, only_b = (
        areas[frozenset(shape_keys)] for shape_keys in ("ab", "a", "b")
    )
    assert relations.overlap_deg2[0] == pytest.approx(overlap, abs=1e-9)
    assert relations.sharing_interior[0] == (overlap > 1e-9)
    assert relations.nested[0] == (min(only_a, only_b) < 1e-9)
    assert relations.meeting[0] == (
        plane.shortest_gap(plane.edges_of(a), plane.edges_of(b))[0] < 1e-9
    )


@property_test_settings
@given(SHAPE_STRATEGY, st.sampled_from([1.0, 2.0, 2.5]))
def test_clipping_to_grid_cells_preserves_total_area(shape, cell_size):
    total_area = 0.0
    for x, y, parts in rings.cut_into_cells(rings.open_rings(shape), cell_size):
        xmin, ymin, xmax, ymax = (
            np.array(rings.bounds(rings.concat_vertices(parts))) / cell_size
        )
        assert x <= xmin and xmax <= x + 1 and y <= ymin and ymax <= y + 1
        total_area += plane.area_of(wkb.write([[part for part in parts if len(part)]]))
    assert total_area == pytest.approx(plane.area_of(shape), abs=1e-9)


def test_segment_tree_matches_full_edge_scan():
    rng = np.random.default_rng(1)
    star_rings = [
        np.exp(2j * np.pi * np.arange(size) / size) * rng.uniform(0.5, 1, size)
        for size in (3, 64, 65, 3_000)
    ]
    points = rng.normal(size=24_000).view(complex) * rng.choice([0.5, 1e6], 12_000)
    shape_ids = rng.integers(len(star_rings), size=len(points))
    tree = SegmentTree(*rings.edges(star_rings), [len(ring) for ring in star_rings])
    inside = tree.locate(points, shape_ids)[0]
    distance = tree.distance(points, shape_ids)
    edges = [plane.edges_of(wkb.write([[ring]])) for ring in star_rings]
    for i, point in enumerate(zip(points.real, points.imag)):
        assert inside[i] == plane.is_strictly_inside(edges[shape_ids[i]], point)
        assert distance[i] == pytest.approx(
            plane.nearest_points_on_edges(point, edges[shape_ids[i]])[1].min(), rel=1e-9
        )
