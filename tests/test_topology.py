from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, permutations
from math import dist

import numpy as np
import pytest

from doorstep.operators.validation import BROADCAST_SETTING
from doorstep.plans import boundaries, topology
from doorstep.schema import BOUNDS_COLUMNS
from tests.support import plane
from tests.support.build import box, polygon, write_tables
from tests.support.compare import (
    assert_same_rows,
    collect_by_key,
    latest_version_dir,
    collect_rows,
    read_table_rows,
)
from tests.support.expected import shapes_of


@cache
def all_gaps(data_dir: str) -> dict[frozenset, tuple]:
    shapes = shapes_of(data_dir)
    return {
        frozenset((a, b)): plane.shortest_gap(shapes[a]["edges"], shapes[b]["edges"])
        for a, b in combinations(shapes, 2)
    }


@cache
def all_cells(data_dir: str) -> list[plane.Trapezoid]:
    return list(
        plane.decompose_into_trapezoids(
            {i: row["edges"] for i, row in shapes_of(data_dir).items()}
        )
    )


def pairs_ordered_by_code(data_dir: str) -> list[tuple[int, int]]:
    shapes = shapes_of(data_dir)
    codes = {i: row["codice_istat"] for i, row in shapes.items() if row["codice_istat"]}
    return [(a, b) for a, b in permutations(codes, 2) if codes[a] < codes[b]]


def near_pairs(data_dir: str) -> dict[tuple, tuple]:
    gaps = {
        pair: all_gaps(data_dir)[frozenset(pair)]
        for pair in pairs_ordered_by_code(data_dir)
    }
    return {
        pair: gap
        for pair, gap in gaps.items()
        if 1e-6 < gap[0] < 0.002 + plane.TOLERANCE_DEG
    }


def expected_open_gaps(data_dir: str) -> dict[tuple, float]:
    shapes = shapes_of(data_dir)
    sea_gaps = {
        tuple(row.values()) for row in read_table_rows(data_dir, "sea_gaps")
    } | {("090006", "090035")}
    open_gaps = {}
    for pair, (width, midpoint) in near_pairs(data_dir).items():
        codes = tuple(shapes[i]["codice_istat"] for i in pair)
        other_shapes = (
            row for row in shapes.values() if row["codice_istat"] not in (*codes, None)
        )
        if codes not in sea_gaps and not any(
            plane.is_strictly_inside(row["edges"], midpoint) for row in other_shapes
        ):
            open_gaps[pair] = width
    return dict(
        sorted(
            open_gaps.items(),
            key=lambda gap: [shapes[i]["codice_istat"] for i in gap[0]],
        )
    )


def overlap_areas(data_dir: str) -> Counter:
    areas = Counter()
    for cell in all_cells(data_dir):
        areas.update({(a, b): cell.area for a in cell.owners for b in cell.owners})
    return areas


@pytest.fixture(scope="session")
def repaired_dir(spark, data_dir, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("repaired"),
        boundary_shapes=collect_rows(
            boundaries.repair_polygons(spark, data_dir).orderBy("shape_id")
        ),
        sea_gaps=read_table_rows(data_dir, "sea_gaps"),
    )


def test_near_pairs(spark, data_dir):
    actual = collect_by_key(
        topology.find_near_pairs(spark, data_dir), "shape_a", "shape_b"
    )
    assert actual and set(actual) == set(near_pairs(data_dir))
    for pair, (width, midpoint) in near_pairs(data_dir).items():
        measured = [
            actual[pair][column]
            for column in ("gap_deg", "mid_longitude", "mid_latitude")
        ]
        assert measured == pytest.approx([width, *midpoint], abs=1e-12)


def test_open_gaps(spark, data_dir):
    actual = collect_by_key(
        topology.find_open_gaps(spark, data_dir), "shape_a", "shape_b"
    )
    assert set(actual) == set(expected_open_gaps(data_dir)) < set(near_pairs(data_dir))


def test_open_gaps_among_shapes_too_large_to_broadcast(spark, awkward_dir, settings):
    settings({BROADCAST_SETTING: "0"})
    actual = collect_by_key(
        topology.find_open_gaps(spark, awkward_dir), "shape_a", "shape_b"
    )
    assert set(actual) == set(expected_open_gaps(awkward_dir))


def test_near_pairs_are_classified(spark, awkward_dir):
    actual = collect_by_key(
        topology.classify_near_pairs(spark, awkward_dir), "shape_a", "shape_b"
    )
    assert set(actual) == set(near_pairs(awkward_dir))
    assert {pair for pair in actual if actual[pair]["verdict"] == "open"} == {
        *expected_open_gaps(awkward_dir)
    }
    by_codes = {(row["istat_a"], row["istat_b"]): row for row in actual.values()}
    sea_gaps = {codes for codes, row in by_codes.items() if row["verdict"] == "sea"}
    assert sea_gaps == {("001002", "002002"), ("090006", "090035")}
    assert [c for c, row in by_codes.items() if row["listed_reversed"]] == [
        ("001001", "002001")
    ]


def test_gap_chains(spark, data_dir):
    open_gaps = expected_open_gaps(data_dir)
    depth = Counter()
    for a, b in open_gaps:
        depth[b] = max(depth[b], depth[a] + 1)
    expected = {
        (i, shapes_of(data_dir)[i]["codice_istat"], min(chain), len(chain), depth[i])
        for chain in plane.groups({i for pair in open_gaps for i in pair}, open_gaps)
        for i in chain
    }
    assert set(topology.find_gap_chains(spark, data_dir).collect()) == expected


def test_landmasses(spark, data_dir):
    adjacent_pairs = [
        tuple(pair) for pair, (width, _) in all_gaps(data_dir).items() if width <= 1e-6
    ]
    neighbour_counts = Counter(i for pair in adjacent_pairs for i in pair)
    expected = [
        (
            i,
            shapes_of(data_dir)[i]["codice_istat"],
            min(landmass),
            len(landmass),
            neighbour_counts[i],
        )
        for landmass in plane.groups(shapes_of(data_dir), adjacent_pairs)
        for i in landmass
    ]
    assert sorted(topology.find_landmasses(spark, data_dir).collect()) == sorted(
        expected
    )


def test_spatial_relations(spark, data_dir, repaired_dir):
    areas, expected = overlap_areas(data_dir), {}
    for a, b in pairs_ordered_by_code(repaired_dir):
        if all_gaps(repaired_dir)[frozenset((a, b))][0] < plane.TOLERANCE_DEG:
            touches = areas[a, b] < 1e-16
            nested = min(areas[a, a], areas[b, b]) - areas[a, b] < 1e-16
            expected[a, b] = (touches, not touches and not nested, nested)
    actual = topology.relate_pairs(spark, data_dir).collect()
    assert sorted((row[:2], row[4:]) for row in actual) == sorted(expected.items())


def test_overlaps(spark, data_dir):
    areas = overlap_areas(data_dir)
    actual = collect_by_key(
        topology.measure_overlaps(spark, data_dir), "shape_a", "shape_b"
    )
    assert actual and set(actual) == {
        pair for pair in pairs_ordered_by_code(data_dir) if areas[pair] > 1e-10
    }
    for (a, b), row in actual.items():
        expected = areas[a, b], areas[a, b] / areas[a, a], areas[a, b] / areas[b, b]
        assert (row["overlap_deg2"], row["share_a"], row["share_b"]) == pytest.approx(
            expected
        )


def test_coverage_holes(spark, data_dir):
    holes = [
        {
            "xmin": min(cell.west for cell in cells),
            "ymin": min(min(cell.low) for cell in cells),
            "xmax": max(cell.east for cell in cells),
            "ymax": max(max(cell.high) for cell in cells),
            "area_deg2": sum(cell.area for cell in cells),
        }
        for cells in plane.connected_cell_groups(
            [c for c in all_cells(data_dir) if not c.owners]
        )
    ]
    expected = [hole for hole in holes if 1e-10 < hole["area_deg2"] <= 1e-4]
    assert expected
    assert_same_rows(
        collect_rows(topology.find_coverage_holes(spark, data_dir)), expected, 1e-14
    )


def test_provinces_are_the_union_of_their_municipalities(spark, data_dir):
    members = defaultdict(dict)
    for i, row in shapes_of(data_dir).items():
        if len(row["codice_istat"] or "") == 6:
            members[row["codice_istat"][:3]][i] = row["edges"]
    actual = collect_by_key(topology.dissolve_provinces(spark, data_dir), "province")
    assert set(actual) == {
        province
        for province, shapes in members.items()
        if plane.areas_by_covering_shapes(shapes)
    }
    for province, row in actual.items():
        outline = plane.edges_of(row["geometry"])
        areas = plane.areas_by_covering_shapes(
            {"outline": outline, **members[province]}
        )
        intersection_area = sum(
            area
            for shape_ids, area in areas.items()
            if "outline" in shape_ids and len(shape_ids) > 1
        )
        codes = {shapes_of(data_dir)[i]["codice_istat"] for i in members[province]}
        assert plane.is_valid(row["geometry"])
        assert [intersection_area, sum(areas.values())] == pytest.approx(
            [row["area_deg2"]] * 2, rel=1e-9
        )
        assert [row[column] for column in BOUNDS_COLUMNS] == [
            *plane.bounding_box(outline)
        ]
        assert row["municipality_count"] == len(codes)


def brute_force_snap(
    source_wkb: bytes, reference_wkb: bytes, tolerance: float
) -> list[list[tuple]]:
    anchors = sorted(
        {vertex for ring in plane.parse_wkb_rings(reference_wkb) for vertex in ring}
    )

    def snap_vertex(vertex: tuple) -> tuple:
        nearest = min(anchors, key=lambda anchor: round(dist(anchor, vertex), 12))
        return nearest if dist(nearest, vertex) < tolerance else vertex

    rings = [
        plane.remove_repeated_vertices(list(map(snap_vertex, ring)))
        for ring in plane.parse_wkb_rings(source_wkb)
    ]
    edges = plane.edges_of(rings)
    insertions_by_edge = defaultdict(list)
    for anchor in set(anchors).difference(*rings):
        distances = plane.nearest_points_on_edges(anchor, edges)[1]
        if distances.min() < tolerance:
            i = min(
                np.flatnonzero(distances < distances.min() + plane.TOLERANCE_DEG),
                key=lambda i: sum(
                    dist(anchor, endpoint) for endpoint in edges[i].reshape(2, 2)
                )
                - dist(*edges[i].reshape(2, 2)),
            )
            insertions_by_edge[i].append(
                ((anchor - edges[i, :2]) @ (edges[i, 2:] - edges[i, :2]), anchor)
            )
    sorted_insertions = (
        [anchor for _, anchor in sorted(insertions_by_edge[i])]
        for i in range(len(edges))
    )
    return [
        [point for vertex in ring for point in (vertex, *next(sorted_insertions))]
        for ring in rings
    ]


def test_snapping_modifies_only_shape_with_larger_istat_code(
    spark, data_dir, repaired_dir
):
    actual = collect_by_key(topology.snap_gaps(spark, data_dir), "shape_id")
    repaired = read_table_rows(repaired_dir, "boundary_shapes")
    originals = {row["shape_id"]: row["geometry"] for row in repaired}
    gaps = expected_open_gaps(repaired_dir)
    assert set(actual) == set(originals)
    for b, row in actual.items():
        snapped = row["geometry"]
        shape_gaps = [
            (actual[a]["geometry"], width)
            for (a, target), width in gaps.items()
            if target == b
        ]
        remaining = sum(
            plane.shortest_gap(plane.edges_of(a), plane.edges_of(snapped))[0] > 1e-6
            for a, _ in shape_gaps
        )
        assert (row["gap_count"], row["gaps_left"]) == (len(shape_gaps), remaining)
        assert plane.is_valid(snapped) if shape_gaps else snapped == originals[b]
        if len(shape_gaps) == 1:
            expected = brute_force_snap(
                originals[b], shape_gaps[0][0], 1.5 * shape_gaps[0][1]
            )
            assert plane.symmetric_difference_area(snapped, expected) < 1e-14


def test_snapping_uses_previously_snapped_geometries(spark, tmp_path):
    shapes = [
        (1, "000001", "a", polygon(box(0, 0, 0.01, 0.01))),
        (2, "000002", "b", polygon([(0.0102, 0.01), (0.02, 0.005), (0.02, 0.01)])),
        (3, "000003", "c", polygon([(0.0102, 0.0104), (0.02, 0.015), (0.02, 0.02)])),
        (
            4,
            "000004",
            "faces an edge",
            polygon([(-0.0005, 0.005), (-0.01, 0), (-0.01, 0.01)]),
        ),
    ]
    sea_gaps = [("000001", "000003")]
    data_dir = write_tables(tmp_path / "in", boundary_shapes=shapes, sea_gaps=sea_gaps)
    actual = collect_by_key(
        topology.snap_gaps(spark, data_dir, output_dir=tmp_path), "shape_id"
    )
    assert all(
        (0.01, 0.01) in plane.parse_wkb_rings(actual[i]["geometry"])[0]
        for i in (1, 2, 3)
    )
    assert [actual[i]["gaps_left"] for i in (1, 2, 3, 4)] == [0, 0, 0, 1]
    report_df = spark.read.parquet(
        str(latest_version_dir(tmp_path, "snapped_boundaries") / "gaps")
    )
    gap_widths_m = [
        value for row in report_df.orderBy("shape_b").collect() for value in row[4:6]
    ]
    assert gap_widths_m == pytest.approx([22.2, 0, 44.4, 0, 55.5, 55.5])
