"""Test jobs against hand-computed results on a minimal synthetic address register.

The data has two adjacent square municipalities. Coordinates are binary fractions, so
floating-point results are exact.
"""

import struct
from datetime import date, datetime
from math import cos, radians

import pytest

from doorstep.cli import discover_jobs
from tests.support.build import address, box, line, polygon, write_tables
from tests.support.decode import point_to_tile

WEST, EAST = "001001", "001002"
WEST_SHAPE = polygon(box(10, 45, 11, 46))
EAST_SHAPE = polygon(box(11, 45, 12, 46))
UPDATED_BOUNDARY = polygon(box(10, 45, 11.75, 46))
FEBRUARY = date(2025, 2, 1)
MARCH = date(2025, 3, 1)
OUTLIER_DISTANCE_M = 55_500


def entrance(
    entrance_id: int, house_number: int, street_name: str = "Via Roma"
) -> dict:
    identifiers = {
        "progressivo_accesso": str(entrance_id),
        "progressivo_nazionale": "s",
        "odonimo": street_name,
    }
    return {"civico": str(house_number), "metodo": "1", **identifiers}


def day(day_of_month: int, month: int = 1) -> datetime:
    return datetime(2025, month, day_of_month)


def make_archive_content(date_stamp: int) -> bytes:
    return b"INDIR_OLD_20991231.csv INDIR_NORD_%d.csv" % date_stamp


@pytest.fixture(scope="module")
def village(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("village"),
        address_rows=[
            address(10, WEST, 10.25, 45.5, **entrance(1, 1)),
            address(20, WEST, 10.75, 45.5, **entrance(2, 9, " via  ROMA")),
            address(30, WEST, **entrance(3, 3)),
            address(40, WEST, 11.5, 45.5, **entrance(4, 2, "Via Rome")),
            address(50, None, "1.234,5", 45.5, **entrance(1, 1)),
        ],
        address_reissues=[
            *[line(7, 3, WEST, 10.25, 45.5, **entrance(1, 1))] * 2,
            line(8, 3, WEST, 10.5, 45.5, **entrance(4, 2, "Via Rome")),
            line(9, 2, WEST, 11.5, 45.5, **entrance(4, 4)),
        ],
        municipality_rows=[
            (1, "1", " 1001", "Ovest "),
            (2, "1", "1001", "West"),
            (3, "", "", "?"),
        ],
        boundary_shapes=[(1, WEST, "OVEST", WEST_SHAPE), (2, EAST, "Est", EAST_SHAPE)],
        boundary_patches=[
            (1, WEST, day(2), UPDATED_BOUNDARY),
            (2, WEST, day(1), EAST_SHAPE),
            (3, EAST, day(3), None),
        ],
        region_codes=[("SUD", 2, "Sud"), ("NORD", 1, "Nord")],
        address_archives=[
            (1, 1, "NORD", day(2), 200, make_archive_content(20250301)),
            (2, 1, "NORD", day(1), 200, make_archive_content(20250201)),
            (3, 1, "SUD", day(3), 500, b"undated"),
            (4, 2, "NORD", day(1), 200, make_archive_content(20251340)),
            (5, 2, "ITA", day(1), 200, make_archive_content(20250201)),
            (6, 3, "NORD", day(1), 200, None),
        ],
        release_markers=[(1, "20250201\n", False, False), (4, "soon", True, False)],
        release_probes=[
            (1, 1, day(2), 200, make_archive_content(20250301)),
            (2, 1, day(3), 200, make_archive_content(20250201)),
            (3, 1, day(1), 200, make_archive_content(20250201)),
        ],
    )


def point(x: float) -> bytes:
    return struct.pack("<BIdd", 1, 1, x, 45.5)


EXPECTED = {
    "extract_release_date": [
        (1, "20250301", MARCH, "dated"),
        (2, "20250201", FEBRUARY, "dated"),
        (3, None, None, "undated"),
        (4, "20251340", None, "bad_date"),
        (5, "20250201", FEBRUARY, "dated"),
        (6, None, None, "no_content"),
    ],
    "select_new_releases": [
        (1, MARCH, FEBRUARY, "newer", True),
        (2, None, None, "bad_date", False),
        (3, None, None, "undated", True),
        (4, None, None, "forced", True),
    ],
    "choose_source_set": [
        (1, "regional", "", "1,3"),
        (2, "national", "SUD", "5"),
        (3, "none", "NORD,SUD", ""),
    ],
    "parse_coordinates": [
        (10, "located", 10.25, 45.5, point(10.25)),
        (20, "located", 10.75, 45.5, point(10.75)),
        (30, "missing", None, None, None),
        (40, "located", 11.5, 45.5, point(11.5)),
        (50, "unreadable", None, None, None),
    ],
    "enrich_with_lookup": [
        *(
            (row_id, WEST, name)
            for row_id in (10, 20, 30, 40)
            for name in ("Ovest", "West")
        ),
        (50, None, None),
    ],
    "stage_row_counts": [(2, 2, 5, 1, 1, 3, 6, 0, 2)],
    "out_of_bounds_summary": [("NORD", 6, 0, 2, 1 / 3)],
    "audit_code_coverage": [
        (WEST, 4, 2, 1, 1, True, True),
        (EAST, 0, 0, 1, 1, False, None),
    ],
    "municipality_quality": [
        (WEST, "Ovest", 4, 3, 3, 1, 0.75, 1 / 3, OUTLIER_DISTANCE_M),
        (None, None, 1, 0, 0, 0, 0, None, None),
    ],
    "quality_rollup": [
        ("nation", None, None, 5, 3, 1, 1),
        ("region", "NORD", None, 5, 3, 1, 1),
        ("province", "NORD", "001", 4, 3, 1, 1),
        ("province", "NORD", None, 1, 0, 0, 0),
    ],
    "tolerance_sweep": [
        ("1", m, 3, 1, 1) for m in (0, 10, 25, 50, 110, 250, 500, 1_000, 5_000)
    ],
    "worst_addresses": [(WEST, 1, 40, "Via Rome", "2", OUTLIER_DISTANCE_M)],
    "recheck_ground_distance": [
        (
            40,
            WEST,
            OUTLIER_DISTANCE_M,
            pytest.approx(OUTLIER_DISTANCE_M * cos(radians(45.5))),
            True,
        )
    ],
    "locate_flagged_addresses": [(40, WEST, EAST, 1)],
    "trace_misplacement_flows": [(WEST, EAST, 1, 1)],
    "find_shared_borders": [(WEST, EAST, 1, 111_000)],
    "replace_geometries": [
        (1, WEST, "OVEST", 1, UPDATED_BOUNDARY),
        (2, EAST, "Est", None, EAST_SHAPE),
    ],
    "revalidate_after_patches": [(40, WEST, True, False)],
    "deduplicate_entrances": [
        (10, "1", WEST, 2, True),
        *(
            (10 * entrance_id, str(entrance_id), WEST, 1, False)
            for entrance_id in (2, 3, 4)
        ),
    ],
    "street_gazetteer": [
        (WEST, "s", "VIA ROMA", 4, 2, 10.5, 45.5, 10.25, 45.5, 10.75, 45.5)
    ],
    "frequent_street_names": [("VIA ROMA", 4), ("VIA ROME", 1)],
    "find_similar_street_names": [(WEST, "VIA ROMA", "VIA ROME", 3, 1)],
    "find_missing_house_numbers": [(WEST, "s", "odd", 5, 7, 2)],
    "interpolate_coordinates": [
        (30, "between", 10.375, 45.5),
        (50, "none", None, None),
    ],
    "geocode_by_text": [
        (7, "entrance", 10, 10.25, 45.5),
        (8, "none", None, None, None),
        (9, "street", 10, 10.25, 45.5),
    ],
    "reverse_geocode": [
        (7, 10, WEST, "Via Roma", "1", 0),
        (8, None, None, None, None, None),
        (9, 40, WEST, "Via Rome", "2", 0),
    ],
    "diff_releases": [
        (WEST, "2", "removed", None, None),
        (WEST, "3", "removed", None, None),
        (WEST, "4", "changed", "coord_x_comune", 111_000),
    ],
    "quality_trend": [
        (WEST, FEBRUARY, 1, 1, 1, None, -2, 0),
        (WEST, MARCH, 2, 2, 0, FEBRUARY, 1, -1),
    ],
    "build_address_history": [
        ("1", 1, None, "Via Roma", "1", None, None, None, None, MARCH),
        ("1", 2, WEST, "Via Roma", "1", None, 10.25, 45.5, MARCH, None),
        ("2", 1, WEST, " via  ROMA", "9", None, 10.75, 45.5, None, None),
        ("3", 1, WEST, "Via Roma", "3", None, None, None, None, None),
        ("4", 1, WEST, "Via Rome", "2", None, 11.5, 45.5, None, FEBRUARY),
        ("4", 2, WEST, "Via Roma", "4", None, 11.5, 45.5, FEBRUARY, MARCH),
        ("4", 3, WEST, "Via Rome", "2", None, 10.5, 45.5, MARCH, None),
    ],
    "stream_release_completeness": [
        (1, 2, day(3), False, 0),
        (2, 1, None, True, 0),
        (3, 0, None, False, 1),
    ],
    "stream_new_releases": [
        (1, FEBRUARY, 3, day(1), None),
        (1, MARCH, 1, day(2), FEBRUARY),
    ],
    "stream_validate_addresses": [
        (7, MARCH, WEST, "Ovest", 10.25, 45.5, None, False),
        (8, MARCH, WEST, "Ovest", 10.5, 45.5, None, False),
        (9, FEBRUARY, WEST, "Ovest", 11.5, 45.5, OUTLIER_DISTANCE_M, True),
    ],
    "stream_landing_counts": [
        ("NORD", day(2, 2), 1, 1, 1, 0),
        ("NORD", day(2, 3), 3, 2, 2, 0),
    ],
}

# Jobs run with explicit options. At zoom 5, longitude 11.25 separates tiles 16 and 17 of row 11.
EXPECTED_WITH_OPTIONS = {
    "split_dense_tiles": ({"per_tile": 2}, [(5, 16, 11, 2), (5, 17, 11, 1)]),
    "tile_density_pyramid": (
        {"zoom": 1},
        [(z, z, 0, 3, 1, 0, 32.5 / 3, 45.5) for z in (0, 1)],
    ),
    "extract_window": (
        {"west": 10.75, "south": 45, "east": 11, "north": 45.5},
        [(20, WEST, " via  ROMA", "9", None, 10.75, 45.5)],
    ),
}


def result(spark, job: str, data_dir: str, **options) -> list[tuple]:
    return sorted(
        map(tuple, discover_jobs()[job](spark, data_dir, **options).collect()), key=repr
    )


@pytest.mark.parametrize("job", [*EXPECTED, *EXPECTED_WITH_OPTIONS])
def test_job_returns_expected_rows(spark, village, job):
    options, expected = EXPECTED_WITH_OPTIONS.get(job) or ({}, EXPECTED[job])
    assert result(spark, job, village, **options) == sorted(expected, key=repr)


def test_tile_rows_include_pixel_name_and_flag(spark, village):
    x, y = point_to_tile((11.5, 45.5), 26)
    *_, flagged_row = rows = result(spark, "build_tile_table", village)
    assert len(rows) == 3 and flagged_row[:5] == (
        40,
        8715,
        y // 4096,
        x % 4096,
        y % 4096,
    )
    assert flagged_row[5:] == (
        "Via Rome",
        "2",
        None,
        WEST,
        "Ovest",
        OUTLIER_DISTANCE_M,
        True,
    )


def test_find_changed_tiles_excludes_unchanged_tiles(spark, village):
    rows = result(spark, "find_changed_tiles", village)
    expected = [(0, 0, 0, 2, 1), (5, 16, 11, 1, 1), (5, 17, 11, 1, 0)]
    assert [row for row in rows if row[0] in (0, 5)] == expected
    assert sum(row[0] == 14 for row in rows) == 3


def test_profile_counts_raw_values(spark, village):
    stats = {
        row[1]: row[2:] for row in result(spark, "profile_address_columns", village)
    }
    assert stats["odonimo"] == (5, 0, 0, 3, 10) and stats["coord_x_comune"] == (
        5,
        1,
        0,
        4,
        7,
    )
    assert stats["quota"] == (5, 5, 0, 0, None) and len(stats) == 18


def test_detects_stacked_points_and_street_outliers(spark, tmp_path):
    longitudes = ["12,5", "12.50", "+12.5", "1.25e1", "12,5", "12,75"]
    rows = [address(i, WEST, x, 45, **entrance(i, 1)) for i, x in enumerate(longitudes)]
    data_dir = write_tables(tmp_path, address_rows=[*rows, rows[0] | {"row_id": 9}])
    assert result(spark, "find_stacked_points", data_dir) == [(WEST, 12.5, 45, 5, 6, 1)]
    assert result(spark, "find_street_outliers", data_dir) == [
        (5, WEST, "s", 27_750, 0)
    ]


def test_out_of_bounds_flag_uses_unrounded_distance(spark, tmp_path):
    offsets_m = [-1, 0, 109.999, 110, 110.001]
    rows = [address(i, WEST, 11 + m / 111_000, 45.5) for i, m in enumerate(offsets_m)]
    data_dir = write_tables(
        tmp_path,
        address_rows=[*rows, address(5, EAST, 11.5, 45.5)],
        boundary_shapes=[(1, WEST, "Ovest", WEST_SHAPE)],
    )
    assert [
        row[3:] for row in result(spark, "validate_against_boundaries", data_dir)
    ] == [
        (None, False),
        (0.0, False),
        (110.0, False),
        (110.0, False),
        (110.0, True),
        (None, None),
    ]


def test_hilbert_keys_match_known_values(spark, tmp_path):
    keys = {
        (180, -90): 4294967295,
        (0, 0): 2147483648,
        (12.5, 41.875): 2407906553,
        (-180, -90): 0,
    }
    rows = [address(10 + 3 * i, WEST, *coords) for i, coords in enumerate(keys)]
    data_dir = write_tables(tmp_path, address_rows=rows)
    row_ids = [10, 13, 16, 19]
    assert result(spark, "hilbert_sort", data_dir) == list(
        zip(row_ids, keys.values(), [3, 1, 2, 0])
    )
    assert result(spark, "attach_by_position", data_dir) == list(
        zip(row_ids, range(4), keys.values())
    )
