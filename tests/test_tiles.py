import gzip
import json
import struct
from collections import Counter, defaultdict
from statistics import mean

import pyarrow.parquet as pq
import pytest

from doorstep.functions.mercator import tile_id
from doorstep.operators.tiling import ADDRESS_ATTRIBUTES, address_tiles
from doorstep.plain_sql import load_statements
from doorstep.plans import addresses, tiles
from doorstep.sinks.pmtiles import LayerSpec, write_maps
from doorstep.sources.pmtiles import read_pmtiles
from tests.support import decode, plane
from tests.support.compare import collect_by_key, latest_version_dir, run_sql
from tests.support.expected import addresses_of, shapes_of


def assert_tiles_match_addresses(
    actual: dict, data_dir: str, per_tile: int = 500
) -> None:
    expected = defaultdict(Counter)
    for row in run_sql(data_dir, load_statements()["publish_addresses"]):
        if decode.is_mappable(point := (row["longitude"], row["latitude"])):
            values = ((name, row[name.lower()]) for name in ADDRESS_ATTRIBUTES)
            attributes = frozenset(pair for pair in values if pair[1] is not None)
            for z in range(15):
                x, y = decode.point_to_tile(point, z + 12)
                expected[z, x >> 12, y >> 12][(x % 4096, y % 4096), attributes] += 1
    assert set(actual) == set(expected)
    for key, tile in actual.items():
        features = decode.decode_tile_features(tile["mvt"], "addresses", 1)
        feature_counts = Counter(
            (pixel, frozenset(tags.items())) for ((pixel,),), tags in features
        )
        count = expected[key].total()
        assert feature_counts <= expected[key] and tile["point_count"] == count
        limit = count if key[0] == 14 else per_tile
        assert tile["feature_count"] == len(features) == min(count, limit)


def test_tile_ids_follow_hilbert_order_per_zoom(spark):
    expected = {
        (0, 0, 0): 0,
        (1, 0, 1): 2,
        (1, 1, 0): 4,
        (6, 34, 23): 4840,
        (14, 8760, 6089): 317278936,
    }
    df = spark.createDataFrame(list(expected), "z int, x int, y int")
    assert {
        row[:3]: row.tile_id for row in df.select("*", tile_id()).collect()
    } == expected


def test_address_tiles_decode_to_published_rows(spark, data_dir, tmp_path):
    actual = collect_by_key(
        tiles.build_address_tiles(spark, data_dir, output_dir=tmp_path), "z", "x", "y"
    )
    assert_tiles_match_addresses(actual, data_dir)
    tile_ids = pq.read_table(latest_version_dir(tmp_path, "address_tiles") / "data")[
        "tile_id"
    ].to_pylist()
    assert tile_ids == sorted(tile_ids)


def test_builds_tiles_from_published_output_with_custom_lookup(
    spark, awkward_dir, tmp_path
):
    lookup_file = tmp_path / "names.json"
    lookup_file.write_text(
        json.dumps([{"codice_istat": "001001", "nome_comune": "Uno", "extra": 1}])
    )
    addresses.publish_addresses(
        spark, awkward_dir, output_dir=tmp_path, lookup_file=str(lookup_file)
    )
    published_dir = str(latest_version_dir(tmp_path, "addresses") / "data")
    (root_tile,) = tiles.build_address_tiles(
        spark, tmp_path, published=published_dir, zoom=0
    ).collect()
    features = decode.decode_tile_features(root_tile.mvt, "addresses", 1)
    assert len(features) == root_tile.point_count
    assert {tags.get("NOME_COMUNE") for _, tags in features} == {"Uno", None}


def test_dense_tiles_are_encoded_in_slices_deterministically(spark, awkward_dir):
    addresses_df = addresses.publish_addresses(spark, awkward_dir)
    baseline, repartitioned = (
        collect_by_key(address_tiles(df, per_tile=60, slice_features=25), "z", "x", "y")
        for df in (addresses_df, addresses_df.repartition(5))
    )
    assert_tiles_match_addresses(baseline, awkward_dir, per_tile=60)
    assert baseline == repartitioned


@pytest.mark.parametrize("split_zoom", [8, 12])
def test_archives_contain_all_tiles_within_declared_bounds(
    spark, awkward_dir, tmp_path, settings, split_zoom
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    options = {"output_dir": tmp_path, "split_zoom": split_zoom}
    index = collect_by_key(
        tiles.build_tile_archive(spark, awkward_dir, **options), "z", "x", "y"
    )
    folder = latest_version_dir(tmp_path, "tile_archive") / "data"
    entries = json.loads((folder / "map.json").read_text())["archives"]
    assert {entry["file"] for entry in entries} == {
        file.name for file in folder.glob("*.pmtiles")
    }
    actual = {}
    for entry in entries:
        archive = (folder / entry["file"]).read_bytes()
        min_zoom, max_zoom, *bbox = struct.unpack_from("<2B4i", archive, 100)
        west, south, east, north = bbox = [coord / 1e7 for coord in bbox]
        offset, length = struct.unpack_from("<2Q", archive, 24)
        (layer,) = json.loads(gzip.decompress(archive[offset : offset + length]))[
            "vector_layers"
        ]
        assert (layer["id"], tuple(layer["fields"])) == (
            "addresses",
            ADDRESS_ATTRIBUTES,
        )
        assert all(
            (meta["minzoom"], meta["maxzoom"]) == (min_zoom, max_zoom)
            for meta in (entry, layer)
        )
        assert entry["bounds"] == bbox and (min_zoom, max_zoom) in [
            (0, split_zoom - 1),
            (split_zoom, 14),
        ]

        byte_ranges = decode.read_tile_index(archive)
        for (z, x, y), row in index.items():
            nw_tile = decode.point_to_tile((west, north), z)
            se_tile = decode.point_to_tile((east, south), z)
            if (
                min_zoom <= z <= max_zoom
                and nw_tile[0] <= x <= se_tile[0]
                and nw_tile[1] <= y <= se_tile[1]
            ):
                offset, length = byte_ranges.pop(row["tile_id"])
                assert (row["byte_offset"], row["byte_length"]) == (offset, length)
                assert row["archive"] == entry["file"]
                actual[z, x, y] = row | {
                    "mvt": gzip.decompress(archive[offset : offset + length])
                }
        assert not byte_ranges
    assert_tiles_match_addresses(actual, awkward_dir)


def test_archive_with_multiple_leaf_directories_round_trips(spark, tmp_path):
    coords_df = spark.range(0, 30_000, 3).selectExpr(
        "8 z", "int(id % 256) x", "int(id div 256) y"
    )
    tiles_df = coords_df.select("*", tile_id()).selectExpr(
        "*", "binary(string(tile_id)) AS mvt"
    )
    write_maps(tiles_df, tmp_path.as_uri(), LayerSpec("numbers", {}), split_zoom=9)
    file = tmp_path / "data/overview.pmtiles"
    archive = file.read_bytes()
    expected = sorted(tiles_df.collect())
    byte_ranges = decode.read_tile_index(archive).items()
    payloads = {
        i: gzip.decompress(archive[offset : offset + length])
        for i, (offset, length) in byte_ranges
    }
    assert payloads == {row.tile_id: row.mvt for row in expected}
    actual_df = read_pmtiles(spark.createDataFrame([(file.as_uri(),)], "path string"))
    assert sorted(actual_df.drop("path").collect()) == expected


def test_boundary_tiles_match_address_counts_and_containment(spark, data_dir):
    rows = list(addresses_of(data_dir).values())
    address_counts = Counter(row["codice_istat"] for row in rows)
    flagged_counts = Counter(row["codice_istat"] for row in rows if row["flagged"])
    outlines = defaultdict(list)
    for key, tile in collect_by_key(
        tiles.build_boundary_tiles(spark, data_dir), "z", "x", "y"
    ).items():
        for rings, tags in decode.decode_tile_features(
            tile["mvt"], "municipalities", 3
        ):
            code = tags.get("codice_istat", "none")
            x1, y1, x2, y2 = plane.edges_of(rings[:1]).T
            assert (x1 * y2 - x2 * y1).sum() > 0
            assert all(
                -64 <= value <= 4160
                for ring in rings
                for pixel in ring
                for value in pixel
            )
            assert (tags["address_count"], tags["flagged_count"]) == (
                address_counts[code],
                flagged_counts[code],
            )
            outlines[(*key, code)].append(plane.edges_of(rings))
    assert {key[0] for key in outlines} == set(range(5, 13))

    codes_with_polygon = {
        s["codice_istat"] for s in shapes_of(data_dir).values() if len(s["edges"]) > 2
    }
    for row in rows:
        if decode.is_mappable(row["point"]) and row[
            "codice_istat"
        ] in codes_with_polygon - {None}:
            x, y = decode.point_to_tile(row["point"], 24)
            municipality_outlines = outlines[12, x >> 12, y >> 12, row["codice_istat"]]
            offsets_px = (
                plane.offset_m(edges, (x % 4096, y % 4096)) / 111_000
                for edges in municipality_outlines
            )
            if row["offset"] == 0 or row["flagged"]:
                assert (min(offsets_px, default=99) > 3) == row["flagged"]


def test_thinning_samples_uniformly_up_to_tile_limit(spark, sample_dir):
    min_zooms = dict(tiles.thin_tile_points(spark, sample_dir).collect())
    rows = addresses_of(sample_dir)
    points = {
        i: row["point"] for i, row in rows.items() if decode.is_mappable(row["point"])
    }
    assert set(min_zooms) == set(points) and max(min_zooms.values()) == 14
    for z in range(14):
        total_counts = Counter(
            decode.point_to_tile(point, z) for point in points.values()
        )
        visible_counts = Counter(
            decode.point_to_tile(point, z)
            for i, point in points.items()
            if min_zooms[i] <= z
        )
        assert visible_counts == {
            tile: min(count, 500) for tile, count in total_counts.items()
        }
    assert mean(i for i in min_zooms if min_zooms[i] == 0) == pytest.approx(
        mean(min_zooms), rel=0.1
    )
