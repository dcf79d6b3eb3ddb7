"""Tests for query plans and for the large-data and skew code paths, triggered with low thresholds."""

import random
from collections import defaultdict
from itertools import combinations, pairwise
from statistics import median

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, shiftright, spark_partition_id, when

from doorstep.functions.hilbert import hilbert_index
from doorstep.operators import coverage, curve, graphs, ordering
from doorstep.operators.gaps import near_pairs
from doorstep.operators.joins import BlockJoin, BlockSize, attach, broadcast_if_small
from doorstep.operators.polygon_tiles import build_polygon_features
from doorstep.operators.spatial_join import ShapePairs
from doorstep.operators.validation import BROADCAST_SETTING, Boundaries
from doorstep.plain_sql import load_statements
from doorstep.plans import addresses, layout, quality
from doorstep.sources.register import Register
from tests.support import decode, plane
from tests.support.build import box, polygon
from tests.support.compare import assert_same_rows, collect_rows, run_sql

SMALL_BLOCKS = BlockSize(rows=100, bytes=20_000)
POINTS_SCHEMA = "row_id bigint, longitude double, latitude double"


@pytest.fixture
def like_a_cluster(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def generate_skewed_points(seed: int, count: int) -> list[tuple]:
    """Generate points with about a third at the origin, a third clustered near it and the rest sparse."""
    rng = random.Random(seed)
    std_devs = (rng.choice([0, 0.0001, 0.004]) for _ in range(count))
    coords = ([round(rng.gauss(0, std_dev), 5) for _ in "xy"] for std_dev in std_devs)
    return [(i, *coord) for i, coord in enumerate(coords)]


def brute_force_clusters(points: list[tuple]) -> set[tuple]:
    ids = np.array([row[0] for row in points])
    coords = np.array([complex(*row[1:]) for row in points])
    edges = (
        (ids[i], neighbor_id)
        for i, coord in enumerate(coords)
        for neighbor_id in ids[:i][np.abs(coords[:i] - coord) * 111_000 < 50 + 1e-6]
    )
    clusters = [(members, min(members)) for members in plane.groups(ids, edges)]
    return {
        (i, cluster_id, len(members))
        for members, cluster_id in clusters
        for i in members
    }


@pytest.mark.parametrize(
    "method", ["with_offset", "with_containment", "with_edge_distance"]
)
def test_boundary_index_matches_with_and_without_broadcast(
    spark, awkward_dir, like_a_cluster, settings, method
):
    register = Register(spark, awkward_dir)
    addresses_df = register.addresses().select("codice_istat", "longitude", "latitude")
    expected = collect_rows(getattr(register.boundaries, method)(addresses_df))
    settings({BROADCAST_SETTING: "0"})
    for block_bytes in (1 << 24, 200):
        index = Boundaries(register.table("boundary_shapes"), block_bytes=block_bytes)
        assert_same_rows(collect_rows(getattr(index, method)(addresses_df)), expected)


@pytest.mark.parametrize(
    "job", [addresses.validate_against_boundaries, addresses.publish_addresses]
)
def test_boundaries_too_large_to_broadcast(
    spark, data_dir, like_a_cluster, settings, job
):
    settings({BROADCAST_SETTING: "0"})
    assert_same_rows(
        collect_rows(job(spark, data_dir)),
        run_sql(data_dir, load_statements()[job.__name__]),
    )


def test_detects_gaps_next_to_many_overlapping_shapes(spark, like_a_cluster):
    squares = [
        box(i / 4_096, i / 4_096, 1 + i / 4_096, 1 + i / 4_096) for i in range(300)
    ]
    squares.append(box(-1, 0, -6.5 / 4_096, 1))
    rows = [(i, f"{i:06d}", polygon(square)) for i, square in enumerate(squares)]
    shapes_df = spark.createDataFrame(
        rows, "shape_id bigint, codice_istat string, geometry binary"
    )
    gaps_df = near_pairs(ShapePairs(shapes_df)).select(
        "shape_a", "shape_b", "gap_deg", "mid_latitude"
    )
    assert sorted(gaps_df.collect()) == [
        (i, 300, (6.5 + i) / 4_096, i / 4_096) for i in (0, 1)
    ]


def test_large_polygon_is_tiled_across_partitions(spark):
    square = polygon(box(10, 40, 13, 43))
    shape_df = spark.createDataFrame([(1, square)], "shape_id int, geometry binary")
    features = (
        build_polygon_features(shape_df, [], 12, 12)
        .select("x", "y", spark_partition_id())
        .collect()
    )
    (west, north), (east, south) = decode.point_to_tile(
        (10, 43), 12
    ), decode.point_to_tile((13, 40), 12)
    expected = [(x, y) for x in range(west, east + 1) for y in range(north, south + 1)]
    assert (
        sorted(row[:2] for row in features) == expected
        and len({row[2] for row in features}) > 2
    )


@pytest.mark.parametrize("sorted_locally", [0, 10**6])
def test_partitions_are_balanced_with_local_or_distributed_sample_sort(
    spark, monkeypatch, sorted_locally
):
    monkeypatch.setattr(curve, "_SORTED_LOCALLY", sorted_locally)
    points_df = spark.range(40_000).selectExpr(
        "id AS row_id",
        "id % 3 AS part",
        "if(id % 2 = 0, 0d, id / 1e3) longitude",
        "1d latitude",
    )
    partitioned_df = curve.partition_by_hilbert_index(
        points_df, points_df, 40_000, within=["part"]
    )
    parts, partition_ids = (
        partitioned_df.select("part", spark_partition_id())
        .toArrow()
        .to_pydict()
        .values()
    )
    assert parts == sorted(parts)
    assert np.bincount(partition_ids).tolist() == pytest.approx([10_000] * 4, rel=0.2)


def test_hot_key_is_split_into_bounded_blocks(spark):
    skewed_df = spark.range(30_000).withColumn(
        "key", when(col("id") % 3 > 0, col("id") % 500)
    )
    block_join = BlockJoin(
        skewed_df, spark.range(500).toDF("key"), "key", lit(1), BlockSize(rows=500)
    )
    sizes = block_join.apply(
        lambda left, _: pa.table({"size": [len(left)]}), "size bigint"
    ).collect()
    assert sum(size for (size,) in sizes) == 30_000 and max(sizes)[0] < 3_000


def test_hot_key_triggers_aqe_skew_join(spark, like_a_cluster, settings, capsys):
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    skewed_df = spark.range(60_000).withColumn(
        "key", when(col("id") % 2 > 0, col("id") % 997)
    )
    joined_df = attach(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert sum(row["count"] == 30_000 for row in joined_df.collect()) == 30_000
    assert "skew=true" in get_query_plan(joined_df, capsys)


@pytest.mark.parametrize(("limit", "broadcast"), [(100_000, True), (100, False)])
def test_broadcasts_only_within_size_limit(
    spark, like_a_cluster, capsys, limit, broadcast
):
    joined_df = spark.range(9).join(broadcast_if_small(spark.range(99), limit), "id")
    assert ("BroadcastHashJoin" in get_query_plan(joined_df, capsys)) == broadcast


def test_row_index_is_dense_across_partitions(spark, like_a_cluster):
    values = random.Random(1).sample(range(10**6), 2_000)
    df = spark.createDataFrame([(value,) for value in values], "value int")
    indexed_df = ordering.with_row_index(df, ["value"], "index")
    assert indexed_df.rdd.getNumPartitions() > 1
    assert sorted(indexed_df.select("index", "value").collect()) == list(
        enumerate(sorted(values))
    )


def test_medians_of_large_groups_are_exact(spark, like_a_cluster):
    rng = random.Random(2)
    sizes = 1, 4, 51, 60, 500
    groups = {size: [float(rng.randrange(40)) for _ in range(size)] for size in sizes}
    rows = [(size, value) for size, values in groups.items() for value in values]
    df = spark.createDataFrame(rows, "key int, value double")
    actual = (
        ordering.GroupMedians(df, ["key"], task_rows=50)
        .add(df, middle="value")
        .collect()
    )
    expected = [(size, value, size, median(groups[size])) for size, value in rows]
    assert sorted(actual) == sorted(expected)


def test_connected_components_merge_across_partitions(spark, like_a_cluster):
    rng = random.Random(3)
    edges = list(pairwise(rng.sample(range(-300, 300), 600)))
    edges += [(1_000, leaf) for leaf in range(1_000, 1_400)]
    edges += [tuple(rng.sample(range(2_000, 2_500), 2)) for _ in range(250)]
    actual = defaultdict(set)
    edges_df = spark.createDataFrame(edges, "a bigint, b bigint")
    for node, component in graphs.connected_components(
        edges_df, task_links=150
    ).collect():
        actual[component].add(node)
    expected = plane.groups({node for edge in edges for node in edge}, edges)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_propagation_matches_sequential_updates(spark, like_a_cluster):
    rng = random.Random(4)
    random_pairs = (tuple(sorted(rng.sample(range(300), 2))) for _ in range(300))
    pairs = {*pairwise(range(300)), *random_pairs}
    edges = [(a, b, rng.randrange(9)) for a, b in sorted(pairs)]
    expected = dict(enumerate(range(300)))
    values_df = spark.createDataFrame(expected.items(), "node int, value int")

    def update_value(target_value: int, source_value: int, weight: int) -> int:
        return (31 * target_value + source_value + weight) % 10_007

    for a, b, weight in edges:
        expected[b] = update_value(expected[b], expected[a], weight)
    edges_df = spark.createDataFrame(edges, "source int, target int, weight int")
    assert (
        dict(
            graphs.propagate_in_order(
                edges_df, values_df, update_value, task_nodes=20
            ).collect()
        )
        == expected
    )


def test_shortest_path_lengths_on_junction_chain(spark):
    memberships = [
        (node, junction)
        for junction in range(0, 14, 2)
        for node in range(junction, junction + 3)
    ]
    pairs = list(combinations(range(16), 2))
    actual_df = graphs.shortest_path_lengths(
        spark.createDataFrame(pairs, "a int, b int"),
        spark.createDataFrame(memberships, "node int, junction int"),
        limit=5,
    )
    path_lengths = [(a, b, (b + 1) // 2 - a // 2) for a, b in pairs if b < 15]
    assert sorted(actual_df.collect()) == [row for row in path_lengths if row[2] <= 5]


def test_shortest_path_lengths_match_with_and_without_hub_handling(spark):
    rng = random.Random(9)
    memberships = {
        (rng.randrange(80), junction) for junction in range(70) for _ in range(2)
    }
    memberships |= {(node, 0) for node in range(0, 80, 8)} | {
        (1, j) for j in range(1, 70, 7)
    }
    pairs_df = spark.createDataFrame(list(combinations(range(80), 2)), "a int, b int")
    memberships_df = spark.createDataFrame(
        sorted(memberships), "node int, junction int"
    )
    baseline, with_hubs = (
        graphs.shortest_path_lengths(pairs_df, memberships_df, 5, size).collect()
        for size in (99, 6)
    )
    assert sorted(baseline) == sorted(with_hubs) and {row.hops for row in baseline} == {
        1,
        2,
        3,
        4,
        5,
    }


def test_multi_stage_dissolve_preserves_union_area(spark, like_a_cluster):
    rng = random.Random(8)
    corners = [(rng.uniform(-0.3, 0.3), rng.uniform(-0.3, 0.3)) for _ in range(60)]
    triangles = [
        polygon([(x, y), (x + 0.2, y + 0.03), (x + 0.05, y + 0.2)]) for x, y in corners
    ]
    shapes_df = spark.createDataFrame(
        [(1, shape) for shape in triangles], "key int, geometry binary"
    )
    ((_, dissolved),) = coverage.dissolve(shapes_df, "key", task_edges=10).collect()
    areas = plane.areas_by_covering_shapes(
        dict(enumerate(map(plane.edges_of, triangles)))
    )
    assert plane.is_valid(dissolved) and plane.area_of(dissolved) == pytest.approx(
        sum(areas.values())
    )


@pytest.mark.parametrize("order", [1, 4, 6])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, order):
    grid_size = 2**order
    x = col("id") % grid_size
    y = shiftright("id", order)
    path = sorted(
        spark.range(grid_size * grid_size)
        .select(hilbert_index(x, y, order), x, y)
        .collect()
    )
    assert [row[0] for row in path] == list(range(grid_size * grid_size))
    assert (path[0][1:], path[-1][1:]) == ((0, 0), (grid_size - 1, 0))
    assert all(abs(a[1] - b[1]) + abs(a[2] - b[2]) == 1 for a, b in pairwise(path))


def test_validation_uses_single_pruned_scan_without_shuffle(
    spark, sample_dir, settings, capsys
):
    settings({"spark.sql.files.maxPartitionBytes": "32k"})
    plan = get_query_plan(
        addresses.validate_against_boundaries(spark, sample_dir), capsys
    )
    assert "hashpartitioning" not in plan and "odonimo" not in plan
    assert "IsNotNull(coord_x_comune)" in plan
    assert plan.count(") ArrowEvalPython") == 1


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, capsys):
    plan = get_query_plan(quality.worst_addresses(spark, sample_dir), capsys)
    assert "row_number(), 10, Partial" in plan


def test_bbox_filter_is_pushed_down_to_scan(spark, sample_dir, capsys):
    plan = get_query_plan(layout.extract_window(spark, sample_dir), capsys)
    assert "GreaterThanOrEqual(bbox.xmax,12.55)" in plan
    assert "LessThanOrEqual(bbox.ymin,41.72)" in plan
