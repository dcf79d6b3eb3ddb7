"""Check that memory use per process, task and Python call stays bounded as tables grow."""

import gzip
import json
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length, lit, spark_partition_id

from doorstep.batches import to_list_array, map_batches
from doorstep.functions import shapes, stretches
from doorstep.geometry.validity import even_odd_polygons
from doorstep.operators import coverage, gaps, publishing, tiling, vector_tiles
from doorstep.operators.shapes import with_bbox
from doorstep.operators.validation import BROADCAST_SETTING, Boundaries
from doorstep.operators.validity import screen_validity
from doorstep.plans import (
    boundaries,
    changes,
    corrections,
    geocoding,
    profiling,
    refresh,
)
from doorstep.sinks import geoparquet, pmtiles
from tests.support.build import (
    address,
    box,
    line,
    polygon,
    make_shapefile,
    write_tables,
    make_zip,
)


@pytest.fixture
def staged_plans(spark, monkeypatch, capsys):
    """Return a callable that gives the query plans of all DataFrames checkpointed so far."""
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def explain_and_checkpoint(df):
        df.explain("formatted")
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", explain_and_checkpoint)
    return lambda: capsys.readouterr().out


@pytest.fixture
def two_neighbours(tmp_path) -> str:
    """Write input tables with a boundary archive of two squares 20 metres apart."""
    records = [
        (code, "Square", [box(west, 4_600_000, west + 1_000, 4_601_000)[::-1]])
        for code, west in (("001001", 500_000), ("001002", 501_020))
    ]
    archives = [(1, "squares.zip", make_zip(make_shapefile("Com", records)))]
    return write_tables(
        tmp_path, boundary_archives=archives, region_codes=[("NORD", 1, "Nord")]
    )


def find_broadcast_geometry_columns(plans: str) -> list[str]:
    assert "copy_of#" in plans
    broadcast_inputs = " ".join(re.findall(r"\) BroadcastExchange\nInput (.*)", plans))
    return re.findall(r"\b(box|path_.|geometry_.|copy_.|shape_.)#", broadcast_inputs)


def test_build_boundaries_does_not_broadcast_geometry(
    spark, two_neighbours, staged_plans
):
    boundaries_df = boundaries.build_boundaries(spark, two_neighbours)
    assert sorted(boundaries_df.select("record_no", "gap_count").collect()) == [
        (1, 0),
        (2, 1),
    ]
    assert find_broadcast_geometry_columns(staged_plans()) == []


def test_run_workflow_does_not_broadcast_geometry(spark, two_neighbours, staged_plans):
    assert ("boundaries", 2, 2) in refresh.run_workflow(spark, two_neighbours).collect()
    assert find_broadcast_geometry_columns(staged_plans()) == []


def test_refresh_all_outputs_does_not_broadcast_geometry(
    spark, two_neighbours, staged_plans
):
    counts = refresh.refresh_all_outputs(spark, two_neighbours).collect()
    assert (1, "boundaries", 2, 2) in counts and (2, "boundaries", 0, 2) in counts
    assert find_broadcast_geometry_columns(staged_plans()) == []


@pytest.fixture
def in_little_memory(spark, monkeypatch):
    """Call an Arrow UDF as a worker would and assert peak memory is under twice the input size."""
    monkeypatch.setattr(F, "arrow_udf", lambda func, _: func)

    def call_udf(func, *arrays: pa.Array) -> pa.Array:
        tracemalloc.start()
        try:
            result = func(*arrays)
            _, peak_bytes = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
        assert peak_bytes < 2 * sum(array.nbytes for array in arrays)
        assert len(result) == len(arrays[0])
        for index in (0, len(result) // 3, len(result) - 1):
            assert result[index] == func(*(array.take([index]) for array in arrays))[0]
        return result

    return call_udf


def make_tile_batch(tiles: int, features: int, commands: int) -> list[pa.Array]:
    feature_ids = np.arange(tiles * features)
    command_values = np.arange(len(feature_ids) * commands, dtype=np.int32) % 8_191
    feature_structs = pa.StructArray.from_arrays(
        [
            to_list_array([commands] * len(feature_ids), pa.array(command_values)),
            pa.StructArray.from_arrays(
                [feature_ids, feature_ids % 7], ["serial", "kind"]
            ),
            np.ones_like(feature_ids),
        ],
        ["commands", "tags", "copies"],
    )
    features_by_tile = to_list_array([features] * tiles, feature_structs)
    return [
        features_by_tile,
        pa.nulls(tiles, pa.binary()),
        pa.repeat(1, tiles),
        pa.repeat(b"", tiles),
    ]


def test_encoding_large_polygon_tile_uses_bounded_memory(in_little_memory):
    in_little_memory(
        vector_tiles._encode_tile,
        *make_tile_batch(tiles=1, features=20_000, commands=200),
    )


def test_encoding_many_point_tiles_uses_bounded_memory(in_little_memory):
    in_little_memory(
        vector_tiles._encode_tile, *make_tile_batch(tiles=800, features=500, commands=3)
    )


@pytest.fixture(scope="module")
def circles() -> pa.Array:
    """Return 16 MB of distinct circular polygons as WKB."""
    ring = np.exp(2j * np.pi * (np.arange(201) % 200) / 200)
    wkb_header = polygon([(0, 0)] * len(ring))[: -ring.nbytes]
    return pa.array([wkb_header + (ring + 3 * i).tobytes() for i in range(5_000)])


def test_ring_orientation_uses_bounded_memory(in_little_memory, circles):
    assert in_little_memory(shapes.interior_on_left, circles) == circles


@pytest.fixture
def one_street(tmp_path) -> str:
    """Write a street of 100 houses with six entrances each, the last of which has no coordinates."""
    rows = []
    for row_id in range(600):
        house, entrance = divmod(row_id, 6)
        point = (12 + house / 128, 42.0) if entrance < 5 else ()
        id_fields = {"progressivo_nazionale": "1", "progressivo_accesso": str(row_id)}
        rows.append(
            address(row_id, "001001", *point, civico=str(house + 1), **id_fields)
        )
    return write_tables(
        tmp_path,
        address_rows=rows,
        address_reissues=[line(1, 3, "001001", progressivo_accesso="0")],
        boundary_shapes=[(1, "001001", "Square", polygon(box(11, 41, 14, 43)))],
    )


@pytest.fixture
def in_small_tasks(spark, settings, one_street):
    """Run a job on `one_street` at 75 rows per task and assert a stage has at least eight tasks."""
    settings({"spark.doorstep.taskRows": "75", "spark.sql.shuffle.partitions": "1"})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def run_job(job) -> list:
        sc.setLocalProperty("spark.jobGroup.id", one_street)
        try:
            rows = job(spark, one_street).collect()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(one_street))
        stages = (
            tracker.getStageInfo(stage_id)
            for job_info in job_infos
            for stage_id in job_info.stageIds
        )
        assert max(stage.numTasks for stage in stages if stage) >= 8
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1"
        assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
        return rows

    return run_job


def test_correction_task_count_scales_with_rows(in_small_tasks):
    rows = in_small_tasks(corrections.build_corrected_register)
    assert sorted((row.row_id, row.point_source, row.longitude) for row in rows) == [
        (i, "confirmed" if i % 6 < 5 else "same_number", 12 + i // 6 / 128)
        for i in range(600)
    ]


def test_row_bucket_join_keeps_adjacent_rows_in_one_partition(spark, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            **corrections._SUBSET_COPARTITION_CONF,
        }
    )
    left_df, right_df = (spark.range(0, 1_000, step).toDF("row_id") for step in (1, 2))
    joined_df = corrections._join_by_row_bucket(left_df, right_df).select(
        "row_id", spark_partition_id()
    )
    row_ids, partition_ids = zip(*joined_df.collect())
    assert sorted(row_ids) == list(range(0, 1_000, 2)) and len(set(partition_ids)) == 1


def test_shape_measures_use_bounded_memory(in_little_memory, circles):
    areas = in_little_memory(shapes.measures, circles).field("area_deg2")
    assert np.allclose(areas, np.pi, rtol=0.001)


def test_stored_boundary_index_uses_small_blocks(
    spark, settings, circles, tmp_path, monkeypatch
):
    settings({BROADCAST_SETTING: "0"})
    blocks_dir = tmp_path / "blocks"
    monkeypatch.setattr(
        "doorstep.operators.validation.fresh_folder", lambda *_: str(blocks_dir)
    )
    table = pa.table({"key": range(len(circles)), "geometry": circles})
    index = Boundaries(spark.createDataFrame(table), "key")
    centres_df = spark.range(len(circles)).selectExpr(
        "id key", "3d * id longitude", "0d latitude"
    )
    assert index.with_containment(centres_df).filter("inside").count() == len(circles)
    block_sizes_df = (
        spark.read.parquet(str(blocks_dir))
        .groupBy("block")
        .agg(F.sum(length("geometry")))
    )
    assert max(size for _, size in block_sizes_df.collect()) < 3 << 20


def test_profiling_task_count_scales_with_rows(in_small_tasks):
    rows = in_small_tasks(profiling.profile_address_columns)
    assert ("NORD", "civico", 600, 0, 0, 100, 3) in rows and len(rows) == 18


def test_to_stretches_uses_bounded_memory(in_little_memory, circles):
    counts = in_little_memory(stretches.to_stretches, circles).value_lengths()
    assert counts.unique().to_pylist() == [13]


def test_to_polygons_uses_bounded_memory(in_little_memory, circles):
    vertices = in_little_memory(shapes.to_polygons, circles).flatten(recursive=True)
    assert len(vertices) == 201 * len(circles)


def test_interpolation_task_count_scales_with_rows(in_small_tasks):
    assert sorted(in_small_tasks(geocoding.interpolate_coordinates)) == [
        (6 * house + 5, "same_number", 12 + house / 128, 42.0) for house in range(100)
    ]


def test_upsert_task_count_scales_with_rows(in_small_tasks):
    rows = in_small_tasks(changes.upsert_addresses)
    assert sorted(row.merge_action for row in rows) == ["kept"] * 599 + ["updated"]


def test_udfs_set_arrow_batch_limit_unless_already_configured(spark, settings):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    settings({conf_key: "1m"})
    shapes.from_polygons("polygons")
    assert spark.conf.get(conf_key) == "1m"
    spark.conf.unset(conf_key)
    shapes.from_polygons("polygons")
    assert spark.conf.get(conf_key) == "8m"


def test_stacked_points_task_count_scales_with_rows(in_small_tasks):
    assert sorted(in_small_tasks(profiling.find_stacked_points)) == [
        ("001001", 12 + house / 128, 42.0, 5, 5, 1) for house in range(100)
    ]


def test_map_batches_limits_batch_size_for_large_values(spark):
    def measure_batch_sizes(batches):
        yield pa.record_batch({"size": [batch.nbytes for batch in batches]})

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    values_df = spark.range(100, 400, numPartitions=1).selectExpr(
        "repeat(string(id), 30000)"
    )
    assert (
        max(map_batches(values_df, measure_batch_sizes, "size bigint").collect()).size
        < 9 << 20
    )


@pytest.fixture
def forty_datasets(spark, tmp_path) -> refresh.RefreshPipeline:
    """Return a pipeline whose dataset N has N addresses and a map index reporting 2 * N tiles."""
    for dataset_id in range(40):
        addresses_dir, maps_dir = (
            tmp_path / f"dataset_{kind}/current/dataset_id={dataset_id}"
            for kind in ("addresses", "maps")
        )
        addresses_dir.mkdir(parents=True)
        maps_dir.mkdir(parents=True)
        pq.write_table(
            pa.table({"civico": pa.repeat("1", dataset_id)}),
            addresses_dir / "part-0.parquet",
        )
        index = {
            "archives": [{"file": "overview.pmtiles", "tile_count": 2 * dataset_id}]
        }
        (maps_dir / "map.json").write_text(json.dumps(index))
    return refresh.RefreshPipeline(spark, tmp_path, tmp_path)


def test_stored_outputs_are_counted_without_full_file_listing(forty_datasets):
    archives_df = forty_datasets.map_archives()
    maps_dir = forty_datasets.maps.current
    assert archives_df.inputFiles() == []
    assert sorted(archives_df.collect()) == [
        (i, f"{maps_dir}/dataset_id={i}/overview.pmtiles", 2 * i) for i in range(40)
    ]
    assert forty_datasets.addresses.row_count() == sum(range(40))


def test_partition_discovery_uses_default_parallelism(spark, forty_datasets):
    sc = spark.sparkContext
    next_job_id = sc._jsc.sc().dagScheduler().numTotalJobs()
    assert forty_datasets.addresses.read("civico string").count() == sum(range(40))
    (listing_stage_id,) = sc.statusTracker().getJobInfo(next_job_id).stageIds
    assert (
        sc.statusTracker().getStageInfo(listing_stage_id).numTasks
        == sc.defaultParallelism
    )


def test_reading_few_rebuilt_datasets_lists_only_their_partitions(
    spark, forty_datasets, monkeypatch
):
    rebuilt_ids_df = spark.range(2, 5).toDF("dataset_id")
    by_path_df = publishing.read_current_addresses(
        forty_datasets.addresses, rebuilt_ids_df
    )
    assert len(by_path_df.inputFiles()) == 3
    assert publishing.read_current_addresses(
        forty_datasets.addresses, rebuilt_ids_df.limit(0)
    ).isEmpty()

    monkeypatch.setattr(publishing, "_NAMED_FOLDERS", 2)
    by_join_df = publishing.read_current_addresses(
        forty_datasets.addresses, rebuilt_ids_df
    )
    assert by_path_df.dtypes == by_join_df.dtypes
    for df in (by_path_df, by_join_df):
        assert dict(df.groupBy("dataset_id").count().collect()) == {2: 2, 3: 3, 4: 4}


@pytest.fixture
def python_input_limit(spark, monkeypatch):
    """Make Python workers fail when a batch or a single binary value exceeds a given byte limit."""
    df_class = type(spark.range(0))
    arrow_udf = F.arrow_udf
    map_in_arrow = df_class.mapInArrow

    def set_limits(batch_bytes: float = np.inf, value_bytes: float = np.inf) -> None:
        def check_sizes(arrays):
            values = (
                v
                for a in arrays
                if a.type == pa.binary()
                for v in a.drop_null().to_pylist()
            )
            largest_value_bytes = max(map(len, values), default=0)
            if (
                sum(array.nbytes for array in arrays) > batch_bytes
                or largest_value_bytes > value_bytes
            ):
                raise MemoryError("too many bytes at once")
            return arrays

        def limited_arrow_udf(func, return_type):
            return arrow_udf(lambda *arrays: func(*check_sizes(arrays)), return_type)

        def limited_map_in_arrow(df, func, schema):
            def process_batches(batches):
                return func(batch for batch in batches if check_sizes(batch.columns))

            return map_in_arrow(df, process_batches, schema)

        monkeypatch.setattr(F, "arrow_udf", limited_arrow_udf)
        monkeypatch.setattr(df_class, "mapInArrow", limited_map_in_arrow)

    return set_limits


def test_dense_tile_is_not_passed_to_python_as_single_value(spark, python_input_limit):
    python_input_limit(value_bytes=10_000)
    tile_exprs = "0 z", "0 x", "0 y"
    features_df = spark.range(2_000).selectExpr(
        *tile_exprs, "array(9, 2 * id, 0) commands", "id < 7 marked"
    )
    tile_sizes_df = spark.range(1).selectExpr(*tile_exprs, "2000L feature_count")
    (row,) = vector_tiles.encode_vector_tiles(
        features_df, tile_sizes_df, "a", 1, ["marked"], 100
    ).collect()
    assert len(row.mvt) > 10_000 and vector_tiles.count_features(row.mvt, "marked") == (
        2_000,
        7,
    )


def test_large_tiles_are_archived_in_chunks(
    spark, python_input_limit, settings, tmp_path
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    python_input_limit(value_bytes=1.1 * 2**20)
    # Random bytes suffice because the archive writer treats payloads as opaque.
    payloads = [
        np.random.default_rng(1).bytes(size) for size in (3_500_000, 0, 2 << 20, 10)
    ]
    rows = [(1, i // 2, i % 2, i + 1, payload) for i, payload in enumerate(payloads)]
    tiles_df = spark.createDataFrame(
        rows, "z int, x int, y int, tile_id bigint, mvt binary"
    )
    index_df = pmtiles.write_maps(tiles_df, tmp_path.as_uri(), tiling.ADDRESS_LAYER)
    byte_ranges = (
        index_df.orderBy("tile_id").select("byte_offset", "byte_length").collect()
    )
    archive = (tmp_path / "data/overview.pmtiles").read_bytes()
    assert [
        gzip.decompress(archive[offset : offset + size]) for offset, size in byte_ranges
    ] == payloads


@pytest.fixture
def many_circles(spark, circles, python_input_limit):
    """Return 3 MB of boundaries in one partition, with worker batches limited to under half of that."""
    ids = range(1_000)
    codes = [f"{i:06d}" for i in ids]
    table = pa.table(
        {"shape_id": ids, "codice_istat": codes, "geometry": circles[: len(ids)]}
    )
    python_input_limit(batch_bytes=1.25 * 2**20)
    return spark.createDataFrame(table).repartition(1)


def test_shapes_are_dissolved_in_small_batches(many_circles):
    dissolved_df = coverage.dissolve(
        many_circles.withColumn("key", col("shape_id") % 100), "key"
    )
    counts_df = dissolved_df.select(
        shapes.measures("geometry")["polygon_count"].alias("count"), "key"
    )
    assert (
        counts_df.filter("key = 3").collect() == [(10, 3)]
        and dissolved_df.count() == 100
    )


def test_polygonizing_large_ring_uses_bounded_memory():
    ring = np.exp(2j * np.pi * np.arange(100_000) / 100_000)
    tracemalloc.start()
    try:
        ((shell,),) = even_odd_polygons([ring])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        np.array_equal(np.sort(shell), np.sort(ring)) and peak_bytes < 30 * ring.nbytes
    )


def test_shapes_are_written_in_small_batches_and_row_groups(many_circles, tmp_path):
    repeated_df = many_circles.withColumn("copy", explode(lit([1, 2, 3])))
    assert (
        geoparquet.write_geoparquet(with_bbox(repeated_df), tmp_path).read().count()
        == 3_000
    )
    (footer,) = map(pq.read_metadata, tmp_path.glob("data/*.parquet"))
    row_groups = map(footer.row_group, range(footer.num_row_groups))
    assert max(group.num_rows for group in row_groups) < 1_400


@pytest.fixture
def circles_in_pairs(spark, python_input_limit) -> tuple:
    """Return 300 circle pairs 0.001 degrees apart and an empty sea-pair table, and limit batch size."""
    ring = np.exp(2j * np.pi * (np.arange(201) % 200) / 200)
    wkb_header = polygon([(0, 0)] * len(ring))[: -ring.nbytes]
    geometries = (
        wkb_header + (ring + 5 * (i // 2) + 2.001 * (i % 2)).tobytes()
        for i in range(600)
    )
    rows = [(i, f"{i:06d}", geometry) for i, geometry in enumerate(geometries)]
    df = spark.createDataFrame(
        rows, "shape_id bigint, codice_istat string, geometry binary"
    )
    python_input_limit(batch_bytes=1.25 * 2**20)
    return df.repartition(1), spark.createDataFrame(
        [], "istat_a string, istat_b string"
    )


def test_gaps_are_detected_in_small_batches(circles_in_pairs):
    gaps_df = gaps.open_gaps(*circles_in_pairs).select("shape_a", "shape_b")
    assert sorted(gaps_df.collect()) == [(i, i + 1) for i in range(0, 600, 2)]


def test_validity_is_screened_in_small_batches(many_circles):
    assert dict(screen_validity(many_circles).collect()) == dict.fromkeys(
        range(1_000), False
    )


def test_boundary_editions_are_compared_in_small_batches(
    spark, circles, python_input_limit, tmp_path
):
    old_rows = [
        (i, f"{i:06d}", "Circle", shape)
        for i, shape in enumerate(circles[:2_000].to_pylist())
    ]
    python_input_limit(batch_bytes=1.25 * 2**20)
    diff_df = boundaries.diff_boundary_editions(
        spark, write_tables(tmp_path, boundary_shapes=old_rows)
    )
    assert sorted(diff_df.collect()) == [
        (code, "old_only", None, True) for _, code, _, _ in old_rows
    ]


def test_gaps_are_closed_and_remeasured_in_small_batches(circles_in_pairs, settings):
    settings({"spark.sql.shuffle.partitions": "1"})
    closed_df, report_df = gaps.close_gaps(*circles_in_pairs)
    counts_df = closed_df.select("shape_id", "gap_count", "gaps_left")
    assert sorted(counts_df.collect()) == [(i, i % 2, 0) for i in range(600)]
    assert report_df.filter("after_m = 0").count() == 300
