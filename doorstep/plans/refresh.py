"""Scheduled refresh: rebuild datasets with a newer release, then update their release markers."""

from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    from_json,
    inline,
    isnull,
    lit,
    when,
    zeroifnull,
)

from doorstep.functions.columns import sums, expand_struct
from doorstep.functions.mercator import DETAIL_ZOOM, TILE_COLUMNS
from doorstep.operators.joins import prevent_broadcast, union_by_name
from doorstep.operators.publishing import (
    DATASET_ADDRESSES_SCHEMA,
    read_current_addresses,
    publish_datasets,
)
from doorstep.operators.releases import (
    compare_with_markers,
    update_release_markers,
    resolve_source_sets,
)
from doorstep.operators.tiling import (
    ADDRESS_LAYER,
    address_tiles,
    aggregate_tile_pyramid,
)
from doorstep.plans.boundaries import build_boundaries
from doorstep.plans.lookup import build_lookup, load_or_create_lookup
from doorstep.schema import TABLE_SCHEMAS
from doorstep.session import run_concurrently, resolve_output_folder, stage, stage_table
from doorstep.sinks.datasets import VersionedDatasetStore
from doorstep.sinks.lookup import LOOKUP_FILE
from doorstep.sinks.output import Output
from doorstep.sinks.pmtiles import MAP_INDEX_FILE, write_map_index, write_maps
from doorstep.sources.geoparquet import read_geoparquet
from doorstep.sources.lookup import read_json_lookup
from doorstep.sources.pmtiles import feature_counts, read_pmtiles
from doorstep.sources.register import Register

_COUNT_COLUMNS = ("address_count", "flagged_count", "tile_count")


class RefreshPipeline:
    """Incrementally refresh the datasets stored in one output folder.

    Markers are initialised from the ``release_markers`` table and then persisted in the folder;
    dataset options always come from that table. Markers are written last, so an interrupted run is
    safe to retry. The lookup and boundaries default to those in the register and are read only when
    a dataset is due for a rebuild.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        lookup_file: str | None = None,
        shapes: DataFrame | None = None,
    ):
        self.register = Register(spark, data_dir)
        self.folder = resolve_output_folder(spark, output_dir)
        self.addresses = VersionedDatasetStore(spark, self.folder, "dataset_addresses")
        self.maps = VersionedDatasetStore(spark, self.folder, "dataset_maps")
        self._markers = Output(spark, self.folder, "markers")
        self._lookup_file = lookup_file
        self._shapes = shapes

    def markers(self) -> DataFrame:
        input_markers = self.register.table("release_markers")
        if not self._markers.exists():
            return input_markers
        stored_markers = self._markers.read(TABLE_SCHEMAS["release_markers"])
        return (
            input_markers.join(
                stored_markers.selectExpr("dataset_id", "marker AS stored"),
                "dataset_id",
                "full",
            )
            .withColumn("marker", coalesce("stored", "marker"))
            .drop("stored")
        )

    def map_archives(self) -> DataFrame:
        """Return ``dataset_id``, ``path`` and ``tile_count`` for each archive in the map indexes."""
        index = from_json(
            "text", "archives array<struct<file:string,tile_count:bigint>>"
        )
        archives = self.maps.texts(MAP_INDEX_FILE).select(
            "*", inline(index["archives"])
        )
        path = concat("folder", lit("/"), "file")
        return archives.select("dataset_id", path.alias("path"), "tile_count")

    def run(
        self,
        force: bool | None = None,
        skip_tiles: bool | None = None,
        archives: DataFrame | None = None,
    ) -> DataFrame:
        """Rebuild the due datasets, update their markers and return one row per dataset."""
        outcomes = self.rebuild(force, skip_tiles, archives)
        markers = self.markers()
        built_datasets = outcomes.filter("outcome = 'built'")
        if not built_datasets.isEmpty():
            markers = self._markers.publish(
                update_release_markers(markers, built_datasets)
            )
        markers_after = markers.selectExpr("dataset_id", "marker AS marker_after")
        return outcomes.join(markers_after, "dataset_id", "left")

    def rebuild(
        self,
        force: bool | None = None,
        skip_tiles: bool | None = None,
        archives: DataFrame | None = None,
    ) -> DataFrame:
        """Write addresses and maps for the due datasets without updating their markers.

        ``archives`` selects the downloads to process and defaults to all archives in the register.
        """
        register = self.register
        releases = resolve_source_sets(
            archives or register.table("address_archives"), register.regions
        )
        plan = stage(compare_with_markers(releases, self.markers(), force))
        not_due_outcome = when(col("reason") == "bad_date", "failed").otherwise(
            "skipped"
        )
        if (due_datasets := plan.filter("due")).isEmpty():
            null_counts = (
                lit(None).cast("bigint").alias(name) for name in _COUNT_COLUMNS
            )
            return plan.select(
                "dataset_id",
                "release_date",
                not_due_outcome.alias("outcome"),
                *null_counts,
            )

        archives = archives or register.spread("address_archives")
        shapes = self._shapes or register.optional("boundary_shapes")
        report = publish_datasets(
            archives, due_datasets, self._lookup, shapes, self.addresses
        )
        build_outcome = when(isnull("failure"), "built").otherwise("failed")
        outcome = when(col("due"), build_outcome).otherwise(not_due_outcome)
        outcomes = stage(
            plan.join(report, "dataset_id", "left").withColumn("outcome", outcome)
        )
        should_skip_tiles = col("skip_tiles") if skip_tiles is None else lit(skip_tiles)
        datasets_to_tile = outcomes.filter(
            (col("outcome") == "built") & ~should_skip_tiles
        ).select("dataset_id")
        outcomes = outcomes.join(
            self._write_maps(datasets_to_tile), "dataset_id", "left"
        )
        return stage(
            outcomes.select("dataset_id", "release_date", "outcome", *_COUNT_COLUMNS)
        )

    @cached_property
    def _lookup(self) -> DataFrame:
        return load_or_create_lookup(self.register, self.folder, self._lookup_file)

    def _write_maps(self, datasets: DataFrame) -> DataFrame:
        """Replace the maps of the given datasets and return the ``tile_count`` per dataset."""
        if datasets.isEmpty():
            return datasets.limit(0).withColumn("tile_count", lit(None).cast("bigint"))
        tiles = address_tiles(
            read_current_addresses(self.addresses, datasets), within=["dataset_id"]
        )
        with self.maps.building() as folder:
            written_tiles = write_maps(
                tiles, folder, ADDRESS_LAYER, partition_by="dataset_id"
            )
        self.maps.install(folder, datasets, write_map_index)
        tiles_by_dataset = union_by_name(written_tiles, datasets).groupBy("dataset_id")
        return tiles_by_dataset.agg(count("tile_id").alias("tile_count"))


def refresh_addresses(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    lookup_file: str | None = None,
    force: bool | None = None,
    skip_tiles: bool | None = None,
) -> DataFrame:
    """Rebuild addresses and maps for datasets with a newer release, then update their markers.

    Each dataset's outcome is 'built', 'skipped' or 'failed'. Skipped and failed datasets keep their
    existing outputs and marker. If no dataset is due, no further input is read and nothing is
    written. ``force`` and ``skip_tiles`` override the per-dataset options.
    """
    return RefreshPipeline(spark, data_dir, output_dir, lookup_file).run(
        force, skip_tiles
    )


def publish_web_maps(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    force: bool | None = None,
) -> DataFrame:
    """Refresh the due datasets, then read their new maps back as a web map client would.

    Returns one row per tile found through the map indexes and archive directories. ``detail_count``
    and ``flagged_count`` are the total and out-of-bounds address counts, rolled up from the
    detail-zoom tiles it covers.
    """
    pipeline = RefreshPipeline(spark, data_dir, output_dir)
    tiled_datasets = pipeline.run(force).dropna(subset="tile_count")
    archives = pipeline.map_archives().join(tiled_datasets, "dataset_id", "left_semi")
    counts = expand_struct(feature_counts("mvt", lit("out_of_bounds")))
    tiles = stage_table(read_pmtiles(archives).select("*", counts))
    metrics = {
        "detail_count": col("feature_count"),
        "flagged_count": col("marked_count"),
    }
    detail_tiles = tiles.filter(col("z") == DETAIL_ZOOM).withColumns(metrics)
    totals = aggregate_tile_pyramid(
        detail_tiles, DETAIL_ZOOM, list(metrics), ["dataset_id"]
    )
    join_keys = ["dataset_id", *TILE_COLUMNS]
    tiles_with_totals = tiles.join(prevent_broadcast(totals), join_keys)
    return tiles_with_totals.select(
        *join_keys, "tile_id", *metrics, "feature_count", "mvt"
    )


def resume_refresh(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Simulate a refresh interrupted before its markers are written, then run it twice more.

    Returns each dataset's outcome and stored row count after runs 2 and 3. The retry must not lose
    or duplicate addresses, and the unforced third run rebuilds only undated releases.
    """
    pipeline = RefreshPipeline(spark, data_dir, output_dir)
    pipeline.rebuild(skip_tiles=True)

    def run_and_report(run_no: int, force: bool | None) -> DataFrame:
        outcomes = pipeline.run(force, skip_tiles=True)
        stored_counts = stage(
            pipeline.addresses.read(DATASET_ADDRESSES_SCHEMA)
            .groupBy("dataset_id")
            .count()
        )
        return outcomes.join(stored_counts, "dataset_id", "left").select(
            lit(run_no).alias("run_no"),
            "dataset_id",
            "outcome",
            "marker_after",
            zeroifnull("count").alias("stored_count"),
        )

    return union_by_name(run_and_report(2, force=None), run_and_report(3, force=False))


def refresh_all_outputs(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    force: bool | None = None,
    regenerate_boundaries: bool = False,
    skip_tiles: bool | None = None,
) -> DataFrame:
    """Run the full workflow, then rerun it without ``force`` to check that it is idempotent.

    The second run should write only the lookup and undated datasets, and change no stored count.
    """
    options = {
        "output_dir": resolve_output_folder(spark, output_dir),
        "skip_tiles": skip_tiles,
    }
    first_run = run_workflow(
        spark,
        data_dir,
        force=force,
        regenerate_boundaries=regenerate_boundaries,
        **options,
    )
    second_run = run_workflow(spark, data_dir, force=False, **options)
    return union_by_name(
        first_run.selectExpr("1 AS run_no", "*"),
        second_run.selectExpr("2 AS run_no", "*"),
    )


def run_workflow(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    force: bool | None = None,
    regenerate_boundaries: bool = False,
    skip_tiles: bool | None = None,
) -> DataFrame:
    """Build the lookup, boundaries (if missing or requested), addresses and maps from downloads.

    This is the entry point for scheduled runs. Steps exchange data through their output files.
    Returns, for each output, the number of rows written by this run and stored after it.
    """
    folder = resolve_output_folder(spark, output_dir)
    boundaries = Output(spark, folder, "boundaries")
    needs_boundaries = regenerate_boundaries or not boundaries.exists()
    jobs = [build_lookup, build_boundaries] if needs_boundaries else [build_lookup]
    run_concurrently(
        spark, *(partial(job, spark, data_dir, output_dir=folder) for job in jobs)
    )

    lookup_file = f"{folder}/{LOOKUP_FILE}"
    shapes = read_geoparquet(spark, f"{boundaries.folders()[0]}/data")
    shapes = shapes.withColumn("shape_id", concat_ws("/", "bundle_id", "record_no"))
    pipeline = RefreshPipeline(spark, data_dir, folder, lookup_file, shapes)
    outcomes = pipeline.run(force, skip_tiles)

    written_counts, entry_count, shape_count, address_count, tile_count = (
        run_concurrently(
            spark,
            outcomes.agg(*sums("address_count", "tile_count")).first,
            read_json_lookup(spark, lookup_file).count,
            shapes.count,
            pipeline.addresses.row_count,
            lambda: pipeline.map_archives().agg(*sums("tile_count")).first()[0],
        )
    )
    counts = {
        "output_name": ["lookup", "boundaries", "addresses", "tiles"],
        "written_count": [
            entry_count,
            shape_count if needs_boundaries else 0,
            *written_counts,
        ],
        "stored_count": [entry_count, shape_count, address_count, tile_count],
    }
    return spark.createDataFrame(pa.table(counts))
