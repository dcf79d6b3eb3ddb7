"""Write GeoParquet 1.1.

Spark's Parquet writer cannot add the ``geo`` footer metadata, so each task streams its partition
through PyArrow. File names depend only on the partition, so a retried task overwrites its own file.
"""

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from doorstep import files
from doorstep.batches import map_batches, group_batches_by_key, use_small_batches
from doorstep.functions.columns import sums
from doorstep.functions.coordinates import encode_points
from doorstep.geometry import wkb
from doorstep.schema import BBOX_TYPE, BOUNDS_COLUMNS, POINT_COLUMNS

ROW_GROUP_ROWS = 100_000
_ROW_GROUP_BYTES = 64 << 20
# Flushes polygon row groups early; a full row group of points stays below this limit.
_ROW_GROUP_GEOMETRY_BYTES = 3 << 20
_GEOMETRY_TYPE_NAMES = {
    wkb.POINT: "Point",
    wkb.POLYGON: "Polygon",
    wkb.MULTIPOLYGON: "MultiPolygon",
}
_MANIFEST_SCHEMA = (
    "file string, row_count bigint, flagged_count bigint, "
    "xmin double, ymin double, xmax double, ymax double"
)


@dataclass(frozen=True)
class WriteResult:
    """The result of a GeoParquet write. ``manifest`` lists each file's row counts and bounds."""

    path: str
    schema: StructType
    manifest: DataFrame
    row_count: int
    flagged_count: int

    def read(self) -> DataFrame:
        reader = self.manifest.sparkSession.read.schema(self.schema)
        return reader.parquet(self.path).select(*self.schema.names)


def write_geoparquet(
    frame: DataFrame,
    folder: str,
    columns: Sequence[str] | None = None,
    partition_by: str | None = None,
    row_group_rows: int = ROW_GROUP_ROWS,
) -> WriteResult:
    """Write ZSTD-compressed files to ``<folder>/data`` and a manifest to ``<folder>/manifest``.

    Row order is preserved. If ``partition_by`` is given, it must be the leading sort key of
    ``frame``. The input needs either ``geometry`` and ``bbox``, or ``longitude`` and ``latitude``.
    In the latter case the geometry columns are derived at write time, which keeps them out of the
    shuffle. ``columns`` selects the output columns.
    """
    spark = frame.sparkSession
    folder = files.qualify_path(spark, folder)
    placeholder_cols = {
        "geometry": lit(None).cast("binary"),
        "bbox": lit(None).cast(BBOX_TYPE),
    }
    schema = (
        frame.withColumns(placeholder_cols)
        .select(*(columns or ["*"]))
        .schema.toNullable()
    )
    file_schema = to_arrow_schema(
        StructType([field for field in schema if field.name != partition_by])
    )
    partition_fields = [schema[partition_by]] if partition_by else []
    manifest_schema = StructType(
        partition_fields + DataType.fromDDL(_MANIFEST_SCHEMA).fields
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_name = f"part-{TaskContext.get().partitionId():07d}.zstd.parquet"
        for key, key_batches in group_batches_by_key(
            map(_with_geometry, batches), partition_by
        ):
            relative_path = (
                f"{partition_by}={_escape_partition_value(key)}/{file_name}"
                if partition_by
                else file_name
            )
            row_groups = _iter_row_groups(key_batches, file_schema, row_group_rows)
            entry = {partition_by: key, "file": relative_path}
            entry |= _write_file(
                f"{folder}/data/{relative_path}", file_schema, row_groups
            )
            yield pa.RecordBatch.from_pylist([entry], to_arrow_schema(manifest_schema))

    metrics = Observation()
    entries_df = map_batches(frame, write_partition, manifest_schema)
    entries_df = entries_df.observe(metrics, *sums("row_count", "flagged_count"))
    with use_small_batches(spark) if "geometry" in frame.columns else nullcontext():
        entries_df.write.parquet(f"{folder}/manifest")
    if not metrics.get["row_count"]:
        write_empty_geoparquet(schema, f"{folder}/data")
    manifest_df = spark.read.schema(manifest_schema).parquet(f"{folder}/manifest")
    return WriteResult(f"{folder}/data", schema, manifest_df, **metrics.get)


def write_empty_geoparquet(schema: StructType, folder: str) -> None:
    """Write one empty file so that readers can still infer the folder's schema."""
    _write_file(f"{folder}/part-0000000.zstd.parquet", to_arrow_schema(schema), [])


def _with_geometry(batch: pa.RecordBatch) -> pa.RecordBatch:
    if "geometry" in batch.schema.names:
        return batch
    x, y = batch.select(POINT_COLUMNS).columns
    bbox = pa.StructArray.from_arrays([x, y, x, y], BOUNDS_COLUMNS)
    return batch.append_column("geometry", encode_points(x, y)).append_column(
        "bbox", bbox
    )


def _iter_row_groups(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema, max_rows: int
) -> Iterator[pa.Table]:
    buffer = []
    row_count = 0
    total_bytes = 0
    geometry_bytes = 0
    for batch in batches:
        buffer.append(batch.select(schema.names))
        row_count = row_count + batch.num_rows
        total_bytes = total_bytes + batch.nbytes
        geometry_bytes += batch["geometry"].nbytes
        if (
            row_count >= max_rows
            or total_bytes >= _ROW_GROUP_BYTES
            or geometry_bytes >= _ROW_GROUP_GEOMETRY_BYTES
        ):
            yield pa.Table.from_batches(buffer).cast(schema)
            buffer = []
            row_count = 0
            total_bytes = 0
            geometry_bytes = 0
    if buffer:
        yield pa.Table.from_batches(buffer).cast(schema)


def _write_file(path: str, schema: pa.Schema, row_groups: Iterable[pa.Table]) -> dict:
    """Write one file with its bounding box in the metadata, and return its manifest entry."""
    row_count = 0
    flagged_count = 0
    bboxes = []
    geometry_types = set()
    with (
        files.creating(path) as stream,
        pq.ParquetWriter(
            stream, schema, compression="zstd", store_schema=False
        ) as writer,
    ):
        for table in row_groups:
            writer.write_table(table)
            row_count += table.num_rows
            if "out_of_bounds" in schema.names:
                flagged_count += pc.sum(table["out_of_bounds"], min_count=0).as_py()
            if table["bbox"].null_count < table.num_rows:
                aggregations = zip(
                    (pc.min, pc.min, pc.max, pc.max), table["bbox"].flatten()
                )
                bboxes.append([agg(coords).as_py() for agg, coords in aggregations])
            wkb_headers = (
                pc.binary_slice(table["geometry"], 0, 5)
                .drop_null()
                .unique()
                .to_pylist()
            )
            geometry_types.update(
                wkb.header(header + bytes(4))[1] for header in wkb_headers
            )
        bbox = [agg(coords) for agg, coords in zip((min, min, max, max), zip(*bboxes))]
        writer.add_key_value_metadata(
            {"geo": _build_geo_metadata(geometry_types, bbox)}
        )
    return {
        "row_count": row_count,
        "flagged_count": flagged_count,
        **dict(zip(BOUNDS_COLUMNS, bbox)),
    }


def _build_geo_metadata(geometry_types: set[int], bbox: list[float]) -> str:
    """Build the ``geo`` metadata JSON. Omitting ``crs`` implies WGS84 longitude/latitude."""
    column_metadata = {
        "encoding": "WKB",
        "geometry_types": [
            _GEOMETRY_TYPE_NAMES[type_code] for type_code in sorted(geometry_types)
        ],
        "covering": {"bbox": {bound: ["bbox", bound] for bound in BOUNDS_COLUMNS}},
    }
    if bbox:
        column_metadata["bbox"] = bbox
    return json.dumps(
        {
            "version": "1.1.0",
            "primary_column": "geometry",
            "columns": {"geometry": column_metadata},
        }
    )


def _escape_partition_value(value: object) -> str:
    """Escape a value for use in a Hive-style partition path, as Spark expects."""
    if value is None or value == "":
        return "__HIVE_DEFAULT_PARTITION__"
    return re.sub(
        r"(?![\w.-])[\x00-\x7f]", lambda match: f"%{ord(match[0]):02X}", str(value)
    )
