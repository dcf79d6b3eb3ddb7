"""Read the municipality layer from zipped ESRI shapefiles.

A single task streams each bundle's records from the ZIP without decoding or extracting them. The
records are then repartitioned, so even a single nationwide bundle is decoded in parallel.
"""

import io
import re
import struct
from collections.abc import Iterator
from contextlib import suppress
from typing import BinaryIO
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from doorstep.batches import batch_udf, unpack_content
from doorstep.functions.columns import expand_struct
from doorstep.functions.shapes import RING_TYPE, rings_to_arrow
from doorstep.geometry import rings, wkb
from doorstep.geometry.overlay import assign_holes_to_shells
from doorstep.schema import BOUNDS_COLUMNS
from doorstep.session import get_parallelism
from doorstep.sources.archives import ZIP_ERRORS

# Path substring that identifies the municipality layer, and the attributes to read from that layer.
LAYER_NAME_MARKER = "Com"
ATTRIBUTES = {"codice_istat": "PRO_COM_T", "nome_comune": "COMUNE"}

# Shapefile format constants: file code, header size, and shape types (Null, Polygon, PolygonZ/M).
_FILE_CODE = 9994
_HEADER_BYTES = 100
_NULL_SHAPE = 0
_POLYGON_TYPES = (5, 15, 25)


def read_layer_records(bundles_df: DataFrame) -> DataFrame:
    """Return one row per shapefile record, with its attributes and raw ``shape`` bytes.

    A bundle without a readable layer produces a single row with the error message in ``problem``.
    """
    record_schema = "record_no int, codice_istat string, nome_comune string, shape binary, problem string"
    records_df = unpack_content(
        bundles_df.select("bundle_id", "content"), _read_bundle_records, record_schema
    )
    return records_df.repartition(
        get_parallelism(bundles_df.sparkSession), "bundle_id", "record_no"
    )


def decode_shapes(records_df: DataFrame) -> DataFrame:
    """Decode valid records into ring counts, bounds and WKB ``geometry`` in the file's units."""
    valid_df = records_df.filter("problem IS NULL")
    return valid_df.select("*", expand_struct(_decode_shape_batch("shape"))).drop(
        "shape", "problem"
    )


@batch_udf(RING_TYPE)
def stored_vertices(shapes: pa.Array) -> pa.Array:
    """Return all vertices of each raw shape, in file order."""
    return rings_to_arrow(
        [rings.concat_vertices(_parse_rings(shape)) for shape in shapes.to_pylist()]
    )


@batch_udf(
    "struct<shell_count:int,hole_count:int,vertex_count:bigint,"
    "xmin:double,ymin:double,xmax:double,ymax:double,geometry:binary>"
)
def _decode_shape_batch(shapes: pa.Array) -> pa.Array:
    field_types = [
        pa.int32(),
        pa.int32(),
        pa.int64(),
        *[pa.float64()] * len(BOUNDS_COLUMNS),
        pa.binary(),
    ]
    field_names = [
        "shell_count",
        "hole_count",
        "vertex_count",
        *BOUNDS_COLUMNS,
        "geometry",
    ]
    return pa.array(
        map(_assemble_polygons, shapes.to_pylist()),
        pa.struct(zip(field_names, field_types)),
    )


def _assemble_polygons(shape: bytes) -> tuple:
    """Group a record's rings into shells and their holes, which requires a per-record search."""
    parsed_rings = _parse_rings(shape)
    shells, holes = [], []
    for ring in parsed_rings:
        (shells if rings.signed_area(ring) < 0 else holes).append(ring)
    points = rings.concat_vertices(parsed_rings)
    bbox = rings.bounds(points) if len(points) else (None,) * 4
    return (
        len(shells),
        len(holes),
        len(points),
        *bbox,
        wkb.write(assign_holes_to_shells(shells, holes)),
    )


def _parse_rings(shape: bytes | None) -> list[wkb.Ring]:
    shape_type = _NULL_SHAPE if shape is None else struct.unpack_from("<I", shape)[0]
    if shape_type == _NULL_SHAPE:
        return []
    if shape_type not in _POLYGON_TYPES:
        raise ValueError(f"shape type {shape_type} is not a polygon")
    ring_count, point_count = struct.unpack_from("<II", shape, 36)
    ring_starts = np.frombuffer(shape, "<u4", ring_count, 44).tolist()
    points = np.frombuffer(shape, "<c16", point_count, 44 + 4 * ring_count).astype(
        complex
    )
    return [
        points[start:end]
        for start, end in zip(ring_starts, [*ring_starts[1:], point_count])
    ]


def _read_bundle_records(download: dict) -> Iterator[dict]:
    """Validate the entire layer before yielding its records, so that reads are all-or-nothing."""
    try:
        bundle = ZipFile(io.BytesIO(download["content"]))
        for record in _read_layer(bundle):
            _parse_rings(record["shape"])
    except ZIP_ERRORS as error:
        yield {"problem": str(error)}
    else:
        yield from _read_layer(bundle)


def _read_layer(bundle: ZipFile) -> Iterator[dict]:
    names = bundle.namelist()
    stem = next(
        (
            name[:-3]
            for name in names
            if LAYER_NAME_MARKER in name and name.endswith(".shp")
        ),
        None,
    )
    if stem is None:
        raise ValueError("no municipality layer")
    sidecars = {
        name[len(stem) :].lower(): name for name in names if name.startswith(stem)
    }
    if "dbf" not in sidecars:
        raise ValueError("the municipality layer has no attribute table")
    encoding = _resolve_encoding(
        bundle.read(sidecars["cpg"]) if "cpg" in sidecars else b""
    )
    with bundle.open(f"{stem}shp") as shp_file, bundle.open(
        sidecars["dbf"]
    ) as dbf_file:
        records = zip(
            _shapes(shp_file), _read_dbf_attributes(dbf_file, encoding), strict=True
        )
        for record_no, (shape, attributes) in enumerate(records, 1):
            yield {"record_no": record_no, "shape": shape, **attributes}


def _shapes(stream: BinaryIO) -> Iterator[bytes]:
    if struct.unpack_from(">I", stream.read(_HEADER_BYTES))[0] != _FILE_CODE:
        raise ValueError("not a shapefile")
    while header := stream.read(8):
        _, length_in_words = struct.unpack(">II", header)
        yield stream.read(2 * length_in_words)


def _read_dbf_attributes(stream: BinaryIO, encoding: str) -> Iterator[dict]:
    """Yield the ``ATTRIBUTES`` fields of each row in a dBASE table."""
    row_count, header_size, row_size = struct.unpack_from("<IHH", stream.read(32), 4)
    descriptors = stream.read(header_size - 32)
    field_slices, start = {}, 1
    for offset in range(0, len(descriptors) - 31, 32):
        padded_name, width = struct.unpack_from("11s5xB", descriptors, offset)
        name = padded_name.split(b"\0")[0].decode("latin-1").upper()
        field_slices.setdefault(name, slice(start, start + width))
        start += width
    if missing_fields := sorted(set(ATTRIBUTES.values()) - set(field_slices)):
        raise ValueError(f"the municipality layer lacks {', '.join(missing_fields)}")
    for _ in range(row_count):
        row = stream.read(row_size)
        if len(row) < row_size:
            raise ValueError("the attribute table is cut short")
        yield {
            column: row[field_slices[name]].decode(encoding, "replace").rstrip(" \0")
            or None
            for column, name in ATTRIBUTES.items()
        }


def _resolve_encoding(code_page: bytes) -> str:
    """Map a .cpg value ('UTF-8', '65001', 'ANSI 1252', '88591') to a codec, defaulting to Latin-1."""
    name = code_page.decode("ascii", "ignore").strip()
    name = re.sub(
        r"^(?:ANSI|OEM) *", "cp", re.sub(r"^(?:ISO *)?8859-?", "iso8859-", name)
    )
    for codec in (name, f"cp{name}"):
        with suppress(LookupError):
            b" ".decode(codec, "ignore")
            return codec
    return "latin-1"
