"""Write vector tiles to PMTiles v3 archives.

Only one task can write a file, so every map, regardless of size, is sharded into the same layout:

- ``overview.pmtiles`` holds the zoom levels below the split zoom, which limits its tile count.
- ``<z>-<x>-<y>.pmtiles`` holds one tile at the split zoom and all its descendants.
- ``map.json`` lists each archive's zoom range and bounds, for use as a separate web map source.

Each archive contains all of the map's tiles within its declared zoom range and bounds.
"""

import gzip
import json
import struct
import zlib
from collections.abc import Iterator
from itertools import accumulate
from math import atan, ceil, degrees, floor, pi, sinh
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    explode,
    format_string,
    isnotnull,
    lit,
    octet_length,
    sequence,
    sort_array,
    substring,
    when,
)

from doorstep import files
from doorstep.arrays import flatten_bytes
from doorstep.batches import for_each_batch, map_batches, group_batches_by_key
from doorstep.functions import protobuf as pb
from doorstep.functions.mercator import zoom_out
from doorstep.session import get_parallelism
from doorstep.sinks.output import write_table

MAP_INDEX_FILE = "map.json"
SPLIT_ZOOM = 8
TILES_PER_LEAF = 4_096

# Header layout: magic number, version, 11 offsets/sizes/counts, 6 flags, bounds and centre.
HEADER = struct.Struct("<7sB11Q6B4iB2i")
MAGIC, VERSION = b"PMTiles", 3
_CLUSTERED, _GZIP, _VECTOR_TILES = 1, 2, 1
_UNITS_PER_DEGREE = 10_000_000

# The header and root directory must fit in the first 16 KiB; this many root entries always do.
_MAX_LEAVES = 800

# Tiles are compressed and written in chunks because a dense tile can be arbitrarily large.
_GZIP_CHUNK_BYTES = 1 << 20
_GZIP_HEADER = gzip.compress(b"", compresslevel=6, mtime=0)[:10]


class LayerSpec(NamedTuple):
    """The name and attribute types of the tileset's single layer."""

    name: str
    fields: dict[str, str]


def write_maps(
    tiles_df: DataFrame,
    folder: str,
    layer: LayerSpec,
    partition_by: str | None = None,
    split_zoom: int = SPLIT_ZOOM,
) -> DataFrame:
    """Write ``mvt`` tiles to ``<folder>/data`` as one map, or one per integer ``partition_by`` value.

    Returns the tile index stored in ``<folder>/tiles``: the remaining columns plus each tile's
    ``archive``, ``byte_offset`` and ``byte_length``. Archives are streamed in parallel, each in a
    single pass.
    """
    partition_dir = (
        format_string(f"{partition_by}=%d/", partition_by) if partition_by else lit("")
    )
    ancestor_xy = (zoom_out(axis, col("z") - split_zoom) for axis in "xy")
    shard_name = format_string(f"{split_zoom}-%d-%d.pmtiles", *ancestor_xy)
    archive_path = concat(
        partition_dir,
        when(col("z") < split_zoom, "overview.pmtiles").otherwise(shard_name),
    )
    columns = tiles_df.drop("mvt").columns
    # Directories precede the tile data but depend on every tile's length, so each tile also has a
    # metadata-only row that sorts before all payload rows in its archive.
    sorted_df = (
        _compress_tiles(tiles_df)
        .withColumn("archive", archive_path)
        .repartition(get_parallelism(tiles_df.sparkSession), "archive")
        .sortWithinPartitions("archive", isnotnull("mvt"), "tile_id", "start")
        .select(*columns, "mvt", "archive", "byte_length")
    )

    def write_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, archive_batches in group_batches_by_key(batches, "archive"):
            yield from _write_archive(
                f"{folder}/data/{path}", archive_batches, layer
            ).to_batches()

    def write_indexes(batch: pa.RecordBatch) -> None:
        for row in batch.to_pylist():
            write_map_index(
                f"{folder}/data/{row['home']}", *map(json.loads, row["entries"])
            )

    schema = (
        sorted_df.drop("mvt")
        .schema.toNullable()
        .add("byte_offset", "long")
        .add("entry", "string")
    )
    index_df = write_table(
        map_batches(sorted_df, write_archives, schema), f"{folder}/tiles"
    )
    entries = sort_array(collect_set("entry")).alias("entries")
    maps_df = (
        index_df.groupBy(*filter(None, [partition_by]))
        .agg(entries)
        .withColumn("home", partition_dir)
    )
    for_each_batch(maps_df, write_indexes)
    return index_df.select(*columns, "archive", "byte_offset", "byte_length")


def write_map_index(folder: str, *archives: dict) -> None:
    with files.creating(f"{folder.rstrip('/')}/{MAP_INDEX_FILE}") as stream:
        stream.write(json.dumps({"archives": archives}).encode())


def _write_archive(
    path: str, batches: Iterator[pa.RecordBatch], layer: LayerSpec
) -> pa.Table:
    index_batches = []
    with files.creating(path) as archive:
        for batch in batches:
            index_batches.append(
                batch.drop_columns("mvt").filter(batch["mvt"].is_null())
            )
            if batch["mvt"].null_count < len(batch) and not archive.tell():
                index = pa.Table.from_batches(index_batches)
                zoom_range, bbox = (
                    index["z"][0].as_py(),
                    index["z"][-1].as_py(),
                ), _compute_bounds(index)
                data_offset = archive.write(
                    _encode_archive_prefix(index, layer, zoom_range, bbox)
                )
            archive.write(flatten_bytes(batch["mvt"])[0])
    entry = {
        "file": path.rpartition("/")[2],
        "minzoom": zoom_range[0],
        "maxzoom": zoom_range[1],
    }
    entry |= {
        "bounds": [bound / _UNITS_PER_DEGREE for bound in bbox],
        "tile_count": len(index),
    }
    index = index.append_column(
        "byte_offset", [data_offset + _offsets(index["byte_length"].to_numpy())]
    )
    return index.append_column("entry", pa.repeat(json.dumps(entry), len(index)))


def _compute_bounds(index: pa.Table) -> list[int]:
    """Return the bounds of the max-zoom tiles, inset slightly to exclude adjacent tiles."""
    zoom = index["z"][-1].as_py()
    x, y = (index.filter(pc.field("z") == zoom)[axis].to_numpy() for axis in "xy")
    west, east = (
        360 * tile_x / 2**zoom - 180 for tile_x in (int(x.min()), int(x.max()) + 1)
    )
    y_edges = y.max() + 1, y.min()
    south, north = (
        degrees(atan(sinh(pi * (1 - 2 * tile_y / 2**zoom)))) for tile_y in y_edges
    )
    return [
        *(floor(bound * _UNITS_PER_DEGREE) + 2 for bound in (west, south)),
        *(ceil(bound * _UNITS_PER_DEGREE) - 2 for bound in (east, north)),
    ]


def _encode_archive_prefix(
    index: pa.Table, layer: LayerSpec, zoom_range: tuple[int, int], bbox: list[int]
) -> bytes:
    """Encode the header, root directory, metadata and leaf directories that precede tile data."""
    tile_ids = index["tile_id"].to_numpy()
    lengths = index["byte_length"].to_numpy()
    leaf_size = max(TILES_PER_LEAF, ceil(len(tile_ids) / _MAX_LEAVES))
    offsets = _offsets(lengths)
    spans = [
        slice(start, start + leaf_size) for start in range(0, len(tile_ids), leaf_size)
    ]
    leaves = [
        _encode_directory(tile_ids[span], lengths[span], offsets[span.start], 1)
        for span in spans
    ]
    root = _encode_directory(
        tile_ids[::leaf_size], np.array([len(leaf) for leaf in leaves]), 0, 0
    )
    layer_metadata = {
        "id": layer.name,
        "fields": layer.fields,
        "minzoom": zoom_range[0],
        "maxzoom": zoom_range[1],
    }
    metadata = json.dumps({"name": layer.name, "vector_layers": [layer_metadata]})

    sections = [root, _gzip(metadata.encode()), b"".join(leaves)]
    sizes = [*map(len, sections), int(lengths.sum())]
    layout = (
        n for pair in zip(accumulate(sizes, initial=HEADER.size), sizes) for n in pair
    )
    flags = _CLUSTERED, _GZIP, _GZIP, _VECTOR_TILES, *zoom_range
    west, south, east, north = bbox
    centre = sum(zoom_range) // 2, (west + east) // 2, (south + north) // 2
    header = HEADER.pack(
        MAGIC, VERSION, *layout, *[len(tile_ids)] * 3, *flags, *bbox, *centre
    )
    return b"".join([header, *sections])


def _encode_directory(
    tile_ids: np.ndarray, lengths: np.ndarray, offset: int, run_length: int
) -> bytes:
    """Encode contiguous entries starting at ``offset``. Run length is 1 for tiles, 0 for leaves."""
    # Offsets are stored as offset + 1, or as 0 when the entry directly follows the previous one.
    offsets = np.where(np.arange(len(tile_ids)) > 0, 0, offset + 1)
    columns = (
        [len(tile_ids)],
        np.diff(tile_ids, prepend=0),
        np.full(len(tile_ids), run_length),
        lengths,
        offsets,
    )
    return _gzip(b"".join(pb.encode_varints(np.concatenate(columns)).to_pylist()))


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def _compress_tiles(tiles_df: DataFrame) -> DataFrame:
    """Gzip each tile's ``mvt``, returning one row per chunk, ordered by ``start``.

    Each tile also gets a metadata-only row with the total ``byte_length`` of its chunks.
    """
    columns = tiles_df.drop("mvt").columns
    size = octet_length("mvt")
    start = col("start")
    chunks_df = (
        tiles_df.withColumn(
            "start", explode(sequence(lit(0), size, lit(_GZIP_CHUNK_BYTES)))
        )
        .withColumn("last", size - start < _GZIP_CHUNK_BYTES)
        .select(
            *columns,
            start,
            substring("mvt", start + 1, _GZIP_CHUNK_BYTES).alias("mvt"),
            "last",
        )
    )
    schema = chunks_df.drop("last").schema.toNullable().add("byte_length", "long")
    return map_batches(chunks_df, _gzip_chunks, schema)


def _gzip_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        chunk_positions = zip(batch["start"].to_pylist(), batch["last"].to_pylist())
        for row_index, (start, is_last) in enumerate(chunk_positions):
            chunk = batch["mvt"][row_index].as_py()
            compressed = b"" if start else _GZIP_HEADER
            if not start:
                compressor = zlib.compressobj(6, wbits=-zlib.MAX_WBITS)
                checksum = 0
                length = 0
            compressed += compressor.compress(chunk)
            checksum = zlib.crc32(chunk, checksum)
            if is_last:
                compressed += compressor.flush() + struct.pack(
                    "<2I", checksum, start + len(chunk)
                )
                rows.append((row_index, None, length + len(compressed)))
            rows.append((row_index, compressed, None))
            length += len(compressed)
        row_indices, payloads, lengths = zip(*rows)
        output_batch = batch.drop_columns(["mvt", "last"]).take(pa.array(row_indices))
        output_batch = output_batch.append_column(
            "mvt", pa.array(payloads, pa.binary())
        )
        yield output_batch.append_column("byte_length", pa.array(lengths, pa.int64()))


def _gzip(data: bytes) -> bytes:
    return gzip.compress(data, compresslevel=6, mtime=0)
