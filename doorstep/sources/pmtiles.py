"""Read vector tiles from PMTiles archives by traversing their directories, as a map client does."""

import gzip
from collections.abc import Callable, Iterator
from itertools import accumulate, batched

import pyarrow as pa
from pyspark.sql import DataFrame

from doorstep import files
from doorstep.batches import batch_udf, unpack_content
from doorstep.functions import protobuf as pb
from doorstep.functions.hilbert import hilbert_cell
from doorstep.operators.vector_tiles import count_features
from doorstep.session import get_parallelism
from doorstep.sinks.pmtiles import HEADER, MAGIC, VERSION


def read_pmtiles(archives_df: DataFrame) -> DataFrame:
    """Explode the gzip-compressed archive at each ``path`` into one row per tile, with its ``mvt``."""
    repartitioned_df = archives_df.repartition(
        get_parallelism(archives_df.sparkSession), "path"
    )
    return unpack_content(
        repartitioned_df, _read_tiles, "z int, x int, y int, tile_id bigint, mvt binary"
    )


@batch_udf("struct<feature_count:bigint,marked_count:bigint>")
def feature_counts(tiles: pa.Array, marks: pa.Array) -> pa.Array:
    """Count each tile's features, and those where the attribute named in ``marks`` is true."""
    counts = map(count_features, tiles.to_pylist(), marks.to_pylist())
    return pa.array(
        counts, pa.struct({"feature_count": pa.int64(), "marked_count": pa.int64()})
    )


def _read_tiles(archive: dict) -> Iterator[dict]:
    with files.open_file(archive["path"]) as file:
        header = HEADER.unpack(file.read(HEADER.size))
        (
            magic,
            version,
            root_offset,
            root_length,
            _,
            _,
            leaves_offset,
            _,
            data_offset,
            *_,
        ) = header
        if (magic, version) != (MAGIC, VERSION):
            raise ValueError(
                f"{archive['path']} is not a PMTiles archive of version {VERSION}"
            )

        def read_section(offset: int, length: int) -> bytes:
            return gzip.decompress(file.read_at(length, offset))

        for tile_id, offset, length in _iter_directory_entries(
            read_section(root_offset, root_length), read_section, leaves_offset
        ):
            z = ((3 * tile_id + 1).bit_length() - 1) // 2
            x, y = hilbert_cell(tile_id - (4**z - 1) // 3, z)
            mvt = read_section(data_offset + offset, length)
            yield {"z": z, "x": x, "y": y, "tile_id": tile_id, "mvt": mvt}


def _iter_directory_entries(
    directory: bytes, read_section: Callable, leaves_offset: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the ID, offset and length of every tile in a directory, recursing into its leaves."""
    entry_count, *varints = pb.read_varints(iter(directory))
    id_deltas, run_lengths, lengths, offsets = batched(varints, entry_count)
    next_offset = 0
    for first_id, run_length, length, offset in zip(
        accumulate(id_deltas), run_lengths, lengths, offsets
    ):
        offset = offset - 1 if offset else next_offset
        next_offset = offset + length
        if not run_length:
            yield from _iter_directory_entries(
                read_section(leaves_offset + offset, length),
                read_section,
                leaves_offset,
            )
        yield from ((first_id + i, offset, length) for i in range(run_length))
