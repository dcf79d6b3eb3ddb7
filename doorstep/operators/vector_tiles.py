"""Group features by tile and encode them as Mapbox Vector Tiles (MVT), version 2."""

from collections.abc import Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from doorstep.batches import apply_in_slices, to_list_array, batch_udf
from doorstep.functions import protobuf as pb
from doorstep.functions.mercator import TILE_EXTENT, TILE_COLUMNS, tile_id
from doorstep.operators.joins import attach, broadcast_if_small, union_by_name
from doorstep.session import stage

# Geometry types, drawing commands and protobuf field numbers from the MVT specification.
POINT, POLYGON = 1, 3
MOVE_TO, LINE_TO, CLOSE_PATH = 1, 2, 7
_TILE_LAYERS_FIELD = 3
_LAYER_NAME = 1
_LAYER_FEATURES = 2
_LAYER_KEYS = 3
_LAYER_VALUES = 4
_LAYER_EXTENT = 5
_LAYER_VERSION_FIELD = 15
_FEATURE_TAGS = 2
_FEATURE_TYPE = 3
_FEATURE_GEOMETRY = 4
_VALUE_STRING = 1
_VALUE_DOUBLE = 3
_VALUE_UNSIGNED = 5
_VALUE_BOOLEAN = 7

FEATURES_PER_SLICE = 100_000


def encode_command(command_id: int, count: int = 1) -> int:
    return count << 3 | command_id


def encode_vector_tiles(
    features: DataFrame,
    tile_stats: DataFrame,
    layer_name: str,
    geometry_type: int,
    attributes: Sequence[str],
    slice_features: int = FEATURES_PER_SLICE,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return ``tile_stats`` sorted by ``tile_id``, adding an uncompressed, single-layer ``mvt``.

    ``tile_stats`` has one row per tile, with its ``feature_count`` and any other metadata.
    ``features`` has the tile key, the attributes and the drawing ``commands``. Features are sorted
    before encoding, so the encoded payloads are not shuffled. Only skewed tiles are encoded up
    front: their features are deduplicated with a count and salted into slices that are encoded in
    parallel. Spark concatenates the slices, so Python never holds an entire skewed tile in memory.
    """
    tile_keys = [*within, *TILE_COLUMNS]
    sort_keys = [*within, "tile_id"]
    features = features.select(
        *tile_keys, "commands", struct(*attributes).alias("tags")
    )
    skewed_tiles = stage(
        tile_stats.filter(col("feature_count") > slice_features).select(
            *tile_keys, ceil(col("feature_count") / slice_features).alias("slices")
        )
    )
    feature_struct = when(isnotnull("copies"), struct("commands", "tags", "copies"))
    sorted_features = sort_array(collect_list(feature_struct)).alias("features")

    def encode_skewed_tiles(df: DataFrame) -> DataFrame:
        deduplicated = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
        salt = pmod(xxhash64("commands", "tags"), "slices").alias("slice")
        slices = stage(deduplicated.groupBy(*tile_keys, salt).agg(sorted_features))
        # Features reference values by index, so offset each slice by the preceding slices' values.
        value_counts = slices.select(
            *tile_keys, "slice", _count_distinct_values("features").alias("values")
        )
        running_total = F.sum("values").over(
            Window.partitionBy(*tile_keys).orderBy("slice")
        )
        value_offsets = value_counts.withColumn(
            "first_value", running_total - col("values")
        )
        body = _encode_slice_body("features", "first_value", lit(geometry_type))
        return (
            slices.join(value_offsets, [*tile_keys, "slice"])
            .withColumn("body", body)
            .groupBy(*tile_keys)
            .agg(expr("listagg(body) WITHIN GROUP (ORDER BY slice)").alias("body"))
        )

    tile_dfs = [tile_stats.withColumn("body", lit(None).cast("binary"))]
    if not skewed_tiles.isEmpty():
        with_slice_counts = stage(
            attach(features, broadcast_if_small(skewed_tiles), tile_keys)
        )
        features = with_slice_counts.filter("slices IS NULL").drop("slices")
        tile_dfs.append(
            encode_skewed_tiles(with_slice_counts.filter("slices IS NOT NULL"))
        )
    metadata_columns = tile_stats.drop(*tile_keys).columns
    header = lit(_encode_layer_header(layer_name, attributes))
    tile_prefix = _encode_tile(
        "features", octet_length("body"), lit(geometry_type), header
    )
    mvt = concat(tile_prefix, coalesce("body", lit(b"")))
    return (
        union_by_name(*tile_dfs, features.withColumn("copies", lit(1)))
        .select("*", tile_id())
        .repartitionByRange(*sort_keys)
        .groupBy(*sort_keys, *TILE_COLUMNS)
        .agg(
            sorted_features,
            *(F.max(name).alias(name) for name in (*metadata_columns, "body")),
        )
        .sortWithinPartitions(*sort_keys)
        .select(*tile_keys, "tile_id", *metadata_columns, mvt.alias("mvt"))
    )


def count_features(mvt: bytes, mark: str) -> tuple[int, int]:
    """Return an encoded tile's feature count and how many have attribute ``mark`` set to true."""
    (layer,) = map(pb.read_fields, pb.read_fields(mvt)[_TILE_LAYERS_FIELD])
    key_index = layer[_LAYER_KEYS].index(mark.encode())
    encoded_true = pb.encode_tag(_VALUE_BOOLEAN, pb.VARINT) + b"\1"
    matching_tags = {
        (key_index, value_index)
        for value_index, value in enumerate(layer[_LAYER_VALUES])
        if value == encoded_true
    }
    features = layer[_LAYER_FEATURES]
    packed_tags = (
        b"".join(pb.read_fields(feature)[_FEATURE_TAGS])
        for feature in features
        if matching_tags
    )
    tag_pairs = (batched(pb.read_varints(iter(packed)), 2) for packed in packed_tags)
    return len(features), sum(
        not matching_tags.isdisjoint(feature_tags) for feature_tags in tag_pairs
    )


def _encode_layer_header(name: str, keys: Sequence[str]) -> bytes:
    fields = (
        pb.concat_binary(
            pb.encode_tag(_LAYER_VERSION_FIELD, pb.VARINT), pb.encode_varints([2])
        ),
        pb.encode_length_delimited(_LAYER_NAME, pa.array([name])),
        pb.concat_binary(
            pb.encode_tag(_LAYER_EXTENT, pb.VARINT), pb.encode_varints([TILE_EXTENT])
        ),
        pb.encode_length_delimited(_LAYER_KEYS, pa.array(keys)),
    )
    return b"".join(pa.concat_arrays(fields).to_pylist())


@batch_udf("binary")
def _encode_tile(
    groups: pa.Array, sliced_bytes: pa.Array, kinds: pa.Array, heads: pa.Array
) -> pa.Array:
    """Encode a complete tile from its features, or only the prefix for its pre-encoded slices."""
    layers = pb.concat_binary(
        heads, _encode_layer_body(groups, pa.repeat(0, len(groups)), kinds)
    )
    layer_sizes = pc.add(
        pc.binary_length(layers), sliced_bytes.cast(pa.int64()).fill_null(0)
    )
    return pb.concat_binary(
        pb.encode_tag(_TILE_LAYERS_FIELD, pb.DELIMITED),
        pb.encode_varints(layer_sizes),
        layers,
    )


@batch_udf("binary")
def _encode_slice_body(
    groups: pa.Array, first_values: pa.Array, geometry_types: pa.Array
) -> pa.Array:
    return _encode_layer_body(groups, first_values, geometry_types)


@batch_udf("bigint")
def _count_distinct_values(groups: pa.Array) -> pa.Array:
    return pa.array(_ValueTables(groups).sizes)


def _encode_layer_body(
    groups: pa.Array, first_values: pa.Array, geometry_types: pa.Array
) -> pa.Array:
    """Encode the features and value table of each group in the batch."""
    commands, _, repeat_counts = groups.flatten().flatten()
    tables = _ValueTables(groups)
    value_indices = tables.place + first_values.to_numpy()[tables.group[tables.feature]]
    tags = to_list_array(
        np.bincount(tables.feature, minlength=len(commands)) * 2,
        pa.array(np.column_stack([tables.key, value_indices]).ravel()),
    )
    feature_messages = pb.concat_binary(
        pb.encode_length_delimited(
            _FEATURE_TAGS, apply_in_slices(_encode_packed_varints, tags)
        ),
        pb.encode_tag(_FEATURE_TYPE, pb.VARINT),
        pb.encode_varints(geometry_types.take(tables.group)),
        pb.encode_length_delimited(
            _FEATURE_GEOMETRY, apply_in_slices(_encode_packed_varints, commands)
        ),
    )
    features = pc.binary_repeat(
        pb.encode_length_delimited(_LAYER_FEATURES, feature_messages), repeat_counts
    )
    return pb.concat_binary(
        pb.concat_groups(groups.value_lengths().to_numpy(), features),
        pb.concat_groups(
            tables.sizes, pb.encode_length_delimited(_LAYER_VALUES, tables.values)
        ),
    )


def _encode_packed_varints(lists: pa.ListArray) -> pa.Array:
    """Encode each list of integers as packed varints."""
    return pb.concat_groups(
        lists.value_lengths().to_numpy(), pb.encode_varints(lists.flatten())
    )


class _ValueTables:
    """Per-group tables of distinct attribute values, with the index of each non-null attribute."""

    def __init__(self, groups: pa.ListArray):
        attributes = groups.flatten().field("tags").flatten()
        columns = [column.dictionary_encode() for column in attributes]
        encoded_values = pa.concat_arrays(
            [_encode_values(column.dictionary) for column in columns]
        )
        code_offsets = np.cumsum([0, *(len(column.dictionary) for column in columns)])
        codes = np.column_stack(
            [column.indices.fill_null(-1).to_numpy() for column in columns]
        )

        self.group = np.repeat(
            np.arange(len(groups)), groups.value_lengths().to_numpy()
        )
        self.feature, self.key = np.nonzero(codes >= 0)
        global_codes = codes[codes >= 0] + code_offsets[self.key]
        group_indices = self.group[self.feature]
        # Order values by first occurrence so that a group's encoding does not depend on its batch.
        entries = pa.array(
            group_indices * len(encoded_values) + global_codes
        ).dictionary_encode()
        entry_groups, entry_codes = np.divmod(
            entries.dictionary.to_numpy(), max(1, len(encoded_values))
        )
        self.sizes = np.bincount(entry_groups, minlength=len(groups))
        self.place = (
            entries.indices.to_numpy()
            - (np.cumsum(self.sizes) - self.sizes)[group_indices]
        )
        self.values = encoded_values.take(entry_codes)


def _encode_values(values: pa.Array) -> pa.Array:
    if pa.types.is_floating(values.type):
        return pb.concat_binary(
            pb.encode_tag(_VALUE_DOUBLE, pb.FIXED64), pb.encode_doubles(values)
        )
    if pa.types.is_boolean(values.type):
        return pb.concat_binary(
            pb.encode_tag(_VALUE_BOOLEAN, pb.VARINT), pb.encode_varints(values)
        )
    if pa.types.is_integer(values.type):
        return pb.concat_binary(
            pb.encode_tag(_VALUE_UNSIGNED, pb.VARINT), pb.encode_varints(values)
        )
    return pb.encode_length_delimited(_VALUE_STRING, values)
