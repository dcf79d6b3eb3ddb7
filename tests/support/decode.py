"""Pure-Python reference decoders for zipped CSV files, vector tiles and PMTiles archives."""

import csv
import gzip
import io
import math
import re
import struct
import zipfile
from collections.abc import Iterator
from itertools import accumulate, islice

from doorstep.schema import ADDRESS_FIELDS


def number(text: str | None) -> float | None:
    text = (text or "").replace(",", ".")
    if re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text, re.ASCII):
        return float(text) if math.isfinite(float(text)) else None
    return None


def parse_point(row: dict) -> tuple[float, float] | None:
    point = number(row["coord_x_comune"]), number(row["coord_y_comune"])
    return None if None in point else point


def is_mappable(point: tuple | None) -> bool:
    return point is not None and abs(point[0]) <= 180 and abs(point[1]) <= 90


def point_to_tile(point: tuple, zoom: int) -> tuple[int, int]:
    mercator_y = (1 - math.asinh(math.tan(math.radians(point[1]))) / math.pi) / 2
    normalized = (point[0] + 180) / 360, mercator_y
    return tuple(
        min(max(math.floor(coord * 2**zoom), 0), 2**zoom - 1) for coord in normalized
    )


def read_csv_member(content: bytes) -> tuple[str, str | None, bytes | None]:
    """Return the read status, name and bytes of the first CSV file in a ZIP archive."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        names = [name for name in archive.namelist() if name.lower().endswith(".csv")]
        return (
            ("ok", names[0], archive.read(names[0]))
            if names
            else ("no_csv", None, None)
        )
    except zipfile.BadZipFile:
        return "bad_zip", None, None


def parse_csv_records(data: bytes) -> tuple[str, list[str], list[dict]]:
    """Return the delimiter, lowercase header, and each record's number, status and fields."""
    text = data.decode("utf-8-sig", "surrogateescape")
    delimiter = max(";,|\t", key=text.split("\n")[0].count)
    rows = filter(None, csv.reader(io.StringIO(text, newline=""), delimiter=delimiter))
    header = [name.lower() for name in next(rows, [])]
    records = []
    for record_no, values in enumerate(rows, 1):
        record = {"record_no": record_no, "verdict": "good"}
        if len(values) != len(header):
            record["verdict"] = "short" if len(values) < len(header) else "long"
        elif any(0xDC80 <= ord(char) <= 0xDCFF for char in "".join(values)):
            record["verdict"] = "bad_text"
        by_column = dict(reversed(list(zip(header, values))))
        records.append(
            record | {name: by_column.get(name) or None for name in ADDRESS_FIELDS}
        )
    return delimiter, header, records


def read_valid_records(content: bytes | None) -> list[dict]:
    data = read_csv_member(content or b"")[2] or b""
    return [
        record
        for record in parse_csv_records(data)[2]
        if record.pop("verdict") == "good"
    ]


def decode_varints(stream: Iterator[int]) -> Iterator[int]:
    value = shift = 0
    for byte in stream:
        value = value | (byte & 127) << shift
        shift = shift + 7
        if byte < 128:
            yield value
            value = shift = 0


def message(data: bytes) -> dict[int, list]:
    stream, fields = iter(data), {}
    for key in decode_varints(stream):
        value = 8 if key & 7 == 1 else next(decode_varints(stream))
        if key & 7:
            size, value = value, bytes(islice(stream, value))
            assert len(value) == size
        fields.setdefault(key >> 3, []).append(value)
    return fields


def decode_tile_features(
    data: bytes, layer_name: str, geometry_type: int
) -> list[tuple[list, dict]]:
    """Return the paths and attributes of each feature in a single-layer vector tile."""
    (layer,) = map(message, message(data)[3])
    assert (layer[1], layer[5], layer[15]) == ([layer_name.encode()], [4096], [2])
    decoders = {
        1: bytes.decode,
        3: lambda raw: struct.unpack("<d", raw)[0],
        5: int,
        7: bool,
    }
    values = [
        decoders[n](raw)
        for value in layer.get(4, [])
        for n, (raw,) in message(value).items()
    ]
    features = []
    for feature in map(message, layer[2]):
        assert feature[3] == [geometry_type]
        tags = decode_varints(feature.get(2, [b""])[0])
        attributes = {
            layer[3][key].decode(): values[value] for key, value in zip(tags, tags)
        }
        features.append((_decode_paths(decode_varints(feature[4][0])), attributes))
    return features


def _decode_paths(varints: Iterator[int]) -> list[list[tuple]]:
    paths, cursor = [], (0, 0)
    for command in varints:
        if command & 7 == 1:
            paths.append([])
        for _ in range(0 if command & 7 == 7 else command >> 3):
            deltas = (-(n + 1) // 2 if n % 2 else n // 2 for n in islice(varints, 2))
            cursor = tuple(coord + delta for coord, delta in zip(cursor, deltas))
            paths[-1].append(cursor)
    return paths


def read_tile_index(data: bytes) -> dict[int, tuple[int, int]]:
    """Map each tile ID to its byte offset and length by traversing the PMTiles directories."""
    assert data[:8] == b"PMTiles\x03"
    root_offset, root_size, _, _, leaves_offset, _, tiles_offset, tiles_size = (
        struct.unpack_from("<8Q", data, 8)
    )
    assert root_offset + root_size <= 16_384 and tiles_offset + tiles_size == len(data)

    def iter_entries(start: int, size: int) -> Iterator[tuple]:
        count, *varints = decode_varints(gzip.decompress(data[start : start + size]))
        id_deltas, run_lengths, lengths, offsets = (
            varints[i * count : (i + 1) * count] for i in range(4)
        )
        end = 0
        for tile_id, run_length, length, offset in zip(
            accumulate(id_deltas), run_lengths, lengths, offsets
        ):
            offset = offset - 1 if offset else end
            end = offset + length
            if run_length:
                yield tile_id, (tiles_offset + offset, length)
            else:
                yield from iter_entries(leaves_offset + offset, length)

    return dict(iter_entries(root_offset, root_size))
