"""Minimal Protocol Buffers support for map tiles: vectorised encoding and message decoding."""

from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Wire types.
VARINT, FIXED64, DELIMITED = 0, 1, 2


def encode_tag(field_number: int, wire_type: int) -> bytes:
    """Encode a single-byte field tag. The field number must be below 16."""
    return bytes([field_number << 3 | wire_type])


def encode_varints(values: np.ndarray | pa.Array | list[int]) -> pa.BinaryArray:
    """Encode each non-negative integer as a base-128 varint."""
    values = np.asarray(values, np.int64)
    max_bytes = max(1, -(-int(values.max(initial=0)).bit_length() // 7))
    shifted = values[:, None] >> 7 * np.arange(max_bytes)
    byte_mask = shifted > 0
    byte_mask[:, 0] = True
    data = (shifted & 0x7F | (shifted > 0x7F) << 7)[byte_mask].astype(np.uint8)
    offsets = np.append(0, np.cumsum(byte_mask.sum(axis=1))).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(values), buffers)


def encode_doubles(values: pa.Array) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(np.asarray(values, "<f8").tobytes())]
    return pa.Array.from_buffers(pa.binary(8), len(values), buffers).cast(pa.binary())


def concat_binary(*parts: pa.Array | bytes) -> pa.BinaryArray:
    """Concatenate binary arrays and constants element-wise."""
    return pc.binary_join_element_wise(*parts, b"")


def concat_groups(sizes: np.ndarray, items: pa.Array) -> pa.BinaryArray:
    """Concatenate consecutive items in groups of the given sizes."""
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(offsets, items), b"")


def encode_length_delimited(field_number: int, payloads: pa.Array) -> pa.BinaryArray:
    """Encode each payload as a length-delimited field."""
    payloads = payloads.cast(pa.binary())
    return concat_binary(
        encode_tag(field_number, DELIMITED),
        encode_varints(pc.binary_length(payloads)),
        payloads,
    )


def read_varints(stream: Iterator[int]) -> Iterator[int]:
    value = shift = 0
    for byte in stream:
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
        if byte <= 0x7F:
            yield value
            value = shift = 0


def read_fields(message: bytes) -> dict[int, list]:
    """Decode a message into value lists by field number: integers for varints, otherwise bytes."""
    stream, fields = iter(message), defaultdict(list)
    for tag in (varints := read_varints(stream)):
        field_number, wire_type = divmod(tag, 8)
        value = 8 if wire_type == FIXED64 else next(varints)
        fields[field_number].append(
            value if wire_type == VARINT else bytes(islice(stream, value))
        )
    return fields
