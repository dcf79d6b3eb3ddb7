"""Parse and validate decimal-comma coordinates, and convert them to and from WKB points."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hypot, lit, replace, substring, when

from doorstep.batches import to_complex_points, batch_udf
from doorstep.geometry import wkb
from doorstep.units import METRES_PER_DEGREE

_DECIMAL_PATTERN = (
    r"\A\s*+[+-]?+([0-9]++[.,]?+[0-9]*+|[.,][0-9]++)([eE][+-]?+[0-9]++)?+\s*+\z"
)

_WKB_POINT_DTYPE = np.dtype(
    [("little_endian", "u1"), ("kind", "<u4"), ("point", "<c16")]
)


def parse_decimal(text: Column) -> Column:
    """Parse a finite number with a decimal comma or point.

    Returns null for invalid input such as 'NaN', '1.234,5' or '12,5d'.
    """
    value = replace(text, lit(","), lit(".")).try_cast("double")
    # The cast also accepts hexadecimal, type suffixes and control characters. Text that starts with
    # 1-9 and ends in a digit has none of these, so nearly all values can skip the regex.
    last_byte = substring(text.cast("binary"), -1, 1)
    is_plain_number = (text >= "1") & (text < ":") & last_byte.between(b"0", b"9")
    is_finite = value - value == 0
    return when(is_finite & (is_plain_number | text.rlike(_DECIMAL_PATTERN)), value)


def has_coordinates() -> Column:
    """Return whether a row's parsed coordinates are non-null."""
    return col("longitude").isNotNull()


def has_valid_coordinates() -> Column:
    """Return whether a row's parsed longitude and latitude are non-null and within range."""
    return has_coordinates() & (F.abs("longitude") <= 180) & (F.abs("latitude") <= 90)


def planar_distance_metres(dx: Column, dy: Column) -> Column:
    """Convert coordinate deltas in degrees to a planar distance in metres."""
    return hypot(dx, dy) * METRES_PER_DEGREE


def encode_points(x: pa.Array, y: pa.Array) -> pa.Array:
    """Encode coordinates as 21-byte little-endian WKB points, or null if either one is null."""
    records = np.empty(len(x), _WKB_POINT_DTYPE)
    records["little_endian"], records["kind"], records["point"] = (
        1,
        wkb.POINT,
        to_complex_points(x, y),
    )
    buffers = [None, pa.py_buffer(records.tobytes())]
    encoded = pa.Array.from_buffers(
        pa.binary(_WKB_POINT_DTYPE.itemsize), len(x), buffers
    )
    return pc.if_else(
        pc.and_(x.is_valid(), y.is_valid()), encoded.cast(pa.binary()), None
    )


point_geometry = batch_udf("binary")(encode_points)


@batch_udf("struct<longitude:double,latitude:double>")
def point_coordinates(geometry: pa.Array) -> pa.Array:
    """Decode WKB points of either byte order into longitude and latitude."""
    record_size = _WKB_POINT_DTYPE.itemsize
    fixed_width = geometry.fill_null(bytes(record_size)).cast(pa.binary(record_size))
    records = np.frombuffer(
        fixed_width.buffers()[1],
        _WKB_POINT_DTYPE,
        len(fixed_width),
        fixed_width.offset * record_size,
    )
    points = np.where(
        records["little_endian"], records["point"], records["point"].byteswap()
    )
    return pa.StructArray.from_arrays(
        [points.real, points.imag], ["longitude", "latitude"], mask=geometry.is_null()
    )
