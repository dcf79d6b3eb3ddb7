"""Parse release dates from file names and stored markers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    decode,
    lit,
    regexp_extract_all,
    substring,
    try_element_at,
    when,
)

# A ZIP's central directory is at the end, so this many trailing bytes contain the dated file name.
TAIL_BYTES = 65_536
FILE_NAME_PATTERN = r"INDIR_\w+_(\d{8})\.csv"
STAMP_FORMAT = "yyyyMMdd"


def extract_release_stamp(content: Column | str) -> Column:
    """Extract the yyyyMMdd stamp from the last dated file name in an archive's tail, or null."""
    tail = decode(substring(content, -TAIL_BYTES, TAIL_BYTES), "ISO-8859-1")
    return try_element_at(regexp_extract_all(tail, lit(FILE_NAME_PATTERN)), lit(-1))


def parse_stamp_date(stamp: Column) -> Column:
    """Parse a yyyyMMdd stamp, returning null for malformed input or invalid calendar dates."""
    iso_date = concat_ws(
        "-", stamp.substr(1, 4), stamp.substr(5, 2), stamp.substr(7, 2)
    )
    return when(stamp.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))
