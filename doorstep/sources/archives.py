"""Read zipped address files from a table with ``archive_id`` and the ZIP bytes in ``content``."""

import hashlib
import io
import lzma
import struct
import zlib
from collections.abc import Iterator
from functools import partial
from zipfile import BadZipFile, ZipFile, ZipInfo

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    is_valid_utf8,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    size,
    transform,
    when,
)

from doorstep import files
from doorstep.batches import unpack_content
from doorstep.functions.columns import evaluate_once
from doorstep.schema import ADDRESS_FIELDS
from doorstep.sources import delimited

# Exceptions the standard library raises for corrupt, encrypted or unsupported archives.
ZIP_ERRORS = (
    BadZipFile,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    struct.error,
    zlib.error,
)
BROKEN_STATUSES = ("bad_zip", "no_csv")
RECORD_VERDICTS = ("short", "long", "bad_text", "good")

_CHUNK_BYTES = 1 << 20


def extract_archives(archives_df: DataFrame, folder: str) -> DataFrame:
    """Extract each archive's CSV to ``<folder>/<archive_id>.csv`` and return its metadata.

    Member names are never used in the output path, which prevents collisions and path traversal.
    """

    def extract_csv(download: dict) -> Iterator[dict]:
        status, archive, member = _find_and_verify_csv(download["content"])
        if status != "ok":
            yield {"status": status}
            return
        digest, byte_count = hashlib.sha256(), 0
        with files.creating(f"{folder}/{download['archive_id']}.csv") as target:
            for chunk in _chunks(archive, member):
                digest.update(chunk)
                byte_count += target.write(chunk)
        yield {
            "status": status,
            "member_name": member.filename,
            "byte_count": byte_count,
            "sha256": digest.hexdigest(),
        }

    schema = "status string, member_name string, byte_count bigint, sha256 string"
    return unpack_content(archives_df.dropna(subset="content"), extract_csv, schema)


def read_address_records(archives_df: DataFrame) -> DataFrame:
    """Parse each archive's CSV into one row per record, mapping address fields by header name.

    ``verdict`` is one of ``RECORD_VERDICTS``, and ``record`` holds the raw bytes unless the verdict
    is 'good'. A broken archive yields one row with a verdict in ``BROKEN_STATUSES``. Rows with a
    null verdict are placeholders, so that files without records still appear in the result.
    ``delimiter`` and ``header`` describe the source file.
    """
    schema = f"status string, {delimited.BLOCK_SCHEMA}"
    blocks_df = unpack_content(
        archives_df.dropna(subset="content"), _read_archive_blocks, schema
    )
    header = col("header")
    delimiter = col("delimiter")
    values = col("values")
    header_names = delimited.split_values(
        lower(make_valid_utf8(header.cast("string"))), delimiter
    )
    positions = transform(
        lit(list(ADDRESS_FIELDS)), lambda field: array_position(header, field)
    )
    blocks_df = delimited.repartition_blocks(blocks_df, "archive_id").withColumn(
        "header", header_names
    )
    records_df = delimited.explode_records(blocks_df.withColumn("positions", positions))

    text = col("record").cast("string")
    parsed_values = delimited.split_values(make_valid_utf8(text), delimiter)
    verdict = (
        when(col("record").isNull(), nullif("status", lit("ok")))
        .when(size(values) < size(header), "short")
        .when(size(values) > size(header), "long")
        .when(~col("is_text"), "bad_text")
        .otherwise("good")
    )
    fields = (
        delimited.value_at(values, col("positions")[i])
        for i in range(len(ADDRESS_FIELDS))
    )
    return (
        records_df.select(
            "*",
            evaluate_once(
                parsed_values.alias("values"), is_valid_utf8(text).alias("is_text")
            ),
        )
        .withColumn("verdict", verdict)
        .withColumn("record", when(col("verdict") != "good", col("record")))
        .withColumns(dict(zip(ADDRESS_FIELDS, fields)))
        .drop("status", "positions", "values", "is_text")
    )


def _read_archive_blocks(download: dict) -> Iterator[dict]:
    status, archive, member = _find_and_verify_csv(download["content"])
    if status != "ok":
        yield {"status": status}
        return
    with archive.open(member) as stream:
        for block in delimited.read_record_blocks(stream):
            yield {"status": status, **block}


def _find_and_verify_csv(content: bytes) -> tuple[str, ZipFile | None, ZipInfo | None]:
    """Find the first CSV member and read it fully, since corruption may only surface at EOF."""
    try:
        archive = ZipFile(io.BytesIO(content))
        for member in archive.infolist():
            if member.filename.lower().endswith(".csv"):
                for _ in _chunks(archive, member):
                    pass
                return "ok", archive, member
    except ZIP_ERRORS:
        return "bad_zip", None, None
    return "no_csv", None, None


def _chunks(archive: ZipFile, member: ZipInfo) -> Iterator[bytes]:
    with archive.open(member) as stream:
        yield from iter(partial(stream.read, _CHUNK_BYTES), b"")
