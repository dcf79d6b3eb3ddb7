"""Parse delimited text whose dialect and column layout vary between files.

Only record boundary detection requires a sequential read. One task per file does this and emits
blocks of records, which any executor can then split into values using column expressions.
"""

import codecs
import re
from collections.abc import Iterator
from functools import cache
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    get,
    lit,
    nullif,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from doorstep.session import get_parallelism

# Candidate delimiters, in tie-breaking order.
DELIMITERS = (";", ",", "|", "\t")
BLOCK_SCHEMA = (
    "delimiter string, header binary, first_record_no bigint, records array<binary>"
)

_BLOCK_BYTES = 1 << 20
_QUOTED_TEXT_PATTERN = '[^"]*+(?:""[^"]*+)*+'


def read_record_blocks(
    stream: BinaryIO, delimiter: str | None = None, block_bytes: int = _BLOCK_BYTES
) -> Iterator[dict]:
    """Yield one or more ``BLOCK_SCHEMA`` rows for a file, skipping empty lines."""
    buffer = stream.readline().removeprefix(codecs.BOM_UTF8)
    while buffer in (b"\n", b"\r\n"):
        buffer = stream.readline()
    delimiter = delimiter or max(
        DELIMITERS, key=lambda candidate: buffer.count(candidate.encode())
    )

    header, record_no, at_eof = b"", 1, False
    while not at_eof:
        read_size = max(block_bytes, len(buffer))
        chunk = stream.read(read_size)
        at_eof = len(chunk) < read_size
        records, buffer = _split_complete_records(buffer + chunk, delimiter)
        if at_eof and buffer:
            records.append(buffer)
        if records and not header:
            header = records.pop(0)
        if records or at_eof:
            yield {
                "delimiter": delimiter,
                "header": header,
                "first_record_no": record_no,
                "records": records,
            }
        record_no += len(records)


def repartition_blocks(blocks_df: DataFrame, file_key: str) -> DataFrame:
    """Repartition blocks so that a single large file is parsed by many tasks."""
    return blocks_df.repartition(
        get_parallelism(blocks_df.sparkSession), file_key, "first_record_no"
    )


def explode_records(blocks_df: DataFrame) -> DataFrame:
    """Return one row per ``record`` with its ``record_no``; both are null for an empty block."""
    return (
        blocks_df.select("*", posexplode_outer("records").alias("record_no", "record"))
        .withColumn("record_no", col("first_record_no") + col("record_no"))
        .drop("records", "first_record_no")
    )


def split_values(record: Column, delimiter: Column) -> Column:
    """Split a record into values. Quotes open only at the start of a value and may be unclosed."""
    escaped_delimiter = concat(lit("\\"), delimiter)
    value_pattern = format_string(
        f'%1$s((?:"{_QUOTED_TEXT_PATTERN}"?)?+[^%1$s]*+)', escaped_delimiter
    )
    unquoted_values = transform(
        regexp_extract_all(concat(delimiter, record), value_pattern), _unquote
    )
    return when(record.contains('"'), unquoted_values).otherwise(
        split(record, escaped_delimiter)
    )


def value_at(values: Column, position: Column) -> Column:
    """Return the value at a 1-based position; null if empty, missing, or the position is 0."""
    return nullif(get(values, position.cast("int") - 1), lit(""))


def _unquote(value: Column) -> Column:
    quoted_text, suffix = (
        regexp_extract(value, f'(?s)\\A"({_QUOTED_TEXT_PATTERN})"?(.*)', group)
        for group in (1, 2)
    )
    unquoted = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
    return when(value.startswith('"'), unquoted).otherwise(value)


def _split_complete_records(buffer: bytes, delimiter: str) -> tuple[list[bytes], bytes]:
    """Return the complete records in the buffer and the remaining bytes."""
    if b'"' in buffer:
        lines, end, pattern = [], 0, _compile_record_pattern(delimiter)
        while match := pattern.match(buffer, end):
            lines.append(match[1])
            end = match.end()
        remainder = buffer[end:]
    else:
        *lines, remainder = buffer.split(b"\n")
    return [record for line in lines if (record := line.removesuffix(b"\r"))], remainder


@cache
def _compile_record_pattern(delimiter: str) -> re.Pattern:
    escaped_delimiter = re.escape(delimiter)
    value_pattern = f'(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^{escaped_delimiter}\n]*+'
    return re.compile(
        f'([^"\n]*+|{value_pattern}(?:{escaped_delimiter}{value_pattern})*+)\n'.encode()
    )
