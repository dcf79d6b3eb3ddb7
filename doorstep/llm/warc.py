"""Read and write WARC 1.1 records in ``.warc.gz`` files and a content-addressed archive.

A *record* is a row of two binary columns. ``header`` is everything before the payload: the WARC
fields and, if present, the HTTP header. ``payload`` is the rest of the record's block.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    encode,
    format_string,
    get,
    length,
    lit,
    lpad,
    pmod,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    sha2,
    struct,
    substring,
    substring_index,
    translate,
    unhex,
    when,
    xxhash64,
)

from doorstep import files
from doorstep.batches import map_batches, unpack_content
from doorstep.functions.columns import evaluate_once
from doorstep.llm.tables import materialize
from doorstep.operators.joins import attach, prevent_broadcast, union_by_name
from doorstep.session import get_parallelism

_RECORD_END = b"\r\n\r\n"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^Content-Length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"^Content-Type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")


class Archive:
    """A directory of deduplicated payloads, keyed by SHA-256, and their verbatim record headers."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._payloads = f"{folder}/payloads"
        self._headers = f"{folder}/headers"

    def write_records(self, records: DataFrame) -> "Archive":
        """Write records to a new archive, keeping duplicates and treating nulls as empty."""
        header, payload = (coalesce(name, lit(b"")) for name in ("header", "payload"))
        self._write_payloads(records, payload)
        headers = records.select(
            header.alias("header"), _content_address(payload).alias("address")
        )
        materialize(headers, self._headers)
        return self

    def write_pages(
        self, pages: DataFrame, captured_at: str, min_revisit_bytes: int = 0
    ) -> "Archive":
        """Write a new archive with one record per row of ``page_id``, ``url`` and ``html``.

        Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the
        smallest ID becomes a response and the others become revisits of it. Smaller payloads are
        always responses. ``captured_at`` is the record timestamp, e.g. ``2025-01-31T12:00:00Z``.

        A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``.
        Whitespace and control characters in URLs are replaced with ``%20``. A page without an ID is
        always a response, and duplicate rows produce duplicate records. Other columns are ignored.
        Empty input produces an empty archive.
        """
        payload = coalesce("html", lit("")).cast("binary")
        self._write_payloads(pages, payload)
        metadata = materialize(
            pages.select(
                "page_id",
                "url",
                _content_address(payload).alias("address"),
                F.sha1(payload).alias("sha1"),
                length(payload).alias("size"),
            )
        )
        originals = (
            metadata.filter(
                col("page_id").isNotNull() & (col("size") >= min_revisit_bytes)
            )
            .groupBy("address")
            .agg(
                F.min(struct("page_id", "url")).alias("original"),
                F.count("*").alias("count"),
            )
            .filter("count > 1")
        )
        is_revisit = coalesce(col("page_id") != col("original.page_id"), lit(False))
        headers = attach(metadata, prevent_broadcast(originals), ["address"]).select(
            _build_page_header(is_revisit, captured_at).alias("header"),
            when(~is_revisit, col("address")).alias("address"),
        )
        materialize(headers, self._headers)
        return self

    def records(self, shard: int = 0, num_shards: int = 1) -> DataFrame:
        """All records, or one part of them, byte for byte. A lost or altered payload is an error.

        Both sides of the join come straight from a shuffle, so Spark splits a much-used payload.
        """
        reader = self._spark.read
        in_shard = pmod(xxhash64("address"), num_shards) == shard
        headers = (
            reader.schema("header binary, address binary")
            .parquet(self._headers)
            .filter(in_shard)
        )
        payloads = (
            reader.schema("address binary, payload binary")
            .parquet(self._payloads)
            .filter(in_shard)
        )
        error_message = concat(lit("Lost or altered payload "), F.hex("address"))
        digest_matches = _content_address(col("payload")) == col("address")
        payload = when(digest_matches, col("payload")).otherwise(
            raise_error(error_message)
        )
        with_payload = headers.filter("address IS NOT NULL").join(
            prevent_broadcast(payloads), "address", "left"
        )
        header_only = headers.filter("address IS NULL").select("header", lit(b""))
        return with_payload.select("header", payload.alias("payload")).union(
            header_only
        )

    def export(self, folder: str, num_shards: int = 2) -> DataFrame:
        """Export all records as WARC files and return the file listing, like :func:`write_warc`.

        Shards are joined one at a time, so each frees its scratch space for the next.
        """
        shards = (self.records(index, num_shards) for index in range(num_shards))
        return union_by_name(
            *(
                write_warc(shard, f"{folder}/{index}")
                for index, shard in enumerate(shards)
            )
        )

    def _write_payloads(self, df: DataFrame, payload: Column) -> None:
        """Write payloads, deduplicating by content so that digest collisions are detected."""
        payloads = df.select(
            _content_address(payload).alias("address"), payload.alias("payload")
        )
        stored = materialize(
            payloads.filter(length("payload") > 0).distinct(), self._payloads
        )
        if not stored.groupBy("address").count().filter("count > 1").isEmpty():
            raise ValueError("Different payloads have the same digest.")


def write_warc(records: DataFrame, folder: str, level: int = 3) -> DataFrame:
    """Write one ``.warc.gz`` file per partition, with one gzip member per record.

    Returns the ``path`` and ``n_records`` of each file. Files are written atomically, and a retried
    task overwrites its own file.
    """
    folder = files.qualify_path(records.sparkSession, folder)
    write_partition = partial(_write_file, folder=folder, level=level)
    serialized = records.select(
        concat("header", "payload", lit(_RECORD_END)).alias("record")
    )
    return materialize(
        map_batches(serialized, write_partition, "path string, n_records bigint")
    )


def read_warc(listing: DataFrame) -> DataFrame:
    """Read the files in the ``path`` column into rows of ``path``, ``header`` and ``payload``.

    Files are streamed, so they can be of any size, and ``.gz`` files are decompressed. Fails on a
    malformed or truncated file.
    """
    paths = listing.select("path").repartition(get_parallelism(listing.sparkSession))
    return unpack_content(paths, _read_file, "header binary, payload binary")


def summarize_payloads(records: DataFrame) -> DataFrame:
    """Summarize the full payload of each page record, resolving revisits to their responses.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (base32 SHA-1), ``record_type``, the
    page that a revisit ``refers_to``, and ``url``. Size and digest are computed from the payload
    bytes, not read from the headers, and are null for a revisit whose response is not in the input.
    """
    fields = substring_index(decode("header", "ISO-8859-1"), "\r\n\r\n", 1)
    metadata = records.select("payload", evaluate_once(fields.alias("fields"))).select(
        _extract_header_field("WARC-Page-ID").try_cast("bigint").alias("page_id"),
        _extract_header_field("WARC-Type").alias("record_type"),
        encode(_extract_header_field("WARC-Target-URI"), "ISO-8859-1")
        .cast("string")
        .alias("url"),
        coalesce(
            _extract_header_field("WARC-Refers-To"),
            _extract_header_field("WARC-Record-ID"),
        ).alias("holder"),
        length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("sha1"),
    )
    metadata = materialize(metadata)
    is_revisit = col("record_type").eqNullSafe("revisit")
    full_records = metadata.filter(~is_revisit)
    targets = full_records.select(
        "holder", "payload_bytes", "sha1", col("page_id").alias("refers_to")
    )
    revisits = metadata.filter(is_revisit).drop("payload_bytes", "sha1")
    revisits = revisits.join(prevent_broadcast(targets.distinct()), "holder", "left")
    return revisits.unionByName(full_records, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        _hex_to_base32(col("sha1")).alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
    )


def _content_address(payload: Column) -> Column:
    """Return the payload's SHA-256 storage key, or null if it is empty and needs no storage."""
    return when(length(payload) > 0, unhex(sha2(payload, 256)))


def _hex_to_base32(sha1: Column) -> Column:
    """Convert 40 hex digits to RFC 4648 base32, mapping every 10 digits to 8 characters."""
    chunks = (
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    conv_alphabet = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    base32_alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    return translate(concat(*chunks), conv_alphabet, base32_alphabet)


def _extract_header_field(name: str) -> Column:
    values = regexp_extract_all("fields", lit(rf"\n(?i:{name}):[ \t]*([^\r\n]*)"))
    return get(values, 0)


def _build_page_header(is_revisit: Column, captured_at: str) -> Column:
    def sanitize_uri(url_col: str) -> Column:
        return regexp_replace(
            coalesce(url_col, lit("about:blank")), r"[\x00-\x20\x7F]", "%20"
        )

    def build_record_id(page_id_col: str, url_col: str) -> Column:
        digest = sha2(
            concat_ws(" ", lit(captured_at), page_id_col, url_col, "sha1"), 256
        )
        uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
        return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")

    http_header = format_string(_HTTP_HEADER_TEMPLATE, "size")
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id", "url"),
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": sanitize_uri("url"),
        "WARC-Page-ID": col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(
            is_revisit, build_record_id("original.page_id", "original.url")
        ),
        "WARC-Refers-To-Target-URI": when(is_revisit, sanitize_uri("original.url")),
        "WARC-Refers-To-Date": when(is_revisit, captured_at),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), http_header).cast(
        "binary"
    )


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, level: int
) -> Iterator[pa.RecordBatch]:
    records = (
        record.as_buffer()
        for batch in batches
        for record in batch["record"].drop_null()
    )
    if (first := next(records, None)) is None:
        return
    path = f"{folder}/part-{TaskContext.get().partitionId():05d}.warc.gz"
    with files.creating(path) as stream:
        for count, record in enumerate(chain([first], records), 1):
            stream.write(zlib.compress(record, level, wbits=16 + zlib.MAX_WBITS))
    yield pa.record_batch({"path": [path], "n_records": [count]})


def _read_file(row: dict) -> Iterator[dict]:
    with files.open_file(row["path"]) as raw:
        buffered = io.BufferedReader(raw, 1 << 20)
        stream = (
            gzip.GzipFile(fileobj=buffered) if row["path"].endswith(".gz") else buffered
        )
        while version_line := stream.readline():
            yield _read_record(version_line, stream, row["path"])


def _read_record(version_line: bytes, stream: BinaryIO, path: str) -> dict:
    lines = [version_line]
    while lines[-1].strip():
        lines.append(stream.readline())
    fields = b"".join(lines)
    if not version_line.startswith(b"WARC/") or not (
        length_match := _CONTENT_LENGTH_PATTERN.search(fields)
    ):
        raise ValueError(f"{path} has a malformed WARC header.")
    block = stream.read(int(length_match[1]))
    if stream.read(len(_RECORD_END)) != _RECORD_END:
        raise ValueError(f"{path} has a truncated WARC record.")
    payload_start = 0
    if _HTTP_CONTENT_TYPE_PATTERN.search(fields):
        payload_start = (
            blank_line.end()
            if (blank_line := _BLANK_LINE_PATTERN.search(block))
            else len(block)
        )
    return {"header": fields + block[:payload_start], "payload": block[payload_start:]}
