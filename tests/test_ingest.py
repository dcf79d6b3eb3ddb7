import csv
import hashlib
import io
import json
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from doorstep.plans import ingest, lookup
from doorstep.schema import ADDRESS_FIELDS
from doorstep.sources.delimited import read_record_blocks, split_values
from tests.support import decode
from tests.support.compare import (
    assert_same_rows,
    collect_by_key,
    latest_version_dir,
    collect_rows,
    read_table_rows,
)
from tests.support.expected import latest_archives

# Synthetic records built from the few characters that affect CSV parsing.
CSV_TEXT_STRATEGY = st.lists(
    st.sampled_from(["a", "b", ";", '"', '""', "\n", "\r\n"])
).map("".join)


def parse(text: str) -> list[list[str]]:
    return [
        row for row in csv.reader(io.StringIO(text, newline=""), delimiter=";") if row
    ]


def downloaded_archives(data_dir: str) -> list[dict]:
    return [
        row
        for row in read_table_rows(data_dir, "address_archives")
        if row["content"] is not None
    ]


@given(CSV_TEXT_STRATEGY, st.integers(1, 9))
def test_record_boundaries_are_independent_of_block_size(text, block_bytes):
    stream = io.BytesIO(f"x;y\n{text}".encode())
    numbered_records = [
        (record_no, parse(record.decode()))
        for block in read_record_blocks(stream, block_bytes=block_bytes)
        for record_no, record in enumerate(block["records"], block["first_record_no"])
    ]
    assert numbered_records == [
        (record_no, [row]) for record_no, row in enumerate(parse(text), 1)
    ]


def test_split_values_matches_stdlib_csv(spark):
    records = [""]
    for _ in range(6):
        records += [record + character for record in records for character in 'a;"']
    records = [*sorted(set(records) - {""}), '"' + 'x""' * 20_000 + '";y']
    df = spark.createDataFrame([(record,) for record in records], "record string")
    for record, values in df.select(
        "*", split_values(col("record"), lit(";"))
    ).collect():
        assert [values] == parse(record)


def test_csv_files_are_extracted_unchanged(spark, data_dir, tmp_path):
    manifest = collect_by_key(
        ingest.read_zipped_csv(spark, data_dir, output_dir=tmp_path), "archive_id"
    )
    version_dir = latest_version_dir(tmp_path, "landed_files")
    assert len(manifest) == len(downloaded_archives(data_dir))
    for archive in downloaded_archives(data_dir):
        status, name, data = decode.read_csv_member(archive["content"])
        row = manifest[archive["archive_id"]]
        csv_path = version_dir / f"files/{archive['archive_id']}.csv"
        assert (row["status"], row["member_name"], csv_path.exists()) == (
            status,
            name,
            status == "ok",
        )
        if status == "ok":
            assert csv_path.read_bytes() == data
            assert row["byte_count"] == len(data)
            assert row["sha256"] == hashlib.sha256(data).hexdigest()


def test_merge_keeps_valid_records_and_quarantines_invalid_ones(
    spark, data_dir, tmp_path
):
    merged_df = ingest.merge_address_files(spark, data_dir, output_dir=tmp_path)
    valid_records, rejection_counts = [], Counter()
    for archive in downloaded_archives(data_dir):
        status, _, data = decode.read_csv_member(archive["content"])
        rejection_counts[status] += status != "ok"
        for record in decode.parse_csv_records(data or b"")[2]:
            if (verdict := record.pop("verdict")) == "good":
                valid_records.append({"archive_id": archive["archive_id"], **record})
            else:
                rejection_counts[verdict] += 1
    assert_same_rows(collect_rows(merged_df), valid_records)
    rejected_df = spark.read.parquet(
        str(latest_version_dir(tmp_path, "raw_addresses") / "rejected")
    )
    assert Counter(row.reason for row in rejected_df.collect()) == rejection_counts


def test_audit_reports_every_readable_file(spark, data_dir):
    expected = []
    for archive in downloaded_archives(data_dir):
        if (data := decode.read_csv_member(archive["content"])[2]) is not None:
            delimiter, header, records = decode.parse_csv_records(data)
            known_fields = [
                name for name in dict.fromkeys(header) if name in ADDRESS_FIELDS
            ]
            verdict_counts = Counter(record["verdict"] for record in records)
            expected.append(
                {
                    "archive_id": archive["archive_id"],
                    "delimiter": delimiter,
                    "missing_fields": ",".join(
                        name for name in ADDRESS_FIELDS if name not in header
                    ),
                    "extra_fields": ",".join(
                        name for name in header if name not in ADDRESS_FIELDS
                    ),
                    "reordered": known_fields
                    != sorted(known_fields, key=ADDRESS_FIELDS.index),
                    **{
                        f"{v}_count": verdict_counts[v]
                        for v in ("short", "long", "bad_text", "good")
                    },
                }
            )
    assert_same_rows(
        collect_rows(ingest.audit_address_files(spark, data_dir)), expected
    )


def test_reconciles_national_file_with_regional_files(spark, data_dir):
    regions = [row["region_code"] for row in read_table_rows(data_dir, "region_codes")]
    records_by_key = defaultdict(lambda: ([], []))
    for dataset, archives in latest_archives(data_dir).items():
        if decode.read_csv_member(archives.get("ITA", b""))[0] == "ok":
            for region in [*regions, "ITA"]:
                for record in decode.read_valid_records(archives.get(region)):
                    records_by_key[dataset, record["codice_istat"]][
                        region == "ITA"
                    ].append(record)
    expected = set()
    for key, sides in records_by_key.items():
        regional, national = (
            {r["progressivo_accesso"] for r in side} - {None} for side in sides
        )
        located_counts = (
            sum(decode.parse_point(r) is not None for r in side) for side in sides
        )
        unmatched_counts = len(regional - national), len(national - regional)
        expected.add((*key, *map(len, sides), *located_counts, *unmatched_counts))
    assert set(ingest.compare_national_regional(spark, data_dir).collect()) == expected


def expected_municipality_entries(data_dir: str) -> list[dict]:
    entries = []
    for file in sorted(
        read_table_rows(data_dir, "municipality_files"), key=lambda row: row["file_id"]
    ):
        header, *records = parse(file["content"].decode("latin-1")) or [[]]
        for values in (dict(zip(header, map(str.strip, record))) for record in records):
            code = values.get("Codice Comune formato numerico")
            name = values.get("Denominazione in italiano")
            if code and name:
                entries.append(
                    {"codice_istat": code.rjust(6, "0"), "nome_comune": name}
                )
    return sorted(entries, key=lambda entry: entry["codice_istat"])


def test_lookup_is_written_as_sorted_indented_json_array(
    spark, data_dir, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    lookup_path = Path(tmp_path, "lookup.json")
    lookup_path.write_text("an earlier lookup" * 10_000)
    entries = collect_rows(lookup.build_lookup(spark, data_dir, output_dir=tmp_path))
    expected = expected_municipality_entries(data_dir)
    assert (
        lookup_path.read_text("utf-8")
        == json.dumps(expected, ensure_ascii=False, indent=2) + "\n"
    )
    assert_same_rows(
        entries, [{"entry_index": i, **entry} for i, entry in enumerate(expected)]
    )


def test_municipality_audit_counts_every_record(spark, awkward_dir):
    assert sorted(lookup.audit_municipality_files(spark, awkward_dir).collect()) == [
        (1, "a.csv", 0, 1, 1, 4),
        (2, "b.csv", 0, 0, 1, 1),
        (3, "c.csv", 1, 0, 0, 0),
        (4, "d.csv", 0, 0, 0, 0),
    ]


def test_lookup_diff_reports_only_actual_changes(spark, awkward_dir):
    address_counts = Counter(
        row["codice_istat"] for row in read_table_rows(awkward_dir, "address_rows")
    )
    assert sorted(lookup.diff_lookup_editions(spark, awkward_dir).collect()) == [
        ("001002", "renamed", "Altra", "Alfa", address_counts["001002"]),
        ("001003", "dropped", "Tre", None, address_counts["001003"]),
        ("1234567", "renamed", "Lunga", 'Ca\' "Alta"\r\nBassa', 0),
    ]


def test_missing_lookup_file_raises(spark, awkward_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="no municipality lookup"):
        lookup.enrich_with_lookup(
            spark, awkward_dir, lookup_file=f"{tmp_path}/absent.json"
        )
