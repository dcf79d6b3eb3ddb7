"""Build, audit and apply the lookup table that maps municipality codes to names."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, when, zeroifnull

from doorstep.functions.text import strip
from doorstep.operators.cleaning import (
    normalize_lookup,
    deduplicate_lookup,
    join_lookup_names,
)
from doorstep.schema import CODE_COLUMN
from doorstep.session import resolve_output_folder, stage
from doorstep.sinks.lookup import LOOKUP_FILE, write_json_lookup
from doorstep.sinks.output import Output
from doorstep.sources.lookup import read_json_lookup, read_latin1_csv
from doorstep.sources.register import Register

log = logging.getLogger(__name__)


def build_lookup(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the sorted JSON lookup from the downloaded municipality files.

    All files are merged and sorted by code, file and record, keeping duplicates. Records missing
    either required column are quarantined. Returns one row per written entry.
    """
    resolved_dir = resolve_output_folder(spark, output_dir)
    records_df = stage(
        read_latin1_csv(Register(spark, data_dir).table("municipality_files"))
    )
    rejected_df = records_df.filter("verdict != 'good'")
    Output(spark, resolved_dir, "lookup_rejects").publish(rejected_df.hint("rebalance"))
    path = f"{resolved_dir}/{LOOKUP_FILE}"
    entries_df, entry_count = write_json_lookup(
        normalize_lookup(records_df), path, ["file_id", "record_no"]
    )
    log.info("Wrote %d lookup entries to %s", entry_count, path)
    return entries_df


def audit_municipality_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each municipality file's valid lookup entries and its rejected records by reason.

    This catches renamed headers, which would otherwise silently produce an empty lookup.
    """
    files_df = Register(spark, data_dir).table("municipality_files")
    has_code_and_name = (strip("codice_numerico") != "") & (
        strip("denominazione") != ""
    )
    parse_status = col("verdict")
    outcome = (
        when(parse_status != "good", parse_status)
        .when(has_code_and_name, "entry")
        .otherwise("blank")
    )
    outcome_names = ("no_header", "short", "blank", "entry")
    counts_df = (
        read_latin1_csv(files_df)
        .groupBy("file_id")
        .agg(
            *(
                count_if(outcome == name).alias(f"{name}_count")
                for name in outcome_names
            )
        )
    )
    return (
        files_df.select("file_id", "file_name")
        .join(counts_df, "file_id", "left")
        .fillna(0)
    )


def load_or_create_lookup(
    register: Register, output_dir: str | None, path: str | None = None
) -> DataFrame:
    """Read the JSON lookup at ``path``, or create it from the register if no path is given."""
    if path is None:
        path = f"{resolve_output_folder(register.spark, output_dir)}/{LOOKUP_FILE}"
        write_json_lookup(register.lookup(), path, ["entry_id"])
    return read_json_lookup(register.spark, path)


def enrich_with_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    lookup_file: str | None = None,
) -> DataFrame:
    """Enrich each address with its municipality name from the JSON lookup.

    Codes are joined without normalization. Duplicate lookup entries duplicate the address, and
    unmatched codes get a null name. Without ``lookup_file``, the register's current lookup is
    written as JSON first.
    """
    register = Register(spark, data_dir)
    lookup_df = load_or_create_lookup(register, output_dir, lookup_file)
    return join_lookup_names(
        register.table("address_rows").select("row_id", CODE_COLUMN), lookup_df
    )


def diff_lookup_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the codes added, dropped or renamed in the incoming municipality list.

    Each version is deduplicated to the lexicographically smallest name per code.
    ``address_count`` is the number of affected addresses.
    """
    register = Register(spark, data_dir)
    incoming_df = normalize_lookup(
        read_latin1_csv(register.table("municipality_files"))
    )
    old_df = deduplicate_lookup(register.lookup()).toDF(CODE_COLUMN, "old_name")
    new_df = deduplicate_lookup(incoming_df).toDF(CODE_COLUMN, "new_name")
    change_type = when(isnull("old_name"), "added").when(isnull("new_name"), "dropped")
    return (
        old_df.join(new_df, CODE_COLUMN, "full")
        .filter("old_name IS DISTINCT FROM new_name")
        .join(
            register.table("address_rows").groupBy(CODE_COLUMN).count(),
            CODE_COLUMN,
            "left",
        )
        .select(
            CODE_COLUMN,
            change_type.otherwise("renamed").alias("change_type"),
            "old_name",
            "new_name",
            zeroifnull("count").alias("address_count"),
        )
    )
