"""Read the raw municipality CSV and the JSON lookup derived from it."""

import io
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    decode,
    greatest,
    least,
    lit,
    size,
    when,
)

from doorstep import files
from doorstep.batches import unpack_content
from doorstep.functions.columns import evaluate_once
from doorstep.sources import delimited

# Format of the source CSV and the headers of its two required columns.
ENCODING = "ISO-8859-1"
DELIMITER = ";"
HEADERS = {
    "codice_numerico": "Codice Comune formato numerico",
    "denominazione": "Denominazione in italiano",
}


def read_latin1_csv(downloads_df: DataFrame) -> DataFrame:
    """Parse each ``content`` into one row per record, selecting the raw code and name by header.

    ``verdict`` is 'good', 'short' if the record ends before either required column, or 'no_header'
    if the file's header is missing one of them.
    """

    def parse_values(col_name: str) -> Column:
        return delimited.split_values(decode(col_name, ENCODING), lit(DELIMITER))

    blocks_df = unpack_content(
        downloads_df, _read_lookup_blocks, delimited.BLOCK_SCHEMA
    )
    blocks_df = delimited.repartition_blocks(blocks_df, "file_id").withColumn(
        "header", parse_values("header")
    )
    positions = {
        name: array_position("header", header) for name, header in HEADERS.items()
    }
    values = col("values")
    verdict = (
        when(least(*positions.values()) == 0, "no_header")
        .when(greatest(*positions.values()) > size(values), "short")
        .otherwise("good")
    )
    return (
        delimited.explode_records(blocks_df)
        .dropna(subset="record")
        .select("*", evaluate_once(parse_values("record").alias("values")))
        .select(
            *downloads_df.drop("content").columns,
            "record_no",
            verdict.alias("verdict"),
            decode("record", ENCODING).alias("record"),
            *(
                delimited.value_at(values, position).alias(name)
                for name, position in positions.items()
            ),
        )
    )


def read_json_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read municipality codes and names as strings from a JSON array.

    Raises if the file is missing, since every municipality name would otherwise be lost.
    """
    if not files.exists(files.qualify_path(spark, path)):
        raise FileNotFoundError(
            f"There is no municipality lookup at {path}; run build_lookup."
        )
    reader = spark.read.schema("codice_istat string, nome_comune string")
    return reader.json(path, multiLine=True, mode="FAILFAST")


def _read_lookup_blocks(download: dict) -> Iterator[dict]:
    return delimited.read_record_blocks(io.BytesIO(download["content"]), DELIMITER)
