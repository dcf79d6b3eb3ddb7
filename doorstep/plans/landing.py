"""Load downloaded files into the input tables used by downstream jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    convert_timezone,
    lit,
    regexp_extract,
    substring_index,
    xxhash64,
)

from doorstep import files
from doorstep.schema import TABLE_SCHEMAS
from doorstep.sources.register import Register

# The register's codes for the twenty regions of Italy, in download order.
ITALIAN_REGIONS = (
    "ABRU,BASI,CALA,CAMP,EMIL,FRIU,LAZI,LIGU,LOMB,MARC,"
    "MOLI,PIEM,PUGL,SARD,SICI,TOSC,TREN,UMBR,VALL,VENE"
)

_ARCHIVE_PATH_PATTERN = r"/(\d+)/([^/.]+)[^/]*$"


def land_downloads(
    spark: SparkSession,
    data_dir: str,
    *,
    downloads_dir: str,
    regions: str = ITALIAN_REGIONS,
) -> DataFrame:
    """Create the input tables from downloaded files and return each table's row count.

    Reads ``addresses/<dataset number>/<region code>.zip``, ``municipalities/*.csv`` and
    ``boundaries/*.zip`` under ``downloads_dir``. Tables without a source are created empty. The
    tables must not already exist in ``data_dir``, so use a new directory for each batch.
    """
    downloads_root = files.qualify_path(spark, downloads_dir)

    def read_binary_files(
        subdir: str, pattern: str, *columns: Column
    ) -> DataFrame | None:
        if not files.exists(f"{downloads_root}/{subdir}"):
            return None
        reader = spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)
        files_df = reader.load(f"{downloads_root}/{subdir}", format="binaryFile")
        return files_df.select(xxhash64("path"), *columns, "content")

    file_name = substring_index("path", "/", -1)
    region_rows = [
        (code, order, code) for order, code in enumerate(regions.split(","), 1)
    ]
    sources = {
        "address_archives": read_binary_files(
            "addresses",
            "*.zip",
            regexp_extract("path", _ARCHIVE_PATH_PATTERN, 1).cast("bigint"),
            regexp_extract("path", _ARCHIVE_PATH_PATTERN, 2),
            convert_timezone(None, lit("UTC"), "modificationTime"),
            lit(None).cast("int"),
        ),
        "municipality_files": read_binary_files("municipalities", "*.csv", file_name),
        "boundary_archives": read_binary_files("boundaries", "*.zip", file_name),
        "region_codes": spark.createDataFrame(
            region_rows, TABLE_SCHEMAS["region_codes"]
        ),
    }
    row_counts = []
    for table_name, schema in TABLE_SCHEMAS.items():
        table_df = spark.createDataFrame([], schema).limit(0)
        if sources.get(table_name) is not None:
            table_df = table_df.union(sources[table_name])
        table_df.write.parquet(f"{data_dir}/{table_name}.parquet")
        row_counts.append(
            (table_name, Register(spark, data_dir).table(table_name).count())
        )
    return spark.createDataFrame(row_counts, "table_name string, row_count bigint")
