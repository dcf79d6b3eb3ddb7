"""Reader for the input tables in the landing directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from doorstep import files
from doorstep.operators.cleaning import located, normalize_lookup, with_coordinates
from doorstep.operators.joins import broadcast_if_small
from doorstep.operators.validation import Boundaries
from doorstep.schema import CODE_COLUMN, POINT_COLUMNS, TABLE_SCHEMAS
from doorstep.session import spread


class Register:
    """Reads ``<data_dir>/<table>.parquet`` (a file or a directory) with its declared schema."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = str(data_dir).rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self._data_dir}/{name}.parquet"
        )

    def optional(self, name: str) -> DataFrame | None:
        table_exists = files.exists(
            files.qualify_path(self.spark, f"{self._data_dir}/{name}.parquet")
        )
        return self.table(name) if table_exists else None

    def spread(self, name: str) -> DataFrame:
        return spread(self.table(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source rejects a path to a single file, but accepts a glob that matches one.
        return reader.parquet(f"{self._data_dir}/{{{name}.parquet}}")

    def addresses(self) -> DataFrame:
        """Return all rows of the first release, with parsed coordinates where available."""
        return with_coordinates(self.spread("address_rows"))

    def located(self) -> DataFrame:
        return located(self.spread("address_rows"))

    def measured(self, *columns: str) -> DataFrame:
        """Return each address's ID, municipality code, coordinates, ``columns`` and boundary offset."""
        addresses_df = self.addresses().select(
            "row_id", CODE_COLUMN, *POINT_COLUMNS, *columns
        )
        return self.boundaries.with_offset(addresses_df)

    def rows_sent_again(self) -> DataFrame:
        """Return first-release rows whose municipality code also appears in a later release."""
        reissued_codes_df = broadcast_if_small(
            self.table("address_reissues").select(CODE_COLUMN).distinct()
        )
        return self.spread("address_rows").join(
            reissued_codes_df, CODE_COLUMN, "left_semi"
        )

    def lookup(self) -> DataFrame:
        if (municipalities_df := self.optional("municipality_rows")) is None:
            raise FileNotFoundError(
                f"There is no municipality list in {self._data_dir}."
            )
        return normalize_lookup(municipalities_df)

    @cached_property
    def boundaries(self) -> Boundaries:
        return Boundaries(self.table("boundary_shapes"))

    @cached_property
    def regions(self) -> list[str]:
        """The small, fixed list of region codes required for a complete release, in fetch order."""
        rows = self.table("region_codes").select("fetch_order", "region_code").collect()
        return [row.region_code for row in sorted(rows)]
