"""Write the municipality lookup as one JSON array."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, format_string, length, lit, to_json, when

from doorstep import files
from doorstep.operators.ordering import with_row_index
from doorstep.schema import CODE_COLUMN
from doorstep.session import fresh_folder

LOOKUP_FILE = "lookup.json"

_ENTRY_TEMPLATE = '  {\n    "codice_istat": %s,\n    "nome_comune": %s\n  }%s'


def write_json_lookup(
    lookup_df: DataFrame, path: str, tiebreakers: Sequence[str]
) -> tuple[DataFrame, int]:
    """Overwrite the file with an indented UTF-8 JSON array, sorted by code, then ``tiebreakers``.

    Executors sort and format the entries; the driver only concatenates the part files. Returns the
    entries with their ``entry_index``, and the entry count.
    """
    spark = lookup_df.sparkSession
    sort_cols = [CODE_COLUMN, *tiebreakers]
    entries_df = with_row_index(
        lookup_df.select(*sort_cols, "nome_comune"), sort_cols, "entry_index"
    )
    entry_count = entries_df.count()
    comma = when(col("entry_index") < entry_count - 1, ",").otherwise("")
    entry_json = format_string(
        _ENTRY_TEMPLATE,
        _to_json_string(CODE_COLUMN),
        _to_json_string("nome_comune"),
        comma,
    )
    parts_dir = fresh_folder(spark, "lookup")
    entries_df.select(entry_json).write.option("maxRecordsPerFile", 0).text(
        parts_dir, compression="none"
    )
    with files.creating(files.qualify_path(spark, path)) as target:
        target.write(b"[\n")
        files.copy_files_to_stream(target, files.part_files(parts_dir))
        target.write(b"]\n")
    return entries_df.select("entry_index", CODE_COLUMN, "nome_comune"), entry_count


def _to_json_string(col_name: str) -> Column:
    json_array = to_json(array(col_name))
    return json_array.substr(lit(2), length(json_array) - 2)
