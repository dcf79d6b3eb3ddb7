"""Build test input tables and their binary payloads (WKB, ZIP and shapefile)."""

import io
import struct
import zipfile
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from doorstep.schema import ADDRESS_FIELDS, TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_tables(folder: Path, **tables: list) -> str:
    """Write rows (dicts or tuples) to a data directory. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        append_table_file(folder, name, tables.get(name, []))
    return str(folder)


def append_table_file(folder: Path | str, table_name: str, rows: list) -> None:
    """Append rows to a table as a new Parquet part file."""
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(", "))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(rows, schema), table_dir / f"part-{part_index:03d}.parquet"
    )


def fields(code: str | None, x: object = None, y: object = None, **extra) -> dict:
    """Build address fields. Numeric coordinates get a decimal comma; strings are left as is."""
    x, y = (
        v if v is None or isinstance(v, str) else repr(v).replace(".", ",")
        for v in (x, y)
    )
    return {"codice_istat": code, "coord_x_comune": x, "coord_y_comune": y, **extra}


def address(
    row_id: int, code: str | None, x: object = None, y: object = None, **extra
) -> dict:
    return {"row_id": row_id, "region_code": "NORD", **fields(code, x, y, **extra)}


def line(line_id: int, month: int, code: str | None, x=None, y=None, **extra) -> dict:
    return {
        "line_id": line_id,
        "release_date": date(2025, month, 1),
        "landed_at": datetime(2025, month, 2),
        "region_code": "NORD",
        **fields(code, x, y, **extra),
    }


def box(xmin: float, ymin: float, xmax: float, ymax: float) -> list[tuple]:
    """Return a rectangle as a closed, counter-clockwise ring."""
    return [(xmin, ymin), (xmax, ymin), (xmax, ymax), (xmin, ymax), (xmin, ymin)]


def polygon(*rings: list[tuple], order: str = "<") -> bytes:
    wkb = struct.pack(f"{order}BII", order == "<", 3, len(rings))
    for ring in rings:
        wkb += struct.pack(f"{order}I", len(ring))
        wkb += b"".join(struct.pack(f"{order}dd", *vertex) for vertex in ring)
    return wkb


def make_multipolygon_wkb(*polygons: bytes, order: str = "<") -> bytes:
    return struct.pack(f"{order}BII", order == "<", 6, len(polygons)) + b"".join(
        polygons
    )


def make_zip(
    members: dict[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


def make_address_zip(date_stamp: str | None, *records: dict) -> bytes:
    lines = [
        ADDRESS_FIELDS,
        *([record.get(name) or "" for name in ADDRESS_FIELDS] for record in records),
    ]
    text = "".join(";".join(values) + "\n" for values in lines)
    return make_zip(
        {f"INDIR_PART_{date_stamp}.csv" if date_stamp else "undated.csv": text.encode()}
    )


def make_shapefile(
    stem: str, records: list[tuple], encoding: str | None = None
) -> dict[str, bytes]:
    """Build the component files of a polygon shapefile from (code, name, rings or None) records."""
    shp = struct.pack(">I", 9994).ljust(100, b"\0")
    dbf = struct.pack("<4xIHH20x", len(records), 97, 31)
    dbf += struct.pack("11sc4xB15x", b"COMUNE", b"C", 24)
    dbf += struct.pack("11sc4xB15x", b"PRO_COM_T", b"C", 6) + b"\r"
    for record_no, (code, name, rings) in enumerate(records, 1):
        body = struct.pack("<I", 0)
        if rings is not None:
            vertices = [vertex for ring in rings for vertex in ring]
            ring_offsets = [sum(map(len, rings[:i])) for i in range(len(rings))]
            body = struct.pack(
                f"<I32xII{len(rings)}I", 5, len(rings), len(vertices), *ring_offsets
            )
            body += b"".join(struct.pack("<dd", *vertex) for vertex in vertices)
        shp += struct.pack(">II", record_no, len(body) // 2) + body
        dbf += (
            b" " + name.encode(encoding or "latin-1").ljust(24) + code.encode().ljust(6)
        )
    code_page = {f"{stem}.cpg": encoding.encode()} if encoding else {}
    return {f"{stem}.shp": shp, f"{stem}.dbf": dbf, **code_page}
