"""What publishing should give, worked out row by row."""

from collections import defaultdict
from functools import cache
from operator import itemgetter

from tests.support import decode, plane
from tests.support.compare import read_table_rows


@cache
def shapes_of(data_dir: str) -> dict[int, dict]:
    """The boundary rows that have geometry, by id, with their ``edges``."""
    rows = read_table_rows(data_dir, "boundary_shapes")
    with_edges = (row | {"edges": plane.edges_of(row["geometry"])} for row in rows)
    return {row["shape_id"]: row for row in with_edges if len(row["edges"])}


def boundary_offset_m(
    data_dir: str, code: str | None, point: tuple | None
) -> float | None:
    own = (
        row["edges"]
        for row in shapes_of(data_dir).values()
        if row["codice_istat"] == code
    )
    if code is None or point is None:
        return None
    return min((plane.offset_m(edges, point) for edges in own), default=None)


@cache
def addresses_of(data_dir: str) -> dict[int, dict]:
    """The address rows by id, with their ``point`` and whether they are ``flagged``."""
    addresses = {}
    for row in read_table_rows(data_dir, "address_rows"):
        point = decode.parse_point(row)
        offset = boundary_offset_m(data_dir, row["codice_istat"], point)
        flagged = None if offset is None else offset > 110
        addresses[row["row_id"]] = row | {
            "point": point,
            "offset": offset,
            "flagged": flagged,
        }
    return addresses


def latest_archives(data_dir: str) -> dict[int, dict[str, bytes]]:
    """The latest content by dataset and region."""
    current = defaultdict(dict)
    rows = read_table_rows(data_dir, "address_archives")
    for row in sorted(rows, key=itemgetter("fetched_at", "archive_id")):
        if row["content"] is not None:
            current[row["dataset_id"]][row["region_code"]] = row["content"]
    return current


def valid_records_by_dataset(data_dir: str) -> dict[int, list[dict]]:
    """The good records of every dataset that has a usable source."""
    regions = {row["region_code"] for row in read_table_rows(data_dir, "region_codes")}
    usable = {}
    for dataset, archives in latest_archives(data_dir).items():
        chosen = regions if regions <= set(archives) else ["ITA"]
        used = [archives.get(code, b"") for code in chosen]
        if all(decode.read_csv_member(content)[0] == "ok" for content in used):
            usable[dataset] = [
                row for content in used for row in decode.read_valid_records(content)
            ]
    return usable
