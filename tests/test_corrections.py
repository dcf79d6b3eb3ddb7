"""Tests for code recovery, coordinate correction and serial linkage against hand-computed results."""

import pyarrow.parquet as pq
import pytest

from doorstep.plans import changes, corrections
from tests.support.build import address, box, line, polygon, write_tables
from tests.support.compare import latest_version_dir

PLACE_TABLES = {
    "municipality_rows": [
        (1, "1", "1", "Uno", None, "A1"),
        (2, "1", "1", "Uno again", None, "A1"),
        (3, "1", "2", "Due", None, "B2"),
        (4, "1", "2", "Due", None, "XX"),
        (5, "1", "3", "No shape", None, "XX"),
    ],
    "boundary_shapes": [
        (1, "000001", "Uno", polygon(box(12, 41, 13, 42))),
        (2, "000001", "Uno", polygon(box(12, 41, 13, 42))),
        (3, "000002", "Due", polygon(box(13, 41, 14, 42))),
    ],
}


def make_street_address(
    row_id: int, house_number: int, x=None, y=None, code="000001", serial=None
) -> dict:
    id_fields = {"progressivo_nazionale": "s", "progressivo_accesso": serial}
    return address(row_id, code, x, y, civico=str(house_number), **id_fields)


def test_code_recovery_uses_first_unambiguous_rule(spark, tmp_path):
    rows = [
        address(1, " 1", 13.5, 41.5, codice_comune="B2"),
        address(2, None, 13.5, 41.5, codice_comune="A1"),
        address(3, "999999", 13.5, 41.5, codice_comune="XX"),
        address(4, "999999", 13, 41.5),
        address(5, "0000001"),
        address(6, "000001", 13.5, 41.5, codice_comune="B2"),
        address(7, "000001", 20, 41.5, codice_comune="B2"),
        address(8, "000001", 12.5, 41.5, codice_comune="B2"),
        address(9, "000003", 12.5, 41.5, codice_comune="A1"),
    ]
    data_dir = write_tables(tmp_path, address_rows=rows, **PLACE_TABLES)
    assert sorted(
        corrections.recover_municipality_codes(spark, data_dir).collect()
    ) == [
        (1, " 1", "padded", "000001"),
        (2, None, "cadastral", "000001"),
        (3, "999999", "location", "000002"),
        (4, "999999", "none", None),
        (5, "0000001", "none", None),
        (6, "000001", "miscoded", "000002"),
    ]


def test_corrected_register_selects_best_available_point_per_entrance(spark, tmp_path):
    rows = [
        make_street_address(1, 1, 12.25, 41.5, serial="twice"),
        make_street_address(2, 1, serial="twice"),
        make_street_address(3, 9, 12.75, 41.5, code="1"),
        make_street_address(4, 5, 41.25, 12.5),
        make_street_address(5, 2, -12.5, 41.75),
        make_street_address(6, 4, 790_000, 4_640_000),
        make_street_address(7, 9, 0, 0),
        make_street_address(8, 3),
        make_street_address(9, 11, 20, 20),
        make_street_address(10, 2),
        make_street_address(11, 1, 20, 20, code="000003"),
    ]
    data_dir = write_tables(tmp_path / "in", address_rows=rows, **PLACE_TABLES)
    corrected_df = corrections.build_corrected_register(
        spark, data_dir, output_dir=tmp_path
    )
    assert sorted(corrected_df.drop("progressivo_accesso").collect()) == [
        (1, "000001", "confirmed", 12.25, 41.5, False),
        (3, "000001", "confirmed", 12.75, 41.5, False),
        (4, "000001", "swapped", 12.5, 41.25, False),
        (5, "000001", "sign", 12.5, 41.75, False),
        (
            6,
            "000001",
            "projected",
            pytest.approx(12.4937149),
            pytest.approx(41.8587727),
            False,
        ),
        (7, "000001", "same_number", 12.75, 41.5, False),
        (8, "000001", "between", 12.375, 41.5, False),
        (9, "000001", "unconfirmed", 20, 20, True),
        (10, "000001", "none", None, None, None),
        (11, "000003", "unconfirmed", 20, 20, None),
    ]
    version_dir = latest_version_dir(tmp_path, "corrected_register")
    stored_by_id = {
        row["row_id"]: row for row in pq.read_table(version_dir / "data").to_pylist()
    }
    assert (stored_by_id[3]["codice_istat"], stored_by_id[4]["coord_x_comune"]) == (
        "1",
        "41,25",
    )
    assert pq.read_table(version_dir / "rejected")["row_id"].to_pylist() == [10]


def test_serials_are_linked_only_on_one_to_one_address_match(spark, tmp_path):
    def make_entrance(
        serial: str, house_number: str, street: str | None = "s", **extra
    ) -> dict:
        return dict(
            progressivo_accesso=serial,
            civico=house_number,
            progressivo_nazionale=street,
            **extra,
        )

    before = [
        make_entrance("a", "1", esponente="b"),
        make_entrance("b", "2"),
        make_entrance("c", "3"),
        make_entrance("d", "3"),
        make_entrance("e", "4"),
    ]
    before += [make_entrance("f", "5", None), make_entrance("kept", "4")]
    after = [
        make_entrance("A", " 1", esponente="B ", metrico=""),
        make_entrance("B1", "2"),
        make_entrance("B2", "2"),
        make_entrance("C", "3"),
    ]
    after += [make_entrance("F", "5", None), make_entrance("kept", "4")]
    data_dir = write_tables(
        tmp_path,
        address_rows=[address(i, "m", 10, 45, **row) for i, row in enumerate(before)],
        address_reissues=[
            line(i, 3, "m", 10, 45.5, **row) for i, row in enumerate(after)
        ]
        * 2,
    )
    assert sorted(changes.link_rekeyed_entrances(spark, data_dir).collect()) == [
        ("m", "a", "linked", 1, "A", 55_500),
        ("m", "b", "ambiguous", 2, None, None),
        ("m", "c", "ambiguous", 1, None, None),
        ("m", "d", "ambiguous", 1, None, None),
        ("m", "e", "gone", 0, None, None),
        ("m", "f", "gone", 0, None, None),
    ]
