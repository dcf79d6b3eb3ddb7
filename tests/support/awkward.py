"""A small address register covering the edge cases the schemas allow.

All names, malformed text and corrupt files are synthetic test data.
"""

import random
import zipfile
from datetime import datetime, timedelta

from tests.support.build import (
    address,
    make_address_zip,
    box,
    fields,
    line,
    make_multipolygon_wkb,
    polygon,
    make_shapefile,
    make_zip,
)

_CODES = ["001001"] * 6 + [
    "001002",
    "001003",
    "001004",
    "002001",
    "002002",
    "002003",
    "003001",
]
_EDGE_CASE_CODES = [
    None,
    "",
    "1001",
    " 001001",
    "999999",
    "009001",
    "009002",
    "009003",
    "009005",
]
_EDGE_CASE_POINTS = [
    (None, "45,0"),
    ("10,0", None),
    (None, None),
    ("", "45"),
    ("NaN", "45"),
    ("10", "Infinity"),
    ("1.234,5", "45"),
    ("10,5d", "45"),
    ("1e999", "45"),
    ("0x10", "45"),
    ("\N{FULLWIDTH DIGIT ONE}", "45"),
    ("\N{NO-BREAK SPACE}10,01", "45"),
    (" +10.010 ", "\t45,01\n"),
    ("1,001E1", "4501e-2"),
    ("10.", ",45e2"),
    ("0,0", "0,0"),
    ("0", "0"),
    ("-0,0", "0"),
    ("45,01", "10,01"),
    ("-10,01", "45,01"),
    ("579590", "4984560"),
    ("180", "90"),
    ("-180", "-90"),
    ("1e30", "-1e30"),
    ("10,0", "45,01"),
    ("10,02", "45,02"),
    ("9,999009", "45,01"),
    ("9,99901", "45,01"),
    ("12,55", "41,72"),
    ("12,6000001", "41,7"),
]
_STREETS = [
    "VIA ROSA",
    " via  rosa\n",
    "VIA ROSSA",
    "VIA RISA",
    "IA ROSA",
    "VIA CITT\N{LATIN CAPITAL LETTER A WITH GRAVE}",
    "via citta\N{COMBINING GRAVE ACCENT}",
    "VIA\N{NO-BREAK SPACE}CITTA",
    "VIA \N{GRINNING FACE}",
    "VIA X",
    "A",
    "B",
    "LUNGA " * 200,
    "LUNGA " * 199 + "LUNGO",
    " ",
    None,
]
_HOUSE_NUMBERS = [
    "1",
    "2",
    "3",
    "007",
    "7 ",
    "8",
    "12",
    "15",
    "21",
    "0",
    "7/A",
    "SNC",
    "",
    None,
]
_LARGE_HOUSE_NUMBERS = ["32767", "32769", "70001", "999999999", "1000000000"]


def make_edge_case_tables() -> dict[str, list]:
    rng = random.Random(7)
    rows = [address(3 * i, **_random_address_fields(rng)) for i in range(900)]
    reissues = [
        line(line_id, rng.randint(2, 5), **_random_address_fields(rng))
        | {"landed_at": datetime(2025, 5, 1) + timedelta(hours=12 * rng.randrange(20))}
        for line_id in range(300)
    ]
    unchanged_reissues = [
        line(1_000 + i, 5, None) | {name: row[name] for name in row if name != "row_id"}
        for i, row in enumerate(rows[-60:])
    ]
    return {
        "address_rows": rows,
        "address_reissues": reissues + unchanged_reissues + reissues[::9],
        "address_archives": _make_archives(),
        "release_markers": [
            (1, "20250101\n", False, False),
            (2, "mai", False, True),
            (3, "20250301", False, False),
            (4, "20260101", True, False),
            (6, None, True, False),
            (7, "20250230", False, False),
            (99, "20250101", False, False),
        ],
        "release_probes": _make_probes(rng),
        "region_codes": [("SUD", 2, "Meridione"), ("NORD", 1, "Settentrione")],
        "municipality_rows": [
            (
                1,
                "1",
                " 1001 ",
                " Forl\N{LATIN SMALL LETTER I WITH GRAVE}\N{NO-BREAK SPACE}",
            ),
            (2, "1", "1002", 'Ca\' "Alta" \\ Bassa'),
            (3, "1", "1002", "Altra"),
            (4, "1", "001003", "Tre"),
            (5, "1", "1003", "Tre"),
            (6, "1", "1234567", "Lunga"),
            (7, "1", " ", "Senza codice"),
            (8, "1", "1004", None),
        ],
        "municipality_files": _make_municipality_files(),
        "boundary_shapes": [(7 * i, *shape) for i, shape in enumerate(_shapes())],
        "boundary_archives": _make_bundles(),
        "boundary_patches": [
            (1, "001001", datetime(2025, 2, 1), polygon(box(10, 45, 10.01, 45.01))),
            (2, "001001", datetime(2025, 2, 1), polygon(box(9.99, 45, 10.015, 45.02))),
            (2, "001001", datetime(2025, 2, 1), polygon(box(9.99, 45, 10.015, 45.02))),
            (3, "001001", datetime(2025, 3, 1), None),
            (4, "001002", datetime(2025, 3, 1), polygon()),
            (5, "009001", datetime(2025, 3, 1), polygon(box(10, 45, 10.03, 45.03))),
            (6, "999999", datetime(2025, 3, 1), polygon(box(10, 45, 10.03, 45.03))),
        ],
        "sea_gaps": [("001002", "002002"), ("001002", "002002"), ("002001", "001001")],
    }


def _random_address_fields(rng: random.Random) -> dict:
    x = round(rng.uniform(9.997, 10.03), 7)
    y = round(rng.uniform(44.998, 45.024), 7)
    if rng.random() < 0.3:
        x, y = rng.choice(_EDGE_CASE_POINTS)
    return {
        "code": rng.choice(_CODES if rng.random() < 0.85 else _EDGE_CASE_CODES),
        "x": x,
        "y": y,
        "region_code": rng.choice(["NORD"] * 4 + ["SUD"] * 3 + ["a/b =%c", "007", ""]),
        "progressivo_nazionale": rng.choice(["1", "1", "2", "3", "", None]),
        "progressivo_accesso": rng.choice([str(rng.randrange(500))] * 8 + ["7", None]),
        "odonimo": rng.choice(_STREETS),
        "civico": rng.choice(
            [*_HOUSE_NUMBERS, *_LARGE_HOUSE_NUMBERS, *map(str, range(30, 50))]
        ),
        "esponente": rng.choice([None, None, "", "a", " A", "bis"]),
        "quota": rng.choice([None, "120,5", "118", "9999", "n.d."]),
        "metodo": rng.choice(["1", "2", "", None]),
    }


def _shapes() -> list[tuple]:
    hole = box(10.005, 45.005, 10.008, 45.008)
    bow_tie = [(10.04, 45), (10.06, 45.02), (10.06, 45), (10.04, 45.02), (10.04, 45)]
    spiked = [
        (10, 45.0205),
        (10.02, 45.0205),
        (10.02, 45.04),
        (10.03, 45.05),
        (10.02, 45.04),
    ]
    return [
        ("001001", " FORL\xcc ", polygon(box(10, 45, 10.02, 45.02), hole)),
        ("001002", "Altra", polygon(box(10.02, 45, 10.04, 45.02)[::-1], order=">")),
        ("001002", None, polygon(box(10.02, 45, 10.04, 45.02)[::-1], order=">")),
        ("001003", "Quattro", polygon(hole[:-1])),
        ("001004", "Fiocco", polygon(bow_tie)),
        ("002001", "Spina", polygon([*spiked, (10, 45.04), (10, 45.04), spiked[0]])),
        ("002002", "Oltre", polygon(box(10.0203, 45.0208, 10.04, 45.039))),
        ("002003", "Sopra", polygon(box(10.015, 45.012, 10.025, 45.016))),
        ("002003", "Dentro", polygon(box(10.001, 45.001, 10.003, 45.003))),
        ("002004", "Copia", polygon(box(10.001, 45.001, 10.003, 45.003))),
        ("002005", "Catena", polygon(box(10.0404, 45.0211, 10.06, 45.039))),
        (
            "002006",
            "Punta",
            polygon([(10.0606, 45.03), (10.07, 45.025), (10.07, 45.035)]),
        ),
        (
            "003001",
            "Isole",
            make_multipolygon_wkb(
                polygon(
                    box(10.11, 44.99, 10.14, 45.01), box(10.122, 44.998, 10.128, 45.003)
                ),
                polygon(box(10.124, 44.999, 10.126, 45.001), order=">"),
            ),
        ),
        (None, "Nessuno", polygon(box(9.98, 45, 10, 45.02))),
        ("009001", "Nullo", None),
        ("009002", "Vuoto", polygon()),
        ("009003", "Rotto", polygon(hole)[:-5]),
        ("009004", "Niente", b""),
        (
            "009005",
            "Linea",
            polygon([(10.01, 44.999), (10.02, 44.99), (10.01, 44.999)]),
        ),
        ("090006", "Costa", polygon(box(-1.02, -1.01, -1.0003, -1))),
        ("090035", "Isola", polygon(box(-1, -1.01, -0.98, -1))),
    ]


def _make_archives() -> list[tuple]:
    inside = fields("001001", 10.01, 45.01, progressivo_accesso="1", odonimo="VIA ROSA")
    outside = fields("001002", 10.5, 45.01, progressivo_accesso="2")
    invalid = fields(None, 200, 45), fields("001001", "n.d.", 45), fields("001001")
    malformed_csv = (
        b'\xef\xbb\xbfcoord_y_comune,"Coord_X_Comune",NOTE,Codice_Istat,odonimo,ODONIMO\r\n'
        b'"45,01","10,01",x,001001,"VIA ""A"", B\r\nC",ignored\r\n\r\n'
        b'45.01,10.01,,001001,VIA 5" X,\n'
        b'45.01,10.01,"",001001,"VIA"  DOPO,\n'
        b"45,10\n45,10,,,,,\n45,10,,001001,VIA \xe8,\n"
        b'45,10,,001001,"never closed\n45,10,,001001,X,\n'
    )
    stored_zip = make_zip(
        {"INDIR_SUD_20250301.csv": b"codice_istat\n001001\n"}, zipfile.ZIP_STORED
    )
    downloads = [
        (1, "NORD", 1, make_address_zip("20250201", outside)),
        (1, "NORD", 2, make_address_zip("20250301", inside, inside, outside, *invalid)),
        (1, "NORD", 3, None),
        (
            1,
            "SUD",
            1,
            make_zip(
                {
                    "notes.txt": b"",
                    "a/B.CSV": malformed_csv,
                    "INDIR_X_20240101.csv": b"x",
                }
            ),
        ),
        (
            1,
            "ITA",
            1,
            make_address_zip(
                "20250101", inside, fields("001003", progressivo_accesso="9")
            ),
        ),
        (2, "NORD", 1, make_address_zip("20250301", inside)),
        (2, "SUD", 1, None),
        (2, "EST", 1, make_address_zip("20250301", inside)),
        (2, "ITA", 1, make_address_zip("20250301", inside)),
        (2, "ITA", 1, make_address_zip("20250301", outside, outside)),
        (3, "NORD", 1, make_address_zip("20250301", inside)),
        (3, "SUD", 1, make_zip({"empty.csv": b""})),
        (3, "ITA", 1, make_address_zip("20250301")),
        (4, "NORD", 1, make_address_zip("20250301")),
        (
            4,
            "SUD",
            1,
            make_zip({"tabs.csv": b"codice_istat\tcivico|x\tquota\n001001\t1\t2"}),
        ),
        (5, "NORD", 1, make_address_zip("20250301", inside)),
        (5, "SUD", 1, stored_zip.replace(b"001001", b"001002")),
        (5, "ITA", 1, make_zip({"readme.txt": b"nothing"})),
        (6, "NORD", 1, make_address_zip("20251340", inside)),
        (6, "SUD", 1, make_address_zip("20250301", inside)),
        (7, "ITA", 1, make_address_zip(None, inside)),
        (
            8,
            "NORD",
            1,
            b"INDIR_A_20240101.csv" + bytes(70_000) + b"INDIR_A_B_20250105.csv",
        ),
        (9, "SUD", 1, b"INDIR_A_20240101.csv" + bytes(70_000)),
        (9, "ITA", 1, b""),
        (10, "NORD", 1, None),
    ]
    return [
        (archive_id, dataset_id, region, datetime(2025, 3, day), 200, content)
        for archive_id, (dataset_id, region, day, content) in enumerate(downloads, 1)
    ]


def _make_probes(rng: random.Random) -> list[tuple]:
    tails = [None, b"no name", b"INDIR_A_20250231.csv"]
    tails += [
        b"\xff INDIR_A_20259999.csv INDIR_A_20250%d01.csv" % month
        for month in range(1, 8)
    ]
    probes = [
        (
            probe_id,
            probe_id % 4,
            datetime(2025, 8, rng.randint(1, 6)),
            206,
            rng.choice(tails),
        )
        for probe_id in range(60)
    ]
    return probes + probes[::5]


def _make_municipality_files() -> list[tuple]:
    code_header = b"Codice Comune formato numerico"
    name_header = b"Denominazione in italiano"
    first_csv = b'%s;"Altro\nnome";%s;Sigla\r\n' % (code_header, name_header) + (
        b' 1002\xa0;;Zeta;Z\r\n1001;"a;b";Forl\xec\r\n\r\n1005;corto\r\n;;Senza;\r\n'
        b'1234567;;"Ca\' ""Alta""\r\nBassa";\r\n1002;;Alfa;\r\n'
    )
    return [
        (2, "b.csv", b"%s;%s\r\nBeta;1002\r\n ;1006" % (name_header, code_header)),
        (1, "a.csv", first_csv),
        (3, "c.csv", b"Codice;Nome\r\n1007;Persa\r\n"),
        (4, "d.csv", b""),
    ]


def _make_bundles() -> list[tuple]:
    def make_shell(west: float, south: float, size: float) -> list[tuple]:
        west, south = 579_000 + west, 4_984_000 + south
        return box(west, south, west + size, south + size)[::-1]

    corners = make_shell(3_000, 0, 1_000)
    layer_a = [
        (
            "001001",
            "Forl\xec",
            [make_shell(100, 100, 200)[::-1], make_shell(0, 0, 1_000)],
        ),
        ("", "", [make_shell(0, 5_000, 500), make_shell(900, 5_000, 100)[::-1]]),
        ("001004", "Fiocco", [[corners[i] for i in (0, 2, 1, 3, 0)]]),
        ("001009", "Nullo", None),
    ]
    layer_b = [
        ("001002", "Citt\xe0", [make_shell(1_020, 0, 1_000)]),
        (
            "1003",
            "Anelli",
            [
                make_shell(0, 9_000, 90),
                make_shell(20, 9_020, 40),
                make_shell(30, 9_030, 5)[::-1],
            ],
        ),
    ]
    truncated = make_shapefile("Com", layer_a)
    truncated["Com.shp"] = truncated["Com.shp"][:-40]
    contents = [
        make_zip(
            make_shapefile("province/com", layer_b)
            | make_shapefile("Com/Com", layer_a, "UTF-8")
        ),
        make_zip(
            make_shapefile("x/Comuni", layer_b) | make_shapefile("y/Comuni", layer_a)
        ),
        make_zip(make_shapefile("regioni", layer_a)),
        make_zip(truncated),
        b"not a zip",
    ]
    return [
        (archive_id, f"{archive_id}.zip", content)
        for archive_id, content in enumerate(contents, 1)
    ]
