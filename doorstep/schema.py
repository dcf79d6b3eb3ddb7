"""Schemas of the input tables and the published addresses."""

CODE_COLUMN = "codice_istat"
STREET_KEY = (CODE_COLUMN, "progressivo_nazionale")
ENTRANCE_KEY = "progressivo_accesso"
POINT_COLUMNS = ("longitude", "latitude")
RAW_POINT_COLUMNS = ("coord_x_comune", "coord_y_comune")
BOUNDS_COLUMNS = ("xmin", "ymin", "xmax", "ymax")
BBOX_TYPE = "struct<xmin:double,ymin:double,xmax:double,ymax:double>"

# Region code of the single nationwide archive.
NATIONAL_REGION = "ITA"

# Address record fields, in the register's source order.
ADDRESS_FIELDS = (
    "codice_comune",
    "codice_istat",
    "progressivo_nazionale",
    "codice_comunale",
    "odonimo",
    "dizione_lingua1",
    "dizione_lingua2",
    "progressivo_accesso",
    "codice_comunale_accesso",
    "civico",
    "esponente",
    "specificita",
    "metrico",
    "progressivo_snc",
    "coord_x_comune",
    "coord_y_comune",
    "quota",
    "metodo",
)

# Publishing adds the municipality's name after its code and parses the two coordinates.
_PUBLISHED_FIELD_MAPPING = {
    CODE_COLUMN: (CODE_COLUMN, "nome_comune"),
    "coord_x_comune": ("longitude",),
    "coord_y_comune": ("latitude",),
}
PUBLISHED_FIELDS = tuple(
    name
    for field in ADDRESS_FIELDS
    for name in _PUBLISHED_FIELD_MAPPING.get(field, (field,))
)
FLAG_COLUMNS = ("oob_distance_m", "out_of_bounds")

_ADDRESS_FIELDS_DDL = ", ".join(f"{field} string" for field in ADDRESS_FIELDS)

TABLE_SCHEMAS = {
    "address_rows": f"row_id bigint, region_code string, {_ADDRESS_FIELDS_DDL}",
    "address_reissues": (
        "line_id bigint, release_date date, landed_at timestamp_ntz, region_code string, "
        f"{_ADDRESS_FIELDS_DDL}"
    ),
    "address_archives": (
        "archive_id bigint, dataset_id bigint, region_code string, fetched_at timestamp_ntz, "
        "http_status int, content binary"
    ),
    "release_markers": "dataset_id bigint, marker string, force_run boolean, skip_tiles boolean",
    "release_probes": (
        "probe_id bigint, dataset_id bigint, probed_at timestamp_ntz, http_status int, "
        "tail_bytes binary"
    ),
    "region_codes": "region_code string, fetch_order int, region_name string",
    "municipality_rows": (
        "entry_id bigint, codice_regione string, codice_numerico string, denominazione string, "
        "altra_denominazione string, codice_catastale string"
    ),
    "municipality_files": "file_id bigint, file_name string, content binary",
    "boundary_shapes": "shape_id bigint, codice_istat string, nome_comune string, geometry binary",
    "boundary_archives": "bundle_id bigint, file_name string, content binary",
    "boundary_patches": (
        "patch_id bigint, codice_istat string, issued_at timestamp_ntz, geometry binary"
    ),
    "sea_gaps": "istat_a string, istat_b string",
}
