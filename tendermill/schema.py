"""Schemas for the portal's export files, the input tables and the tender document."""

# Maps the headers of the portal's line item workbook to raw column names.
SHEET_HEADERS = {
    "Numero Adquisición": "numero_adquisicion",
    "Tipo Adquisición": "tipo_adquisicion",
    "Nombre Adquisición": "nombre_adquisicion",
    "Descripción": "descripcion",
    "Organismo": "organismo",
    "Región Compradora": "region_compradora",
    "Fecha Publicación": "fecha_publicacion",
    "Fecha Cierre": "fecha_cierre",
    "Descripción del producto/servicio": "descripcion_producto",
    "Código ONU": "codigo_onu",
    "Unidad de Medida": "unidad_medida",
    "Cantidad": "cantidad",
}
SHEET_COLUMNS = tuple(SHEET_HEADERS.values())

# These workbook columns are optional because documents don't use them.
UNUSED_COLUMNS = ("tipo_adquisicion", "descripcion", "codigo_onu")

# Maps the headers of the portal's budget file to raw column names.
BUDGET_HEADERS = {
    "IDLicitacion": "id_licitacion",
    "Moneda": "moneda",
    "MontoLicitacion": "monto_licitacion",
}

# Maps raw column names to staged column names.
STAGED_NAMES = {
    "numero_adquisicion": "tender_id",
    "nombre_adquisicion": "tender_name",
    "organismo": "organism",
    "region_compradora": "region_name",
    "fecha_publicacion": "publish_date",
    "fecha_cierre": "close_date",
    "descripcion_producto": "description",
    "unidad_medida": "unit",
    "cantidad": "qty",
    "id_licitacion": "tender_id",
    "moneda": "currency",
    "monto_licitacion": "budget",
}

# Composite key that identifies a tender within a snapshot.
LISTING_KEY = ["snapshot_id", "tender_id"]

# Sort key for runs, both within a feed and across feeds.
RUN_ORDER = ["started_at", "snapshot_id"]

DOCUMENT_FIELDS = {
    "tender_id": "string",
    "tender_name": "string",
    "organism": "string",
    "region_name": "string",
    "publish_date": "timestamp_ntz",
    "close_date": "timestamp_ntz",
    "prod_count": "bigint",
    "filtered_out": "boolean",
    "budget": "bigint",
    "currency": "string",
    "products": "array<struct<description:string,qty:double,unit:string>>",
    "control_lic_obs": "string",
    "selected": "boolean",
    "link": "string",
}
DOCUMENT_COLUMNS = list(DOCUMENT_FIELDS)
DOCUMENT_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in DOCUMENT_FIELDS.items()
)

# Maps column names to their keys in published JSON documents, where the two differ.
JSON_KEYS = {
    "tender_id": "id",
    "tender_name": "name",
    "region_name": "region",
    "publish_date": "publishDate",
    "close_date": "closeDate",
}

# The fields that the bid team edits after a document is stored: its note and its decision to bid.
REVIEW_COLUMNS = ("control_lic_obs", "selected")
REVIEW_SCHEMA = (
    "tender_id string, edit_order bigint, control_lic_obs string, selected boolean"
)

SHEET_SCHEMA = ", ".join(f"{name} string" for name in SHEET_COLUMNS)
_RUN_SCHEMA = "snapshot_id bigint, feed_id bigint, started_at timestamp_ntz"
EXPORT_PAIR_SCHEMA = f"{_RUN_SCHEMA}, zip_path string, csv_path string"

TABLE_SCHEMAS = {
    "feed_snapshots": _RUN_SCHEMA,
    "feed_states": "feed_id bigint, state_json string",
    "tender_lines": f"snapshot_id bigint, sheet_row bigint, {SHEET_SCHEMA}",
    "tender_budgets": (
        "snapshot_id bigint, csv_row bigint, id_licitacion string, moneda string, monto_licitacion string"
    ),
    "landed_exports": f"{_RUN_SCHEMA}, zip_bytes binary, csv_bytes binary",
    "tender_store": f"record_id bigint, {DOCUMENT_SCHEMA}",
    "download_listings": "snapshot_id bigint, file_name string, modified_at timestamp_ntz, size_bytes bigint",
    "portal_pages": "snapshot_id bigint, html string",
}
