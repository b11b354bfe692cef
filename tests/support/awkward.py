"""Generate small random test tables with frequent invalid values, ties, boundary values and hot keys."""

from datetime import datetime, timedelta
from random import Random

from tests.support.files import build_export_row
from tests.support.tables import product, record

_MAX_AMOUNT = 2**63 - 1

_IDS = [
    *["1-1-LR26"] * 8,
    *(
        f"{unit}-{serial}-{code}26"
        for unit in "23"
        for serial in "123"
        for code in ("LE", "L1", "LS")
    ),
    *[
        "2-1-le26",
        "2-1-LE26 ",
        " 3-1-L126",
        "2-1-LE26\n",
        "CO7-7-LS26",
        "LP",
        "NA",
        "",
        None,
        "9-😀-H226",
    ],
]
_TEXTS = [
    *[
        "Azúcar",
        "AZU\u0301CAR",
        " azúcar\u00a0 rubia\t",
        "Arroz",
        "ARROZ",
        "arrozales",
        "Harina de  arroz",
    ],
    *[
        "lentejas/arroz",
        "5 € ° ß Œ ǿ ǽ",
        "Ωλ ά й 精工 😀",
        "“N°” ‘2’ – 3²×µ",
        "N/A",
        " N/A",
        "null",
        "",
        " ",
        None,
    ],
]
_INVALID_DATES = [
    *[
        "2026-02-30",
        "2026-06-01 24:00:00",
        "2026-6-1",
        "01/06/2026",
        "2026-06-01 10:00",
        "2026-06-01T10:00:00Z",
    ],
    *[
        "2026-06-01 10:00:00.5",
        "2026-06-01\n",
        "\t2026-06-01",
        "0000-01-01",
        "2026",
        "ayer",
        "NULL",
        None,
    ],
    *["0001-01-01", "9999-12-31 23:59:59", "2025-09-07 00:30:00"],
]
_DATE_FORMATS = [
    "%Y-%m-%d",
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%dT%H:%M:%S",
    " %d/%m/%Y %H:%M:%S ",
]
_QUANTITIES = [
    "1",
    "1.0",
    "+2",
    "-3.50",
    " 4 ",
    "1.200",
    "1,5",
    "1.",
    ".5",
    "1e3",
    "NaN",
    "Infinity",
    "٣",
    None,
]
_AMOUNTS = [
    "1.500.000",
    "12.5",
    "-1.000",
    "+7",
    " . 8 ",
    "1.500,50",
    "2e4",
    "1_0",
    ".",
    str(2**63),
    None,
    "0",
]
_STATES = [
    '{"last_run_date": "2026-05-29"}',
    '{"last_run_date": "2026-06-05T17:45:00", "other": [1, {"last_run_date": "2020-01-01"}]}',
    '{"last_run_date": "2026-05-01", "last_run_date": " 30/05/2026 08:00:00"}',
    '{"last_run_date": "2026-05-01", "last_run_date": null}',
    '{"last_run_date": "2027-01-01"}',
    '{"last_run_date": "2026-05-29"} trailing',
    '["2026-05-29"]',
]
_PRODUCTS = [
    *[
        "arroz",
        "azucar",
        "lentejas",
        "harina de arroz",
        "arroz 5 kg",
        "arroz 6 kg",
        "aroz 5 kg",
        "arroz 5 kgs",
    ],
    *[
        "arrxz 5 kg",
        "lenteja",
        "lentejaz",
        "lentejazz",
        "guantes 😀",
        "guantes ～",
        "guantes x",
        "Arroz",
        "",
        None,
    ],
]
_FILE_NAMES = [
    "a.csv",
    "b.csv",
    "ñ.csv",
    "a.zip",
    "b.zip",
    "😀.zip",
    "～.zip",
    "A.CSV",
    "a.zip.part",
    "x.part.txt",
]


def _generate_runs(rng: Random) -> list[dict]:
    start_times = [
        datetime(2026, 6, day, hour) for day in range(1, 15) for hour in (0, 6)
    ]
    feed_ids = [1] * 6 + list(range(2, 10))
    return [
        {
            "snapshot_id": snapshot_id,
            "feed_id": rng.choice(feed_ids),
            "started_at": rng.choice(start_times),
        }
        for snapshot_id in rng.sample(range(-5, 2**40), 70)
    ]


def _generate_date_cell(rng: Random, base_time: datetime) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(_INVALID_DATES)
    timestamp = base_time.replace(hour=0) - timedelta(
        days=rng.randint(0, 6), seconds=rng.choice([0, 0, -1, 1, 40000])
    )
    return timestamp.strftime(rng.choice(_DATE_FORMATS))


def _generate_lines(rng: Random, run: dict) -> list[dict]:
    lines = []
    for tender_id in rng.choices(_IDS, k=rng.choice([0, 1, 1, 2, 4, 12])):
        # Seed half of the listings by tender ID so that some tenders are identical across snapshots.
        cell_rng = Random(str(tender_id)) if rng.random() < 0.5 else rng
        base_time = run["started_at"] if cell_rng is rng else datetime(2026, 6, 6)
        lines += [
            {
                "numero_adquisicion": tender_id,
                "nombre_adquisicion": cell_rng.choice(_TEXTS),
                "organismo": cell_rng.choice(_TEXTS),
                "region_compradora": cell_rng.choice(_TEXTS),
                "fecha_publicacion": _generate_date_cell(cell_rng, base_time),
                "fecha_cierre": _generate_date_cell(cell_rng, datetime(2026, 7, 1)),
                "descripcion_producto": cell_rng.choice(_TEXTS),
                "codigo_onu": cell_rng.choice(
                    ["61101501", "07101501", "6110150", "61101501\n", None]
                ),
                "unidad_medida": cell_rng.choice(_TEXTS),
                "cantidad": cell_rng.choice(_QUANTITIES),
            }
            for _ in range(cell_rng.choice([1, 1, 2, 5]))
        ]
    rng.shuffle(lines)
    return [
        {"snapshot_id": run["snapshot_id"], "sheet_row": row, **cells}
        for row, cells in enumerate(lines, 9)
    ]


def _generate_budgets(rng: Random, run: dict) -> list[dict]:
    return [
        {
            "snapshot_id": run["snapshot_id"],
            "csv_row": row,
            "id_licitacion": rng.choice(_IDS),
            "moneda": rng.choice(["CLP", "CLP", "clp ", 'U"F;', "NA", None]),
            "monto_licitacion": rng.choice([*_AMOUNTS, str(_MAX_AMOUNT)]),
        }
        for row in range(1, rng.choice([1, 4, 16]))
    ]


def _generate_record(rng: Random, record_id: int) -> dict:
    published_at = datetime(2025, 9, 1) + timedelta(
        days=rng.randrange(0, 273, 3), minutes=rng.choice([0, 30])
    )
    duration = timedelta(
        days=rng.choice([-1, 0, 5, 7, 300, 36500]),
        microseconds=rng.choice([0, -1, 250000]),
    )
    quantities = [1.0, 2.0, 2.5, 400.0, 0.0, -1.0, float("nan"), float("inf"), None]
    products = [
        product(
            rng.choice(_PRODUCTS),
            rng.choice(quantities),
            rng.choice(["kg", "kg", "kg", "", None]),
        )
        for _ in range(rng.choice([0, 1, 1, 1, 3, 8, 14, 35]))
    ]
    fields = record(
        rng.choice(
            [
                rng.choice(_IDS[:16]),
                f"{rng.randrange(60) or ''}-{record_id}-LE26",
                f"{record_id}",
            ]
        ),
        tender_name=rng.choice(["compra", "venta", 'a "b"\n\\ \u2028', ""]),
        organism=rng.choice(
            ["liceo", "liceo", "😀", "～", "", f"posta {rng.randrange(40)}"]
        ),
        region_name=rng.choice(["norte", "norte", "sur", ""]),
        publish_date=published_at,
        close_date=published_at + duration,
        prod_count=rng.choice([-1, 0, 1, 31]),
        filtered_out=rng.random() < 0.2,
        budget=rng.choice(
            [0, -5, 1, 1000, 1200, 5_000_000, _MAX_AMOUNT, _MAX_AMOUNT - 1]
        ),
        currency=rng.choice(["CLP", "CLP", "CLP", "clp", ""]),
        products=[None if rng.random() < 0.03 else entry for entry in products],
        control_lic_obs=rng.choice(["", "", "", "visto", " "]),
        selected=rng.random() < 0.3,
    )
    fields_with_nulls = {
        name: None if rng.random() < 0.04 else value for name, value in fields.items()
    }
    return {"record_id": record_id, **fields_with_nulls}


def _generate_file_listings(rng: Random, run: dict) -> list[dict]:
    offsets = [timedelta(microseconds=-1), timedelta(0), timedelta(seconds=5)]
    return [
        {
            "snapshot_id": run["snapshot_id"],
            "file_name": rng.choice(_FILE_NAMES),
            "modified_at": rng.choice(
                [None, *(run["started_at"] + offset for offset in offsets)]
            ),
        }
        for _ in range(rng.randrange(12))
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables. ``landed_exports`` holds the same runs, lines and budgets serialized as files."""
    rng = Random(seed)
    runs = _generate_runs(rng)
    # Omit the first three runs from feed_snapshots to create orphan rows in the other tables.
    registered_runs = runs[3:]
    lines = [cells for run in runs for cells in _generate_lines(rng, run)]
    budgets = [fields for run in runs for fields in _generate_budgets(rng, run)]
    pages = [
        None,
        "<p>",
        *(
            f"<button onclick=\"go('/{name}.zip')\">Descargar</button>"
            for name in "aaab"
        ),
    ]
    tables = {
        "feed_snapshots": registered_runs,
        "feed_states": [
            {"feed_id": feed, "state_json": text}
            for feed, text in [*enumerate(_STATES, 1), (99, "")]
        ],
        "tender_lines": lines,
        "tender_budgets": budgets,
        "landed_exports": [
            build_export_row(run, lines, budgets) for run in registered_runs
        ],
        "tender_store": [
            _generate_record(rng, record_id)
            for record_id in rng.sample(range(-9, 10**6), 600)
        ],
        "download_listings": [
            listing for run in runs for listing in _generate_file_listings(rng, run)
        ],
        "portal_pages": [
            {"snapshot_id": run["snapshot_id"], "html": rng.choice(pages)}
            for run in runs[:-5]
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
