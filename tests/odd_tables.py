"""Small input tables with edge-case rows. All data, including the malformed text, is synthetic."""

import random
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlens.sources.tables import (
    FEATURES,
    NUMERIC_METERS,
    SCHEMAS,
    TEXT_METERS,
    table_path,
)
from tests.workbook_builder import build_workbook

PLANTS = (2**62 + 1, 2**62 + 2, -7, 0, 11, 12, 13, 14)
FIRST_DAY = date(2022, 10, 20)
TEXTS = (
    "12.5",
    " 1e3 ",
    "+.5",
    "7.",
    "-0",
    "1.234,50",
    "12,5",
    "1,2,3",
    "",
    " ",
    "12\n",
    "\t3",
    "1e999",
    "12d",
    "0x10",
    "NaN",
    "inf",
    "1_0",
    "１２３",
    "#DIV/0!",
    "ver #REF!",
    "#n/a",
    "#NAME?",
    "#N/A #REF!",
    'say "hi", twice',
    "two\r\nlines",
    "lone\rreturn",
    "back\\slash\\",
    '"',
    "<null>",
    "null",
    "#start",
    "ñ\U0001f37a",
)
EDGE_CASE_READINGS = (None, "#REF!", " 12.5", "1,5")
CLOSING_TIMES = ("23:59:00",) * 6 + (
    " 23:59 ",
    "23:59:59",
    "1900-01-01 23:59:00",
    "10:23:59",
    "23:59\n",
    "x23:59",
)
OTHER_TIMES = (
    "00:00",
    "06:00:00",
    "06:00",
    " 12:30 ",
    "18:00:30",
    "24:00",
    "23.59",
    "7:00",
    "12:00:60",
    "",
    None,
)
BAD_DATES = (
    None,
    "",
    "Total",
    "2023-02-30",
    " 2023-01-05",
    "2023-1-5",
    "20230105",
    "２０２３-01-05",
)
# The last name sorts last by code point, but not by UTF-16 code unit.
FILE_NAMES = ("B.xlsx", "a.xlsx", "\uff41.xlsx", "\U0001f37a.xlsx")
EXTRA_HEADINGS = (
    "FRIO (KW)",
    "Frio (Kw) ",
    "Hl Barril",
    "OBJETIVO Planta",
    "\u212aPI frio",
    "Bodega Cocina (Kw)",
    "",
)
VERSIONS = (
    "v1.9.0",
    "v1.10.0",
    "v1.10",
    "v1.010.0",
    "v0",
    "v99999999999999999999.1",
    "v2.0.0-rc1",
    "V3.0.0",
    " v4.0.0",
    "v5.0.0\n",
    "v6.",
    "v7..0",
    "v",
    "v８",
    None,
)
PARAM_STRINGS = (
    "{'alpha': 1}",
    "{'alpha': 1.0, 'tol': None}",
    "{'note': 'a, b: {c}', 'alpha': 2, 'alpha': 1}",
    "{'': ''}",
    "{'alpha': 1",
    "{'alpha':1}",
    "{'alpha': 1, }",
    "{'alpha': 1}\n",
    "{}",
    "",
    None,
    "{'note': 'two\r\nlines \"q\"'}",
)


def write_tables(folder, **tables):
    """Write lists of dicts or tuples as Parquet input tables. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_path(str(folder), name)
        )
    return str(folder)


def make_edge_case_tables(meters):
    """Generate edge-case rows for every input table from the meter catalog rows."""
    rng = random.Random(7)
    tables = {
        "meters": list(meters),
        "workbooks": list(_make_workbooks(rng)),
        "sheet_rows": _with_duplicates(rng, list(_make_sheet_rows(rng, meters))),
        "daily_files": list(_make_daily_files()),
        "plant_days": list(_make_plant_days(rng)),
        "model_rows": list(_make_model_rows(rng)),
        "model_registry": list(_make_model_registry(rng)),
        "model_files": list(_make_model_files(rng)),
        "experiment_log": _with_duplicates(rng, list(_make_experiment_log(rng))),
        "forecast_log": _with_duplicates(rng, list(_make_forecast_log(rng))),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _with_duplicates(rng, rows):
    """Duplicate 10% of the rows and add skew by repeating the first row to about a third of the table."""
    return rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)


def _random_dates(rng, count):
    return [
        FIRST_DAY + timedelta(offset)
        for offset in range(count)
        if offset == 0 or rng.random() > 0.04
    ]


def _random_timestamp(rng):
    """Return a timestamp within a microsecond of midnight UTC, often at a year boundary. Ties are common."""
    offset = timedelta(
        days=rng.choice((-400, 0, 0, 40)), microseconds=rng.randint(-1, 1)
    )
    return datetime(2023, 1, 1, tzinfo=UTC) + offset


def _random_quarter_multiple(rng, low, high):
    return rng.randint(4 * low, 4 * high) / 4


def _make_plant_days(rng):
    (
        typical,
        sparse,
        one_day,
        no_target,
        constant,
        missing_meters,
        outliers,
        two_days,
    ) = PLANTS
    for plant in PLANTS:
        for day in _random_dates(
            rng, {typical: 450, one_day: 1, two_days: 2, outliers: 5}.get(plant, 110)
        ):
            row = {
                name: _random_quarter_multiple(rng, -50, 5000)
                for name in NUMERIC_METERS
            }
            for name in TEXT_METERS:
                row[name] = (
                    rng.choice(TEXTS)
                    if rng.random() < 0.4
                    else str(_random_quarter_multiple(rng, 1, 20))
                )
            row |= {
                "frio_kw": _random_quarter_multiple(rng, 15000, 25000),
                "reserva_kw": 0.0,
            }
            if rng.random() < 0.08:
                row["frio_kw"] = rng.choice((40000.0, 39999.75, 1e9, 0.0, -0.0, -5.0))
            if rng.random() < 0.05:
                row |= {
                    "hl_envasado": rng.choice((0.0, -1e-6)),
                    "hl_filtrado": 0.0,
                    "laboratorio_kw": -4e-7,
                }
            null_rate = 0.5 if plant == sparse else 0.05
            row = {
                name: None if rng.random() < null_rate else value
                for name, value in row.items()
            }
            row |= {
                name: None for name in ("obra_kw", "mycom_7_kw") if rng.random() < 0.9
            }
            row |= {
                no_target: {"frio_kw": None},
                constant: {
                    "frio_kw": 20000.1,
                    "bodega_kw": 0.1,
                    "reserva_kw": 0.0,
                    "vapor_kg": "0",
                },
                missing_meters: dict.fromkeys(
                    ("agua_cond", "resto_serv_kw", "meta_frio", "kpi_ee_planta")
                ),
                outliers: {"frio_kw": 50000.0},
            }.get(plant, {})
            yield row | {"plant_id": plant, "reading_date": day}


def _make_cells(rng, headings):
    if rng.random() < 0.03:
        return rng.choice((None, []))
    cells = []
    for heading in headings:
        type_selector = rng.random()
        number = (
            0.1
            if heading == "Bodega (Kw)"
            else _random_quarter_multiple(rng, -10, 42000)
        )
        cells.append(
            (
                heading,
                number if type_selector < 0.85 else None,
                rng.choice(TEXTS) if type_selector > 0.92 else None,
            )
        )
    return cells


def _make_sheet_rows(rng, meters):
    for plant, day_count in zip(PLANTS, (50, 45, 1, 12)):
        for file_name in FILE_NAMES[: 1 + day_count % 4 + (plant == PLANTS[0])]:
            for sheet in (
                "Consolidado EE",
                "Produccion",
                "Consolidado KPI",
                "consolidado ee",
            ):
                catalog_headings = [
                    meter["heading"] for meter in meters if meter["sheet"] == sheet
                ]
                headings = [
                    name
                    for name in catalog_headings
                    if name == "Frio (Kw)" or rng.random() < 0.8
                ]
                headings += rng.sample(EXTRA_HEADINGS, rng.choice((0, 2)))
                times = [
                    (day, time_cell)
                    for day in _random_dates(rng, day_count)
                    for time_cell in rng.sample(OTHER_TIMES, 2)
                    + rng.sample(CLOSING_TIMES, rng.choice((0, 1, 1, 1, 2)))
                ]
                for row_no, (day, time_cell) in enumerate(times, 2):
                    is_invalid = rng.random() < 0.05
                    date_cell = (
                        rng.choice(BAD_DATES)
                        if is_invalid
                        else f"{day}{rng.choice(('', ' 00:00:00', '9'))}"
                    )
                    yield plant, file_name, sheet, row_no, date_cell, time_cell, _make_cells(
                        rng, headings
                    ), _random_timestamp(
                        rng
                    )


def _make_workbooks(rng):
    def make_sheet(headings, start_serial, day_count):
        rows = [["DIA", "HORA", *headings]]
        for serial in range(start_serial, start_serial + day_count):
            iso_date = str(date(1899, 12, 30) + timedelta(serial))
            last_times = (
                1439 / 1440,
                serial + 1439 / 1440,
                0.99930,
                " 23:59 ",
                37439 / 86400,
                0.999999,
            )
            for time_cell in (0.5, rng.choice(last_times)):
                date_cell = rng.choice(
                    (serial, serial + 0.75, iso_date) * 9 + (60, 2958466, "Total", None)
                )
                values = [
                    rng.choice(
                        (_random_quarter_multiple(rng, 0, 41000),) * 12
                        + EDGE_CASE_READINGS
                    )
                    for _ in headings
                ]
                cells = [
                    0 if name == "KW Reserva" else value
                    for name, value in zip(headings, values)
                ]
                rows.append([date_cell, time_cell, *cells])
        return rows

    energy_headings = [
        "Frio (Kw)",
        "Sala Maq (Kw)",
        "Bodega (Kw)",
        "Bodega (Kw)",
        None,
        "BODEGA (KW)",
        "KW Reserva",
        "DIA",
    ]
    files = [
        (
            plant,
            f"Totalizadores {name}.xlsx",
            build_workbook(
                {
                    "Consolidado EE": make_sheet(
                        energy_headings[: rng.choice((4, 8))], start_serial, 70
                    ),
                    "Produccion": make_sheet(
                        ["Hl Envasado", "Meta Frio"],
                        start_serial + 10,
                        rng.choice((5, 70)),
                    ),
                    "Notas & avisos": [["Dia", "HORA "], [start_serial, "23:59"]],
                    "Sin cierre": [
                        ["DIA", "HORA"],
                        [start_serial, 0.5],
                        ["Total", "23:59"],
                    ],
                    "Vacia": [],
                    "Rota": '<row r="1"><c r="A1"><v>1</v></c></row><row r="2"><c',
                }
            ),
        )
        for plant in PLANTS[:2]
        for name, start_serial in (("b", 44850), ("b", 44860), ("a", 44900))
    ]
    valid_bytes = files[0][2]
    files += [
        (PLANTS[2], "Totalizadores x.xlsx", corrupt)
        for corrupt in (None, b"", b"DIA;HORA", valid_bytes[:200])
    ]
    ignored_names = ("~$Totalizadores.xlsx", "totalizadores.xlsx", "Totalizadores.XLSX")
    files += [(PLANTS[3], name, valid_bytes) for name in ignored_names]
    for workbook_id, (plant, name, content) in enumerate(files, 2**40):
        yield workbook_id, plant, name, _random_timestamp(rng), content


def _make_daily_files():
    texts = (
        None,
        "",
        "\ufeff",
        "\r\n\n",
        "Date",
        "Date,a,b\n",
        "\ufeff\nDate,x_Frio (Kw),y_Frio (Kw)\r\n\r\n2023-01-01,1,2\r\n",
        '\ufeff"Frio (Kw)"," a,""b"" ","c\nd"\n2023-01-01," 1 ","x\r\n\r\ny"\n"2023-01-02","",3" pipe\n""\n \n',
        (
            "Date,a,a,\n2023-01-01,1\n2023-01-01,1\n2023-01-02,1,2,3,\n2023-02-30,x\n 2023-01-03,x\n"
            "2023-01-04 00:00,x\n,,\n2023-01-05,,,1e999"
        ),
        'Date,note\n2023-01-01,"'
        + 'a,""b""\n' * 20000
        + '"\n2023-01-02,'
        + "9" * 30000
        + "x",
    )
    for file_id, text in enumerate(texts, 2**40):
        yield file_id, PLANTS[file_id % 2], f"{file_id}.csv", text


def _make_model_rows(rng):
    for plant, (skip, count) in zip(
        PLANTS, ((0, 480), (0, 100), (0, 1), (0, 3), (60, 90), (80, 100))
    ):
        for day in _random_dates(rng, count)[skip:]:
            level = rng.uniform(0.5, 1.5)
            row = {
                name: 10.0 ** (n % 8 - 1) * (level + rng.gauss(0, 0.1))
                for n, name in enumerate(FEATURES)
            }
            row |= {
                "hl_envasado": _random_quarter_multiple(rng, 0, 9000),
                "hl_filtrado": _random_quarter_multiple(rng, 0, 9000),
                "reserva_kw": 0.1,
            }
            row |= {
                "hl_total": row["hl_envasado"] + row["hl_filtrado"],
                "day_of_week": float(day.weekday()),
            }
            label = 20000 * level + 0.2 * row["hl_total"] + rng.gauss(0, 300)
            yield row | {"plant_id": plant, "reading_date": day, "next_frio_kw": label}


def _make_model_files(rng):
    extra_features = (
        "next_frio_kw",
        "LAG_7",
        "plant_id",
        "unnamed_11",
        "servicios_total",
        "inter_fallback",
        "frio_kw",
    )
    names = (*FEATURES, *extra_features)
    for model_no in range(6):
        features = rng.sample(names, len(names) if model_no < 2 else model_no)
        terms = [
            (name, rng.uniform(-9, 9), rng.uniform(1, 1e5), rng.uniform(-9, 9))
            for name in features
        ]
        yield f"m/{model_no}", 20000.0, terms


def _make_model_registry(rng):
    paths = [f"m/{model_no}" for model_no in range(6)] + ["M/0", "gone", None]
    entries = [
        (rng.choice(PLANTS[:7]), rng.choice(VERSIONS), rng.choice(paths))
        for _ in range(80)
    ]
    entries += [
        (plant, "v99999999999999999999.2", path)
        for plant, path in zip(PLANTS, paths[:2])
    ]
    entries += [(PLANTS[7], "prueba", "m/0")]
    for entry_id, (plant, version, path) in enumerate(entries, 2**40):
        name = rng.choice(("Lasso", None))
        mae = rng.choice((1.5, None))
        yield entry_id, plant, version, name, path, mae, 2.5, None, 1.0, _random_timestamp(
            rng
        )


def _make_experiment_log(rng):
    for run_id in range(2**40, 2**40 + 150):
        name = rng.choice(("Lasso", "lasso", " Ridge ", 'a,"b"', "failing"))
        mae = (
            None
            if name == "failing"
            else rng.choice((None, 0.1 + 0.2, 1e-320, 2.0, 2.0))
        )
        plant = rng.choice(PLANTS[:3])
        params = rng.choice(PARAM_STRINGS)
        yield run_id, plant, name, params, mae, rng.choice(
            (None, 3.0)
        ), rng.random(), _random_timestamp(rng)


def _make_forecast_log(rng):
    keys = [
        (
            rng.choice(PLANTS[:2] + PLANTS[3:7]),
            FIRST_DAY + timedelta(rng.randint(-3, 90)),
        )
        for _ in range(900)
    ]
    for forecast_id, (plant, day) in enumerate(
        [*keys, (PLANTS[2], FIRST_DAY - timedelta(1))], 2**40
    ):
        prediction = (
            None if rng.random() < 0.1 else _random_quarter_multiple(rng, 15000, 25000)
        )
        yield forecast_id, plant, rng.choice(
            ("v1", "V1")
        ), day, "23:59", prediction, _random_timestamp(rng)
