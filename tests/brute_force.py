"""Brute-force reference implementations of the workbook jobs, written independently to verify the library."""

import io
import math
import re
import zipfile
from collections import defaultdict
from datetime import date, timedelta
from functools import cache
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pandas as pd

from tests.compare import read_records

AREAS = ("Elaboracion", "Envasado", "Bodega", "Cocina", "Servicios")


def plain(value):
    """Parse a text cell as a finite float, or return None if invalid. Non-text values pass through unchanged."""
    if not isinstance(value, str):
        return value
    if re.fullmatch(
        r" *[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", value
    ) and math.isfinite(float(value)):
        return float(value)
    return None


def parse_iso_date(text):
    """Parse a strict yyyy-mm-dd date, or return None if invalid."""
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
            else None
        )
    except ValueError:
        return None


def split_number_and_text(value):
    return (None, value) if isinstance(value, str) else (value, None)


def _read_elements(archive, part, tag):
    return minidom.parseString(archive.read(part)).getElementsByTagName(tag)


def _get_text(node, tag):
    return "".join(
        child.data
        for element in node.getElementsByTagName(tag)
        for child in element.childNodes
    )


def _read_grid(archive, part, shared_strings):
    grid = {}
    for cell in _read_elements(archive, part, "c"):
        address = cell.getAttribute("r")
        cell_type = cell.getAttribute("t")
        raw_value = _get_text(cell, "v")
        if value := (
            shared_strings[int(raw_value)]
            if cell_type == "s"
            else raw_value or _get_text(cell, "t")
        ):
            grid[int(address[1:]), ord(address[0]) - ord("A") + 1] = (
                value if cell_type else float(value)
            )
    return grid


@cache
def sheets(data_dir):
    """Return (workbook, sheet name, headings, {row_no: {col_no: value}}) for each sheet.

    The last two fields are None for corrupt workbooks or sheets.
    """
    parsed_sheets = []
    for workbook in read_records(data_dir, "workbooks"):
        if not re.fullmatch(r"Totalizadores.*\.xlsx", workbook["file_name"]):
            continue
        if not zipfile.is_zipfile(content := io.BytesIO(workbook["file_bytes"])):
            parsed_sheets.append((workbook, "", None, None))
            continue
        archive = zipfile.ZipFile(content)
        strings_part = "xl/sharedStrings.xml"
        items = (
            _read_elements(archive, strings_part, "si")
            if strings_part in archive.namelist()
            else []
        )
        shared_strings = [_get_text(item, "t") for item in items]
        rels = _read_elements(archive, "xl/_rels/workbook.xml.rels", "Relationship")
        parts = {
            rel.getAttribute("Id"): "xl/"
            + rel.getAttribute("Target").removeprefix("/xl/")
            for rel in rels
        }
        for sheet in _read_elements(archive, "xl/workbook.xml", "sheet"):
            try:
                grid = _read_grid(
                    archive, parts[sheet.getAttribute("r:id")], shared_strings
                )
            except ExpatError:
                parsed_sheets.append((workbook, sheet.getAttribute("name"), None, None))
                continue
            names = [
                split_number_and_text(grid.get((1, n + 1)))[1] or f"Unnamed: {n}"
                for n in range(26)
            ]
            headings = {
                n + 1: f"{name}.{k}" if (k := names[:n].count(name)) else name
                for n, name in enumerate(names)
            }
            rows = defaultdict(dict)
            for (row_no, col_no), value in grid.items():
                if row_no > 1:
                    rows[row_no][col_no] = value
            parsed_sheets.append((workbook, sheet.getAttribute("name"), headings, rows))
    return parsed_sheets


def is_meter_sheet(headings):
    return headings is not None and {"DIA", "HORA"} <= set(headings.values())


def parse_meter_rows(headings, rows):
    """Yield (row_no, date text, time text, remaining cells by heading) for each row of a meter sheet."""
    for row_no, row in rows.items() if is_meter_sheet(headings) else ():
        cells = {headings[col_no]: value for col_no, value in row.items()}
        dia = cells.pop("DIA", None)
        hora = cells.pop("HORA", None)
        if isinstance(dia, float):
            dia = (
                str(date(1899, 12, 30) + timedelta(int(dia)))
                if 61 <= int(dia) <= 2958465
                else None
            )
        if isinstance(hora, float):
            hora = str(timedelta(seconds=round(hora % 1 * 86400) % 86400)).zfill(8)
        yield row_no, dia, hora, cells


def closing_rows(headings, rows):
    """Return (row_no, date or None, cells) for each closing (23:59) row of a sheet."""
    parsed = parse_meter_rows(headings, rows)
    return [
        (n, parse_iso_date((dia or "")[:10]), cells)
        for n, dia, hora, cells in parsed
        if "23:59" in (hora or "")
    ]


def candidates(data_dir):
    """Group closing rows by (plant, sheet, date).

    Each group is a sorted list of (file name, workbook id, row_no, cells); the last entry takes precedence.
    """
    rows_by_key = defaultdict(list)
    for book, sheet, headings, rows in sheets(data_dir):
        for row_no, day, cells in closing_rows(headings, rows):
            if day:
                rows_by_key[book["plant_id"], sheet, day].append(
                    (book["file_name"], book["workbook_id"], row_no, cells)
                )
    return {key: sorted(group) for key, group in rows_by_key.items()}


def get_closing_values(data_dir):
    """Return the deduplicated closing values as {plant: {date: {(sheet, heading): value}}}."""
    plants = defaultdict(lambda: defaultdict(dict))
    for (plant, sheet, day), group in candidates(data_dir).items():
        plants[plant][day] |= {
            (sheet, heading): value for heading, value in group[-1][3].items()
        }
    return plants


def daily_table(data_dir):
    """Yield the daily table's rows in long format, excluding sparse and all-zero metrics."""
    for plant, days in get_closing_values(data_dir).items():
        metrics = defaultdict(dict)
        for day, cells in days.items():
            row = {
                (sheet, f"{sheet}_{heading}"): value
                for (sheet, heading), value in cells.items()
            }
            energy = [
                (name, v)
                for (_, name), v in row.items()
                if "(Kw)" in name and isinstance(v, float)
            ]
            row |= {
                ("", f"{area}_total"): float(
                    sum(v for name, v in energy if area in name)
                )
                for area in AREAS
            }
            for metric, value in row.items():
                metrics[metric][day] = value
        for metric, values in metrics.items():
            if 2 * len(values) >= len(days) and list(values.values()).count(0) < len(
                days
            ):
                yield from (
                    (plant, day, *metric, *split_number_and_text(value))
                    for day, value in values.items()
                )


def _compute_features(raw_df):
    df = (
        raw_df.loc[:, raw_df.isna().mean() <= 0.8]
        .ffill()
        .bfill()
        .reindex(columns=raw_df.columns)
    )
    frio, days = df.frio_kw, pd.to_datetime(df.index)
    for area in map(str.lower, AREAS):
        df[f"{area}_total"] = raw_df.filter(regex=f"{area}.*_kw").sum(axis=1)
    volume = df[["hl_envasado", "hl_filtrado"]].sum(axis=1)
    kpi_target = df[["meta_frio", "kpi_ee_planta", "kpi_agua_planta"]].mean(axis=1)
    interactions = df.resto_serv_kw * df.mycom_7_kw, df.agua_cond * frio
    return df.assign(
        day_of_week=days.dayofweek,
        month_no=days.month,
        is_weekend=(days.dayofweek > 4).astype(int),
        lag_1=frio.shift(1),
        lag_7=frio.shift(7),
        rolling_7=frio.rolling(7).mean(),
        rolling_30=frio.rolling(30).mean(),
        hl_total=volume,
        ee_frio_por_hl=frio / (volume + 1e-6),
        meta_frio_promedio=kpi_target,
        eficiencia_frio=(kpi_target / (frio + 1e-6)).fillna(frio / (volume + 1e-6)),
        inter_resto_x_mycom7=interactions[0],
        inter_agua_cond_x_frio=interactions[1],
        inter_fallback=(
            df.sala_maq_kw * frio
            if all(term.isna().all() for term in interactions)
            else 0.0
        ),
    ).fillna(0)


def forecasts(data_dir):
    """Yield forecast rows by scoring the workbooks with each plant's latest model."""
    columns = {
        (m["sheet"], m["heading"]): m["meter_column"]
        for m in read_records(data_dir, "meters")
    }
    models_by_path = {
        model["model_path"]: model for model in read_records(data_dir, "model_files")
    }
    registry = read_records(data_dir, "model_registry")
    entries = [
        entry
        for entry in registry
        if re.fullmatch(r"v[0-9]+(\.[0-9]+)*", entry["model_version"] or "")
    ]
    entries.sort(
        key=lambda e: (
            tuple(map(int, e["model_version"][1:].split("."))),
            e["train_date"],
            e["entry_id"],
        )
    )
    latest = {entry["plant_id"]: entry for entry in entries}
    for plant, days in get_closing_values(data_dir).items():
        if plant not in latest or not (
            model := models_by_path.get(latest[plant]["model_path"])
        ):
            continue
        values = {
            column: {day: plain(cells.get(key)) for day, cells in days.items()}
            for key, column in columns.items()
        }
        raw_df = (
            pd.DataFrame(values, dtype=float)
            .drop(columns="unnamed_11")
            .sort_index()
            .query("frio_kw < 40000")
        )
        for day, row in _compute_features(raw_df).iloc[29:].iterrows():
            total = sum(
                t["coef"] * (row.get(t["feature"], 0) - t["center"]) / t["spread"]
                for t in model["terms"]
            )
            yield plant, day, "23:59", day + timedelta(1), latest[plant][
                "model_version"
            ], model["intercept"] + total
