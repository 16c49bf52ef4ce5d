"""A plain-Python reading of landed CSV lines, to check the Spark loader against.

It follows the loading rules line by line with the standard ``csv`` module,
independently of the Spark plan.
"""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import re

HEADERS = [
    "PATIENT ID",
    "ADMISSION DATE",
    "DISCHARGE DATE",
    "AGE",
    "DEPARTMENT/SPECIALTY",
    "ADMISSION TYPE",
    "PAYER",
    "LENGTH OF STAY",
    "HOSPITAL CHARGES",
    "READMISSION",
    "CLIENT SATISFACTION",
    "WAITING TIME",
    "SCALE",
]
NAMES = [
    "patient_id",
    "admission_ts",
    "discharge_ts",
    "age",
    "department",
    "admission_type",
    "payer",
    "length_of_stay",
    "charges",
    "readmission",
    "satisfaction",
    "waiting_minutes",
    "likert",
]
MISSING = {
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>", "#NA", "#N/A",
    "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
}
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
SPACE = " \t\n\r\f\v"


def parse_line(text: str) -> list[str] | None:
    """Fields of one CSV line, or None when a quote does not close."""
    try:
        return next(csv.reader([text], strict=True))
    except csv.Error:
        return None


def parse_date(text: str) -> dt.datetime | None:
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d", "%m/%d/%Y"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            pass
    return None


def number(text: str | None):
    if text is None:
        return None
    t = text.strip(SPACE)
    return float(t) if NUMBER.fullmatch(t) else None


def money(text: str | None):
    if text is None:
        return None
    t = text.strip(SPACE)
    if not NUMBER.fullmatch(t):
        return None
    return decimal.Decimal(t).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)


def load(rows: list[tuple]) -> tuple[dict, dict]:
    """(accepted, rejected) keyed by (file_name, line_no) from raw intake rows."""
    first: dict[str, object] = {}
    for f, _, _, ts in rows:
        if f not in first or ts < first[f]:
            first[f] = ts
    taken: dict[tuple, str] = {}
    for f, n, line, ts in rows:
        if ts == first[f]:
            taken[(f, n)] = line
    headers = {}
    for (f, n), line in taken.items():
        if n == 1:
            text = line[:-1] if line.endswith("\r") else line
            text = text.removeprefix("﻿")
            headers[f] = parse_line(text) or []
    accepted, rejected = {}, {}
    for (f, n), line in taken.items():
        text = line[:-1] if line.endswith("\r") else line
        if n == 1 or text.strip(SPACE) == "" or f not in headers:
            continue
        header = headers[f]
        fields = parse_line(text)
        if fields is None or len(fields) != len(header):
            rejected[(f, n)] = (line, "field_count")
            continue
        values = {}
        for h, name in zip(HEADERS, NAMES):
            v = fields[header.index(h)] if h in header else None
            values[name] = None if v is None or v in MISSING else v
        dates = {}
        bad = False
        for name in ("admission_ts", "discharge_ts"):
            v = values[name]
            dates[name] = None if v is None else parse_date(v)
            bad = bad or (v is not None and dates[name] is None)
        if bad:
            rejected[(f, n)] = (line, "bad_date")
            continue
        values.update(dates)
        for name in ("age", "length_of_stay", "waiting_minutes"):
            values[name] = number(values[name])
        values["charges"] = money(values["charges"])
        accepted[(f, n)] = tuple(values[name] for name in NAMES)
    return accepted, rejected
