"""Upload parsing checked against a plain-Python reading of the same rules, line by line."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import pandas as pd
import pytest

from meterlens import jobs

BOM = "﻿"
SEPS = [(",", ","), (";", ";"), ("\t", "\t"), ("space", " +")]


def py_header(line: str):
    h = line[1:] if line.startswith(BOM) else line
    h = h[:-1] if h.endswith("\r") else h
    for name, pat in SEPS:
        parts = re.split(pat, h.strip(" ") if name == "space" else h)
        if len(parts) > 1:
            return name, [p.strip().lower() for p in parts]
    return ",", [p.strip().lower() for p in h.split(",")]


def py_fields(text: str, sep: str):
    if sep == "space":
        text = text.strip(" ")
        sep_re = " +"
    else:
        sep_re = re.escape(sep)
    if text == "":
        return []
    out, i = [], 0
    pattern = re.compile('"[^"]*"' + "|" + ("[^ ]*" if sep == "space" else f"[^{re.escape(sep)}]*"))
    first = True
    while i <= len(text):
        if not first:
            m = re.compile(sep_re).match(text, i)
            if not m:
                break
            i = m.end()
        m = pattern.match(text, i)
        out.append(m.group(0))
        i = m.end()
        first = False
        if i >= len(text) and not re.compile(sep_re).match(text, i):
            break
    return out


def _lines(folder):
    lines = pd.read_parquet(os.path.join(folder, "upload_lines.parquet"))
    return {u: g.sort_values("line_no") for u, g in lines.groupby("upload_id")}


TIME_COLUMNS = ("datetime", "date_time", "timestamp", "date", "time", "hour", "day_of_week", "month", "is_weekend")


def _folders():
    root = os.environ["TEST_DATA_DIR"]
    return [os.path.join(root, "sf0.01"), os.path.join(root, "sf0.001")]


@pytest.mark.parametrize("folder", _folders(), ids=os.path.basename)
def test_delimiter_detection(spark, folder):
    expected = {}
    for u, g in _lines(folder).items():
        first = g[g.line_no == 1]
        if len(first):
            sep, names = py_header(first.line.iloc[0])
            expected[u] = (sep, len(names), tuple(names))
    got = {r.upload_id: (r.separator, r.n_columns, tuple(r.header_names))
           for r in jobs.delimiter_detection(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", _folders(), ids=os.path.basename)
def test_bad_line_filter(spark, folder):
    expected = {}
    for u, g in _lines(folder).items():
        first = g[g.line_no == 1]
        if not len(first):
            continue
        sep, names = py_header(first.line.iloc[0])
        for ln, line in zip(g.line_no, g.line):
            if ln == 1:
                continue
            text = line[:-1] if line.endswith("\r") else line
            if text == "":
                continue
            f = py_fields(text, sep)
            if len(f) > len(names):
                continue
            f = [re.sub(r'^"(.*)"$', r"\1", x, flags=re.S) for x in f]
            expected[(u, ln)] = tuple(f + [None] * (len(names) - len(f)))
    got = {(r.upload_id, r.line_no): tuple(r.fields) for r in jobs.bad_line_filter(spark, folder).collect()}
    assert got == expected


def py_number(s):
    if s is None:
        return None
    s = s.strip()
    if s.lower() in ("?", "nan", "n/a", "na", "null", "none", ""):
        return None
    try:
        v = float(s)
    except ValueError:
        return None
    return None if math.isnan(v) else v


def py_time(s, day_first):
    if s is None:
        return None
    s = s.strip()
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%dT%H:%M", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(s, fmt)
        except ValueError:
            pass
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?", s)
    if not m:
        return None
    a, b, y = int(m.group(1)), int(m.group(2)), int(m.group(3))
    day, month = (a, b) if day_first else (b, a)
    try:
        return dt.datetime(y, month, day, int(m.group(4) or 0), int(m.group(5) or 0), int(m.group(6) or 0))
    except ValueError:
        return None


@pytest.mark.parametrize("folder", _folders(), ids=os.path.basename)
def test_upload_ingest_rows(spark, folder):
    ups = pd.read_parquet(os.path.join(folder, "uploads.parquet")).set_index("upload_id")
    expected = {}
    for u, g in _lines(folder).items():
        first = g[g.line_no == 1]
        if not len(first) or u not in ups.index:
            continue
        sep, names = py_header(first.line.iloc[0])
        tcol = next((names.index(t) for t in ("datetime", "date_time", "timestamp") if t in names), None)
        dcol = names.index("date") if "date" in names else None
        ccol = names.index("time") if "time" in names else None
        if "energy_kwh" in names:
            mcol = names.index("energy_kwh")
        else:
            mcol = next((i for h in ("energy", "kwh", "consumption", "usage", "power")
                         for i, n in enumerate(names) if h in n), None)
        day_first = "global_active_power" in names
        if mcol is None:  # else the first column that holds any number and tells no time
            plain = [i for i, n in enumerate(names) if n not in TIME_COLUMNS]
            cells = [py_fields(x.removesuffix("\r"), sep) for ln, x in zip(g.line_no, g.line) if ln > 1]
            cells = [[re.sub(r'^"(.*)"$', r"\1", x, flags=re.S) for x in f] for f in cells if len(f) <= len(names)]
            mcol = next((i for i in plain if any(py_number(f[i]) is not None for f in cells if i < len(f))), None)
        k = 0
        for ln, line in zip(g.line_no, g.line):
            if ln == 1:
                continue
            text = line[:-1] if line.endswith("\r") else line
            if text == "":
                continue
            f = py_fields(text, sep)
            if len(f) > len(names):
                continue
            f = [re.sub(r'^"(.*)"$', r"\1", x, flags=re.S) for x in f] + [None] * (len(names) - len(f))
            if tcol is not None:
                ts = py_time(f[tcol], day_first)
            elif dcol is not None and ccol is not None:
                ts = py_time(" ".join(x.strip() for x in (f[dcol], f[ccol]) if x is not None), day_first)
            elif dcol is not None:
                ts = py_time(f[dcol], day_first)
            else:
                ts = dt.datetime(2025, 1, 1) + dt.timedelta(hours=k)
            k += 1
            e = py_number(f[mcol]) if mcol is not None else None
            if ts is not None and e is not None:
                expected[(u, ln)] = (ups.loc[u, "meter_id"], ts, e)
    got = {(r.upload_id, r.line_no): (r.meter_id, r.ts, r.energy_kwh) for r in jobs.upload_ingest(spark, folder).collect()}
    assert got == expected


def test_files_become_upload_lines(spark, tmp_path):
    from meterlens.sources import files, uploads as up

    # Made-up upload files for the test: a CRLF file with a byte-order mark and a short line.
    meter = tmp_path / "EMTEST0001"
    meter.mkdir()
    (meter / "Readings.CSV").write_bytes("﻿Timestamp,Consumption\r\n2025-07-29 18:00,0.5\r\n2025-07-29 19:00\r\n\r\n".encode())
    (meter / "notes.md").write_text("not an upload\n")
    ups, lines = files.read_upload_files(spark, str(meter))
    assert [r.meter_id for r in ups.collect()] == ["EMTEST0001"]
    got = sorted((r.line_no, r.line) for r in lines.collect())
    assert got == [(1, "﻿Timestamp,Consumption\r"), (2, "2025-07-29 18:00,0.5\r"), (3, "2025-07-29 19:00\r"), (4, "\r")]
    rows, _ = up.parse_uploads(ups, lines)
    assert [(r.line_no, r.energy_kwh) for r in rows.collect()] == [(2, 0.5)]


def test_readings_round_trip_as_csv(spark, tmp_path, tiny):
    from meterlens.sources import files, tables

    r = tables.readings(spark, tiny)
    files.write_readings(r, str(tmp_path / "csv"), fmt="csv")
    back = files.read_readings_csv(spark, str(tmp_path / "csv"), r.schema)
    assert back.exceptAll(r).count() == 0 and r.exceptAll(back).count() == 0
