"""Brute-force reading of landing lines with Python's csv module, for tests."""

from __future__ import annotations

import csv
import datetime as dt
import re

from stockroom.sources.landing import FEED_TYPES

_INT = re.compile(r"^[+-]?[0-9]+$")
_DEC = re.compile(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$")
_DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def convert(value, dtype):
    """Typed value, or raise ValueError."""
    if dtype == "bigint":
        if not _INT.match(value) or not -2**63 <= int(value) < 2**63:
            raise ValueError(value)
        return int(value)
    if dtype == "double":
        if not _DEC.match(value):
            raise ValueError(value)
        return float(value)
    if dtype == "date":
        if not _DATE.match(value):
            raise ValueError(value)
        return dt.date.fromisoformat(value)
    return value


def split(line):
    return next(csv.reader([line], quotechar='"', doublequote=True))


def expected(rows, feed):
    """(good rows as dicts, bad (file, line_no)) for one feed's lines."""
    types = dict(FEED_TYPES[feed])
    files = {}
    for r in rows:
        if r["feed"] == feed:
            files.setdefault(r["file_name"], []).append(r)
    good, bad = [], []
    for name, lines in files.items():
        lines.sort(key=lambda r: r["line_no"])
        header = lines[0]["line"].split(",")
        for r in lines[1:]:
            if r["line"] == "":
                continue
            fields = split(r["line"])
            if len(fields) != len(header):
                bad.append((name, r["line_no"]))
                continue
            out = {}
            try:
                for h, v in zip(header, fields):
                    out[h] = None if v == "" else convert(v, types.get(h, "string"))
            except ValueError:
                bad.append((name, r["line_no"]))
                continue
            out["file_name"], out["line_no"] = name, r["line_no"]
            good.append(out)
    return good, bad
