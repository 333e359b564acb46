"""A plain-Python reading of the upload rules, used to check the Spark parser.

It parses one upload at a time with the standard ``csv`` module, so it is
only suitable for the small tables tests build or read.
"""

from __future__ import annotations

import csv
import datetime as dt
import re

NULL_TOKENS = {"", "NA", "N/A", "null", "NaN"}
INTEGER = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")
COLUMNS = ["customer_id", "monthly_revenue", "days_since_signup", "last_login_days_ago",
           "logins_last30days", "active_features_used", "tickets_opened", "NPS_score",
           "plan_type", "payment_status", "signup_date"]
INTS = {"customer_id", "days_since_signup", "last_login_days_ago", "logins_last30days",
        "active_features_used", "tickets_opened", "NPS_score"}
REQUIRED = ["payment_status", "plan_type"]


def fields(text: str) -> list[str]:
    return [f.strip(" ") for f in next(csv.reader([text]))] if text != "" else [""]


def parse_date(cell: str):
    for pattern, fmt in ((r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
                         (r"[0-9]{2}/[0-9]{2}/[0-9]{4}", "%m/%d/%Y")):
        if re.fullmatch(pattern, cell):
            try:
                return dt.datetime.strptime(cell, fmt).date()
            except ValueError:
                return None
    return None


def typed(name: str, cell: str | None):
    """(value, ok) for one cell."""
    if cell is None:
        return None, True
    if name in INTS:
        if INTEGER.fullmatch(cell) and -2**63 <= int(cell) < 2**63:
            return int(cell), True
        return None, False
    if name == "monthly_revenue":
        return (float(cell), True) if DECIMAL.fullmatch(cell) else (None, False)
    if name == "signup_date":
        d = parse_date(cell)
        return d, d is not None
    return cell, True


def classify(lines: list[tuple[int, int, str]]) -> dict[tuple[int, int], tuple]:
    """Map (upload_id, line_no) to ('blank', None) / ('rejected', reason) / ('accepted', values)."""
    by_upload: dict[int, dict[int, str]] = {}
    for upload_id, line_no, line in lines:
        by_upload.setdefault(upload_id, {}).setdefault(line_no, line)
    out = {}
    for upload_id, rows in by_upload.items():
        header = rows.get(1)
        names = None
        if header is not None:
            text = header.removesuffix("\r").removeprefix("\ufeff")
            names = fields(text)
        missing = [c for c in REQUIRED if names is None or c not in names]
        for line_no, line in rows.items():
            if line_no == 1:
                continue
            text = line.removesuffix("\r")
            if text == "":
                out[(upload_id, line_no)] = ("blank", None)
                continue
            if missing:
                out[(upload_id, line_no)] = ("rejected", "missing_required_column")
                continue
            cells = fields(text)
            if len(cells) != len(names):
                out[(upload_id, line_no)] = ("rejected", "field_count")
                continue
            values, ok = [], True
            for c in COLUMNS:
                cell = cells[names.index(c)] if c in names else None
                cell = None if cell is None or cell in NULL_TOKENS else cell
                v, good = typed(c, cell)
                ok = ok and good
                values.append(v)
            out[(upload_id, line_no)] = ("accepted", tuple(values)) if ok else ("rejected", "bad_value")
    return out
