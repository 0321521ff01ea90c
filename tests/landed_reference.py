"""A plain-Python reading of landed snapshot lines, used to check the Spark parser.

It scans characters one by one, the obvious way, and shares no code with the
library's regular-expression and prefix-sum approach.
"""

from __future__ import annotations

import datetime as dt
import decimal
import re

CTL = "".join(chr(i) for i in range(33))


def quote_toggles(text: str) -> int:
    """Unescaped double quotes in text (an escaped quote is a backslash followed by a quote)."""
    n, i = 0, 0
    while i < len(text):
        if text[i] == "\\" and i + 1 < len(text) and text[i + 1] == '"':
            i += 2
            continue
        if text[i] == '"':
            n += 1
        i += 1
    return n


def records_of_file(lines: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """(first line number, record text) of every record after the header line."""
    out, current, start, open_quote = [], None, None, False
    for line_no, line in sorted(lines):
        if current is None:
            current, start = line, line_no
        else:
            current += "\n" + line
        open_quote ^= quote_toggles(line) % 2 == 1
        if not open_quote:
            out.append((start, current))
            current = None
    if current is not None:
        out.append((start, current))
    return [(s, r) for s, r in out if s > 1]


def split_fields(record: str) -> list[str]:
    fields, cur, i, in_q = [], "", 0, False
    while i < len(record):
        c = record[i]
        if c == "\\" and i + 1 < len(record) and record[i + 1] == '"':
            cur += c + '"'
            i += 2
            continue
        if c == '"':
            in_q = not in_q
        if c == "|" and not in_q:
            fields.append(cur)
            cur = ""
        else:
            cur += c
        i += 1
    fields.append(cur)
    return [f[1:-1].replace('\\"', '"') if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f for f in fields]


def load_rule(text):
    if text is None:
        return None
    t = text.strip(CTL)
    return None if t in ("", "NULL") else t


def convert(text, target_type: str):
    """(ok, value) of one field for a warehouse column type."""
    t = load_rule(text)
    if t is None:
        return True, None
    kind = target_type.lower()
    if kind.startswith("varchar"):
        return True, t
    if kind in ("integer", "smallint"):
        if not re.fullmatch(r"[+-]?\d+", t):
            return False, None
        v = int(t)
        limit = 2**31 if kind == "integer" else 2**15
        return (-limit <= v < limit), v
    if kind.startswith("decimal"):
        try:
            v = decimal.Decimal(t)
        except decimal.InvalidOperation:
            return False, None
        if not v.is_finite() or abs(v) >= decimal.Decimal(10) ** 18:
            return False, None
        return True, v
    if kind == "date":
        try:
            return True, dt.date.fromisoformat(t)
        except ValueError:
            return False, None
    raise ValueError(kind)


def parse(lines: list[tuple[str, int, str]], specs: list) -> list[dict]:
    """Every record of every data file: key, line_no, record, fields, reason, bad_column, values."""
    by_key: dict[str, list] = {}
    for key, line_no, line in lines:
        if key.split("/")[-1].lower().endswith("csv"):
            by_key.setdefault(key, {})[line_no] = line
    out = []
    for key, numbered in by_key.items():
        schema, _table, stamp = key.split("/")[:3]
        for start, record in records_of_file(list(numbered.items())):
            fields = split_fields(record)
            row = {"key": key, "line_no": start, "record": record, "fields": fields, "n_fields": len(fields),
                   "source_schema": schema, "run_stamp": stamp, "reason": None, "bad_column": None, "values": {}}
            if len(fields) != len(specs):
                row["reason"] = "field_count"
            else:
                for spec, f in zip(specs, fields):
                    ok, v = convert(f, spec["target_type"])
                    if not ok:
                        row["reason"], row["bad_column"] = "bad_value", spec["target_column"]
                        break
                    row["values"][spec["target_column"]] = v
            out.append(row)
    return out
