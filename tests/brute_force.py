"""A record-at-a-time Python statement of the normalization rules, used only
to check the Spark implementation on whole tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import Decimal

from tenderlake import schema as S

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:[Tt ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?"
                 r"([Zz]|[+-]\d{2}:\d{2})?)?\Z", re.ASCII)
NUMBER = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\Z", re.ASCII)
MISSING = object()


def strip(text: str) -> str:
    return text.strip()


def _reject_constant(name):
    raise ValueError(name)


def parse(text: str):
    """The JSON value of ``text``, or MISSING when it is not one JSON value."""
    try:
        return json.loads(text, parse_float=Decimal, parse_constant=_reject_constant)
    except ValueError:
        return MISSING


def as_text(v) -> str:
    """A JSON value as text: strings unquoted, containers compact."""
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, Decimal):
        if v == v.to_integral_value() and "e" not in str(v).lower():
            return str(int(v))
        return str(float(v)) if "e" in str(v).lower() else format(v.normalize(), "f")
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False, sort_keys=True, default=_plain)
    return str(v)


def _plain(v):
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    raise TypeError(type(v))


def raw_value(record: dict, field: S.Field):
    for path in field.inputs:
        if "." in path:
            parent, member = path.split(".", 1)
            holder = record.get(parent, MISSING)
            if isinstance(holder, dict) and member in holder:
                return holder[member]
        elif path in record:
            return record[path]
    return MISSING


def clean(field: S.Field, v):
    """``(value, ok)`` for one raw value under the field's cleaner."""
    if v is MISSING or v is None:
        return None, field.kind != S.ID
    kind = field.kind
    if kind == S.ID:
        if v == "":
            return None, False
        return (strip(v) if isinstance(v, str) else as_text(v)), True
    if kind == S.TEXT:
        return strip(as_text(v)) or None, True
    if kind == S.TAX_ID:
        return "".join(ch for ch in as_text(v) if ch.isdecimal()) or None, True
    if kind == S.STATE:
        return strip(as_text(v)).upper() or None, True
    if kind == S.AMOUNT:
        if isinstance(v, bool):
            return float(v), True
        if isinstance(v, (int, Decimal)):
            return float(v), True
        if isinstance(v, str):
            if v == "":
                return None, True
            t = strip(v).replace("R$", "").replace(" ", "")
            if "," in t:
                t = t.replace(".", "").replace(",", ".")
            if NUMBER.match(t) or t.lower().lstrip("+-") in ("nan", "inf", "infinity"):
                return float(t), True
        return None, False
    if kind == S.INTEGER:
        if isinstance(v, bool):
            return int(v), True
        if isinstance(v, int):
            return v, True
        if isinstance(v, Decimal):
            return (int(v), True) if v == v.to_integral_value() else (None, False)
        if isinstance(v, str) and re.fullmatch(r"[+-]?\d+", strip(v), re.ASCII):
            return int(strip(v)), True
        return None, False
    if kind == S.TIMESTAMP:
        if isinstance(v, bool):
            return None, False
        if isinstance(v, (int, Decimal)):
            return epoch(float(v))
        if isinstance(v, str):
            m = ISO.match(v)
            if m:
                return iso(m)
            if NUMBER.match(strip(v)):
                return epoch(float(strip(v)))
        return None, False
    raise AssertionError(kind)


def epoch(x: float):
    seconds = x / 1000.0 if abs(x) > 2e10 else x
    if not -62135596800 <= seconds <= 253402300799 or math.isnan(seconds):
        return None, False
    micros = round(seconds * 1_000_000)
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros), True


def iso(m):
    y, mo, d, h, mi, s, frac, off = m.groups()
    try:
        value = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                            int((frac or "").ljust(6, "0")))
    except ValueError:
        return None, False
    if off and off.upper() != "Z":
        sign = -1 if off[0] == "-" else 1
        oh, om = int(off[1:3]), int(off[4:6])
        if oh > 23 or om > 59:
            return None, False
        value -= sign * dt.timedelta(hours=oh, minutes=om)
    return value, True


def normalize(text: str):
    """``(fields, errors)``: the 25 cleaned values by name, and the reasons."""
    record = parse(text)
    if not isinstance(record, dict):
        return None, ["record"]
    values, errors = {}, []
    for f in S.FIELDS:
        value, ok = clean(f, raw_value(record, f))
        values[f.name] = value
        if not ok:
            errors.append(f.name)
    return values, errors
