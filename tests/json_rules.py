"""A plain-Python statement of the landed-line rules, for checking the Spark parser."""

from __future__ import annotations

import json

KINDS = {
    "request_id": "integer", "appOrSite": "scalar", "bidfloor": "number", "timestamp": "integer",
    "os": "scalar", "size": "integer_array", "type": "scalar", "interests": "scalar", "media": "scalar",
    "exchange": "scalar", "publisher": "scalar", "label": "boolean",
}


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool) and -(2 ** 63) <= v < 2 ** 63


def _ok(kind, v):
    if v is None:
        return True
    if kind == "integer":
        return _is_int(v)
    if kind == "number":
        return (isinstance(v, (int, float)) and not isinstance(v, bool))
    if kind == "boolean":
        return isinstance(v, bool)
    if kind == "scalar":
        return not isinstance(v, (dict, list))
    if kind == "integer_array":
        return isinstance(v, list) and all(e is None or _is_int(e) for e in v)
    raise ValueError(kind)


def _value(kind, v):
    if v is None:
        return None
    if kind == "number":
        return float(v)
    if kind == "scalar":
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, WrittenFloat):
            return v.text
        if isinstance(v, int):
            return json.dumps(v)
        return v
    return v


class WrittenFloat(float):
    """A fraction or a number with an exponent that remembers how the line writes it."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number


def parse(line: str):
    """The parsed field dict of a valid line, or None."""
    try:
        obj = json.loads(line.strip(), parse_float=WrittenFloat)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for name, kind in KINDS.items():
        hits = [k for k in obj if k.lower() == name.lower()]
        if len(hits) > 1:
            return None
        v = obj[hits[0]] if hits else None
        if not _ok(kind, v):
            return None
        out[name] = _value(kind, v)
    if out["request_id"] is None:
        return None
    return out
