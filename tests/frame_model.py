"""Plain-Python model of the frame rules, used as a brute-force check."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

FIELDS_INT = ["sequence", "trade_id"]
FIELDS_DEC = ["price", "last_size", "open_24h", "volume_24h", "low_24h", "high_24h",
              "volume_30d", "best_bid", "best_bid_size", "best_ask", "best_ask_size"]
FIELDS_STR = ["product_id", "side"]
ALL = FIELDS_INT + FIELDS_DEC + ["time"] + FIELDS_STR
DEC = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})")


def decode(text: str):
    """Tick dict of a good frame, or None."""
    try:
        obj = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, RecursionError):
        return None
    if not isinstance(obj, dict) or obj.get("type") != "ticker" or "time" not in obj:
        return None
    if set(obj) - set(ALL) - {"type"}:
        return None
    if any(v is None for v in obj.values()):
        return None
    out = {}
    for k in FIELDS_INT:
        v = obj.get(k, 0)
        if isinstance(v, bool) or not isinstance(v, int) or not 0 <= v < 2**63:
            return None
        out[k] = v
    for k in FIELDS_DEC:
        v = obj.get(k, 0.0)
        if isinstance(v, bool):
            return None
        if isinstance(v, str):
            if not DEC.fullmatch(v):
                return None
            v = float(v)
        elif isinstance(v, (int, float)):
            v = float(v)
        else:
            return None
        if not math.isfinite(v):
            return None
        out[k] = v
    t = obj["time"]
    if not isinstance(t, str) or not ISO.fullmatch(t):
        return None
    frac = re.search(r"\.(\d+)", t)
    base = re.sub(r"\.\d+", "", t).replace("Z", "+00:00").replace(" ", "T")
    ts = dt.datetime.fromisoformat(base).astimezone(dt.timezone.utc)
    del frac
    out["time"] = ts
    for k in FIELDS_STR:
        v = obj.get(k, "")
        if not isinstance(v, str):
            return None
        out[k] = v
    return out
