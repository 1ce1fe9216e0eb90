"""A plain-Python statement of the feed rules, used to check the Spark jobs on
small inputs. It reads every message with the standard library, one by one."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta, timezone

DECIMAL = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?$")
NUMBER_KEYS = ["price", "volume_24_h", "low_24_h", "high_24_h", "price_percent_chg_24_h",
               "best_ask", "best_bid"]
POSITIVE = ["price", "volume_24_h", "low_24_h", "high_24_h", "best_ask", "best_bid"]
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _reject_constant(name):
    raise ValueError(name)


def parse(raw):
    if raw is None:
        return None
    try:
        doc = json.loads(raw, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    return doc if isinstance(doc, dict) else None


def to_number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        x = float(v)
    elif isinstance(v, str) and DECIMAL.match(v):
        x = float(v.strip())
    else:
        return None
    return x if math.isfinite(x) else None


def iso_millis(text):
    if not isinstance(text, str):
        return None
    m = ISO.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        base = datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0), tzinfo=timezone.utc)
    except ValueError:
        return None
    micros = int((frac or "0")[:6].ljust(6, "0"))
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        base -= sign * timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    total = (base - EPOCH) // timedelta(microseconds=1) + micros
    return total // 1000


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def tickers_of(doc):
    events = doc.get("events")
    out = []
    for e in events if isinstance(events, list) else []:
        if not isinstance(e, dict):
            continue
        ts = e.get("tickers")
        for t in ts if isinstance(ts, list) else []:
            out.append((e.get("type"), t if isinstance(t, dict) else {}))
    return out


def classify(raw):
    """(outcome, error_code, tickers, ticks) of one message text."""
    doc = parse(raw)
    if doc is None:
        return "rejected", "malformed_json", 0, []
    if doc.get("channel") != "ticker":
        return "ignored", None, 0, []
    ts_text = doc.get("timestamp")
    ms = iso_millis(_text(ts_text))
    tickers = tickers_of(doc)
    ticks = []
    for pos, (etype, t) in enumerate(tickers):
        values = [t.get(k) for k in ["product_id"] + NUMBER_KEYS]
        if ts_text is None or etype is None or any(v is None for v in values):
            return "rejected", "missing_field", len(tickers), []
        if ms is None:
            return "rejected", "bad_timestamp", len(tickers), []
        if _text(etype) not in ("snapshot", "update"):
            return "rejected", "bad_type", len(tickers), []
        nums = {k: to_number(t.get(k)) for k in NUMBER_KEYS}
        if any(v is None for v in nums.values()):
            return "rejected", "bad_number", len(tickers), []
        if any(nums[k] <= 0 for k in POSITIVE):
            return "rejected", "non_positive", len(tickers), []
        ticks.append((pos, ms, _text(etype), _text(t["product_id"]),
                      *[nums[k] for k in NUMBER_KEYS]))
    return "accepted", None, len(tickers), ticks


def active_sets(snapshots):
    """[(fetched_at, set of active products)] for bodies with a products list."""
    out = []
    for fetched_at, body in snapshots:
        products = json.loads(body).get("products")
        if not isinstance(products, list):
            continue
        active = {p.get("product_id") for p in products
                  if p.get("quote_currency_id") == "USD" and p.get("status") == "online"
                  and p.get("is_disabled") is not True}
        out.append((fetched_at, active))
    return sorted(out, key=lambda x: x[0])


def in_force(sets, received_at):
    current = None
    for fetched_at, active in sets:
        if fetched_at <= received_at:
            current = active
    return current or set()
