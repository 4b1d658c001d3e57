"""Row-by-row plain-Python models of the jobs, used as brute-force expectations.

These follow the jobs' documented rules directly, one row at a time, with no
Spark involved, so a Spark plan that drifts from the rules shows up as a
difference.  They are only meant for small test tables.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal

CONTROLS = "".join(chr(i) for i in range(0x21))
INTEGER = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)")
SENTINEL = "error reading"
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def jvm_split(line: str) -> list[str]:
    if line == "":
        return [""]
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def to_long(s: str, bits: int = 64):
    if not INTEGER.fullmatch(s):
        return None
    v = int(s)
    lo, hi = -(1 << (bits - 1)), (1 << (bits - 1)) - 1
    return v if lo <= v <= hi else None


def to_double(s: str):
    if not DECIMAL.fullmatch(s):
        return None
    return float(s.rstrip("fFdD")) if s[-1] in "fFdD" else float(s)


KINDS = {
    "text": lambda s: s,
    "long": lambda s: to_long(s, 64),
    "int": lambda s: to_long(s, 32),
    "double": to_double,
}
SENTINELS = {"text": SENTINEL, "long": 0, "int": 0, "double": 0.0}

HUMIDITY = [("location", "text"), ("timestamp", "long"), ("humidity", "double")]
TEMPERATURE = [("location", "text"), ("timestamp", "long"), ("max", "double"), ("min", "double")]
USER_ACTION = [("timestamp", "long"), ("action", "text"), ("userid", "text"), ("name", "text")]
PURCHASE = [("timestamp", "long"), ("userid", "text"), ("amount", "int")]


def parse(line, layout):
    """Return (fields dict, valid)."""
    sentinel = {n: SENTINELS[k] for n, k in layout}
    if line is None:
        return sentinel, False
    parts = jvm_split(line)
    if len(parts) != len(layout):
        return sentinel, False
    out = {}
    for (name, kind), raw in zip(layout, parts):
        v = KINDS[kind](raw.strip(CONTROLS))
        if v is None:
            return sentinel, False
        out[name] = v
    return out, True


def java_double(x: float) -> str:
    """Double.toString: shortest digits, plain between 1e-3 and 1e7, else d.dddE[-]n."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    d = Decimal(repr(abs(x)))
    digits = "".join(map(str, d.as_tuple().digits)).rstrip("0") or "0"
    exp = d.adjusted()
    if 1e-3 <= abs(x) < 1e7:
        if exp >= 0:
            whole = digits[: exp + 1].ljust(exp + 1, "0")
            frac = digits[exp + 1 :] or "0"
        else:
            whole = "0"
            frac = "0" * (-exp - 1) + digits
        return f"{sign}{whole}.{frac}"
    mant = digits[0] + "." + (digits[1:] or "0")
    return f"{sign}{mant}E{exp}"


def epoch_date(seconds: int) -> str:
    return (EPOCH + timedelta(seconds=seconds)).strftime("%Y-%m-%d")


def epoch_datetime(seconds: int) -> str:
    return (EPOCH + timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")


def instant(ts: datetime) -> str:
    ts = ts.astimezone(timezone.utc)
    base = ts.strftime("%Y-%m-%dT%H:%M:%S")
    us = ts.microsecond
    if us == 0:
        return base + "Z"
    if us % 1000 == 0:
        return f"{base}.{us // 1000:03d}Z"
    return f"{base}.{us:06d}Z"


def millis(ts: datetime) -> int:
    delta = ts.astimezone(timezone.utc) - EPOCH
    return (delta.days * 86400 + delta.seconds) * 1000 + delta.microseconds // 1000


def text(v) -> str:
    return "null" if v is None else str(v)


def humidity_record(r) -> str:
    return f"HumidityReading({r['location']}, {epoch_date(r['timestamp'])}, {java_double(r['humidity'])})"


def tokens(line: str) -> list[str]:
    low = line.lower()
    if low == "":
        return [""]
    parts = re.split(r"[^A-Za-z0-9_]+", low)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def ordinals(rows, key, order):
    """Map each row index to its 1-based position among rows with equal key, in order."""
    groups = defaultdict(list)
    for i, r in enumerate(rows):
        groups[key(r)].append(i)
    out = {}
    for idx in groups.values():
        idx.sort(key=lambda i: order(rows[i]))
        for k, i in enumerate(idx, 1):
            out[i] = k
    return out


def count_window_levels(readings, size=5):
    """readings: list of dicts with line_id, location, timestamp, humidity."""
    groups = defaultdict(list)
    for r in sorted(readings, key=lambda r: r["line_id"]):
        groups[r["location"]].append(r)
    out = {}
    for loc, rs in groups.items():
        for run in range(len(rs) // size):
            block = rs[run * size : (run + 1) * size]
            total = 0.0
            for b in block:
                total += b["humidity"]
            mean = total / size
            last = block[-1]["humidity"]
            if last > mean:
                level = "AboveAverage"
            elif last == mean:
                level = "Average"
            else:
                level = "BelowAverage"
            out[(loc, run + 1)] = ([b["timestamp"] for b in block], mean, last, level)
    return out
