"""Jobs that run caller-style Python code through the user-code hooks.

Each job does real work of this workload with a hook, so the hooks are
exercised on the full tables and can be checked against the built-in jobs:

* ``udf_flat_map`` - tokenizing text lines in Python, one row per token;
* ``udf_rich_map`` - parsing humidity lines with a parser set up once per task;
* ``udf_keyed_process`` - the per-currency running deposit count as keyed state;
* ``udf_rolling_reduce`` - a running total of deposit amounts per currency;
* ``udf_window_apply`` - a per-currency five-second window digest of deposits.
"""

from __future__ import annotations

import re
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.ordinal import even_width
from tidewater.operators.user_code import flat_map, keyed_process, rich_map, rolling_reduce, window_apply
from tidewater.plans.deposits import deposits
from tidewater.plans.text import text_lines
from tidewater.sources.tables import read_table

_SEPARATORS = re.compile(r"[^A-Za-z0-9_]+")


def python_tokens(batch: pd.DataFrame) -> pd.DataFrame:
    """Lower-case and split each line with JVM ``split`` rules (see ``functions.tokens``)."""
    ids, positions, words = [], [], []
    for line_id, line in zip(batch["line_id"].tolist(), batch["line"].tolist()):
        low = line.lower()
        parts = [""] if low == "" else _SEPARATORS.split(low)
        while low != "" and parts and parts[-1] == "":
            parts.pop()
        ids.extend([line_id] * len(parts))
        positions.extend(range(len(parts)))
        words.extend(parts)
    return pd.DataFrame({"line_id": ids, "position": np.array(positions, dtype="int32"), "word": words})


def udf_flat_map(spark: SparkSession, base: str) -> DataFrame:
    """Text lines to word tokens with stateless Python code (zero or more rows per line)."""
    return flat_map(text_lines(spark, base), python_tokens, "line_id bigint, position int, word string")


class HumidityLineParser:
    """Strict humidity line parser; its patterns are compiled once per task."""

    def __init__(self) -> None:
        self.controls = "".join(chr(i) for i in range(0x21))
        self.integer = re.compile(r"[+-]?[0-9]+")
        self.decimal = re.compile(r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)")
        self.rows = 0

    def parse(self, line: str | None) -> tuple[str, int, float]:
        sentinel = ("error reading", 0, 0.0)
        if line is None:
            return sentinel
        parts = line.split(",") if line else [""]
        while line and parts and parts[-1] == "":
            parts.pop()
        if len(parts) != 3:
            return sentinel
        loc, ts, hum = (p.strip(self.controls) for p in parts)
        if not self.integer.fullmatch(ts) or not self.decimal.fullmatch(hum):
            return sentinel
        stamp = int(ts)
        if not -(1 << 63) <= stamp < (1 << 63):
            return sentinel
        return loc, stamp, float(hum.rstrip("fFdD"))

    def batch(self, pdf: pd.DataFrame) -> pd.DataFrame:
        self.rows += len(pdf)
        parsed = [self.parse(x) for x in pdf["line"].tolist()]
        return pd.DataFrame(
            {
                "line_id": pdf["line_id"].to_numpy(),
                "location": [p[0] for p in parsed],
                "timestamp": np.array([p[1] for p in parsed], dtype="int64"),
                "humidity": np.array([p[2] for p in parsed], dtype="float64"),
            }
        )


def udf_rich_map(spark: SparkSession, base: str) -> DataFrame:
    """Humidity lines parsed by Python code with per-task set-up and tear-down."""
    lines = read_table(spark, base, "humidity_lines", ("line_id", "line"))
    return rich_map(
        lines,
        HumidityLineParser,
        lambda parser, pdf: parser.batch(pdf),
        lambda parser: None,
        "line_id bigint, location string, timestamp bigint, humidity double",
    )


def count_deposits(currency, rows: pd.DataFrame, state):
    """Keyed step: number the deposits of one currency, continuing from the stored count."""
    seen = 0 if state is None else state["seen"]
    counts = np.arange(seen + 1, seen + len(rows) + 1, dtype="int64")
    out = pd.DataFrame({"arrival_seq": rows["arrival_seq"].to_numpy(), "currency": rows["currency"], "count": counts})
    return out, {"seen": seen + len(rows)}


def add_counts(before, after):
    """The count after the rows of two states of ``count_deposits``."""
    return {"seen": sum(state["seen"] for state in (before, after) if state)}


def udf_keyed_process(spark: SparkSession, base: str) -> DataFrame:
    """Per-currency running deposit count written as ordered keyed-state code."""
    df, kinds = deposits(spark, base).select("arrival_seq", "currency"), "arrival_seq bigint, currency string, count bigint"
    return keyed_process(df, "currency", ["arrival_seq"], count_deposits, kinds, add_counts, even_width(df, "arrival_seq"))


def udf_rolling_reduce(spark: SparkSession, base: str) -> DataFrame:
    """Running total of deposit amounts per currency in arrival order (a rolling sum)."""
    df = deposits(spark, base).select("arrival_seq", "currency", F.col("amount").cast("bigint").alias("amount"))
    return rolling_reduce(df, "currency", "arrival_seq", "amount", add, "bigint", "running_amount", True, even_width(df, "arrival_seq"))


def window_digest(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """One digest row per window: deposits, total and largest amount, first and last arrival."""
    currency, start, end = group
    seq = rows["arrival_seq"].to_numpy()
    amount = rows["amount"].to_numpy().astype("int64")
    return pd.DataFrame(
        {
            "currency": [currency],
            "window_start": [start],
            "window_end": [end],
            "deposits": [len(rows)],
            "amount_total": [int(amount.sum())],
            "largest": [int(amount.max())],
            "first_arrival": [int(seq.min())],
            "last_arrival": [int(seq.max())],
        }
    )


def udf_window_apply(spark: SparkSession, base: str) -> DataFrame:
    """Python code over all deposits of each currency and five-second window."""
    df = deposits(spark, base).withColumn("event_time", F.timestamp_millis(F.unix_millis("time")))
    return window_apply(
        df,
        ["currency"],
        "event_time",
        "5 seconds",
        window_digest,
        "currency string, window_start timestamp, window_end timestamp, deposits bigint, amount_total bigint, "
        "largest int, first_arrival bigint, last_arrival bigint",
        order=["arrival_seq"],
    )
