"""Feeds held against each other, the as-of join, exact ranks and repeated deposits, each against plain Python."""

from __future__ import annotations

import random
from collections import Counter

import pandas as pd
import plain_model as M
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from tidewater.operators.asof import latest_before
from tidewater.plans import summaries, topic
from tidewater.sinks import topic_records
from tidewater.streaming import jobs
from tidewater.streaming.runner import finish


def feeds_of(base: str) -> tuple[list[str], list[str | None], list[str]]:
    column = lambda table, name: pd.read_parquet(f"{base}/{table}.parquet")[name].tolist()
    messages = [v.decode(errors="replace") if v is not None else None for v in column("humidity_messages", "value")]
    return column("humidity_lines", "line"), messages, column("temperature_lines", "line")


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_reconciliation_counts_both_feeds(spark, name):
    lines, messages, _ = feeds_of(data_dir(name))

    def reading(line):
        f = M.parse(line, M.HUMIDITY)[0] if line is not None else {"location": "error reading", "timestamp": 0, "humidity": 0.0}
        return f["location"], f["timestamp"], repr(f["humidity"] + 0.0)

    in_file, in_topic = Counter(map(reading, lines)), Counter(map(reading, messages))
    rows = topic.humidity_topic_reconciliation(spark, data_dir(name)).collect()
    got = {(r["location"], r["timestamp"], repr(r["humidity"])): (r["file_readings"], r["topic_readings"]) for r in rows}
    assert len(got) == len(rows)
    assert got == {k: (in_file[k], in_topic[k]) for k in in_file | in_topic}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_directory_names_each_place_once(spark, name):
    lines, messages, temperatures = feeds_of(data_dir(name))
    parsed = [M.parse(x, M.HUMIDITY) for x in [*lines, *messages] if x is not None] + [M.parse(x, M.TEMPERATURE) for x in temperatures]
    counts = Counter(f["location"] for f, ok in parsed if ok)
    best = {}
    for spelling in sorted(counts, key=lambda s: (-counts[s], s)):
        best.setdefault(spelling.lower(), spelling)
    got = {r["spelling"]: (r["location"], r["readings"]) for r in summaries.location_directory(spark, data_dir(name)).collect()}
    assert got == {s: (best[s.lower()], n) for s, n in counts.items()}


@pytest.mark.parametrize("width", [7, 1 << 40])
def test_latest_event_before_each_row(spark, width):
    """Rows of one hot key over many time ranges, with equal times, null keys and null times."""
    chance = random.Random(1)
    key = lambda: chance.choice(["hot", "hot", "b", "c", None])
    rows = [(i, key(), chance.choice([None, *range(-50, 50)])) for i in range(300)]
    events = [(i, key(), chance.choice([None, *range(-50, 50)])) for i in range(60)]
    table = lambda data: spark.createDataFrame(data, "id int, key string, at long").withColumn("time", F.timestamp_micros("at"))
    got = latest_before(table(rows), table(events), "key", "time", "id", ["id"], bucket_width=width).collect()
    assert len(got) == len(rows)
    found = {r["id"]: r["event"] and r["event"]["id"] for r in got}
    for i, k, at in rows:
        earlier = [(t, e) for e, of, t in events if None not in (k, at, t) and of == k and t <= at]
        assert found[i] == (max(earlier)[1] if earlier else None)


def test_repeated_deposits_count_once_after_a_restart(spark, tmp_path):
    rows = [("u", 1, 10, "USD"), ("u", 1, 10, "USD"), ("u", 2, 5, "USD"), ("v", 1, 7, None)]
    later = [("u", 1, 10, "USD"), ("u", 0, 1, "USD"), ("v", 1, 7, None), ("v", 1, 7, "Euro ")]
    schema = "user_id string, at long, amount int, currency string"
    for part in (rows, later):
        spark.createDataFrame(part, schema).withColumn("time", F.timestamp_seconds("at")).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema(f"{schema}, time timestamp").parquet(f"{tmp_path}/in")
        finish(jobs.start_account_balances(stream, f"{tmp_path}/out"))
    got = jobs.account_balances_result(spark, f"{tmp_path}/out").withColumn("last", F.unix_seconds("last_time")).drop("last_time")
    assert {tuple(r) for r in got.collect()} == {("u", "USD", 3, 16, 2), ("v", None, 1, 7, 1), ("v", "Euro ", 1, 7, 1)}


def test_topic_records_keep_their_headers(spark):
    df = spark.createDataFrame([("a",)], "text string")
    assert topic_records(df, "text").columns == ["key", "value"]
    with_headers = df.withColumn("headers", F.array(F.struct(F.lit("line_id").alias("key"), F.lit(b"1").alias("value"))))
    assert topic_records(with_headers, "text").first()["headers"][0]["value"] == b"1"
