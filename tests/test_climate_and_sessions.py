"""Temperature histories, daily climate, episodes, sessions, text folders and number texts on typed-in cases."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from conftest import data_dir

import pandas as pd
import plain_model as M
from pyspark.sql import functions as F
from tidewater.functions.formatting import number_text
from tidewater.operators.alerts import alert_episodes
from tidewater.operators.joins import tumbling_window_join
from tidewater.operators.windows import session_totals
from tidewater.plans import feeds, summaries
from tidewater.sources import tables


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_temperature_history_and_daily_climate(spark, name):
    base = data_dir(name)
    rows = sorted(pd.read_parquet(f"{base}/temperature_lines.parquet").to_dict("records"), key=lambda r: r["line_id"])
    lists, expect, days = defaultdict(list), {}, defaultdict(list)
    for r in rows:
        f, ok = M.parse(r["line"], M.TEMPERATURE)
        seen = lists[f["location"]]
        if len(seen) == 11:
            seen.clear()
        date, high, low = M.epoch_date(f["timestamp"]), M.java_double(f["max"]), M.java_double(f["min"])
        seen.append(f"TemperatureReading({f['location']},{date},{high},{low})")
        expect[r["line_id"]] = f["location"] + " - " + ",".join(seen)
        if ok and math.isfinite(f["max"]) and math.isfinite(f["min"]):
            days[f["location"], f["timestamp"] // 86_400].append((f["max"], f["min"]))
    got = summaries.temperature_history(spark, base).collect()
    assert {r["line_id"]: r["message"] for r in got} == expect
    assert all(len(r["history"]) == r["message"].count("TemperatureReading(") for r in got)
    wet = defaultdict(list)
    lines = pd.read_parquet(f"{base}/humidity_lines.parquet")["line"].tolist()
    values = pd.read_parquet(f"{base}/humidity_messages.parquet")["value"].tolist()
    for line in [*lines, *[v.decode(errors="replace") for v in values if v is not None]]:
        f, ok = M.parse(line, M.HUMIDITY)
        if ok and math.isfinite(f["humidity"]):
            wet[f["location"], f["timestamp"] // 86_400].append(f["humidity"])
    climate = {(r["location"], r["day"]): r for r in summaries.location_daily_climate(spark, base).collect()}
    assert set(climate) == set(days) | set(wet)
    for key, r in climate.items():
        h, t = wet.get(key, []), days.get(key, [])
        assert (r["humidity_readings"], r["temperature_readings"]) == (len(h), len(t))
        assert (r["humidity_min"], r["humidity_max"]) == ((min(h), max(h)) if h else (None, None))
        assert r["humidity_mean"] == (pytest.approx(sum(h) / len(h)) if h else None)
        assert (r["temperature_max"], r["temperature_min"]) == ((max(x for x, _ in t), min(y for _, y in t)) if t else (None, None))


def test_numbers_print_in_shortest_form(spark):
    known = {
        2e23: "2.0E23", -2e23: "-2.0E23", 9.66e21: "9.66E21", 1e23: "1.0E23", 0.1 + 0.2: "0.30000000000000004", 58.0: "58.0",
        5e-324: "4.9E-324", 1e7: "1.0E7", 0.001: "0.001", 1 / 3: "0.3333333333333333", math.inf: "Infinity", 123456.78900000002: "123456.78900000002",
    }
    df = spark.createDataFrame([(k,) for k in known], "x double")
    assert {r[0]: r[1] for r in df.select("x", number_text(F.col("x"))).collect()} == known


def test_episodes_over_several_ranges(spark):
    low = [1, 0, 1, 1, 1, 0, 0, 1]
    df = spark.createDataFrame([("a", 10 * i, i, 20.0 + i if x else 50.0) for i, x in enumerate(low)], "location string, timestamp long, line_id long, humidity double")
    got = sorted(tuple(r) for r in alert_episodes(df, bucket_width=15).collect())
    assert got == [(0, "a", 0, 0, 10, 1, 20.0), (2, "a", 20, 40, 50, 3, 22.0), (7, "a", 70, 70, None, 1, 27.0)]


def test_sessions_end_after_the_gap(spark):
    times = [-(1 << 63), 0, 10, 20, 31, 31, 42, (1 << 63) - 1]
    df = spark.createDataFrame([("u", t) for t in times], "u string, t long")
    got = sorted((r["session_start"], r["session_end"], r["n"]) for r in session_totals(df, "u", "t", 10, {"n": F.lit(1)}).collect())
    assert got == [(times[0], times[0], 1), (0, 20, 3), (31, 31, 2), (42, 42, 1), (times[-1], times[-1], 1)]


def test_text_files_keep_carriage_returns_and_count_per_source(spark, tmp_path):
    (tmp_path / "file=a%2Fb.txt").mkdir()
    (tmp_path / "file=7").mkdir()
    (tmp_path / "file=a%2Fb.txt" / "x.txt").write_bytes(b"Here, 1, 2\r\nHere\r, 1, 3\n\nbad\n")
    (tmp_path / "file=7" / "x.txt").write_bytes(b"Here, 1, 2,,\n")
    got = feeds.ingest_text_folders(spark, {"humidity": str(tmp_path)}).collect()
    assert sorted(tuple(r) for r in got) == [("humidity", "7", 1, 0), ("humidity", "a/b.txt", 4, 2)]


def test_far_times_meet_in_the_stream_join(spark, tmp_path):
    far = 9_100_000_000_000_000
    spark.createDataFrame([("u", far), ("u", far + 50_000)], "u string, t long").write.parquet(f"{tmp_path}/in")
    rows = spark.readStream.schema("u string, t long").parquet(f"{tmp_path}/in")
    pairs = tumbling_window_join(rows, rows, "u", "t", "t", 10_000)
    pairs.writeStream.option("checkpointLocation", f"{tmp_path}/state").trigger(availableNow=True).start(f"{tmp_path}/out").awaitTermination()
    assert sorted(r["window_start"] for r in spark.read.parquet(f"{tmp_path}/out").collect()) == [far, far + 50_000]


def test_byte_order_marks_that_start_files_stay_in_their_lines(spark, tmp_path, monkeypatch):
    """Purchase lines made up for the test; a line that begins with the mark is a bad one."""
    texts = {"a": "\ufeff5,7,9", "b": "\ufeff5,7,9\n5,7,9\n", "c": "5,7,9\n\ufeff5,7,9", "d": "\ufeff\n", "e": ""}
    for name, text in texts.items():
        (tmp_path / f"file={name}").mkdir()
        (tmp_path / f"file={name}" / "part.txt").write_text(text, encoding="utf-8")
    for few in (1000, 1):
        monkeypatch.setattr(tables, "_FEW", few)
        got = {r["file"]: (r["lines"], r["bad_lines"]) for r in feeds.ingest_text_folders(spark, {"purchase": str(tmp_path)}).collect()}
        assert got == {"a": (1, 1), "b": (2, 1), "c": (2, 1), "d": (1, 1)}
