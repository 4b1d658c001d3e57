"""Streaming jobs: batch equals stream, restarts lose and repeat nothing, late rows drop."""

from __future__ import annotations

import os
import tempfile
import time
from functools import partial

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from tidewater.plans import activity, deposits, feeds, streams, subscriptions, text, topic
from tidewater.sources.tables import TABLE_SCHEMAS, read_table_stream
from tidewater.streaming import jobs
from tidewater.streaming.carried import GENERATION, KeyedTable
from tidewater.streaming.runner import finish, read_output

BASE = "sf0.001"


def same_bag(a, b):
    cols = a.columns
    b = b.select(*cols)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def base():
    return data_dir(BASE)


@pytest.mark.parametrize(
    "stream_job, batch_job",
    [
        (streams.humidity_ingest_stream, feeds.humidity_file_ingest),
        (streams.topic_ingest_stream, topic.humidity_topic_consume),
        (streams.word_count_stream, text.word_count),
        (streams.running_word_count_stream, text.running_word_count),
        (streams.checkpointed_deposit_count, deposits.running_deposit_count),
        (streams.window_join_stream, activity.action_purchase_window_join),
        (streams.deposit_tumbling_windows_stream, deposits.deposit_tumbling_windows),
        (streams.subscription_windows_stream, subscriptions.subscription_event_time_windows),
    ],
)
def test_stream_equals_batch(spark, base, stream_job, batch_job):
    same_bag(batch_job(spark, base), stream_job(spark, base))


def test_feed_union_stream(spark, base):
    got = streams.humidity_feed_union_stream(spark, base)
    same_bag(topic.humidity_feed_union(spark, base), got.drop("source"))
    assert {r[0] for r in got.select("source").distinct().collect()} == {"file", "topic"}


def _landing(base: str, table: str, order: str, parts: int) -> tuple[str, list[str]]:
    """Split a table into ``parts`` files ordered by ``order``, staged outside the landing folder."""
    df = pd.read_parquet(f"{base}/{table}.parquet").sort_values(order, ignore_index=True)
    stage = tempfile.mkdtemp(prefix="tidewater-stage-")
    landing = tempfile.mkdtemp(prefix="tidewater-landing-")
    files = []
    step = -(-len(df) // parts)
    for i in range(parts):
        chunk = pa.Table.from_pandas(df.iloc[i * step : (i + 1) * step], preserve_index=False)
        path = os.path.join(stage, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        files.append(path)
    return landing, files


def _land(landing: str, files: list[str]) -> None:
    for path in files:
        target = os.path.join(landing, os.path.basename(path))
        os.link(path, target)
        stamp = time.time()
        os.utime(target, (stamp, stamp))
        time.sleep(0.05)


def _restarted(spark, table, order, start, parts=4):
    base = data_dir(BASE)
    landing, files = _landing(base, table, order, parts)
    out = tempfile.mkdtemp(prefix="tidewater-out-")
    half = parts // 2
    _land(landing, files[:half])
    source = read_table_stream(spark, landing, TABLE_SCHEMAS[table], max_files_per_trigger=1)
    finish(start(source, out))
    _land(landing, files[half:])
    source = read_table_stream(spark, landing, TABLE_SCHEMAS[table], max_files_per_trigger=1)
    finish(start(source, out))
    return out


@pytest.mark.parametrize(
    "table, order, start, batch_job",
    [
        ("humidity_lines", "line_id", jobs.start_humidity_ingest, feeds.humidity_file_ingest),
        ("deposits", "arrival_seq", jobs.start_deposit_count, deposits.running_deposit_count),
        ("text_lines", "line_id", jobs.start_running_word_count, text.running_word_count),
    ],
)
def test_restart_continues_without_gaps_or_repeats(spark, table, order, start, batch_job):
    out = _restarted(spark, table, order, start)
    same_bag(batch_job(spark, data_dir(BASE)), read_output(spark, out))


def test_word_count_stream_restart(spark):
    out = _restarted(spark, "text_lines", "line_id", jobs.start_word_count)
    same_bag(text.word_count(spark, data_dir(BASE)), jobs.word_count_result(spark, out))


def test_processing_time_windows_follow_the_clock(spark):
    """With the recorded arrival as clock, the live job gives the windows of the replayed one."""
    start = partial(jobs.start_processing_time_windows, clock=F.col("arrival_time"))
    out = _restarted(spark, "subscription_events", "arrival_time", start)
    expected = subscriptions.subscription_processing_time_windows(spark, data_dir(BASE))
    same_bag(expected, jobs.processing_time_result(spark, out))


def test_keyed_table_keeps_the_latest_rows_in_few_files(spark, tmp_path):
    """Forty micro-batches made up for the test; every fifth runs twice, the first time with a wrong row."""
    table, latest = KeyedTable(str(tmp_path), ["k"], "k string, n bigint"), {}
    for batch in range(2 * GENERATION + 5):
        assert dict(map(tuple, table.before(spark, batch).collect())) == latest
        changed = {f"k{batch % 7}": batch, None: -batch}
        if batch % 5 == 0:
            table.update(spark.createDataFrame([("k1", 999)], "k string, n bigint"), batch)
            assert dict(map(tuple, table.before(spark, batch).collect())) == latest
        table.update(spark.createDataFrame(list(changed.items()), "k string, n bigint"), batch)
        latest |= changed
    assert len([p for p in tmp_path.rglob("*") if p.name == "_SUCCESS"]) <= 2 * GENERATION + 2


def test_late_rows_drop_under_the_watermark(spark):
    """Micro-batches [101, 108], [102], [103, 106], [999] with 5 s windows and no delay."""
    landing = tempfile.mkdtemp(prefix="tidewater-late-")
    out = tempfile.mkdtemp(prefix="tidewater-late-out-")
    schema = pa.schema([("arrival_seq", pa.int64()), ("user_id", pa.string()), ("time", pa.timestamp("us", tz="UTC")),
                        ("amount", pa.int32()), ("currency", pa.string())])
    seq = 0
    batches = [[101, 108], [102], [103, 106], [999]]
    stage = tempfile.mkdtemp(prefix="tidewater-late-stage-")
    files = []
    for i, secs in enumerate(batches):
        rows = []
        for s in secs:
            rows.append({"arrival_seq": seq, "user_id": "u", "time": pd.Timestamp(s, unit="s", tz="UTC"),
                         "amount": s, "currency": "USD"})
            seq += 1
        path = os.path.join(stage, f"b{i}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
        files.append(path)
    for f in files:
        _land(landing, [f])
    source = read_table_stream(spark, landing, TABLE_SCHEMAS["deposits"], max_files_per_trigger=1)
    report = deposits.tumbling_report(source, watermark="0 seconds")
    finish(jobs.start_file_sink(report, out))
    got = {r["window_start"]: r["deposit_count"] for r in read_output(spark, out).collect()}
    assert got == {100_000: 2, 105_000: 2}


def test_input_after_a_flush_still_gets_its_windows(spark):
    """Deposits made up for the test: two at 101 and 108 s, a flush, then two at 116 and 9,999 s, and a flush."""
    landing = tempfile.mkdtemp(prefix="tidewater-flush-")
    out = tempfile.mkdtemp(prefix="tidewater-flush-out-")
    schema = pa.schema([("arrival_seq", pa.int64()), ("user_id", pa.string()), ("time", pa.timestamp("us", tz="UTC")),
                        ("amount", pa.int32()), ("currency", pa.string())])
    source = read_table_stream(spark, landing, TABLE_SCHEMAS["deposits"])
    build, reach = streams._deposit_report, streams.DEPOSIT_REACH
    for seconds, windows in (([101, 108], {100_000, 105_000}), ([116, 9_999], {100_000, 105_000, 115_000, 9_995_000})):
        rows = [{"arrival_seq": s, "user_id": "u", "time": pd.Timestamp(s, unit="s", tz="UTC"), "amount": s, "currency": "USD"}
                for s in seconds]
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(landing, f"b{seconds[0]}.parquet"))
        query = jobs.start_windowed_report(spark, source, out, build)
        finish(query)
        jobs.flush_open_windows(spark, query, source, out, "time", build, reach)
        got = read_output(spark, out).select("window_start", "deposit_count").collect()
        assert sorted(map(tuple, got)) == [(w, 1) for w in sorted(windows)]


def test_late_deposit_rows_names_the_dropped_rows(spark):
    rows = deposits.late_deposit_rows(spark, data_dir(BASE)).collect()
    assert all(r["window_end"] <= r["watermark"] for r in rows)
