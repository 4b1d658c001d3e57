"""User-code hooks against the built-in jobs and brute-force folds, on small and odd tables."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from conftest import data_dir
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.operators.user_code import flat_map, keyed_process, rolling_reduce, window_apply
from tidewater.plans import deposits, feeds, text, user_code


def same_bag(a, b):
    b = b.select(*a.columns)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request):
    return data_dir(request.param)


def test_flat_map_tokens_equal_built_in(spark, base):
    same_bag(text.word_tokens(spark, base), user_code.udf_flat_map(spark, base))


def test_rich_map_parser_equals_built_in_ingest(spark, base):
    same_bag(feeds.humidity_file_ingest(spark, base), user_code.udf_rich_map(spark, base))


def test_keyed_process_equals_running_count(spark, base):
    same_bag(deposits.running_deposit_count(spark, base).drop("message"), user_code.udf_keyed_process(spark, base))


def test_rolling_reduce_equals_window_sum(spark, base):
    d = deposits.deposits(spark, base)
    w = Window.partitionBy("currency").orderBy("arrival_seq").rowsBetween(Window.unboundedPreceding, 0)
    amount = F.col("amount").cast("bigint")
    expect = d.select("arrival_seq", "currency", amount.alias("amount"), F.sum(amount).over(w).alias("running_amount"))
    same_bag(expect, user_code.udf_rolling_reduce(spark, base))


def test_rolling_reduce_splits_a_hot_key_exactly(spark):
    # Made-up rows for the test: one key holding most rows, tiny ranges force many splits.
    rows = [("hot" if i % 7 else "cold", i, float(i % 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, seq bigint, v double")
    got = {r["seq"]: r["rolled"] for r in rolling_reduce(df, "k", "seq", "v", max, associative=True, bucket_width=16).collect()}
    best = {}
    for k, seq, v in rows:
        best[k] = max(best.get(k, -math.inf), v)
        assert got[seq] == best[k]


def test_window_apply_digest_matches_group_by(spark, base):
    got = user_code.udf_window_apply(spark, base)
    d = deposits.deposits(spark, base).withColumn("event_time", F.timestamp_millis(F.unix_millis("time")))
    expect = d.groupBy("currency", F.window("event_time", "5 seconds").alias("w")).agg(
        F.count(F.lit(1)).alias("deposits"),
        F.sum(F.col("amount").cast("bigint")).alias("amount_total"),
        F.max("amount").alias("largest"),
        F.min("arrival_seq").alias("first_arrival"),
        F.max("arrival_seq").alias("last_arrival"),
    ).select("currency", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "deposits",
             "amount_total", "largest", "first_arrival", "last_arrival")
    same_bag(expect, got)


def test_flat_map_keeps_nan_and_nulls(spark):
    # Made-up rows for the test.
    df = spark.createDataFrame([(1, float("nan")), (2, None), (3, -0.0)], "id bigint, x double")
    out = flat_map(df, lambda pdf: pdf.assign(y=pdf["x"]), "id bigint, x double, y double")
    got = {r["id"]: r["y"] for r in out.collect()}
    assert math.isnan(got[1]) and got[2] is None and math.copysign(1, got[3]) < 0


def test_keyed_process_state_clears(spark):
    # Made-up rows for the test: a key's state resets whenever the code returns None.
    df = spark.createDataFrame([("a", i, i % 3 == 2) for i in range(9)], "k string, seq bigint, reset boolean")

    def step(key, rows: pd.DataFrame, state):
        n = 0 if state is None else state["n"]
        out = []
        for seq, reset in zip(rows["seq"], rows["reset"]):
            n += 1
            out.append((seq, n))
            if reset:
                n = 0
        return pd.DataFrame(out, columns=["seq", "n"]), (None if n == 0 else {"n": n})

    got = {r["seq"]: r["n"] for r in keyed_process(df, "k", ["seq"], step, "seq bigint, n bigint").collect()}
    assert [got[i] for i in range(9)] == [1, 2, 3, 1, 2, 3, 1, 2, 3]


def test_keyed_process_splits_a_hot_key_with_mergeable_states(spark):
    """Made-up rows for the test: the best value so far and its place, with a null key and a cleared state beside it."""
    df = spark.range(3000).selectExpr("if(id % 100 = 7, null, 'hot') AS k", "id AS seq", "(id * 7919) % 3001 AS v")

    def step(key, rows: pd.DataFrame, state):
        out = []
        for seq, v in zip(rows["seq"].tolist(), rows["v"].tolist()):
            state = max(state or [-1, 0], [v, seq])
            out.append((seq, state[1], TaskContext.get().partitionId()))
        return pd.DataFrame(out, columns=["seq", "best", "task"]), state

    merge = lambda a, b: max(a or [-1, 0], b or [-1, 0])
    schema = "seq bigint, best bigint, task int"
    plain = {r["seq"]: r["best"] for r in keyed_process(df, "k", ["seq"], step, schema).collect()}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)  # so few rows would all go to one task
    split = keyed_process(df, "k", ["seq"], step, schema, merge, bucket_width=200).collect()
    assert {r["seq"]: r["best"] for r in split} == plain and len(split) == 3000
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len({r["task"] for r in split if r["seq"] % 100 != 7}) > 1


def test_rolling_reduce_of_any_function_keeps_nan(spark):
    rows = [("a", 1, 8.0), ("a", 2, 3.0), ("a", 40, 1.0), (None, 3, 2.0), (None, 50, float("nan")), (None, 90, 1.0)]
    df = spark.createDataFrame(rows, "k string, seq long, v double")
    got = {r["seq"]: r["rolled"] for r in rolling_reduce(df, "k", "seq", "v", lambda a, b: a - b).collect()}
    assert [got[i] for i in (1, 2, 40, 3)] == [8.0, 5.0, 4.0, 2.0] and got[50] != got[50] and got[90] != got[90]
    split = rolling_reduce(df, "k", "seq", "v", lambda a, b: a + b, associative=True, bucket_width=16)
    got = {r["seq"]: r["rolled"] for r in split.collect()}
    assert [got[i] for i in (1, 2, 40, 3)] == [8.0, 11.0, 12.0, 2.0] and got[50] != got[50] and got[90] != got[90]


def test_window_code_sees_arrival_order_and_may_return_none(spark):
    df = spark.sql("SELECT id AS seq, timestamp_seconds(100 - id) AS t FROM range(100)")

    def join_up(group, rows):
        return None if group[0].second % 20 else pd.DataFrame({"seqs": [" ".join(map(str, rows["seq"]))]})

    got = window_apply(df, [], "t", "10 seconds", join_up, "seqs string", order=["seq"]).collect()
    assert sorted(r["seqs"] for r in got)[0] == "0" and "11 12 13 14 15 16 17 18 19 20" in [r["seqs"] for r in got]
    assert window_apply(df, [], "t", "10 seconds", lambda g, r: None, "seqs string").count() == 0
