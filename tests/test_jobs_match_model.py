"""Every batch job against the plain-Python model, on the small and the odd tables.

The odd tables carry nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pandas as pd
import pytest
from conftest import data_dir

import plain_model as M
from tidewater.plans import activity, deposits, feeds, subscriptions, summaries, text, topic

SETS = ["sf0.001", "odd"]


def table(base, name):
    return pd.read_parquet(f"{base}/{name}.parquet").to_dict("records")


def same_double(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b and math.copysign(1, a) == math.copysign(1, b)


def keyed(df, key):
    rows = [r.asDict(recursive=True) for r in df.collect()]
    out = {}
    for r in rows:
        k = tuple(r[c] for c in key)
        assert k not in out, f"duplicate key {k}"
        out[k] = r
    return out


def parsed_humidity(base):
    out = []
    for r in table(base, "humidity_lines"):
        f, ok = M.parse(r["line"], M.HUMIDITY)
        out.append({"line_id": r["line_id"], **f, "valid": ok, "file": r["file"], "line": r["line"]})
    return out


@pytest.fixture(scope="module", params=SETS)
def base(request):
    return data_dir(request.param)


def test_other_feeds_ingest(spark, base):
    for job, tbl, layout in [
        (feeds.temperature_file_ingest, "temperature_lines", M.TEMPERATURE),
        (feeds.user_action_file_ingest, "action_lines", M.USER_ACTION),
        (feeds.purchase_file_ingest, "purchase_lines", M.PURCHASE),
    ]:
        got = keyed(job(spark, base), ["line_id"])
        rows = table(base, tbl)
        assert len(got) == len(rows)
        for r in rows:
            f, _ = M.parse(r["line"], layout)
            g = got[(r["line_id"],)]
            for name, kind in layout:
                if kind == "double":
                    assert same_double(g[name], f[name])
                else:
                    assert g[name] == f[name], (name, g, f)


def test_record_renderings(spark, base):
    temps = keyed(summaries.render_temperature_records(spark, base), ["line_id"])
    for r in table(base, "temperature_lines"):
        f, _ = M.parse(r["line"], M.TEMPERATURE)
        d = M.epoch_date(f["timestamp"])
        expect = f"TemperatureReading({f['location']},{d},{M.java_double(f['max'])},{M.java_double(f['min'])})"
        assert temps[(r["line_id"],)]["record"] == expect
    acts = keyed(activity.render_user_action_records(spark, base), ["line_id"])
    for r in table(base, "action_lines"):
        f, _ = M.parse(r["line"], M.USER_ACTION)
        expect = f"UserAction({M.epoch_date(f['timestamp'])}, {f['action']}, {f['userid']}, {f['name']})"
        assert acts[(r["line_id"],)]["record"] == expect
    buys = keyed(activity.render_purchase_records(spark, base), ["line_id"])
    for r in table(base, "purchase_lines"):
        f, _ = M.parse(r["line"], M.PURCHASE)
        expect = f"PurchaseHistory({M.epoch_datetime(f['timestamp'])}, {f['userid']}, {f['amount']})"
        assert buys[(r["line_id"],)]["record"] == expect
    deps = keyed(deposits.render_deposit_records(spark, base), ["arrival_seq"])
    for r in table(base, "deposits"):
        expect = f"Deposit({r['user_id']},{M.instant(r['time'])},{r['amount']},{M.text(r['currency'])})"
        assert deps[(r["arrival_seq"],)]["record"] == expect
    subs = keyed(subscriptions.render_subscription_records(spark, base), ["arrival_seq"])
    for r in table(base, "subscription_events"):
        expect = f"{r['kind']}({r['user_id']},{M.instant(r['time'])},{r['event_id']})"
        assert subs[(r["arrival_seq"],)]["record"] == expect


def test_words(spark, base):
    lines = sorted(table(base, "text_lines"), key=lambda r: r["line_id"])
    toks = [(r["line_id"], i, w) for r in lines for i, w in enumerate(M.tokens(r["line"]))]
    got = keyed(text.word_tokens(spark, base), ["line_id", "position"])
    assert {k: v["word"] for k, v in got.items()} == {(a, b): w for a, b, w in toks}
    counts = keyed(text.word_count(spark, base), ["word"])
    assert {k[0]: v["count"] for k, v in counts.items()} == dict(Counter(w for _, _, w in toks))
    running = keyed(text.running_word_count(spark, base), ["line_id", "position"])
    seen = Counter()
    for a, b, w in toks:
        seen[w] += 1
        assert running[(a, b)]["count"] == seen[w] and running[(a, b)]["word"] == w


def test_deposit_counts(spark, base):
    rows = sorted(table(base, "deposits"), key=lambda r: r["arrival_seq"])
    got = keyed(deposits.running_deposit_count(spark, base), ["arrival_seq"])
    seen = Counter()
    for r in rows:
        seen[r["currency"]] += 1
        g = got[(r["arrival_seq"],)]
        assert g["count"] == seen[r["currency"]]
        assert g["message"] == f"Total count of deposits in {M.text(r['currency'])}: {seen[r['currency']]}"
    totals = keyed(deposits.deposit_count_totals(spark, base), ["currency"])
    assert {k[0]: v["deposits"] for k, v in totals.items()} == dict(seen)


def _window_groups(rows, key, ms, size, slide=None):
    slide = slide or size
    groups = defaultdict(list)
    for r in rows:
        t = ms(r)
        start = t - t % slide
        while start > t - size:
            groups[(key(r), start)].append(r)
            start -= slide
    return groups


def test_deposit_windows(spark, base):
    rows = sorted(table(base, "deposits"), key=lambda r: r["arrival_seq"])
    rec = {r["arrival_seq"]: f"Deposit({r['user_id']},{M.instant(r['time'])},{r['amount']},{M.text(r['currency'])})" for r in rows}
    tumbling = _window_groups(rows, lambda r: r["currency"], lambda r: M.millis(r["time"]), 5000)
    got = keyed(deposits.deposit_tumbling_windows(spark, base), ["currency", "window_start"])
    assert set(got) == set(tumbling)
    for (cur, start), rs in tumbling.items():
        g = got[(cur, start)]
        body = ", ".join(rec[r["arrival_seq"]] for r in rs)
        assert g["deposit_count"] == len(rs)
        assert g["message"] == f"{M.text(cur)} {start} to {start + 5000}: {body}"
    sliding = _window_groups(rows, lambda r: None, lambda r: M.millis(r["time"]), 2000, 1000)
    got = keyed(deposits.deposit_sliding_windows(spark, base), ["window_start"])
    assert set(got) == {(s,) for _, s in sliding}
    for (_, start), rs in sliding.items():
        body = ", ".join(rec[r["arrival_seq"]] for r in rs)
        assert got[(start,)]["message"] == f"{start} to {start + 2000}: {body}"


def test_late_deposits(spark, base):
    rows = sorted(table(base, "deposits"), key=lambda r: r["arrival_seq"])
    expect = {}
    seen = None
    for r in rows:
        t = M.millis(r["time"])
        end = t - t % 5000 + 5000
        if seen is not None and end <= seen - 3:
            expect[r["arrival_seq"]] = (t, end, seen - 3)
        seen = t if seen is None else max(seen, t)
    got = keyed(deposits.late_deposit_rows(spark, base), ["arrival_seq"])
    assert {k[0]: (v["event_ms"], v["window_end"], v["watermark"]) for k, v in got.items()} == expect


def test_subscription_windows(spark, base):
    rows = sorted(table(base, "subscription_events"), key=lambda r: r["arrival_seq"])
    for job, col, label in [
        (subscriptions.subscription_event_time_windows, "time", "Event Time"),
        (subscriptions.subscription_processing_time_windows, "arrival_time", "Processing Time"),
    ]:
        groups = _window_groups(rows, lambda r: r["user_id"], lambda r, c=col: M.millis(r[c]), 5000)
        got = keyed(job(spark, base), ["user_id", "window_start"])
        assert set(got) == set(groups)
        for (user, start), rs in groups.items():
            expect = "".join(
                f"{label} Window {start} - {start + 5000}: {r['kind']} at {M.instant(r['time'])}" for r in rs
            )
            assert got[(user, start)]["text"] == expect and got[(user, start)]["event_count"] == len(rs)


@pytest.mark.parametrize("size", [10_000, 10])
def test_window_join(spark, base, size):
    acts = [(r["line_id"], *M.parse(r["line"], M.USER_ACTION)) for r in table(base, "action_lines")]
    buys = [(r["line_id"], *M.parse(r["line"], M.PURCHASE)) for r in table(base, "purchase_lines")]
    expect = {}
    spend = defaultdict(lambda: [set(), set(), 0])
    by_key = defaultdict(list)
    for pid, p, ok in buys:
        if ok:
            by_key[(p["userid"], p["timestamp"] - p["timestamp"] % size)].append((pid, p))
    for aid, a, ok in acts:
        if not ok:
            continue
        k = (a["userid"], a["timestamp"] - a["timestamp"] % size)
        for pid, p in by_key.get(k, []):
            expect[(aid, pid)] = f"{a['name']} spent USD{p['amount']} at {M.epoch_datetime(p['timestamp'])}."
    got = keyed(activity.action_purchase_window_join(spark, base, size), ["action_line_id", "purchase_line_id"])
    assert {k: v["message"] for k, v in got.items()} == expect
    if size == 10_000:
        for aid, a, ok in acts:
            if ok:
                k = (a["userid"], a["timestamp"] - a["timestamp"] % size)
                if k in by_key:
                    spend[k][0].add(aid)
        for k, ps in by_key.items():
            if spend[k][0]:
                spend[k][1] = {pid for pid, _ in ps}
                spend[k][2] = sum(p["amount"] for _, p in ps)
        got = keyed(activity.user_spend_per_window(spark, base), ["userid", "window_start"])
        assert {k: (v["actions"], v["purchases"], v["spent"]) for k, v in got.items()} == {
            k: (len(v[0]), len(v[1]), v[2]) for k, v in spend.items() if v[0]
        }


def test_topic_jobs(spark, base):
    msgs = table(base, "humidity_messages")
    decoded = {}
    for m in msgs:
        value = None if m["value"] is None else bytes(m["value"]).decode("utf-8", "replace")
        f, _ = M.parse(value, M.HUMIDITY)
        decoded[(m["partition"], m["offset"])] = (value, f)
    strings = keyed(topic.topic_string_read(spark, base), ["partition", "offset"])
    assert {k: v["value"] for k, v in strings.items()} == {k: v[0] for k, v in decoded.items()}
    consumed = keyed(topic.humidity_topic_consume(spark, base), ["partition", "offset"])
    for k, (_, f) in decoded.items():
        g = consumed[k]
        assert g["location"] == f["location"] and g["timestamp"] == f["timestamp"]
        assert same_double(g["humidity"], f["humidity"])
    first_end = {}
    for (p, o), (_, f) in decoded.items():
        if f["location"] == M.SENTINEL and f["timestamp"] == 0 and f["humidity"] == 0.0:
            first_end[p] = min(o, first_end.get(p, o))
    expect = {k for k in decoded if k[1] < first_end.get(k[0], float("inf"))}
    assert set(keyed(topic.topic_consume_until_error(spark, base), ["partition", "offset"])) == expect
    union = topic.humidity_feed_union(spark, base)
    assert union.count() == len(msgs) + len(table(base, "humidity_lines"))


def test_topic_export_and_round_trip(spark, base):
    model = parsed_humidity(base)
    exported = keyed(topic.humidity_topic_export(spark, base), ["line_id"])
    for m in model:
        assert exported[(m["line_id"],)]["value"] == (
            f"{m['location']}, {m['timestamp']}, {M.java_double(m['humidity'])}"
        )
    trip = topic.humidity_topic_round_trip(spark, base)
    assert trip.count() == len(model)
    assert trip.where("NOT round_trip_ok").count() == 0


def test_location_summaries_and_projection(spark, base):
    summ = location_rows = keyed(summaries.render_location_summaries(spark, base), ["source", "line_id"])
    assert len(location_rows) == len(table(base, "humidity_lines")) + len(table(base, "temperature_lines"))
    for r in table(base, "temperature_lines"):
        f, _ = M.parse(r["line"], M.TEMPERATURE)
        desc = (
            f"Highest and lowest temperature on {M.epoch_date(f['timestamp'])} are "
            f"{M.java_double(f['max'])} and {M.java_double(f['min'])}"
        )
        assert summ[("temperature", r["line_id"])]["record"] == f"LocalSummary({f['location']},{desc})"
    proj = keyed(feeds.user_action_projection(spark, base), ["line_id"])
    for r in table(base, "action_lines"):
        f, _ = M.parse(r["line"], M.USER_ACTION)
        g = proj[(r["line_id"],)]
        assert (g["action"], g["userid"], g["name"]) == (f["action"], f["userid"], f["name"])


def test_labelled_export_writes_the_returned_lines(spark, base):
    out = topic.labelled_text_export(spark, base)
    rows = out.collect()
    assert len(rows) == len(table(base, "humidity_lines"))
    assert all(not r["text"].startswith(">") for r in rows)
