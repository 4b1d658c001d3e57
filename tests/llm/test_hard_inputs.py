"""Inputs made up to be hard: texts that simple hashes confuse, long shared addresses, broken pages, dense groups of copies."""

from __future__ import annotations

import random
import time

import numpy as np
import pyarrow as pa

from tidewater.llm import near_copies, page_text, quality_rules, url_filter
from tidewater.llm.textbytes import text_slices


def thue_morse(n: int, letters: str) -> str:
    return "".join(letters[bin(i).count("1") % 2] for i in range(n))


def test_long_texts_of_two_letters_stay_apart(spark):
    one, two = thue_morse(2048, "ab"), thue_morse(2048, "ba")
    (part,) = text_slices(pa.array([one, two, one, one[:64], one[:65]]))
    found = part.hashes(part.offsets[:-1], part.offsets[1:])
    assert found[0] == found[2] and len(set(found.tolist())) == 4
    docs = spark.createDataFrame([(1, one), (2, two), (3, one)], "doc_id long, text string")
    assert {r["doc_id"]: r["group_id"] for r in near_copies.near_copy_groups(spark, docs).collect()} == {1: 1, 2: 2, 3: 1}
    lines = spark.createDataFrame([(1, f"{one}\n{two}\n{one}")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_rules.judge_documents(spark, lines, labels).first()["n_dup_lines"] == 1


def test_hashes_of_ranges_equal_those_of_the_same_texts_elsewhere():
    dice = random.Random(2)
    data = "".join(dice.choices("abc ", k=3000))
    (part,) = text_slices(pa.array([data + data]))
    starts = np.array([dice.randrange(2500) for _ in range(300)])
    ends = starts + np.array([dice.randrange(1, 500) for _ in range(300)])
    assert (part.hashes(starts, ends) == part.hashes(starts + 3000, ends + 3000)).all()


def test_near_copies_equal_brute_force_in_a_dense_group(spark, monkeypatch):
    """Many edits of one text, so that most pairs lie around the limit; cells are small, so bands are dealt out."""
    monkeypatch.setattr(near_copies, "_CELL", 8)
    dice = random.Random(7)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for _ in range(70):
        words = [dice.choice(["x", "y", w]) if dice.random() < 0.022 else w for w in base]
        texts.append(" ".join(words + words[:40] * dice.choice([0, 0, 1])))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: r["group_id"] for r in near_copies.near_copy_groups(spark, docs).collect()}
    found = []
    for part in text_slices(pa.array(texts)):
        shingles, weights, bounds = near_copies.weighted_shingles(part)
        found += [(shingles[a:b], weights[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if root[i] != root[j] and near_copies.similarity(found[i], found[j]) >= near_copies.SIMILARITY:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert 2 < len(set(root)) < len(texts)
    assert got == dict(enumerate(root))


def test_long_addresses_do_not_stall_the_rules(spark):
    slug = "-".join(f"word{i}" for i in range(30))
    urls = [f"http://h{i}.com/{'de' if i % 2 else 'fr'}/{slug if i % 50 < 2 else i}" for i in range(1000)]
    urls += [f"http://new.net/{slug}", "http://new.net/de/1", "http://new.net/fr/1"]
    pages = spark.createDataFrame(list(enumerate(urls * 2)), "page_id long, url string")
    start = time.time()
    got = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(spark, pages, url_filter.URL_RULES).collect()}
    assert time.time() - start < 60 and len(got) == len(pages.collect())
    assert [got[i] for i in (1000, 1001, 1002)] == ["allow", "block", "allow"]


def test_mined_rules_equal_a_count_of_all_combinations(spark):
    dice = random.Random(3)
    rows = []
    for _ in range(300):
        tokens = sorted(set(dice.choices("abcdef", k=4))) + ["g"] * dice.randrange(2)
        tokens += ["h", "i"] if "a" in tokens else []
        rows.append((tokens, "block" if {"a", "b"} <= set(tokens) or "f" in tokens and dice.random() < 0.95 else "allow"))
    rows = [(list(t), v) for t, v in {(tuple(t), v) for t, v in rows}]
    addresses = spark.createDataFrame(rows, "tokens array<string>, listed string")
    classes = url_filter.token_classes(addresses)
    names = {r["token"]: r["name"] for r in classes.collect()}
    got = {(tuple(r["tokens"]), round(r["confidence"], 9)) for r in url_filter.mine_rules(addresses, classes).collect()}
    tokens, sure = sorted(set(names.values())), {}
    for mask in range(1, 1 << len(tokens)):
        rule = frozenset(t for i, t in enumerate(tokens) if mask >> i & 1)
        hits = [v for t, v in rows if rule <= {names.get(x) for x in t}]
        blocked = hits.count("block")
        if blocked >= url_filter.LEAST_SUPPORT * len(rows) and blocked >= url_filter.LEAST_CONFIDENCE * len(hits) and hits:
            sure[rule] = blocked / len(hits)
    expected = {(tuple(sorted(r)), round(c, 9)) for r, c in sure.items() if not any(part < r and sure[part] >= c for part in sure)}
    assert names["h"] == names["i"] == names["a"] == "a" and got == expected


def test_unclosed_tags_take_linear_time(spark):
    page = "<p>" + "<odd>" * 100_000 + "</other>" * 1000 + "<p>Words of a text. " * 3
    start = time.time()
    page_text._Page(page)
    assert time.time() - start < 5
