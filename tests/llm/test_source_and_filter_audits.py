"""Filter audit, source divergence and source mix against brute force, on rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from tidewater.llm import filter_audit, source_divergence, source_mix

DOCS = "doc_id long, text string, lang string, source string, n long, part string, item string, size long"


@pytest.fixture(scope="module")
def rows():
    """Short texts with copies, nulls, repeated ids, long runs of one word, wide blanks and symbols."""
    dice = random.Random(4)
    words = ["Sea", "tide", "réef", "ÄB", "42", "x#y", "a b", "low-tide", "SALT", "鯨"]
    texts = [" ".join(dice.choices(words, k=dice.choice([0, 3, 60, 260]))) for _ in range(90)]
    texts += [None, "", " \n\t", "sand " * 250, " ".join(map(str, range(400))), "A" * 3000]
    found = []
    for n in range(400):
        doc_id = None if n % 97 == 5 else n - n % 50 if n % 50 == 1 else n
        found.append((doc_id, dice.choice(texts), dice.choice(["en", "de", "de", None]), dice.choice(["s1", "s2", "s3", "", None])))
    return found


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*row, 1, "p", "i", 2) for row in rows], DOCS).repartition(5).cache()


def test_filter_audit_equals_a_simulation_of_every_order(spark, rows, docs, monkeypatch):
    monkeypatch.setattr(filter_audit, "TRIE_BYTES", 2000)
    labels = [(n, n % 3 % 2, n % 7 == 0) for n in range(0, 400, 2)] + [(8, 1, 1)]
    labels = [(n, int(q), int(t)) for n, q, t in labels]
    got = filter_audit.audit_filters(spark, docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))

    quality, toxic = defaultdict(int), defaultdict(int)
    for n, q, t in labels:
        quality[n], toxic[n] = max(quality[n], q), max(toxic[n], t)
    fails = []
    for n, text, _, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        smaller = any(n is not None and m is not None and m < n and (other or "") == text for m, other, _, _ in rows)
        checks = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                  bool(re.search(r"[#$%&*|]", text)), smaller)
        fails.append((source or "", n, {letter for letter, bad in zip("ABCDE", checks) if bad}))
    expected, shapley = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {f[0] for f in fails}:
            left = [f for f in fails if f[0] == part]
            everyone = left
            for step, letter in enumerate(order, 1):
                gone = [f for f in left if letter in f[2]]
                failing = [f for f in everyone if letter in f[2]]
                left = [f for f in left if letter not in f[2]]
                shapley[part, letter] += len(gone)
                expected[part, order, step] = [len(left), len(gone), len(failing) - len(gone), sum(f[2] == {letter} for f in failing),
                                               sum(quality[f[1]] == 1 for f in gone), sum(toxic[f[1]] == 1 for f in gone)]
    found = {(r["part"], r["filter_order"], r["step"]): r for r in got.collect()}
    assert found.keys() == expected.keys()
    for (part, order, step), values in expected.items():
        assert list(found[part, order, step])[3:] == [*values, shapley[part, order[step - 1]]]


def test_trie_keeps_the_smallest_number_of_equal_strings():
    dice, trie, least, ends = random.Random(1), filter_audit.TextTrie(), {}, []
    for n in dice.sample(range(2000), 2000):
        text = bytes(dice.choices(b"ab", k=dice.randrange(9)))
        ends.append((text, trie.insert(text, n)))
        least[text] = min(n, least.get(text, n))
    assert all(end[2] == least[text] for text, end in ends)


def test_divergence_equals_brute_force(spark, rows, docs, monkeypatch):
    monkeypatch.setattr(source_divergence, "CHUNK", 4)
    monkeypatch.setattr(source_divergence, "LEAST_DOCUMENTS", 3)
    counts, seen = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
    expected = set()
    price = lambda p, q: (p - q) ** 2 // (p + q)
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in seen[lang].items() if n >= 3]
        share = lambda c: [1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept]
        groups = {source: share(c) for (of, source), c in counts.items() if of == lang}
        everywhere = share(sum((c for (of, _), c in counts.items() if of == lang), Counter()))
        for source, p in groups.items():
            pairs = [(-sum(map(price, p, q)), other.encode()) for other, q in groups.items() if other != source]
            own = [(-price(a, b), t.encode()) for t, a, b in zip(kept, p, everywhere) if counts[lang, source][t] and a > b]
            for part, listed in (("pair", sorted(pairs)), ("term", sorted(own)[:10])):
                expected |= {(lang, source, part, item.decode(), -v, k) for k, (v, item) in enumerate(listed, 1)}
    got = source_divergence.source_divergence(spark, docs).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert all(r["value"] == 0 for r in source_divergence.source_divergence(spark, docs.withColumn("text", docs["lang"].substr(9, 1))).collect())


def test_shares_stay_exact_for_huge_counts():
    huge = 10**14 + 7
    assert source_divergence.shares([huge], 3 * huge, 5).tolist() == [1 + 10**9 * (huge + 2) // (3 * huge + 10)]


def test_mix_meets_every_target(spark, rows, docs):
    got = source_mix.mix_sources(spark, docs).collect()
    again = source_mix.mix_sources(spark, docs.repartition(3)).collect()
    assert sorted(got, key=repr) == sorted(again, key=repr)
    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    key = lambda row: (row[0] is None, row)
    assert sorted(((r["doc_id"], r["size"]) for r in got), key=key) == sorted(((n, size(text)) for n, text, _, _ in rows), key=key)
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += size(text)
    order = sorted(s for s in sizes if s is not None) + [None]
    targets, weights, open_sources = {}, dict(zip(order, [5, 2, 1, 5, 2])), set(order)
    while True:  # share what is left by weight, and close the sources that it fills
        level = (sum(sizes.values()) - sum(targets.values())) / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if level * weights[s] > 3 * sizes[s]}
        if not full:
            break
        targets |= {s: 3 * sizes[s] for s in full}
        open_sources -= full
    targets |= {s: level * weights[s] for s in open_sources}
    taken, cut = Counter(), 0
    for r in got:
        taken[r["source_size"], round(r["target"], 3)] += r["taken"]
        assert 0 <= r["taken"] <= 3 * r["size"]
        cut += r["size"] > 0 and r["taken"] % r["size"] > 0
    assert cut <= len(order)
    assert taken.keys() == {(sizes[s], round(t, 3)) for s, t in targets.items()}
    assert all(abs(words - target) <= 1 for (_, target), words in taken.items())


def test_mix_shares_the_excess_of_small_sources(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 890), (None, 0)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in source_mix.source_targets(sizes).collect()}
    assert got["a"] == 30 and got["b"] == 300 and abs(got["c"] - 670) < 1e-9 and got[None] == 0


@pytest.mark.parametrize("operator", [source_mix.mix_sources, source_divergence.source_divergence, filter_audit.failing_filters])
def test_empty_tables_give_no_rows(spark, docs, operator):
    assert operator(spark, docs.limit(0)).count() == 0
