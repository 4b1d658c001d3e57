"""Corpus operations against brute force, exact round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import base64
import collections
import hashlib
import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from tidewater.llm import byte_bpe, fingerprints, near_copies, page_text, perplexity, quality_rules, repeats, toxicity, url_filter

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
DOCS = "doc_id long, text string, lang string, key string, rest string, band long"


def words(seed: int, n: int) -> list[str]:
    """Invented words, the same for the same seed."""
    chance = random.Random(seed)
    return ["".join(chance.choice(["ka", "lo", "mi", "ru", "té", "so"]) for _ in range(chance.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    passage = " ".join(words(900, 60))
    plain = [" ".join(words(i, 40 + 3 * i)) for i in range(30)]
    edited = plain[20].split()
    edited[50] = "changed"
    return [
        *plain, " ".join(edited), plain[5], plain[5], None, "", " \n\t ", "one", "a  b\n\nc d don't 12!!", "日本語 🎉",
        "start " + passage + " end", "other\n" + passage, "ha " * 400, "line of words here\n" * 30, " ".join(words(77, 20_000)),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Odd rows included: nulls, repeated rows, a very long text, and columns named like internal ones."""
    rows = [(i * 7, t, "xx" if i % 2 else None, "k", "r", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_fingerprints_of_edited_texts(spark, docs, none, texts):
    got = {r["doc_id"]: r for r in fingerprints.compare_with_edits(spark, docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(t or "" for t in texts):
        following = texts[(i + 1) % len(texts)] or ""
        cut = len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        row = got[i * 7]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row["next_code"] == got[(i + 1) % len(texts) * 7]["code"]
    assert got[31 * 7]["code"] == got[32 * 7]["code"]
    assert fingerprints.compare_with_edits(spark, none).count() == 0


def test_near_fingerprints_equal_brute_force(spark):
    chance = random.Random(3)
    codes = [chance.getrandbits(64) for _ in range(60)]
    codes += [c ^ sum(1 << b for b in chance.sample(range(64), k)) for c in codes[:40] for k in (0, 1, 3, 4)]
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    table = spark.createDataFrame([(c,) for c in signed] + [(None,)], "code long")
    got = {r["code"]: r["near"] for r in fingerprints.count_near_fingerprints(table, table).collect()}
    assert got == {s: sum((c ^ d).bit_count() <= 3 for d in codes) for s, c in zip(signed, codes, strict=True)}


def repeated(texts: list[bytes], size: int) -> list[bytearray]:
    seen = collections.Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    marks = [bytearray(len(t)) for t in texts]
    for text, mark in zip(texts, marks, strict=True):
        for i in range(len(text) - size + 1):
            if seen[text[i : i + size]] > 1:
                mark[i : i + size] = b"\1" * size
    return marks


def test_repeats_equal_brute_force(spark, docs, none, texts):
    data = [(t or "").encode() for t in texts]
    got = {r["doc_id"]: r for r in repeats.remove_repeats(spark, docs).collect()}
    for i, mark in enumerate(repeated(data, repeats.WINDOW)):
        kept = bytes(b for b, m in zip(data[i], mark, strict=True) if not m)
        row = got[i * 7]
        assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (len(mark), sum(mark), len(re.findall(b"\1+", bytes(mark))))
        assert bytes(row["kept"]) == kept
    assert repeats.remove_repeats(spark, none).count() == 0


def test_windows_of_very_common_anchors(spark, docs, monkeypatch):
    """Comparing windows one by one gives what sorting them together gives."""
    total = lambda: sorted(map(tuple, repeats.remove_repeats(spark, docs).select("doc_id", "n_removed", "n_spans").collect()))
    together = total()
    monkeypatch.setattr(repeats, "SORTED_TOGETHER", 1)
    assert total() == together


@pytest.mark.parametrize("seed", range(20))
def test_suffix_order(seed):
    chance = random.Random(seed)
    parts = [bytes(chance.choices(b"ab" if seed % 2 else b"abcd", k=chance.randint(0, 30))) for _ in range(4)]
    joined, order = repeats.suffix_order(parts)
    tails = [joined[i:].split(b"\0")[0] for i in order]
    assert tails == sorted(tails) and len(tails) == sum(map(len, parts))


def test_byte_pairs_equal_the_tokenizer_library(spark, docs, texts):
    import tiktoken

    path = f"{TOKENIZERS}/byte_bpe_50k.tiktoken"
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    known = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    got = {r["doc_id"]: r for r in byte_bpe.encode_documents(spark, docs, path).collect()}
    for i, text in enumerate(t or "" for t in texts):
        ids = known.encode_ordinary(text)
        digests = [hashlib.sha256(x).hexdigest() for x in (" ".join(map(str, ids)).encode(), text.encode())]
        assert [got[i * 7]["n_tokens"], got[i * 7]["ids_sha256"], got[i * 7]["decoded_sha256"]] == [len(ids), *digests]


def test_near_copies(spark, docs, none):
    groups = {r["doc_id"]: (r["group_id"], r["kept"]) for r in near_copies.near_copy_groups(spark, docs).collect()}
    assert groups[30 * 7] == (20 * 7, False) and groups[31 * 7] == groups[32 * 7] == (5 * 7, False)
    assert groups[33 * 7] == (33 * 7, True) and groups[34 * 7] == (33 * 7, False)
    assert all(groups[i * 7] == (i * 7, True) for i in range(30))
    assert near_copies.near_copy_groups(spark, none).count() == 0


def test_near_copies_linked_through_one_text_only(spark):
    """In each family the last text is a near copy of the second one alone, which is a near copy of the popular first one."""

    def changed(text: list[str], places: range) -> list[str]:
        return [f"new{i}" if i in places else word for i, word in enumerate(text)]

    def alike(a: list[str], b: list[str]) -> float:
        x, y = ({tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in (a, b))
        return len(x & y) / len(x | y)

    rows = []
    for k in range(60):
        first = words(5000 + k, 404)
        second = changed(first, range(10, 30, 10))
        last = changed(second, range(40, 120, 10))
        family = [first, second, *(changed(first, range(i, i + 1)) for i in (200, 250, 300, 350)), last]
        assert [alike(t, last) >= 0.8 for t in family] == [False, True, False, False, False, False, True]
        rows += [(10 * k + i, " ".join(t)) for i, t in enumerate(family)]
    groups = near_copies.near_copy_groups(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["group_id"] for r in groups} == {i: i // 10 * 10 for i, _ in rows}


def test_connected_groups(spark):
    links = spark.createDataFrame([(9, 8), (8, 7), (7, 6), (1, 2), (2, 3), (3, 1), (5, 9), (4, 4)], "a long, b long")
    assert {r["member"]: r["root"] for r in near_copies.connected(spark, links).collect()}.items() >= {9: 5, 8: 5, 7: 5, 6: 5, 2: 1, 3: 1}.items()


def test_perplexity_tells_noise_from_trusted_text(spark, none):
    """Noise is made up of symbols that the invented words never use."""
    rows = [(i, " ".join(words(i, 80)), "xx") for i in range(400)] + [(1000 + i, "#$%&*@! " * 60, "xx") for i in range(20)] + [(2000, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(0, 400, 2)] + [(None, None)], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in perplexity.classify_texts(spark, table, labels).collect()}
    assert len(kept) == len(rows) and kept[2000]
    assert not any(kept[1000 + i] for i in range(20)) and sum(kept[i] for i in range(400)) >= 390
    assert perplexity.classify_texts(spark, none, labels).count() == 0


def test_rule_statistics_equal_brute_force(spark, docs, texts):
    got = {r["doc_id"]: r for r in quality_rules.rule_statistics(spark, docs).collect()}
    for i, text in enumerate(t or "" for t in texts):
        found, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if x.strip(" \t\r\v\f")]
        runs = [tuple(found[k : k + 8]) for k in range(len(found) - 7)]
        often = collections.Counter(runs)
        again = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(8)}
        row = got[i * 7]
        expected = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == expected


def test_isolation_forest_rejects_symbol_noise(spark, none):
    """The noisy rows are made up: every word carries symbols."""
    rows = [(i, " ".join(words(i, 90))) for i in range(300)] + [(1000 + i, " ".join(w + "###$$" for w in words(i, 90))) for i in range(30)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(200)] + [(1000 + i, 0) for i in range(15)], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge_documents(spark, table, labels).collect()}
    assert sum(kept[i] for i in range(300)) >= 297 and not any(kept[1000 + i] for i in range(30))
    assert quality_rules.judge_documents(spark, none, labels.limit(0)).count() == 0


def test_disguised_toxic_words_are_restored(spark):
    """Clean and toxic rows are made up; some toxic words are disguised."""
    chance = random.Random(5)
    insult = ["idiot", "stupid", "moron", "pathetic"]
    rows, labels = [], []
    for i in range(600):
        text = words(i, 60)
        if toxic := i % 4 == 0:
            for _ in range(8):
                text.insert(chance.randrange(60), chance.choice(insult))
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    hidden = ["1d10t st00pid m0r0n p4thetic", "i d i o t m o r o n", "idiiiiot moronnnnn stuuuuupid"]
    rows += [(1000 + i, " ".join(words(i, 15)) + " " + h + " " + " ".join(words(i + 50, 15))) for i, h in enumerate(hidden)] + [(2000, None)]
    scored = toxicity.score_toxicity(spark, spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    got = {r["doc_id"]: r for r in scored.collect()}
    held_out = [i for i, _ in labels if zlib.crc32(str(i).encode()) % 5 == 0]
    assert all(got[i]["held_out"] for i in held_out)
    assert sum(got[i]["predicted"] == labels[i][1] for i in held_out) >= 0.98 * len(held_out)
    assert all(got[1000 + i]["predicted"] == 1 for i in range(len(hidden))) and got[2000]["predicted"] == 0


def test_url_rules_and_mined_rules(spark):
    urls = [
        ("https://A.Example.ORG/es/1?x", "a.example.org", "/es/1", "example.org/es/", "block"),
        ("http://example.org/en/12#t", "example.org", "/en/12", "example.org/en/1", "block"),
        ("http://x.org", "x.org", "", None, "allow"),
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("http://shop.com/de/a", "shop.com", "/de/a", "com/de/", "block"),
        ("http://notcom/de/a", "notcom", "/de/a", None, "block"),
    ]
    more = [(f"http://h{i}.com/{'de' if i % 2 else 'fr'}/{i}",) for i in range(60)] + [(f"http://h{i}.org/fr/{i}",) for i in range(60)]
    rows = [(i, u[0]) for i, u in enumerate([*urls, *more])]
    judged = url_filter.judge_urls(spark, spark.createDataFrame(rows, "page_id long, url string"), url_filter.URL_RULES)
    got = {r["page_id"]: tuple(r)[1:] for r in judged.collect()}
    assert len(got) == len(rows)
    assert [got[i] for i in range(len(urls))] == [u[1:] for u in urls]


def test_main_text_of_pages():
    """The pages are made up."""
    story = "<h1>Title</h1><p>First &amp;  <b>bold</b>\n text.<p>Second <a href='/x'>link</a> here, with enough words to be a paragraph of its own.</p>"
    rest = "<div class='comments'><p>I liked it</p></div><form><p>Join us</p></form><footer><p>&copy; us</p></footer>"
    model = page_text.page_model()
    expected = "Title\nFirst & bold text.\nSecond link here, with enough words to be a paragraph of its own."
    for page in (
        f"<html><head><title>T</title><script>var a='<p>';</script></head><body><nav><ul><li><a href='/'>Home</a></ul></nav><article>{story}</article>{rest}</body></html>",
        f"<body><div class='menu'><a href='/'>Home</a></div><div class='content'>{story}</div><div class='sidebar'><p>More</p></div>{rest}",
    ):
        assert model.main_text(page) == expected
    assert model.main_text("") == "" and model.main_text("<nav><a href='/'>Home</a></nav>") == ""
    assert page_text.PageModel(page_text.EXAMPLE_PAGES).evidence == model.evidence


def test_pages_with_nulls(spark):
    rows = [(1, None, None), (None, "u", "<article><p>Some text</p></article>"), (1, None, None)]
    got = page_text.extract_main_text(spark, spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert sorted((r["text"], r["n_chars"]) for r in got.collect()) == [("", 0), ("", 0), ("Some text", 9)]


def test_pipeline_keeps_columns_and_drops_copies(spark):
    import corpus_pipeline

    rows = [(i, " ".join(words(i, 120)), "xx", "s", 0) for i in range(80)]
    rows += [(100 + i, rows[i][1], "xx", "s", 0) for i in range(5)] + [(200, None, None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_copies(spark, table, "")
    assert kept.columns == table.columns and {r[0] for r in kept.select("doc_id").collect()} == {*range(80), 200}
    cut = corpus_pipeline.cut_repeats(spark, table, "")
    assert cut.columns == table.columns and cut.count() == len(rows)
    assert cut.where((F.col("doc_id") >= 100) & (F.col("n_chars") > 0)).count() == 0
