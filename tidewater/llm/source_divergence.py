"""Which sources of a language use other words than the rest, and which words those are.

The term counts of each source form a tree over the terms.  Equal subtrees are
one node, wherever they stand and whichever source they belong to.  Two trees
are walked together, and a pair of nodes that comes up again isn't priced
again: most terms are rare, so most subtrees are equal.  Terms of like
frequency are dealt to one chunk, and every chunk is a tree of its own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import stored
from tidewater.session import ship_library
from tidewater.sources.tables import read_table

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
#: Terms in one chunk, a power of two.
CHUNK = 4096
#: Distinct terms a task counts before it hands them on.
HELD_TERMS = 500_000
# Terms are runs of ASCII letters and of all characters beyond ASCII; only A to Z become lower case.
_LETTERS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))
_COUNTS = "lang string, source string, term string, n long, documents long"
_VALUES = "source string, part string, item string, value long"


def terms_of(text: str) -> list[bytes]:
    """All terms of a text in order."""
    return text.encode().translate(_LETTERS).split()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by group; a row without a term stands for each group."""

    def finish() -> pa.RecordBatch:
        rows = [(*group, None, 0, 0) for group in counts]
        rows += [(*group, term.decode(), n, seen[term]) for group, (terms, seen) in counts.items() for term, n in terms.items()]
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        kinds = (pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64())
        names = ["lang", "source", "term", "n", "documents"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    for batch in batches:
        for lang, source, text in zip(*(batch.column(n).to_pylist() for n in ("lang", "source", "text")), strict=True):
            terms, seen = counts.setdefault((lang or "", source or ""), (Counter(), Counter()))
            words = terms_of(text or "")
            terms.update(words)
            seen.update(set(words))
        if sum(len(terms) for terms, _ in counts.values()) > HELD_TERMS:
            yield finish()
            counts = {}
    yield finish()


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """The smoothed share of each count in billionths, plus one; exact for numbers of any size."""
    return np.array([1 + SCALE * (int(n) + 2) // (total + 2 * terms) for n in counts], dtype=np.int64)


def prices(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class SharedTrees:
    """One tree for each row of ``counts`` over its columns, a power of two; equal subtrees have equal numbers."""

    def __init__(self, counts: np.ndarray) -> None:
        self.leaves, nodes = np.unique(counts, return_inverse=True)
        nodes, self.below = nodes.reshape(counts.shape), []
        while nodes.shape[1] > 1:
            pairs, found = np.unique(np.stack([nodes[:, ::2].ravel(), nodes[:, 1::2].ravel()], axis=1), axis=0, return_inverse=True)
            self.below.append(pairs)
            nodes = found.reshape(len(counts), -1)
        self.roots = nodes[:, 0]

    def divergence(self, one: int, others: np.ndarray, share: np.ndarray) -> np.ndarray:
        """Total price between tree ``one`` and each of the ``others``; ``share`` has each tree's share by leaf.

        The walk goes down level by level, and equal pairs of nodes of the same two trees are merged on the way.
        """
        pairs = np.stack([others, np.full(len(others), self.roots[one]), self.roots[others]], axis=1)
        merged = []
        for below in reversed(self.below):
            a, b = below[pairs[:, 1]], below[pairs[:, 2]]
            both = np.concatenate([np.stack([pairs[:, 0], a[:, side], b[:, side]], axis=1) for side in (0, 1)])
            size = np.int64(both[:, 1:].max() + 1)
            _, first, found = np.unique((both[:, 0] * size + both[:, 1]) * size + both[:, 2], return_index=True, return_inverse=True)
            merged.append(found.reshape(2, -1))
            pairs = both[first]
        value = prices(share[one, pairs[:, 1]], share[pairs[:, 0], pairs[:, 2]])
        for left, right in reversed(merged):
            value = value[left] + value[right]
        return value


def _price_chunk(rows: pd.DataFrame) -> pd.DataFrame:
    """Prices of one chunk of terms: between every two sources, and the best terms of each source."""
    groups = rows[rows["term"].isna()].sort_values("source", ignore_index=True)
    cells = rows[rows["term"].notna()]
    # Terms with like counts in the whole language stand side by side.
    terms = cells.groupby("term", as_index=False)["n"].sum().sort_values(["n", "term"], ignore_index=True)
    counts = np.zeros((len(groups), len(terms)), dtype=np.int64)
    counts[groups.set_index("source").index.get_indexer(cells["source"]), terms.set_index("term").index.get_indexer(cells["term"])] = cells["n"]
    kept, names, found = int(groups["kept"].iloc[0]), groups["source"].to_numpy(), []
    totals = groups["total"].tolist()

    everywhere = shares(terms["n"].to_numpy(), int(groups["lang_total"].iloc[0]), kept)
    # Columns beyond the last term fill the trees up; they are left out of each total afterwards.
    width = 1 << max(len(terms) - 1, 0).bit_length()
    trees = SharedTrees(np.pad(counts, ((0, 0), (0, width - len(terms)))))
    share = np.stack([shares(trees.leaves, total, kept) for total in totals])
    none = np.searchsorted(trees.leaves, 0)
    for i, name in enumerate(names):
        p = share[i, np.searchsorted(trees.leaves, counts[i])]
        better = np.flatnonzero((counts[i] > 0) & (p > everywhere))
        value = prices(p[better], everywhere[better])
        listed = sorted(zip((-value).tolist(), terms["term"].to_numpy()[better], strict=True), key=lambda x: (x[0], x[1].encode()))
        found += [(name, "term", term, -v) for v, term in listed[:TOP_TERMS]]
        others = np.arange(i + 1, len(names))
        if len(others):
            value = trees.divergence(i, others, share)
            if width > len(terms):
                value = value - (width - len(terms)) * prices(share[i, none], share[others, none])
            for other, v in zip(names[others], value.tolist(), strict=True):
                found += [(name, "pair", other, v), (other, "pair", name, v)]
    return pd.DataFrame(found, columns=["source", "part", "item", "value"])


def source_divergence(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Divergence of every two sources of a language and the terms that mark each source.

    Rows are ``lang, source, part, item, value, rank``: for part ``pair`` the
    item is another source of the language, for part ``term`` one of the
    ``TOP_TERMS`` terms that the source uses more than the language does.
    Only terms in at least ``LEAST_DOCUMENTS`` documents of the language
    count.  A null text, language or source counts as empty, copies count as
    often as they occur, and an empty table gives no rows.
    """
    ship_library(spark)
    counted = docs.select("lang", "source", "text").mapInArrow(_count, _COUNTS)
    counted = stored(spark, counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")), "divergence")
    terms = counted.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("all"), F.sum("documents").alias("documents"))
    terms = stored(spark, terms.where(F.col("documents") >= LEAST_DOCUMENTS).withColumn("level", F.floor(F.log2("all"))), "divergence")
    levels = terms.groupBy("lang", "level").agg(F.ceil(2 * F.count("*") / CHUNK).alias("chunks"))
    placed = terms.join(levels, ["lang", "level"]).withColumn("chunk", F.pmod(F.xxhash64("term"), F.col("chunks")))
    cells = stored(spark, counted.join(placed.select("lang", "term", "level", "chunk"), ["lang", "term"]), "divergence")
    by_lang = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("all").alias("lang_total"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counted.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").fillna(0, ["total"])
    groups = stored(spark, groups.join(by_lang, "lang", "left"), "divergence")
    chunks = cells.select("lang", "level", "chunk").distinct().join(groups, "lang")
    rows = cells.select("lang", "level", "chunk", "source", "term", "n").unionByName(chunks, allowMissingColumns=True)
    priced = rows.groupBy("lang", "level", "chunk").applyInPandas(
        lambda key, rows: _price_chunk(rows).assign(lang=key[0]), f"lang string, {_VALUES}"
    )
    priced = stored(spark, priced, "divergence")
    # Sources of a language without kept terms differ by nothing.
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source <> item").select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    summed = priced.union(pairs).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    return summed.withColumn("rank", F.row_number().over(best)).where(f"part = 'pair' or rank <= {TOP_TERMS}")


def document_source_divergence(spark: SparkSession, base: str) -> DataFrame:
    """Divergence of the sources of all documents."""
    return source_divergence(spark, read_table(spark, base, "documents", ("lang", "source", "text")))
