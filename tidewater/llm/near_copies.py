"""Near-duplicate documents by the probability Jaccard similarity of their weighted word shingles.

Every five-word shingle of a text is a Poisson process whose rate is the number
of its occurrences; its arrivals fall on random components of the signature,
and the first arrival on each component wins.  Two texts agree on a component
with the probability of their similarity.  Texts that agree on all components
of a band are candidates, which are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import id_bits, in_bits, lean, stored
from tidewater.llm.textbytes import TextSlice, mix, text_slices
from tidewater.session import ship_library
from tidewater.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: At a similarity of 0.8, 24 bands of 5 components miss one pair in 14,000.
BANDS, ROWS = 24, 5
_PARTS = BANDS * ROWS
_SALTS = 16
#: About so many texts of a band are held in one cell.
_CELL = 512


def weighted_shingles(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct shingles, how often they occur, and where those of each text begin."""
    shingles, bounds = part.shingles(SHINGLE_WORDS)
    rows = np.repeat(np.arange(len(part), dtype=np.uint64), np.diff(bounds))
    _, first, counts = np.unique(mix(shingles) + mix(rows), return_index=True, return_counts=True)
    order = np.argsort(first)
    first = first[order]
    return shingles[first], counts[order], np.searchsorted(first, bounds)


def signatures(shingles: np.ndarray, weights: np.ndarray, bounds: np.ndarray, reach: float = 9.0) -> np.ndarray:
    """The winning shingle of every component of every text; a text without shingles gets zeros.

    Arrivals are drawn up to a horizon that mostly fills all components; a
    text with an empty one is drawn again with twice the horizon.
    """
    n = len(bounds) - 1
    rows = np.repeat(np.arange(n), np.diff(bounds))
    totals = np.bincount(rows, weights, minlength=n)
    horizon = reach * _PARTS / np.maximum(totals, 1)
    best, winner = np.full(n * _PARTS, np.inf), np.zeros(n * _PARTS, dtype=np.uint64)
    active, times, arrival = np.arange(len(shingles)), np.zeros(len(shingles)), 0
    while len(active):
        draws = 1 if arrival < 2 else 16
        steps = np.arange(arrival, arrival + draws, dtype=np.uint64)
        random = mix(shingles[active, None] + (steps + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        gaps = -np.log(((random >> np.uint64(12)) + np.uint64(1)) * 2.0**-52)
        at = times[:, None] + np.cumsum(gaps, axis=1) / weights[active, None]
        due = at <= horizon[rows[active], None]
        slots = rows[active, None] * _PARTS + (mix(random) % np.uint64(_PARTS)).astype(np.int64)
        slots, when, which = slots[due], at[due], np.broadcast_to(shingles[active, None], due.shape)[due]
        np.minimum.at(best, slots, when)
        won = when == best[slots]
        winner[slots[won]] = which[won]
        times, more = at[:, -1], due[:, -1]
        active, times, arrival = active[more], times[more], arrival + draws
    winner = winner.reshape(n, _PARTS)
    again = np.flatnonzero(np.isinf(best.reshape(n, _PARTS)).any(axis=1) & (totals > 0))
    if len(again):
        mine = np.isin(rows, again)
        winner[again] = signatures(shingles[mine], weights[mine], np.concatenate([[0], np.cumsum(np.diff(bounds)[again])]), 2 * reach)
    return winner


def similarity(x: tuple[np.ndarray, np.ndarray], y: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact similarity of two texts' distinct shingles and weights: the greater of probability and plain Jaccard."""
    common, i, j = np.intersect1d(x[0], y[0], assume_unique=True, return_indices=True)
    if not len(common):
        return 0.0
    a, b = x[1][i].astype(float), y[1][j].astype(float)
    order = np.argsort(b / a)
    a, b = a[order], b[order]
    ratio = b / a
    last = np.searchsorted(ratio, ratio, side="right")
    below = np.concatenate([[0], np.cumsum(a)])[last] + x[1].sum() - a.sum()
    above = y[1].sum() - np.concatenate([[0], np.cumsum(b)])[last]
    return max(float((1 / (below / a + above / b)).sum()), len(common) / (len(x[0]) + len(y[0]) - len(common)))


def _codes(column: pa.Array) -> np.ndarray:
    """A hash of every whole text."""
    parts = [part.hashes(part.offsets[:-1], part.offsets[1:]) for part in text_slices(column)]
    return np.concatenate(parts).view(np.int64) if parts else np.zeros(0, dtype=np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = _codes(batch.column("text"))
        for part in text_slices(batch.column("text")):
            winners = signatures(*weighted_shingles(part))
            signed = winners.reshape(-1, BANDS, ROWS)
            keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), signed.shape[:2])
            for k in range(ROWS):
                keys = mix(keys * np.uint64(31) + signed[:, :, k])
            empty = pa.array(np.diff(part.word_rows) == 0)
            places = pa.array(np.arange(len(part) + 1, dtype=np.int32) * BANDS)
            bands = pa.ListArray.from_arrays(places, pa.array(keys.view(np.int64).ravel()), mask=empty)
            own = slice(part.first, part.first + len(part))
            columns = [batch.column("doc_id")[own], pa.array(codes[own]), bands]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "code", "bands"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each group's first text with the others; rows come by leader, the leader's own text first."""
    group, leader = None, None
    for batch in batches:
        found = []
        names = list(zip(*(batch.column(n).to_pylist() for n in ("leader", "salt", "code")), strict=True))
        for part in text_slices(batch.column("text")):
            shingles, weights, bounds = weighted_shingles(part)
            for i in range(len(part)):
                own = slice(bounds[i], bounds[i + 1])
                text, name = (shingles[own], weights[own]), names[part.first + i]
                if name[:2] != group:
                    group, leader = name[:2], text
                if name[0] != name[2]:
                    found.append((name[0], name[2], similarity(leader, text)))
        columns = zip(*found, strict=True) if found else [()] * 3
        kinds = (pa.int64(), pa.int64(), pa.float64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["leader", "code", "similarity"])


class _Block:
    """The texts of one cell, compared with a further text all at once."""

    def __init__(self) -> None:
        self.codes, self.roots, self.texts = [], [], []

    def add(self, code: int, root: int, text: tuple[np.ndarray, np.ndarray]) -> None:
        self.codes.append(code)
        self.roots.append(root)
        self.texts.append(text)

    def finish(self) -> None:
        self.sizes = np.array([len(shingles) for shingles, _ in self.texts])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.terms, self.places = np.unique(np.concatenate([shingles for shingles, _ in self.texts]), return_inverse=True)
        self.weights = np.concatenate([weights for _, weights in self.texts]).astype(float)
        self.totals = np.add.reduceat(self.weights, self.starts)
        self.root = np.array(self.roots)

    def partners(self, root: int, text: tuple[np.ndarray, np.ndarray]) -> Iterator[int]:
        """One text similar to ``text`` for each group other than ``root`` that has one."""
        at = np.searchsorted(self.terms, text[0])
        at[self.terms[np.minimum(at, len(self.terms) - 1)] != text[0]] = len(self.terms)
        marked = np.zeros(len(self.terms) + 1)
        marked[at] = text[1]
        marked[-1] = 0
        other = marked[self.places]
        common = np.add.reduceat(other > 0, self.starts, dtype=np.int64)
        away = self.root != root
        alike = away & (common >= SIMILARITY * (self.sizes + len(text[0]) - common))
        # Without repeated shingles both kinds of similarity are equal.
        repeats = (self.totals > self.sizes) | (text[1].sum() > len(text[1]))
        open_pairs = away & ~alike & repeats & (common > 0)
        if open_pairs.any():
            open_pairs &= self._most(other, float(text[1].sum())) >= SIMILARITY
        joined = {root}
        for i in [*np.flatnonzero(alike), *np.flatnonzero(open_pairs)]:
            if self.roots[i] not in joined and (alike[i] or similarity(self.texts[i], text) >= SIMILARITY):
                joined.add(self.roots[i])
                yield self.codes[i]


    def _most(self, other: np.ndarray, total: float) -> np.ndarray:
        """A bound on the probability Jaccard similarity of each text with one whose weights are ``other``.

        It takes the greater ratio of two shared shingles for that of one of the texts.
        """
        shared = np.flatnonzero(other)
        row = np.searchsorted(self.starts, shared, side="right") - 1
        x, y, n = self.weights[shared], other[shared], len(self.starts)
        x_total, x_rest = self.totals[row], (self.totals - np.bincount(row, x, n))[row]
        y_rest = (total - np.bincount(row, y, n))[row]
        return np.bincount(row, 1 / np.maximum(x_total / x + y_rest / y, total / y + x_rest / x), n) + 1e-9


def _partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links ``a, b`` of the asking texts of each cell; rows come by cell, those that don't ask first."""
    cell, block, asked = None, _Block(), False
    for batch in batches:
        names = list(zip(*(batch.column(n).to_pylist() for n in ("cell", "code", "root", "asks")), strict=True))
        found = []
        for part in text_slices(batch.column("text")):
            shingles, weights, bounds = weighted_shingles(part)
            for i in range(len(part)):
                now, code, root, asks = names[part.first + i]
                text = shingles[bounds[i] : bounds[i + 1]], weights[bounds[i] : bounds[i + 1]]
                if now != cell:
                    cell, block, asked = now, _Block(), False
                if not asks:
                    block.add(code, root, tuple(x.copy() for x in text))
                    continue
                if not block.texts:
                    continue
                if not asked:
                    block.finish()
                    asked = True
                found += [(code, partner) for partner in block.partners(root, text)]
        columns = zip(*found, strict=True) if found else [()] * 2
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b"])


def _texts(docs: DataFrame, codes: DataFrame) -> DataFrame:
    """``code, text`` of the texts whose hash is in the only column of ``codes``, and of a few others."""
    bits = docs.sparkSession.sparkContext.broadcast(id_bits(codes))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = _codes(batch.column("text"))
            picked = batch.select(["text"]).append_column("code", pa.array(codes))
            yield picked.filter(pa.array(in_bits(bits.value, codes)))

    return docs.select("text").mapInArrow(lean(pick), "text string, code long").groupBy("code").agg(F.first("text").alias("text"))


def _compared(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Exact similarity of stored pairs ``leader, code`` of text hashes; only their texts are moved."""
    salt = F.pmod("code", F.lit(_SALTS)).cast("int").alias("salt")
    wanted = pairs.select("leader", "code", salt).union(pairs.select("leader", F.col("leader").alias("code"), salt).distinct())
    texts = _texts(docs, wanted.select("code"))
    rows = wanted.join(texts, "code").repartition("leader", "salt")
    return rows.sortWithinPartitions("leader", "salt", F.col("leader") != F.col("code")).mapInArrow(lean(_compare), "leader long, code long, similarity double")


def connected(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest member of each member's connected group: ``member, root``; links are ``a, b``.

    Every round links each member's neighbours to the smallest one, first the
    larger neighbours, then the smaller ones, until nothing changes.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        least = least.select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        links = stored(spark, small.union(least.select("a", F.col("m").alias("b"))).distinct(), "near_copies")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("member"), F.col("b").alias("root"))
        state = now


def _joined_groups(spark: SparkSession, docs: DataFrame, members: DataFrame, compared: DataFrame) -> DataFrame:
    """Connected groups ``member, root`` of all similar texts that share a band.

    ``members`` has each ``band, leader, code``.  Most texts are in their
    leader's group already.  Each of the others asks all texts of the band
    that are in another group.  A large band is dealt out to cells; a text
    that asks goes to each of them, any text is held in one.
    """
    alike = compared.where(F.col("similarity") >= SIMILARITY).select(F.col("leader").alias("a"), F.col("code").alias("b"))
    groups = connected(spark, alike)
    placed = members.join(groups.withColumnRenamed("member", "code"), "code", "left").withColumn("root", F.coalesce("root", "code"))
    main = F.max(F.when(F.col("code") == F.col("leader"), F.col("root"))).alias("main")
    mixed = placed.groupBy("band").agg(main, F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
    placed = placed.join(mixed.where("n > 2 and low <> high").select("band", "main", "n"), "band")
    blocks = F.ceil(F.col("n") / _CELL)
    cell = lambda k, asks: F.struct(F.xxhash64("band", k).alias("cell"), F.lit(asks).alias("asks"))
    own = F.array(cell(F.pmod(F.xxhash64("code"), blocks), False))
    each = F.when(F.col("root") != F.col("main"), F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda k: cell(k, True)))
    cells = placed.select("code", "root", F.inline(F.concat(own, F.coalesce(each, F.array_except(own, own)))))
    cells = stored(spark, cells, "near_copies")
    rows = cells.join(_texts(docs, cells.select("code")), "code").repartition("cell").sortWithinPartitions("cell", "asks")
    links = stored(spark, rows.mapInArrow(lean(_partners), "a long, b long").distinct(), "near_copies")
    return groups if links.isEmpty() else connected(spark, links.union(groups.select("member", "root")))


def near_copy_groups(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per document with the smallest id of its group of near copies: ``doc_id, group_id, kept``.

    Equal texts form one node.  In every band each candidate is compared with
    the one that shares most bands with others; those unlike it are compared
    with all others of the band.  Texts
    without words are near copies only of equal texts.  Rows with equal ids are kept or dropped together.
    """
    ship_library(spark)
    signed = stored(spark, docs.select("doc_id", "text").mapInArrow(lean(_sign), "doc_id long, code long, bands array<long>"), "near_copies")
    entries = signed.where("bands is not null").groupBy("code").agg(F.first("bands").alias("bands")).select("code", F.explode("bands").alias("band"))
    entries = entries.withColumn("n", F.count("*").over(Window.partitionBy("band"))).where("n > 1")
    entries = stored(spark, entries, "near_copies")
    popular = entries.groupBy("code").agg(F.sum("n").alias("weight"))
    entries = stored(spark, entries.drop("n").join(popular, "code"), "near_copies")
    leaders = stored(spark, entries.groupBy("band").agg(F.max_by("code", F.struct("weight", "code")).alias("leader")), "near_copies")
    led = stored(spark, entries.join(leaders, "band").where("code <> leader").select("band", "leader", "code"), "near_copies")
    compared = stored(spark, _compared(docs, led.select("leader", "code").distinct()), "near_copies")
    members = led.union(leaders.select("band", "leader", F.col("leader").alias("code")))
    groups = _joined_groups(spark, docs, members, compared)
    nodes = signed.groupBy("code").agg(F.min("doc_id").alias("first"))
    nodes = nodes.join(groups, F.col("code") == F.col("member"), "left").select("code", "first", F.coalesce("root", "code").alias("root"))
    nodes = nodes.join(nodes.groupBy("root").agg(F.min("first").alias("group_id")), "root").select("code", "group_id")
    return signed.select("doc_id", "code").join(nodes, "code").select("doc_id", "group_id", F.col("doc_id").eqNullSafe(F.col("group_id")).alias("kept"))


def document_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_copy_groups(spark, read_table(spark, base, "documents", ("doc_id", "text")))
