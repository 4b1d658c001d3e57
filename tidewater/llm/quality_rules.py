"""Quality rules: word and line statistics of each text, and an isolation forest over them.

Fixed rules reject very short and very repetitive texts.  An isolation forest
judges the rest: random splits separate a text with unusual statistics after
few steps.  The forest is grown on labelled good texts, and the path length
below which a text is rejected is calibrated on all labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import lean, stored
from tidewater.llm.textbytes import TextSlice, mix, text_slices
from tidewater.session import ship_library
from tidewater.sources.tables import read_table

LEAST_WORDS = 20
REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
#: Labelled good texts from which the forest is grown; more change its splits very little.
FOREST_SAMPLE = 20_000
#: Share of labelled good texts that the calibrated threshold may reject.
GOOD_LOSS = 0.002
#: Losing a share of the good texts counts as much as missing this many times that share of the bad ones.
GOOD_WEIGHT = 20
#: How far beyond the rows at a tree's node a split may fall, on the scale of the features below.
REACH = 0.6

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper")


def _bytes_of(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS, _UPPER = _bytes_of("#*$%&|<>"), _bytes_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def _row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def _duplicate_lines(part: TextSlice) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    breaks = np.flatnonzero(part.data == 0x0A)
    starts = np.unique(np.concatenate([part.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(part.data)]
    ends = np.append(starts[1:], len(part.data))
    ends -= part.data[ends - 1] == 0x0A
    words = np.searchsorted(part.word_bounds[0], [starts, ends])
    some = np.flatnonzero(words[1] > words[0])
    rows = np.searchsorted(part.offsets, starts[some], side="right") - 1
    keys = mix(part.hashes(starts[some], ends[some]) + rows.astype(np.uint64))
    lines = np.bincount(rows, minlength=len(part))
    return lines - np.bincount(rows[np.unique(keys, return_index=True)[1]], minlength=len(part))


def _repeated_words(part: TextSlice) -> np.ndarray:
    """Per text, the words that lie in a window of words found twice or more in that text."""
    keys, at = part.windows(REPEAT_WINDOW)
    rows = np.searchsorted(part.word_rows, at, side="right") - 1
    again = at[_repeats(mix(keys + rows.astype(np.uint64)))]
    edges = np.zeros(len(part.words) + 1, dtype=np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + REPEAT_WINDOW, -1)
    return _row_sums(np.cumsum(edges[:-1]) > 0, part.word_rows)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column("text")):
            begins = part.in_word & ((part.data & 0xC0) != 0x80)
            symbols, upper = part.count(_SYMBOLS[part.data]), part.count(_UPPER[part.data])
            counts = (np.diff(part.word_rows), part.count(begins), symbols, _duplicate_lines(part), _repeated_words(part), upper)
            ids = batch.column("doc_id")[part.first : part.first + len(part)]
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(c.astype(np.int64)) for c in counts)], ["doc_id", *_COUNTS])


def rule_statistics(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Word, symbol, line and repetition counts of every whole text; a null text has no words."""
    ship_library(spark)
    return docs.select("doc_id", "text").mapInArrow(lean(_measure), "doc_id long, " + ", ".join(f"{c} long" for c in _COUNTS))


class IsolationForest:
    """Random binary trees; unusual rows reach a leaf, or an empty side of a split, after few steps."""

    def __init__(self, rows: np.ndarray, trees: int = 200, sample: int = 256, seed: int = 11) -> None:
        random = np.random.default_rng(seed)
        self.depth = max(1, int(np.ceil(np.log2(max(2, min(sample, len(rows)))))))
        nodes = 2 ** (self.depth + 1) - 1
        self.features = np.zeros((trees, nodes), dtype=np.int64)
        self.cuts = np.full((trees, nodes), np.inf)
        self.paths = np.zeros((trees, nodes))
        for tree in range(trees):
            chosen = rows[random.choice(len(rows), min(sample, len(rows)), replace=False)]
            stack = [(0, 0, chosen)]
            while stack:
                node, depth, here = stack.pop()
                ranges = np.ptp(here, axis=0) if len(here) else np.zeros(rows.shape[1])
                if depth == self.depth or len(here) <= 1:
                    while depth < self.depth:  # rows pass straight down from here
                        self.paths[tree, 2 * node + 1] = 0
                        node, depth = 2 * node + 1, depth + 1
                    self.paths[tree, node] = self._leaf(len(here))
                    continue
                reach = ranges / 2 + REACH  # splits may fall outside the rows, where unusual values lie
                f = random.choice(len(reach), p=reach / reach.sum())
                cut = random.uniform(here[:, f].min() - reach[f], here[:, f].max() + reach[f])
                self.features[tree, node], self.cuts[tree, node] = f, cut
                self.paths[tree, node] = 1
                above = here[:, f] > cut
                stack += [(2 * node + 1, depth + 1, here[~above]), (2 * node + 2, depth + 1, here[above])]

    @staticmethod
    def _leaf(n: int) -> float:
        """Expected further path length among ``n`` rows; an empty leaf is more unusual than any."""
        return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n - 1)

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """Mean path length of every row over all trees."""
        total = np.zeros(len(rows))
        at = np.arange(len(rows))
        for features, cuts, paths in zip(self.features, self.cuts, self.paths, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(self.depth):
                total += paths[node]
                node = 2 * node + 1 + (rows[at, features[node]] > cuts[node])
            total += paths[node]
        return total / len(self.features)


def _features(counts: pd.DataFrame) -> np.ndarray:
    """Shares and means that don't depend on a text's length."""
    words, chars = counts["n_words"].clip(lower=1), counts["word_chars"].clip(lower=1)
    return np.column_stack(
        [
            np.log1p(20 * counts["n_symbols"] / words),
            counts["n_repeat_words"] / words,
            np.log1p(20 * counts["n_dup_lines"] / words),
            np.log(chars / words),
            np.sqrt(counts["n_upper"] / chars),
        ]
    )


def judge_statistics(spark: SparkSession, statistics: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``path_length`` and ``kept`` to stored rule statistics.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, null ignored).
    The forest grows on at most ``FOREST_SAMPLE`` good rows; all labelled rows
    calibrate the threshold.  Without good rows only the fixed rules decide.
    """
    words, repeats = F.col("n_words"), F.col("n_repeat_words")
    judged = statistics.withColumn("base_failed", (words < LEAST_WORDS) | (100 * repeats > REPEAT_PERCENT * words))
    labels = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled = judged.where("not base_failed").join(labels, "doc_id")
    good = labelled.where("quality = 1").orderBy(F.xxhash64("doc_id"), "doc_id").select(*_COUNTS).limit(FOREST_SAMPLE).toPandas()
    if not len(good):
        return judged.withColumn("path_length", F.lit(None).cast("double")).withColumn("kept", ~F.col("base_failed"))
    forest = spark.sparkContext.broadcast(IsolationForest(_features(good)))

    @F.pandas_udf("double")
    def path_length(*counts: pd.Series) -> pd.Series:
        return pd.Series(forest.value.path_lengths(_features(pd.concat(counts, axis=1, keys=_COUNTS))))

    length = path_length(*_COUNTS)
    bins = labelled.select(F.floor(length * 100).alias("bin"), "quality").groupBy("bin").pivot("quality", [0, 1]).count().na.fill(0)
    bins = bins.toPandas().sort_values("bin")  # a path length has few hundred distinct steps of 1/100
    lost, caught = bins["1"].cumsum() / max(1, bins["1"].sum()), bins["0"].cumsum() / max(1, bins["0"].sum())
    worth = (caught - GOOD_WEIGHT * lost).where(lost <= GOOD_LOSS, -1.0)
    least = (bins["bin"][worth.idxmax()] + 1) / 100 if worth.max() > 0 else 0.0
    judged = judged.withColumn("path_length", length)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("path_length") >= least))


def judge_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rule statistics and verdict of every document."""
    return judge_statistics(spark, stored(spark, rule_statistics(spark, docs), "rules"), labels)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Apply the quality rules to all documents, calibrated on the table ``labels``."""
    return judge_documents(spark, read_table(spark, base, "documents", ("doc_id", "text")), read_table(spark, base, "labels", ("doc_id", "quality")))
