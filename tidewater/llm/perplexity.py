"""Quality classifier: perplexity under an n-gram model of trusted text.

The model is an interpolated Kneser-Ney model with three discounts per order,
over runs of up to five bytes.  Its counts stay in Spark tables; one join per
order gives the probability of every run that occurs in the corpus.  The most
common runs, at most ``COMMON_RUNS``, go to every task as an array, and texts
are scored where they are read; only their rare runs are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import ID_BITS, id_bits, in_bits, lean, stored
from tidewater.llm.textbytes import TextSlice, text_slices
from tidewater.session import ship_library
from tidewater.sources.tables import read_table

ORDER = 5
COMMON_RUNS = 1 << 20
#: A threshold lies this many times as far above the median as the trusted texts' outer quantile does.
OUTER_QUANTILE, REACH = 0.99, 1.5
#: Every text counts as if it had so many more bytes of middling perplexity, as short texts vary by chance.
PRIOR_BYTES = 100
LEAST_TRUSTED = 50
#: One in so many trusted texts teaches the model nothing and calibrates the thresholds instead.
CALIBRATING = 5
_SLOT_BITS = 22
#: Bytes of text looked up at once; every byte takes a few dozen bytes of memory meanwhile.
SLICE = 1 << 19
_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[0x30:0x3A] = 0x30  # all digits count as one


def _runs(part: TextSlice) -> np.ndarray:
    """For every byte, it and the bytes before it as one number; a line break stands before each text."""
    data = _FOLD[part.data]
    runs = data.copy()
    begins = part.offsets[:-1]
    for back in range(1, ORDER):
        before = np.empty_like(data)
        before[back:] = data[:-back]
        for k in range(back):
            at = begins + k
            at = at[at < len(data)]
            before[at[np.searchsorted(part.offsets, at, side="right") - 1 == np.searchsorted(part.offsets, at - k, side="right") - 1]] = 0x0A
        runs |= np.left_shift(before, np.uint64(8 * back), out=before)
    return runs


def count_runs(docs: DataFrame, trusted: np.ndarray) -> DataFrame:
    """How often each run occurs in all texts (``n``) and in texts whose id has its bit set (``trusted``)."""
    places = docs.sparkSession.sparkContext.broadcast(trusted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sums = np.zeros(0, dtype=np.uint64), np.zeros((0, 2), dtype=np.int64)

        def add(runs: np.ndarray, mine: int) -> None:
            nonlocal keys, sums
            runs.sort()
            starts = np.flatnonzero(np.concatenate([[len(runs) > 0], runs[1:] != runs[:-1]]))
            own, n = runs[starts], np.diff(starts, append=len(runs))
            both, at = np.unique(np.concatenate([keys, own]), return_inverse=True)
            new = np.zeros((len(both), 2), dtype=np.int64)
            new[at[: len(keys)]] = sums
            new[at[len(keys) :], mine] += n
            keys, sums = both, new

        for batch in batches:
            ids = batch.column("doc_id").fill_null(-1).to_numpy(zero_copy_only=False)
            good = in_bits(places.value, ids) & batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
            for mine in (0, 1):
                texts = batch.column("text").filter(pa.array(good == bool(mine)))
                for part in text_slices(texts):
                    add(_runs(part), mine)
            if len(keys) > 1_000_000:
                yield emit(keys, sums)
                keys, sums = keys[:0], sums[:0]
        yield emit(keys, sums)

    def emit(keys: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(sums.sum(axis=1)), pa.array(sums[:, 1].copy())], ["run", "n", "trusted"])

    counted = docs.select("doc_id", "text").mapInArrow(lean(count), "run long, n long, trusted long")
    return counted.groupBy("run").agg(F.sum("n").alias("n"), F.sum("trusted").alias("trusted"))


def run_probabilities(spark: SparkSession, runs: DataFrame) -> DataFrame:
    """Natural logarithm of each run's last byte's probability after the others: ``run, n, log_p``.

    ``runs`` is a stored table of ``run, n, trusted``.  The longest runs use
    their counts in trusted text; shorter ones count the different bytes before
    them, so that bytes common only after one context don't seem common.
    """
    shorter = lambda column, size: F.col(column).bitwiseAND(F.lit((1 << 8 * size) - 1))
    counts = runs.select("run", "n", F.col("trusted").alias("c"))
    orders = [counts]
    for size in range(ORDER - 1, 0, -1):
        # Runs that trusted text lacks stay with a count of 0, as their probability is asked for too.
        seen = F.sum((F.col("c") > 0).cast("long"))
        counts = stored(spark, counts.groupBy(shorter("run", size).alias("run")).agg(seen.alias("c")), "perplexity")
        orders.insert(0, counts)
    known = None
    for size, counts in enumerate(orders, 1):
        n1, n2, n3, n4 = (x or 0 for x in counts.select(*(F.sum((F.col("c") == k).cast("long")) for k in (1, 2, 3, 4))).first())
        y = n1 / max(1, n1 + 2 * n2)
        cut = [min(k, max(0.1, k - (k + 1) * y * more / max(1, n))) for k, n, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        discount = F.when(F.col("c") == 0, 0.0).when(F.col("c") == 1, cut[0]).when(F.col("c") == 2, cut[1]).otherwise(cut[2])
        asked = counts.withColumns({"context": F.shiftrightunsigned("run", 8), "cut": discount})
        contexts = asked.where("c > 0").groupBy("context").agg(F.sum("c").alias("total"), (F.sum("cut") / F.sum("c")).alias("left"))
        asked = asked.join(contexts, "context", "left")
        below = F.lit(1 / 256)
        if known is not None:
            below = F.col("below")
            asked = asked.withColumn("rest", shorter("run", size - 1)).join(known.select(F.col("run").alias("rest"), F.col("p").alias("below")), "rest")
        p = F.coalesce((F.col("c") - F.col("cut")) / F.col("total"), F.lit(0.0)) + F.coalesce("left", F.lit(1.0)) * below
        # A written table for each order keeps the plans, and what the driver holds of them, small.
        known = stored(spark, asked.select("run", *(["n"] if size == ORDER else []), p.alias("p")), "perplexity")
    return known.select("run", "n", F.log("p").alias("log_p"))


class _CommonRuns:
    """Logarithms of the most common runs, found by a multiplied key or, where two share a slot, by search."""

    def __init__(self, runs: np.ndarray, logs: np.ndarray) -> None:
        order = np.argsort(runs)
        self.runs, self.logs = runs[order], logs[order].astype(np.float32)
        self.slots = np.full(1 << _SLOT_BITS, -1, dtype=np.int32)
        self.slots[self._slot(self.runs)] = np.arange(len(runs), dtype=np.int32)
        self.keys = np.where(self.slots >= 0, self.runs[self.slots] if len(runs) else np.uint64(0), np.uint64(0xFFFFFFFFFFFFFFFF))
        self.values = np.where(self.slots >= 0, self.logs[self.slots] if len(runs) else np.float32(0), np.float32(0))

    @staticmethod
    def _slot(runs: np.ndarray) -> np.ndarray:
        return runs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOT_BITS)

    def look_up(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The logarithm of every run, and the positions of runs that aren't common."""
        slots = self._slot(runs)
        logs = self.values[slots]
        other = np.flatnonzero(self.keys[slots] != runs)
        if not len(self.runs):
            return logs, other
        at = np.minimum(np.searchsorted(self.runs, runs[other]), len(self.runs) - 1)
        found = self.runs[at] == runs[other]
        logs[other] = np.where(found, self.logs[at], 0)
        return logs, other[~found]


def text_perplexities(spark: SparkSession, docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Per text its bytes and mean negative log-probability: ``doc_id, lang, n_bytes, surprise``.

    ``trusted`` has the ``doc_id`` of trusted texts.  Every row of ``docs``
    gives one row, repeated ids too; a null text has no bytes and no surprise.
    """
    ship_library(spark)
    docs = docs.select("doc_id", "lang", "text")
    trusted = trusted.where("doc_id is not null").select("doc_id").distinct()
    bits, last = id_bits(trusted), trusted.agg(F.max(F.abs("doc_id"))).first()[0] or 0
    runs = docs
    if max(last, docs.agg(F.max(F.abs("doc_id"))).first()[0] or 0) >= 1 << ID_BITS:
        # Ids may share a bit, so the bits only spare most texts the way to the exact join.
        runs = docs.join(trusted.withColumn("good", F.lit(1)), "doc_id", "left").withColumn("doc_id", F.when(F.col("good") == 1, F.col("doc_id")))
    logs = run_probabilities(spark, stored(spark, count_runs(runs, bits), "perplexity"))
    n_runs = logs.count()
    common = logs
    if n_runs > COMMON_RUNS:
        common = logs.where(F.col("n") > logs.agg(F.percentile_approx("n", 1 - COMMON_RUNS / n_runs, 1_000_000)).first()[0])
    common = common.select("run", "log_p").toArrow()
    shared = spark.sparkContext.broadcast((common["run"].to_numpy().view(np.uint64), common["log_p"].to_numpy().astype(np.float32)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per text with its common runs' sum, then one per text and rare run."""
        table, row = _CommonRuns(*shared.value), TaskContext.get().partitionId() << 40
        names = ["row", "doc_id", "lang", "n_bytes", "total", "run", "times"]
        for batch in batches:
            for part in text_slices(batch.column("text"), SLICE):
                found = _runs(part)
                values, rare = table.look_up(found)
                sums = np.diff(np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])[part.offsets])
                n, own = len(part), slice(part.first, part.first + len(part))
                none = pa.nulls(n, pa.int64())
                texts = [np.arange(row, row + n), batch.column("doc_id")[own], batch.column("lang")[own], np.diff(part.offsets), sums, none, none]
                yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in texts], names)
                if len(rare):
                    where = np.searchsorted(part.offsets, rare, side="right") - 1 + row
                    pairs, times = np.unique(np.stack([where.astype(np.uint64), found[rare]]), axis=1, return_counts=True)
                    m = len(times)
                    lone = [pa.array(pairs[0].view(np.int64)), pa.nulls(m, pa.int64()), pa.nulls(m, batch.schema.field("lang").type)]
                    rest = [pa.nulls(m, pa.int64()), pa.nulls(m, pa.float64()), pa.array(pairs[1].copy().view(np.int64)), pa.array(times)]
                    yield pa.RecordBatch.from_arrays(lone + rest, names)
                row += n

    kinds = "row long, doc_id long, lang string, n_bytes long, total double, run long, times long"
    scored = stored(spark, docs.mapInArrow(lean(score), kinds), "perplexity")
    rare = scored.where("run is not null").select("row", "run", "times").join(logs.select("run", "log_p"), "run")
    rare = rare.groupBy("row").agg(F.sum(F.col("times") * F.col("log_p")).alias("rare"))
    texts = scored.where("run is null").drop("run", "times").join(rare, "row", "left")
    total = F.col("total") + F.coalesce("rare", F.lit(0.0))
    return texts.select("doc_id", "lang", "n_bytes", F.when(F.col("n_bytes") > 0, -total / F.col("n_bytes")).alias("surprise"))


def classify_texts(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep texts whose perplexity isn't far beyond that of trusted texts in their language.

    ``labels`` has ``doc_id`` and ``quality``; texts labelled 1 are trusted.
    Languages with under ``LEAST_TRUSTED`` calibrating texts, and texts without a
    language, use the threshold of all languages.  An empty text is kept, and
    so is everything if nothing is trusted.
    """
    trusted = labels.where("quality = 1").select("doc_id").distinct()
    calibrates = F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATING)) == 0
    scored = stored(spark, text_perplexities(spark, docs, trusted.where(~calibrates)), "perplexity")
    good = scored.join(trusted.where(calibrates), "doc_id").where("surprise is not null")
    middle = good.agg(F.percentile_approx("surprise", 0.5)).first()[0] or 0.0
    level = (F.col("surprise") * F.col("n_bytes") + middle * PRIOR_BYTES) / (F.col("n_bytes") + PRIOR_BYTES)
    scored, good = (x.withColumn("level", level) for x in (scored, good))
    quantiles = F.percentile_approx("level", [0.5, OUTER_QUANTILE], 10_000)
    limits = good.groupBy("lang").agg(F.count("*").alias("n"), quantiles.alias("q"))
    limit = lambda q: F.exp(q[0] + REACH * (q[1] - q[0]))
    overall = good.agg(limit(quantiles).alias("limit")).first()[0]
    limits = limits.where((F.col("n") >= LEAST_TRUSTED) & F.col("lang").isNotNull()).select("lang", limit(F.col("q")).alias("own"))
    threshold = F.coalesce("own", F.lit(overall).cast("double"))
    perplexity = F.exp("level")
    return scored.join(limits, "lang", "left").select(
        "doc_id", "lang", "n_bytes", perplexity.alias("perplexity"), threshold.alias("threshold"),
        F.coalesce(perplexity <= threshold, F.lit(True)).alias("kept"),
    )


def document_perplexity(spark: SparkSession, base: str) -> DataFrame:
    """Perplexity and verdict of all documents; trusted texts are those labelled as good."""
    return classify_texts(spark, read_table(spark, base, "documents", ("doc_id", "lang", "text")), read_table(spark, base, "labels", ("doc_id", "quality")))
