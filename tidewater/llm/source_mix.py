"""Mixing sources to target weights: how often each document is taken so that every source meets its target.

A source that is to give 1.4 times its words takes each document once or twice.
Pivotal rounding decides: two documents with fractional copies pass words to
and fro at random until one of them has a whole number, so the source's words
stay as they are.  What is left of each block of documents meets again in the
next round, up to a single document per source.  All of it is DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import stored
from tidewater.sources.tables import read_table

#: Weights of the sources in their order, repeated as often as needed.
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
#: Documents that one fold rounds, and documents that are sorted together to form such blocks.
BLOCK, RANGE = 64, 2048
_WORD = r"[^\x20\x09-\x0D]++"


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add ``target`` to the sources ``source, source_size``; there is one row per source.

    Sources come by code point, null last.  They share all words by weight,
    but none gives more than ``MOST_COPIES`` times its own; the others share
    the excess.  So there is one level of words per weight, up to which every
    source is filled, if it can be.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), F.pmod(place, F.lit(len(WEIGHTS))) + 1)
    most = F.lit(MOST_COPIES) * F.col("source_size")
    filled = sizes.withColumns({"weight": weight, "most": most}).withColumn("full_at", F.col("most") / F.col("weight"))
    by_level, everyone = Window.orderBy("full_at", "source"), Window.partitionBy()
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    open_words = F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(before), F.lit(0))
    open_weight = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    filled = filled.withColumn("level", open_words / open_weight)
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everyone)["level"]
    return filled.select("source", "source_size", F.least(F.col("most").cast("double"), level * F.col("weight")).alias("target"))


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.transform(F.array(value), use)[0]


def _settle(state: Column, item: Column) -> Column:
    """Let the held document and the next one pass words until one has a whole copy or none."""
    held = state["held"]
    chance = F.pmod(F.xxhash64(held["doc_id"], item["doc_id"], held["size"], item["size"]), F.lit(1 << 53)) / F.lit(float(1 << 53))
    up = F.least((1 - held["part"]) * held["size"], item["part"] * item["size"])
    down = F.least(held["part"] * held["size"], (1 - item["part"]) * item["size"])
    pair = F.struct((chance * (up + down) < down).alias("rises"), (held["part"] * held["size"] + item["part"] * item["size"]).alias("words"))

    def choose(p: Column) -> Column:
        room = F.when(p["rises"], (1 - held["part"]) * held["size"] <= item["part"] * item["size"])
        first = room.otherwise(held["part"] * held["size"] <= (1 - item["part"]) * item["size"])
        return F.struct(first.alias("first"), (first == p["rises"]).cast("double").alias("copies"), p["words"].alias("words"))

    def move(c: Column) -> Column:
        own = _document(item, item["part"])
        whole, rest = F.when(c["first"], held).otherwise(own), F.when(c["first"], own).otherwise(held)
        part = (c["words"] - c["copies"] * whole["size"]) / rest["size"]
        return F.struct(
            _document(rest, F.greatest(F.lit(0.0), F.least(F.lit(1.0), part))).alias("held"),
            F.concat(state["whole"], F.array(_document(whole, c["copies"]))).alias("whole"),
        )

    first = F.struct(_document(item, item["part"]).alias("held"), state["whole"].alias("whole"))
    return F.when(held.isNull(), first).otherwise(_bind(_bind(pair, choose), move))


def _document(row: Column, part: Column) -> Column:
    return F.struct(row["doc_id"].alias("doc_id"), row["size"].alias("size"), part.alias("part"))


def _round_blocks(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Round all but one document of every block: ``place, doc_id, size, part, whole``; a source has ``n`` rows."""
    spread = F.xxhash64("doc_id", "size", F.lit(13))
    rows = rows.join(counts, "place").withColumn("range", F.pmod(spread, F.ceil(F.col("n") / RANGE)))
    order = Window.partitionBy("place", "range").orderBy(spread, "doc_id", "size", "part")
    blocks = rows.withColumn("block", F.floor((F.row_number().over(order) - 1) / BLOCK)).groupBy("place", "range", "block")
    items = F.array_sort(F.collect_list(F.struct(spread.alias("spread"), "doc_id", "size", "part")))
    document = "struct<doc_id: bigint, size: bigint, part: double>"
    start = F.struct(F.lit(None).cast(document).alias("held"), F.array().cast(f"array<{document}>").alias("whole"))
    done = blocks.agg(F.aggregate(items, start, _settle).alias("done"))
    flag = lambda whole: lambda row: row.withField("whole", F.lit(whole))
    flagged = F.concat(F.transform("done.whole", flag(True)), F.array(flag(False)(F.col("done.held"))))
    return done.select("place", F.inline(flagged))


def mix_sources(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """How many words the mix takes of every document: ``doc_id, size, source_size, target, taken``.

    ``taken`` is a whole number of copies, at most ``MOST_COPIES``.  Only the
    last document of each source may be taken in part, so that the source
    meets its ``target`` to the word.  Equal input gives equal output.  A null text has no words, null sources are one source,
    rows with equal or null ids are documents of their own, and an empty
    table gives no rows.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    sized = stored(spark, docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", size.alias("size")), "source_mix")
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    sources = stored(spark, sources.withColumn("place", F.monotonically_increasing_id()), "source_mix")
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = sources.select(F.col("source").alias("of"), "place", F.floor(copies).alias("least"), (copies - F.floor(copies)).alias("part"))
    rows = sized.join(rates, F.col("source").eqNullSafe(F.col("of"))).select("place", "doc_id", "size", "part")
    fractional = (F.col("part") > 0) & (F.col("size") > 0)
    finished, open_rows = [rows.where(~fractional).withColumn("part", F.lit(0.0))], rows.where(fractional)
    while True:
        # A written table of known size spares the documents a shuffle by source.
        counts = stored(spark, open_rows.groupBy("place").agg(F.count("*").alias("n")), "source_mix")
        if counts.where("n > 1").isEmpty():
            break
        rounded = stored(spark, _round_blocks(open_rows, counts), "source_mix")
        finished.append(rounded.where("whole").drop("whole"))
        open_rows = rounded.where("not whole").drop("whole")
    taken = reduce(DataFrame.union, finished, open_rows).join(sources.join(rates.select("place", "least"), "place"), "place")
    words = F.col("least") * F.col("size") + F.round(F.col("part") * F.col("size")).cast("long")
    return taken.select("doc_id", "size", "source_size", "target", words.alias("taken"))


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """The mix of all documents by the standing weights."""
    return mix_sources(spark, read_table(spark, base, "documents", ("doc_id", "text", "source")))
