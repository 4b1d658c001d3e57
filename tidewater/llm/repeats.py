"""Removing passages of 200 bytes or more that occur anywhere else in the corpus.

Each 200-byte window is assigned to one anchor, the 100-byte string in it with
the smallest hash, so equal windows have equal anchors at the same distance.
Only anchors that occur twice can belong to repeated windows.  Where all the
text around equal anchors is equal too, it is repeated as a whole.  Where it
differs, a suffix array over the different surroundings shows which windows
are shared.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tidewater.llm.tables import id_bits, in_bits, lean, portions, stored
from tidewater.llm.textbytes import TextSlice, mix, text_slices
from tidewater.session import ship_library
from tidewater.sources.tables import read_table

WINDOW = 200
ANCHOR = 100
#: Bytes of text searched for anchors at once; every byte takes about a hundred bytes of memory meanwhile.
SLICE = 1 << 19
_STARTS = WINDOW - ANCHOR + 1  # positions that an anchor can have in a window
_MARK = b"\xff"  # stands for the anchor; no UTF-8 text has this byte
#: Surroundings of one anchor that are sorted together; beyond, their windows are compared one by one.
SORTED_TOGETHER = 20_000


def _keys(batch: pa.RecordBatch) -> np.ndarray:
    """A key per row from its id and text; equal rows share it, as they share their result."""
    ids = batch.column("doc_id").fill_null(-1).to_numpy(zero_copy_only=False).astype(np.uint64)
    whole = [part.hashes(part.offsets[:-1], part.offsets[1:]) for part in text_slices(batch.column("text"), SLICE)]
    return mix(mix(ids) + np.concatenate(whole)).view(np.int64) if whole else np.zeros(0, dtype=np.int64)


def _anchors(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every anchor's hash, its position, and its first and last window."""
    n = len(part.data) - WINDOW + 1
    ends = np.repeat(part.offsets[1:], np.diff(part.offsets))
    windows = np.flatnonzero(np.arange(WINDOW, WINDOW + n) <= ends[:n]) if n > 0 else np.zeros(0, dtype=np.int64)
    if not len(windows):
        return (np.zeros(0, dtype=np.uint64), *(np.zeros(0, dtype=np.int64),) * 3)
    at = np.arange(len(part.data) - ANCHOR + 1)
    hashes = part.hashes(at, at + ANCHOR)
    least = hashes >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)
    span = 1
    while 2 * span <= _STARTS:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: n], least[_STARTS - span :][:n])
    chosen = (least[windows] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.diff(chosen, prepend=-1))
    last = np.append(new[1:], len(windows)) - 1
    return hashes[chosen[new]], chosen[new], windows[new], windows[last]


def _list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = _keys(batch)
        for part in text_slices(batch.column("text"), SLICE):
            hashes, at, first, last = _anchors(part)
            rows = np.searchsorted(part.offsets, at, side="right") - 1
            begin = part.offsets[rows]
            place = (first - begin) << 16 | (at - first) << 8 | last - first
            columns = [hashes.view(np.int64), part.hashes(first, last + WINDOW, 512).view(np.int64), keys[part.first + rows], place]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "around", "key", "place"])


def suffix_order(texts: list[bytes]) -> tuple[bytes, array]:
    """All suffixes of the texts in order, as positions in the joined texts, one byte apart.

    Suffixes are grouped by their longest Lyndon prefix, which ends where the
    next smaller suffix begins.  Within a group suffixes are in the order of
    those next smaller ones, so one pass over the result so far puts every
    suffix into its group's next free place.  Positions are kept in arrays, as
    lists of them would take several times the memory.
    """
    joined = b"\0".join(texts) + b"\0"
    ends, waiting, linked, groups, order = (array("i", [-1]) * len(joined) for _ in range(5))
    stop, places = len(joined), array("i")
    words: dict[bytes, int] = {}
    for n, text in enumerate(reversed(texts)):
        stop -= 1
        ends[stop] = stop
        order[n] = stop
        begin = stop - len(text)
        for i in range(stop - 1, begin - 1, -1):
            j = i + 1
            while j < stop and joined[i:j] < joined[j : ends[j]]:
                j = ends[j]
            ends[i] = j
            linked[i], waiting[j] = waiting[j], i
            groups[i] = group = words.setdefault(joined[i:j], len(places))
            if group == len(places):
                places.append(0)
            places[group] += 1
        stop = begin
    free = len(texts)
    for word in sorted(words):
        group = words[word]
        places[group], free = free, free + places[group]
    for at in order:
        i = waiting[at]
        while i >= 0:
            group = groups[i]
            order[places[group]] = i
            places[group] += 1
            i = linked[i]
    return joined, order[len(texts) :]


def shared_windows(texts: list[bytes], windows: list[int]) -> Iterator[list[int]]:
    """For each text, which of its first ``windows`` windows also occur in another text.

    Each text has the mark in place of the anchor, so a window is ``_STARTS``
    bytes long here.
    """
    joined, order = suffix_order(texts)
    wanted = np.zeros(len(joined), dtype=bool)
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    for begin, n in zip(begins.tolist(), windows, strict=False):
        wanted[begin : begin + n] = True
    starts = np.array(order)
    starts = starts[wanted[starts]]
    prefixes = (joined[i : i + _STARTS] for i in memoryview(starts))
    same = np.fromiter((a == b for a, b in pairwise(prefixes)), dtype=bool)
    found = np.sort(starts[np.append(same, False) | np.insert(same, 0, False)])
    cuts = np.searchsorted(found, begins)
    for a, b, begin in zip(cuts[:-1], cuts[1:], begins, strict=False):
        yield (found[a:b] - begin).tolist()


def _surroundings(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the text around each asked anchor; rows are a text and its list of anchors."""
    for batch in portions(rows):
        out = []
        for text, key, asked in zip(*(batch.column(n).to_pylist() for n in ("text", "key", "asked")), strict=True):
            data = text.encode()
            for a in asked:
                first, ahead, more = a["place"] >> 16, a["place"] >> 8 & 255, a["place"] & 255
                at = first + ahead
                around = data[first:at] + _MARK + data[at + ANCHOR : first + more + WINDOW]
                out.append((a["anchor"], around, a["alone"], key, first, more + 1))
        columns = zip(*out, strict=True) if out else [()] * 6
        kinds = {"anchor": pa.int64(), "text": pa.binary(), "alone": pa.bool_(), "key": pa.int64(), "first": pa.int64(), "windows": pa.int64()}
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], list(kinds))


def _sort_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the shared windows among each anchor's surroundings; rows come by anchor."""
    held: list[tuple] = []

    def finish(rows: list[tuple]) -> list[tuple[int, int, int]]:
        if len(rows) < 2 or not any(r[2] for r in rows):
            return []
        spans = []
        for row, starts in zip(rows, shared_windows([r[1] for r in rows], [r[5] for r in rows]), strict=True):
            if starts and row[2]:
                cuts = [0, *(i for i in range(1, len(starts)) if starts[i] != starts[i - 1] + 1), len(starts)]
                spans += [(row[3], row[4] + starts[a], row[4] + starts[b - 1] + WINDOW) for a, b in zip(cuts, cuts[1:], strict=False)]
        return spans

    def emit(spans: list[tuple[int, int, int]]) -> pa.RecordBatch:
        columns = zip(*spans, strict=True) if spans else [()] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["key", "begin", "end"])

    for batch in portions(batches):
        spans = []
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if held and held[0][0] != row[0]:
                spans += finish(held)
                held = []
            held.append(row)
        yield emit(spans)
    yield emit(finish(held))


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of an anchor with very many surroundings, one row each with a digest."""
    for batch in portions(batches, 1 << 17):
        out = [
            (hashlib.blake2b(text[i : i + _STARTS], digest_size=16, key=anchor.to_bytes(8, "big", signed=True)).digest(), alone, key, first + i)
            for anchor, text, alone, key, first, n in zip(*(c.to_pylist() for c in batch.columns), strict=True)
            for i in range(n)
        ]
        columns = zip(*out, strict=True) if out else [()] * 4
        kinds = (pa.binary(), pa.bool_(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["window", "alone", "key", "begin"])


def repeated_spans(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Byte spans ``key, begin, end`` that repeated windows cover; spans of one text may overlap."""
    anchors = docs.mapInArrow(lean(_list_anchors), "anchor long, around long, key long, place long")
    near = Window.partitionBy("anchor").orderBy("around")
    before, after = F.lag("around").over(near), F.lead("around").over(near)
    whole = near.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    same_before, same_after = (F.coalesce(x == F.col("around"), F.lit(False)) for x in (before, after))
    anchors = anchors.select(
        "*",
        (~same_before & ~same_after).alias("alone"),
        (~same_before).alias("leads"),
        (F.first("around").over(whole) != F.last("around").over(whole)).alias("differ"),
        (before.isNotNull() | after.isNotNull()).alias("again"),
    )
    anchors = stored(spark, anchors.where("again").drop("again", "around"), "repeats")
    first = F.shiftright("place", 16)
    spans = anchors.where("not alone").select("key", first.alias("begin"), (first + F.col("place").bitwiseAND(255) + WINDOW).alias("end"))

    asked = anchors.where("differ and leads").groupBy("key").agg(F.collect_list(F.struct("anchor", "place", "alone")).alias("asked"))
    asked = stored(spark, asked, "repeats")
    around = _texts_of(docs, asked).join(asked, "key").mapInArrow(
        lean(_surroundings), "anchor long, text binary, alone boolean, key long, first long, windows long"
    )
    around = stored(spark, around, "repeats")
    many = around.groupBy("anchor").count().where(F.col("count") > SORTED_TOGETHER).select("anchor")
    few = around.join(many, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
    spans = spans.union(few.mapInArrow(lean(_sort_groups), "key long, begin long, end long"))
    windows = around.join(many, "anchor").select(around.columns).mapInArrow(lean(_single_windows), "window binary, alone boolean, key long, begin long")
    twice = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    windows = windows.where("alone").join(twice, "window").select("key", "begin", (F.col("begin") + WINDOW).alias("end"))
    return spans.union(windows)


def _texts_of(docs: DataFrame, keyed: DataFrame) -> DataFrame:
    """Texts with their keys, mostly only those whose key is in ``keyed``, for a join that moves few texts."""
    bits = docs.sparkSession.sparkContext.broadcast(id_bits(keyed.select("key")))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            keys = _keys(batch)
            batch = batch.append_column("key", pa.array(keys))
            yield batch.filter(pa.array(in_bits(bits.value, keys)))

    return docs.mapInArrow(lean(pick), StructType([*docs.schema.fields, StructField("key", LongType())]))


def _cut(data: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, int]:
    """The bytes outside all spans, and the number of separate spans."""
    edges = np.zeros(len(data) + 1, dtype=np.int64)
    np.add.at(edges, spans[:, 0], 1)
    np.add.at(edges, spans[:, 1], -1)
    covered = np.cumsum(edges[:-1]) > 0
    return data[~covered], int(np.count_nonzero(np.diff(covered.astype(np.int8), prepend=0) == 1))


def remove_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Cut every repeated passage out of all texts: ``doc_id, rest, n_bytes, n_removed, n_spans, kept``.

    ``kept`` holds the remaining bytes and ``rest`` the other columns of
    ``docs``, whatever their names.  All copies of a passage go, the first
    too.  Every row of ``docs`` gives one row; a null text has no bytes.
    """
    ship_library(spark)
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    rest = (F.struct(*others) if others else F.lit(None).cast("string")).alias("rest")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), rest)
    spans = repeated_spans(spark, docs.select("doc_id", "text")).groupBy("key").agg(F.collect_list(F.array("begin", "end")).alias("spans"))
    spans = stored(spark, spans, "repeats")
    bits = spark.sparkContext.broadcast(id_bits(spans.select("key")))

    counts = ["n_bytes", "n_removed", "n_spans"]
    kinds = StructType([docs.schema["doc_id"], docs.schema["rest"], *(StructField(c, LongType()) for c in counts), StructField("kept", BinaryType())])

    def result(batch: pa.RecordBatch, numbers: list, kept: list | pa.Array) -> pa.RecordBatch:
        columns = [batch.column("doc_id"), batch.column("rest"), *(pa.array(n, pa.int64()) for n in numbers)]
        return pa.RecordBatch.from_arrays([*columns, kept if isinstance(kept, pa.Array) else pa.array(kept, pa.binary())], kinds.names)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            batch = batch.filter(pa.array(~in_bits(bits.value, _keys(batch))))
            kept, zero = batch.column("text").cast(pa.binary()), np.zeros(len(batch), dtype=np.int64)
            yield result(batch, [pc.binary_length(kept), zero, zero], kept)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            rows, kept = [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                data = np.frombuffer(text.encode(), dtype=np.uint8)
                left, n = _cut(data, np.array(spans)) if spans else (data, 0)
                rows.append((len(data), len(data) - len(left), n))
                kept.append(left.tobytes())
            yield result(batch, list(np.array(rows, dtype=np.int64).reshape(-1, 3).T), kept)

    return docs.mapInArrow(lean(whole), kinds).union(_texts_of(docs, spans).join(spans, "key", "left").mapInArrow(lean(cut), kinds))


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what is left."""
    cleaned = remove_repeats(spark, read_table(spark, base, "documents", ("doc_id", "text")))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
