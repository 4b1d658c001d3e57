"""Document fingerprints: 64 signed votes of weighted term hashes, and the search for near fingerprints.

A term is a run of five words (single words in shorter texts) and weighs as
much as it occurs.  Every term votes on each bit of the fingerprint with the
same bit of its own hash.  Texts that share most terms have fingerprints that
differ in few bits, and the share of differing bits estimates the angle
between their term vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import stored
from tidewater.llm.textbytes import text_slices
from tidewater.session import ship_library
from tidewater.sources.tables import read_table

BITS = 64
TERM_WORDS = 5
RADIUS = 3
BLOCKS = 5
_LANES = np.uint64(0x0101010101010101)


def fingerprint_texts(column: pa.Array) -> np.ndarray:
    """The 64-bit fingerprint of every text; 0 for a text without words."""
    out = np.zeros(len(column), dtype=np.uint64)
    for part in text_slices(column):
        terms, rows = part.shingles(TERM_WORDS)
        sizes = np.diff(rows)
        full = np.flatnonzero(sizes)
        if not len(full):
            continue
        # Eight counters of eight bits fit one number, so votes are added up in runs of at most 255 terms.
        runs = -(-sizes[full] // 255)
        first_run = np.concatenate([[0], np.cumsum(runs)[:-1]])
        starts = np.repeat(rows[full] - 255 * first_run, runs) + 255 * np.arange(runs.sum())
        votes = np.empty((len(full), 8, 8), dtype=np.int64)
        for bit in range(8):
            sums = np.add.reduceat((terms >> np.uint64(bit)) & _LANES, starts)
            lanes = sums.view(np.uint8).reshape(-1, 8).astype(np.int64)
            votes[:, :, bit] = np.add.reduceat(lanes, first_run, axis=0)
        bits = 2 * votes.reshape(-1, BITS) > sizes[full, None]
        out[part.first + full] = np.packbits(bits, axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated cosine of two texts' term vectors, from 0 (unrelated) to 1 (equal fingerprints)."""
    return np.clip(np.cos(np.pi * np.bitwise_count(a ^ b) / BITS), 0.0, 1.0)


def _edited(text: str, following: str) -> str:
    cut = len(text) // 4
    return text[: len(text) - cut] + following[:cut]


def _place(bounds: np.ndarray):
    """Give each row the block of its id; a block's first rows also go, as guests, to the block before."""
    heads = np.concatenate([bounds[1:], bounds[:1]])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").fill_null(int(bounds[0])).to_numpy(zero_copy_only=False)
            own = np.maximum(np.searchsorted(bounds, ids, side="right") - 1, 0)
            is_head = np.flatnonzero(bounds[own] == ids)
            host = (own[is_head] - 1) % len(heads)
            table = pa.Table.from_batches([batch])
            for rows, block, guest in ((table, own, False), (table.take(pa.array(is_head)), host, True)):
                yield from (
                    rows.append_column("block", pa.array(block.astype(np.int32)))
                    .append_column("guest", pa.array(np.full(len(block), guest)))
                    .combine_chunks()
                    .to_batches()
                )

    return place


_COMPARED = "doc_id long, n_chars long, edited_sha256 string, code long, edited_code long, next_code long"


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint every text, its edited text and its neighbour; rows come by block, guests last."""
    schema = pa.schema([(n, pa.string() if n.endswith("sha256") else pa.int64()) for n in (f.split()[0] for f in _COMPARED.split(", "))])
    held = None

    def finish(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        """Compare each row with the next one; the last row only serves as a neighbour."""
        pairs = [(a, b if a[0] == b[0] else a) for a, b in zip(rows, rows[1:], strict=False) if not a[1]]
        if not pairs:
            return
        codes = fingerprint_texts(pa.array([r[3] for r in rows], pa.large_string()))
        keep = [i for i in range(len(rows) - 1) if not rows[i][1]]
        own, following = codes[keep], codes[[i + (rows[i][0] == rows[i + 1][0]) for i in keep]]
        edited = [_edited(a[3], b[3]) for a, b in pairs]
        changed = fingerprint_texts(pa.array(edited, pa.large_string()))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([a[2] for a, _ in pairs], pa.int64()),
                pa.array([len(a[3]) for a, _ in pairs], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                *(pa.array(x.view(np.int64)) for x in (own, changed, following)),
            ],
            schema=schema,
        )

    for batch in batches:
        cols = [batch.column(n).to_pylist() for n in ("block", "guest", "doc_id", "text")]
        for at in range(0, len(cols[0]), 1000):
            rows = [(b, g, d, t or "") for b, g, d, t in zip(*(c[at : at + 1000] for c in cols), strict=True)]
            rows = [held, *rows] if held else rows
            held = rows[-1]
            yield from finish(rows)
    if held and not held[1]:
        yield from finish([held, (None, True, None, "")])


def compare_with_edits(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Fingerprint every text and its edited form, whose last quarter comes from the next document's start.

    Documents follow each other by ascending ``doc_id`` (ties by text; a null
    id comes first), and the first follows the last.  The texts move once, in
    blocks of neighbouring ids; each block also gets the first document of the
    following one.  A null text counts as empty, other columns are ignored.
    """
    ship_library(spark)
    docs = docs.select("doc_id", "text")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / (4 * parts) for i in range(4 * parts)]
    bounds = docs.where("doc_id is not null").select(F.min("doc_id"), F.percentile_approx("doc_id", steps, 100 * parts)).first()
    ids = np.unique(np.array([bounds[0] or 0, *(bounds[1] or [])], dtype=np.int64))
    placed = docs.mapInArrow(_place(ids), "doc_id long, text string, block int, guest boolean")
    ordered = placed.repartition(parts, "block").sortWithinPartitions("block", "guest", F.asc_nulls_first("doc_id"), "text")
    return ordered.mapInArrow(_compare, _COMPARED)


def _count_near(radius: int):
    masks = _table_masks(BITS, BLOCKS, radius)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count near fingerprints per query; rows come by table entry, queries (``copies`` 0) first.

        A pair counts only in the first table that brings it together.
        """
        entry, asked = None, np.zeros(0, dtype=np.uint64)
        for batch in batches:
            table, key, salt, code, copies = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(5))
            code, found = code.view(np.uint64), []
            starts = np.flatnonzero(np.diff(key, prepend=~key[:1]) | np.diff(table, prepend=-1) | np.diff(salt, prepend=-1))
            for at, end in zip(starts, [*starts[1:], len(key)], strict=True):
                now, first = (table[at], key[at], salt[at]), at + np.searchsorted(copies[at:end], 1)
                asked = np.concatenate([asked, code[at:first]]) if now == entry else code[at:first]
                entry = now
                held, n = code[first:end], copies[first:end]
                for query in asked if len(held) else ():
                    apart = held ^ query
                    near = np.bitwise_count(apart) <= radius
                    for mask in masks[: table[at]]:
                        near &= (apart & mask) != 0
                    if near.any():
                        found.append((query, n[near].sum()))
            codes, sums = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(codes, dtype=np.uint64).view(np.int64)), pa.array(sums, pa.int64())], ["code", "near"]
            )

    return count


def _table_masks(bits: int, blocks: int, radius: int) -> list[np.uint64]:
    """The bits that each permuted table compares: any ``blocks - radius`` blocks."""
    edges = [bits * i // blocks for i in range(blocks + 1)]
    block = [((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in range(blocks)]
    return [np.uint64(sum(block[i] for i in kept)) for kept in combinations(range(blocks), blocks - radius)]


def count_near_fingerprints(queries: DataFrame, index: DataFrame, radius: int = RADIUS, spread: int = 8) -> DataFrame:
    """For each ``code`` of ``queries``, the number of ``index`` rows within ``radius`` differing bits.

    With more blocks than differing bits, some ``BLOCKS - radius`` blocks are
    equal, so looking the code up in one table per choice of equal blocks finds
    every near fingerprint.  Equal fingerprints travel once with their count;
    each table entry is spread over ``spread`` groups, so that a very common
    key doesn't meet in one task.  Returns ``code, near``.
    """
    masks = [int(m.view(np.int64)) for m in _table_masks(BITS, BLOCKS, radius)]
    tables = F.explode(F.array(*(F.struct(F.lit(i).alias("block_table"), F.lit(m).alias("mask")) for i, m in enumerate(masks)))).alias("t")
    keyed = lambda df, salt: df.select("*", tables).select(
        *df.columns, "t.block_table", F.col("code").bitwiseAND(F.col("t.mask")).alias("block_key"), salt.alias("salt")
    )
    index = index.where("code is not null").groupBy("code").agg(F.count("*").alias("copies"))
    index = keyed(index, F.pmod(F.xxhash64("code"), F.lit(spread)).cast("int"))
    queries = keyed(queries.where("code is not null").select("code").distinct(), F.lit(0)).drop("salt")
    queries = queries.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    by = ["block_table", "block_key", "salt"]
    index = index.join(queries.select(*by).distinct(), by, "left_semi")
    columns = [*by, "code", "copies"]
    entries = index.select(columns).union(queries.withColumn("copies", F.lit(0)).select(columns))
    near = entries.repartition(*by).sortWithinPartitions(*by, "copies").mapInArrow(_count_near(radius), "code long, near long")
    return near.groupBy("code").agg(F.sum("near").alias("near"))


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, and how alike they and the next documents are.

    ``near_documents`` counts the documents whose fingerprint differs in at
    most three bits, itself included; it is filled for every hundredth id.
    """
    compared = stored(spark, compare_with_edits(spark, read_table(spark, base, "documents", ("doc_id", "text"))), "fingerprints")
    asked = compared.where("doc_id % 100 = 0")
    near = count_near_fingerprints(asked, compared)
    alike = lambda other: F.greatest(F.lit(0.0), F.cos(F.lit(np.pi / BITS) * F.bit_count(F.col("code").bitwiseXOR(F.col(other)))))
    text = lambda code: F.lower(F.lpad(F.hex(code), 16, "0"))
    asked = asked.select("doc_id", "code").distinct().join(near, "code").select("doc_id", F.col("near").alias("near_documents"))
    return compared.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        text("code").alias("fingerprint"),
        text("edited_code").alias("edited_fingerprint"),
        alike("edited_code").alias("near_edited"),
        alike("next_code").alias("near_next"),
    ).join(asked, "doc_id", "left")
