"""Small helpers that several corpus operations share."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import run_folder

ID_BITS = 26
Batches = Iterator[pa.RecordBatch]
_HELD: dict[str, object] = {}


def held(name: str, build: Callable[[], object]) -> object:
    """What ``build`` made for ``name`` in this worker process.

    Workers serve one task after another; only the latest such object is
    kept, so those of earlier jobs don't add up.
    """
    if name not in _HELD:
        _forget()
        _HELD[name] = build()
    return _HELD[name]


def lean(work: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """``work`` over a task's batches in a worker that keeps no memory before or after it.

    Freed memory goes back to the system, as the executor's other processes need it.
    """

    def run(batches: Batches) -> Batches:
        _forget()
        try:
            yield from work(batches)
        finally:
            _forget()

    return run


def portions(batches: Batches, size: int = 1 << 19) -> Batches:
    """The batches' rows in batches of about ``size`` bytes.

    Rows take many times their size as Python objects, so only a few should be such objects at once.
    """
    for batch in batches:
        rows = max(1, len(batch) * size // max(1, batch.nbytes))
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)


def _forget() -> None:
    _HELD.clear()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (trim := getattr(ctypes.CDLL(None), "malloc_trim", None)):
        trim(0)


def stored(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the cluster's shared folder and read it back.

    The stored table is computed once, may be read many times and outlives
    the executors that wrote it.
    """
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_bits(ids: DataFrame) -> np.ndarray:
    """A bit for every number in the only column, modulo ``2**ID_BITS``: 8 MB however many there are.

    With it tasks can leave out most rows that a later join would drop.
    """
    place = F.pmod(ids.columns[0], F.lit(1 << ID_BITS)) + 1  # buckets and their bits count from 1
    bucket, bit = F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place)
    bits = np.zeros((1 << ID_BITS) // 8, dtype=np.uint8)
    for n, part in ids.groupBy(bucket).agg(F.bitmap_construct_agg(bit)).collect():
        bits[4096 * (n - 1) : 4096 * n] = np.frombuffer(part, dtype=np.uint8)
    return bits


def in_bits(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which ids have their bit set."""
    place = ids % (1 << ID_BITS)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def without_ids(spark: SparkSession, docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` isn't in ``ids``; rows with a null id stay.

    Only rows that may be in ``ids`` take part in the join, so most texts
    stay where they are read.
    """
    ids = stored(spark, ids.select("doc_id").where("doc_id is not null").distinct(), "ids")
    bits = spark.sparkContext.broadcast(id_bits(ids))

    def pick(listed: bool):
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                column = batch.column("doc_id")
                found = in_bits(bits.value, column.fill_null(0).to_numpy(zero_copy_only=False)) & column.is_valid().to_numpy(zero_copy_only=False)
                yield batch.filter(pa.array(found == listed))

        return docs.mapInArrow(lean(rows), docs.schema)

    return pick(False).union(pick(True).join(ids, "doc_id", "left_anti").select(docs.columns))
