"""Keyed state that a stream job carries from one micro-batch to the next as a small table.

A micro-batch is an ordinary table, so the ordered operators of
``tidewater.operators`` work on it in parallel, a hot key included.  What they
need to know of earlier rows is little: how many rows a key had, and the rows
of its unfinished block.  That is kept in a ``KeyedTable`` beside the output.

Earlier rows must arrive in earlier micro-batches, or in the same one: files
or topic offsets have to be delivered in arrival order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.keyed_lists import history_snapshot
from tidewater.operators.ordinal import arrival_ordinal, even_width
from tidewater.streaming.runner import DEFAULT_TRIGGER, MICRO_BATCH, data_path, start_batches, write_batch

#: Micro-batches whose updates are kept apart before they are merged.
GENERATION = 16


def _latest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = F.struct(*[c for c in rows.columns if c not in keys])
    return rows.groupBy(*keys).agg(F.max_by(values, MICRO_BATCH).alias("__row")).select(*keys, "__row.*")


class KeyedTable:
    """The latest row of every key, written by the micro-batches of one stream job under ``path``.

    Each micro-batch adds the rows it changed.  After ``GENERATION`` of them,
    the latest rows are merged into a base table for the next generation.
    Two sets of folders take turns, so the files grow with the number of
    keys and not of micro-batches, and a replayed micro-batch still finds all
    that was there before its first attempt.
    """

    def __init__(self, path: str, keys: Sequence[str], schema: str) -> None:
        self.path, self.keys = path, list(keys)
        self.schema = f"{schema}, {MICRO_BATCH} bigint"

    def _folders(self, generation: int, updates: int) -> list[str]:
        turn = f"{self.path}/turn-{generation % 2}"
        return [f"{turn}/base"] * (generation > 0) + [f"{turn}/update-{n}" for n in range(updates)]

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows as they were when micro-batch ``batch_id`` began."""
        folders = self._folders(*divmod(batch_id, GENERATION))
        rows = spark.read.schema(self.schema).parquet(*folders) if folders else spark.createDataFrame([], self.schema)
        return _latest(rows, self.keys).drop(MICRO_BATCH)

    def update(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows that micro-batch ``batch_id`` changed; a second attempt replaces the first."""
        spark, (generation, place) = rows.sparkSession, divmod(batch_id, GENERATION)
        changed = rows.withColumn(MICRO_BATCH, F.lit(batch_id).cast("bigint"))
        changed.write.mode("overwrite").parquet(self._folders(generation, place + 1)[-1])
        if place == GENERATION - 1:
            merged = _latest(spark.read.schema(self.schema).parquet(*self._folders(generation, GENERATION)), self.keys)
            merged.write.mode("overwrite").parquet(self._folders(generation + 1, 0)[0])


def _add_earlier(rows: DataFrame, name: str, key: str, earlier: DataFrame) -> DataFrame:
    """Add to the number ``name`` what ``earlier`` (columns ``key``, ``done``) has for the row's key."""
    known = earlier.select(F.col(key).alias("__key"), F.col("done").alias("__done"))
    joined = rows.join(known, F.col(key).eqNullSafe(F.col("__key")), "left")
    return joined.withColumn(name, F.col(name) + F.coalesce("__done", F.lit(0))).drop("__key", "__done")


def start_running_count(
    rows: DataFrame,
    out: str,
    key: str,
    order: Sequence[str],
    extra: dict[str, Column] | None = None,
    available_now: bool = True,
    interval: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Number every row among the rows of its ``key`` so far, in column ``count``, and write the rows.

    The rows of a micro-batch are numbered in ranges of the first order
    column side by side; the key's earlier total comes from the carried table.
    ``extra`` columns may be worked out from the numbered rows.
    """
    totals = KeyedTable(f"{out}/totals", [key], f"`{key}` {rows.schema[key].dataType.simpleString()}, done bigint")

    def handle(batch: DataFrame, batch_id: int) -> None:
        numbered = arrival_ordinal(batch, [key], order, "count", even_width(batch, order[0]))
        counted = _add_earlier(numbered, "count", key, totals.before(batch.sparkSession, batch_id))
        written = write_batch(counted.withColumns(extra or {}), data_path(out), batch_id)
        totals.update(written.groupBy(key).agg(F.max("count").alias("done")), batch_id)

    return start_batches(rows, out, handle, available_now, interval)


def start_blocks(
    rows: DataFrame,
    out: str,
    key: str,
    order: str,
    size: int,
    build: Callable[[DataFrame, int], DataFrame],
    run: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Cut each key's rows into blocks of ``size`` and write ``build(rows, bucket_width)`` of every micro-batch.

    The rows given to ``build`` are those of the micro-batch and those of the
    block that each of its keys had left unfinished, so that every key begins
    with a new block.  The boolean column ``fresh`` tells them apart.  If
    ``build`` numbers the blocks in column ``run``, earlier blocks are added.
    """
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    items = ", ".join(f"`{name}`: {kind}" for name, kind in kinds.items())
    blocks = KeyedTable(f"{out}/open_blocks", [key], f"`{key}` {kinds[key]}, done bigint, items array<struct<{items}>>")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            earlier = blocks.before(batch.sparkSession, batch_id)
            touched = batch.select(F.col(key).alias("__key")).distinct()
            earlier = earlier.join(touched, F.col(key).eqNullSafe(F.col("__key")), "left_semi")
            unfinished = earlier.select(F.inline("items")).withColumn("fresh", F.lit(False))
            whole = batch.withColumn("fresh", F.lit(True)).unionByName(unfinished)
            width = even_width(whole, order)
            result = build(whole, width)
            write_batch(_add_earlier(result, run, key, earlier) if run else result, data_path(out), batch_id)
            row = F.struct(*[F.col(name) for name in kinds])
            after = history_snapshot(whole, key, order, row, size, width)
            after = after.select(key, F.expr(f"readings div {size}").alias("done"), F.col("history").alias("items"))
            blocks.update(_add_earlier(after, "done", key, earlier), batch_id)
        finally:
            batch.unpersist()

    return start_batches(rows, out, handle, available_now)


def start_latest(rows: DataFrame, out: str, keys: Sequence[str], available_now: bool = True) -> StreamingQuery:
    """Run an aggregation in update mode and keep the latest row of every key; ``latest_rows`` reads them."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return start_batches(rows, out, KeyedTable(f"{out}/latest", keys, schema).update, available_now, output_mode="update")


def latest_rows(spark: SparkSession, out: str, keys: Sequence[str]) -> DataFrame:
    """What ``start_latest`` has stored so far.  Rows in outdated folders never win against later ones."""
    rows = spark.read.option("recursiveFileLookup", True).parquet(f"{out}/latest")
    return _latest(rows, keys).drop(MICRO_BATCH)
