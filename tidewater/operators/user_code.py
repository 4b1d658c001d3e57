"""Running caller-supplied Python code on Spark, vectorized with Arrow batches.

These are the hooks for logic that built-in expressions cannot state.  All of
them hand pandas DataFrames (Arrow batches) to the caller's code, never single
rows, and all of them keep the work partitioned:

* ``flat_map`` - stateless code, zero or more output rows per input row;
* ``rich_map`` - the same with per-task set-up and tear-down;
* ``keyed_process`` - ordered per-key code with a state it reads, updates and
  clears, on tables (sorted partitions streamed through) and streams (Spark's
  state store);
* ``rolling_reduce`` - a per-key fold emitting every intermediate value,
  parallel within a key for associative functions;
* ``window_apply`` - code over all rows of each event-time window.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewater.operators.ordinal import DEFAULT_BUCKET_WIDTH
from tidewater.session import ship_library

BatchFn = Callable[[pd.DataFrame], pd.DataFrame]


# Floating columns reach user code as pandas' nullable floats, so null and NaN stay distinct.
_NULLABLE_FLOATS = {pa.float64(): pd.Float64Dtype(), pa.float32(): pd.Float32Dtype()}


def _arrow_schema(df: DataFrame, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(df.sparkSession.createDataFrame([], schema).schema)


def _to_arrow(pdf: pd.DataFrame, schema: pa.Schema) -> pa.RecordBatch:
    """pandas rows to an Arrow batch, keeping NaN as NaN (pandas conversion would make it null)."""
    arrays = []
    for field in schema:
        col = pdf[field.name]
        if pa.types.is_floating(field.type):
            if isinstance(col.dtype, pd.api.extensions.ExtensionDtype):
                arrays.append(pa.array(col.array, type=field.type))
            else:
                arrays.append(pa.array(col.to_numpy(), type=field.type, from_pandas=False))
        else:
            arrays.append(pa.array(col, type=field.type, from_pandas=True))
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _map_batches(df: DataFrame, schema: str, run: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]) -> DataFrame:
    """``mapInArrow`` over pandas views of the batches, with NaN-safe output conversion."""
    target = _arrow_schema(df, schema)

    def arrow_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = (b.to_pandas(types_mapper=_NULLABLE_FLOATS.get) for b in batches)
        for out in run(frames):
            if out is not None and len(out):
                yield _to_arrow(out, target)

    return df.mapInArrow(arrow_run, schema)


def flat_map(df: DataFrame, fn: BatchFn, schema: str) -> DataFrame:
    """Apply ``fn`` to each Arrow batch of rows; it returns the output rows for that batch.

    Works on tables and streams alike.
    """
    ship_library(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return _map_batches(df, schema, run)


def rich_map(
    df: DataFrame,
    open_fn: Callable[[], object],
    map_fn: Callable[[object, pd.DataFrame], pd.DataFrame],
    close_fn: Callable[[object], None],
    schema: str,
) -> DataFrame:
    """Like ``flat_map`` with set-up and tear-down once per task.

    ``open_fn()`` builds a resource when a task starts, ``map_fn(resource,
    batch)`` maps each batch, and ``close_fn(resource)`` always runs when the
    task's rows are done, even after a failure.
    """
    ship_library(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = open_fn()
        try:
            for batch in batches:
                yield map_fn(resource, batch)
        finally:
            close_fn(resource)

    return _map_batches(df, schema, run)


KeyedFn = Callable[[object, pd.DataFrame, object], tuple[pd.DataFrame | None, object]]


def keyed_process(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    fn: KeyedFn,
    schema: str,
    merge: Callable[[object, object], object] | None = None,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Run ``fn(key, rows, state) -> (output, new_state)`` per key in arrival order.

    ``rows`` are consecutive rows of one key in ``order``; ``state`` is what
    the previous call for that key returned (``None`` at first, and after a
    call returned ``None`` to clear it).  State must be JSON-serialisable.

    On a table the rows are hash-partitioned by key and sorted within each
    partition, then streamed through in Arrow batches, so memory holds one
    batch and one state at a time even for a hot key.  On a stream Spark's
    state store keeps each key's state between micro-batches and checkpoints.

    ``merge(a, b)`` makes a hot key of a table parallel.  It must return the
    state after some rows that left state ``a`` and further rows that, begun
    without a state, left ``b``; either may be ``None``.  A key's rows are then
    cut into ranges of the integer column ``order[0]``, ``bucket_width`` wide,
    which pass through ``fn`` twice: once for the states they leave and once,
    from the merged state of the ranges before, for the output.  That state
    travels with each row of its range, so it should be small.
    """
    ship_library(df.sparkSession)
    order = list(order)
    if df.isStreaming:
        return _keyed_process_stream(df, key, order, fn, schema)
    if merge:
        return _keyed_process_ranges(df, key, order, fn, schema, merge, bucket_width)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = None
        for rows, new in _runs(batches, key):
            out, state = fn(rows[key].iloc[0], rows, None if new else state)
            if out is not None and len(out):
                yield out

    return _map_batches(df.repartition(key).sortWithinPartitions(key, *order), schema, run)


def _runs(batches: Iterator[pd.DataFrame], column: str) -> Iterator[tuple[pd.DataFrame, bool]]:
    """Consecutive rows with one value of ``column``, and whether that value begins with them."""
    current = object()
    for batch in batches:
        starts = batch[column].ne(batch[column].shift()).to_numpy()
        starts[0] = True
        bounds = [*batch.index[starts], len(batch)]
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            rows = batch.iloc[lo:hi].reset_index(drop=True)
            value = rows[column].iloc[0]
            new = not (_is_na(value) and _is_na(current) or value is not pd.NA and value == current)
            current = value
            yield rows, new


def _piece(key: str, bucket: Column) -> Column:
    """A text for each key and range; a null key differs from every text."""
    return F.concat_ws(":", bucket.cast("string"), F.col(key).isNull().cast("string"), F.col(key).cast("string"))


def _keyed_process_ranges(
    df: DataFrame, key: str, order: list[str], fn: KeyedFn, schema: str, merge: Callable, bucket_width: int
) -> DataFrame:
    columns, bucket = df.columns, F.expr(f"`{order[0]}` div {bucket_width}L")
    pieces = df.withColumns({"__range": bucket, "__piece": _piece(key, bucket)})

    def leave(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = last = None
        for rows, new in _runs(batches, "__piece"):
            if new and last is not None:
                yield last.assign(__state=json.dumps(state))
            last = rows[[key, "__range", "__piece"]].tail(1)
            _, state = fn(rows[key].iloc[0], rows[columns], None if new else state)
        if last is not None:
            yield last.assign(__state=json.dumps(state))

    left = f"`{key}` {df.schema[key].dataType.simpleString()}, __range bigint, __piece string, __state string"
    left = _map_batches(pieces.repartition("__piece").sortWithinPartitions("__piece", *order), left, leave)
    join_up = lambda a, b: json.dumps(merge(json.loads(a), json.loads(b)))
    merged = rolling_reduce(left, key, "__range", "__state", join_up, "string", "__merged")
    before = F.lag("__merged").over(Window.partitionBy(key).orderBy("__range"))
    begun = pieces.join(merged.select("__piece", before.alias("__start")), "__piece")

    def resume(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = None
        for rows, new in _runs(batches, "__piece"):
            if new:
                start = rows["__start"].iloc[0]
                state = None if _is_na(start) else json.loads(start)
            out, state = fn(rows[key].iloc[0], rows[columns], state)
            if out is not None and len(out):
                yield out

    return _map_batches(begun.repartition("__piece").sortWithinPartitions("__piece", *order), schema, resume)


def _is_na(x) -> bool:
    try:
        return bool(pd.isna(x))
    except (TypeError, ValueError):
        return False


def _keyed_process_stream(df: DataFrame, key: str, order: list[str], fn: KeyedFn, schema: str) -> DataFrame:
    def step(k, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        frames = [p for p in pdfs if len(p)]
        if not frames:
            return
        rows = pd.concat(frames, ignore_index=True).sort_values(order, kind="stable", ignore_index=True)
        before = json.loads(state.get[0]) if state.exists else None
        out, after = fn(k[0], rows, before)
        if after is None:
            state.remove()
        else:
            state.update((json.dumps(after),))
        if out is not None and len(out):
            yield out

    return df.groupBy(key).applyInPandasWithState(step, schema, "state string", "append", GroupStateTimeout.NoTimeout)


def rolling_reduce(
    df: DataFrame,
    key: str,
    order: str,
    value: str,
    combine: Callable[[object, object], object],
    value_type: str = "double",
    name: str = "rolled",
    associative: bool = False,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Fold ``value`` per ``key`` in ``order`` with ``combine(a, b)``, emitting the folded value at every row.

    Nulls reach ``combine`` as ``None``.  In general the rows of a key pass
    through one task in order.  Say ``associative=True`` where the function is:
    a hot key is then folded in ranges of ``order``, side by side, and what
    came before a range is combined with its values afterwards.  Returns
    ``df`` with the column ``name`` added.
    """

    def fold(_, rows: pd.DataFrame, state):
        values = [None if x is pd.NA else x for x in rows[value].tolist()]
        if state:
            values = list(accumulate(values, combine, initial=state[0]))[1:]
        else:
            values = list(accumulate(values, combine))
        return rows.assign(**{name: pd.Series(values, dtype=object)}), [values[-1]]

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name != name)
    schema += f", `{name}` {value_type}"
    if not associative:
        return keyed_process(df, key, [order], fold, schema)

    bucket = F.expr(f"`{order}` div {bucket_width}L")
    folded = keyed_process(df.withColumn("__piece", _piece(key, bucket)), "__piece", [order], fold, f"{schema}, __piece string")
    totals = folded.groupBy(key, bucket.alias("__bucket"), "__piece").agg(F.max_by(F.struct(name), order).alias("__t"))
    totals = totals.select(key, "__bucket", "__piece", F.col(f"__t.{name}").alias(value))

    def before(k, rows: pd.DataFrame, state):
        out, after = fold(k, rows, state)
        earlier = [state[0] if state else None, *out[name].tolist()[:-1]]
        flags = [bool(state), *[True] * (len(rows) - 1)]
        return rows.assign(__before=pd.Series(earlier, dtype=object), __later=flags), after

    prefix = keyed_process(totals, key, ["__bucket"], before, f"__piece string, __before {value_type}, __later boolean")

    def join_up(rows: pd.DataFrame) -> pd.DataFrame:
        plain = lambda column: [None if x is pd.NA else x for x in rows[column].tolist()]
        values = [combine(a, b) if later else b for a, b, later in zip(plain("__before"), plain(name), rows["__later"])]
        return rows.assign(**{name: pd.Series(values, dtype=object, index=rows.index)})

    return flat_map(folded.join(prefix, "__piece"), join_up, schema)


def window_apply(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    size: str,
    fn: Callable[[tuple, pd.DataFrame], pd.DataFrame],
    schema: str,
    slide: str | None = None,
    order: Sequence[str] = (),
) -> DataFrame:
    """Run ``fn(group_key, rows)`` over all rows of each (key, event-time window).

    ``group_key`` holds the key values followed by the window's start and end
    (as timestamps); ``rows`` come in the order of the columns ``order``; ``fn``
    returns any number of rows, or ``None``.  Windows are
    epoch-aligned; with ``slide`` they overlap.  An empty ``keys`` applies the
    code per window over all rows.

    Rows are hash-partitioned by key and window and sorted, then streamed
    through in Arrow batches; only the current window's rows are buffered.
    """
    ship_library(df.sparkSession)
    keys = list(keys)
    win = F.window(time, size, slide) if slide else F.window(time, size)
    framed = df.withColumn("__w", win)
    framed = framed.withColumn("__start", F.col("__w.start")).withColumn("__end", F.col("__w.end")).drop("__w")
    group = [*keys, "__start", "__end"]
    arranged = framed.repartition(*group).sortWithinPartitions(*group, *order)

    def flush(rows: list[pd.DataFrame]):
        part = pd.concat(rows, ignore_index=True) if len(rows) > 1 else rows[0].reset_index(drop=True)
        key = tuple(part[c].iloc[0] for c in group)
        return fn(key, part.drop(columns=["__start", "__end"]))

    def boundaries(batch: pd.DataFrame):
        starts = pd.Series(False, index=batch.index)
        for c in group:
            col = batch[c].astype(object).where(batch[c].notna(), "\x00")
            starts |= col.ne(col.shift())
        starts.iloc[0] = True
        return [*list(batch.index[starts.to_numpy()]), len(batch)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: list[pd.DataFrame] = []
        pending_key = None
        outputs: list[pd.DataFrame] = []
        for batch in batches:
            bounds = boundaries(batch)
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                piece = batch.iloc[lo:hi]
                tag = tuple("\x00" if pd.isna(piece[c].iloc[0]) else piece[c].iloc[0] for c in group)
                if pending and tag != pending_key:
                    outputs.append(flush(pending))
                    pending = []
                pending.append(piece)
                pending_key = tag
            outputs = [o for o in outputs if o is not None]
            if outputs:
                yield pd.concat(outputs, ignore_index=True)
                outputs = []
        if pending:
            yield flush(pending)

    return _map_batches(arranged, schema, run)
