"""Arrival-order positions and running maxima that stay parallel under hot keys.

A plain ``row_number()`` over ``Window.partitionBy(key)`` sends every row of a
key to one task, so one key holding a third of the rows makes one task do a
third of the work.  The operators here split each key by ranges of its order
column ("buckets") instead:

1. number rows inside each ``(key, bucket)``; ``even_width`` gives ranges of
   about a million rows;
2. take each ``(key, bucket)``'s row count from those numbers - no new
   shuffle, the rows are already partitioned that way;
3. prefix-sum the counts per key - a window over one row per key and range;
4. add the prefix to each row's number - a join on ``(key, bucket)``.

The result equals ``row_number()`` over the whole key exactly; the full data
is shuffled once, spread over all buckets of all keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width, in units of the first order column, of the ranges a key is split into.
DEFAULT_BUCKET_WIDTH = 1 << 15
ROWS_PER_BUCKET = 1 << 20


def even_width(df: DataFrame, order: str, rows: int = ROWS_PER_BUCKET) -> int:
    """The width of ranges of the integer column ``order`` that hold about ``rows`` rows each.

    Reads that column only.  Quantiles set the width, so a few values far
    away don't stretch it.  No result depends on it, only the size of tasks.
    """
    ends, n = df.agg(F.percentile_approx(order, [0.05, 0.95], 1000), F.count(order)).first()
    return min(max((ends[1] - ends[0]) * rows * 10 // (9 * n), 1), 1 << 62) if n else DEFAULT_BUCKET_WIDTH


def _bucket(order_col: str, width: int) -> Column:
    return F.expr(f"`{order_col}` div {width}L")


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    amount: Column,
    name: str,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``name``: the sum of the integer ``amount`` over each row and the rows before it with equal ``keys``.

    Rows are ordered by ``order``, whose first column must be an integer
    (an arrival sequence, line id or time); the columns together must be
    unique within a key.  Null key values form one key, as in ``groupBy``.
    """
    order = list(order)
    # A null key becomes a text and a flag, so the join below can use plain equality
    # and finds the rows already partitioned the way it needs them.
    parts = {}
    for i, key in enumerate(keys):
        parts |= {f"__key{i}": F.coalesce(F.col(key).cast("string"), F.lit("")), f"__null{i}": F.col(key).isNull()}
    bucketed = df.withColumns({**parts, "__amount": amount.cast("bigint"), "__bucket": _bucket(order[0], bucket_width)})
    group = [*parts, "__bucket"]
    so_far = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = bucketed.withColumn("__inside", F.sum("__amount").over(so_far))
    # Totals come from the summed rows, which are already partitioned by
    # (key, bucket): the input is shuffled (and computed) once for both uses.
    totals = summed.groupBy(*group).agg(F.sum("__amount").alias("__total"))
    before = Window.partitionBy(*parts).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__before"))
    joined = summed.join(offsets, group)
    return joined.select(*[c for c in df.columns if c != name], (F.col("__before") + F.col("__inside")).alias(name))


def arrival_ordinal(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str = "ordinal",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row among rows with equal ``keys`` (see ``running_sum``)."""
    return running_sum(df, keys, order, F.lit(1), name, bucket_width)


def running_max_before(
    df: DataFrame,
    value: str,
    order: str,
    name: str = "max_before",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``name``: the largest ``value`` over all rows strictly earlier in ``order``.

    Global (unkeyed) prefix maximum, computed in two phases so that no single
    task sees all rows: a per-bucket maximum, a prefix over the small bucket
    table, and a running maximum inside each bucket.  Null before the first row.
    """
    bucketed = df.withColumn("__bucket", _bucket(order, bucket_width))
    per_bucket = bucketed.groupBy("__bucket").agg(F.max(value).alias("__bucket_max"))
    earlier = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select("__bucket", F.max("__bucket_max").over(earlier).alias("__prefix_max"))
    inside = Window.partitionBy("__bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.withColumn("__local_max", F.max(value).over(inside))
    joined = local.join(prefix, "__bucket")
    return joined.withColumn(name, F.greatest("__prefix_max", "__local_max")).drop(
        "__bucket", "__prefix_max", "__local_max"
    )
