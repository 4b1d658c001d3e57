"""Per-key lists in arrival order: resetting histories and count windows.

Both operators number each key's rows in arrival order (see ``ordinal``) and
then cut the key into fixed-size blocks of that number.  From then on a
block is the unit of work, so a hot key is spread over many blocks and many
tasks, and no list ever holds more than one block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.ordinal import DEFAULT_BUCKET_WIDTH, arrival_ordinal

LEVEL_ABOVE = "AboveAverage"
LEVEL_EQUAL = "Average"
LEVEL_BELOW = "BelowAverage"


def resetting_history(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    items: dict[str, Column],
    reset_after: int = 11,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """For every row, the list of its key's items since the list was last cleared.

    Reading ``k`` of a key (1-based, in ``order``) belongs to block
    ``(k - 1) div reset_after``; its history holds that block's items up to
    and including ``k``.  Lengths therefore run 1 .. ``reset_after`` and then
    start again at 1.  ``items`` maps output column names to item expressions;
    each becomes an array column.  Adds ``ordinal`` and ``block``.
    """
    numbered = arrival_ordinal(df, [key], order, bucket_width=bucket_width)
    numbered = numbered.withColumn("block", F.floor((F.col("ordinal") - 1) / F.lit(reset_after)).cast("bigint"))
    so_far = (
        Window.partitionBy(key, "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Items are worked out once per row, ahead of the window.
    numbered = numbered.withColumns({f"__{name}": expr for name, expr in items.items()})
    lists = [F.collect_list(f"__{name}").over(so_far).alias(name) for name in items]
    return numbered.select("*", *lists).drop(*[f"__{name}" for name in items])


def history_snapshot(
    df: DataFrame,
    key: str,
    order: str,
    item: Column,
    reset_after: int = 11,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """The state of each key's resetting history after all rows.

    One row per key: ``readings`` (its row count n), ``history`` (items of
    rows ``reset_after * floor(n / reset_after) + 1`` .. n in order, possibly
    empty) and ``last_<order>`` (the order value of its last row).
    """
    numbered = arrival_ordinal(df, [key], [order], bucket_width=bucket_width)
    block = F.expr(f"(ordinal - 1) div {reset_after}").alias("block")
    blocks = numbered.groupBy(key, block).agg(
        F.max("ordinal").alias("readings"),
        F.max(order).alias("last"),
        F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), item.alias("v")))).alias("items"),
    )
    # Partial maxima leave one block per key and task before the rows move.
    latest = blocks.groupBy(key).agg(F.max_by(F.struct("readings", "last", "items"), "block").alias("b"))
    items = F.when(F.col("b.readings") % reset_after == 0, F.slice("b.items", 1, 0)).otherwise(F.col("b.items"))
    return latest.select(
        key,
        "b.readings",
        F.transform(items, lambda s: s["v"]).alias("history"),
        F.col("b.last").alias(f"last_{order}"),
    )


def count_windows(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    fields: dict[str, Column],
    size: int = 5,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Cut each key's rows, in arrival order, into consecutive runs of ``size``.

    One row per complete run: ``key``, ``run`` (1-based) and, for every entry
    of ``fields``, an array of that expression over the run's rows in order.
    An incomplete last run yields nothing.
    """
    numbered = arrival_ordinal(df, [key], order, bucket_width=bucket_width)
    numbered = numbered.withColumn("run", (F.floor((F.col("ordinal") - 1) / F.lit(size)) + 1).cast("bigint"))
    packed = F.struct(*[F.col(o).alias(f"__o{i}") for i, o in enumerate(order)], *[e.alias(n) for n, e in fields.items()])
    runs = numbered.groupBy(key, "run").agg(F.array_sort(F.collect_list(packed)).alias("__rows"))
    complete = runs.where(F.size("__rows") == size)
    return complete.select(key, "run", *[F.transform("__rows", _field_getter(n)).alias(n) for n in fields])


def _field_getter(name: str):
    return lambda row: row[name]


def level_of(last: Column, mean: Column) -> Column:
    """Compare a run's last value with its mean; NaN on either side reads as below."""
    comparable = ~(F.isnan(last) | F.isnan(mean))
    return (
        F.when(comparable & (last > mean), F.lit(LEVEL_ABOVE))
        .when(comparable & (last == mean), F.lit(LEVEL_EQUAL))
        .otherwise(F.lit(LEVEL_BELOW))
    )


def in_order_mean(values: Column, size: int) -> Column:
    """Double sum of ``values`` added left to right, divided by ``size``."""
    total = F.aggregate(values, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    return total / F.lit(float(size))
