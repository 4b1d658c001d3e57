"""As-of join: the latest earlier event of the same key for every row.

Both inputs are laid into one table and split by key and time range, so a hot
key is worked on by many tasks.  Within a range a running maximum finds the
latest event; a small table of one row for each key and range carries the
latest event of the earlier ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.ordinal import DEFAULT_BUCKET_WIDTH


def latest_before(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    time: str,
    tie: str,
    values: Sequence[str],
    name: str = "event",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``name``: a struct of ``values`` from the event with the greatest ``time`` at or before the row's.

    ``key`` and the timestamp ``time`` are columns of both inputs; between
    events of equal time the greatest ``tie`` wins.  The struct is null for a
    row without such an event, and for a row with a null key or time.
    ``bucket_width`` is the length of the time ranges in microseconds.
    """
    micros = F.unix_micros(time)
    place = {"__key": F.col(key), "__at": micros, "__bucket": F.expr(f"unix_micros(`{time}`) div {bucket_width}L")}
    known = F.col(key).isNotNull() & F.col(time).isNotNull()
    event = F.struct(micros.alias("at"), F.col(tie).alias("tie"), F.struct(*values).alias("values"))
    asked = rows.select(F.struct(*rows.columns).alias("__row"), *[c.alias(n) for n, c in place.items()])
    told = events.where(known).select(event.alias("__event"), *[c.alias(n) for n, c in place.items()])
    both = asked.unionByName(told, allowMissingColumns=True)
    part = ["__key", "__bucket"]
    so_far = Window.partitionBy(*part).orderBy("__at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    near = both.withColumn("__near", F.max("__event").over(so_far))
    # The ranges' last events come from rows that are already partitioned by key and range.
    ends = near.groupBy(*part).agg(F.max("__event").alias("__last"))
    before = Window.partitionBy("__key").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*part, F.max("__last").over(before).alias("__earlier"))
    joined = near.where(F.col("__row").isNotNull()).join(carried, part, "left")
    found = F.when(F.col("__key").isNotNull() & F.col("__at").isNotNull(), F.coalesce("__near", "__earlier"))
    return joined.select("__row.*", found["values"].alias(name))
