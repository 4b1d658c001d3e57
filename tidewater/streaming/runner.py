"""Running streaming jobs: exactly-once file sinks, bounded runs, end-of-input flush.

Every job writes to an output folder with its checkpoint beside it
(``{out}/data`` and ``{out}/checkpoint``).  Starting the same job again on the
same folder resumes from the checkpoint: committed input is not read again and
committed output is not written again.

``available_now=True`` processes what is there and stops, which is how a
bounded input is replayed; otherwise the job runs on a processing-time
trigger until stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StructField, StructType

DEFAULT_TRIGGER = "1 second"
MICRO_BATCH = "micro_batch"  # names the folder of each micro-batch that a job writes itself
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)  # also the watermark of a stream that saw no row


def data_path(out: str) -> str:
    return f"{out}/data"


def checkpoint_path(out: str) -> str:
    return f"{out}/checkpoint"


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_file_sink(
    df: DataFrame,
    out: str,
    available_now: bool = True,
    interval: str = DEFAULT_TRIGGER,
    output_mode: str = "append",
    partition_by: list[str] | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Write a stream to Parquet files under ``out`` with its checkpoint (exactly once)."""
    writer = (
        df.writeStream.format("parquet")
        .outputMode(output_mode)
        .option("path", data_path(out))
        .option("checkpointLocation", checkpoint_path(out))
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, interval).start()


def start_batches(
    df: DataFrame,
    out: str,
    handle: Callable[[DataFrame, int], None],
    available_now: bool = True,
    interval: str = DEFAULT_TRIGGER,
    output_mode: str = "append",
) -> StreamingQuery:
    """Hand every micro-batch to ``handle(batch_df, batch_id)``; its writes must be idempotent per id."""
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path(out))
        .foreachBatch(handle)
    )
    return _trigger(writer, available_now, interval).start()


def finish(query: StreamingQuery) -> None:
    """Wait for a bounded run to end; re-raise its failure if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def read_output(spark: SparkSession, out: str) -> DataFrame:
    """The output that a job has written so far."""
    return spark.read.parquet(data_path(out)).drop(MICRO_BATCH)


def write_batch(batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write one micro-batch to its own folder under ``path``, replacing an earlier attempt of it, and read it back."""
    folder = f"{path}/{MICRO_BATCH}={batch_id}"
    batch.write.mode("overwrite").parquet(folder)
    return batch.sparkSession.read.schema(batch.schema).parquet(folder)


# --- end of bounded input -------------------------------------------------

END_FLAG = "__end_of_input"
END_MARKERS = "end_markers"


def with_end_markers(spark: SparkSession, rows: DataFrame, out: str) -> DataFrame:
    """``rows`` plus a second stream of end-of-input markers from ``{out}/end_markers``.

    Windowed aggregations in append mode only emit a window once the
    watermark passes its end, so the last windows of a bounded input would
    wait forever.  ``mark_end_of_input`` drops one marker row whose event
    time lies just beyond the last window; put the watermark on the combined stream
    with ``watermarked``, which filters the markers out right after it, and
    the next runs emit every window that was still open.
    """
    schema = _with_flag(rows.schema)
    markers = spark.readStream.schema(schema).parquet(f"{out}/{END_MARKERS}")
    return rows.withColumn(END_FLAG, F.lit(False)).unionByName(markers)


def _with_flag(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(END_FLAG, BooleanType(), True)])


def watermarked(rows: DataFrame, time: str, delay: str) -> DataFrame:
    """Put a watermark on ``time``; end-of-input markers, when present, advance it and are then dropped.

    The filter that drops the markers names the event-time column, which
    keeps the optimizer from pushing it below the watermark (where the
    markers would vanish before the watermark saw them).
    """
    rows = rows.withWatermark(time, delay)
    if END_FLAG not in rows.columns:
        return rows
    keep = ~F.col(END_FLAG) | F.col(time).isNull()  # a marker always has a time
    return rows.where(keep).drop(END_FLAG)


def latest_event_millis(query: StreamingQuery) -> int | None:
    """The latest event time, or at least watermark, that a run saw, in epoch milliseconds; None without rows."""
    seen = [p.eventTime.get(k) for p in query.recentProgress for k in ("max", "watermark")]
    latest = max((datetime.fromisoformat(t) for t in seen if t), default=_EPOCH)
    return None if latest == _EPOCH else (latest - _EPOCH) // timedelta(milliseconds=1)


def mark_end_of_input(spark: SparkSession, schema: StructType, out: str, time: str, millis: int) -> None:
    """Write one end-of-input marker row: all nulls but the flag and ``time``, which is ``millis``."""
    fields = {f.name: None for f in schema.fields}
    marker = spark.createDataFrame([tuple(fields.values())], schema)
    marker = marker.withColumn(time, F.timestamp_millis(F.lit(millis))).withColumn(END_FLAG, F.lit(True))
    marker.coalesce(1).write.mode("append").parquet(f"{out}/{END_MARKERS}")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def prepare_end_markers(spark: SparkSession, schema: StructType, out: str) -> None:
    """Create the (empty) marker folder once, so the marker stream can start."""
    folder = f"{out}/{END_MARKERS}"
    if not _exists(spark, folder):
        spark.createDataFrame([], _with_flag(schema)).write.parquet(folder)
