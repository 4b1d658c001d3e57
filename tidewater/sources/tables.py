"""Reading the workload's tables and raw text files.

Every reader selects only the columns it needs, so Parquet scans read just
those columns (column pruning) and filters added later reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column layout of the raw line tables (one row per text line).
LINE_COLUMNS = ("line_id", "file", "line")
# Column layout of a topic as a log reader delivers it.
TOPIC_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")

TABLE_SCHEMAS = {
    "humidity_lines": "line_id bigint, file string, line string",
    "temperature_lines": "line_id bigint, file string, line string",
    "action_lines": "line_id bigint, file string, line string",
    "purchase_lines": "line_id bigint, file string, line string",
    "text_lines": "line_id bigint, doc string, line string",
    "humidity_messages": (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int"
    ),
    "deposits": "arrival_seq bigint, user_id string, time timestamp, amount int, currency string",
    "subscription_events": (
        "arrival_seq bigint, event_id string, kind string, user_id string, time timestamp, "
        "arrival_time timestamp"
    ),
}

# Files with a byte-order mark up to which their first lines are listed in the plan instead of joined.
_FEW = 1000


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder in whatever store it names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.exists(place) and store.getFileStatus(place).isDirectory()


def read_table(spark: SparkSession, base: str, name: str, columns: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """Read table ``name`` stored as ``{base}/{name}.parquet``, keeping only ``columns``."""
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def read_text_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw text files as ``(file, line)`` rows, one per line, without any parsing.

    Line order inside a file is not kept by a distributed text scan; feeds
    that need an arrival order must carry it in the data (``line_id``).
    """
    df = spark.read.text(paths, lineSep="\n")
    return df.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``(file, line)`` rows of a folder that keeps the uncompressed text of each source in ``file={name}/``.

    Only U+000A ends a line.  Everything else stays in its line, also a
    byte-order mark that starts a text file.
    """
    lines = spark.read.schema("line string, file string").text(folder, lineSep="\n")
    place = [F.monotonically_increasing_id().alias("__place"), F.col("_metadata").alias("__from")]
    lines = lines.select(F.coalesce("file", F.lit("")).alias("file"), "line", *place)
    # Spark's reader drops such a mark.  The file is then at least two bytes longer than its lines
    # and their ends (three, but its last line may have no end).
    seen = F.sum(F.octet_length("line") + 1)
    first = F.min(F.when(F.col("__from.file_block_start") == 0, F.col("__place"))).alias("__place")
    files = lines.groupBy("__from.file_path").agg((F.max("__from.file_size") - seen).alias("lost"), first)
    marks = [r[0] for r in files.where("lost >= 2").select("__place").take(_FEW + 1)]
    if not marks:
        return lines.select("file", "line")
    if len(marks) <= _FEW:
        marked = F.col("__place").isin(marks)
    else:
        found = files.where("lost >= 2").select("__place", F.lit(True).alias("__marked"))
        lines, marked = lines.join(found, "__place", "left"), F.col("__marked").isNotNull()
    return lines.select("file", F.when(marked, F.concat(F.lit("\ufeff"), "line")).otherwise(F.col("line")).alias("line"))


def read_text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text files landing in ``folder`` as a stream of ``(file, line)`` rows."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.load(folder)
    return df.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))


def read_table_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream with a fixed ``schema``.

    ``glob`` restricts the files picked up (for example one table's file in a
    folder shared by several tables).  ``max_files_per_trigger`` bounds each
    micro-batch, which bounds the per-key work of ordered stateful operators.
    """
    reader = spark.readStream.format("parquet").schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)
