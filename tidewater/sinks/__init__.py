"""Writers: typed tables, labelled text folders and topic messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table at ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def labelled_lines(text: str | Column, label: str = "") -> Column:
    """``{label}> {text}`` when ``label`` is non-empty, else the text alone."""
    col = F.col(text) if isinstance(text, str) else text
    if not label:
        return col
    return F.concat(F.lit(f"{label}> "), col)


def write_text_lines(df: DataFrame, text: str, path: str, files: int | None = None, mode: str = "errorifexists") -> None:
    """Write one UTF-8 text line per row of column ``text`` into folder ``path``.

    ``files`` optionally fixes the number of output files (one per task).
    """
    out = df.select(F.col(text).alias("value"))
    if files:
        out = out.repartition(files)
    out.write.mode(mode).text(path)


def topic_records(df: DataFrame, value: str | Column) -> DataFrame:
    """Keyless topic records: ``key`` null, ``value`` the UTF-8 bytes of the text, and ``headers`` if ``df`` has them."""
    col = F.col(value) if isinstance(value, str) else value
    headers = ["headers"] if "headers" in df.columns else []
    return df.select(F.lit(None).cast("binary").alias("key"), col.cast("binary").alias("value"), *headers)


def write_topic(df: DataFrame, value: str | Column, bootstrap_servers: str, topic: str) -> None:
    """Publish keyless text messages, with their ``headers`` if any, to ``topic`` (at-least-once delivery)."""
    (
        topic_records(df, value)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
