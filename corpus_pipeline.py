"""A text corpus made ready for training: classified, checked by rules, freed of copies and packed.

Each stage takes the documents its predecessor kept.  Rows that share a
``doc_id`` are judged together.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.near_copies import near_copy_groups
from tidewater.llm.packing import pack_documents
from tidewater.llm.perplexity import classify_texts
from tidewater.llm.quality_rules import judge_documents
from tidewater.llm.repeats import remove_repeats
from tidewater.llm.tables import lean, portions, stored, without_ids
from tidewater.sources.tables import read_table


def _quality_labels(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "labels", ("doc_id", "quality"))


def classify(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents whose perplexity is far beyond that of trusted text."""
    verdicts = classify_texts(spark, docs, _quality_labels(spark, base))
    return without_ids(spark, docs, verdicts.where("not kept"))


def check_rules(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    verdicts = judge_documents(spark, docs, _quality_labels(spark, base))
    return without_ids(spark, docs, verdicts.where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    return without_ids(spark, docs, near_copy_groups(spark, docs).where("not kept"))


def cut_repeats(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut passages that repeat across documents out of the texts; a character cut in two goes as a whole."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            texts = pa.array([t.decode(errors="ignore") for t in batch.column("kept").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), texts, batch.column("rest")], ["doc_id", "text", "rest"])

    cleaned = remove_repeats(spark, docs)
    kinds = "doc_id long, text string, rest " + cleaned.schema["rest"].dataType.simpleString()
    cleaned = cleaned.select("doc_id", "kept", "rest").mapInArrow(lean(decode), kinds)
    columns = {c: F.col(c) if c in ("doc_id", "text") else F.col(f"rest.`{c}`") for c in docs.columns}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast("long")
    return cleaned.select(*(column.alias(name) for name, column in columns.items()))


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Place every document's tokens in sequences of one size."""
    return pack_documents(spark, docs)


STAGES = [
    ("quality classifier", classify),
    ("quality rules", check_rules),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Run all stages over the table ``documents``; each stage's result is written before the next begins."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, base), "pipeline-" + name.replace(" ", "-"))
    return docs
