"""Jobs over plain-text documents: tokens, word counts, running word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.ordinal import ROWS_PER_BUCKET, even_width
from tidewater.operators.words import running_word_counts, tokenize, word_counts
from tidewater.sources.tables import read_table

# About how many words a line has; it only sets the size of tasks.
WORDS_PER_LINE = 16


def text_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "text_lines", ("line_id", "line"))


def word_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Every line split into lower-cased word tokens, one row per token."""
    return tokenize(text_lines(spark, base))


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each lower-cased word over all lines."""
    return word_counts(tokenize(text_lines(spark, base)))


def running_word_count(spark: SparkSession, base: str) -> DataFrame:
    """For every token in reading order, its word's count so far."""
    lines = text_lines(spark, base)
    counted = running_word_counts(tokenize(lines), bucket_width=even_width(lines, "line_id", ROWS_PER_BUCKET // WORDS_PER_LINE))
    return counted.select("line_id", "position", "word", "count")


def text_search_index(spark: SparkSession, base: str) -> DataFrame:
    """For every word the documents that hold it, with its count, first line and TF-IDF weight.

    A word in every document weighs nothing.
    """
    lines = read_table(spark, base, "text_lines", ("line_id", "doc", "line"))
    total = lines.select("doc").distinct().count()
    found = tokenize(lines, keep=("line_id", "doc")).where("word <> ''").groupBy("word", "doc").agg(
        F.count(F.lit(1)).alias("occurrences"), F.min("line_id").alias("first_line_id")
    )
    spread = found.groupBy("word").agg(F.count(F.lit(1)).alias("documents"))
    weight = F.col("occurrences") * F.ln(F.lit(float(total)) / F.col("documents"))
    return found.join(spread, "word").select("word", "doc", "occurrences", "first_line_id", "documents", weight.alias("weight"))


# The same jobs in SQL over a view named after the table, for cross-checks.
WORD_COUNT_SQL = (
    "WITH t AS (SELECT lower(line) AS low, string_split_regex(lower(line), '[^A-Za-z0-9_]+') AS parts "
    "FROM text_lines), "
    "u AS (SELECT low, CASE WHEN low = '' THEN [''] WHEN parts[len(parts)] = '' THEN parts[1:len(parts) - 1] "
    "ELSE parts END AS p1 FROM t), "
    "v AS (SELECT CASE WHEN low <> '' AND len(p1) = 1 AND p1[1] = '' THEN []::VARCHAR[] ELSE p1 END AS toks FROM u) "
    "SELECT word, count(*) AS count FROM (SELECT unnest(toks) AS word FROM v) w GROUP BY word"
)
TEXT_SEARCH_INDEX_SQL = (
    "WITH t AS (SELECT doc, line_id, unnest(string_split_regex(lower(line), '[^A-Za-z0-9_]+')) AS word FROM text_lines), "
    "f AS (SELECT word, doc, count(*) AS occurrences, min(line_id) AS first_line_id FROM t WHERE word <> '' GROUP BY word, doc) "
    "SELECT *, count(*) OVER (PARTITION BY word) AS documents, "
    "occurrences * ln((SELECT count(DISTINCT doc) FROM text_lines)::DOUBLE / count(*) OVER (PARTITION BY word)) AS weight FROM f"
)
