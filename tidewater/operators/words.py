"""Word tokens, word counts and running word counts over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.tokens import WORD_SEPARATORS, word_tokens
from tidewater.operators.ordinal import DEFAULT_BUCKET_WIDTH, arrival_ordinal


def tokenize(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("line_id",), separators: str = WORD_SEPARATORS) -> DataFrame:
    """One row per token: the ``keep`` columns, ``position`` (0-based) and ``word``."""
    return lines.select(*keep, F.posexplode(word_tokens(F.col(line), separators)).alias("position", "word"))


def word_counts(tokens: DataFrame, word: str = "word") -> DataFrame:
    """Occurrences per distinct word (partial counts are combined before the shuffle)."""
    return tokens.groupBy(word).agg(F.count(F.lit(1)).alias("count"))


def running_word_counts(
    tokens: DataFrame,
    order: tuple[str, ...] = ("line_id", "position"),
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """For every token, how many times its word occurred up to and including it."""
    counted = arrival_ordinal(tokens, ["word"], list(order), name="count", bucket_width=bucket_width)
    return counted
