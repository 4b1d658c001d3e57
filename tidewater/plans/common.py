"""Shared pieces of the ready-made jobs: parsed feeds and written outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.functions.parsing import HUMIDITY, PURCHASE, TEMPERATURE, USER_ACTION, RecordLayout, parse_record
from tidewater.session import run_folder
from tidewater.sinks import write_table
from tidewater.sources.tables import LINE_COLUMNS, read_table


def parsed_lines(spark: SparkSession, base: str, table: str, layout: RecordLayout) -> DataFrame:
    """``line_id``, the layout's typed fields (sentinel on failure) and ``valid``."""
    lines = read_table(spark, base, table, ("line_id", "line"))
    return parse_record(lines, layout).drop("line")


def humidity_readings(spark: SparkSession, base: str) -> DataFrame:
    return parsed_lines(spark, base, "humidity_lines", HUMIDITY)


def temperature_readings(spark: SparkSession, base: str) -> DataFrame:
    return parsed_lines(spark, base, "temperature_lines", TEMPERATURE)


def user_actions(spark: SparkSession, base: str) -> DataFrame:
    return parsed_lines(spark, base, "action_lines", USER_ACTION)


def purchases(spark: SparkSession, base: str) -> DataFrame:
    return parsed_lines(spark, base, "purchase_lines", PURCHASE)


def raw_lines(spark: SparkSession, base: str, table: str) -> DataFrame:
    return read_table(spark, base, table, LINE_COLUMNS)


def written(spark: SparkSession, df: DataFrame, job: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder for ``job`` and return the written table."""
    path = run_folder(spark, job)
    write_table(df, path, partition_by=partition_by)
    return spark.read.parquet(path)


# --- SQL statements of the same jobs, for cross-checking with other engines ---

_SQL_TRIM = r"'^[\x00-\x20]+|[\x00-\x20]+$'"
_SQL_INTEGER = r"'[+-]?[0-9]+'"
_SQL_DECIMAL = r"'[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)'"
_SQL_SENTINEL = {"text": "'error reading'", "long": "0::BIGINT", "int": "0::INTEGER", "double": "0.0::DOUBLE"}


def _sql_typed(field: str, kind: str) -> str:
    if kind == "text":
        return field
    if kind in ("long", "int"):
        target = "BIGINT" if kind == "long" else "INTEGER"
        return f"CASE WHEN regexp_full_match({field}, {_SQL_INTEGER}) THEN TRY_CAST({field} AS {target}) END"
    return (
        f"CASE WHEN regexp_full_match({field}, {_SQL_DECIMAL}) "
        f"THEN TRY_CAST(regexp_replace({field}, '[fFdD]$', '') AS DOUBLE) END"
    )


def parsed_lines_sql(table: str, layout: RecordLayout) -> str:
    """DuckDB SELECT giving ``line_id, file, line``, the layout's fields (sentinel on failure) and ``valid``."""
    n = len(layout.fields)
    stripped = ", ".join(
        f"regexp_replace(parts[{i + 1}], {_SQL_TRIM}, '', 'g') AS f_{name}" for i, (name, _) in enumerate(layout.fields)
    )
    typed = ", ".join(f"{_sql_typed('f_' + name, kind)} AS t_{name}" for name, kind in layout.fields)
    checks = " AND ".join(f"t_{name} IS NOT NULL" for name, _ in layout.fields)
    out = ", ".join(
        f"CASE WHEN valid THEN t_{name} ELSE {_SQL_SENTINEL[kind]} END AS {name}" for name, kind in layout.fields
    )
    return (
        f"SELECT line_id, file, line, {out}, valid FROM ("
        f"SELECT *, coalesce(len(parts) = {n} AND {checks}, false) AS valid FROM ("
        f"SELECT *, {typed} FROM ("
        f"SELECT *, {stripped} FROM ("
        f"SELECT line_id, file, line, string_split(regexp_replace(line, ',+$', ''), ',') AS parts FROM {table}"
        ") s0) s1) s2) s3"
    )


def sql_floor_to(x: str, size: int) -> str:
    """SQL for the largest multiple of ``size`` at or below ``x``."""
    return f"({x} - ((({x}) % {size}) + {size}) % {size})"
