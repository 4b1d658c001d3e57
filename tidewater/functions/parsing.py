"""Strict, JVM-side parsing of comma-delimited record lines.

The feeds this library reads are positional text records with no header and
no quoting.  A line is accepted only when it has exactly the expected number
of fields and every field converts; otherwise the *whole* row becomes the
record's sentinel value, so malformed input keeps flowing downstream as a
recognisable row instead of being dropped or half-filled with nulls.

The rules, applied with built-in Spark expressions only (no Python per row):

* split on every comma, with no quoting; empty fields at the end of the line
  are discarded (so ``a,1,2,,`` has three fields but ``a,1,2, `` has four);
* every field is stripped of characters U+0000-U+0020 at both ends;
* integers are signed decimal digits with an optional leading ``+``, and must
  fit the target width (64 or 32 bits);
* decimals are plain or exponent numbers with an optional ``d``/``f``
  suffix, or exactly ``NaN`` / ``Infinity`` with an optional sign; the
  lower-case spellings ``nan`` and ``inf`` and hexadecimal forms are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters stripped from both ends of every field: U+0000 through U+0020.
_EDGE_CONTROLS = "".join(map(chr, range(0x21)))
_INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
_DECIMAL_TEXT = r"\A[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)\z"
_TYPE_SUFFIX = "fFdD"

SENTINEL_TEXT = "error reading"


def comma_fields(line: Column) -> Column:
    """Split on every comma and drop empty trailing fields (JVM ``split`` rules)."""
    return F.split(F.rtrim(line, F.lit(",")), ",", -1)


def strip_edges(text: Column) -> Column:
    """Remove characters U+0000-U+0020 from both ends."""
    return F.btrim(text, F.lit(_EDGE_CONTROLS))


def parse_long(text: Column) -> Column:
    """Signed 64-bit decimal integer, or null when the text is not one."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))


def parse_int(text: Column) -> Column:
    """Signed 32-bit decimal integer, or null when the text is not one."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Decimal or exponent number (``NaN``/``Infinity`` accepted), or null."""
    return F.when(
        text.rlike(_DECIMAL_TEXT),
        F.rtrim(text, F.lit(_TYPE_SUFFIX)).try_cast("double"),
    )


_CONVERTERS = {
    "text": lambda c: c,
    "long": parse_long,
    "int": parse_int,
    "double": parse_double,
}
_SPARK_TYPES = {"text": "string", "long": "bigint", "int": "int", "double": "double"}
_SENTINELS = {"text": SENTINEL_TEXT, "long": 0, "int": 0, "double": 0.0}


@dataclass(frozen=True)
class RecordLayout:
    """Positional layout of one record type: its name and ordered ``(field, kind)`` pairs."""

    name: str
    fields: tuple[tuple[str, str], ...]

    @property
    def field_names(self) -> list[str]:
        return [f for f, _ in self.fields]

    def sentinel(self) -> dict[str, object]:
        return {f: _SENTINELS[k] for f, k in self.fields}

    def ddl(self) -> str:
        return ", ".join(f"{f} {_SPARK_TYPES[k]}" for f, k in self.fields)


HUMIDITY = RecordLayout("HumidityReading", (("location", "text"), ("timestamp", "long"), ("humidity", "double")))
TEMPERATURE = RecordLayout(
    "TemperatureReading",
    (("location", "text"), ("timestamp", "long"), ("max", "double"), ("min", "double")),
)
USER_ACTION = RecordLayout(
    "UserAction", (("timestamp", "long"), ("action", "text"), ("userid", "text"), ("name", "text"))
)
PURCHASE = RecordLayout("PurchaseHistory", (("timestamp", "long"), ("userid", "text"), ("amount", "int")))


def parse_record(df: DataFrame, layout: RecordLayout, line: str = "line", valid: str = "valid") -> DataFrame:
    """Parse the text column ``line`` into the typed fields of ``layout``.

    Adds one column per field plus the boolean ``valid``.  Rows whose line
    fails get the layout's sentinel in every field (``valid`` false); a null
    line fails too.  All other columns are kept, the ``line`` column included.
    """
    parts = "__fields"
    staged = df.withColumn(parts, comma_fields(F.col(line)))
    converted = []
    for i, (name, kind) in enumerate(layout.fields):
        raw = strip_edges(F.try_element_at(F.col(parts), F.lit(i + 1)))
        converted.append((name, kind, _CONVERTERS[kind](raw)))
    typed = staged.select(
        "*", *[c.alias(f"__typed_{name}") for name, _, c in converted]
    )
    ok = F.size(F.col(parts)) == F.lit(len(layout.fields))
    for name, _, _ in converted:
        ok = ok & F.col(f"__typed_{name}").isNotNull()
    ok = F.coalesce(ok, F.lit(False))
    flagged = typed.withColumn(valid, ok)
    out_cols = []
    for name, kind, _ in converted:
        out_cols.append(
            F.when(F.col(valid), F.col(f"__typed_{name}"))
            .otherwise(F.lit(_SENTINELS[kind]).cast(_SPARK_TYPES[kind]))
            .alias(name)
        )
    keep = [c for c in df.columns if c not in layout.field_names]
    # The parsed fields come out of a one-row generator: filters on them then
    # stay above it instead of being pushed down into (and repeating) the parse.
    parsed = F.inline(F.array(F.struct(*out_cols, F.col(valid).alias(valid))))
    return flagged.select(*keep, parsed)


def is_sentinel(layout: RecordLayout) -> Column:
    """True where a parsed row equals the layout's sentinel exactly."""
    cond = F.lit(True)
    for name, value in layout.sentinel().items():
        cond = cond & (F.col(name) == F.lit(value))
    return F.coalesce(cond, F.lit(False))
