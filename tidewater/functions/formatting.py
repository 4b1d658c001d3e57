"""Column expressions that render values and records as report text.

All dates are UTC and are computed from epoch values with integer arithmetic,
so the output never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86400
_MICROS_PER_SECOND = 1_000_000
_SMALLEST = -(1 << 63)
_DAYS_PER_CYCLE = 146_097
# The first second of year 1 and the last of year 9999.
_FIRST_YEAR, _LAST_YEAR = -62_135_596_800, 253_402_300_799


def number_text(x: Column) -> Column:
    """A double as the JVM prints it: shortest form, ``58.0``, ``1.0E-4``, ``1.0E7``, ``NaN``, ``-0.0``."""
    text = x.cast("string")
    # Only long texts can have a digit too many.  The lambda keeps that rare case out of the generated code.
    return F.when(F.length(text) > 16, F.transform(F.array(text), _shortest)[0]).otherwise(text)


def _shortest(text: Column) -> Column:
    """The JVM now and then prints one digit too many (2e23 as 1.9999999999999998E23).

    Round the last digit away where the result still reads as the same number.
    """
    sign, mantissa, exponent = (F.regexp_extract(text, r"^(-?)([0-9.]+)(E.*)?$", i) for i in (1, 2, 3))
    digits = F.replace(mantissa, F.lit("."))
    tenth = F.floor((digits.try_cast("decimal(20,0)") + 5) / 10).cast("string")
    rounded = F.lpad(tenth, F.length(digits) - 1, F.lit("0"))
    whole = F.instr(mantissa, ".") - 1
    rest = F.regexp_replace(F.substring(rounded, whole + 1, F.length(rounded)), "(?<=.)0+$", "")
    shorter = F.concat(sign, F.substring(rounded, F.lit(1), whole), F.lit("."), rest, exponent)
    # 9.999999999999999E22 rounds up to the next power of ten.
    power = F.concat(sign, F.lit("1.0E"), (F.substring(exponent, 2, 5).try_cast("int") + 1).cast("string"))
    shorter = F.when((exponent != "") & (F.length(tenth) == F.length(digits)), power).otherwise(shorter)
    return F.when(shorter.try_cast("double") == text.cast("double"), shorter).otherwise(text)


def text_or_null(x: Column) -> Column:
    """Text of a value, with null written as ``null`` the way string interpolation does."""
    return F.coalesce(x.cast("string"), F.lit("null"))


def epoch_days(seconds: Column) -> Column:
    """Whole days since 1970-01-01 UTC of any 64-bit epoch-seconds value."""
    size = F.lit(_SECONDS_PER_DAY)
    return F.call_function("div", seconds, size) - (seconds % size < 0).cast("bigint")


def epoch_date_text(seconds: Column) -> Column:
    """``yyyy-MM-dd`` (UTC) of any 64-bit epoch-seconds value, also far beyond the range of dates.

    Years of more than four digits have a plus sign; years before the first
    are years of their era, as the JVM's ``yyyy`` prints them.
    """
    near = F.date_from_unix_date(epoch_days(seconds).cast("int")).cast("string")
    return F.when(seconds.between(_FIRST_YEAR, _LAST_YEAR), near).otherwise(_far_date_text(epoch_days(seconds)))


def _far_date_text(days: Column) -> Column:
    """The calendar repeats every 400 years, so the day is read off the cycle that begins in 1970."""
    day = F.pmod(days, F.lit(_DAYS_PER_CYCLE))
    date = F.date_from_unix_date(day.cast("int"))
    year = F.year(date) + 400 * F.call_function("div", days - day, F.lit(_DAYS_PER_CYCLE))
    year = F.abs(year - (year <= 0).cast("int"))
    year_text = F.when(year > 9999, F.concat(F.lit("+"), year.cast("string"))).otherwise(F.lpad(year.cast("string"), 4, "0"))
    return F.concat(year_text, F.substring(date.cast("string"), 5, 6))


def _two(x: Column) -> Column:
    return F.lpad(x.cast("string"), 2, "0")


def _clock_text(second_of_day: Column) -> Column:
    h = (second_of_day / 3600).cast("int")
    m = ((second_of_day % 3600) / 60).cast("int")
    s = (second_of_day % 60).cast("int")
    return F.concat(_two(h), F.lit(":"), _two(m), F.lit(":"), _two(s))


def epoch_datetime_text(seconds: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` (UTC, 24-hour) of an epoch-seconds value."""
    return F.concat(
        epoch_date_text(seconds), F.lit(" "), _clock_text(F.pmod(seconds, F.lit(_SECONDS_PER_DAY)))
    )


def instant_text(ts: Column) -> Column:
    """ISO-8601 UTC text of a timestamp, as ``java.time.Instant`` prints it.

    ``yyyy-MM-ddTHH:mm:ss``, then a fraction only when it is non-zero, written
    with 3 or 6 digits (the fewest that hold it exactly), then ``Z``.  Years
    before year 1 count on through year 0 into negative numbers.
    """
    micros = F.unix_micros(ts)
    of_day = F.pmod(micros, F.lit(_SECONDS_PER_DAY * _MICROS_PER_SECOND))
    day = F.call_function("div", micros - of_day, F.lit(_SECONDS_PER_DAY * _MICROS_PER_SECOND)).cast("int")
    frac = F.pmod(micros, F.lit(_MICROS_PER_SECOND))
    fraction = (
        F.when(frac == 0, F.lit(""))
        .when(frac % 1000 == 0, F.concat(F.lit("."), F.lpad((frac / 1000).cast("bigint").cast("string"), 3, "0")))
        .otherwise(F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0")))
    )
    clock = _clock_text(F.call_function("div", of_day, F.lit(_MICROS_PER_SECOND)))
    return F.concat(F.date_from_unix_date(day).cast("string"), F.lit("T"), clock, fraction, F.lit("Z"))


def epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, sub-millisecond digits truncated."""
    return F.unix_millis(ts)


def floor_to(x: Column, size: int) -> Column:
    """Largest multiple of ``size`` at or below ``x`` (epoch-aligned window start), or the smallest 64-bit number."""
    start = F.try_subtract(x, F.pmod(x, F.lit(size))).cast("bigint")
    return F.when(x.isNotNull(), F.coalesce(start, F.lit(_SMALLEST)))
