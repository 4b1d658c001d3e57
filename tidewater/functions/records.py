"""One-line report records for each record type, as column expressions.

The layouts are fixed report formats; spacing matters:

* ``HumidityReading({location}, {date}, {humidity})``
* ``TemperatureReading({location},{date},{max},{min})``
* ``UserAction({date}, {action}, {userid}, {name})``
* ``PurchaseHistory({datetime}, {userid}, {amount})``
* ``Deposit({user_id},{instant},{amount},{currency})``
* ``{kind}({user_id},{instant},{event_id})`` for subscription events
* ``LocalSummary({location},{description})``

``{date}`` is ``yyyy-MM-dd`` and ``{datetime}`` ``yyyy-MM-dd HH:mm:ss`` of an
epoch-seconds value in UTC; ``{instant}`` is ISO-8601 UTC; numbers print as
the JVM prints doubles; nulls print as ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.formatting import (
    epoch_date_text,
    epoch_datetime_text,
    instant_text,
    number_text,
    text_or_null,
)


def _c(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def humidity_record(location="location", timestamp="timestamp", humidity="humidity") -> Column:
    return F.concat(
        F.lit("HumidityReading("), text_or_null(_c(location)), F.lit(", "),
        epoch_date_text(_c(timestamp)), F.lit(", "), number_text(_c(humidity)), F.lit(")"),
    )


def temperature_record(location="location", timestamp="timestamp", high="max", low="min") -> Column:
    return F.concat(
        F.lit("TemperatureReading("), text_or_null(_c(location)), F.lit(","),
        epoch_date_text(_c(timestamp)), F.lit(","), number_text(_c(high)), F.lit(","),
        number_text(_c(low)), F.lit(")"),
    )


def user_action_record(timestamp="timestamp", action="action", userid="userid", name="name") -> Column:
    return F.concat(
        F.lit("UserAction("), epoch_date_text(_c(timestamp)), F.lit(", "), text_or_null(_c(action)),
        F.lit(", "), text_or_null(_c(userid)), F.lit(", "), text_or_null(_c(name)), F.lit(")"),
    )


def purchase_record(timestamp="timestamp", userid="userid", amount="amount") -> Column:
    return F.concat(
        F.lit("PurchaseHistory("), epoch_datetime_text(_c(timestamp)), F.lit(", "),
        text_or_null(_c(userid)), F.lit(", "), text_or_null(_c(amount)), F.lit(")"),
    )


def deposit_record(user_id="user_id", time="time", amount="amount", currency="currency") -> Column:
    return F.concat(
        F.lit("Deposit("), text_or_null(_c(user_id)), F.lit(","), instant_text(_c(time)), F.lit(","),
        text_or_null(_c(amount)), F.lit(","), text_or_null(_c(currency)), F.lit(")"),
    )


def subscription_record(kind="kind", user_id="user_id", time="time", event_id="event_id") -> Column:
    return F.concat(
        text_or_null(_c(kind)), F.lit("("), text_or_null(_c(user_id)), F.lit(","),
        instant_text(_c(time)), F.lit(","), text_or_null(_c(event_id)), F.lit(")"),
    )


def local_summary_record(location="location", description="description") -> Column:
    return F.concat(
        F.lit("LocalSummary("), text_or_null(_c(location)), F.lit(","),
        text_or_null(_c(description)), F.lit(")"),
    )


def humidity_description(timestamp="timestamp", humidity="humidity") -> Column:
    """``Humidity on {date} is {humidity}``."""
    return F.concat(
        F.lit("Humidity on "), epoch_date_text(_c(timestamp)), F.lit(" is "), number_text(_c(humidity))
    )


def temperature_description(timestamp="timestamp", high="max", low="min") -> Column:
    """``Highest and lowest temperature on {date} are {max} and {min}``."""
    return F.concat(
        F.lit("Highest and lowest temperature on "), epoch_date_text(_c(timestamp)), F.lit(" are "),
        number_text(_c(high)), F.lit(" and "), number_text(_c(low)),
    )


def topic_message_text(location="location", timestamp="timestamp", humidity="humidity") -> Column:
    """``{location}, {timestamp}, {humidity}``: the keyless topic message of a reading."""
    return F.concat(
        text_or_null(_c(location)), F.lit(", "), text_or_null(_c(timestamp)), F.lit(", "),
        number_text(_c(humidity)),
    )
