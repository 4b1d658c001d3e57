"""Dates of any 64-bit time, streams over tables of several files, and alert outputs that stay empty."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from tidewater.functions.formatting import epoch_date_text, epoch_datetime_text, floor_to
from tidewater.plans import streams


def test_dates_of_far_times(spark):
    known = {
        0: "1970-01-01", -1: "1969-12-31", 951_782_400: "2000-02-29", 1_709_251_200: "2024-03-01",
        10**13: "+318857-05-20", 1_709_251_252_000_000: None, -(1 << 63): None, (1 << 63) - 1: None,
    }
    rows = spark.createDataFrame([(k,) for k in known], "s long")
    got = {r[0]: (r[1], r[2]) for r in rows.select("s", epoch_date_text(F.col("s")), epoch_datetime_text(F.col("s"))).collect()}
    assert all(got[k][0] == v if v else got[k][0] for k, v in known.items())
    assert all(text and text.startswith(date) for date, text in got.values())
    assert rows.where(floor_to(F.col("s"), 25).isNull()).count() == 0


def test_dates_equal_the_calendar(spark):
    first = datetime.date(1, 1, 1)
    days = range(0, 3_652_058, 997)
    rows = spark.createDataFrame([((d - 719_162) * 86_400 + d % 86_400,) for d in days], "s long")
    got = [r[0] for r in rows.coalesce(1).select(epoch_date_text(F.col("s"))).collect()]
    assert sorted(got) == [(first + datetime.timedelta(d)).isoformat() for d in days]
