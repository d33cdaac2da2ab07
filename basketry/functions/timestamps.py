"""Sale-time repair and calendar keys as native column expressions.

Source times are wall-clock values with no zone, so everything stays in
``TIMESTAMP_NTZ``: neither the session time zone nor a daylight-saving gap
can move a sale into another slot.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date text: four-digit year, 1-2 digit month and day.
DATE_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"

# Time text: H:M or H:M:S with 1-2 digits each.
TIME_PATTERN = r"^([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,2}))?\z"

# Date and time text with one space between them: neither part can hold another.
_MOMENT_PATTERN = DATE_PATTERN.removesuffix(r"\z") + " " + TIME_PATTERN.removeprefix("^")

# Hours 24-47 belong to the next day (sales after midnight booked on the day before).
MAX_HOUR = 47


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repair_timestamp(date: Column | str, time: Column | str) -> Column:
    """Combine unpadded ``y-M-d`` and ``H:m[:s]`` text into a TIMESTAMP_NTZ.

    Hours 24-47 roll into the next day; minutes and seconds must be 0-59 (a
    second of 60 is rejected rather than carried). Anything unrepairable --
    blanks, other separators, ``PM``, impossible dates, NULL parts -- gives NULL.
    One pattern check validates the format. Nearly all sales then take Spark's
    own cast; only those that it refuses are taken apart with ``split``.
    """
    d, t = _col(date), _col(time)
    moment = F.concat(d, F.lit(" "), t)
    date_parts = F.split(d, "-")
    time_parts = F.split(t, ":")
    year, month, day = (F.get(date_parts, i).try_cast("int") for i in range(3))
    hour, minute = (F.get(time_parts, i).try_cast("int") for i in range(2))
    second = F.coalesce(F.get(time_parts, 2).try_cast("int"), F.lit(0))
    valid = (hour <= MAX_HOUR) & (minute <= 59) & (second <= 59)
    base = F.try_make_timestamp_ntz(year, month, day, hour % 24, minute, second)
    rolled = F.when(hour >= 24, base + F.expr("INTERVAL '1' DAY")).otherwise(base)
    return F.when(moment.rlike(_MOMENT_PATTERN), F.coalesce(moment.try_cast("timestamp_ntz"), F.when(valid, rolled)))


def calendar_columns(ts: Column | str) -> dict[str, Column]:
    """The six calendar keys of a sale time.

    A week is a week of the month (days 1-7 are week 1, days 29-31 week 5);
    a slot is one of eight three-hour bands, 00:00-02:59 being slot 1.
    """
    t = _col(ts)
    return {
        "tran_year": F.year(t),
        "tran_quarter": F.quarter(t),
        "tran_month": F.month(t),
        "tran_month_week": F.ceil(F.dayofmonth(t) / 7).cast("int"),
        "tran_day": F.dayofmonth(t),
        "tran_range": (F.floor(F.hour(t) / 3) + 1).cast("int"),
    }
