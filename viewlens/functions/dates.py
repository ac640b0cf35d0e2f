"""Column expressions for the daily grain of the log.

A log record carries no timestamp: its day is the date in the name of the
daily file it came in, ``yyyyMMdd.json``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days that one 64-bit mask holds.
MASK_DAYS = 64

# A daily log file name: eight digits of yyyyMMdd, then ".json".
DAILY_FILE_PATTERN = r"^([0-9]{8})\.json\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_file(file_name: Column | str = "file_name") -> Column:
    """Calendar day of a daily file name, NULL when the name is not a real ``yyyyMMdd.json``.

    Never raises, so one badly named file cannot stop a job.
    """
    digits = F.regexp_extract(_col(file_name), DAILY_FILE_PATTERN, 1)
    return F.when(digits != F.lit(""), F.try_to_date(digits, "yyyyMMdd"))


def parse_compact_date(text: Column | str) -> Column:
    """``yyyyMMdd`` text to a date; NULL on bad text."""
    return F.try_to_date(_col(text), "yyyyMMdd")


def recency(report_date: Column | str, latest_date: Column | str) -> Column:
    """Days from the last viewing day to the report day; viewing on the day before gives 1."""
    return F.datediff(_col(report_date), _col(latest_date))


def day_bit(day: Column | str, start) -> Column:
    """A one-bit mask for a day of a period of at most 64 days: bit i is day ``start + i``."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.datediff(_col(day), F.lit(start)))


def days_in_mask(mask: Column | str) -> Column:
    """Number of days set in a day mask."""
    return F.bit_count(_col(mask)).cast("bigint")


def mask_blocks(period) -> list:
    """First day and length of each stretch of at most 64 days that one day mask covers."""
    return [
        (period.start + dt.timedelta(days=first), min(MASK_DAYS, period.length - first))
        for first in range(0, period.length, MASK_DAYS)
    ]


def day_masks(day: Column | str, period) -> dict[str, Column]:
    """Aggregates that mark the days of a period on which a group has a row, by mask column name."""
    masks = {}
    for i, (start, length) in enumerate(mask_blocks(period)):
        inside = _col(day).between(F.lit(start), F.lit(start + dt.timedelta(days=length - 1)))
        masks[f"_days_{i}"] = F.bit_or(F.when(inside, day_bit(day, start)))
    return masks


def days_in_masks(masks) -> Column:
    """Number of days set in several day masks; a NULL mask has none."""
    return reduce(lambda a, b: a + b, [F.coalesce(days_in_mask(m), F.lit(0)) for m in masks]).cast("bigint")


def calendar_of_mask(mask: Column | str, length: int) -> Column:
    """A string of ``length`` day flags, ``'1'`` where the day's bit is set, first day first."""
    return F.reverse(F.lpad(F.bin(F.coalesce(_col(mask), F.lit(0).cast("bigint"))), length, "0"))
