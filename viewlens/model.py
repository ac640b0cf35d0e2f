"""Schemas of the viewing log and the content taxonomy of the service.

Set-top boxes report, per subscriber contract, how long something was watched
in which application.  The application code decides the content category.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Category:
    """One content category of the service's code table."""

    label: str
    column: str
    type_name: str
    app_codes: tuple[str, ...]


# The service's fixed code table: short label, duration column, long label and
# the application codes of each content category.  Matching is exact text.
# The order is the tie-break priority: TV, then Movie, Relax, Child, Sport.
TAXONOMY: tuple[Category, ...] = (
    Category("TV", "TVDuration", "Truyền Hình", ("CHANNEL", "KPLUS", "KPlus")),
    Category("Movie", "MovieDuration", "Phim Truyện", ("VOD", "FIMS")),
    Category("Relax", "RelaxDuration", "Giải Trí", ("RELAX",)),
    Category("Child", "ChildDuration", "Thiếu Nhi", ("CHILD",)),
    Category("Sport", "SportDuration", "Thể Thao", ("SPORT",)),
)

# Long label given to a record whose application code is not in the table.
ERROR_TYPE = "Error"

# Every application code the table knows.
KNOWN_APP_CODES: tuple[str, ...] = tuple(code for c in TAXONOMY for code in c.app_codes)

# Placeholder contract of boxes without a subscriber.
PLACEHOLDER_CONTRACT = "0"

# Seconds in a day: a daily watch time above this is impossible for one box.
SECONDS_PER_DAY = 86400

DURATION_COLUMNS: tuple[str, ...] = tuple(c.column for c in TAXONOMY)

# Column order of the daily summary: categories sorted by their long label.
DAILY_SUMMARY_COLUMNS: tuple[str, ...] = (
    "Contract",
    "RelaxDuration",
    "MovieDuration",
    "ChildDuration",
    "SportDuration",
    "TVDuration",
    "Date",
)

# Column order of the period profile.
PROFILE_COLUMNS: tuple[str, ...] = (
    "Contract",
    "TVDuration",
    "MovieDuration",
    "RelaxDuration",
    "ChildDuration",
    "SportDuration",
    "TotalDuration",
    "latest_date",
    "report_date",
    "recency",
    "frequency",
    "most_watch",
    "taste",
)

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("AppName", T.StringType()),
        T.StructField("Contract", T.StringType()),
        T.StructField("Mac", T.StringType()),
        T.StructField("TotalDuration", T.LongType()),
    ]
)

# One exported JSON record: envelope and payload.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("_index", T.StringType()),
        T.StructField("_score", T.LongType()),
        T.StructField("_source", PAYLOAD_SCHEMA),
        T.StructField("_type", T.StringType()),
    ]
)

# The loaded log table: a record plus the daily file it came in and its landing time.
LOG_SCHEMA = T.StructType(
    RECORD_SCHEMA.fields
    + [
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

# Newly landed lines of JSON, one row per line of a delivered daily file.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

DAILY_SUMMARY_SCHEMA = T.StructType(
    [T.StructField("Contract", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in DAILY_SUMMARY_COLUMNS[1:-1]]
    + [T.StructField("Date", T.DateType())]
)

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("Contract", T.StringType()),
        *[T.StructField(c, T.LongType()) for c in DURATION_COLUMNS],
        T.StructField("TotalDuration", T.LongType()),
        T.StructField("latest_date", T.DateType()),
        T.StructField("report_date", T.DateType()),
        T.StructField("recency", T.IntegerType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("most_watch", T.StringType()),
        T.StructField("taste", T.StringType()),
    ]
)

# The profile as read back from a CSV export without types.
PROFILE_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in PROFILE_COLUMNS])


def file_name_for(day: dt.date) -> str:
    """Name of the daily log file of a day, ``yyyyMMdd.json``."""
    return f"{day:%Y%m%d}.json"


@dataclass(frozen=True)
class Period:
    """An inclusive range of log days and the day the profile is reported on."""

    start: dt.date
    end: dt.date
    report_date: dt.date | None = None

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(f"period ends on {self.end}, before it starts on {self.start}")

    @classmethod
    def of(cls, start: str | dt.date, end: str | dt.date, report_date: str | dt.date | None = None) -> Period:
        def as_date(value):
            return value if isinstance(value, dt.date) or value is None else dt.date.fromisoformat(value)

        return cls(as_date(start), as_date(end), as_date(report_date))

    @property
    def report_day(self) -> dt.date:
        """The report day; the day after the period unless given."""
        return self.report_date or self.end + dt.timedelta(days=1)

    @property
    def length(self) -> int:
        return (self.end - self.start).days + 1

    def days(self) -> list[dt.date]:
        return [self.start + dt.timedelta(days=i) for i in range(self.length)]

    def file_names(self) -> list[str]:
        return [file_name_for(d) for d in self.days()]
