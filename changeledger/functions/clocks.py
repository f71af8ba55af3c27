"""CDC version ordering, and date and time helpers independent of the session time zone.

Each version has a source time (when the application wrote it) and an extraction time (when the
pipeline captured it). The two diverge for late-arriving versions. Current state is ordered by
extraction time; validity intervals and the audit log are ordered by source time.
"""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeledger.feeds import DELETED_AT, EXTRACTED_AT, LSN, RECORD_ID, UPDATED_AT
from changeledger.functions.columns import ColumnLike, as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class VersionOrder:
    """Sort order for a key's versions: by `time`, then the `other` timestamp, then LSN."""

    time: str
    other: str

    def order(self, df: DataFrame) -> list[str]:
        """Return the sort columns for `df`. Nulls sort first.

        If `df` includes rows from landing files, the record ID breaks any remaining ties.
        """
        sort_columns = [self.time, self.other, LSN]
        return [*sort_columns, RECORD_ID] if RECORD_ID in df.columns else sort_columns

    def order_undated_last(self, df: DataFrame) -> list[ColumnLike]:
        """Return the same ordering, but with versions whose `time` is null sorted last."""
        return [F.isnull(self.time), *self.order(df)]


SOURCE_ORDER = VersionOrder(UPDATED_AT, EXTRACTED_AT)
EXTRACTION_ORDER = VersionOrder(EXTRACTED_AT, UPDATED_AT)


def is_tombstone() -> Column:
    return F.isnotnull(DELETED_AT)


def has_updated_at() -> Column:
    return F.isnotnull(UPDATED_AT)


def is_late() -> Column:
    """Check whether extraction lag exceeds 24 hours. Null if either timestamp is null."""
    return F.col(EXTRACTED_AT) - F.col(UPDATED_AT) > F.expr("INTERVAL 24 HOURS")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. Plain `lit` depends on the Python and session time zones."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def in_month(time: ColumnLike, day: date) -> Column:
    """Check whether `time` is in the calendar month of `day`, using a range for data skipping."""
    start = timestamp_ntz_literal(datetime(day.year, day.month, 1))
    return (as_column(time) >= start) & (
        as_column(time) < start + F.expr("INTERVAL 1 MONTH")
    )


def day_of(time: ColumnLike) -> Column:
    return as_column(time).cast("date")


def month_of(time: ColumnLike) -> Column:
    return F.trunc(day_of(time), "month")


def date_range(
    start: ColumnLike, next_start: ColumnLike, default_end: ColumnLike
) -> Column:
    """Return the dates in [start, next_start), or [start, default_end] if `next_start` is null."""
    return F.sequence(start, F.coalesce(F.date_sub(next_start, 1), default_end))


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the wall-clock difference in seconds, with microsecond precision, ignoring DST."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)").cast("double")
