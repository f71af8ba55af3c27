"""Scheduled runs and incremental batch selection.

The store, not the caller, determines which rows are new. For each feed it tracks a high-water mark
and a daily row count and checksum. Rows are therefore never skipped for arriving late or tying
with a cutoff, and never applied twice because a run was retried or had no cutoff.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from changeledger.feeds import EXTRACTED_AT, LSN, TIME, Feed
from changeledger.functions.clocks import day_of, timestamp_ntz_literal
from changeledger.functions.columns import alias_columns
from changeledger.plans.staging import for_each_feed
from changeledger.runtime import materialize
from changeledger.sources.store import Tables
from changeledger.sources.tables import RawFeeds

# Cutoffs used by the `run_` functions to backfill a feed before processing the remaining rows.
BACKFILL_CUTOFFS = (datetime(2025, 7, 1), datetime(2025, 11, 1), datetime(2025, 11, 12))

_UNDATED = "undated"

# Daily checksums sum row hashes in three limbs of this width to avoid slow decimal arithmetic.
_LIMB_BITS = 22

# Writes cost several times as much as reads, so only small batches are worth materializing.
_SMALL_FRACTION = 0.1


@dataclass(frozen=True)
class Arrivals:
    """A run's input from one feed, relative to `seen_until`, the prior high-water mark on `time`."""

    visible: DataFrame
    time: str
    seen_until: str | None
    reopened_days: Sequence[str]
    """Days to reprocess because their rows up to `seen_until` changed since the last run."""
    fresh_span: Column
    """LSN range predicate covering all `fresh` rows, used for data skipping."""
    reopened_span: Column
    """LSN range predicate covering the rows to reprocess on `reopened_days`."""
    is_small: bool
    """Whether the batch is a small fraction of the rows up to the cutoff."""

    @property
    def fresh(self) -> DataFrame:
        """Rows after the high-water mark, which are guaranteed to be new."""
        df = self.visible.filter(self.fresh_span)
        if self.seen_until is None:
            return df.filter(F.isnotnull(self.time))
        return df.filter(F.col(self.time) > F.lit(self.seen_until).cast(TIME))

    @property
    def batch(self) -> DataFrame:
        """All new rows and possibly some already processed ones, for use in idempotent merges."""
        if not self.reopened_days:
            return self.fresh
        return self.fresh.unionByName(self.reopened(self.visible))

    def reopened(self, df: DataFrame, time_col: str | None = None) -> DataFrame:
        """Filter `df` to `reopened_days` and their LSN range, excluding `fresh` rows."""
        time_col = F.col(time_col or self.time)
        predicate = (
            time_col.isNull() if _UNDATED in self.reopened_days else F.lit(False)
        )
        if days := sorted(set(self.reopened_days) - {_UNDATED}):
            upper_bound = min(self.seen_until, f"{days[-1]} 23:59:59.999999")
            # The range is redundant with the list of days, but enables data skipping.
            in_range = time_col.between(
                F.lit(days[0]).cast(TIME), F.lit(upper_bound).cast(TIME)
            )
            predicate |= in_range & day_of(time_col).cast("string").isin(days)
        return df.filter(predicate & self.reopened_span)

    def set_aside(self) -> "Arrivals":
        """Materialize a small batch for reuse by steps that need no other rows from the feed."""
        return replace(self, visible=materialize(self.batch)) if self.is_small else self


@dataclass(frozen=True)
class Run:
    """A single job run. A store applies each `number` once, so retries are idempotent.

    `until` is the inclusive cutoff; None means no cutoff.
    """

    number: int
    until: datetime | None = None

    def visible(self, df: DataFrame, time_col: str = EXTRACTED_AT) -> DataFrame:
        """Return rows up to the cutoff. Null timestamps are included only if there is no cutoff."""
        return (
            df
            if self.until is None
            else df.filter(F.col(time_col) <= timestamp_ntz_literal(self.until))
        )

    def take_in(
        self, tables: Tables, feed: Feed, df: DataFrame, time_col: str = EXTRACTED_AT
    ) -> Arrivals:
        """Detect new and late rows, and update the feed's high-water mark and daily checksums.

        Scans three columns and shuffles one row per day per task. Older days can be omitted from
        `df` to reduce the cost further; omitted rows are treated as not yet arrived.
        """
        visible = self.visible(df, time_col)
        previous_state = tables.notes.get(feed.table, {"until": None, "days": {}})
        day = F.coalesce(F.col("day").cast("string"), F.lit(_UNDATED))
        within_watermark = F.isnull(time_col) | (
            F.col(time_col) <= F.lit(previous_state["until"]).cast(TIME)
        )
        limb_sums = F.array(*map(F.sum, _split_into_limbs(F.xxhash64(*feed.identity))))
        bounds = alias_columns(
            last=F.max(time_col).cast("string"), lowest=F.min(LSN), highest=F.max(LSN)
        )
        daily_stats = (
            visible.groupBy(
                *alias_columns(day=day_of(time_col), known=within_watermark)
            )
            .agg(*alias_columns(size=F.count("*"), sums=limb_sums), *bounds)
            .withColumn("day", day)
            .collect()
        )

        daily_totals = {}
        new_stats = []
        changed_stats = []
        watermark = previous_state["until"]
        for stats in daily_stats:
            checksum = sum(
                limb << (i * _LIMB_BITS) for i, limb in enumerate(stats.sums)
            )
            if not stats.known:
                new_stats.append(stats)
            elif previous_state["days"].get(stats.day) != [stats.size, checksum]:
                changed_stats.append(stats)
            totals = daily_totals.get(stats.day, [0, 0])
            daily_totals[stats.day] = [totals[0] + stats.size, totals[1] + checksum]
            watermark = max(filter(None, [watermark, stats.last]), default=None)
        tables.notes[feed.table] = {"until": watermark, "days": daily_totals}
        return Arrivals(
            visible,
            time_col,
            seen_until=previous_state["until"],
            reopened_days=[stats.day for stats in changed_stats],
            fresh_span=_lsn_range_filter(new_stats),
            reopened_span=_lsn_range_filter(changed_stats),
            is_small=_size(new_stats + changed_stats)
            < _SMALL_FRACTION * _size(daily_stats),
        )

    def take_in_all(self, tables: Tables, raw: RawFeeds) -> dict[Feed, Arrivals]:
        arrivals = for_each_feed(raw, lambda feed, df: self.take_in(tables, feed, df))
        return dict(zip(raw, arrivals))

    def forget(self, tables: Tables, feed: Feed) -> None:
        """Reset the feed's high-water mark and daily checksums for a full rebuild."""
        tables.notes.pop(feed.table, None)


def schedule_runs(cutoffs: Sequence[datetime] = BACKFILL_CUTOFFS) -> list[Run]:
    """Return one run per cutoff, followed by a final run with no cutoff."""
    return [
        Run(number, until) for number, until in enumerate([*cutoffs, None], start=1)
    ]


def _size(daily_stats: list[Row]) -> int:
    return sum(stats.size for stats in daily_stats)


def _lsn_range_filter(daily_stats: list[Row]) -> Column:
    """Build an LSN range predicate for the rows counted in `daily_stats`, in any arrival order.

    Spark pushes this predicate down to Parquet statistics, which it does not do for TIMESTAMP_NTZ.
    """
    bounds = [
        lsn
        for stats in daily_stats
        for lsn in (stats.lowest, stats.highest)
        if lsn is not None
    ]
    return (
        F.isnull(LSN) | F.col(LSN).between(min(bounds), max(bounds))
        if bounds
        else F.isnull(LSN)
    )


def _split_into_limbs(value: Column) -> list[Column]:
    """Split a bigint into `_LIMB_BITS`-bit limbs, least significant first. The last is signed."""
    low, middle, high = (F.shiftright(value, i * _LIMB_BITS) for i in range(3))
    mask = (1 << _LIMB_BITS) - 1
    return [low.bitwiseAND(mask), middle.bitwiseAND(mask), high]
