"""Spark SQL definitions of the staging and intermediate models, for use as persistent views.

A view cannot sample its input for skewed keys, so the history windows are always partitioned by
key and day. A per-day aggregate supplies version offsets and end times across day boundaries.
"""

from changeledger.feeds import DELETED_AT, EXTRACTED_AT, LSN, UPDATED_AT, Feed
from changeledger.plans.intermediate import current_columns, history_columns

_COLUMNS_WITH_DELETED_FLAG = f"*, {DELETED_AT} IS NOT NULL AS is_deleted"


def staging_sql(raw_table: str, feed: Feed) -> str:
    casts = (
        f"CAST({c.name} AS {c.dataType.simpleString()}) AS {c.name}"
        for c in feed.schema
    )
    return f"SELECT {', '.join(casts)} FROM {raw_table}"


def current_state_sql(versions: str, feed: Feed) -> str:
    return f"""
        SELECT {", ".join(current_columns(feed))}
        FROM (SELECT {_COLUMNS_WITH_DELETED_FLAG}, row_number() OVER (
                  PARTITION BY {feed.key}
                  ORDER BY {EXTRACTED_AT} DESC, {UPDATED_AT} DESC, {LSN} DESC) AS recency
              FROM {versions})
        WHERE recency = 1"""


def version_history_sql(versions: str, feed: Feed) -> str:
    flagged = f"(SELECT {_COLUMNS_WITH_DELETED_FLAG}, {UPDATED_AT} AS valid_from FROM {versions})"
    numbered = _number_versions_sql(flagged, feed.key, EXTRACTED_AT)
    intervals = _close_intervals_sql(numbered, flagged, feed.key)
    return f"SELECT {', '.join(history_columns(feed))} FROM {intervals}"


def extraction_intervals_sql(history: str, feed: Feed) -> str:
    version_columns = [
        UPDATED_AT,
        "valid_from",
        "valid_to",
        LSN,
        "version_number",
        "is_deleted",
    ]
    intervals = _close_intervals_sql(
        _number_versions_sql(history, feed.key, "valid_from"), history, feed.key
    )
    return (
        f"SELECT {', '.join([*feed.record_columns, *version_columns])} FROM {intervals}"
    )


def snapshot_history_sql(snapshot: str, feed: Feed) -> str:
    # Even a skewed key has at most one row per run, so window partitions stay small.
    row_number = f"row_number() OVER (PARTITION BY {feed.key} ORDER BY run_number)"
    numbered = (
        f"(SELECT *, CAST({row_number} AS BIGINT) AS version_number FROM {snapshot})"
    )
    return f"SELECT {', '.join(history_columns(feed))} FROM {numbered}"


def _number_versions_sql(source: str, key: str, extracted_at: str) -> str:
    """Build a subquery that adds `version_number` per key, in extraction order."""
    day = _epoch_day_sql(extracted_at)
    return f"""(
        SELECT own.*, earlier + row_number() OVER (
            PARTITION BY {key}, {day} ORDER BY {extracted_at}, {UPDATED_AT}, {LSN}
        ) AS version_number
        FROM {source} own LEFT JOIN (
            SELECT day_key, day,
                   sum(size) OVER (PARTITION BY day_key ORDER BY day) - size AS earlier
            FROM (SELECT {key} AS day_key, {day} AS day, count(*) AS size FROM {source} GROUP BY ALL)
        ) ON day_key = {key} AND day = {day})"""


def _close_intervals_sql(numbered: str, source: str, key: str) -> str:
    """Build a subquery that sets `valid_to` to the key's next `valid_from`, sorting nulls last."""
    day = _epoch_day_sql("valid_from")
    return f"""(
        SELECT own.*, coalesce(lead(valid_from) OVER (
            PARTITION BY {key}, {day} ORDER BY valid_from, version_number
        ), resumes) AS valid_to
        FROM {numbered} own LEFT JOIN (
            SELECT day_key, day, lead(begins) OVER (PARTITION BY day_key ORDER BY day) AS resumes
            FROM (SELECT {key} AS day_key, {day} AS day, min(valid_from) AS begins
                  FROM {source} GROUP BY ALL)
        ) ON day_key = {key} AND day = {day})"""


def _epoch_day_sql(timestamp_column: str) -> str:
    return f"coalesce(unix_date(CAST({timestamp_column} AS DATE)), {2**31 - 1})"
