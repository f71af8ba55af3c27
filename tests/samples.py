"""Builders for test input tables. All names, amounts and corrupted records are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from changeledger.feeds import (
    CLAIMS,
    DELETED_AT,
    EMPLOYEES,
    EXTRACTED_AT,
    FEEDS,
    LINES,
    LSN,
    SUPPLIERS,
    UPDATED_AT,
    Feed,
)

SCHEMAS = {
    **{feed.table: to_arrow_schema(feed.schema) for feed in FEEDS},
    "landed_records": pa.schema(
        {
            "record_id": pa.int64(),
            "feed": pa.string(),
            "file_name": pa.string(),
            "record_no": pa.int32(),
            "record_text": pa.string(),
        }
    ),
    "fx_rates": pa.schema(
        {
            "rate_date": pa.date32(),
            "currency": pa.string(),
            "rate_to_gbp": pa.decimal128(16, 8),
            "published_at": pa.timestamp("us"),
        }
    ),
}

# Use few distinct timestamps so that versions often tie. They cover job cutoffs, month
# boundaries, and the hour skipped by London's daylight saving transition.
TIMESTAMPS = [
    datetime(2023, 12, 30, 9),
    datetime(2024, 1, 1),
    datetime(2024, 2, 29, 23, 59, 59, 999_999),
    datetime(2025, 3, 30, 1, 30),
    datetime(2025, 6, 30, 18),
    datetime(2025, 7, 1),
    datetime(2025, 8, 21, 12),
    datetime(2025, 10, 20, 8, 15, 0, 500_000),
    datetime(2025, 11, 1),
    datetime(2025, 11, 12),
    datetime(2025, 11, 19, 23),
    datetime(2025, 12, 2, 7),
]
DELAYS = [timedelta(hours=hours) for hours in (0, 0, 0, 1, 1, 24, 25, -2, 2_000)]
AMOUNTS = [
    Decimal(text)
    for text in ("0.00", "12.50", "12.50", "-7.05", "999999999999999999.99")
]
CURRENCIES = ["GBP", "GBP", "EUR", "EUR", "USD", "gbp", ""]
STATUSES = [
    "draft",
    "submitted",
    "approved",
    "approved",
    "approved",
    "paid",
    "rejected",
    "Paid",
]
TEXTS = [
    "",
    " ",
    "Taxi",
    'Tea, "green"',
    "two\nlines",
    "a\\b",
    "caf\u00e9",
    "cafe\u0301",
    "🧾",
]

_KEY_SPECS = {
    CLAIMS: ("EC", 70),
    LINES: ("EL", 110),
    EMPLOYEES: ("EM", 25),
    SUPPLIERS: ("SU", 20),
}
_VERSION_COUNTS = {CLAIMS: 330, LINES: 300, EMPLOYEES: 140, SUPPLIERS: 120}


def day(offset: float) -> datetime:
    """Return the timestamp `offset` days after the start of March 2025."""
    return datetime(2025, 3, 1) + timedelta(days=offset)


def make_feed_row(feed: Feed, key: str, updated_day: float | None, **values) -> dict:
    """Build a feed row updated on `updated_day` and extracted on day `seen` (default: same day)."""
    extracted_at = day(values.pop("seen", updated_day))
    return dict.fromkeys(feed.columns) | {
        feed.key: key,
        UPDATED_AT: None if updated_day is None else day(updated_day),
        EXTRACTED_AT: extracted_at,
        DELETED_AT: extracted_at if values.pop("deleted", False) else None,
        LSN: values.pop("lsn", int((updated_day or 0) * 1_000)),
        **values,
    }


def make_feed_df(spark: SparkSession, feed: Feed, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, SCHEMAS[feed.table]), feed.schema
    )


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[table]), path)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables. Any missing from `tables` are written as empty tables."""
    for table in SCHEMAS:
        write_table(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def csv_record(values) -> str:
    def format_value(value) -> str:
        if isinstance(value, datetime):
            return value.isoformat(sep=" ", timespec="seconds")
        return str(value).lower() if isinstance(value, bool) else value

    buffer = io.StringIO()
    csv.writer(buffer).writerow(map(format_value, values))
    return buffer.getvalue().removesuffix("\r\n")


def make_landed_records(files: dict[tuple[str, str], list[str | None]]) -> list[dict]:
    """Build landed records from lines keyed by (feed, file name). None marks a missing record."""
    records = [
        {
            "feed": feed,
            "file_name": file_name,
            "record_no": record_no,
            "record_text": text,
        }
        for (feed, file_name), lines in files.items()
        for record_no, text in enumerate(lines, start=1)
        if text is not None
    ]
    return [record | {"record_id": i} for i, record in enumerate(records)]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Build small tables with ties, nulls, duplicates and a hot key in a third of each feed."""
    rng = random.Random(seed)
    tables = {
        feed.table: _make_edge_case_feed(rng, feed, _VERSION_COUNTS[feed])
        for feed in FEEDS
    }
    return tables | {
        "landed_records": _make_edge_case_files(rng, tables),
        "fx_rates": _make_edge_case_rates(rng),
    }


def _random_id(
    rng: random.Random, feed: Feed, hot_share: float = 1 / 3, unknown: int = 0
) -> str:
    prefix, count = _KEY_SPECS[feed]
    return f"{prefix}-{0 if rng.random() < hot_share else rng.randrange(count + unknown):09d}"


def _make_edge_case_values(rng: random.Random, feed: Feed, key: str) -> dict:
    key_no = int(key[3:])
    match_no = key_no + rng.choice([0] * 12 + [1]) if key_no else 0
    values = {
        "claim_id": _random_id(
            rng if rng.random() < 0.15 else random.Random(key), CLAIMS, unknown=8
        ),
        "employee_id": _random_id(rng, EMPLOYEES, unknown=3),
        "supplier_id": _random_id(rng, SUPPLIERS, unknown=3),
        "manager_id": _random_id(rng, EMPLOYEES, hot_share=0.1, unknown=2),
        "supplier_name": rng.choice(
            [f"Firm {match_no}", f"FIRM  {match_no}", f"É{key_no}", f"é{key_no + 1}"]
        ),
        "vat_number": rng.choice(
            ["", " ", f"XV {match_no}", f"xv{match_no}", f"firm{key_no + 2}"]
        ),
        "total_amount": rng.choice(AMOUNTS),
        "amount": rng.choice(AMOUNTS),
        "currency": rng.choice(CURRENCIES),
        "status": rng.choice(STATUSES),
        "submitted_at": rng.choice(TIMESTAMPS),
        "created_at": rng.choice(TIMESTAMPS),
        "employment_status": rng.choice(["active", "terminated", "Terminated"]),
        "is_active": rng.random() < 0.7,
    }
    return {
        name: None if rng.random() < 0.12 else values.get(name, rng.choice(TEXTS))
        for name in feed.record_columns[1:]
    }


def _make_edge_case_feed(
    rng: random.Random, feed: Feed, num_versions: int
) -> list[dict]:
    rows = []
    for lsn in rng.sample(range(10 * num_versions), num_versions):
        key = _random_id(rng, feed)
        updated_at = rng.choice(TIMESTAMPS)
        row = {feed.key: key} | _make_edge_case_values(rng, feed, key)
        row |= {
            UPDATED_AT: None if rng.random() < 0.08 else updated_at,
            EXTRACTED_AT: rng.choice(TIMESTAMPS if rng.random() < 0.2 else [updated_at])
            + rng.choice(DELAYS),
            DELETED_AT: updated_at if rng.random() < 0.15 else None,
            LSN: lsn,
        }
        rows += [row] * rng.choice([1] * 8 + [2, 3])
        if rng.random() < 0.08:
            rows.append(row | {EXTRACTED_AT: row[EXTRACTED_AT] + timedelta(days=130)})
    rng.shuffle(rows)
    return rows


def _make_edge_case_files(
    rng: random.Random, tables: dict[str, list[dict]]
) -> list[dict]:
    corruptions = [
        lambda text: "",
        lambda text: text[: rng.randrange(len(text))],
        lambda text: text + ",extra",
        lambda text: text + " ",
        lambda text: '"' + text,
        lambda text: text[text.index(",") :],
        lambda text: text.replace("-11-", "-13-"),
        lambda text: text.replace("12.50", rng.choice(["1.005", "1e3", "-2", " 1.5"])),
        lambda text: text.replace("9.99", "9.995").replace("true", "TRUE"),
    ]
    files = {("raw_unheard_of", "stray.csv"): ["a,b", "1,2"]}
    for feed in FEEDS:
        header = ",".join(feed.columns)
        conflicting_rows = [
            row | _make_edge_case_values(rng, feed, row[feed.key])
            for row in tables[feed.table] * 2
        ]
        rows = _make_edge_case_feed(rng, feed, 30) + rng.sample(conflicting_rows, 150)
        records = [csv_record(row[name] for name in feed.columns) for row in rows]
        records = [
            rng.choice(corruptions)(text) if rng.random() < 0.3 else text
            for text in records
        ]
        contents = {
            "a.csv": [header, *records[0::3]],
            "b ü+%20=/..csv": [header, *records[1::3], ""],
            "c.csv": [header, *records[2::3]],
            "header only.csv": [header],
            "no header.csv": [None, header, *records[:3]],
            "swapped.csv": [",".join(reversed(feed.columns)), *records[:3]],
        }
        files |= {
            (feed.table, f"_{feed.entity} {name}"): lines
            for name, lines in contents.items()
        }
    return make_landed_records(files)


def _make_edge_case_rates(rng: random.Random) -> list[dict]:
    days = [date(2024, 1, 1), date(2024, 1, 2), date(2025, 3, 30), date(2025, 10, 31)]
    rates = [
        Decimal(text)
        for text in ("0.85000000", "0.86520000", "99999999.99999999", "0", "-1")
    ]
    quotes = [
        {
            "rate_date": rng.choice(days[1:] if currency == "USD" else days),
            "currency": currency,
            "rate_to_gbp": rng.choice([*rates, None]),
            "published_at": datetime(2025, 1, 1) + timedelta(hours=hour),
        }
        for hour, currency in enumerate(["EUR", "USD", "GBP"] * 8)
    ]
    return quotes + quotes[:3]
