"""Tests for reading and validating feed files. The malformed records are synthetic."""

import random
import re
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from changeledger.feeds import CLAIMS, EMPLOYEES, LINES, SUPPLIERS
from changeledger.functions.text import CSV_RECORD
from changeledger.operators.skew import HEAVY_KEY_ROWS
from changeledger.plans import loading
from changeledger.plans import sql as model_sql
from changeledger.sources import landing
from changeledger.sources.csv_records import read_lines, split_records
from changeledger.sources.tables import (
    SchemaMismatch,
    read_csv_feed,
    read_landed_records,
    verify_schema,
)
from changeledger.sources.warehouse import QUALITY, RAW, Warehouse
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.samples import make_feed_df, make_landed_records, write_tables

HEADER = ",".join(LINES.columns)


def line(
    key="L", description="tea", amount="1", extracted="2025-03-30 01:30:00", lsn="7"
) -> str:
    return f"{key},C,{description},{amount},GBP,,,,,{extracted},,{lsn}"


def parse(spark, tmp_path, records: list[str], *columns: str) -> list[tuple]:
    tables = {
        "landed_records": make_landed_records(
            {(LINES.table, "f.csv"): [HEADER, *records]}
        )
    }
    landed_df = read_landed_records(spark, write_tables(tmp_path, tables))
    parsed_df = landing.parse_records(landing.data_records(landed_df, LINES), LINES)
    return collect_rows(parsed_df.orderBy("record_no").select(*columns))


def test_each_invalid_record_gets_rejection_reason(spark, tmp_path):
    expected_reasons = {
        line(): None,
        "": "wrong field count",
        line() + ",": "wrong field count",
        line(description='"open'): "broken quoting",
        line(description='"shut"x'): "broken quoting",
        line(description='5" nail'): "broken quoting",
        line(key='""'): "missing line_item_id",
        line(extracted=""): "missing _sdc_extracted_at",
        line(extracted="2025-02-29 10:00:00"): "invalid _sdc_extracted_at",
        line(extracted="2025-02-28 24:00:00"): "invalid _sdc_extracted_at",
        line(extracted="2025-02-28"): "invalid _sdc_extracted_at",
        line(extracted='"2025-02-28 10:00:00\n"'): "invalid _sdc_extracted_at",
        line(amount="1e3"): "invalid amount",
        line(amount='"1,5"'): "invalid amount",
        line(amount=" 1"): "invalid amount",
        line(amount="999999999999999999.995"): "invalid amount",
        line(lsn="7.0"): "invalid _sdc_lsn",
        line(lsn=str(2**63)): "invalid _sdc_lsn",
    }
    assert parse(spark, tmp_path, list(expected_reasons), "reason") == [
        (r,) for r in expected_reasons.values()
    ]


def test_parsing_preserves_text_values_exactly(spark, tmp_path):
    long_text = 'a "b",\n' * 20_000
    texts = [" padded ", "a,b", '"', "x\r\ny", "back\\", "\uffff", "#1", long_text]
    records = [line(description='"' + text.replace('"', '""') + '"') for text in texts]
    assert parse(spark, tmp_path, records, "description") == [(text,) for text in texts]


def test_amounts_are_rounded_half_away_from_zero(spark, tmp_path):
    amounts = {"1.005": "1.01", "-1.005": "-1.01", "2.004": "2.00", '"3"': "3.00"}
    records = [line(amount=text) for text in amounts]
    dst_gap_timestamp = datetime(2025, 3, 30, 1, 30)
    assert parse(spark, tmp_path, records, "amount", "_sdc_extracted_at") == [
        (Decimal(amount), dst_gap_timestamp) for amount in amounts.values()
    ]


def test_malformed_record_does_not_affect_rest_of_file(spark, tmp_path):
    records = [HEADER, 'L,C,"cut off', line(description='"two\r\nlines"'), "", line()]
    (tmp_path / "in.csv").write_bytes("\r\n".join(records).encode())
    records_df = landing.split_files(read_lines(spark.read, str(tmp_path)), LINES)
    assert_same_rows(
        records_df.select("file_name", "record_no", "record_text"),
        [
            ("in.csv", record_no, text)
            for record_no, text in enumerate(records, start=1)
        ],
    )


def test_parallel_record_splitting_matches_sequential_parse(spark, tmp_path):
    rng = random.Random(0)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    session.conf.set(HEAVY_KEY_ROWS, "30")
    text = "".join(
        rng.choices(["a", ",", '"', '""', ',"', '",', "\n", "\n", "\r\n"], k=30_000)
    )
    (tmp_path / "in.csv").write_bytes(text.encode())
    lines_df = read_lines(session.read, str(tmp_path))
    assert lines_df.rdd.getNumPartitions() > 8

    expected_records = re.findall(rf"(?!\Z)({CSV_RECORD}|[^\n]*?)(?:\r?\n|\Z)", text)
    assert sum("\n" in record for record in expected_records) > 100
    assert_same_rows(
        split_records(lines_df).drop("path"), list(enumerate(expected_records, start=1))
    )


def test_file_load_is_idempotent(spark, hostile_dir, tmp_path):
    for _ in range(2):
        report_df = loading.run_load_feed_files(spark, hostile_dir, str(tmp_path))
    assert_matches_sql(report_df, model_sql.LOAD_REPORT, hostile_dir)
    reasons_df = (
        Warehouse(spark, str(tmp_path))
        .store(RAW)
        .read(loading.QUARANTINE)
        .select("reason")
    )
    assert {("unknown feed",), ("missing header",), ("unexpected header",)} < set(
        collect_rows(reasons_df)
    )


def test_refresh_after_partial_load_loads_each_file_once(spark, hostile_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    partial_df = read_landed_records(spark, hostile_dir).filter(
        "file_name LIKE '%a.csv'"
    )
    loading.load_new_files(warehouse.store(RAW), partial_df)

    fact_df = loading.run_refresh(spark, hostile_dir, str(tmp_path))
    assert_matches_sql(fact_df, model_sql.REFRESHED_CLAIM_FACT, hostile_dir)
    report_df = loading.load_report(warehouse.store(RAW))
    assert_matches_sql(report_df, model_sql.LOAD_REPORT, hostile_dir)
    assert warehouse.store(QUALITY).read("check_report").count() == 34


@pytest.mark.parametrize(
    ("header", "record", "complaint"),
    [
        (
            ",".join(reversed(SUPPLIERS.columns)),
            "S,,,,,,,,2025-01-01 00:00:00,,1",
            "header",
        ),
        (
            ",".join(SUPPLIERS.columns),
            "S,,,,maybe,,,,2025-01-01 00:00:00,,1",
            "MALFORMED",
        ),
        (",".join(SUPPLIERS.columns[:-1]), "", "header"),
    ],
)
@pytest.mark.parametrize("line_breaks", [True, False])
def test_read_csv_feed_fails_fast_on_malformed_input(
    spark, tmp_path, header, record, complaint, line_breaks
):
    (tmp_path / "in.csv").write_text(f"{header}\n{record}\n")
    with pytest.raises(Exception, match=complaint):
        read_csv_feed(
            spark, str(tmp_path), SUPPLIERS, has_line_breaks=line_breaks
        ).collect()


def test_schema_mismatch_is_reported_by_column(spark):
    claims_df = make_feed_df(spark, CLAIMS, [])
    verify_schema(claims_df, CLAIMS)
    with pytest.raises(
        SchemaMismatch, match="total_amount should be decimal.* but is double"
    ):
        verify_schema(
            claims_df.withColumn("total_amount", claims_df.total_amount.cast("double")),
            CLAIMS,
        )
    with pytest.raises(SchemaMismatch, match="email should be string but is missing"):
        verify_schema(claims_df, EMPLOYEES)


def test_refresh_rejects_feed_with_missing_column(spark, tmp_path):
    path = f"{write_tables(tmp_path, {})}/{CLAIMS.table}.parquet"
    pq.write_table(pq.read_table(path).drop_columns("status"), path)
    with pytest.raises(SchemaMismatch, match="status should be string but is missing"):
        loading.run_refresh(spark, str(tmp_path))
