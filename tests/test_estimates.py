"""Test that sketch-based monitors match exact results within their stated error bounds."""

import math

import pytest

from changeledger.plans.sql import ALL_VERSIONS
from changeledger.quality import monitoring
from tests.comparison import connect, collect_rows


@pytest.fixture(params=["large", "hostile", "empty"])
def data_dir(request, data_root, hostile_dir, empty_dir) -> str:
    data_dirs = {
        "large": f"{data_root}/sf0.1",
        "hostile": hostile_dir,
        "empty": empty_dir,
    }
    return data_dirs[request.param]


def query_exact_results(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def test_lag_percentiles_are_within_rank_error_bound(spark, data_dir):
    sql = f"""SELECT feed, date_trunc('month', _sdc_extracted_at)::DATE,
                     list(epoch_us(_sdc_extracted_at) - epoch_us(updated_at))
              FROM ({ALL_VERSIONS}) WHERE updated_at IS NOT NULL GROUP BY ALL"""
    exact = {
        (f, m): sorted(us / 1e6 for us in lags)
        for f, m, lags in query_exact_results(data_dir, sql)
    }
    actual = collect_rows(monitoring.run_extraction_lag(spark, data_dir))
    assert len(actual) == len(exact)
    for feed, month, count, *estimates, max_lag in actual:
        lags = exact[feed, month]
        assert (count, max_lag) == (len(lags), lags[-1])
        for p, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(math.floor((p - 0.001) * count), 1)
            max_rank = min(math.ceil((p + 0.001) * count) + 1, count)
            assert lags[min_rank - 1] <= estimate <= lags[max_rank - 1]


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    sql = """SELECT grain, period::DATE, count(*), count(DISTINCT claim_id),
                    count(DISTINCT employee_id), count(DISTINCT supplier_id)
             FROM (SELECT *, unnest(['month', 'year', 'all']) AS grain,
                          unnest([date_trunc('month', updated_at), date_trunc('year', updated_at)])
                              AS period
                   FROM raw_expense_claims WHERE updated_at IS NOT NULL) GROUP BY ALL"""
    exact = {row[:2]: row[2:] for row in query_exact_results(data_dir, sql)}
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(monitoring.run_active_parties(spark, data_dir))
    }
    assert actual.keys() == exact.keys()
    for period, (version_count, *distinct_counts) in exact.items():
        assert actual[period][0] == version_count
        assert actual[period][1:] == pytest.approx(distinct_counts, rel=0.05)


def test_hot_keys_include_all_above_one_percent_and_none_below_half_percent(
    spark, data_dir
):
    actual = collect_rows(monitoring.run_hot_keys(spark, data_dir))
    for feed, columns in monitoring.MONITORED_KEY_COLUMNS.items():
        for column in columns:
            sql = f"SELECT {column}, count({column}) FROM {feed.table} GROUP BY ALL"
            counts = dict(query_exact_results(data_dir, sql))
            total = sum(counts.values())
            reported = {
                row[2]: row[3:] for row in actual if row[:2] == (feed.table, column)
            }
            assert {
                key for key, count in counts.items() if count >= total / 100
            } <= reported.keys()
            for key, (estimate, total_rows) in reported.items():
                assert total_rows == total
                assert counts[key] >= total * 0.005
                assert abs(estimate - counts[key]) <= total * 0.002
