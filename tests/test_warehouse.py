"""Tests for mart publishing, data quality checks and the warehouse CLI."""

import re
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from changeledger import cli
from changeledger.feeds import CLAIMS, EMPLOYEES, FEEDS, LINES, LSN
from changeledger.operators.checks import NotNull, Relationship, Unique, run_checks
from changeledger.plans import build, marts
from changeledger.plans import sql as model_sql
from changeledger.plans.declared_checks import CheckFailed
from changeledger.plans.loading import load_new_files, load_report
from changeledger.plans.staging import stage
from changeledger.reports import sql as report_sql
from changeledger.sources.landing import read_files
from changeledger.sources.tables import read_raw
from changeledger.sources.warehouse import MARTS, RAW, Warehouse
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.samples import (
    csv_record,
    day,
    make_feed_df,
    make_feed_row,
    write_table,
    write_tables,
)


def test_checks_count_injected_violations(spark):
    keys = {"child": ["a", "a", "", None, None, "b"], "parent": ["b", None]}
    models = {
        name: spark.createDataFrame(list(zip(keys[name])), "k string") for name in keys
    }
    checks = [
        NotNull("child", "k"),
        Unique("child", "k"),
        Unique("parent", "k"),
        Relationship("child", "k", "parent"),
    ]
    assert_same_rows(
        run_checks(models, checks),
        [
            ("child", "k", "not_null", 2, False),
            ("child", "k", "unique", 1, False),
            ("parent", "k", "unique", 0, True),
            ("child", "k", "relationships", 3, False),
        ],
    )
    expected_violations = [[(None,), (None,)], [("a", 2)], [], [("a",), ("a",), ("",)]]
    for check, expected in zip(checks, expected_violations):
        assert_same_rows(check.violations(models), expected)


def test_staging_rounds_amounts_to_two_decimals_and_drops_extra_columns(spark):
    raw_df = make_feed_df(spark, CLAIMS, [make_feed_row(CLAIMS, "c", 0)]).withColumns(
        {"total_amount": F.lit("7.505"), "remark": F.lit("unwanted")}
    )
    staged_df = stage(raw_df, CLAIMS)
    assert staged_df.schema.simpleString() == CLAIMS.schema.simpleString()
    assert_same_rows(staged_df.select("total_amount"), [(Decimal("7.51"),)])


def test_dimension_with_duplicate_key_is_not_published(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))

    def publish(*keys):
        df = spark.createDataFrame([(key,) for key in keys], "employee_id string")
        table_name = marts.DIM_EMPLOYEES
        marts.publish_checked(
            warehouse, table_name, lambda tables: tables.replace(table_name, df)
        )

    publish("a")
    with pytest.raises(CheckFailed, match="unique check on dim_employees.employee_id"):
        publish("b", "b")
    assert_same_rows(warehouse.store(MARTS).read(marts.DIM_EMPLOYEES), [("a",)])


def test_orphaned_foreign_keys_are_reported_without_failing_the_job(
    spark, hostile_dir, tmp_path, caplog
):
    marts.run_claim_fact(spark, hostile_dir, str(tmp_path))
    report_df = (
        Warehouse(spark, str(tmp_path)).store(MARTS).read("fct_expense_claims_checks")
    )
    assert report_df.filter("check_name = 'relationships' AND NOT passed").count() == 2
    assert "relationships check on fct_expense_claims.supplier_id" in caplog.text


def test_failed_build_publishes_no_marts_and_rerun_succeeds(
    spark, hostile_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), prefix="rerun_")
    raw_feeds = read_raw(spark, hostile_dir)
    failing_df = raw_feeds[LINES].withColumn(
        "description", F.raise_error("stopped on purpose")
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        build.build_models(warehouse, raw_feeds | {LINES: failing_df})
    assert list(warehouse.store(MARTS).tables()) == []

    build.build_models(warehouse, raw_feeds)
    assert sorted(warehouse.store(MARTS).tables()) == sorted(marts.CORE_MARTS)
    history_df = spark.sql("SELECT * FROM rerun_intermediate_int_employees_history")
    assert_matches_sql(history_df, model_sql.EMPLOYEES_HISTORY, hostile_dir)


def test_register_updates_catalog_after_table_is_replaced(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's here"), prefix="moving_")
    for row_count in (1, 2):
        warehouse.publish_table(MARTS, "numbers", spark.range(row_count))
        warehouse.register(MARTS)
        assert spark.table("moving_marts.numbers").count() == row_count


def test_cli_builds_and_queries_csv_exports_without_lsn(spark, tmp_path):
    rows_by_feed = {
        CLAIMS: [
            make_feed_row(
                CLAIMS,
                "c",
                n,
                status=status,
                employee_id="e",
                total_amount=Decimal("4.5"),
            )
            for n, status in enumerate(["submitted", "approved"])
        ],
        EMPLOYEES: [make_feed_row(EMPLOYEES, "e", 0, department="Legal, Risk")],
    }
    for feed in FEEDS:
        columns = [name for name in feed.columns if name != LSN]
        records = [
            columns,
            *([row[name] for name in columns] for row in rows_by_feed.get(feed, [])),
        ]
        (tmp_path / f"{feed.table}.csv").write_text("\n".join(map(csv_record, records)))

    warehouse_dir = str(tmp_path / "warehouse")
    result_dir = str(tmp_path / "answer")
    command = ["build", "--csv", "--input", str(tmp_path), "--output", warehouse_dir]
    with pytest.raises(Exception, match="unexpected header|MALFORMED"):
        cli.main(command)
    cli.main([*command, "--no-log-position"])
    query = "SELECT employee_department, total_amount, approved_at FROM marts.fct_expense_claims"
    cli.main(["sql", query, "--input", warehouse_dir, "--save", result_dir])
    assert_same_rows(
        spark.read.parquet(result_dir), [("Legal, Risk", Decimal("4.50"), day(1))]
    )


def test_build_ingests_each_landed_file_once(spark, empty_dir, tmp_path):
    def write_landing_file(feed, file_name: str, **values):
        path = tmp_path / "landing" / feed.table / file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        record = csv_record(make_feed_row(feed, "x", 0, **values).values())
        # The last record is intentionally truncated.
        path.write_text(f"{','.join(feed.columns)}\n{record}\nx,y\n")

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    path_args = ["--landing", str(tmp_path / "landing"), "--output", warehouse.root]
    write_landing_file(CLAIMS, "day 2+.csv", status="wins the tie", employee_id="x")
    load_new_files(warehouse.store(RAW), read_files(spark, str(tmp_path / "landing")))
    write_landing_file(EMPLOYEES, "day 2+.csv", department="Legal")
    for part in ("a", "b"):
        write_landing_file(CLAIMS, f"delivery=day+1/{part}.csv", status="loses the tie")
    cli.main(["build", "--input", empty_dir, *path_args])

    fact_df = warehouse.store(MARTS).read(marts.CLAIM_FACT)
    result_df = fact_df.select("latest_status", "employee_department")
    assert_same_rows(result_df, [("wins the tie", "Legal")])
    report_df = load_report(warehouse.store(RAW)).select(
        "file_name", "loaded", "rejected"
    )
    assert_same_rows(
        report_df, [("day 2+.csv", 1, 1), ("day 2+.csv", 1, 1), ("day 1", 2, 2)]
    )


def test_job_accepts_options_from_cli(spark, hostile_dir, tmp_path):
    command = ["run", "department_spend_in_month", "--input", hostile_dir]
    cli.main([*command, "--set", "as_of=2025-07-31", "--save", str(tmp_path / "july")])
    july_sql = report_sql.DEPARTMENT_SPEND_IN_MONTH.replace("2025-11", "2025-07")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "july")), july_sql, hostile_dir
    )
    with pytest.raises(SystemExit, match="takes .'as_of', 'include_deleted'."):
        cli.main([*command, "--set", "colour=red"])


@pytest.mark.parametrize(
    "job",
    [
        "department_spend",
        "department_spend_in_month",
        "awaiting_payment",
        "supplier_category_spend",
    ],
)
def test_reports_can_exclude_deleted_claims(spark, tmp_path, job):
    deleted_claim = make_feed_row(CLAIMS, "c", 250, status="approved", deleted=True)
    command = [
        "run",
        job,
        "--input",
        write_tables(tmp_path, {CLAIMS.table: [deleted_claim]}),
    ]
    for flag, expected_count in (("true", 1), ("false", 0)):
        cli.main(
            [
                *command,
                "--set",
                f"include_deleted={flag}",
                "--save",
                f"{tmp_path}/{flag}",
            ]
        )
        assert spark.read.parquet(f"{tmp_path}/{flag}").count() == expected_count


def test_non_materializing_jobs_leave_no_files_and_one_temp_view_each(
    spark, hostile_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    for job in ("staged_claims", "raw_claims_scan", "claims_current_view") * 2:
        cli.jobs()[job](session, hostile_dir)
    assert not any(tmp_path.iterdir())
    assert sum(table.isTemporary for table in session.catalog.listTables()) == 3


@pytest.mark.parametrize("mode", ["step", "stream"])
def test_stateful_jobs_run_from_cli(spark, hostile, hostile_dir, tmp_path, mode):
    store_dir = str(tmp_path / "store")
    result_dir = str(tmp_path / "answer")
    command = [mode, "current", "--feed", "employees", "--output", store_dir]
    if mode == "step":
        cli.main(
            [*command, "--input", hostile_dir, "--run", "1", "--until", "2025-07-01"]
        )
        cli.main([*command, "--input", hostile_dir, "--run", "2"])
    else:
        table = EMPLOYEES.table
        write_table(tmp_path / table / "all.parquet", table, hostile[table])
        cli.main([*command, "--input", str(tmp_path)])
    cli.main(["show", "employees_current", "--input", store_dir, "--save", result_dir])
    result_df = spark.read.parquet(result_dir).drop(
        LSN, "inserted_load", "updated_load"
    )
    assert_matches_sql(result_df, model_sql.EMPLOYEES_CURRENT, hostile_dir)


def test_cli_and_docs_list_every_job_with_its_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == cli.jobs().keys()
    assert descriptions["awaiting_payment"] == "List the claims that await payment."

    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert (
        dict(re.findall(r"^\| `(\w+)` \| (.*?) \|", jobs_doc, re.MULTILINE))
        == descriptions
    )
