"""Per-batch data quality checks on incremental marts, tracking new and resolved violations."""

import operator
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.feeds import CLAIMS, EMPLOYEES, FEEDS, SUPPLIERS
from changeledger.functions.columns import alias_columns
from changeledger.incremental.audit_repair import update_audit_log
from changeledger.incremental.runs import Run, schedule_runs
from changeledger.incremental.state import compute_batch_states, update_fact
from changeledger.operators.checks import Check, NotNull, Relationship, find_violations
from changeledger.operators.joins import union_by_name
from changeledger.plans import marts
from changeledger.plans.build import MODELS
from changeledger.plans.declared_checks import DECLARED_CHECKS, report_failures
from changeledger.runtime import run_in_parallel, materialize
from changeledger.sources.store import Store, Tables
from changeledger.sources.tables import read_verified_raw

CHECK_REPORTS = "check_reports"
CHECK_VIOLATIONS = "check_offenders"

_CHECK_ID_COLUMNS = ["model", "column_name", "check_name"]
_MODEL_KEYS = {model.name: model.key for model in MODELS}


def validate_run(
    tables: Tables, run: Run, history_tables: Mapping[str, str] | None = None
) -> None:
    """Validate the four updated marts and any models in `history_tables` (model to table name).

    The report and violations are written in the run's commit. Failures are logged but do not
    abort the run or drop rows. Violations are identified by key, or by entity in the audit log.
    """
    model_tables = {name: name for name in marts.CORE_MARTS} | dict(
        history_tables or {}
    )
    checks = [check for check in DECLARED_CHECKS if check.model in model_tables]
    readers = (
        partial(_read_rows_to_check, tables, *pair, checks)
        for pair in model_tables.items()
    )
    models = dict(zip(model_tables, run_in_parallel(tables.spark, *readers)))
    run_number = F.lit(run.number).alias("run_number")

    violations = find_violations(models, checks, _violation_key_columns)
    tables.append(CHECK_VIOLATIONS, violations.select(run_number, "*"))

    is_current_run = F.col("run_number") == run.number
    run_comparison = (
        tables.read(CHECK_VIOLATIONS)
        .filter(F.col("run_number") >= run.number - 1)
        .groupBy(violations.drop("failures").columns)
        .agg(
            *alias_columns(
                now=F.sum(F.when(is_current_run, F.col("failures"))),
                before=F.bool_or(~is_current_run),
            )
        )
    )
    all_checks = tables.spark.range(1).select(
        F.inline(F.array(*(F.struct(*_check_id_columns(check)) for check in checks)))
    )
    metrics = alias_columns(
        failures=F.coalesce(F.sum("now"), F.lit(0)),
        passed=F.count("now") == 0,
        new_offenders=F.count_if(F.isnotnull("now") & ~F.col("before")),
        cleared_offenders=F.count_if(F.isnull("now") & F.col("before")),
    )
    report = (
        union_by_name([run_comparison, all_checks])
        .groupBy(run_number, *_CHECK_ID_COLUMNS)
        .agg(*metrics)
    )
    report_failures(tables.append(CHECK_REPORTS, report))


def apply_checked_batch(store: Store, run: Run, *feeds: DataFrame) -> None:
    """Apply new rows from the four `FEEDS` to the four marts and validate them in one commit."""

    def process_batch(tables: Tables) -> None:
        arrivals = run.take_in_all(tables, dict(zip(FEEDS, feeds, strict=True)))
        arrivals[CLAIMS] = arrivals[CLAIMS].set_aside()
        states = compute_batch_states(arrivals[CLAIMS].batch, *marts.FACT_FIELDS)
        run_in_parallel(
            tables.spark,
            lambda: update_audit_log(tables, arrivals),
            lambda: update_fact(
                tables,
                run,
                states,
                arrivals[EMPLOYEES].batch,
                arrivals[SUPPLIERS].batch,
            ),
        )
        validate_run(tables, run)

    store.apply(process_batch, run.number)


def run_checked_marts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the four marts incrementally and report new and resolved violations per run."""
    store = Store.at(spark, output)
    feeds = read_verified_raw(spark, data_dir).values()
    for run in schedule_runs():
        apply_checked_batch(store, run, *feeds)
    return store.read(CHECK_REPORTS)


def _read_rows_to_check(
    tables: Tables, model: str, table: str, checks: list[Check]
) -> DataFrame:
    """Read the model data needed by `checks`, merging the table's parts once for all checks."""
    model_checks = [
        check
        for check in checks
        if check.model == model
        or (isinstance(check, Relationship) and check.parent == model)
    ]
    columns = [check.column for check in model_checks]
    if all(isinstance(check, NotNull) for check in model_checks):
        null_filters = (tables.is_null(table, column) for column in columns)
        return tables.read(table, few=reduce(operator.or_, null_filters, F.lit(False)))
    df = tables.read(table).select(*dict.fromkeys([_MODEL_KEYS[model], *columns]))
    # Checks on a key and its foreign key references share one scan; other columns need more.
    is_reused = len(df.columns) > 1
    return materialize(df) if is_reused and len(tables.locations(table)) > 1 else df


def _check_id_columns(check: Check) -> list[Column]:
    values = (check.model, check.column, check.name)
    return [F.lit(value).alias(name) for name, value in zip(_CHECK_ID_COLUMNS, values)]


def _violation_key_columns(model: str) -> list[Column]:
    if model == marts.AUDIT_LOG:
        return alias_columns(entity_type="entity_type", entity_id="entity_id")
    return alias_columns(
        entity_type=F.lit(None).cast("string"), entity_id=_MODEL_KEYS[model]
    )
