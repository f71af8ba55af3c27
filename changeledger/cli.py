"""Command-line interface. See `python -m changeledger --help`."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

import changeledger
from changeledger.feeds import CLAIMS, EMPLOYEES, FEEDS, LINES, SUPPLIERS, Feed
from changeledger.incremental import (
    audit_repair,
    checked,
    history,
    snapshots,
    state,
    warehouses,
)
from changeledger.incremental.runs import Run
from changeledger.plans.build import build_models, check_models, publish_views
from changeledger.plans.catalog import describe_catalog, publish_layers
from changeledger.plans.loading import refresh
from changeledger.runtime import build_session
from changeledger.sources.landing import read_files
from changeledger.sources.store import Store
from changeledger.sources.tables import (
    RawFeeds,
    read_csv_feed,
    read_feeds,
    read_verified_raw,
)
from changeledger.sources.warehouse import MARTS, Warehouse
from changeledger.streaming import alerts, files, finance, ingest

FEEDS_BY_ENTITY = {feed.entity: feed for feed in FEEDS}

# Stateful jobs and their input feeds. Jobs with no feeds listed use the one given by --feed.
STEPS: dict[str, tuple[Callable, tuple[Feed, ...]]] = {
    "snapshot": (snapshots.snapshot_feed, ()),
    "history": (history.append_history, ()),
    "history_rebuild": (partial(history.append_history, full_rebuild=True), ()),
    "current": (state.merge_load, ()),
    "claim_fact": (state.apply_fact_batch, (CLAIMS, EMPLOYEES, SUPPLIERS)),
    "audit_log": (audit_repair.apply_audit_batch, (CLAIMS, LINES)),
    "snapshot_audit_log": (snapshots.snapshot_and_audit, (CLAIMS, LINES)),
    "history_audit_log": (history.append_and_audit, (CLAIMS, LINES)),
    "checked_marts": (checked.apply_checked_batch, FEEDS),
    "log_warehouse": (warehouses.apply_log_run, FEEDS),
    "log_warehouse_rebuild": (
        partial(warehouses.apply_log_run, full_rebuild=True),
        FEEDS,
    ),
    "snapshot_warehouse": (warehouses.apply_snapshot_run, FEEDS),
}
STREAMS: dict[str, tuple[Callable, tuple[Feed, ...]]] = {
    "csv": (ingest.ingest_csv, ()),
    "history": (ingest.keep_history, ()),
    "current": (ingest.keep_current, ()),
    "first_deliveries": (ingest.keep_first_deliveries, ()),
    "payment_queue": (finance.keep_payment_queue, (CLAIMS,)),
    "department_spend": (finance.keep_department_spend, (CLAIMS, EMPLOYEES)),
    "post_approval_alerts": (alerts.keep_post_approval_alerts, (CLAIMS, LINES)),
    "orphan_lines": (alerts.keep_orphan_lines, (LINES, CLAIMS)),
    "status_activity": (alerts.keep_status_activity, (CLAIMS,)),
}

_JOB_PACKAGES = ("incremental", "ml", "plans", "quality", "reports", "streaming")


def _boolean(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise SystemExit(f"expected true or false, not {text!r}")
    return text.lower() == "true"


_OPTION_TYPES = {
    bool: _boolean,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    int: int,
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the `run_<name>` entry points in the job packages, keyed by name."""
    packages = [import_module(f"changeledger.{name}") for name in _JOB_PACKAGES]
    return {
        name.removeprefix("run_"): function
        for package in packages
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if name.startswith("run_")
        and "data_dir" in inspect.signature(function).parameters
    }


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    if args.command == "list":
        for name, job in jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    result = args.action(build_session(args.master), args)
    if result is None:
        return
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=40)


def call_job(
    job: Callable, spark: SparkSession, data_dir: str, settings: list[str]
) -> DataFrame:
    """Call a `run_` function, parsing `NAME=VALUE` options according to its type annotations."""
    job_params = dict(list(inspect.signature(job).parameters.items())[2:])
    options = dict(setting.partition("=")[::2] for setting in settings)
    if unknown := options.keys() - job_params.keys():
        raise SystemExit(f"the job takes {sorted(job_params)}, not {sorted(unknown)}")
    for name, text in options.items():
        options[name] = _OPTION_TYPES.get(job_params[name].annotation, str)(text)
    return job(spark, data_dir, **options)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    output = [f"output={args.output}"] if args.output else []
    return call_job(jobs()[args.job], spark, args.input, [*args.set, *output])


def _read_raw_feeds(
    spark: SparkSession, data_dir: str, args: argparse.Namespace
) -> RawFeeds:
    if not args.csv:
        return read_verified_raw(spark, data_dir)
    csv_options = not args.no_log_position, not args.no_line_breaks
    return {
        f: read_csv_feed(spark, f"{data_dir}/{f.table}.csv", f, *csv_options)
        for f in FEEDS
    }


def _build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.output)
    raw = _read_raw_feeds(spark, args.input, args)
    if args.landing:
        report = refresh(warehouse, raw, read_files(spark, args.landing))
    else:
        build_models(warehouse, raw)
        report = check_models(warehouse)
    warehouse.register(MARTS)
    return report.orderBy("passed", "model", "column_name")


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.output, args.prefix)
    publish_layers(warehouse, _read_raw_feeds(spark, args.input, args))
    return describe_catalog(warehouse)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.input, args.prefix)
    store = Store(spark, args.input)
    if store.last_run:
        warehouses.publish_models(warehouse, store)
    else:
        warehouse.register(MARTS)
    if args.feeds:
        publish_views(warehouse, _read_raw_feeds(spark, args.feeds, args))
    return spark.sql(args.statement)


def _step(spark: SparkSession, args: argparse.Namespace) -> None:
    step, feeds = STEPS[args.job]
    store = Store(spark, args.output)
    run = Run(args.run, args.until)
    if feeds:
        step(store, run, *read_feeds(spark, args.input, *feeds))
    else:
        feed = FEEDS_BY_ENTITY[args.feed]
        step(store, run, *read_feeds(spark, args.input, feed), feed)
    if args.publish:
        warehouses.publish_models(Warehouse(spark, args.output, args.prefix), store)
    print(f"{store.root} is at run {store.last_run}")


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job, feeds = STREAMS[args.job]

    def read_stream(feed: Feed) -> DataFrame:
        feed_dir = f"{args.input}/{feed.table}"
        if args.job == "csv":
            return files.read_csv_stream(spark, feed_dir, args.files_per_batch)
        return files.read_feed_stream(spark, feed_dir, feed, args.files_per_batch)

    selected_feeds = () if feeds else (FEEDS_BY_ENTITY[args.feed],)
    streams = map(read_stream, feeds or selected_feeds)
    return job(Store(spark, args.output), *streams, *selected_feeds)


def _show(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    tables = Store(spark, args.input).tables()
    if args.table not in tables:
        raise SystemExit(f"{args.input} holds {sorted(tables)}, not {args.table}")
    return tables.read(args.table)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    store = Store(spark, args.input)
    store.apply(lambda tables: [tables.compact(name) for name in list(tables)])
    print(*store.unused_folders(), sep="\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="changeledger", description=changeledger.__doc__
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs that `run` accepts")

    def add_command(
        name: str, action: Callable, summary: str, input_help: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        subparser.add_argument("--input", required=True, help=input_help)
        subparser.add_argument(
            "--master", help="Spark master, if not set by spark-submit"
        )
        if action not in (_step, _compact):
            subparser.add_argument(
                "--save", help="write the result to this new Parquet folder"
            )
            subparser.add_argument(
                "--rows", type=int, default=40, help="rows to print without --save"
            )
        return subparser

    run = add_command(
        "run", _run, "run one job from start to end", "folder of input tables"
    )
    run.add_argument("job", choices=jobs(), metavar="JOB")
    run.add_argument("--output", help="where a job that stores tables keeps them")
    run.add_argument("--set", action="append", default=[], metavar="OPTION=VALUE")

    build = add_command(
        "build", _build, "rebuild and check the warehouse", "folder of input tables"
    )
    build.add_argument("--output", required=True, help="warehouse folder")
    build.add_argument(
        "--landing", help="first load the new CSV files in its raw_* folders"
    )

    publish = add_command(
        "publish", _publish, "catalogue all four layers", "folder of input tables"
    )
    publish.add_argument("--output", required=True, help="warehouse folder")

    sql = add_command(
        "sql", _sql, "query the built or kept marts", "warehouse or store folder"
    )
    sql.add_argument("statement")
    sql.add_argument(
        "--feeds", help="folder of input tables, to offer the views over them too"
    )
    for subparser in (build, publish, sql):
        subparser.add_argument(
            "--csv", action="store_true", help="read raw_*.csv, not raw_*.parquet"
        )
        subparser.add_argument(
            "--no-log-position", action="store_true", help="the CSV lacks _sdc_lsn"
        )
        subparser.add_argument(
            "--no-line-breaks", action="store_true", help="no CSV field holds any"
        )

    add_command("show", _show, "read a table of a store", "store folder").add_argument(
        "table"
    )
    add_command(
        "compact",
        _compact,
        "merge table parts and list the unused folders",
        "store folder",
    )

    step = add_command(
        "step", _step, "do one run of an incremental job", "folder of input tables"
    )
    step.add_argument("job", choices=STEPS)
    step.add_argument(
        "--run", type=int, required=True, help="number of this run, from 1"
    )
    step.add_argument("--until", type=datetime.fromisoformat, help="this run's cutoff")
    step.add_argument(
        "--publish", action="store_true", help="name its models in the catalog"
    )
    for subparser in (publish, sql, step):
        subparser.add_argument(
            "--prefix", default="", help="put before the layers' database names"
        )

    stream = add_command(
        "stream", _stream, "take in landed files", "parent of the raw_* folders"
    )
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("--files-per-batch", type=int, default=files.FILES_PER_BATCH)

    for subparser in (step, stream):
        subparser.add_argument(
            "--output", required=True, help="store folder of this job"
        )
        subparser.add_argument("--feed", choices=FEEDS_BY_ENTITY, default=CLAIMS.entity)
    return parser
