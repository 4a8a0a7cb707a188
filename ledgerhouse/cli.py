"""CLI for the daily and monthly pipelines, their individual steps, data tests and built-in jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import SparkSession

from ledgerhouse.functions.dates import parse_date
from ledgerhouse.jobs import JOBS
from ledgerhouse.learning.lapse import (
    get_lapse_scores_table,
    get_lapse_model_store,
    train_lapse_model,
    run_lapse_scoring,
)
from ledgerhouse.plans.bronze import (
    read_bronze,
    copy_deliveries,
    land_json,
    register_bronze,
)
from ledgerhouse.plans.daily_ingestion import (
    make_snapshot_completeness_check,
    run_daily_ingestion,
)
from ledgerhouse.plans.erasure import find_folders_to_purge, run_erasure
from ledgerhouse.plans.history_table import HISTORIES, HistoryTable
from ledgerhouse.plans.mart import publish_mart
from ledgerhouse.plans.monthly_close import load_months, run_monthly_close
from ledgerhouse.plans.rebuild import run_rebuild
from ledgerhouse.plans.steps import LoadHook, sql_step
from ledgerhouse.plans.warehouse import GOLD, LAYERS, Warehouse
from ledgerhouse.quality.columns import (
    accepted_values_audit,
    not_null_audit,
    orphans_audit,
    unique_audit,
)
from ledgerhouse.quality.histories import valid_history
from ledgerhouse.quality.keys import TABLE_KEYS, run_key_tests
from ledgerhouse.reports.stored import MART_REPORTS, run_reports
from ledgerhouse.session import build_session, utc_now
from ledgerhouse.sources.feeds import ACCOUNTS, BRONZE_FEEDS, TRANSACTIONS, Sources
from ledgerhouse.sources.landing import stream_json_files

_DATA_TESTS = {
    "unique": unique_audit,
    "not_null": not_null_audit,
    "accepted_values": accepted_values_audit,
    "orphans": orphans_audit,
}

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a data test fails, or an erasure leaves files to purge."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerhouse").setLevel(logging.INFO)
    return options.command(options) or 0


def _monthly_close(options: argparse.Namespace) -> None:
    """Land new JSON files, rebuild the history tables, load the previous month and publish the mart."""
    warehouse = _build_warehouse(options)
    json_stream = stream_json_files(warehouse.spark, options.inbox)
    run_monthly_close(
        warehouse,
        _resolve_sources(options),
        json_stream,
        options.run_date,
        options.reset_bookmark,
        **_build_sql_steps(options),
    )


def _daily_ingestion(options: argparse.Namespace) -> None:
    """Load the given business dates into the history tables."""
    hooks = _build_sql_steps(options)
    if options.max_missing is not None:
        hooks["before_load"].insert(
            0,
            make_snapshot_completeness_check(
                _resolve_sources(options), options.max_missing
            ),
        )
    report = run_daily_ingestion(
        _build_warehouse(options),
        _resolve_sources(options),
        options.dates,
        options.tables,
        without_deletes=options.without_deletes,
        reapply=options.reapply,
        **hooks,
    )
    report.orderBy("business_date", "table_name").show(
        len(options.dates) * len(options.tables)
    )


def _land(options: argparse.Namespace) -> None:
    """Land new JSON files as bronze Parquet."""
    warehouse = _build_warehouse(options)
    land_json(
        warehouse,
        stream_json_files(warehouse.spark, options.inbox),
        options.reset_bookmark,
    ).show(_MAX_DISPLAY_ROWS)


def _register(options: argparse.Namespace) -> None:
    """Drop and recreate the bronze tables."""
    warehouse = _build_warehouse(options)
    if options.copy:
        copy_deliveries(warehouse, _resolve_sources(options))
    print(
        *register_bronze(warehouse, _resolve_sources(options), options.only).values(),
        sep="\n",
    )


def _initial_load(options: argparse.Namespace) -> None:
    """Rebuild history tables from all bronze data, first landing new JSON files if --inbox is set."""
    warehouse = _build_warehouse(options)
    json_stream = (
        stream_json_files(warehouse.spark, options.inbox) if options.inbox else None
    )
    run_rebuild(
        warehouse,
        _resolve_sources(options),
        json_stream,
        options.tables,
        **_build_sql_steps(options),
    )


def _late_snapshot(options: argparse.Namespace) -> None:
    """Merge late-arriving snapshots into daily-loaded or replayed history tables that already contain later dates."""
    warehouse = _build_warehouse(options)
    with warehouse.run():
        for history in map(HISTORIES.get, options.tables):
            bronze_df = read_bronze(warehouse, history.feed, _resolve_sources(options))
            for day in options.dates:
                HistoryTable(warehouse, history).insert_late_snapshot(bronze_df, day)


def _monthly_load(options: argparse.Namespace) -> None:
    """Load or restate the given months of the monthly tables from the history tables, and publish the mart."""
    warehouse = _build_warehouse(options)
    load_months(warehouse, options.dates, utc_now(), options.corrected)
    print(publish_mart(warehouse))


def _reports(options: argparse.Namespace) -> None:
    """Write the mart reports from the warehouse tables and show their control totals."""
    totals = run_reports(_build_warehouse(options), options.reports)
    totals.orderBy(*totals.columns[:2]).show(totals.count(), truncate=False)


def _erase(options: argparse.Namespace) -> int:
    """Erase customers from the warehouse, and list the replaced folders that the retention job must delete."""
    warehouse = _build_warehouse(options)
    report = run_erasure(warehouse, warehouse.spark.read.parquet(options.customers))
    report.orderBy(*report.columns[:2]).show(report.count(), truncate=False)
    folders = find_folders_to_purge(warehouse)
    print(*folders, sep="\n")
    return 1 if folders else 0


def _train_lapse(options: argparse.Namespace) -> None:
    """Train and save a new lapse model, and print its version number."""
    warehouse = _build_warehouse(options)
    feeds = [
        read_bronze(warehouse, feed, _resolve_sources(options))
        for feed in (ACCOUNTS, TRANSACTIONS)
    ]
    print(
        get_lapse_model_store(warehouse).save(
            train_lapse_model(*feeds, options.cut_off, timedelta(days=options.horizon))
        )
    )


def _score_lapse(options: argparse.Namespace) -> None:
    """Score account snapshots with a saved version of the lapse model, and publish the scores."""
    warehouse = _build_warehouse(options)
    feeds = [
        read_bronze(warehouse, feed, _resolve_sources(options))
        for feed in (ACCOUNTS, TRANSACTIONS)
    ]
    for day in options.dates:
        run_lapse_scoring(
            get_lapse_model_store(warehouse),
            options.version,
            day,
            *feeds,
            get_lapse_scores_table(warehouse),
        )
    print(
        get_lapse_scores_table(warehouse).publish(
            warehouse.schema_of(GOLD), "account_lapse_scores"
        )
    )


def _check(options: argparse.Namespace) -> int:
    """Run data tests on all bronze data, including landed rows, and store the results."""
    warehouse = _build_warehouse(options)
    feeds = {
        feed: read_bronze(warehouse, feed, _resolve_sources(options))
        for feed in BRONZE_FEEDS
    }
    reports = [_DATA_TESTS[name](feeds).report(warehouse) for name in options.tests]
    return 0 if all(report.passed for report in reports) else 1


def _check_histories(options: argparse.Namespace) -> int:
    """Check the history tables for conflicting versions."""
    warehouse = _build_warehouse(options)
    tables = [HistoryTable(warehouse, HISTORIES[name]) for name in options.tables]
    reports = [
        valid_history(table.read(), table.history.name, table.spec.keys).report(
            warehouse
        )
        for table in tables
    ]
    return 0 if all(report.passed for report in reports) else 1


def _check_keys(options: argparse.Namespace) -> int:
    """Check the history tables, monthly tables and mart for null and duplicate keys."""
    summaries = run_key_tests(_build_warehouse(options), options.tables)
    summaries.show(truncate=False)
    return 0 if summaries.filter("NOT passed").isEmpty() else 1


def _retired(options: argparse.Namespace) -> None:
    """List warehouse folders that are no longer in use."""
    for folder in _build_warehouse(options).retired_folders():
        print(folder)


def _run(options: argparse.Namespace) -> None:
    """Run a built-in job and show or write its result."""
    job = JOBS[options.job]
    parameters = _parse_job_parameters(job, options.set)
    if options.warehouse:
        if "warehouse" not in inspect.signature(job).parameters:
            raise SystemExit(f"{options.job} takes no warehouse")
        parameters["warehouse"] = Warehouse(
            _get_or_create_session(options), options.warehouse
        )
    result = job(_get_or_create_session(options), options.data, **parameters)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(_MAX_DISPLAY_ROWS)


def _jobs(options: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job in JOBS.items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _parse_job_parameters(job: Callable, settings: Sequence[str]) -> dict[str, object]:
    """Parse `name=value` strings into job keyword arguments, converting each value to the type of its default."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
    }
    defaults.pop("warehouse", None)
    converters = {date: parse_date, int: int, type(None): str}
    parameters = {}
    for name, _, value in (setting.partition("=") for setting in settings):
        if name not in defaults or type(defaults[name]) not in converters:
            raise SystemExit(
                f"{job.__name__} has no parameter {name!r} that can be set here"
            )
        parameters[name] = converters[type(defaults[name])](value)
    return parameters


def _get_or_create_session(options: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(options.master)


def _resolve_sources(options: argparse.Namespace) -> Sources:
    path_overrides = {
        feed.name: getattr(options, f"{feed.name}_path") for feed in BRONZE_FEEDS
    }
    if not options.data and not all(path_overrides.values()):
        raise SystemExit(
            "name the folder of the feeds with --data, or the path of every feed"
        )
    return {
        feed.name: path_overrides[feed.name] or feed.location(options.data)
        for feed in BRONZE_FEEDS
    }


def _build_sql_steps(options: argparse.Namespace) -> dict[str, list[LoadHook]]:
    return {
        "before_load": [*map(sql_step, options.before_sql)],
        "after_load": [*map(sql_step, options.after_sql)],
    }


def _build_warehouse(options: argparse.Namespace) -> Warehouse:
    schema_overrides = {layer: getattr(options, f"{layer}_schema") for layer in LAYERS}
    layer_schemas = {
        layer: schema for layer, schema in schema_overrides.items() if schema
    }
    return Warehouse(
        _get_or_create_session(options),
        options.warehouse,
        options.schema,
        layer_schemas,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerhouse", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable, *shared_options: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_options in shared_options:
            add_options(subparser)
        return subparser

    load_options = (_source_options, _warehouse_options)
    close_parser = add_command(
        "monthly-close", _monthly_close, *load_options, _inbox_options, _step_options
    )
    close_parser.add_argument(
        "--run-date",
        type=parse_date,
        default=utc_now().date(),
        help="the month before it is closed",
    )

    daily_parser = add_command(
        "daily-ingestion",
        _daily_ingestion,
        *load_options,
        _dates_option,
        _tables_option,
        _step_options,
    )
    daily_parser.add_argument(
        "--without-deletes",
        nargs="+",
        choices=list(HISTORIES),
        default=[],
        help="absent keys stay",
    )
    daily_parser.add_argument(
        "--max-missing",
        type=float,
        help="stop if a snapshot lacks more than this share of keys",
    )
    daily_parser.add_argument(
        "--reapply",
        action="store_true",
        help="load the last date again, after a resend",
    )

    add_command("land", _land, _warehouse_options, _inbox_options)
    register_parser = add_command("register", _register, *load_options)
    register_parser.add_argument("--only", help="name of the one source to register")
    register_parser.add_argument(
        "--copy",
        action="store_true",
        help="first copy the feeds into the warehouse, for erasures",
    )
    initial_parser = add_command(
        "initial-load", _initial_load, *load_options, _tables_option, _step_options
    )
    initial_parser.add_argument(
        "--inbox", help="folder of delivered JSON files to land first"
    )
    late_parser = add_command(
        "late-snapshot", _late_snapshot, *load_options, _dates_option
    )
    late_parser.add_argument(
        "--tables", nargs="+", choices=list(HISTORIES), required=True
    )
    monthly_parser = add_command(
        "monthly-load", _monthly_load, _warehouse_options, _dates_option
    )
    monthly_parser.add_argument(
        "--corrected",
        action="store_true",
        help="no month-end gap and no superseded transactions",
    )

    reports_parser = add_command("reports", _reports, _warehouse_options)
    reports_parser.add_argument(
        "--reports", nargs="+", choices=list(MART_REPORTS), default=list(MART_REPORTS)
    )
    erase_parser = add_command("erase", _erase, _warehouse_options)
    erase_parser.add_argument(
        "--customers",
        required=True,
        help="Parquet table with the cust_id of each customer to erase",
    )
    train_parser = add_command("train-lapse", _train_lapse, *load_options)
    train_parser.add_argument(
        "--cut-off",
        type=parse_date,
        required=True,
        help="last day whose rows are learned from",
    )
    train_parser.add_argument(
        "--horizon", type=int, default=90, help="days within which a lapse is predicted"
    )
    score_parser = add_command(
        "score-lapse", _score_lapse, *load_options, _dates_option
    )
    score_parser.add_argument(
        "--version", type=int, required=True, help="as printed by train-lapse"
    )

    check_parser = add_command("check", _check, *load_options)
    check_parser.add_argument(
        "--tests",
        nargs="+",
        choices=list(_DATA_TESTS),
        default=list(_DATA_TESTS),
        help="default: all",
    )
    add_command("check-histories", _check_histories, _warehouse_options, _tables_option)
    keys_parser = add_command("check-keys", _check_keys, _warehouse_options)
    keys_parser.add_argument(
        "--tables",
        nargs="+",
        choices=list(TABLE_KEYS),
        default=list(TABLE_KEYS),
        help="default: all",
    )
    add_command("retired", _retired, _warehouse_options)

    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "job", choices=list(JOBS), metavar="JOB", help="see the command `jobs`"
    )
    run_parser.add_argument(
        "--data",
        required=True,
        help="folder of the feeds: raw_customers.parquet and so on",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter, such as year=2025",
    )
    run_parser.add_argument(
        "--warehouse",
        help="for staging, streams, mart reports and models: the warehouse to work in",
    )
    run_parser.add_argument("--output", help="new folder for the result, as Parquet")
    add_command("jobs", _jobs)
    return parser


def _source_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--data", help="folder of the feeds: raw_customers.parquet and so on"
    )
    for feed in BRONZE_FEEDS:
        parser.add_argument(
            f"--{feed.name.replace('_', '-')}-path",
            help="file or folder, if it is not under --data",
        )


def _step_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--before-sql",
        action="append",
        default=[],
        help="statement to run before each load",
    )
    parser.add_argument(
        "--after-sql",
        action="append",
        default=[],
        help="statement to run after each load",
    )


def _warehouse_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="folder of the tables that are written"
    )
    parser.add_argument(
        "--schema",
        help="schema or catalog.schema of all layers; default: the session's",
    )
    for layer in LAYERS:
        parser.add_argument(
            f"--{layer}-schema", help=f"schema or catalog.schema of the {layer} layer"
        )


def _inbox_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--inbox",
        required=True,
        help="folder of delivered JSON files, one subfolder per feed",
    )
    parser.add_argument(
        "--reset-bookmark", action="store_true", help="land all files again"
    )


def _dates_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--dates",
        type=parse_date,
        nargs="+",
        required=True,
        help="business dates, as yyyy-MM-dd",
    )


def _tables_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--tables",
        nargs="+",
        choices=list(HISTORIES),
        default=list(HISTORIES),
        help="default: all",
    )
