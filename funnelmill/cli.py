"""Command-line interface: `python -m funnelmill <command>`. Exits with 1 if a data check fails."""

import argparse
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelmill.metrics.locks import MetricDriftError, MetricLock
from funnelmill.plans.build import build_and_check
from funnelmill.plans.catalog import discover_queries, run_query
from funnelmill.plans.dashboard import refresh_dashboard
from funnelmill.plans.impact import MAIN_RESULTS, compare_settings
from funnelmill.plans.publish import audit_and_publish, release_with_metric_lock
from funnelmill.plans.warehouse import MARTS, MixedBuilds, Warehouse
from funnelmill.quality.gate import (
    ChecksFailed,
    check_stored_marts,
    check_stored_structure,
)
from funnelmill.session import start_session
from funnelmill.settings import DEFAULTS, Settings
from funnelmill.sources.csv_extracts import (
    column_profile,
    export_extracts,
    load_extracts,
)
from funnelmill.sources.raw import SchemaMismatchError
from funnelmill.sources.schemas import WAREHOUSE_TABLES
from funnelmill.storage.commits import CommitLog
from funnelmill.storage.tables import Table
from funnelmill.streaming.deals import CurrentStage
from funnelmill.streaming.feeds import FeedJob
from funnelmill.streaming.freshness import FeedFreshness
from funnelmill.streaming.leads import MqlDetection, SpeedToLead
from funnelmill.streaming.touches import CampaignDaily, TouchIngest, TouchSessions

_MAX_DISPLAY_ROWS = 100

_SETTING_TYPES = {
    "anchor": date.fromisoformat,
    "period_start": date.fromisoformat,
    "period_end": date.fromisoformat,
    "mql_score": int,
    "naive_mql_score": int,
}

STREAMS: dict[str, Callable[[Warehouse, str], FeedJob]] = {
    "touch-ingest": lambda warehouse, path: TouchIngest(warehouse.spark, path),
    "campaign-daily": lambda warehouse, path: CampaignDaily(warehouse.spark, path),
    "touch-sessions": lambda warehouse, path: TouchSessions(warehouse.spark, path),
    "current-stage": lambda warehouse, path: CurrentStage(warehouse.spark, path),
    "mql-detection": lambda warehouse, path: MqlDetection(
        warehouse.spark, path, warehouse.settings
    ),
    "freshness": lambda warehouse, path: FeedFreshness(
        warehouse.spark, path, warehouse.settings
    ),
    "speed-to-lead": SpeedToLead,
}


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _settings(args: argparse.Namespace, base: Settings = DEFAULTS) -> Settings:
    return replace(
        base, **{name: getattr(args, name) for name in _SETTING_TYPES if name in args}
    )


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.source, _settings(args))


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV extracts as typed raw tables and print the resulting source directory."""
    load = load_extracts(spark, args.extracts, args.destination)
    _show(column_profile(load.read_all()))
    print(load.path)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the raw tables as sorted CSV extracts."""
    tables = Warehouse(spark, args.source).several(WAREHOUSE_TABLES)
    _show(export_extracts(spark, tables, args.destination))


def _get_metric_lock(
    spark: SparkSession, args: argparse.Namespace
) -> MetricLock | None:
    return MetricLock(spark, args.lock) if args.lock else None


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build all marts, then run the data quality checks."""
    warehouse = _create_warehouse(spark, args)
    lock = _get_metric_lock(spark, args)
    build, checks = build_and_check(warehouse, args.marts, args.resume, lock)
    _show(build.inventory())
    checks.raise_on_failure()


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the quality gate on stored marts using their build settings, without rebuilding them."""
    run_checks = check_stored_structure if args.structure else check_stored_marts
    checks = run_checks(spark, args.source, args.marts)
    _show(checks.summary())
    checks.raise_on_failure()


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Atomically publish a copy of the stored marts if it passes the quality gate."""
    warehouse = Warehouse.open(spark, args.source, args.marts)
    lock = _get_metric_lock(spark, args)
    result = audit_and_publish(
        warehouse,
        warehouse.several(MARTS),
        args.destination,
        lock=lock,
        approved=args.approve,
    )
    result.checks.raise_on_failure()


def _release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build all marts and release them if no keys are missing and no locked KPI has drifted."""
    lock = MetricLock(spark, args.lock)
    release_with_metric_lock(
        _create_warehouse(spark, args), args.destination, lock, args.approve
    )


def _impact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write and count the rows that would change under the given settings."""
    current = (
        Warehouse.open(spark, args.source, args.marts).settings
        if args.marts
        else DEFAULTS
    )
    proposed = _settings(args, current)
    _show(
        compare_settings(
            spark, args.source, current, proposed, args.destination, args.only
        )
    )


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the dashboard's mart copies and page datasets."""
    _show(refresh_dashboard(spark, args.marts, args.destination))


def _lock(spark: SparkSession, args: argparse.Namespace) -> None:
    """Lock the current KPI values for a fixed source as the baseline."""
    MetricLock(spark, args.lock).lock(_create_warehouse(spark, args).dim_metric_catalog)


def _verify_lock(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute the KPIs and fail if any has drifted from its locked value."""
    MetricLock(spark, args.lock).verify(
        _create_warehouse(spark, args).overall_metrics()
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the files that have landed, or keep running with --every."""
    job = STREAMS[args.job](_create_warehouse(spark, args), args.destination)
    job.start(args.landing, args.files_per_batch, args.every).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query with the given settings, then preview the result or write it in full."""
    result = run_query(spark, args.source, args.name, _settings(args))
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a table's small batches into a single directory."""
    Table(spark, args.table).compact()


def _list_live_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the live data directories of a table or release, for use with any Parquet reader."""
    for path in CommitLog(spark, args.output).live_paths():
        print(path)


def _list_unused_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the data directories of a table or release that are no longer visible to readers."""
    for path in CommitLog(spark, args.output).unused_paths():
        print(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="funnelmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_args: str, has_settings: bool = False
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        for setting, arg_type in _SETTING_TYPES.items() if has_settings else ():
            flag = "--" + setting.replace("_", "-")
            subparser.add_argument(flag, type=arg_type, default=argparse.SUPPRESS)
        return subparser

    add_command("load", _load, "extracts", "destination")
    add_command("export", _export, "source", "destination")
    build = add_command("build", _build, "source", "marts", has_settings=True)
    build.add_argument(
        "--resume", action="store_true", help="keep marts that are complete"
    )
    check = add_command("check", _check, "source", "marts")
    check.add_argument(
        "--structure", action="store_true", help="check grains and keys instead"
    )
    publish = add_command("publish", _publish, "source", "marts", "destination")
    release = add_command(
        "release", _release, "source", "destination", "lock", has_settings=True
    )
    for subparser in (build, publish):
        subparser.add_argument(
            "--lock", help="fail if a KPI has drifted from the lock stored here"
        )
    for subparser in (publish, release):
        subparser.add_argument(
            "--approve", action="store_true", help="make these KPIs the lock"
        )
    impact = add_command("impact", _impact, "source", "destination", has_settings=True)
    impact.add_argument(
        "--marts", help="start from the settings of this build, not the defaults"
    )
    impact.add_argument(
        "--only", nargs="+", default=MAIN_RESULTS, help="marts or queries"
    )
    add_command("dashboard", _dashboard, "marts", "destination")
    add_command("lock", _lock, "source", "lock", has_settings=True)
    add_command("verify-lock", _verify_lock, "source", "lock", has_settings=True)
    stream = add_command(
        "stream", _stream, "source", "landing", "destination", has_settings=True
    )
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--every", help="how often to look for files, such as '5 minutes'"
    )
    query = add_command("query", _query, "source", has_settings=True)
    query.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument("--output", help="a new folder for the result, as Parquet")
    add_command("compact", _compact, "table")
    add_command("live", _list_live_folders, "output")
    add_command("unused", _list_unused_folders, "output")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(spark or start_session(), args)
    except (
        ChecksFailed,
        MetricDriftError,
        MixedBuilds,
        SchemaMismatchError,
        FileNotFoundError,
    ) as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0
