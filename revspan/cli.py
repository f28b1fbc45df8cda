"""Command-line interface: ``python -m revspan <command>``."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from dataclasses import fields

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from revspan.jobs import all_jobs
from revspan.plans.build import build_from_source, build_layer, dry_run, load_mapping
from revspan.plans.stored import LAYERS, register_views, summarize_stored_tables
from revspan.quality.data_tests import run_data_tests
from revspan.session import get_session
from revspan.settings import ModelSettings
from revspan.sources.folders import materialize
from revspan.sources.inputs import read_source
from revspan.sources.warehouse import MissingTableError, Warehouse


def _get_setting_overrides(args: argparse.Namespace) -> dict:
    return {
        field.name: value
        for field in fields(ModelSettings)
        if (value := getattr(args, field.name)) is not None
    }


def _show_report(report: DataFrame) -> None:
    """Print every row of a table, column or test report without truncation."""
    report = materialize(report)
    report.show(report.count(), truncate=False)


def _build(spark: SparkSession, args: argparse.Namespace) -> int:
    """build all four layers, resuming an interrupted run if the inputs are unchanged"""
    warehouse = Warehouse(spark, args.output)
    options = {"resume": not args.fresh, "publish_as": args.publish}
    mapping = load_mapping(spark, args.mapping)
    settings = ModelSettings(**_get_setting_overrides(args))
    if reused := build_from_source(
        args.source, mapping, warehouse, settings, args.format, **options
    ):
        print(f"kept from an earlier run: {', '.join(reused)}")
    _show_report(summarize_stored_tables(warehouse))
    return 0


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> int:
    """rebuild one layer from its stored upstream layers"""
    warehouse = Warehouse(spark, args.output)
    source = read_source(spark, args.source, args.format) if args.source else None
    build_layer(
        warehouse,
        args.layer,
        source,
        load_mapping(spark, args.mapping),
        **_get_setting_overrides(args),
    )
    print(f"rebuilt {', '.join(LAYERS[args.layer])}")
    return 0


def _dry_run(spark: SparkSession, args: argparse.Namespace) -> int:
    """validate a mapping on an empty copy of the source and store the output schemas as results/dry_run"""
    source = read_source(spark, args.source, args.format)
    settings = ModelSettings(**_get_setting_overrides(args))
    warehouse = Warehouse(spark, args.output)
    report = dry_run(source, load_mapping(spark, args.mapping), warehouse, settings)
    _show_report(warehouse.table("results", "dry_run").replace(report).read())
    return 0


def _test(spark: SparkSession, args: argparse.Namespace) -> int:
    """run the data tests on a build; the exit status is 1 if any fails"""
    results = run_data_tests(Warehouse(spark, args.output))
    _show_report(results)
    return 0 if results.filter("NOT passed").isEmpty() else 1


def _register(spark: SparkSession, args: argparse.Namespace) -> int:
    """register a build's tables as persistent catalog views, one schema per layer"""
    print("\n".join(register_views(Warehouse(spark, args.output), args.prefix)))
    return 0


def _expired(spark: SparkSession, args: argparse.Namespace) -> int:
    """list the paths of expired table versions, which are safe to delete when no job is writing"""
    for path in Warehouse(spark, args.output).expired_paths(args.keep):
        print(path)
    return 0


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    """run one job on a data directory and store its result as results/<job>"""
    job = all_jobs()[args.job]
    accepts_output = "output" in inspect.signature(job).parameters
    result = (
        job(spark, args.data_dir, output=args.output)
        if accepts_output
        else job(spark, args.data_dir)
    )
    table = Warehouse(spark, args.output).table("results", args.job).replace(result)
    table.read().show(truncate=32)
    print(f"stored in {table.single_folder()}")
    return 0


def _add_model_options(command: argparse.ArgumentParser, needs_source: bool) -> None:
    command.add_argument(
        "--source",
        required=needs_source,
        help="billing table: a path or a catalog name",
    )
    command.add_argument(
        "--format",
        help="parquet, orc, csv, json or table; by default told from the source",
    )
    command.add_argument(
        "--mapping", help="column mapping CSV; by default the standard mapping"
    )
    command.add_argument("--fiscal-start-month", type=int, metavar="MONTH")
    for period in ("monthly", "quarterly", "yearly"):
        command.add_argument(f"--{period}-lag", type=int, metavar="MONTHS")
    command.add_argument("--volume-column", metavar="COLUMN")
    command.add_argument("--mrr-column", metavar="COLUMN")
    command.add_argument("--key-separator", metavar="TEXT")
    for flag in ("--direct-mrr", "--fill-blanks", "--price-volume"):
        command.add_argument(flag, action=argparse.BooleanOptionalAction)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="revspan", description="Recurring-revenue analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")
    commands = {}
    for handler in (_build, _rebuild, _dry_run, _test, _register, _expired, _run):
        name = handler.__name__.strip("_").replace("_", "-")
        commands[name] = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        commands[name].add_argument(
            "--output", required=True, help="folder that holds the stored tables"
        )
        commands[name].set_defaults(action=handler)
    for name in ("build", "rebuild", "dry-run"):
        _add_model_options(commands[name], needs_source=name != "rebuild")
    commands["build"].add_argument(
        "--fresh",
        action="store_true",
        help="rewrite even the tables that are up to date",
    )
    commands["build"].add_argument(
        "--publish",
        nargs="?",
        const="",
        metavar="PREFIX",
        help="also register the tables",
    )
    commands["expired"].add_argument(
        "--keep", type=int, default=2, help="versions to keep of each table"
    )
    commands["rebuild"].add_argument("layer", choices=list(LAYERS))
    commands["register"].add_argument(
        "--prefix", default="", help="text to put before each schema's name"
    )
    commands["run"].add_argument("job", choices=list(all_jobs()), metavar="JOB")
    commands["run"].add_argument(
        "--data-dir",
        required=True,
        help="folder with the input tables as <name>.parquet",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status: 2 for an invalid mapping or setting, or a missing input."""
    args = _parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in all_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    try:
        return args.action(SparkSession.getActiveSession() or get_session(), args)
    except (ValueError, MissingTableError, AnalysisException) as error:
        print(f"revspan: {error}", file=sys.stderr)
        return 2
