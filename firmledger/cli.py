"""Command-line interface to stage files, refresh or query the warehouse, or run a single job."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from firmledger import analytics, history, matching, models, plans, quality, streaming
from firmledger.errors import WarehouseError
from firmledger.plans.refresh import LAYERS, RefreshRun
from firmledger.plans.staging import stage_folders
from firmledger.plans.warehouse import Warehouse
from firmledger.runtime import build_session
from firmledger.sources.extracts import read_all_raw
from firmledger.streaming.jobs import TriggerConfig

_OUTPUT_HELP = "a new folder for the result; otherwise its first rows are shown"


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. Each takes a session and a data folder and returns a DataFrame."""
    packages = (plans, quality, history, analytics, matching, models, streaming)
    return {
        name: getattr(package, name) for package in packages for name in package.__all__
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 1 if a check aborted it or a refresh left a table unpublished."""
    arguments = _build_parser().parse_args(argv)
    try:
        return arguments.command(build_session(), arguments)
    except WarehouseError as error:
        print(f"stopped: {error}", file=sys.stderr)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="firmledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    stage_parser = subparsers.add_parser(
        "stage", help="load delimited files into the staging tables"
    )
    stage_parser.add_argument(
        "--files", required=True, help="holds smb, revexp and empl: folders or .csv"
    )
    stage_parser.add_argument("--warehouse", required=True)
    stage_parser.set_defaults(command=_stage)

    refresh_parser = subparsers.add_parser(
        "refresh", help="rebuild the warehouse, or one of its layers"
    )
    refresh_parser.add_argument("--warehouse", required=True)
    refresh_parser.add_argument("--run-date", required=True, metavar="YYYY-MM-DD")
    refresh_parser.add_argument(
        "--data", help="read Parquet extracts here instead of the staging tables"
    )
    refresh_parser.add_argument(
        "--strict", action="store_true", help="stop at an invalid row or key"
    )
    scope_group = refresh_parser.add_mutually_exclusive_group()
    scope_group.add_argument(
        "--layer", choices=LAYERS, help="build it from the stored layer before it"
    )
    scope_group.add_argument(
        "--resume", action="store_true", help="continue a run that was stopped"
    )
    refresh_parser.set_defaults(command=_refresh)

    sql_parser = subparsers.add_parser(
        "sql", help="query the tables, as views named LAYER_TABLE"
    )
    sql_parser.add_argument("--warehouse", required=True)
    sql_parser.add_argument("--output", help=_OUTPUT_HELP)
    sql_parser.add_argument("query")
    sql_parser.set_defaults(command=_sql)

    unused_parser = subparsers.add_parser(
        "unused", help="list the folders that no table reads any more"
    )
    unused_parser.add_argument("--warehouse", required=True)
    unused_parser.set_defaults(command=_list_unused)

    run_parser = subparsers.add_parser(
        "run", help="run one job; 'run --help' lists them"
    )
    job_subparsers = run_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in all_jobs().items():
        docstring = inspect.getdoc(job)
        job_parser = job_subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        job_parser.set_defaults(command=_run, job=job)
        _add_job_options(job_parser, job)
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the session and the data folder."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument(
        "--data", required=True, help="holds each input as NAME.parquet"
    )
    parser.add_argument("--output", help=_OUTPUT_HELP)
    for param in _get_job_parameters(job):
        flag = f"--{param.name.replace('_', '-')}"
        default = param.default
        if param.name == "warehouse_dir":
            parser.add_argument(
                "--warehouse", dest=param.name, help="otherwise nothing is kept"
            )
        elif isinstance(default, TriggerConfig):
            parser.add_argument(
                "--files-per-batch", type=int, default=default.files_per_batch
            )
            parser.add_argument(
                "--interval", help="keep running, such as every '5 minutes'"
            )
            parser.add_argument("--buckets", type=int, default=default.buckets)
        elif isinstance(default, bool):
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        else:
            arg_type = str if default is None else type(default)
            parser.add_argument(
                flag, type=arg_type, default=default, help="default: %(default)s"
            )


def _stage(spark: SparkSession, arguments: argparse.Namespace) -> int:
    staged = stage_folders(Warehouse(spark, arguments.warehouse), arguments.files)
    for source, df in staged.items():
        print(f"stg {source.name:20} {df.count():>14,} rows")
    return 0


def _refresh(spark: SparkSession, arguments: argparse.Namespace) -> int:
    raw_extracts = read_all_raw(spark, arguments.data) if arguments.data else None
    warehouse = Warehouse(spark, arguments.warehouse)
    refresh = RefreshRun(warehouse, arguments.run_date, raw_extracts, arguments.strict)
    layer = arguments.layer
    reports = refresh.run_layer(layer) if layer else refresh.run(arguments.resume)
    for report in reports:
        status = "published" if report.published else "WITHHELD for a broken key"
        print(
            f"{report.layer:3} {report.table_name:20} {report.row_count:>14,} rows  {status}"
        )
    return 0 if all(report.published for report in reports) else 1


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> int:
    Warehouse(spark, arguments.warehouse).register_views()
    _write_or_show(spark.sql(arguments.query), arguments.output)
    return 0


def _list_unused(spark: SparkSession, arguments: argparse.Namespace) -> int:
    for folder in Warehouse(spark, arguments.warehouse).unused_folders():
        print(folder)
    return 0


def _run(spark: SparkSession, arguments: argparse.Namespace) -> int:
    if "interval" in arguments:
        arguments.pace = TriggerConfig(
            arguments.files_per_batch, arguments.interval, arguments.buckets
        )
    job_kwargs = {
        param.name: getattr(arguments, param.name)
        for param in _get_job_parameters(arguments.job)
    }
    _write_or_show(arguments.job(spark, arguments.data, **job_kwargs), arguments.output)
    return 0


def _write_or_show(result: DataFrame, output_path: str | None) -> None:
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)
