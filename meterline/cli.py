"""CLI entry point: ``python -m meterline JOB DATA_DIR [options]``. Options are derived from each job's signature."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from decimal import Decimal
from typing import Any

from meterline.jobs import JOBS
from meterline.operators.pricing import LIST_PRICES, PriceList
from meterline.periods import ONE_DAY
from meterline.session import build_session
from meterline.sources.catalog import SOURCES, table_paths
from meterline.streaming.runner import TriggerConfig

_PARSERS: dict[str, Callable[[str], Any]] = {
    "datetime": datetime.fromisoformat,
    "float": float,
    "int": int,
    "str": str,
}
# Rerunning these jobs without their output directory would duplicate external side effects.
_CHECKPOINT_REQUIRED_JOBS = {"post_chat_messages"}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    job = JOBS[args.job]
    tables = table_paths(args.data_dir) | dict(args.table)
    options = _job_options(job, args)
    result = job(build_session(args.master), tables, **options)
    if args.save:
        result.write.save(args.save, args.format, header=True)
    else:
        result.show(args.show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="meterline", description="Usage and cost trend reporting on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_common_options(subparser)
        for parameter in inspect.signature(job).parameters.values():
            _add_job_option(subparser, parameter, name in _CHECKPOINT_REQUIRED_JOBS)
    return parser


def calendar_date(text: str) -> date:
    """Parse a YYYY-MM-DD date or ``yesterday`` (in UTC). This is the only place that reads the system clock."""
    return (
        datetime.now(timezone.utc).date() - ONE_DAY
        if text == "yesterday"
        else date.fromisoformat(text)
    )


def _add_common_options(subparser: argparse.ArgumentParser) -> None:
    add = subparser.add_argument
    add("data_dir", help="folder with one TABLE.parquet per input table")
    add(
        "--table",
        action="append",
        default=[],
        type=_parse_table_path,
        metavar="TABLE=PATH",
        help="read a table elsewhere",
    )
    add("--master", help="Spark master; by default the one given to spark-submit")
    add(
        "--save",
        metavar="PATH",
        help="write the returned rows to this new folder instead of showing some",
    )
    add(
        "--format",
        default="parquet",
        choices=["parquet", "orc", "json", "csv"],
        help="format for --save",
    )
    add("--show", type=int, default=20, metavar="N", help="number of rows to show")


def _add_job_option(
    subparser: argparse.ArgumentParser,
    parameter: inspect.Parameter,
    needs_checkpoint: bool,
) -> None:
    add = subparser.add_argument
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.annotation == "date":
        # Required because a scheduled run using the job's fixed default date would send the same stale report daily.
        add(
            flag,
            type=calendar_date,
            required=True,
            metavar="DATE",
            help="YYYY-MM-DD or 'yesterday'",
        )
    elif parameter.name == "output_dir" and needs_checkpoint:
        add(
            flag,
            required=True,
            help="folder that remembers what earlier runs have done",
        )
    elif parse := _PARSERS.get(parameter.annotation.removesuffix(" | None")):
        add(flag, type=parse, default=parameter.default, help="default: %(default)s")
    elif parameter.name == "prices":
        add(
            "--standard-price",
            type=Decimal,
            default=LIST_PRICES.standard,
            help="dollars per credit at level Standard",
        )
        add(
            "--other-price",
            type=Decimal,
            default=LIST_PRICES.other,
            help="dollars per credit at any other level",
        )
    elif parameter.name == "cadence":
        add(
            "--interval",
            help="keep running and start a batch this often, such as '5 minutes'",
        )
        add("--max-files-per-batch", type=int, metavar="N")


def _job_options(job: Callable, args: argparse.Namespace) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters
    options = {
        name: value
        for name, value in vars(args).items()
        if name in parameters and name != "data_dir"
    }
    if "prices" in parameters:
        options["prices"] = PriceList(args.standard_price, args.other_price)
    if "cadence" in parameters:
        options["cadence"] = TriggerConfig(args.interval, args.max_files_per_batch)
    return options


def _parse_table_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    known_tables = [source.name for source in SOURCES]
    if name not in known_tables or not path:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=PATH with one of {', '.join(known_tables)}"
        )
    return name, path
