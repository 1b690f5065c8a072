"""The command line: ``python -m fieldops --help``."""

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame

from fieldops.functions.draws import DEFAULT_SEED
from fieldops.jobs import STREAMS, discover_jobs
from fieldops.plans.loads import refresh_and_report
from fieldops.session import build_session
from fieldops.synthesis.tables import StarSize, generate_star_schema
from fieldops.warehouse import Warehouse


def _list(_: argparse.Namespace) -> None:
    """List the jobs and their parameters."""
    for name, job in discover_jobs().items():
        options = list(inspect.signature(job).parameters.values())[2:]
        print(
            name, *(f"{option.name}={json.dumps(option.default)}" for option in options)
        )
        print("   ", inspect.getdoc(job).splitlines()[0])


def _generate(args: argparse.Namespace) -> DataFrame:
    """Fill a warehouse with seeded stand-in data."""
    spark = build_session()
    warehouse = Warehouse(spark, args.warehouse)
    tables = generate_star_schema(spark, StarSize().scaled(args.scale), args.seed)
    warehouse.replace_star(tables, free_of_copies=True)
    return warehouse.row_counts()


def _refresh(args: argparse.Namespace) -> DataFrame:
    """Reload a warehouse from a delivery and report the headline findings."""
    return refresh_and_report(
        build_session(), args.source, args.warehouse, args.drop_copies
    )


def _sql(args: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL statement over a warehouse's tables and views."""
    return Warehouse.open(build_session(), args.warehouse).spark.sql(args.statement)


def _run(args: argparse.Namespace) -> DataFrame:
    """Run one job over the tables at a location."""
    return discover_jobs()[args.job](
        build_session(), args.location, **dict(args.parameters)
    )


def _follow(args: argparse.Namespace) -> None:
    """Keep a streaming job running until it is stopped."""
    job = STREAMS[args.job](
        build_session(), args.location, args.state, args.files_per_batch
    )
    job.start(args.every).awaitTermination()


def _parameter(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fieldops", description="Field operations analytics."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action, *positionals: str, jobs=(), has_result=True
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        added.set_defaults(action=action)
        if jobs:
            added.add_argument("job", choices=jobs, metavar="job")
        for name in positionals:
            added.add_argument(name)
        if has_result:
            added.add_argument(
                "--show", type=int, default=20, metavar="ROWS", help="rows to print"
            )
            added.add_argument(
                "--save", metavar="PATH", help="write the result to a new folder"
            )
            added.add_argument(
                "--format", default="parquet", choices=("parquet", "csv", "json")
            )
        return added

    command(_list, has_result=False)
    generate = command(_generate, "warehouse")
    generate.add_argument(
        "--scale", type=float, default=1.0, help="1 makes about 10,000 rows"
    )
    generate.add_argument("--seed", type=int, default=DEFAULT_SEED)
    refresh = command(_refresh, "source", "warehouse")
    refresh.add_argument(
        "--drop-copies", action="store_true", help="store each fact row once"
    )
    command(_sql, "warehouse", "statement")
    run = command(_run, "location", jobs=discover_jobs())
    run.add_argument(
        "parameters", nargs="*", type=_parameter, help="NAME=VALUE, in JSON or text"
    )
    follow = command(_follow, "location", "state", jobs=STREAMS, has_result=False)
    follow.add_argument(
        "--every", default="1 minute", help="how often to look for new files"
    )
    follow.add_argument("--files-per-batch", type=int)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(arguments)
    result = args.action(args)
    if result is None:
        return
    if args.save:
        result.write.save(args.save, args.format, header=True, escape='"')
    else:
        result.show(args.show, truncate=60)
