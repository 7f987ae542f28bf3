"""Command-line interface to list or run named queries and jobs, or query the tables with SQL."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from remitscope.catalog import QUERIES, TOPICS
from remitscope.jobs.corrections import compact_table
from remitscope.operators.keys import ConstraintError
from remitscope.session import build_session
from remitscope.sources.tables import Tables
from remitscope.sources.warehouse import ConflictError, MissingTableError, Warehouse

# By default, Spark's CSV writer omits the header, escapes quotes with backslashes and trims values.
_SAVE_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(_describe_query(args.name) if args.name else _format_query_list())
        return

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("remitscope").setLevel(logging.INFO)
    try:
        if args.command == "compact":
            _compact(args)
            return
        result = _run_sql(args) if args.command == "sql" else _run_query(args, parser)
    except (ConflictError, ConstraintError, MissingTableError) as error:
        parser.exit(1, f"{parser.prog}: {error.args[0]}\n")
    if args.save:
        result.write.save(
            args.save, format=args.format, **_SAVE_OPTIONS.get(args.format, {})
        )
    else:
        result.show(args.rows, truncate=False)


def _run_query(args: argparse.Namespace, parser: argparse.ArgumentParser) -> DataFrame:
    query = QUERIES[args.name]
    parameters = dict(args.set) | (
        {"warehouse": args.warehouse} if args.warehouse else {}
    )
    try:
        inspect.signature(query).bind("spark", args.data, **parameters)
    except TypeError as error:
        parser.error(f"{args.name}: {error}")
    return query(build_session(f"remitscope {args.name}"), args.data, **parameters)


def _run_sql(args: argparse.Namespace) -> DataFrame:
    spark = build_session("remitscope sql")
    Tables(spark, args.data).create_views()
    return spark.sql(args.statement)


def _compact(args: argparse.Namespace) -> None:
    with Warehouse(
        build_session("remitscope compact"), args.warehouse
    ).draft() as draft:
        for table in args.tables:
            compact_table(draft, table)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="the input folder, or a warehouse"
    )
    common_parser.add_argument(
        "--save", help="write the result to this new folder instead of showing it"
    )
    common_parser.add_argument(
        "--format", default="parquet", help="the format for --save"
    )
    common_parser.add_argument(
        "--rows", default=20, type=int, help="how many rows to show"
    )

    parser = argparse.ArgumentParser(prog="remitscope", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    list_parser = subparsers.add_parser(
        "list", help="list the queries and jobs, or describe one"
    )
    list_parser.add_argument("name", nargs="?", choices=QUERIES, metavar="NAME")
    sql_parser = subparsers.add_parser(
        "sql", parents=[common_parser], help="run a SQL statement on the tables"
    )
    sql_parser.add_argument(
        "statement", help="Spark SQL; 'SHOW VIEWS' lists the tables"
    )
    compact_parser = subparsers.add_parser(
        "compact", help="rewrite tables that many batches have changed"
    )
    compact_parser.add_argument("tables", nargs="+", metavar="TABLE")
    compact_parser.add_argument(
        "--warehouse", required=True, help="the warehouse that holds them"
    )
    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one query or job"
    )
    run_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="a name shown by 'list'"
    )
    run_parser.add_argument("--warehouse", help="where a job publishes its tables")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_parameter,
        metavar="NAME=VALUE",
        help="a parameter of the query; may be repeated",
    )
    return parser


def _parse_parameter(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to the raw string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _format_query_list() -> str:
    lines = []
    for topic, queries in TOPICS.items():
        lines.append(f"{topic}:")
        lines += [
            f"  {name:32}{query.__doc__.splitlines()[0]}"
            for name, query in queries.items()
        ]
    return "\n".join(lines)


def _describe_query(name: str) -> str:
    query = QUERIES[name]
    optional_params = [
        p
        for p in inspect.signature(query).parameters.values()
        if p.default is not p.empty
    ]
    defaults = " ".join(f"{p.name}={json.dumps(p.default)}" for p in optional_params)
    return f"{inspect.getdoc(query)}\n\nParameters: {defaults or 'none'}"
