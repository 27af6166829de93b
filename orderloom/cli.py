"""CLI entry point. Cluster settings come from ``spark-submit`` or ``spark-defaults.conf``."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from orderloom.commands import APPENDED_TABLES, COMMANDS, STREAM_JOBS, UsageError
from orderloom.registry import discover_queries
from orderloom.sources.export import LAYOUTS

# argparse settings, keyed by command parameter name.
_ARGUMENTS = {
    "name": {
        "choices": discover_queries(),
        "metavar": "name",
        "help": "see the list command",
    },
    "job_name": {"choices": STREAM_JOBS},
    "table_kind": {
        "choices": APPENDED_TABLES,
        "help": "a table of ingest, or of append-lines",
    },
    "most_folders": {
        "type": int,
        "help": "merge only where there are more folders than this",
    },
    "statement": {"help": "a SELECT statement"},
    "orders": {
        "nargs": "+",
        "help": "order JSON of any layout: files, folders, globs, .parquet archives or feeds",
    },
    "whole_files": {
        "action": "store_true",
        "help": "reject a file that is not one JSON document",
    },
    "map_fields": {
        "nargs": "*",
        "help": "order fields to read as maps, not as structs",
    },
    "cost_rule": {
        "type": pkgutil.resolve_name,
        "help": "module:function of price and quantity",
    },
    "products": {
        "help": "catalog CSV: a file, folder or glob, or a .parquet archive of uploads"
    },
    "data_dir": {"help": "folder that holds each table as <name>.parquet"},
    "order_table": {"help": "Parquet table of nested orders"},
    "catalog_table": {"help": "Parquet table of the product catalog"},
    "revision_table": {
        "help": "Parquet table of revisions; those merged before may come again"
    },
    "feed_table": {"help": "Parquet table of feed lines"},
    "inbox": {"help": "folder in which the job's input arrives"},
    "folder": {"help": "the job's own folder, for what it stores"},
    "load_id": {
        "help": "name of this batch; a batch that was loaded before is skipped"
    },
    "every": {"help": "keep running, with a batch every so often, such as '1 minute'"},
    "layout": {
        "choices": LAYOUTS,
        "help": "an order per line, or an indented array per file",
    },
    "deduplicate": {"action": "store_true", "help": "count a product once per order"},
    "repair": {
        "action": "store_true",
        "help": "first mend dates, product ids and placeholders",
    },
    "threshold": {"type": int, "help": "an order is of high value above this total"},
    "flagged_product": {"help": "product whose presence in an order is flagged"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and write its tables under ``--output``, or preview them if it is omitted."""
    parser = _build_parser()
    arguments = vars(parser.parse_args(argv))
    if "command" not in arguments:
        for name, query in discover_queries().items():
            print(f"{name:<31}{_get_docstring_summary(query)}")
        return

    command = arguments.pop("command")
    output = arguments.pop("output")
    spark = (
        SparkSession.builder.appName(f"orderloom {command.__name__}")
        .config("spark.ui.enabled", arguments.pop("spark_ui"))
        .getOrCreate()
    )
    try:
        tables = command(spark, **arguments)
    except UsageError as error:
        parser.error(str(error))
    for name, df in tables.items():
        if output:
            df.write.parquet(f"{output}/{name}")
        else:
            print(name)
            df.printSchema()
            df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="orderloom", description="Spark jobs for nested orders."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = _get_docstring_summary(command)
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=summary), command
        )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    _session, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        settings = _ARGUMENTS[parameter.name]
        option = "--" + parameter.name.replace("_", "-")
        if parameter.kind is not parameter.KEYWORD_ONLY:
            parser.add_argument(parameter.name, **settings)
        elif parameter.default is parameter.empty:
            parser.add_argument(option, required=True, **settings)
        else:
            parser.add_argument(option, default=parameter.default, **settings)
    parser.add_argument(
        "--output", help="folder for new Parquet tables; omit it to see first rows"
    )
    parser.add_argument(
        "--spark-ui", action="store_true", help="serve Spark's web page meanwhile"
    )
    parser.set_defaults(command=command)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
