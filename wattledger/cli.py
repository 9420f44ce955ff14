"""Command-line interface with a subcommand for each batch job and stream, plus commands to inspect results."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattledger.jobs import delivery, intake, maintenance
from wattledger.models import CallPolicy
from wattledger.operators import browsing, configuration, review
from wattledger.operators.reports import STANDARD_REPORTS
from wattledger.plans.catalog import discover_queries
from wattledger.session import build_session
from wattledger.sources.store import OUTPUT_TABLES, open_output_table
from wattledger.sources.tables import read_table
from wattledger.streaming import extraction, latency, records
from wattledger.streaming import intake as intake_streams
from wattledger.streaming.runner import TriggerConfig

DEFAULT_SHOW_ROWS = 20


def run_query(
    spark: SparkSession, name: str, data: str, save_to: str | None = None
) -> DataFrame | str:
    """Run a named query on a directory of tables, and show the first rows or save the full result."""
    result_df = discover_queries()[name](spark, data)
    if not save_to:
        return result_df
    result_df.write.parquet(save_to)
    return save_to


def show_table(spark: SparkSession, output: str, table: str = "invoices") -> DataFrame:
    """Show the first rows of a job's or stream's output table."""
    return open_output_table(spark, output, table).read()


def browse(
    spark: SparkSession,
    invoices: str,
    search: str = "",
    sort: str = "period",
    ascending: bool = False,
    page: int = 1,
) -> DataFrame:
    """Show one page of invoices, filtered by a search term and sorted."""
    matched_df = read_table(spark, invoices, "invoices").filter(
        browsing.matches_search_term(search)
    )
    page_df = browsing.page(
        matched_df,
        page,
        DEFAULT_SHOW_ROWS,
        browsing.SortOrder(sort, descending=not ascending),
    )
    return page_df.select("record_key", *browsing.SORT_COLUMNS)


def get_invoice(spark: SparkSession, invoices: str, key: str) -> DataFrame:
    """Show the invoice with the given record key."""
    return browsing.get_invoice(read_table(spark, invoices, "invoices"), key)


def flag_for_review(spark: SparkSession, invoices: str, configs: str) -> DataFrame:
    """Show invoices that breach a business threshold in the latest configuration."""
    thresholds = configuration.latest_thresholds(
        read_table(spark, configs, "config_versions")
    )
    return review.threshold_flags(read_table(spark, invoices, "invoices"), **thresholds)


# Each command's options come from its function's parameters, and its help text from the function's docstring.
COMMANDS: dict[str, Callable] = {
    "extract": intake.extract,
    "curate": intake.curate,
    "quarantine": intake.quarantine,
    "process-arrivals": intake.process_arrivals,
    "merge": maintenance.merge_writes,
    "revalue": maintenance.revalue,
    "migrate": maintenance.migrate_itemized,
    "load-files": maintenance.load_stored_files,
    "compact": maintenance.compact,
    "publish": delivery.publish,
    "export-reports": delivery.export_reports,
    "export-sql": delivery.export_sql,
    "export-stats": delivery.export_stats,
    "list-files": delivery.list_files,
    "stream-ingest": intake_streams.ingest,
    "stream-extract": extraction.extract_arrivals,
    "stream-curate": intake_streams.curate,
    "stream-outcomes": intake_streams.count_outcomes,
    "stream-arrivals": intake_streams.register_arrivals,
    "stream-latency": latency.match_answers,
    "stream-upsert": records.upsert,
    "stream-figures": records.keep_figures,
    "stream-pue": records.alert_on_pue,
    "query": run_query,
    "show": show_table,
    "browse": browse,
    "get": get_invoice,
    "flag": flag_for_review,
}

OPTIONS = {
    "documents": {
        "help": "table of raw documents, or the top of a bucket with a raw/invoices/ folder"
    },
    "events": {"help": "table of arrival notifications"},
    "responses": {"help": "table of model answers"},
    "configs": {"help": "table of deployed configurations"},
    "writes": {"help": "table of record writes"},
    "invoices": {"help": "table of invoices, or a store that a job wrote"},
    "start_from": {"help": "invoices with which a new store begins"},
    "extractions": {"help": "table of itemized invoices"},
    "files": {
        "help": "table of stored files, or the top of a bucket with a processed/invoices/ folder"
    },
    "output": {"help": "folder that holds the results"},
    "database": {"help": "name of the catalog database"},
    "table": {"help": f"name of the table; jobs keep {', '.join(OUTPUT_TABLES)}"},
    "reports": {
        "help": "reports to export; all by default",
        "nargs": "+",
        "choices": list(STANDARD_REPORTS),
    },
    "statement": {"help": "a SQL query on the view 'invoices'"},
    "connect": {
        "help": "function that returns the model",
        "metavar": "MODULE:FUNCTION",
        "type": pkgutil.resolve_name,
    },
    "documents_per_task": {
        "help": "about how many documents one task sends to the model",
        "type": int,
    },
    "documents_per_commit": {
        "help": "after how many documents the answers are stored",
        "type": int,
    },
    "concurrency": {"help": "model calls that each task keeps open", "type": int},
    "attempts": {"help": "tries per document", "type": int},
    "first_wait_seconds": {
        "help": "pause before the second try; it doubles with each further one",
        "type": float,
    },
    "interval_seconds": {
        "help": "keep running and look for input this often, instead of stopping",
        "type": int,
    },
    "files_per_batch": {"help": "most input files in one micro-batch", "type": int},
    "name": {
        "help": "one of %(choices)s",
        "metavar": "QUERY",
        "choices": list(discover_queries()),
    },
    "data": {"help": "folder that holds the input tables as <name>.parquet"},
    "save_to": {"help": "new folder for the whole result as Parquet"},
    "search": {"help": "text to find in vendor, number, period or currency"},
    "sort": {"help": "column to sort by", "choices": browsing.SORT_COLUMNS},
    "ascending": {"help": "sort upwards", "action": "store_true"},
    "page": {"help": "page number, from 1", "type": int},
    "key": {"help": "the record key"},
}

# Parameters that expand into one CLI option per field.
OPTION_GROUPS = {"pace": TriggerConfig, "policy": CallPolicy}


def _get_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(function).parameters.values()
        if parameter.name != "spark"
    ]


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for parameter in _get_parameters(function):
        if parameter.name in OPTION_GROUPS:
            _add_options(parser, OPTION_GROUPS[parameter.name])
        else:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **kwargs,
                **OPTIONS[parameter.name],
            )


def _build_arguments(function: Callable, cli_args: dict) -> dict:
    kwargs = {}
    for parameter in _get_parameters(function):
        group = OPTION_GROUPS.get(parameter.name)
        kwargs[parameter.name] = (
            group(**_build_arguments(group, cli_args))
            if group
            else cli_args[parameter.name]
        )
    return kwargs


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        prog="wattledger",
        description="Turn energy bills into a queryable invoice store.",
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default that of spark-submit",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, function in COMMANDS.items():
        description = inspect.getdoc(function).replace("``", "'")
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            function,
        )
    return parser


def _handle_result(result: object) -> int:
    """Await a streaming query or print a job's result, then return the exit status (1 if any record failed)."""
    match result:
        case StreamingQuery():
            result.awaitTermination()
        case DataFrame():
            result.show(DEFAULT_SHOW_ROWS, truncate=60)
        case intake.BatchReport():
            print(result.message)
            return 1 if result.failed_count else 0
        case delivery.Export():
            print(result.path)
        case dict():
            print(*[export.path for export in result.values()], sep="\n")
        case list():
            print(*result, sep="\n")
        case str():
            print(result)
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    cli_args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wattledger").setLevel(logging.INFO)
    command = COMMANDS[cli_args["command"]]
    return _handle_result(
        command(
            build_session(cli_args["master"]), **_build_arguments(command, cli_args)
        )
    )
