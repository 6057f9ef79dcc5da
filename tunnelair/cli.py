"""Command-line interface for running jobs, streams and queries: `python -m tunnelair --help`."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tunnelair.catalog import all_queries
from tunnelair.plans.jobs import run_job
from tunnelair.plans.streams import STREAMS, start_stream
from tunnelair.session import get_or_create_session
from tunnelair.sources.feed import Feed
from tunnelair.sources.tables import overwrite_table

_DEFAULT_SHOW_ROWS = 10
_SHOW_TRUNCATE_CHARS = 40


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. If it is missing or unknown, print usage and exit with status 2."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("tunnelair").setLevel(logging.INFO)
    command = options.pop("command")
    if command == "queries":
        _list_queries()
    elif command == "query":
        _run_query(**options)
    elif command == "watch":
        _run_stream(**options)
    else:
        _run_job(command, **options)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tunnelair", description="Metro air-quality jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--show",
            type=int,
            default=_DEFAULT_SHOW_ROWS,
            help="rows to print per table",
        )
        return subparser

    def add_job_command(name: str, summary: str) -> argparse.ArgumentParser:
        subparser = add_command(name, summary)
        subparser.add_argument(
            "source", help="header CSV file, or folder of such files"
        )
        subparser.add_argument(
            "output", help="folder for the job's tables and report.json"
        )
        _add_flag(subparser, "--multiline", "quoted fields may hold line breaks")
        return subparser

    etl = add_job_command("etl", "clean raw readings and export them as CSV")
    _add_flag(etl, "--single-file", "write the export as one file")
    _add_flag(etl, "--quarantine", "also keep the dropped rows, each with its reason")

    add_job_command("analysis", "profiles, correlations, pollution index and anomalies")

    ml = add_job_command("ml", "train and compare a random forest and boosted trees")
    ml.add_argument(
        "--sample-rows", type=int, help="use about this many readings instead of all"
    )
    _add_flag(ml, "--lags-within-sample", "take lags from the sampled readings only")
    _add_flag(
        ml, "--split-by-time", "test on the latest readings instead of random ones"
    )
    _add_flag(ml, "--save-models", "keep the trained models")

    graph = add_job_command(
        "graph",
        "influence, neighbours' pollution and components of the station network",
    )
    _add_flag(graph, "--undirected", "use every edge in both directions")

    stream = add_job_command(
        "streaming", "ten-minute PM2.5 averages from a watched folder"
    )
    _add_flag(stream, "--follow", "keep watching for new files")
    stream.add_argument(
        "--slide", help='start overlapping windows this often, e.g. "5 minutes"'
    )
    _add_columns_like_option(stream)

    add_job_command(
        "health", "set aside unusable, re-sent and stuck readings, and report outages"
    )
    add_job_command("exposure", "PM2.5 weighed by the passengers who breathe it")

    watch = add_command("watch", "run another stream on a watched folder")
    watch.add_argument("name", choices=STREAMS)
    watch.add_argument(
        "source", help="folder into which header CSV files are delivered"
    )
    watch.add_argument("output", help="folder for the stream's table and checkpoint")
    watch.add_argument(
        "--history", help="CSV files of earlier readings, for norms and models"
    )
    watch.add_argument(
        "--files-per-delivery", type=int, help="if it is always the same number"
    )
    watch.add_argument(
        "--recent-days", type=int, help="retraining: forget older readings"
    )
    _add_columns_like_option(watch)
    _add_flag(
        watch, "--numbered", "the files also have the columns record_id and delivery_no"
    )
    _add_flag(watch, "--multiline", "quoted fields may hold line breaks")
    _add_flag(watch, "--follow", "keep watching for new files")

    query = add_command("query", "run one query on a folder of Parquet tables")
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see `queries`"
    )
    query.add_argument("data_dir", help="folder that holds the input tables")
    query.add_argument(
        "--output", help="store the result below this folder, under its name"
    )

    subparsers.add_parser("queries", help="list the queries")
    return parser


def _add_flag(parser: argparse.ArgumentParser, flag: str, help_text: str) -> None:
    parser.add_argument(flag, action="store_true", help=help_text)


def _add_columns_like_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--columns-like", help="for files without a header: an export with one"
    )


def _list_queries() -> None:
    for name, query in all_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(name: str, data_dir: str, output: str | None, show: int) -> None:
    result_df = all_queries()[name](
        get_or_create_session(f"tunnelair-{name}"), data_dir
    )
    _show(
        name,
        overwrite_table(result_df, f"{output}/{name}") if output else result_df,
        show,
    )


def _run_stream(
    name: str,
    source: str,
    output: str,
    history: str | None,
    recent_days: int | None,
    show: int,
    **feed_options,
) -> None:
    feed = Feed(get_or_create_session(f"tunnelair-{name}"), source, **feed_options)
    options = {} if recent_days is None else {"recent_days": recent_days}
    _show(name, start_stream(name, feed, output, history, **options).result(), show)


def _run_job(name: str, show: int, **options) -> None:
    report = run_job(get_or_create_session(f"tunnelair-{name}"), name, **options)
    print(report.to_json())
    for title, df in report.tables.items():
        _show(title, df, show)


def _show(title: str, df: DataFrame, n_rows: int) -> None:
    if n_rows:
        print(title)
        df.show(n_rows, truncate=_SHOW_TRUNCATE_CHARS)
