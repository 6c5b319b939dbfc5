"""The command line: index a directory, search or serve it, or run one of the ready-made jobs."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termloom.columns import DEFAULT_COLUMNS, Columns
from termloom.functions.text import STANDARD_RULES, TextRules
from termloom.jobs import (
    directory,
    estimates,
    indexing,
    learning,
    preparation,
    reports,
    search,
    similarity,
    streams,
    weighting,
)
from termloom.operators.changes import IndexStore
from termloom.operators.index import FILE_COLUMNS, load_index, store_index
from termloom.plans.ranking import number_rows
from termloom.search.keywords import DEFAULT_HITS, Searcher
from termloom.session import start_session
from termloom.sources.snapshots import SnapshotStore
from termloom.sources.text_directory import read_text_directory

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        preparation,
        weighting,
        indexing,
        search,
        reports,
        similarity,
        estimates,
        learning,
        streams,
    )
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On invalid arguments or input, print an error and exit with status 2."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.run(start_session(f"termloom {arguments.command}"), arguments)
    except ValueError as error:
        parser.error(str(error))


def read_queries(
    spark: SparkSession, path: str, columns: Columns = DEFAULT_COLUMNS
) -> DataFrame:
    """Read ``query_id, query_text`` from a Parquet table, or from a ``.txt`` file using line numbers as ids."""
    if not path.endswith(".txt"):
        return spark.read.parquet(path)
    lines = spark.read.text(path).select(
        "value",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("row"),
    )
    numbered_lines = number_rows(lines, [], ["file_block_start", "row"])
    return numbered_lines.select("position", "value").toDF(
        columns.query_id, columns.query_text
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="termloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[SparkSession, argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        return command_parser

    search_parser = add_command("search-directory", _search_directory)
    search_parser.add_argument("directory", help="a directory of text files")
    search_parser.add_argument(
        "queries",
        help="a Parquet table of query_id and query_text, or a .txt file of one query per line",
    )
    search_parser.add_argument("output", help="a new folder for the hits")

    serve_parser = add_command("serve", _serve)
    serve_parser.add_argument("directory", help="a directory of text files")
    serve_parser.add_argument(
        "queries",
        help="a folder in which Parquet files of query_id and query_text arrive",
    )
    serve_parser.add_argument(
        "output",
        help="the folder for the index and the hits; give the same one again to resume",
    )
    serve_parser.add_argument(
        "--every",
        default="2 seconds",
        help="how often to look for queries (default: %(default)s)",
    )
    serve_parser.add_argument(
        "--once",
        action="store_true",
        help="end when the queries that have arrived are answered",
    )

    index_parser = add_command("index", _index)
    sync_parser = add_command("sync", _sync)
    for subparser in (index_parser, sync_parser):
        subparser.add_argument("directory", help="a directory of text files")
        subparser.add_argument("index", help="the folder in which to publish the index")

    find_parser = add_command("find", _find)
    find_parser.add_argument("index", help="the folder of a published index")
    find_parser.add_argument("keywords", nargs="+")

    for subparser in (search_parser, serve_parser, find_parser):
        subparser.add_argument(
            "--hits",
            type=int,
            default=DEFAULT_HITS,
            help="hits per query (default: %(default)s)",
        )
    for subparser in (search_parser, serve_parser):
        subparser.add_argument(
            "--column",
            action="append",
            default=[],
            metavar="ROLE=NAME",
            help="rename a column",
        )
    for subparser in (search_parser, serve_parser, index_parser, sync_parser):
        subparser.add_argument(
            "--contraction",
            action="append",
            help="a pattern to delete, for the standard ones",
        )
        subparser.add_argument(
            "--stop-words", type=Path, help="a file of stop words, one per line"
        )

    job_parser = add_command("job", _job)
    job_parser.add_argument(
        "name", choices=sorted(JOBS), metavar="name", help="one of: %(choices)s"
    )
    job_parser.add_argument("tables", help="the folder of input tables")
    job_parser.add_argument(
        "output",
        help="the job's own folder; give the same one again to repeat or resume it",
    )
    job_parser.add_argument(
        "-k", type=int, help="the number of hits, clusters, topics or the like"
    )
    job_parser.add_argument(
        "--every",
        help='keep a stream running, with a trigger interval such as "10 seconds"',
    )
    job_parser.add_argument(
        "--answer-through",
        type=date.fromisoformat,
        help="hold back the queries of later days",
    )
    return parser


def _columns_from_args(arguments: argparse.Namespace) -> Columns:
    overrides = dict(override.partition("=")[::2] for override in arguments.column)
    roles = [field.name for field in fields(Columns)]
    if not all(role in roles and name for role, name in overrides.items()):
        raise ValueError(f"--column takes ROLE=NAME, with one of the roles {roles}")
    return Columns(**overrides)


def _text_rules_from_args(arguments: argparse.Namespace) -> TextRules:
    stop_words_path = arguments.stop_words
    stop_words = (
        stop_words_path.read_text("utf-8").splitlines()
        if stop_words_path
        else STANDARD_RULES.stop_words
    )
    return TextRules(arguments.contraction or STANDARD_RULES.contractions, stop_words)


def _search_directory(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Index a directory and write the numbered hits of every query."""
    columns = _columns_from_args(arguments)
    queries = read_queries(spark, arguments.queries, columns)
    directory.search_directory(
        spark,
        arguments.directory,
        queries,
        arguments.output,
        arguments.hits,
        columns,
        _text_rules_from_args(arguments),
    )


def _serve(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Index a directory once, and keep answering queries as they arrive."""
    columns = _columns_from_args(arguments)
    interval = None if arguments.once else arguments.every
    schema = (
        StructType().add(columns.query_id, "long").add(columns.query_text, "string")
    )
    queries = spark.readStream.schema(schema).parquet(arguments.queries)
    directory.serve_directory(
        spark,
        arguments.directory,
        queries,
        arguments.output,
        arguments.hits,
        columns,
        _text_rules_from_args(arguments),
        interval,
    )


def _index(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish the index of a directory."""
    corpus = read_text_directory(spark, arguments.directory)
    store_index(
        corpus,
        arguments.index,
        FILE_COLUMNS,
        _text_rules_from_args(arguments),
        invert=True,
    )


def _sync(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Update the index that earlier runs of this command stored, and print how many files changed."""
    files = directory.sync_directory_index(
        spark, arguments.directory, arguments.index, _text_rules_from_args(arguments)
    )
    for status, n_files in sorted(files.groupBy("status").count().collect()):
        print(f"{status}\t{n_files}")


def _find(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Print the best files of a published index for some keywords."""
    query = spark.range(1).select(
        F.col("id").alias("query_id"),
        F.lit(" ".join(arguments.keywords)).alias("query_text"),
    )
    store = IndexStore(spark, arguments.index)
    index = (
        store.index()
        if store.snapshots.latest().parts("base")
        else load_index(spark, arguments.index)
    )
    hits = Searcher(index).search(query, arguments.hits, show=FILE_COLUMNS)
    for hit in sorted(hits.collect()):
        print(f"{hit.position}\t{hit.doc_rank:.6f}\t{hit.doc_name}\t{hit.doc_path}")


def _job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a job over a folder of tables, and print where its result is."""
    job = JOBS[arguments.name]
    parameters = inspect.signature(job).parameters
    options = {
        name: getattr(arguments, name) for name in ("k", "every", "answer_through")
    }
    options = {name: value for name, value in options.items() if value is not None}
    if unsupported_options := options.keys() - parameters.keys():
        raise ValueError(
            f"{arguments.name} does not take {', '.join(sorted(unsupported_options))}"
        )
    if "output" in parameters:
        options["output"] = f"{arguments.output}/store"
    result = job(spark, arguments.tables, **options)
    snapshot = SnapshotStore(spark, arguments.output).publish(result=result)
    print(f"{arguments.output}/{snapshot.parts('result')[0]}")
