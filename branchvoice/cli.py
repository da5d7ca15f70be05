"""Run the weekly refresh, a single stage, a stream or a predefined query. Spark settings come from spark-submit."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from branchvoice.functions.export_names import DATASETS
from branchvoice.functions.text import ANY_LETTERS, ASCII_LETTERS
from branchvoice.plans import (
    analyze,
    clean,
    ingest,
    load,
    merge,
    model,
    publish,
    refresh,
)
from branchvoice.queries.catalog import discover_queries
from branchvoice.session import build_session
from branchvoice.sources import scratch
from branchvoice.sources.cleaned import CleanedFolder, read_address_object
from branchvoice.sources.database import Database
from branchvoice.sources.export_folder import read_export_folder, read_json_exports
from branchvoice.sources.files import MissingInputError
from branchvoice.sources.inputs import InputTables
from branchvoice.sources.warehouse import Warehouse
from branchvoice.sources.word_lists import WordLists
from branchvoice.streaming.catalog import STREAMS

OPTIONS = {
    "name": {
        "choices": list(discover_queries()),
        "metavar": "NAME",
        "help": "a name from the command 'queries'",
    },
    "stream": {"choices": list(STREAMS), "help": "the streaming job"},
    "--every": {
        "help": "keep running, with a batch at this interval (default: take what has arrived and stop)"
    },
    "--input": {"required": True, "help": "folder of the input tables"},
    "--output": {"required": True, "help": "folder of the warehouse and its files"},
    "--prefix": {
        "default": "",
        "help": "put before the namespaces staging, analytics and warehouse",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "ISO time that identifies the run (default: now, in UTC)",
    },
    "--resume": {
        "action": "store_true",
        "help": "keep the stages that the run of --run-time has finished",
    },
    "--from-pages": {
        "action": "store_true",
        "help": "start from saved_pages instead of the raw tables",
    },
    "--exports": {
        "help": "take branches and reviews from this folder of CSV exports instead of the raw tables"
    },
    "--export-run": {
        "help": "the exported run to take (default: the latest complete one)"
    },
    "--json-reviews": {
        "action": "store_true",
        "help": "with --exports, take the reviews from the run's JSON file",
    },
    "--progress": {
        "action": "store_true",
        "help": "also save a progress snapshot after each bank",
    },
    "--cleaned-csv": {
        "help": "load the cleaned CSV files in this folder instead of what the command 'clean' stored"
    },
    "--skip-enrichment": {
        "action": "store_true",
        "help": "use the address map that was saved last, if any",
    },
    "--address-map": {
        "help": "skip enrichment and use this JSON object from URL to address"
    },
    "--limit": {"type": int, "help": "enrich only the first LIMIT listings"},
    "--any-script": {
        "action": "store_true",
        "help": "also keep reviews without Latin letters",
    },
    "--starter-words": {
        "action": "store_true",
        "help": "use the built-in word lists instead of the input tables",
    },
    "--save": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
}


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.output, args.prefix)


def _words(spark: SparkSession, args: argparse.Namespace) -> WordLists:
    return (
        WordLists.starter(spark)
        if args.starter_words
        else InputTables(spark, args.input).word_lists()
    )


def _read_raw_data(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    """Read the raw branches and reviews from the input tables or exports, quarantining malformed export rows."""
    if not args.exports:
        tables = InputTables(spark, args.input)
        return tables.read("raw_branches"), tables.read("raw_reviews")
    export = ingest.ExportedRun.choose(
        scratch.stored(read_export_folder(spark, args.exports)), args.export_run
    )
    for dataset in DATASETS:
        CleanedFolder.under(spark, args.output).quarantine(
            dataset, export.malformed(dataset)
        )
    if args.json_reviews:
        return export.branches(), export.reviews_from(
            read_json_exports(spark, args.exports)
        )
    return export.branches(), export.reviews()


def run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run all stages: clean, load, analyze, model and check."""
    tables = InputTables(spark, args.input)
    job = refresh.Refresh(
        _create_warehouse(spark, args), _words(spark, args), args.run_time
    )
    if args.from_pages:
        job.from_pages(tables.read("saved_pages"), args.resume)
    else:
        job.from_collected(
            ingest.Collected(
                *_read_raw_data(spark, args), tables.read("place_details")
            ),
            args.resume,
        )


def run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Parse saved pages into raw snapshots and a report per run."""
    tables = InputTables(spark, args.input)
    folder = f"{args.output}/raw"
    if args.progress:
        for snapshot in ingest.ingest_bank_by_bank(
            tables.read("saved_pages"), tables.read("banks"), folder
        ):
            logging.getLogger(__name__).info("Saved %s", snapshot)
    else:
        ingest.ingest_pages(tables.read("saved_pages"), folder)


def run_clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Enrich the branches and clean the reviews."""
    branches, reviews = _read_raw_data(spark, args)
    folder = CleanedFolder.under(spark, args.output)
    if args.address_map:
        folder.save_address_map(read_address_object(spark, args.address_map))
    elif not args.skip_enrichment:
        clean.enrich(
            branches,
            InputTables(spark, args.input).read("place_details"),
            folder,
            args.limit,
        )
    clean.clean(reviews, folder, ANY_LETTERS if args.any_script else ASCII_LETTERS)


def run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the cleaned data and reload the staging tables."""
    if args.cleaned_csv:
        load.load_staging_from_csv(
            args.cleaned_csv, _create_warehouse(spark, args), args.run_time
        )
    else:
        load.load_staging(
            CleanedFolder.under(spark, args.output),
            _create_warehouse(spark, args),
            args.run_time,
        )


def run_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the warehouse tables to the database configured by spark.branchvoice.jdbc.*."""
    publish.publish_warehouse(
        Warehouse(spark, args.output), Database.from_session(spark), args.run_time
    )


def run_analyze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run sentiment scoring and topic modelling on the staged reviews."""
    analyze.analyze_staged(
        _words(spark, args), _create_warehouse(spark, args), args.run_time
    )


def run_model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the dimensions and the fact table."""
    model.build_star_schema(_create_warehouse(spark, args), args.run_time)


def run_check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the daily load volume and the sentiment distribution."""
    refresh.run_checks(Warehouse(spark, args.output), args.run_time)


def run_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the collected runs into the review history, branch, branch version and incremental fact tables."""
    tables = InputTables(spark, args.input)
    folder = f"{args.output}/history"
    merge.review_history_table(spark, f"{folder}/reviews").merge(
        tables.read("raw_reviews")
    )
    lexicon = _words(spark, args).lexicon
    merge.IncrementalWarehouse(spark, folder).update(
        tables.read("raw_branches"), tables.read("raw_reviews"), lexicon
    )


def run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over the files that have arrived since it last ran."""
    STREAMS[args.stream](
        InputTables(spark, args.input),
        f"{args.output}/streams/{args.stream}",
        args.every,
    ).finish()


def run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query."""
    result = discover_queries()[args.name].run(spark, args.input)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)


STAGE_OPTIONS = ("--output", "--prefix", "--run-time")
SOURCE_OPTIONS = ("--input", "--exports", "--export-run", "--json-reviews")
CLEANING_OPTIONS = ("--skip-enrichment", "--address-map", "--limit", "--any-script")
COMMANDS: dict[
    str, tuple[Callable[[SparkSession, argparse.Namespace], None], tuple[str, ...]]
] = {
    "refresh": (
        run_refresh,
        (
            *SOURCE_OPTIONS,
            "--from-pages",
            *STAGE_OPTIONS,
            "--starter-words",
            "--resume",
        ),
    ),
    "ingest": (run_ingest, ("--input", "--output", "--progress")),
    "clean": (run_clean, (*SOURCE_OPTIONS, "--output", *CLEANING_OPTIONS)),
    "load": (run_load, (*STAGE_OPTIONS, "--cleaned-csv")),
    "publish": (run_publish, ("--output", "--run-time")),
    "analyze": (run_analyze, ("--input", *STAGE_OPTIONS, "--starter-words")),
    "model": (run_model, STAGE_OPTIONS),
    "check": (run_check, ("--output", "--run-time")),
    "merge": (run_merge, ("--input", "--output", "--starter-words")),
    "stream": (run_stream, ("stream", "--input", "--output", "--every")),
    "query": (run_query, ("name", "--input", "--save")),
}


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="branchvoice", description=__doc__)
    parser.set_defaults(run_time=None, resume=False, from_pages=False, exports=None)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    subparsers.add_parser("queries", help="List the ready-made queries.")

    args = parser.parse_args(argv)
    if args.resume and not args.run_time:
        parser.error("--resume needs the --run-time of the run that stopped")
    if args.from_pages and args.exports:
        parser.error("--from-pages and --exports name different sources")
    args.run_time = args.run_time or datetime.now(UTC).replace(microsecond=0)
    return args


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    if args.command == "queries":
        print(
            "\n".join(
                f"{name}: {query.purpose}" for name, query in discover_queries().items()
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("branchvoice").setLevel(logging.INFO)
    handler, _ = COMMANDS[args.command]
    try:
        handler(SparkSession.getActiveSession() or build_session(), args)
    except MissingInputError as error:
        raise SystemExit(str(error)) from error
