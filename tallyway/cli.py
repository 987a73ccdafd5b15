"""Load, update and query a warehouse of road-traffic counts and weather reports."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tallyway import jobs
from tallyway.plans.daily import refresh_daily_rides
from tallyway.plans.dimensions import KeyStrategy
from tallyway.plans.facts import FactRules
from tallyway.plans.publish import PublishedDataset
from tallyway.plans.star import STAR_TABLES, Star
from tallyway.queries import discover_queries
from tallyway.runtime.session import session_builder
from tallyway.sources.catalog import Database
from tallyway.sources.input_folder import CSV_KINDS, InputFolder
from tallyway.sources.periods import DEFAULT_PERIOD, Period
from tallyway.streaming.sink import await_all

PREVIEW_ROWS = 40


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in discover_queries().items():
            print(f"{name}\n    {inspect.getdoc(query).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyway").setLevel(logging.INFO)
    spark = session_builder(f"tallyway {args.command}", args.hive).getOrCreate()
    result = _run(spark, args)
    if isinstance(result, str):
        print(result)
    elif result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(PREVIEW_ROWS, truncate=False)


def build_parser() -> ArgumentParser:
    warehouse_opts, input_opts, rule_opts, output_opts, period_opts = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse_opts.add_argument(
        "--database", default="dw", help="catalog database (default: dw)"
    )
    warehouse_opts.add_argument(
        "--location", help="the database's folder (default: Spark's choice)"
    )
    warehouse_opts.add_argument(
        "--hive", action="store_true", help="use the Hive metastore"
    )
    warehouse_opts.add_argument(
        "--partition-by",
        choices=[period.value for period in Period],
        default=DEFAULT_PERIOD.value,
        help="the length of a partition in a new database (default: %(default)s)",
    )
    input_opts.add_argument("folder", help="the folder with the delivered files")
    input_opts.add_argument(
        "--multiline",
        action="append",
        default=[],
        choices=CSV_KINDS,
        help="a kind of file whose values hold line breaks; may be repeated",
    )
    rule_opts.add_argument(
        "--tolerance",
        type=int,
        default=FactRules.tolerance,
        help="a report must be less than this many seconds from its count (default: a day)",
    )
    rule_opts.add_argument(
        "--partial-roads", action="store_true", help="keep junctionless roads"
    )
    input_opts.add_argument(
        "--keys",
        choices=[strategy.value for strategy in KeyStrategy],
        default=KeyStrategy.SEQUENCE.value,
        help="how new roads and descriptions get their ids (default: sequence)",
    )
    output_opts.add_argument(
        "--output", help="write all rows to this new Parquet folder"
    )
    period_opts.add_argument(
        "--periods", type=int, nargs="+", help="such as 202307 (default: all)"
    )

    parser = ArgumentParser(prog="tallyway", description=__doc__)
    parser.set_defaults(hive=False, output=None, **asdict(FactRules()))
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, help_text: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        return subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )

    add_command(
        "create", "drop the star's six tables and create them empty", warehouse_opts
    )
    load_parser = add_command(
        "load",
        "rebuild the star, or append to some tables",
        warehouse_opts,
        input_opts,
        rule_opts,
    )
    load_parser.add_argument(
        "--tables", nargs="+", default=(), choices=[t.name for t in STAR_TABLES]
    )
    add_command(
        "resume",
        "finish a full load that was stopped",
        warehouse_opts,
        input_opts,
        rule_opts,
    )
    add_command(
        "deliver",
        "add further counts and their weather",
        warehouse_opts,
        input_opts,
        rule_opts,
    )
    add_command(
        "add-counts",
        "add raw count files, quarantining bad lines",
        warehouse_opts,
        input_opts,
    )
    add_command(
        "add-weather",
        "add late weather lines and match again",
        warehouse_opts,
        input_opts,
    )
    add_command(
        "revise",
        "apply revisions and list the changed facts",
        warehouse_opts,
        input_opts,
        output_opts,
    )
    add_command(
        "ingest", "store the good lines of raw count files", warehouse_opts, input_opts
    )
    add_command(
        "validate",
        "sort the counts into clean and quarantined ones",
        warehouse_opts,
        input_opts,
    )
    stream_parser = add_command(
        "stream",
        "keep a table current while files land",
        warehouse_opts,
        input_opts,
        rule_opts,
    )
    stream_parser.add_argument("name", choices=jobs.STREAMS)
    stream_parser.add_argument(
        "--interval", help='such as "1 minute" (default: catch up, then end)'
    )
    report_parser = add_command(
        "report", "report on the stored star", warehouse_opts, output_opts
    )
    report_parser.add_argument("name", choices=jobs.REPORTS)
    add_command(
        "aggregate",
        "refresh the daily totals of the facts",
        warehouse_opts,
        period_opts,
    )
    add_command(
        "compact", "rewrite the facts as few, full files", warehouse_opts, period_opts
    )
    publish_parser = add_command(
        "publish", "write the labelled facts as ORC, by year", warehouse_opts
    )
    publish_parser.add_argument(
        "target", help="the folder in which the published years are replaced"
    )
    publish_parser.add_argument("--year", type=int, help="publish only this year")
    add_command("queries", "list the queries over an archive")
    query_parser = add_command(
        "query", "run a query over an archive of Parquet tables", output_opts
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument("archive", help="the folder with the tables")
    return parser


def _run(spark: SparkSession, args: Namespace) -> DataFrame | str | None:
    if args.command == "query":
        return discover_queries()[args.name](spark, args.archive)

    star = Star(
        Database(spark, args.database, args.location, Period(args.partition_by))
    )
    match args.command:
        case "create":
            star.rebuild()
        case "aggregate":
            refresh_daily_rides(star, args.periods)
        case "compact":
            star.rides.compact(args.periods)
        case "publish":
            PublishedDataset(spark, args.target).publish_stored(star, args.year)
        case "report":
            return jobs.report(star, args.name)
        case _:
            inputs = InputFolder(spark, args.folder, args.multiline)
            rules = FactRules(args.tolerance, args.partial_roads)
            return _run_on_folder(
                jobs.FolderJobs(star, inputs, rules, KeyStrategy(args.keys)), args
            )
    return None


def _run_on_folder(
    folder_jobs: jobs.FolderJobs, args: Namespace
) -> DataFrame | str | None:
    match args.command:
        case "load":
            folder_jobs.load(args.tables)
        case "stream":
            await_all(folder_jobs.stream(args.name, args.interval))
        case "resume":
            return f"loaded: {', '.join(folder_jobs.resume()) or 'nothing'}"
        case "deliver" | "add-counts":
            load_stats = (
                folder_jobs.deliver()
                if args.command == "deliver"
                else folder_jobs.deliver_raw()
            )
            return ", ".join(
                f"{name}: {count}" for name, count in load_stats._asdict().items()
            )
        case "add-weather":
            folder_jobs.add_weather()
        case "ingest":
            return f"the accepted rows are in {folder_jobs.ingest().name}"
        case "revise":
            return folder_jobs.revise()
        case "validate":
            return folder_jobs.validate()
    return None
