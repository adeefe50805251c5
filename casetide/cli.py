"""Command-line interface for running the daily job, streaming jobs and predefined queries."""

import argparse
import datetime as dt
import inspect
from collections.abc import Sequence

from casetide.functions.metrics import format_metrics
from casetide.jobs import monitoring
from casetide.jobs.aliases import merge_country_aliases
from casetide.jobs.cleaning import CleaningConfig
from casetide.jobs.daily import run_daily
from casetide.models.regressors import LINEAR
from casetide.models.store import ModelStore
from casetide.operators.alerts import SPIKE_THRESHOLD, preview_alerts
from casetide.operators.silences import SILENCE_TIMEOUT
from casetide.plans.catalog import discover_queries
from casetide.session import create_session
from casetide.sources.csv_files import stream_release_text
from casetide.sources.feeds import stream_notices, stream_reports
from casetide.sources.tables import read_csv_archive, read_sheet
from casetide.storage.table import Table
from casetide.streaming.boards import LatestTotalsJob, RiskLeaderboardJob
from casetide.streaming.landing import NoticeCountJob, ReportIngestJob
from casetide.streaming.monitor import ClosedDayMonitor
from casetide.streaming.outputs import (
    BreakoutAlertSink,
    FeatureSink,
    PredictionSink,
    SeasonalAlertSink,
    SpikeAlertSink,
)
from casetide.streaming.releases import ReleaseIngestJob
from casetide.streaming.silence import SilenceMonitor

# Streaming jobs that need no configuration, as name -> (job class, stream reader).
STREAMS = {
    "ingest": (ReportIngestJob, stream_reports),
    "totals": (LatestTotalsJob, stream_reports),
    "board": (RiskLeaderboardJob, stream_reports),
    "notices": (NoticeCountJob, stream_notices),
    "releases": (ReleaseIngestJob, stream_release_text),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    arguments.run(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="casetide", description="Outbreak monitoring on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    daily = commands.add_parser(
        "daily", help="run the whole chain on a folder of wide CSV files"
    )
    daily.add_argument("input", help="folder of CSV files")
    daily.add_argument(
        "output", help="folder for the tables, the models and the summary"
    )
    daily.add_argument(
        "--country",
        required=True,
        help="country of the dashboard, spelled as in the files",
    )
    daily.add_argument(
        "--date-format",
        help="Spark pattern of the date columns, if they are not like 3/31/24",
    )
    daily.add_argument(
        "--choose-model",
        action="store_true",
        help="chart the best model instead of the boosted one",
    )
    daily.add_argument(
        "--aliases",
        help="table stored by the aliases command, to merge each country's spellings",
    )
    daily.add_argument(
        "--spread-backlogs",
        action="store_true",
        help="spread batch reports over the pause before them",
    )
    daily.add_argument(
        "--repair-totals",
        action="store_true",
        help="use the closest totals that never fall",
    )
    daily.set_defaults(run=_run_daily_command)

    aliases = commands.add_parser(
        "aliases", help="find the spellings of each country in the wide sheet"
    )
    aliases.add_argument("data", help="folder of the input tables")
    aliases.add_argument("output", help="folder for the tables aliases and panel")
    aliases.set_defaults(run=_run_aliases_command)

    monitor = commands.add_parser(
        "monitor", help="log features and raise alerts as the days of the feed close"
    )
    monitor.add_argument(
        "--models",
        help="models saved by the daily job, to check each closed day against",
    )
    monitor.add_argument(
        "--model-name", default=LINEAR, help="which of them (default: %(default)s)"
    )
    monitor.add_argument(
        "--slack-days",
        type=int,
        default=0,
        help="days by which files may arrive out of order",
    )
    monitor.add_argument(
        "--finish",
        action="store_true",
        help="the feed has ended: catch up and close all days",
    )
    monitor.set_defaults(run=_run_monitor_command)

    silence = commands.add_parser(
        "silence", help="raise an alarm while a location's feed is silent"
    )
    silence.add_argument(
        "--wait",
        type=_hours,
        default=SILENCE_TIMEOUT,
        help="hours until an alarm (default: 96)",
    )
    silence.add_argument(
        "--slack",
        type=_hours,
        default="0",
        help="hours by which reports may arrive out of order",
    )
    silence.add_argument(
        "--finish",
        action="store_true",
        help="the feed has ended: catch up and hold nothing back",
    )
    silence.add_argument(
        "--overdue",
        action="store_true",
        help="show only the alarms that no habit explains by now",
    )
    silence.set_defaults(run=_run_silence_command)

    stream = commands.add_parser("stream", help="run another streaming job")
    stream.add_argument("job", choices=STREAMS)
    stream.set_defaults(run=_run_stream_command)

    for command in (daily, monitor):
        command.add_argument(
            "--threshold",
            type=float,
            default=SPIKE_THRESHOLD,
            help="z-score of an alert (default: %(default)s)",
        )
        command.add_argument(
            "--breakouts",
            action="store_true",
            help="also store each country's shifts to a new level",
        )
        command.add_argument(
            "--seasonal",
            action="store_true",
            help="also store the days above their weekday's norm",
        )
    for command in (monitor, silence, stream):
        command.add_argument("inbox", help="folder in which the input files arrive")
        command.add_argument(
            "output", help="folder for the job's tables and its checkpoint"
        )
        command.add_argument(
            "--every", help='keep running at this interval, such as "1 minute"'
        )

    evaluate = commands.add_parser(
        "evaluate", help="judge saved models on the rows that a CSV release adds"
    )
    evaluate.add_argument("data", help="folder of the input tables")
    evaluate.add_argument(
        "output", help="folder of the saved models, and for each release's tables"
    )
    evaluate.add_argument(
        "release",
        type=dt.date.fromisoformat,
        help="date of the release, such as 2024-04-01",
    )
    evaluate.add_argument(
        "--fit",
        action="store_true",
        help="first fit the models on this release and save them",
    )
    evaluate.set_defaults(run=_run_evaluate_command)

    query = commands.add_parser(
        "query", help="run one ready-made query on a data folder"
    )
    query.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="a name from the list command",
    )
    query.add_argument("data", help="folder of the input tables")
    query.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, rows are shown",
    )
    query.set_defaults(run=_run_query_command)

    unused = commands.add_parser(
        "unused", help="list the folders of stored tables that no reader needs any more"
    )
    unused.add_argument(
        "tables",
        nargs="+",
        metavar="table",
        help="folder of a table that nothing is writing",
    )
    unused.set_defaults(run=_list_unused_folders)

    commands.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_list_queries
    )
    return parser


def _hours(text: str) -> dt.timedelta:
    return dt.timedelta(hours=float(text))


def _run_daily_command(arguments: argparse.Namespace) -> None:
    spark, folder = create_session(), arguments.output
    options = {
        name: getattr(arguments, name)
        for name in ("date_format", "choose_model", "breakouts", "seasonal")
    }
    options["cleaning"] = CleaningConfig(
        arguments.aliases, arguments.spread_backlogs, arguments.repair_totals
    )
    report = run_daily(
        spark,
        arguments.input,
        folder,
        arguments.country,
        arguments.threshold,
        **options,
    )
    preview_alerts(Table(spark, f"{folder}/alerts").read()).show()
    Table(spark, f"{folder}/metrics").read().select("model", *format_metrics()).show()
    Table(spark, f"{folder}/importance").read().orderBy("rank").show()
    report.show(truncate=False, vertical=True)


def _run_aliases_command(arguments: argparse.Namespace) -> None:
    aliases = merge_country_aliases(
        read_sheet(create_session(), arguments.data), arguments.output
    )
    aliases.filter("country != canonical_country").orderBy(
        "confirmed", ascending=False
    ).show(truncate=60)


def _run_monitor_command(arguments: argparse.Namespace) -> None:
    spark, folder = create_session(), arguments.output
    sinks = [
        FeatureSink(spark, folder),
        SpikeAlertSink(spark, folder, arguments.threshold),
    ]
    if arguments.breakouts:
        sinks.append(BreakoutAlertSink(spark, folder))
    if arguments.seasonal:
        sinks.append(SeasonalAlertSink(spark, folder))
    if arguments.models:
        model = (
            ModelStore(spark, arguments.models)
            .load(arguments.model_name)
            .get(arguments.model_name)
        )
        if model is None:
            raise SystemExit(
                f"{arguments.models} holds no model named {arguments.model_name!r}"
            )
        sinks.append(PredictionSink(spark, folder, model))
    monitor = ClosedDayMonitor(spark, folder, sinks, arguments.slack_days)
    if arguments.finish:
        monitor.finish(arguments.inbox)
    else:
        monitor.start(
            stream_reports(spark, arguments.inbox), arguments.every
        ).awaitTermination()


def _run_silence_command(arguments: argparse.Namespace) -> None:
    spark = create_session()
    monitor = SilenceMonitor(spark, arguments.output, arguments.wait, arguments.slack)
    if arguments.finish:
        monitor.finish(arguments.inbox)
    else:
        monitor.start(
            stream_reports(spark, arguments.inbox), arguments.every
        ).awaitTermination()
    alarms = (
        monitor.overdue_alarms(dt.datetime.now(dt.timezone.utc))
        if arguments.overdue
        else monitor.open_alarms()
    )
    alarms.orderBy("alarm_at", ascending=False).show(truncate=60)


def _run_stream_command(arguments: argparse.Namespace) -> None:
    spark = create_session()
    job_class, reader = STREAMS[arguments.job]
    job_class(spark, arguments.output).start(
        reader(spark, arguments.inbox), arguments.every
    ).awaitTermination()


def _run_evaluate_command(arguments: argparse.Namespace) -> None:
    spark, folder = create_session(), arguments.output
    archive = read_csv_archive(spark, arguments.data)
    if arguments.fit:
        monitoring.fit_on_release(archive, arguments.release, folder)
    monitoring.evaluate_release(archive, arguments.release, folder)
    monitoring.read_metrics(spark, folder).orderBy("release_date", "model").show()


def _run_query_command(arguments: argparse.Namespace) -> None:
    result = discover_queries()[arguments.name](create_session(), arguments.data)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=60)


def _list_unused_folders(arguments: argparse.Namespace) -> None:
    spark = create_session()
    for table_path in arguments.tables:
        for folder in Table(spark, table_path).unused_folders():
            print(folder)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in sorted(discover_queries().items()):
        print(f"{name:<28} {inspect.getdoc(query).splitlines()[0]}")
