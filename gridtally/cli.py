"""The command line: one subcommand per job, and `query` for any ready-made query."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridtally.errors import InvalidInputError
from gridtally.jobs.daily import schedule_new_days
from gridtally.jobs.ingest import backfill
from gridtally.jobs.local_markets import Job, in_local_time
from gridtally.jobs.markets import explore_markets, scan_markets, screen_targets
from gridtally.jobs.marts import build_marts, publish_mart_as_of, settle_schedule
from gridtally.jobs.outputs import OutputStore
from gridtally.jobs.refresh import full_refresh
from gridtally.jobs.report import build_report
from gridtally.operators.intervals import latest_nominations
from gridtally.operators.reports import BOTH_BASELINES
from gridtally.plans.catalog import describe_queries, discover_queries
from gridtally.selection import Selection
from gridtally.session import create_session
from gridtally.settings import DEFAULT_SETTINGS, DayRange, Horizon, Objective, Settings
from gridtally.sources.inputs import read_table
from gridtally.sources.published import PublishedTable
from gridtally.streaming.arrivals import Arrivals
from gridtally.streaming.ingest import ingest_market, ingest_weather
from gridtally.streaming.revisions import follow_current_values, follow_daily_cost


def _window(text: str) -> int | None:
    return None if text == "expanding" else int(text)


_BOOLEAN_FLAG = argparse.BooleanOptionalAction
_OPTIONS: dict[str, dict] = {
    "name": {
        "metavar": "NAME",
        "choices": sorted(discover_queries()),
        "help": "one of the queries below",
    },
    "instant": {
        "type": datetime.fromisoformat,
        "help": "use only what was retrieved by this UTC instant",
    },
    "--input": {
        "required": True,
        "help": "folder of input tables, each stored as <name>.parquet",
    },
    "--lake": {"required": True, "help": "folder of the market and weather logs"},
    "--output": {"required": True, "help": "folder for the published tables"},
    "--models": {"required": True, "help": "folder for each series' latest model"},
    "--save": {
        "metavar": "FOLDER",
        "help": "publish the result there, under the query's name",
    },
    "--archive": {"help": "a read-only lake whose logs count as well"},
    "--sites": {"help": "folder that holds weather_sites.parquet, if the lake doesn't"},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "use only what was retrieved by this UTC instant",
    },
    "--zones": {"nargs": "+", "help": "default: all"},
    "--technologies": {"nargs": "+", "help": "default: all"},
    "--series-from": {
        "metavar": "TABLE",
        "help": "a Parquet or published table of zone and, optionally, technology",
    },
    "--first-day": {"type": date.fromisoformat, "help": "first delivery day, included"},
    "--last-day": {"type": date.fromisoformat, "help": "last delivery day, included"},
    "--baseline": {"nargs": "+", "choices": BOTH_BASELINES, "default": BOTH_BASELINES},
    "--cap-gaps": {
        "action": "store_true",
        "help": "let no interval outlast its series' usual step",
    },
    "--landing": {"required": True, "help": "folder in which Parquet files arrive"},
    "--checkpoint": {
        "required": True,
        "help": "folder that remembers which files were processed",
    },
    "--files-per-batch": {"type": int, "help": "default: all that have arrived"},
    "--poll-every": {
        "help": "keep running, and look for new files this often, e.g. '5 minutes'"
    },
    "--timezone": {
        "default": DEFAULT_SETTINGS.timezone,
        "help": "the market's time zone",
    },
    "--timezones-from": {
        "metavar": "TABLE",
        "help": "a table of zone and timezone, for zones that keep another time",
    },
    "--horizon": {
        "type": Horizon,
        "choices": list(Horizon),
        "default": DEFAULT_SETTINGS.horizon,
    },
    "--objective": {
        "type": Objective,
        "choices": list(Objective),
        "default": DEFAULT_SETTINGS.objective,
    },
    "--cost-weighted": {
        "action": _BOOLEAN_FLAG,
        "default": DEFAULT_SETTINGS.cost_weighted,
    },
    "--use-tso-forecast": {
        "action": _BOOLEAN_FLAG,
        "default": DEFAULT_SETTINGS.use_tso_forecast,
    },
    "--refit-days": {"type": int, "default": DEFAULT_SETTINGS.refit_days},
    "--min-train-days": {"type": int, "default": DEFAULT_SETTINGS.min_train_days},
    "--train-window-days": {
        "type": _window,
        "default": DEFAULT_SETTINGS.train_window_days,
        "help": "or 'expanding'",
    },
}
_DATE_RANGE_OPTIONS = ("--first-day", "--last-day")
_SERIES_OPTIONS = ("--zones", "--technologies", "--series-from")
_STREAM_OPTIONS = ("--landing", "--checkpoint", "--files-per-batch", "--poll-every")
_TIMEZONE_OPTIONS = ("--timezone", "--timezones-from")
_MARKET_OPTIONS = (*_TIMEZONE_OPTIONS, "--horizon")
_MODEL_OPTIONS = (
    *_MARKET_OPTIONS,
    "--objective",
    "--cost-weighted",
    "--use-tso-forecast",
)
_TRAINING_OPTIONS = ("--refit-days", "--min-train-days", "--train-window-days")
_REBUILD_OPTIONS = (*_SERIES_OPTIONS, *_MODEL_OPTIONS, *_TRAINING_OPTIONS)


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(
        **{
            field.name: getattr(args, field.name)
            for field in fields(Settings)
            if field.name in args
        }
    )


def _get_day_range(args: argparse.Namespace) -> DayRange:
    return DayRange(getattr(args, "first_day", None), getattr(args, "last_day", None))


def _read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    table = PublishedTable(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)


def _load_selection(spark: SparkSession, args: argparse.Namespace) -> Selection:
    if not args.series_from:
        return Selection(args.zones, args.technologies)
    return Selection.from_table(
        _read_stored_table(spark, args.series_from), args.zones, args.technologies
    )


def _load_timezones(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    return (
        _read_stored_table(spark, args.timezones_from) if args.timezones_from else None
    )


def _run_per_timezone(
    spark: SparkSession, args: argparse.Namespace, job: Job, selection: Selection
) -> DataFrame:
    if not args.timezones_from:
        return job(args.settings, selection)
    return in_local_time(job, _load_timezones(spark, args), args.settings, selection)


def _build_stream_config(args: argparse.Namespace) -> Arrivals:
    return Arrivals(
        args.landing, args.checkpoint, args.files_per_batch, args.poll_every
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Land all fetched market and weather responses in the lake."""
    return _run_per_timezone(
        spark,
        args,
        partial(backfill, spark, args.input, args.lake, args.days),
        Selection(args.zones),
    )


def _ingest_market(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land the market responses that have arrived since the last run."""
    ingest_market(
        spark,
        _build_stream_config(args),
        args.lake,
        args.settings,
        _load_timezones(spark, args),
    )


def _ingest_weather(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land the weather responses that have arrived since the last run."""
    sites_df = read_table(spark, args.sites or args.lake, "weather_sites")
    ingest_weather(
        spark,
        _build_stream_config(args),
        sites_df,
        args.lake,
        args.settings,
        _load_timezones(spark, args),
    )


def _stream_values(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table of current market values up to date from arriving log rows."""
    follow_current_values(spark, _build_stream_config(args), args.output)


def _stream_cost(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the daily cost of forecast error up to date from arriving log rows."""
    follow_daily_cost(
        spark,
        _build_stream_config(args),
        args.output,
        args.settings,
        _load_timezones(spark, args),
    )


def _build_marts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build and check the mart, backtest the model and settle its schedule."""

    def job(settings: Settings, selection: Selection) -> DataFrame:
        return build_marts(
            spark, args.lake, args.output, settings, args.sites, args.as_of, selection
        )

    return _run_per_timezone(spark, args, job, _load_selection(spark, args))


def _build_mart_as_of(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the mart as it stood at a past instant, beside the current one."""

    def job(settings: Settings, selection: Selection) -> DataFrame:
        return publish_mart_as_of(
            spark, args.lake, args.output, args.instant, settings, args.sites, selection
        )

    return _run_per_timezone(spark, args, job, Selection())


def _schedule(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Schedule the days that have landed since the last run with the stored models, refitting when due."""
    selection = _load_selection(spark, args)
    timezones = _load_timezones(spark, args)
    return schedule_new_days(
        spark,
        args.lake,
        args.models,
        args.output,
        args.settings,
        args.sites,
        args.archive,
        selection,
        timezones,
    )


def _settle(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Settle the nominations of the input folder against the lake's outturn and prices."""
    schedule_df = latest_nominations(read_table(spark, args.input, "nominations"))
    outputs = OutputStore(spark, args.output, _load_selection(spark, args))
    settle_schedule(
        read_table(spark, args.lake, "market_log"), schedule_df, outputs, args.cap_gaps
    )
    return outputs.read("settlement_summary")


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the dashboard's tables for the settlement in the output folder."""
    outputs = OutputStore(spark, args.output)
    build_report(
        outputs.read("imbalance_settlement"), args.output, args.days, args.baseline
    )
    return outputs.read("report_kpi")


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Land new responses, rebuild the marts and refresh the report."""

    def job(settings: Settings, selection: Selection) -> DataFrame:
        return full_refresh(
            spark, args.input, args.lake, args.output, settings, args.archive, selection
        )

    return _run_per_timezone(spark, args, job, _load_selection(spark, args))


def _scan(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Scan zones for asymmetric imbalance pricing."""
    return scan_markets(spark, args.lake, args.zones, args.days)


def _screen(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Shortlist the series that are worth a model, before any weather is fetched."""
    return screen_targets(
        spark,
        args.lake,
        args.output,
        args.zones,
        args.days,
        args.settings,
        _load_timezones(spark, args),
    )


def _explore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the zones' coverage, price, load, generation, flow and outage tables."""
    timezones = _load_timezones(spark, args)
    return explore_markets(
        spark, args.input, args.output, args.settings, args.zones, args.days, timezones
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one ready-made query on a folder of input tables."""
    result_df = discover_queries()[args.name](spark, args.input)
    return (
        OutputStore(spark, args.save).publish(args.name, result_df)
        if args.save
        else result_df
    )


_COMMANDS = {
    "backfill": (
        _backfill,
        ("--input", "--lake", "--zones", *_DATE_RANGE_OPTIONS, *_MARKET_OPTIONS),
    ),
    "ingest-market": (_ingest_market, (*_STREAM_OPTIONS, "--lake", *_TIMEZONE_OPTIONS)),
    "ingest-weather": (
        _ingest_weather,
        (*_STREAM_OPTIONS, "--lake", "--sites", *_MARKET_OPTIONS),
    ),
    "follow-values": (_stream_values, (*_STREAM_OPTIONS, "--output")),
    "follow-cost": (_stream_cost, (*_STREAM_OPTIONS, "--output", *_TIMEZONE_OPTIONS)),
    "build-marts": (
        _build_marts,
        ("--lake", "--output", "--sites", "--as-of", *_REBUILD_OPTIONS),
    ),
    "past-mart": (
        _build_mart_as_of,
        ("instant", "--lake", "--output", "--sites", *_MARKET_OPTIONS),
    ),
    "schedule": (
        _schedule,
        ("--lake", "--models", "--output", "--sites", "--archive", *_REBUILD_OPTIONS),
    ),
    "settle": (
        _settle,
        ("--input", "--lake", "--output", *_SERIES_OPTIONS, "--cap-gaps"),
    ),
    "report": (_report, ("--output", *_DATE_RANGE_OPTIONS, "--baseline")),
    "refresh": (
        _refresh,
        ("--input", "--lake", "--output", "--archive", *_REBUILD_OPTIONS),
    ),
    "scan": (_scan, ("--lake", "--zones", *_DATE_RANGE_OPTIONS)),
    "screen": (
        _screen,
        ("--lake", "--output", "--zones", *_DATE_RANGE_OPTIONS, *_TIMEZONE_OPTIONS),
    ),
    "explore": (
        _explore,
        ("--input", "--output", "--zones", *_DATE_RANGE_OPTIONS, *_TIMEZONE_OPTIONS),
    ),
    "query": (_query, ("name", "--input", "--save")),
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments, rejecting conflicting settings before Spark starts."""
    parser = argparse.ArgumentParser(prog="gridtally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=describe_queries() if handler is _query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    try:
        args.settings, args.days = _build_settings(args), _get_day_range(args)
    except ValueError as exc:
        parser.error(str(exc))
    return args


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gridtally").setLevel(logging.INFO)
    try:
        result_df = args.run(create_session(), args)
    except (InvalidInputError, FileNotFoundError) as exc:
        raise SystemExit(f"gridtally: {exc}") from exc
    if result_df is not None:
        result_df.show(args.show, truncate=False)
