"""Command-line interface: one subcommand per lake job, plus ``query`` for a directory of extracts."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from lakeloom.bronze import queries as bronze
from lakeloom.gold import queries as gold
from lakeloom.models import queries as models
from lakeloom.plans import erasure, jobs, reporting, streams, upkeep
from lakeloom.plans.lake import SOURCE_NAMES, Lake
from lakeloom.quality import queries as quality
from lakeloom.reports import queries as reports
from lakeloom.session import build_session
from lakeloom.silver import queries as silver

_MAX_DISPLAY_ROWS = 100

QUERIES = {
    name: query
    for module in (bronze, silver, gold, quality, reports, models)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def _build_name_option(choices: Iterable[str]) -> dict[str, dict]:
    return {"--name": {"choices": list(choices), "required": True}}


_SOURCE_OPTION = {"--source": {"choices": SOURCE_NAMES, "required": True}}
_INTERVAL_OPTION = {
    "--every-seconds": {
        "type": int,
        "help": "keep running, and look for new files this often",
    }
}
_DATE_ARG_SPEC = {"type": date.fromisoformat, "required": True}

# Maps each job to the CLI options it accepts in addition to the config path.
_JOBS = {
    jobs.daily_run: {"--incremental": {"action": "store_true"}},
    jobs.check_sources: {},
    jobs.report_readiness: {},
    jobs.list_expected_files: {},
    jobs.list_faulty_files: {},
    jobs.load_checkins: {},
    jobs.load_screened_checkins: {},
    streams.stream_checkins: _INTERVAL_OPTION,
    jobs.load_tickets: {},
    jobs.backfill_tickets: {"--lookback-hours": {"type": float, "default": 72}},
    jobs.load_weather: {},
    jobs.replay_weather: {},
    jobs.list_deleted_tickets: {},
    jobs.correct_tickets: {},
    erasure.erase_passengers: {
        "--requests": {"required": True, "help": "Parquet dataset with passenger_id"}
    },
    jobs.audit_bronze: _SOURCE_OPTION,
    jobs.rewind: {**_SOURCE_OPTION, "--to": {"type": _instant, "required": True}},
    jobs.compact_checkins: {},
    jobs.publish_layers: {},
    upkeep.rebuild_silver: {},
    upkeep.refresh_silver: {},
    jobs.rebuild_bookings: {},
    upkeep.update_current_tickets: {},
    upkeep.update_ticket_history: {},
    upkeep.update_passenger_master: {},
    upkeep.update_route_sketches: {},
    jobs.export_gold: {"--first-open-day": {"type": date.fromisoformat}},
    jobs.append_gold: {
        "--first-open-day": _DATE_ARG_SPEC,
        "--from-bronze": {"action": "store_true"},
    },
    jobs.refresh_gold: {},
    jobs.declare_gold: {},
    jobs.fill_flight_stats: {"--processed-at": {"type": _instant}},
    reporting.publish_report: _build_name_option(reporting.REPORTS),
    reporting.publish_prediction: {
        **_build_name_option(reporting.MODELS),
        "--first-day": _DATE_ARG_SPEC,
    },
    reporting.publish_route_passengers: {},
    streams.run_stream: {**_build_name_option(streams.STREAMS), **_INTERVAL_OPTION},
    streams.read_stream: _build_name_option(streams.STREAMS),
    jobs.list_unused: {"--idle": {"action": "store_true"}},
}


def _run_job(job: Callable, config: str, **options: object) -> object:
    return job(
        Lake.from_config(build_session(f"lakeloom {job.__name__}"), config), **options
    )


def _run_query(name: str, extracts: str) -> DataFrame:
    return QUERIES[name](build_session(f"lakeloom {name}"), extracts)


def _add_output_argument(subparser: argparse.ArgumentParser) -> None:
    subparser.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; by default its start is shown",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lakeloom", description="Run one job of an airline data lake."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, options in _JOBS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=job.__doc__.splitlines()[0],
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("config", help="path of the JSON configuration file")
        subparser.set_defaults(run=_run_job, job=job)
        for flag, arg_spec in options.items():
            subparser.add_argument(flag, **arg_spec)
        if inspect.signature(job).return_annotation is DataFrame:
            _add_output_argument(subparser)

    subparser = subparsers.add_parser(
        "query",
        help="Run one query on a folder of Parquet extracts.",
        epilog="\n".join(f"{name}: {query.__doc__}" for name, query in QUERIES.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    subparser.add_argument(
        "extracts", help="folder that holds checkins.parquet, tickets.parquet and so on"
    )
    _add_output_argument(subparser)
    subparser.set_defaults(run=_run_query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job or query, then print or write its result, if any."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lakeloom").setLevel(logging.INFO)

    run = options.pop("run")
    output_path = options.pop("output", None)
    result = run(**options)
    if output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    elif result:
        print(*result, sep="\n")
