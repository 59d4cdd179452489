"""Run streaming jobs on a lake's landing folders and read their output.

With ``every_seconds`` set, a stream keeps running; otherwise it stops after processing all available files.
"""

from pyspark.sql import DataFrame

from lakeloom.plans.lake import Lake
from lakeloom.schemas import API, CSV, SQL
from lakeloom.streaming import checkins, flights, joins
from lakeloom.streaming.running import ReadOnlySink, StreamSink

# Maps each stream name to its job and input sources. Each stream maintains its own silver table.
STREAMS = {
    "checkin_dedup": (checkins.pass_on_once, [CSV]),
    "airport_hourly_checkins": (checkins.count_by_airport_and_hour, [CSV]),
    "latest_weather": (flights.keep_latest_weather, [API]),
    "flight_revenue": (flights.keep_flight_revenue, [SQL]),
    "checkin_weather_join": (joins.weather_after_checkin, [CSV, API]),
    "silver_merge": (joins.merge_by_passenger, [CSV, SQL]),
}


def stream_checkins(lake: Lake, every_seconds: int | None = None) -> None:
    """Ingest all unprocessed files from the CSV landing zone into bronze, including late rows.

    Use this instead of ``load_checkins``. It does not track which files that job has already loaded.
    """
    sink = StreamSink(f"{lake.folders['bronze']}/checkin_stream", every_seconds)
    checkins.stream_to_bronze(lake.source(CSV), lake.bronze(CSV), sink)


def run_stream(lake: Lake, name: str, every_seconds: int | None = None) -> None:
    """Run a stream on the files that have landed since its last run."""
    _run_stream_job(
        lake, name, StreamSink(f"{lake.streams_folder}/{name}", every_seconds)
    )


def read_stream(lake: Lake, name: str) -> DataFrame:
    """Return the output a stream has written so far, whether or not it is running."""
    return _run_stream_job(lake, name, ReadOnlySink(f"{lake.streams_folder}/{name}"))


def _run_stream_job(lake: Lake, name: str, sink: StreamSink) -> DataFrame:
    job, sources = STREAMS[name]
    return job(*map(lake.stream, sources), sink)
