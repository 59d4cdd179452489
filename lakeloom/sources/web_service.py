"""JSON web service source whose responses are fetched and decoded on the executors."""

import logging
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException
from itertools import count, product
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeloom.frames import union_all, with_column_computed_once
from lakeloom.functions.json_text import parse_json_records
from lakeloom.functions.times import EPOCH
from lakeloom.schemas import INT, LONG, STRING, WEATHER_RECORD_SCHEMA, make_schema
from lakeloom.sources.base import SourceUnavailable
from lakeloom.storage.files import OwnedFolder
from lakeloom.storage.scratch import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)

RESPONSES_SCHEMA = make_schema(response_id=LONG, http_status=INT, body=STRING)
FAILED_OUTCOMES = ("no_answer", "http_error", "bad_body")

# Record lineage: the source response and the record's 1-based position within it.
LINEAGE_COLUMNS = ("response_id", "record_no")

# HTTP statuses that trigger a retry; None means no response was received.
_RETRYABLE_STATUSES = (None, 408, 429, 500, 502, 503, 504)

# Maps requests to a DataFrame matching ``RESPONSES_SCHEMA``.
Transport = Callable[[SparkSession, Sequence[Request]], DataFrame]


@dataclass(frozen=True)
class HttpTransport:
    """Sends each request in a separate Spark task. Requests that time out have a null status.

    Attributes:
        attempts: maximum attempts per request on timeouts, throttling or server errors. With thousands
            of shards, transient failures are inevitable, and a single failure aborts the load.
        pause_seconds: delay before the first retry; doubles on each subsequent retry.
    """

    timeout_seconds: float = 60.0
    attempts: int = 3
    pause_seconds: float = 2.0
    open: Callable = urlopen

    def __call__(self, spark: SparkSession, requests: Sequence[Request]) -> DataFrame:
        # The closures capture only plain values, so executors do not need this package installed.
        open_url = self.open
        timeout = self.timeout_seconds
        backoff_delays = [
            self.pause_seconds * 2**retry for retry in range(self.attempts - 1)
        ]
        schema = pa.schema(
            {"response_id": pa.int64(), "http_status": pa.int32(), "body": pa.string()}
        )

        def send_once(request: Request) -> dict[str, object]:
            try:
                with open_url(request, timeout=timeout) as response:
                    return {
                        "http_status": response.status,
                        "body": response.read().decode("utf-8-sig", "replace"),
                    }
            except HTTPError as error:
                return {"http_status": error.code}
            except (OSError, HTTPException):
                return {"http_status": None}

        def send_with_retries(request: Request) -> dict[str, object]:
            for delay in backoff_delays:
                response = send_once(request)
                if response["http_status"] not in _RETRYABLE_STATUSES:
                    return response
                time.sleep(delay)
            return send_once(request)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index in batch["id"].to_pylist():
                    yield pa.RecordBatch.from_pylist(
                        [{"response_id": index, **send_with_retries(requests[index])}],
                        schema,
                    )

        return spark.range(0, len(requests), numPartitions=len(requests)).mapInArrow(
            fetch_partition, RESPONSES_SCHEMA
        )


def decode_responses(responses_df: DataFrame, schema: StructType) -> DataFrame:
    """Replace each response's ``body`` with an ``outcome`` and its parsed ``records`` (null on failure).

    The outcome is the first match among ``no_answer``, ``http_error``, ``bad_body`` (not strictly
    an array of objects), ``empty`` and ``ok``. Error response bodies are never parsed.
    """
    status = F.col("http_status")
    records = F.col("records")
    succeeded = status == HTTPStatus.OK.value
    outcome = (
        F.when(status.isNull(), "no_answer")
        .when(~succeeded, "http_error")
        .when(records.isNull(), "bad_body")
        .when(F.size(records) == 0, "empty")
        .otherwise("ok")
    )
    decoded_df = with_column_computed_once(
        responses_df,
        "records",
        F.when(succeeded, parse_json_records(F.col("body"), schema)),
    )
    return decoded_df.drop("body").withColumn("outcome", outcome)


def parse_response_records(responses_df: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per JSON object in the successful responses."""
    return decode_responses(responses_df, schema).select(F.inline("records"))


def explode_records(decoded_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode decoded responses into one row per record, with ``LINEAGE_COLUMNS`` and ``passthrough_cols``."""
    exploded_df = decoded_df.select(
        "response_id",
        F.posexplode("records").alias("place", "record"),
        *passthrough_cols,
    )
    return exploded_df.select(
        "record.*",
        "response_id",
        (F.col("place") + 1).alias("record_no"),
        *passthrough_cols,
    )


@dataclass(frozen=True)
class WebService:
    """JSON API source. Each request sends the bearer token and passes the watermark as ``updated_after``.

    Attributes:
        schema: the explicit record schema. It is never inferred from responses.
        shards: sets of extra query parameters, such as regions. Each set is requested separately.
        page_parameter: the page number query parameter, starting at ``first_page``. If set, pages are
            fetched in batches of ``pages_at_once`` per shard, one task per page, until the first empty
            page, with no page limit. Otherwise, each shard's entire backlog comes in one response.
        health_url: the URL requested by ``check``; defaults to querying the service for changes since now.
        tolerate_failures: load successful responses even if others failed. The watermark may then advance
            past a failed shard's rows, so by default any failure aborts the load.
        failures_folder: where failed responses are logged, as Parquet.
    """

    url: str
    token: str = field(repr=False)
    schema: StructType = field(default_factory=lambda: WEATHER_RECORD_SCHEMA)
    shards: Sequence[Mapping[str, str]] = ()
    page_parameter: str | None = None
    first_page: int = 1
    pages_at_once: int = 32
    health_url: str | None = None
    tolerate_failures: bool = False
    failures_folder: str | None = None
    transport: Transport = HttpTransport()

    def check(self, spark: SparkSession) -> None:
        now = datetime.now(UTC)
        request = (
            self._request(self.health_url, {})
            if self.health_url
            else self.requests(now)[0]
        )
        if (
            self.transport(spark, [request])
            .where(F.col("http_status") == HTTPStatus.OK.value)
            .isEmpty()
        ):
            raise SourceUnavailable(
                f"{request.full_url} does not answer with status 200."
            )

    def requests(self, after: datetime) -> list[Request]:
        """Build one request per shard for changes after the given time (the first page, if paginated)."""
        return [
            self._ask(shard, self.first_page, after) for shard in self.shards or [{}]
        ]

    def fetch(self, spark: SparkSession, after: datetime) -> DataFrame:
        """Fetch all changes after the given time as ``RESPONSES_SCHEMA`` rows. Evaluate the result only once."""
        if self.page_parameter is None:
            return self.transport(spark, self.requests(after))
        return union_all(self._waves(spark, after))

    def records(self, responses_df: DataFrame) -> DataFrame:
        """Eagerly decode to shared scratch storage, report failures, and return records with ``LINEAGE_COLUMNS``."""
        has_failed = F.col("outcome").isin(*FAILED_OUTCOMES)
        decoded_df, failure_count = materialize_with_metrics(
            decode_responses(responses_df, self.schema),
            "answers",
            F.count_if(has_failed),
        )
        if failure_count:
            self._report(decoded_df.where(has_failed), failure_count)
        return explode_records(decoded_df)

    def read(self, spark: SparkSession, after: datetime | None = None) -> DataFrame:
        """Fetch and decode eagerly so that downstream actions do not resend requests."""
        return self.records(self.fetch(spark, after or EPOCH)).drop(*LINEAGE_COLUMNS)

    def _waves(self, spark: SparkSession, after: datetime) -> Iterator[DataFrame]:
        """Yield materialized responses for each batch of pages, dropping those after a shard's first empty page."""
        shards, batch_size, id_offset = list(self.shards or [{}]), self.pages_at_once, 0
        response_id = F.col("response_id")
        outcome = F.col("outcome")
        for start_page in count(self.first_page, batch_size):
            requests = [
                self._ask(shard, page, after)
                for shard, page in product(
                    shards, range(start_page, start_page + batch_size)
                )
            ]
            responses_df = materialize(
                self.transport(spark, requests), "pages"
            ).withColumn("shard", F.floor(response_id / batch_size))
            shard_status_df = (
                decode_responses(responses_df, self.schema)
                .groupBy("shard")
                .agg(
                    F.min(F.when(outcome == "empty", response_id)).alias("end"),
                    F.bool_or(outcome == "ok").alias("is_alive"),
                )
            )
            # One row per shard.
            shard_status_df = materialize(shard_status_df, "verdicts")
            in_range_df = responses_df.join(shard_status_df, "shard").where(
                response_id <= F.coalesce("end", response_id)
            )
            yield in_range_df.withColumn("response_id", response_id + id_offset).select(
                *RESPONSES_SCHEMA.names
            )

            pending_shards = (
                shard_status_df.where(F.isnull("end")).orderBy("shard").collect()
            )
            if not all(row.is_alive for row in pending_shards):
                raise SourceUnavailable(
                    f"{batch_size} pages in a row of {self.url} failed, so its last page is unknown."
                )
            shards, id_offset = [
                shards[row.shard] for row in pending_shards
            ], id_offset + len(requests)
            if not shards:
                return

    def _ask(self, shard: Mapping[str, str], page: int, after: datetime) -> Request:
        page_params = {self.page_parameter: str(page)} if self.page_parameter else {}
        return self._request(
            self.url, {**shard, **page_params, "updated_after": after.isoformat()}
        )

    def _request(self, url: str, query_params: Mapping[str, str]) -> Request:
        if query_params:
            url += ("&" if "?" in url else "?") + urlencode(query_params)
        request = Request(url, headers={"Accept": "application/json"})
        request.add_unredirected_header("Authorization", f"Bearer {self.token}")
        return request

    def _report(self, failed_df: DataFrame, failure_count: int) -> None:
        message = f"{failure_count} answers of {self.url} failed."
        if self.failures_folder:
            folder = OwnedFolder(
                failed_df.sparkSession, self.failures_folder, "failures"
            )
            report_df = failed_df.select(
                "response_id",
                "http_status",
                "outcome",
                F.current_timestamp().alias("asked_at"),
            )
            report_df.write.mode("append").parquet(folder.path)
            message += f" They are listed in {folder.path}."
        if not self.tolerate_failures:
            raise SourceUnavailable(message)
        logger.warning(message)
