"""In-process test doubles for a database and a web service. All URLs and credentials are fake."""

from collections.abc import Callable
from io import BytesIO
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit
from urllib.response import addinfourl
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lakeloom.sources.web_service import HttpTransport

SERVICE_CONFIG = {"url": "https://weather.invalid/updates", "token": "made-up-token"}

FakeResponse = str | int | None


def new_database(spark: SparkSession) -> dict[str, str]:
    """Return the JDBC config for a table in a new in-memory Derby database."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:sales{uuid4().hex};create=true"
    return {
        "url": url,
        "table": "passenger_data",
        "user": "sales",
        "password": "made-up-password",
    }


def insert(db_config: dict[str, str], df: DataFrame) -> None:
    df.coalesce(1).write.jdbc(
        db_config["url"], db_config["table"], "append", {"user": db_config["user"]}
    )


def make_fake_transport(
    responses_by_page: dict[str | None, FakeResponse | list[FakeResponse]],
) -> HttpTransport:
    """Create a transport that maps each ``page`` parameter to a body, an error status or a timeout (None).

    A list supplies one response per attempt. ``$after`` in a body is replaced with the request's
    ``updated_after`` parameter. Requests with an invalid token fail with HTTP 401.
    """
    return HttpTransport(
        pause_seconds=0,
        open=_make_fake_opener(responses_by_page, f"Bearer {SERVICE_CONFIG['token']}"),
    )


def _make_fake_opener(
    responses_by_page: dict[str | None, FakeResponse | list[FakeResponse]],
    authorization: str,
) -> Callable:
    def open_url(request, timeout):
        query_params = dict(parse_qsl(urlsplit(request.full_url).query))
        response = (
            responses_by_page[query_params.get("page")]
            if request.get_header("Authorization") == authorization
            else 401
        )
        if isinstance(response, list):
            response = response.pop(0)
        if response is None:
            raise TimeoutError(timeout)
        if isinstance(response, int):
            raise HTTPError(request.full_url, response, "refused", None, None)
        body = response.replace("$after", query_params.get("updated_after", ""))
        return addinfourl(BytesIO(body.encode()), {}, request.full_url, 200)

    return open_url
