"""Apply right-to-be-forgotten requests: delete passengers from bronze and exclude them from future loads.

``requests`` is a DataFrame with a numeric, non-null ``passenger_id``. A row matches a request if its id
equals that number after normalization (``007`` and ``7.0`` both match 7). No other column is used for matching.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from lakeloom.bronze.table import BronzeTable
from lakeloom.functions.text import canonical_id
from lakeloom.operators.key_filter import semi_join, anti_join
from lakeloom.schemas import LONG, make_schema
from lakeloom.storage.control_log import ERASURE
from lakeloom.storage.scratch import materialize_with_metrics
from lakeloom.storage.versioned_table import VersionedTable

PASSENGER_KEY = "_owner"

# All erasure requests to date, each with the deletion counts from its latest run.
ERASURES_SCHEMA = make_schema(
    passenger_id=LONG,
    checkin_rows=LONG,
    ticket_rows=LONG,
    silver_rows=LONG,
    gold_rows=LONG,
    gold_days=LONG,
    finished=BooleanType(),
)


def _with_passenger_key(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        PASSENGER_KEY, canonical_id(F.col("passenger_id").cast("string"))
    )


def _select_passenger_keys(requests: DataFrame) -> DataFrame:
    return requests.select(F.col("passenger_id").cast("string").alias(PASSENGER_KEY))


def filter_requested_passengers(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the rows that match a request, with the request's id as a string in the ``PASSENGER_KEY`` column."""
    return semi_join(
        _with_passenger_key(rows), _select_passenger_keys(requests), [PASSENGER_KEY]
    )


def without_passengers(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the rows that match no request, unchanged, including those without an id."""
    return anti_join(
        _with_passenger_key(rows), _select_passenger_keys(requests), [PASSENGER_KEY]
    ).drop(PASSENGER_KEY)


def skip_erased(erasures: VersionedTable, rows: DataFrame) -> DataFrame:
    """Filter out the rows of passengers with a recorded erasure request."""
    if "passenger_id" not in rows.columns or erasures.latest_version() < 0:
        return rows
    return without_passengers(rows, erasures.read())


def erase(bronze: BronzeTable, requests: DataFrame) -> None:
    """Atomically rewrite the affected batches without the requested passengers. The watermark is unchanged.

    The step's receipt contains only their raw ids, which downstream layers use to detect changes.
    """
    matched_df = (
        filter_requested_passengers(bronze.read(entry_column="_entry"), requests)
        .select("passenger_id", "_entry")
        .distinct()
    )
    matched_df, entries = materialize_with_metrics(
        matched_df, "erased", F.collect_set("_entry")
    )
    if entries:
        receipt, _ = bronze.keep_receipt(matched_df.drop("_entry"))
        bronze.rewrite(
            partial(without_passengers, requests=requests),
            ERASURE,
            entries=list(entries),
            receipt=receipt,
        )
