"""Tests for erasing passenger data from the lake. All passenger data is synthetic."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lakeloom.bronze.erasure import filter_requested_passengers
from lakeloom.plans.erasure import erase_passengers
from lakeloom.schemas import CHECKIN_HEADER, CSV, SQL, TICKETS_SCHEMA
from tests.support import assert_rows, utc_timestamp, table

EXPECTED_RECEIPT = [(7, 3, 1, 3, 3, 2), (-5, 0, 1, 1, 1, 1), (404, 0, 0, 0, 0, 0)]
REMAINING_NAMES = [("Bo",), ("Cy",), ("Di",), ("Di",)]


def write_checkin_file(folder, file_name, *lines):
    (folder / file_name).write_text("\n".join([",".join(CHECKIN_HEADER), *lines]))


def test_erasure_request_matches_padded_id_variants(spark):
    matching_ids = ["7", " 7", "7 ", "07", "7.0", " 007.0 ", "0", "00"]
    non_matching_ids = ["7.00", "7.", "+7", "7\t", "0x7", "", None]
    df = table(spark, "passenger_id string", *zip(matching_ids + non_matching_ids))
    assert_rows(
        filter_requested_passengers(
            df, table(spark, "passenger_id long", (7,), (0,))
        ).select("passenger_id"),
        zip(matching_ids),
    )
