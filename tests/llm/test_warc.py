"""Tests for WARC archives: round trips, the container format and corrupt file handling."""

import struct
from pathlib import Path

import pytest
import zstandard
from pyspark.sql import functions as F

from lakeloom.llm import expected_sql, queries
from lakeloom.llm.warc import read_archives, resolve_revisits, write_archives
from tests.llm.corpus import EDGE_CASE_TEXTS, random_words, write_tables
from tests.support import assert_matches_sql, assert_rows, records, table

PAGES_SCHEMA = "page_id long, url string, html string"
TEMPLATE = (
    "<html><head><title>{0}</title></head><body><nav>"
    + " ".join(random_words("menu", 80))
    + "</nav>{0}</body></html>"
)
ROWS = [
    *[
        (i, f"https://example.org/{i}", TEMPLATE.format(random_words(i, 9)))
        for i in range(200)
    ],
    *[
        (300 + i, f"https://example.org/odd/{i}", text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ],
    *[
        (page_id, f"https://example.org/copy/{page_id}", "é" * 500)
        for page_id in (400, 402, 401)
    ],
    *[(page_id, None, "é" * 499 + "e") for page_id in (410, 411)],
    (420, "https://example.org/", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"),
]


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives") / "with space"
    rows = [
        *ROWS,
        ROWS[0],
        (402, "https://example.org/copy/402", "é" * 500),
        (None, "a b\r\nWARC-Type: x", "é" * 500),
    ]
    pages_df = table(spark, PAGES_SCHEMA, *rows).withColumns(
        {name: F.lit(1) for name in ("payload", "digest", "original")}
    )
    return archive_dir, records(
        write_archives(pages_df.repartition(3), str(archive_dir), archive_bytes=20_000)
    )


def test_round_trip_preserves_all_payloads(spark, archived, either_size):
    pages_df = resolve_revisits(read_archives(spark, str(archived[0])))
    expected = [
        *ROWS,
        ROWS[0],
        (402, "https://example.org/copy/402", "é" * 500),
        (None, "a%20b%0D%0AWARC-Type:%20x", "é" * 500),
    ]
    assert_rows(
        pages_df.select("page_id", "url", "payload"),
        [(*row[:2], (row[2] or "").encode()) for row in expected],
    )
    revisits_df = pages_df.where("record_type = 'revisit'").select(
        "page_id", "refers_to"
    )
    assert_rows(revisits_df, [(400, 402), (401, 402), (None, 402)])


def test_each_record_is_a_zstd_frame_using_the_archive_dictionary(archived):
    archive_dir, index = archived
    assert len({entry["archive"] for entry in index}) > 3
    size_without_dictionary = 0
    for entry in index:
        data = (archive_dir / entry["archive"]).read_bytes()
        magic, size = struct.unpack_from("<II", data)
        dictionary = zstandard.ZstdCompressionDict(data[8 : 8 + size])
        frame = data[entry["offset"] :][: entry["length"]]
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert magic == 0x184D2A5D
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        size_without_dictionary += len(zstandard.compress(record))
    assert sum(entry["length"] for entry in index) < size_without_dictionary / 2


def test_read_ignores_orphan_files_and_fails_on_truncated_archive(spark, tmp_path):
    entry, *_ = records(
        write_archives(table(spark, PAGES_SCHEMA, *ROWS[:5]).coalesce(1), str(tmp_path))
    )
    archive: Path = tmp_path / entry["archive"]
    (tmp_path / "lost-attempt.warc.zst").write_bytes(archive.read_bytes())
    assert read_archives(spark, str(tmp_path)).count() == 5
    archive.write_bytes(archive.read_bytes()[: entry["offset"] + entry["length"]])
    with pytest.raises(Exception, match="holds 1 of its 5 records"):
        read_archives(spark, str(tmp_path)).count()


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_query_matches_reference_sql(spark, tmp_path, rows):
    data_dir = write_tables(tmp_path, pages=rows)
    assert_matches_sql(
        queries.warc_round_trip(spark, data_dir), expected_sql.WARC_ROUND_TRIP, data_dir
    )
