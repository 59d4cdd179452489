"""Serialise and parse WARC 1.1 records in a Zstandard container with one frame per record."""

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

import zstandard

# The magic number of the skippable frame that holds an archive's dictionary.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D

_FRAME_HEADER_FORMAT = "<II"
_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URI = "about:blank"


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _encode_uri(url: str | None) -> str:
    return quote(url, safe="%/:?#[]@!$&'()*+,;=") if url else _UNKNOWN_URI


def _serialise_record(fields: Mapping[str, object], block: bytes) -> bytes:
    fields = {
        **fields,
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([_VERSION, header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record, the first record in an archive."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialise_record(
        fields, b"software: lakeloom\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: Mapping | None = None,
) -> bytes:
    """Build a response record, or a revisit record if given the ``original`` page's ``page_id`` and ``url``."""
    digest = _digest(payload)
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _record_id(date, page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(url),
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    if original is None:
        return _serialise_record(fields, http_header.encode() + payload)
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            date, original["page_id"], original["url"], digest
        ),
        "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return _serialise_record(fields, http_header.encode())


def train_dictionary(samples: list[bytes], max_bytes: int, level: int) -> bytes:
    """Train a compression dictionary of at most ``max_bytes`` bytes. Requires at least one sample."""
    # Repeat the samples if needed, because the trainer rejects very small sample sets.
    samples = samples * -(-16 // len(samples))
    max_bytes = min(max_bytes, max(1024, sum(map(len, samples)) // 20))
    return zstandard.train_dictionary(
        max_bytes, samples, k=512, d=8, level=level
    ).as_bytes()


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the dictionary at the start of an archive."""
    return (
        struct.pack(_FRAME_HEADER_FORMAT, DICTIONARY_FRAME_MAGIC, len(dictionary))
        + dictionary
    )


def build_record_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    """Build a compressor that writes the dictionary id, content size and a checksum in each frame."""
    return zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )


def read_pages(archive: BinaryIO) -> Iterator[dict]:
    """Yield the response and revisit records of an archive, raising an error on a corrupt record."""
    magic, size = struct.unpack(
        _FRAME_HEADER_FORMAT, archive.read(struct.calcsize(_FRAME_HEADER_FORMAT))
    )
    if magic != DICTIONARY_FRAME_MAGIC:
        raise ValueError("The archive does not start with a dictionary.")
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(archive.read(size))
    )
    stream = io.BufferedReader(
        decompressor.stream_reader(archive, read_across_frames=True)
    )
    while stream.readline():
        fields = dict(
            line.decode().split(": ", 1)
            for line in iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
        )
        block = stream.read(int(fields["Content-Length"]))
        if (
            stream.read(len(_BLANK_LINE)) != _BLANK_LINE
            or _digest(block) != fields["WARC-Block-Digest"]
        ):
            raise ValueError(f"The record {fields['WARC-Record-ID']} is damaged.")
        if fields["WARC-Type"] != "warcinfo":
            yield {
                "record_id": fields["WARC-Record-ID"],
                "record_type": fields["WARC-Type"],
                "refers_to_record": fields.get("WARC-Refers-To"),
                "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
                "url": (
                    None
                    if fields["WARC-Target-URI"] == _UNKNOWN_URI
                    else fields["WARC-Target-URI"]
                ),
                "payload": (
                    block.partition(_BLANK_LINE)[2]
                    if fields["WARC-Type"] == "response"
                    else None
                ),
            }
