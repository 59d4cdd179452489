"""Find e-mail addresses, IP addresses, card numbers and telephone numbers in text, in linear time."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PII_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Every PII match contains this pattern, so texts without it can skip the full scan.
_PII_PREFILTER_PATTERN = r"@|[0-9][ ().-]*[0-9]"


class Span(NamedTuple):
    """A ``[start, end)`` range of code points in a text, and its replacement."""

    kind: str
    start: int
    end: int
    replacement: str


def _extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_ip(match: re.Match) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match[0].split(".")
    )


def _is_card(match: re.Match) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: re.Match) -> bool:
    return 10 <= len(_extract_digits(match)) <= 15


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield the ``(start, end)`` offsets of each e-mail address.

    Scans backwards from each domain, because a regex that starts with the local part is quadratic on long words.
    """
    search_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
            search_start = domain.end()
        else:
            search_start = domain.start()


def find_identifiers(text: str) -> list[Span]:
    """Return the leftmost matches of each PII kind that pass validation.

    Spans are sorted by start offset, then in ``PII_KINDS`` order. Spans of different kinds may overlap.
    """
    numeric_rules = (
        (_IP_PATTERN, _is_ip),
        (_CARD_PATTERN, _is_card),
        (_PHONE_PATTERN, _is_phone),
    )
    matches_by_kind = [
        _find_emails(text),
        *(
            map(re.Match.span, filter(is_valid, pattern.finditer(text)))
            for pattern, is_valid in numeric_rules
        ),
    ]
    spans = [
        Span(kind, *offsets, f"[{kind.upper()}]")
        for kind, matches in zip(PII_KINDS, matches_by_kind)
        for offsets in matches
    ]
    return sorted(spans, key=lambda span: span.start)


def may_contain_identifiers(texts: pa.Array) -> np.ndarray:
    """Return a prefilter mask that is False only for nulls and texts where ``find_identifiers`` would find nothing."""
    return (
        pc.match_substring_regex(texts, _PII_PREFILTER_PATTERN)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def redact(text: str, spans: list[Span]) -> str:
    """Replace ``spans``, which must be sorted by start offset. Overlapping spans share the first one's replacement."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], span.replacement
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
