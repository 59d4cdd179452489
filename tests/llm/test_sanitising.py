"""Tests for detecting and redacting PII and revealing terms. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re
import time

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from lakeloom.llm import queries
from lakeloom.llm.personal_data import find_identifiers, may_contain_identifiers, redact
from lakeloom.llm.sanitising import DisclosureLimits, find_revealing_terms, sanitise
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_words,
    write_tables,
)
from tests.support import assert_rows, records, table

CARD_NUMBER = "4111 1111 1111 1111"
FRAGMENTS = [
    "a",
    "b.c",
    "@",
    ".",
    "-",
    "_",
    " ",
    "+",
    "(",
    ")",
    "1",
    "255",
    "256",
    "007",
    "1.2.3",
    "+1 (555) 010",
    "é",
    CARD_NUMBER,
]


def reference_regex_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(candidate: str) -> list[int]:
        return list(map(int, re.findall("[0-9]", candidate)))

    def luhn_checksum(candidate: str) -> int:
        return (
            sum(
                int(char)
                for n, digit in enumerate(extract_digits(candidate)[::-1])
                for char in str(digit * (1 + n % 2))
            )
            % 10
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda candidate: 14 <= len(extract_digits(candidate)) <= 19
            and not luhn_checksum(candidate),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 10 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=600, deadline=None, database=None)
@given(strategies.lists(strategies.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_identifiers_match_reference_regexes(text):
    expected = reference_regex_spans(text)
    assert [span[:3] for span in find_identifiers(text)] == expected
    assert may_contain_identifiers([text])[0] or not expected


def test_scans_long_runs_in_linear_time_and_redacts_overlaps_once():
    start = time.process_time()
    assert find_identifiers("a" * 200_000 + "@ " + "9" * 200_000 + ".1.1.1") == []
    assert time.process_time() - start < 2
    text = "a@b.c_d@e.f +10.20.30.40 555 x"
    assert redact(text, find_identifiers(text)) == "[EMAIL][EMAIL] [PHONE] x"


def test_generalises_or_redacts_revealing_terms_and_preserves_other_text(
    spark, either_size
):
    def make_filler(seed: int, length: int = 40) -> str:
        return " ".join(
            random.Random(seed).choices(
                [*random_words("common", 30), "market"], k=length
            )
        )

    clean_texts = [*EDGE_CASE_TEXTS, *(make_filler(n) for n in range(100))]
    expected_redactions = {
        f"{make_filler(n)} (Marlowe), Zyx: ann@example.org": f"{make_filler(n)} (mar*), [REDACTED]: [EMAIL]"
        for n in range(60)
    }
    expected_redactions |= {
        f"😀 {make_filler(1, 9000)} marlowe": f"😀 {make_filler(1, 9000)} mar*",
        f"copied {CARD_NUMBER}": "copied [CARD]",
        "once 10.0.0.1": "once [IP]",
    }
    texts = [*clean_texts, *expected_redactions, *[f"copied {CARD_NUMBER}"] * 5]
    conflicting_columns = {
        name: F.lit(7) for name in ("spans", "text_key", "outcome", "replacements")
    }
    rows = records(
        sanitise(
            table(spark, DOCUMENTS_SCHEMA, *enumerate(texts), (None, None)).withColumns(
                conflicting_columns
            )
        )
    )
    assert {row["doc_id"]: row["text"] for row in rows} == {None: None} | {
        n: expected_redactions.get(text, text) for n, text in enumerate(texts)
    }
    assert len(rows) == len(texts) + 1 and all(
        row["text_key"] == row["outcome"] == 7 for row in rows
    )
    span_texts = {
        texts[row["doc_id"]][span["start"] : span["end"]]
        for row in rows
        for span in row["spans"]
    }
    assert span_texts == {
        "Marlowe",
        "marlowe",
        "Zyx",
        "ann@example.org",
        CARD_NUMBER,
        "10.0.0.1",
    }


def test_redacts_revealing_term_regardless_of_distance_to_identifier(spark):
    body = " ".join(random_words("letter", 200))
    clean_texts = [f"{n} {body}" for n in range(40)]
    expected_redactions = {
        f"Quillon {text} ann@example.org": f"[REDACTED] {text} [EMAIL]"
        for text in clean_texts[:4]
    }
    expected_redactions[f"{body} Quillon ann@example.org"] = (
        f"{body} [REDACTED] [EMAIL]"
    )
    sanitised_df = sanitise(
        table(spark, DOCUMENTS_SCHEMA, *enumerate([*clean_texts, *expected_redactions]))
    )
    assert_rows(
        sanitised_df.select("doc_id", "text"),
        list(enumerate([*clean_texts, *expected_redactions.values()])),
    )


def test_disclosure_scores_match_brute_force_over_entity_term_pairs(spark, either_size):
    rng, word_sets = random.Random(0), []
    for _ in range(150):
        people = rng.sample(range(25), rng.randint(1, 2))
        words = {f"w{rng.randrange(900)}" for _ in range(60)} | {
            f"name{person}" for person in people
        }
        word_sets.append(
            words
            | {f"a{person}@example.org" for person in people if rng.random() < 0.8}
        )
    word_sets += word_sets[:10] * 2
    texts = [" ".join(sorted(word_set)) for word_set in word_sets]
    expected = {}
    postings = {
        word: {n for n, word_set in enumerate(word_sets) if word in word_set}
        for word in set().union(*word_sets)
    }
    for entity in (word for word in postings if "@" in word):
        information_content = math.log2(len(word_sets) / len(postings[entity]))
        for term, doc_ids in postings.items():
            if (
                "@" not in term
                and len({texts[n] for n in doc_ids & postings[entity]}) > 1
            ):
                pmi = information_content + math.log2(
                    len(doc_ids & postings[entity]) / len(doc_ids)
                )
                if pmi >= max(0.8 * information_content, 1):
                    expected[term] = max(
                        expected.get(term, 0), pmi / information_content
                    )
    actual = records(
        find_revealing_terms(
            table(spark, DOCUMENTS_SCHEMA, *enumerate(texts)),
            DisclosureLimits(share=0.8),
        )
    )
    assert expected and {
        row["term"]: row["disclosure"] for row in actual
    } == pytest.approx(expected)


def test_query_counts_identifiers_and_hashes_spans(spark, tmp_path):
    def make_expected_row(doc_id: int, counts: tuple, spans: str) -> tuple:
        return doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans

    data_dir = write_tables(
        tmp_path,
        documents=[(1, f"😀 1.2.3.4@a.b {CARD_NUMBER}, +1 555 010 9999"), (2, None)],
    )
    expected = [
        make_expected_row(1, (1, 1, 1, 1), "email:2:13,ip:2:9,card:14:33,phone:35:50"),
        make_expected_row(2, (0, 0, 0, 0), ""),
    ]
    assert_rows(queries.personal_data_spans(spark, data_dir), expected)


def test_empty_input_returns_no_rows(spark):
    assert sanitise(table(spark, DOCUMENTS_SCHEMA)).isEmpty()
