"""Small synthetic test corpora and pure-Python reference implementations of the operators."""

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " Two\twords\n",
    "naïve 😀 ΟΔΟΣ 漢字 glued it's 12,5%",
    "x" * 70_000,
    "\x00",
]


def random_words(seed: object, num_words: int) -> list[str]:
    """Generate ``num_words`` random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("aeioubdfgklmnprst", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]


def replace_words(words: list[str], num_edits: int, seed: object) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` of them replaced at random."""
    replacements = dict(
        zip(
            random.Random(str(seed)).sample(range(len(words)), num_edits),
            random_words(seed, num_edits),
        )
    )
    return [replacements.get(index, word) for index, word in enumerate(words)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\x0b\x0c\r]+", text or "")


def make_shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write a Parquet corpus to ``folder`` and return its path. Omitted tables are empty; omitted values are null."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)
