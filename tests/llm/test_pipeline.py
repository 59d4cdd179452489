"""End-to-end corpus pipeline tests that run each stage on the previous stage's output. All text is synthetic."""

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from lakeloom.llm.tables import read_table
from lakeloom.storage.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_words,
    random_words,
    split_words,
    write_tables,
)
from tests.support import records

VOCABULARY = random_words("vocabulary", 200)


def test_each_stage_produces_expected_output(spark, tmp_path):
    words = {
        n: random.Random(n).choices(VOCABULARY, k=80) + ["zorblax"] * 2 * (n < 40)
        for n in range(200)
    }
    words |= {
        200: words[100],
        201: replace_words(words[101], 1, 0),
        202: [*words[102][:30], "ann@example.org"],
    }
    texts = (
        {n: " ".join(doc_words) for n, doc_words in words.items()}
        | dict(enumerate(EDGE_CASE_TEXTS, 300))
        | {None: "no id"}
    )
    rows = [
        (n, text, None, [None, "a", "b"][(n or 0) % 3], len(text or ""))
        for n, text in texts.items()
    ]
    data_dir = write_tables(
        tmp_path,
        documents=[*rows, rows[150]],
        labels=[(n, 1, int(n < 40)) for n in range(200)],
    )

    documents = read_table(spark, data_dir, "documents").withColumns(
        {name: F.lit(1) for name in ("score", "kept", "spans", "times")}
    )
    input_dtypes, results = documents.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert documents.dtypes == input_dtypes
        documents = materialize(stage(spark, documents, data_dir), name)
        results[name] = records(documents)
    id_counts = {
        name: Counter(row["doc_id"] for row in result)
        for name, result in results.items()
    }

    assert id_counts["toxicity"] == Counter([*texts.keys() - range(40), 150])
    assert (
        id_counts["near_duplicates"]
        == id_counts["personal_data"]
        == Counter(texts.keys() - range(40) - {200, 201})
    )
    redacted_rows = [
        row for row in results["personal_data"] if row["text"] != texts[row["doc_id"]]
    ]
    assert [
        (row["doc_id"], row["text"][-7:], row["n_chars"] - len(row["text"]))
        for row in redacted_rows
    ] == [(202, "[EMAIL]", 0)]
    words_before, words_after = (
        sum(len(split_words(row["text"])) for row in results[name])
        for name in ("personal_data", "mixing")
    )
    assert (
        abs(words_after - 1.5 * words_before) <= 3 * 40
        and max(id_counts["mixing"].values()) == 2
    )
    assert (
        Counter(row["doc_id"] for row in results["packing"] if row["start"] == 0)
        == id_counts["mixing"]
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).isEmpty()
