"""Build training sequences from raw documents: filter toxic text and near-duplicates, sanitise, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. Every
stage except the last preserves the input columns. See each operator's docstring for how it handles
nulls, empty texts, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.near_duplicates import drop_near_duplicates
from lakeloom.llm.queries import (
    DECISION_THRESHOLD,
    production_mix,
    production_packing,
    production_toxicity_model,
)
from lakeloom.llm.sanitising import sanitise
from lakeloom.llm.tables import read_table, unique_column_name
from lakeloom.storage.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in ``sf_dir``. Without labels, keep all."""
    return docs.where(
        production_toxicity_model(spark, sf_dir).score(F.col("text"))
        < DECISION_THRESHOLD
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster. Texts without words never match."""
    return drop_near_duplicates(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact identifiers and sensitive terms, keeping every document. Recompute ``n_chars`` for changed texts."""
    spans_column = unique_column_name(docs, "spans")
    n_chars = F.when(F.size(spans_column) > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return (
        sanitise(docs, spans_column=spans_column)
        .withColumn("n_chars", n_chars)
        .drop(spans_column)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the source mix. Drop texts without words."""
    return production_mix(docs).whole_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training sequence segments with their token ids. Copies of a document are packed separately."""
    return production_packing(docs, separate_copies=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("personal_data", remove_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
