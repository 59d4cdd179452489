"""Queries that run each operator with its production settings on a directory of corpus tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.extraction import extract_main_text
from lakeloom.llm.mixing import MixPlan, plan_mix
from lakeloom.llm.near_duplicates import cluster_near_duplicates
from lakeloom.llm.neighbours import cluster_embeddings
from lakeloom.llm.packing import pack_by_retrieval
from lakeloom.llm.personal_data import PII_KINDS
from lakeloom.llm.quality import train_quality
from lakeloom.llm.sanitising import sanitise
from lakeloom.llm.tables import read_table
from lakeloom.llm.toxicity import ToxicityModel, train_toxicity
from lakeloom.llm.warc import read_archives, resolve_revisits, write_archives
from lakeloom.storage.scratch import new_scratch_path

# Scores at or above this threshold predict label 1.
DECISION_THRESHOLD = 0.5


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and return record metadata and resolved payload size and digest."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, sf_dir, "pages"), archive_dir)
    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    records = (
        read_archives(spark, archive_dir)
        .withColumns(payload_cols)
        .drop("payload", "url")
    )
    return resolve_revisits(records, list(payload_cols)).select(
        "page_id", *payload_cols, "record_type", "refers_to"
    )


def production_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix 1.5 times the corpus size, with source weights cycling through 3, 1, 2 and at most two epochs."""
    return plan_mix(documents, (3, 1, 2), volume=1.5, max_epochs=2)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words the production mix takes from each document."""
    return production_mix(read_table(spark, sf_dir, "documents")).usage()


def production_packing(
    documents: DataFrame,
    tokenizer_dir: str | None = None,
    separate_copies: bool = False,
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the segments with their checksums.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    segments = pack_by_retrieval(
        documents,
        tokenizer_file,
        end_id=2,
        window=4096,
        separate_copies=separate_copies,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def retrieval_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    return production_packing(read_table(spark, sf_dir, "documents")).drop("ids")


def text_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a similarity of at least 0.75."""
    return cluster_near_duplicates(read_table(spark, sf_dir, "documents"))


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's neighbour count and near-duplicate cluster, at cosine similarity >= 0.95."""
    return cluster_embeddings(read_table(spark, sf_dir, "embeddings"))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, sf_dir, "pages"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a digest of its PII spans, and all spans that sanitising replaces."""
    spans = F.col("spans")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(selected_spans: Column) -> Column:
        formatted = F.transform(
            selected_spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return sanitise(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_KINDS
        ],
        F.sha2(format_spans(filter_by_kind(*PII_KINDS)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document hashes to the given deterministic fold. A null ``doc_id`` belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _read_training_labels(
    spark: SparkSession, sf_dir: str, label_col: str, is_holdout: Column
) -> DataFrame:
    return (
        read_table(spark, sf_dir, "labels")
        .where(~is_holdout)
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _predict_held_out(
    documents: DataFrame, is_holdout: Column, score: Column
) -> DataFrame:
    scored = documents.select(
        "doc_id", is_holdout.alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= DECISION_THRESHOLD).cast("int")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality, holding out a third of the labels from training.

    The only metadata feature is the document's log2 size bucket.
    """
    documents = read_table(spark, sf_dir, "documents")
    is_holdout = _in_fold(3, 1)
    metadata = [F.floor(F.log2(F.zeroifnull(F.octet_length("text")) + 1))]
    model = train_quality(
        documents, _read_training_labels(spark, sf_dir, "quality", is_holdout), metadata
    )
    return _predict_held_out(
        documents, is_holdout, model.score(F.col("text"), metadata)
    )


def _is_toxicity_holdout() -> Column:
    return _in_fold(5, 0)


def production_toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train a toxicity model on the ``toxic`` labels in ``sf_dir``, holding out a fifth of them."""
    labels = _read_training_labels(spark, sf_dir, "toxic", _is_toxicity_holdout())
    return train_toxicity(read_table(spark, sf_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's toxicity with the production model."""
    score = production_toxicity_model(spark, sf_dir).score(F.col("text"))
    return _predict_held_out(
        read_table(spark, sf_dir, "documents"), _is_toxicity_holdout(), score
    )
