"""A BM25 inverted index over one shard of a corpus, weighted with corpus-wide statistics."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeloom.llm.anchors import ANCHOR_SLOTS, anchor_slots, shard_salt
from lakeloom.llm.batches import byte_lengths, release_memory, chunk_text_batches
from lakeloom.llm.runs import pack_numbers, unpack_numbers
from lakeloom.llm.terms import (
    TermTable,
    first_in_slot,
    hash_terms,
    hash_term_occurrences,
)
from lakeloom.llm.words import Words, normalise_words, lengths_to_offsets, count_pairs
from lakeloom.storage.scratch import materialize

# Number of common terms with dedicated counters, which are sent to every shard. Other terms are counted in a table.
_COMMON_TERMS = 1 << 16
# Common terms are chosen from a sample of document prefixes. The choice affects the table size but not the counts.
_OPENINGS, _OPENING_CHARS = 8000, 1000

# Counter layout: total word count; document frequency per common term; document and byte counts per anchor slot.
_COUNTER_OFFSETS = lengths_to_offsets(
    np.array([1, _COMMON_TERMS, ANCHOR_SLOTS, ANCHOR_SLOTS])
)
_COUNTERS = pa.list_(pa.struct({"counter": pa.int64(), "value": pa.int64()}))

# Terms in more than this fraction of a shard's documents are faster to score from a dense row of weights.
_DENSE_THRESHOLD = 1 / 16

# Standard BM25 parameters: term frequency saturation and document length normalisation.
_K1, _B = 1.2, 0.75

_POSTING = np.dtype([("document", np.int32), ("weight", np.float32)])


@dataclass(frozen=True)
class CorpusStatistics:
    """Statistics aggregated over all documents.

    Attributes:
        common, common_holders: the hashes of the common terms and their document frequencies.
        anchor_shares: for each anchor slot, the mean of its fraction of documents and its fraction of bytes.
    """

    documents: int
    words: int
    text_bytes: int
    common: np.ndarray
    common_holders: np.ndarray
    anchor_shares: np.ndarray


def _find_common_terms(documents: DataFrame) -> np.ndarray:
    prefixes = (
        documents.select(F.substring("text", 1, _OPENING_CHARS))
        .limit(_OPENINGS)
        .collect()
    )
    terms = Words.of(pa.array([text for (text,) in prefixes], pa.string())).terms()
    hashes = hash_terms(terms.vocabulary.take(np.argsort(-np.bincount(terms.codes))))
    return hashes[first_in_slot(hashes)[:_COMMON_TERMS]]


def _build_term_sets(
    doc_indices: np.ndarray, hashes: np.ndarray, doc_count: int
) -> pa.Array:
    """Return the distinct 64-bit term hashes of each document."""
    encoded = pa.array(hashes).dictionary_encode()
    rows, codes, _ = count_pairs(doc_indices, encoded.indices.to_numpy())
    return pack_numbers(
        encoded.dictionary.to_numpy()[codes],
        lengths_to_offsets(np.bincount(rows, minlength=doc_count)),
    )


def _count_terms(
    batches: Iterable[pa.RecordBatch], common: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a task's ``TermCounts`` rows, buffering one batch so the counters can be attached to the last."""
    counters = np.zeros(_COUNTER_OFFSETS[-1], np.int64)
    common_table = TermTable(common)
    pending = None
    word_count, doc_freqs, anchor_docs, anchor_bytes = np.split(
        counters, _COUNTER_OFFSETS[1:-1]
    )
    for batch in chunk_text_batches(batches):
        if pending:
            yield pending.append_column("counters", pa.nulls(len(pending), _COUNTERS))
        doc_indices, hashes = hash_term_occurrences(batch["text"])
        word_count += len(hashes)
        is_common, term_indices = common_table.find(hashes)
        doc_freqs += np.bincount(
            count_pairs(doc_indices[is_common], term_indices[is_common])[1],
            minlength=len(doc_freqs),
        )
        rare_indices = np.flatnonzero(~is_common)
        term_sets = _build_term_sets(
            doc_indices[rare_indices], hashes[rare_indices], len(batch)
        )
        anchors = anchor_slots(batch["text"])
        np.add.at(anchor_docs, anchors, 1)
        np.add.at(anchor_bytes, anchors, byte_lengths(batch["text"]))
        pending = (
            batch.drop_columns("text")
            .append_column("anchor", pa.array(anchors))
            .append_column("hashes", term_sets)
        )
    if pending:
        nonzero = pa.StructArray.from_arrays(
            [np.flatnonzero(counters), counters[counters > 0]], ["counter", "value"]
        )
        yield pending.append_column(
            "counters",
            pa.ListArray.from_arrays([0] * len(pending) + [len(nonzero)], nonzero),
        )


@dataclass(frozen=True)
class TermCounts:
    """Term counts from a single pass over the corpus, materialized to avoid tokenising the texts again.

    Attributes:
        rows: the documents without ``text``, plus ``draw`` and ``anchor`` for ``shard_id_from_anchor``
            and the ``hashes`` of their rare terms. The last row of each task holds that task's ``counters``.
        common: the hashes of the common terms.
    """

    rows: DataFrame
    common: np.ndarray

    @classmethod
    def of(cls, documents: DataFrame, common: np.ndarray | None = None) -> Self:
        """Count the terms in the ``text`` column. Each task emits one fixed set of counters."""
        common = _find_common_terms(documents) if common is None else common
        salted_df = documents.withColumn("draw", shard_salt(documents))
        new_fields = StructType.fromDDL(
            "anchor long, hashes binary, counters array<struct<counter: long, value: long>>"
        )
        rows = salted_df.mapInArrow(
            partial(_count_terms, common=common),
            StructType([*salted_df.drop("text").schema, *new_fields]),
        )
        return cls(materialize(rows, "tally"), common)


def compute_corpus_statistics(documents: DataFrame | TermCounts) -> CorpusStatistics:
    """Aggregate corpus statistics from documents with a ``text`` column, or from their ``TermCounts``."""
    term_counts = (
        documents if isinstance(documents, TermCounts) else TermCounts.of(documents)
    )
    summed = (
        term_counts.rows.select(F.inline("counters"))
        .groupBy("counter")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    counters = np.zeros(_COUNTER_OFFSETS[-1], np.int64)
    counters[summed["counter"].to_numpy()] = summed["value"].to_numpy()
    word_count, doc_freqs, anchor_docs, anchor_bytes = np.split(
        counters, _COUNTER_OFFSETS[1:-1]
    )
    shares = np.mean(
        [
            counts / max(counts.sum(), 1)
            for counts in (anchor_docs, anchor_docs + anchor_bytes)
        ],
        axis=0,
    )
    totals = int(anchor_docs.sum()), word_count.item(), int(anchor_bytes.sum())
    return CorpusStatistics(
        *totals, term_counts.common, doc_freqs[: len(term_counts.common)], shares
    )


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each term's document frequency within one shard from its ``_build_term_sets`` output."""
    if shard_batches := list(batches):
        hashes = np.frombuffer(
            b"".join(
                packed
                for batch in shard_batches
                for packed in batch["hashes"].to_pylist()
            ),
            np.int64,
        )
        terms, doc_freqs = np.unique(hashes, return_counts=True)
        yield pa.record_batch(
            {
                "shard": pa.repeat(shard_batches[0]["shard"][0], len(terms)),
                "term": terms,
                "here": doc_freqs,
            }
        )


def compute_shard_frequencies(
    documents: DataFrame | TermCounts,
    statistics: CorpusStatistics,
    shard_count: int,
    shard: Column | str = "shard",
) -> DataFrame:
    """Group documents by ``shard`` and return ``(shard, frequencies)`` for shards whose documents share rare terms.

    ``frequencies`` lists those terms as ``(term, holders)``: the term hash and its corpus-wide document frequency.
    """
    term_counts = (
        documents
        if isinstance(documents, TermCounts)
        else TermCounts.of(documents, statistics.common)
    )
    term_sets_df = term_counts.rows.select(shard, "hashes").toDF("shard", "hashes")
    return (
        term_sets_df.repartitionById(shard_count, "shard")
        .mapInArrow(_count_document_frequencies, "shard int, term long, here long")
        .withColumn("holders", F.sum("here").over(Window.partitionBy("term")))
        .where("here > 1")
        .groupBy("shard")
        .agg(F.collect_list(F.struct("term", "holders")).alias("frequencies"))
    )


def _idf(
    terms: pa.Array, statistics: CorpusStatistics, frequencies: pa.StructArray
) -> np.ndarray:
    """Return each term's inverse document frequency, which is always positive. Unknown terms get a frequency of 1."""
    known_hashes = pa.array(np.append(statistics.common, frequencies.field("term")))
    doc_freqs = pa.array(
        np.append(statistics.common_holders, frequencies.field("holders"))
    )
    doc_freqs = (
        doc_freqs.take(pc.index_in(hash_terms(terms), value_set=known_hashes))
        .fill_null(1)
        .to_numpy()
    )
    return np.log1p(
        (statistics.documents - doc_freqs + 0.5) / (doc_freqs + 0.5)
    ).astype(np.float32)


class ShardIndex:
    """An inverted index for one shard. Documents are identified by their position in the shard."""

    def __init__(
        self, words: Words, statistics: CorpusStatistics, frequencies: pa.StructArray
    ):
        self.size = len(words.lengths)
        encoded = normalise_words(words.vocabulary).dictionary_encode()
        release_memory()
        codes, doc_indices, term_freqs = count_pairs(
            encoded.indices.to_numpy()[words.codes], words.owners()
        )
        # Drop terms that occur in only one document of the shard, since they cannot match a neighbour.
        repeats = np.diff(codes, prepend=-1, append=-1) == 0
        shared = repeats[1:] | repeats[:-1]
        codes = codes[shared]
        doc_indices = doc_indices[shared]
        term_freqs = term_freqs[shared]
        is_term_start = ~repeats[:-1][shared]
        term_ids = np.cumsum(is_term_start, dtype=np.int32) - 1

        idf = _idf(
            encoded.dictionary.take(codes[is_term_start]), statistics, frequencies
        )
        relative_lengths = words.lengths * (
            statistics.documents / max(statistics.words, 1)
        )
        length_norm = (_K1 * (1 - _B + _B * relative_lengths)).astype(np.float32)[
            doc_indices
        ]
        term_freqs = term_freqs.astype(np.float32)
        postings = np.empty(len(doc_indices), _POSTING)
        postings["weight"] = (
            idf[term_ids] * term_freqs * (_K1 + 1) / (term_freqs + length_norm)
        )
        postings["document"] = doc_indices
        del encoded, codes, term_freqs, length_norm, repeats, shared
        release_memory()
        term_offsets = np.append(np.flatnonzero(is_term_start), len(doc_indices))
        self._postings = pack_numbers(postings, term_offsets)
        self._terms_by_document = count_pairs(doc_indices, term_ids)[1]
        self._document_bounds = lengths_to_offsets(
            np.bincount(doc_indices, minlength=self.size)
        )

        is_dense = np.diff(term_offsets) > _DENSE_THRESHOLD * self.size
        self._row_of_term = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
        dense_rows = np.zeros((is_dense.sum(), self.size), np.float32)
        dense_mask = is_dense[term_ids]
        dense_rows[self._row_of_term[term_ids[dense_mask]], doc_indices[dense_mask]] = (
            postings["weight"][dense_mask]
        )
        self._rows = list(dense_rows)

    def scores(self, query_doc: int) -> np.ndarray:
        """Return every document's BM25 score, using all terms of the document at ``query_doc`` as the query."""
        term_ids = self._terms_by_document[
            self._document_bounds[query_doc] : self._document_bounds[query_doc + 1]
        ]
        rows = self._row_of_term[term_ids]
        scores = np.zeros(self.size, np.float32)
        for row in rows[rows >= 0].tolist():
            scores += self._rows[row]
        postings, _ = unpack_numbers(self._postings.take(term_ids[rows < 0]), _POSTING)
        # ``add.at`` is only fast with NumPy's built-in dtype objects; on executors ``_POSTING`` holds unpickled copies.
        np.add.at(scores, postings["document"], postings["weight"].view(np.float32))
        return scores
