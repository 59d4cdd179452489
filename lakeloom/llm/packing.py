"""Pack documents into training sequences so that each sequence contains lexically related text.

The corpus is partitioned by the documents' ``anchors`` into balanced shards of bounded size, so related
documents are co-located regardless of the shard count. Each shard has its own BM25 index. A window
starts with a seed document and is filled with its top-scoring unused neighbours. A document that
overflows is split, and its remainder seeds the next window, so only a shard's last window needs padding.
"""

from collections.abc import Iterable, Iterator
from itertools import chain
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.frames import union_all
from lakeloom.llm.anchors import shard_salt, shard_id_from_text, shard_id_from_anchor
from lakeloom.llm.batches import release_memory, chunk_text_batches
from lakeloom.llm.bm25 import (
    ShardIndex,
    TermCounts,
    compute_corpus_statistics,
    compute_shard_frequencies,
)
from lakeloom.llm.runs import pack_numbers
from lakeloom.llm.tokens import Encoder
from lakeloom.llm.words import Words, lengths_to_offsets

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

# Sentinels below any BM25 score: a duplicate to pick only as a last resort, and an already packed document.
_COPY, _USED = -1.0, -2.0


def _split_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> tuple[pa.StructArray | None, Iterator[pa.RecordBatch]]:
    """Split a partition into its leading frequencies row and the document batches that follow."""
    if (first_batch := next(batches, None)) is None:
        return None, batches
    doc_batches = chain(
        [first_batch[int(first_batch["frequencies"][0].is_valid) :]], batches
    )
    return first_batch["frequencies"].flatten(), (
        batch.select(["doc_id", "text"]) for batch in doc_batches
    )


def _split_into_shards(
    batches: Iterable[pa.RecordBatch], max_bytes: int, max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's rows as one shard, or as several if they exceed the byte or row limit."""
    buffer = []
    for batch in chain(chunk_text_batches(batches), [None]):
        is_full = (
            sum(chunk.nbytes for chunk in buffer) >= max_bytes
            or sum(map(len, buffer)) >= max_rows
        )
        if buffer and (batch is None or is_full):
            shard, buffer = pa.concat_batches(buffer), []
            yield shard
        buffer.append(batch)


def _fill_windows(
    index: ShardIndex, sizes: list[int], text_ids: np.ndarray | None, window: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """Greedily pack a shard into windows, yielding ``(document, start, length, sequence, offset)`` per piece."""
    used = np.zeros(len(sizes), bool)
    scores, position = np.zeros(len(sizes)), 0
    for _ in sizes:
        document, start = int(scores.argmax()), 0
        used[document] = True
        while start < sizes[document]:
            sequence, offset = divmod(position, window)
            length = min(sizes[document] - start, window - offset)
            yield document, start, length, sequence, offset
            start += length
            position += length
        if offset == 0:
            scores = index.scores(document)
            np.putmask(scores, used, _USED)
        if text_ids is not None:
            np.putmask(scores, (text_ids == text_ids[document]) & ~used, _COPY)
        scores[document] = _USED


def _get_cached_encoder(tokenizer: Broadcast) -> Encoder:
    """Build the encoder once per Python worker by caching it in the broadcast value, which persists across tasks."""
    cache = tokenizer.value
    if "encoder" not in cache:
        cache["encoder"] = Encoder(cache["definition"])
    return cache["encoder"]


def pack_by_retrieval(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    window: int = 4096,
    separate_copies: bool = False,
    shard_bytes: int = 12 << 20,
    shard_documents: int = 10_000,
) -> DataFrame:
    """Pack every ``(doc_id, text)`` row into sequences of at most ``window`` tokens.

    A document is encoded as its token ids followed by ``end_id``, so a null or empty text yields only
    ``end_id``. Long documents span several windows. Every row is packed, including duplicates and rows
    with a null id. Ties are broken by lowest id, including when no unused document shares a term with
    the seed. Other columns are ignored, and empty input gives an empty result.

    Args:
        tokenizer_file: a ``tokenizers`` JSON file, read on the driver.
        separate_copies: put identical texts in the same window only when no other document is left. Use
            it on a corpus with intentional duplicates, which are each other's top-scoring neighbours.
        shard_bytes, shard_documents: the target shard size, which bounds a task's memory usage.

    Returns:
        One row per piece: ``doc_id``; ``start`` and ``length`` within the document's ``doc_tokens``;
        ``sequence_id`` and the ``offset`` in that sequence; and ``ids``, as little-endian uint32 values.
    """
    documents = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    )
    # Texts and their terms are partitioned separately, so they need the same salt to reach the same shard.
    documents = documents.withColumn("draw", shard_salt(documents))
    term_counts = TermCounts.of(documents)
    statistics = compute_corpus_statistics(term_counts)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = documents.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def pack_shard(
        shard: pa.RecordBatch,
        frequencies: pa.StructArray,
        encoder: Encoder,
        first_sequence: int,
    ) -> pa.RecordBatch:
        texts = shard["text"].fill_null("")
        words = Words.of(texts)
        release_memory()
        token_ids, doc_offsets = encoder.encode(texts, words, end_id)
        release_memory()
        index = ShardIndex(words, statistics, frequencies)
        sizes = np.diff(doc_offsets)
        text_ids = (
            texts.dictionary_encode().indices.to_numpy() if separate_copies else None
        )
        pieces = sorted(_fill_windows(index, sizes.tolist(), text_ids, window))
        document, start, length, sequence, offset = np.array(pieces, np.int64).T
        return pa.record_batch(
            {
                "doc_id": shard["doc_id"].take(document),
                "start": start,
                "length": length,
                "doc_tokens": sizes[document],
                "sequence_id": first_sequence + sequence,
                "offset": offset,
                "ids": pack_numbers(
                    token_ids.astype("<u4", copy=False), lengths_to_offsets(length)
                ),
            }
        )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_cached_encoder(tokenizer)
        first_sequence = TaskContext.get().partitionId() << 32
        frequencies, batches = _split_frequencies(iter(batches))
        for shard in _split_into_shards(
            batches, shard_bytes * 3 // 2, shard_documents * 3 // 2
        ):
            pieces = pack_shard(shard, frequencies, encoder, first_sequence)
            first_sequence = pieces["sequence_id"].to_numpy().max() + 1
            release_memory()
            yield pieces

    shard_count = max(
        ceil(statistics.text_bytes / shard_bytes),
        ceil(statistics.documents / shard_documents),
        1,
    )
    sharded = documents.withColumn(
        "shard", shard_id_from_text(documents, statistics.anchor_shares, shard_count)
    )
    shard_id = shard_id_from_anchor(statistics.anchor_shares, shard_count)
    rows = union_all(
        [
            sharded.drop("draw"),
            compute_shard_frequencies(term_counts, statistics, shard_count, shard_id),
        ]
    )
    shards = rows.repartitionById(shard_count, "shard").drop("shard")
    # Sorting puts the frequencies row first and keeps the output deterministic across task retries.
    return shards.sortWithinPartitions(
        F.isnull("frequencies"), "doc_id", "text"
    ).mapInArrow(pack_partition, _PIECES_SCHEMA)
