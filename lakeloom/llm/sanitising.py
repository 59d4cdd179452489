"""Redact personal identifiers and any terms from which they could be inferred using the corpus.

Every identifier that ``personal_data`` finds is a protected entity. An entity ``c`` has an information
content of ``IC(c) = -log p(c)`` bits, of which a term ``t`` discloses ``PMI(c; t) = log p(c | t) / p(c)``. A term
that discloses nearly all of it is as revealing as the entity itself, even in texts without the entity
(Sánchez and Batet, "C-sanitized"). It is generalised to its stem, or redacted if the stem is also revealing.
All probabilities are relative document frequencies, computed over the full text of the entire corpus.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lakeloom.llm.batches import chunk_text_batches
from lakeloom.llm.personal_data import (
    Span,
    find_identifiers,
    may_contain_identifiers,
    redact,
)
from lakeloom.llm.tables import unique_column_name, sparse_lookup
from lakeloom.llm.words import (
    PUNCTUATION,
    WORD_PATTERN,
    Words,
    normalise_words,
    count_pairs,
    hash_strings,
)
from lakeloom.operators.joins import lookup, skew_join
from lakeloom.storage.scratch import materialize, materialize_with_metrics

REDACTION_PLACEHOLDER = "[REDACTED]"

_STEM_LENGTH, _STEM_MARK = 3, "*"
_MAX_BITMAP_WORDS = 1 << 20
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "replacement": pa.string(),
    }
)
_RESULT_TYPE = pa.struct({"spans": pa.list_(_SPAN_TYPE), "text": pa.string()})


@dataclass(frozen=True)
class DisclosureLimits:
    """Thresholds at which a term is considered to reveal an entity.

    Attributes:
        share: minimum fraction of the entity's information content that the term discloses.
        bits: minimum disclosure in bits, so that an entity present in nearly every text flags no terms.
        texts: minimum number of distinct texts in which the term and entity co-occur. A single
            co-occurrence may be chance, and duplicate texts add no evidence.
    """

    share: float = 0.98
    bits: float = 1.0
    texts: int = 2


def _mask_identifiers(text: str, spans: list[Span]) -> str:
    """Replace identifiers with spaces so that their parts are not treated as terms. Offsets are preserved."""
    parts, cursor = [], 0
    for span in spans:
        parts += text[cursor : span.start], " " * (span.end - max(cursor, span.start))
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _extract_terms_with_positions(
    text: str, identifiers: list[Span]
) -> tuple[list[re.Match], pa.Array]:
    matches = list(re.finditer(WORD_PATTERN, _mask_identifiers(text, identifiers)))
    return matches, normalise_words(
        pa.array([match[0] for match in matches], pa.string())
    )


def _stem_terms(terms: pa.Array) -> pa.Array:
    """Generalise each term to its stem. Terms never end in punctuation, so they cannot collide with stems."""
    return pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(terms, 0, _STEM_LENGTH), _STEM_MARK, ""
    )


def _hash_entity(text: str, span: Span) -> bytes:
    value = re.sub(
        r"\D" if span.kind in ("card", "phone") else " ",
        "",
        text[span.start : span.end],
    )
    return hashlib.blake2b(
        f"{span.kind} {value.lower()}".encode(), digest_size=12
    ).digest()


def _extract_entities(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches with one ``(text_key, entity)`` row per distinct entity in each document."""
    for batch in chunk_text_batches(batches):
        rows = []
        for document in batch.filter(
            may_contain_identifiers(batch["text"])
        ).to_pylist():
            text = document["text"]
            rows += {
                (document["text_key"], _hash_entity(text, span))
                for span in find_identifiers(text)
            }
        if rows:
            yield pa.record_batch(
                list(map(pa.array, zip(*rows))), ["text_key", "entity"]
            )


def _hash_terms(terms: pa.Array) -> np.ndarray:
    return (hash_strings(terms) >> np.uint64(1)).astype(np.int64)


@dataclass(frozen=True)
class _TermFilter:
    """A bitmap filter of at most 8 MB that drops most terms map-side. An exact join then removes false positives."""

    bitmap: np.ndarray

    @classmethod
    def of(cls, terms: DataFrame, num_terms: int) -> Self:
        bitmap = np.zeros(min(4 * num_terms + 1, _MAX_BITMAP_WORDS), np.int64)
        word_index = (F.shiftright("bit", 6) % len(bitmap)).alias("word")
        bitmap_words = (
            terms.groupBy(word_index)
            .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))
            .toArrow()
        )
        bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
        return cls(bitmap)

    def postings(
        self, batch: pa.RecordBatch
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the terms and stems that pass the filter, and their distinct (row index, term index) pairs."""
        texts = batch["text"]
        may_have_pii = may_contain_identifiers(batch["text"])
        masked_texts = [
            _mask_identifiers(text, find_identifiers(text))
            for text in texts.filter(may_have_pii).to_pylist()
        ]
        words = Words.of(
            pc.replace_with_mask(
                texts, may_have_pii, pa.array(masked_texts, texts.type)
            )
        )
        terms = normalise_words(words.vocabulary)
        terms = pa.concat_arrays([terms, _stem_terms(terms)])
        hashes = _hash_terms(terms)
        in_bitmap = (
            self.bitmap[(hashes >> 6) % len(self.bitmap)] >> (hashes & 63) & 1
        ).astype(bool)
        matched_terms = terms.filter(in_bitmap).dictionary_encode()
        term_indices = np.full(len(terms), -1, np.int32)
        term_indices[in_bitmap] = matched_terms.indices
        codes = term_indices.reshape(2, -1).take(words.codes, axis=1)
        row_indices, term_indices, _ = count_pairs(
            np.broadcast_to(words.owners(), codes.shape)[codes >= 0], codes[codes >= 0]
        )
        return matched_terms.dictionary, row_indices, term_indices

    def count(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for terms, _, term_indices in map(self.postings, chunk_text_batches(batches)):
            yield pa.record_batch(
                {
                    "term": terms,
                    "holders": np.bincount(term_indices, minlength=len(terms)),
                }
            )

    def locate(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches):
            terms, row_indices, term_indices = self.postings(batch)
            yield pa.record_batch(
                {
                    "text_key": batch["text_key"].take(row_indices),
                    "term": terms.take(term_indices),
                }
            )


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each chunk, yield every term and stem with its document frequency and its documents' maximum ``ceiling``."""
    match_all_filter = _TermFilter(np.full(1, -1, np.int64))
    for batch in chunk_text_batches(batches):
        terms, row_indices, term_indices = match_all_filter.postings(batch)
        doc_freqs = np.bincount(term_indices, minlength=len(terms))
        freq_limits = np.zeros(len(terms), np.int64)
        np.maximum.at(
            freq_limits, term_indices, batch["ceiling"].to_numpy()[row_indices]
        )
        yield pa.record_batch(
            {
                "term": terms,
                "bit": _hash_terms(terms),
                "holders": doc_freqs,
                "ceiling": freq_limits,
            }
        )


def _select_keyed_texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("text").cast("string")).withColumn(
        "text_key", F.xxhash64("text")
    )


def find_revealing_terms(
    documents: DataFrame, limits: DisclosureLimits = DisclosureLimits()
) -> DataFrame:
    """Return ``(term, bit, disclosure, replacement)`` for each term that reveals an entity.

    ``bit`` is the term's hash, and ``disclosure`` is the largest fraction of any entity's information
    content that the term discloses. The result is as sensitive as the identifiers themselves.
    """
    texts = _select_keyed_texts(documents)
    term = F.col("term")
    freq_limit = F.col("ceiling")
    entity_ic = F.log2(F.lit(documents.count()) / F.col("with_entity"))
    pmi = entity_ic + F.log2(F.try_divide("together", "with_term"))
    pmi_threshold = F.greatest(limits.share * entity_ic, F.lit(limits.bits))
    has_min_support = F.col("texts") >= limits.texts
    is_rare = F.col("with_term") <= freq_limit

    text_entities = texts.mapInArrow(
        _extract_entities, "text_key long, entity binary"
    ).groupBy("text_key", "entity")
    text_entities = materialize(
        text_entities.agg(F.count("*").alias("copies")), "named"
    )
    # A term whose document frequency exceeds an entity's ``ceiling`` cannot reveal that entity,
    # even if it occurs in all of the entity's documents.
    entities = (
        text_entities.groupBy("entity")
        .agg(F.sum("copies").alias("with_entity"), F.count("*").alias("texts"))
        .where(has_min_support & (entity_ic >= pmi_threshold))
        .select(
            "entity",
            "with_entity",
            F.ceil(F.col("with_entity") * 2 ** (entity_ic - pmi_threshold)).alias(
                "ceiling"
            ),
        )
    )
    mentions = materialize(
        lookup(text_entities, materialize(entities, "entities"), ["entity"], "inner"),
        "mentions",
    )
    text_freq_limits = materialize(
        mentions.groupBy("text_key").agg(F.max(freq_limit).alias("ceiling")), "ceilings"
    )
    pii_texts = sparse_lookup(texts, text_freq_limits, ["text_key"]).where(
        freq_limit.isNotNull()
    )

    # Counts from the texts with recurring entities are enough to prune most common terms.
    # Only the remaining candidates are counted over the full corpus.
    candidates = (
        pii_texts.mapInArrow(
            _count_document_frequencies,
            "term string, bit long, holders long, ceiling long",
        )
        .groupBy("term", "bit")
        .agg(F.sum("holders").alias("with_term"), F.max(freq_limit).alias("ceiling"))
        .where((term != "") & (F.col("with_term") >= limits.texts) & is_rare)
    )
    candidates, num_terms = materialize_with_metrics(
        candidates.drop("with_term"), "suspects", F.count("*")
    )
    partial_counts = texts.select("text").mapInArrow(
        _TermFilter.of(candidates, num_terms).count, "term string, holders long"
    )
    doc_freqs = candidates.join(
        partial_counts.groupBy("term").agg(F.sum("holders").alias("with_term")), "term"
    )
    rare_terms, num_terms = materialize_with_metrics(
        doc_freqs.where(is_rare).drop("ceiling"), "rare", F.count("*")
    )

    postings = pii_texts.mapInArrow(
        _TermFilter.of(rare_terms, num_terms).locate, "text_key long, term string"
    )
    postings = materialize(postings.distinct(), "sightings")
    disclosures_by_term = (
        skew_join(
            lookup(postings, rare_terms, ["term"], "inner"),
            mentions,
            ["text_key"],
            like=postings,
        )
        .where(is_rare)
        .groupBy("entity", "with_entity", "term", "bit", "with_term")
        .agg(F.sum("copies").alias("together"), F.count("*").alias("texts"))
        .where(has_min_support & (pmi >= pmi_threshold))
        .groupBy("term", "bit")
    )
    disclosure = F.max(F.try_divide(pmi, entity_ic)).alias("disclosure")
    revealing_terms = materialize(disclosures_by_term.agg(disclosure), "revealing")
    is_stem = term.endswith(_STEM_MARK)
    stemmed = revealing_terms.where(~is_stem).withColumn(
        "stem", F.concat(term.substr(1, _STEM_LENGTH), F.lit(_STEM_MARK))
    )
    revealing_stems = revealing_terms.where(is_stem).select(
        term.alias("stem"), F.lit(True).alias("reveals")
    )
    replacement = F.when(
        F.isnull("reveals") & (F.length(term) > _STEM_LENGTH), F.col("stem")
    ).otherwise(REDACTION_PLACEHOLDER)
    return lookup(stemmed, revealing_stems, ["stem"]).select(
        "term", "bit", "disclosure", replacement.alias("replacement")
    )


def _sanitise_text(text: str, replacements: dict[str, str]) -> dict:
    spans = find_identifiers(text)
    if replacements:
        matches, terms = _extract_terms_with_positions(text, spans)
        for match, term in zip(matches, terms.to_pylist()):
            if term in replacements:
                start = match.end() - len(match[0].lstrip(PUNCTUATION))
                spans.append(
                    Span(
                        "term",
                        start,
                        start + len(match[0].strip(PUNCTUATION)),
                        replacements[term],
                    )
                )
        spans.sort(key=lambda span: span.start)
    return {"spans": spans, "text": redact(text, spans) if spans else None}


def _sanitise_texts(texts: pa.Array, replacements: pa.Array) -> pa.Array:
    results = [{"spans": []}] * len(texts)
    for row in np.flatnonzero(
        may_contain_identifiers(texts)
        | replacements.is_valid().to_numpy(zero_copy_only=False)
    ):
        results[row] = _sanitise_text(
            texts[row].as_py(), dict(replacements[row].as_py() or ())
        )
    return pa.array(results, _RESULT_TYPE)


def sanitise(
    documents: DataFrame,
    limits: DisclosureLimits = DisclosureLimits(),
    spans_column: str = "spans",
) -> DataFrame:
    """Replace identifiers and revealing terms in ``text``, keeping all rows and columns of ``documents``.

    ``spans_column`` is added or overwritten. It lists ``(kind, start, end, replacement)`` with offsets into
    the original text, sorted by start and then in ``personal_data.PII_KINDS`` order. Revealing terms have
    the kind ``term``. Texts without spans, including null and empty texts, are unchanged. Identical texts
    get identical results, no ID column is required, and empty input produces empty output.
    """
    terms, num_terms = materialize_with_metrics(
        find_revealing_terms(documents, limits), "terms", F.count("*")
    )
    postings = _select_keyed_texts(documents).mapInArrow(
        _TermFilter.of(terms, num_terms).locate, "text_key long, term string"
    )
    matches = lookup(
        materialize(postings.distinct(), "sightings"), terms, ["term"], "inner"
    )
    replacement_maps = matches.groupBy("text_key").agg(
        F.map_from_entries(F.collect_list(F.struct("term", "replacement")))
    )

    key_col, replacements_col, result_col = (
        unique_column_name(documents, name)
        for name in ("text_key", "replacements", "outcome")
    )
    text = F.col("text").cast("string")
    replacement_maps = materialize(
        replacement_maps.toDF(key_col, replacements_col), "replacements"
    )
    return (
        sparse_lookup(
            documents.withColumn(key_col, F.xxhash64(text)), replacement_maps, [key_col]
        )
        .withColumn(
            result_col,
            F.arrow_udf(_sanitise_texts, from_arrow_type(_RESULT_TYPE))(
                text, replacements_col
            ),
        )
        .withColumns(
            {
                "text": F.coalesce(F.col(result_col)["text"], text),
                spans_column: F.col(result_col)["spans"],
            }
        )
        .drop(key_col, replacements_col, result_col)
    )
