"""Extract the main text of web pages using per-host wrapper induction.

Each page is aligned with its host's wrapper, whose slots summarise their content across the host's pages. The
article is the element whose slots hold the most variable, non-link text. Within it, text that is the
same on nearly every page, link lists, records that follow the paragraphs and elements that the markup
identifies as boilerplate are removed.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.markup import ARTICLE, FURNITURE, HEADING_TAGS, MAIN
from lakeloom.llm.tables import sparse_lookup
from lakeloom.llm.wrappers import (
    IRREGULAR,
    TEXT_LABEL,
    Term,
    align,
    prune_wrapper,
    generalise,
    is_irregular,
    walk_with_paths,
    infer_single_page_wrapper,
    split_irregular,
    text_path,
)
from lakeloom.operators.joins import lookup
from lakeloom.storage.scratch import materialize

_WRAPPERS_SCHEMA = "host string, path string, wrapper string"
_HOSTS_AT_ONCE, _MERGE_SLICES = 512, 64

# Minimum occurrence count, and minimum fraction of an element's matches, for a text to count as template text.
_TEMPLATE_PAGES, _TEMPLATE_SHARE = 3, 0.8
# Weight of text in repeated records, such as comments and teasers, when scoring article candidates.
_RECORD_WEIGHT = 0.2
# Containers that score below this fraction of the top container's score are not candidates.
_RIVAL_CANDIDATE_RATIO = 0.25

# Elements that hold running text, as opposed to layout containers.
_PROSE_TAGS = HEADING_TAGS | {
    TEXT_LABEL,
    "p",
    "pre",
    "blockquote",
    "ul",
    "ol",
    "dl",
    "figure",
}
# Within an article, these are kept even if they contain only links or are the same on every page.
_CELL_TAGS = frozenset(("li", "dt", "dd", "tr", "td", "th"))

# A page term and its guide: the matching wrapper term or, as a fallback, one inferred from the page term itself.
_Match = tuple[Term, Term]


def _extract_host(url: Column) -> Column:
    """Return the lower-case host of a URL, or an empty string if it has none."""
    return F.lower(
        F.regexp_extract(
            F.coalesce(url, F.lit("")),
            r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:]*)",
            1,
        )
    )


def _fold(
    expressions: Iterable[tuple[str, str, Term]], may_spill: bool = True
) -> Iterator[pa.RecordBatch]:
    """Merge expressions into one wrapper per host and path, or several if the buffer is flushed between them."""
    wrappers, rows = {}, []

    def emit(host: str, path: str, wrapper: Term) -> None:
        rows.append({"host": host, "path": path, "wrapper": wrapper.to_json()})

    def spill(host: str, path: str, wrapper: Term) -> None:
        emit(host, path, prune_wrapper(wrapper, path, partial(spill, host)))

    def flush() -> None:
        for key, wrapper in wrappers.items():
            emit(*key, wrapper)
        wrappers.clear()

    for host, path, expression in expressions:
        if (host, path) in wrappers:
            generalise(wrappers[host, path], expression)
        elif len(wrappers) == _HOSTS_AT_ONCE:
            flush()
        prune_wrapper(
            wrappers.setdefault((host, path), expression),
            path,
            partial(spill, host) if may_spill else None,
        )
        if len(rows) >= _HOSTS_AT_ONCE:
            yield pa.RecordBatch.from_pylist(rows)
            rows.clear()
    flush()
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    return (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )


def _learn_wrappers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pages = ((host, Term.of_page(html)) for host, html in _rows(batches))
    return _fold(
        (host, *fragment)
        for host, page in pages
        if page.chars
        for fragment in split_irregular(page)
    )


def _combine(
    batches: Iterable[pa.RecordBatch], may_spill: bool
) -> Iterator[pa.RecordBatch]:
    return _fold(
        (
            (host, path, Term.from_json(wrapper))
            for host, path, wrapper in _rows(batches)
        ),
        may_spill,
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer ``(host, path, wrapper)`` from all ``(url, html)`` rows with a host and text; see ``Term.from_json``.

    A host's root wrapper has an empty path, and subwrappers hold what did not fit in it. Each task infers
    wrappers from its own partition. Only wrappers are shuffled, and each host's are merged in stages,
    so a host may have any number of pages. The final stage merges what the previous stage spilled.
    """
    host_pages_df = pages.select(
        _extract_host(F.col("url")).alias("host"), F.col("html").cast("string")
    ).where(F.col("host") != "")
    wrappers = host_pages_df.mapInArrow(_learn_wrappers, _WRAPPERS_SCHEMA)
    for salt_cols, may_spill in (
        ([F.pmod(F.xxhash64("wrapper"), F.lit(_MERGE_SLICES))], True),
        ([], True),
        ([], False),
    ):
        partitioned_df = wrappers.repartition(
            "host", "path", *salt_cols
        ).sortWithinPartitions("host", "path", "wrapper")
        wrappers = partitioned_df.mapInArrow(
            partial(_combine, may_spill=may_spill), _WRAPPERS_SCHEMA
        )
    return wrappers


def _align_to_wrapper(guide: Term, terms: list[Term]) -> dict[Term, Term]:
    return {
        term: guide.parts[index]
        for term, index in zip(terms, align(guide.parts, terms))
        if index is not None
    }


def _terms(term: Term) -> Iterator[Term]:
    yield term
    for child in term.parts:
        yield from _terms(child)


def _contains_headline(term: Term) -> bool:
    return (
        term.tag == "h1"
        or term.role == MAIN
        or any(map(_contains_headline, term.parts))
    )


def _iter_headlines(term: Term, tags: Iterable[str]) -> Iterator[str]:
    for child in term.parts:
        if child.text and term.tag in tags:
            yield child.text
        elif child.role != FURNITURE:
            yield from _iter_headlines(child, tags)


def _count_chars_outside_parts(guide: Term) -> int:
    """Count the non-link characters of a text node, or of an element's children that are stored in subwrappers."""
    return (
        guide.chars
        - guide.linked
        - sum(child.chars - child.linked for child in guide.parts)
    )


def _count_varying_chars(guide: Term) -> int:
    if guide.digest is not None or guide.role == FURNITURE:
        return 0
    return sum(map(_count_varying_chars, guide.parts)) + _count_chars_outside_parts(
        guide
    )


def _plain_chars(term: Term) -> int:
    """Count a term's non-link characters, excluding nested boilerplate."""
    if not term.parts:
        return term.chars - term.linked
    return sum(_plain_chars(child) for child in term.parts if child.role != FURNITURE)


def _contains_paragraph(term: Term) -> bool:
    return term.tag == "p" or any(
        child.role != FURNITURE and _contains_paragraph(child) for child in term.parts
    )


def _is_header(term: Term) -> bool:
    return "header" in term.label.split(".")


def _is_record(guide: Term) -> bool:
    """Return whether a term is a repeated container with several fields, such as a comment or teaser."""
    return (
        guide.group > 0
        and len(guide.parts) > 1
        and guide.tag in ("div", "li", "article")
    )


def _is_discussion(guide: Term) -> bool:
    """Return whether a container consists mostly of records that, unlike sections, have no major heading."""
    if guide.tag in _PROSE_TAGS:
        return False
    if _is_record(guide):
        has_fields = len({child.label for child in guide.parts}) > 1
        return has_fields and not any(
            child.tag in ("h1", "h2", "h3") for child in guide.parts
        )
    return any(
        5 * child.chars > 4 * guide.chars and _is_discussion(child)
        for child in guide.parts
    )


def _is_same_article(match: _Match, other: _Match) -> bool:
    """Return whether two containers belong to one article: repeats, sections, or the same class with paragraphs."""
    (term, guide), (other_term, other_guide) = match, other
    is_same_class_prose = term.label == other_term.label != term.tag and any(
        child.tag == "p" for child in other_term.parts
    )
    return (
        guide is other_guide
        or term.tag == other_term.tag == "section"
        or is_same_class_prose
    )


def _is_text_of(child: Term, block: Term) -> bool:
    """Return whether a child is the text of a paragraph, heading or cell, which is classified as a whole."""
    return bool(child.text) and (block.tag in _PROSE_TAGS or block.tag in _CELL_TAGS)


class _PageExtractor:
    """Extracts the main text of one page using its host's wrapper."""

    def __init__(self, page: Term, wrapper: Term | None, further: Mapping[str, Term]):
        self._spilled = {}
        self._irregular = {}
        self._notices = set()
        self._lone = set()
        if further:
            self._consult(page, further)
        wrapper = self._guide(page, wrapper)
        self._page, self._wrapper = page, wrapper
        # If almost nothing varies, the host serves duplicates of one article, which must not count as a template.
        self._has_template = (
            wrapper.seen > 1
            and 10 * _count_varying_chars(wrapper) > wrapper.chars - wrapper.linked
        )
        self._plain_chars = _plain_chars(page)
        self._worths = {}

    def _consult(self, page: Term, further: Mapping[str, Term]) -> None:
        """Align the page's terms with the subwrappers and record the template text in its irregular elements."""
        paths = dict(walk_with_paths(page))
        for term, path in paths.items():
            children_by_path = {}
            for child in term.parts:
                children_by_path.setdefault(paths[child], []).append(child)
            for child_path in children_by_path.keys() & further.keys():
                self._spilled |= _align_to_wrapper(
                    further[child_path], children_by_path[child_path]
                )
            if (wrapper := further.get(path + IRREGULAR)) and is_irregular(term):
                self._irregular |= _align_to_wrapper(wrapper, [term])
                min_count = max(_TEMPLATE_PAGES, _TEMPLATE_SHARE * wrapper.seen)
                frequent = [
                    child
                    for child in term.parts
                    if further.get(text_path(path, child), child).seen >= min_count
                ]
                if (
                    10 * (term.chars - sum(child.chars for child in frequent))
                    > term.chars
                ):
                    self._notices.update(frequent)

    def _guide(self, term: Term, guide: Term | None) -> Term:
        """Resolve a term's guide from ``guide`` and the subwrappers, or from the term itself if nothing else matches."""
        if spilled := self._spilled.get(term):
            guide, original_guide = spilled.copy(), guide
            if original_guide:
                generalise(guide, original_guide.copy())
        if irregular := self._irregular.get(term):
            if guide is None or irregular.seen >= min(
                _TEMPLATE_PAGES, guide.seen - guide.irregular
            ):
                guide = irregular
        if guide is None or (
            guide.seen == 1 and term.parts and guide not in self._lone
        ):
            guide = infer_single_page_wrapper(term.copy())
            self._lone.update(_terms(guide))
        return guide

    def _matches(self, term: Term, guide: Term) -> list[_Match]:
        alignment = _align_to_wrapper(guide, term.parts)
        return [
            (child, self._guide(child, alignment.get(child))) for child in term.parts
        ]

    def _is_furniture(self, term: Term) -> bool:
        """Detect boilerplate. A form or a class like ``sidebar-left`` is exempt if it has the headline and most text."""
        if term.role != FURNITURE or not _contains_headline(term):
            return term.role == FURNITURE
        has_most_prose = (
            _contains_paragraph(term)
            and _plain_chars(term) > term.seen * self._plain_chars
        )
        return 2 * term.chars <= term.seen * self._page.chars and (
            _is_header(term) or not has_most_prose
        )

    def _is_template(self, guide: Term, parent: Term) -> bool:
        is_frequent = guide.seen >= max(
            _TEMPLATE_PAGES, _TEMPLATE_SHARE * (parent.seen - parent.irregular)
        )
        return (
            self._has_template
            and is_frequent
            and guide.digest is not None
            and parent.digest is None
        )

    def _is_fixed(self, term: Term, guide: Term, parent: Term) -> bool:
        """Detect template text. Irregular elements are learnt separately, so their text may differ from the guide's."""
        return term in self._notices or (
            term.digest == guide.digest and self._is_template(guide, parent)
        )

    def _worth(self, guide: Term, parent: Term) -> float:
        """Return a guide's content score: the average number of candidate article characters per match."""
        if guide not in self._worths:
            total = 0
            if not (self._is_furniture(guide) or self._is_template(guide, parent)):
                total = _count_chars_outside_parts(guide) + sum(
                    self._worth(child, guide) * child.seen for child in guide.parts
                )
            self._worths[guide] = (
                total / guide.seen * (_RECORD_WEIGHT if _is_record(guide) else 1)
            )
        return self._worths[guide]

    def _is_marked(self, term: Term) -> bool:
        return not self._is_furniture(term) and (
            term.role in (MAIN, ARTICLE) or any(map(self._is_marked, term.parts))
        )

    def _narrowed(self, matches: list[_Match], parent: Term) -> _Match | None:
        """Return the single child container that holds the article, or ``None`` if there is none."""
        scores = {match: self._worth(match[1], parent) for match in matches}
        if marked := [match for match in matches if self._is_marked(match[0])]:
            best = max(
                marked,
                key=lambda match: (
                    _contains_headline(match[0]),
                    scores[match],
                    match[0].chars,
                ),
            )
            if _contains_headline(best[0]) or scores[
                best
            ] >= _RIVAL_CANDIDATE_RATIO * max(scores.values()):
                return best
        containers = [
            match
            for match in matches
            if match[0].tag not in _PROSE_TAGS and scores[match]
        ]
        if not containers:
            return None
        min_score = _RIVAL_CANDIDATE_RATIO * max(map(scores.get, containers))
        candidates = [match for match in containers if scores[match] >= min_score]
        best = max(
            candidates, key=lambda match: (_contains_headline(match[0]), scores[match])
        )
        if any(
            _is_same_article(best, candidate)
            for candidate in candidates
            if candidate is not best
        ):
            return None
        prose_score = sum(
            score
            for (term, _), score in scores.items()
            if term.tag in _PROSE_TAGS - HEADING_TAGS
        )
        is_full_article = _contains_headline(best[0]) and len(best[0].parts) > 1
        if prose_score < _RIVAL_CANDIDATE_RATIO * scores[best] and (
            is_full_article or 2 * scores[best] > sum(scores.values())
        ):
            return best
        return None

    def _before_discussion(self, matches: list[_Match], parent: Term) -> list[_Match]:
        """Drop trailing records, such as comments, that follow an element's paragraphs and have no prose after them."""
        end = len(matches)
        for index, (child, child_guide) in reversed(list(enumerate(matches))):
            if (
                self._is_furniture(child)
                or self._is_fixed(child, child_guide, parent)
                or child.is_mostly_links()
            ):
                continue
            if not _is_discussion(child_guide):
                break
            end = index
        preceding = (
            child for child, _ in matches[:end] if not self._is_furniture(child)
        )
        return (
            matches[:end]
            if end < len(matches) and any(map(_contains_paragraph, preceding))
            else matches
        )

    def _blocks(self, term: Term, guide: Term, in_article: bool) -> Iterator[str]:
        matches = self._matches(term, guide)
        subheading = []
        for child, child_guide in (
            self._before_discussion(matches, guide) if len(matches) > 1 else matches
        ):
            is_cell = in_article and child.tag in _CELL_TAGS
            allow_links = (
                is_cell
                or child.tag in HEADING_TAGS
                or (child.tag == "p" and in_article)
            )
            if self._is_fixed(child, child_guide, guide) and not is_cell:
                # Keep a template subheading only if article text follows it.
                subheading = (
                    list(_iter_headlines(child, HEADING_TAGS))
                    if child.tag in HEADING_TAGS - {"h1"}
                    else []
                )
                continue
            if self._is_furniture(child):
                blocks = (
                    list(_iter_headlines(child, HEADING_TAGS))
                    if in_article and _is_header(child)
                    else []
                )
            elif (
                child_guide.is_mostly_links()
                and child.is_mostly_links()
                and not allow_links
                and not _is_text_of(child, term)
            ):
                blocks = []
            else:
                blocks = (
                    [child.text]
                    if child.text
                    else list(self._blocks(child, child_guide, in_article))
                )
            yield from blocks and subheading + blocks
            subheading = []

    def _own_headlines(
        self, term: Term, guide: Term, tags: list[str], in_header: bool = False
    ) -> Iterator[str]:
        """Like ``_iter_headlines``, but skip the site name. Header text counts as that name unless known to vary."""
        if self._is_furniture(term) and not (in_header := _is_header(term)):
            return
        for child, child_guide in self._matches(term, guide):
            if not child.text:
                yield from self._own_headlines(child, child_guide, tags, in_header)
            elif term.tag in tags and (
                child_guide.digest is None
                or not (in_header or self._is_template(child_guide, self._wrapper))
            ):
                yield child.text

    def _lead_in(
        self, matches: list[_Match], parent: Term, seen_headline: bool
    ) -> Iterator[str]:
        """Yield the headline and subsequent paragraphs from the elements that precede the article container."""
        for child, child_guide in matches:
            if self._worth(child_guide, parent) or _is_header(child):
                tags = (
                    [child.tag]
                    if child.tag in HEADING_TAGS or (seen_headline and child.tag == "p")
                    else ["h1"]
                )
                for block in self._own_headlines(child, child_guide, tags):
                    seen_headline = True
                    yield block

    def text(self) -> str:
        term = self._page
        guide = self._wrapper
        lead_in = []
        while term.role != ARTICLE and (
            best := self._narrowed(matches := self._matches(term, guide), guide)
        ):
            if not _contains_headline(best[0]):
                lead_in += self._lead_in(
                    matches[: matches.index(best)], guide, bool(lead_in)
                )
            term, guide = best
        return "\n".join([*lead_in, *self._blocks(term, guide, term is not self._page)])


def extract_page_text(
    html: str | None,
    wrapper: Term | None = None,
    further: Mapping[str, Term] | None = None,
) -> str:
    """Return a page's article text, one block per line. If no wrapper is given, one is inferred from the page itself.

    Args:
        further: the host's subwrappers, keyed by path.
    """
    return _PageExtractor(Term.of_page(html), wrapper, further or {}).text()


def _extract_page_texts(
    pages: pa.Array, wrappers: pa.Array, further: pa.Array
) -> pa.Array:
    decode = lru_cache(_HOSTS_AT_ONCE)(
        lambda wrapper: wrapper and Term.from_json(wrapper)
    )
    texts = (
        extract_page_text(
            html.as_py(),
            decode(wrapper.as_py()),
            {
                path: decode(subwrapper)
                for path, subwrapper in subwrappers.as_py() or ()
            },
        )
        for html, wrapper, subwrappers in zip(pages, wrappers, further)
    )
    return pa.array(texts, pa.string(), size=len(pages))


def _find_subwrapper_paths(pages: pa.Array) -> pa.Array:
    """Return the candidate subwrapper paths for each page."""

    def collect_paths(html: str | None) -> list[str]:
        paths = set()
        for term, path in walk_with_paths(Term.of_page(html)):
            paths.add(path)
            if is_irregular(term):
                paths.update(
                    [path + IRREGULAR], (text_path(path, child) for child in term.parts)
                )
        return list(paths)

    return pa.array(
        [collect_paths(html.as_py()) for html in pages], pa.list_(pa.string())
    )


def _with_subwrappers(host_pages_df: DataFrame, further: DataFrame) -> DataFrame:
    """Add a ``further`` column with the host's subwrappers that each page needs, keyed by path."""
    if further.isEmpty():
        return host_pages_df.withColumn(
            "further", F.lit(None).cast("map<string, string>")
        )
    keyed_df = host_pages_df.withColumn("page_key", F.xxhash64("host", "html"))
    paths_df = lookup(
        keyed_df,
        materialize(further.select("host").distinct(), "hosts"),
        ["host"],
        "left_semi",
    ).select(
        "page_key",
        "host",
        F.explode_outer(
            F.arrow_udf(_find_subwrapper_paths, "array<string>")("html")
        ).alias("path"),
    )
    matched_df = lookup(
        materialize(paths_df.distinct(), "paths"), further, ["host", "path"], "inner"
    )
    subwrapper_map = F.map_from_entries(
        F.collect_list(F.struct("path", "wrapper"))
    ).alias("further")
    return sparse_lookup(
        keyed_df,
        materialize(matched_df.groupBy("page_key").agg(subwrapper_map), "further"),
        ["page_key"],
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``(page_id, url, text, n_chars)`` for every ``(page_id, url, html)`` row, regardless of HTML size.

    Null HTML, or HTML without main text, produces an empty string. Pages without a host or a wrapper,
    and parts of a page that its wrapper does not cover, fall back to single-page extraction. Ties between
    article candidates go to the first. Duplicate rows produce duplicate results, other columns are ignored,
    and empty input produces empty output.

    Args:
        wrappers: the output of ``infer_wrappers``; inferred from ``pages`` by default.
    """
    wrappers = (
        materialize(infer_wrappers(pages), "wrappers") if wrappers is None else wrappers
    )
    host_pages_df = pages.select(
        "page_id",
        "url",
        F.col("html").cast("string"),
        _extract_host(F.col("url")).alias("host"),
    )
    text = F.arrow_udf(_extract_page_texts, "string")("html", "wrapper", "further")
    is_root = F.col("path") == ""
    root_wrappers = wrappers.where(is_root).drop("path")
    subwrappers = wrappers.where(~is_root)
    joined_df = lookup(
        _with_subwrappers(host_pages_df, subwrappers),
        root_wrappers,
        ["host"],
        like=host_pages_df,
    )
    extracted_df = joined_df.select("page_id", "url", text.alias("text"))
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))
