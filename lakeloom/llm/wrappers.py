"""Wrapper induction: infer union-free regular expressions that describe a site's page template.

A page's token stream is a literal expression. Aligning it with the current wrapper generalises the
wrapper (Crescenzi, Mecca and Merialdo, "RoadRunner"): mismatched text becomes a slot, and tokens missing
from one side become a repeated group if they repeat adjacent tokens, or optional otherwise. Two wrappers
are aligned in the same way, so partial wrappers learnt from subsets of a site's pages can be merged.

Terms that do not fit in a wrapper spill into a subwrapper, keyed by the label path to those terms.
"""

import hashlib
import json
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Self

from lakeloom.llm.markup import CONTENT, OPEN, TEXT, tokens

TEXT_LABEL = "#text"
# Path suffix of the subwrapper for an element's long, irregular matches.
IRREGULAR = "*"

_MAX_GROUP_LENGTH = 4
# Sequences longer than this are searched for repeats without waiting for a mismatch.
_LITERAL_PARTS = 16
_MIN_LIST_RECORDS = 3
# Limits on children per element and terms per wrapper. Any excess is learnt in subwrappers.
_MAX_PARTS, _MAX_TERMS = 64, 1024


@dataclass(slots=True, eq=False)
class Term:
    """A text node or an element with child terms, together with its match statistics.

    Attributes:
        digest: hash of the text shared by all matches; None for a slot, whose text varies.
        group: if positive, the length of the repeated group that ends with this term.
        seen: number of matches, totalling ``chars`` characters, of which ``linked`` are inside links.
        irregular: number of matches whose children were learnt in a subwrapper.
        text: the literal text, set only in a page's literal expression.
    """

    label: str
    role: int = CONTENT
    digest: int | None = 0
    chars: int = 0
    linked: int = 0
    seen: int = 1
    optional: bool = False
    group: int = 0
    irregular: int = 0
    parts: list["Term"] = field(default_factory=list)
    text: str = ""

    @classmethod
    def of_page(cls, html: str | None) -> Self:
        """Parse HTML into a literal expression that matches exactly this page."""
        stack = [cls("page")]
        for kind, value, detail in tokens(html or ""):
            if kind == OPEN:
                stack.append(cls(value, detail))
                continue
            if kind == TEXT:
                term = cls(TEXT_LABEL, digest=zlib.crc32(value.encode()), chars=len(value), linked=detail, text=value)
            else:
                term = stack.pop()
            if term.chars:
                parent = stack[-1]
                parent.parts.append(term)
                parent.digest = zlib.crc32(term.digest.to_bytes(4), parent.digest)
                parent.chars += term.chars
                parent.linked += term.linked
        return stack[0]

    @classmethod
    def from_json(cls, text: str) -> Self:
        def decode(values: list) -> Self:
            return cls(*values[:-1], list(map(decode, values[-1])))

        return decode(json.loads(text))

    def to_json(self) -> str:
        def encode(term: Term) -> list:
            counts = term.chars, term.linked, term.seen
            structure = int(term.optional), term.group, term.irregular
            return [term.label, term.role, term.digest, *counts, *structure, term.parts]

        return json.dumps(self, default=encode, separators=(",", ":"))

    def copy(self) -> Self:
        return replace(self, parts=[part.copy() for part in self.parts])

    @property
    def tag(self) -> str:
        return self.label.partition(".")[0]

    def is_constant(self) -> bool:
        """Return whether the term matched more than once, always with the same text."""
        return self.digest is not None and self.seen > 1

    def is_mostly_links(self) -> bool:
        return 3 * self.linked > 2 * self.chars

    def expression(self) -> str:
        """Render the term in regex notation, with ``#text`` for a slot and ``#fixed`` for literal text."""
        if self.label == TEXT_LABEL:
            return TEXT_LABEL if self.digest is None else "#fixed"
        rendered = [f"({part.expression()})?" if part.optional else part.expression() for part in self.parts]
        for end, part in enumerate(self.parts):
            if part.group:
                rendered[end - part.group + 1] = "(" + rendered[end - part.group + 1]
                rendered[end] += ")+"
        return f"<{self.label}>{''.join(rendered)}</{self.tag}>"


def _similarity_score(term: Term, other: Term) -> float:
    """Score the similarity of two terms with the same label."""
    first_label, other_first_label = (part.parts[0].label if part.parts else "" for part in (term, other))
    same_text = term.digest is not None and term.digest == other.digest
    constant_mismatch = not same_text and (term.is_constant() or other.is_constant())
    sizes = term.chars * other.seen, other.chars * term.seen
    similarity = (first_label == other_first_label) + (term.is_mostly_links() == other.is_mostly_links()) + min(sizes) / max(sizes)
    return 1 + similarity + 2 * same_text - 0.9 * constant_mismatch


def align(pattern: list[Term], terms: list[Term]) -> list[int | None]:
    """Return each term's position in ``pattern`` under the best alignment, or None if it is unmatched.

    An alignment moves forward through the pattern, and backward only within a repeated group. A uniquely
    named optional element matches anywhere, since alternatives that never share a page have no order.
    """
    positions_by_key, min_next_pos = {}, list(range(1, len(pattern) + 1)) + [0]
    for pos, part in enumerate(pattern):
        positions_by_key.setdefault((part.label, part.role), []).append(pos)
        for member_pos in range(pos - part.group + 1, pos + 1):
            min_next_pos[member_pos] = min(min_next_pos[member_pos], pos - part.group + 1)

    # Best alignment ending at each position: its score and a linked list of its matched pairs.
    best = {-1: (0.0, None)}
    for term_index, term in enumerate(terms):
        improved = {}
        for pos in positions_by_key.get((term.label, term.role), ()):
            score, path = max(
                (match for last_pos, match in best.items() if min_next_pos[last_pos] <= pos), key=lambda match: match[0]
            )
            score += _similarity_score(pattern[pos], term)
            if pos not in best or score > best[pos][0]:
                improved[pos] = score, (term_index, pos, path)
        best.update(improved)

    matches, path = [None] * len(terms), max(best.values(), key=lambda match: match[0])[1]
    while path:
        term_index, matches[term_index], path = path
    for term_index, term in enumerate(terms):
        if matches[term_index] is None and term.label != term.tag:
            candidates = positions_by_key.get((term.label, term.role), ())
            if len(candidates) == 1 and pattern[candidates[0]].optional and candidates[0] not in matches:
                matches[term_index] = candidates[0]
    return matches


def _is_repeat_of(term: Term, other: Term) -> bool:
    """Return whether two terms can match the same member of a repeated group."""
    return (
        (term.label, term.role) == (other.label, other.role)
        and [part.label for part in term.parts[:1]] == [part.label for part in other.parts[:1]]
        and term.is_mostly_links() == other.is_mostly_links()
        and (term.digest == other.digest or not any(part.is_constant() and not part.optional for part in (term, other)))
    )


def _collapse_repeats(parts: list[Term], eager: bool = False) -> list[Term]:
    """Merge each run of terms that repeats the preceding run.

    Two runs that always occur exactly once are merged only if ``eager`` is set or the sequence is long.
    """
    collapsed, eager = [], eager or len(parts) > _LITERAL_PARTS
    for part in parts:
        collapsed.append(part)
        part.group = min(part.group, len(collapsed))
        size = 1
        while size <= min(_MAX_GROUP_LENGTH, len(collapsed) // 2):
            runs = first, second = collapsed[-2 * size : -size], collapsed[-size:]
            if all(map(_is_repeat_of, *runs)) and (
                eager or any(run[-1].group == size or all(term.optional for term in run) for run in runs)
            ):
                for term, repeat in zip(first, second):
                    optional = term.optional and repeat.optional
                    generalise(term, repeat)
                    term.optional = optional
                first[-1].group = max(first[-1].group, size)
                del collapsed[-size:]
                size = 1
            else:
                size += 1
    return collapsed


def _retain_terms(parts: list[Term], terms_to_keep: set[Term]) -> list[Term]:
    """Return copies of ``terms_to_keep`` in sequence order, shrinking each group to its retained members."""
    retained, prefix_counts = [], []
    for part in parts:
        prefix_counts.append(len(retained))
        if part in terms_to_keep:
            retained.append(replace(part, group=0))
        if part.group and retained:
            retained[-1].group = max(retained[-1].group, len(retained) - prefix_counts[-min(part.group, len(prefix_counts))])
    return retained


def _collapse_unordered_repeats(parts: list[Term]) -> list[Term]:
    """Collapse similar terms that recur in no fixed order into a single repeated group."""
    positions_by_signature = {}
    for pos, part in enumerate(parts):
        if not part.is_constant() or part.group:
            first = part.parts[0].label if part.parts else ""
            positions_by_signature.setdefault((part.label, part.role, first, part.is_mostly_links()), []).append(pos)
    terms_to_keep, members = set(parts), []
    for first, *repeats in positions_by_signature.values():
        if len(repeats) >= _MAX_GROUP_LENGTH:
            for repeat_pos in repeats:
                generalise(parts[first], parts[repeat_pos])
                parts[repeat_pos].group = 0
                terms_to_keep.remove(parts[repeat_pos])
            parts[first].optional = True
            members.append(first)
    if members:
        parts[members[-1]].group = max(parts[members[-1]].group, members[-1] - members[0] + 1)
    return _retain_terms(parts, terms_to_keep)


def _set_parts(term: Term, parts: list[Term], eager: bool = False) -> None:
    term.parts = _collapse_repeats(parts, eager)
    if len(term.parts) > _MAX_PARTS:
        term.parts = _collapse_unordered_repeats(term.parts)


def _merge_sequences(pattern: list[Term], terms: list[Term]) -> list[Term]:
    """Merge two sequences into one that matches both, marking terms missing from either as optional."""
    group_bounds = [
        (side[end - part.group + 1], part) for side in (pattern, terms) for end, part in enumerate(side) if part.group
    ]
    insertions, merged_into, last_pos = [[] for _ in range(len(pattern) + 1)], {}, -1
    for term, pos in zip(terms, align(pattern, terms)):
        if pos is None:
            insertions[last_pos + 1].append(term)
        else:
            generalise(pattern[pos], term)
            merged_into[term], last_pos = pattern[pos], pos

    parts, matched = insertions[0], set(merged_into.values())
    for part, inserted_after in zip(pattern, insertions[1:]):
        parts += part, *inserted_after
    for part in parts:
        part.optional, part.group = part.optional or part not in matched, 0
    for bounds in group_bounds:
        start, end = sorted(parts.index(merged_into.get(term, term)) for term in bounds)
        parts[end].group = max(parts[end].group, end - start + 1)
    return parts


def generalise(wrapper: Term, other: Term) -> None:
    """Generalise ``wrapper`` in place to also cover ``other``, which is consumed and must not be reused."""
    wrapper.digest = wrapper.digest if wrapper.digest == other.digest else None
    wrapper.optional = wrapper.optional or other.optional
    wrapper.chars += other.chars
    wrapper.linked += other.linked
    regular_elements = [term for term in (wrapper, other) if term.parts and term.seen > term.irregular]
    wrapper.seen += other.seen
    wrapper.irregular += other.irregular
    for term in regular_elements:
        if len(term.parts) > _LITERAL_PARTS:
            _set_parts(term, term.parts)
    if len(regular_elements) < 2:
        wrapper.parts = regular_elements[0].parts if regular_elements else wrapper.parts
    elif len(wrapper.parts) == len(other.parts) == 1 and _is_repeat_of(part := wrapper.parts[0], other.parts[0]):
        part.group = max(part.group, other.parts[0].group)
        generalise(part, other.parts[0])
    else:
        _set_parts(wrapper, _merge_sequences(wrapper.parts, other.parts))


def infer_single_page_wrapper(page: Term) -> Term:
    """Infer a wrapper from one page, treating three or more similar adjacent containers as a repeated group."""
    for part in page.parts:
        infer_single_page_wrapper(part)
    record_counts = Counter((part.label, part.parts[0].label) for part in page.parts if len(part.parts) > 1)
    if max(record_counts.values(), default=0) >= _MIN_LIST_RECORDS or len(page.parts) > _LITERAL_PARTS:
        _set_parts(page, page.parts, eager=True)
    return page


def path_to(path: str, label: str) -> str:
    """Return the hashed path of the children with ``label`` under ``path``. A page's root path is empty."""
    return hashlib.blake2b(f"{path}/{label}".encode(), digest_size=12).hexdigest()


def text_path(path: str, part: Term) -> str:
    """Return the path of the subwrapper that counts irregular elements at ``path`` containing this part's text."""
    return path_to(path, f"{part.label}={part.digest}")


def walk_with_paths(term: Term, path: str = "") -> Iterator[tuple[Term, str]]:
    """Yield ``(term, path)`` for a term and all its descendants, in pre-order."""
    yield term, path
    for part in term.parts:
        yield from walk_with_paths(part, path_to(path, part.label))


def is_irregular(term: Term) -> bool:
    """Return whether a page element has too many children even after collapsing repeats."""
    return len(term.parts) > _MAX_PARTS and len(_collapse_repeats(term.copy().parts)) > _MAX_PARTS


def _is_long(term: Term) -> bool:
    return len(term.parts) > _MAX_PARTS or any(map(_is_long, term.parts))


def _build_subwrapper(parts: list[Term]) -> Term:
    return Term("further", digest=None, parts=parts)


def split_irregular(page: Term) -> Iterator[tuple[str, Term]]:
    """Yield ``(path, subwrapper)`` pairs for a page's irregular elements, then the page without their children."""
    if _is_long(page):
        for term, path in reversed([(term, path) for term, path in walk_with_paths(page) if is_irregular(term)]):
            yield from {text_path(path, part): _build_subwrapper([]) for part in term.parts}.items()
            yield path + IRREGULAR, _build_subwrapper([replace(term)])
            # Keep the first child's label, since it distinguishes the element from similar ones.
            term.irregular, term.parts = 1, [replace(term.parts[0], digest=None, parts=[])]
    yield "", page


def _spill_parts(term: Term, sizes: list[int], path: str, spill: Callable[[str, Term], None]) -> int:
    """Spill whole subtrees, rarest labels first, until the element fits the size limits. Return its term count."""
    parts_by_label, size_by_label = {}, Counter()
    for part, size in zip(term.parts, sizes):
        parts_by_label.setdefault(part.label, set()).add(part)
        size_by_label[part.label] += size
    terms_to_keep, size = set(term.parts), 1 + sum(sizes)
    for label in sorted(parts_by_label, key=lambda label: (max(part.seen for part in parts_by_label[label]), -size_by_label[label])):
        if len(terms_to_keep) <= _MAX_PARTS and size <= _MAX_TERMS:
            break
        spill(path_to(path, label), _build_subwrapper(_retain_terms(term.parts, parts_by_label[label])))
        terms_to_keep -= parts_by_label[label]
        size -= size_by_label[label]
    term.parts = _retain_terms(term.parts, terms_to_keep)
    return size


def prune_wrapper(wrapper: Term, path: str = "", spill: Callable[[str, Term], None] | None = None) -> Term:
    """Strip literal text from the wrapper at ``path`` and collapse its long sequences, in place.

    Args:
        spill: called with the path and subwrapper for terms over the size limits. If omitted, nothing is spilled.
    """

    def prune_term(term: Term, labels: tuple[str, ...]) -> int:
        term.text = ""
        if not term.parts:
            return 1
        if len(term.parts) > _LITERAL_PARTS:
            _set_parts(term, term.parts)
        sizes = [prune_term(part, (*labels, part.label)) for part in term.parts]
        size = 1 + sum(sizes)
        if spill and (len(sizes) > _MAX_PARTS or size > _MAX_TERMS):
            return _spill_parts(term, sizes, reduce(path_to, labels, path.removesuffix(IRREGULAR)), spill)
        return size

    for root in wrapper.parts if path else [wrapper]:
        prune_term(root, ())
    return wrapper
