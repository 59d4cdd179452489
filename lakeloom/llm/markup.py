"""Tokenise possibly malformed HTML into a well-nested stream of block tags and text."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

OPEN, CLOSE, TEXT = "open", "close", "text"
CONTENT, FURNITURE, MAIN, ARTICLE = range(4)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags grouped by layout behaviour. All other tags are inline.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup li main menu nav ol p pre section summary table td th tr ul""".split()
)
_BREAK_TAGS = frozenset(("br", "hr"))
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_CONTROL_TAGS = frozenset("audio button canvas label object select svg video".split())

# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# An element's role is inferred from its tag, or from keywords in its class, id or role attribute.
_BOILERPLATE_TAGS = "aside dialog footer form header menu nav".split()
_ROLE_BY_TAG = {"main": MAIN, "article": ARTICLE} | dict.fromkeys(
    _BOILERPLATE_TAGS, FURNITURE
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist
    comments complementary consent contentinfo cookie cookies copyright disqus footer gdpr header login masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies reply share sharing sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Modifier classes such as ``has-sidebar``, ``tag-cookies`` or ``comments-open`` do not indicate an element's role.
_MODIFIER_PATTERN = re.compile(
    r"(?<![a-z])(?:has|no|with|without|category|tag|topic)[-_]\S*+"
    r"|(?<![a-z])[a-z]++[-_]++(?:open|closed|enabled|disabled)(?!\S)"
)
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")

_MAX_DEPTH = 64
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
    |(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]){_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</\1\b[^>]*+>?|\Z))
    |(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?
    |[!?/][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*+([0-9]{8})[0-9]*+|&#0++(?=[0-9])")


def _classify_element(tag: str, attributes: str) -> tuple[str, int]:
    """Return an element's label, which is stable across all pages of a template, and its role."""
    role = _ROLE_BY_TAG.get(tag, CONTENT)
    if not attributes:
        return tag, role
    raw_attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    attrs = {name: value.lower() for name, value in raw_attrs.items()}
    # Ignore the id of headings and inline elements: it is a link target, often derived from the element's text.
    label_attrs = (
        ("class", "id", "role")
        if tag in _BLOCK_TAGS and tag not in HEADING_TAGS
        else ("class", "role")
    )
    names = " ".join(raw_attrs.get(name, "") for name in label_attrs)
    name_variants = (
        names
        if names.islower()
        else f"{names} {_CAMEL_CASE_BOUNDARY.sub('-', names)}".lower()
    )
    words = re.findall("[a-z]+", _MODIFIER_PATTERN.sub("", name_variants))
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    if is_hidden or not _BOILERPLATE_WORDS.isdisjoint(words):
        role = FURNITURE
    elif role == CONTENT:
        role = _ROLE_BY_TAG.get(attrs.get("role"), CONTENT)
    return ".".join([tag, *words[:2], *{"header"}.intersection(words[2:])]), role


def _decode_entities(text: str) -> str:
    # Truncate numeric references: Python rejects integers with thousands of digits, and eight exceed any code point.
    return unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)) if "&" in text else text


def _iter_raw_tokens(html: str) -> Iterator[tuple]:
    """Yield ``(OPEN, tag, attributes)``, ``(CLOSE, tag, "")`` and ``(TEXT, text, link_chars)`` without fixing nesting."""
    pieces = _MARKUP_PATTERN.split(html) + [None, "", "br", ""]
    text_buffer = []
    link_chars = 0
    in_link = False
    skip_tag = None
    skip_depth = 0
    for text, slash, tag, attributes in zip(
        pieces[::5], pieces[2::5], pieces[3::5], pieces[4::5]
    ):
        if text and not skip_depth:
            text_buffer.append(_decode_entities(text))
            link_chars += in_link and len(text_buffer[-1].strip())
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            if text_buffer and (block := " ".join("".join(text_buffer).split())):
                yield TEXT, block, min(link_chars, len(block))
            text_buffer = []
            link_chars = 0
            skip_depth = 0
            in_link = in_link and not slash
            if tag in _BLOCK_TAGS:
                yield CLOSE if slash else OPEN, tag, attributes
        elif skip_depth:
            skip_depth += (tag == skip_tag) * (-1 if slash else 1)
        elif tag == "a":
            in_link = not slash and "href" in attributes.lower()
        elif not (
            slash
            or tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or attributes.endswith("/")
        ):
            if (
                tag in _CONTROL_TAGS
                or _classify_element(tag, attributes)[1] == FURNITURE
            ):
                skip_tag, skip_depth = tag, 1


def tokens(html: str) -> Iterator[tuple]:
    """Yield well-nested ``(OPEN, label, role)``, ``(CLOSE, None, None)`` and ``(TEXT, text, link_chars)`` tokens.

    Each text token is one block, with entities decoded and whitespace collapsed. Scripts, styles, comments,
    controls and inline tags produce no tokens. Missing end tags are inserted and unmatched ones are dropped.
    Elements nested deeper than ``_MAX_DEPTH`` produce only their text.
    """
    stack, open_counts = [], Counter()

    def close_element() -> Iterator[tuple]:
        open_counts[stack.pop()] -= 1
        if len(stack) < _MAX_DEPTH:
            yield CLOSE, None, None

    for kind, value, detail in _iter_raw_tokens(
        html.removeprefix("\N{BYTE ORDER MARK}")
    ):
        if kind == TEXT:
            yield kind, value, detail
        elif kind == OPEN:
            while stack and (
                stack[-1] == "p"
                or stack[-1] in HEADING_TAGS
                or stack[-1] in _IMPLIED_END_TAGS.get(value, ())
            ):
                yield from close_element()
            if len(stack) < _MAX_DEPTH:
                yield OPEN, *_classify_element(value, detail)
            stack.append(value)
            open_counts[value] += 1
        elif initial_count := open_counts[value]:
            while open_counts[value] == initial_count:
                yield from close_element()
    while stack:
        yield from close_element()
