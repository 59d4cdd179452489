"""Tests for wrapper induction and main text extraction on synthetic pages."""

import html
import random
import re
from functools import reduce

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from lakeloom.llm import queries
from lakeloom.llm.extraction import extract_main_text, extract_page_text
from lakeloom.llm.wrappers import Term, prune_wrapper, generalise
from tests.llm.corpus import random_words
from tests.support import assert_rows, sample_dir, table

PAGES_SCHEMA = "page_id long, url string, html string"
LEGAL_NOTICE = (
    "All rights reserved by the owners of this made-up site and by nobody else."
)

PAGE_TEMPLATES = {
    "semantic": "<header><h1>Site</h1><nav>{menu}</nav></header><main><article>"
    "<header><h1>{title}</h1><p>By {other}</header>{body}<div class='ad-slot'>{other}</div>"
    "<footer>{other}</footer></article><section id=comments>{comments}</section></main>"
    "<aside>{other}</aside><form><p>{other}<button>Go</button></form>",
    "bare divs": "<div>{menu}</div>{sometimes}<div><div><h1>{title}</h1>{body}<p>{legal}</p></div>"
    "<div>{comments}</div></div><div>{legal}</div>",
    "opaque classes": "<div class=x1>{legal}</div><div class=q7><div class=k2>{menu}<p>{other}</p></div><div class=z9>"
    "<h1>{title}</h1><div class=b4>{body}</div><div class=c5>{comments}</div></div></div>",
    "table": "<table><tr><td colspan=2>{legal}<tr><td>{menu}<td><h2>{title}</h2>{body}<td>{other}</table>",
    "enclosed": "<form><div class='page sidebar-left'><div class=sidebar>{other}</div>"
    "<div><h1>{title}</h1>{body}</div></div></form>",
    "flat": "<ul><li>{menu}</ul><h1>{title}</h1>{body}<p>{legal}</p>",
    "trailing records": "<div>{menu}</div><div><h1>{title}</h1>{body}<div>{comments}</div></div>",
    "records before furniture": "<div><h1>{title}</h1>{body}<div>{comments}</div><form>Say</form><p>{legal}</div>",
    "records after the body": "<article><h1>{title}</h1><div>{body}</div><div>{comments}</div></article>",
    "topics as classes": "<nav>{menu}</nav><div class='post comments-open category-social tag-cookies'>"
    "<h1 id=cookie-recipes><span id=Social_life>{title}</span></h1>{body}</div><div class=comments>{comments}</div>",
    "enclosed beside comments": "<div class='layout sidebar-right'><div><h1>{title}</h1>{body}</div>"
    "<div class=sidebar>{other}</div></div><div id=comments>{comments}</div>",
    "headline in a header": "<header><h1>Site</h1></header><div><div class=c-story__header><h1>{title}</h1></div>"
    "<div>{body}</div></div><footer>{legal}</footer>",
    "site name as headline": "<div><h1>Site</h1>{menu}</div><div><h2>{title}</h2>{body}</div><div>{comments}</div>",
    "camel case": "<div class=topMenu>{other}</div><div><h1>{title}</h1>{body}<div class=adSlot>{other}</div></div>"
    "<div id=commentList>{comments}</div>",
}


def make_sentence(seed: object, length: int) -> str:
    return " ".join(random_words(seed, length))


def make_site(layout: str, num_pages: int) -> list[tuple[str, str]]:
    """Generate (HTML, expected main text) pairs for the given layout."""
    pages = []
    for n in range(num_pages):
        title, paragraphs = make_sentence(("title", n), 5), [
            make_sentence((n, k), 20 + 7 * k) for k in range(1 + n % 5)
        ]
        page = PAGE_TEMPLATES[layout].format(
            title=title,
            body="".join(f"<p>{text}</p>" for text in paragraphs),
            menu=" | ".join(
                f"<a href='/{word}'>{word} section</a>"
                for word in random_words(("menu", n), 6)
            ),
            comments="".join(
                f"<div><h4>reader {n} {k}</h4><p>{make_sentence(('comment', n, k), 25)}</p></div>"
                for k in range(n % 7)
            ),
            other=make_sentence(("other", n), 8),
            sometimes=f"<div>{make_sentence(('advert', n), 9)}</div>" * (n % 3 == 0),
            legal=LEGAL_NOTICE,
        )
        pages.append((page, "\n".join([title, *paragraphs])))
    return pages


def merged(wrapper: Term, other: Term) -> Term:
    generalise(wrapper, other)
    return Term.from_json(prune_wrapper(wrapper).to_json())


def induce_wrapper(*pages: str) -> Term:
    return reduce(merged, map(Term.of_page, pages))


@pytest.mark.parametrize(
    ("pages", "expression"),
    [
        (["<h1>a</h1><p>same", "<h1>b</h1><p>same"], "<h1>#text</h1><p>#fixed</p>"),
        (
            ["<h1>a</h1><p>x", "<h1>b</h1><div>new</div><p>y"],
            "<h1>#text</h1>(<div>#fixed</div>)?<p>#text</p>",
        ),
        (["<p>a<p>b", "<p>c<p>d<p>e<p>f", "<p>g"], "(<p>#text</p>)+"),
        (
            ["<dl><dt>a<dd>b</dl>", "<dl><dt>c<dd>d<dt>e<dd>f</dl>"],
            "<dl>(<dt>#text</dt><dd>#text</dd>)+</dl>",
        ),
        (
            ["<ul><li>a</ul>", "<ul><li>b<li>c</ul><ul><li>d</ul>"],
            "(<ul>(<li>#text</li>)+</ul>)+",
        ),
    ],
)
def test_mismatches_generalise_to_slots_optionals_and_repeats(pages, expression):
    assert induce_wrapper(*pages).expression() == f"<page>{expression}</page>"


@pytest.mark.parametrize("layout", PAGE_TEMPLATES)
@pytest.mark.parametrize("parts", [1, 4])
def test_wrapper_extracts_article_from_seen_and_unseen_pages(layout, parts):
    pages = make_site(layout, 30)
    wrapper = reduce(
        merged,
        (
            induce_wrapper(*(page for page, _ in pages[start:20:parts]))
            for start in range(parts)
        ),
    )
    assert [extract_page_text(page, wrapper) for page, _ in pages] == [
        text for _, text in pages
    ]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("<nav>only a menu</nav>", ""),
        ("no markup, 1 < 2", "no markup, 1 < 2"),
        (
            "<P title='a>b'>A&amp;B&nbsp; <B>bo</B>ld\n&#x1F600;&lt;p&gt;<br>next</div></p>",
            "A&B bold 😀<p>\nnext",
        ),
        (
            "<script>'</p>'</script><style>p{}</style><p>a<!-- <p>b -->c<span hidden>d</span><script>open",
            "ac",
        ),
        (
            "<article><h1><a href=/>Linked</a></h1><p>see <a href=/>this</a> page</article>",
            "Linked\nsee this page",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("&#" + "0" * 5000 + "65;&#" + "9" * 5000 + ";", "A�"),
    ],
    ids=range(8),
)
def test_extracts_text_without_wrapper(page, text):
    assert extract_page_text(page) == text


def test_removes_unlabelled_comments_from_single_page():
    page, text = make_site("trailing records", 7)[6]
    assert (
        extract_page_text(page) == extract_page_text(page, induce_wrapper(page)) == text
    )


def test_supports_multiple_layouts_per_host():
    pages = [
        make_site(["semantic", "opaque classes", "table"][n % 3], 24)[n]
        for n in range(24)
    ]
    wrapper = induce_wrapper(*(page for page, _ in pages))
    assert [extract_page_text(page, wrapper) for page, _ in pages] == [
        text for _, text in pages
    ]


def test_split_article_keeps_lead_links_tables_and_fixed_subheadings():
    template = (
        "<div class='story with-comments'><h1>{0}</h1><p>{1}</p><div><div class=part><p>{2}<p><a href=/>{3}</a></div>"
        "<div class=ad>{1}</div><div class=part><h2>Figures</h2><table><tr><th>Year<tr><td>{4}</table><p>{5}</p>"
        "<h3>See also</h3><ul><li><a href=/>{1}</a></ul></div></div></div>"
    )
    texts = [
        [make_sentence((n, k), length) for k, length in enumerate((5, 9, 90, 4, 1, 50))]
        for n in range(6)
    ]
    pages = [template.format(*page_texts) for page_texts in texts]
    assert extract_page_text(pages[0], induce_wrapper(*pages)).split("\n") == [
        *texts[0][:4],
        "Figures",
        "Year",
        *texts[0][4:],
    ]


def test_duplicate_articles_are_not_boilerplate_and_long_articles_are_not_truncated():
    page, text = make_site("flat", 4)[3]
    assert (
        extract_page_text(page, induce_wrapper(*[page] * 5))
        == f"{text}\n{LEGAL_NOTICE}"
    )
    blocks = [
        (["p", "h2", "pre", "blockquote"][len(word) % 4], word)
        for word in random_words("long", 4000)
    ]
    pages = [
        "<article>" + "".join(f"<{tag}>{word}</{tag}>" for tag, word in blocks[start:])
        for start in range(3)
    ]
    assert extract_page_text(pages[0], induce_wrapper(*pages)).split("\n") == [
        word for _, word in blocks
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.lists(
            strategies.sampled_from(
                "<p>a <p>b <h2>c <div> </div> <li>d <ul> </ul> e".split()
            )
        ),
        min_size=2,
    )
)
def test_aligns_arbitrary_pages(page_fragments):
    pages = ["".join(fragments) for fragments in page_fragments]
    wrapper = induce_wrapper(*pages)
    assert wrapper.seen == len(pages) and wrapper.expression()
    assert all(
        set(extract_page_text(page, wrapper)) <= set("abcde\n") for page in pages
    )


def test_induces_host_wrappers_across_partitions(spark, either_size):
    hosts = {
        f"https://s{i}.example.org": make_site(layout, 40)
        for i, layout in enumerate(PAGE_TEMPLATES)
    }
    pages = [
        (f"{host}/{n}", *page)
        for host, host_pages in hosts.items()
        for n, page in enumerate(host_pages)
    ]
    pages += [
        pages[0],
        (None, "<p>alone", "alone"),
        ("nonsense", "", ""),
        ("https://s0.example.org", None, ""),
    ]
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        *[(n or None, url, page) for n, (url, page, _) in enumerate(pages)],
    ).repartition(3)
    conflicting_columns = {name: F.lit(1) for name in ("host", "wrapper", "text")}
    assert_rows(
        extract_main_text(pages_df.withColumns(conflicting_columns)),
        [(n or None, url, text, len(text)) for n, (url, _, text) in enumerate(pages)],
    )
    assert extract_main_text(table(spark, PAGES_SCHEMA)).isEmpty()


def make_irregular_page(layout: str, seed: int) -> tuple[str, str]:
    """Return the HTML and main text of a ``make_site`` page with hundreds of randomly ordered article blocks."""
    page, text = make_site(layout, 7 * seed + 6)[-1]
    title, *paragraphs = text.split("\n")
    blocks = [
        (["p", "h2", "pre", "blockquote"][len(word) % 4], make_sentence(word, 9))
        for word in random_words(seed, 400)
    ]
    page = page.replace(
        f"{title}</h1>",
        f"{title}</h1>"
        + "".join(f"<{tag}>{content}</{tag}>" for tag, content in blocks),
    )
    return page, "\n".join([title, *(content for _, content in blocks), *paragraphs])


def assert_extracted_texts(
    spark, hosts: list[list[tuple[str, str]]], tasks: int = 1
) -> None:
    pages = [
        (f"https://s{i}.example.org/", *page)
        for i, host_pages in enumerate(hosts)
        for page in host_pages
    ]
    pages_df = table(
        spark, PAGES_SCHEMA, *[(n, url, page) for n, (url, page, _) in enumerate(pages)]
    )
    extracted_df = extract_main_text(
        pages_df.repartition(tasks) if tasks > 1 else pages_df.coalesce(1)
    )
    assert_rows(
        extracted_df.select("page_id", "text"),
        [(n, text) for n, (*_, text) in enumerate(pages)],
    )


def test_long_irregular_page_does_not_affect_other_pages(spark, either_size):
    hosts = []
    for layout in ("flat", "bare divs", "trailing records", "records before furniture"):
        pages = make_site(layout, 12)
        long_page = make_irregular_page(layout, 2)
        hosts += [long_page, *pages], [*pages, long_page]
    assert_extracted_texts(spark, hosts)


def test_detects_boilerplate_from_long_irregular_pages_but_not_from_duplicates(spark):
    pages = [make_irregular_page("flat", seed) for seed in range(4)]
    assert_extracted_texts(
        spark, [pages, [(pages[0][0], f"{pages[0][1]}\n{LEGAL_NOTICE}")] * 4], tasks=2
    )


@pytest.mark.parametrize("tasks", [1, 3])
def test_detects_boilerplate_under_many_css_classes(spark, tasks):
    class_names = [first + second for first in "bcdfghjklm" for second in "pqrstvwxyz"]
    pages = [
        (
            f"<div class={class_name}>{page.replace(LEGAL_NOTICE, f'{LEGAL_NOTICE} {class_name}')}</div>",
            text,
        )
        for page, text in make_site("records before furniture", 14)
        for class_name in class_names
    ]
    random.Random(0).shuffle(pages)
    assert_extracted_texts(spark, [pages], tasks)


def test_detects_boilerplate_in_large_template(spark):
    class_names = [first + second for first in "bcdfg" for second in "pqrstvwx"]
    links = "".join(
        f"<li class={name}><a href=/>{name}</a></li>" for name in class_names
    )
    menu = (
        "<nav>"
        + "".join(f"<ul class={name}>{links}</ul>" for name in class_names[:25])
        + "</nav>"
    )
    pages = make_site("records before furniture", 12)
    assert_extracted_texts(
        spark,
        [
            [
                (f"{menu}<div><div><div>{page}</div></div></div>", text)
                for page, text in pages
            ]
        ],
    )


def test_section_missing_from_wrapper_falls_back_to_self_alignment():
    wrapper = induce_wrapper(*(page for page, _ in make_site("table", 5)))
    page, text = make_site("trailing records", 7)[6]
    assert extract_page_text(page, wrapper) == text


def test_query_extracts_articles_from_sample_data(spark):
    expected = []
    for page in pq.read_table(f"{sample_dir('sf0.1')}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(queries.page_main_text(spark, sample_dir("sf0.1")), expected)
