"""Tests for main text extraction. All HTML pages are synthetic."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedweir.llm import lookups, main_text
from feedweir.llm.main_text import extract_main_text
from feedweir.llm.page_outline import parse_outline
from feedweir.llm.queries import page_main_texts
from feedweir.llm.wrappers import extract_main_texts
from tests.helpers import collect_multiset, create_df
from tests.llm.corpus import (
    collect_by_id,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
BOILERPLATE_TEXT = generate_text(300, 99)
TAGS = "a article br div h1 header li main nav p section svg td ul".split()
HTML_FRAGMENTS = [
    "one ",
    "two",
    "<b hidden>",
    *(f"<{end}{tag}>" for tag in TAGS for end in ("", "/")),
]


def semantic(title, body, noise):
    return f"""<html><head><title>{title}</title><script>var p = "</p>";</script></head><body>
    <header><h1>The Site</h1></header><nav><a href="/a>b">{noise}</a></nav>
    <div class="cookie-notice">{noise}</div><main class="has-sidebar">
    <article class="topic-social"><header><h1>{title}</h1></header>
    <div class=ad>{noise}</div>{body}<div>Share this page</div><form><p>{noise}</p></form></article>
    <section id="comments"><article><p>{noise * 30}</p></article></section></main>
    <aside><p>{noise}</p></aside><footer>{noise}</footer>"""


def unnamed_boxes(title, body, noise):
    return f"""<div><div><a href=/>{noise}</a></div><div><p>{BOILERPLATE_TEXT}</p></div>
    <div><h1>{title}</h1><div>{body}<div>Read next</div></div></div>
    <div><div><p>{noise}</p></div><div><p>{noise} too</p></div></div></div>"""


def table_in_form(title, body, noise):
    return f"""<FORM><TABLE><TR><TD>Welcome to our pages<TR><TD><ul><li><a>{noise}</a></ul>
    <TD><H1>{title}</H1>{body}<TD>{noise}</TABLE></FORM>"""


def generated_names(title, body, noise):
    """Render a page with per-page class names, wrapping each paragraph in its own div except the last."""
    class_prefix = f"x{len(noise)}"
    wrapped_body = body.replace("><", "></div><div><", body.count("><") - 1)
    return f"""<div class={class_prefix}a><p>{BOILERPLATE_TEXT}</p></div><div class={class_prefix}b>{noise}</div>
    <div class={class_prefix}c><h2>{title}</h2><div>{wrapped_body}</div></div>
    <div class={class_prefix}d><p>{noise}</p></div>"""


def generate_site_pages(layout, num_pages, first=0):
    """Return pages rendered with the given layout and the expected main text of each."""
    pages, expected = [], []
    for n in range(first, first + num_pages):
        blocks = [
            f"Title {n}",
            *(generate_text(30, 10 * n + part) for part in range(1 + n % 4)),
        ]
        blocks.append("Most articles end with this line.")
        body = "".join(f"<p>{block}</p>" for block in blocks[1:])
        pages.append(layout(blocks[0], body, generate_text(12, -n - 1000)))
        expected.append("\n\n".join(blocks))
    return pages, expected


def extract_texts_locally(*pages):
    return extract_main_texts([parse_outline(page) for page in pages])


@pytest.mark.parametrize(
    "layout", [semantic, unnamed_boxes, table_in_form, generated_names]
)
@pytest.mark.parametrize("count", [2, 9])
def test_removes_boilerplate_and_keeps_article(layout, count):
    pages, expected = generate_site_pages(layout, count)
    assert extract_texts_locally(*pages) == expected


def test_extracts_articles_from_site_with_multiple_layouts():
    layouts = semantic, unnamed_boxes, table_in_form, generated_names
    sites = [
        generate_site_pages(layout, 8, first=10 * n) for n, layout in enumerate(layouts)
    ]
    pages, expected = (sum(parts, []) for parts in zip(*sites))
    assert extract_texts_locally(*pages) == expected


def test_detecting_long_boilerplate_requires_multiple_pages():
    pages, expected = generate_site_pages(unnamed_boxes, 2)
    assert BOILERPLATE_TEXT in extract_texts_locally(pages[0])[0]
    assert extract_texts_locally(*pages)[0] == expected[0]


def test_duplicate_and_revised_articles_are_not_boilerplate():
    shared_html = f"<h1>Same</h1><p>{generate_text(80, 1)}</p><h2>Part</h2>"
    pages = [
        f"<div>{shared_html}<p>{ending}</p></div>" for ending in ("old", "old", "new")
    ]
    assert extract_texts_locally(*pages) == [
        f"Same\n\n{generate_text(80, 1)}\n\nPart\n\n{ending}"
        for ending in ("old", "old", "new")
    ]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a\n &amp;\t<b>b</b>c &lt;p&gt; &#233;&#x21;</p>", "a & bc <p> é!"),
        ("<p><b>one<br><p>two<br>three<br> <br>four", "one\n\ntwo three\n\nfour"),
        (
            "<article><p>a<ul><li>b<li>c</ul>d<table><td>e<td>f</article>",
            "\n\n".join("abcdef"),
        ),
        (
            "<p>a<span hidden>x<span>y</span>z</span>b<svg/>c<!-- <p>x --></i></p>",
            "abc",
        ),
        ("1 < 2 <![bogus[ x ]]> <!-- never closed <p>x", "1 < 2"),
        (
            "<nav>unclosed<article><h1>Head</h1><p>The whole text",
            "Head\n\nThe whole text",
        ),
        ("<nav>menu</nav><footer>end</footer>", ""),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
        ("<div>" * 20_000 + "deep<style>x</style>" + "</div>" * 20_000, "deep"),
        ("text" + "<a " * 100_000, "text"),
    ],
    ids=range(10),
)
def test_handles_malformed_html(page, text):
    assert extract_texts_locally(page) == [text]


@pytest.mark.parametrize(
    "page",
    [
        "<h1>Head</h1><p>First part<p>Second part<div><div><p>Comment</div></div><div>End</div>",
        "<div><h1>Head</h1>First part<div>Second part, which is longer</div></div>",
        "<div><header><h1>Head</h1>Byline</header><div><p>First part<p>Second part</div></div>",
        "<h1>Head</h1><section><p>First part</section><section><p>Second part</section>",
    ],
)
def test_extracts_headline_through_last_paragraph_without_article_tag(page):
    assert (
        extract_texts_locally(page)[0].split(",")[0]
        == "Head\n\nFirst part\n\nSecond part"
    )


@given(st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join), max_size=5))
def test_normalizes_block_whitespace_for_arbitrary_html(pages):
    for text in filter(None, extract_texts_locally(*pages)):
        assert all(
            block and block == " ".join(block.split()) for block in text.split("\n\n")
        )


def test_long_articles_are_not_truncated():
    articles = [[f"part {n} of {page}" for n in range(20_000)] for page in range(2)]
    bodies = [
        "".join(f"<h2>{a}</h2><p>{b}" for a, b in zip(blocks[::2], blocks[1::2]))
        for blocks in articles
    ]
    pages = [f"<div>Banner</div><article>{body}</article>" for body in bodies]
    assert extract_texts_locally(*pages) == ["\n\n".join(blocks) for blocks in articles]


def test_extracts_article_from_page_with_many_comments():
    def render_with_comments(title, body, noise):
        comments = "".join(
            f"<div><p>{noise} {n}</p></div>" for n in range(300 + len(noise))
        )
        return unnamed_boxes(title, body, noise).replace(
            f"<div><p>{noise} too</p></div>", comments
        )

    pages, expected = generate_site_pages(render_with_comments, 5)
    assert extract_texts_locally(*pages) == expected


@pytest.mark.parametrize("layout", [semantic, unnamed_boxes])
def test_removes_boilerplate_from_articles_with_many_sections(layout):
    pages, expected = [], []
    for page, num_sections in enumerate((150, 400, 3, 220)):
        sections = [
            (f"Part {n} of {page}", generate_text(10, 1000 * page + n))
            for n in range(num_sections)
        ]
        body = [f"<h2>{heading}</h2><p>{text}</p>" for heading, text in sections]
        body.insert(num_sections // 2, "<div>The story goes on below</div>")
        pages.append(
            layout(f"Title {page}", "".join(body), generate_text(12, -page - 9000))
        )
        expected.append(
            "\n\n".join(
                [f"Title {page}", *(block for section in sections for block in section)]
            )
        )
    assert extract_texts_locally(*pages) == expected


def test_handles_large_host_and_edge_case_rows(spark):
    pages, expected = generate_site_pages(unnamed_boxes, 150)
    rows = [
        (n, f"http://Big.example/{n}", page, expected[n])
        for n, page in enumerate(pages)
    ]
    rows += [rows[0]] * 70 + [
        (None, None, "<p>a</p>", "a"),
        (-1, "no host", "<p>a<p>b", "a\n\nb"),
    ]
    rows += [
        (-2, "http://big.example/", None, ""),
        (-3, "http://small.example/", "", ""),
    ]
    input_df = add_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, [row[:3] for row in rows]),
        "text",
        "site",
        "count",
    )
    assert collect_multiset(extract_main_text(input_df)) == Counter(
        (n, url, text) for n, url, _, text in rows
    )
    assert extract_main_text(create_df(spark, PAGES_SCHEMA, [])).isEmpty()


def extract_texts_for_single_host(spark, pages):
    rows = [(n, f"http://big.example/{n}", page) for n, page in enumerate(pages)]
    results = collect_by_id(
        extract_main_text(create_df(spark, PAGES_SCHEMA, rows)), "page_id"
    )
    return [results[n]["text"] for n in range(len(pages))]


@pytest.mark.parametrize(("cohort_pages", "broadcast_bytes"), [(32, 32 << 20), (2, 0)])
def test_learns_rare_layout_across_all_host_pages(
    spark, monkeypatch, cohort_pages, broadcast_bytes
):
    monkeypatch.setattr(main_text, "COHORT_PAGES", cohort_pages)
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    sites = (
        generate_site_pages(semantic, 400),
        generate_site_pages(generated_names, 170, 400),
        generate_site_pages(unnamed_boxes, 30, 570),
    )
    pages, expected = (sum(parts, []) for parts in zip(*sites))
    assert extract_texts_for_single_host(spark, pages) == expected


def test_revisions_and_frequent_headings_are_not_boilerplate_on_large_host(spark):
    headings = ["Summary" if n % 20 < 9 else f"Part {n}" for n in range(400)]
    articles = [
        (f"Title {n}", generate_text(30, n), heading, f"End {n}")
        for n, heading in enumerate(headings)
    ]
    articles += [
        ("Same", generate_text(80, 999), "Part", f"Edit {n}") for n in range(450)
    ]
    pages = [
        "<div><h1>{}</h1><p>{}</p><h2>{}</h2><p>{}</p></div>".format(*a)
        for a in articles
    ]
    assert extract_texts_for_single_host(spark, pages) == [
        "\n\n".join(article) for article in articles
    ]


def test_query_extracts_text_blocks_from_article_elements(spark, sample_dir):
    results = collect_by_id(page_main_texts(spark, sample_dir), "page_id")
    for page in read_sample_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        assert (
            results[page["page_id"]].items()
            >= {"text": text, "n_chars": len(text)}.items()
        )
