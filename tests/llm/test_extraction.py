"""Tests for extracting article text from different page layouts. All sites are synthetic."""

import html
import random

import pytest

from plantwatch.llm.extraction import extract_main_text
from plantwatch.llm.markup import parse_page
from plantwatch.llm.slots import main_text
from tests.compare import to_sorted_rows
from tests.llm.corpus import prose, with_conflicting_columns
from tests.samples import make_df

PAGES_SCHEMA = "page_id long, url string, html string"
LAYOUTS = {
    "semantic": """<!DOCTYPE html><title>{other}</title><script>var p = "</p>";</script>
        <header><h1>Site</h1>{menu}</header><div class="cookie-bar">{other}</div><main><article>
        <header><h1>{title}</h1><p>by someone</p></header>{body}<div class="ad">{other}</div>
        </article><section id="comments"><article><p>{long}</p></article></section></main>
        <aside>{other}</aside><footer>{other}</footer>""",
    "nameless": """<div>{menu}</div><div><div><h1>{title}</h1>{body}<p>Tell your friends.</p>
        <div>All rights are ours.</div></div>
        <div><h3>More</h3><p>{other}</p><p>{other}</p></div></div>
        <div>We use small files to remember you, and by going on you agree to that.</div>""",
    "generated": """<form><div class="x1">{menu}</div><div class="q7 post-{n}"><h1>{title}</h1>
        <div class="z3">{body}</div><div class="k9"><div class="c4"><p>{other}</p></div>
        <div class="c4"><p>{other}</p></div></div></div></form>""",
    "table": """<TABLE><TR><TD>{menu}<TD><H1>{title}</H1>{body}<TD>{other}
        <TR><TD>Since 1999</TABLE>""",
}


def make_site_pages(layout_name: str, num_pages: int) -> list[tuple[str, str, str]]:
    """Generate a (URL, HTML source, expected article text) tuple for each page of a site."""
    rng, pages = random.Random(layout_name), []
    for page_number in range(num_pages):
        title = prose(rng, 5)
        paragraphs = [
            f"{prose(rng, rng.choice([8, 90]))} & <more>"
            for _ in range(rng.randint(1, 5))
        ]
        if page_number % 3 == 0:
            paragraphs.append("A line that many articles quote.")
        source = LAYOUTS[layout_name].format(
            n=page_number,
            title=title,
            body="".join(
                f"<p>{html.escape(paragraph)}</p>" for paragraph in paragraphs
            ),
            menu="".join(f'<a href="/{n}">{prose(rng, 2)}</a> ' for n in range(5)),
            other=prose(rng, 15),
            long=prose(rng, 900),
        )
        pages.append(
            (
                f"https://{layout_name}.example/{page_number}",
                source,
                "\n".join([title, *paragraphs]),
            )
        )
    return pages


def test_extracts_articles_from_every_layout(spark):
    pages = [
        page for layout_name in LAYOUTS for page in make_site_pages(layout_name, 24)
    ]
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(n, url, source) for n, (url, source, _) in enumerate(pages)],
    )
    actual = extract_main_text(
        with_conflicting_columns(pages_df, "text", "host", "slots").repartition(3)
    )
    assert to_sorted_rows(actual) == [
        (n, url, text, True) for n, (url, _, text) in enumerate(pages)
    ]


def test_template_overrides_markup_hints_and_keeps_all_article_slots(spark):
    layouts = {
        "misnamed": "<div class='with-sidebar'><h2>{0}</h2><p>{1}<p>{2}<aside>{3}</aside></div>",
        "split": """<div><h1>{0}</h1><div class="lead">{1}</div><div class="text"><p>{2}</div></div>
            <div>{3}</div>""",
        "one-off": """<article><h1>{0}</h1><h2 {name}>{1}</h2><p>{2}</p>{unseen}
            <div class="ad">{3}</div></article>""",
    }
    rng, rows, expected = random.Random(5), [], []
    for host, layout in layouts.items():
        for heading_attr, hidden_html in [
            ('id="related-work"', "<p hidden>unseen</p>"),
            *[("", "")] * 7,
        ]:
            parts = [prose(rng, num_words) for num_words in (5, 12, 150, 10)]
            source = layout.format(*parts, name=heading_attr, unseen=hidden_html)
            expected.append((len(rows), "\n".join(parts[:3])))
            rows.append((len(rows), f"https://{host}.example/", source))
    assert (
        to_sorted_rows(
            extract_main_text(make_df(spark, PAGES_SCHEMA, rows)).select(
                "page_id", "text"
            )
        )
        == expected
    )


def test_handles_single_page_sites_duplicates_and_nulls(spark):
    (url, source, article), *_ = make_site_pages("semantic", 1)
    rows = [
        *[(1, url, source)] * 6,
        (2, None, source),
        (3, "http://lone.example", source),
    ]
    actual = extract_main_text(
        make_df(spark, PAGES_SCHEMA, [*rows, (None, url, None), (4, "?", "")])
    )
    expected = [(None, ""), *[(1, article)] * 6, (2, article), (3, article), (4, "")]
    assert to_sorted_rows(actual.select("page_id", "text")) == expected
    assert extract_main_text(make_df(spark, PAGES_SCHEMA, [])).collect() == []


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("plain  text", "plain text"),
        ("<p><b>un\n closed<br><p>next", "un closed\nnext"),
        (
            "<p>a<i>b</i> &lt;p&gt; &#233;&nbsp;&amp;amp; 1 < 2</p>",
            "ab <p> é &amp; 1 < 2",
        ),
        (
            "<p title='a>b'>in<!-- <p>out --> <i hidden>out</i>side<button>x</button>",
            "in side",
        ),
        ("<p>cut off<script>never closed <p>x", "cut off"),
        (
            "<section><h1>T</h1><p>first part</section><section><p>second",
            "T\nfirst part\nsecond",
        ),
        (
            "<article><p>text</p><ul><li>item<li><a href=x>link</a></ul></article>",
            "text\nitem\nlink",
        ),
        (
            "<article><p>text<table><tr><td><a href=x>cell</a></table></article>",
            "text\ncell",
        ),
        (
            "<a href=x>up</a><p>a</p><li><a href=x>b</a></li><p>c</p><a href=x>on</a>",
            "a\nb\nc",
        ),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep"),
        pytest.param("<p>word " * 20_000, "\n".join(["word"] * 20_000), id="long"),
        pytest.param(f"<p>&#{'9' * 5000};", "�", id="overlong reference"),
    ],
)
def test_handles_malformed_and_unusual_markup(source, text):
    assert main_text(parse_page(source)) == text
