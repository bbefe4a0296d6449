"""Tests for HTML text extraction. All pages and hosts are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm.extraction import infer_templates, extract_text
from rollcall.llm.markup import END, TEXT, Outline, Page
from rollcall.llm.templates import SiteTemplate
from tests.llm.support import sorted_rows, prose, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"


def article(seed):
    return [
        f"Story {seed}",
        *(prose(seed * 9 + i, 45).replace("\n", " ") for i in range(2 + seed % 3)),
    ]


def plain_div_page(seed, blocks):
    """Build a page of non-semantic divs whose boilerplate can only be detected by comparison with other pages."""
    title, *paragraphs = blocks
    links = "".join(
        f"<li><a href='/{i}'>{prose(seed + i, 3)}</a>" for i in range(2 + seed % 2)
    )
    return (
        f"<div class=a>Welcome to our site. {prose(-1, 400)}</div><div class=b>Today: {prose(-seed, 4)}</div>"
        f"<div class='c post-{seed}'><h1>{title}</h1><div class=d>Tell a friend about this story</div>"
        f"<p>{'<p>'.join(paragraphs)}<p>Thanks for reading!<ul>{links}</ul></div><div class=e>Made by us</div>"
    )


def table_page(view_count, blocks):
    title, *paragraphs = blocks
    return f"<h1>{title}</h1><table><tr><td id=l>Seen {view_count} times<td id=r>{'<br>'.join(paragraphs)}</table>The end"


def extract_without_template(html):
    return SiteTemplate().main_text(Page.read(html.encode()))


def run_extraction(spark, rows):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, PAGE_SCHEMA).coalesce(3)
    )
    return sorted_rows(extract_text(pages_df, infer_templates(pages_df)))


def test_infers_and_removes_template_per_host(spark):
    cases = []
    for i in range(12):
        # Neither a line shared by half of the articles nor an article repeated on a third of the pages is boilerplate.
        blocks = article(max(i, 3)) + ["Prices may change."] * (i % 2)
        cases.append(
            (f"https://News.example.org:8080/{i}", plain_div_page(i, blocks), blocks)
        )
        cases.append(
            (f"http://tables.example.net/?id={i}", table_page(i, blocks), blocks)
        )
    cases.append(
        (
            "https://news.example.org/short",
            plain_div_page(40, ["Brief", "Yes."]),
            ["Brief", "Yes."],
        )
    )
    assert "Welcome to our site" in extract_without_template(cases[0][1])
    assert run_extraction(
        spark, [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)]
    ) == sorted_rows(
        (page_id, url, "\n".join(blocks))
        for page_id, (url, _, blocks) in enumerate(cases)
    )


def test_extracts_text_from_edge_case_pages(spark):
    paragraphs = [prose(seed, 30).replace("\n", " ") for seed in range(3_000)]
    cases = [
        (1, None, "<p>No address", "No address"),
        (2, "not a url", "Bare text", "Bare text"),
        (3, "http://a.example/", None, ""),
        (None, "http://a.example/", "", ""),
        (4, "http://a.example/4", "<nav>Only a menu</nav>", ""),
        (
            5,
            "http://a.example/5",
            "<article><p>" + "<p>".join(paragraphs),
            "\n".join(paragraphs),
        ),
        (6, "http://a.example/6", "<div>" * 5_000 + "Deep", "Deep"),
        *[
            (
                7,
                "http://copies.example/",
                "<nav>Menu</nav><article><h1>Same</h1><p>Again</article>",
                "Same\nAgain",
            )
        ]
        * 6,
    ]
    assert run_extraction(spark, [case[:3] for case in cases]) == sorted_rows(
        (*case[:2], case[3]) for case in cases
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a\n\tb&amp;c &#233;&euro; &lt;p&gt; <b>bo</b>ld </p>",
            "a b&c é€ <p> bold",
        ),
        ("<p><b>one<br><p>two<li>three<li>four", "one\ntwo\nthree\nfour"),
        (
            "<title>t</title><script>x='</p>'</script><STYLE>p{}</STYLE><!-- <p>no --><p title='a>b'>1 < 2",
            "1 < 2",
        ),
        (
            "<header>Site</header><article><header><h1>Head</h1></header><p>Body<footer>Tags</article>",
            "Head\nBody",
        ),
        (
            "<main><p>Body<div class='x ad'>Buy</div><form>Mail</form><div id=comments><p>First!</div></main>",
            "Body",
        ),
        (
            "<div class=has-sidebar><p>Body<aside>Aside</aside><p hidden>Secret</div>",
            "Body",
        ),
        (
            "<article><p>Read <a href=/x>this</a> first.<p><a href=/y>Then that</a>",
            "Read this first.\nThen that",
        ),
        (
            "<form><div id=text-sidebar><h1>Head</h1><p>Body<div class=ad>Buy</div></div></form>",
            "Head\nBody",
        ),
        (
            "<header><h1>Site</h1></header><div class=ad>Buy</div><article></article>",
            "",
        ),
        (
            "Skip<div class='grid sidebar-left'><h1>Head</h1><p>The whole long story</div>",
            "Head\nThe whole long story",
        ),
        (
            "Hi<article class='post comments-open'><h1>Head</h1><p>The story</article>",
            "Head\nThe story",
        ),
        (
            "<div class=header><h1>Site</h1></div><div><h2>Head</h2><p>Body</div>",
            "Head\nBody",
        ),
        (
            "<p>Body<div class=sidebar><h1 class=widget-title>Us</h1><p>A long word about our site</div>",
            "Body",
        ),
        (
            "<p>Body<div id=commentsSection>First!</div><div CLASS=adSlot>Buy</div><div role=dialog>Agree</div>",
            "Body",
        ),
        (
            "<p>a <span hidden>b<span>c</span>d</span>e<ins class=ad>f</ins> <span class=comment>g</span>",
            "a e g",
        ),
        (
            "<p>a<span class=ad>never closed<p><span class='ad'/>b<p style='Visibility: hidden'>c",
            "a\nb",
        ),
        (
            "<h2 id=social-history>Social history</h2><p>Body<video>No player</video>",
            "Social history\nBody",
        ),
        ("<p>a<!-->b<!--->c</>d</ x>e", "abcde"),
        ("<p>Cut off<a href='/", "Cut off"),
        ("<p>Kept<script>never closed", "Kept"),
    ],
)
def test_extraction_without_template_uses_markup_heuristics(html, text):
    assert extract_without_template(html) == text


def test_parses_all_deeply_nested_headings_inside_wrapper():
    assert len(Page.read(b"<form>" + b"<div><h1>x" * 20_000).headlines) == 20_000


def test_rejects_out_of_order_or_interleaved_equivalence_classes():
    template = SiteTemplate([[1, 2, 3], [4, 5], [6, 7], [8, 9]])
    keys = [1, 4, 50, 5, 4, 51, 5, 6, 2, 7, 8, 9, 9, 8, 3]
    orders, slots = template.nest(Outline(keys, [TEXT] * len(keys), [], []))
    assert orders == {0: [1, 2, 3], 1: [4, 5]}
    assert slots == [None, None, 4, None, None, 4, None, 1, None, 2, 2, 2, 2, 2, None]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            '<p> </p> <div> </div> <li> <td> <tr> </table> <h1> <a < > " = & x <!--'.split()
        )
    )
)
def test_malformed_html_produces_balanced_outline(fragments):
    kinds = [
        kind for kind in Page("".join(fragments).encode()).outline.kinds if kind != TEXT
    ]
    assert 2 * kinds.count(END) == len(kinds)
    assert all(
        line == line.strip() != ""
        for line in extract_without_template("".join(fragments)).splitlines()
    )
