"""Tests for main-text extraction and boilerplate removal on synthetic pages."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import connect
from tests.helpers import rows
from tests.llm.samples import PAGES_SCHEMA, documents, random_prose
from weftline.llm.markup import ParsedPage
from weftline.llm.site_templates import extract_text, main_blocks


def extract_blocks(html):
    return main_blocks(ParsedPage(html), set())[0]


@pytest.mark.parametrize(
    "html, expected",
    [
        ("plain  text", ["plain text"]),
        ("<p>a &amp;amp; b&nbsp;&#x41;\n<B>c</B>d<br>e<P>f", ["a &amp; b A cd e", "f"]),
        (
            '<title>t</title><script>x = "</p>"</script><style>p {}</style><!-- <p>no -->1 < 2',
            ["1 < 2"],
        ),
        (
            "<p title='a > b'>1</p><ul><li>2<li>3</ul><table><tr><td>4<td>5</table>",
            ["1", "2", "3", "4", "5"],
        ),
        (
            "<header>site</header><nav>menu</nav><p>text<aside>more</aside><form>mail</form><footer>(c)",
            ["text"],
        ),
        (
            '<div class="topAd">buy</div><p>text <span class=ad>buy <span>now</span>!</span>on</p>',
            ["text on"],
        ),
        (
            '<div role="dialog">cookies</div><p class="reading">text</p><p hidden>secret</p>',
            ["text"],
        ),
        (
            "<p>teaser<article><header><h1>Title</h1></header>body</article>",
            ["Title", "body"],
        ),
        (
            '<article>body</article><div id="comments"><article>first!</article></div>',
            ["body"],
        ),
        (
            '<form class="has-sidebar"><h1>Title</h1><p>the whole page</p></form>',
            ["Title", "the whole page"],
        ),
        (
            '<div><a href="/">Home</a> | <a href="/x">About</a></div><p>see <a href="/">it</a> here',
            ["see it here"],
        ),
        ("<p>cut off <a href='", ["cut off"]),
        ("</div></p><script>never closed <p>x", []),
    ],
)
def test_extracts_main_blocks_from_single_page(html, expected):
    assert extract_blocks(html) == expected


@pytest.mark.parametrize(
    "html",
    [
        '<div class="content has-sidebar"><h2>Title</h2><p>The quick fox.</p></div>',
        '<div class="content sidebar-left"><h2>Title</h2><p>The quick fox.</p><aside>more</aside></div>',
        '<article class="post category-social-media"><h2>Title</h2><p>The quick fox.</p></article>',
        "<form><nav>menu</nav><h2>Title</h2><p>The quick fox.</p><button>Send</button></form>",
        '<section id="binary-search"><h2 id="related-work">Title</h2><p>The quick fox.</p></section>',
        '<h2 id="search">Title</h2>The <span class="search-hit">quick</span> <span class=comment>fox.</span>',
        "<main><h2>Title</h2><p>The quick fox.</p></main><article>Teaser</article>",
        "<h1>Title</h1>The quick fox.<div id=comments><h3>Replies</h3>"
        + "<p>I disagree at length." * 30,
    ],
)
def test_misleading_markup_hints_do_not_remove_main_content(html):
    assert extract_blocks(html) == ["Title", "The quick fox."]


def test_boilerplate_only_page_yields_no_text():
    assert (
        extract_blocks(
            '<nav><h2>Menu</h2></nav><div class="ad">buy</div><article></article><footer>(c)</footer>'
        )
        == []
    )


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/='\" x",
                "<p>",
                "</p>",
                "<div>",
                "</div>",
                "<nav>",
                "<span hidden>",
                "</span>",
            ]
        )
    )
)
@settings(deadline=None, max_examples=300)
def test_malformed_html_yields_nonempty_normalized_blocks(fragments):
    assert all(
        text and text == " ".join(text.split())
        for text in extract_blocks("".join(fragments))
    )


def test_handles_very_long_and_deeply_nested_pages():
    assert extract_blocks("<div>" * 50_000 + "deep" + "</span>" * 50_000) == ["deep"]
    assert extract_blocks("<p>text" * 50_000 + "<a " * 50_000) == ["text"] * 50_000


def test_template_removal_is_scoped_to_host(spark, any_size):
    def make_page(body):
        return f"<div><div>Made-up Gazette</div><div>Since 1850</div></div><div>{body}<p>Tell a friend</div>"

    pages = [
        (
            n,
            f"https://News.test:80/{n}",
            make_page(f"<p>story {n}" + "<p>motto" * (n < 4)),
        )
        for n in range(10)
    ]
    pages += [
        (10, "http://other.test/", make_page("alone")),
        (11, None, make_page("no host")),
    ]
    pages += [
        (n, f"http://mirror.test/{n}", make_page("copied")) for n in range(12, 18)
    ]
    format_full_text = "Made-up Gazette\n\nSince 1850\n\n{}\n\nTell a friend".format
    expected = [(f"story {n}" + "\n\nmotto" * (n < 4), 3) for n in range(10)]
    expected += [
        (format_full_text(body), 0) for body in ["alone", "no host", *["copied"] * 6]
    ]
    assert [
        row[2:] for row in rows(extract_text(documents(spark, pages, PAGES_SCHEMA)))
    ] == expected


def test_removes_article_blocks_only_if_shared_by_nearly_all_pages(spark):
    pages = [
        (
            n,
            f"//a.test/{n}",
            f"<article><p>story {n}{'<p>motto' * (n < 7)}<p>Print</article>",
        )
        for n in range(10)
    ]
    texts = [
        row[2] for row in rows(extract_text(documents(spark, pages, PAGES_SCHEMA)))
    ]
    assert texts == [f"story {n}" + "\n\nmotto" * (n < 7) for n in range(10)]


def test_near_duplicate_articles_are_not_treated_as_templates(spark):
    article = f"<h1>Title</h1><p>{random_prose(1, 40)}<p>{random_prose(2, 40)}"
    pages = [
        (n, f"//counted.test/{n}", f"{article}<p>Viewed {n} times") for n in range(4)
    ]
    pages += [
        (n, f"//edited.test/{n}", f"{article}<p>{random_prose(n, 50)}")
        for n in range(4, 8)
    ]
    assert [
        row[2] for row in rows(extract_text(documents(spark, pages, PAGES_SCHEMA)))
    ] == ["\n\n".join(extract_blocks(html)) for *_, html in pages]


def test_template_frequency_threshold_matches_brute_force(spark):
    rng = random.Random(9)
    page_specs = [
        (
            rng.choice("aaaabbcd"),
            [f"notice {n}" for n in range(10) if rng.random() < n / 9],
            random_prose(seed, 90),
        )
        for seed in range(40)
    ] + [("e", ["notice 9"], random_prose(seed, 90)) for seed in range(3)]
    pages_per_host = Counter(host for host, *_ in page_specs)
    notice_counts = Counter(
        (host, notice) for host, notices, _ in page_specs for notice in notices
    )
    pages, expected = [], []
    for page_id, (host, notices, article) in enumerate(page_specs + page_specs[-3:]):
        pages.append(
            (
                page_id,
                f"//{host}.test/",
                "".join(f"<p>{text}</p>" for text in [article, *notices]),
            )
        )
        retained = [
            notice
            for notice in notices
            if notice_counts[host, notice] < max(4, 0.9 * pages_per_host[host])
        ]
        expected.append(
            ("\n\n".join([article, *retained]), len(notices) - len(retained))
        )
    assert [
        row[2:] for row in rows(extract_text(documents(spark, pages, PAGES_SCHEMA)))
    ] == expected


def test_detects_menus_and_footers_with_varying_text_by_structure(spark):
    def make_page(n):
        menu = "".join(
            f'<li><a href="/">{word}</a>' for word in random_prose(n, 3 + n % 4).split()
        )
        article = f'<h1><a href="/">{random_prose(n, 4)}</a></h1><p>{random_prose(n, 90)}</p><ul class="tags">{menu}</ul>'
        return f"<ul>{menu}</ul><div>{article}</div><div><p>{random_prose(n + 50, 9)}</p></div><div>{random_prose(-n, 8)}</div>"

    pages = [(n, f"//a.test/{n}", make_page(n)) for n in range(12)] + [
        (12, "//a.test/", f"<div>{random_prose(12, 50)}</div>")
    ]
    expected = [
        "\n\n".join([random_prose(n, 4), random_prose(n, 90), random_prose(n + 50, 9)])
        for n in range(12)
    ] + [random_prose(12, 50)]
    assert [
        row[2] for row in rows(extract_text(documents(spark, pages, PAGES_SCHEMA)))
    ] == expected


def test_templates_clean_sample_pages_without_markup_hints(spark, data_dir):
    pages = (
        connect(f"{data_dir}/sf0.1")
        .sql("SELECT page_id, url, html FROM pages")
        .fetchall()
    )
    plain_pages = [
        (*page, re.sub('(?<=[</])(nav|footer|article|div class="ad")>', "div>", html))
        for *page, html in pages
    ]
    with_hints, without_hints = (
        rows(extract_text(documents(spark, table, PAGES_SCHEMA)))
        for table in (pages, plain_pages)
    )
    assert all(n_template_blocks > 0 for *_, n_template_blocks in with_hints)
    assert sum(a[2] == b[2] for a, b in zip(with_hints, without_hints)) > 0.95 * len(
        pages
    )


def test_handles_skewed_page_sizes(spark):
    pages = [(n, "//a.test/", f"<p>{n}" * (200_000 if n == 5 else 1)) for n in range(6)]
    assert rows(extract_text(documents(spark, pages, PAGES_SCHEMA)))[-1][
        2
    ] == "\n\n".join("5" * 200_000)


def test_handles_nulls_duplicates_and_invalid_urls(spark):
    pages = [
        (None, "not a url", "<p>x"),
        (1, "http://a.test", None),
        (2, None, ""),
        *[(3, "http://a.test", "y")] * 2,
    ]
    expected = [(None, "x"), (1, ""), (2, ""), (3, "y"), (3, "y")]
    assert (
        rows(
            extract_text(documents(spark, pages, PAGES_SCHEMA)).select(
                "page_id", "text"
            )
        )
        == expected
    )


def test_handles_empty_input(spark):
    assert rows(extract_text(documents(spark, [], PAGES_SCHEMA))) == []
