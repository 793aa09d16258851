"""Tests for main text extraction from HTML. All pages are synthetic."""

import re
from html import unescape
from random import Random

from eventlake.llm.main_text import extract_main_text
from eventlake.llm.queries import page_texts
from eventlake.llm.tables import read_corpus_table
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpus import generate_text
from tests.rows import make_dataframe

PAGES_SCHEMA = "page_id long, url string, html string, text string, host string"

BOILERPLATE_PAGE_HTML = """<!DOCTYPE html><html><head><title>Tab</title><style>p {}</style></head>
<body class="has-sidebar"><header><h1>Site</h1></header><div class="cookie-notice">Agree?</div>
<div id="mainMenu"><a href="/">Home</a></div><form><div class="layout with-sidebar"><main><article>
<header><h1>The <i>ti</i>tle</h1></header><script>let a = "</p><p>no";</script>
<div class="entry-content"><p>One &amp;
  two&nbsp;&#x1F600; <a href="/x" title="a > b">link</a>.<br>1 < 2<div class="ad-slot">Buy</div>
<ul><li>first<li>second <span hidden>no <span>no</span> no</span>item</ul><aside>See also</aside>
<form><label>Mail<input></label><button>Go</button></form><!-- <p>no</p> --></div>
<section id="comments"><article><p>A reader's very long comment, longer than all the rest of it
together, and then some more.</p></article></section><footer>Tags</footer></article></main>
<div class="sidebar">More</div></div></form><footer>&copy; Site</footer>"""


def extract(spark, rows):
    pages = make_dataframe(
        spark, PAGES_SCHEMA, [(*row, "extra", "extra") for row in rows]
    )
    return extract_main_text(pages.repartition(3))


def test_strips_boilerplate_and_handles_malformed_html(spark):
    expected = {
        BOILERPLATE_PAGE_HTML: "The title One & two 😀 link. 1 < 2 first second item",
        None: "",
        "": "",
        "just  text": "just text",
        "<nav>Home</nav><article></article><footer>End</footer>": "",
        "<h1>Title</h1><p>Loose<p>paragraphs": "Title Loose paragraphs",
        "<table><tr><td>a<td>b<tr><td>c</table>": "a b c",
        "<p>cut <b>off<script>never closed": "cut off",
        f"<p>&lt;p&gt; &#{'9' * 5000};</p></div></p><a href='open": "<p> \ufffd",
        "<div>" * 20_000 + "deep": "deep",
        "<article>" + "<p>word</p>" * 50_000: " ".join(["word"] * 50_000),
        "<p>x" + "<a " * 30_000: "x",
    }
    texts = extract(
        spark, [(page_id, None, html) for page_id, html in enumerate(expected)]
    )
    assert_same_rows(texts.select("page_id", "text"), enumerate(expected.values()))


ARTICLE_HTML = "<h1>Title</h1><p>The story, which is told at some length.</p>"
MENU_HTML = '<a href="/">Home</a> | <a href="/a">About</a> | <a href="/c">Contact</a>'
REPLIES_HTML = "<p>A reader's reply.</p>" * 9


def test_extracts_only_article_text_from_common_layouts(spark):
    layouts = [
        f'<div id="left"><p>A teaser</p></div><div id="middle">{ARTICLE_HTML}</div>',
        f'<table><tr><td id="left">A teaser<td id="middle">{ARTICLE_HTML}</table>',
        f'<article class="post tag-cookies">{ARTICLE_HTML}</article><div id="comments">{REPLIES_HTML}</div>',
        f'<div class="has-comments">{ARTICLE_HTML}</div><ol class="commentlist"><li>{REPLIES_HTML}</ol>',
        f'<div><div class="topnav">Home</div>{ARTICLE_HTML}<div class="cookiebar">Agree?</div></div>',
        f'<div class="commentary">{ARTICLE_HTML}</div><div id="respond">{REPLIES_HTML}</div>',
        f"<div><div>{MENU_HTML}</div>{ARTICLE_HTML}</div>",
        f"<ul><li>{MENU_HTML.replace('|', '<li>')}</ul>{ARTICLE_HTML}",
        f"<nav>{MENU_HTML}<article>{ARTICLE_HTML}</article>",
        f'<a class="skip-link" href="#top">Skip</a>{ARTICLE_HTML}<p class="copyright">By the site',
        f'<div class="box">{REPLIES_HTML * 9}</div><article>{ARTICLE_HTML}</article>',
        f'<form><div>{ARTICLE_HTML}</div></form><div class="comments">{REPLIES_HTML}</div>',
        f'<div itemprop="articleBody">{ARTICLE_HTML}</div><div itemprop="comment">{REPLIES_HTML}</div>',
        f"<article>{ARTICLE_HTML}<section><h2>9 Comments</h2>{REPLIES_HTML}</section></article>",
        f'<article>{ARTICLE_HTML}<div aria-label="Advertisement">Buy</div></article>',
        f'<article>{ARTICLE_HTML}<ins class="ads">Buy</ins><a class="ad" href="/">now</a></article>',
        f"<article>{ARTICLE_HTML}<video>No player</video><b hidden>a <b>b</b> c</b></article>",
    ]
    texts = extract(
        spark, [(page_id, None, html) for page_id, html in enumerate(layouts)]
    )
    expected = "Title The story, which is told at some length."
    assert dict(rows_of(texts.select("page_id", "text"))) == dict(
        enumerate([expected] * len(layouts))
    )


def test_preserves_full_article_text(spark):
    opening = " ".join(["Word"] * 100)
    title = "<h1>Title</h1>"
    body = f"<p>{opening} the end</p>"
    layouts = [
        f"<main><header>{title}</header>{body}</main>",
        f'<header>Site</header><div class="post"><header>{title}</header>{body}</div>',
        f'<div class="post">{title}<div><div><div class="text">{body}</div></div></div></div>',
        f'<article><h2>Title</h2><div class="entry-content">{body}</div></article>',
        f'<article><section class="a">Title<p>{opening}</section><section>the end</section>',
        f'<article>{title}<p>{opening} <a class="popup" href="/x">the</a> end</p></article>',
        f'<article>{title}<p><img class="banner">{opening}<p><i class="share"/>the end</article>',
    ]
    texts = extract(
        spark, [(page_id, None, html) for page_id, html in enumerate(layouts)]
    )
    expected = f"Title {opening} the end"
    assert dict(rows_of(texts.select("page_id", "text"))) == dict(
        enumerate([expected] * len(layouts))
    )


def test_preserves_links_inside_article(spark):
    layouts = [
        f"<article>{ARTICLE_HTML}<ul><li>{MENU_HTML}</ul></article>",
        f'<div class="post">{ARTICLE_HTML}<ul><li>{MENU_HTML}</ul></div>',
        f"<div>{ARTICLE_HTML}<ul><li>{MENU_HTML}</ul></div>",
    ]
    texts = rows_of(
        extract(spark, [(0, None, html) for html in layouts]).select("text").distinct()
    )
    assert texts == [
        ("Title The story, which is told at some length. Home | About | Contact",)
    ]


def test_dom_path_consensus_ignores_category_classes(spark):
    pages = [
        (
            page_id,
            "http://blog.test/",
            f'<div id="p{page_id}" class="post category-{topic}">{ARTICLE_HTML}</div>',
        )
        for page_id, topic in enumerate(["food", "social", "travel"])
    ]
    assert rows_of(extract(spark, pages).select("by_consensus").distinct()) == [(True,)]


def test_host_consensus_overrides_per_page_selection(spark, either_size):
    random = Random(1)
    boilerplate = " ".join(generate_text(random, 40).split())

    def make_page(number, article):
        return f'<div class="k{number} a"><p>{article}</p></div><div class="b"><p>{boilerplate}</p></div>'

    articles = [" ".join(generate_text(random, 200).split()) for _ in range(9)] + [
        "Short.",
        "",
    ]
    rows = [
        (i, f"http://News.test/{i}", make_page(i, text))
        for i, text in enumerate(articles)
    ]
    rows += [
        rows[9],
        (None, "http://news.test/", "<section>Another template</section>"),
    ]
    rows += [(20, "http://other.test/", make_page(0, "Short."))]
    assert_same_rows(
        extract(spark, rows).drop("url"),
        [(i, text, True) for i, text in enumerate(articles)]
        + [
            (9, "Short.", True),
            (None, "Another template", False),
            (20, boilerplate, False),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert extract(spark, []).isEmpty()


def test_sample_page_texts_match_article_elements(spark, sample_folder):
    def get_article_text(html):
        inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        return " ".join(unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = rows_of(read_corpus_table(spark, sample_folder, "pages"))
    expected = [
        (page_id, url, get_article_text(html), len(get_article_text(html)))
        for page_id, url, html in pages
    ]
    assert_same_rows(page_texts(spark, sample_folder).drop("by_consensus"), expected)
