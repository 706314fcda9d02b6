"""Tests for main text extraction from synthetic pages in several markup styles."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelpledge.llm import queries
from parcelpledge.llm.html_blocks import split_page
from parcelpledge.llm.html_text import (
    STOP_WORDS,
    classify_block,
    extract_main_text,
    main_text,
)
from parcelpledge.llm.tables import read_table
from tests.llm.corpus import collect_column_by_id, create_documents_df, generate_text

ONE, TWO, OTHER = (generate_text(seed, 70) for seed in (1, 2, 3))
MEDIUM_SENTENCE = (
    "It is one of the few sentences in this test that is neither very long nor short."
)
LINKS = '<a href="/">Home</a> | <a href="/news">News and more</a>'
SPAM_KEYWORDS = (
    "cheap flights hotels deals casino bonus poker loans insurance credit cards offers"
)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>Short.</p><p>{TWO}</p><p>Bye.</p>"
PLAIN_BODY = BODY.replace("h1>", "h2>")
SIDEBAR_HTML = f"<div class=b><p>{OTHER}</p></div>"
COMMENTS_HTML = f"<div><a>A reader</a><p>{OTHER}</p></div>" * 4
EXPECTED_TEXT = f"Title {ONE} Short. {TWO} Bye."
NON_ENGLISH_TEXTS = ["Tämä on suomea. " * 5 + "Loppu", "東京" * 40]
ARTICLE_PARAGRAPHS = [generate_text(seed, 70) for seed in range(10, 30)]


@pytest.mark.parametrize(
    "page",
    [
        f"<header>Site</header><nav>{LINKS}</nav><article>{BODY}</article><aside>{OTHER}</aside>",
        f'<div class="cookie-notice">{OTHER}</div><div>{BODY}</div><div id="siteFooter">Us</div>',
        f"<div>{LINKS}</div><div><div>{BODY}</div><div><p>{OTHER}</p></div></div><div>© Us</div>",
        f"<div><div>Welcome</div><div>{BODY}</div><div>{f'<p>{OTHER}' * 9}</div></div>",
        f"<article><div>This site uses cookies</div>{BODY}<h3>2 comments</h3><p>{OTHER}</article>",
        f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>All rights reserved</table>",
        f'<main>{BODY}<section class="comments"><article><p>{OTHER}</p></article></section></main>',
        f'<form><div class="has-sidebar">{BODY}<form>Join <button>now</button></form></div></form>',
        f"<main><article>{BODY}</article><article><h2>Next</h2><p>{OTHER}</p></article></main>",
        f"<article>{BODY.replace('<h1>Title</h1>', '<header><h1>Title</h1>By us</header>')}",
        f"<article>{BODY.replace('<p>', f'<div class=ad>{OTHER}</div><p>{LINKS}<p>')}</article>",
        f"<title>No</title><style>p{{}}</style><script>'<p>{OTHER}</p>'</script>{BODY}<!--<p>x-->",
        f'<div hidden><p>{OTHER}</p></div><p style="display: none">{OTHER}{BODY}<div>{LINKS}</div>',
        f"<HEAD><title>No</title><BODY></b></div>{BODY.replace('</p>', '')}<FOOTER>{OTHER}",
        f"<div>{LINKS}</div>{SIDEBAR_HTML}<div class=a>{PLAIN_BODY}</div>",
        f"<div><div><h1>Site</h1>{LINKS}</div><div class=a>{PLAIN_BODY}</div>{SIDEBAR_HTML}</div>",
        f"<main><div class=a>{BODY}</div>{SIDEBAR_HTML}</main>",
        f"<main><div><h1>Title</h1><p>{ONE}<p>Short.<p>{TWO}</div><div><p>Bye.</div></main>",
        f"<article>{BODY}{COMMENTS_HTML}</article>",
        f"<article>{BODY}<section><article><p>{OTHER}</p></article></section></article>",
        f"<form><div>{LINKS}</div><div>{PLAIN_BODY}</div></form>",
        f"<table><tr><td>{LINKS}<td><h2>Title</h2>{ONE}<br>Short.<br>{TWO}<br>Bye.<td>Buy</table>",
    ],
)
def test_extracts_article_without_boilerplate(page):
    assert main_text(page) == EXPECTED_TEXT


def to_html_paragraphs(texts: list[str]) -> str:
    return "".join(f"<p>{text}</p>" for text in texts)


@pytest.mark.parametrize("tag", ["div", "article"])
@pytest.mark.parametrize(
    "story",
    [
        ARTICLE_PARAGRAPHS,
        ARTICLE_PARAGRAPHS[:1],
        [f"{SPAM_KEYWORDS} {i}" for i in range(5)],
    ],
)
def test_keeps_body_in_separate_container_from_headline(tag, story):
    header_html = f"<{tag}><h1>T</h1><p>By A. Writer</p><p>3 May</p></{tag}>"
    page = f"{header_html}<div>{to_html_paragraphs(story)}</div>"
    assert main_text(page) == " ".join(["T By A. Writer 3 May", *story])


@pytest.mark.parametrize("cut", [2, 10, 19])
@pytest.mark.parametrize("rest", ["<div>", "<div class=more>"])
@pytest.mark.parametrize(
    "advert",
    [f"<div class=ad>{OTHER}</div>", "<div>Advertisement</div>", "<div><img></div>"],
)
def test_keeps_article_text_after_advert(advert, rest, cut):
    first_section = (
        f"<div><h1>T</h1>{to_html_paragraphs(ARTICLE_PARAGRAPHS[:cut])}</div>"
    )
    page = f"{first_section}{advert}{rest}{to_html_paragraphs(ARTICLE_PARAGRAPHS[cut:])}</div><div>{LINKS}</div>"
    assert main_text(page) == " ".join(["T", *ARTICLE_PARAGRAPHS])


@pytest.mark.parametrize("between", ["", f"<div>{LINKS}</div>"])
def test_keeps_second_section_of_short_paragraphs(between):
    page = f"<div>{BODY}</div>{between}<div>{to_html_paragraphs([MEDIUM_SENTENCE, 'The end.'])}</div>"
    assert main_text(page) == f"{EXPECTED_TEXT} {MEDIUM_SENTENCE} The end."


@pytest.mark.parametrize("body", [BODY, PLAIN_BODY])
@pytest.mark.parametrize("summary", ["Read on.", MEDIUM_SENTENCE, OTHER])
def test_teaser_is_not_selected_as_main_article(body, summary):
    teaser = f"<article><h2>Next</h2><p>{summary}</p></article>"
    assert main_text(f"<div>{body}</div>{teaser}") == EXPECTED_TEXT
    assert main_text(f"{teaser}<div>{LINKS}</div><div>{body}</div>") == EXPECTED_TEXT


def test_first_pass_classifies_blocks_without_context():
    page = "".join(
        f"<div>{text}</div>"
        for text in (ONE, MEDIUM_SENTENCE, "Short.", LINKS, SPAM_KEYWORDS)
    )
    labels = [
        classify_block(block, STOP_WORDS, False).name for block in split_page(page)[0]
    ]
    assert labels == ["GOOD", "NEAR_GOOD", "AMBIGUOUS", "BAD", "BAD"]


@pytest.mark.parametrize(
    ("blocks", "kept"),
    [
        ([ONE, "a", "b", TWO], [ONE, "a", "b", TWO]),
        ([ONE, LINKS, "a", MEDIUM_SENTENCE, SPAM_KEYWORDS, TWO], [ONE, TWO]),
        (["a", ONE, "b", MEDIUM_SENTENCE, "c", LINKS], [ONE, "b", MEDIUM_SENTENCE]),
        ([LINKS, "a", "<h2>b</h2>", "c", ONE, "<h2>d</h2>"], ["b", "c", ONE]),
        ([LINKS, SPAM_KEYWORDS], []),
    ],
)
def test_short_blocks_inherit_labels_from_neighbours(blocks, kept):
    assert main_text("".join(f"<div>{block}</div>" for block in blocks)) == " ".join(
        kept
    )


@pytest.mark.parametrize("tag", ["article", "main", "div"])
@pytest.mark.parametrize(
    ("blocks", "kept"),
    [
        ([SPAM_KEYWORDS], []),
        ([LINKS, "Share this", LINKS], []),
        (["Photo by us", LINKS], ["Photo by us"]),
        ([LINKS, MEDIUM_SENTENCE, LINKS], [MEDIUM_SENTENCE]),
        ([LINKS, "<p>Short</p>", LINKS], ["Short"]),
        (
            [
                f"<pre><div>{SPAM_KEYWORDS}</div></pre>",
                f"<table><td>{SPAM_KEYWORDS}</table>",
            ],
            [SPAM_KEYWORDS] * 2,
        ),
        (NON_ENGLISH_TEXTS, NON_ENGLISH_TEXTS),
    ],
)
def test_divs_in_article_are_classified_by_stop_words_and_neighbours(tag, blocks, kept):
    divs_html = "".join(f"<div>{block}</div>" for block in blocks)
    page = f"<{tag}>{BODY}{divs_html}<p>{OTHER}</p></{tag}>"
    assert main_text(page) == " ".join([EXPECTED_TEXT, *kept, OTHER])


def test_keeps_trailing_list_and_link_heavy_sentence():
    assert (
        main_text(f"<div>x</div><div><p>{ONE}<ul><li>a<li>b</ul></div>y")
        == f"{ONE} a b"
    )
    assert (
        main_text(f"<main><p>{ONE}<p>See <a>the report</a>.</main>")
        == f"{ONE} See the report."
    )


def test_decodes_entities_strips_inline_tags_and_normalizes_whitespace():
    page = "<article><p> a&amp;b &lt;i&gt;\n&#233;&nbsp;<b>bo</b>ld<br>next <a>y</a> &amp;lt;"
    assert main_text(page) == "a&b <i> é bold next y &lt;"


def test_extracts_article_with_no_stop_words():
    page = f"<nav>{LINKS}</nav><article><p>{SPAM_KEYWORDS}</p><p>東京</p></article>"
    assert main_text(page) == f"{SPAM_KEYWORDS} 東京"


HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <a> </a> <h1> <nav> <li> <article> <b/> x".split()
)
HTML_FRAGMENTS += "</> <![ <!-- &# < >".split()


@given(
    st.lists(
        st.sampled_from([*HTML_FRAGMENTS, "<i class>", "<div class=ad>", ONE])
    ).map("".join)
)
@settings(max_examples=500, deadline=None)
def test_arbitrary_markup_yields_normalized_text(page):
    text = main_text(page)
    assert text == " ".join(text.split())


def test_handles_edge_case_pages(spark):
    pages = [
        None,
        "",
        "plain",
        "<div>" * 20_000 + ONE,
        f"<p>{ONE}" * 3_000,
        f"&#{'9' * 5_000};",
    ]
    extracted_df = extract_main_text(create_documents_df(spark, pages), "text", "score")
    assert collect_column_by_id(extracted_df, "score") == [
        "",
        "",
        "plain",
        ONE,
        " ".join([ONE] * 3_000),
        "�",
    ]


def test_extracts_articles_from_sample_pages(spark, large_sample_dir):
    pages_df = read_table(spark, large_sample_dir, "pages").select("page_id", "html")
    for row in (
        queries.page_texts(spark, large_sample_dir).join(pages_df, "page_id").collect()
    ):
        article = re.search("<article>(.*)</article>", row.html, re.S)[1]
        assert row.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
        assert row.n_chars == len(row.text)
