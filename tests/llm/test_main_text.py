"""Test main-text extraction on the sample pages and on synthetic pages with common layouts."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from demandloom.llm.main_text import (
    extract_main_text,
    find_content_spans,
    page_main_texts,
    with_main_text,
)
from tests.llm.corpus import read, random_words
from tests.support import assert_same_rows, make_df

FIRST, SECOND, NOISE = (" ".join(random_words(n, 60)) for n in range(3))
BLOCKS = ["A title", FIRST, "Short.", SECOND, "End."]
TITLE = "<h1>A title</h1>"
PARAGRAPHS = "".join(f"<p>{text}</p>" for text in BLOCKS[1:])
ARTICLE_HTML = TITLE + PARAGRAPHS
MENU = "".join(f'<li><a href="/{n}">Section number {n}</a></li>' for n in range(30))
LINK_ROW = " | ".join(f'<a href="/{n}">Link {n}</a>' for n in range(5))

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{MENU}</nav></header><main><article><header>{TITLE}
        </header>{PARAGRAPHS}<footer>{NOISE}</footer></article><aside><p>{NOISE}</aside>
        <section id=comments>{f"<article><p>{NOISE}</article>" * 9}</section></main>""",
    "labelled": f"""<body class="has-sidebar"><div class="cookieBanner">{NOISE}</div>
        <div class="post tag-social">{TITLE}<p>{FIRST}<div class="ad-slot">{NOISE}</div><p>Short.
        <p class=promo>{NOISE}<p>{SECOND}<form><label>Mail</label><input>{NOISE}</form><p>End.</div>
        <div id="sidebar"><p>{NOISE * 9}</div>""",
    "unlabelled": f"""<div class=a1><ul>{MENU}</ul></div><div class=b2>{NOISE}</div>
        <div class=c3>{ARTICLE_HTML}</div><div class=d4>{f"<div class=e5><b>Ann</b><p>{NOISE}</div>" * 4}
        </div><div class=f6>All rights reserved</div>""",
    "bare": f"""<div><div>{LINK_ROW}</div><div>Buy now</div><div>{ARTICLE_HTML}</div>
        <div><h3>About</h3><p>{NOISE}</p></div><div>All rights reserved</div></div>""",
    "divs_for_paragraphs": f"""<ul>{MENU}</ul><div>{TITLE}
        {"".join(f"<div>{text}</div>" for text in BLOCKS[1:])}</div><div>Imprint</div>""",
    "sections": f"""<div>{TITLE}<section><p>{FIRST}<p>Short.</section><section><p>{SECOND}
        <p>End.</section></div><div><ul>{MENU}</ul></div>""",
    "title_apart": f"<div class=top>{TITLE}</div><div class=text>{PARAGRAPHS}</div><div>Bye</div>",
    "lesser_heading": f"""<title>A title - Site</title><div class=a><h2>A title</h2>{PARAGRAPHS}
        </div><div class=b><h2>Site</h2>{f"<p>{NOISE}" * 5}</div>""",
    "links_in_article": f"<article>{TITLE}<p>{LINK_ROW}{PARAGRAPHS}<ul>{MENU}</ul></article>",
    "table": f"""<table><tr><td colspan=2>Welcome to the site<tr><td><ul>{MENU}</ul><td>{ARTICLE_HTML}
        <td><p>{NOISE}<tr><td>All rights reserved</table>""",
    "form_around_all": f"<form><nav>{MENU}</nav><div>{ARTICLE_HTML}</div><footer>{NOISE}</footer></form>",
    "line_breaks": f"{LINK_ROW}<hr>{TITLE}{'<br><br>'.join(BLOCKS[1:])}<hr>{LINK_ROW}",
    "hidden": f"""<title>{NOISE}</title><article>{ARTICLE_HTML}<script>a = "</p>{NOISE}"</script>
        <!-- <p>{NOISE} --><p hidden>{NOISE}</p><div style="display: none"><p>{NOISE}</div>
        <noscript><p>{NOISE}</noscript><svg><text>{NOISE}</text></svg><style>p {{}}""",
}


def test_extracts_exact_article_text_from_sample_pages(spark, data_dir):
    expected = []
    for page in read(data_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = map(
            html.unescape, re.split("</?(?:h1|p|br)>", article.replace("<b>", ""))
        )
        text = "\n".join(" ".join(block.split()) for block in blocks if block.strip())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(page_main_texts(spark, data_dir), expected)


def test_content_spans_extend_from_text_density_rise_to_drop():
    lengths = [9, 9, 0, 0, 0, 5, 0, 0, 50, 40, 0, 3, 0, 0, 0, 20, 0, 0, 0, 90]
    assert find_content_spans(lengths, window=3, surge=80) == [
        range(5, 12),
        range(19, 20),
    ]
    assert find_content_spans([0, 4, 0, 0, 0, 2], window=3, surge=80) == [range(1, 2)]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_common_layouts(layout):
    assert extract_main_text(LAYOUTS[layout]).split("\n") == BLOCKS


def test_handles_html_entities_whitespace_and_inline_markup():
    page = """<article><P title="a > b">1 &lt; 2 &amp;amp; <b>bo</b>ld\n\t&nbsp;&#x1F642; a < b</P>
        <ul><li>one<li><a href=x>two</a></ul><table><tr><td>x<td>y</table></article>"""
    assert extract_main_text(page) == "1 < 2 &amp; bold 🙂 a < b\none\ntwo\nx\ny"


@pytest.mark.parametrize(
    "junk", ["<a ", "<!--", "<div>", "</p>", '<a b="', "<script ", "<p"]
)
def test_long_malformed_markup_parses_in_linear_time(junk):
    assert extract_main_text(f"<p>text</p>{junk * 50_000}&#{'9' * 5000};").startswith(
        ("text", "�")
    )


@given(
    st.lists(
        st.sampled_from(re.findall("<[^>]*>|[^<]{1,90}", "".join(LAYOUTS.values())))
    )
)
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragments):
    text = extract_main_text("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_preserves_all_rows_and_overwrites_conflicting_columns(spark):
    pages = [None, "", "<nav>menu</nav>", "🙂 plain", "🙂 plain"]
    pages_df = make_df(
        spark,
        "html string, text int, n_chars string",
        [(page, 1, "x") for page in pages],
    )
    assert_same_rows(
        with_main_text(pages_df).drop("html"), [("", 0)] * 3 + [("🙂 plain", 7)] * 2
    )
    assert with_main_text(pages_df.limit(0)).isEmpty()
