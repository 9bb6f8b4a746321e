"""Test that main-text extraction recovers the exact article from synthetic HTML pages."""

import html

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.main_text import ScoredPage, extract_main_text, score_paragraph
from tablewright.runtime import create_small_dataframe
from tests.llm.support import generate_text, with_conflicting_columns

TITLE = "Made-up <news> & more"
ARTICLE_PARAGRAPHS = [" ".join(generate_text(i, 60).split()) for i in range(6)]
ASIDE = generate_text(99, 25)
LINKS = "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(9))


def render_paragraphs(texts, template="<p>{}</p>"):
    return "".join(template.format(html.escape(text)) for text in texts)


HEADING = render_paragraphs([TITLE], "<h1>{}</h1>")
BODY = render_paragraphs(ARTICLE_PARAGRAPHS)
COMMENTS_HTML = render_paragraphs(
    [generate_text(50 + i, 90) for i in range(12)], "<div><p>{}</p></div>"
)
LAYOUTS = {
    "semantic": f"""<title>Site</title><header><h2>Site</h2></header><nav><ul>{LINKS}</ul></nav>
        <main><article>{HEADING}{BODY}<footer>{ASIDE}</footer></article>
        <section id="comments">{COMMENTS_HTML}</section></main><aside><p>{ASIDE}</aside>""",
    "named divisions": f"""<div class="page has-sidebar"><div class="cookieNotice">{ASIDE}</div>
        <div class="post">{HEADING}{BODY}<div class="ad-slot">{ASIDE}</div></div>
        <div id="sidebar">{COMMENTS_HTML}</div></div>""",
    "unnamed divisions": f"""<div><ul>{LINKS}</ul></div><div>{HEADING}{BODY}<ul>{LINKS}</ul></div>
        <div><p>{ASIDE}</p></div><div>All rights reserved.</div>""",
    "split by an advert": f"""<div><ul>{LINKS}</ul></div><div>{HEADING}
        <div class="x">{render_paragraphs(ARTICLE_PARAGRAPHS[:5])}</div><div><a href="/buy">{ASIDE}</a></div>
        <div class="x">{render_paragraphs(ARTICLE_PARAGRAPHS[5:])}</div></div>""",
    "sections": f"""<article><header>{HEADING}<p>By nobody</header><section>{render_paragraphs(ARTICLE_PARAGRAPHS[:5])}
        </section><div><blockquote>{render_paragraphs(ARTICLE_PARAGRAPHS[5:])}</blockquote></div></article>{ASIDE}""",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><td>{HEADING}{render_paragraphs(ARTICLE_PARAGRAPHS, "{}<br> <br>")}
        <tr><td>Contact us</table>""",
    "one big form": f"""<form><div role="navigation">{ASIDE}</div><div>{HEADING}{BODY}</div>
        <select><option>{ASIDE}</select></form>""",
    "no end tags": f"""<head><script>var end = "</p>";</script><style>p {{}}</style><!-- <p>x -->
        <article>{HEADING}{render_paragraphs(ARTICLE_PARAGRAPHS, "<p><b>{}<br>")}<p hidden>{ASIDE}</span></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(layout):
    assert ScoredPage(LAYOUTS[layout]).article() == [TITLE, *ARTICLE_PARAGRAPHS]


def test_scores_propagate_to_ancestors_with_link_density_penalty():
    text = "one, two, three " + "x" * 84
    page = ScoredPage(f"<div><div><p>{text}</div><p><a href=/>{text}</a></div>")
    assert score_paragraph(text) == 4
    assert page.scores == pytest.approx({2: 4, 1: (4 + 2) / 2, 0: (2 + 4 / 6) / 2})


def test_prefers_short_article_over_boilerplate_and_keeps_links_and_lists():
    article_html = "<p>Hi<p><a href=/>a link</a><ul><li>one<li>two</ul><pre>a\n  <i class=comment>b</pre>"
    page = f"<div class=ad>{ASIDE}</div><article>{article_html}</article><footer>{COMMENTS_HTML}</footer>"
    assert ScoredPage(page).article() == ["Hi", "a link", "one", "two", "a b"]
    assert ScoredPage(page.replace(article_html, "")).article() == []


def test_decodes_html_entities_once_and_collapses_whitespace():
    page = "<p> caf&eacute;&nbsp;&#x1F642;\n\t&amp;lt; un<b>broken</b><br>line&#00000000065; </p>"
    assert ScoredPage(page).article() == ["café 🙂 &lt; unbroken lineA"]


@given(st.lists(st.text(st.characters(exclude_categories=["Cs"])), max_size=5))
def test_escaped_paragraphs_round_trip(texts):
    page = f"<nav>{LINKS}</nav><article>{render_paragraphs(texts)}</article><footer>{ASIDE}</footer>"
    assert ScoredPage(page).article() == [
        " ".join(text.split()) for text in texts if text.split()
    ]


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <? <!-- --> & &# &#x ; = ' x , <p> </p> <div> </div> <li> <td> <h1>"
            " </h2> <nav> <main> <article> <script> </script> <svg/> <br> </a> <a\thref>".split(
                " "
            )
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    assert all(
        block == block.strip() != ""
        for block in ScoredPage("".join(fragments)).article()
    )


def test_extraction_handles_edge_case_pages_and_preserves_other_columns(spark):
    long_article = [f"Paragraph {i}, of very many." for i in range(20_000)]
    cases = [
        (None, ""),
        ("", ""),
        ("no markup 🙂", "no markup 🙂"),
        ("<div>" * 20_000 + "deep &#" + "9" * 5_000, "deep \ufffd"),
        (render_paragraphs(long_article), "\n\n".join(long_article)),
        *[(LAYOUTS["semantic"], "\n\n".join([TITLE, *ARTICLE_PARAGRAPHS]))] * 2,
    ]
    rows = [(page, "stale") for page, _ in cases]
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "html string, text string")
    )
    actual = extract_main_text(pages_df).collect()
    assert [(row.text, row.n_chars) for row in actual] == [
        (text, len(text)) for _, text in cases
    ]
    assert {row["a.b"] for row in actual} == {"own a.b"} and "html" not in actual[0]
    assert extract_main_text(pages_df.limit(0)).collect() == []
