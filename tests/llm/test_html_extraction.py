import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import listed
from wickwork.llm.html_extraction import extract_main_text, extract_pages

# All pages in this module are synthetic test data.
FIRST_PARAGRAPH = "The river rose overnight, flooding the lower fields, the mill road and two of the cellars."
SECOND_PARAGRAPH = "By noon, the water had begun to fall, and people, at last, could start clearing the mud."
COMMENT_TEXT = (
    "Well, I think, honestly, that this is, by far, the longest, best remark, ever made. "
    * 5
)
ARTICLE_HTML = (
    f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>No.</p><p>{SECOND_PARAGRAPH}</p>"
)
EXPECTED_LINES = ["Flood", FIRST_PARAGRAPH, "No.", SECOND_PARAGRAPH]
LINKS_HTML = "".join(
    f'<li><a href="/{n}">Another story, with a long title, no. {n}</a>' for n in "123"
)
COMMENT_WITH_AUTHOR_LINK = (
    f'<div class="k2"><div><a href="/u">Sam</a></div><p>{COMMENT_TEXT}</p></div>'
)
COMMENT_WITH_TIMESTAMP = (
    f"<li><p>{COMMENT_TEXT}</p><p>Kim, <time>yesterday</time></p></li>"
)
COMMENT_WITH_ATTRIBUTION = f"<div><b>Alex</b> wrote:<p>{COMMENT_TEXT}</p></div>"

LAYOUTS = {
    "semantic tags": f"""<html><head><title>T</title><style>p {{}}</style></head><body>
        <header><h1>The Daily Site</h1></header><nav><ul>{LINKS_HTML}</ul></nav>
        <article>{ARTICLE_HTML}</article><aside><p>{COMMENT_TEXT}</p></aside><footer>{COMMENT_TEXT}</footer>""",
    "class names": f"""<div id="cookieNotice"><p>{COMMENT_TEXT}</p></div><div class="page has-sidebar">
        <div class="post">{ARTICLE_HTML}</div><div class="left-sidebar"><p>{COMMENT_TEXT}</p></div></div>""",
    "no hints": f"<div><ul>{LINKS_HTML * 4}</ul></div><div>{ARTICLE_HTML}</div><div>Made in 2020.</div>",
    "long comments": f"""<main><article>{ARTICLE_HTML}</article><section id="comments">
        {f"<article><p>{COMMENT_TEXT}</p></article>" * 9}</section></main>""",
    "furniture inside": f"""<article><header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}</p>
        <div class="ad"><p>{COMMENT_TEXT}</p></div><p>No.<script>x = "</p>"</script><!-- a -->
        <span hidden>unseen</span></p><form><p>{COMMENT_TEXT}</p><input></form><p>{SECOND_PARAGRAPH}</p>
        <ul>{LINKS_HTML}</ul></article>""",
    "split in siblings": f"""<div><h1>Flood</h1><div class="part"><p>{FIRST_PARAGRAPH}</p><p>No.</p></div>
        <div><ul>{LINKS_HTML}</ul></div><div class="part"><p>{SECOND_PARAGRAPH}</p></div></div>""",
    "table": f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{ARTICLE_HTML}<td>Weather</table>",
    "wrapped in a form": f"<body><form><div class='menu'>Home</div><div>{ARTICLE_HTML}</div></form>",
    "line breaks": f"<div class=menu>Home</div><div>{'<br><br>'.join(EXPECTED_LINES)}</div>",
    "unclosed tags": f"<ARTICLE><h1>Flood<p><b>{FIRST_PARAGRAPH}<br><p>No.<p><i>{SECOND_PARAGRAPH}</article>Bye",
    "unnamed comments": f'<div class="k0">{ARTICLE_HTML}</div><div><h3>9 replies</h3>{COMMENT_WITH_AUTHOR_LINK * 9}</div>',
    "comments inside": f"<article>{ARTICLE_HTML}<section><h2>Views</h2><ol>{COMMENT_WITH_TIMESTAMP * 2}</ol></section>",
    "comments beside paragraphs": f"<div>{ARTICLE_HTML}{COMMENT_WITH_ATTRIBUTION * 3}</div>",
    "comments with replies": f"""<div>{ARTICLE_HTML}</div><div>{COMMENT_WITH_AUTHOR_LINK}
        <div class="k2 odd"><p>Jo, 2020-03-01</p><p>{COMMENT_TEXT}</p>{COMMENT_WITH_AUTHOR_LINK * 2}</div></div>""",
    "one marked comment": f'<div>{ARTICLE_HTML}<div itemprop="comment"><p>{COMMENT_TEXT}</p></div></div>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_main_text(LAYOUTS[layout]).split("\n") == EXPECTED_LINES


@pytest.mark.parametrize(
    ("part", "lines"),
    [
        (
            f"<section><h2><a href=x>2020-03-01</a></h2><p>{FIRST_PARAGRAPH}</section>",
            ["2020-03-01", FIRST_PARAGRAPH],
        ),
        (
            f"<blockquote><p>{FIRST_PARAGRAPH}<p><cite>Sam</cite></blockquote>",
            [FIRST_PARAGRAPH, "Sam"],
        ),
        (
            f"<table><tr><td>10:30<td>{FIRST_PARAGRAPH}<tr><td>10:30<td>{FIRST_PARAGRAPH}</table>",
            ["10:30", FIRST_PARAGRAPH] * 2,
        ),
        (
            f"<div><p>See <a href=x>the map</a>.<p>{FIRST_PARAGRAPH}</div>",
            ["See the map.", FIRST_PARAGRAPH],
        ),
        (
            f"<div><p>You will need:<p>{FIRST_PARAGRAPH}</div>",
            ["You will need:", FIRST_PARAGRAPH],
        ),
    ],
    ids=["sections", "quotations", "tables", "short sentences", "steps"],
)
def test_repeated_article_blocks_are_not_treated_as_comments(part, lines):
    assert (
        extract_main_text(f"<div>{ARTICLE_HTML}{part * 3}</div>").split("\n")
        == EXPECTED_LINES + lines * 3
    )


def test_keeps_comment_thread_when_it_is_main_content_or_mid_article():
    comment_lines = ["Alex wrote:", COMMENT_TEXT.strip()] * 2
    thread_only_html = (
        f"<article><h1>Flood</h1>{COMMENT_WITH_ATTRIBUTION * 2}</article>"
    )
    assert extract_main_text(thread_only_html).split("\n") == ["Flood", *comment_lines]
    quoted_html = f"<article><p>{FIRST_PARAGRAPH}</p><div>{COMMENT_WITH_ATTRIBUTION * 2}</div><p>{SECOND_PARAGRAPH}</p></article>"
    assert extract_main_text(quoted_html).split("\n") == [
        FIRST_PARAGRAPH,
        *comment_lines,
        SECOND_PARAGRAPH,
    ]


def test_decodes_entities_and_normalizes_whitespace():
    html = "<p> Fish &amp;\n\t<b>ch</b>ips&nbsp;&#8364;5 &lt;b&gt; &amp;lt; "
    html += "<a href=x>now</a> &am</p>"
    assert extract_main_text(html) == "Fish & chips €5 <b> &lt; now &am"
    assert (
        extract_main_text(f"&#{'0' * 5000}65;&#{'9' * 5000};")
        == "A\N{REPLACEMENT CHARACTER}"
    )


def test_prefers_candidate_with_more_commas_and_first_on_tie():
    no_commas = FIRST_PARAGRAPH.replace(",", " ")
    assert (
        extract_main_text(
            f"<article>{no_commas}</article><article>{FIRST_PARAGRAPH}</article>"
        )
        == FIRST_PARAGRAPH
    )
    assert extract_main_text("<article>One.</article><article>Two.</article>") == "One."


def test_handles_deep_nesting_and_long_pages():
    assert extract_main_text("<div>" * 20_000 + FIRST_PARAGRAPH) == FIRST_PARAGRAPH
    assert (
        extract_main_text(f"<p>{FIRST_PARAGRAPH}" * 20_000).split("\n")
        == [FIRST_PARAGRAPH] * 20_000
    )


HTML_FRAGMENTS = """< > <p> </p> <div> </div> <a href=x> </a> <![ ]]> <!-- --> <script> <li> <h1> </h2> <td>
    <tr> &#x110000; &#0; &#xD800; <article> <nav> <br/> <p/> text, "" <? </ <main> <! &#""".split()


@settings(max_examples=500)
@given(st.lists(st.sampled_from([*HTML_FRAGMENTS, " ", "9" * 5000]), max_size=25))
def test_malformed_html_yields_trimmed_lines(fragments):
    text = extract_main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<nav>Menu</nav>"),
        *[(4, "u", "<p>é🙂")] * 2,
    ]
    pages = spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")
    pages = pages.selectExpr("*", "'old' AS text", "'old' AS n_chars", "7 AS score")
    assert listed(extract_pages(pages)) == [
        (1, None, "", 0, 7),
        (2, "u", "", 0, 7),
        *[(4, "u", "é🙂", 2, 7)] * 2,
        (None, "u", "", 0, 7),
    ]
    assert listed(extract_pages(pages.limit(0))) == []
