"""Tests for HTML extraction. All test pages are synthetic and are not in the training set for the default weights."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import prose, with_conflicting_columns
from txrisk.llm.html_examples import build_labelled_pages
from txrisk.llm.html_extraction import (
    find_max_subarray,
    default_weights,
    extract_main_text,
    fit_weights,
    extract_page_text,
)
from txrisk.llm.html_tokens import tokenize_page
from txrisk.sources.tables import create_local_table

WEIGHTS = default_weights()
BLOCKS = ["Title", prose(1, 60), prose(2, 3), prose(3, 45), "End."]
PAGE_PARTS = {
    "title": "<h1>Title</h1>",
    "body": "\n".join(f"<p>{block}</p>" for block in BLOCKS[1:]),
    "div_body": "".join(f"<div>{block}</div>" for block in BLOCKS[1:]),
    "first_half": f"<p>{BLOCKS[1]}<p>{BLOCKS[2]}",
    "second_half": f"<p>{BLOCKS[3]}<p>{BLOCKS[4]}",
    "menu": "<ul>"
    + "".join(f'<li><a href="/{i}">{prose(i, 3)}</a>' for i in range(12))
    + "</ul>",
    "note": prose(4, 25),
    "talk": "".join(
        f"<div><span>{prose(i, 2)}</span><p>{prose(i, 50)}</p></div>"
        for i in range(10, 14)
    ),
}
FUZZ_FRAGMENTS = [
    *'<>/"=& a',
    *"<p> </p> <nav> <main> <h1> <li> <form> </div> <article> <!-- <br>".split(),
]
FUZZ_FRAGMENTS += "<div> <h2> </h2> Comments <script> <pre>".split() + ["<a href=x>"]
LAYOUTS = {
    "semantic": "<header><h1>Site</h1></header><nav>{menu}</nav><article>{title}{body}</article><aside>{talk}</aside>",
    "furniture inside": '<article><header>{title}</header>{first_half}<div class="adSlot">{note}</div>'
    "<form><p>{note}</p></form>{second_half}<section id=comments>{talk}</section><footer>{note}</footer></article>",
    "comments as articles": "<main><article>{title}{body}</article><div class='comment-list'><article>{talk}{talk}"
    "</article></div></main>",
    "named by classes": '<div class="cookie-bar">{note}</div><div id="content"><div class="post has-comments">{title}'
    '<div class="post-body">{body}</div></div><div class="x">{talk}</div></div>',
    "meaningless classes": '<div class="c1">{menu}</div><div class="c2">{note}</div><div class="c3">{title}{body}</div>'
    '<div class="c4">{talk}</div><div class="c5"><p>{note}</p></div>',
    "title apart": "<div>{menu}</div><div><div>{title}</div><div>{body}</div></div><div>{note}</div>",
    "lesser title apart": "<div>{menu}</div><div><h2>Title</h2><div>{body}</div><h3>Replies</h3></div>",
    "names run together": "<div id=topnav>{note}</div><div>{title}{first_half}<p class=adbox>{note}{second_half}"
    "<div class=usercomments>{talk}{talk}</div></div><p class=cookiebar>{note}",
    "wrapper without a headline": "<div class='sidebar-right'><article><h2>Title</h2>{body}</article>{talk}</div>",
    "paragraphs as divs": "<div>{menu}</div><div>{title}{div_body}</div><div>{note}</div>",
    "sections": "<div>{menu}</div><div>{title}<section>{first_half}</section><section>{second_half}</section></div>",
    "table": "<table><tr><td>{menu}<td>{title}{body}<td><p>{note}</table><p>{note}",
    "all in a form": "<form><div>{menu}</div><div class='with-rail sidebar-layout'>"
    "<div>{title}{body}</div></div></form>",
    "links at the end": "<ARTICLE>{title}{body}{menu}</ARTICLE>",
    "no containers": "{menu}{title}{body}{menu}",
    "thread known by its heading": "<div>{title}{body}</div><div><h3>Comments (8)</h3>{talk}{talk}{talk}</div>",
    "thread of articles": "<main><article>{title}{body}</article><section><h2>Kommentare</h2><article>{talk}</article>"
    "<article>{talk}</article></section></main>",
    "thread without a box": "<article>{title}{body}<h2>4 Responses</h2><h3>First</h3>{talk}<p>{note}</article>",
    "captioned advert": "<article>{title}{first_half}<div><span>Advertisement</span><p>{note}</div>{second_half}",
    "annotated boxes": "<article>{title}{first_half}<div aria-label=Advertisement>{note}</div><div data-ad-slot=1>"
    "{note}</div><div itemprop=comment>{talk}</div><p aria-hidden=true>{note}{second_half}</article>",
    "menus inside": "<article>{title}<div>{menu}</div>{first_half}<div><h3>Related posts</h3>{menu}</div>{second_half}",
    "loose controls": "<article>{title}{first_half}<p><label>{note}<input></label><noframes>{note}</noframes>"
    "{second_half}</article>",
    "odd scripts": "<article>{title}<script data-if='a<b'>{note}</script>{first_half}<script src=/a/>{note}</script x>"
    "<script src='b'/>{second_half}</article>",
    "article named after its thread": "<article class='post comments-open'>{title}{body}</article><div>{talk}</div>",
    "hidden parts": "<article>{title}<p hidden>{note}</p><div style='display: none'>{note}</div>{body}<!-- <p>{note}",
}


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_max_subarray_matches_brute_force(scores):
    start, end = find_max_subarray(scores)
    assert sum(scores[start:end]) == max(
        sum(scores[a:b]) for b in range(len(scores) + 1) for a in range(b + 1)
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = '<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>x="</p><p>no"</script></head><body>'
    html = head + LAYOUTS[layout].format(**PAGE_PARTS)
    assert extract_page_text(html, WEIGHTS).split("\n\n") == BLOCKS
    scores = [(token, WEIGHTS.score(token)) for token in tokenize_page(html)]
    assert all(
        score < 0 if token.kind.startswith("<") else score > 0 or not token.words
        for token, score in scores
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<pre><code>x = 1 <span class='hljs-comment'># one</span></code></pre>",
            "x = 1 # one",
        ),
        (
            "<div><p><b>Comments</b> are welcome.<p>Write soon.</div>",
            "Comments are welcome.\n\nWrite soon.",
        ),
        (
            "<div><h1>Comments</h1><p>How to write them.</div>",
            "Comments\n\nHow to write them.",
        ),
        (
            "<article><p>Before it.<h2>Sponsored</h2><p>Buy.<h2>Next</h2><p>After it.",
            "Before it.\n\nNext\n\nAfter it.",
        ),
        (
            "<p> caf&eacute;\n &amp;lt; &#x1F600;&#65; &lt;b&gt; </p>",
            "café &lt; \N{GRINNING FACE}A <b>",
        ),
        (
            "<p>un<b>bro</b>ken<br>line <a title='a > b' href=x>link</a>, 1 < 2",
            "unbroken line link, 1 < 2",
        ),
        (
            "<p>a <span class=ad>buy</span>b<svg><path/><text>c</text></svg> d</p>",
            "a b d",
        ),
        (
            "<p>&#" + "9" * 5000 + "; &#0000000000065;</p>",
            "\N{REPLACEMENT CHARACTER} A",
        ),
        ("no markup at all", "no markup at all"),
        ("<nav><p>only furniture</p></nav><script>never closed <p>", ""),
    ],
)
def test_decodes_and_normalizes_text(html, text):
    assert extract_page_text(html, WEIGHTS) == text


@settings(max_examples=300)
@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert all(
        block == " ".join(block.split())
        for block in extract_page_text("".join(fragments), WEIGHTS).split("\n\n")
    )


def test_handles_edge_case_rows_and_very_long_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        ("<p>\N{GRINNING FACE} twice</p>", "\N{GRINNING FACE} twice"),
        ("<p>\N{GRINNING FACE} twice</p>", "\N{GRINNING FACE} twice"),
        (
            "<article>" + "<p><b>some words" * 30_000,
            "\n\n".join(["some words"] * 30_000),
        ),
        ("<div>" * 60_000 + "deep" + "</i>" * 60_000 + '<a b="' * 60_000, "deep"),
    ]
    pages_df = create_local_table(
        spark, [(None, html) for html, _ in cases], "page_id long, html string"
    )
    extracted = extract_main_text(
        with_conflicting_columns(pages_df, "text", "n_chars")
    ).collect()
    assert [(row.text, row.n_chars) for row in extracted] == [
        (text, len(text)) for _, text in cases
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_fit_weights_learns_from_labelled_pages(spark):
    schema = "html string, text string"
    assert (
        fit_weights(
            create_local_table(spark, [*build_labelled_pages(), (None, None)], schema)
        )
        == WEIGHTS
    )

    html = "<article>{title}{body}</article><div><p>{note}</p></div>".format(
        **PAGE_PARTS
    )
    text_with_note = "\n\n".join([*BLOCKS, PAGE_PARTS["note"]])
    assert extract_page_text(html, WEIGHTS) != text_with_note
    assert (
        extract_page_text(
            html,
            fit_weights(
                create_local_table(spark, [(html, text_with_note)] * 3, schema)
            ),
        )
        == text_with_note
    )
