"""Synthetic pages in common layouts, labelled with their main text and used to fit the default extraction weights."""

from itertools import product

_TITLE = "The river trail opens again"
_SENTENCE = (
    "The path follows the water for three miles before it climbs into the old woods."
)
_PARAGRAPH = " ".join([_SENTENCE] * 3)
_USER_COMMENT = "We walked there last spring and would gladly go again, though the car park fills up early."

# Article bodies as (HTML, expected text blocks) pairs.
_BODIES = (
    (f"<p>{_PARAGRAPH}</p>" * 4 + "<p>Enjoy.</p>", [_PARAGRAPH] * 4 + ["Enjoy."]),
    (
        f"<p><b>{_PARAGRAPH}<br><p>{_PARAGRAPH}<br>{_SENTENCE}</p>",
        [_PARAGRAPH, f"{_PARAGRAPH} {_SENTENCE}"],
    ),
    (
        f'<p>{_PARAGRAPH} See <a href="/map">the map</a> <em>first</em>.</p><div class="ad">Buy boots</div>'
        f"<h2>What to bring</h2><p>{_PARAGRAPH}</p><ul><li>Water</li><li>A warm coat</li></ul>",
        [
            f"{_PARAGRAPH} See the map first.",
            "What to bring",
            _PARAGRAPH,
            "Water",
            "A warm coat",
        ],
    ),
    (
        f'<p>{_PARAGRAPH}</p><div><img src="bridge.jpg"></div><blockquote><p>{_SENTENCE}</p></blockquote>'
        f"<table><tr><td>Length</td><td>Five miles</td></tr></table><p><span>{_PARAGRAPH}</span></p>",
        [_PARAGRAPH, _SENTENCE, "Length", "Five miles", _PARAGRAPH],
    ),
)

_PAGE_PARTS = {
    "title": f"<h1>{_TITLE}</h1>",
    "links": "<ul>" + '<li><a href="/more">More walks nearby</a></li>' * 4 + "</ul>",
    "chatter": f"<div><b>A reader</b><p>{_USER_COMMENT}</p></div>" * 2,
    "small_print": "<div><p>Printed by the walking club. Ask before you copy.</p></div>",
}

_LAYOUTS = (
    "<header>Walks</header><nav>{links}</nav><article>{title}{body}</article><footer>{small_print}</footer>",
    "<div>{links}</div>{small_print}<main><article>{title}{body}</article>{chatter}</main><div>{chatter}</div>",
    '<article><header>{title}</header><div class="share">{links}</div><div>{body}</div>{links}</article>{chatter}',
    '<div id="top">{links}</div><div class="post">{title}{body}{links}</div><div>{chatter}</div>{small_print}',
    '<div>{links}</div><div>{title}<div class="entry-content">{body}</div></div><div>{chatter}</div>{small_print}',
    '<div class="a">{links}</div><div class="b">{title}{body}</div><div class="c">{chatter}</div>{small_print}',
    "<div>{links}</div>{small_print}<div>{title}<div>{body}{links}</div></div><div>{chatter}</div>{small_print}",
    "<table><tr><td>{links}</td><td>{title}{body}</td><td>{chatter}</td></tr></table>{small_print}",
    "<div>Walks</div>{links}<hr>{title}{body}<hr>{links}<div><small>Printed by the club</small></div>",
)


def build_labelled_pages() -> list[tuple[str, str]]:
    """Return an (HTML, main text) pair for every combination of layout and body."""
    return [
        (
            f"<html><body>{layout.format(body=body, **_PAGE_PARTS)}</body></html>",
            "\n\n".join([_TITLE, *blocks]),
        )
        for layout, (body, blocks) in product(_LAYOUTS, _BODIES)
    ]
