"""Tokenize a web page into tags and text runs, each with the features used to weight it.

Malformed markup is handled as browsers handle it, in time linear in the page size. Scripts and styles are skipped. Each
element identified as boilerplate (a menu, an advert, a form, reader comments) by its tag, attributes or caption is
collapsed to a single tag.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import pairwise
from typing import NamedTuple

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title|textarea|iframe|noembed|noframes)(?=[\s>]){_ATTRIBUTE_LIST_PATTERN}(?<!["'\s]/)>
        .*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
      | <[!?][^>]*+>?
      | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTE_LIST_PATTERN})>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Decimal character references this long can exceed both the Unicode range and the digit limit of `int`.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure header hgroup hr li ol p pre section summary ul".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "article aside body center details dialog div fieldset footer form html legend main menu nav table tbody td tfoot "
    "th thead tr".split()
)
_CAPTION_TAGS = HEADING_TAGS - {"h1"} | {"p", "div", "header"}

# Maps a start tag to the open block tags that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer label menu nav noscript object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORD_PATTERN = re.compile(
    r"""ads?(?:box|block|bygoogle|sense|slot|space|unit)? | (?:main|top|site|side|sub)?(?:nav|menu)(?:bar|links)?
      | [a-z]{0,12}(?:advert|breadcrumb|comment(?!ary)|consent|cookie|footer|navigat|newsletter|sidebar|sponsor)[a-z]*
      | alert | announcement | aside | banner | copyright | crumbs | disclaimer | discussion | disqus | foot | gdpr
      | login | modal | notices? | notification | overlay | pager | pagination | paywall | popup | promo(?:tion)? | rail
      | recommended | related | repl(?:y|ies) | respond | responses | shar(?:e|ing) | side | signup | social
      | subscri(?:be|ption) | teaser | toolbar | trending | widgets?""",
    re.VERBOSE,
)

# Captions of adverts, comment threads and related-page lists, in English, German, French and Spanish.
BOILERPLATE_CAPTION_PATTERN = re.compile(
    r"""(?: advertisements? | sponsored(?:\ content|\ links?)? | anzeige | werbung | publicité | publicidad
          | (?:[0-9]+\ )?(?:readers?'?\ |user\ )?(?:comments|kommentare|commentaires|comentarios|replies)
          | [0-9]+\ (?:comment|reply|responses?) | (?:add|leave|post)\ a\ (?:comment|reply)
          | (?:more|popular|recent|related)\ (?:articles|posts|stories) | you\ (?:may|might)\ also\ like | share\ this
        )(?:\ ?\([0-9]+\))?:?""",
    re.IGNORECASE | re.VERBOSE,
)
HEADER_WORDS = frozenset("header masthead topbar".split())
CONTENT_WORDS = frozenset("article content entry main post story".split())

# Prefixes of CSS classes that describe an element's contents or topic rather than its role.
_DESCRIPTIVE_CLASS_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

_BYLINE_WORDS = 4

# A div with at least this many links and no other text is treated as a menu.
_MENU_LINKS = 3


class Token(NamedTuple):
    """A tag or text run. `zone` is its location relative to the likely article, and `kind` is its tag or text type."""

    zone: str
    kind: str
    words: int
    text: str
    ends_block: bool


@dataclass(eq=False)
class _Element:
    name: str
    parent: "_Element | None" = None
    classes: str = ""
    role: str = ""
    link: bool = False
    code: bool = False
    links: int = 0
    words: int = 0
    link_words: int = 0
    prose: float = 0.0
    headline: bool = False
    holds_main: bool = False
    holds_marked: bool = False
    hidden: bool = False
    zone: str = ""
    block: "_Element | None" = None
    container: "_Element | None" = None
    marked: "_Element | None" = None


# (tag name, owning element, text). Text events have None as the tag name, and tag events have empty text.
_ParseEvent = tuple[str | None, _Element, str]


def tokenize_page(html: str) -> list[Token]:
    elements, events = _parse_html(html)
    _flag_boilerplate_by_caption(elements, events)
    _hide_boilerplate(elements)
    _assign_zones(elements, events)
    tokens = []
    for tag, element, text in events:
        if element.hidden:
            if (
                tag == element.name
                and not element.parent.hidden
                and not (tokens and tokens[-1].kind == "<furniture>")
            ):
                tokens.append(Token(element.parent.zone, "<furniture>", 0, "", False))
            if tag in BLOCK_TAGS:
                tokens[-1] = tokens[-1]._replace(ends_block=True)
            continue
        block = element.block
        is_link_heavy = block.link_words > 4 * block.words and block.name != "h1"
        if tag:
            kind = (
                "<links>"
                if is_link_heavy
                else f"<{tag}>" if tag in BLOCK_TAGS else "<inline>"
            )
            tokens.append(
                Token(element.zone, kind, 0, " " * (tag == "br"), tag in BLOCK_TAGS)
            )
        else:
            kind = (
                "links"
                if is_link_heavy
                else "heading" if block.name in HEADING_TAGS else "prose"
            )
            tokens.append(Token(element.zone, kind, len(text.split()), text, False))
    _extend_zone_to_heading(tokens)
    return tokens


def _parse_html(html: str) -> tuple[list[_Element], list[_ParseEvent]]:
    """Return the elements in document order, with word counts for their direct text, and the tag and text events."""
    root = _Element("html")
    root.block = root.container = root
    elements = [root]
    events = []
    stack = [root]
    open_tag_counts = Counter()
    position = 0

    def add_text(raw: str) -> None:
        text, element = (
            unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw)) if "&" in raw else raw
        ), stack[-1]
        events.append((None, element, text))
        if element.link:
            element.link_words += len(text.split())
        else:
            element.words += len(text.split())

    def close_element(name: str) -> None:
        while open_tag_counts[name]:
            element = stack.pop()
            open_tag_counts[element.name] -= 1
            if element.name == name or element.name in BLOCK_TAGS:
                events.append((element.name, element, ""))
            if element.name == name:
                return

    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            add_text(html[position : match.start()])
        position, name = match.end(), (match["name"] or "").lower()
        if (
            name in VOID_TAGS
            or match["closing"]
            and name == "p"
            and not open_tag_counts[name]
        ):
            events.append((name, stack[-1], ""))
        elif match["closing"]:
            close_element(name)
        elif name:
            if name in BLOCK_TAGS and stack[-1].block.name == "p":
                close_element("p")
            if stack[-1].block.name in _IMPLIED_END_TAGS.get(name, ()):
                close_element(stack[-1].block.name)
            elements.append(_create_element(name, match["attributes"], stack[-1]))
            events.append((name, elements[-1], ""))
            if (
                not match["attributes"].endswith(('"/', "'/", " /"))
                and match["attributes"] != "/"
            ):
                stack.append(elements[-1])
                open_tag_counts[name] += 1
    add_text(html[position:])
    return elements, events


def _create_element(name: str, attribute_text: str, parent: _Element) -> _Element:
    attributes = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    # Inside a code block, span classes such as "comment" are for syntax highlighting and do not indicate boilerplate.
    role = "" if parent.code and name == "span" else _classify_element(name, attributes)
    element = _Element(name, parent, attributes.get("class", ""), role)
    element.links = int(name == "a" and "href" in attributes)
    element.link, element.code = (
        parent.link or element.links > 0,
        parent.code or name in ("pre", "code"),
    )
    element.headline, element.holds_main = name == "h1", name == "main"
    element.block = element if name in BLOCK_TAGS else parent.block
    element.holds_marked = element.role in ("article", "content")
    is_container = (
        name in BLOCK_TAGS and name not in PARAGRAPH_TAGS or element.holds_marked
    )
    element.container = element if is_container else parent.container
    element.marked = element if element.holds_marked else parent.marked
    return element


def _classify_element(name: str, attributes: dict[str, str]) -> str:
    """Return the role implied by the tag and attributes. A `suspect` is boilerplate unless it wraps the article."""
    if name in ("html", "body"):
        return ""
    is_invisible = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    if (
        name in BOILERPLATE_TAGS
        or attributes.get("role") in BOILERPLATE_ROLES
        or is_invisible
    ):
        return "furniture"
    # Ignore heading ids: they repeat the heading text, which can contain any word.
    identifiers = attributes.get("class", "").split() + [attributes.get("id", "")] * (
        name not in HEADING_TAGS
    )
    identifier_text = " ".join(
        entry
        for entry in identifiers
        if not entry.startswith(_DESCRIPTIVE_CLASS_PREFIXES)
    )
    words = {word.lower() for word in _NAME_WORD_PATTERN.findall(identifier_text)}
    if (
        name == "form"
        or any(map(BOILERPLATE_WORD_PATTERN.fullmatch, words))
        or name in BLOCK_TAGS
        and _has_non_content_attributes(attributes)
    ):
        return "suspect"
    if name == "header" or words & HEADER_WORDS:
        return "" if words & CONTENT_WORDS - {"main"} else "header"
    if name == "article":
        return "article"
    is_main = (
        name == "main"
        or attributes.get("role") == "main"
        or attributes.get("itemprop") == "articleBody"
    )
    return (
        "content"
        if is_main or name in ("div", "section", "td") and words & CONTENT_WORDS
        else ""
    )


def _has_non_content_attributes(attributes: dict[str, str]) -> bool:
    """Return whether ARIA, microdata or advert attributes mark a block as not part of the article."""
    return bool(attributes) and bool(
        attributes.get("aria-hidden") == "true"
        or BOILERPLATE_CAPTION_PATTERN.fullmatch(attributes.get("aria-label", ""))
        or attributes.get("itemprop") == "comment"
        or any(f"{key}-".startswith("data-ad-") for key in attributes)
    )


def _flag_boilerplate_by_caption(
    elements: list[_Element], events: list[_ParseEvent]
) -> None:
    """Flag containers that start with a caption such as "3 comments". A heading caption also flags its section."""
    text_nodes = [
        (element, stripped)
        for tag, element, text in events
        if not tag and (stripped := text.strip())
    ]
    seen_containers = {None}
    captions = set()
    previous_block = None
    for (element, stripped), (next_element, _) in pairwise(
        [*text_nodes, (_Element(""), "")]
    ):
        block = element.block
        container = element.container
        is_standalone = (
            previous_block is not block is not next_element.block and not element.link
        )
        if (
            is_standalone
            and block.name in _CAPTION_TAGS
            and BOILERPLATE_CAPTION_PATTERN.fullmatch(stripped)
        ):
            captions.add(block)
            if (
                container not in seen_containers
                and container.name in ("div", "section")
                and not container.role
            ):
                container.role = "suspect"
        previous_block = block
        while container not in seen_containers:
            seen_containers.add(container)
            container = container.parent

    section_headings: dict[_Element, _Element] = {}
    for element in elements if captions else ():
        heading = section_headings.get(element.parent)
        if element.name in HEADING_TAGS and (
            heading not in captions or element.name <= heading.name
        ):
            heading = section_headings[element.parent] = element
        if (element in captions or heading in captions) and element.role != "furniture":
            element.role = "suspect"


def _hide_boilerplate(elements: list[_Element]) -> None:
    """Mark boilerplate elements and their descendants as hidden, and aggregate visible word counts up the tree."""
    root, *descendants = elements
    for element in reversed(descendants):
        element.hidden = (
            element.role in ("furniture", "suspect")
            or element.role == "header"
            and not element.marked
        )
        if (
            element.name == "div"
            and element.links >= _MENU_LINKS
            and not (element.words or element.headline)
        ):
            element.hidden = True
        element.hidden &= not element.holds_main
        element.parent.holds_main |= element.holds_main
        if not element.hidden:
            _add_counts_to_parent(element.parent, element)

    # Some sites put the whole page in a form, or name the article's wrapper after the sidebar next to it.
    has_article = root.holds_marked or root.headline
    suspects = [
        element
        for element in descendants
        if element.hidden and element.role == "suspect"
    ]
    candidates = [
        element
        for element in suspects
        if element.headline or element.holds_marked and not has_article
    ]
    wrapper = max(candidates, key=lambda element: element.words, default=None)
    if wrapper and (
        wrapper.words > 2 * root.words or wrapper.name == "article" and not has_article
    ):
        element = wrapper
        while element.parent:
            element.hidden, element = False, element.parent
            _add_counts_to_parent(element, wrapper)
    for element in descendants:
        element.hidden |= element.parent.hidden


def _add_counts_to_parent(parent: _Element, child: _Element) -> None:
    parent.links += child.links
    parent.words += child.words
    parent.link_words += child.link_words
    parent.headline |= child.headline
    parent.holds_marked |= child.holds_marked


def _assign_zones(elements: list[_Element], events: list[_ParseEvent]) -> None:
    """Locate the article around the element with the highest prose score, and assign zones inside and outside it."""
    for tag, element, text in events:
        if not (tag or element.hidden or element.link):
            element.container.prose += len(text.strip())
            if element.container.parent:
                element.container.parent.container.prose += 0.45 * len(text.strip())

    def score_element(element: _Element) -> float:
        has_title = (
            element.headline or element.parent is not None and element.parent.headline
        )
        weight = (
            1 if not element.marked else 6 if element.marked.name == "article" else 3
        )
        return (
            element.prose
            * weight
            * (
                1
                if element.name in ("html", "body")
                else 1 + element.headline + has_title
            )
        )

    best_element = max(elements, key=score_element)
    marked_ancestors, element = [], best_element.marked
    while element:
        marked_ancestors.append(element)
        element = element.parent.marked
    article = max(
        marked_ancestors,
        key=lambda element: (element.role == "article", element.headline),
        default=best_element,
    )
    inside_zone, outside_zone = (
        ("marked", "beyond") if marked_ancestors else ("guessed", "near")
    )
    if article.name in ("html", "body"):
        inside_zone = "open"
    for element in elements:
        is_matching_sibling = (
            element.parent is article.parent
            and element.classes == article.classes != ""
            and element.name == article.name
        )
        element.zone = (
            inside_zone
            if element is article or is_matching_sibling
            else element.parent.zone if element.parent else outside_zone
        )


def _extend_zone_to_heading(tokens: list[Token]) -> None:
    """If the likely article starts without a heading, extend its zone back to a heading just before it."""
    text_indices = [index for index, token in enumerate(tokens) if token.words]
    start = next(
        (
            position
            for position, index in enumerate(text_indices)
            if tokens[index].zone in ("marked", "guessed")
        ),
        0,
    )
    gap_words = 0
    for index in reversed(
        text_indices[:start]
        if start and tokens[text_indices[start]].kind != "heading"
        else []
    ):
        if tokens[index].kind == "heading":
            zone = tokens[text_indices[start]].zone
            tokens[index : text_indices[start]] = [
                token._replace(zone=zone)
                for token in tokens[index : text_indices[start]]
            ]
        gap_words += tokens[index].words
        if tokens[index].kind != "prose" or gap_words > _BYLINE_WORDS:
            return
