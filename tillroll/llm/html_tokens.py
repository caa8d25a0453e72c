"""Tokenize a web page into tags and text runs, annotated with hints from the enclosing markup.

Hints are not used to filter tokens here; they are features that are weighted with others
downstream. Malformed markup is parsed leniently.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript)(?=[\s/>]).*?(?:</\1[^>]*(?:>|\Z)|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
           | [!?/][^>]*(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
NAMING_ATTRIBUTE = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I
)
HIDING_ATTRIBUTE = re.compile(
    r"""(?:^|\s)hidden(?:=|\s*/?$|\s+[\w-]+=)|display:\s*none""", re.I
)
# Classes such as "has-sidebar" or "tag-cookies" describe the content and do not mark boilerplate.
MODIFIER_CLASS = re.compile(r"""(?<![^\s"'])(?:has|with|no|is|tag|category)[-_]\S*""")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Eight digits already exceed the Unicode range, and Python rejects ints with thousands of digits.
LONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# HTML tags grouped by behaviour.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
TEXT_BLOCK_TAGS = set(
    "blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre table "
    "tbody td tfoot th thead tr ul".split()
)
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form iframe menu nav object select svg template "
    "video".split()
)
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements whose class or id is ignored because it describes the page or repeats a heading.
NAME_EXEMPT_TAGS = {"html", "body", "main", *HEADING_TAGS}

# Keywords in a class, id or role that indicate user comments, other boilerplate, boilerplate
# only when outside the article, and neutral layout (position or shape), respectively.
COMMENT_NAMES = set("comment comments disqus replies reply respond".split())
BOILERPLATE_NAMES = COMMENT_NAMES | set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs complementary consent contentinfo cookie cookies copyright footer gdpr menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related share sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
HEADER_NAMES = {"header", "masthead", "topbar"}
LAYOUT_NAMES = set(
    "area article articles bar block body bottom box button buttons container content entry form "
    "global icons inline inner item items left links list main meta outer page panel post posts "
    "primary reader right section signup site slot stories text thread top unit user wrap "
    "wrapper".split()
)

# Token location: inside the page's article or main element, outside it, or on a page without one.
MARKED = "marked"
BESIDE = "beside"
UNMARKED = "unmarked"
# An enclosing element is explicitly boilerplate, or has a boilerplate keyword in a longer name.
CALLED_FURNITURE = "called furniture"
PARTLY_FURNITURE = "partly furniture"
WORDS = "#words"


class Token(NamedTuple):
    """A tag (`kind` is its name, with a leading slash if closing) or text run (`kind` is `WORDS`).

    Tokens with the same `block` number belong to one paragraph, whose tag name is `parent`.
    """

    kind: str
    text: str
    block: int
    parent: str
    in_link: bool
    place: str
    hints: frozenset[str]


@dataclass(eq=False, slots=True)
class _Element:
    """A DOM node. `holds` lists its subtree's landmark and h1/h2 tags; `size` is its text length.

    `has_begun` is set on an article after its first paragraph, and on the root after any article's.
    """

    name: str
    parent: "_Element | None"
    block_name: str = ""
    names: tuple[frozenset[str], ...] = ()
    is_hidden: bool = False
    in_link: bool = False
    in_code: bool = False
    holds: frozenset[str] = frozenset()
    size: int = 0
    article: "_Element | None" = None
    has_begun: bool = False
    place: str = UNMARKED
    hints: frozenset[str] = frozenset()


def _build_element(name: str, attributes: str, parent: _Element) -> _Element:
    element = _Element(name, parent, parent.block_name if name in INLINE_TAGS else name)
    element.in_link = parent.in_link or name == "a"
    element.in_code = parent.in_code or name in ("code", "pre")
    if name in ("article", "main", "h1", "h2"):
        element.holds = frozenset([name])
    if attributes and name not in NAME_EXEMPT_TAGS and not element.in_code:
        attr_values = MODIFIER_CLASS.sub(
            "", " ".join(NAMING_ATTRIBUTE.findall(attributes))
        ).split()
        element.names = tuple(
            frozenset(map(str.lower, NAME_PART.findall(value))) for value in attr_values
        )
        element.is_hidden = bool(HIDING_ATTRIBUTE.search(attributes))
    return element


def _decode_entities(text: str) -> str:
    return html.unescape(LONG_NUMBER.sub(r"&#\1", text)) if "&" in text else text


def _parse(page: str) -> tuple[list[_Element], list[tuple[_Element, str, str]]]:
    """Return the elements, parents first, and an (element, kind, text) event per token."""
    current = _Element("", None)
    elements = [current]
    events = []
    open_counts = Counter()
    offset = 0

    def add_text(text: str) -> None:
        current.size += len(text.strip())
        events.append((current, WORDS, _decode_entities(text)))

    def close_element(name: str) -> _Element:
        """Close the innermost element with this name, along with its open descendants."""
        element = current
        while True:
            open_counts[element.name] -= 1
            if element.name == name:
                return element
            element = element.parent

    for match in MARKUP.finditer(page):
        if match.start() > offset:
            add_text(page[offset : match.start()])
        offset = match.end()
        _, slash, name, attributes = match.groups()
        if not name:
            continue
        name = name.lower()
        if slash:
            closed = close_element(name) if open_counts[name] else None
            events.append((closed or current, f"/{name}", ""))
            current = closed.parent if closed else current
            continue
        if open_counts["p"] and name not in INLINE_TAGS and name not in VOID_TAGS:
            current = close_element("p").parent
        if name == current.name and name in ("a", "li", "td"):
            current = close_element(name).parent
        elements.append(element := _build_element(name, attributes, current))
        events.append((element, name, ""))
        if name not in VOID_TAGS and not (attributes.endswith("/") and name != "a"):
            current = element
            open_counts[name] += 1
    if offset < len(page):
        add_text(page[offset:])
    return elements, events


def _wraps_page(element: _Element, root: _Element) -> bool:
    """Return whether an element wraps the page's main content, even if named like boilerplate."""
    if element.name not in ("article", "div", "form", "section"):
        return False
    if "main" in element.holds or {"article", "h1"} <= element.holds:
        return True
    is_comment_section = any(parts & COMMENT_NAMES for parts in element.names)
    primary_tag = next(
        (name for name in ("article", "h2", "h1") if name in root.holds), None
    )
    has_primary_tag = "h1" in element.holds or (
        primary_tag in element.holds and not is_comment_section
    )
    return has_primary_tag and 2 * element.size > root.size and not root.has_begun


def _get_element_hints(element: _Element) -> set[str]:
    article = element.parent.article
    boilerplate_names = (
        BOILERPLATE_NAMES if article else BOILERPLATE_NAMES | HEADER_NAMES
    )
    hints = {f"named {part}" for parts in element.names for part in parts}
    for parts in filter(boilerplate_names.intersection, element.names):
        hints.add(
            PARTLY_FURNITURE
            if parts - boilerplate_names - LAYOUT_NAMES
            else CALLED_FURNITURE
        )
    # A nested article that follows paragraphs of its enclosing article is treated as a comment.
    is_comment = element.name == "article" and article and article.has_begun
    is_site_header = element.name == "header" and not article
    if (
        element.name in BOILERPLATE_TAGS
        or element.is_hidden
        or is_comment
        or is_site_header
    ):
        hints.add(CALLED_FURNITURE)
    return hints


def _add_hints(elements: list[_Element]) -> None:
    root, *descendants = elements
    for element in reversed(descendants):
        element.parent.size += element.size
        if element.holds:
            element.parent.holds |= element.holds
    for element in descendants:
        parent = element.parent
        element.hints = parent.hints
        element.article = (
            element if element.name in ("article", "main") else parent.article
        )
        is_text_tag = element.name in INLINE_TAGS or element.name in TEXT_BLOCK_TAGS
        if element.names or element.is_hidden or not is_text_tag:
            if (element_hints := _get_element_hints(element)) and not _wraps_page(
                element, root
            ):
                element.hints = (
                    parent.hints & {CALLED_FURNITURE, PARTLY_FURNITURE} | element_hints
                )
        if (
            element.name == "p"
            and parent.article
            and CALLED_FURNITURE not in element.hints
        ):
            root.has_begun = True
            parent.article.has_begun = parent.article.name == "article"
    if content_elements := _find_content_elements(descendants):
        root.place = BESIDE
        for element in descendants:
            element.place = (
                MARKED if element in content_elements else element.parent.place
            )


def _find_content_elements(elements: list[_Element]) -> set[_Element]:
    """Return the `article` elements, falling back to `main`, unless they are only teasers."""
    content = [element for element in elements if CALLED_FURNITURE not in element.hints]
    articles = {element for element in content if element.name == "article"}
    main_elements = {element for element in content if element.name == "main"}
    paragraph_chars = sum(element.size for element in content if element.name == "p")
    for candidates in (articles, main_elements):
        if any("h1" in candidate.holds for candidate in candidates):
            return candidates
        if any(4 * candidate.size >= paragraph_chars for candidate in candidates):
            # No candidate contains an h1, so use the closest preceding one as the title.
            preceding = takewhile(lambda element: element not in candidates, content)
            return candidates.union(
                [element for element in preceding if element.name == "h1"][-1:]
            )
    return set()


def tokenize(page: str) -> list[Token]:
    """Return the page's tokens in document order."""
    elements, events = _parse(page)
    _add_hints(elements)
    tokens, block = [], 0
    for element, kind, text in events:
        block += kind != WORDS and kind.lstrip("/") not in INLINE_TAGS
        tokens.append(
            Token(
                kind,
                text,
                block,
                element.block_name,
                element.in_link,
                element.place,
                element.hints,
            )
        )
    return tokens
