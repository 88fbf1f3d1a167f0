"""Split an HTML page into text blocks annotated with features from the markup.

The parser tolerates missing and unmatched end tags as browsers do, and runs in linear time on any
input.
"""

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

# Tags grouped by how they affect text extraction. All other tags are treated as inline.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol "
    "p pre section summary table tbody td tfoot th thead tr ul".split()
)
_BREAK_TAGS = frozenset({"br", "hr"})
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_RAW_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that are implicitly closed by the next start tag in the same group.
_IMPLICIT_CLOSE_GROUPS = {
    "li": "li",
    "dd": "dd",
    "dt": "dd",
    "td": "td",
    "th": "td",
    "tr": "tr",
}

# Tags, roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts alert alertdialog banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog "
    "discussion disqus foot footer gdpr masthead menu modal nav navbar navigation newsletter "
    "notice notices notification overlay pager pagination popup promo related replies reply "
    "respond responses search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
# Keywords that identify an article header, and class/id prefixes that only describe page state.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_STATE_WORDS = frozenset("category has is no tag with".split())

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*>?
          | (/?)([a-zA-Z][^\s/>]*) ([^>=]*(?:=(?:\s*"[^"]*"|\s*'[^']*')?[^>=]*)*) >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{8})[0-9]*")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Block(NamedTuple):
    """A paragraph, heading, table cell or other text between two block-level tags."""

    text: str
    path: int  # hash of the enclosing tags and their names, shared by a container's paragraphs
    reach: int  # index of the last block in that container
    heading: int  # heading level, or 0 if not a heading
    article: int  # id of the enclosing <article> element, or 0 if there is none
    in_main: bool
    furniture: bool
    mostly_links: bool


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: "_Element | None"
    box: "_Element | None" = None  # nearest block-level element, which may be this one
    container: "_Element | None" = (
        None  # like box, but excluding paragraphs and headings
    )
    path: int = 0
    article: int = 0
    in_main: bool = False
    unread: bool = False
    linked: bool = False
    marked: bool = False
    furniture: bool = False
    has_title: bool = False
    chars: int = 0
    last_block: int = -1


def split_blocks(page: str) -> list[Block]:
    """Return a page's blocks in order, with entities decoded and whitespace collapsed."""
    elements = [_Element("", None)]
    elements[0].box = elements[0].container = elements[0]
    raw_blocks = [
        (text, group)
        for group in _fragments_by_block(page, elements)
        if (text := _join_fragments(group))
    ]
    for index, (_, fragments) in enumerate(raw_blocks):
        fragments[0][1].last_block = index
    _finalize_elements(elements)
    return [_build_block(*raw_block) for raw_block in raw_blocks]


def _join_fragments(fragments: list) -> str:
    return " ".join("".join([part for part, _ in fragments]).split())


def _build_block(text: str, fragments: list) -> Block:
    is_boilerplate = all(
        element.furniture for part, element in fragments if not part.isspace()
    )
    if not is_boilerplate and any(element.furniture for _, element in fragments):
        fragments = [
            (part, element) for part, element in fragments if not element.furniture
        ]
        text = _join_fragments(fragments)
    block_element = fragments[0][1].box
    link_chars = sum(len(part.strip()) for part, element in fragments if element.linked)
    return Block(
        text=text,
        path=block_element.path,
        reach=block_element.container.last_block,
        heading=int(block_element.tag[1]) if block_element.tag in _HEADING_TAGS else 0,
        article=block_element.article,
        in_main=block_element.in_main,
        furniture=is_boilerplate,
        mostly_links=2 * link_chars > len(text),
    )


def _decode(text: str) -> str:
    """Decode character references, truncating decimal ones to eight significant digits.

    Eight digits already exceed the Unicode range, and Python limits the length of integer strings.
    """
    return (
        html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
    )


def _scan(page: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield ``text, slash, tag, attributes`` per tag and its preceding text, skipping scripts."""
    pos = 0
    while match := _MARKUP.search(page, pos):
        slash, tag, attributes = match.groups("")
        text = page[pos : match.start()]
        pos = match.end()
        tag = tag.lower()
        if tag in _RAW_TAGS:
            if not slash and not attributes.endswith("/"):
                end_tag = re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE).search(
                    page, pos
                )
                pos = end_tag.end() if end_tag else len(page)
            tag = ""
        yield text, slash, tag, attributes
    yield page[pos:], "", "", ""


def _fragments_by_block(page: str, elements: list[_Element]) -> Iterator[list]:
    """Yield each block's ``(text, element)`` fragments, appending new elements to ``elements``."""
    current, fragments, open_counts = elements[0], [], Counter()

    def close_element(tag: str) -> _Element:
        element = current
        while element.tag != tag:
            open_counts[element.tag] -= 1
            element = element.parent
        open_counts[tag] -= 1
        return element.parent

    for text, slash, tag, attributes in _scan(page):
        if text and not current.unread and (text := _decode(text)):
            fragments.append((text, current))
            current.chars += len(text.strip())
        is_block = tag in _BLOCK_TAGS
        if fragments and (is_block or tag in _BREAK_TAGS):
            yield fragments
            fragments = []
        if not tag or tag in _BREAK_TAGS or tag in _VOID_TAGS:
            continue
        if slash:
            current = close_element(tag) if open_counts[tag] else current
            continue
        if is_block and current.box.tag == "p":
            current = close_element("p")
        if tag == "tr" and current.box.tag in ("td", "th"):
            current = close_element(current.box.tag)
        if tag in _IMPLICIT_CLOSE_GROUPS and _IMPLICIT_CLOSE_GROUPS[
            tag
        ] == _IMPLICIT_CLOSE_GROUPS.get(current.box.tag):
            current = close_element(current.box.tag)
        if tag in _SKIPPED_TAGS and attributes.endswith("/"):
            continue
        current = _open_element(tag, attributes, current, len(elements))
        open_counts[tag] += 1
        elements.append(current)
    yield fragments


def _open_element(tag: str, attributes: str, parent: _Element, index: int) -> _Element:
    element = _Element(
        tag, parent, parent.box, parent.container, parent.path, unread=parent.unread
    )
    element.linked = parent.linked or tag == "a" and "href" in attributes.lower()
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    role = values.get("role", "")
    classes = values.get("class", "")
    words = set()
    for name in f"{classes} {values.get('id', '')} {role}".split():
        parts = [part.lower() for part in _NAME_PARTS.findall(name)]
        words.update(parts if _STATE_WORDS.isdisjoint(parts[:1]) else ())

    if (
        tag in _SKIPPED_TAGS
        or "hidden" in values
        or _INVISIBLE.search(values.get("style", ""))
    ):
        element.unread = True
    if tag in _BLOCK_TAGS:
        element.box = element
        if tag == "p" or tag in _HEADING_TAGS:
            element.path = zlib.crc32(b"p", parent.path)
        else:
            element.container = element
            element.path = zlib.crc32(f"{tag} {sorted(words)}".encode(), parent.path)
    is_article = "article" in (tag, role)
    element.article = parent.article or index * is_article
    element.in_main = parent.in_main or "main" in (tag, role)
    element.has_title = tag in ("h1", "main")

    if tag not in ("html", "body", "main") and tag not in _HEADING_TAGS:
        in_article = (
            parent.article or parent.in_main or not words.isdisjoint(_ARTICLE_WORDS)
        )
        is_page_header = "header" in (tag, *words) and not in_article
        is_comment = is_article and bool(parent.article)
        has_boilerplate_word = not words.isdisjoint(_BOILERPLATE_WORDS)
        element.marked = (
            tag in _BOILERPLATE_TAGS
            or is_page_header
            or is_comment
            or has_boilerplate_word
        )
    return element


def _finalize_elements(elements: list[_Element]) -> None:
    """Aggregate content statistics up the tree, then propagate boilerplate flags down it.

    A boilerplate marker is ignored on a wrapper that holds the page's title and most of its text.
    """
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.has_title |= element.has_title
        element.parent.last_block = max(element.parent.last_block, element.last_block)
    for element in elements[1:]:
        wraps_page = element.has_title and 2 * element.chars > elements[0].chars
        is_boilerplate = element.marked and not (
            wraps_page and element.tag in ("div", "form", "article")
        )
        element.furniture = element.parent.furniture or is_boilerplate
