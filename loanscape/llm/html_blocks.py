"""Single-pass HTML parser that splits a page into text blocks and tolerates malformed markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

# Zones that markup can declare, in increasing precedence: none, an element with a content-like
# name, the page's main section, the article, and boilerplate (FURNITURE) such as menus and ads.
UNDECLARED, CONTENT, MAIN, ARTICLE, FURNITURE = range(5)

# HTML tags grouped by structural role.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset(
    "article aside body center dialog div fieldset footer form header html main menu nav "
    "section".split()
)
_BLOCKS = HEADINGS.union(
    CONTAINERS,
    "address blockquote caption dd details dl dt figcaption figure hr li ol p pre summary table "
    "td th tr ul".split(),
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_CLOSED_BY_SIBLING = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "p": _BLOCKS,
}
# Words in a class, id or role that indicate content or boilerplate.
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe".split()
)
# Words that only describe position or presentation, ignored when matching boilerplate names.
_LAYOUT_WORDS = _CONTENT_WORDS.union(
    "area articles bar block bottom box buttons container icons inline inner item left links list "
    "page panel posts right section site slot top unit widget wrap wrapper".split()
)
# These indicate boilerplate in any class name, since they are not used to style article topics.
_ADVERT_WORDS = frozenset("ad ads advert advertisement adverts promo sponsored".split())
_STRONG_BOILERPLATE_WORDS = _ADVERT_WORDS | {"comment", "comments"}
# Prefixes of class names that describe an element's state or topic rather than its role.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?P<raw>script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)\s*+>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
         (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Safe to truncate: a reference with over seven significant digits is outside the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """A block-level element; ``depth`` is its container nesting depth, including itself.

    ``is_suspect`` marks possible boilerplate: elements in a form or under an ambiguous name such
    as "market-share".
    """

    tag: str
    parent: Element | None
    depth: int
    zone: int
    is_suspect: bool = False
    has_text: bool = False
    has_title: bool = False


@dataclass
class Block:
    """A text block; ``shared_depth`` counts the containers shared with the previous block."""

    text: str
    link_density: float
    element: Element
    shared_depth: int
    stop_word_density: float = 0.0


def parse_blocks(page: str) -> list[Block]:
    """Return the page's visible blocks in document order, with each element's zone resolved."""
    parser, position = _BlockParser(), 0
    for markup in _MARKUP.finditer(page):
        parser.text(page[position : markup.start()])
        position = markup.end()
        if markup["end"]:
            parser.end(markup["tag"].lower())
        elif markup["tag"]:
            parser.start(markup["tag"].lower(), markup["attributes"])
    parser.text(page[position:])
    parser.end_block()
    _propagate_zones(parser.elements)
    return parser.blocks


@dataclass
class _OpenTag:
    tag: str
    element: Element
    in_link: bool
    unread: bool


class _BlockParser:
    """Tracks the stack of open tags and accumulates text between block boundaries."""

    def __init__(self) -> None:
        self.elements = [Element("html", None, 0, UNDECLARED)]
        self.blocks: list[Block] = []
        self._open = [_OpenTag("", self.elements[0], False, False)]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._shared_depth = 0
        self._after_break = False

    def start(self, tag: str, attribute_text: str) -> None:
        is_block = tag in _BLOCKS and not self._open[-1].unread
        if is_block or tag == "br" and self._after_break:
            self.end_block()
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag == "a":
            self.end("a")
        while is_block and tag in _CLOSED_BY_SIBLING.get(
            self._open[-1].element.tag, ()
        ):
            self.end(self._open[-1].element.tag)
        if tag in _VOID_TAGS or tag != "a" and _is_self_closing(attribute_text):
            return

        attributes = {
            n.lower(): v.strip("\"'") for n, v in _ATTRIBUTE.findall(attribute_text)
        }
        parent = self._open[-1]
        element = parent.element
        if is_block:
            depth = element.depth + (tag in CONTAINERS)
            element = Element(tag, element, depth, *_get_declared_zone(tag, attributes))
            self.elements.append(element)
        in_link = parent.in_link or tag == "a" and "href" in attributes
        is_skipped = parent.unread or _should_skip_element(tag, attributes)
        self._open.append(_OpenTag(tag, element, in_link, is_skipped))
        self._n_open[tag] += 1

    def end(self, tag: str) -> None:
        """Close a tag and any tags still open inside it; unmatched end tags are ignored."""
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            if self._open[-1].element is not self._open[-2].element:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            self._shared_depth = min(self._shared_depth, self._open[-1].element.depth)

    def text(self, raw: str) -> None:
        if not raw or self._open[-1].unread:
            return
        text = html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", raw))
        self._pieces.append(text)
        self._after_break &= text.isspace()
        if self._open[-1].in_link:
            self._link_chars += len(" ".join(text.split()))

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1].element
            element.has_text |= element.tag not in HEADINGS
            element.has_title |= element.tag == "h1"
            link_density = self._link_chars / len(text)
            self.blocks.append(Block(text, link_density, element, self._shared_depth))
            self._shared_depth = element.depth
        self._pieces, self._link_chars, self._after_break = [], 0, False


def _is_self_closing(attribute_text: str) -> bool:
    """Return whether a tag ends in a slash that is not part of an unquoted attribute value."""
    return attribute_text.endswith("/") and _ATTRIBUTE.sub(
        " ", attribute_text
    ).endswith("/")


def _should_skip_element(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether an element is hidden, an inline ad or one of the always-skipped tags."""
    is_hidden = "hidden" in attributes or _INVISIBLE_STYLE.search(
        attributes.get("style", "")
    )
    if tag not in _BLOCKS and _ADVERT_WORDS & set().union(
        *_tokenize_attribute(attributes.get("class", ""))
    ):
        return True
    return tag in _SKIPPED_TAGS or bool(is_hidden) and tag not in ("html", "body")


def _tokenize_attribute(attribute: str) -> list[set[str]]:
    """Split each name in an attribute into a set of lowercase words, skipping modifier names."""
    names = (
        name for name in attribute.split() if not name.startswith(_MODIFIER_PREFIXES)
    )
    return [{word.lower() for word in _NAME_WORD.findall(name)} for name in names]


def _is_boilerplate_name(words: set[str]) -> bool:
    return set() < words - _LAYOUT_WORDS <= _BOILERPLATE_WORDS


def _get_declared_zone(tag: str, attributes: dict[str, str]) -> tuple[int, bool]:
    """Return the zone an element declares and whether it is suspected boilerplate."""
    # Names on the body or a heading describe its contents or topic, not its structural role.
    if tag in ("html", "body") or tag in HEADINGS:
        return UNDECLARED, False
    role = attributes.get("role", "")
    if "main" in (tag, role):
        return MAIN, False
    classes = _tokenize_attribute(attributes.get("class", ""))
    names = classes + _tokenize_attribute(f"{attributes.get('id', '')} {role}")
    if tag in _BOILERPLATE_TAGS or any(map(_is_boilerplate_name, names)):
        return FURNITURE, False
    if "article" in (tag, role):
        return ARTICLE, False
    if _STRONG_BOILERPLATE_WORDS & set().union(*classes):
        return FURNITURE, False
    words = set().union(*names)
    is_content = words & _CONTENT_WORDS and tag in ("div", "section", "td")
    return CONTENT if is_content else UNDECLARED, tag == "form" or bool(
        words & _BOILERPLATE_WORDS
    )


def _propagate_zones(elements: list[Element]) -> None:
    """Propagate zones to descendant elements, correcting three kinds of misleading markup.

    A wrapper containing both a title and text is not treated as boilerplate based on its name.
    The title in an article's own header is not boilerplate either. If one article has the title,
    articles without one are treated as teasers or comments.
    """
    root, *descendants = elements
    for element in reversed(descendants):
        element.parent.has_text |= element.has_text
        element.parent.has_title |= element.has_title
    has_titled_article = any(
        element.zone == ARTICLE and element.has_title for element in descendants
    )

    content_zones = {root: UNDECLARED}
    for element in descendants:
        zone = element.zone
        outer_zone = content_zones[element.parent]
        is_wrapper = element.has_title and element.has_text
        if (
            zone == FURNITURE
            and is_wrapper
            and element.tag not in _BOILERPLATE_TAGS
            and outer_zone < MAIN
        ):
            zone, element.is_suspect = UNDECLARED, True
        elif is_wrapper or zone in (MAIN, ARTICLE):
            element.is_suspect = False
        else:
            element.is_suspect |= element.parent.is_suspect
        if zone == ARTICLE and has_titled_article and not element.has_title:
            zone = FURNITURE
        elif element.tag == "form" and outer_zone >= MAIN and not is_wrapper:
            zone = FURNITURE

        is_title = element.tag == "h1" and outer_zone >= MAIN
        overrides_boilerplate = (
            zone == MAIN or is_title or zone == ARTICLE and is_wrapper
        )
        element.zone = max(
            zone, outer_zone if overrides_boilerplate else element.parent.zone
        )
        content_zones[element] = (
            outer_zone if element.zone == FURNITURE else element.zone
        )
