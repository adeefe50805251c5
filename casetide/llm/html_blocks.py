"""Parse an HTML page into text blocks, each linked to its ancestor elements."""

import re
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that start a new block of text.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not body text.
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}

# Tags and ARIA roles that explicitly mark boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
# Words that indicate boilerplate in any class name.
_STRONG_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement breadcrumb breadcrumbs comment comments disqus footer masthead "
    "modal nav navbar newsletter pager pagination popup promo signup sponsored subscribe toolbar topbar".split()
)
# The strong words plus ambiguous ones that can also name a topic, as in "side-effects" or "market-share".
_BOILERPLATE_WORDS = _STRONG_BOILERPLATE_WORDS | frozenset(
    "advertising alert aside banner consent cookie cookies copyright dialog disclaimer foot gdpr header login menu "
    "navigation notice recommended related replies reply search share sharing side sidebar social sponsor "
    "widget".split()
)
# Words that only describe an element's position or layout.
_LAYOUT_WORDS = frozenset(
    "area article articles bar block bottom box button buttons col column container entry global icons inner item "
    "items js left links list main mobile outer page panel post posts primary reader right secondary section site "
    "slot stories thread tools top unit user wrap wrapper".split()
)
# Words that mark the main content.
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# A name containing one of these describes a state or a topic, as in "has-sidebar", "comments-open" or "tag-ads".
_QUALIFIER_WORDS = frozenset(
    "category closed disabled enabled free has no open tag with without".split()
)
# Structural parts of body text. Their names describe a role within the text, as in a table's "header" row.
_TEXT_STRUCTURE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption pre summary tbody td tfoot th thead tr".split()
)

_NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_GENERATED_NAME_PATTERN = re.compile(r"[0-9][A-Za-z]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """An HTML element with flags derived from its tag and attributes, and statistics about its contents.

    ``is_furniture`` marks boilerplate, while ``sounds_like_furniture`` alone means the name is ambiguous.
    ``is_unread`` marks hidden or skipped elements. ``n_chars`` excludes link text.
    """

    tag: str
    classes: str
    parent: "Element | None"
    is_furniture: bool = False
    sounds_like_furniture: bool = False
    is_content: bool = False
    is_unread: bool = False
    is_link: bool = False
    n_chars: int = 0
    n_link_chars: int = 0
    n_links: int = 0
    has_blocks: bool = False
    has_main: bool = False


@dataclass
class Block:
    """The text between two block boundaries, with its enclosing element and link character count."""

    element: Element
    text: str
    n_link_chars: int


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return the page's block elements (parents first) and its non-empty text blocks in document order."""
    parser = _BlockParser()
    parser.feed(html.removeprefix("\ufeff"))
    parser.close()
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    """Tracks the stack of open elements as browsers do, inferring omitted end tags and ignoring unmatched ones."""

    def __init__(self):
        super().__init__()
        root = Element("html", "", None)
        self.elements, self.blocks = [root], []
        self._open = [root]
        self._depths: dict[str, list[int]] = {}
        self._block = root
        self._pieces: list[str] = []
        self._n_link_chars = 0
        self._is_all_furniture = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].is_unread:
            self._end_block()
        if tag in _BLOCK_TAGS:
            self._end_nearest(("p",), _SKIPPED_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._end_nearest(*_IMPLIED_END_TAGS[tag])
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        enclosing = self._open[-1]
        element = _create_element(
            tag, {name: value or "" for name, value in attrs}, self._block
        )
        element.is_link |= enclosing.is_link
        element.is_unread |= enclosing.is_unread
        if tag in _BLOCK_TAGS:
            self.elements.append(element)
            self._block.has_blocks = True
            self._block = element
        else:
            is_code = self._depth(("pre", "code")) > 0
            element.is_furniture = self._in_inline_furniture() or (
                element.is_furniture and not is_code
            )
            self._block.n_links += tag == "a"
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].is_unread:
            self._end_block()
        self._end_nearest(
            HEADING_TAGS if tag in HEADING_TAGS else (tag,),
            () if tag in _BLOCK_TAGS or tag in _SKIPPED_TAGS else _BLOCK_TAGS,
        )

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unread:
            self._pieces.append(data)
            self._n_link_chars += len(data.strip()) * self._open[-1].is_link
            self._is_all_furniture &= self._in_inline_furniture() or data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as the start of a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()
        self._end_from(1)

    def _in_inline_furniture(self) -> bool:
        return self._open[-1] is not self._block and self._open[-1].is_furniture

    def _depth(self, tags) -> int:
        """Return the stack depth of the innermost open element matching ``tags``, or 0 if there is none."""
        return max(
            (self._depths[tag][-1] for tag in tags if tag in self._depths), default=0
        )

    def _end_nearest(self, tags, boundary_tags) -> None:
        """Close the innermost open element matching ``tags``, unless one of ``boundary_tags`` is open inside it."""
        if self._open[-1].tag in tags and len(self._open) > 1:
            self._end_from(len(self._open) - 1)
        elif (depth := self._depth(tags)) and depth > self._depth(boundary_tags):
            self._end_from(depth)

    def _end_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            self._depths[element.tag].pop()
            if not self._depths[element.tag]:
                del self._depths[element.tag]
            if element is self._block:
                self._end_block()
                self._block = parent = element.parent
                parent.n_chars += element.n_chars
                parent.n_link_chars += element.n_link_chars
                parent.n_links += element.n_links
                parent.has_main |= element.has_main

    def _end_block(self) -> None:
        """Flush the buffered text as a block.

        Inline boilerplate is never removed from a block, but a block consisting entirely of it is wrapped
        in a synthetic boilerplate element.
        """
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element = self._block
            n_link_chars = min(self._n_link_chars, len(text))
            element.n_chars += len(text) - n_link_chars
            element.n_link_chars += n_link_chars
            if self._is_all_furniture and element.tag not in _TEXT_STRUCTURE_TAGS:
                self.elements.append(
                    element := Element("span", "", element, is_furniture=True)
                )
            self.blocks.append(Block(element, text, n_link_chars))
        self._pieces, self._n_link_chars, self._is_all_furniture = [], 0, True


def _create_element(tag: str, attributes: dict[str, str], parent: Element) -> Element:
    """Create an element and classify it from its tag and attributes."""
    name_words, has_boilerplate_name = set(), False
    for key in ("class", "id", "role", "itemprop"):
        for name in attributes.get(key, "").split():
            words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
            if words.isdisjoint(
                _QUALIFIER_WORDS
            ) and not _GENERATED_NAME_PATTERN.search(name):
                name_words |= words
                # An id is often derived from a title, so all of its non-layout words must indicate boilerplate.
                is_boilerplate_class = key == "class" and not words.isdisjoint(
                    _STRONG_BOILERPLATE_WORDS
                )
                has_boilerplate_name |= (
                    is_boilerplate_class
                    or set() < words - _LAYOUT_WORDS <= _BOILERPLATE_WORDS
                )
    role = attributes.get("role")
    is_landmark = tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return Element(
        tag,
        attributes.get("class", ""),
        parent,
        is_furniture=is_landmark
        or (has_boilerplate_name and tag not in _TEXT_STRUCTURE_TAGS),
        sounds_like_furniture=not name_words.isdisjoint(_BOILERPLATE_WORDS),
        is_content=tag in _CONTENT_WORDS or not name_words.isdisjoint(_CONTENT_WORDS),
        is_unread=tag in _SKIPPED_TAGS
        or is_hidden
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))),
        is_link=tag == "a" and "href" in attributes,
        has_main="main" in (tag, role),
    )
