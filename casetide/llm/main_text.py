"""Main text extraction from web pages using tag path text and punctuation ratios (Wu et al., 2013).

Article blocks share a few root-to-leaf tag paths with long, punctuated text, while menus and notices
consist of many short blocks on other paths. Character and punctuation counts are aggregated per path and
smoothed over the path tree, so that headings and lists are boosted by adjacent paragraphs. The two ratios
are then combined into one score, and paths that score close to the page's maximum are treated as content.

Markup hints (tags and element names) raise or lower the ratios of an element's subtree. They never remove
a block directly: only the score determines that.
"""

import math
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from casetide.llm.html_blocks import HEADING_TAGS, Block, Element, parse_blocks
from casetide.llm.text import utf8_bytes

PUNCTUATION = ".,;:!?。，、；：！？"

# Tags that structure body text, as opposed to page layout tags.
_CONTENT_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary table tbody td "
    "tfoot th thead tr ul".split()
)
_HEADER_NAME_PATTERN = re.compile("header|banner|masthead", re.IGNORECASE)
# Fraction of a ratio that propagates into or out of a layout element during smoothing.
_LAYOUT_DECAY = 0.3
# Weights for text in a region marked up as content, and for text next to the headline.
_CONTENT_WEIGHT = 20
_HEADLINE_WEIGHT = 4
# Weights for text in elements marked up as boilerplate, and in those whose name only suggests boilerplate.
_BOILERPLATE_WEIGHT = 0.005
_AMBIGUOUS_WEIGHT = 0.25
# Lower bound on the best score (the score of one letter), so boilerplate is not selected for lack of content.
_MIN_BEST_SCORE = 1.0


@dataclass(eq=False)
class _Path:
    """A group of elements with the same tag and class path, with totals for the blocks directly inside them.

    ``outward`` and ``inward`` are the fractions of a ratio that propagate to and from the parent path.
    """

    tag: str
    parent: "_Path | None" = None
    has_headline: bool = False
    stands_apart: bool = False
    in_furniture: bool = False
    in_content: bool = False
    in_article: bool = False
    weight: float = 1.0
    outward: float = 0.0
    inward: float = 0.0
    n_blocks: int = 0
    n_chars: int = 0
    n_marks: int = 0

    @property
    def encloses_article(self) -> bool:
        return self.tag == "article" or (
            self.has_headline and self.tag not in _CONTENT_TAGS
        )

    def add(self, block: Block) -> None:
        self.n_blocks += 1
        self.n_chars += len(block.text) - block.n_link_chars
        self.n_marks += sum(map(block.text.count, PUNCTUATION))

    def ratio(self, total: int) -> float:
        """Return the weighted geometric mean of ``total`` and its per-block average."""
        return self.weight * total / math.sqrt(self.n_blocks) if self.n_blocks else 0.0


def main_text(html: Column | str, threshold: float = 0.5) -> Column:
    """Apply `extract_main_text` to a column of HTML pages. Does not require a shuffle.

    A null page yields an empty string. Each result depends only on its own page, so other columns,
    duplicate rows and empty tables need no special handling.
    """

    def extract(pages: pa.Array) -> pa.Array:
        texts = [
            extract_main_text(page.as_py().decode(errors="replace"), threshold)
            for page in pages
        ]
        return pa.array(texts, pa.string())

    return arrow_udf(extract, "string")(utf8_bytes(html))


def extract_main_text(html: str, threshold: float = 0.5) -> str:
    """Return the blocks whose path scores at least ``threshold`` times the best, in order and space-separated.

    Character references are decoded, and whitespace within a block is collapsed to one space. The element
    that contains the best path is treated as the article: its ratios propagate without decay to all
    descendants except explicit boilerplate and bare link lists. A page with only a menu and a footer yields
    an empty string. Pages are never truncated, and are processed in linear time and memory.
    """
    elements, blocks = parse_blocks(html)
    path_by_element = _paths(elements)
    for block in blocks:
        path_by_element[block.element].add(block)
    paths = list(dict.fromkeys(path_by_element.values()))
    text_ratios = {path: path.ratio(path.n_chars) for path in paths}
    punct_ratios = {path: path.ratio(path.n_marks + 1) for path in paths}

    _disable_article_decay(
        paths, max(paths, key=lambda path: text_ratios[path] * punct_ratios[path])
    )
    text_ratios, punct_ratios = _smooth_ratios(text_ratios), _smooth_ratios(
        punct_ratios
    )
    scores = {
        path: math.sqrt(text_ratios[path] * punct_ratios[path])
        for path in paths
        if path.n_blocks
    }
    min_score = threshold * max([_MIN_BEST_SCORE, *scores.values()])
    return " ".join(
        block.text
        for block in blocks
        if scores[path_by_element[block.element]] >= min_score
    )


def _paths(elements: list[Element]) -> dict[Element, _Path]:
    """Map each element to its tag path."""
    root = elements[0]
    headlines = _find_headlines(elements)
    headline_ancestors = set()
    for element in headlines:
        while element is not None and element not in headline_ancestors:
            headline_ancestors.add(element)
            element = element.parent
    # Find the first headline parent with over 20% of the text, to skip those that only contain the site name.
    headline_parent = next(
        (
            heading.parent
            for heading in headlines
            if 5 * heading.parent.n_chars > root.n_chars
        ),
        None,
    )

    path_by_element = {root: _Path(root.tag)}
    path_by_key = {}
    article_headers = set()
    for element in elements[1:]:
        parent = path_by_element[element.parent]
        has_headline = element in headline_ancestors
        is_boilerplate = element.is_furniture and not _wraps_content(
            element, root, headline_ancestors
        )
        is_boilerplate |= element.parent in article_headers
        # In an article's own header, only the branches that do not contain the headline are boilerplate.
        if is_boilerplate and has_headline and parent.in_content:
            article_headers.add(element)
            is_boilerplate = False
        path = _extend_path(parent, element, has_headline, is_boilerplate)
        path.weight *= _HEADLINE_WEIGHT if element is headline_parent else 1
        key = (
            parent,
            element.tag,
            element.classes,
            has_headline,
            path.stands_apart,
            path.weight,
            path.outward,
        )
        path_by_element[element] = path_by_key.setdefault(key, path)
    return path_by_element


def _find_headlines(elements: list[Element]) -> list[Element]:
    """Return the ``h1`` headline candidates, falling back to the first candidate of the highest heading level.

    Headings inside a small boilerplate element are excluded, unless it is a header within a content region.
    """
    root = elements[0]
    in_content = set()
    in_boilerplate = set()
    for element in elements[1:]:
        is_small_boilerplate = (
            element.is_furniture
            and 2 * element.n_chars <= root.n_chars
            and not element.has_main
        )
        is_content_header = (
            element.parent in in_content
            and _HEADER_NAME_PATTERN.search(f"{element.tag} {element.classes}")
        )
        if element.parent in in_boilerplate or (
            is_small_boilerplate and not is_content_header
        ):
            in_boilerplate.add(element)
        elif element.is_content or element.parent in in_content:
            in_content.add(element)
    headings = [
        element
        for element in elements
        if element.tag in HEADING_TAGS and element not in in_boilerplate
    ]
    return [heading for heading in headings if heading.tag == "h1"] or sorted(
        headings, key=lambda heading: heading.tag
    )[:1]


def _wraps_content(
    element: Element, root: Element, headline_ancestors: set[Element]
) -> bool:
    """Check whether an element marked up as boilerplate contains the article, e.g. a form wrapping the page."""
    has_most_text = 2 * element.n_chars > root.n_chars and element.tag != "header"
    return element.has_main or (
        has_most_text
        and (
            element in headline_ancestors
            if headline_ancestors
            else element.tag == "form"
        )
    )


def _is_link_list(element: Element) -> bool:
    return element.n_links >= 3 and element.n_link_chars > 4 * element.n_chars


def _extend_path(
    parent: _Path, element: Element, has_headline: bool, is_boilerplate: bool
) -> _Path:
    """Build the child path of ``parent`` for ``element``."""
    in_boilerplate = parent.in_furniture or is_boilerplate
    is_content = element.is_content and not in_boilerplate
    is_article = is_content and element.tag == "article"
    is_content_root = (is_article and has_headline and not parent.in_article) or (
        is_content and not parent.in_content
    )
    is_prose = element.tag in _CONTENT_TAGS or (
        parent.in_content and (element.tag == "section" or has_headline)
    )
    is_menu = _is_link_list(element) and not (
        element.tag == "p" or (is_prose and parent.in_article)
    )
    # A table cell may be a layout column, so its content is a weak signal for its neighbours.
    # A div that contains only text is treated as a paragraph.
    propagates_fully = (is_prose and element.tag not in ("td", "th")) or (
        parent.in_content and not is_content_root
    )
    propagates_fully |= element.tag == "div" and not (
        element.has_blocks or is_content_root
    )
    penalty_factor = (
        _BOILERPLATE_WEIGHT
        if is_boilerplate
        else _AMBIGUOUS_WEIGHT if element.sounds_like_furniture else 1
    )
    return _Path(
        element.tag,
        parent,
        has_headline,
        stands_apart=is_boilerplate or is_menu,
        in_furniture=in_boilerplate,
        in_content=parent.in_content or is_content,
        in_article=parent.in_article or is_article,
        weight=parent.weight
        * penalty_factor
        * (_CONTENT_WEIGHT if is_content_root else 1),
        outward=1.0 if propagates_fully else _LAYOUT_DECAY,
        inward=(
            _BOILERPLATE_WEIGHT
            if is_boilerplate
            else 1.0 if is_prose and not is_menu else _LAYOUT_DECAY
        ),
    )


def _disable_article_decay(paths: list[_Path], best_path: _Path) -> None:
    """Disable inward decay for the layout elements of the article that contains ``best_path``."""
    article = best_path
    while article.outward == 1 and not article.encloses_article:
        article = article.parent
    article_paths = set() if article.parent is None else {article}
    for path in paths:
        if not path.stands_apart and (
            path.parent in article_paths or (path.parent and path.parent.in_article)
        ):
            article_paths.add(path)
            path.inward = 1.0


def _smooth_ratios(ratios: dict[_Path, float]) -> dict[_Path, float]:
    """Propagate ratios up and down the path tree, keeping each path's maximum. Parents must precede children."""
    smoothed, paths = dict(ratios), list(ratios)[1:]
    for path in reversed(paths):
        smoothed[path.parent] = max(
            smoothed[path.parent], smoothed[path] * path.outward
        )
    for path in paths:
        smoothed[path] = max(smoothed[path], smoothed[path.parent] * path.inward)
    return smoothed
