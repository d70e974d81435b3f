"""Extract the main text of web pages by scoring their DOM trees.

Each paragraph is scored by length and comma count. The score propagates to its ancestors, with the
nearest weighted highest, and each container's score is discounted by its link density. The article
consists of the top-scoring container and any siblings that continue it.
"""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgecast.llm.html_tree import HEADINGS, Block, Element, Page, parse_page
from pledgecast.llm.page_furniture import (
    is_content,
    is_furniture,
    remove_boilerplate_elements,
)
from pledgecast.llm.texts import map_texts

# Paragraph-level elements, and elements that can be part of an article but never the whole.
_PARAGRAPH_TAGS = HEADINGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
_FRAGMENT_TAGS = _PARAGRAPH_TAGS | frozenset(
    "blockquote details dl figure ol tbody tr ul".split()
)

# Generic layout classes (or no class) that give no hint about a div's content.
_GRID_CLASSES = (
    None,
    "block",
    "box",
    "card",
    "col",
    "container",
    "panel",
    "row",
    "wrapper",
)

_COMMAS = ",،、，"
_FULL_PARAGRAPH_CHARS = 25
_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_CONTENT_BONUS = 2
_HEADLINE_BONUS = 4
_SIBLING_SCORE_RATIO = 0.2
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.6


def extract_main_text(
    pages: DataFrame, html: str = "html", output: str = "text"
) -> DataFrame:
    """Add each page's ``main_text`` as ``output``, overwriting any column of that name.

    Rows are processed independently without a shuffle, so duplicate rows are preserved.
    """
    return pages.withColumn(output, main_text(F.col(html)))


def main_text(html: Column) -> Column:
    """Extract a page's article as whitespace-normalized blocks, one per line, in document order.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and comments are excluded.
    Returns an empty string if the page is null or has no article. If containers tie on score, the
    first is selected.
    """
    return map_texts(html, article_text, "string")


def article_text(html: str) -> str:
    """Extract the article text from a single HTML string; see ``main_text``."""
    page = remove_boilerplate_elements(parse_page(html, is_furniture))
    scores = _ElementScores(page)
    top_candidate = max(_find_candidate_elements(page, scores), key=scores.score)
    if not scores.score(top_candidate):
        return ""
    article = _expand_to_article(top_candidate, page, scores)
    selected = {article}
    for element in page.elements:
        if element.parent in selected:
            if not _is_link_list(element, scores):
                selected.add(element)
        elif element.parent is article.parent and _is_article_continuation(
            element, article, top_candidate, scores
        ):
            selected.add(element)
    return "\n".join(block.text for block in page.only(selected).blocks)


class _ElementScores:
    """Per-element scores, with subtree counts of characters, link text, blocks and headlines."""

    def __init__(self, page: Page):
        self.n_chars = page.totals(lambda block: len(block.text))
        self.n_linked = page.totals(lambda block: block.n_linked)
        self.n_blocks = page.totals(lambda block: 1)
        self.n_headlines = page.totals(lambda block: block.is_headline)
        self.own_points = Counter()
        self.points = Counter()
        for block in page.blocks:
            self.own_points[self.container_of(block)] += _score_text(block.text)
        for container, points in self.own_points.items():
            for weight, ancestor in zip(_ANCESTOR_SCORE_WEIGHTS, container.lineage()):
                self.points[ancestor] += weight * points

    def container_of(self, block: Block) -> Element:
        """Return the block's element, or its parent if that element is just a paragraph."""
        element = block.holder
        is_bare_div = (
            element.tag == "div"
            and self.n_blocks[element] == 1
            and not is_content(element)
        )
        return (
            element.parent if element.tag in _PARAGRAPH_TAGS or is_bare_div else element
        )

    def link_density(self, element: Element) -> float:
        return self.n_linked[element] / max(self.n_chars[element], 1)

    def score(self, element: Element) -> float:
        """Return the element's content score, discounted by link density.

        Bonuses apply only to the element's own paragraphs, so wrappers do not benefit from them.
        """
        points = self.points[element]
        own_points = self.own_points[element]
        if own_points and element.parent:
            bonus = _CONTENT_BONUS if is_content(element) else 1
            bonus *= _HEADLINE_BONUS if self.n_headlines[element] else 1
            points += (bonus - 1) * own_points
        return points * (1 - self.link_density(element))


def _score_text(text: str) -> float:
    n_commas = sum(map(text.count, _COMMAS))
    return min(len(text) / _FULL_PARAGRAPH_CHARS, 1) * (
        1 + n_commas + min(len(text) / 100, 3)
    )


def _find_candidate_elements(page: Page, scores: _ElementScores) -> list[Element]:
    """Return ``<article>`` elements with a headline and a non-zero score, or else all elements."""
    articles = (element for element in page.elements if element.tag == "article")
    return [
        a for a in articles if scores.n_headlines[a] and scores.score(a)
    ] or page.elements


def _expand_to_article(
    candidate: Element, page: Page, scores: _ElementScores
) -> Element:
    """Return the candidate's enclosing ``<article>``, or else expand it to its outermost wrapper.

    A wrapper contains only prose from the candidate and from siblings with the same class.
    """
    for element in candidate.lineage():
        if element.tag == "article":
            return element
    prose_chars = scores.n_chars - scores.n_linked
    prose_chars_by_style = Counter()
    for element in page.elements:
        if _is_templated(element):
            prose_chars_by_style[element.parent, element.style] += prose_chars[element]
    while parent := candidate.parent:
        has_other_prose = prose_chars[parent] > max(
            prose_chars[candidate], prose_chars_by_style[parent, candidate.style]
        )
        if has_other_prose and candidate.tag not in _FRAGMENT_TAGS:
            break
        candidate = parent
    return candidate


def _is_templated(element: Element) -> bool:
    """Check whether siblings with this tag and class are related content, not layout cells."""
    tag, class_name = element.style
    return tag != "td" and not (tag == "div" and class_name in _GRID_CLASSES)


def _is_article_continuation(
    sibling: Element, article: Element, top_candidate: Element, scores: _ElementScores
) -> bool:
    """Check whether a sibling is the article's title, a standalone paragraph or another section."""
    if scores.link_density(sibling) > _PROSE_LINK_DENSITY:
        return False
    if scores.n_headlines[sibling]:
        return not scores.n_headlines[article]
    if sibling.style == article.style and _is_templated(sibling):
        return True
    if sibling.style == article.style and sibling.tag == "div":
        return (
            scores.points[sibling]
            >= _SIBLING_SCORE_RATIO * scores.points[top_candidate]
        )
    if article.tag in ("article", "main"):
        return False
    is_article_fragment = (
        sibling.tag in _FRAGMENT_TAGS and not scores.n_headlines[article]
    )
    return is_article_fragment or scores.own_points[
        sibling
    ] >= _SIBLING_SCORE_RATIO * scores.score(top_candidate)


def _is_link_list(element: Element, scores: _ElementScores) -> bool:
    is_container = element.tag not in _PARAGRAPH_TAGS and element.tag not in (
        "td",
        "th",
        "tr",
    )
    return is_container and scores.link_density(element) > _MENU_LINK_DENSITY
