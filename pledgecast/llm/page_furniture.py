"""Detect and remove the boilerplate around an article using HTML markup."""

import re
from collections import Counter, defaultdict
from itertools import takewhile

from pledgecast.llm.html_tree import Block, Element, Page

# Tags, ARIA roles and class name tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb "
    "breadcrumbs comment comments consent cookie cookies copyright disclaimer discussion disqus "
    "foot footer gdpr header login masthead menu modal nav navbar navigation newsletter notice "
    "notification pager pagination popup promo rail recommended related replies reply respond "
    "responses share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar trending widget widgets".split()
)

# Class name tokens that indicate main content or a layout modifier, such as has-sidebar.
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
_LAYOUT_WORDS = frozenset("category has layout no tag with without".split())

# Ignore letters after a digit: they belong to auto-generated names such as c3ad1f.
_NAME_WORD = re.compile(r"([A-Z]?[a-z]+|[A-Z]+)|[0-9][0-9A-Za-z]*")
_POST_TAGS = ("article", "div", "li")
_BYLINE_TAGS = (*_POST_TAGS, "footer", "header", "h4", "h5", "h6")
_MAX_BYLINE_CHARS = 60


def remove_boilerplate_elements(page: Page) -> Page:
    """Remove elements marked as boilerplate, unless they wrap the article.

    The headline in the article's own header is preserved.
    """
    headline_counts = page.totals(lambda block: block.is_headline)
    wrappers = _find_article_wrappers(page, headline_counts)
    comments = _find_reader_comments(page, headline_counts)
    root, *descendants = page.elements
    retained = {root}
    article_elements = set()
    header_elements = set()
    for element in descendants:
        if element.parent in article_elements or is_content(element):
            article_elements.add(element)
        should_remove = element in comments or (
            is_furniture(element) and element not in wrappers
        )
        if element.parent in header_elements or (
            should_remove and element in article_elements
        ):
            header_elements.add(element)
            should_remove = not headline_counts[element]
        if element.parent in retained and not should_remove:
            retained.add(element)
    return page.only(retained)


def is_furniture(element: Element) -> bool:
    """Return whether the element's tag, role, class or ID marks it as boilerplate."""
    return (
        element.tag in _BOILERPLATE_TAGS
        or element.attributes.get("role") in _BOILERPLATE_ROLES
        or any(
            tokens & _BOILERPLATE_WORDS for tokens in _tokenize_class_and_id(element)
        )
    )


def is_content(element: Element) -> bool:
    """Return whether the element's tag, role, class or ID marks it as main content."""
    return (
        element.tag in ("article", "main")
        or element.attributes.get("role") in ("article", "main")
        or any(tokens & _CONTENT_WORDS for tokens in _tokenize_class_and_id(element))
    )


def _tokenize_class_and_id(element: Element) -> list[set[str]]:
    """Return a token set for each class name and the ID, skipping layout modifiers."""
    names = f"{element.attributes.get('class', '')} {element.attributes.get('id', '')}".split()
    token_sets = (
        {token.lower() for token in _NAME_WORD.findall(name)} for name in names
    )
    return [tokens for tokens in token_sets if not tokens & _LAYOUT_WORDS]


def _find_article_wrappers(page: Page, headline_counts: Counter) -> set[Element]:
    """Find elements that contain most of the page's prose and all of its headlines.

    On a page with no headlines, only forms qualify.
    """
    prose_lengths = page.totals(lambda block: len(block.text) * _is_prose(block))
    root = page.elements[0]
    return {
        element
        for element in page.elements
        if 2 * prose_lengths[element] > prose_lengths[root]
        and headline_counts[element] == headline_counts[root]
        and (headline_counts[root] or element.tag == "form")
    }


def _find_reader_comments(page: Page, headline_counts: Counter) -> set[Element]:
    """Find unmarked reader comments: sibling posts after the article that all start with a byline.

    A single post qualifies only if its byline is mostly link text. If the parent has at most one
    other block, such as a caption, the parent is returned instead of its posts.
    """
    block_counts = page.totals(lambda block: 1)
    first_blocks, trailing_elements = {}, set()
    headline_seen = not headline_counts[page.elements[0]]
    article_started = False
    for block in page.blocks:
        for element in takewhile(
            lambda node: node not in first_blocks, block.holder.lineage()
        ):
            first_blocks[element] = block
            if article_started:
                trailing_elements.add(element)
        article_started |= headline_seen and _is_prose(block)
        headline_seen |= block.is_headline
    sibling_groups = defaultdict(list)
    for element in first_blocks:
        if (
            element.tag in _POST_TAGS
            and element.parent in trailing_elements
            and not headline_counts[element.parent]
        ):
            sibling_groups[element.parent, element.style].append(element)
    comments = set()
    for (parent, _), posts in sibling_groups.items():
        is_candidate = len(posts) > 1 or 2 * first_blocks[posts[0]].n_linked > len(
            first_blocks[posts[0]].text
        )
        if is_candidate and all(
            block_counts[p] > 1 and _is_byline(first_blocks[p]) for p in posts
        ):
            is_comment_section = (
                block_counts[parent] <= sum(map(block_counts.get, posts)) + 1
            )
            comments.update([parent] if is_comment_section else posts)
    return comments


def _is_prose(block: Block) -> bool:
    return (
        len(block.text) - block.n_linked > _MAX_BYLINE_CHARS and not block.is_headline
    )


def _is_byline(block: Block) -> bool:
    tag, class_name = block.holder.style
    has_byline_markup = tag in _BYLINE_TAGS or (
        tag == "p" and bool(class_name or block.n_linked)
    )
    return has_byline_markup and len(block.text) <= _MAX_BYLINE_CHARS
