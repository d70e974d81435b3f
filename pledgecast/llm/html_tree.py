"""Parse possibly malformed HTML into a tree of block elements and a list of text blocks."""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that start a new line of text.
BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)

# Elements with no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Elements whose content is not rendered as prose.
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea "
    "title video".split()
)

# Maps a start tag to (open tags it implicitly closes, container tags that limit the scope).
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Python's int() rejects thousands of digits; eight digits already exceed the maximum code point.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element whose ``parent`` is its nearest block-level ancestor."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None" = None

    @property
    def style(self) -> tuple[str, str | None]:
        """The (tag, class) pair, shared by the repeated elements of a template."""
        return self.tag, self.attributes.get("class")

    def lineage(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass
class Block:
    """Whitespace-normalized text between two line breaks, with its count of link characters."""

    holder: Element
    text: str
    n_linked: int

    @property
    def is_headline(self) -> bool:
        """Whether this block is a top-level (``h1``) heading."""
        return self.holder.tag == "h1"


@dataclass
class Page:
    """Elements and text blocks in document order, so parents precede their children."""

    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)

    def totals(self, metric: Callable[[Block], int]) -> Counter:
        """Sum ``metric`` over all blocks in each element's subtree."""
        totals = Counter()
        for block in self.blocks:
            totals[block.holder] += metric(block)
        for element in reversed(self.elements[1:]):
            totals[element.parent] += totals[element]
        return totals

    def only(self, selected: set[Element]) -> "Page":
        """Return a page with only the ``selected`` elements and their direct text blocks."""
        blocks = [block for block in self.blocks if block.holder in selected]
        return Page(
            [element for element in self.elements if element in selected], blocks
        )


def parse_page(html: str, is_unwanted: Callable[[Element], bool]) -> Page:
    """Parse HTML with browser-like error recovery and decode character references.

    Inline elements are flattened into their blocks, so unwanted ones are filtered out here.
    """
    builder = _TreeBuilder(is_unwanted)
    builder.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html))
    builder.close()
    return builder.page


class _OpenTag(NamedTuple):
    tag: str
    holder: Element
    is_silent: bool = False
    is_link: bool = False


class _TreeBuilder(HTMLParser):
    def __init__(self, is_unwanted: Callable[[Element], bool]):
        super().__init__()
        self._is_unwanted = is_unwanted
        root = Element("body", {})
        self.page = Page([root])
        self._open = [_OpenTag("body", root)]
        self._depths = defaultdict(list)
        self._parts, self._n_linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS and not self._open[-1].is_silent:
            self._end_block()
            if tag != "br":
                self._close(("p",), ())
        self._close(*_IMPLIED_END_TAGS.get(tag, ((), ())))
        if tag not in _VOID_TAGS:
            self._push(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag):
        if tag in ("br", "p") and not self._open[-1].is_silent:
            self._end_block()
        self._close(HEADINGS if tag in HEADINGS else (tag,), ())

    def handle_data(self, data):
        current_tag = self._open[-1]
        if not current_tag.is_silent:
            self._parts.append(data)
            self._n_linked += len(" ".join(data.split())) if current_tag.is_link else 0

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i, report)

    def close(self):
        # Discard a trailing unterminated tag or comment so it is not treated as text.
        if self.rawdata.startswith("<"):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        is_ignored = parent.is_silent or tag in _IGNORED_TAGS or _is_hidden(attributes)
        # Skip the filter in code listings, where classes such as "comment" are syntax highlighting.
        if (
            attributes
            and tag not in BLOCK_TAGS
            and not self._innermost(("pre", "code"))
        ):
            is_ignored = is_ignored or self._is_unwanted(Element(tag, attributes))
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        block_element = parent.holder
        if tag in BLOCK_TAGS and not is_ignored:
            block_element = Element(tag, attributes, block_element)
            self.page.elements.append(block_element)
        self._depths[tag].append(len(self._open))
        self._open.append(_OpenTag(tag, block_element, is_ignored, is_link))

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str]) -> None:
        """Close the innermost of ``tags`` and its descendants, unless a scope tag is deeper."""
        depth = self._innermost(tags)
        if depth > self._innermost(scope_tags):
            while len(self._open) > depth:
                if self._open[-1].tag in BLOCK_TAGS and not self._open[-1].is_silent:
                    self._end_block()
                self._depths[self._open.pop().tag].pop()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            block = Block(self._open[-1].holder, text, min(self._n_linked, len(text)))
            self.page.blocks.append(block)
        self._parts, self._n_linked = [], 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or "display:none" in style
        or "visibility:hidden" in style
    )
