"""A lenient HTML parser that builds an element tree from pages with unclosed, unmatched or misnested tags."""

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements, which browsers render on their own lines.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
# Start tag -> (open tags it implicitly closes, scope boundaries that prevent this if opened after them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, BLOCK_TAGS),
}
_PARAGRAPH_END_RULE = (
    {"p"} | HEADING_TAGS,
    {"table", "button", "object", "noscript", "template"},
)
_MARKUP_PATTERN = re.compile(r"<[A-Za-z/!?]")
# Python cannot parse integers with thousands of digits. Such a reference would decode to the replacement character.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{1000,}")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element whose ``children`` are elements and decoded text."""

    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None"
    children: list = field(default_factory=list)


def parse_page(html: str) -> list[Element]:
    """Parse ``html`` and return all elements in document order, with the root first and parents before children."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHARREF_PATTERN.sub("&#65533", html))
    # The parser stalls on an unterminated tag or comment. Calling close() there would emit it as text, in quadratic time.
    while _MARKUP_PATTERN.match(unparsed := builder.rawdata):
        builder.reset()
        builder.feed("" if unparsed.startswith("<!--") else unparsed.partition(">")[2])
    builder.close()
    return builder.elements


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("body", {}, None)]
        self._open = self.elements[:]
        self._depths: dict[str, list[int]] = {}

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        if tag in _IMPLIED_END_TAGS:
            self._close_nearest(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close_nearest(*_PARAGRAPH_END_RULE)
        element = Element(tag, dict(attrs), self._open[-1])
        self._open[-1].children.append(element)
        self.elements.append(element)
        if tag not in _VOID_TAGS:
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if self._open[-1].tag == tag and tag not in _DOCUMENT_TAGS:
            self._close_from(len(self._open) - 1)
        else:
            # The end tag of a misnested inline element must not close a block element opened inside it.
            self._close_nearest(
                {tag},
                (
                    BLOCK_TAGS
                    if tag in ("b", "i", "u", "em", "strong", "font")
                    else frozenset()
                ),
            )

    def handle_data(self, data: str) -> None:
        self._open[-1].children.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do. The base class raises on most marked sections."""
        return self.parse_bogus_comment(i, report)

    def _close_nearest(self, tags: set[str], boundary_tags: set[str]) -> None:
        if (depth := self._deepest(tags)) and depth > self._deepest(boundary_tags):
            self._close_from(depth)

    def _deepest(self, tags: set[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths.get(tag)), default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()
