"""Extract the main text of web pages by scoring the element tree.

Explicitly marked boilerplate is removed first. Each remaining paragraph earns points for its length and comma count and
propagates them to its ancestors, whose totals are discounted by their link density. The best container is kept together
with any siblings that appear to continue it. A class or id that only suggests boilerplate is treated as a score
penalty, so an article inside a misleadingly named wrapper can still be selected.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.llm.page_tree import BLOCK_TAGS, HEADING_TAGS, Element, parse_page
from dunlin.llm.texts import make_text_udf

# Elements whose content is not part of the page's body text.
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe map noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)
# Tags and ARIA roles that mark boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
# Class and id tokens that indicate boilerplate, reader comments, and the article.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs byline consent "
    "cookie cookies copyright disclaimer foot footer gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo recommended related share sharing side sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
_COMMENT_WORDS = frozenset("comment commentlist comments disqus respond".split())
_STORY_WORDS = frozenset("article entry post story".split())
_ARTICLE_WORDS = _STORY_WORDS | frozenset("body content main text".split())
# These indicate reader comments only if the content looks like a thread, since articles have such sections too.
_THREAD_WORDS = frozenset("discussion replies reply responses".split())

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "with-sidebar" or "category-social" do not identify an element's role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:has|with|no|tag|category)[-_]|comments-(?:open|closed)"
)
# Matches a heading that marks the rest of its container as reader comments.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"\d* ?(?:(?:reader|user)s? )?(?:comments?|kommentare|commentaires|comentarios)[ (\d):]*"
    r"|\d+ (?:replies|responses)|(?:replies|responses) \(\d+\)|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_COMMAS = ",，、،"
_INLINE_TAGS = frozenset(
    "a abbr b cite code em font i kbd mark q s small span strong sub sup time u var".split()
)
_PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
# Lists, tables and quotations are parts of an article, so their points pass to the enclosing element at full weight.
_STRUCTURAL_TAGS = frozenset(
    "blockquote dl figure ol table tbody tfoot thead tr ul".split()
)
_CONTAINER_TAGS = BLOCK_TAGS - _PARAGRAPH_TAGS - _STRUCTURAL_TAGS
# The fraction of a paragraph's points added to each enclosing container, innermost first.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_ARTICLE_BONUS = {"tag": 25, "name": 10}
_SIBLING_SCORE_RATIO = 0.2
_LINK_DENSITY_THRESHOLD = 0.5
# Content inside ambiguous boilerplate has its score scaled by this factor, and must outscore one plain sentence.
_BOILERPLATE_SHARE = 0.1
_SINGLE_SENTENCE_SCORE = 2
_SHORT_PARAGRAPH_CHARS = 80


@dataclass(slots=True)
class _TextBlock:
    owner: Element
    text: str
    link_chars: int


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the article in each page's ``html`` as ``text``, and its length in code points as ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined in
    document order with a blank line. A null or boilerplate-only page yields an empty string. Each row is processed
    independently, with no limit on page length or depth. Ties between containers go to the first.
    """
    extract_udf = make_text_udf(
        lambda batch: [extract_article_text(html) for html in batch.to_pylist()],
        "string",
    )
    return pages.withColumn("text", extract_udf("html")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def extract_article_text(html: str) -> str:
    """Return the article text of a single page."""
    elements = parse_page(html)
    likely_boilerplate = set(filter(_is_likely_boilerplate, elements))
    scores = _ElementScores(
        elements,
        _extract_text_blocks(
            elements[0], _find_boilerplate(elements, likely_boilerplate)
        ),
    )
    if possible_wrappers := set(filter(_is_possible_page_wrapper, likely_boilerplate)):
        candidate, candidate_score = _ElementScores(
            elements,
            _extract_text_blocks(
                elements[0],
                _find_boilerplate(elements, likely_boilerplate - possible_wrappers),
            ),
        ).best()
        if (
            candidate_score > _SINGLE_SENTENCE_SCORE
            and _BOILERPLATE_SHARE * candidate_score > scores.best()[1]
        ):
            scores = _ElementScores(
                elements,
                _extract_text_blocks(
                    elements[0],
                    _find_boilerplate(
                        elements,
                        likely_boilerplate - set(_iter_self_and_ancestors(candidate)),
                    ),
                ),
            )
    selected = scores.article()
    for element in elements:
        if element.parent in selected and not scores.is_link_list(element):
            selected.add(element)
    return "\n\n".join(block.text for block in scores.blocks if block.owner in selected)


class _ElementScores:
    """Text length, link text length and content points for each element of a page."""

    def __init__(self, elements: list[Element], blocks: list[_TextBlock]):
        self._elements, self.blocks = elements, blocks
        self._chars = Counter()
        self._link_chars = Counter()
        self._points = Counter()
        self._own_points = Counter()
        for block in blocks:
            self._chars[block.owner] += len(block.text)
            self._link_chars[block.owner] += block.link_chars
            points = (
                min(1, len(block.text) / 25)
                + sum(map(block.text.count, _COMMAS))
                + min(len(block.text) / 100, 3)
            )
            for weight, container in zip(
                _ANCESTOR_WEIGHTS, _iter_containers(block.owner)
            ):
                self._points[container] += weight * points
                self._own_points[container] += points if weight == 1 else 0
        for element in reversed(elements[1:]):
            self._chars[element.parent] += self._chars[element]
            self._link_chars[element.parent] += self._link_chars[element]

    def best(self) -> tuple[Element, float]:
        """Return the highest-scoring container and its score, falling back to the root if there is no text."""
        scored = (element for element in self._elements if element in self._points)
        best = max(scored, key=self._score, default=self._elements[0])
        return best, self._score(best)

    def article(self) -> set[Element]:
        """Return the best container and the siblings that continue it, or its enclosing ``<article>`` element."""
        best, _ = self.best()
        if self._link_density(
            best
        ) > _LINK_DENSITY_THRESHOLD and not _get_article_bonus(best):
            return {
                child for child in _get_child_elements(best) if self._is_prose(child)
            }
        if enclosing_article := next(
            (element for element in _iter_containers(best) if element.tag == "article"),
            None,
        ):
            return {enclosing_article}
        min_points = _SIBLING_SCORE_RATIO * self._points[best]
        while (
            best.parent
            and self._chars[best.parent] == self._chars[best]
            and best.tag != "main"
        ):
            best = best.parent
        if best.parent is None or best.tag == "main":
            return {best}
        parts = [
            part
            for part in _get_child_elements(best.parent)
            if part is best or self._continues(part, best, min_points)
        ]
        while parts[-1].tag in HEADING_TAGS and parts[-1] is not best:
            parts.pop()
        return set(parts)

    def is_link_list(self, element: Element) -> bool:
        """Return whether an element inside the article is a menu or a list of related links."""
        return (
            element.tag in ("div", "ol", "section", "table", "ul")
            and self._link_density(element) > _LINK_DENSITY_THRESHOLD
        )

    def _continues(self, sibling: Element, best: Element, min_points: float) -> bool:
        if sibling.tag in HEADING_TAGS:
            return self._link_density(sibling) < _LINK_DENSITY_THRESHOLD
        if sibling.tag in _PARAGRAPH_TAGS or sibling.tag in _STRUCTURAL_TAGS:
            is_short_top_level = (
                best.parent.parent is None
                and self._chars[sibling] < _SHORT_PARAGRAPH_CHARS
            )
            return self._is_prose(sibling) and not is_short_top_level
        has_same_tag_and_class = sibling.tag == best.tag and sibling.attributes.get(
            "class"
        ) == best.attributes.get("class")
        if has_same_tag_and_class and (
            best.tag == "section" or best.attributes.get("class")
        ):
            return self._is_prose(sibling)
        if _get_article_bonus(best) and not _get_article_bonus(sibling):
            return False
        # Comment threads and teaser lists nest their paragraphs in child containers, so they earn few points directly.
        return self._is_prose(sibling) and self._own_points[sibling] >= max(
            min_points, _ARTICLE_BONUS["name"]
        )

    def _score(self, element: Element) -> float:
        # Cap the bonus relative to the points, so that a teaser with article markup cannot beat an unmarked article.
        points = self._points[element]
        return (points + min(_get_article_bonus(element), 2 * points)) * (
            1 - self._link_density(element)
        )

    def _is_prose(self, element: Element) -> bool:
        return (
            self._chars[element] > 0
            and self._link_density(element) < _LINK_DENSITY_THRESHOLD / 2
        )

    def _link_density(self, element: Element) -> float:
        return self._link_chars[element] / max(self._chars[element], 1)


def _find_boilerplate(
    elements: list[Element], likely_boilerplate: set[Element]
) -> set[Element]:
    """Return the elements to exclude along with their descendants."""
    article_ancestors, excluded = set(), set()
    for element in reversed(elements):
        if _is_always_boilerplate(element) or (
            element in likely_boilerplate and element not in article_ancestors
        ):
            excluded.add(element)
        elif element in article_ancestors or _is_article_marker(element):
            article_ancestors.add(element.parent)
    for element in elements:
        if element in excluded and _is_article_header(element):
            excluded.remove(element)
            excluded.update(
                child
                for child in _get_child_elements(element)
                if child.tag not in HEADING_TAGS
            )
        elif element.tag in HEADING_TAGS and element not in excluded:
            excluded.update(_find_comment_section(element))
    return excluded


def _find_comment_section(heading: Element) -> list[Element]:
    """Return the heading and its following siblings if they form a comment section, otherwise an empty list."""
    title = _get_direct_text(heading)
    if (
        not (is_comments_heading := _COMMENTS_HEADING_PATTERN.fullmatch(title))
        and title.lower() not in _THREAD_WORDS
    ):
        return []
    siblings = _get_child_elements(heading.parent)
    section = siblings[siblings.index(heading) :]
    return section if is_comments_heading or _is_comment_thread(section) else []


def _is_comment_thread(elements: list[Element]) -> bool:
    """Return whether the elements are, or wrap, repeated posts or a form, with no direct paragraphs as in prose."""
    while (
        len(
            blocks := [
                element
                for element in elements
                if element.tag in BLOCK_TAGS - HEADING_TAGS
            ]
        )
        == 1
        and blocks[0].tag != "p"
    ):
        elements = _get_child_elements(blocks[0])
    posts = [
        block
        for block in blocks
        if block.tag in ("article", "div")
        or block.tag == "li"
        and block.attributes.get("class")
    ]
    return all(block.tag != "p" for block in blocks) and (
        len(posts) > 1 or any(block.tag == "form" for block in blocks)
    )


def _is_always_boilerplate(element: Element) -> bool:
    attributes = element.attributes
    return bool(
        element.tag in _IGNORED_TAGS
        or element.tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        or (tokens := _tokenize_class_and_id(element)) & _COMMENT_WORDS
        or (tokens & _THREAD_WORDS and _is_comment_thread(_get_child_elements(element)))
    )


def _is_likely_boilerplate(element: Element) -> bool:
    return element.tag == "form" or bool(
        _tokenize_class_and_id(element) & _BOILERPLATE_WORDS
    )


def _is_possible_page_wrapper(suspect: Element) -> bool:
    """A form, or a box with a name such as "left-of-sidebar", may also be a wrapper around the whole page."""
    return (
        suspect.tag == "form"
        or not _tokenize_class_and_id(suspect) <= _BOILERPLATE_WORDS
    )


def _is_article_marker(element: Element) -> bool:
    """Return whether the element is marked as main content or has both h1 and p children. Teasers match neither."""
    child_tags = {child.tag for child in _get_child_elements(element)}
    is_main = element.tag == "main" or element.attributes.get("role") == "main"
    return (
        is_main
        or element.attributes.get("id") in ("content", "main")
        or {"h1", "p"} <= child_tags
    )


def _get_direct_text(element: Element) -> str:
    return "".join(
        child for child in element.children if isinstance(child, str)
    ).strip()


def _is_article_header(element: Element) -> bool:
    """Return whether the element is the article's own header, whose headings are part of the article."""
    is_header = element.tag == "header" or "header" in _tokenize_class_and_id(element)
    return is_header and (
        element.parent.tag in ("article", "section")
        or bool(_tokenize_class_and_id(element) & _STORY_WORDS)
    )


def _extract_text_blocks(root: Element, excluded: set[Element]) -> list[_TextBlock]:
    """Split the text at block boundaries, in document order. One ``<br>`` is a space, and two end the block."""
    blocks = []
    fragments = []
    link_chars = 0
    line_breaks = 0
    for node, owner, in_link in _walk_tree(root, excluded):
        if isinstance(node, str):
            fragments.append(node)
            link_chars += len(" ".join(node.split())) if in_link else 0
            line_breaks = line_breaks if node.isspace() else 0
        elif node.tag == "br" and not line_breaks:
            fragments.append(" ")
            line_breaks = 1
        elif node.tag == "br" or node.tag in BLOCK_TAGS:
            if text := " ".join("".join(fragments).split()):
                blocks.append(_TextBlock(owner, text, link_chars))
            fragments, link_chars, line_breaks = [], 0, 0
    return blocks


def _walk_tree(
    root: Element, excluded: set[Element]
) -> Iterator[tuple[Element | str, Element, bool]]:
    """Yield each text node, and each element on entry and exit, with the current block and whether it is in a link."""
    stack = [(root, root, False, True)]
    while stack:
        node, owner, in_link, is_entering = stack.pop()
        yield node, owner, in_link
        if (
            is_entering
            and isinstance(node, Element)
            and node.children
            and node not in excluded
        ):
            is_link = node.tag == "a" and "href" in node.attributes
            child_context = (
                node if node.tag in BLOCK_TAGS else owner
            ), in_link or is_link
            stack += [
                (node, *child_context, False),
                *((child, *child_context, True) for child in reversed(node.children)),
            ]


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element
        element = element.parent


def _iter_containers(element: Element) -> Iterator[Element]:
    """Yield the element and its ancestors, skipping those that cannot contain an article."""
    return (
        ancestor
        for ancestor in _iter_self_and_ancestors(element)
        if ancestor.tag in _CONTAINER_TAGS
    )


def _get_child_elements(element: Element) -> list[Element]:
    return [child for child in element.children if isinstance(child, Element)]


def _get_article_bonus(element: Element) -> int:
    if element.tag in ("article", "main") or element.attributes.get("role") in (
        "article",
        "main",
    ):
        return _ARTICLE_BONUS["tag"]
    return (
        _ARTICLE_BONUS["name"]
        if _tokenize_class_and_id(element) & _ARTICLE_WORDS
        else 0
    )


def _tokenize_class_and_id(element: Element) -> set[str]:
    """Return the class, id and itemprop tokens. Skip headings and inline elements, whose names only affect styling."""
    if (
        element.tag in HEADING_TAGS
        or element.tag in _INLINE_TAGS
        or not element.attributes
    ):
        return set()
    names = (
        name
        for attribute in ("class", "id", "itemprop")
        for name in (element.attributes.get(attribute) or "").split()
    )
    return {
        token.lower()
        for name in names
        if not _MODIFIER_CLASS_PATTERN.match(name)
        for token in _NAME_TOKEN_PATTERN.findall(name)
    }
