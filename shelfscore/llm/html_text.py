"""Extract the main text of web pages by scoring their DOM trees.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors with a weight
that decays by level. A container's score is then discounted by its link density. The highest-scoring container
is selected, along with any siblings that appear to belong to the same article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscore.runtime.sizing import spread

# HTML tags grouped by their role in text extraction.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
GROUPING_TAGS = frozenset(
    "blockquote details dl figure hgroup ol table tbody tfoot thead tr ul".split()
)
CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header hr html main nav section td th".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | GROUPING_TAGS | CONTAINER_TAGS
NON_CONTENT_TAGS = frozenset(
    "aside button canvas dialog footer iframe menu nav noscript object script select style svg template textarea "
    "title".split()
)

# Maps each start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in a class, id or role attribute that indicate boilerplate, page layout or article content.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog modal newsletter notice pagination popup promo related replies reply share "
    "social sponsor sponsored subscribe".split()
)
LAYOUT_KEYWORDS = frozenset(
    "foot footer header masthead menu nav navbar navigation side sidebar widget".split()
)
ARTICLE_KEYWORDS = frozenset("article body content entry main post story text".split())

SHORT_PARAGRAPH_LENGTH = 25
LONG_PARAGRAPH_LENGTH = 80
ARTICLE_BONUS = 10.0
# Weights applied to a paragraph's points for each enclosing container, innermost first.
ANCESTOR_WEIGHTS = (1.0, 1 / 2, 1 / 6, 1 / 9)
MIN_SIBLING_SCORE_RATIO = 0.2


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with ``text``, containing the article's blocks in document order, one per line.

    Character references are decoded and whitespace within a block is collapsed to a single space. Null or empty
    pages, and pages with no content, produce an empty string. There is no limit on page length or nesting depth,
    and malformed markup is parsed on a best-effort basis. Ties between containers resolve to the first. Rows are
    processed independently, including duplicates. Other columns are preserved, but an existing ``text`` column
    is overwritten.
    """

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [extract_article_text(html.as_py() or "") for html in batch],
                pa.string(),
            )

    return spread(pages).withColumn("text", extract("html")).drop("html")


@dataclass(eq=False)
class Element:
    tag: str
    parent: Element | None = None
    # The nearest enclosing block element, or the element itself if it is a block.
    block: Element | None = None
    is_hidden: bool = False
    in_link: bool = False
    # `doubt` is the element's boilerplate signal; `claim` is the strongest article signal in its subtree.
    doubt: int = 0
    claim: int = 0
    bonus: float = 0.0
    points: float = 0.0
    length: int = 0
    link_length: int = 0
    longest_prose: int = 0

    @property
    def link_density(self) -> float:
        return self.link_length / max(self.length, 1)

    @property
    def is_link_list(self) -> bool:
        return (
            self.tag in GROUPING_TAGS | CONTAINER_TAGS
            and self.link_density > 0.5
            and self.longest_prose < LONG_PARAGRAPH_LENGTH
        )

    @property
    def score(self) -> float:
        return (
            (self.points + self.bonus) * (1 - self.link_density) if self.points else 0.0
        )


@dataclass
class Paragraph:
    element: Element
    text: str
    link_length: int


def extract_article_text(html: str) -> str:
    parser = _PageParser()
    parser.read(html)
    paragraphs = _remove_boilerplate(parser.elements, parser.paragraphs)
    _compute_text_stats(parser.elements, paragraphs)
    _score_containers(paragraphs)
    best = max(parser.elements, key=lambda element: element.score)
    if best.score <= 0:
        return ""
    selected = _expand_to_siblings(_find_article_root(best), parser.elements)
    ancestors = set(_iter_enclosing_containers(best))
    for element in parser.elements:
        if element.parent in selected and (
            element in ancestors or not element.is_link_list
        ):
            selected.add(element)
    return "\n".join(
        paragraph.text for paragraph in paragraphs if paragraph.element in selected
    )


def _remove_boilerplate(
    elements: list[Element], paragraphs: list[Paragraph]
) -> list[Paragraph]:
    """Drop boilerplate paragraphs, exempting wrappers like "has-sidebar" that contain the article and most text."""
    _compute_text_stats(elements, paragraphs)
    non_link_length = elements[0].length - elements[0].link_length
    boilerplate = set()
    for element in elements:
        is_wrapper = (
            element.claim >= element.doubt
            and 2 * (element.length - element.link_length) > non_link_length
        )
        if (
            element.tag == "h1"
            and element.parent.tag == "header"
            and element.parent.parent.tag == "article"
        ):
            is_boilerplate = element.parent.parent in boilerplate
        else:
            is_boilerplate = element.parent in boilerplate or (
                element.doubt > 0 and not is_wrapper
            )
        if is_boilerplate:
            boilerplate.add(element)
    return [
        paragraph for paragraph in paragraphs if paragraph.element not in boilerplate
    ]


def _compute_text_stats(elements: list[Element], paragraphs: list[Paragraph]) -> None:
    for element in elements:
        element.length = element.link_length = element.longest_prose = 0
    for paragraph in paragraphs:
        block = paragraph.element
        length = len(paragraph.text)
        block.length += length
        block.link_length += min(paragraph.link_length, length)
        block.longest_prose = max(block.longest_prose, length - paragraph.link_length)
    for element in reversed(elements[1:]):
        parent = element.parent
        parent.length += element.length
        parent.link_length += element.link_length
        parent.longest_prose = max(parent.longest_prose, element.longest_prose)
        parent.claim = max(parent.claim, element.claim)


def _score_containers(paragraphs: list[Paragraph]) -> None:
    for paragraph in paragraphs:
        length = len(paragraph.text)
        n_commas = sum(map(paragraph.text.count, ",،、，"))
        points = min(length / SHORT_PARAGRAPH_LENGTH, 1) * (
            1 + n_commas + min(length // 100, 3)
        )
        for weight, ancestor in zip(
            ANCESTOR_WEIGHTS, _iter_enclosing_containers(paragraph.element)
        ):
            ancestor.points += weight * points


def _iter_enclosing_containers(element: Element | None) -> Iterator[Element]:
    while element:
        if element.tag in CONTAINER_TAGS:
            yield element
        element = element.parent and element.parent.block


def _find_article_root(candidate: Element) -> Element:
    """Return the article element enclosing ``candidate``, or else its outermost wrapper with no other text."""
    candidate = next(
        (
            element
            for element in _iter_enclosing_containers(candidate)
            if element.tag == "article"
        ),
        candidate,
    )
    while (
        candidate.tag not in ("article", "main")
        and candidate.parent
        and candidate.parent.length == candidate.length
    ):
        candidate.parent.points, candidate.parent.bonus = (
            candidate.points,
            candidate.bonus,
        )
        candidate = candidate.parent
    return candidate


def _expand_to_siblings(article_root: Element, elements: list[Element]) -> set[Element]:
    """Return ``article_root`` and siblings that are preceding headings, long text or high-scoring containers."""
    selected = {article_root}
    precedes_root = True
    for sibling in (
        element for element in elements if element.parent is article_root.parent
    ):
        precedes_root &= sibling is not article_root
        if article_root.tag in ("article", "main") and sibling.tag != article_root.tag:
            # Semantic markup already defines the article boundary.
            continue
        if sibling.tag in HEADING_TAGS:
            is_content = precedes_root
        elif sibling.tag in PARAGRAPH_TAGS | GROUPING_TAGS:
            is_content = sibling.length >= LONG_PARAGRAPH_LENGTH
        else:
            is_content = sibling.points >= max(
                MIN_SIBLING_SCORE_RATIO * article_root.points, 2
            )
        if is_content and sibling.link_density < 0.25:
            selected.add(sibling)
    return selected


class _PageParser(HTMLParser):
    """Parses a page into elements (in pre-order) and paragraphs of text split at block boundaries."""

    def read(self, html: str) -> None:
        root = Element("html")
        root.block = root
        self.elements, self.paragraphs = [root], []
        self._current, self._open_tags = root, Counter()
        self._pieces, self._link_length = [], 0
        # Treat "<![" as the start of a comment, as browsers do, and overlong character references as invalid.
        self.feed(re.sub(r"&#[0-9]{64,};?", "�", html.replace("<![", "<! [")))
        self.close()
        self._end_paragraph()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_paragraph()
            while (
                block := self._current.block
            ).tag == "p" or block.tag in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(block.tag)
        elif tag == "a":
            self.handle_endtag("a")
        if tag == "br":
            self.handle_data(" ")
        elif tag not in VOID_TAGS:
            self._current = _create_element(tag, dict(attrs), self._current)
            self.elements.append(self._current)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        open_count = self._open_tags[tag]
        while open_count and self._open_tags[tag] == open_count:
            if self._current.tag in BLOCK_TAGS:
                if tag not in BLOCK_TAGS | NON_CONTENT_TAGS:
                    return
                self._end_paragraph()
            self._open_tags[self._current.tag] -= 1
            self._current = self._current.parent

    def handle_data(self, data: str) -> None:
        if not self._current.is_hidden:
            self._pieces.append(data)
            self._link_length += len(data.strip()) + 1 if self._current.in_link else 0

    def _end_paragraph(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.paragraphs.append(
                Paragraph(self._current.block, text, self._link_length)
            )
        self._pieces, self._link_length = [], 0


def _create_element(
    tag: str, attributes: dict[str, str | None], parent: Element
) -> Element:
    attr_text = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    keywords = (
        set()
        if tag in ("body", "html")
        else {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", attr_text)}
    )
    boilerplate_level = (
        2
        if keywords & BOILERPLATE_KEYWORDS or tag == "header"
        else int(bool(keywords & LAYOUT_KEYWORDS) or tag == "form")
    )
    is_main = (
        tag == "main"
        or attributes.get("role") == "main"
        or (tag == "h1" and parent.tag == "article")
    )
    is_article = not boilerplate_level and (
        tag in ("article", "main") or bool(keywords & ARTICLE_KEYWORDS)
    )
    is_marked_hidden = "hidden" in attributes or "display:none" in (
        attributes.get("style") or ""
    ).replace(" ", "")
    element = Element(
        tag,
        parent,
        is_hidden=parent.is_hidden
        or is_marked_hidden
        or tag in NON_CONTENT_TAGS
        or (boilerplate_level > 1 and tag not in BLOCK_TAGS),
        in_link=parent.in_link or (tag == "a" and "href" in attributes),
        doubt=boilerplate_level,
        claim=2 if is_main else int(is_article),
        bonus=ARTICLE_BONUS * is_article,
    )
    element.block = element if tag in BLOCK_TAGS else parent.block
    return element
