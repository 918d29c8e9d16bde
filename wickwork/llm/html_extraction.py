"""Extract the main text of web pages by scoring their DOM elements.

Each paragraph is scored by length and comma count, and its score propagates to its ancestors with
a weight that decays at each level. A container's score is penalized by its link density. The
top-scoring container is kept, along with any siblings that appear to continue the article.

*Boilerplate* is anything that tags, roles or class names identify as menus, ads, comments and the
like. It is excluded from scoring and from the output, unless it wraps the article itself.
Unmarked comment threads are detected by structure: repeated elements with bylines after the text.
"""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length

from wickwork.llm.texts import map_texts

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PARAGRAPH_TAGS = _HEADING_TAGS | {
    "p",
    "pre",
    "li",
    "dt",
    "dd",
    "figcaption",
    "caption",
    "summary",
}
# Elements that group paragraphs but never represent a whole article.
_GROUPING_TAGS = {
    "ul",
    "ol",
    "dl",
    "blockquote",
    "figure",
    "table",
    "thead",
    "tbody",
    "tfoot",
    "tr",
}
_BOILERPLATE_TAGS = {"nav", "aside", "header", "footer", "form", "dialog", "menu"}
_CONTAINER_TAGS = (
    "html body main article section div center address details fieldset hgroup td th"
)
_BLOCK_TAGS = (
    _PARAGRAPH_TAGS | _GROUPING_TAGS | _BOILERPLATE_TAGS | set(_CONTAINER_TAGS.split())
)
_IGNORED_TAGS = set(
    """title script style noscript template svg canvas iframe object audio video
    button select textarea label""".split()
)
# Maps a start tag to the elements it implicitly closes when they are the innermost open block.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_BOILERPLATE_ROLES = set(
    """navigation banner contentinfo complementary dialog alertdialog alert search menu
    comment""".split()
)
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"ads?|adv|adsense|adsbygoogle|advert\w*|sponsor\w*|promo\w*|banner|\w*nav|navbar|navigation"
    r"|\w*menu|menubar|breadcrumbs?|pager|pagination|header|masthead|topbar|toolbar|footer|foot"
    r"|side|sidebar|aside|widgets?|related|recommended|share|sharing|social|comments?|disqus|reply"
    r"|replies|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|newsletter|subscribe|signup"
    r"|login|paywall|copyright"
)
_CONTENT_NAME_PATTERN = re.compile(r"article|content|entry|main|post|story|text|body")
# Class names such as "has-sidebar" or "tag-cookies" describe the article, not the element.
_MODIFIER_NAME_PATTERN = re.compile(r"has|with|without|no|tag|category")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integer strings with thousands of digits. Eight already exceed the Unicode range.
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
# An attribution or timestamp: "Sam wrote:" in four languages, "2 days ago", a date or a time.
_BYLINE_PATTERN = re.compile(
    r"\b(?:says|said|wrote|writes|replied|sagt|schrieb|dit|écrit|dice|escribió) ?:?$|\bago\b"
    r"|\d\d?[./-]\d\d?[./-]\d\d|\d:\d\d",
    re.IGNORECASE,
)
_COMMENT_TAGS = {"div", "li", "article", "section"}

_ANCESTOR_SCORE_WEIGHTS = 1, 1 / 2, 1 / 6, 1 / 9, 1 / 12
_FULL_PARAGRAPH_CHARS = 25
_MAX_BYLINE_CHARS = 60
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 10


def main_text(html: Column | str = "html") -> Column:
    """Return a column with each page's article text, one block per line in document order.

    Character references are decoded and whitespace within a block is collapsed. ``<br>`` and
    ``<hr>`` end a block. Null, empty and boilerplate-only pages yield an empty string. Ties go to
    the first container. Malformed markup is parsed on a best-effort basis, with no limit on page
    length or nesting depth.
    """

    def extract_batch(pages: pa.LargeStringArray) -> pa.Array:
        return pa.array(map(extract_main_text, pages.to_pylist()), pa.string())

    return map_texts(html, extract_batch, pa.string())


def extract_pages(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``text`` and ``n_chars``, preserving all rows including duplicates.

    Existing columns with those two names are overwritten and others pass through. No shuffle occurs.
    """
    extracted = pages.withColumn("text", main_text("html")).drop("html")
    return extracted.withColumn("n_chars", length("text").cast("long"))


def extract_main_text(html: str) -> str:
    """Extract the article text from a single page. See `main_text`."""
    page = _Page(html)
    _resolve_boilerplate(page)
    _mark_comment_threads(page)
    blocks = [block for block in page.blocks if not block.element.is_furniture]
    _accumulate_element_stats(page.elements, blocks)
    for block in blocks:
        _propagate_score(block)
    best = max(page.elements, key=_Element.score)
    if not best.score():
        return ""

    selected = set(_include_related_siblings(_expand_to_article(best), page.elements))
    for element in page.elements:
        if element.parent in selected and not element.is_link_list():
            selected.add(element)
    return "\n".join(block.text for block in blocks if block.element in selected)


@dataclass(eq=False)
class _Element:
    """A block-level element, with totals aggregated over its subtree.

    ``passed`` is the score propagated from text blocks, and ``is_furniture`` flags boilerplate.
    """

    tag: str
    parent: "_Element | None"
    classes: str = ""
    is_furniture: bool = False
    is_main: bool = False
    is_content: bool = False
    passed: float = 0.0
    points: float = 0.0
    n_chars: int = 0
    n_link_chars: int = 0

    def link_density(self) -> float:
        return self.n_link_chars / self.n_chars if self.n_chars else 0.0

    def score(self) -> float:
        if not self.passed:
            return 0.0
        bonus = 25 * (self.tag == "article") + 15 * self.is_main + 10 * self.is_content
        return (self.passed + bonus) * (1 - self.link_density())

    def is_link_list(self) -> bool:
        is_text_element = self.tag in _PARAGRAPH_TAGS or self.tag in ("td", "th", "tr")
        return not is_text_element and self.link_density() > 0.7

    def lineage(self) -> list["_Element"]:
        path = [self]
        while path[-1].parent:
            path.append(path[-1].parent)
        return path


class _Block(NamedTuple):
    """A run of text between two block boundaries. Character counts exclude whitespace."""

    element: _Element
    text: str
    points: float
    n_chars: int
    n_link_chars: int
    has_signature: bool

    def is_byline(self) -> bool:
        is_sentence = self.n_chars > _MAX_BYLINE_CHARS or self.text.endswith(
            tuple(".!?。")
        )
        if is_sentence or self.element.tag in _HEADING_TAGS:
            return False
        return (
            self.has_signature
            or self.n_link_chars > 0
            or bool(_BYLINE_PATTERN.search(self.text))
        )

    def is_prose(self) -> bool:
        is_long_enough = self.n_chars - self.n_link_chars >= _FULL_PARAGRAPH_CHARS
        return (
            is_long_enough
            and self.element.tag not in _HEADING_TAGS
            and not self.is_byline()
        )


class _OpenTag(NamedTuple):
    """An open tag, with its innermost block element and the flags that apply to its text."""

    tag: str
    element: _Element
    is_unseen: bool
    is_link: bool
    in_article: bool


class _Page(HTMLParser):
    """A parsed page: block-level ``elements``, parents first, and text ``blocks`` in order."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.elements = [_Element("", None)]
        self.blocks = []
        self._stack = [_OpenTag("", self.elements[0], False, False, False)]
        self._n_open = Counter()
        self._texts = []
        self._n_link_chars = 0
        self._has_signature = False
        self.feed(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", html))
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self._end_block()
        if tag in _VOID_TAGS:
            return
        if tag == "a":
            self.handle_endtag(tag)
        while tag in _BLOCK_TAGS and self._is_ended_by(tag):
            self.handle_endtag(self._stack[-1].element.tag)

        _, element, is_ignored, is_link, in_article = self._stack[-1]
        attributes = {name: value or "" for name, value in attrs}
        names = _extract_name_parts(
            " ".join(attributes.get(name, "") for name in ("class", "id", "itemprop"))
        )
        role = attributes.get("role")
        is_boilerplate = role in _BOILERPLATE_ROLES or any(
            map(_BOILERPLATE_NAME_PATTERN.fullmatch, names)
        )
        if tag in _BLOCK_TAGS:
            element = _Element(tag, element, attributes.get("class", ""))
            element.is_main = (
                "main" in (tag, role) or attributes.get("itemprop") == "articleBody"
            )
            element.is_content = any(map(_CONTENT_NAME_PATTERN.fullmatch, names))
            # A header inside an article contains the headline, so it is not boilerplate.
            is_exempt = tag in ("html", "body") or (
                in_article and "header" in (tag, *names)
            )
            element.is_furniture = (
                is_boilerplate or tag in _BOILERPLATE_TAGS
            ) and not is_exempt
            self.elements.append(element)
        is_ignored |= (
            tag in _IGNORED_TAGS
            or _is_hidden(attributes)
            or (is_boilerplate and tag not in _BLOCK_TAGS)
        )
        is_link |= tag == "a" and "href" in attributes
        self._stack.append(
            _OpenTag(tag, element, is_ignored, is_link, in_article or tag == "article")
        )
        self._n_open[tag] += 1
        self._has_signature |= tag in ("time", "cite")

    def handle_endtag(self, tag: str) -> None:
        if tag in _HEADING_TAGS and self._stack[-1].element.tag in _HEADING_TAGS:
            tag = self._stack[-1].element.tag
        if tag == "p":
            self._end_block()
        while self._n_open[tag]:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self._end_block()
            closed_tag = self._stack.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_unseen:
            self._texts.append(data)
            if self._stack[-1].is_link:
                self._n_link_chars += sum(map(len, data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # The base class raises on an unrecognized "<![" section. Browsers parse it as a comment.
        return self.parse_bogus_comment(i, report)

    def _is_ended_by(self, tag: str) -> bool:
        innermost = self._stack[-1].element.tag
        in_heading = innermost in _HEADING_TAGS and tag in _PARAGRAPH_TAGS
        return (
            innermost == "p"
            or in_heading
            or innermost in _IMPLIED_END_TAGS.get(tag, ())
        )

    def _end_block(self) -> None:
        if words := "".join(self._texts).split():
            text = " ".join(words)
            base_score = 1 + sum(map(text.count, ",，、،")) + min(len(text) / 100, 3)
            score = base_score * min(len(text) / _FULL_PARAGRAPH_CHARS, 1)
            char_counts = len(text) - len(words) + 1, self._n_link_chars
            element = self._stack[-1].element
            self.blocks.append(
                _Block(element, text, score, *char_counts, self._has_signature)
            )
        self._texts, self._n_link_chars, self._has_signature = [], 0, False


def _extract_name_parts(names: str) -> list[str]:
    """Split class names and ids into lowercase words, skipping names that contain a modifier."""
    tokenized = (
        [part.lower() for part in _NAME_PART_PATTERN.findall(name)]
        for name in names.split()
    )
    filtered = (
        parts
        for parts in tokenized
        if not any(map(_MODIFIER_NAME_PATTERN.fullmatch, parts))
    )
    return [part for parts in filtered for part in parts]


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )


def _resolve_boilerplate(page: _Page) -> None:
    """Clear the boilerplate flag on article wrappers and propagate other flags to descendants."""
    prose_chars = Counter()
    main_containers = set()
    title_containers = set()
    for block in page.blocks:
        if block.element.tag not in _HEADING_TAGS:
            prose_chars[block.element] += block.n_chars - block.n_link_chars
    for element in reversed(page.elements):
        prose_chars[element.parent] += prose_chars[element]
        if element.is_main or element in main_containers:
            main_containers |= {element, element.parent}
        if element.tag == "h1" or element in title_containers:
            title_containers.add(element.parent)
    for element in page.elements[1:]:
        has_most_prose = (
            element.tag != "header"
            and prose_chars[element] > prose_chars[page.elements[0]] / 2
        )
        if element in main_containers or (
            element in title_containers and has_most_prose
        ):
            element.is_furniture = False
        element.is_furniture |= element.parent.is_furniture


def _mark_comment_threads(page: _Page) -> None:
    """Mark two or more sibling comments as boilerplate if they follow the article text.

    A comment starts or ends with a byline. Wrappers with no prose before the thread are marked too.
    """
    blocks = [block for block in page.blocks if not block.element.is_furniture]
    is_byline = list(map(_Block.is_byline, blocks))
    if sum(is_byline) < 2:
        return
    spans = _get_block_ranges(page.elements, blocks)
    threads = defaultdict(list)
    for element in page.elements:
        span = spans.get(element, ())
        if element.tag in _COMMENT_TAGS and len(span) > 1 and not element.is_main:
            if is_byline[span[0]] or is_byline[span[-1]]:
                threads[
                    element.parent, element.tag, *element.classes.split()[:1]
                ].append(element)

    prose_before = list(accumulate(map(_Block.is_prose, blocks), initial=0))
    titles_before = list(
        accumulate((block.element.tag == "h1" for block in blocks), initial=0)
    )
    for thread in threads.values():
        start = spans[thread[0]].start
        stop = spans[thread[-1]].stop
        if len(thread) < 2 or not prose_before[start]:
            continue
        while prose_before[spans[thread[0].parent].start] == prose_before[start]:
            thread = [thread[0].parent]
        parent_span = spans[thread[0].parent]
        expanded_start = spans[thread[0]].start
        text_continues = (
            stop < parent_span.stop and blocks[stop].element.parent is thread[0].parent
        )
        text_continues = (
            text_continues
            and blocks[stop].element.tag == "p"
            and blocks[stop].is_prose()
        )
        for element in thread:
            element.is_furniture |= (
                titles_before[expanded_start] == titles_before[-1]
                and not text_continues
            )
    for element in page.elements[1:]:
        element.is_furniture |= element.parent.is_furniture


def _get_block_ranges(
    elements: list[_Element], blocks: list[_Block]
) -> dict[_Element, range]:
    """Map each element that contains text to the range of block indices in its subtree."""
    spans = {}

    def extend_span(element: _Element, span: range) -> None:
        current = spans.get(element, span)
        spans[element] = range(
            min(current.start, span.start), max(current.stop, span.stop)
        )

    for index, block in enumerate(blocks):
        extend_span(block.element, range(index, index + 1))
    for element in reversed(elements[1:]):
        if element in spans:
            extend_span(element.parent, spans[element])
    return spans


def _accumulate_element_stats(elements: list[_Element], blocks: list[_Block]) -> None:
    for block in blocks:
        block.element.points += block.points
        block.element.n_chars += block.n_chars
        block.element.n_link_chars += block.n_link_chars
    for element in reversed(elements[1:]):
        element.parent.points += element.points
        element.parent.n_chars += element.n_chars
        element.parent.n_link_chars += element.n_link_chars


def _propagate_score(block: _Block) -> None:
    element = block.element
    has_content_hint = (
        element.is_main or element.is_content or element.tag in ("article", "body")
    )
    # Treat a container that holds only this block as a paragraph.
    if element.tag in _PARAGRAPH_TAGS or (
        element.n_chars == block.n_chars and not has_content_hint
    ):
        element = element.parent or element
    for weight in _ANCESTOR_SCORE_WEIGHTS:
        element.passed += weight * block.points
        if not (element := element.parent):
            break


def _expand_to_article(best: _Element) -> _Element:
    """Return the enclosing article, or walk up past paragraphs, groupings and redundant wrappers."""
    path = best.lineage()
    if article := next((element for element in path if element.tag == "article"), None):
        return article
    for element in path[:-1]:
        is_fragment = element.tag in _GROUPING_TAGS or element.tag in _PARAGRAPH_TAGS
        if element.is_main or not (
            is_fragment or element.n_chars == element.parent.n_chars
        ):
            return element
    return path[-1]


def _include_related_siblings(
    best: _Element, elements: list[_Element]
) -> list[_Element]:
    threshold = max(_MIN_SIBLING_SCORE, _SIBLING_SCORE_RATIO * best.points)
    is_full_article = best.is_main or best.tag == "article"

    def is_related(sibling: _Element) -> bool:
        has_same_markup = (sibling.tag, sibling.classes) == (best.tag, best.classes)
        meets_threshold = sibling.points * (1 - sibling.link_density()) >= threshold
        if sibling.link_density() >= 0.25 or is_full_article:
            return has_same_markup and meets_threshold
        is_paragraph = sibling.tag == "p" and sibling.n_chars >= _FULL_PARAGRAPH_CHARS
        is_continuation = has_same_markup and (
            best.classes != "" or best.tag == "section"
        )
        return (
            meets_threshold
            or is_paragraph
            or is_continuation
            or sibling.tag in _HEADING_TAGS
        )

    siblings = (element for element in elements if element.parent is best.parent)
    return [sibling for sibling in siblings if sibling is best or is_related(sibling)]
