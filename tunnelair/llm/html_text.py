"""Main content extraction from web pages using composite text density.

The method is from Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). An
element's density is its characters per tag, penalised by its link ratio. The element whose
children's densities have the largest sum is the content root. The lowest density on the path from
it up to the body is the threshold that other parts of the page must meet.

Density cannot distinguish an article from other prose, such as user comments. Elements whose tag,
role, class or id identifies them as boilerplate are therefore removed first.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import chain, filterfalse

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HTML tags, grouped by their role in text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset("script style title textarea noscript iframe".split())
_NON_CONTENT_TAGS = _RAW_TEXT_TAGS | frozenset(
    "template object svg canvas audio video select button".split()
)
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_PARAGRAPH_TAGS = frozenset("p h1 h2 h3 h4 h5 h6".split())
_TEXT_BLOCK_TAGS = _PARAGRAPH_TAGS | frozenset(
    "pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr th figure figcaption "
    "address summary hr".split()
)
_CONTAINER_TAGS = frozenset(
    "div section article main td center details fieldset hgroup".split()
)
_BLOCK_TAGS = _TEXT_BLOCK_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS

# Maps a start tag to the open elements it implicitly closes, as their end tags may be omitted.
_IMPLICITLY_CLOSED_BY = {
    "a": {"a"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a role, class or id that indicate boilerplate, and those that indicate the article.
_BOILERPLATE_KEYWORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination masthead header footer "
    "contentinfo sidebar complementary widget related share social notice alert cookie cookies "
    "consent banner popup modal dialog newsletter subscribe ad ads advert adverts advertisement "
    "adsbygoogle promo sponsor sponsored comment comments commentlist disqus replies".split()
)
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Modifier classes, like `has-sidebar`, describe an element's state or topic rather than its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:has|with|without|no|tag|category)[-_].*|.*[-_](?:open|closed|enabled|disabled)"
)

# A form with fewer paragraph characters than this is assumed to contain only help text.
_MIN_WRAPPER_FORM_CHARS = 200

# Matches a tag, comment or declaration. As in browsers, an unterminated one consumes the rest of
# the page. The standard library's parser retries instead, taking minutes on some malformed pages.
_MARKUP_PATTERN = re.compile(
    r"""<(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*)"""
    r"""(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?"""
    r"""|<!--.*?(?:-->|\Z)|<[!?/][^>]*>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


def with_main_text(
    pages: DataFrame, html_col: str = "html", output_col: str = "text"
) -> DataFrame:
    """Add each page's main text as `output_col`, replacing any existing column of that name.

    Blocks keep their order and are separated by a blank line; whitespace within a block is collapsed
    to a single space. Null or empty pages, and pages without prose, give an empty string. There is
    no limit on page length or depth, and malformed markup is tolerated. On density ties, the first
    candidate becomes the content root. Rows are processed independently, so duplicates are preserved
    and empty input gives empty output.
    """

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(page.as_py() or "") for page in pages], pa.string()
        )

    return pages.withColumn(
        output_col, F.arrow_udf(extract, "string")(F.col(html_col).cast("string"))
    )


def extract_main_text(html: str) -> str:
    page = _Page(html)
    elements = _remove_boilerplate(page.elements)
    _compute_densities(elements)
    _mark_content(elements)
    blocks: list[list[str]] = [[]]
    for element, text in page.flow:
        if element is None:
            blocks.append([])
        elif element.selected:
            blocks[-1].append(text)
    return "\n\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_ratio: float
) -> float:
    """Return characters per tag, scaled by a log factor that penalises link text and link count."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    safe_link_chars = max(link_chars, 1)
    base = math.log(
        chars / max(chars - link_chars, 1) * safe_link_chars
        + page_link_ratio * chars
        + math.e
    )
    return chars / tags * math.log(chars / safe_link_chars * tags / max(links, 1), base)


@dataclass(eq=False)
class _Element:
    """A DOM node. Metrics cover its whole subtree, except those prefixed with `own_`."""

    tag: str
    parent: _Element | None
    in_link: bool = False
    is_furniture: bool = False
    is_silent: bool = False
    own_chars: int = 0
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    articles: int = 0
    own_density: float = 0.0
    density: float = 0.0
    density_sum: float = 0.0
    densest: _Element | None = None
    selected: bool = False

    def path(self) -> Iterator[_Element]:
        """Yield this element and its ancestors, up to the body."""
        element = self
        while element is not None:
            yield element
            element = element.parent


class _Page:
    """A parsed page: `elements` in document order, and their text in `flow` (None ends a block).

    Inline formatting tags do not create elements, so that emphasis does not lower text density.
    """

    def __init__(self, html: str):
        self.elements = [_Element("body", None)]
        self.flow: list[tuple[_Element | None, str]] = []
        self._open = [("body", self.elements[0])]
        self._n_open: Counter[str] = Counter()
        html = _OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff"))
        pos = 0
        while markup := _MARKUP_PATTERN.search(html, pos):
            self._add_text(html[pos : markup.start()])
            pos = markup.end()
            tag = (markup["tag"] or "").lower()
            attributes = markup["attributes"]
            if markup["closing"]:
                self._end(tag)
            elif tag:
                self._start(tag, attributes)
                if attributes[-2:] in ("/", " /", '"/', "'/"):
                    self._end(tag)
                elif tag in _RAW_TEXT_TAGS:
                    pos = re.compile(rf"(?i)</{tag}\b|\Z").search(html, pos).start()
        self._add_text(html[pos:])

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            self.flow.append((None, ""))
        while (current := self._open[-1][1]).tag in _IMPLICITLY_CLOSED_BY.get(
            tag, ()
        ) or (tag in _BLOCK_TAGS and current.tag in _PARAGRAPH_TAGS):
            self._end(current.tag)
        if tag == "br":
            self._add_text(" ")
        if tag in _VOID_TAGS:
            return
        attributes = {
            name.lower(): value
            for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        is_link = tag == "a" and "href" in attributes
        skip_text = tag in _NON_CONTENT_TAGS or _is_hidden(attributes)
        is_boilerplate = _is_boilerplate(tag, attributes, self._n_open)
        if tag in _BLOCK_TAGS or is_link or skip_text or is_boilerplate:
            in_link = is_link or current.in_link
            skip_text = skip_text or current.is_silent
            current = _Element(tag, current, in_link, is_boilerplate, skip_text)
            self.elements.append(current)
        self._open.append((tag, current))
        self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.flow.append((None, ""))
        n_before = self._n_open[tag]
        while n_before and self._n_open[tag] == n_before:
            self._n_open[self._open.pop()[0]] -= 1

    def _add_text(self, raw_text: str) -> None:
        element = self._open[-1][1]
        if raw_text and not element.is_silent:
            text = unescape(raw_text)
            element.own_chars += len(text.strip())
            self.flow.append((element, text))


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _is_boilerplate(tag: str, attributes: dict[str, str], n_open: Counter[str]) -> bool:
    """Return whether an element's tag, role, class or id identifies it as boilerplate.

    Ignores article headers (they contain the headline), heading ids (they repeat the heading text)
    and markup inside code samples (its classes are only for syntax highlighting).
    """
    if n_open["pre"] or n_open["code"]:
        return False
    attr_names = (
        ("role", "class") if tag in _PARAGRAPH_TAGS - {"p"} else ("role", "class", "id")
    )
    attr_values = " ".join(
        attributes.get(name, "").strip("\"'") for name in attr_names
    ).split()
    attr_text = " ".join(filterfalse(_MODIFIER_CLASS_PATTERN.fullmatch, attr_values))
    words = {
        word.lower().rstrip(string.digits)
        for word in _NAME_TOKEN_PATTERN.findall(attr_text)
    }
    matches = {tag} & _BOILERPLATE_TAGS | words & _BOILERPLATE_KEYWORDS
    return bool(
        matches - {"header"}
        if n_open["article"] or words & _ARTICLE_KEYWORDS
        else matches
    )


def _remove_boilerplate(elements: list[_Element]) -> list[_Element]:
    """Drop boilerplate and return the elements that may contain the article.

    Some sites wrap the whole page in a form, or in a class like `sidebar-left`. An element is kept
    as a wrapper if it contains `main`, or both the headline and most of the page's text. A form
    with enough paragraph text is also kept if there is neither prose nor an `article` outside it.
    """
    chars = Counter()
    paragraph_chars = Counter()
    has_main = set()
    has_headline = set()
    for element in reversed(elements):
        chars[element] += element.own_chars
        chars[element.parent] += chars[element]
        paragraph_chars[element.parent] += (
            chars[element] if element.tag == "p" else paragraph_chars[element]
        )
        for tag, containers in (("main", has_main), ("h1", has_headline)):
            if element.tag == tag or element in containers:
                containers.update((element, element.parent))
    body = elements[0]
    wrappers = has_main | {
        element
        for element in has_headline - {None}
        if element.tag != "header" and 2 * chars[element] > chars[body]
    }
    candidates = _prune_boilerplate_subtrees(elements, wrappers)
    if any(e.tag == "article" or (e.own_chars and not e.in_link) for e in candidates):
        return candidates
    forms = {
        e
        for e in elements
        if e.tag == "form" and paragraph_chars[e] >= _MIN_WRAPPER_FORM_CHARS
    }
    return _prune_boilerplate_subtrees(elements, wrappers | forms)


def _prune_boilerplate_subtrees(
    elements: list[_Element], wrappers: set[_Element]
) -> list[_Element]:
    candidates = {elements[0]: None}
    for element in elements[1:]:
        should_prune = element.is_silent or (
            element.is_furniture and element not in wrappers
        )
        if element.parent in candidates and not should_prune:
            candidates[element] = None
    return list(candidates)


def _compute_densities(elements: list[_Element]) -> None:
    """Compute counts and densities in place, bottom-up. An element's own text counts as a child."""
    total_chars = sum(element.own_chars for element in elements)
    link_ratio = sum(e.own_chars for e in elements if e.in_link) / max(total_chars, 1)
    for element in reversed(elements):
        own_link_chars = element.own_chars * element.in_link
        element.chars += element.own_chars
        element.link_chars += own_link_chars
        element.own_density = composite_density(
            element.own_chars, 1, own_link_chars, 0, link_ratio
        )
        element.density_sum += element.own_density
        element.density = composite_density(
            element.chars, element.tags, element.link_chars, element.links, link_ratio
        )
        if element.densest is None or element.density_sum > element.densest.density_sum:
            element.densest = element
        if (parent := element.parent) is not None:
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.tags += element.tags + 1
            parent.links += element.links + (element.tag == "a")
            parent.articles += element.articles + (element.tag == "article")
            parent.density_sum += element.density
            if (
                parent.densest is None
                or element.densest.density_sum >= parent.densest.density_sum
            ):
                parent.densest = element.densest


def _mark_content(elements: list[_Element]) -> None:
    """Traverse top-down while density meets the threshold, selecting each element's densest subtree.

    A paragraph, a list or one of several sections is not a full article, so its enclosing container
    is used as the content root. Selecting part of an `article` element selects the whole element.
    If an `article` contains the content root or most of the prose, neighbouring elements must meet
    the threshold themselves or also be articles. Link lists below the threshold are always excluded.
    """
    body = elements[0]
    content_root = next(
        e for e in body.densest.path() if e.tag in _CONTAINER_TAGS or e is body
    )
    sections = [
        e for e in elements if e.tag == "section" and e.parent is content_root.parent
    ]
    if (
        content_root in sections
        and len(sections) > 1
        and content_root.parent is not body
    ):
        content_root = content_root.parent
    threshold = min(element.density for element in content_root.path())
    visited, article_of = {None}, {None: None}
    for element in elements:
        article_of[element] = (
            element if element.tag == "article" else article_of[element.parent]
        )
        if element.parent in visited and element.density >= threshold:
            visited.add(element)
    content = {
        content_root,
        *_find_headline_and_lead(content_root, elements),
        *(e.densest for e in visited - {None}),
    }
    content, article_ancestors = {article_of[e] or e for e in content}, set()
    dominant = (e for e in elements if 2 * e.chars > body.chars - body.link_chars)
    if article := next(
        (e for e in chain(content_root.path(), dominant) if e.tag == "article"), None
    ):
        content |= {article, *_find_headline_and_lead(article, elements)}
        article_ancestors = {e for e in article.path() if article_of[e] is None}
    for element in elements:
        is_link_list = (
            element.links > 1
            and element.tag not in _PARAGRAPH_TAGS
            and 3 * element.link_chars > 2 * element.chars
            and (element.density < threshold or element.link_chars == element.chars)
        )
        is_low_density_sibling = (
            element.parent in article_ancestors
            and element.density < threshold
            and not (element.tag == "article" or element.articles)
        )
        inherited = (
            element is not body
            and element.parent.selected
            and not is_low_density_sibling
        )
        element.selected = (inherited or element in content) and not is_link_list
    for element in article_ancestors:
        element.selected = element.own_density >= threshold


def _find_headline_and_lead(
    content_root: _Element, elements: list[_Element]
) -> list[_Element]:
    """Find the headline and lead just before `content_root`, which are too short to score as dense."""
    headline = next((e for e in reversed(elements) if e.tag == "h1"), None)
    siblings = [e for e in elements if e.parent is content_root.parent]
    if headline not in siblings:
        return []
    intro_elements = siblings[siblings.index(headline) : siblings.index(content_root)]
    return (
        intro_elements if all(element.links <= 1 for element in intro_elements) else []
    )
