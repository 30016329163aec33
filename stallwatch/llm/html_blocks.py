"""Split an HTML page into blocks of visible text, excluding boilerplate identified by its markup."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from itertools import accumulate
from typing import NamedTuple

# Matches comments, raw text elements, tags (slash, name and attributes), and declarations.
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s>])[^>]*+(?<!/)>.*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTML tags grouped by layout role.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "p pre blockquote li dd dt figcaption caption".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | frozenset(
    "address article aside body center details dialog div dl fieldset figure footer form header hgroup hr main menu "
    "nav ol section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

# Keywords in a class, id or role that indicate boilerplate, grouped by category.
_HEADER_KEYWORDS = frozenset("header masthead".split())
_BOILERPLATE_KEYWORDS = _HEADER_KEYWORDS | frozenset(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar search "
    "banner footer contentinfo copyright "
    "sidebar aside complementary related recommended share sharing social "
    "notice cookie cookies consent gdpr newsletter subscribe signup popup modal dialog alert disclaimer "
    "ad ads advert adverts advertisement advertising promo sponsor sponsored "
    "comment comments reply replies".split()
)
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())
# Classes with these prefixes describe the layout or topic rather than the element itself.
_MODIFIER_CLASS_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

MAX_LINK_DENSITY = 0.5
MIN_THREAD_ENTRIES = 3
MAX_ENTRY_CHARS = 500


class PageBlocks(NamedTuple):
    """A page's candidate article blocks, in page order.

    `declared` is true if the markup identifies the blocks as an article. For each block, `holders` is the index of the
    element containing it and its sibling paragraphs; `closeness` is the number of ancestors it shares with the
    headline inside the page's main content; and `threaded` is whether it is laid out like a comment.
    """

    declared: bool
    blocks: list[str]
    holders: list[int]
    closeness: list[int]
    threaded: list[bool]


@dataclass(slots=True)
class _Element:
    """An element spanning blocks `first` to `end`, exclusive. `box` is the index of the nearest block-level element."""

    tag: str
    box: int = 0
    holder: int = 0
    first: int = 0
    end: int = 0
    parent_box: int = 0
    role: str = ""
    unread: bool = False
    in_link: bool = False
    in_article: bool = False


def _classify_element(tag: str, attributes: str, in_article: bool) -> str:
    """Classify an element from its markup as "unread" (ignored), "article", "main", "furniture" (boilerplate) or ""."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    if hidden or tag in _IGNORED_TAGS:
        return "unread"
    names = [
        name
        for name in attrs.get("class", "").split()
        if not name.startswith(_MODIFIER_CLASS_PREFIXES)
    ]
    # Skip heading and anchor ids, which are usually generated from their text.
    names += (
        [attrs.get("id", ""), attrs.get("role", "")]
        if tag in _BLOCK_TAGS and tag not in _HEADING_TAGS
        else []
    )
    words = {word.lower() for word in _NAME_WORD_PATTERN.findall(" ".join(names))}
    boilerplate_markers = words & _BOILERPLATE_KEYWORDS | {tag} & _BOILERPLATE_TAGS
    if in_article or words & _ARTICLE_KEYWORDS:
        boilerplate_markers -= _HEADER_KEYWORDS
    if tag == "main" or attrs.get("role") == "main":
        return "main"
    if boilerplate_markers and tag not in ("html", "body"):
        return "furniture" if tag in _BLOCK_TAGS else "unread"
    return "article" if tag == "article" or attrs.get("role") == "article" else ""


class _PageParser:
    """Parses a page into text blocks and block-level elements.

    Like a browser, it closes unclosed elements and ignores unmatched end tags.
    """

    def __init__(self, html: str) -> None:
        self.elements = [_Element("")]
        self.texts: list[str] = []
        self.boxes: list[_Element] = []
        self.link_shares: list[float] = []
        self._stack = self.elements[:]
        self._open_by_tag: dict[str, list[_Element]] = defaultdict(list)
        self._pending: list[str] = []
        self._link_chars = 0

        parts = _MARKUP_PATTERN.split(html)
        self._read(parts[0])
        for closing_slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing_slash:
                self._close(tag.lower())
            elif tag:
                self._open(tag.lower(), attributes)
            if text:
                self._read(text)
        self._end_block()
        for element in self._stack:
            element.end = len(self.texts)

    def _read(self, text: str) -> None:
        if not self._stack[-1].unread:
            self._pending.append(unescape(text))
            self._link_chars += (
                len(self._pending[-1].strip()) if self._stack[-1].in_link else 0
            )

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self.texts.append(text)
                self.boxes.append(self.elements[self._stack[-1].box])
                self.link_shares.append(self._link_chars / len(text))
            self._pending, self._link_chars = [], 0

    def _open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            for unclosed in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self.elements[self._stack[-1].box].tag == unclosed:
                    self._close(unclosed)
        elif tag == "br":
            self._read(" ")
        if (
            tag in _VOID_TAGS
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            return

        parent = self._stack[-1]
        role = (
            _classify_element(tag, attributes, parent.in_article)
            if attributes or tag not in _PARAGRAPH_TAGS
            else ""
        )
        element = _Element(
            tag,
            parent.box,
            parent.holder,
            len(self.texts),
            parent_box=parent.box,
            role=role,
        )
        element.unread = parent.unread or role == "unread"
        element.in_link = parent.in_link or tag == "a" and "href" in attributes.lower()
        element.in_article = parent.in_article or role == "article"
        if tag in _BLOCK_TAGS:
            element.box = len(self.elements)
            element.holder = parent.holder if tag in _PARAGRAPH_TAGS else element.box
            self.elements.append(element)
        self._stack.append(element)
        self._open_by_tag[tag].append(element)

    def _close(self, tag: str) -> None:
        open_elements = self._open_by_tag[tag]
        if (
            not open_elements
            or tag not in _BLOCK_TAGS
            and open_elements[-1].box != self._stack[-1].box
        ):
            return
        if tag in _BLOCK_TAGS:
            self._end_block()
        target, closed = open_elements[-1], None
        while closed is not target:
            closed = self._stack.pop()
            closed.end = len(self.texts)
            self._open_by_tag[closed.tag].pop()


class _BlockPrefixSums:
    """Prefix sums of per-block values, for looking up the total over an element's span."""

    def __init__(self, values: list[int]) -> None:
        self._before = [0, *accumulate(values)]

    def __getitem__(self, element: _Element) -> int:
        return self._before[element.end] - self._before[element.first]


def _non_boilerplate_mask(page: _PageParser) -> list[bool]:
    """Return a mask of blocks outside boilerplate. Wrappers around the headline and most of the text are exempt."""
    char_counts = _BlockPrefixSums([len(text) for text in page.texts])
    headline_counts = _BlockPrefixSums([element.tag == "h1" for element in page.boxes])
    depth_deltas = [0] * (len(page.texts) + 1)
    for element in page.elements:
        if element.role == "furniture":
            is_page_wrapper = (
                headline_counts[element]
                and 2 * char_counts[element] > char_counts[page.elements[0]]
            )
            if not (
                is_page_wrapper and element.tag in ("form", "div", "section", "article")
            ):
                depth_deltas[element.first] += 1
                depth_deltas[element.end] -= 1
    return [depth == 0 for depth in accumulate(depth_deltas[:-1])]


def _comment_thread_mask(page: _PageParser) -> list[bool]:
    """Return a mask of blocks in comment threads: containers holding only several short divs of plain paragraphs."""
    char_counts = _BlockPrefixSums([len(text) for text in page.texts])
    children = defaultdict(list)
    for element in page.elements[1:]:
        if char_counts[element]:
            children[element.parent_box].append(element)

    def is_thread_entry(element: _Element) -> bool:
        only_paragraphs = all(
            child.tag == "p" for child in children.get(element.box, ())
        )
        return (
            element.tag == "div"
            and only_paragraphs
            and char_counts[element] <= MAX_ENTRY_CHARS
        )

    threaded = [False] * len(page.texts)
    for parent_index, entries in children.items():
        thread = page.elements[parent_index]
        if thread.tag in ("div", "section") and len(entries) >= MIN_THREAD_ENTRIES:
            if (
                sum(char_counts[entry] for entry in entries if is_thread_entry(entry))
                == char_counts[thread]
            ):
                threaded[thread.first : thread.end] = [True] * (
                    thread.end - thread.first
                )
    return threaded


def page_blocks(html: str) -> PageBlocks:
    """Return the blocks of the page's article element, falling back to main content blocks with low link density."""
    page = _PageParser(html.removeprefix("\N{BYTE ORDER MARK}"))
    is_content = _non_boilerplate_mask(page)
    char_counts = _BlockPrefixSums(
        [len(text) * keep for text, keep in zip(page.texts, is_content)]
    )
    is_headline = [
        keep and element.tag == "h1" for element, keep in zip(page.boxes, is_content)
    ]
    headline_counts = _BlockPrefixSums(is_headline)

    def find_best_element(role: str) -> _Element | None:
        candidates = (
            element
            for element in page.elements
            if element.role == role and char_counts[element]
        )
        return max(
            candidates,
            key=lambda element: (headline_counts[element] > 0, char_counts[element]),
            default=None,
        )

    main = find_best_element("main") or page.elements[0]
    article = find_best_element("article")
    # Teasers and comments are marked up as articles too, but have neither the headline nor much of the text.
    if article and (
        headline_counts[article] or 3 * char_counts[article] >= char_counts[main]
    ):
        texts = [
            page.texts[block]
            for block in range(article.first, article.end)
            if is_content[block]
        ]
        return PageBlocks(
            True, texts, [0] * len(texts), [0] * len(texts), [False] * len(texts)
        )

    span = range(main.first, main.end)
    blocks = [
        block
        for block in span
        if is_content[block] and page.link_shares[block] <= MAX_LINK_DENSITY
    ]
    headline = next((block for block in blocks if is_headline[block]), -1)
    depth_deltas = [0] * (len(page.texts) + 1)
    for element in page.elements[main.box + 1 :]:
        if element.first <= headline < element.end and element.tag != "body":
            depth_deltas[element.first] += 1
            depth_deltas[element.end] -= 1
    closeness = list(accumulate(depth_deltas))
    threaded = _comment_thread_mask(page)
    return PageBlocks(
        False,
        [page.texts[block] for block in blocks],
        [page.boxes[block].holder for block in blocks],
        [closeness[block] for block in blocks],
        [threaded[block] for block in blocks],
    )
