"""A lenient HTML parser with subtree hashing and main content extraction.

Parsing and extraction run in linear time and use no recursion, so malformed or deeply nested markup
cannot stall or fail a task.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Container, Iterator
from functools import lru_cache
from html import unescape

from xxhash import xxh3_64_intdigest

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = (
    "iframe",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
)
# Open blocks that each start tag implicitly closes. Other block tags only close an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    **dict.fromkeys(("dt", "dd"), {"p", "dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"p", "td", "th"}),
    "tr": {"p", "td", "th", "tr"},
    **dict.fromkeys(HEADINGS, {"p", *HEADINGS}),
}

# Tags, ARIA roles and class or id keywords that identify boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies share sidebar social sponsor sponsored subscribe""".split()
)
# Classes such as "has-sidebar" or "tag-cookies" describe the article and do not indicate boilerplate.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | ({"|".join(RAW_TEXT_TAGS)})(?=[\s>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_LINE_BREAK = None


class Element:
    """A tree node covering ``items[start:stop]`` of its page. ``size`` is its text length, excluding links."""

    __slots__ = (
        "block",
        "children",
        "digest",
        "holds",
        "link_size",
        "mark",
        "parent",
        "size",
        "start",
        "stop",
        "tag",
    )

    def __init__(
        self, tag: str, mark: str | None, parent: Element | None, start: int
    ) -> None:
        self.tag = tag
        self.mark = mark
        self.parent = parent
        self.start = start
        self.block = self if parent is None or tag in BLOCK_TAGS else parent.block
        self.children: list[Element] = []
        # Tracks which of "main" and "h1" occur in this subtree, including the element itself.
        self.holds = {"main"} if mark == "main" else {"h1"} if tag == "h1" else set()
        self.stop = self.size = self.link_size = self.digest = 0


class Page:
    """A parsed HTML page. Subtree hashes are based on tags and words, ignoring attributes."""

    def __init__(self, html: str) -> None:
        self._items: list[str | None] = []
        self._blocks: list[Element] = []
        self._body = self._current = Element("body", None, None, 0)
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._contents: list[list[str]] = [[]]
        parts = _MARKUP.split(html)
        self._add_text(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text:
                self._add_text(text)
        while self._current is not self._body:
            self._close(self._current)
        self._body.stop = len(self._items)

    def subtree_hashes(self) -> set[int]:
        """Return the subtree hashes of all block elements that contain text."""
        return {block.digest for block in self._blocks}

    def main_text(
        self, frequent_hashes: Container[int] = (), template_hashes: Container[int] = ()
    ) -> str:
        """Extract the main content, one block per line.

        Subtrees matching ``frequent_hashes`` are removed. If the page explicitly marks its article, only
        those matching ``template_hashes`` are removed, and only if they total less than half of its text.
        """
        boilerplate = set(self._clutter())
        if article := self._marked_article(boilerplate):
            template_blocks = [
                e
                for e in _walk(article, boilerplate, template_hashes)
                if e.digest in template_hashes
            ]
            is_under_half = (
                2 * sum(element.size for element in template_blocks) < article.size
            )
            return self._text(
                article,
                boilerplate.union(template_blocks) if is_under_half else boilerplate,
            )
        excluded = boilerplate | {
            e for e in self._blocks if e.digest in frequent_hashes or _is_link_list(e)
        }
        return self._text(self._around_headline(excluded), excluded)

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERSIZED_CHAR_REF.sub("�", text))
        self._items.append(text)
        if normalized := " ".join(text.split()):
            self._contents[-1].append(normalized)
            self._current.size += len(normalized)

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            while self._current.block.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close(self._current.block)
            self._items.append(_LINE_BREAK)
        elif (
            tag in VOID_TAGS
            or tag in ("html", "head", "body")
            or (attributes.endswith("/") and tag != "a")
        ):
            if tag in ("br", "hr"):
                self._items.append(_LINE_BREAK)
            return
        element = Element(
            tag,
            _classify_element(tag, "" if tag == "a" else attributes),
            self._current,
            len(self._items),
        )
        self._current.children.append(element)
        self._current = element
        self._open[tag].append(element)
        self._contents.append([tag])

    def _end_tag(self, tag: str) -> None:
        element = self._open[tag][-1] if self._open[tag] else None
        # An inline formatting end tag does not close a block opened inside that element.
        if element and (
            tag in BLOCK_TAGS or element.mark or element.block is self._current.block
        ):
            self._close(element)
        elif tag in ("p", "br"):
            self._items.append(_LINE_BREAK)

    def _close(self, outermost: Element) -> None:
        """Close all open elements up to and including ``outermost``."""
        while self._current is not outermost.parent:
            element = self._current
            parent = self._current.parent
            digest = xxh3_64_intdigest("\0".join(self._contents.pop()).encode()) >> 1
            element.stop = len(self._items)
            if element.tag == "a":
                element.size, element.link_size = 0, element.size + element.link_size
            if element.size or element.link_size:
                self._contents[-1].append(str(digest))
                parent.size += element.size
                parent.link_size += element.link_size
                parent.holds |= element.holds
                if element.block is element:
                    element.digest = digest
                    self._blocks.append(element)
            if element.block is element:
                self._items.append(_LINE_BREAK)
            self._open[element.tag].pop()
            self._current = parent

    def _clutter(self) -> Iterator[Element]:
        """Yield the outermost boilerplate elements that do not wrap the main content."""
        stack = [self._body]
        while stack:
            element = stack.pop()
            has_most_text = (
                element.tag != "header" and 2 * element.size > self._body.size
            )
            if (
                element.mark != "clutter"
                or "main" in element.holds
                or ("h1" in element.holds and has_most_text)
            ):
                stack += element.children
            else:
                yield element

    def _marked_article(self, excluded: set[Element]) -> Element | None:
        """Return the best "article" element, falling back to "main". A size threshold filters out teasers."""
        sizes = _remaining_sizes(self._body, excluded)
        for mark in ("article", "main"):
            candidates = [
                element
                for element, size in sizes.items()
                if element.mark == mark
                and (element.holds or 4 * size > sizes[self._body])
            ]
            if candidates:
                return max(
                    candidates,
                    key=lambda element: ("h1" in element.holds, sizes[element]),
                )
        return None

    def _around_headline(self, excluded: set[Element]) -> Element:
        """Return the smallest element with a headline and over half of the other text, or else the body."""
        sizes = _remaining_sizes(self._body, excluded)
        headline_size = sum(
            size for element, size in sizes.items() if element.tag == "h1"
        )
        size_threshold = headline_size + (sizes[self._body] - headline_size) / 2
        candidates = [
            element
            for element, size in sizes.items()
            if "h1" in element.holds and size > size_threshold
        ]
        return candidates[-1] if candidates else self._body

    def _text(self, root: Element, excluded: set[Element]) -> str:
        excluded_ranges = []
        for element in (
            child
            for parent in _walk(root, excluded)
            for child in parent.children
            if child in excluded
        ):
            if (
                root.mark
                and element.mark == "clutter"
                and "h1" in element.holds
                and element.tag != "h1"
            ):
                # Keep the headline when removing the article's own header.
                headline = next(node for node in _walk(element, ()) if node.tag == "h1")
                excluded_ranges += [
                    (element.start, headline.start),
                    (headline.stop, element.stop),
                ]
            else:
                excluded_ranges.append((element.start, element.stop))
        lines, position = [[]], root.start
        for start, stop in [*sorted(excluded_ranges), (root.stop, root.stop)]:
            for item in self._items[position:start]:
                if item is _LINE_BREAK:
                    lines.append([])
                else:
                    lines[-1].append(item)
            position = stop
        return "\n".join(
            filter(None, (" ".join("".join(line).split()) for line in lines if line))
        )


def _walk(
    root: Element, excluded: Container[Element], leaf_hashes: Container[int] = ()
) -> Iterator[Element]:
    """Traverse ``root`` in pre-order, skipping ``excluded`` subtrees and not descending into ``leaf_hashes``."""
    stack = [root]
    while stack:
        yield (element := stack.pop())
        if element.children and element.digest not in leaf_hashes:
            stack += [
                child for child in reversed(element.children) if child not in excluded
            ]


def _remaining_sizes(root: Element, excluded: set[Element]) -> dict[Element, int]:
    sizes = {element: element.size for element in _walk(root, excluded)}
    for element in reversed(sizes):
        for child in element.children:
            sizes[element] -= child.size - sizes.get(child, 0)
    return sizes


def _is_link_list(block: Element) -> bool:
    return (
        block.link_size > 3 * block.size
        and not block.holds
        and block.tag not in HEADINGS
    )


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str) -> str | None:
    """Classify an element by its markup as "clutter" (boilerplate), "article", "main" or None."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    role = attrs.get("role", "").lower()
    is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    if (
        tag in BOILERPLATE_TAGS
        or role in BOILERPLATE_ROLES
        or is_hidden
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    ):
        return "clutter"
    if "main" in (tag, role):
        return "main"
    # Heading ids are generated from their text, and span classes are often just syntax highlighting.
    if tag not in HEADINGS and tag != "span":
        for name in f"{attrs.get('class', '')} {attrs.get('id', '')}".split():
            words = {word.lower() for word in _NAME_WORD.findall(name)}
            if words & BOILERPLATE_KEYWORDS and not words & _MODIFIER_WORDS:
                return "clutter"
    return "article" if "article" in (tag, role) else None
