"""Fault-tolerant HTML parsing into block elements and tokens for template detection.

A token is a start tag, an end tag or the text of a block. Each token is hashed with its role (a
hash of its DOM path), so the same tag or text at a different path produces a different token.
"""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest

# The two lowest bits of a token encode its kind.
START, END, TEXT, KIND_BITS = 0, 1, 2, 3

CONTAINER_TAGS = frozenset("article center div main section table tbody td tr".split())
PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_BOILERPLATE_TAGS = frozenset(
    """aside button dialog footer form header iframe menu nav noscript object select svg
    template""".split()
)
_OTHER_BLOCK_TAGS = (
    "address caption dd details dl dt fieldset figcaption figure hgroup li ol summary"
)
_BLOCK_TAGS = (
    CONTAINER_TAGS
    | PROSE_TAGS
    | _BOILERPLATE_TAGS
    | {*_OTHER_BLOCK_TAGS.split(), "tfoot", "th", "thead", "ul"}
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset(("html", "head", "body"))
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe widget""".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|textarea|title)(?![\w-]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as has-sidebar or tag-social do not identify the element's purpose.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|without|no|tag|category)[-_A-Z]")
_NUMERIC_SUFFIX_PATTERN = re.compile(r"[-_]\d+")
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Element:
    """A block element. ``role`` is the hash of its DOM path and also serves as its start token."""

    tag: str
    role: int
    parent: "Element | None"
    in_article: bool = False
    is_furniture: bool = False


class TextBlock(NamedTuple):
    """The text between block tags. ``plain_chars`` counts the characters outside links."""

    element: Element
    token: int
    text: str
    plain_chars: int


class Page:
    """A parsed HTML page with its ``elements``, text ``blocks`` and ``tokens`` in document order."""

    def __init__(self, html: str) -> None:
        self._open = Element("body", START, None)
        self.elements = [self._open]
        self.blocks = []
        self.tokens = [START]
        self._open_tags = Counter()
        self._namesakes = Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        position = 0
        for match in _MARKUP_PATTERN.finditer(html):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            _, is_end_tag, tag, attributes = match.groups()
            if is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(html[position:])
        while self._open:
            self._close()
        self._settle_furniture()

    def sums(
        self, element_values: Iterable[tuple[Element, float]]
    ) -> dict[Element, float]:
        """Return the sum of the values in each element's subtree, including its own."""
        totals = dict.fromkeys(self.elements, 0)
        for element, value in element_values:
            totals[element] += value
        for element in self.elements[:0:-1]:
            totals[element.parent] += totals[element]
        return totals

    def within(self, roots: Iterable[Element]) -> set[Element]:
        """Return the given elements and all of their descendants."""
        subtree_elements = set(roots)
        for element in self.elements if subtree_elements else ():
            if element.parent in subtree_elements:
                subtree_elements.add(element)
        return subtree_elements

    def _start(self, tag: str, attributes: str) -> None:
        if (
            tag in _VOID_TAGS
            or tag in _IMPLIED_TAGS
            or attributes.endswith("/")
            and tag in _BOILERPLATE_TAGS
        ):
            self._pieces.append(" " if tag in ("br", "hr") else "")
            return
        self._in_link |= tag == "a"
        name, boilerplate_hints = (
            _parse_attributes(attributes) if attributes else ("", set())
        )
        if tag not in _BLOCK_TAGS and not boilerplate_hints:
            return
        while tag in _BLOCK_TAGS and self._open.tag in (
            "p",
            *_IMPLICITLY_CLOSED_TAGS.get(tag, ()),
        ):
            self._close()
        self._flush()
        parent = self._open
        if tag in _BOILERPLATE_TAGS:
            boilerplate_hints.add(tag)
        if parent.in_article:
            boilerplate_hints.discard("header")
        if not name and tag in ("div", "table", "td"):
            # Unnamed containers can only be distinguished by their sibling index.
            self._namesakes[parent, tag] += 1
            name = str(self._namesakes[parent, tag])
        role = _hash_token(f"{tag} {name}", parent.role, START)
        self._open = Element(
            tag,
            role,
            parent,
            parent.in_article or tag == "article",
            bool(boilerplate_hints),
        )
        self._open_tags[tag] += 1
        self.elements.append(self._open)
        self.tokens.append(role)

    def _end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open_tags[tag] > 0:
            self._in_link &= tag in PROSE_TAGS
            while self._close() != tag:
                pass
        elif tag in _BLOCK_TAGS or tag == "br":
            self._flush()

    def _close(self) -> str:
        self._flush()
        closed, self._open = self._open, self._open.parent
        self._open_tags[closed.tag] -= 1
        self.tokens.append(closed.role | END)
        return closed.tag

    def _add_text(self, fragment: str) -> None:
        fragment = unescape(
            _OVERSIZED_CHAR_REF_PATTERN.sub(r"&#\1", fragment)
            if "&#" in fragment
            else fragment
        )
        self._pieces.append(fragment)
        self._link_chars += len(fragment) * self._in_link

    def _flush(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            token = _hash_token(text, self._open.role, TEXT)
            self.blocks.append(
                TextBlock(self._open, token, text, max(len(text) - self._link_chars, 0))
            )
            self.tokens.append(token)
        self._pieces, self._link_chars = [], 0

    def _settle_furniture(self) -> None:
        """Propagate the boilerplate flag (``is_furniture``) from elements to their descendants.

        A wrapper's own flag is cleared if it contains <main>, or an <h1> and most non-link text.
        """
        char_counts = self.sums(
            (block.element, block.plain_chars) for block in self.blocks
        )
        h1_counts = self.sums((el, 1) for el in self.elements if el.tag == "h1")
        main_counts = self.sums((el, 1) for el in self.elements if el.tag == "main")
        for element in self.elements[1:]:
            if element.is_furniture and element.tag in ("form", *CONTAINER_TAGS):
                has_most_text = 2 * char_counts[element] > char_counts[self.elements[0]]
                element.is_furniture = not (
                    main_counts[element] or h1_counts[element] and has_most_text
                )
            element.is_furniture |= element.parent.is_furniture


def _hash_token(content: str, role: int, kind: int) -> int:
    return xxh64_intdigest(content.encode(), role) >> 1 & ~KIND_BITS | kind


def _parse_attributes(attributes: str) -> tuple[str, set[str]]:
    """Return the name that distinguishes an element from its siblings, and its boilerplate hints."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    semantic_names = " ".join(
        name for name in names.split() if not _MODIFIER_CLASS_PATTERN.search(name)
    )
    boilerplate_hints = {
        part.lower() for part in _NAME_PART_PATTERN.findall(semantic_names)
    } & _BOILERPLATE_KEYWORDS
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        boilerplate_hints.add("hidden")
    return (
        _NUMERIC_SUFFIX_PATTERN.sub("", next(iter(names.split()), "")),
        boilerplate_hints,
    )
