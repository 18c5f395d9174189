"""Fault-tolerant HTML parser that produces a sequence of structural tokens.

A token is the start or end of a block-level element, or the text of one block. Its `key` hashes
the element path from the root, so identical tags or texts in different roles get different keys.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TABLE_TAGS = frozenset("table caption tr td th".split())
# Tags that HTML semantics define as non-content.
BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form fieldset dialog search".split()
)

# Block-level tags for text and for layout. All other tags are treated as inline.
_TEXT_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote address ul ol li dl dt dd figure figcaption details summary".split()
)
_LAYOUT_TAGS = BOILERPLATE_TAGS | frozenset(
    "div main article section center hgroup".split()
)
_BLOCK_TAGS = _TEXT_TAGS | TABLE_TAGS | _LAYOUT_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NEVER_SKIPPED_TAGS = _VOID_TAGS | {"html", "body"}

# Maps a start tag to the open tags it implicitly closes when their end tags are omitted.
_IMPLICITLY_CLOSED_TAGS = {"li": {"li"}, "tr": {"tr", "td", "th"}}
_IMPLICITLY_CLOSED_TAGS |= {
    tag: pair for pair in ({"dt", "dd"}, {"td", "th"}) for tag in pair
}

# Word prefixes in a class, id or role that suggest an element is boilerplate.
_AD_WORD_PATTERN = r"ad\b|ads|advert"
_BOILERPLATE_WORD_PATTERN = re.compile(
    rf"\b(?:{_AD_WORD_PATTERN}|banner|breadcrumb|comment|complementary|consent|contentinfo|cookie"
    r"|footer|header|menu|modal|nav|newsletter|notice|popup|promo|related|sidebar|sponsor|widget)"
)

_ATTRIBUTES_PATTERN = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|template|iframe|svg|select|button)(?![\w-])"
    rf"{_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTES_PATTERN})>?"
    r"|[!?/][^>]*>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_TITLE = re.compile(r"<title\b[^<>]*>([^<]*)", re.IGNORECASE)
_FRAGMENT_HREF = re.compile(r"""href\s*=\s*+["']?#""", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Truncate to eight digits: Python rejects huge integer strings, and eight exceed any code point.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class BoilerplateHint(IntEnum):
    """How strongly an element's attributes indicate boilerplate, in increasing confidence."""

    NONE = 0
    PART_OF_A_NAME = 1
    WHOLE_NAME = 2
    ADVERT = 3
    HIDDEN = 4


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. `first` and `last` are the indices of its start and end tokens.

    A box is a container of paragraphs, headings, lists and tables. `box` is the nearest enclosing
    one, possibly the element itself, and `block` is the box's child that contains the element.
    """

    tag: str
    key: int
    parent: "Element | None"
    hint: BoilerplateHint
    first: int
    last: int = 0
    children: list["Element"] = field(default_factory=list)
    box: "Element | None" = None
    block: "Element | None" = None

    def holds(self, token_index: int) -> bool:
        return self.first <= token_index <= self.last

    def set_flow(self, is_box: bool) -> None:
        """Set `box` and `block`. Must be called on the parent first."""
        self.box = self if is_box else self.parent.box
        self.block = (
            self if is_box or self.parent is self.parent.box else self.parent.block
        )


class Token(NamedTuple):
    """A tag or text token. `text` is empty for tags; `n_linked` counts characters inside links."""

    key: int
    element: Element
    text: str = ""
    n_linked: int = 0


class Page(NamedTuple):
    """A parsed page. `elements` is in pre-order, so parents precede their children."""

    title: str
    tokens: list[Token]
    elements: list[Element]


def parse(html: str) -> Page:
    parser = _PageParser(html)
    return Page(parser.title, parser.tokens, parser.elements)


class _PageParser:
    def __init__(self, html: str) -> None:
        root = Element("", 0, None, BoilerplateHint.NONE, 0)
        title = _TITLE.search(html)
        self.title = " ".join(_decode_entities(title[1]).split()) if title else ""
        self.elements = [root]
        self.tokens = [Token(root.key, root)]
        self._current = root
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._n_linked = 0
        self._in_link = self._after_break = False
        self._skipped_tag, self._skipped_depth = "", 0

        parts = _MARKUP_PATTERN.split(html)
        self._add_text(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag:
                self._add_tag(tag.lower(), attributes, is_end=bool(slash))
            if text:
                self._add_text(text)
        self._end_block()
        while self._current:
            self._close()
        self._find_boxes()

    def _find_boxes(self) -> None:
        """Determine which elements are boxes (text containers).

        A plain leaf `div` is not a box if it has siblings with the same key or is inside a list.
        A table cell with multiple blocks is one.
        """
        sibling_counts = Counter(
            (element.parent, element.key) for element in self.elements
        )
        for element in self.elements:
            parent = element.parent
            children = element.children
            if element.tag in TABLE_TAGS:
                is_box = element.tag == "td" and len(children) > 1
            elif element.tag in _TEXT_TAGS:
                is_box = element.tag in ("p", "ul", "ol") and element.hint
            else:
                is_box = children or element.hint or element.tag != "div"
                is_box = (
                    is_box
                    or sibling_counts[parent, element.key] == 1
                    and parent is parent.box
                )
            element.set_flow(bool(is_box))

    def _add_text(self, raw_text: str) -> None:
        if not self._skipped_depth:
            text = _decode_entities(raw_text)
            self._pieces.append(text)
            self._n_linked += len(text.strip()) if self._in_link else 0
            self._after_break &= text.isspace()

    def _add_tag(self, tag: str, attributes: str, is_end: bool) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if not is_end:
                self._open(tag, attributes)
            elif self._n_open[tag]:
                while self._close() != tag:
                    pass
        elif tag == "hr" or tag == "br" and self._after_break:
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif self._skipped_depth:
            self._skipped_depth += (tag == self._skipped_tag) * (-1 if is_end else 1)
        elif (
            tag not in _NEVER_SKIPPED_TAGS
            and _parse_role_and_hint(attributes)[1] >= BoilerplateHint.ADVERT
        ):
            self._skipped_tag, self._skipped_depth = tag, 1
        elif tag == "a":
            is_heading_anchor = (
                self._current.tag in HEADING_TAGS and _FRAGMENT_HREF.search(attributes)
            )
            self._in_link = (
                not is_end and "href" in attributes.lower() and not is_heading_anchor
            )

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            key = _token_key(f">{text}", self._current)
            self.tokens.append(
                Token(key, self._current, text, min(self._n_linked, len(text)))
            )
        self._pieces, self._n_linked, self._skipped_depth, self._after_break = (
            [],
            0,
            0,
            False,
        )

    def _open(self, tag: str, attributes: str) -> None:
        while (
            self._current.tag == "p"
            or self._current.tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ())
        ):
            self._close()
        parent, (role, hint) = self._current, _parse_role_and_hint(attributes)
        key = _token_key(f"<{tag} {role}", parent)
        element = Element(tag, key, parent, hint, len(self.tokens))
        parent.children.append(element)
        self.elements.append(element)
        self.tokens.append(Token(key, element))
        self._n_open[tag] += 1
        self._current = element

    def _close(self) -> str:
        element = self._current
        element.last = len(self.tokens)
        self.tokens.append(Token(element.key + 1, element))
        self._n_open[element.tag] -= 1
        self._current, self._in_link = element.parent, False
        return element.tag


def _token_key(content: str, parent: Element) -> int:
    """Return an even hash that fits in a signed long. An element's end token uses key + 1."""
    return xxh3_64_intdigest(content.encode(), parent.key) >> 2 << 1


def _decode_entities(raw_text: str) -> str:
    return unescape(
        _DECIMAL_REFERENCE.sub(r"&#\1", raw_text) if "&#" in raw_text else raw_text
    )


def _parse_role_and_hint(attributes: str) -> tuple[str, BoilerplateHint]:
    """Return an element's first class, id or role name, without digits, and its boilerplate hint.

    Only the first name is returned because the others often vary.
    """
    if not attributes:
        return "", BoilerplateHint.NONE
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    if "hidden" in values or _HIDDEN_STYLE.search(values.get("style", "").lower()):
        return "", BoilerplateHint.HIDDEN
    return next(filter(None, map(_normalize_name, names)), ""), max(
        map(hint_of, names), default=BoilerplateHint.NONE
    )


def hint_of(name: str) -> BoilerplateHint:
    """Return the boilerplate hint for a class, id, role or heading."""
    words = _normalize_name(name)
    if not _BOILERPLATE_WORD_PATTERN.search(words):
        return BoilerplateHint.NONE
    if " " in words:
        return BoilerplateHint.PART_OF_A_NAME
    return (
        BoilerplateHint.ADVERT
        if re.match(_AD_WORD_PATTERN, words)
        else BoilerplateHint.WHOLE_NAME
    )


@lru_cache(4096)
def _normalize_name(name: str) -> str:
    return " ".join(_NAME_WORD_PATTERN.findall(name)).lower()
