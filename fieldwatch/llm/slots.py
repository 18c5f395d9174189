"""Content statistics for a page's template slots, in a form that can be averaged per host."""

from collections import Counter
from collections.abc import Container
from typing import NamedTuple

from fieldwatch.llm.markup import HEADING_TAGS, Page, Token

# Token kinds. Tags are numbered before text tokens.
BOX_START, OTHER_START, END, PARAGRAPH, OTHER_TEXT = range(5)


class Outline(NamedTuple):
    """A page's tokens without their text. `is_first` marks each key's first occurrence."""

    keys: list[int]
    kinds: list[int]
    lengths: list[int]
    linked: list[int]
    is_first: list[bool]


class SlotStats(NamedTuple):
    """Content statistics summed over all elements with the same key on a page.

    `prose` (non-link characters) and `n_paragraphs` count only non-template text whose nearest
    enclosing box is one of these elements. `n_chars` and `n_linked` cover all descendant text.
    """

    prose: float = 0
    n_paragraphs: float = 0
    n_chars: float = 0
    n_linked: float = 0
    n_times: float = 0

    @property
    def link_share(self) -> float:
        return self.n_linked / self.n_chars if self.n_chars else 0.0

    @property
    def paragraph_length(self) -> float:
        return self.prose / self.n_paragraphs if self.n_paragraphs else 0.0


EMPTY_SLOT = SlotStats()


def is_link(token: Token) -> bool:
    return 2 * token.n_linked > len(token.text)


def is_paragraph(token: Token) -> bool:
    """Return whether the token is body text rather than a heading, link, list item or table cell."""
    element = token.element
    return (
        element.block is element
        and element.tag not in HEADING_TAGS
        and not is_link(token)
    )


def build_outline(page: Page) -> Outline:
    keys, _, texts, link_lengths = map(list, zip(*page.tokens))
    kinds = [
        PARAGRAPH if t.text and is_paragraph(t) else OTHER_TEXT for t in page.tokens
    ]
    for element in page.elements:
        kinds[element.first] = BOX_START if element.box is element else OTHER_START
        kinds[element.last] = END
    first_index: dict[int, int] = {}
    is_first = [first_index.setdefault(key, i) == i for i, key in enumerate(keys)]
    return Outline(keys, kinds, list(map(len, texts)), link_lengths, is_first)


def compute_slot_stats(
    outline: Outline, template_keys: Container[int]
) -> dict[int, SlotStats]:
    """Compute `SlotStats` per element key. `template_keys` identifies the template's static text."""
    prose, n_paragraphs, n_chars, n_linked, n_times = totals = [
        Counter() for _ in SlotStats._fields
    ]
    stack = []
    box_key = None
    running_chars = 0
    running_linked = 0
    for key, kind, length, link_length, _ in zip(*outline):
        if kind < END:
            stack.append((key, box_key, running_chars, running_linked))
            box_key = key if kind == BOX_START else box_key
        elif kind == END:
            key, box_key, chars_before, linked_before = stack.pop()
            n_chars[key] += running_chars - chars_before
            n_linked[key] += running_linked - linked_before
            n_times[key] += 1
        else:
            running_chars += length
            running_linked += link_length
            if key not in template_keys:
                prose[box_key] += length - link_length
                n_paragraphs[box_key] += kind == PARAGRAPH
    return {key: SlotStats(*[total.get(key, 0) for total in totals]) for key in n_times}
