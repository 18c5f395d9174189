"""Main content extraction: selecting the template slots that make up a page's article.

Slots also contain ads, teasers and comments, which vary between pages just as articles do. They
are distinguished by their position and by their content averaged over the host's pages:

- The body is the first slot after the headline with much of the prose, in repeated paragraphs.
- The article is the smallest subtree that contains both the headline and the body.
- Link-heavy slots, lists of records with bylines, and boxes that the template inserts after or
  between the paragraphs without a heading of their own are excluded.
- Static template text is kept only where it is a heading or label for the article's slots.

Tags and element names only resolve the remaining ambiguous cases. Without a template, the page's
own slot statistics are used instead of the host averages.
"""

from bisect import bisect
from collections.abc import Iterator, Mapping
from itertools import pairwise, takewhile

from fieldwatch.llm.markup import (
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    Element,
    BoilerplateHint,
    Page,
    Token,
    hint_of,
)
from fieldwatch.llm.slots import (
    Outline,
    SlotStats,
    compute_slot_stats,
    is_link,
    is_paragraph,
)

# A slot with at least this fraction of the top slot's weighted prose is also a body candidate.
_RIVAL_RATIO = 0.25
# Prose multipliers for a box with a boilerplate name, and for a sidebar or footer.
_IF_NAMED, _IF_TAGGED = 0.1, 0.01
# Link density at which a box, and a list or table, is classified as a menu.
_BOX_LINKED, _LIST_LINKED = 0.5, 0.8
# Paragraphs or records count as repeated when their average per page exceeds this.
_REPETITION_THRESHOLD = 1.5
# Paragraphs count as similar to the body's if they reach this fraction of its paragraph length.
_SIMILARITY_THRESHOLD = 0.6
_BYLINE_CHARS = 60

_LANDMARK_TAGS = ("article", "main")
_COMPOSED_TAGS = frozenset("pre blockquote figure figcaption td th li dt dd".split())


def extract_article_text(
    page: Page, outline: Outline, template: Mapping[int, SlotStats]
) -> str:
    """Extract the article's text blocks, given average slot stats per host template token."""
    templated = _TemplatedPage(page, outline, template)
    if template and not templated.has_title():
        standalone = _TemplatedPage(page, outline, {})
        templated = standalone if _is_same_article(templated, standalone) else templated
    indices = _ArticleRegion(templated).places() if templated.body else []
    return "\n".join(page.tokens[idx].text for idx in indices)


class _TemplatedPage:
    """A page matched against a template to find its variable text, `headline` and `body` boxes."""

    def __init__(
        self, page: Page, outline: Outline, template: Mapping[int, SlotStats]
    ) -> None:
        self.page, self.template = page, template
        self.own = compute_slot_stats(outline, template)
        self.texts = [idx for idx, token in enumerate(page.tokens) if token.text]
        self.varying = [
            idx for idx in self.texts if page.tokens[idx].key not in template
        ]
        self.headline = self._headline()
        self.weights = self._weights(self.headline)
        self.body = self._body()

    def slot(self, element: Element) -> SlotStats:
        return self.template.get(element.key) or self.own[element.key]

    def texts_in(self, element: Element) -> list[int]:
        return self.texts[
            bisect(self.texts, element.first) : bisect(self.texts, element.last)
        ]

    def varies(self, element: Element) -> bool:
        return bisect(self.varying, element.first) < bisect(self.varying, element.last)

    def has_title(self) -> bool:
        return bool(self.headline) and self._is_title(self.headline)

    def _is_title(self, idx: int) -> bool:
        return self.page.tokens[idx].element.tag == "h1" or self._repeats_title(idx)

    def _repeats_title(self, idx: int) -> bool:
        text = self.page.tokens[idx].text
        title = self.page.title
        return 3 * len(text) > len(title) and text in title

    def _credence(self, headline_idx: int) -> dict[Element, float]:
        """Return each element's prose multiplier. Headline ancestors skip the name penalty."""
        multipliers: dict[Element | None, float] = {None: 1.0}
        for element in self.page.elements:
            wraps_headline = headline_idx and element.holds(headline_idx)
            if element.hint == BoilerplateHint.HIDDEN:
                multiplier = 0.0
            elif element.tag in BOILERPLATE_TAGS and not (
                wraps_headline and element.tag == "form"
            ):
                multiplier = (
                    _IF_NAMED if element.tag in ("form", "header") else _IF_TAGGED
                )
            else:
                multiplier = (
                    _IF_NAMED
                    if element.hint
                    and not (wraps_headline or element.tag in _LANDMARK_TAGS)
                    else 1
                )
            multipliers[element] = min(multiplier, multipliers[element.parent])
        return multipliers

    def _weights(self, headline_idx: int) -> dict[Element, float]:
        multipliers = self._credence(headline_idx)
        boxes = (e for e in self.page.elements if e.box is e and e.last > headline_idx)
        return {box: self.slot(box).prose * multipliers[box] for box in boxes}

    def _headline(self) -> int:
        """Return the best variable heading's index, or 0. One after the prose must be a title."""
        tokens = self.page.tokens
        multipliers = self._credence(0)
        headings = [
            idx for idx in self.varying if tokens[idx].element.tag in HEADING_TAGS
        ]
        headings = [
            idx for idx in headings if multipliers[tokens[idx].element] > _IF_TAGGED
        ]
        if not all(map(self._is_title, headings)):
            weights = self._weights(0)
            prose_end = max(weights, key=weights.get).last
            headings = [
                idx for idx in headings if idx < prose_end or self._is_title(idx)
            ]

        def sort_key(idx: int) -> tuple:
            element = tokens[idx].element
            is_masthead = multipliers[element] < 1 and not _find_landmark(element)
            return not self._repeats_title(idx), element.tag, is_masthead

        return min(headings, key=sort_key, default=0)

    def _body(self) -> list[Element]:
        """Return all boxes of the slot that contains the article's prose, or an empty list."""
        weights = self.weights
        if not self.template and (scope := self._marked_scope()):
            weights = {
                box: weight for box, weight in weights.items() if scope.holds(box.first)
            }
        best = max(weights, key=weights.get)
        is_low_confidence = weights[best] < self.slot(best).prose and not self.headline
        if (
            not weights[best]
            or is_low_confidence
            and self.slot(best).n_paragraphs < _REPETITION_THRESHOLD
        ):
            return []
        for token in (
            self.page.tokens[idx] for idx in self.varying if idx > self.headline
        ):
            box = token.element.box
            is_candidate = (
                box.key in self.template
                and weights.get(box, 0) >= _RIVAL_RATIO * weights[best]
            )
            if (
                is_candidate
                and is_paragraph(token)
                and self.slot(box).n_paragraphs > _REPETITION_THRESHOLD
            ):
                best = box
                break
            if box.key == best.key and is_paragraph(token):
                break
        return [box for box in weights if box.key == best.key]

    def _marked_scope(self) -> Element | None:
        """Return the landmark that limits the body search on a page without a template.

        This is the one with the title and a paragraph or, if there is no headline, the only one.
        """
        if not self.headline:
            landmarks = [
                element
                for element in self.page.elements
                if element.tag in _LANDMARK_TAGS
            ]
            return landmarks[0] if len(landmarks) == 1 else None
        scope = self.has_title() and _find_landmark(
            self.page.tokens[self.headline].element
        )
        has_prose = scope and any(
            is_paragraph(self.page.tokens[idx]) for idx in self.texts_in(scope)
        )
        return scope if has_prose else None


def _is_same_article(templated: _TemplatedPage, standalone: _TemplatedPage) -> bool:
    """Check whether a host's pages are versions of one article, misclassified as template text."""
    if not standalone.body:
        return False
    body = standalone.body[0]
    title = standalone.page.tokens[standalone.headline]
    is_mostly_static = (
        2 * templated.own[body.key].prose < standalone.own[body.key].prose
    )
    if templated.body and templated.body[0].key != body.key:
        is_outweighed = (
            templated.weights[templated.body[0]]
            < _RIVAL_RATIO * standalone.weights[body]
        )
        return (
            is_mostly_static
            and is_outweighed
            and standalone.has_title()
            and not templated.headline
        )
    return is_mostly_static or standalone.has_title() and title.element.box is body


class _ArticleRegion:
    """The subtree containing the headline and body. `spine` holds those and their ancestors."""

    def __init__(self, templated: _TemplatedPage) -> None:
        self.reading = templated
        self.tokens = templated.page.tokens
        self.body = templated.body
        self.landmark = _find_landmark(self.body[0])
        has_headline = self._is_headed()
        anchors = self.body + [self.tokens[templated.headline].element] * has_headline
        self.root = self._root(anchors)
        self.spine: set[Element] = set()
        for anchor in anchors:
            self.spine.update(
                takewhile(
                    lambda e: e not in self.spine, _iter_self_and_ancestors(anchor)
                )
            )
        body_texts = [
            idx
            for idx in templated.varying
            if self.tokens[idx].element.box.key == self.body[0].key
        ]
        paragraphs = [idx for idx in body_texts if is_paragraph(self.tokens[idx])] or [
            self.body[0].first
        ]
        self.start = (
            min(templated.headline, paragraphs[0]) if has_headline else self.root.first
        )
        sections = [
            e.first for e in self.body[-1].children if e.tag == "section" and not e.hint
        ]
        self.last_paragraph = max(paragraphs + sections)

    def places(self) -> list[int]:
        """Return the token indices of the article's text blocks."""
        templated = self.reading
        candidates = set(self._native_texts())
        variable_texts = [idx for idx in templated.varying if idx in candidates]
        static_texts = (
            candidates.difference(variable_texts) if variable_texts else set()
        )
        content_keys = {self.tokens[idx].element.key for idx in variable_texts}

        def is_label(idx: int, next_idx: int) -> bool:
            element = self.tokens[idx].element
            if element.tag in HEADING_TAGS:
                precedes_content = next_idx in candidates and templated.varies(
                    self.tokens[next_idx].element.box
                )
                return (
                    precedes_content
                    and idx < variable_texts[-1]
                    and (idx > variable_texts[0] or element.tag != "h1")
                )
            is_within_content = (
                variable_texts[0] < idx < variable_texts[-1]
                and element.key in content_keys
            )
            return (
                is_within_content
                or element.block is not element
                and templated.varies(element.block)
            )

        adjacent_pairs = pairwise([*templated.texts, 0])
        labels = [
            idx
            for idx, next_idx in adjacent_pairs
            if idx in static_texts and is_label(idx, next_idx)
        ]
        return sorted(variable_texts + labels)

    def _is_headed(self) -> bool:
        """Check whether there is a headline other than the site name in the page header."""
        element = self.tokens[self.reading.headline].element
        is_masthead = any(
            ancestor.tag == "header" for ancestor in _iter_self_and_ancestors(element)
        )
        is_masthead = (
            is_masthead and not self.reading.template and not _find_landmark(element)
        )
        return bool(self.reading.headline) and not is_masthead

    def _root(self, anchors: list[Element]) -> Element:
        first, last = min(e.first for e in anchors), max(e.last for e in anchors)
        if self.landmark and self.landmark.tag == "article":
            first, last = min(first, self.landmark.first), max(last, self.landmark.last)
        common_ancestors = (
            e
            for e in _iter_self_and_ancestors(anchors[0])
            if e.holds(first) and e.holds(last)
        )
        return next(
            e
            for e in common_ancestors
            if e.tag != "section" or self.reading.has_title()
        )

    def _native_texts(self) -> Iterator[int]:
        """Yield text indices under the root, skipping boilerplate and non-heading header text."""
        content_elements = {self.root}
        header_elements = set()
        for element in self.reading.page.elements:
            if element.parent in content_elements and not self._is_foreign(element):
                content_elements.add(element)
                if element.parent in header_elements or element.tag == "header":
                    header_elements.add(element)
        for idx in self.reading.texts_in(self.root):
            element = self.tokens[idx].element
            is_byline = (
                element in header_elements and element.box.key != self.body[0].key
            )
            if element in content_elements and (
                element.tag in HEADING_TAGS or not is_byline
            ):
                yield idx

    def _is_foreign(self, element: Element) -> bool:
        templated = self.reading
        if element in self.spine:
            return False
        is_after_article = self.landmark and element.first > max(
            self.landmark.last, self.body[-1].last
        )
        if is_after_article or element.hint == BoilerplateHint.HIDDEN:
            return True
        if element.box is not element:
            if element.block is not element or not element.children:
                return False
            is_menu = (
                len(element.children) > 1
                and templated.slot(element).link_share >= _LIST_LINKED
            )
            return is_menu or self._holds_comments(element)
        if element.tag in BOILERPLATE_TAGS:
            return element.tag != "header" or element.last < self.start
        return self._is_foreign_box(element)

    def _is_foreign_box(self, box: Element) -> bool:
        templated = self.reading
        text_offset = bisect(templated.texts, box.first)
        n_texts = bisect(templated.texts, box.last) - text_offset
        if not n_texts or box.last < self.start:
            return True
        if templated.slot(box).link_share >= _BOX_LINKED or self._holds_comments(box):
            return True
        first_token = self.tokens[templated.texts[text_offset]]
        if first_token.element.tag in HEADING_TAGS:
            return n_texts > 1 and self._is_foreign_section(box, first_token)
        if box.tag == "section":
            return self._is_foreign_section(box, first_token)
        prev_idx = templated.texts[text_offset - 1]
        follows_heading = (
            self.tokens[prev_idx].element.tag in HEADING_TAGS
            and prev_idx != templated.headline
        )
        return bool(box.hint) or not follows_heading and self._is_insert(box)

    def _is_foreign_section(self, box: Element, first_token: Token) -> bool:
        """Check whether a box with its own heading is a teaser or other boilerplate section.

        A section absent from the host's other pages is article content, regardless of its name.
        """
        templated, body = self.reading, self.body[0]
        if (
            is_link(first_token)
            and first_token.element.tag in HEADING_TAGS
            or box.tag == "article"
        ):
            return True
        if (
            templated.template
            and box.key not in templated.template
            and box.tag == "section"
        ):
            return False
        if box.first < self.last_paragraph:
            return box.tag != "section" and box.hint >= BoilerplateHint.WHOLE_NAME
        if box.tag == "section":
            return box.hint >= BoilerplateHint.WHOLE_NAME
        if max(box.hint, hint_of(first_token.text)) >= BoilerplateHint.WHOLE_NAME:
            return True
        is_outside_body = (
            box.parent in self.spine
            and box.parent.key != body.key
            and not self.landmark
        )
        return is_outside_body and not self._body_is_a_section() and self._is_minor(box)

    def _body_is_a_section(self) -> bool:
        first_text = self.reading.texts_in(self.body[0])[:1]
        starts_with_heading = any(
            self.tokens[idx].element.tag in HEADING_TAGS for idx in first_text
        )
        return starts_with_heading and first_text != [self.reading.headline]

    def _is_minor(self, box: Element) -> bool:
        body_stats = self.reading.slot(self.body[0])
        return (
            box.key in self.reading.template
            and self._fullest(box).prose < _RIVAL_RATIO * body_stats.prose
        )

    def _fullest(self, box: Element) -> SlotStats:
        inner_boxes = {
            self.tokens[idx].element.box for idx in self.reading.texts_in(box)
        }
        return max(map(self.reading.slot, inner_boxes))

    def _holds_comments(self, element: Element) -> bool:
        """Check for a comment section: repeated records after the body, led by variable bylines."""
        follows_body = (
            element.parent in self.spine and element.first >= self.last_paragraph
        )
        if not (follows_body and self.reading.template):
            return False
        templated = self.reading
        texts = self.reading.texts_in(element)
        n_comments = 0
        for idx, next_idx in zip(texts, texts[1:]):
            byline, comment = self.tokens[idx], self.tokens[next_idx]
            if (
                len(byline.text) < min(_BYLINE_CHARS, len(comment.text))
                and byline.key not in templated.template
                and byline.element.key != comment.element.key
                and byline.element.tag
                in ("p", "div", "li", "header", "footer", "address")
                and comment.element.tag in ("p", "div")
            ):
                record = next(
                    e
                    for e in _iter_self_and_ancestors(byline.element)
                    if e.holds(next_idx)
                )
                is_repeated = templated.slot(record).n_times > _REPETITION_THRESHOLD
                n_comments += (
                    is_repeated
                    and templated.texts[bisect(templated.texts, record.first)] == idx
                )
        return 5 * n_comments >= len(texts) > 0

    def _is_insert(self, box: Element) -> bool:
        """Check whether a template box next to the body does not continue the body's prose."""
        templated, body = self.reading, self.body[0]
        if box.key not in templated.template or box.parent not in self.spine:
            return False
        text_elements = (self.tokens[idx].element for idx in templated.texts_in(box))
        if any(
            e.tag in _COMPOSED_TAGS or e.block.tag in _COMPOSED_TAGS
            for e in text_elements
        ):
            return False
        box_stats = self._fullest(box)
        body_stats = templated.slot(body)
        is_similar = (
            box_stats.paragraph_length
            >= _SIMILARITY_THRESHOLD * body_stats.paragraph_length
        )
        if box.first < self.last_paragraph:
            return not box.children and not is_similar
        if box.parent.key == body.key:
            return not (is_similar and box_stats.prose > body_stats.prose)
        return not (is_similar or box_stats.prose >= body_stats.prose)


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _find_landmark(element: Element) -> Element | None:
    return next(
        (e for e in _iter_self_and_ancestors(element) if e.tag in _LANDMARK_TAGS), None
    )
