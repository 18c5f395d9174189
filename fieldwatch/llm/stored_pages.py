"""Columnar serialization of parsed pages, so that each page's HTML is parsed only once.

Steps that need only a page's outline skip the text columns when reading the Parquet files.
"""

from fieldwatch.llm.markup import Element, BoilerplateHint, Page, Token
from fieldwatch.llm.slots import BOX_START, END, Outline, build_outline

STORED_PAGE_SCHEMA = """
    keys array<long>, kinds array<tinyint>, lengths array<int>, linked array<int>,
    is_first array<boolean>,
    title string, tags array<string>, hints array<tinyint>, texts array<string>
"""

_HINTS = list(BoilerplateHint)


def stored(page: Page) -> tuple:
    """Serialize a page to `STORED_PAGE_SCHEMA`: its outline, title, tags, hints and texts."""
    tags, hints = zip(*((element.tag, int(element.hint)) for element in page.elements))
    texts = [token.text for token in page.tokens if token.text]
    return *build_outline(page), page.title, tags, hints, texts


def deserialize_page(fields: dict) -> tuple[Page, Outline]:
    """Rebuild a page and its outline from the fields produced by `stored`."""
    outline = Outline(*(fields[name] for name in Outline._fields))
    start_tags = zip(fields["tags"], fields["hints"])
    texts = iter(fields["texts"])
    tokens, elements, current = [], [], None
    for key, kind, n_linked in zip(outline.keys, outline.kinds, outline.linked):
        if kind < END:
            (tag, hint), parent = next(start_tags), current
            current = Element(tag, key, parent, _HINTS[hint], len(tokens))
            current.set_flow(kind == BOX_START)
            if parent:
                parent.children.append(current)
            elements.append(current)
        tokens.append(Token(key, current, next(texts) if kind > END else "", n_linked))
        if kind == END:
            current.last, current = len(tokens) - 1, current.parent
    return Page(fields["title"], tokens, elements), outline
