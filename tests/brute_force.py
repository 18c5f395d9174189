"""Brute-force reference implementations in plain Python, used to verify the Spark jobs."""

import json
import re
from collections import defaultdict
from collections.abc import Hashable, Iterable
from datetime import UTC, datetime
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.support import Rows


def words(*texts: str | None) -> list[str]:
    return re.findall(r"\w+", " ".join(text or "" for text in texts).lower())


def has_word(text: str, keyword: str) -> bool:
    return (
        re.search(rf"(?<!\w){re.escape(keyword.lower())}(?!\w)", text.lower())
        is not None
    )


def concat_text_fields(document: dict) -> str:
    return " ".join(document[name] or "" for name in ("title", "body_text", "source"))


def search_text(document: dict) -> str:
    tags = " ".join(tag for tag in document["tags"] or [] if tag is not None)
    return f"{document['title'] or ''} {document['body_text'] or ''} {tags}".lower()


def strip_version(paper_id: str) -> str:
    return re.sub(r"v[0-9]+\Z", "", paper_id)


def names(paper: dict) -> set[str]:
    return {name.strip(" ") for name in paper["authors"] if name} - {""}


def union_by_key[K, V](pairs: Iterable[tuple[K, Iterable[V]]]) -> dict[K, set[V]]:
    values_by_key = defaultdict(set)
    for key, values in pairs:
        values_by_key[key].update(values)
    return dict(values_by_key)


def tags_by_repo(repos: Rows) -> dict[str, set[str]]:
    return union_by_key(
        (row["id"], filter(None, row["topics"] or [])) for row in repos if row["id"]
    )


def words_by_document(documents: Rows) -> dict[str, set[str]]:
    return union_by_key(
        (row["doc_id"], words(row["title"], row["body_text"]))
        for row in documents
        if row["source_id"]
    )


def connected_components[T: Hashable](groups: Iterable[set[T]]) -> list[set[T]]:
    """Transitively merge groups that share a member into connected components."""
    components: list[set[T]] = []
    for group in filter(None, groups):
        overlapping = [c for c in components if not c.isdisjoint(group)]
        components = [c for c in components if c.isdisjoint(group)] + [
            group.union(*overlapping)
        ]
    return components


def instant(text: str) -> datetime | None:
    try:
        parsed = datetime.fromisoformat(text.strip())
    except ValueError:
        return None
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _get_children(node: minidom.Node, name: str) -> list[minidom.Element]:
    return [child for child in node.childNodes if child.nodeName == name]


def _get_text(node: minidom.Node, name: str) -> str:
    parts = [
        part for child in _get_children(node, name)[:1] for part in child.childNodes
    ]
    return "".join(part.data for part in parts if isinstance(part, minidom.Text))


def feed_entries(payload: str | None) -> Rows | None:
    """Parse the entries of an XML feed, or return None if it is malformed."""
    try:
        root = minidom.parseString(payload or "").documentElement
    except ExpatError:
        return None
    return [
        {
            **{name: _get_text(entry, name) for name in ("id", "published", "updated")},
            **{
                f"{name}_ts": instant(_get_text(entry, name))
                for name in ("published", "updated")
            },
            "source": "arxiv",
            "title": _get_text(entry, "title").strip(),
            "abstract": _get_text(entry, "summary").strip(),
            "authors": [
                _get_text(author, "name") for author in _get_children(entry, "author")
            ],
            "categories": [
                tag.getAttribute("term") for tag in _get_children(entry, "category")
            ],
        }
        for entry in _get_children(root, "entry")
    ]


def page_items(payload: str | None) -> list | None:
    """Parse the items of a JSON search response, or return None if it is malformed."""
    try:
        page = json.loads(payload or "")
    except ValueError:
        return None
    match page:
        case {"items": list(items)}:
            return items
    return []


def raw_papers(feeds: Rows) -> Rows:
    return [
        entry | {"ingested_at": feed["fetched_at"]}
        for feed in feeds
        for entry in feed_entries(feed["payload"]) or []
    ]
