"""Generate small random tables from a few boundary values to cover ties and edge cases.

All content, including the deliberately malformed responses, is synthetic test data.
"""

import json
from datetime import datetime, timedelta
from random import Random
from xml.sax.saxutils import escape, quoteattr

from fieldwatch.schemas import SOURCES
from tests.support import Rows, day, document, paper, repo

_CODE_BASE_URL = "https://code.example.org"
_PAPERS_BASE_URL = "http://papers.example.org/abs"

_WORDS = [
    "the",
    "the",
    "of",
    "model",
    "model",
    "data",
    "graph",
    "AI",
    "ai safety",
    "AI\nsafety",
    "llm",
    "Evaluation",
    "retrieval",
    "agent",
    "Agents",
    "reagent",
    "my_agent",
    "multi-agent",
    "éagent",
    "𝐀agent",
    "🚀agent",
    "agent²",
    "tool use",
    "tool  use",
    "tool\xa0use",
    "tool",
    "use",
    "C++",
    "c++17",
    "Q*",
    "1.5-bit",
    "1x5-bit",
    "red teaming",
    "red",
    "ÉTUDE",
    "risk.",
    "a&b",
    "<b>",
    "模型",
    f"{_CODE_BASE_URL}/Lab/one",
    f"{_CODE_BASE_URL}/lab/two/).",
    f"({_CODE_BASE_URL}/lab/one",
    f"{_CODE_BASE_URL}/lab/dead",
    "plain",
    f"{_PAPERS_BASE_URL}/1",
    f"{_PAPERS_BASE_URL}/2v10,",
    "HTTP://papers.example.org/abs/cs/3v1 end",
]
_BLANKS = ["", " ", "   ", "\t", "\xa0"]
_TAGS = [
    "cs.AI",
    "cs.ai",
    "cs.LG",
    "llm",
    "ai-safety",
    "tool",
    "use",
    "rag",
    "é",
    "",
    None,
]
_AUTHOR_NAMES = [
    "Ada",
    " Ada ",
    "ADA",
    "Bo",
    "Cy",
    "Safety Lab",
    "Тену",
    "\tBo",
    "",
    "  ",
    None,
]
_PAPER_IDS = ["1v1", "1v2", "2v9", "2v10", "cs/3v1", "4", "5v1234567890", "abs/6v1", ""]
_URLS = [
    f"{_CODE_BASE_URL}/lab/One",
    f"{_CODE_BASE_URL}/lab/two",
    f"{_CODE_BASE_URL}/lab/three/",
    "plain",
    "",
    None,
]
_DAY_OFFSETS = [
    0,
    1,
    2,
    7,
    8,
    14,
    62,
    84,
    85,
    90,
    120,
    175,
    176,
    244,
    258,
    265,
    272,
    279,
    293,
    299,
    300,
]
_BAD_DATES = ["", "n/a", "2025-02-30T08:15:00Z"]
_TIME_OFFSETS = [
    timedelta(seconds=seconds) for seconds in (0, 0, 0, -1e-6, -10_800, -1)
]

TERMS = [
    ("safety", "AI safety"),
    ("safety", "red teaming"),
    ("agents", "agent"),
    ("agents", "Agent"),
    ("agents", "multi-agent"),
    ("agents", "tool use"),
    ("tools", "tool"),
    ("agents", "Q*"),
    ("llm_eval", "evaluation"),
    ("llm_eval", "red teaming"),
    ("llm_eval", "red"),
    ("c/c++", "C++"),
    ("c/c++", "c"),
    ("007", "1.5-bit"),
    ("007", "étude"),
    ("dormant", "steam abacus"),
]
SEARCHES = [
    ("arxiv", "cat:cs.AI all:agent OR all:ÉTUDE", 4, "Agent, agent and the model?"),
    ("arxiv", "cat:cs.ai OR  OR all:c++  graph", None, None),
    ("arxiv", "ada or", 5000, "?!"),
    ("github", "tool use OR Q* OR ", 3, "模型 data"),
    ("github", "cat:llm OR all:1.5-bit", None, "unheard of"),
    ("github", "ai-safety", 0, ""),
    ("github", " ", 2, "reagent"),
]


class _RandomDataGenerator(Random):
    def some(self, values: list, max_count: int) -> list:
        return self.choices(values, k=self.randint(0, max_count))

    def or_null[T](self, value: T) -> T | None:
        return None if self.random() < 0.15 else value

    def text(self, max_words: int) -> str:
        if self.random() < 0.2:
            return self.choice(_BLANKS)
        return self.choice(["", " "]) + " ".join(self.some(_WORDS, max_words))

    def instant(self) -> datetime:
        return day(self.choice(_DAY_OFFSETS)) + self.choice(_TIME_OFFSETS)

    def dates(self, *names: str) -> dict:
        """Generate a date string and its parsed `_ts` value for each column name."""
        values = {}
        for name in names:
            timestamp = self.or_null(self.choice([self.instant()] * 9 + [day(320)]))
            text = timestamp.isoformat() if timestamp else self.choice(_BAD_DATES)
            values |= {name: text, f"{name}_ts": timestamp}
        return values

    def number(self) -> str:
        return self.choice([self.choice(_PAPER_IDS), f"{self.randint(7, 60)}v1"])

    def repo_id(self) -> str:
        return self.choice(["7", "7", "", *[str(self.randint(5, 40))] * 4])

    def authors(self) -> list:
        return self.some(_AUTHOR_NAMES, 1) + [
            f"Author {self.randint(1, 150)}" for _ in self.some([0], 3)
        ]

    def raw_paper(self) -> dict:
        row = paper(
            self.number(),
            title=self.text(3),
            abstract=self.text(12),
            authors=self.authors(),
        )
        row |= {"categories": self.some(_TAGS, 3), "ingested_at": self.instant()}
        row |= self.dates("published", "updated")
        return row | self.choice([{}] * 9 + [{"id": ""}, {"id": "urn:9"}])

    def raw_repo(self) -> dict:
        return repo(
            self.repo_id(),
            repo_name=self.or_null(self.text(1)),
            full_name=self.choice(
                ["Lab/one", "lab/two", "solo/a/b", "/x", "loose", "", None]
            ),
            description=self.or_null(self.text(6)),
            html_url=self.choice(_URLS),
            language=self.choice(["Rust", "C", "c", "", None]),
            stargazers_count=self.choice([0, 9, 10, 11, 100, 999, 20_000, None]),
            forks_count=self.choice([0, 1, None]),
            open_issues_count=self.choice([0, 1, None]),
            topics=self.or_null(self.some(_TAGS, 2)),
            ingested_at=self.instant(),
            **self.dates("created_at", "updated_at"),
        )

    def stored_document(self) -> dict:
        is_paper = self.random() < 0.5
        source_id = self.number() if is_paper else self.repo_id()
        return document(
            f"{'arxiv' if is_paper else 'github'}:{source_id}",
            title=self.text(3).strip(" ") or None,
            body_text=self.text(self.choice([5, 10, 10, 120])).strip(" ") or None,
            authors=self.or_null(self.authors()),
            tags=self.or_null(self.some(_TAGS + [f"tag{n}" for n in range(9)], 6)),
            url=(
                self.or_null(f"{_PAPERS_BASE_URL}/{source_id}")
                if is_paper
                else self.choice(_URLS)
            ),
            published_at=self.dates("at")["at_ts"],
            updated_at=self.dates("at")["at_ts"],
            language=self.choice(["C", None]),
            stars=None if is_paper else self.choice([0, 5, None]),
            ingested_at=self.instant(),
        )

    def with_near_copies(self, rows: Rows) -> Rows:
        """Add exact duplicates, and near-duplicates with one or two values from other rows."""
        non_key_columns = [
            name for name in rows[0] if name not in ("source", "source_id", "doc_id")
        ]
        duplicates = [
            row
            | {name: self.choice(rows)[name] for name in self.some(non_key_columns, 2)}
            for row in self.choices(rows, k=len(rows))
        ]
        return self.sample(rows + duplicates, 2 * len(rows))

    def element(self, name: str, text: str | None) -> str:
        standard = f"<{name}>{escape(text or '')}</{name}>"
        edge_cases = [
            f"<{name}/>",
            "",
            f"<{name} a='b'><![CDATA[{text}]]></{name}>",
            f"<x:{name}>no</x:{name}>",
        ]
        return self.choice(
            [standard] * 8 + edge_cases + [f"{standard}<{name}>second</{name}>"]
        )

    def feed(self) -> str:
        entries = []
        for row in [self.raw_paper() for _ in self.some([0], 6)]:
            parts = [
                self.element(name, row[name])
                for name in ("id", "title", "published", "updated")
            ]
            parts.append(self.element("summary", row["abstract"]))
            parts += [
                f"<author>{self.element('name', name)}</author>"
                for name in row["authors"]
            ]
            parts += [
                f"<category {f'term={quoteattr(c)}' if c else ''}/>"
                for c in row["categories"]
            ]
            entries.append(
                "<entry>\n " + "\n ".join(self.sample(parts, len(parts))) + "</entry>"
            )
        return f"<feed xmlns='urn:a' xmlns:x='urn:x'><title>own</title>{''.join(entries)}</feed>\n"

    def page(self) -> str:
        items = []
        for row in [self.raw_repo() for _ in self.some([0], 6)]:
            item = {
                key: value
                for key, value in row.items()
                if not key.endswith(("_ts", "ingested_at"))
            }
            item |= {
                "id": int(row["id"]) if row["id"] else None,
                "name": item.pop("repo_name"),
                "owner": self.or_null(
                    {"id": 1, "login": self.text(1), "html_url": "other"}
                ),
                "license": self.choice([{"key": "mit"}, {}, None]),
                "fork": self.choice([True, False, None]),
                "Size.kB": self.choice([1, -2.5, "3", "null", [], {}, None]),
            }
            items += [
                {k: v for k, v in item.items() if self.random() > 0.1}
            ] * self.randint(1, 2)
        return json.dumps(
            {"items": items},
            indent=self.choice([None, 2]),
            ensure_ascii=self.random() < 0.5,
        )

    def fetches(self, bodies: list[str]) -> Rows:
        malformed = [
            bodies[0][:-9],
            bodies[1] + "tail",
            bodies[2] + bodies[2],
            "",
            None,
            "Slow down.",
        ]
        payloads = (
            bodies + bodies[:3] + malformed + ["<html><p>Down</p></html>", "{}", "[]"]
        )
        self.shuffle(payloads)
        return [
            {"payload_id": payload_id, "fetched_at": self.instant(), "payload": body}
            for payload_id, body in enumerate(payloads, -3)
        ]


def generate_edge_case_tables(seed: int) -> dict[str, Rows]:
    rng = _RandomDataGenerator(seed)
    documents = rng.with_near_copies([rng.stored_document() for _ in range(200)])
    cross_source_duplicates = [
        row | {"source": source} for row in documents[:12] for source in SOURCES
    ]
    search_columns = ("source", "search_query", "max_results", "question")
    return {
        "paper_feeds": rng.fetches([rng.feed() for _ in range(25)]),
        "repo_pages": rng.fetches([rng.page() for _ in range(25)]),
        "raw_papers": rng.with_near_copies([rng.raw_paper() for _ in range(120)]),
        "raw_repos": rng.with_near_copies([rng.raw_repo() for _ in range(250)]),
        "research_docs": documents + cross_source_duplicates,
        "doc_reviews": [
            {
                "review_id": review_id,
                "doc_id": rng.choice([*documents, {"doc_id": "arxiv:gone"}])["doc_id"],
                "topic": rng.choice(["agents", "llm_eval", "ai_safety"]),
                "relevant": rng.choice([True, False, None]),
                "reviewed_at": rng.instant(),
            }
            for review_id in range(300)
        ],
        "topic_terms": [
            {"term_id": 100 - index, "topic": topic, "keyword": keyword}
            for index, (topic, keyword) in enumerate(TERMS)
        ],
        "saved_searches": [
            {"search_id": search_id, **dict(zip(search_columns, search))}
            for search_id, search in enumerate(SEARCHES)
        ],
    }
