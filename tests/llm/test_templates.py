"""Tests for template-based text extraction. All pages, including malformed ones, are synthetic."""

import html
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldwatch.llm import host_tables, queries, templates
from fieldwatch.llm.articles import extract_article_text
from fieldwatch.llm.markup import parse
from fieldwatch.llm.slots import build_outline
from fieldwatch.llm.stored_pages import STORED_PAGE_SCHEMA, deserialize_page, stored
from fieldwatch.llm.tables import load
from tests.llm.support import collect_sorted, pages, prose
from tests.support import (
    assert_same_rows,
    collect_rows,
    session_settings,
    read_stored_rows,
)


def alone(markup):
    page = parse(markup)
    return extract_article_text(page, build_outline(page), {})


def extract_texts(spark, markups, host="site.example.org"):
    pages_df = pages(
        spark, [(f"https://{host}/{n}", markup) for n, markup in enumerate(markups)]
    )
    return [
        row["text"] for row in collect_sorted(templates.extract_main_text(pages_df))
    ]


def generate_article(seed, n_paragraphs, n_words=40):
    return [
        prose(seed, 4),
        *(prose(1000 * seed + n, n_words) for n in range(1, n_paragraphs + 1)),
    ]


def render_html(blocks):
    return f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}</p>" for block in blocks[1:])


def load_sample_articles(tables_dir):
    for row in read_stored_rows(tables_dir, "pages"):
        inner_html = re.search("<article>(.*)</article>", row.pop("html"), re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        text = "\n".join(filter(None, blocks))
        yield row | {"text": text, "n_chars": len(text)}


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_extracts_exact_article_text_from_sample_pages(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(
        queries.page_texts(spark, tables_dir), load_sample_articles(tables_dir)
    )


def test_extracts_sample_articles_without_semantic_tags_or_classes(
    spark, large_sample_dir
):
    generic_html = F.col("html")
    for class_name, tag in zip("abc", ("nav", "article", "footer")):
        generic_html = F.replace(
            generic_html, F.lit(f"<{tag}>"), F.lit(f"<div class={class_name}>")
        )
        generic_html = F.replace(generic_html, F.lit(f"</{tag}>"), F.lit("</div>"))
    generic_html = F.replace(generic_html, F.lit('class="ad"'), F.lit("class=d"))
    pages_df = load(spark, large_sample_dir, "pages").withColumn("html", generic_html)
    actual_df = templates.extract_main_text(pages_df).withColumn(
        "n_chars", F.length("text")
    )
    assert_same_rows(actual_df, load_sample_articles(large_sample_dir))


# Page layouts: `{n}` expands to n words that vary per page and `@` to two to five paragraphs.
# Square brackets mark boilerplate that is not part of the article.
LAYOUTS = {
    "title apart": '<h1>{5}</h1><article class="post category-social-ads">@</article>',
    "named body": '<h1>{5}</h1><div class="post category-adverts">@</div>',
    "teaser": "<main><h1>{5}</h1>@</main>[<div><article><h2>{4}</h2><p>{25}</p></article></div>]",
    "teaser first": "[<article><h2>{4}</h2><p>{25}</p></article>]<h1>{5}</h1><main>@</main>",
    "teaser last": "<h1>{5}</h1><main>@</main>[<article><p>{40}</p></article>]",
    "section": "<article><h1>{5}</h1>@<section id=related-work><h2>Related work</h2>@</section>",
    "bare section": "<article><h1>{5}</h1>@<section id=related-work><p>{20}</section></article>",
    "sections": "<div><h1>{5}</h1><section id=a><h2>{2}</h2>@</section><section><h2>{2}</h2>@",
    "recipe": """<div><h1>{3}</h1><p>{20}<h2>Ingredients</h2><ul><li>{2}<li>{3}<li>salt</ul>
        <h2>Method</h2><ol class=steps><li><div>Step one</div><p>{15}<li><div>Step two</div><p>{15}
        </ol>[<h2>Rate this recipe</h2>]</div>""",
    "wrapper": """[<h1>The Site</h1>]<div class="content has-sidebar"><h2>{5}</h2>@</div>
        [<div class=x>{15}</div>]""",
    "inline": '<div><h1>{5}</h1>@<p>{9} is <span class="share-price">{2}</span> today.</div>',
    "table": "<div><h1>{5}</h1>@<table><tr class=header><th>Name<th>Size<tr><td>{1}<td>kg</table>",
    "code": """<div><h1>{5}</h1>@<div class=highlight><pre>{4} <span class="hljs-comment">{6}</span>
        </pre></div></div>""",
    "comments": "<article><h1>{5}</h1>@[<h3>Replies</h3><ol class=commentlist><li>{40}<li>{9}]",
    "thread": "<article><h1>{5}</h1>@[<div id=disqus_thread><p>{40}<p>{40}</div>]</article>",
    "signed": "<div><h1>{5}</h1>@[<div id=x>"
    + "<div><div id=u>{2}</div><p>{60}</div>" * 5
    + "]",
    "advert": "<article><h1>{5}</h1>@[<div class=adsbox><p>{40}</div>]@</article>",
    "unnamed advert": "<div><h1>{5}</h1>@[<div class=x>{8}</div>]@[<div class=y>{9}</div>]</div>",
    "notice": "<div><h1>{5}</h1>@[<div><h3>Join us</h3><p>It is free.</div><p class=x>Wait.]@",
    "lead": "<div><div class=a><h1>{5}</h1><p>{30}</div><div class=b>@</div></div>[<div>{30}]",
    "parts": "<h1>{5}</h1><div class=a>@</div><div class=b>@@@</div><div class=c><p>{40}</div>",
    "continued": "<div><h1>{5}</h1>@<div class=more>@@@</div></div>",
    "note": "<div><h1>{5}</h1>@<div class=x><p>{12}</div>@</div>",
    "headed thread": "<div><h1>{5}</h1>@[<div id=x><h3>Comments</h3><p>{40}<p>{40}</div>]</div>",
    "more": "<h1>{5}</h1><div class=a>@</div>[<div class=b><h3>Elsewhere</h3><p>{12}</div>]",
    "anchors": "<div><h1>{5}</h1>@<section id=cookies><h2>Cookies</h2><p>{30}</section>@</div>",
    "blog": """[<header><h1><a href=/>My Blog</a></h1><nav><a href=/a>{1}</a></nav></header>]
        <div id=primary><article class="post-7 post"><header class=entry-header><h1>{6}</h1>
        [<div class=meta>by {2}</div>]</header><div class=entry-content>@<blockquote><p>{9}
        </blockquote><figure><figcaption>{5}</figure>@[<div id=x><a href=/f>Share</a></div>]</div>
        [<footer>{3}</footer>]</article>[<div class=y><h2>Thoughts</h2><p>{90}<p>{90}</div>]</div>
        [<div id=secondary><h2>About</h2><p>{60}</div>]""",
    "wiki": """<h1>{2}</h1><div id=content>[<div id=sub>From the free wiki</div>]<div class=text>
        <table class=info><tr><th>Born<td>{2}<tr><th>Died<td>{2}</table>@[<div id=toc><h2>Contents
        </h2><ul><li><a href=#a>{2}</a><li><a href=#b>{2}</a></ul></div>]<div class=h><h2>History
        </h2></div>@<h2>See also</h2><p>{4} <a href=/x>{2}</a>.</div></div>""",
    "manual": """[<div class=side><a href=/a>{2}</a></div>]<div class=body><section id=intro><h1>{3}
        </h1>@<div class=admonition><p>Note<p>{15}</div><section id=usage><h2>Usage</h2><h3>Basics
        </h3>@<dl><dt>Returns<dd>{8}</dl></section></section></div>""",
    "components": "<main><div class=t><h1>{5}</h1></div>"
    + "<div class=c><p>{30}</div>" * 4,
    "breaks": "<div id=a><h2>{4}</h2>{40}<br><br>{40}<br><br>{30}</div>[<div id=b>{20}</div>]",
    "untitled": "[<div class=a>{6}</div>]<div class=b>@</div>[<div class=c>{9}</div>]",
    "questions": "<div><h1>{5}</h1>@"
    + "<div class=item><h3>{6}</h3><div>{20}</div></div>" * 3,
    "cells": "<table><tr>[<td><p><a href=/a>{2}</a><p><a href=/b>{2}</a>]<td><h1>{5}</h1>@</table>",
}


def render_layout(layout, page_index):
    """Render a layout and return the page HTML and its expected article text."""
    seeds = iter(range(1000 * page_index, 1000 * page_index + 1000))
    layout = layout.replace("@", "<p>{40}</p>" * (2 + page_index % 4))
    page = re.sub(r"\{(\d+)\}", lambda match: prose(next(seeds), int(match[1])), layout)
    article = re.sub(r"(?s)\[.*?\]|</?(?:span|a)\b[^>]*>", "", page)
    blocks = (" ".join(block.split()) for block in re.split("<[^>]*>", article))
    return re.sub(r"[][]", "", page), "\n".join(filter(None, blocks))


@pytest.fixture(scope="module")
def from_layouts(spark):
    """Return extracted rows by (layout, host size, page index) for hosts of 2, 3 and 10 pages."""
    keys = [
        (name, size, n) for name in LAYOUTS for size in (2, 3, 10) for n in range(size)
    ]
    banner = "<div class=top>Welcome!</div>"
    footer = f"<div class=end>{prose(0, 300)}</div>"
    bodies = {
        key: f"<center>{render_layout(LAYOUTS[key[0]], key[2])[0]}</center>"
        for key in keys
    }
    rows = [
        (f"http://{key[0]}.{key[1]}/", banner + bodies[key] + footer) for key in keys
    ]
    return dict(
        zip(keys, collect_sorted(templates.extract_main_text(pages(spark, rows))))
    )


@pytest.mark.parametrize("name", LAYOUTS)
def test_selects_slots_by_content_across_host_pages(from_layouts, name):
    for size in (10, 3, 2):
        for n in range(size):
            assert (
                from_layouts[name, size, n]["text"]
                == render_layout(LAYOUTS[name], n)[1]
            )


@pytest.mark.parametrize("name", LAYOUTS)
def test_single_page_extraction_keeps_all_article_blocks(name):
    page, article = render_layout(LAYOUTS[name], 1)
    assert set(article.splitlines()) <= set(alone(page).splitlines())
    assert alone(page) == article or not name.startswith(("blog", "teaser"))


def test_equivalence_classes_match_explicit_occurrence_vectors(spark, as_on_a_cluster):
    layouts = [LAYOUTS[name] for name in ("recipe", "table", "notice")]
    markups = [render_layout(layouts[n % 3], n)[0] for n in range(12)] + [
        "<p>one of a kind"
    ]
    parsed_pages = list(map(parse, markups))
    token_counts = [
        Counter(token.key for token in page.tokens) for page in parsed_pages
    ]
    tag_keys = {
        token.key for page in parsed_pages for token in page.tokens if not token.text
    }
    by_vector = defaultdict(set)
    by_class = defaultdict(set)
    for key in set().union(*token_counts):
        if sum(key in counts for counts in token_counts) >= 0.3 * len(token_counts):
            by_vector[tuple(counts[key] for counts in token_counts)].add(key)

    outlines = templates.parse_pages(
        pages(spark, [("http://site/", m) for m in markups])
    )
    for key, class_id in collect_rows(templates.equivalence_classes(outlines, 2, 0.3))[
        0
    ]["tokens"]:
        by_class[tuple(class_id.values())].add(key)
    expected = {frozenset(keys) for keys in by_vector.values() if keys & tag_keys}
    assert len(expected) > 5 and set(map(frozenset, by_class.values())) == expected


def test_template_identifies_article_without_markup_hints(spark, as_on_a_cluster):
    articles = [generate_article(n, 2 + n % 4) for n in range(1, 12)] + [
        generate_article(12, 1, 3)
    ]
    markups = [
        f"""<div class=a>Welcome to the site</div><div class=b>{prose(-n, 15, "xyz")}</div>
        {"<div class=e><p>Sale!</p></div>" * (n % 2)}
        <div class=c>{render_html(blocks)}<p>Tell your friends.</p></div>
        <div class=d>{prose(0, 400)}</div>"""
        for n, blocks in enumerate(articles, 1)
    ]
    assert extract_texts(spark, markups) == ["\n".join(blocks) for blocks in articles]
    assert all(prose(0, 400) in alone(markup) for markup in markups)


def test_duplicates_and_common_quotes_are_not_treated_as_boilerplate(spark):
    article = generate_article(1, 3)
    quote = "A line that many articles quote."
    hosts = {
        "copies": [article] * 4,
        "edits": [[*article, f"Update {n}"] for n in range(4)],
        "quotes": [generate_article(n, 2) + [quote] * (n < 8) for n in range(1, 11)],
    }
    rows = [
        (f"http://{h}/", f"<div>{render_html(blocks)}</div>")
        for h in hosts
        for blocks in hosts[h]
    ]
    actual = collect_sorted(templates.extract_main_text(pages(spark, rows)))
    assert [row["text"] for row in actual] == [
        "\n".join(blocks) for h in hosts for blocks in hosts[h]
    ]


def test_excludes_unordered_or_improperly_nested_classes(spark):
    def count_template_tokens(markups):
        pages_df = pages(spark, [("http://site/", markup) for markup in [*markups, ""]])
        inferred = templates.infer_templates(templates.parse_pages(pages_df))
        return len(collect_rows(inferred.rows)[0]["tokens"])

    a, b, c, d = (f"<div class={name}></div>" for name in "abcd")
    assert count_template_tokens([a + b] * 6) == 6
    assert count_template_tokens([a + b, b + a] * 3) == 2
    assert count_template_tokens([a + c + d + b] * 5 + [a + b]) == 10
    assert count_template_tokens([a + c + b + d] * 5 + [a + b]) == 6


@pytest.mark.parametrize(
    "markup, text",
    [
        ("", ""),
        ("just  text &amp; more &#x1F600;&nbsp;&lt;p&gt;", "just text & more 😀 <p>"),
        (
            "<P>one<p>t<b>w</b>o<br>lines<br> <br>three<hr>four",
            "one\ntwo lines\nthree\nfour",
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e</table>",
            "a\nb\nc\nd\ne",
        ),
        (
            "<p title='a>b'>1 < 2 </div></p></p><!-- <p>no --><p>cut <a href=",
            "1 < 2\ncut",
        ),
        (
            '<script>x="</p><p>no"</SCRIPT><style>p{}</style><svg/>yes<script>open',
            "yes",
        ),
        (
            '<p hidden>no<p style="display: none">no<p>a<span class=ad><span>x</span>y</span>b',
            "ab",
        ),
        ('<p>See <a href="/x">this</a>.<p><a href="/y">y</a>', "See this.\ny"),
        (
            "<ul><li><a href=/a>Home</a><li><a href=/b>About us</a></ul><p>Short",
            "Short",
        ),
        (
            "<form><div class=with-sidebar><h1>Title</h1><p>Body</p></div></form>",
            "Title\nBody",
        ),
        (
            "<h1>T</h1><div><p>A long paragraph<p>Second</div>",
            "T\nA long paragraph\nSecond",
        ),
        ("<nav>Menu</nav><article></article><div>Other</div>", ""),
        (
            """<header><h1>Site</h1></header><div id="cookieNotice">We use cookies</div><main>
            <article><header><h1>Title</h1><p>By someone</p></header><section><p>A much longer one
            </section><aside>Also</aside><section><h2>Two</h2></section><form>Mail</form>
            <footer>Tags
            </footer></article><div id=comments><article>First!</article></div></main>""",
            "Title\nA much longer one\nTwo",
        ),
    ],
)
def test_extracts_single_page_text_without_template(markup, text):
    assert alone(markup) == text


HTML_FRAGMENTS = [
    *'<>"&p',
    "</",
    "div",
    "h1",
    "li",
    "<!--",
    "-->",
    "script",
    " a='",
    "x ",
    "nav",
]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=60).map("".join))
def test_blocks_are_non_empty_and_whitespace_normalized(markup):
    assert all(
        block and block == " ".join(block.split())
        for block in alone(markup).splitlines()
    )


def summarize_page(page):
    def get_position(element):
        return element and element.first

    tokens = [
        token._replace(element=get_position(token.element)) for token in page.tokens
    ]
    elements = [
        (
            e.tag,
            e.key,
            e.hint,
            e.last,
            *map(get_position, [e, e.parent, e.box, e.block, *e.children]),
        )
        for e in page.elements
    ]
    return page.title, tokens, elements


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=60).map("".join)
    | st.sampled_from([render_layout(layout, 1)[0] for layout in LAYOUTS.values()])
)
def test_page_serialization_round_trips(markup):
    page = parse(markup)
    field_names = re.findall(r"(\w+) (?:array|string)", STORED_PAGE_SCHEMA)
    restored, outline = deserialize_page(
        dict(zip(field_names, stored(page), strict=True))
    )
    assert summarize_page(restored) == summarize_page(
        page
    ) and outline == build_outline(page)


def test_output_is_unchanged_when_templates_are_too_large_to_broadcast(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(host_tables, "_PAGES_PER_SALT", 10)
    sizes = dict.fromkeys(LAYOUTS, 3) | {"recipe": 300}
    rendered = [
        (name, *render_layout(LAYOUTS[name], n))
        for name in sizes
        for n in range(sizes[name])
    ]
    rows = [(f"http://{name}/", markup) for name, markup, _ in rendered]
    pages_df = pages(
        spark, [*rows, (None, "<p>No host"), ("http://lone/", "<p>No template")]
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        actual = [
            row["text"] for row in collect_sorted(templates.extract_main_text(pages_df))
        ]
    assert actual == [
        *(article for _, _, article in rendered),
        "No host",
        "No template",
    ]


def test_only_skewed_hosts_are_salted_and_their_tables_replicated(spark):
    host = F.when(F.col("id") < 9000, "large").otherwise(
        (F.col("id") % 100).cast("string")
    )
    page = F.struct(F.array("id").alias("keys"))
    pages_df = (
        spark.range(12_000).select("id", host, page).toDF("page_id", "host", "page")
    )
    tables_df = (
        pages_df.select("host")
        .distinct()
        .withColumn("tokens", F.create_map(F.lit(1), F.lit(2)))
    )
    colocated = host_tables.colocate_with_host_tables(pages_df, tables_df).withColumn(
        "task", F.spark_partition_id()
    )
    colocated = collect_rows(colocated.drop("page"))
    replica_counts = Counter(row["host"] for row in colocated if row["tokens"])
    assert replica_counts.pop("large") == 8 and set(replica_counts.values()) == {1}
    assert max(Counter(row["task"] for row in colocated).values()) < 6000


def test_handles_long_deeply_nested_and_malformed_pages(spark):
    long_article = generate_article(1, 5000)
    markups = [
        render_html(long_article),
        "<div>" * 20_000 + "deep",
        "x" + "<a b='" * 20_001,
        None,
    ]
    assert extract_texts(spark, markups) == ["\n".join(long_article), "deep", "x", ""]


def test_decodes_numeric_character_references_of_any_length():
    page = (
        f"<p>&#{'9' * 5000}; &#{'0' * 5000}233; &#1114112; &#128512 &#0; &#x41; &#;</p>"
    )
    assert alone(page) == "\ufffd é \ufffd 😀 \ufffd A &#;"
