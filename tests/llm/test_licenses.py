import re
import string

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fieldwatch.llm import licenses, queries
from fieldwatch.llm.license_expressions import evaluate, to_postfix
from tests.llm.support import EDGE_CASE_TEXTS, documents, collect_sorted, prose
from tests.support import assert_same_rows, read_stored_rows

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def build_reference_report(doc_id, text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = {
        offset: label
        for phrase, label in LICENSE_PHRASES.items()
        for offset in range(len(words))
        if words[offset : offset + len(phrase.split())] == phrase.split()
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": min(matches, default=None),
        "last_word": max(matches, default=None),
        "base_labels": ",".join(sorted(set(matches.values()))),
    }


def test_license_labels_finds_all_base_phrase_occurrences(spark, sample_dir, tmp_path):
    texts = [
        row["text"] for row in read_stored_rows(sample_dir, "documents")
    ] + EDGE_CASE_TEXTS
    texts += [
        "cc by nc CC-BY-NC",
        "écc by nc, cc by ncé",
        f"😀 {prose(1, 100_000)} cc_by\nnc",
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_sorted(queries.license_labels(spark, str(tmp_path)))
    expected = [build_reference_report(*row) for row in enumerate(texts)]
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in actual], expected
    )
    for row in actual:
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert (0 < row["score"] <= 1) == bool(row["labels"])


@pytest.mark.parametrize(
    "line, postfix",
    [
        ("A OR B AND C", "a b c and or"),
        ("(A OR B) AND C", "a b or c and"),
        ("A or B or C", "a b or c or"),
        ("A AND B+ WITH X-1.0 OR C", "a b+ x-1.0 with and c or"),
        ("A OR B */ AND C", "a b or"),
        ("A. And so on", "a"),
        ("A AND (B OR", "a b and"),
        ("A AND (", "a"),
        ("A) OR B", "a"),
        ("OR A", ""),
        ("(" * 5000 + "A", "a"),
    ],
)
def test_to_postfix_handles_precedence_parentheses_and_malformed_input(line, postfix):
    assert " ".join(to_postfix(line)) == postfix


EXPRESSIONS = st.recursive(
    st.sampled_from(["0", "1"]),
    lambda inner: inner.map("({})".format)
    | st.tuples(inner, st.sampled_from(["and", "or"]), inner).map(" ".join),
)


@given(EXPRESSIONS)
def test_evaluate_matches_boolean_logic(expression):
    terms = evaluate(to_postfix(expression), lambda is_free: 1 - int(is_free))
    assert terms.restriction == 1 - eval(expression)


@given(
    st.lists(st.sampled_from(["(", ")", "and", "or", "with", "mit", "é", "+"])).map(
        " ".join
    )
)
def test_evaluate_handles_arbitrary_token_sequences(line):
    if postfix := to_postfix(line):
        assert 0 <= evaluate(postfix, licenses.restriction_of).restriction <= 1


def test_scores_spdx_tags_and_license_notices(spark):
    tag = "é // SPDX-License-Identifier: "
    cases = {
        f"{tag}GPL-3.0-or-later OR MIT\nAND AGPL-3.0": (["gpl-3", "mit"], ["mit"], 0.2),
        f"{tag}(MIT OR Apache-2.0) AND CC-BY-NC-4.0": (
            ["apache-2", "cc-by-nc", "mit"],
            ["cc-by-nc", "mit"],
            0.9,
        ),
        f"{tag}CC-BY-NC-4.0 OR MIT": (["cc-by-nc", "mit"], ["mit"], 0.2),
        f"{tag}GPL-2.0-only WITH Classpath-exception-2.0": (["gpl-2"], ["gpl-2"], 0.45),
        f"{tag}Own-1.0 {tag}Zlib": (["own-1", "zlib"], ["own-1", "zlib"], 0.8),
        f"The SPDX license identifier is missing. {tag}": ([], [], 0),
        "Licensed under CC BY-NC 4.0.": (["cc-by-nc"], ["cc-by-nc"], 0.9),
        "the GNU General Public License, version 3": (["gpl-3"], ["gpl-3"], 0.6),
        "All rights reserved.": (["all-rights-reserved"], ["all-rights-reserved"], 1),
        "All rights reserved. MIT licensed.": (
            ["all-rights-reserved", "mit"],
            ["mit"],
            0.2,
        ),
    }
    rows = collect_sorted(licenses.find_licenses(documents(spark, list(cases))))
    actual = [(row["labels"], row["binding"], round(row["score"], 6)) for row in rows]
    assert actual == list(cases.values())


def test_handles_license_modifiers_negations_and_text_after_tag(spark):
    cc_by = "Creative Commons Attribution"
    tag = "SPDX-License-Identifier:"
    cases = {
        f"{cc_by} 4.0, a commercial licence": (["cc-by"], 0.2),
        f"{cc_by}-Non-Commercial": (["cc-by-nc"], 0.9),
        f"{cc_by}-NoDerivs": (["cc-by-nd"], 0.9),
        f"{cc_by}-Share Alike": (["cc-by-sa"], 0.6),
        f"{cc_by} 3.0 No Derivative Works, Noncommercial": (["cc-by-nc-nd"], 0.9),
        "under CC BY-NC-SA 4.0": (["cc-by-nc-sa"], 0.9),
        "not released into the public domain. All rights reserved.": (
            ["all-rights-reserved"],
            1,
        ),
        "It isn’t available under the MIT license.": ([], 0),
        "It is no longer MIT licensed but under the GNU General Public Licence.": (
            ["gpl"],
            0.6,
        ),
        "Do not panic. Released into the public domain.": (["public-domain"], 0.05),
        "Do not use it except under the BSD license.": (["bsd"], 0.2),
        "Do not copy All rights reserved": (["all-rights-reserved"], 1),
        "under the terms of the MIT License": (["mit"], 0.2),
        "The MIT License (MIT)": (["mit"], 0.2),
        f"{tag} MIT and see the notes": (["mit"], 0.2),
        f"{tag} mit or zlib and others": (["mit", "zlib"], 0.2),
        f"{tag} GPL-2.0 with thanks": (["gpl-2"], 0.6),
        f"{tag} MIT AND Beerware": (["beerware", "mit"], 0.8),
        f"{tag} See the notes": ([], 0),
    }
    rows = collect_sorted(licenses.find_licenses(documents(spark, list(cases))))
    assert dict(zip(cases, ((row["labels"], row["score"]) for row in rows))) == cases


def test_evaluates_expression_with_many_licenses():
    license_ids = {f"license-{n}" for n in range(60_000)}
    terms = evaluate(
        to_postfix(f"mit OR {' AND '.join(license_ids)}"), licenses.restriction_of
    )
    assert terms.chosen == {"mit"} and terms.named == license_ids | {"mit"}
