import random
import re

import pytest

from rollcall.llm.license_templates import FAMILY_NAMES, NOTICES, TEMPLATES
from rollcall.llm.licenses import build_index, scan_licenses
from tests.llm.support import documents, edge_case_rows, sorted_rows, prose

NOTICE_TEXT_BY_LABEL = {template.label: template.text for template in NOTICES}


def words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


@pytest.fixture(scope="module")
def index(spark):
    common_words = "the of and to is this in by any with or that a for you it as use public license"
    return build_index(
        documents(
            spark, [(doc_id, f"{common_words} {prose(doc_id)}") for doc_id in range(30)]
        )
    )


def labels(index, text):
    return {label for _, label, *_ in index.scan(text.encode())["matches"]}


def test_license_name_offsets_match_brute_force_search(index):
    rng = random.Random(1)
    parts = [
        "GNU general",
        "Public",
        "LICENSE",
        "apache",
        "cc",
        "by",
        "mit",
        "licensed",
        "ccé",
        "gnu general public",
    ]
    for _ in range(200):
        text = "".join(
            rng.choice(parts) + rng.choice([" ", "-", "_\n", ", ", " "])
            for _ in range(25)
        )
        expected = [
            (offset, template.label)
            for offset in range(len(words(text)))
            for template in FAMILY_NAMES
            if words(text)[offset : offset + len(words(template.text))]
            == words(template.text)
        ]
        matches = index.scan(text.encode())["matches"]
        assert [
            (start, label)
            for template_id, label, start, *_ in matches
            if template_id < len(FAMILY_NAMES)
        ] == expected


@pytest.mark.parametrize("number", range(len(TEMPLATES)))
def test_template_in_code_comment_matches_once_at_correct_offset(index, number):
    template = TEMPLATES[number]
    text = (
        f"{prose(1, 50)}\n/* "
        + template.text.upper().replace(" ", "\n * ")
        + f" */ {prose(2, 50)}"
    )
    template_matches = [
        match for match in index.scan(text.encode())["matches"] if match[0] == number
    ]
    assert template_matches == [
        (number, template.label, 50, 49 + len(words(template.text)), 1.0)
    ]


def test_edited_notice_matches_with_lower_score(index):
    # The notices are real, but the edits are synthetic.
    edited = (
        NOTICE_TEXT_BY_LABEL["mit"]
        .replace("any person obtaining", "each and every kind person who gets")
        .replace("merge, ", "")
    )
    ((_, label, start, _, score),) = index.scan(edited.encode())["matches"]
    assert (label, start) == ("mit", 0) and 0.7 < score < 1


def test_notice_match_requires_key_phrases_and_word_order(index):
    assert (
        labels(
            index,
            NOTICE_TEXT_BY_LABEL["mit"].replace(
                "is hereby granted", "is hereby not granted"
            ),
        )
        == set()
    )
    assert labels(
        index, NOTICE_TEXT_BY_LABEL["gpl"].replace("GNU General", "GNU Lesser General")
    ) == {"lgpl"}
    assert (
        labels(index, f" {prose(3, 12)} ".join(NOTICE_TEXT_BY_LABEL["mit"].split(",")))
        == set()
    )


def test_index_uses_only_rare_words_for_lookup(index):
    assert {b"gnu", b"cc", b"apache", b"mit"} <= index.rare_words
    assert index.rare_words.isdisjoint({b"the", b"by", b"license", b"public"})


def test_scan_returns_word_counts_and_no_matches_for_edge_cases(odd_docs):
    result_df = scan_licenses(odd_docs, build_index(odd_docs))
    assert sorted_rows(result_df) == sorted_rows(
        (doc_id, len(words(text)), []) for doc_id, text, *_ in edge_case_rows()
    )


def test_finds_license_name_at_end_of_long_text(spark, index):
    (row,) = scan_licenses(
        documents(spark, [(1, "word " * 300_000 + "CC BY-NC")]), index
    ).collect()
    assert [(match.label, match.first_word) for match in row.matches] == [
        ("cc-by", 300_000),
        ("cc-by-nc", 300_000),
    ]
