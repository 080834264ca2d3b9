"""Tests for license name matching and the containment join against brute-force references."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from idweave.llm import jobs, licenses
from idweave.llm.license_templates import NAMES, TEMPLATES
from idweave.llm.licenses import Catalogue
from tests.llm.support import (
    alphanumeric_words,
    documents,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support import to_multiset


def reference_license_matches(doc_id, text):
    words = alphanumeric_words(text)
    names = [(name.split(), label) for name, label in NAMES.items()]
    matches = [
        (i, label)
        for i in range(len(words))
        for name, label in names
        if words[i : i + len(name)] == name
    ]
    positions = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first = min(positions, default=None)
    last = max(positions, default=None)
    return doc_id, len(words), len(matches), first, last, labels


def test_name_detection_matches_reference(spark, corpus_folder):
    result = jobs.license_scan(spark, corpus_folder).toArrow()
    expected = Counter(
        reference_license_matches(*row) for row in read_rows(corpus_folder)
    )
    assert to_multiset(result.drop_columns(["labels", "score"])) == expected
    for base_labels, labels, score in to_multiset(
        result.select(["base_labels", "labels", "score"])
    ):
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert 0.8 <= score <= 1 if labels else score == 0


def test_names_match_across_lines_and_punctuation_but_not_documents(spark, tmp_path):
    texts = [
        "the MIT",
        "x",
        "x",
        "license",
        "MIT_\nLICENSE, apache-license",
        "émit license",
    ]
    rows = [
        *enumerate(texts),
        (4, texts[4]),
        (4, "apache license"),
        (None, "mit license"),
    ]
    result = jobs.license_scan(spark, write_corpus(tmp_path, rows)).drop(
        "labels", "score"
    )
    assert to_multiset(result) == Counter(
        reference_license_matches(*row) for row in rows
    )


@pytest.mark.parametrize("threshold", [0.3, 0.6, 0.8, 1.0])
def test_candidate_filters_keep_all_matching_blocks(spark, as_on_a_cluster, threshold):
    rng = random.Random(1)

    def make_random_text(num_words: int) -> str:
        return " ".join(rng.choices("abcdefgh", weights=range(1, 9), k=num_words))

    def get_bigrams(words: list[str]) -> set:
        return set(zip(words, words[1:]))

    templates = {make_random_text(rng.randint(5, 12)): f"label{n}" for n in range(15)}
    rows = [(n, make_random_text(rng.randint(0, 150))) for n in range(60)]
    catalogue = Catalogue.of(templates, {})
    expected = Counter()
    for doc_id, text in rows:
        for start in range(0, len(text.split()), catalogue.stride):
            block = get_bigrams(text.split()[start:][: 2 * catalogue.stride + 1])
            for template, label in templates.items():
                containment = Fraction(
                    len(block & get_bigrams(template.split())),
                    len(get_bigrams(template.split())),
                )
                if containment >= Fraction(str(threshold)):
                    expected[
                        doc_id, start, template, label, round(float(containment), 12)
                    ] += 1
    assert expected
    assert (
        to_multiset(
            licenses.find_matching_blocks(documents(spark, rows), catalogue, threshold)
        )
        == expected
    )


def test_detects_notices_at_any_offset_and_with_minor_rewording(spark):
    mit_template = next(
        template
        for template in TEMPLATES
        if template.startswith("Permission is hereby")
    )
    reworded = mit_template.replace("any person", "anyone").replace(", ", ",\n * ")
    labels_by_text = {
        f"{generate_text(n, 37 * n)} {reworded} {generate_text(n, 50)}": ["mit"]
        for n in range(12)
    }
    labels_by_text |= {
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
        "Licensed under CC BY 4.0. All rights reserved.": [
            "all-rights-reserved",
            "cc-by",
        ],
        "Released under the Apache License.": ["apache"],
        "All of the rights are reserved for the public.": [],
        mit_template[: len(mit_template) // 2]: [],
    }
    result = licenses.scan_licenses(
        documents(spark, enumerate(labels_by_text)), Catalogue.of()
    )
    rows = result.orderBy("doc_id").collect()
    assert [row.labels for row in rows] == list(labels_by_text.values())
    assert 0.8 < rows[0].score < 1


def test_catalogue_allows_no_templates_but_rejects_single_word_template(spark):
    result = licenses.scan_licenses(
        documents(spark, [(1, "MIT license")]), Catalogue.of({})
    )
    assert result.first().labels == ["mit"]
    with pytest.raises(ValueError, match="two words"):
        Catalogue.of({"Unlicense": "unlicense"})
