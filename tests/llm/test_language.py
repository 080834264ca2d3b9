"""Tests for language mixture identification on held-out documents and three synthetic languages."""

import zlib

import numpy as np
import pytest

from idweave.llm import corpus, jobs, language
from tests.llm.support import documents, make_edge_case_rows, generate_text, read_rows
from tests.support import to_multiset

SYLLABLES = {
    "aa": "ka lo mi ne ru",
    "bb": "sch ung ber eit zü",
    "cc": "жи ра до пе ство",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 300, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(5)
    ]
    return language.train(
        documents(spark, [*rows, (7, "qqq www", None), (8, "123", "digits")])
    )


def run_language_identification(spark, model, *texts, **options):
    predictions = language.identify_languages(
        documents(spark, enumerate(texts)), model, **options
    )
    return predictions.orderBy("doc_id").collect()


def test_accuracy_on_held_out_documents(spark, corpus_folders):
    docs = corpus.read_documents(spark, corpus_folders["sample"])
    rows = (
        jobs.language_mixtures(spark, corpus_folders["sample"])
        .join(docs, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98


def test_only_texts_without_letters_are_undetermined(spark, corpus_folder):
    predictions = jobs.language_mixtures(spark, corpus_folder).collect()
    expected = [
        (i, not any(map(str.isalpha, text or "")))
        for i, text in read_rows(corpus_folder)
    ]
    assert sorted(
        ((row.doc_id, row.lang_pred == "und") for row in predictions), key=str
    ) == sorted(expected, key=str)
    assert all(0 <= row.score <= 1 for row in predictions)


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == ("aa", "bb", "cc")
    assert model.likelihoods.sum(axis=1) == pytest.approx(1, abs=1e-3)


def test_recovers_mixture_languages_and_proportions(spark, model):
    a, b, c = (generate_text(99, 600, syllables) for syllables in SYLLABLES.values())
    monolingual, bilingual, trilingual = run_language_identification(
        spark, model, b, f"{a[:300]} {c[:700]}", f"{a[:1000]} {b[:600]} {c[:400]}"
    )
    assert dict(monolingual.languages) == {"bb": 1}
    assert dict(bilingual.languages) == pytest.approx({"cc": 0.7, "aa": 0.3}, abs=0.03)
    assert dict(trilingual.languages) == pytest.approx(
        {"aa": 0.5, "bb": 0.3, "cc": 0.2}, abs=0.03
    )
    assert (bilingual.lang_pred, bilingual.score) == (
        "cc",
        pytest.approx(0.7, abs=0.03),
    )


def test_penalty_prevents_single_foreign_word_from_adding_language(spark, model):
    text = generate_text(5, 200, SYLLABLES["aa"]) + " zü"
    assert len(run_language_identification(spark, model, text)[0].languages) == 1
    assert (
        len(
            run_language_identification(spark, model, text + "schung", penalty=0)[
                0
            ].languages
        )
        == 2
    )


def test_long_text_is_not_truncated(spark, model):
    text = (
        generate_text(1, 20_000, SYLLABLES["aa"])
        + " "
        + generate_text(2, 40_000, SYLLABLES["cc"])
    )
    assert run_language_identification(spark, model, text)[0].lang_pred == "cc"


def test_em_log_likelihood_matches_grid_search():
    rng = np.random.default_rng(0)
    likelihoods = rng.dirichlet(np.ones(30), 2)
    counts = rng.multinomial(2000, np.array([0.35, 0.65]) @ likelihoods).astype(float)
    grid = [
        counts @ np.log(np.array([x, 1 - x]) @ likelihoods)
        for x in np.linspace(0, 1, 1001)
    ]
    assert language.fit_proportions(likelihoods, counts)[1] == pytest.approx(
        max(grid), abs=0.01
    )


def test_breaks_ties_alphabetically(spark):
    tied_model = language.train(
        documents(spark, [(1, "same words", "zz"), (2, "same words", "yy")])
    )
    (prediction,) = run_language_identification(spark, tied_model, "same words")
    assert (prediction.lang_pred, prediction.score) == ("yy", pytest.approx(0.5))


def test_filter_keeps_known_languages_and_preserves_columns(spark, model):
    mixed_text = " ".join(
        generate_text(3, 30, syllables) for syllables in SYLLABLES.values()
    )
    docs = documents(
        spark,
        [
            (1, mixed_text),
            (1, mixed_text),
            (2, "日本語の文章です"),
            *make_edge_case_rows()[:4],
        ],
    )
    assert to_multiset(language.keep_known_languages(docs, model)) == to_multiset(
        docs.filter("doc_id = 1")
    )


def test_untrained_model_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    docs = documents(spark, [(1, "Words."), (2, "42"), (3, None)])
    untrained = language.train(docs)
    assert {
        row.lang_pred for row in language.identify_languages(docs, untrained).collect()
    } == {"und"}
    assert [
        row.doc_id for row in language.keep_known_languages(docs, untrained).collect()
    ] == [1]


def test_rejects_too_many_labels(spark):
    rows = [(n, "text", str(n)) for n in range(language.MAX_LANGUAGES + 1)]
    with pytest.raises(ValueError, match="more than"):
        language.train(documents(spark, rows))
